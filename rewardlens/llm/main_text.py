"""Main text of web pages: the contiguous region with the highest score.

A page is read as a sequence of words and tags.  Words score positive, by how
likely words in such a place belong to the content; tags score negative, by how
likely they stand outside it.  Both are learned from pages whose authors marked
the content with an ``article`` or ``main`` element.  One scan then finds the
stretch with the largest sum.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardlens.llm.arrow_runs import bound_batches

SAMPLE_PAGES = 2_000          # labelled pages that the weights are learned from, whatever the table's size

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|iframe)\b(?:.*?</(?P=raw)\s*>|.*\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)(?:>|\Z)"
    r"|<[a-z/!?][^>]*(?:>|\Z)"
    r"|(?P<text>[^<]+|<)", re.I | re.S)
_MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                    "span strike strong sub sup time tt u var wbr".split())
_EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
_CLOSED_BY = {"p": frozenset("p div ul ol dl table h1 h2 h3 h4 h5 h6 section article aside footer header nav form pre blockquote hr main".split()),
              "li": frozenset(["li"]), "tr": frozenset(["tr"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]),
              "dd": frozenset(["dd", "dt"]), "dt": frozenset(["dd", "dt"]), "option": frozenset(["option"])}
_CONTENT = frozenset(["article", "main"])
_WHOLE_PAGE = frozenset(["html", "head", "body"])
# Elements that are left out from start to end; where the end is missing, only up to the next tag.
_HIDDEN = {tag: re.compile(rf"<(/?){tag}\b", re.I) for tag in ("template", "noscript", "svg", "object", "select", "button")}
_FIRST_CONTENT = [re.compile(rf"<{tag}\b", re.I) for tag in ("main", "article")]
_ASIDE = frozenset("nav footer aside form menu dialog".split())
_ASIDE_MARKS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|newsletter|subscribe|popup|modal|sidebar|menu|nav\w*|"
    r"breadcrumbs?|footer|comments?|respond|replies|disqus|related|social|widget)(?:$|[\s_-])"
    r"|(?:^|[\s_-])share(?:$|[_-])|[_-]share(?:$|\s)", re.I)
# Class names that tell what an element has or how it is set, not what it is.
_STATES = re.compile(r"(?<!\S)(?:(?:has|no|with|without)[_-]\S*|\S+[_-](?:open|closed|enabled|disabled))(?!\S)", re.I)

Part = tuple[str, str, str, bool, bool]    # kind ("word" or "tag"), place, text, marked as content, marked as surroundings


def _hidden_end(page: str, tag: str, start: int, endless: set[str]) -> int:
    """Where a hidden element that opens before ``start`` ends: at its end tag, or at the next tag if it has none.

    ``endless`` keeps the names that have no end tag further on, so that a page is not searched again for each.
    """
    depth, nests = 1, tag in ("template", "svg", "object")
    for mark in _HIDDEN[tag].finditer(page, start) if tag not in endless else ():
        if not mark[1] and not nests:                            # the next one opens, so this one's end tag is missing
            break
        depth += -1 if mark[1] else 1
        if not depth:
            return mark.start()
    else:
        endless.add(tag)
    end = page.find("<", start)
    return end if end >= 0 else len(page)


def read_page(page: str) -> Iterator[Part]:
    """Text runs and tags of a page in order, each with the element that it stands in.

    An element counts as surroundings by its tag or its class names.  Class
    names do not count for the whole page, nor for what encloses the first
    ``main`` element, or the first ``article`` where there is none.
    """
    elements: list[tuple[str, str, bool, bool, bool]] = [("", "page", False, False, False)]   # last: surroundings by tag
    first = next((found.start() for found in (mark.search(page) for mark in _FIRST_CONTENT) if found), -1)
    shown, endless = 0, set()
    for token in _TOKEN.finditer(page):
        if token.start() < shown:
            continue
        tag = token["tag"]
        if token["text"]:
            yield "word", elements[-1][1], token["text"], elements[-1][2], elements[-1][3]
        elif tag is None:
            continue
        else:
            tag = tag.lower()
            if tag in _HIDDEN:
                if not token["end"] and not token[0].endswith("/>"):
                    shown = _hidden_end(page, tag, token.end(), endless)
                continue
            if tag in _INLINE:
                yield "tag", tag, " " if tag == "br" else "", elements[-1][2], elements[-1][3]
                continue
            if tag in _WHOLE_PAGE:
                pass
            elif token["end"]:
                depth = next((d for d in range(len(elements) - 1, 0, -1) if elements[d][0] == tag), 0)
                if depth:
                    del elements[depth:]
            else:
                while len(elements) > 1 and tag in _CLOSED_BY.get(elements[-1][0], ()):
                    elements.pop()
                if token.start() == first:
                    elements = [(name, place, inside, by_tag, by_tag) for name, place, inside, _, by_tag in elements]
                above = elements[-1]
                marks = " ".join("".join(m) for m in _MARKS.findall(token["attributes"] or ""))
                by_tag = above[4] or tag in _ASIDE or (tag == "header" and not above[2])
                apart = above[3] or by_tag or (token.start() != first and bool(_ASIDE_MARKS.search(_STATES.sub("", marks).strip())))
                inside = above[2] or tag in _CONTENT
                if tag not in _EMPTY:
                    place = f"aside {tag}" if apart else tag if tag != "div" or not marks else f"div {marks.lower()}"
                    elements.append((tag, place, inside, apart, by_tag))
            yield "tag", tag, "\n", elements[-1][2], elements[-1][3]


def count_places(page: str) -> Counter:
    """How many words and tags stand in each place, inside and outside the marked content."""
    counts: Counter = Counter()
    for kind, place, text, inside, apart in read_page(page):
        counts[kind, place, inside and not apart] += len(text.split()) if kind == "word" else 1
    return counts


def learn_weights(counts: Iterable[tuple[str, str, bool, int]]) -> dict[tuple[str, str], float]:
    """Weights by kind and place: between 0 and 1 for a word, between -4 and 0 for a tag."""
    total: dict[tuple[str, str], list[int]] = {}
    for kind, place, inside, n in counts:
        total.setdefault((kind, place), [0, 0])[bool(inside)] += n
    weights = {}
    for (kind, place), (outside, inside) in total.items():
        share = (inside + 0.02) / (inside + outside + 0.04)
        weights[kind, place] = share if kind == "word" else -0.05 - 4 * (1 - share)
    return weights


def main_text(page: str, weights: dict[tuple[str, str], float]) -> str:
    """Blocks of the best region, one a line."""
    parts = list(read_page(page))
    best, best_sum, start, running = (0, 0), 0.0, 0, 0.0
    for number, (kind, place, text, _, apart) in enumerate(parts):
        if kind == "word":
            running += len(text.split()) * weights.get((kind, place), 0.02 if apart else 0.6)
        else:
            running += weights.get((kind, place), -0.5)
        if running <= 0:
            start, running = number + 1, 0.0
        elif running > best_sum:
            best, best_sum = (start, number + 1), running
    blocks = "".join(text for _, _, text, _, apart in _marked(parts[slice(*best)]) if not apart).split("\0")
    return "\n".join(filter(None, (" ".join(html.unescape(block).split()) for block in blocks)))


def _marked(parts: list[Part]) -> Iterator[Part]:
    """The parts with the ends of blocks as zero characters, which texts cannot hold."""
    for kind, place, text, inside, apart in parts:
        if kind == "tag" and text == "\n":
            yield kind, place, "\0", inside, False
        else:
            yield kind, place, text.replace("\0", ""), inside, apart


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter = Counter()
        for page in batch.column(0):
            counts.update(count_places(page.as_py()))
        rows = [(*key, n) for key, n in counts.items()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(column), kind) for column, kind in zip(
                zip(*rows) if rows else ((),) * 4, (pa.string(), pa.string(), pa.bool_(), pa.int64()))],
            ["kind", "place", "inside", "n"])


def _extracted(weights: dict[tuple[str, str], float]) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "", weights) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])
    return run


def extract_main_text(pages: DataFrame, sample_pages: int = SAMPLE_PAGES, id_col: str = "page_id",
                      url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Main text of every page, as ``page_id``, ``url`` and ``text``.

    Weights come from up to ``sample_pages`` pages with an ``article`` or
    ``main`` element, taken in hash order (pages that share id and address count as one); without any, built-in defaults
    hold.  Navigation, headers, footers, sidebars, forms, adverts, notices,
    comments, scripts and styles are left out, also within the region.
    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by line breaks.  Null, empty and wordless
    pages give an empty text.  Every row gives a row; other columns are ignored.
    """
    bound_batches(pages.sparkSession)
    given = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    # The pages are chosen by a number each and read where they lie, as they may be long.
    labelled = given.where(F.col("html").rlike("(?i)<(article|main)[ >]")).withColumn("number", F.xxhash64("page_id", "url"))
    chosen = labelled.select("number").distinct().orderBy("number").limit(sample_pages)
    labelled = labelled.join(F.broadcast(chosen), "number", "left_semi").select("html")
    counts = (labelled.mapInArrow(_counted, "kind string, place string, inside boolean, n long")
              .groupBy("kind", "place", "inside").agg(F.sum("n")).collect())
    return given.mapInArrow(_extracted(learn_weights(counts)), "page_id long, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its number of characters."""
    texts = extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
