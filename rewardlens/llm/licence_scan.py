"""Find licence notices in documents, word for word and with small errors.

A notice with at most e errors, cut into e + 1 parts, keeps one part intact.
So an exact search for the parts finds every place where a notice may stand,
and only there does a regular expression with bounded errors decide, and
report the span.
"""

from __future__ import annotations

import bisect
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardlens.llm.arrow_runs import bound_batches

#: Phrases that mark a licence wherever their words stand in a row.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


@dataclass(frozen=True)
class Notice:
    """A short notice in plain words; ``exact`` is a word that turns it into another licence if it differs, if any."""

    label: str
    text: str
    exact: str = ""
    errors: int = 3


NOTICES = (
    Notice("mit", "under the mit license", "mit"),
    Notice("mit", "released under the mit license", "mit"),
    Notice("apache-2", "apache license version 2", "2", 2),
    Notice("apache-2", "licensed under the apache license version 2 0", "2"),
    Notice("cc-by-nc", "cc by nc", "nc", 1),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "nc"),
    Notice("gpl-3", "licensed under the gnu general public license version 3", "3", 4),
    Notice("mpl-2", "subject to the terms of the mozilla public license v 2 0", "2", 4),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", errors=6),
    Notice("cc-by", "licensed under a creative commons attribution 4 0 international license", "4", 4),
    Notice("cc0", "dedicated to the public domain under cc0 1 0"),
)

# Lower case for A-Z; a space for every other ASCII character that is neither a letter nor a digit.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


class NoticeFinder:
    """Compiled notices: their parts to search for, and the patterns that decide."""

    def __init__(self, notices: Iterable[Notice] = NOTICES) -> None:
        self.compiled = []
        for notice in notices:
            text, parts = notice.text.encode(), notice.errors + 1
            cuts = [len(text) * k // parts for k in range(parts + 1)]
            seeds = [(a, text[a:b]) for a, b in zip(cuts, cuts[1:])]
            pattern = regex.compile(b"(?be)(?:%s){e<=%d}" % (regex.escape(text), notice.errors))
            self.compiled.append((notice, len(text), seeds, pattern.search))

    def find(self, plain: bytes) -> list[tuple[str, int, int, int]]:
        """(label, first byte, end, errors) of the notices in a text of plain words with a space on either side.

        A notice takes up whole words; letters of a word beyond the match are errors too.
        """
        found = set()
        for notice, length, seeds, search in self.compiled:
            exact, tried = b" %s " % notice.exact.encode() if notice.exact else b"", set()
            spans: dict[bytes, tuple[int, int, int] | None] = {}                 # by the bytes searched, as notices repeat
            if exact not in plain:
                continue
            for offset, seed in seeds:
                at = plain.find(seed)
                while at >= 0:
                    start, end = max(at - offset - notice.errors, 0), at - offset + length + notice.errors
                    if start not in tried and plain.find(exact, max(start - 1, 0), end + 1) >= 0:
                        tried.add(start)
                        near = plain[start:end]
                        if near not in spans:
                            match = search(near)
                            spans[near] = (*match.span(), sum(match.fuzzy_counts)) if match else None
                        if spans[near]:
                            begin, stop, errors = spans[near]
                            begin, stop = begin + start, stop + start
                            first, last = plain.rfind(b" ", 0, begin + 1) + 1, plain.find(b" ", stop - 1)
                            errors += max(begin - first, 0) + max(last - stop, 0)
                            if errors <= notice.errors and exact in plain[first - 1:last + 1]:
                                found.add((notice.label, first, last, errors))
                    at = plain.find(seed, at + 1)
        # Of overlapping notices with one label the longest stays, then the one with fewest errors.
        kept: dict[str, list[tuple[int, int, int]]] = {}
        for label, first, last, errors in sorted(found, key=lambda hit: (hit[1] - hit[2], hit[3], hit[1])):
            own = kept.setdefault(label, [])
            place = bisect.bisect(own, (first, last, errors))
            if (place == 0 or own[place - 1][1] <= first) and (place == len(own) or last <= own[place][0]):
                own.insert(place, (first, last, errors))
        return sorted(((label, *hit) for label, own in kept.items() for hit in own), key=lambda hit: hit[1])


def scan_text(text: str, phrases: dict[str, str], finder: NoticeFinder) -> tuple[int, list[dict], list[dict]]:
    """Number of words, places of the exact phrases, and spans of the notices, all counted in words from 0."""
    words = text.encode().translate(_PLAIN).split()
    plain = b" " + b" ".join(words) + b" "
    exact = []
    for phrase, label in phrases.items():
        wanted = b" " + phrase.encode() + b" "
        at = plain.find(wanted)
        while at >= 0:
            exact.append((label, at + 1))
            at = plain.find(wanted, at + 1)
    notices = finder.find(plain)
    if not exact and not notices:
        return len(words), [], []
    starts = np.flatnonzero(np.frombuffer(plain, np.uint8) == 32) + 1             # of each word, and the end

    def number(places: list[int]) -> list[int]:
        return (np.searchsorted(starts, places, "right") - 1).tolist()

    places = [{"label": label, "word": word} for (label, _), word in zip(exact, number([at for _, at in exact]))]
    spans = [{"label": hit[0], "first_word": first, "last_word": last, "errors": hit[3]} for hit, first, last in zip(
        notices, number([hit[1] for hit in notices]), number([hit[2] - 1 for hit in notices]))]
    return len(words), places, spans


_SCHEMA = ("doc_id long, n_words long, places array<struct<label: string, word: long>>, "
           "notices array<struct<label: string, first_word: long, last_word: long, errors: long>>")


def _scan(phrases: dict[str, str], notices: tuple[Notice, ...]) -> Callable:
    place = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))
    span = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("errors", pa.int64())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder(notices)
        for batch in batches:
            rows = [scan_text(text.as_py() or "", phrases, finder) for text in batch.column(1)]
            counts, places, spans = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(places, place), pa.array(spans, span)],
                ["doc_id", "n_words", "places", "notices"])
    return run


def scan_licences(documents: DataFrame, phrases: dict[str, str] = PHRASES, notices: tuple[Notice, ...] = NOTICES,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence phrases and notices of every document.

    Returns ``doc_id``, ``n_words``, ``places`` (label and first word of every
    exact phrase) and ``notices`` (label, first and last word, and number of
    differing characters of every notice).  Words are runs of ASCII letters
    and digits and of any other characters beyond ASCII, with A-Z lower-cased.
    Null and empty texts have no words.  Every row gives a row, repeated and
    null ids included; other columns are ignored.
    """
    bound_batches(documents.sparkSession)
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(_scan(phrases, notices), _SCHEMA)


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document, with a score for how well the best notice matches.

    The score is 1 for an exact phrase, falls by a tenth for each differing
    character of the best notice otherwise, and is 0 without any.
    """
    found = scan_licences(spark.read.parquet(f"{data_dir}/documents.parquet"))
    exact, near = F.col("places.label"), F.col("notices.label")
    errors = F.array_min("notices.errors")
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"), F.array_max("places.word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(exact)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(exact, near)), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).when(F.size("notices") > 0, F.greatest(1 - errors / 10, F.lit(0.1)))
        .otherwise(0.0).alias("score"),
        "notices")
