"""Operators on texts, against brute force on small rows made up for the tests."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rewardlens.llm import word_hashes
from rewardlens.llm.arrow_runs import utf8_blocks
from rewardlens.llm.byte_shards import shard_by_bytes
from rewardlens.llm.licence_scan import PHRASES, NoticeFinder, scan_licences, scan_text
from rewardlens.llm.line_chunks import drop_repeated_passages
from rewardlens.llm.main_text import extract_main_text
from rewardlens.llm.ngram_join import candidate_groups, join_similar, token_lists
from rewardlens.llm.quality import fit_quality, held_out, score_quality
from rewardlens.llm.source_mix import mix_sources, schedule, whole_weights

DOCUMENT = "doc_id long, text string, source string, count long"     # "count" clashes with names Spark uses


def made_up_texts(seed: int = 3) -> list[str | None]:
    """Invented documents: groups of edited copies around a base, odd texts and repeats."""
    draw = random.Random(seed)
    words = [f"w{n}" for n in range(3000)]
    texts: list[str | None] = [None, "", " \n\t", "one", "ONE", "one two", "a b c d", "A b c  d", "ß é 漢"]
    for size in (8, 30, 120, 400):
        for _ in range(6):
            base = [draw.choice(words) for _ in range(size)]
            texts.append(" ".join(base))
            for edits in (0, 1, 2, 4, 9):
                copy = list(base)
                for _ in range(edits):
                    copy[draw.randrange(size)] = draw.choice(words)
                texts.append(" ".join(copy).upper() if edits == 1 else " ".join(copy))
    texts.append(" ".join(draw.choice(words) for _ in range(30_000)))
    return texts


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80), (1, 50)])
def test_similar_documents_match_brute_force(spark, words, percent):
    texts = made_up_texts()
    documents = spark.createDataFrame([(n, t, "s", 0) for n, t in enumerate(texts)] + [(None, "a b c d", None, 1)], DOCUMENT)
    sets = []
    for text in texts:
        split = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(split[i:i + words]) for i in range(max(1, len(split) - words + 1))} if split else set())
    component = list(range(len(sets)))
    for i, left in enumerate(sets):
        for j in range(i):
            both = len(left & sets[j])
            if both and 100 * both >= percent * (len(left) + len(sets[j]) - both):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    found = {row.doc_id: row for row in join_similar(documents, words, percent).collect()}
    assert found.pop(None).component_id is None
    assert {n: row.component_id for n, row in found.items()} == dict(enumerate(component))
    assert {n: row.n_shingles for n, row in found.items()} == {n: len(s) for n, s in enumerate(sets)}


def test_repeated_passages_stay_once(spark):
    long_line = " ".join(f"passage{n}" for n in range(60))
    short_lines = "\n".join(" ".join(f"line{k}word{n}" for n in range(15)) for k in range(12))
    rows = [(1, f"first own words\n{long_line}\nend one", "a", 0), (2, f"other start\nmore\n{long_line}", "b", 0),
            (3, f"{long_line}\n{long_line}", "b", 0), (4, short_lines, "a", 0), (5, f"new head\n{short_lines}\nnew tail", "a", 0),
            (6, "first own words", "a", 0), (7, None, None, None), (8, "", "a", 0), (None, long_line, "a", 0)]
    found = {row.doc_id: row.text for row in drop_repeated_passages(spark.createDataFrame(rows, DOCUMENT)).collect()}
    assert found[1] == rows[0][1] and found[4] == short_lines and found[6] == "first own words"
    assert found[2] == "other start\nmore" and found[3] == "" and found[7] is None and found[8] == ""
    assert found[None] == long_line
    assert found[5] == "new head\nnew tail"


@pytest.mark.parametrize(("lines", "words"), [(3, 18), (40, 12), (2, 10), (9, 3)])
def test_repeated_passages_of_short_lines_go_whole(spark, lines, words):
    rows = []
    for case in range(20):                                                    # invented passages, each in two documents
        passage = "\n".join(" ".join(f"c{case}l{k}w{n}" for n in range(words)) for k in range(lines))
        rows += [(case, f"head {case}\n{passage}\ntail {case}", "a", 0), (100 + case, f"other {case}\n{passage}\nend {case}", "a", 0)]
    rows.append((200, "\n".join(["the same ten words stand in each line of this"] * 6), "a", 0))
    spaced = rows[0][1].replace("\n", "\n\n")                                  # the same passage with blank lines
    rows.append((201, f"{spaced}\n\n", "a", 0))
    found = {row.doc_id: row.text for row in drop_repeated_passages(spark.createDataFrame(rows, DOCUMENT)).collect()}
    assert found[201] == ""
    assert all(found[case] == rows[2 * case][1] and found[100 + case] == f"other {case}\nend {case}" for case in range(20))
    assert found[200] == "\n".join(["the same ten words stand in each line of this"] * 2)


def test_shards_have_equal_bytes_and_gapless_slots(spark):
    draw = random.Random(1)
    rows = [(n, "x" * draw.randrange(200), "s", 0) for n in range(4000)] + [(n, "hot text" * 20, "s", 0) for n in range(4000, 6000)]
    rows += [(None, None, None, None), (1, "again", "s", 0), (1, "again", "s", 0)]
    found = shard_by_bytes(spark.createDataFrame(rows, DOCUMENT), 7).collect()
    sizes, slots = Counter(), {}
    for row in found:
        sizes[row.shard] += row.size
        slots.setdefault(row.shard, []).append(row.slot)
    assert len(found) == len(rows) and sorted(sizes) == list(range(7))
    assert max(sizes.values()) - min(sizes.values()) <= 0.01 * sum(sizes.values()) / 7 + 400
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shard_by_bytes(spark.createDataFrame([], DOCUMENT), 7).collect() == []


def test_schedule_stays_within_one_block():
    slots = whole_weights({"a": 0.5, "b": 0.3, "c": 0.1999, "d": 0.0001}, 1000)
    given = schedule(slots)
    assert sum(slots.values()) == 1000 and sorted(slot for own in given.values() for slot in own) == list(range(1000))
    for source, own in given.items():
        counts = np.cumsum(np.isin(np.arange(1000), own))
        assert np.abs(counts - slots[source] / 1000 * np.arange(1, 1001)).max() < 1


def test_sources_worth_less_than_a_slot_keep_their_share(spark):
    weights = {"a": 0.5, "b": 0.3, "c": 0.1998, "d": 0.0001, "e": 0.0001}
    assert min(whole_weights(weights, 1000).values()) == 1 and sum(whole_weights(weights, 1000).values()) == 1000
    rows = [(n, "t" * 9, "abcde"[min(n % 50, 4)], 0) for n in range(1000)]
    found = mix_sources(spark.createDataFrame(rows, DOCUMENT), weights, block_bytes=10, cycle=1000).collect()
    slots = {name: sorted(row.mix_slot for row in found if row.source == name) for name in weights}
    assert len({row.mix_slot for row in found}) == len(rows)
    for name, weight in weights.items():
        assert all(abs(slot * weight - n) <= 2 for n, slot in enumerate(slots[name]))
    many = spark.createDataFrame([(n, "t", f"s{n}", 0) for n in range(300)], DOCUMENT)
    assert len({row.mix_slot for row in mix_sources(many, cycle=100).collect()}) == 300


def test_mix_keeps_every_row(spark):
    rows = [(n, "t" * (n % 50), ("a", "b", None)[min(n % 5, 2)], n) for n in range(900)] + [(None, None, "a", 0)]
    documents = spark.createDataFrame(rows, DOCUMENT)
    mixed = mix_sources(documents, {"a": 0.7, None: 0.3}, block_bytes=200)
    assert mixed.columns == ["doc_id", "text", "source", "count", "mix_slot", "mix_place"]
    found = mixed.orderBy("mix_slot", "mix_place").collect()
    assert sorted(map(str, (row[:4] for row in found))) == sorted(map(str, rows))
    assert {row.source for row in found[-5:]} == {"b"}                        # no weight: at the end
    assert mix_sources(spark.createDataFrame([], DOCUMENT)).count() == 0


def test_main_text_of_marked_and_unmarked_pages(spark):
    page = ("<html><head><title>T</title></head><body><header>Site name</header><nav><a href='/x'>Home</a></nav>{0}"
            "<div class='ad'>Buy this now please</div><footer>All rights reserved here</footer></body></html>")
    body = "<h1>A &amp; B</h1><p>First  <b>bold</b>\n text<br>goes on with many words.<script>var a='</p>'</script></p><p>Second.</p>"
    pages = [(1, "u", page.format(f"<article>{body}<div class='comments'>I disagree with that</div></article>"), 0),
             (2, "u", page.format(f"<div>{body}</div>"), 0), (3, None, None, 0), (4, "u", "", 0), (5, "u", "<p>cut of", 0), (6, "u", "<a <b", 0)]
    found = {row.page_id: row.text for row in extract_main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string, text long")).collect()}
    wanted = "A & B\nFirst bold text goes on with many words.\nSecond."
    assert found == {1: wanted, 2: wanted, 3: "", 4: "", 5: "cut of", 6: ""}


def test_main_text_of_pages_with_missing_tags_and_telling_class_names(spark):
    article = "<article><h1>Title here</h1><p>Some words of the article stand here.</p></article>"
    pages = [f"<html><head><title>T</title><body>{article}", f"<body class='single no-sidebar'>{article}</body>",
             f"<div class='has-comments comments-open'>{article}<div class='comments'>I disagree</div></div>",
             f"<div class='widget'>{article}</div>", f"<div><button>Buy{article}</div>", f"<p>x</p><noscript>No script<div>{article}</div>"]
    rows = [(n, "u", page) for n, page in enumerate(pages)] + [(0, "u", pages[0])]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(found) == len(rows)
    assert {row.text for row in found} <= {"Title here\nSome words of the article stand here.", "x\nTitle here\nSome words of the article stand here."}
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


def test_licence_notices_with_errors(spark):
    rows = [(1, "Released under the MIT License.", "", 0), (2, "x Licensed undr the Apache Licence, Version 2.0!", "", 0),
            (3, "cc-by-nc and CC BY NC", "", 0), (4, "released under the main bridge", "", 0), (5, None, None, 0), (6, "", "", 0)]
    found = {row.doc_id: row for row in scan_licences(spark.createDataFrame(rows, DOCUMENT)).collect()}
    assert [(p.label, p.word) for p in found[1].places] == [("mit", 1)] and found[1].n_words == 5
    assert found[2].places == [] and [(n.label, n.first_word, n.last_word, n.errors) for n in found[2].notices] == [("apache-2", 1, 8, 2)]
    assert [p.word for p in found[3].places] == [0, 4]
    assert all(found[n].places == [] and found[n].notices == [] for n in (4, 5, 6))


def test_quality_on_held_out_documents(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    scored = score_quality(documents, fit_quality(documents, labels))
    row = (scored.join(labels, "doc_id").where(held_out(F.col("doc_id")))
           .agg(F.avg(((F.col("score") >= 0.3) == (F.col("quality") == 1)).cast("double")), F.count("*")).first())
    assert row[1] > 50 and row[0] >= 0.95
    odd = spark.createDataFrame([(1, None, None, 0), (2, "", None, 0), (None, "some words", None, 0)], DOCUMENT)
    unfitted = fit_quality(odd, labels.limit(0))
    assert all(0 <= r.score <= 1 for r in score_quality(odd, unfitted).collect())


def test_long_texts_at_exactly_the_limit_are_linked(spark):
    """90,729 shared runs of four words out of 106,740 are 85 in 100, which single precision would miss."""
    shared = [f"w{n}" for n in range(90_732)]
    texts = [" ".join([*shared, *(f"{side}{n}" for n in range(more))]) for side, more in (("a", 8_000), ("b", 8_011))]
    found = join_similar(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 4, 85).collect()
    assert [row.component_id for row in found] == [0, 0]


@pytest.mark.parametrize(("text", "labels"), [
    ("distributed under the MIT Licence", {"mit"}), ("Licensed under the Apahce License, Version 2.0", {"apache-2"}),
    ("available under the Apache Licence, Version 2.0", {"apache-2"}), ("cc bync", set()), ("c by nc", {"cc-by-nc"}),
    ("under the BSD license", set()), ("GNU General Public License version 2", set()), ("Apache License, Version 1.1", set()),
    ("CC BY-ND", set()), ("inc by ncaa", set()), ("mit under the license", set())])
def test_near_forms_of_licence_phrases(text, labels):
    _, places, notices = scan_text(text, PHRASES, NoticeFinder())
    assert places == [] and {notice["label"] for notice in notices} == labels


def test_every_repeated_licence_phrase_is_found_in_a_long_text():
    n, places, notices = scan_text("under the mit license x " * 50_000, PHRASES, NoticeFinder())
    assert n == 250_000 and [place["word"] for place in places] == list(range(0, n, 5))
    assert [(notice["first_word"], notice["last_word"]) for notice in notices] == [(at, at + 3) for at in range(0, n, 5)]


def test_candidate_groups_do_not_chain(spark):
    entries = spark.createDataFrame([(node, entry) for entry in range(50) for node in (entry, entry + 1)], "doc_id long, entry long")
    groups = candidate_groups(entries).groupBy("group").agg(F.sort_array(F.collect_list("doc_id"))).collect()
    assert sorted(map(tuple, groups)) == [(entry, [entry, entry + 1]) for entry in range(50)]


def test_index_entries_and_tokens_move_once_as_plain_rows(spark):
    entries = spark.createDataFrame([(1, 7), (2, 7), (2, 7), (3, 8)], "doc_id long, entry long")
    groups = candidate_groups(entries)
    assert groups._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(entry") == 1
    assert sorted(map(tuple, groups.collect())) == [(1, 1), (1, 2)]
    lists = token_lists(spark.createDataFrame([(1, 5, 2), (1, 5, 2), (1, 6, 3), (2, 5, 2)], "doc_id long, token long, n long"))
    plan = lists._jdf.queryExecution().executedPlan().toString()
    assert plan.index("collect_set") < plan.rindex("collect_set") < plan.index("Exchange")        # lists are made after the move
    assert {row.doc_id: sorted(map(tuple, row.tokens)) for row in lists.collect()} == {1: [(5, 2), (6, 3)], 2: [(5, 2)]}


def test_word_hashes_hold_little_memory_between_blocks():
    blocks = list(utf8_blocks(pa.array(["a word " * 1_000] * 1_000)))
    word_hashes._powers.cache_clear()
    tracemalloc.start()
    for _, offsets, data in blocks:
        word_hashes.hash_words(offsets, data)
    held, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert held < 12 << 20
