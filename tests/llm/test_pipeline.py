"""Every stage of the corpus pipeline on odd rows, an empty table and clashing columns, and the stages one after the other."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(pipeline.STAGES)


def prose(topic: str, sentences: int = 12) -> str:
    """Plain invented sentences that differ by topic and place."""
    return " ".join(f"The {topic} team met near river {n} and wrote a careful report about the {topic} harvest of year {1900 + n}."
                    for n in range(sentences))


def odd_rows() -> list[tuple]:
    """Made-up documents: copies, near copies, a shared passage, nulls in every column, empty, blank and very long texts."""
    shared = " ".join(f"notice{n}" for n in range(70))
    texts = [prose("olive"), prose("olive"), prose("olive").replace("year 1905", "year 1955"), f"{prose('tea')}\n{shared}",
             f"{prose('salt')}\n{shared}", shared, None, "", " \n ", "one", "one", "word " * 200_000]
    rows = [(n, text, "en", "web" if n % 3 else "books", len(text or "")) for n, text in enumerate(texts, 1)]
    return [*rows, (None, "text without an id", None, None, None), (1, prose("olive"), "en", "web", 5)]


@pytest.fixture(scope="module")
def labelled_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize("name", STAGES)
def test_stage_takes_odd_rows_and_clashing_columns(spark, labelled_dir, name):
    clashing = "count long, token string, _source string, mix_slot string, score string, `group` string, entries int"
    documents = spark.createDataFrame([(*row, 1, "t", "s", "m", "q", "g", None) for row in odd_rows()], f"{SCHEMA}, {clashing}")
    found = STAGES[name](spark, documents, labelled_dir)
    rows = found.collect()
    if name == "encode":
        assert len(rows) == len(odd_rows())
    else:
        assert found.columns == pipeline.COLUMNS
        assert {row.doc_id for row in rows} <= {row[0] for row in odd_rows()}


@pytest.mark.parametrize("name", STAGES)
def test_stage_takes_an_empty_table(spark, labelled_dir, name):
    assert STAGES[name](spark, spark.createDataFrame([], SCHEMA), labelled_dir).collect() == []


def test_decisions_of_the_deduplicating_stages(spark, labelled_dir):
    documents = spark.createDataFrame(odd_rows(), SCHEMA)
    cleaned = {row.doc_id: row for row in pipeline.drop_repeated_lines(spark, documents.where("doc_id <> 1"), labelled_dir).collect()}
    assert "notice5" in cleaned[4].text and cleaned[5].text == prose("salt") and cleaned[5].n_chars == len(prose("salt"))
    assert 6 not in cleaned and {7, 8, 9} <= set(cleaned)                 # emptied goes; empty from the start stays
    kept = [row.doc_id for row in pipeline.keep_one_of_similar(spark, documents, labelled_dir).collect()]
    assert 2 not in kept and 3 not in kept and 11 not in kept and {1, 4, 5, 6, 7, 8, 9, 10, 12, None} == set(kept)
    assert len(kept) == len(set(kept))                                       # the repeated row of document 1 goes


def test_texts_that_share_an_id_are_told_apart(spark, labelled_dir):
    texts = [(5, prose("olive")), (7, prose("olive")), (7, prose("salt")), (9, prose("salt")), (9, prose("tea")), (9, prose("tea"))]
    documents = spark.createDataFrame([(n, text, "en", "web", len(text)) for n, text in texts], SCHEMA)
    kept = pipeline.keep_one_of_similar(spark, documents, labelled_dir).collect()
    assert sorted((row.doc_id, row.text) for row in kept) == [(5, prose("olive")), (7, prose("salt")), (9, prose("tea"))]


def test_tokens_keep_the_order_of_the_mix(spark, labelled_dir, scratch_dir):
    draw = random.Random(5)
    rows = [(n, " ".join(str(draw.random()) for _ in range(1 + n)), "en", "web", 0) for n in range(300)]
    mixed = spark.createDataFrame(rows, SCHEMA).repartitionByRange(7, "doc_id").sortWithinPartitions("doc_id")
    mixed.write.parquet(f"{scratch_dir}/mix")                                # later files are larger, so Spark reads them first
    found = pipeline.encode(spark, spark.read.parquet(f"{scratch_dir}/mix"), labelled_dir).collect()
    assert [(row.doc_id, row.position) for row in found] == [(n, n) for n in range(300)]


def test_mix_keeps_all_rows(spark, labelled_dir):
    rows = pipeline.mix(spark, spark.createDataFrame(odd_rows(), SCHEMA), labelled_dir).collect()
    assert sorted(map(str, map(tuple, rows))) == sorted(map(str, odd_rows()))
