"""Validation rules, stored tables, loads and round trips through files."""

from __future__ import annotations

import os

import pytest

from tests.fixtures import edge, frame, rows, ts

from rewardlens import schemas
from rewardlens.operators import quality
from rewardlens.plans.ingest import QUARANTINE_TABLE, ingest_log_lines
from rewardlens.sources.store import (
    TableStore, create_tables, reload_table, stored_schema_rows,
)


def summary_of(tables):
    return {(r["table_name"], r["rule"]): r["violations"] for r in quality.violation_summary(tables).collect()}


def test_clean_edge_tables_break_no_rule(spark):
    s = summary_of(edge(spark))
    assert len(s) == 20 and not any(s.values())


def test_each_bad_row_is_reported(spark):
    t = edge(spark)
    t["campaign"] = t["campaign"].unionByName(frame(spark, [(1, None, "x" * 256)], schemas.CAMPAIGN))
    t["http_log"] = t["http_log"].unionByName(
        frame(spark, [(99, ts("2019-08-26 10:00:00"), "GETGETGETGE", "/x", "1")], schemas.HTTP_LOG))
    t["reward_transaction"] = t["reward_transaction"].unionByName(
        frame(spark, [(50, "redeemed", None, 99)], schemas.REWARD_TRANSACTION))
    s = summary_of(t)
    assert s[("campaign", "primary_key")] == 2
    assert s[("campaign", "not_null")] == 1
    assert s[("campaign", "max_length")] == 1
    assert s[("http_log", "max_length")] == 1
    assert s[("reward_transaction", "foreign_key")] == 1
    assert sum(s.values()) == 6
    assert rows(quality.check_not_null(t)) == [("campaign", "name", 1)]
    assert rows(quality.check_max_length(t)) == sorted(
        [("campaign", "status", 1, 256), ("http_log", "http_method", 99, 11)], key=repr)
    assert rows(quality.check_foreign_key(t)) == [("reward_transaction", 50, 99)]
    assert rows(quality.check_primary_key(t["campaign"], ["id"])) == [(1, 2)]


def test_check_log_paths(spark):
    t = edge(spark)
    bad = frame(spark, [(20, None, "GET", "/health", "1"), (21, None, "POST", "/rewards/r1", "1"),
                        (22, None, "HEAD", "/health", "1"), (23, None, "GET", "/campaigns/7?a=1", "1")],
                schemas.HTTP_LOG)
    got = rows(quality.check_log_paths(t["http_log"].unionByName(bad)))
    assert got == [(20, "GET", "/health"), (21, "POST", "/rewards/r1"), (23, "GET", "/campaigns/7?a=1")]


def test_reload_twice_gives_the_same_table(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    src = edge(spark)["campaign"]
    reload_table(store, "campaign", src)
    reload_table(store, "campaign", src)
    assert rows(store.read("campaign")) == rows(src)
    assert store.read("campaign").schema.simpleString() == "struct<id:bigint,name:string,status:string>"


def test_uncommitted_write_is_invisible(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    reload_table(store, "campaign", edge(spark)["campaign"])
    # A generation folder without a committed base segment, as a stopped write leaves it.
    os.makedirs(os.path.join(scratch_dir, "campaign", "g000000000009", "sbase"))
    assert store.read("campaign").count() == 3


def test_create_tables_only_creates_missing(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    reload_table(store, "campaign", edge(spark)["campaign"])
    assert create_tables(store) == ["reward_campaign", "reward_transaction", "http_log",
                                    "reward_campaign_relationship"]
    assert create_tables(store) == []
    assert store.read("campaign").count() == 3
    schema = {(r[0], r[2]): (r[3], r[4]) for r in stored_schema_rows(store)}
    assert schema[("http_log", "id")] == ("bigint", False)
    assert schema[("reward_campaign", "updated_at")] == ("timestamp_ntz", True)


def test_ingest_appends_each_line_once(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    lines = frame(spark, [
        (101, "http_log_20190826.txt", "2019-08-26T10:00:00 GET /campaigns/1 0009"),
        (102, "http_log_20190826.txt", "   "),
        (103, "http_log_20190826.txt", "# junk line"),
        (104, "http_log_20190826.txt", "2019-08-26T10:01:00Z POST /rewards/5"),
        (105, "http_log_20190826.txt", "2019-08-26T10:01:00 POST /rewards/5 1 extra"),
        (106, "http_log_20190826.txt", "2019-08-26T10:02:00 GETGETGETGE /campaigns/1 9"),
    ], schemas.HTTP_LOG_LINES)
    assert ingest_log_lines(store, lines, "http_log_20190826.txt")
    assert not ingest_log_lines(store, lines, "http_log_20190826.txt")
    assert rows(store.read("http_log")) == [
        (101, ts("2019-08-26 10:00:00"), "GET", "/campaigns/1", "9"),
        (104, ts("2019-08-26 10:01:00"), "POST", "/rewards/5", None),
        (106, ts("2019-08-26 10:02:00"), "GETGETGETGE", "/campaigns/1", "9"),
    ]
    assert sorted(r["line_id"] for r in store.read(QUARANTINE_TABLE, schema=None).collect()) == [103, 105]
    assert rows(store.read("http_log_length_violations", schema=None)) == [("http_log", "http_method", 106, 11)]
    # The same delivery with more lines adds exactly those.
    longer = lines.union(frame(spark, [(108, "http_log_20190826.txt", "2019-08-26T10:09:00 GET /campaigns/1 9")], schemas.HTTP_LOG_LINES))
    assert ingest_log_lines(store, longer, "http_log_20190826.txt")
    assert sorted(r["id"] for r in store.read("http_log").collect()) == [101, 104, 106, 108]
    # A second delivery that repeats a stored line adds only the new one.
    more = frame(spark, [(104, "b.txt", "2019-08-26T10:01:00Z POST /rewards/5"),
                         (107, "b.txt", "2019-08-26T10:03:00 GET /campaigns/2 9")], schemas.HTTP_LOG_LINES)
    assert ingest_log_lines(store, more, "b.txt")
    assert sorted(r["id"] for r in store.read("http_log").collect()) == [101, 104, 106, 107, 108]


def test_store_keeps_two_generations_of_its_own(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    src = edge(spark)["campaign"]
    for _ in range(5):
        reload_table(store, "campaign", src)
    kept = sorted(os.listdir(os.path.join(scratch_dir, "campaign")))
    assert kept == ["g000000000004", "g000000000005"]
    assert rows(store.read("campaign")) == rows(src)
    # Generations written by another run are left alone.
    other = TableStore(spark, scratch_dir)
    reload_table(other, "campaign", src)
    reload_table(other, "campaign", src)
    reload_table(other, "campaign", src)
    assert sorted(os.listdir(os.path.join(scratch_dir, "campaign")))[:2] == ["g000000000004", "g000000000005"]


def test_jdbc_options_slice_the_key_and_keep_the_table():
    from rewardlens.sources.jdbc import jdbc_read_options, jdbc_write_options
    # Made-up connection settings; nothing connects.
    read = jdbc_read_options("jdbc:postgresql://db/loyalty", "http_log", "id", 1, 400000, 16, {"user": "u"})
    assert read["partitionColumn"] == "id" and read["numPartitions"] == "16" and read["upperBound"] == "400000"
    assert jdbc_read_options("jdbc:x", "t", "id", 5, 5, 1)["upperBound"] == "6"
    write = jdbc_write_options("jdbc:postgresql://db/loyalty", "campaign", cascade=True)
    assert write["truncate"] == "true" and write["cascadeTruncate"] == "true"


def test_append_after_a_stopped_attempt_writes_once(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    reload_table(store, "campaign", edge(spark)["campaign"])
    gen = sorted(os.listdir(os.path.join(scratch_dir, "campaign")))[-1]
    # A segment folder without _SUCCESS, as a write stopped midway leaves it.
    stopped = os.path.join(scratch_dir, "campaign", gen, "sday1")
    os.makedirs(stopped)
    with open(os.path.join(stopped, "part-00000.parquet"), "wb") as fh:
        fh.write(b"not a finished file")
    assert store.read("campaign").count() == 3
    extra = frame(spark, [(4, "Delta", "active")], schemas.CAMPAIGN)
    assert store.append("campaign", extra, "day1")
    assert not store.append("campaign", extra, "day1")
    assert sorted(r["id"] for r in store.read("campaign").collect()) == [1, 2, 3, 4]
    assert "sday1~1" in os.listdir(os.path.join(scratch_dir, "campaign", gen))


def test_stored_tables_refuse_null_ids(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    src = edge(spark)
    create_tables(store)
    assert create_tables(store) == []
    reload_table(store, "campaign", src["campaign"])
    without_id = spark.createDataFrame([(None, "No id", "active")], "id long, name string, status string")
    for write in (lambda: reload_table(store, "campaign", without_id), lambda: store.append("campaign", without_id, "late"),
                  lambda: store.replace_together({"reward_campaign": src["reward_campaign"], "campaign": without_id})):
        with pytest.raises(Exception, match="null in the NOT NULL column id"):
            write()
    assert rows(store.read("campaign")) == rows(src["campaign"]) and store.read("reward_campaign").count() == 0
    assert [f.name for f in TableStore(spark, scratch_dir).schema("campaign").fields if not f.nullable] == ["id"]
    assert store.append("campaign", spark.createDataFrame([(9, None, None)], schemas.CAMPAIGN), "late")
