"""A heavy account or a flagship reward campaign is spread over many tasks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rewardlens import schemas
from rewardlens.operators import browse, sessions
from rewardlens.operators.quality import orphan_rows
from rewardlens.sources.log_lines import assign_row_ids


@pytest.fixture()
def no_coalescing(spark):
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    yield spark
    spark.conf.set(key, before)


def heavy_log(spark, n=20000):
    """Made-up log: 90% of the requests come from one account, one every 20 s over about 4 days."""
    base = dt.datetime(2019, 8, 1)
    rows = [(i, base + dt.timedelta(seconds=20 * i), "GET", "/campaigns/1", "heavy" if i % 10 else f"u{i}")
            for i in range(n)]
    return spark.createDataFrame(rows, schemas.HTTP_LOG)


def test_heavy_account_is_ordered_in_many_tasks(no_coalescing):
    log = heavy_log(no_coalescing)
    ordered = sessions._ordered_in_buckets(log, 300_000_000, 900_000_000)
    parts = (ordered.where(F.col("user_id") == "heavy")
             .select(F.spark_partition_id().alias("p")).distinct().count())
    assert parts >= 6  # of 8 shuffle partitions; one task per user would give 1


def test_heavy_account_sessions_are_exact(no_coalescing):
    log = heavy_log(no_coalescing, 5000)
    got = sessions.sessionize(log).where("user_id = 'heavy'").select("session_id").distinct().count()
    assert got == 1  # requests 20-40 s apart never break the session
    report = sessions.session_report_unordered(log, no_coalescing.createDataFrame([], schemas.CAMPAIGN_REWARD))
    heavy = report.where("user_id = 'heavy'").first()
    assert len(heavy["campaigns"]) == 4500


def test_flagship_key_is_not_shuffled_row_by_row(no_coalescing):
    child = no_coalescing.range(0, 50000).select(
        F.col("id"), F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 100).alias("parent"))
    parent = no_coalescing.range(0, 90).select(F.col("id").alias("pid"))
    no_coalescing.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")      # as if both sides were large
    try:
        orphans = orphan_rows(child, "parent", parent, "pid")
        plan = orphans._jdf.queryExecution().executedPlan().toString()
    finally:
        no_coalescing.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert orphans.count() == child.where("parent >= 90").count()
    assert "Exchange hashpartitioning(parent" not in plan


def test_one_huge_line_id_leaves_numbering_spread(no_coalescing):
    lines = no_coalescing.range(0, 20000).select(
        F.when(F.col("id") == 19999, F.lit(1 << 60)).otherwise(F.col("id")).alias("line_id"), F.lit("f").alias("file_name"), F.lit("a b").alias("line"))
    numbered = assign_row_ids(lines)
    assert numbered.where("row_id = 20000").first()["line_id"] == 1 << 60
    assert numbered.where("line_id < 19999 AND row_id <> line_id + 1").count() == 0
    assert numbered.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 10000


def test_deep_page_is_numbered_across_tasks(no_coalescing):
    report = no_coalescing.range(0, 40000).select((F.lit(40000) - F.col("id")).alias("n"))
    page = browse.page_report(report, [F.col("n").asc()], page=3000, size=10)
    assert sorted((r["position"], r["n"]) for r in page.collect()) == [(n, n) for n in range(30001, 30011)]
    assert "GlobalLimit" not in page._jdf.queryExecution().optimizedPlan().toString()     # which one task would hold
