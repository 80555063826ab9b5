"""Physical plans: pushdown, per-group top-k, one scan of the log, no Python in the hot path."""

from __future__ import annotations

import pytest

from rewardlens.operators import engagement, sessions
from rewardlens.plans import jobs
from rewardlens.sources import tables


def peaks(spark, data_dir):
    source = tables.read_sources(spark, data_dir)
    return engagement.peak_engagement(source["reward_transaction"], source["reward_campaign"], source["campaign"])


def final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.mark.parametrize("job", [
    jobs.peak_engagement_job, jobs.weekly_redemptions_job, jobs.session_report_job,
    jobs.session_report_ordered_job, jobs.sessionize_job, jobs.check_foreign_key_job,
    jobs.session_report_all_logs_job, jobs.search_report_job,
])
def test_no_python_workers(spark, small_dir, job):
    plan = final_plan(job(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_local_range_reaches_the_scan(spark, small_dir):
    plan = formatted(peaks(spark, small_dir))
    assert "GreaterThanOrEqual(updated_at,2019-07-31T16:00)" in plan
    assert "LessThanOrEqual(updated_at,2019-08-29T16:00)" in plan
    assert "ReadSchema: struct<updated_at:timestamp_ntz,reward_campaign_id:bigint>" in plan


def test_busiest_hours_cut_before_the_shuffle(spark, small_dir):
    plan = final_plan(peaks(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_session_report_reads_the_log_once(spark, small_dir):
    plan = final_plan(sessions.session_report(
        tables.scan_http_log_table(spark, f"{small_dir}/http_log.parquet"),
        tables.scan_mapping_exact(spark, f"{small_dir}/reward_campaign_relationship.parquet")))
    assert plan.count("http_log.parquet") == 0  # the log is read once, before the fragment checkpoint
    assert plan.count("reward_campaign_relationship.parquet") == 1


def test_session_report_moves_its_sessions_once(spark, small_dir):
    plan = final_plan(sessions.session_report_unordered(
        tables.scan_http_log_table(spark, f"{small_dir}/http_log.parquet"),
        tables.scan_mapping_exact(spark, f"{small_dir}/reward_campaign_relationship.parquet")))
    assert plan.count("partial_collect_list(") == 1            # rows, views and rewards come from the same shuffle


def test_foreign_key_check_does_not_shuffle_transactions(spark, small_dir):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")      # every table counts as too large to broadcast unasked
    try:
        plan = final_plan(jobs.check_foreign_key_job(spark, small_dir))
    finally:
        spark.conf.set(key, before)
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
