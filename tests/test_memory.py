"""Steps that hold rows in memory do so once, however many results they give."""

from __future__ import annotations

import re

import pytest

from rewardlens import schemas
from rewardlens.operators import engagement, sessions
from rewardlens.operators.behaviour import redemption_latency
from rewardlens.operators.engagement import hourly_counts
from rewardlens.operators.rollup import transaction_rollup


@pytest.fixture
def tables(spark):
    tx = spark.sql("""SELECT * FROM VALUES (1L, 'issued', TIMESTAMP_NTZ '2019-08-01 00:10:00', 7L),
                      (1L, 'redeemed', TIMESTAMP_NTZ '2019-08-01 00:40:00', 7L), (2L, 'issued', TIMESTAMP_NTZ '2019-08-02 05:00:00', 7L)
                      AS t(id, status, updated_at, reward_campaign_id)""")
    rc = spark.createDataFrame([(7, "mug", 3)], "id long, reward_name string, campaign_id long")
    campaign = spark.createDataFrame([(3, "summer", "on"), (3, "summer", "off"), (3, None, "on")], "id long, name string, status string")
    return tx, rc, campaign


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hours_are_grouped_once_and_repeated_names_still_count(tables):
    counts = hourly_counts(*tables)
    assert not re.search(r"Aggregate\(keys=\[[^\]]*campaign_name[^\]]*time", plan_of(counts))
    found = sorted((r.campaign_name or "", r.time.hour, r.no_of_transactions) for r in counts.collect())
    assert found == [("", 8, 2), ("", 13, 1), ("summer", 8, 4), ("summer", 13, 2)]


def counted_in_tasks(df) -> list[int]:
    return [int(n) for n in re.findall(r"hashpartitioning\(reward_campaign_id#\d+L?, _week#\d+, (\d+)\)", plan_of(df))]


@pytest.fixture
def month(spark, tables, monkeypatch):
    """Two transactions in one hour of each of 30 days, counted by tasks of two."""
    monkeypatch.setattr(engagement, "TASK_ROWS", 2)
    tx = spark.range(60).selectExpr("id", "'issued' AS status", "7L + id div 60 AS reward_campaign_id",
                                    "TIMESTAMP_NTZ '2019-08-01 00:10:00' + make_dt_interval(CAST(id % 30 AS INT)) AS updated_at")
    return hourly_counts(tx, tables[1], tables[2].limit(1))


def test_busiest_hours_take_more_tasks_for_more_transactions(month):
    busiest = engagement.keep_group_max(month)
    assert counted_in_tasks(busiest) == [30]
    assert sorted((r.time.day, r.no_of_transactions) for r in busiest.collect()) == [(day, 2) for day in range(1, 31)]


def test_largest_count_takes_more_tasks_for_more_transactions(month):
    largest = engagement.group_max(month)
    assert counted_in_tasks(largest) == [30]
    assert [tuple(r) for r in largest.collect()] == [(7, 2)]


def test_rollup_sorts_once_for_all_levels(tables):
    assert len(re.findall(r"Sort \[id#", plan_of(transaction_rollup(*tables)))) == 1


def test_latency_does_not_group_sorted_transactions_again(tables):
    latency = redemption_latency(*tables[:2])
    assert not re.search(r"Aggregate\(keys=\[id#", plan_of(latency))
    assert [(r.redemptions, r.median_seconds) for r in latency.collect()] == [(1, 1800.0)]


def test_session_report_moves_ids_and_not_paths(spark, monkeypatch):
    log = spark.sql("""SELECT * FROM VALUES (1L, TIMESTAMP_NTZ '2019-08-01 00:10:00', 'GET', '/campaigns/7', 'u1'),
                       (2L, TIMESTAMP_NTZ '2019-08-01 00:11:00', 'POST', '/rewards/9', 'u1')
                       AS t(id, timestamp, http_method, http_path, user_id)""")
    stored = []
    monkeypatch.setattr(sessions, "materialize", lambda df: stored.append(df) or df)
    report = sessions.session_report_unordered(log.repartition(2), spark.createDataFrame([], schemas.CAMPAIGN_REWARD)).collect()
    assert [(r.campaigns, r.rewards_issued) for r in report] == [([7], [9])]
    assert "http_path" not in plan_of(stored[0]).split("Exchange hashpartitioning(user_id")[0]
