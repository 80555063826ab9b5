"""Transactions counted at every level of the hierarchy in one pass over the facts.

Rows and redemptions add up from level to level; distinct ids do not.  So each
id marks its first hour within its day, its reward campaign, its campaign and
overall; the marks do add up, and all levels follow from the hourly sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rewardlens.functions.time import LOCAL_UTC_OFFSET_HOURS, to_local_time, trunc_day, trunc_hour
from rewardlens.operators.joins import broadcast_if_small

_LEVELS = ["campaign_id", "reward_campaign_id", "date", "time"]
_NAMES = ["all", "campaign", "reward_campaign", "day", "hour"]


def transaction_rollup(tx: DataFrame, rc: DataFrame, campaign: DataFrame, status: str = "redeemed",
                       offset_hours: float = LOCAL_UTC_OFFSET_HOURS) -> DataFrame:
    """Transactions, redemptions and distinct ids overall, per campaign, per reward campaign, and per its local days and hours.

    The rows are those of the hourly counts: with a time, a reward campaign
    and its campaign.  Columns of finer levels are null.
    """
    owned = rc.join(campaign.select(F.col("id").alias("campaign_id")), "campaign_id", "left_semi").select(
        F.col("id").alias("reward_campaign_id"), "campaign_id")
    hour = trunc_hour(to_local_time("updated_at", offset_hours)).alias("time")
    # Repeats of an id within an hour meet here, before rows move to their id.
    per_id = (tx.where(F.col("updated_at").isNotNull()).groupBy("id", "reward_campaign_id", hour)
              .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("status") == status, 1)).alias("redeemed"))
              .join(broadcast_if_small(owned, rc), "reward_campaign_id").withColumn("date", trunc_day("time")))
    # Keys and order together are the same columns at each depth, so one sort serves all.
    marks = [F.row_number().over(Window.partitionBy("id", *_LEVELS[:depth]).orderBy(*_LEVELS[depth:])) == 1 for depth in range(4)]
    marked = per_id.select("*", *[(F.col("id").isNotNull() & mark).cast("long").alias(f"_ids{depth}") for depth, mark in enumerate(marks)],
                           F.col("id").isNotNull().cast("long").alias("_ids4"))
    ids = [f"_ids{depth}" for depth in range(5)]
    hours = marked.groupBy(*_LEVELS).agg(*[F.sum(name).alias(name) for name in ("rows", "redeemed", *ids)])
    levels = hours.rollup(*_LEVELS).agg(F.grouping_id().alias("_g"), *[F.sum(name).alias(name) for name in ("rows", "redeemed", *ids)])
    depth = F.lit(4) - F.length(F.regexp_replace(F.bin("_g"), "0", ""))           # a bit for each column left out
    return levels.where(F.col("rows") > 0).select(
        F.element_at(F.array(*map(F.lit, _NAMES)), depth + 1).alias("level"), *_LEVELS, F.col("rows").alias("no_of_transactions"),
        F.col("redeemed").alias("redemptions"), F.element_at(F.array(*ids), depth + 1).alias("distinct_ids"))


# Reference SQL (DuckDB).
TRANSACTION_ROLLUP_SQL = """
WITH t AS (SELECT t.id, t.status, r.campaign_id, t.reward_campaign_id, date_trunc('day', t.updated_at + INTERVAL 8 HOUR)::TIMESTAMP AS date,
                  date_trunc('hour', t.updated_at + INTERVAL 8 HOUR) AS time
           FROM reward_transaction t
           JOIN reward_campaign r ON r.id = t.reward_campaign_id JOIN campaign c ON c.id = r.campaign_id WHERE t.updated_at IS NOT NULL)
SELECT CASE grouping(campaign_id, reward_campaign_id, date, time) WHEN 15 THEN 'all' WHEN 7 THEN 'campaign' WHEN 3 THEN 'reward_campaign'
            WHEN 1 THEN 'day' ELSE 'hour' END AS level, campaign_id, reward_campaign_id, date, time,
       count(*), count(*) FILTER (status = 'redeemed'), count(DISTINCT id)
FROM t GROUP BY ROLLUP (campaign_id, reward_campaign_id, date, time) HAVING count(*) > 0
"""
