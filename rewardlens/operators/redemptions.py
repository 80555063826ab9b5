"""Weekly redemptions with the change from the previous week that had any.

Transactions are counted per reward campaign and UTC week before the join
with the reward campaigns, so the join and the window see one row per
(reward campaign, week).  A window per reward campaign then holds at most one
row per week, however many transactions the campaign has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rewardlens.functions.numeric import rounded_percent_change
from rewardlens.functions.time import trunc_week
from rewardlens.operators.filters import filter_status
from rewardlens.operators.joins import broadcast_if_small


def weekly_counts(tx: DataFrame, rc: DataFrame, status: str = "redeemed") -> DataFrame:
    """Transactions of exactly ``status`` per reward campaign and UTC week.

    The week is the Monday 00:00 on or before ``updated_at``; a NULL time
    forms a NULL week.  Columns: reward_campaign_id, reward_name, week, redeemed.
    """
    per_week = (filter_status(tx, status)
                .groupBy("reward_campaign_id", trunc_week("updated_at").alias("week"))
                .agg(F.count(F.lit(1)).alias("_n")))
    names = broadcast_if_small(rc.select(F.col("id").alias("_rc_id"), "reward_name"))
    return (per_week.join(names, per_week["reward_campaign_id"] == names["_rc_id"], "inner")
            .groupBy("reward_campaign_id", "reward_name", "week")
            .agg(F.sum("_n").cast("long").alias("redeemed")))


def previous_period(df: DataFrame, keys: list[str] | None = None, period: str = "week",
                    value: str = "redeemed") -> DataFrame:
    """Add the previous non-empty period's value and the rounded percentage change.

    Periods are ordered ascending with a NULL period last, so the NULL week
    takes the last real week as its predecessor.  Gaps are not filled.
    ``pct_change`` is exact, rounded half away from zero to 2 decimals, and
    0.00 for the first period.
    """
    keys = keys or ["reward_campaign_id"]
    w = Window.partitionBy(*keys).orderBy(F.col(period).asc_nulls_last())
    prev = F.lag(value).over(w)
    return (df.withColumn("previous_redeemed", prev)
            .withColumn("pct_change",
                        F.coalesce(rounded_percent_change(F.col(value), F.col("previous_redeemed")),
                                   F.lit(0).cast("decimal(20,2)"))))


def weekly_redemptions_by_campaign(tx: DataFrame, rc: DataFrame, status: str = "redeemed") -> DataFrame:
    """The weekly report with its hidden reward_campaign_id kept, for ordering and streaming."""
    weeks = previous_period(weekly_counts(tx, rc, status))
    return weeks.select(
        "reward_campaign_id",
        "reward_name",
        F.col("redeemed").alias("reward_redeemed_count"),
        F.col("pct_change").cast("double").alias("pct_change_prev_week"),
        "week",
    )


def weekly_order() -> list:
    """Report order: reward campaign id, then week with the NULL week last."""
    return [F.col("reward_campaign_id").asc(), F.col("week").asc_nulls_last()]


def weekly_redemptions(tx: DataFrame, rc: DataFrame, status: str = "redeemed") -> DataFrame:
    """Redemptions per reward campaign and UTC week with the change from the previous week.

    Columns: reward_name, reward_redeemed_count, pct_change_prev_week, week,
    ordered by the (not shown) reward campaign id and then week.
    """
    report = weekly_redemptions_by_campaign(tx, rc, status)
    return (report.orderBy(*weekly_order())
            .select("reward_name", "reward_redeemed_count", "pct_change_prev_week", "week"))


_WEEKLY_CTE = """
weekly AS (
    SELECT t.reward_campaign_id, r.reward_name, date_trunc('week', t.updated_at) AS week, count(*) AS n
    FROM reward_transaction t JOIN reward_campaign r ON t.reward_campaign_id = r.id
    WHERE t.status = 'redeemed'
    GROUP BY 1, 2, 3),
lagged AS (
    SELECT *, lag(n) OVER (PARTITION BY reward_campaign_id ORDER BY week ASC NULLS LAST) AS p FROM weekly)
"""

# Reference SQL (DuckDB) for the weekly counts.
WEEKLY_COUNTS_SQL = "WITH " + _WEEKLY_CTE + """
SELECT reward_campaign_id, reward_name, CAST(week AS TIMESTAMP) AS week, CAST(n AS BIGINT) AS redeemed FROM weekly
"""

# Integer form of the half-away-from-zero rounding, so DuckDB's float division plays no part.
_PCT = "CASE WHEN p IS NULL OR p = 0 THEN 0 ELSE sign(n - p) * ((abs(n - p) * 20000 + p) // (2 * p)) END"

PREVIOUS_PERIOD_SQL = "WITH " + _WEEKLY_CTE + f"""
SELECT reward_campaign_id, CAST(week AS TIMESTAMP) AS week, CAST(n AS BIGINT) AS redeemed,
       CAST(p AS BIGINT) AS previous_redeemed, CAST(({_PCT}) AS DECIMAL(20, 2)) / 100 AS pct_change
FROM lagged
"""

WEEKLY_REDEMPTIONS_SQL = "WITH " + _WEEKLY_CTE + f"""
SELECT reward_name, CAST(n AS BIGINT) AS reward_redeemed_count,
       CAST(({_PCT}) AS DOUBLE) / 100 AS pct_change_prev_week, CAST(week AS TIMESTAMP) AS week
FROM lagged
"""

TRUNC_WEEK_SQL = """
SELECT id, updated_at, CAST(date_trunc('week', updated_at) AS TIMESTAMP) AS week FROM reward_transaction
"""

FILTER_STATUS_SQL = "SELECT * FROM reward_transaction WHERE status = 'redeemed'"
