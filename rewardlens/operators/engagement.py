"""Peak engagement: the busiest local calendar hours of each reward campaign.

Transactions are counted per reward campaign and local hour *before* the
dimension joins, so the joins see one row per group instead of one per
transaction.  Nearly every hour can be a group of its own, so the number of tasks
grows with the transactions and a task's memory does not.  A reward campaign is
spread by weeks: a large one takes many tasks, and hours of one week meet in a
task, which cuts them to the busiest early.  The dimension has one row per
(reward campaign, campaign name) and carries how often each occurs, which keeps
the result exact even if a dimension key were repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rewardlens.functions.time import LOCAL_UTC_OFFSET_HOURS, to_local_time, trunc_day, trunc_hour, trunc_week
from rewardlens.operators.filters import filter_local_range
from rewardlens.operators.joins import broadcast_if_small

DEFAULT_START = "2019-08-01"
DEFAULT_END = "2019-08-30"
TASK_ROWS = 500_000     # transactions counted by one task, on average


def campaign_names(rc: DataFrame, campaign: DataFrame) -> DataFrame:
    """reward campaign id -> campaign name, for reward campaigns whose campaign exists."""
    c = campaign.select(F.col("id").alias("_c_id"), F.col("name").alias("campaign_name"))
    return (rc.select(F.col("id").alias("_rc_id"), F.col("campaign_id").alias("_rc_campaign"))
            .join(c, F.col("_rc_campaign") == F.col("_c_id"), "inner")
            .select("_rc_id", "campaign_name"))


def _count_hours(tx_local: DataFrame, rc: DataFrame, campaign: DataFrame, local_col: str, rows: int) -> DataFrame:
    tasks = max(rows // TASK_ROWS, tx_local.sparkSession.sparkContext.defaultParallelism)
    per_hour = (tx_local.where(F.col(local_col).isNotNull())
                .select("reward_campaign_id", trunc_hour(local_col).alias("time"), trunc_week(local_col).alias("_week"))
                .repartition(tasks, "reward_campaign_id", "_week")
                .groupBy("reward_campaign_id", "_week", "time").agg(F.count(F.lit(1)).alias("_n")))
    # A repeated name counts its transactions again; so every hour has one row a name, and needs no second grouping.
    names = campaign_names(rc, campaign).groupBy("_rc_id", "campaign_name").agg(F.count(F.lit(1)).alias("_times"))
    names = broadcast_if_small(names, rc)
    return (per_hour.join(names, per_hour["reward_campaign_id"] == names["_rc_id"], "inner")
            .withColumn("no_of_transactions", F.col("_n") * F.col("_times"))
            .select("reward_campaign_id", "campaign_name", trunc_day("time").alias("date"), "time",
                    "no_of_transactions"))


def hourly_counts(tx: DataFrame, rc: DataFrame, campaign: DataFrame,
                  offset_hours: float = LOCAL_UTC_OFFSET_HOURS) -> DataFrame:
    """Transactions per reward campaign and local calendar hour, over the whole history.

    Any status counts; rows without a time, or without a reward campaign
    and campaign, drop out.  Columns: reward_campaign_id, campaign_name,
    date (local midnight), time (local hour start), no_of_transactions.
    """
    local = tx.select("reward_campaign_id", to_local_time("updated_at", offset_hours).alias("_local"))
    return _count_hours(local, rc, campaign, "_local", tx.count())


def group_max(df: DataFrame, keys: list[str] | None = None, value: str = "no_of_transactions",
              alias: str = "max_transactions") -> DataFrame:
    """The largest ``value`` of each group."""
    keys = keys or ["reward_campaign_id"]
    return df.groupBy(*keys).agg(F.max(value).alias(alias))


def keep_group_max(df: DataFrame, keys: list[str] | None = None,
                   value: str = "no_of_transactions") -> DataFrame:
    """Every row whose ``value`` ties the largest of its group; all ties survive.

    Written as ``rank() == 1`` so Spark can cut each group to its top rows
    before the shuffle (WindowGroupLimit) and reads the counts only once.
    """
    keys = keys or ["reward_campaign_id"]
    w = Window.partitionBy(*keys).orderBy(F.col(value).desc())
    return df.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")


def busiest_hours(tx: DataFrame, rc: DataFrame, campaign: DataFrame, start: str = DEFAULT_START,
                  end: str = DEFAULT_END, offset_hours: float = LOCAL_UTC_OFFSET_HOURS) -> DataFrame:
    """Busiest hours with the reward campaign id kept, for the range [start, end] in local time."""
    in_range = filter_local_range(tx.select("reward_campaign_id", "updated_at"), start, end,
                                  ts="updated_at", offset_hours=offset_hours, local_col="_local")
    return keep_group_max(_count_hours(in_range, rc, campaign, "_local", tx.count()))


def sort_peaks(report: DataFrame) -> list:
    """Report order: busiest first, then campaign name (NULL last), time and date."""
    return [F.col("no_of_transactions").desc(), F.col("campaign_name").asc_nulls_last(),
            F.col("time").asc(), F.col("date").asc()]


def peak_engagement(tx: DataFrame, rc: DataFrame, campaign: DataFrame, start: str = DEFAULT_START,
                    end: str = DEFAULT_END, offset_hours: float = LOCAL_UTC_OFFSET_HOURS) -> DataFrame:
    """For each reward campaign, its local calendar hours with the most transactions.

    Bounds are inclusive local timestamps (a date means its midnight).  The
    reward campaign is not output, so equal rows can occur and are kept.
    Columns: campaign_name, no_of_transactions, date, time; busiest first.
    """
    peaks = busiest_hours(tx, rc, campaign, start, end, offset_hours)
    return (peaks.select("campaign_name", "no_of_transactions", "date", "time")
            .orderBy(*sort_peaks(peaks)))


_HOURLY_CTE = """
hourly AS (
    SELECT t.reward_campaign_id, c.name AS campaign_name,
           date_trunc('hour', t.updated_at + INTERVAL 8 HOUR) AS time, count(*) AS n
    FROM reward_transaction t
    JOIN reward_campaign r ON t.reward_campaign_id = r.id
    JOIN campaign c ON r.campaign_id = c.id
    WHERE t.updated_at IS NOT NULL {range}
    GROUP BY 1, 2, 3)
"""

# Reference SQL (DuckDB) for the whole-history hourly counts.
HOURLY_COUNTS_SQL = "WITH " + _HOURLY_CTE.format(range="") + """
SELECT reward_campaign_id, campaign_name, CAST(date_trunc('day', time) AS TIMESTAMP) AS date,
       time, CAST(n AS BIGINT) AS no_of_transactions
FROM hourly
"""

GROUP_MAX_SQL = "WITH " + _HOURLY_CTE.format(range="") + """
SELECT reward_campaign_id, CAST(max(n) AS BIGINT) AS max_transactions FROM hourly GROUP BY 1
"""

KEEP_GROUP_MAX_SQL = "WITH " + _HOURLY_CTE.format(range="") + """,
best AS (SELECT reward_campaign_id, max(n) AS m FROM hourly GROUP BY 1)
SELECT h.reward_campaign_id, h.campaign_name, CAST(date_trunc('day', h.time) AS TIMESTAMP) AS date,
       h.time, CAST(h.n AS BIGINT) AS no_of_transactions
FROM hourly h JOIN best b ON h.reward_campaign_id = b.reward_campaign_id AND h.n = b.m
"""

_PEAK_TEMPLATE = "WITH " + _HOURLY_CTE.format(
    range="AND t.updated_at + INTERVAL 8 HOUR BETWEEN TIMESTAMP '{start} 00:00:00' AND TIMESTAMP '{end} 00:00:00'"
) + """,
best AS (SELECT reward_campaign_id, max(n) AS m FROM hourly GROUP BY 1)
SELECT h.campaign_name, CAST(h.n AS BIGINT) AS no_of_transactions,
       CAST(date_trunc('day', h.time) AS TIMESTAMP) AS date, h.time
FROM hourly h JOIN best b ON h.reward_campaign_id = b.reward_campaign_id AND h.n = b.m
"""

# Reference SQL (DuckDB) for the busiest hours in the default and the parameter-test ranges.
PEAK_ENGAGEMENT_SQL = _PEAK_TEMPLATE.format(start=DEFAULT_START, end=DEFAULT_END)
PEAK_ENGAGEMENT_AUG_5_TO_20_SQL = _PEAK_TEMPLATE.format(start="2019-08-05", end="2019-08-20")
