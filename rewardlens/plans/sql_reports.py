"""The peak-engagement report as SQL text, run with bound parameters.

The date bounds are passed as named parameters (``:start_date``,
``:end_date``), never pasted into the text, and the tables as DataFrames, so
no value can change the query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rewardlens.operators.engagement import DEFAULT_END, DEFAULT_START

# Busiest Singapore-time (UTC+8) hours per reward campaign.  The local bounds
# are shifted to UTC and tested on the raw column, so the scan can skip row groups.
PEAK_ENGAGEMENT_SPARK_SQL = """
WITH in_range AS (
    SELECT t.reward_campaign_id, t.updated_at + INTERVAL 8 HOURS AS local_time
    FROM {reward_transaction} t
    WHERE t.updated_at BETWEEN CAST(:start_date AS TIMESTAMP_NTZ) - INTERVAL 8 HOURS
                           AND CAST(:end_date AS TIMESTAMP_NTZ) - INTERVAL 8 HOURS
),
per_hour AS (
    SELECT reward_campaign_id,
           CAST(to_date(local_time) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour(local_time), 0, 0) AS time,
           count(*) AS n
    FROM in_range GROUP BY 1, 2
),
named AS (
    SELECT h.reward_campaign_id, c.name AS campaign_name, h.time, sum(h.n) AS no_of_transactions
    FROM per_hour h
    JOIN {reward_campaign} r ON h.reward_campaign_id = r.id
    JOIN {campaign} c ON r.campaign_id = c.id
    GROUP BY 1, 2, 3
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY reward_campaign_id ORDER BY no_of_transactions DESC) AS rk FROM named
)
SELECT campaign_name, CAST(no_of_transactions AS BIGINT) AS no_of_transactions,
       CAST(to_date(time) AS TIMESTAMP_NTZ) AS date, time
FROM ranked WHERE rk = 1
ORDER BY no_of_transactions DESC, campaign_name ASC NULLS LAST, time, date
"""


def run_sql(spark: SparkSession, sql: str, tables: dict[str, DataFrame], args: dict) -> DataFrame:
    """Run ``sql`` with ``{name}`` table slots filled by DataFrames and ``:name`` parameters bound."""
    return spark.sql(sql, args=args, **tables)


def peak_engagement_sql(spark: SparkSession, tx: DataFrame, rc: DataFrame, campaign: DataFrame,
                        start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """The peak-engagement report through SQL with bound date parameters."""
    return run_sql(spark, PEAK_ENGAGEMENT_SPARK_SQL,
                   {"reward_transaction": tx, "reward_campaign": rc, "campaign": campaign},
                   {"start_date": start, "end_date": end})
