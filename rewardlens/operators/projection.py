"""Selecting, deriving and renaming columns, including display names with spaces."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rewardlens.functions.time import LOCAL_UTC_OFFSET_HOURS, to_local_time, trunc_day, trunc_hour, trunc_week

# Display names of the reward campaign overview.
REWARD_CAMPAIGN_DISPLAY_NAMES = {
    "reward_id": "Reward Id",
    "reward_name": "Reward Name",
    "campaign_id": "Campaign Id",
    "last_update": "Last Update",
    "has_update": "Has Update",
}


def project_alias(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Select ``columns`` (output name -> expression), in order."""
    return df.select([expr.alias(name) for name, expr in columns.items()])


def to_display_names(df: DataFrame, names: dict[str, str]) -> DataFrame:
    """Rename columns to their display names (which may contain spaces)."""
    return df.select([F.col(f"`{c}`").alias(names.get(c, c)) for c in df.columns])


def from_display_names(df: DataFrame, names: dict[str, str]) -> DataFrame:
    """Undo ``to_display_names``."""
    back = {v: k for k, v in names.items()}
    return df.select([F.col(f"`{c}`").alias(back.get(c, c)) for c in df.columns])


def reward_campaign_overview(rc: DataFrame) -> DataFrame:
    """reward_id, reward_name, campaign_id, last_update and has_update of each reward campaign."""
    return project_alias(rc, {
        "reward_id": F.col("id"),
        "reward_name": F.col("reward_name"),
        "campaign_id": F.col("campaign_id"),
        "last_update": F.col("updated_at"),
        "has_update": F.col("updated_at").isNotNull(),
    })


def local_times(tx: DataFrame, offset_hours: float = LOCAL_UTC_OFFSET_HOURS) -> DataFrame:
    """Transactions with a time: id, updated_at and its local time, local day and local hour."""
    local = to_local_time("updated_at", offset_hours)
    return (tx.where(F.col("updated_at").isNotNull())
            .select("id", "updated_at", local.alias("local_time"))
            .withColumn("local_day", trunc_day("local_time"))
            .withColumn("local_hour", trunc_hour("local_time")))


def weeks(tx: DataFrame) -> DataFrame:
    """Every transaction: id, updated_at and the Monday starting its UTC week."""
    return tx.select("id", "updated_at", trunc_week("updated_at").alias("week"))


PROJECT_ALIAS_SQL = """
SELECT id AS reward_id, reward_name, campaign_id, updated_at AS last_update,
       updated_at IS NOT NULL AS has_update
FROM reward_campaign
"""

TO_LOCAL_TIME_SQL = """
SELECT id, updated_at, updated_at + INTERVAL 8 HOUR AS local_time,
       CAST(date_trunc('day', updated_at + INTERVAL 8 HOUR) AS TIMESTAMP) AS local_day,
       date_trunc('hour', updated_at + INTERVAL 8 HOUR) AS local_hour
FROM reward_transaction WHERE updated_at IS NOT NULL
"""

FILTER_LOCAL_RANGE_SQL = """
SELECT id, status, updated_at, reward_campaign_id, updated_at + INTERVAL 8 HOUR AS local_time
FROM reward_transaction
WHERE updated_at + INTERVAL 8 HOUR BETWEEN TIMESTAMP '2019-08-01 00:00:00' AND TIMESTAMP '2019-08-30 00:00:00'
"""
