"""Declared schemas and constraints of the five stored tables and the reports.

Spark's file tables do not enforce keys, NOT NULL or length limits.  Columns
declared NOT NULL here refuse nulls when ``sources.store`` writes a table; the
other constraints are kept as data and checked by ``operators.quality``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DoubleType, LongType, StringType, StructField, StructType,
    TimestampNTZType,
)

CAMPAIGN = StructType([
    StructField("id", LongType(), False),
    StructField("name", StringType(), True),
    StructField("status", StringType(), True),
])

REWARD_CAMPAIGN = StructType([
    StructField("id", LongType(), False),
    StructField("reward_name", StringType(), True),
    StructField("updated_at", TimestampNTZType(), True),
    StructField("campaign_id", LongType(), True),
])

REWARD_TRANSACTION = StructType([
    StructField("id", LongType(), False),
    StructField("status", StringType(), True),
    StructField("updated_at", TimestampNTZType(), True),
    StructField("reward_campaign_id", LongType(), True),
])

# Transaction states as delivered, one row per delivery of a state.
REWARD_TRANSACTION_ARRIVAL = StructType([
    StructField("arrival_id", LongType(), False),
    StructField("delivered_at", TimestampNTZType(), True),
    *REWARD_TRANSACTION.fields,
])

HTTP_LOG = StructType([
    StructField("id", LongType(), False),
    StructField("timestamp", TimestampNTZType(), True),
    StructField("http_method", StringType(), True),
    StructField("http_path", StringType(), True),
    StructField("user_id", StringType(), True),
])

CAMPAIGN_REWARD = StructType([
    StructField("id", LongType(), False),
    StructField("campaign_id", StringType(), True),
    StructField("reward_id", StringType(), True),
])

# The mapping file holds only the two id columns; row ids are given at load.
CAMPAIGN_REWARD_FILE = StructType([
    StructField("campaign_id", StringType(), True),
    StructField("reward_id", StringType(), True),
])

HTTP_LOG_LINES = StructType([
    StructField("line_id", LongType(), False),
    StructField("file_name", StringType(), True),
    StructField("line", StringType(), True),
])

# The five stored tables in load order: parents before children.
TABLES: dict[str, StructType] = {
    "campaign": CAMPAIGN,
    "reward_campaign": REWARD_CAMPAIGN,
    "reward_transaction": REWARD_TRANSACTION,
    "http_log": HTTP_LOG,
    "reward_campaign_relationship": CAMPAIGN_REWARD,
}

PRIMARY_KEYS: dict[str, list[str]] = {
    "campaign": ["id"],
    "reward_campaign": ["id"],
    "reward_transaction": ["id"],
    "http_log": ["id"],
    "reward_campaign_relationship": ["id", "campaign_id", "reward_id"],
}

# Columns that must hold a value (the key columns are stored NOT NULL).
REQUIRED: dict[str, list[str]] = {
    "campaign": ["name", "status"],
    "reward_campaign": ["reward_name", "campaign_id"],
    "reward_transaction": ["status", "reward_campaign_id"],
    "http_log": ["http_method", "http_path"],
    "reward_campaign_relationship": ["campaign_id", "reward_id"],
}

# Longest allowed text, in characters.
MAX_LENGTH: dict[str, dict[str, int]] = {
    "campaign": {"name": 255, "status": 255},
    "reward_campaign": {"reward_name": 255},
    "reward_transaction": {"status": 255},
    "http_log": {"http_method": 10, "user_id": 50},
    "reward_campaign_relationship": {"campaign_id": 50, "reward_id": 50},
}

# child table -> [(child column, parent table, parent column)]
FOREIGN_KEYS: dict[str, list[tuple[str, str, str]]] = {
    "reward_campaign": [("campaign_id", "campaign", "id")],
    "reward_transaction": [("reward_campaign_id", "reward_campaign", "id")],
}


def dependents(table: str) -> list[str]:
    """The table and every table that depends on it through foreign keys, parents first."""
    found = [table]
    for name in TABLES:
        for _, parent, _ in FOREIGN_KEYS.get(name, []):
            if parent in found and name not in found:
                found.append(name)
    return found


PEAK_REPORT = StructType([
    StructField("campaign_name", StringType(), True),
    StructField("no_of_transactions", LongType(), False),
    StructField("date", TimestampNTZType(), True),
    StructField("time", TimestampNTZType(), True),
])

WEEKLY_REPORT = StructType([
    StructField("reward_name", StringType(), True),
    StructField("reward_redeemed_count", LongType(), False),
    StructField("pct_change_prev_week", DoubleType(), True),
    StructField("week", TimestampNTZType(), True),
])

SESSION_REPORT = StructType([
    StructField("user_id", StringType(), False),
    StructField("session_id", LongType(), False),
    StructField("session_start", TimestampNTZType(), True),
    StructField("session_end", TimestampNTZType(), True),
    StructField("campaigns", ArrayType(LongType(), False), False),
    StructField("rewards_issued", ArrayType(LongType(), False), False),
    StructField("reward_driven_by_campaign_view", BooleanType(), False),
])

# Names the stored weekly report uses for its columns.
WEEKLY_DISPLAY_NAMES = {
    "reward_name": "Reward Name",
    "reward_redeemed_count": "Reward Redeemed Count",
    "pct_change_prev_week": "Percentage Difference as per Previous Week",
    "week": "Week",
}

# Stored report table names.
PEAK_REPORT_TABLE = "sql_task_a_result"
WEEKLY_REPORT_TABLE = "sql_task_b_result"
SESSION_REPORT_TABLE = "http_log_analyze_task_result"
