"""Dimension joins of the transaction side.

Dimensions are broadcast only behind a size check: ``broadcast_if_small``
counts the table that bounds the dimension (a Parquet count reads only
file footers) and marks the dimension for broadcast when it has at most
``BROADCAST_MAX_ROWS`` rows.  Beyond that Spark plans the join itself: a
broadcast under ``spark.sql.autoBroadcastJoinThreshold`` as measured by AQE,
otherwise a sort-merge join with skew splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Largest dimension broadcast on the row-count check (about 300 bytes a row at most).
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(dim: DataFrame, bound: DataFrame | None = None,
                       max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``dim`` hinted for broadcast if ``bound`` (at least as many rows as ``dim``) is small enough."""
    rows = (dim if bound is None else bound).count()
    return F.broadcast(dim) if rows <= max_rows else dim


def join_reward_campaign(tx: DataFrame, rc: DataFrame) -> DataFrame:
    """Transactions with the reward_name and campaign_id of their reward campaign (inner)."""
    dim = broadcast_if_small(rc.select(F.col("id").alias("_rc_id"), "reward_name", "campaign_id"), rc)
    return (tx.join(dim, tx["reward_campaign_id"] == dim["_rc_id"], "inner").drop("_rc_id"))


def join_campaign(rc: DataFrame, campaign: DataFrame) -> DataFrame:
    """Reward campaigns with their campaign's name and status (inner)."""
    dim = campaign.select(F.col("id").alias("_c_id"), F.col("name").alias("campaign_name"),
                          F.col("status").alias("campaign_status"))
    return (rc.join(dim, rc["campaign_id"] == dim["_c_id"], "inner")
            .select("id", "reward_name", "campaign_id", "campaign_name", "campaign_status"))


JOIN_REWARD_CAMPAIGN_SQL = """
SELECT t.id, t.status, t.updated_at, t.reward_campaign_id, r.reward_name, r.campaign_id
FROM reward_transaction t JOIN reward_campaign r ON t.reward_campaign_id = r.id
"""

JOIN_CAMPAIGN_SQL = """
SELECT r.id, r.reward_name, r.campaign_id, c.name AS campaign_name, c.status AS campaign_status
FROM reward_campaign r JOIN campaign c ON r.campaign_id = c.id
"""
