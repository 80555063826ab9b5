"""Which campaign view accounts for each reward: the user's latest earlier view of a campaign mapped to it.

An as-of join without pairs of views and rewards.  Each reward is repeated for
the campaigns mapped to it and put in order with the views of that user and
campaign; the latest view so far is then a running maximum.  An account with
very many requests is cut into days: the maximum runs inside a day, and a second
window over one row for each day carries it on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rewardlens.operators.joins import broadcast_if_small
from rewardlens.operators.sessions import (
    _LOG_CTE, GAP_SECONDS, REWARD_METHOD, VIEW_METHOD, event_order, mapping_pairs, sequence_events, with_entity,
)

_KEYS = ["user_id", "_campaign"]


def latest_before(events: DataFrame, keys: list[str], order: str, value: str, part: str) -> DataFrame:
    """Add ``_latest``: the ``value`` with the greatest ``order`` before each row among the rows with the same ``keys``.

    ``value`` is null or a struct that begins with the row's ``order``;
    ``part`` cuts each key's rows into consecutive parts, in order.
    """
    within = Window.partitionBy(*keys, part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    carried = (events.groupBy(*keys, part).agg(F.max(value).alias("_top"))
               .select(*keys, part, F.max("_top").over(across).alias("_carried")))
    return (events.withColumn("_inside", F.max(value).over(within)).join(carried, [*keys, part])
            .withColumn("_latest", F.coalesce("_inside", "_carried")).drop("_inside", "_carried"))


def attribute_views(log: DataFrame, mapping: DataFrame, gap_seconds: float = GAP_SECONDS) -> DataFrame:
    """One row for each reward issued to a known user, with the view that accounts for it.

    Columns: id, user_id, reward_id, issued_at, view_id, campaign_id,
    viewed_at and same_session.  The view's columns are null, and same_session
    false, where the user viewed no mapped campaign before.  Requests are
    ordered by time (none last), then id; ids match the mapping as exact text;
    repeated mapping pairs count once.
    """
    events = with_entity(sequence_events(log, gap_seconds)).where(F.col("entity_id").isNotNull()).select(
        "id", "user_id", "timestamp", "session_id", "http_method", "entity_id", event_order().alias("_order"),
        F.to_date("timestamp").alias("_day"))
    rewards = events.where(F.col("http_method") == REWARD_METHOD)
    pairs = broadcast_if_small(mapping_pairs(mapping), mapping)
    asked = rewards.join(pairs, F.col("entity_id").cast("string") == F.col("reward_id")).select(
        "user_id", F.col("campaign_id").alias("_campaign"), "_order", "_day", F.col("id").alias("_reward"), F.lit(None).alias("_view"))
    views = events.where(F.col("http_method") == VIEW_METHOD).select(
        "user_id", F.col("entity_id").cast("string").alias("_campaign"), "_order", "_day", F.lit(None).cast("long").alias("_reward"),
        F.struct("_order", "entity_id", "session_id").alias("_view"))
    last_day = F.coalesce("_day", F.lit("9999-12-31").cast("date"))               # requests without a time come last
    latest = latest_before(views.unionByName(asked).withColumn("_day", last_day), _KEYS, "_order", "_view", "_day")
    found = latest.where(F.col("_reward").isNotNull()).groupBy("_reward").agg(F.max("_latest").alias("v"))
    return rewards.join(found, F.col("id") == F.col("_reward"), "left").select(
        "id", "user_id", F.col("entity_id").alias("reward_id"), F.col("timestamp").alias("issued_at"),
        F.col("v._order.id").alias("view_id"), F.col("v.entity_id").alias("campaign_id"), F.col("v._order.ts").alias("viewed_at"),
        F.coalesce(F.col("v.session_id") == F.col("session_id"), F.lit(False)).alias("same_session"))


# Reference SQL (DuckDB): every earlier mapped view of each reward, the last of them kept.
ATTRIBUTE_VIEWS_SQL = "WITH " + _LOG_CTE + """,
placed AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY timestamp ASC NULLS LAST, id) AS place FROM ev WHERE eid IS NOT NULL),
r AS (SELECT * FROM placed WHERE http_method = 'POST'),
v AS (SELECT r.id AS reward, arg_max(w, w.place) AS w FROM r JOIN placed w ON w.user_id = r.user_id AND w.place < r.place AND w.http_method = 'GET'
      WHERE EXISTS (SELECT 1 FROM reward_campaign_relationship m
                    WHERE m.campaign_id = CAST(w.eid AS VARCHAR) AND m.reward_id = CAST(r.eid AS VARCHAR)) GROUP BY 1)
SELECT r.id, r.user_id, r.eid AS reward_id, r.timestamp AS issued_at, w.id AS view_id, w.eid AS campaign_id, w.timestamp AS viewed_at,
       coalesce(w.session_id = r.session_id, false) AS same_session
FROM r LEFT JOIN v ON v.reward = r.id
"""
