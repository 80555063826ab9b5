"""User sessions over the request log.

A user's requests are ordered by time (NULL times last) and then id.  A
request starts a session when it is the user's first, when the previous
request has no time, or when it comes more than ``gap_seconds`` after the
previous one.  Sessions are numbered 1, 2, 3, ... per user.

Skew: one account may hold a large share of all requests, so no step puts a
whole user into one task.  Each user's requests are cut into fixed time
buckets (``bucket_seconds``); the order, previous time and session breaks are
computed inside each (user, bucket), and a per-user window over the bucket
summaries - one row per non-empty bucket, bounded by the covered time span,
not by traffic - supplies the previous bucket's last time and the number of
sessions started before each bucket.  The result equals one ordered pass per
user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rewardlens.functions.text import path_entity_id
from rewardlens.functions.time import epoch_micros, micros_between, seconds_between
from rewardlens.operators.filters import drop_null_users
from rewardlens.operators.joins import broadcast_if_small
from rewardlens.session import materialize

GAP_SECONDS = 300
BUCKET_SECONDS = 900
VIEW_METHOD = "GET"
REWARD_METHOD = "POST"

# Bucket of requests without a time: sorts after every real bucket.
_NULL_BUCKET = 2**63 - 1


def event_order(ts: str = "timestamp", id_col: str = "id") -> Column:
    """A comparable key for event order: time ascending with NULL last, then id."""
    return F.struct(F.col(ts).isNull().alias("late"), F.col(ts).alias("ts"), F.col(id_col).alias("id"))


def _ordered_in_buckets(log: DataFrame, gap_us: int, bucket_us: int) -> DataFrame:
    """Known users' requests ordered inside (user, time bucket), with the breaks found there.

    Adds _b (bucket), _rn (position in the bucket), _lprev (previous time in
    the bucket), _ib (a break before this request, inside the bucket) and
    _irun (breaks in the bucket so far).  One shuffle, on (user_id, _b).
    """
    ev = drop_null_users(log).withColumn(
        "_b", F.coalesce(F.floor(epoch_micros("timestamp") / F.lit(bucket_us)).cast("long"),
                         F.lit(_NULL_BUCKET).cast("long")))
    in_bucket = Window.partitionBy("user_id", "_b").orderBy(F.col("timestamp").asc_nulls_last(),
                                                            F.col("id").asc())
    ev = (ev.withColumn("_rn", F.row_number().over(in_bucket))
          .withColumn("_lprev", F.lag("timestamp").over(in_bucket)))
    # In the NULL bucket every later request follows one without a time, so each starts a session.
    ev = ev.withColumn("_ib", (F.col("_rn") > 1) & (
        F.col("timestamp").isNull() | (micros_between("_lprev", "timestamp") > F.lit(gap_us))))
    return ev.withColumn("_irun", F.sum(F.col("_ib").cast("long")).over(
        in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)))


def _bucket_starts(stats: DataFrame, gap_us: int) -> DataFrame:
    """Per (user, bucket): whether its first request starts a session and the sessions before it.

    ``stats`` holds user_id, _b, _first, _last (bucket time bounds) and
    _inner (breaks inside the bucket); one row per non-empty bucket, so the
    per-user window here is bounded by the covered time span.
    """
    per_user = Window.partitionBy("user_id").orderBy("_b")
    stats = stats.withColumn("_prev_last", F.lag("_last").over(per_user))
    first_breaks = F.when(F.col("_b") == F.lit(_NULL_BUCKET), F.col("_prev_last").isNull()).otherwise(
        F.col("_prev_last").isNull() | (micros_between("_prev_last", "_first") > F.lit(gap_us)))
    return (stats.withColumn("_fb", first_breaks)
            .withColumn("_nb", F.col("_fb").cast("long") + F.col("_inner"))
            .withColumn("_off", F.coalesce(F.sum("_nb").over(
                per_user.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0).cast("long")))
            .select("user_id", "_b", "_fb", "_off", "_prev_last"))


def _gap_us(gap_seconds: float) -> int:
    return int(round(gap_seconds * 1_000_000))


def sequence_events(log: DataFrame, gap_seconds: float = GAP_SECONDS,
                    bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Requests of known users with their place in the user's session sequence.

    Adds prev_timestamp (the user's previous request time), gap_seconds,
    is_boundary (starts a session) and session_id to the log columns.
    Rows without a user are dropped.
    """
    gap_us = _gap_us(gap_seconds)
    ev = _ordered_in_buckets(log, gap_us, int(bucket_seconds) * 1_000_000)
    stats = ev.groupBy("user_id", "_b").agg(
        F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"),
        F.max("_irun").alias("_inner"))
    joined = ev.join(_bucket_starts(stats, gap_us), ["user_id", "_b"], "inner")
    first = F.col("_rn") == 1
    prev_ts = F.when(first, F.col("_prev_last")).otherwise(F.col("_lprev"))
    return (joined
            .withColumn("prev_timestamp", prev_ts)
            .withColumn("gap_seconds", seconds_between("prev_timestamp", "timestamp"))
            .withColumn("is_boundary", F.when(first, F.col("_fb")).otherwise(F.col("_ib")))
            .withColumn("session_id", (F.col("_off") + F.col("_fb").cast("long") + F.col("_irun")).cast("long"))
            .drop("_b", "_rn", "_lprev", "_ib", "_irun", "_fb", "_off", "_prev_last"))


def _session_fragments(log: DataFrame, gap_seconds: float, bucket_seconds: int) -> DataFrame:
    """Runs of requests between breaks inside a (user, bucket), with the number of the session each belongs to.

    The log is read and shuffled once: requests are ordered inside (user,
    bucket) and collapsed there into fragments without another shuffle.  The
    fragments feed two branches (bucket summaries and sessions), so they are
    checkpointed once rather than recomputed from the log for each.
    """
    gap_us = _gap_us(gap_seconds)
    named = with_entity(log).select("id", "user_id", "timestamp", "http_method", "entity_id")     # ids move, not paths
    ev = _ordered_in_buckets(named, gap_us, int(bucket_seconds) * 1_000_000)
    key = F.col("_rn")                # the bucket is the same for all requests of a fragment, and kept once
    frags = ev.groupBy("user_id", "_b", "_irun").agg(
        F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"), F.count(F.lit(1)).alias("_n"),
        _ordered_ids(VIEW_METHOD, key).alias("_fv"), _ordered_ids(REWARD_METHOD, key).alias("_fr"))
    frags = materialize(frags)
    stats = frags.groupBy("user_id", "_b").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.max("_irun").alias("_inner"))
    return (frags.join(_bucket_starts(stats, gap_us).drop("_prev_last"), ["user_id", "_b"], "inner")
            .withColumn("session_id", (F.col("_off") + F.col("_fb").cast("long") + F.col("_irun")).cast("long")))


def session_table(log: DataFrame, gap_seconds: float = GAP_SECONDS,
                  bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """One row per session: user_id, session_id, session_start, session_end, events, _views, _rewards.

    ``_views`` and ``_rewards`` are the session's GET and POST ids as
    (order key, id) structs in event order.  Only fragment rows, about one per
    session, cross the network after the first shuffle.  All columns are taken
    from one list of a session's fragments, so that branches which need
    different columns of the sessions still share that shuffle.
    """
    frags = _session_fragments(log, gap_seconds, bucket_seconds).where(F.col("session_id").isNotNull())
    parts = F.sort_array(F.collect_list(F.struct("_b", "_irun", "_first", "_last", "_n", "_fv", "_fr")))

    def in_order(name: str) -> Column:
        # (bucket, position in bucket) is the event order: buckets follow time, NULL bucket last.
        return F.flatten(F.transform("_parts", lambda p: F.transform(p[name], lambda x: F.struct(
            F.struct(p["_b"].alias("_b"), x["k"].alias("_rn")).alias("k"), x["e"].alias("e")))))

    return (frags.groupBy("user_id", "session_id").agg(parts.alias("_parts"))
            .select("user_id", "session_id",
                    F.array_min(F.transform("_parts", lambda p: p["_first"])).alias("session_start"),
                    F.array_max(F.transform("_parts", lambda p: p["_last"])).alias("session_end"),
                    F.aggregate("_parts", F.lit(0).cast("long"), lambda total, p: total + p["_n"]).alias("events"),
                    in_order("_fv").alias("_views"), in_order("_fr").alias("_rewards")))


def previous_event_time(log: DataFrame) -> DataFrame:
    """For each request of a known user, the time of that user's previous request."""
    return sequence_events(log).select("id", "user_id", "timestamp", "prev_timestamp")


def session_boundary(log: DataFrame, gap_seconds: float = GAP_SECONDS) -> DataFrame:
    """For each request of a known user: the gap to the previous request and whether it starts a session."""
    return sequence_events(log, gap_seconds).select("id", "user_id", "gap_seconds", "is_boundary")


def sessionize(log: DataFrame, gap_seconds: float = GAP_SECONDS) -> DataFrame:
    """Each request of a known user with its session number."""
    return sequence_events(log, gap_seconds).select("id", "user_id", "timestamp", "session_id")


def with_entity(events: DataFrame) -> DataFrame:
    """Add ``entity_id``: the campaign a GET views or the reward a POST issues, else NULL."""
    method = F.col("http_method")
    return events.withColumn("entity_id", F.when(method.isin(VIEW_METHOD, REWARD_METHOD),
                                                 path_entity_id("http_path")))


def _ordered_ids(method: str, key: Column | None = None) -> Column:
    """Sorted (order key, id) structs of the group's ``method`` requests that name an id."""
    hit = (F.col("http_method") == F.lit(method)) & F.col("entity_id").isNotNull()
    key = event_order() if key is None else key
    return F.sort_array(F.collect_list(F.when(hit, F.struct(key.alias("k"), F.col("entity_id").alias("e")))))


def session_lists(log: DataFrame, gap_seconds: float = GAP_SECONDS) -> DataFrame:
    """One row per session: bounds, request count and the viewed and issued id lists.

    Lists keep event order (time, NULL last, then id) and repeats, and are
    empty rather than NULL.  The struct lists ``_views`` and ``_rewards`` are
    kept for attribution.
    """
    return (session_table(log, gap_seconds)
            .withColumn("campaigns", F.transform("_views", lambda x: x["e"]))
            .withColumn("rewards_issued", F.transform("_rewards", lambda x: x["e"])))


def session_bounds(log: DataFrame, gap_seconds: float = GAP_SECONDS) -> DataFrame:
    """First and last request time and request count of every session."""
    return (_session_fragments(log, gap_seconds, BUCKET_SECONDS).groupBy("user_id", "session_id")
            .agg(F.min("_first").alias("session_start"), F.max("_last").alias("session_end"),
                 F.sum("_n").cast("long").alias("events")))


def session_campaigns(log: DataFrame, gap_seconds: float = GAP_SECONDS) -> DataFrame:
    """The campaigns viewed (GET) in each session, in event order with repeats."""
    return session_lists(log, gap_seconds).select("user_id", "session_id", "campaigns")


def session_rewards(log: DataFrame, gap_seconds: float = GAP_SECONDS) -> DataFrame:
    """The rewards issued (POST) in each session, in event order with repeats."""
    return session_lists(log, gap_seconds).select("user_id", "session_id", "rewards_issued")


def user_event_order() -> list[Column]:
    """The order sessionizing reads requests in: user (code points), time with NULL last, id."""
    return [F.col("user_id").asc(), F.col("timestamp").asc_nulls_last(), F.col("id").asc()]


def mapping_pairs(mapping: DataFrame) -> DataFrame:
    """Distinct (campaign_id, reward_id) text pairs of the mapping; NULLs never match."""
    return (mapping.where(F.col("campaign_id").isNotNull() & F.col("reward_id").isNotNull())
            .select("campaign_id", "reward_id").dropDuplicates())


def attributed_keys(ev: DataFrame, mapping: DataFrame, keys: list[str], ordered: bool = False) -> DataFrame:
    """Keys of the groups in which a viewed campaign maps to an issued reward.

    ``ev`` holds ``keys``, http_method, a non-NULL entity_id and ``_k`` (the
    event order key).  Ids compare as exact decimal text with the mapping.
    Issued rewards are joined to the mapping by reward id, giving candidate
    campaigns; a group qualifies when it viewed a candidate (``ordered``:
    before the reward).  Linear in the events: no view-reward pairs are
    formed, and the mapping is joined on its own key.
    """
    rewards = ev.where(F.col("http_method") == F.lit(REWARD_METHOD)).select(
        *keys, F.col("entity_id").cast("string").alias("_r"), F.col("_k").alias("_rk"))
    pairs = broadcast_if_small(mapping_pairs(mapping), mapping)
    candidates = (rewards.join(pairs, rewards["_r"] == pairs["reward_id"], "inner")
                  .select(*keys, F.col("campaign_id").alias("_c"), "_rk"))
    views = ev.where(F.col("http_method") == F.lit(VIEW_METHOD)).select(
        *[F.col(k).alias(f"_v_{k}") for k in keys],
        F.col("entity_id").cast("string").alias("_vc"), F.col("_k").alias("_vk"))
    vkeys = [f"_v_{k}" for k in keys]
    if ordered:
        views = views.groupBy(*vkeys, "_vc").agg(F.min("_vk").alias("_vk"))
    else:
        views = views.select(*vkeys, "_vc").dropDuplicates()
    cond = candidates["_c"] == views["_vc"]
    for k in keys:
        cond = cond & (candidates[k] == views[f"_v_{k}"])
    if ordered:
        cond = cond & (views["_vk"] < candidates["_rk"])
    return candidates.join(views, cond, "left_semi").select(*keys).dropDuplicates()


def list_entries(sessions_df: DataFrame, keys: list[str], views: str = "_views",
                 rewards: str = "_rewards") -> DataFrame:
    """Events back out of sorted (order key, id) lists: keys, http_method, entity_id, _k.

    Both lists are exploded in one pass over the sessions.
    """
    def tagged(col: str, method: str) -> Column:
        return F.transform(col, lambda x: F.struct(F.lit(method).alias("m"), x["e"].alias("e"), x["k"].alias("k")))
    return (sessions_df.select(*keys, F.explode(F.concat(tagged(views, VIEW_METHOD),
                                                        tagged(rewards, REWARD_METHOD))).alias("_x"))
            .select(*keys, F.col("_x.m").alias("http_method"), F.col("_x.e").alias("entity_id"),
                    F.col("_x.k").alias("_k")))


def number_by_time(df: DataFrame, key: str = "user_id", ts: str = "session_start",
                   name: str = "session_id", bucket_seconds: int = 86_400) -> DataFrame:
    """Number each key's rows 1, 2, 3, ... by ``ts`` (non-NULL, distinct within a key).

    Like ``sequence_events``, rows are numbered inside (key, time bucket) and
    shifted by the count of the key's earlier buckets, so a key with very
    many rows is still spread over many tasks.
    """
    bucket_us = int(bucket_seconds) * 1_000_000
    b = F.floor(epoch_micros(ts) / F.lit(bucket_us)).cast("long")
    keyed = df.withColumn("_nb", b)
    local = keyed.withColumn("_nl", F.row_number().over(Window.partitionBy(key, "_nb").orderBy(ts)))
    sizes = keyed.groupBy(key, "_nb").agg(F.count(F.lit(1)).alias("_nn"))
    offsets = sizes.select(key, "_nb", F.coalesce(F.sum("_nn").over(
        Window.partitionBy(key).orderBy("_nb").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_no"))
    return (local.join(offsets, [key, "_nb"])
            .withColumn(name, (F.col("_no") + F.col("_nl")).cast("long"))
            .drop("_nb", "_nl", "_no"))


def flag_sessions(sessions: DataFrame, keys: DataFrame,
                  flag: str = "reward_driven_by_campaign_view") -> DataFrame:
    """Add a boolean ``flag``: whether the session is among ``keys``."""
    marked = keys.withColumn("_hit", F.lit(True))
    return (sessions.join(marked, ["user_id", "session_id"], "left")
            .withColumn(flag, F.coalesce(F.col("_hit"), F.lit(False))).drop("_hit"))


REPORT_COLUMNS = ["user_id", "session_id", "session_start", "session_end", "campaigns", "rewards_issued",
                  "reward_driven_by_campaign_view"]


class UnusablePaths(ValueError):
    """View or reward requests name no id, and the report was asked to be strict."""


def session_report_unordered(log: DataFrame, mapping: DataFrame, gap_seconds: float = GAP_SECONDS,
                             ordered: bool = False, strict: bool = False) -> DataFrame:
    """The session report without the final sort.

    A GET or POST whose path names no usable id joins no list.  With
    ``strict`` such a request fails the report instead (``UnusablePaths``),
    after a check that stops at the first one found.
    """
    if strict:
        from rewardlens.operators.quality import check_log_paths
        bad = check_log_paths(drop_null_users(log)).limit(5).collect()
        if bad:
            raise UnusablePaths(f"requests without a usable id, e.g. {[tuple(r) for r in bad]}")
    lists = session_lists(log, gap_seconds)
    keys = ["user_id", "session_id"]
    hits = attributed_keys(list_entries(lists, keys), mapping, keys, ordered)
    return flag_sessions(lists, hits).select(*REPORT_COLUMNS)


def session_report(log: DataFrame, mapping: DataFrame, gap_seconds: float = GAP_SECONDS,
                   ordered: bool = False, strict: bool = False) -> DataFrame:
    """Per user session: bounds, campaigns viewed, rewards issued and the attribution flag.

    ``ordered=False`` flags a session when any viewed campaign maps to any
    issued reward; ``ordered=True`` only when the reward comes after such a
    view.  Rows are sorted by user and session.
    """
    return session_report_unordered(log, mapping, gap_seconds, ordered, strict).orderBy("user_id", "session_id")


def attribute_rewards(log: DataFrame, mapping: DataFrame, ordered: bool = False) -> DataFrame:
    """Every session with its attribution flag only: user_id, session_id, flag."""
    report = session_report_unordered(log, mapping, ordered=ordered)
    return report.select("user_id", "session_id", "reward_driven_by_campaign_view")


def attributed_sessions(report: DataFrame) -> DataFrame:
    """Sessions whose flag is true."""
    return report.where(F.col("reward_driven_by_campaign_view"))


def campaign_reward_lists(mapping: DataFrame) -> DataFrame:
    """The reward ids mapped to each campaign id (exact text), in mapping id order.

    NULL campaign ids are left out and NULL reward ids are left out of the
    lists; repeated pairs are kept.  A campaign's list holds its own
    mapping rows only, so its size is that of the campaign's mapping.
    """
    entry = F.when(F.col("reward_id").isNotNull(), F.struct(F.col("id").alias("i"), F.col("reward_id").alias("r")))
    return (mapping.where(F.col("campaign_id").isNotNull())
            .groupBy("campaign_id")
            .agg(F.sort_array(F.collect_list(entry)).alias("_l"))
            .select("campaign_id", F.transform("_l", lambda x: x["r"]).alias("reward_ids")))


# ---- reference SQL (DuckDB), written as one ordered pass per user ---------

_SEQUENCE_CTE = """
ordered AS (
    SELECT *, lag(timestamp) OVER w AS prev_timestamp, row_number() OVER w AS rn
    FROM {events} WHERE user_id IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY timestamp ASC NULLS LAST, id)),
marked AS (
    SELECT *, (epoch_us(timestamp) - epoch_us(prev_timestamp)) / 1e6 AS gap_seconds,
           (rn = 1 OR prev_timestamp IS NULL
            OR coalesce(epoch_us(timestamp) - epoch_us(prev_timestamp) > 300000000, false)) AS is_boundary
    FROM ordered),
seq AS (
    SELECT *, sum(CAST(is_boundary AS BIGINT)) OVER (PARTITION BY user_id
               ORDER BY timestamp ASC NULLS LAST, id ROWS UNBOUNDED PRECEDING) AS session_id
    FROM marked),
ev AS (
    SELECT *, CASE WHEN http_method IN ('GET', 'POST') AND regexp_full_match(string_split(http_path, '/')[3], '[0-9]+')
                   THEN TRY_CAST(string_split(http_path, '/')[3] AS BIGINT) END AS eid
    FROM seq),
lists AS (
    SELECT user_id, CAST(session_id AS BIGINT) AS session_id, min(timestamp) AS session_start,
           max(timestamp) AS session_end, count(*) AS events,
           coalesce(list(eid ORDER BY timestamp ASC NULLS LAST, id)
                    FILTER (WHERE http_method = 'GET' AND eid IS NOT NULL), []) AS campaigns,
           coalesce(list(eid ORDER BY timestamp ASC NULLS LAST, id)
                    FILTER (WHERE http_method = 'POST' AND eid IS NOT NULL), []) AS rewards_issued
    FROM ev GROUP BY 1, 2),
pairs AS (
    SELECT v.user_id, v.session_id,
           ((v.timestamp IS NOT NULL AND r.timestamp IS NULL) OR v.timestamp < r.timestamp
            OR (v.timestamp = r.timestamp AND v.id < r.id)
            OR (v.timestamp IS NULL AND r.timestamp IS NULL AND v.id < r.id)) AS view_first
    FROM ev v
    JOIN ev r ON v.user_id = r.user_id AND v.session_id = r.session_id
    JOIN reward_campaign_relationship m
      ON m.campaign_id = CAST(v.eid AS VARCHAR) AND m.reward_id = CAST(r.eid AS VARCHAR)
    WHERE v.http_method = 'GET' AND r.http_method = 'POST'),
flags AS (
    SELECT user_id, session_id, true AS any_order, bool_or(view_first) AS ordered FROM pairs GROUP BY 1, 2)
"""

_LOG_CTE = _SEQUENCE_CTE.format(events="http_log")

PREVIOUS_EVENT_TIME_SQL = "WITH " + _LOG_CTE + "SELECT id, user_id, timestamp, prev_timestamp FROM seq"

SESSION_BOUNDARY_SQL = ("WITH " + _LOG_CTE
                        + "SELECT id, user_id, CAST(gap_seconds AS DOUBLE) AS gap_seconds, is_boundary FROM seq")

SESSIONIZE_SQL = ("WITH " + _LOG_CTE
                  + "SELECT id, user_id, timestamp, CAST(session_id AS BIGINT) AS session_id FROM seq")

SESSION_BOUNDS_SQL = ("WITH " + _LOG_CTE
                      + "SELECT user_id, session_id, session_start, session_end, events FROM lists")

SESSION_CAMPAIGNS_SQL = "WITH " + _LOG_CTE + "SELECT user_id, session_id, campaigns FROM lists"

SESSION_REWARDS_SQL = "WITH " + _LOG_CTE + "SELECT user_id, session_id, rewards_issued FROM lists"

_REPORT_SELECT = """
SELECT l.user_id, l.session_id, l.session_start, l.session_end, l.campaigns, l.rewards_issued,
       coalesce(f.{flag}, false) AS reward_driven_by_campaign_view
FROM lists l LEFT JOIN flags f ON l.user_id = f.user_id AND l.session_id = f.session_id
"""


def session_report_sql(events: str = "http_log", ordered: bool = False) -> str:
    """Reference SQL (DuckDB) of the session report over the relation ``events``."""
    return ("WITH " + _SEQUENCE_CTE.format(events=events)
            + _REPORT_SELECT.format(flag="ordered" if ordered else "any_order"))


SESSION_REPORT_SQL = session_report_sql()
SESSION_REPORT_ORDERED_SQL = session_report_sql(ordered=True)

# The session report with its lists as JSON text.
SESSION_REPORT_JSON_SQL = """
SELECT user_id, session_id, session_start, session_end,
       '[' || array_to_string(campaigns, ', ') || ']' AS campaigns,
       '[' || array_to_string(rewards_issued, ', ') || ']' AS rewards_issued,
       reward_driven_by_campaign_view
FROM (""" + SESSION_REPORT_SQL + ")"
ATTRIBUTED_SESSIONS_SQL = ("SELECT * FROM (" + SESSION_REPORT_SQL + ") WHERE reward_driven_by_campaign_view")

ATTRIBUTE_REWARDS_SQL = ("SELECT user_id, session_id, reward_driven_by_campaign_view FROM ("
                         + SESSION_REPORT_SQL + ")")
ATTRIBUTE_REWARDS_ORDERED_SQL = ("SELECT user_id, session_id, reward_driven_by_campaign_view FROM ("
                                 + SESSION_REPORT_ORDERED_SQL + ")")

CAMPAIGN_REWARD_LISTS_SQL = """
SELECT campaign_id, coalesce(list(reward_id ORDER BY id) FILTER (WHERE reward_id IS NOT NULL), []) AS reward_ids
FROM reward_campaign_relationship WHERE campaign_id IS NOT NULL GROUP BY 1
"""

DROP_NULL_USERS_SQL = "SELECT * FROM http_log WHERE user_id IS NOT NULL"
FILTER_METHOD_SQL = "SELECT * FROM http_log WHERE http_method = 'GET'"

PATH_ENTITY_ID_SQL = """
SELECT id, CASE WHEN http_method = 'GET' THEN 'campaign' ELSE 'reward' END AS kind,
       string_split(http_path, '/')[3] AS segment,
       CASE WHEN regexp_full_match(string_split(http_path, '/')[3], '[0-9]+')
            THEN TRY_CAST(string_split(http_path, '/')[3] AS BIGINT) END AS entity_id
FROM http_log WHERE http_method IN ('GET', 'POST')
"""
