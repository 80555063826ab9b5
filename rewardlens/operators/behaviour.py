"""How users and deliveries behave over time: redemption latency, conversion, retention and lateness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rewardlens.functions.text import path_entity_id
from rewardlens.functions.time import to_local_time, trunc_day, trunc_week
from rewardlens.operators.joins import broadcast_if_small
from rewardlens.session import materialize


def _seconds(start: str, end: str) -> Column:
    """Seconds with fractions from ``start`` to ``end``."""
    micros = [F.unix_micros(F.col(c).cast("timestamp")) for c in (start, end)]
    return (micros[1] - micros[0]) / F.lit(1e6)


def redemption_latency(tx: DataFrame, rc: DataFrame) -> DataFrame:
    """Per reward campaign, how long transactions that were first issued took to be redeemed."""
    keys = ["id", "reward_campaign_id"]
    in_time = Window.partitionBy(*keys).orderBy("updated_at")
    whole = in_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    timed = (tx.where(F.col("updated_at").isNotNull()).select(*keys, "status", "updated_at")
             .withColumn("_first", F.min("updated_at").over(whole)).withColumn("_place", F.row_number().over(in_time)))
    at_first = F.col("updated_at") == F.col("_first")
    # The rows lie sorted by transaction, so its first row can take the result without grouping them in memory again.
    latency = (timed.withColumn("_issued", F.bool_or(at_first & (F.col("status") == "issued")).over(whole))
               .withColumn("_redeemed", F.min(F.when(~at_first & (F.col("status") == "redeemed"), F.col("updated_at"))).over(whole))
               .where("_place = 1 AND _issued AND _redeemed IS NOT NULL")
               .select("reward_campaign_id", _seconds("_first", "_redeemed").alias("_s")))
    per_reward = latency.groupBy("reward_campaign_id").agg(
        F.count("*").alias("redemptions"), F.min("_s").alias("min_seconds"), F.percentile("_s", F.lit(0.5)).alias("median_seconds"),
        F.avg("_s").alias("mean_seconds"), F.max("_s").alias("max_seconds"))
    return (per_reward.join(rc.select(F.col("id").alias("reward_campaign_id"), "reward_name"), "reward_campaign_id")
            .select("reward_campaign_id", "reward_name", "redemptions", "min_seconds", "median_seconds", "mean_seconds", "max_seconds"))


def view_conversion(report: DataFrame, mapping: DataFrame) -> DataFrame:
    """Per campaign and local day, the sessions that viewed it and those of them that were issued a mapped reward."""
    views = report.select(trunc_day(to_local_time("session_start")).alias("date"), F.col("rewards_issued").cast("array<string>").alias("_issued"),
                          F.explode(F.array_distinct("campaigns")).alias("campaign_id"))
    rewards = mapping.groupBy(F.col("campaign_id").alias("_campaign")).agg(F.collect_set("reward_id").alias("_mapped"))
    joined = views.join(broadcast_if_small(rewards, mapping), F.col("campaign_id").cast("string") == F.col("_campaign"), "left")
    return joined.groupBy("campaign_id", "date").agg(
        F.count("*").alias("viewing_sessions"),
        F.count_if(F.coalesce(F.arrays_overlap("_issued", "_mapped"), F.lit(False))).alias("converted_sessions"))


def user_retention(log: DataFrame) -> DataFrame:
    """Of the users first seen in a week, how many are active in each later week."""
    weeks = (log.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
             .select("user_id", trunc_week("timestamp").alias("_week")).distinct())
    users = weeks.groupBy("user_id").agg(F.min("_week").alias("cohort_week"), F.collect_list("_week").alias("_weeks"))
    later = (users.select("cohort_week", F.explode("_weeks").alias("_week"))
             .groupBy("cohort_week", F.floor(_seconds("cohort_week", "_week") / (7 * 86400)).cast("int").alias("weeks_later"))
             .agg(F.count("*").alias("active_users")))
    cohort = F.max(F.when(F.col("weeks_later") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    # Half away from zero in whole numbers, so that no binary fraction can tip the second decimal.
    hundredths = F.expr("(20000 * active_users + cohort_users) div (2 * cohort_users)")
    return (later.withColumn("cohort_users", cohort).withColumn("retention_pct", hundredths / F.lit(100.0))
            .select("cohort_week", "weeks_later", "cohort_users", "active_users", "retention_pct"))


def active_users(log: DataFrame, periods: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Per local day with requests, the distinct users of the periods of so many days that end with it.

    A user active on a day counts from then on until the period has passed or
    the user's next active day, whichever comes first.  So each active day of a
    user adds one start and one end a period, and running sums over the days
    give the counts, without copies of a user for each day of a period.
    """
    days = (log.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
            .select("user_id", F.to_date(to_local_time("timestamp")).alias("_day")).distinct()
            .withColumn("_next", F.lead("_day").over(Window.partitionBy("user_id").orderBy("_day"))))
    names = [f"users_{period}d" for period in periods]
    ends = [F.least("_next", F.date_add("_day", period)) for period in periods]
    steps = [F.struct(F.col("_day").alias("day"), *[F.lit(1).alias(name) for name in names])]
    steps += [F.struct(end.alias("day"), *[F.lit(-1 if name == own else 0).alias(name) for name in names]) for own, end in zip(names, ends)]
    moves = (days.select(F.explode(F.array(*steps)).alias("_s")).groupBy("_s.day")
             .agg(*[F.sum(f"_s.{name}").alias(name) for name in names], F.count_if(F.col(f"_s.{names[0]}") == 1).alias("_active")))
    so_far = Window.partitionBy(F.lit(0)).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)      # one row for each day
    return (moves.select("day", "_active", *[F.sum(name).over(so_far).alias(name) for name in names]).where("_active > 0")
            .select(F.col("day").cast("timestamp_ntz").alias("date"), *names))


def campaign_performance(log: DataFrame, tx: DataFrame, rc: DataFrame, campaign: DataFrame) -> DataFrame:
    """Per campaign and UTC week, page views and viewers beside the transactions and redemptions of its rewards.

    Both sides are counted before anything is joined, viewers through one row
    per user, so a campaign that most requests go to is spread over its users.
    """
    keys = ["campaign_id", "week"]
    views = (log.where((F.col("http_method") == "GET") & F.col("timestamp").isNotNull())
             .select(path_entity_id("http_path").alias("campaign_id"), trunc_week("timestamp").alias("week"), "user_id")
             .where(F.col("campaign_id").isNotNull())
             .groupBy(*keys, "user_id").agg(F.count("*").alias("_n"))
             .groupBy(*keys).agg(F.sum("_n").alias("views"), F.count("user_id").alias("viewers")))
    counts = (tx.where(F.col("updated_at").isNotNull())
              .groupBy("reward_campaign_id", trunc_week("updated_at").alias("week"))
              .agg(F.count("*").alias("transactions"), F.count_if(F.col("status") == "redeemed").alias("redemptions")))
    owners = broadcast_if_small(rc.select(F.col("id").alias("reward_campaign_id"), "campaign_id"), rc)
    sides = views.unionByName(counts.join(owners, "reward_campaign_id").drop("reward_campaign_id"), allowMissingColumns=True)
    names = broadcast_if_small(campaign.select(F.col("id").alias("campaign_id"), F.col("name").alias("campaign_name")), campaign)
    measures = ["views", "viewers", "transactions", "redemptions"]
    return (sides.groupBy(*keys).agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in measures])
            .join(names, "campaign_id").select("campaign_id", "campaign_name", "week", *measures))


def reward_affinity(session_lists: DataFrame, mapping: DataFrame) -> DataFrame:
    """How much more often than chance a campaign and a reward occur in one session, and whether they are mapped.

    ``session_lists`` has one row per session with ``campaigns`` and
    ``rewards_issued``.  A lift of 1 is what chance would give.
    """
    seen = materialize(session_lists.select(F.array_distinct("campaigns").alias("_c"), F.array_distinct("rewards_issued").alias("_r")))
    campaigns = seen.select(F.explode("_c").alias("campaign_id")).groupBy("campaign_id").agg(F.count("*").alias("_with_campaign"))
    rewards = seen.select(F.explode("_r").alias("reward_id")).groupBy("reward_id").agg(F.count("*").alias("_with_reward"))
    together = (seen.select(F.explode("_c").alias("campaign_id"), "_r").select("campaign_id", F.explode("_r").alias("reward_id"))
                .groupBy("campaign_id", "reward_id").agg(F.count("*").alias("sessions_together")))
    mapped = mapping.select(F.col("campaign_id").alias("_mc"), F.col("reward_id").alias("_mr"), F.lit(True).alias("_mapped")).distinct()
    lift = (F.col("sessions_together").cast("double") * F.lit(seen.count())
            / (F.col("_with_campaign").cast("double") * F.col("_with_reward")))
    return (together.join(campaigns, "campaign_id").join(rewards, "reward_id")
            .join(mapped, (F.col("campaign_id").cast("string") == F.col("_mc")) & (F.col("reward_id").cast("string") == F.col("_mr")), "left")
            .select("campaign_id", "reward_id", "sessions_together", lift.alias("lift"),
                    F.coalesce("_mapped", F.lit(False)).alias("is_mapped")))


def arrival_profile(rows: DataFrame, table: str, event_time: str) -> DataFrame:
    """Per delivery day, how far behind ``event_time`` the rows of ``table`` were delivered.

    Equal delays of a day are counted before they are ordered, so what an
    executor holds of a day grows with its distinct delays.
    """
    delays = rows.select(F.col("delivered_at").cast("date").alias("delivery_day"), _seconds(event_time, "delivered_at").alias("_delay"))
    counts = delays.groupBy("delivery_day", "_delay").agg(F.count("*").alias("_n"))
    timed = F.when(F.col("_delay").isNotNull(), F.col("_n")).otherwise(0)
    day = Window.partitionBy("delivery_day")
    ranked = (counts.withColumn("_upto", F.sum(timed).over(day.orderBy(F.col("_delay").asc_nulls_first())))
              .withColumn("_timed", F.sum(timed).over(day)))

    def reached(thousandths: int) -> Column:
        return F.min(F.when(F.col("_upto") * 1000 >= F.col("_timed") * thousandths, F.col("_delay"))).alias(f"p{thousandths}")

    return (ranked.groupBy("delivery_day").agg(
                F.sum("_n").alias("row_count"), F.sum(F.col("_n") - timed).alias("untimed_rows"),
                reached(500), reached(990), reached(999), F.max("_delay").alias("max_seconds"))
            .select(F.lit(table).alias("table_name"), "delivery_day", "row_count", "untimed_rows", F.col("p500").alias("p50_seconds"),
                    F.col("p990").alias("p99_seconds"), F.col("p999").alias("p999_seconds"), "max_seconds"))


# Reference SQL (DuckDB) over views named after the tables.
REDEMPTION_LATENCY_SQL = """
WITH t AS (SELECT *, min(updated_at) OVER (PARTITION BY id, reward_campaign_id) AS first_at
           FROM reward_transaction WHERE updated_at IS NOT NULL),
l AS (SELECT id, reward_campaign_id, epoch_us(min(updated_at) FILTER (status = 'redeemed' AND updated_at > first_at)) - epoch_us(min(first_at)) AS us
      FROM t GROUP BY ALL HAVING bool_or(status = 'issued' AND updated_at = first_at))
SELECT r.id, r.reward_name, count(us), min(us) / 1e6, median(us) / 1e6, avg(us) / 1e6, max(us) / 1e6
FROM l JOIN reward_campaign r ON r.id = reward_campaign_id WHERE us IS NOT NULL GROUP BY ALL
"""

ACTIVE_USERS_SQL = """
WITH d AS (SELECT DISTINCT user_id, date_trunc('day', timestamp + INTERVAL 8 HOUR)::TIMESTAMP AS date
           FROM http_log WHERE user_id IS NOT NULL AND timestamp IS NOT NULL)
SELECT t.date, count(DISTINCT user_id) FILTER (d.date = t.date), count(DISTINCT user_id) FILTER (d.date > t.date - INTERVAL 7 DAY),
       count(DISTINCT user_id)
FROM (SELECT DISTINCT date FROM d) t JOIN d ON d.date <= t.date AND d.date > t.date - INTERVAL 30 DAY GROUP BY t.date
"""

USER_RETENTION_SQL = """
WITH w AS (SELECT DISTINCT user_id, date_trunc('week', timestamp)::TIMESTAMP AS week FROM http_log WHERE user_id IS NOT NULL AND timestamp IS NOT NULL),
c AS (SELECT *, min(week) OVER (PARTITION BY user_id) AS cohort FROM w),
a AS (SELECT cohort, CAST(date_diff('day', cohort, week) // 7 AS INTEGER) AS later, count(*) AS active FROM c GROUP BY ALL),
s AS (SELECT *, max(active) FILTER (later = 0) OVER (PARTITION BY cohort) AS users FROM a)
SELECT cohort, later, users, active, ((20000 * active + users) // (2 * users)) / 100.0 FROM s
"""

CAMPAIGN_PERFORMANCE_SQL = """
WITH v AS (SELECT TRY_CAST(string_split(http_path, '/')[3] AS BIGINT) AS cid, date_trunc('week', timestamp)::TIMESTAMP AS week,
                  count(*) AS views, count(DISTINCT user_id) AS viewers
           FROM http_log WHERE http_method = 'GET' AND timestamp IS NOT NULL AND regexp_full_match(string_split(http_path, '/')[3], '[0-9]+')
           GROUP BY ALL),
t AS (SELECT r.campaign_id AS cid, date_trunc('week', t.updated_at)::TIMESTAMP AS week, count(*) AS n, count(*) FILTER (t.status = 'redeemed') AS redeemed
      FROM reward_transaction t JOIN reward_campaign r ON r.id = t.reward_campaign_id WHERE t.updated_at IS NOT NULL GROUP BY ALL)
SELECT c.id, c.name, week, coalesce(views, 0), coalesce(viewers, 0), coalesce(n, 0), coalesce(redeemed, 0)
FROM v FULL JOIN t USING (cid, week) JOIN campaign c ON c.id = cid
"""

LATE_ARRIVAL_PROFILE_SQL = """
WITH r AS (SELECT 'reward_transaction' AS t, delivered_at AS d, updated_at AS e FROM reward_transaction_arrival
           UNION ALL SELECT 'http_log', a.delivered_at, h.timestamp FROM http_log h JOIN http_log_arrival a USING (id)),
s AS (SELECT t, CAST(d AS DATE) AS day, (epoch_us(d) - epoch_us(e)) / 1e6 AS s FROM r)
SELECT t, day, count(*), count(*) - count(s), quantile_disc(s, 0.5), quantile_disc(s, 0.99), quantile_disc(s, 0.999), max(s) FROM s GROUP BY ALL
"""
