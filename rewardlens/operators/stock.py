"""What reward stock is needed: rewards issued but not yet used, and redemptions to expect."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rewardlens.functions.time import trunc_week
from rewardlens.operators.joins import broadcast_if_small
from rewardlens.operators.redemptions import weekly_counts

FORECAST_FROM_WEEKS = 8


def outstanding_rewards(arrivals: DataFrame, rc: DataFrame, status: str = "issued") -> DataFrame:
    """Per reward campaign and week, the transactions that became and ceased to be ``status``, and all that are.

    A transaction is every row with one id and reward campaign; its latest row
    tells its status, and of rows with one time the last to arrive.  It counts
    by its status at the ends of weeks, so changes within a week do not show.
    Weeks without a change have no row.
    """
    keys = ["id", "reward_campaign_id"]
    # Each transaction moves as one row a week at most; its weeks then follow each other in a window.
    latest = F.max(F.struct("updated_at", "arrival_id", F.coalesce(F.col("status") == status, F.lit(False)).alias("is_open")))
    weeks = (arrivals.where(F.col("updated_at").isNotNull() & F.col("reward_campaign_id").isNotNull())
             .groupBy(*keys, trunc_week("updated_at").alias("week")).agg(latest["is_open"].alias("now")))
    before = F.lag("now", 1, False).over(Window.partitionBy(*keys).orderBy("week"))
    changes = (weeks.withColumn("before", before).where("now <> before").groupBy("reward_campaign_id", "week")
               .agg(F.count_if("now").alias("opened"), F.count_if("before").alias("closed")))
    so_far = Window.partitionBy("reward_campaign_id").orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    names = broadcast_if_small(rc.select(F.col("id").alias("reward_campaign_id"), "reward_name"), rc)
    return (changes.withColumn("outstanding", F.sum(F.col("opened") - F.col("closed")).over(so_far)).join(names, "reward_campaign_id")
            .select("reward_campaign_id", "reward_name", "week", "opened", "closed", "outstanding"))


def redemption_forecast(tx: DataFrame, rc: DataFrame, coming_week: dt.datetime, tested_weeks: int = 4) -> DataFrame:
    """Redemptions to expect of each reward campaign in ``coming_week``, and in the weeks before to compare with what came.

    The forecast is the median of the last eight weeks, those without
    redemptions included, as single weeks with a sale would pull a mean up.
    Only earlier weeks are used.  ``actual`` is null for the coming week.
    """
    week, n, target = F.col("week"), F.col("redeemed"), F.col("target")
    targets = [F.lit(coming_week - dt.timedelta(weeks=back)).cast("timestamp_ntz") for back in range(tested_weeks, -1, -1)]
    oldest = target - F.make_dt_interval(F.lit(7 * FORECAST_FROM_WEEKS))
    weeks = (weekly_counts(tx, rc).select("reward_campaign_id", "week", "redeemed", F.explode(F.array(*targets)).alias("target"))
             .where(week <= target).groupBy("reward_campaign_id", "target")
             .agg(F.collect_list(F.when((week < target) & (week >= oldest), n)).alias("recent"),
                  F.coalesce(F.sum(F.when(week == target, n)), F.lit(0)).alias("came"), F.min("week").alias("first"))
             .where(F.col("first") < target))
    ordered = F.array_sort(F.concat("recent", F.array_repeat(F.lit(0).cast("long"), F.lit(FORECAST_FROM_WEEKS) - F.size("recent"))))
    middle = FORECAST_FROM_WEEKS // 2
    return (weeks.withColumn("recent", ordered).select(
        "reward_campaign_id", target.alias("week"), ((F.col("recent")[middle - 1] + F.col("recent")[middle]) / F.lit(2.0)).alias("forecast"),
        F.when(target < targets[-1], F.col("came")).alias("actual")))


# Reference SQL (DuckDB) over views named after the tables.
OUTSTANDING_REWARDS_SQL = """
WITH a AS (SELECT *, date_trunc('week', updated_at)::TIMESTAMP AS week FROM reward_transaction_arrival WHERE updated_at IS NOT NULL),
l AS (SELECT id, reward_campaign_id, week, coalesce(status = 'issued', false) AS now FROM a
      QUALIFY row_number() OVER (PARTITION BY id, reward_campaign_id, week ORDER BY updated_at DESC, arrival_id DESC) = 1),
c AS (SELECT *, lag(now, 1, false) OVER (PARTITION BY id, reward_campaign_id ORDER BY week) AS before FROM l),
w AS (SELECT reward_campaign_id, week, count(*) FILTER (now AND NOT before) AS opened, count(*) FILTER (before AND NOT now) AS closed
      FROM c GROUP BY ALL HAVING opened + closed > 0)
SELECT w.reward_campaign_id, r.reward_name, week, opened, closed,
       CAST(sum(opened - closed) OVER (PARTITION BY w.reward_campaign_id ORDER BY week) AS BIGINT)
FROM w JOIN reward_campaign r ON r.id = w.reward_campaign_id
"""

REDEMPTION_FORECAST_SQL = """
WITH w AS (SELECT t.reward_campaign_id AS r, date_trunc('week', t.updated_at)::TIMESTAMP AS week, count(*) AS n
           FROM reward_transaction t JOIN reward_campaign c ON c.id = t.reward_campaign_id
           WHERE t.status = 'redeemed' AND t.updated_at IS NOT NULL GROUP BY ALL),
f AS (SELECT unnest(generate_series(TIMESTAMP '2019-09-02', TIMESTAMP '2019-09-30', INTERVAL 7 DAY)) AS target),
g AS (SELECT r, target, unnest(range(1, 9)) AS back FROM (SELECT DISTINCT r, target FROM w JOIN f ON week < target))
SELECT g.r, target, median(coalesce(p.n, 0)), CASE WHEN target < TIMESTAMP '2019-09-30' THEN coalesce(max(a.n), 0) END
FROM g LEFT JOIN w p ON p.r = g.r AND p.week = target - CAST(back AS INTEGER) * INTERVAL 7 DAY
LEFT JOIN w a ON a.r = g.r AND a.week = target GROUP BY g.r, target
"""
