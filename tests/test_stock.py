"""The forecast must be worth more than repeating last week's number, and rest on earlier weeks only."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rewardlens.operators.redemptions import weekly_counts
from rewardlens.operators.stock import outstanding_rewards, redemption_forecast
from tests.fixtures import frame, ts

COMING = dt.datetime(2019, 9, 30)


def test_forecast_beats_last_weeks_count(spark, data_root):
    tx, rc = (spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet") for name in ("reward_transaction", "reward_campaign"))
    found = redemption_forecast(tx, rc, COMING).where("actual IS NOT NULL")
    last = weekly_counts(tx, rc).select("reward_campaign_id", (F.col("week") + F.expr("INTERVAL 7 DAY")).alias("week"), F.col("redeemed").alias("last"))
    own, naive = (found.join(last, ["reward_campaign_id", "week"], "left")
                  .agg(F.avg(F.abs(F.col("forecast") - F.col("actual"))), F.avg(F.abs(F.coalesce("last", F.lit(0)) - F.col("actual")))).first())
    assert own <= 0.9 * naive
    earlier = redemption_forecast(tx.where(F.col("updated_at") < F.lit("2019-09-16").cast("timestamp_ntz")), rc, COMING)
    known = F.col("week") <= F.lit("2019-09-16").cast("timestamp_ntz")
    columns = ["reward_campaign_id", "week", "forecast"]
    assert found.where(known).select(columns).exceptAll(earlier.where(known).select(columns)).count() == 0


def test_rewards_issued_and_used_within_a_week_do_not_show(spark):
    rows = [(1, 1, "issued", "2019-08-05 10:00:00"), (2, 1, "redeemed", "2019-08-06 10:00:00"), (3, 2, "issued", "2019-08-05 10:00:00"),
            (4, 2, "issued", "2019-08-13 10:00:00"), (5, 2, "redeemed", "2019-08-20 10:00:00"), (6, 3, "issued", "2019-08-20 10:00:00"),
            (7, 3, "Issued", "2019-08-20 10:00:00"), (8, 4, "issued", None)]
    arrivals = frame(spark, [(a, i, s, ts(t), 9) for a, i, s, t in rows],
                     "arrival_id long, id long, status string, updated_at timestamp_ntz, reward_campaign_id long")
    names = frame(spark, [(9, "Cup")], "id long, reward_name string")
    found = sorted(tuple(row) for row in outstanding_rewards(arrivals, names).collect())
    assert found == [(9, "Cup", ts("2019-08-05 00:00:00"), 1, 0, 1), (9, "Cup", ts("2019-08-19 00:00:00"), 0, 1, 0)]
    assert outstanding_rewards(arrivals.limit(0), names).collect() == []
