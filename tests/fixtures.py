"""Small hand-made inputs with known results.

``golden`` rebuilds inputs that give the published sample rows; ``edge``
pins one rule per row (inclusive local bounds, case-sensitive status, the
NULL week, the 300-second gap, ties, unparseable paths).  All rows are made
up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from rewardlens import schemas


def ts(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.fromisoformat(text)


def frame(spark: SparkSession, rows: list[tuple], schema) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def golden(spark: SparkSession) -> dict[str, DataFrame]:
    tx = [(i, "redeemed", ts(f"2019-08-{11 + i:02d} 11:00:00"), 1) for i in range(1, 11)]
    log = [
        (1, ts("2019-08-27 03:20:49"), "GET", "/campaigns/1127", "1009125"),
        (2, ts("2019-08-26 17:25:19"), "GET", "/campaigns/11", "1014506"),
        (3, ts("2019-08-26 17:25:40"), "GET", "/campaigns/11", "1014506"),
        (4, ts("2019-08-26 17:26:10"), "POST", "/rewards/7993", "1014506"),
        (5, ts("2019-08-26 17:26:54"), "GET", "/campaigns/11", "1014506"),
        (6, ts("2019-08-26 19:10:43"), "GET", "/campaigns/1788", "1018910"),
        (7, ts("2019-08-27 03:09:59"), "GET", "/campaigns/1128", "1021245"),
    ]
    return {
        "campaign": frame(spark, [(1, "My Camapign 1", "active")], schemas.CAMPAIGN),
        "reward_campaign": frame(spark, [(1, "My Reward", ts("2019-08-01 00:00:00"), 1)], schemas.REWARD_CAMPAIGN),
        "reward_transaction": frame(spark, tx, schemas.REWARD_TRANSACTION),
        "http_log": frame(spark, log, schemas.HTTP_LOG),
        "reward_campaign_relationship": frame(spark, [(1, "11", "1"), (2, "1127", "7993")], schemas.CAMPAIGN_REWARD),
    }


EDGE_TX = [
    (1, "redeemed", "2019-07-31 15:59:59", 20),
    (2, "redeemed", "2019-07-31 16:00:00", 20),
    (3, "issued", "2019-08-29 16:00:00", 20),
    (4, "redeemed", "2019-08-29 16:00:01", 20),
    (5, "redeemed", "2019-08-11 23:10:00", 10),
    (6, "issued", "2019-08-11 23:59:59", 10),
    (7, "redeemed", "2019-08-12 00:00:00", 10),
    (8, "redeemed", "2019-08-13 05:00:00", 10),
    (9, "Redeemed", "2019-08-14 05:00:00", 10),
    (10, "redeemed", None, 10),
    (11, "redeemed", "2019-08-11 23:20:00", 11),
    (12, "issued", "2019-08-11 23:30:00", 11),
]

# Request log: (id, time, method, path, user).  User 9 pins the 300 s gap,
# 10 a reward before the view, 11 out-of-order lines and leading zeros,
# 12 equal times, 13 a 300.5 s gap.
EDGE_LOG = [
    (1, "2019-08-26 10:00:00", "GET", "/campaigns/1", "9"),
    (2, "2019-08-26 10:05:00", "POST", "/rewards/100", "9"),
    (3, "2019-08-26 10:10:01", "POST", "/rewards/100", "9"),
    (4, "2019-08-26 10:00:00", "POST", "/rewards/100", "10"),
    (5, "2019-08-26 10:01:00", "GET", "/campaigns/1", "10"),
    (6, "2019-08-26 10:08:00", "POST", "/rewards/200", "11"),
    (7, "2019-08-26 10:00:00", "GET", "/campaigns/002/detail", "11"),
    (8, "2019-08-26 10:04:00", "HEAD", "/health", "11"),
    (9, "2019-08-26 10:00:00", "GET", "/campaigns/7", "12"),
    (10, "2019-08-26 10:00:00", "GET", "/campaigns/3", "12"),
    (11, "2019-08-26 10:00:00", "GET", "/campaigns/7", "12"),
    (12, "2019-08-26 10:00:30", "POST", "/rewards/100", "12"),
    (13, "2019-08-26 10:00:00", "GET", "/campaigns/1", "13"),
    (14, "2019-08-26 10:05:00.500000", "POST", "/rewards/100", "13"),
]

EDGE_MAPPING = [(1, "1", "100"), (2, "1", "100"), (3, "1", "101"), (4, "2", "200"), (5, "3", "200")]


def edge(spark: SparkSession) -> dict[str, DataFrame]:
    return {
        "campaign": frame(spark, [(1, "Alpha", "active"), (2, "Beta", "inactive"), (3, "Gamma", "active")],
                          schemas.CAMPAIGN),
        "reward_campaign": frame(spark, [
            (10, "Coffee", ts("2019-07-01 00:00:00"), 1), (11, "Coffee", None, 1),
            (20, "Ticket", ts("2019-07-01 00:00:00"), 2), (30, "Unused", None, 3)], schemas.REWARD_CAMPAIGN),
        "reward_transaction": frame(spark, [(i, s, ts(t), r) for i, s, t, r in EDGE_TX], schemas.REWARD_TRANSACTION),
        "http_log": frame(spark, [(i, ts(t), m, p, u) for i, t, m, p, u in EDGE_LOG], schemas.HTTP_LOG),
        "reward_campaign_relationship": frame(spark, EDGE_MAPPING, schemas.CAMPAIGN_REWARD),
    }


def rows(df: DataFrame) -> list[tuple]:
    """Rows as plain sorted tuples (lists kept in order)."""
    out = []
    for r in df.collect():
        out.append(tuple(tuple(v) if isinstance(v, list) else v for v in r))
    return sorted(out, key=repr)
