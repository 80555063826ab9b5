"""Transactions and log requests stored by UTC day, so that a report over a date range reads only its days."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardlens.functions.time import LOCAL_UTC_OFFSET_HOURS
from rewardlens.operators import engagement
from rewardlens.operators.filters import utc_bounds
from rewardlens.sources.store import TableStore

DAY = "day"
# The tables kept by day and the time that decides a row's day.
FACT_TIMES = {"reward_transaction": "updated_at", "http_log": "timestamp"}


def store_by_day(store: TableStore, table: str, rows: DataFrame) -> None:
    """Replace a fact table, its rows in one folder for each UTC day; rows without a time have a folder of their own.

    Spark cuts busy days into several files of about equal size and writes quiet ones whole.
    """
    by_day = rows.withColumn(DAY, F.to_date(FACT_TIMES[table]))
    store.replace(table, by_day.hint("rebalance", DAY), partition_by=[DAY])


def read_days(store: TableStore, table: str, first: dt.date, last: dt.date) -> DataFrame:
    """The rows of the UTC days from ``first`` to ``last``; other days are not read."""
    return store.read(table).where(F.col(DAY).between(F.lit(first), F.lit(last)))


def peak_engagement(store: TableStore, rc: DataFrame, campaign: DataFrame, start: str = engagement.DEFAULT_START,
                    end: str = engagement.DEFAULT_END, offset_hours: float = LOCAL_UTC_OFFSET_HOURS) -> DataFrame:
    """The peak engagement report from transactions stored by day, reading only the UTC days of its local range."""
    first, last = utc_bounds(start, end, offset_hours)
    return engagement.peak_engagement(read_days(store, "reward_transaction", first.date(), last.date()), rc, campaign,
                                      start, end, offset_hours)


def stored_days(store: TableStore) -> DataFrame:
    """Rows and time span of each stored day: table_name, day, row_count, first_time, last_time."""
    return reduce(DataFrame.unionAll, [
        store.read(table).groupBy(DAY).agg(F.count(F.lit(1)).alias("row_count"), F.min(time).alias("first_time"),
                                           F.max(time).alias("last_time"))
        .select(F.lit(table).alias("table_name"), DAY, "row_count", "first_time", "last_time")
        for table, time in FACT_TIMES.items()])


# Reference SQL (DuckDB) of the stored days.
STORED_DAYS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, CAST({time} AS DATE) AS day, count(*) AS row_count, min({time}), max({time}) FROM {table} GROUP BY 2"
    for table, time in FACT_TIMES.items())
