"""Row filters over transactions and the request log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardlens.functions.time import LOCAL_UTC_OFFSET_HOURS, to_local_time


def _midnight(day: str) -> dt.datetime:
    return dt.datetime.fromisoformat(day) if ("T" in day or " " in day) else dt.datetime.fromisoformat(day + "T00:00:00")


def _ntz(value: dt.datetime) -> F.Column:
    # A text literal cast to TIMESTAMP_NTZ does not pass through any time zone.
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def utc_bounds(start: str, end: str, offset_hours: float = LOCAL_UTC_OFFSET_HOURS) -> tuple[dt.datetime, dt.datetime]:
    """The UTC times of two local times; a bare date means its midnight."""
    shift = dt.timedelta(hours=offset_hours)
    return _midnight(start) - shift, _midnight(end) - shift


def filter_local_range(df: DataFrame, start: str, end: str, ts: str = "updated_at",
                       offset_hours: float = LOCAL_UTC_OFFSET_HOURS, local_col: str = "local_time") -> DataFrame:
    """Rows whose local time (UTC plus ``offset_hours``) lies in [start, end], both inclusive.

    A bare date means its midnight, so the end day's midnight is in and the
    rest of that day is out.  NULL times never qualify.  The bounds are
    shifted to UTC and tested on the raw column, so the range reaches the
    Parquet scan (row groups and partitions outside it are skipped).
    """
    lo, hi = utc_bounds(start, end, offset_hours)
    return (df.where(F.col(ts).between(_ntz(lo), _ntz(hi)))
            .withColumn(local_col, to_local_time(F.col(ts), offset_hours)))


def filter_status(df: DataFrame, status: str = "redeemed") -> DataFrame:
    """Rows whose status equals ``status`` exactly (case and spaces matter)."""
    return df.where(F.col("status") == F.lit(status))


def filter_method(log: DataFrame, method: str = "GET") -> DataFrame:
    """Requests whose method is exactly ``method``: 'GET' views a campaign, 'POST' issues a reward."""
    return log.where(F.col("http_method") == F.lit(method))


def drop_null_users(log: DataFrame) -> DataFrame:
    """Requests that carry a user; an empty user id is kept."""
    return log.where(F.col("user_id").isNotNull())
