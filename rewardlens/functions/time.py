"""Timestamp helpers for zoneless (TIMESTAMP_NTZ) values holding UTC wall-clock time.

``date_trunc`` and ``timestampdiff`` pass NTZ values through the session time
zone, so a daylight-saving jump can move an hour.  These helpers use only
date parts and interval arithmetic, which do not depend on any zone setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Local time of the reports: Singapore time, a fixed UTC+8 with no daylight saving.
LOCAL_TZ = "Asia/Singapore"
LOCAL_UTC_OFFSET_HOURS = 8

_MICROS_PER_DAY = 86_400_000_000


def to_local_time(c: Column | str, offset_hours: float = LOCAL_UTC_OFFSET_HOURS) -> Column:
    """Local wall-clock time of a zoneless UTC timestamp, for a fixed UTC offset.

    Plain interval arithmetic: unlike a zone-rule conversion it costs no
    per-row rule lookup and is the same in every session time zone.
    """
    col = F.col(c) if isinstance(c, str) else c
    return col + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0),
                                    F.lit(int(round(offset_hours * 3600))).cast("decimal(18,6)"))


def to_zone_time(c: Column | str, tz: str) -> Column:
    """Wall-clock time in the named zone ``tz`` (with its daylight-saving rules) of a UTC timestamp."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), F.col(c) if isinstance(c, str) else c)


def trunc_day(c: Column | str) -> Column:
    """Midnight of the value's day, as TIMESTAMP_NTZ."""
    return F.to_date(c).cast("timestamp_ntz")


def trunc_hour(c: Column | str) -> Column:
    """Start of the value's hour, as TIMESTAMP_NTZ."""
    col = F.col(c) if isinstance(c, str) else c
    return trunc_day(col) + F.make_dt_interval(F.lit(0), F.hour(col))


def trunc_week(c: Column | str) -> Column:
    """Monday 00:00 of the value's week, as TIMESTAMP_NTZ."""
    return F.trunc(F.to_date(c), "week").cast("timestamp_ntz")


def epoch_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zoneless timestamp."""
    col = F.col(c) if isinstance(c, str) else c
    return (F.unix_date(F.to_date(col)).cast("long") * F.lit(_MICROS_PER_DAY)
            + F.hour(col).cast("long") * F.lit(3_600_000_000)
            + F.minute(col).cast("long") * F.lit(60_000_000)
            + (F.extract(F.lit("SECOND"), col) * F.lit(1_000_000)).cast("long"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in microseconds; NULL if either is NULL."""
    return epoch_micros(end) - epoch_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds with fractions, as DOUBLE."""
    return micros_between(start, end).cast("double") / F.lit(1_000_000.0)


def as_utc_instant(c: Column | str) -> Column:
    """A zoneless UTC wall-clock value as an instant (TIMESTAMP), whatever the session zone."""
    col = F.col(c) if isinstance(c, str) else c
    return F.make_timestamp(F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), F.minute(col),
                            F.extract(F.lit("SECOND"), col), F.lit("UTC"))


def parse_timestamp(c: Column | str) -> Column:
    """Text or another timestamp as TIMESTAMP_NTZ; NULL where it does not convert."""
    col = F.col(c) if isinstance(c, str) else c
    return col.try_cast("timestamp_ntz")
