"""Exact arithmetic for report figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_percent_change(current: Column | str, previous: Column | str) -> Column:
    """``(current - previous) * 100 / previous`` rounded half away from zero to 2 decimals.

    Computed in integers, so there is no intermediate rounding:
    ``sign(d) * floor((|d| * 20000 + p) / (2p)) / 100``, where the integer
    quotient is taken as ``(a - a % b) / b`` because decimal division rounds
    its result.  160 then 183 gives 14.38 and 32 then 31 gives -3.13.  NULL
    when ``previous`` is NULL or 0.
    """
    cur = (F.col(current) if isinstance(current, str) else current).cast("decimal(38,0)")
    prev = (F.col(previous) if isinstance(previous, str) else previous).cast("decimal(38,0)")
    diff = cur - prev
    numerator = F.abs(diff) * F.lit(20000) + prev
    denominator = F.lit(2) * F.nullif(prev, F.lit(0))
    hundredths = ((numerator - numerator % denominator) / denominator).cast("decimal(38,0)")
    return (F.signum(diff).cast("decimal(38,0)") * hundredths / F.lit(100)).cast("decimal(20,2)")


def null_if_zero(c: Column | str) -> Column:
    """NULL instead of 0, to guard a divisor."""
    return F.nullif(F.col(c) if isinstance(c, str) else c, F.lit(0))


def round_half_up(c: Column | str, scale: int = 2) -> Column:
    """Round half away from zero (on a decimal: exact; ``bround`` would round half to even)."""
    return F.round(F.col(c) if isinstance(c, str) else c, scale)


def default_zero(c: Column | str) -> Column:
    """0 instead of NULL."""
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(0))
