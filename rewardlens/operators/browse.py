"""Searching, sorting and paging stored reports.

Numbering every row of a sorted report is done without a global window
(which would move all rows into one task): the report is range-sorted, each
row takes its index inside its sorted partition, the sorted rows are
checkpointed so that partition contents stay fixed if a task is re-run, and
each partition's start is the number of rows in the partitions before it.
The table of partition sizes has one row per partition, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rewardlens.session import shared_dir

HEAD_ROWS = 10_000  # rows that a page's end may be from the start for one task to hold all before it

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def with_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based ``name`` numbering the rows in ``order`` (which should be total)."""
    spark = df.sparkSession
    shared_dir(spark)
    stamped = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright("_mid", _INDEX_BITS)
    index = F.col("_mid").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    sizes = stamped.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select("_part", F.coalesce(
        F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_start"))
    return (stamped.withColumn("_part", part)
            .join(F.broadcast(starts), "_part")
            .withColumn(name, (F.col("_start") + index + F.lit(1)).cast("long"))
            .drop("_part", "_start", "_mid"))


def sort_report(df: DataFrame, by: list[tuple[str, bool]], tie_breaks: list[str]) -> list[Column]:
    """An ordering: ``by`` as (column, ascending) pairs with NULLs last, then ``tie_breaks`` ascending."""
    order = [(F.col(c).asc_nulls_last() if asc else F.col(c).desc_nulls_last()) for c, asc in by]
    return order + [F.col(c).asc_nulls_last() for c in tie_breaks if c not in dict(by)]


def positioned(df: DataFrame, order: list[Column], columns: list[str]) -> DataFrame:
    """``df`` numbered in ``order``, returned as position plus ``columns``."""
    return with_positions(df, order).select("position", *columns)


def page_report(df: DataFrame, order: list[Column], page: int, size: int = 10) -> DataFrame:
    """Rows ``page * size + 1`` to ``(page + 1) * size`` of ``df`` in ``order``, with their position.

    A page near the start comes from a top-k: each task keeps at most the rows
    up to its end.  Beyond ``HEAD_ROWS`` that would gather too much in one
    task, so the whole report is numbered across tasks instead.
    """
    if page < 0 or size <= 0:
        raise ValueError("page must be >= 0 and size > 0")
    first = page * size
    if first + size > HEAD_ROWS:
        return with_positions(df, order).where(F.col("position").between(first + 1, first + size))
    head = df.orderBy(*order).limit(first + size)
    numbered = head.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long"))
    return numbered.where(F.col("position") > F.lit(first))


def plain_double_text(c: Column) -> Column:
    """A double in shortest plain decimal form, such as '14.38', '0.0' or '10000000.0' (no exponent)."""
    digits = F.regexp_replace(c.cast("string").try_cast("decimal(38,18)").cast("string"), "0+$", "")
    plain = F.regexp_replace(digits, r"\.$", ".0")
    return F.when(F.abs(c) < F.lit(1e19), plain).otherwise(c.cast("string"))


def row_text(df: DataFrame, columns: list[str] | None = None) -> Column:
    """The row's values joined by single spaces; timestamps as 'YYYY-MM-DD HH:MM:SS', NULL as ''."""
    columns = columns or df.columns
    parts = []
    for field in df.schema.fields:
        if field.name not in columns:
            continue
        c = F.col(f"`{field.name}`")
        kind = field.dataType.typeName()
        if kind in ("timestamp", "timestamp_ntz"):
            text = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        elif kind in ("double", "float"):
            text = plain_double_text(c)
        else:
            text = c.cast("string")
        parts.append(F.coalesce(text, F.lit("")))
    return F.concat_ws(" ", *parts)


def search_report(df: DataFrame, text: str) -> DataFrame:
    """Rows containing every word of ``text`` somewhere in the row, ignoring case.

    Words are the parts of ``text`` between white space and may match in
    different columns.  An empty search keeps every row.
    """
    words = text.split()
    if not words:
        return df
    haystack = F.lower(row_text(df))
    cond = F.lit(True)
    for word in words:
        cond = cond & haystack.contains(F.lower(F.lit(word)))
    return df.where(cond)
