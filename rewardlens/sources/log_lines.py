"""Raw request-log lines: splitting, typing, quarantine and load-order numbering.

A delivered log line reads ``timestamp method path [user_id]`` with fields
separated by runs of spaces or tabs.  Blank lines carry nothing and are
skipped; other lines are either good rows of the request log or quarantined
with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardlens.functions.text import log_fields, normalize_digit_user
from rewardlens.operators.browse import with_positions

# 'YYYY-MM-DDTHH:MM:SS', an optional 1-6 digit fraction and an optional 'Z'.
LOG_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?\z"

# Quarantine reasons.
BAD_FIELD_COUNT = "field_count"
BAD_TIMESTAMP = "timestamp"


def parse_log_timestamp(text) -> F.Column:
    """The log timestamp as TIMESTAMP_NTZ (UTC wall clock), or NULL if malformed.

    The shape is checked first, then the calendar (a 30 February or hour 24
    gives NULL).  A trailing 'Z' is ignored.
    """
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(LOG_TIMESTAMP_PATTERN),
                  F.regexp_replace(t, "Z$", "").try_cast("timestamp_ntz"))


def split_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines with their fields: line_id, file_name, fields (array)."""
    return (lines.select("line_id", "file_name", log_fields("line").alias("fields"))
            .where(F.size("fields") > 0))


def scan_http_log(lines: DataFrame) -> DataFrame:
    """Split each non-blank line into fields, without typing.

    Returns line_id, field_count and f1..f4 (NULL where the line has fewer
    fields; fields past the fourth are not returned).
    """
    split = split_lines(lines)
    return split.select(
        "line_id",
        F.size("fields").cast("int").alias("field_count"),
        *[F.get("fields", i).alias(f"f{i + 1}") for i in range(4)],
    )


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Type every non-blank line and say why a bad one is bad.

    Returns id (the line_id), timestamp, http_method, http_path, user_id,
    file_name, the raw line and ``reason`` (NULL for a good line).  A good
    line has 3 or 4 fields and a valid timestamp; with 3 fields the user is
    NULL, and an all-digit user id loses its leading zeros.
    """
    split = lines.select("line_id", "file_name", "line", log_fields("line").alias("fields")) \
        .where(F.size("fields") > 0)
    n = F.size("fields")
    ts = parse_log_timestamp(F.get("fields", 0))
    reason = (F.when(~n.isin(3, 4), F.lit(BAD_FIELD_COUNT))
              .when(ts.isNull(), F.lit(BAD_TIMESTAMP)))
    return split.select(
        F.col("line_id").alias("id"),
        ts.alias("timestamp"),
        F.get("fields", 1).alias("http_method"),
        F.get("fields", 2).alias("http_path"),
        normalize_digit_user(F.get("fields", 3)).alias("user_id"),
        "file_name",
        "line",
        reason.alias("reason"),
    )


def good_log_rows(parsed: DataFrame) -> DataFrame:
    """The typed log rows of the good lines of ``parse_log_lines``."""
    return parsed.where(F.col("reason").isNull()).select(
        "id", "timestamp", "http_method", "http_path", "user_id")


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """The bad non-blank lines: line_id, file_name, line and reason."""
    return parsed.where(F.col("reason").isNotNull()).select(
        F.col("id").alias("line_id"), "file_name", "line", "reason")


def invalid_log_timestamps(lines: DataFrame) -> DataFrame:
    """Non-blank lines whose first field is not a valid log timestamp: line_id, value."""
    split = split_lines(lines)
    first = F.get("fields", 0)
    return split.where(parse_log_timestamp(first).isNull()).select("line_id", first.alias("value"))


def assign_row_ids(lines: DataFrame, order_col: str = "line_id") -> DataFrame:
    """Number the non-blank lines 1..n in ascending ``order_col`` (load order), which must be unique.

    Lines are dealt to tasks by ranges with equal numbers of lines, so gaps
    in the ids or a single huge one put no extra load on a task.
    """
    keys = split_lines(lines).select(order_col)
    return with_positions(keys, [F.col(order_col)], name="row_id").select(order_col, "row_id")


# Reference SQL (DuckDB).  DuckDB reads hour 24 as the next day, so the hour is checked too.
_FIELDS_CTE = r"""
fields AS (SELECT line_id, file_name, regexp_extract_all(line, '[^ \t]+') AS f FROM http_log_lines),
typed AS (
    SELECT *, CASE WHEN regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?')
                    AND CAST(substr(f[1], 12, 2) AS INTEGER) < 24
                   THEN TRY_CAST(regexp_replace(f[1], 'Z$', '') AS TIMESTAMP) END AS ts
    FROM fields WHERE len(f) > 0)
"""

SCAN_HTTP_LOG_SQL = "WITH " + _FIELDS_CTE + """
SELECT line_id, CAST(len(f) AS INTEGER) AS field_count, f[1] AS f1, f[2] AS f2, f[3] AS f3, f[4] AS f4 FROM typed
"""

CONFORM_TYPES_SQL = "WITH " + _FIELDS_CTE + "SELECT line_id, f[1] AS value FROM typed WHERE ts IS NULL"

ASSIGN_ROW_IDS_SQL = "WITH " + _FIELDS_CTE + """
SELECT line_id, row_number() OVER (ORDER BY line_id) AS row_id FROM typed
"""

GOOD_LOG_ROWS_SQL = "WITH " + _FIELDS_CTE + r"""
SELECT line_id AS id, ts AS timestamp, f[2] AS http_method, f[3] AS http_path,
       CASE WHEN regexp_full_match(f[4], '[0-9]+') THEN regexp_replace(f[4], '^0+([0-9])', '\1') ELSE f[4] END AS user_id
FROM typed WHERE len(f) IN (3, 4) AND ts IS NOT NULL
"""
