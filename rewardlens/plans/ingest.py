"""Appending delivered raw log lines to the stored request log, exactly once."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardlens import schemas
from rewardlens.operators.quality import check_max_length
from rewardlens.session import materialize
from rewardlens.sources.log_lines import GOOD_LOG_ROWS_SQL, parse_log_lines
from rewardlens.sources.store import TableStore, typed

QUARANTINE_TABLE = "http_log_quarantine"
QUARANTINE_SCHEMA = "line_id bigint, file_name string, line string, reason string"
LENGTH_TABLE = "http_log_length_violations"
LENGTH_SCHEMA = "table_name string, column_name string, row_id bigint, length int"


def split_delivery(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good log rows, quarantined lines) of a delivery of raw lines.

    A line is good when it has 3 or 4 fields and a valid timestamp.
    """
    parsed = parse_log_lines(lines)
    good = typed(parsed.where(F.col("reason").isNull()), schemas.HTTP_LOG)
    bad = parsed.where(F.col("reason").isNotNull()).select(
        F.col("id").alias("line_id"), "file_name", "line", "reason")
    return good, bad


def ingest_log_lines(store: TableStore, lines: DataFrame, delivery: str) -> bool:
    """Parse a delivery, quarantine its bad lines and append its good rows to ``http_log``.

    Good rows whose method or user id is longer than the stored log allows
    are appended too, and each such value is recorded in
    ``http_log_length_violations`` for follow-up.

    What is new is decided by line ids alone: a line that is already stored is
    left out, whatever delivery brings it, so a rerun or a restart after a stop
    stores no line twice and a longer redelivery adds exactly its new lines.
    ``delivery`` only labels the stored segments.  Returns whether any row was
    appended to ``http_log``.
    """
    spark = store.spark
    store.create("http_log", schemas.HTTP_LOG)
    for table, schema in ((QUARANTINE_TABLE, QUARANTINE_SCHEMA), (LENGTH_TABLE, LENGTH_SCHEMA)):
        if not store.exists(table):
            store.replace(table, spark.createDataFrame([], schema))
    good, bad = split_delivery(lines)
    _append_new(store, QUARANTINE_TABLE, bad, "line_id", delivery)
    _append_new(store, LENGTH_TABLE, check_max_length({"http_log": good}), "row_id", delivery)
    return _append_new(store, "http_log", good, "id", delivery)


def _append_new(store: TableStore, table: str, rows: DataFrame, key: str, delivery: str) -> bool:
    """Append the rows whose ``key`` is not in ``table`` yet; False if there are none.

    Only stored keys in the range of the new ones are read, which the Parquet
    scan prunes to the matching files.
    """
    bounds = rows.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    if bounds["lo"] is None:
        return False
    stored = store.read(table).select(F.col(key).alias("_stored")).where(F.col("_stored").between(bounds["lo"], bounds["hi"]))
    new = materialize(rows.join(stored, rows[key] == stored["_stored"], "left_anti"))
    if new.isEmpty():
        return False
    label = "".join(ch if ch.isascii() and ch.isalnum() else "_" for ch in delivery)[:80]
    return store.append(table, new, f"{label}-{uuid.uuid4().hex}")


# Reference SQL (DuckDB): the stored log after ingesting the delivered lines into an empty log.
INGEST_LOG_FILE_SQL = GOOD_LOG_ROWS_SQL
