"""What changed in the stored reports since the previous run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardlens import schemas
from rewardlens.operators.engagement import PEAK_ENGAGEMENT_SQL, peak_engagement
from rewardlens.operators.redemptions import WEEKLY_REDEMPTIONS_SQL, weekly_redemptions
from rewardlens.sources.store import TableStore, read_report, write_report

# Stored table, display names, and the report's columns as they are compared.
_REPORTS = {
    "peak_engagement": (schemas.PEAK_REPORT_TABLE, None, ["campaign_name", "time", "no_of_transactions", None]),
    "weekly_redemptions": (schemas.WEEKLY_REPORT_TABLE, schemas.WEEKLY_DISPLAY_NAMES,
                           ["reward_name", "week", "reward_redeemed_count", "pct_change_prev_week"]),
}
_COLUMNS = {"name": "string", "period_start": "timestamp_ntz", "row_count": "long", "pct_change_prev_week": "double"}


def store_reports(store: TableStore, tx: DataFrame, rc: DataFrame, campaign: DataFrame) -> None:
    """Store the peak and weekly reports; their previous versions stay readable."""
    write_report(store, schemas.PEAK_REPORT_TABLE, peak_engagement(tx, rc, campaign))
    write_report(store, schemas.WEEKLY_REPORT_TABLE, weekly_redemptions(tx, rc), schemas.WEEKLY_DISPLAY_NAMES)


def row_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Rows that occur more often in one version than in the other: their columns, ``change`` and ``copies``.

    Removing the removed copies from ``previous`` and adding the added ones
    gives ``current``.  Nulls are equal.
    """
    both = current.withColumn("_n", F.lit(1)).unionByName(previous.withColumn("_n", F.lit(-1)))
    return (both.groupBy(*current.columns).agg(F.sum("_n").alias("_n")).where(F.col("_n") != 0)
            .select(*current.columns, F.when(F.col("_n") > 0, "added").otherwise("removed").alias("change"), F.abs("_n").alias("copies")))


def report_changes(store: TableStore) -> DataFrame:
    """The rows in which the stored peak and weekly reports differ from their previous versions."""
    def version(name: str, previous: bool) -> DataFrame:
        table, display_names, columns = _REPORTS[name]
        report = read_report(store, table, display_names, previous)
        return report.select(F.lit(name).alias("report_name"), *[
            (F.col(column) if column else F.lit(None)).cast(kind).alias(shown) for column, (shown, kind) in zip(columns, _COLUMNS.items())])

    peaks, weeks = (row_changes(version(name, True), version(name, False)) for name in _REPORTS)
    return peaks.unionByName(weeks)


def _version_sql(name: str, report: str, columns: str, since: str, sign: int) -> str:
    rows = f"(SELECT * FROM reward_transaction_arrival{since})"
    return f"SELECT '{name}' AS report_name, {columns}, {sign} AS n FROM ({report.replace('reward_transaction t', rows + ' t')})"


def report_changes_sql(since: str) -> str:
    """Reference SQL (DuckDB): the reports over the rows delivered by ``since`` against those over all rows."""
    kinds = [("peak_engagement", PEAK_ENGAGEMENT_SQL, "campaign_name AS name, time AS period_start, no_of_transactions AS row_count, NULL::DOUBLE AS pct"),
             ("weekly_redemptions", WEEKLY_REDEMPTIONS_SQL, "reward_name, week, reward_redeemed_count, pct_change_prev_week")]
    versions = " UNION ALL ".join(_version_sql(*kind, limit, sign) for kind in kinds
                                  for limit, sign in (("", 1), (f" WHERE delivered_at <= TIMESTAMP '{since}'", -1)))
    return f"""
SELECT report_name, name, period_start, row_count, pct, CASE WHEN sum(n) > 0 THEN 'added' ELSE 'removed' END, CAST(abs(sum(n)) AS BIGINT)
FROM ({versions}) GROUP BY 1, 2, 3, 4, 5 HAVING sum(n) <> 0
"""
