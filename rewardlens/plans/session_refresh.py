"""Keep the stored session report up to date as requests are delivered, however late.

A late request can join, extend or add sessions of its user and so renumber the
user's later ones, but it changes nothing for other users.  So a delivery
recomputes the sessions of the users it brings requests for and copies the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardlens.operators.sessions import REPORT_COLUMNS, session_report_sql, session_report_unordered
from rewardlens.session import materialize
from rewardlens.sources.store import TableStore

SESSIONS_TABLE = "session_report"
_KEYS = ["user_id", "session_id"]


def compare_reports(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Sessions that differ, as 'added', 'removed' or 'changed', with the later values (the earlier ones if removed).

    Sessions match by user and number; nulls are equal and lists compare in order.
    """
    def packed(report: DataFrame, name: str) -> DataFrame:
        return report.select(*_KEYS, F.struct(*REPORT_COLUMNS[2:]).alias(name))

    both = packed(earlier, "_old").join(packed(later, "_new"), _KEYS, "full").where(~F.col("_old").eqNullSafe(F.col("_new")))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    return both.select(*_KEYS, change.alias("change"), F.coalesce("_new", "_old").alias("_row")).select(*_KEYS, "change", "_row.*")


def refresh_session_report(store: TableStore, log: DataFrame, delivered: DataFrame, mapping: DataFrame) -> DataFrame:
    """Bring the stored report up to date with ``delivered``, requests that ``log`` already holds; returns what changed.

    The stored report then equals one computed from the whole log.  The new
    rows replace the old ones in one step, so a stopped refresh changes
    nothing and a repeated one gives the same report.
    """
    users = materialize(delivered.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("_user")).distinct())
    touched = F.col("user_id") == F.col("_user")
    stored = store.read(SESSIONS_TABLE)
    later = materialize(session_report_unordered(log.join(users, touched, "left_semi"), mapping))
    changes = materialize(compare_reports(stored.join(users, touched, "left_semi"), later))
    store.replace(SESSIONS_TABLE, stored.join(users, touched, "left_anti").unionByName(later))
    return changes


def refreshed_sessions_sql(since: str) -> str:
    """Reference SQL (DuckDB): the differences between the reports over the requests delivered by ``since`` and over all."""
    old = f"(SELECT l.* FROM http_log l LEFT JOIN http_log_arrival a USING (id) WHERE a.id IS NULL OR a.delivered_at <= TIMESTAMP '{since}')"
    values = ", ".join(f"CASE WHEN n.user_id IS NULL THEN o.{c} ELSE n.{c} END AS {c}" for c in REPORT_COLUMNS[2:])
    same = " AND ".join(f"o.{c} IS NOT DISTINCT FROM n.{c}" for c in REPORT_COLUMNS)
    return f"""
SELECT coalesce(n.user_id, o.user_id) AS user_id, coalesce(n.session_id, o.session_id) AS session_id,
       CASE WHEN o.user_id IS NULL THEN 'added' WHEN n.user_id IS NULL THEN 'removed' ELSE 'changed' END AS change, {values}
FROM ({session_report_sql(old)}) o FULL JOIN ({session_report_sql()}) n ON o.user_id = n.user_id AND o.session_id = n.session_id
WHERE NOT ({same})
"""
