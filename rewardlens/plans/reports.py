"""Computing and storing the three reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rewardlens import schemas
from rewardlens.operators import engagement, quality, redemptions, sessions
from rewardlens.plans.load import LoadRejected, load_all
from rewardlens.sources.store import TableStore, typed, write_report, write_report_json

# Stored table of view and reward requests that name no usable id.
PATH_ISSUES_TABLE = "http_log_path_issues"


def compute_reports(tables: dict[str, DataFrame], start: str = engagement.DEFAULT_START,
                    end: str = engagement.DEFAULT_END) -> dict[str, DataFrame]:
    """The three reports over the five tables, as lazy DataFrames keyed by stored name."""
    tx, rc, campaign = tables["reward_transaction"], tables["reward_campaign"], tables["campaign"]
    return {
        schemas.PEAK_REPORT_TABLE: engagement.peak_engagement(tx, rc, campaign, start, end),
        schemas.WEEKLY_REPORT_TABLE: redemptions.weekly_redemptions(tx, rc),
        schemas.SESSION_REPORT_TABLE: sessions.session_report(
            tables["http_log"], tables["reward_campaign_relationship"]),
    }


def store_session_report(target: TableStore, report: DataFrame, log: DataFrame) -> None:
    """Store the session report with its lists as JSON text, and the requests of ``log`` that it cannot place."""
    write_report_json(target, schemas.SESSION_REPORT_TABLE, report, ["campaigns", "rewards_issued"])
    target.replace(PATH_ISSUES_TABLE, quality.check_log_paths(log))


def run_reports(source: TableStore, target: TableStore, start: str = engagement.DEFAULT_START,
                end: str = engagement.DEFAULT_END) -> list[tuple[str, int]]:
    """Compute the reports from the stored tables of ``source`` and store each in ``target``.

    Earlier report rows and schemas are replaced.  View and reward requests
    whose path names no id are stored in their own table rather than
    silently dropped.  Returns (stored table, rows) for each table written.
    """
    tables = {name: source.read(name) for name in schemas.TABLES}
    reports = compute_reports(tables, start, end)
    write_report(target, schemas.PEAK_REPORT_TABLE, reports[schemas.PEAK_REPORT_TABLE])
    write_report(target, schemas.WEEKLY_REPORT_TABLE, reports[schemas.WEEKLY_REPORT_TABLE],
                 schemas.WEEKLY_DISPLAY_NAMES)
    store_session_report(target, reports[schemas.SESSION_REPORT_TABLE], tables["http_log"])
    names = [schemas.PEAK_REPORT_TABLE, schemas.WEEKLY_REPORT_TABLE, schemas.SESSION_REPORT_TABLE,
             PATH_ISSUES_TABLE]
    return [(n, target.row_count(n)) for n in names]


def raw_to_reports(spark: SparkSession, sources: dict[str, DataFrame], store: TableStore,
                   reject_on_violation: bool = True) -> list[tuple[str, str, int]]:
    """Load and validate the five sources into ``store``, then compute and store the reports.

    With ``reject_on_violation`` (the default) a violation raises
    ``LoadRejected`` and nothing is written.  Otherwise the violation counts
    are stored in ``load_violations`` and the load goes ahead.  Returns
    (step, table, rows or violations) rows describing what was done.
    """
    steps: list[tuple[str, str, int]] = []
    try:
        summary = load_all(store, sources)
    except LoadRejected as rejected:
        if reject_on_violation:
            raise
        summary = rejected.summary
        store.replace_together({name: typed(sources[name], schema) for name, schema in schemas.TABLES.items()})
    store.replace("load_violations", spark.createDataFrame(
        [(r["table_name"], r["rule"], int(r["violations"])) for r in summary],
        "table_name string, rule string, violations bigint"))
    steps += [("validate", f"{r['table_name']}.{r['rule']}", int(r["violations"])) for r in summary]
    steps += [("load", name, store.row_count(name)) for name in schemas.TABLES]
    steps += [("report", name, rows) for name, rows in run_reports(store, store)]
    return steps
