"""Runnable jobs: each reads the source tables of a data folder and returns its result.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds one
Parquet source per table (``campaign.parquet``, ``reward_transaction.parquet``
and so on), and returns a DataFrame without collecting it.  Jobs that store
tables do so in a fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardlens import schemas
from rewardlens.operators import (
    attribution, behaviour, concurrency, engagement, filters, joins, quality, redemptions, rollup, sessions, stock,
)
from rewardlens.plans import daily_facts, load, session_refresh
from rewardlens.plans import report_changes as changes
from rewardlens.plans.reports import store_session_report
from rewardlens.session import materialize, prepare
from rewardlens.sources import tables
from rewardlens.sources.log_lines import GOOD_LOG_ROWS_SQL
from rewardlens.sources.store import write_report
from rewardlens.sources.tables import table_path


def _src(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    prepare(spark)
    return tables.read_sources(spark, data_dir)


# ---- peak engagement -------------------------------------------------------

def hourly_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per reward campaign and Singapore-local hour, whole history."""
    s = _src(spark, data_dir)
    return engagement.hourly_counts(s["reward_transaction"], s["reward_campaign"], s["campaign"])


def group_max_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest hourly count of each reward campaign."""
    return engagement.group_max(hourly_counts_job(spark, data_dir))


def keep_group_max_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hour tying its reward campaign's largest hourly count."""
    return engagement.keep_group_max(hourly_counts_job(spark, data_dir))


def peak_engagement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest Singapore-time hours per reward campaign, 2019-08-01 to 2019-08-30 inclusive; also stored."""
    s = _src(spark, data_dir)
    report = materialize(engagement.peak_engagement(s["reward_transaction"], s["reward_campaign"], s["campaign"]))
    write_report(_store(spark, "peaks"), schemas.PEAK_REPORT_TABLE, report)
    return report


def filter_local_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose Singapore time lies in [2019-08-01, 2019-08-30], with that time added."""
    s = _src(spark, data_dir)
    return filters.filter_local_range(s["reward_transaction"], engagement.DEFAULT_START, engagement.DEFAULT_END)


def join_reward_campaign_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions with their reward name and campaign id."""
    s = _src(spark, data_dir)
    return joins.join_reward_campaign(s["reward_transaction"], s["reward_campaign"])


def join_campaign_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reward campaigns with their campaign's name and status."""
    s = _src(spark, data_dir)
    return joins.join_campaign(s["reward_campaign"], s["campaign"])


# ---- weekly redemptions ----------------------------------------------------

def filter_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose status is exactly 'redeemed'."""
    return filters.filter_status(_src(spark, data_dir)["reward_transaction"])


def weekly_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 'redeemed' transactions per reward campaign and UTC week."""
    s = _src(spark, data_dir)
    return redemptions.weekly_counts(s["reward_transaction"], s["reward_campaign"])


def previous_period_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly counts with the previous non-empty week's count and the rounded change."""
    s = _src(spark, data_dir)
    weeks = redemptions.previous_period(redemptions.weekly_counts(s["reward_transaction"], s["reward_campaign"]))
    return weeks.select("reward_campaign_id", "week", "redeemed", "previous_redeemed", "pct_change")


def weekly_redemptions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly redemptions with the percentage change from the previous week that had any; also stored."""
    s = _src(spark, data_dir)
    report = materialize(redemptions.weekly_redemptions(s["reward_transaction"], s["reward_campaign"]))
    write_report(_store(spark, "weekly"), schemas.WEEKLY_REPORT_TABLE, report, schemas.WEEKLY_DISPLAY_NAMES)
    return report


# ---- sessions --------------------------------------------------------------

def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return tables.scan_http_log_table(spark, table_path(data_dir, "http_log"))


def _mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.scan_mapping_exact(spark, table_path(data_dir, "reward_campaign_relationship"))


def drop_null_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log requests that carry a user."""
    return filters.drop_null_users(_log(spark, data_dir))


def filter_method_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign views: log requests whose method is exactly GET."""
    return filters.filter_method(_log(spark, data_dir), sessions.VIEW_METHOD)


def previous_event_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request of a known user with the time of the user's previous request."""
    return sessions.previous_event_time(_log(spark, data_dir))


def session_boundary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request of a known user with its gap and whether it starts a session."""
    return sessions.session_boundary(_log(spark, data_dir))


def sessionize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request of a known user with its session number."""
    return sessions.sessionize(_log(spark, data_dir))


def session_bounds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last request time and request count of every session."""
    return sessions.session_bounds(_log(spark, data_dir))


def session_campaigns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The campaigns viewed in each session, in event order with repeats."""
    return sessions.session_campaigns(_log(spark, data_dir))


def session_rewards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rewards issued in each session, in event order with repeats."""
    return sessions.session_rewards(_log(spark, data_dir))


def campaign_reward_lists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reward ids mapped to each campaign id."""
    return sessions.campaign_reward_lists(_mapping(spark, data_dir))


def attribute_rewards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session's flag: does a viewed campaign map to an issued reward (order ignored)."""
    return sessions.attribute_rewards(_log(spark, data_dir), _mapping(spark, data_dir))


def attribute_rewards_ordered_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session's flag: is a reward issued after viewing a campaign that maps to it."""
    return sessions.attribute_rewards(_log(spark, data_dir), _mapping(spark, data_dir), ordered=True)


def session_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session report, order-free attribution; stored too, beside the requests that name no usable id."""
    log = _log(spark, data_dir)
    report = materialize(sessions.session_report(log, _mapping(spark, data_dir)))
    store_session_report(_store(spark, "sessions"), report, log)
    return report


def session_report_ordered_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session report where a reward must follow the view that accounts for it."""
    return sessions.session_report(_log(spark, data_dir), _mapping(spark, data_dir), ordered=True)


def attributed_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the sessions in which a viewed campaign maps to an issued reward."""
    report = sessions.session_report_unordered(_log(spark, data_dir), _mapping(spark, data_dir))
    return sessions.attributed_sessions(report)


def path_entity_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The campaign or reward id named by each view or reward request."""
    from rewardlens.functions.text import path_entity_id, path_segment
    log = _log(spark, data_dir)
    method = F.col("http_method")
    return (log.where(method.isin(sessions.VIEW_METHOD, sessions.REWARD_METHOD))
            .select("id",
                    F.when(method == sessions.VIEW_METHOD, F.lit("campaign")).otherwise(F.lit("reward")).alias("kind"),
                    path_segment("http_path").alias("segment"),
                    path_entity_id("http_path").alias("entity_id")))


# ---- projections and time columns ------------------------------------------

def project_alias_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reward campaign overview (stored under the display names 'Reward Id', 'Reward Name', ...)."""
    from rewardlens.operators.projection import reward_campaign_overview
    return reward_campaign_overview(_src(spark, data_dir)["reward_campaign"])


def to_local_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction times in Singapore wall-clock time, with local day and hour."""
    from rewardlens.operators.projection import local_times
    return local_times(_src(spark, data_dir)["reward_transaction"])


def trunc_week_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction times truncated to the Monday starting their UTC week."""
    from rewardlens.operators.projection import weeks
    return weeks(_src(spark, data_dir)["reward_transaction"])


# ---- scans -------------------------------------------------------------------

def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return tables.scan(spark, table_path(data_dir, "http_log_lines"), schemas.HTTP_LOG_LINES)


def scan_campaigns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The campaign source with its declared schema."""
    prepare(spark)
    return tables.scan_campaigns(spark, table_path(data_dir, "campaign"))


def scan_reward_campaigns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reward campaign source with its declared schema."""
    prepare(spark)
    return tables.scan_reward_campaigns(spark, table_path(data_dir, "reward_campaign"))


def scan_reward_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reward transaction source with its declared schema."""
    prepare(spark)
    return tables.scan_reward_transactions(spark, table_path(data_dir, "reward_transaction"))


def scan_campaign_rewards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The campaign-to-reward mapping with all-digit ids normalized."""
    prepare(spark)
    return tables.scan_campaign_rewards(spark, table_path(data_dir, "reward_campaign_relationship"))


def scan_http_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered raw log lines split into fields."""
    from rewardlens.sources.log_lines import scan_http_log
    return scan_http_log(_lines(spark, data_dir))


def conform_types_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log lines whose timestamp field does not convert."""
    from rewardlens.sources.log_lines import invalid_log_timestamps
    return invalid_log_timestamps(_lines(spark, data_dir))


def assign_row_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load-order row ids of the non-blank raw log lines."""
    from rewardlens.sources.log_lines import assign_row_ids
    return assign_row_ids(_lines(spark, data_dir))


# ---- validation --------------------------------------------------------------

def check_primary_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids that occur more than once."""
    from rewardlens.operators.quality import check_primary_key
    return check_primary_key(_src(spark, data_dir)["reward_transaction"], ["id"])


def check_not_null_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing required values across the five tables."""
    from rewardlens.operators.quality import check_not_null
    return check_not_null(_src(spark, data_dir))


def check_max_length_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text values longer than their declared limit across the five tables."""
    from rewardlens.operators.quality import check_max_length
    return check_max_length(_src(spark, data_dir))


def check_foreign_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reward campaigns and transactions whose parent row does not exist."""
    from rewardlens.operators.quality import check_foreign_key
    return check_foreign_key(_src(spark, data_dir))


def check_log_paths_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """View and reward requests whose path names no usable id."""
    from rewardlens.operators.quality import check_log_paths
    return check_log_paths(_log(spark, data_dir))


# ---- stored tables -------------------------------------------------------------

def _store(spark: SparkSession, label: str):
    from rewardlens.session import run_folder
    from rewardlens.sources.store import TableStore
    prepare(spark)
    return TableStore(spark, run_folder(spark, label))


def create_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the stored tables that are missing, here none, so that all keep their rows; list the stored schemas."""
    from rewardlens.sources.store import create_tables, reload_table, stored_schema_rows
    store = _store(spark, "create-tables")
    for name, rows in _src(spark, data_dir).items():
        reload_table(store, name, rows)
    create_tables(store)
    return spark.createDataFrame(
        stored_schema_rows(store),
        "table_name string, position int, column_name string, data_type string, nullable boolean")


def reload_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the stored campaign table from its source and read it back."""
    from rewardlens.sources.store import reload_table
    store = _store(spark, "reload")
    reload_table(store, "campaign", _src(spark, data_dir)["campaign"])
    return store.read("campaign")


def truncate_cascade_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the five tables, empty campaign with its dependents, and count what is left."""
    from functools import reduce
    from rewardlens.sources.store import reload_table, truncate_cascade
    store = _store(spark, "truncate")
    sources = _src(spark, data_dir)
    for name in schemas.TABLES:
        reload_table(store, name, sources[name])
    truncate_cascade(store, "campaign")
    counts = [store.read(name).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count") for name in schemas.TABLES]
    return reduce(lambda a, b: a.unionByName(b), counts)


def scan_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole stored reward_transaction table, read by name."""
    prepare(spark)
    return tables.scan_table(spark, data_dir, "reward_transaction")


def write_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the weekly report under its display names and read it back."""
    from rewardlens.sources.store import read_report
    store = _store(spark, "write-report")
    s = _src(spark, data_dir)
    report = redemptions.weekly_redemptions(s["reward_transaction"], s["reward_campaign"])
    write_report(store, schemas.WEEKLY_REPORT_TABLE, report, schemas.WEEKLY_DISPLAY_NAMES)
    return read_report(store, schemas.WEEKLY_REPORT_TABLE, schemas.WEEKLY_DISPLAY_NAMES)


def write_report_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the session report with its lists as JSON text and read it back."""
    from rewardlens.sources.store import read_report, write_report_json
    store = _store(spark, "write-json")
    report = sessions.session_report_unordered(_log(spark, data_dir), _mapping(spark, data_dir))
    write_report_json(store, schemas.SESSION_REPORT_TABLE, report, ["campaigns", "rewards_issued"])
    return read_report(store, schemas.SESSION_REPORT_TABLE)


def load_all_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load the five sources into a fresh store; returns the violation counts."""
    from rewardlens.plans.load import LoadRejected, load_all, load_sources
    store = _store(spark, "load")
    try:
        summary = load_all(store, load_sources(spark, data_dir))
    except LoadRejected as rejected:
        summary = rejected.summary
    return spark.createDataFrame([(r["table_name"], r["rule"], int(r["violations"])) for r in summary],
                                 "table_name string, rule string, violations bigint")


def load_valid_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid rows of all five tables and set the rest aside; returns the rules that rejected rows break."""
    sources = load.load_sources(spark, data_dir)
    sources["reward_transaction"] = tables.scan(
        spark, table_path(data_dir, "reward_transaction_arrival"), schemas.REWARD_TRANSACTION_ARRIVAL)
    return load.load_valid_rows(_store(spark, "load-valid"), sources)


def run_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the five tables as given, then compute and store the three reports; rows per stored table."""
    from rewardlens.plans.reports import run_reports
    from rewardlens.sources.store import reload_table
    store = _store(spark, "reports")
    sources = _src(spark, data_dir)
    for name in schemas.TABLES:
        reload_table(store, name, sources[name])
    return spark.createDataFrame(run_reports(store, store), "table_name string, row_count bigint")


def raw_to_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load (recording violations rather than rejecting) and report, end to end; one row per step."""
    from rewardlens.plans.load import load_sources
    from rewardlens.plans.reports import raw_to_reports
    store = _store(spark, "pipeline")
    steps = raw_to_reports(spark, load_sources(spark, data_dir), store, reject_on_violation=False)
    return spark.createDataFrame(steps, "step string, target string, row_count bigint")


def run_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The peak-engagement SQL report for 2019-08-05 to 2019-08-20, bounds bound as parameters."""
    from rewardlens.plans.sql_reports import peak_engagement_sql
    s = _src(spark, data_dir)
    return peak_engagement_sql(spark, s["reward_transaction"], s["reward_campaign"], s["campaign"],
                               "2019-08-05", "2019-08-20")


# ---- sorting, paging and search ---------------------------------------------------

def sort_peaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The peak report numbered busiest first."""
    from rewardlens.operators.browse import positioned
    s = _src(spark, data_dir)
    peaks = engagement.busiest_hours(s["reward_transaction"], s["reward_campaign"], s["campaign"])
    return positioned(peaks, engagement.sort_peaks(peaks),
                      ["campaign_name", "no_of_transactions", "date", "time"])


def sort_weekly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly report numbered by reward campaign id, then week (NULL last)."""
    from rewardlens.operators.browse import positioned
    s = _src(spark, data_dir)
    report = redemptions.weekly_redemptions_by_campaign(s["reward_transaction"], s["reward_campaign"])
    return positioned(report, redemptions.weekly_order(),
                      ["reward_name", "reward_redeemed_count", "pct_change_prev_week", "week"])


def sort_user_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests of known users numbered by user, time (NULL last) and id."""
    from rewardlens.operators.browse import positioned
    log = filters.drop_null_users(_log(spark, data_dir))
    return positioned(log, sessions.user_event_order(), ["id", "user_id", "timestamp"])


def sort_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session report numbered by session start, latest first, then user and session."""
    from rewardlens.operators.browse import positioned, sort_report
    report = sessions.session_report_unordered(_log(spark, data_dir), _mapping(spark, data_dir))
    order = sort_report(report, [("session_start", False)], ["user_id", "session_id"])
    return positioned(report, order, ["user_id", "session_id", "session_start"])


def page_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page 3 (from 0) of 10 rows of the session report ordered by user and session."""
    from rewardlens.operators.browse import page_report
    report = sessions.session_report_unordered(_log(spark, data_dir), _mapping(spark, data_dir))
    page = page_report(report, [F.col("user_id").asc(), F.col("session_id").asc()], page=3, size=10)
    return page.select("position", *sessions.REPORT_COLUMNS)


def search_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly report rows containing both 'kopi' and '2019-08', ignoring case."""
    from rewardlens.operators.browse import search_report
    s = _src(spark, data_dir)
    return search_report(redemptions.weekly_redemptions(s["reward_transaction"], s["reward_campaign"]), "kopi 2019-08")


# ---- delivered log lines -----------------------------------------------------------

def ingest_log_file_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered raw log lines into a fresh stored log."""
    from rewardlens.plans.ingest import ingest_log_lines
    store = _store(spark, "ingest")
    ingest_log_lines(store, _lines(spark, data_dir), "http_log_lines")
    return store.read("http_log")


def session_report_all_logs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session report over the stored log plus the good rows of the delivered raw lines."""
    from rewardlens.plans.ingest import split_delivery
    good, _ = split_delivery(_lines(spark, data_dir))
    events = _log(spark, data_dir).unionByName(good)
    return sessions.session_report(events, _mapping(spark, data_dir))


# ---- behaviour over time ---------------------------------------------------------------

def redemption_latency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reward campaign, how long issued transactions took to be redeemed."""
    s = _src(spark, data_dir)
    return behaviour.redemption_latency(s["reward_transaction"], s["reward_campaign"])


def campaign_view_conversion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign and local day, viewing sessions and those that were issued a mapped reward."""
    mapping = _mapping(spark, data_dir)
    return behaviour.view_conversion(sessions.session_report_unordered(_log(spark, data_dir), mapping), mapping)


def campaign_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign and week, page views and viewers beside the transactions and redemptions of its rewards."""
    s = _src(spark, data_dir)
    return behaviour.campaign_performance(s["http_log"], s["reward_transaction"], s["reward_campaign"], s["campaign"])


def campaign_reward_affinity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaigns and rewards that occur in one session, how far above chance, and whether they are mapped."""
    return behaviour.reward_affinity(sessions.session_lists(_log(spark, data_dir)), _mapping(spark, data_dir))


def user_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly cohorts of users and how many of each come back."""
    return behaviour.user_retention(_log(spark, data_dir))


def active_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users of each Singapore-local day, and of the 7 and 30 days that end with it."""
    return behaviour.active_users(_log(spark, data_dir))


def outstanding_rewards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reward campaign and week, issued rewards that opened, closed and are still open."""
    arrivals = spark.read.parquet(table_path(data_dir, "reward_transaction_arrival"))
    return stock.outstanding_rewards(arrivals, _src(spark, data_dir)["reward_campaign"])


def redemption_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redemptions to expect of each reward campaign in the week of 2019-09-30, and in the four before beside what came."""
    s = _src(spark, data_dir)
    return stock.redemption_forecast(s["reward_transaction"], s["reward_campaign"], dt.datetime(2019, 9, 30))


def late_arrival_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and delivery day, how far behind event time rows arrive."""
    transactions = spark.read.parquet(table_path(data_dir, "reward_transaction_arrival"))
    requests = _log(spark, data_dir).join(spark.read.parquet(table_path(data_dir, "http_log_arrival")), "id")
    return behaviour.arrival_profile(transactions, "reward_transaction", "updated_at").union(
        behaviour.arrival_profile(requests, "http_log", "timestamp"))


# ---- deliveries, attribution and levels --------------------------------------------------

SESSIONS_SINCE = "2019-09-23 00:00:00"
REPORTS_SINCE = "2019-08-26 00:00:00"


def store_facts_by_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store transactions and log requests by UTC day; one row per stored day."""
    store, s = _store(spark, "facts-by-day"), _src(spark, data_dir)
    for table in daily_facts.FACT_TIMES:
        daily_facts.store_by_day(store, table, s[table])
    return daily_facts.stored_days(store)


def refresh_session_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the session report as of 2019-09-23, bring it up to date with what came later, and return the changes."""
    store, log, mapping = _store(spark, "refresh-sessions"), _log(spark, data_dir), _mapping(spark, data_dir)
    late = spark.read.parquet(table_path(data_dir, "http_log_arrival")).where(
        F.col("delivered_at") > F.lit(SESSIONS_SINCE).cast("timestamp_ntz")).select("id")
    store.replace(session_refresh.SESSIONS_TABLE, sessions.session_report_unordered(log.join(late, "id", "left_anti"), mapping))
    return session_refresh.refresh_session_report(store, log, log.join(late, "id", "left_semi"), mapping)


def reward_view_attribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each issued reward with the campaign view that accounts for it."""
    return attribution.attribute_views(_log(spark, data_dir), _mapping(spark, data_dir))


def open_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per Singapore-local hour, the most sessions open at the same moment."""
    return concurrency.open_sessions(materialize(sessions.session_bounds(_log(spark, data_dir))))


def transaction_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, redemptions and distinct ids at every level of the campaign hierarchy."""
    s = _src(spark, data_dir)
    return rollup.transaction_rollup(s["reward_transaction"], s["reward_campaign"], s["campaign"])


def report_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the peak and weekly reports as of 2019-08-26 and as of now, and return the rows that differ."""
    store, s = _store(spark, "report-changes"), _src(spark, data_dir)
    rows = tables.scan(spark, table_path(data_dir, "reward_transaction_arrival"), schemas.REWARD_TRANSACTION_ARRIVAL)
    for delivered in (rows.where(F.col("delivered_at") <= F.lit(REPORTS_SINCE).cast("timestamp_ntz")), rows):
        changes.store_reports(store, delivered, s["reward_campaign"], s["campaign"])
    return changes.report_changes(store)


# ---- reference SQL (DuckDB) of the composed jobs ---------------------------------------

REFRESH_SESSION_REPORT_SQL = session_refresh.refreshed_sessions_sql(SESSIONS_SINCE)
REPORT_CHANGES_SQL = changes.report_changes_sql(REPORTS_SINCE)

SORT_PEAKS_SQL = """
SELECT row_number() OVER (ORDER BY no_of_transactions DESC, campaign_name ASC NULLS LAST, time, date) AS position,
       campaign_name, no_of_transactions, date, time
FROM (""" + engagement.PEAK_ENGAGEMENT_SQL + ")"

SORT_WEEKLY_SQL = "WITH " + redemptions._WEEKLY_CTE + f"""
SELECT row_number() OVER (ORDER BY reward_campaign_id, week ASC NULLS LAST) AS position,
       reward_name, CAST(n AS BIGINT) AS reward_redeemed_count,
       CAST(({redemptions._PCT}) AS DOUBLE) / 100 AS pct_change_prev_week, CAST(week AS TIMESTAMP) AS week
FROM lagged
"""

SORT_USER_EVENTS_SQL = """
SELECT row_number() OVER (ORDER BY user_id, timestamp ASC NULLS LAST, id) AS position, id, user_id, timestamp
FROM http_log WHERE user_id IS NOT NULL
"""

SORT_REPORT_SQL = """
SELECT row_number() OVER (ORDER BY session_start DESC NULLS LAST, user_id, session_id) AS position,
       user_id, session_id, session_start
FROM (""" + sessions.SESSION_REPORT_SQL + ")"

CAMPAIGN_VIEW_CONVERSION_SQL = """
WITH s AS (SELECT *, row_number() OVER () AS n FROM (""" + sessions.SESSION_REPORT_SQL + """)),
v AS (SELECT DISTINCT n, session_start, rewards_issued, unnest(campaigns) AS campaign_id FROM s)
SELECT campaign_id, date_trunc('day', session_start + INTERVAL 8 HOUR)::TIMESTAMP AS date, count(*),
       count(*) FILTER (EXISTS (SELECT 1 FROM reward_campaign_relationship m WHERE m.campaign_id = CAST(v.campaign_id AS VARCHAR)
                                AND list_contains(CAST(v.rewards_issued AS VARCHAR[]), m.reward_id)))
FROM v GROUP BY ALL
"""

CAMPAIGN_REWARD_AFFINITY_SQL = """
WITH s AS (SELECT row_number() OVER () AS n, campaigns, rewards_issued FROM (""" + sessions.SESSION_REPORT_SQL + """)),
c AS (SELECT DISTINCT n, unnest(campaigns) AS campaign_id FROM s), r AS (SELECT DISTINCT n, unnest(rewards_issued) AS reward_id FROM s),
cn AS (SELECT campaign_id, count(*) AS cs FROM c GROUP BY 1), rn AS (SELECT reward_id, count(*) AS rs FROM r GROUP BY 1)
SELECT campaign_id, reward_id, count(*), count(*)::DOUBLE * (SELECT count(*) FROM s) / (any_value(cs)::DOUBLE * any_value(rs)),
       EXISTS (SELECT 1 FROM reward_campaign_relationship m WHERE m.campaign_id = CAST(c.campaign_id AS VARCHAR)
               AND m.reward_id = CAST(r.reward_id AS VARCHAR))
FROM c JOIN r USING (n) JOIN cn USING (campaign_id) JOIN rn USING (reward_id) GROUP BY ALL
"""

PAGE_REPORT_SQL = """
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY user_id, session_id) AS position, *
    FROM (""" + sessions.SESSION_REPORT_SQL + """)
) WHERE position BETWEEN 31 AND 40
"""

SEARCH_REPORT_SQL = """
SELECT * FROM (""" + redemptions.WEEKLY_REDEMPTIONS_SQL + """) r
WHERE lower(concat_ws(' ', coalesce(reward_name, ''), CAST(reward_redeemed_count AS VARCHAR),
                      coalesce(CAST(pct_change_prev_week AS VARCHAR), ''),
                      coalesce(strftime(week, '%Y-%m-%d %H:%M:%S'), ''))) LIKE '%kopi%'
  AND lower(concat_ws(' ', coalesce(reward_name, ''), CAST(reward_redeemed_count AS VARCHAR),
                      coalesce(CAST(pct_change_prev_week AS VARCHAR), ''),
                      coalesce(strftime(week, '%Y-%m-%d %H:%M:%S'), ''))) LIKE '%2019-08%'
"""

SESSION_REPORT_ALL_LOGS_SQL = sessions.session_report_sql(
    events="(SELECT id, timestamp, http_method, http_path, user_id FROM http_log UNION ALL SELECT * FROM ("
           + GOOD_LOG_ROWS_SQL + "))")


# ---- continuous jobs (run over everything delivered, then stop) -------------------

def stream_hourly_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts kept by a stream over the delivered transaction files."""
    from rewardlens.session import run_folder
    from rewardlens.streaming import continuous
    s = _src(spark, data_dir)
    store = _store(spark, "hourly-counts")
    stream = continuous.table_stream(spark, data_dir, "reward_transaction", schemas.REWARD_TRANSACTION)
    continuous.start_hourly_counts(stream, s["reward_campaign"], s["campaign"], store,
                                   run_folder(spark, "checkpoint")).awaitTermination()
    return continuous.read_hourly_counts(store, s["reward_campaign"], s["campaign"])


def stream_weekly_redemptions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly report kept by a stream over the delivered transaction files."""
    from rewardlens.session import run_folder
    from rewardlens.streaming import continuous
    s = _src(spark, data_dir)
    store = _store(spark, "stream-weekly")
    stream = continuous.table_stream(spark, data_dir, "reward_transaction", schemas.REWARD_TRANSACTION)
    continuous.start_weekly_redemptions(stream, s["reward_campaign"], store,
                                        run_folder(spark, "checkpoint")).awaitTermination()
    return continuous.read_weekly_report(store)


def stream_session_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions written by a stream over the delivered request log, flushed at the end of input."""
    from rewardlens.session import run_folder
    from rewardlens.streaming import continuous
    store = _store(spark, "stream-sessions")
    mapping = _mapping(spark, data_dir)
    stream = continuous.table_stream(spark, data_dir, "http_log", schemas.HTTP_LOG)
    continuous.start_session_report(stream, mapping, store, run_folder(spark, "checkpoint")).awaitTermination()
    continuous.flush_open_sessions(store, _log(spark, data_dir), mapping)
    return continuous.read_session_report(store)


def stream_log_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored log after a stream ingested the delivered raw log lines."""
    from rewardlens.session import run_folder
    from rewardlens.streaming import continuous
    store = _store(spark, "stream-ingest")
    stream = continuous.table_stream(spark, data_dir, "http_log_lines", schemas.HTTP_LOG_LINES)
    continuous.start_log_ingest(stream, store, run_folder(spark, "checkpoint")).awaitTermination()
    return store.read("http_log")


def stream_transaction_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current state of every transaction, kept by a stream over the delivered states."""
    from rewardlens.session import run_folder
    from rewardlens.streaming import continuous
    store = _store(spark, "stream-transactions")
    stream = continuous.table_stream(spark, data_dir, "reward_transaction_arrival", schemas.REWARD_TRANSACTION_ARRIVAL)
    continuous.start_transaction_merge(stream, store, run_folder(spark, "checkpoint")).awaitTermination()
    return continuous.read_transactions(store)


def stream_orphan_release_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transactions stored by a stream that holds each row back until its parent is stored."""
    from rewardlens.session import run_folder
    from rewardlens.streaming import continuous, orphans
    store = _store(spark, "orphan-release")
    sources = {"campaign": ("campaign", schemas.CAMPAIGN), "reward_campaign": ("reward_campaign", schemas.REWARD_CAMPAIGN),
               "reward_transaction": ("reward_transaction_arrival", schemas.REWARD_TRANSACTION_ARRIVAL)}
    streams = {name: continuous.table_stream(spark, data_dir, table, schema) for name, (table, schema) in sources.items()}
    orphans.start_orphan_release(streams, store, run_folder(spark, "checkpoint")).awaitTermination()
    return store.read("reward_transaction").select("arrival_id", "id", "status", "updated_at", "reward_campaign_id")


CURRENT_TRANSACTIONS_SQL = """
SELECT id, status, updated_at, reward_campaign_id FROM reward_transaction_arrival
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, arrival_id DESC) = 1
"""

STREAM_SESSION_REPORT_SQL = sessions.session_report_sql(
    events="(SELECT * FROM http_log WHERE timestamp IS NOT NULL)")


# Row counts of the stored reports and of the path-issue table.
RUN_REPORTS_SQL = (
    "SELECT 'sql_task_a_result' AS table_name, count(*) AS row_count FROM (" + engagement.PEAK_ENGAGEMENT_SQL + ")"
    " UNION ALL SELECT 'sql_task_b_result', count(*) FROM (" + redemptions.WEEKLY_REDEMPTIONS_SQL + ")"
    " UNION ALL SELECT 'http_log_analyze_task_result', count(*) FROM (" + sessions.SESSION_REPORT_SQL + ")"
    " UNION ALL SELECT 'http_log_path_issues', count(*) FROM (" + quality.CHECK_LOG_PATHS_SQL + ")")

_LOAD_COUNTS = " UNION ALL ".join(
    f"SELECT 'load', '{name}', count(*) FROM {name}" for name in schemas.TABLES)

# Steps of the end-to-end run: the 20 violation counts, the loaded row counts, the report row counts.
RAW_TO_REPORTS_SQL = (
    "SELECT 'validate' AS step, table_name || '.' || rule AS target, violations AS row_count FROM ("
    + load.LOAD_ALL_SQL + ") UNION ALL " + _LOAD_COUNTS
    + " UNION ALL SELECT 'report', table_name, row_count FROM (" + RUN_REPORTS_SQL + ")")
