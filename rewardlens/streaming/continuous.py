"""Continuous forms of the reports and of log ingestion.

Sources are landing folders that delivered Parquet files appear in; a file
name pattern picks one table's files.  Every query keeps its progress in a
checkpoint folder and writes through ``foreachBatch`` into a ``TableStore``
in a way that a replayed micro-batch cannot double count:

* hourly counts: update mode with a watermark; the local days a batch touched
  are written anew and switched to in one step;
* weekly redemptions: complete mode (one row per reward campaign and week),
  the stored report replaced each batch;
* sessions: session windows with a watermark in append mode, each closed
  session written once in a segment named after its stream and batch;
* transactions: each batch merges newer states into the stored rows of the id
  ranges it touched, which are written anew and switched to in one step;
* log ingestion: each batch appends the lines that are not stored yet.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rewardlens import schemas
from rewardlens.functions.time import LOCAL_UTC_OFFSET_HOURS, to_local_time, trunc_day, trunc_hour, trunc_week
from rewardlens.operators import sessions as sess
from rewardlens.operators.engagement import campaign_names
from rewardlens.operators.redemptions import previous_period, weekly_order
from rewardlens.plans.ingest import ingest_log_lines
from rewardlens.session import prepare
from rewardlens.sources.store import TableStore, write_report

HOURLY_COLUMNS = ["reward_campaign_id", "campaign_name", "date", "time", "no_of_transactions"]
HOURLY_DAY = "local_day"
HOURLY_TABLE = "hourly_counts"
HOURLY_SCHEMA = "reward_campaign_id bigint, time timestamp_ntz, no_of_transactions bigint"
WEEKLY_TABLE = schemas.WEEKLY_REPORT_TABLE
CLOSED_SESSIONS_TABLE = "closed_sessions"
TRANSACTIONS_TABLE = "current_transactions"
TRANSACTION_STATE = "id bigint, status string, updated_at timestamp_ntz, reward_campaign_id bigint, arrival_id bigint"


def landing_stream(spark: SparkSession, folder: str, pattern: str, schema: StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files named like ``pattern`` that land in ``folder``, oldest first."""
    reader = (spark.readStream.schema(schema).option("pathGlobFilter", pattern)
              .option("latestFirst", "false"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def table_stream(spark: SparkSession, data_dir: str, table: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of one table of a data folder, whether it is one ``<table>.parquet`` file or a folder of parts."""
    path = f"{data_dir.rstrip('/')}/{table}.parquet"
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return landing_stream(spark, path, "*.parquet", schema, max_files_per_trigger)
    return landing_stream(spark, data_dir, f"{table}.parquet", schema, max_files_per_trigger)


def _start(df: DataFrame, mode: str, handler, checkpoint: str, name: str, once: bool) -> StreamingQuery:
    writer = (df.writeStream.outputMode(mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint).queryName(name))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def _has_files(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def _stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gives a stream and keeps in its checkpoint folder."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


# ---- hourly counts ---------------------------------------------------------

def start_hourly_counts(tx_stream: DataFrame, rc: DataFrame, campaign: DataFrame, store: TableStore,
                        checkpoint: str, lateness: str = "8 days",
                        offset_hours: float = LOCAL_UTC_OFFSET_HOURS, once: bool = True) -> StreamingQuery:
    """Keep transaction counts per reward campaign and local hour in ``store``.

    Rows up to ``lateness`` behind the newest local hour seen still count;
    state for older hours is dropped, and the query's progress reports how many
    rows came too late (``late_rows``).  Each batch writes the local days it
    touched to a folder of its own; a stored list of the current folder of each
    day then switches to it in one step.  A stop at any point leaves the earlier
    days readable, and a replayed batch writes the same counts again.  Names are
    added when reading, so a renamed campaign keeps its counts.
    """
    spark = tx_stream.sparkSession
    prepare(spark)
    names = campaign_names(rc, campaign).select("_rc_id")
    hours = (tx_stream.where(F.col("updated_at").isNotNull())
             .join(names, F.col("reward_campaign_id") == F.col("_rc_id"), "inner")
             .select("reward_campaign_id",
                     trunc_hour(to_local_time("updated_at", offset_hours)).cast("timestamp").alias("_hour"))
             .withWatermark("_hour", lateness)
             .groupBy("reward_campaign_id", "_hour")
             .agg(F.count(F.lit(1)).alias("no_of_transactions")))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        local = F.col("_hour").cast("timestamp_ntz")
        changed = batch.select("reward_campaign_id", local.alias("time"), "no_of_transactions",
                               F.date_format(local, "yyyy-MM-dd").alias(HOURLY_DAY))
        # Days touched by one batch: bounded by the lateness window, so collecting them is small.
        days = {r[0] for r in changed.select(HOURLY_DAY).distinct().collect()}
        if days:
            current = _part_folders(store, HOURLY_TABLE)
            touched = [folder for day, folder in current.items() if day in days]
            if touched:
                kept = spark.read.schema(HOURLY_SCHEMA).parquet(*touched).join(
                    changed.select("reward_campaign_id", "time"), ["reward_campaign_id", "time"], "left_anti")
                changed = changed.unionByName(kept.withColumn(HOURLY_DAY, F.date_format("time", "yyyy-MM-dd")))
            changed = changed.repartition(HOURLY_DAY, F.pmod(F.xxhash64("reward_campaign_id"), F.lit(8)))
            _switch_parts(store, HOURLY_TABLE, changed, HOURLY_DAY, days, current)
        batch.unpersist()

    return _start(hours, "update", upsert, checkpoint, "hourly_counts", once)


def _part_folders(store: TableStore, table: str) -> dict[str, str]:
    """The current folder of each part (a local day, or a range of ids) of a table kept in parts."""
    return dict(store.read(table).collect()) if store.exists(table) else {}


def _switch_parts(store: TableStore, table: str, rows: DataFrame, part: str, parts: set[str], current: dict[str, str]) -> None:
    """Write the whole new content of ``parts`` to a new folder, then let the stored list of folders name it."""
    version = f"{store.root}/{table}_parts/{uuid.uuid4().hex}"
    rows.write.partitionBy(part).parquet(version)
    folders = current | {value: f"{version}/{part}={value}" for value in parts}
    store.replace(table, store.spark.createDataFrame(sorted(folders.items()), "part string, folder string").coalesce(1))


def read_hourly_counts(store: TableStore, rc: DataFrame, campaign: DataFrame) -> DataFrame:
    """The hourly counts kept by ``start_hourly_counts``, with the campaigns' present names."""
    folders = list(_part_folders(store, HOURLY_TABLE).values())
    spark = store.spark
    counts = spark.read.schema(HOURLY_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], HOURLY_SCHEMA)
    return (counts.join(campaign_names(rc, campaign), F.col("reward_campaign_id") == F.col("_rc_id"))
            .withColumn("date", trunc_day("time")).select(*HOURLY_COLUMNS))


def late_rows(query: StreamingQuery) -> int:
    """Rows that the query's recent batches left out because they came after their state was dropped."""
    return sum(operator["numRowsDroppedByWatermark"] for progress in query.recentProgress for operator in progress["stateOperators"])


# ---- current transactions ------------------------------------------------------

def start_transaction_merge(arrivals: DataFrame, store: TableStore, checkpoint: str, range_ids: int = 1_000_000,
                            once: bool = True) -> StreamingQuery:
    """Keep one row per transaction id in ``store``: its state with the latest time, then the latest arrival.

    Rows are stored by ranges of ``range_ids`` ids, and a batch rewrites only
    the ranges it brings changes for.  New ids lie close together, so that is
    a small part of the table.  A state without a time is older than any with
    one.  The order of deliveries does not matter and a replayed batch changes
    nothing.  Rows without an id are left out.
    """
    spark = arrivals.sparkSession
    prepare(spark)

    def latest(rows: DataFrame) -> DataFrame:
        state = F.struct("updated_at", "arrival_id", "status", "reward_campaign_id")
        return rows.groupBy("id").agg(F.max(state).alias("s")).select(
            "id", "s.status", "s.updated_at", "s.reward_campaign_id", "s.arrival_id")

    def merge(batch: DataFrame, batch_id: int) -> None:
        id_range = F.floor(F.col("id") / range_ids).cast("string").alias("id_range")
        newer = latest(batch.where(F.col("id").isNotNull())).persist()
        ranges = {r[0] for r in newer.select(id_range).distinct().collect()}
        if ranges:
            current = _part_folders(store, TRANSACTIONS_TABLE)
            touched = [folder for name, folder in current.items() if name in ranges]
            if touched:
                merged = latest(newer.unionByName(spark.read.schema(TRANSACTION_STATE).parquet(*touched)))
            else:
                merged = newer
            _switch_parts(store, TRANSACTIONS_TABLE, merged.select("*", id_range), "id_range", ranges, current)
        newer.unpersist()

    return _start(arrivals, "append", merge, checkpoint, "transaction_merge", once)


def read_transactions(store: TableStore) -> DataFrame:
    """The current state of every transaction kept by ``start_transaction_merge``."""
    folders = list(_part_folders(store, TRANSACTIONS_TABLE).values())
    spark = store.spark
    states = spark.read.schema(TRANSACTION_STATE).parquet(*folders) if folders else spark.createDataFrame([], TRANSACTION_STATE)
    return states.drop("arrival_id")


# ---- weekly redemptions -----------------------------------------------------------

def start_weekly_redemptions(tx_stream: DataFrame, rc: DataFrame, store: TableStore, checkpoint: str,
                             status: str = "redeemed", once: bool = True) -> StreamingQuery:
    """Keep the stored weekly report current: counts per reward campaign and UTC week.

    The state holds one count per (reward campaign, week), so late rows of
    any age still count, also after a reward is renamed; each batch recomputes
    the week-over-week change from the full counts and replaces the stored
    report, which has the same columns as the one stored by the batch report.
    """
    prepare(tx_stream.sparkSession)
    names = rc.select(F.col("id").alias("_rc_id"), "reward_name")
    counts = (tx_stream.where(F.col("status") == F.lit(status))
              .join(names.select("_rc_id"), F.col("reward_campaign_id") == F.col("_rc_id"), "inner")
              .groupBy("reward_campaign_id", trunc_week("updated_at").alias("week"))
              .agg(F.count(F.lit(1)).alias("redeemed")))

    def replace(batch: DataFrame, batch_id: int) -> None:
        named = batch.persist().join(names, F.col("reward_campaign_id") == F.col("_rc_id"), "inner").drop("_rc_id")
        report = previous_period(named).orderBy(*weekly_order()).select(
            "reward_name", F.col("redeemed").alias("reward_redeemed_count"),
            F.col("pct_change").cast("double").alias("pct_change_prev_week"), "week")
        write_report(store, WEEKLY_TABLE, report, schemas.WEEKLY_DISPLAY_NAMES)
        batch.unpersist()

    return _start(counts, "complete", replace, checkpoint, "weekly_redemptions", once)


def read_weekly_report(store: TableStore) -> DataFrame:
    """The stored weekly report in the order in which it was stored."""
    back = {shown: name for name, shown in schemas.WEEKLY_DISPLAY_NAMES.items()}
    stored = store.read(WEEKLY_TABLE)
    return (stored.orderBy("_metadata.file_name", "_metadata.row_index")
            .select([F.col(f"`{c}`").alias(back.get(c, c)) for c in stored.columns]))


# ---- sessions -----------------------------------------------------------------

def start_session_report(log_stream: DataFrame, mapping: DataFrame, store: TableStore, checkpoint: str,
                         gap_seconds: int = sess.GAP_SECONDS, lateness: str = "12 hours",
                         ordered: bool = False, once: bool = True) -> StreamingQuery:
    """Write each user session to ``store`` once it has closed.

    Requests with a user and a time are grouped into session windows (a gap
    of more than ``gap_seconds`` closes a session).  A session is emitted
    when the watermark - the newest time seen minus ``lateness`` - passes its
    end, so requests up to ``lateness`` late are merged into their session,
    even across batches.  Session numbers are given when reading
    (``read_session_report``): a session closes only after every earlier
    session of its user has closed, so numbering by start time is stable.

    A store takes the sessions of one stream.  Starting over with a new
    checkpoint would store every session again, so it is refused.
    """
    spark = log_stream.sparkSession
    prepare(spark)
    if store.exists(CLOSED_SESSIONS_TABLE) and not _has_files(spark, f"{checkpoint}/metadata"):
        raise ValueError(f"{store.root} holds the sessions of another stream; use its checkpoint or a new store")
    ev = (sess.with_entity(log_stream.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()))
          .withColumn("_event_time", F.col("timestamp").cast("timestamp"))
          .withWatermark("_event_time", lateness))

    def ordered_ids(method: str):
        hit = (F.col("http_method") == F.lit(method)) & F.col("entity_id").isNotNull()
        return F.sort_array(F.collect_list(F.when(hit, F.struct(sess.event_order().alias("k"),
                                                                F.col("entity_id").alias("e")))))

    closed = (ev.groupBy("user_id", F.session_window("_event_time", f"{int(gap_seconds)} seconds"))
              .agg(F.min("timestamp").alias("session_start"), F.max("timestamp").alias("session_end"),
                   ordered_ids(sess.VIEW_METHOD).alias("_views"), ordered_ids(sess.REWARD_METHOD).alias("_rewards")))

    def write_closed(batch: DataFrame, batch_id: int) -> None:
        batch = batch.drop("session_window").persist()
        out = attribute_closed(batch, mapping, ordered)
        if not store.exists(CLOSED_SESSIONS_TABLE):
            store.replace(CLOSED_SESSIONS_TABLE, out.limit(0))
        store.append(CLOSED_SESSIONS_TABLE, out, f"{_stream_id(spark, checkpoint)}-{batch_id}")
        batch.unpersist()

    return _start(closed, "append", write_closed, checkpoint, "session_report", once)


def attribute_closed(closed: DataFrame, mapping: DataFrame, ordered: bool = False) -> DataFrame:
    """Closed sessions with their id lists and whether a viewed campaign maps to an issued reward.

    A stream's batches are planned before their size is known, from the size of
    the compressed files.  So the sessions are joined by sorting: none of the
    batch is gathered on the driver to be sent to every task.
    """
    keys = ["user_id", "session_start"]
    hits = sess.attributed_keys(sess.list_entries(closed, keys).hint("merge"), mapping, keys, ordered)
    return (closed.withColumn("campaigns", F.transform("_views", lambda x: x["e"]))
            .withColumn("rewards_issued", F.transform("_rewards", lambda x: x["e"]))
            .join(hits.withColumn("_hit", F.lit(True)).hint("merge"), keys, "left")
            .select("user_id", "session_start", "session_end", "campaigns", "rewards_issued",
                    F.coalesce(F.col("_hit"), F.lit(False)).alias("reward_driven_by_campaign_view")))


def read_session_report(store: TableStore) -> DataFrame:
    """The closed sessions numbered per user by start time, in session report form."""
    closed = store.read(CLOSED_SESSIONS_TABLE, schema=None)
    return sess.number_by_time(closed).select(*sess.REPORT_COLUMNS)


# ---- log ingestion ---------------------------------------------------------------

def start_log_ingest(lines_stream: DataFrame, store: TableStore, checkpoint: str,
                     once: bool = True) -> StreamingQuery:
    """Ingest delivered raw log lines batch by batch: quarantine bad lines, append good rows once."""
    prepare(lines_stream.sparkSession)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        ingest_log_lines(store, batch, f"batch-{batch_id}")
        batch.unpersist()

    return _start(lines_stream, "append", ingest, checkpoint, "log_ingest", once)


def flush_open_sessions(store: TableStore, log: DataFrame, mapping: DataFrame,
                        gap_seconds: int = sess.GAP_SECONDS, ordered: bool = False) -> bool:
    """At the end of the input, store the sessions the stream still holds open.

    A session closes only after every earlier session of its user, so the
    requests of still-open sessions are exactly those later than their
    user's last closed session.  They are sessionized in batch and stored as
    one more segment.  Use once the stream is stopped for good: later input
    could otherwise extend a flushed session.
    """
    known = log.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
    if store.exists(CLOSED_SESSIONS_TABLE):
        last = (store.read(CLOSED_SESSIONS_TABLE, schema=None).groupBy("user_id")
                .agg(F.max("session_end").alias("_last_end")))
        known = (known.join(last, "user_id", "left")
                 .where(F.col("_last_end").isNull() | (F.col("timestamp") > F.col("_last_end")))
                 .drop("_last_end"))
    out = (sess.session_report_unordered(known, mapping, gap_seconds, ordered)
           .select("user_id", "session_start", "session_end", "campaigns", "rewards_issued",
                   "reward_driven_by_campaign_view"))
    if not store.exists(CLOSED_SESSIONS_TABLE):
        store.replace(CLOSED_SESSIONS_TABLE, out.limit(0))
    return store.append(CLOSED_SESSIONS_TABLE, out, f"flush-{uuid.uuid4().hex}")
