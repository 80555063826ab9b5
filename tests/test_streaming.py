"""Continuous jobs over several deliveries, with late rows and a restart on the same checkpoint."""

from __future__ import annotations

import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.fixtures import edge, rows
from tests.test_properties import make_log

from rewardlens import schemas
from rewardlens.operators import engagement, redemptions, sessions
from rewardlens.sources.store import TableStore
from rewardlens.streaming import continuous


def deliver(folder: str, name: str, df) -> None:
    """Write one delivered Parquet file (as an upstream system would) into the landing folder."""
    table = pa.Table.from_pandas(df.toPandas(), preserve_index=False)
    pq.write_table(table, os.path.join(folder, name), coerce_timestamps="us")


def _tx_deliveries(spark, landing):
    tx = edge(spark)["reward_transaction"]
    # Arrival order differs from time order: the second file holds older rows.
    deliver(landing, "reward_transaction-1.parquet", tx.where("id IN (5, 7, 8, 9, 10)"))
    deliver(landing, "reward_transaction-2.parquet", tx.where("id IN (1, 2, 11, 12)"))
    return tx


def test_hourly_and_weekly_streams_survive_a_restart(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    t = edge(spark)
    tx = _tx_deliveries(spark, landing)
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    ck_h, ck_w = os.path.join(scratch_dir, "ck-h"), os.path.join(scratch_dir, "ck-w")

    def run():
        stream = continuous.landing_stream(spark, landing, "reward_transaction-*.parquet",
                                           schemas.REWARD_TRANSACTION, max_files_per_trigger=1)
        continuous.start_hourly_counts(stream, t["reward_campaign"], t["campaign"], store, ck_h).awaitTermination()
        stream = continuous.landing_stream(spark, landing, "reward_transaction-*.parquet",
                                           schemas.REWARD_TRANSACTION, max_files_per_trigger=1)
        continuous.start_weekly_redemptions(stream, t["reward_campaign"], store, ck_w).awaitTermination()

    run()
    deliver(landing, "reward_transaction-3.parquet", tx.where("id IN (3, 4, 6)"))
    run()
    run()  # nothing new: nothing may change
    expected_hours = rows(engagement.hourly_counts(tx, t["reward_campaign"], t["campaign"]))
    assert rows(continuous.read_hourly_counts(store, t["reward_campaign"], t["campaign"])) == expected_hours
    expected_weeks = [tuple(r) for r in redemptions.weekly_redemptions(tx, t["reward_campaign"]).collect()]
    assert [tuple(r) for r in continuous.read_weekly_report(store).collect()] == expected_weeks


def test_session_stream_merges_batches_and_late_rows(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    generated = spark.createDataFrame(make_log(21, 500), schemas.HTTP_LOG)
    mapping = spark.createDataFrame([(1, "1", "1"), (2, "2", "2"), (3, "3", "1")], schemas.CAMPAIGN_REWARD)
    # Deliveries in id (arrival) order; ids were shuffled against time, so rows arrive late.
    for k in range(4):
        deliver(landing, f"http_log-{k}.parquet", generated.where(F.col("id") % 4 == k))
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    ck = os.path.join(scratch_dir, "ck")
    stream = continuous.landing_stream(spark, landing, "http_log-*.parquet", schemas.HTTP_LOG, max_files_per_trigger=1)
    continuous.start_session_report(stream, mapping, store, ck, lateness="1000 days").awaitTermination()
    continuous.flush_open_sessions(store, generated, mapping)
    got = rows(continuous.read_session_report(store))
    expected = rows(sessions.session_report(generated.where("timestamp IS NOT NULL"), mapping))
    assert got == expected


def test_log_stream_appends_each_line_once(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    # Made-up delivered lines, junk included.
    lines = pd.DataFrame({
        "line_id": [1, 2, 3, 4, 5],
        "file_name": ["a.txt"] * 5,
        "line": ["2019-08-26T10:00:00 GET /campaigns/1 9", "", "# junk",
                 "2019-08-26T10:01:00Z POST /rewards/1 009", "2019-08-26T10:02:00 GET /x"],
    })
    pq.write_table(pa.Table.from_pandas(lines.iloc[:3], preserve_index=False), os.path.join(landing, "lines-1.parquet"))
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    ck = os.path.join(scratch_dir, "ck")

    def run():
        stream = continuous.landing_stream(spark, landing, "lines-*.parquet", schemas.HTTP_LOG_LINES)
        continuous.start_log_ingest(stream, store, ck).awaitTermination()

    run()
    pq.write_table(pa.Table.from_pandas(lines.iloc[3:], preserve_index=False), os.path.join(landing, "lines-2.parquet"))
    run()
    run()
    assert sorted(r["id"] for r in store.read("http_log").collect()) == [1, 4, 5]
    assert [r["line_id"] for r in store.read("http_log_quarantine", schema=None).collect()] == [3]


def test_table_stream_reads_a_folder_of_parts(spark, scratch_dir):
    data = os.path.join(scratch_dir, "data")
    os.makedirs(os.path.join(data, "reward_transaction.parquet"))
    tx = edge(spark)["reward_transaction"]
    deliver(os.path.join(data, "reward_transaction.parquet"), "part-0.parquet", tx.where("id <= 6"))
    deliver(os.path.join(data, "reward_transaction.parquet"), "part-1.parquet", tx.where("id > 6"))
    stream = continuous.table_stream(spark, data, "reward_transaction", schemas.REWARD_TRANSACTION)
    q = (stream.writeStream.format("memory").queryName("tx_parts")
         .option("checkpointLocation", os.path.join(scratch_dir, "ck")).trigger(availableNow=True).start())
    q.awaitTermination()
    assert spark.sql("SELECT count(*) FROM tx_parts").first()[0] == 12


def test_counts_survive_a_rename_and_a_stop_before_the_switch(spark, scratch_dir, monkeypatch):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    t = edge(spark)
    tx = _tx_deliveries(spark, landing)
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    ck_h, ck_w = os.path.join(scratch_dir, "ck-h"), os.path.join(scratch_dir, "ck-w")

    def run(rc, campaign):
        for start, args in ((continuous.start_hourly_counts, (rc, campaign, store, ck_h)),
                            (continuous.start_weekly_redemptions, (rc, store, ck_w))):
            stream = continuous.landing_stream(spark, landing, "reward_transaction-*.parquet", schemas.REWARD_TRANSACTION)
            start(stream, *args).awaitTermination()

    run(t["reward_campaign"], t["campaign"])
    before = rows(continuous.read_hourly_counts(store, t["reward_campaign"], t["campaign"]))
    deliver(landing, "reward_transaction-3.parquet", tx.where("id IN (3, 4, 6)"))
    with monkeypatch.context() as patched:
        def stopped(*_):
            raise RuntimeError("stopped before the new days were switched to")
        patched.setattr(store, "replace", stopped)
        with pytest.raises(Exception, match="stopped before"):
            run(t["reward_campaign"], t["campaign"])
    assert rows(continuous.read_hourly_counts(store, t["reward_campaign"], t["campaign"])) == before
    renamed = t["campaign"].withColumn("name", F.concat(F.lit("New "), "name"))
    rewards = t["reward_campaign"].withColumn("reward_name", F.concat(F.lit("New "), "reward_name"))
    run(rewards, renamed)
    assert rows(continuous.read_hourly_counts(store, rewards, renamed)) == rows(engagement.hourly_counts(tx, rewards, renamed))
    batch = redemptions.weekly_redemptions(tx, rewards)
    assert [tuple(r) for r in continuous.read_weekly_report(store).collect()] == [tuple(r) for r in batch.collect()]
    assert store.read(schemas.WEEKLY_REPORT_TABLE).columns == list(schemas.WEEKLY_DISPLAY_NAMES.values())


def test_two_log_streams_into_one_store_keep_all_lines(spark, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    for n in (1, 2):
        landing = os.path.join(scratch_dir, f"landing-{n}")
        os.makedirs(landing)
        line = pd.DataFrame({"line_id": [n], "file_name": ["a.txt"], "line": [f"2019-08-26T10:00:0{n} GET /campaigns/1 9"]})
        pq.write_table(pa.Table.from_pandas(line, preserve_index=False), os.path.join(landing, "lines-1.parquet"))
        stream = continuous.landing_stream(spark, landing, "lines-*.parquet", schemas.HTTP_LOG_LINES)
        continuous.start_log_ingest(stream, store, os.path.join(scratch_dir, f"ck-{n}")).awaitTermination()
    assert sorted(r["id"] for r in store.read("http_log").collect()) == [1, 2]


def test_session_stream_refuses_to_start_over_in_a_used_store(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    deliver(landing, "http_log-1.parquet", spark.createDataFrame(make_log(21, 50), schemas.HTTP_LOG))
    mapping = spark.createDataFrame([(1, "1", "1")], schemas.CAMPAIGN_REWARD)
    store = TableStore(spark, os.path.join(scratch_dir, "store"))

    def start(checkpoint):
        stream = continuous.landing_stream(spark, landing, "http_log-*.parquet", schemas.HTTP_LOG)
        continuous.start_session_report(stream, mapping, store, os.path.join(scratch_dir, checkpoint)).awaitTermination()

    start("ck-1")
    start("ck-1")
    with pytest.raises(ValueError, match="another stream"):
        start("ck-2")


def test_merged_transactions_do_not_depend_on_deliveries(spark, scratch_dir):
    states = [(1, 5, "issued", "2019-08-01 10:00", 1), (2, 5, "redeemed", "2019-08-03 10:00", 1), (3, 5, "voided", "2019-08-02 10:00", 2),
              (4, 6, "issued", None, 1), (5, 6, "redeemed", None, 9), (6, 2_000_007, "issued", "2019-08-01 00:00", 1),
              (7, 6, "issued", "2019-08-01 00:00", 3), (8, 2_000_007, " Issued", "2019-08-01 00:00", 1)]
    arrivals = spark.createDataFrame(states, "arrival_id long, id long, status string, t string, reward_campaign_id long").selectExpr(
        "arrival_id", "timestamp_ntz'2019-08-05 00:00' AS delivered_at", "id", "status", "CAST(t AS timestamp_ntz) AS updated_at", "reward_campaign_id")
    current = {(5, "redeemed", 1), (6, "issued", 3), (2_000_007, " Issued", 1)}
    for order in ([(1, 2), (3, 4), (5, 6), (7, 8)], [(7, 8, 2), (5, 4, 3), (6, 1, 2)]):
        landing, root = (os.path.join(scratch_dir, f"{kind}-{len(order)}") for kind in ("arrivals", "merged"))
        os.makedirs(landing)
        store = TableStore(spark, root)
        for number, ids in enumerate(order):                     # each delivery is a run of its own, restarted from the checkpoint
            deliver(landing, f"arrivals-{number}.parquet", arrivals.where(F.col("arrival_id").isin(*ids)))
            stream = continuous.landing_stream(spark, landing, "arrivals-*.parquet", schemas.REWARD_TRANSACTION_ARRIVAL)
            continuous.start_transaction_merge(stream, store, f"{root}-checkpoint").awaitTermination()
        found = continuous.read_transactions(store).collect()
        assert len(found) == 3 and {(r.id, r.status, r.reward_campaign_id) for r in found} == current


@pytest.mark.parametrize("ordered", [False, True])
def test_closed_sessions_are_not_gathered_on_the_driver(spark, ordered):
    mapping = spark.createDataFrame([(1, "1", "1")], schemas.CAMPAIGN_REWARD)
    entry = "array<struct<k:struct<late:boolean,ts:timestamp_ntz,id:bigint>,e:bigint>>"
    closed = spark.createDataFrame([], f"user_id string, session_start timestamp_ntz, session_end timestamp_ntz, _views {entry}, _rewards {entry}")
    key = "spark.sql.adaptive.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")               # as in a stream's batches
    try:
        closed = closed.union(closed).persist()                # a table that is small by its estimate
        plan = continuous.attribute_closed(closed, mapping, ordered)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, before)
        closed.unpersist()
    joins = [line for line in plan.splitlines() if "Join " in line]
    assert sum("SortMergeJoin" in line for line in joins) == 2
    assert sum("BroadcastHashJoin" in line for line in joins) == 1        # the mapping alone
