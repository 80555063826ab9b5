"""Stored days, refreshed sessions, attribution, levels and orphans on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from tests.fixtures import edge, frame, rows, ts

from rewardlens import schemas
from rewardlens.operators.attribution import attribute_views
from rewardlens.operators.concurrency import open_sessions
from rewardlens.operators.engagement import peak_engagement
from rewardlens.operators.rollup import transaction_rollup
from rewardlens.operators.sessions import session_report_unordered
from rewardlens.plans import daily_facts, session_refresh
from rewardlens.plans.report_changes import row_changes
from rewardlens.sources.store import TableStore
from rewardlens.streaming import orphans
from rewardlens.streaming.continuous import landing_stream


def made_up_log(spark, count: int, seed: int):
    """Requests of three users with ties, null times and gaps around five minutes."""
    dice, start = random.Random(seed), dt.datetime(2019, 8, 1, 23, 0)
    log = []
    for n in range(count):
        view = dice.random() < 0.6
        time = start + dt.timedelta(seconds=dice.choice([60, 299, 300, 301, 3600]) * dice.randint(0, 300))
        log.append((n, None if dice.random() < 0.05 else time, "GET" if view else "POST",
                    f"/{'campaigns' if view else 'rewards'}/{dice.randint(1, 4)}", dice.choice(["a", "b", "c", None])))
    return log, frame(spark, log, schemas.HTTP_LOG)


def test_peaks_from_stored_days_read_only_their_days(spark, scratch_dir):
    store, t = TableStore(spark, scratch_dir), edge(spark)
    late = [(100 + n, "issued", ts(f"2019-{month:02d}-15 01:00:00"), 10) for n, month in enumerate((5, 6, 10))] + [(200, "issued", None, 10)]
    facts = t["reward_transaction"].unionByName(frame(spark, late, schemas.REWARD_TRANSACTION))
    for _ in range(2):                                             # a second run replaces the rows of the first
        daily_facts.store_by_day(store, "reward_transaction", facts)
    assert rows(store.read("reward_transaction").drop("day")) == rows(facts)
    found = daily_facts.peak_engagement(store, t["reward_campaign"], t["campaign"])
    assert rows(found) == rows(peak_engagement(facts, t["reward_campaign"], t["campaign"]))
    read = daily_facts.read_days(store, "reward_transaction", dt.date(2019, 8, 11), dt.date(2019, 8, 12))
    days = {row[0] for row in read.select(F.regexp_extract("_metadata.file_path", "day=([^/]+)", 1)).distinct().collect()}
    assert days == {"2019-08-11", "2019-08-12"}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan and "2019-07-31" in plan


def test_refreshed_sessions_equal_a_full_report(spark, scratch_dir):
    log, whole = made_up_log(spark, 400, 2)
    mapping = edge(spark)["reward_campaign_relationship"]
    store = TableStore(spark, scratch_dir)
    arrived = {n: random.Random(n).randint(0, 3) for n in range(len(log))}
    first = frame(spark, [row for row in log if arrived[row[0]] == 0 and row[4] != "c"], schemas.HTTP_LOG)
    store.replace(session_refresh.SESSIONS_TABLE, session_report_unordered(first, mapping))
    for step in (1, 2, 2):                                         # the last delivery comes twice
        held = [row for row in log if arrived[row[0]] <= step and row[4] != "c"]
        new = [row for row in held if arrived[row[0]] == step and row[4] == "a"]
        held = [row for row in held if row[4] == "a" or arrived[row[0]] == 0]
        before = rows(store.read(session_refresh.SESSIONS_TABLE))
        changes = session_refresh.refresh_session_report(
            store, frame(spark, held, schemas.HTTP_LOG), frame(spark, new, schemas.HTTP_LOG), mapping).collect()
        after = rows(store.read(session_refresh.SESSIONS_TABLE))
        assert after == rows(session_report_unordered(frame(spark, held, schemas.HTTP_LOG), mapping))
        assert {row.user_id for row in changes} <= {"a"} and bool(changes) == (before != after)
    assert not changes


def test_attributed_views_equal_brute_force(spark):
    log, events = made_up_log(spark, 300, 7)
    pairs = {("1", "1"), ("2", "1"), ("3", "2"), ("04", "3")}
    mapping = frame(spark, [(n, c, r) for n, (c, r) in enumerate([*pairs, *pairs, ("1", None)])], schemas.CAMPAIGN_REWARD)

    def order(row):
        return row[1] is None, row[1] or dt.datetime.min, row[0]

    wanted = {}
    for reward in log:
        if reward[2] == "POST" and reward[4] is not None:
            views = [v for v in log if v[2] == "GET" and v[4] == reward[4] and order(v) < order(reward)
                     and (v[3].split("/")[2], reward[3].split("/")[2]) in pairs]
            wanted[reward[0]] = max(views, key=order)[0] if views else None
    found = attribute_views(events, mapping).collect()
    assert {row.id: row.view_id for row in found} == wanted and len(found) == len(wanted)
    assert all(row.same_session is False for row in found if row.view_id is None)


def test_open_sessions_across_quiet_hours(spark):
    times = [("2019-08-01 00:10:00", "2019-08-01 04:05:00"), ("2019-08-01 00:20:00", "2019-08-01 00:20:00"),
             ("2019-08-01 04:05:00", "2019-08-01 04:06:00"), ("2019-08-01 09:00:00", "2019-08-01 10:00:00"), (None, None)]
    found = open_sessions(frame(spark, [(ts(a), ts(b)) for a, b in times], "session_start timestamp_ntz, session_end timestamp_ntz"))
    assert rows(found) == rows(frame(spark, [
        (ts(f"2019-08-01 {hour}:00:00"), n, most, ts(f"2019-08-01 {at}")) for hour, n, most, at in [
            ("08", 2, 2, "08:20:00"), ("09", 1, 1, "09:00:00"), ("10", 1, 1, "10:00:00"), ("11", 1, 1, "11:00:00"),
            ("12", 2, 2, "12:05:00"), ("17", 1, 1, "17:00:00"), ("18", 1, 1, "18:00:00")]],
        "time timestamp_ntz, sessions long, peak_sessions long, peak_at timestamp_ntz"))
    assert open_sessions(found.select(F.col("time").alias("session_start"), F.col("time").alias("session_end")).limit(0)).collect() == []


def test_levels_add_up(spark):
    t = edge(spark)
    repeated = t["reward_transaction"].unionByName(t["reward_transaction"].where("id < 9"))
    found = transaction_rollup(repeated, t["reward_campaign"], t["campaign"]).collect()
    sums = {level: sum(row.no_of_transactions for row in found if row.level == level) for level in ("all", "campaign", "reward_campaign", "day", "hour")}
    assert set(sums.values()) == {19}
    assert [row.distinct_ids for row in found if row.level == "all"] == [11]
    assert transaction_rollup(repeated.limit(0), t["reward_campaign"], t["campaign"]).collect() == []


def test_row_changes_count_equal_rows(spark):
    old = frame(spark, [("a", 1), ("a", 1), ("b", None), ("c", 3)], "name string, n long")
    new = frame(spark, [("a", 1), ("b", None), ("c", 4), ("c", 4)], "name string, n long")
    assert rows(row_changes(old, new)) == [("a", 1, "removed", 1), ("c", 3, "removed", 1), ("c", 4, "added", 2)]


@pytest.mark.parametrize("seed", [1, 2])
def test_orphans_are_released_once_in_any_order(spark, scratch_dir, seed):
    parents = {"campaign": [(1, "A", "x"), (2, "B", "x")], "reward_campaign": [(10, "r", None, 1), (20, "s", None, 2), (30, "t", None, 3)]}
    deliveries = [(n, ts("2019-08-01 00:00:00"), n // 2, "issued", None, dice) for n, dice in enumerate([10, 20, 30, 40] * 3)]
    kinds = {"campaign": (schemas.CAMPAIGN, parents["campaign"]), "reward_campaign": (schemas.REWARD_CAMPAIGN, parents["reward_campaign"]),
             "reward_transaction": (schemas.REWARD_TRANSACTION_ARRIVAL, deliveries)}
    parts = [(name, schema, part) for name, (schema, all_rows) in kinds.items() for part in (all_rows[0::2], all_rows[1::2])]
    random.Random(seed).shuffle(parts)
    landing, store = os.path.join(scratch_dir, "in"), TableStore(spark, os.path.join(scratch_dir, "store"))
    for name in kinds:
        os.makedirs(os.path.join(landing, name))
    for n, (name, schema, part) in enumerate(parts):               # every delivery is followed by a restart
        frame(spark, part, schema).coalesce(1).write.mode("append").parquet(os.path.join(landing, name))
        streams = {kind: landing_stream(spark, os.path.join(landing, kind), "*.parquet", kinds[kind][0]) for kind in kinds}
        orphans.start_orphan_release(streams, store, os.path.join(scratch_dir, "progress")).awaitTermination()
    assert sorted(row.arrival_id for row in store.read("reward_transaction").collect()) == [0, 1, 4, 5, 8, 9]
    assert rows(orphans.waiting_rows(store)) == sorted(
        [("reward_campaign", 30, "campaign", 3)]
        + [("reward_transaction", n, "reward_campaign", parent) for n, *_, parent in deliveries if parent > 20], key=repr)


def test_a_stopped_batch_releases_its_rows_once(spark, scratch_dir, monkeypatch):
    landing, store = os.path.join(scratch_dir, "in"), TableStore(spark, os.path.join(scratch_dir, "store"))
    tables = {"campaign": (schemas.CAMPAIGN, [(1, "A", "x")]), "reward_campaign": (schemas.REWARD_CAMPAIGN, [(10, "r", None, 1)]),
              "reward_transaction": (schemas.REWARD_TRANSACTION_ARRIVAL, [(1, ts("2019-08-01 00:00:00"), 5, "issued", None, 10),
                                                                          (2, ts("2019-08-01 00:00:00"), 5, "issued", None, 11)])}
    for name, (schema, all_rows) in tables.items():
        frame(spark, all_rows, schema).write.parquet(os.path.join(landing, name))

    def start():
        streams = {name: landing_stream(spark, os.path.join(landing, name), "*.parquet", schema) for name, (schema, _) in tables.items()}
        return orphans.start_orphan_release(streams, store, os.path.join(scratch_dir, "progress"))

    def stop(*_):
        raise RuntimeError("stopped after the rows were stored")

    with monkeypatch.context() as patched, pytest.raises(Exception, match="stopped after the rows were stored"):
        patched.setattr(store, "replace_together", stop)
        start().awaitTermination()
    assert store.read("reward_transaction").count() == 1
    start().awaitTermination()
    assert [row.arrival_id for row in store.read("reward_transaction").collect()] == [1]
    assert [row.row_id for row in orphans.waiting_rows(store).collect()] == [2]


def test_batches_of_orphans_are_not_held_in_cached_blocks(spark, scratch_dir, monkeypatch):
    landing, store = os.path.join(scratch_dir, "in"), TableStore(spark, os.path.join(scratch_dir, "store"))
    made_up = {"campaign": (schemas.CAMPAIGN, [(1, "A", "x")]), "reward_campaign": (schemas.REWARD_CAMPAIGN, [(10, "r", None, 1)]),
               "reward_transaction": (schemas.REWARD_TRANSACTION_ARRIVAL, [(n, ts("2019-08-01 00:00:00"), n, "issued", None, 10) for n in range(5)])}
    streams = {}
    for name, (schema, given) in made_up.items():
        frame(spark, given, schema).write.parquet(f"{landing}/{name}")
        streams[name] = landing_stream(spark, f"{landing}/{name}", "*.parquet", schema)
    held = []
    keep = DataFrame.persist
    monkeypatch.setattr(DataFrame, "persist", lambda df, *level: held.append(df) or keep(df, *level))
    orphans.start_orphan_release(streams, store, os.path.join(scratch_dir, "ck")).awaitTermination()
    assert store.row_count("reward_transaction") == 5
    assert not held                            # one cached block of a large file is many times the file
