"""Operators against brute-force versions on generated data with odd rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from rewardlens import schemas
from rewardlens.operators import browse, sessions
from rewardlens.sources.log_lines import assign_row_ids
from pyspark.sql import functions as F

BASE = dt.datetime(2019, 8, 26, 0, 0, 0)


def make_log(seed: int, n: int = 400) -> list[tuple]:
    """Made-up requests: few users, bursts, exact 300 s / 300.5 s gaps, ties, NULL times and users."""
    rnd = random.Random(seed)
    rows, t = [], {}
    for i in range(1, n + 1):
        user = rnd.choice(["1", "2", "3", "10", "007", None])
        prev = t.get(user, BASE)
        step = rnd.choice([0, 1, 30, 299, 300, 300.5, 301, 600, 3600, 86400])
        when = prev + dt.timedelta(seconds=step)
        t[user] = when
        stamp = None if rnd.random() < 0.05 else when
        method = rnd.choice(["GET", "GET", "POST", "HEAD", "get"])
        entity = rnd.choice(["1", "2", "3", "01", "x", ""])
        path = ("/campaigns/" if method.upper() == "GET" else "/rewards/") + entity
        rows.append((i, stamp, method, path, user))
    rnd.shuffle(rows)
    return rows


def brute_sessions(rows: list[tuple], gap: float = 300.0) -> dict[int, tuple]:
    """Reference: one ordered pass per user, straight from the rule."""
    out = {}
    by_user: dict[str, list] = {}
    for r in rows:
        if r[4] is not None:
            by_user.setdefault(r[4], []).append(r)
    for user, evs in by_user.items():
        evs.sort(key=lambda r: (r[1] is None, r[1] or BASE, r[0]))
        sid, prev = 0, None
        for k, r in enumerate(evs):
            if k == 0 or prev is None or (r[1] is not None and (r[1] - prev).total_seconds() > gap):
                sid += 1
            out[r[0]] = (sid, prev)
            prev = r[1]
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("bucket", [1, 60, 900, 86400 * 7])
def test_sessionize_matches_one_pass_per_user(spark, seed, bucket):
    rows = make_log(seed)
    log = spark.createDataFrame(rows, schemas.HTTP_LOG)
    got = {r["id"]: (r["session_id"], r["prev_timestamp"])
           for r in sessions.sequence_events(log, bucket_seconds=bucket).collect()}
    assert got == brute_sessions(rows)


def brute_report(rows, mapping, ordered):
    seq = brute_sessions(rows)
    pairs = {(c, r) for _, c, r in mapping if c is not None and r is not None}
    sess: dict[tuple, list] = {}
    for r in rows:
        if r[0] in seq:
            sess.setdefault((r[4], seq[r[0]][0]), []).append(r)
    out = []
    for key, evs in sess.items():
        evs.sort(key=lambda r: (r[1] is None, r[1] or BASE, r[0]))

        def ident(r):
            seg = r[3].split("/")
            s = seg[2] if len(seg) > 2 else None
            return int(s) if s and s.isascii() and s.isdigit() else None
        views = [(k, ident(r)) for k, r in enumerate(evs) if r[2] == "GET" and ident(r) is not None]
        rewards = [(k, ident(r)) for k, r in enumerate(evs) if r[2] == "POST" and ident(r) is not None]
        hit = any((str(c), str(w)) in pairs and (not ordered or kv < kr) for kv, c in views for kr, w in rewards)
        times = [r[1] for r in evs if r[1] is not None]
        out.append((key[0], key[1], min(times) if times else None, max(times) if times else None,
                    tuple(c for _, c in views), tuple(w for _, w in rewards), hit))
    return sorted(out, key=repr)


@pytest.mark.parametrize("ordered", [False, True])
def test_session_report_matches_brute_force(spark, ordered):
    rows = make_log(7, 600)
    mapping = [(1, "1", "1"), (2, "1", "2"), (3, "2", "2"), (4, "2", "2"), (5, "3", "01"), (6, None, "3"),
               (7, "3", None), (8, "01", "1")]
    log = spark.createDataFrame(rows, schemas.HTTP_LOG)
    mp = spark.createDataFrame(mapping, schemas.CAMPAIGN_REWARD)
    got = [tuple(tuple(v) if isinstance(v, list) else v for v in r)
           for r in sessions.session_report(log, mp, ordered=ordered).collect()]
    assert sorted(got, key=repr) == brute_report(rows, mapping, ordered)


def test_repartitioning_changes_nothing(spark):
    rows = make_log(11)
    log = spark.createDataFrame(rows, schemas.HTTP_LOG)
    a = sorted(sessions.sessionize(log).collect())
    b = sorted(sessions.sessionize(log.repartition(7, "id")).collect())
    assert a == b


def test_sessions_of_a_user_are_more_than_gap_apart(spark):
    rows = make_log(5)
    log = spark.createDataFrame(rows, schemas.HTTP_LOG)
    report = sessions.session_report(log, spark.createDataFrame([], schemas.CAMPAIGN_REWARD)).collect()
    by_user: dict[str, list] = {}
    for r in report:
        by_user.setdefault(r["user_id"], []).append(r)
    for items in by_user.values():
        items.sort(key=lambda r: r["session_id"])
        assert [r["session_id"] for r in items] == list(range(1, len(items) + 1))
        for a, b in zip(items, items[1:]):
            if a["session_end"] is not None and b["session_start"] is not None:
                assert (b["session_start"] - a["session_end"]).total_seconds() > 300


def test_ordered_flag_implies_unordered_flag(spark):
    rows = make_log(9, 800)
    mapping = [(1, "1", "1"), (2, "2", "2"), (3, "3", "1")]
    log = spark.createDataFrame(rows, schemas.HTTP_LOG)
    mp = spark.createDataFrame(mapping, schemas.CAMPAIGN_REWARD)
    a = {(r[0], r[1]): r[2] for r in sessions.attribute_rewards(log, mp).collect()}
    b = {(r[0], r[1]): r[2] for r in sessions.attribute_rewards(log, mp, ordered=True).collect()}
    assert a.keys() == b.keys()
    assert all(a[k] for k in b if b[k])


def test_positions_match_a_sort(spark):
    rnd = random.Random(3)
    data = [(rnd.choice(["a", "b", None, "ä", "B"]), rnd.randint(0, 5), i) for i in range(500)]
    df = spark.createDataFrame(data, "k string, v int, i int").repartition(9)
    order = [F.col("k").asc_nulls_last(), F.col("v").desc(), F.col("i").asc()]
    got = [(r["position"], r["i"]) for r in browse.with_positions(df, order).collect()]
    expected = sorted(data, key=lambda r: (r[0] is None, (r[0] or "").encode(), -r[1], r[2]))
    assert sorted(got) == [(p + 1, r[2]) for p, r in enumerate(expected)]


def test_pages_cover_every_row_once(spark):
    df = spark.createDataFrame([(f"u{i % 7}", i) for i in range(53)], "user_id string, session_id long")
    order = [F.col("user_id").asc(), F.col("session_id").asc()]
    seen = []
    for page in range(7):
        seen += [(r["position"], r["session_id"]) for r in browse.page_report(df, order, page, 8).collect()]
    assert [p for p, _ in seen] == list(range(1, 54))
    assert sorted(s for _, s in seen) == list(range(53))


def test_row_ids_number_non_blank_lines_in_order(spark):
    rnd = random.Random(4)
    ids = sorted(rnd.sample(range(0, 10**9), 700))
    lines = [(i, "f.txt", rnd.choice(["x y z", "", "  \t ", "a b c d"])) for i in ids]
    df = spark.createDataFrame(lines, schemas.HTTP_LOG_LINES).repartition(5)
    got = sorted((r["line_id"], r["row_id"]) for r in assign_row_ids(df).collect())
    kept = [i for i, _, text in lines if text.split()]
    assert got == [(i, k + 1) for k, i in enumerate(kept)]


def test_search_needs_every_word(spark):
    df = spark.createDataFrame([("Free Kopi", 3, 14.38, dt.datetime(2019, 8, 5)),
                                ("Kopi", 1, 1e7, dt.datetime(2019, 9, 2)),
                                ("Tea", 2, 0.0, None)], schemas.WEEKLY_REPORT)
    assert [r[0] for r in browse.search_report(df, "KOPI 2019-08").collect()] == ["Free Kopi"]
    assert [r[0] for r in browse.search_report(df, "10000000.0").collect()] == ["Kopi"]
    assert browse.search_report(df, "   ").count() == 3


@pytest.mark.parametrize("bucket", [60, 3600, 86400 * 30])
def test_number_by_time_matches_enumeration(spark, bucket):
    rnd = random.Random(bucket)
    data, seen = [], set()
    while len(data) < 600:
        user = rnd.choice(["a", "b", "c", "heavy", "heavy", "heavy"])
        when = BASE + dt.timedelta(seconds=rnd.randint(0, 86400 * 10))
        if (user, when) not in seen:
            seen.add((user, when))
            data.append((user, when))
    df = spark.createDataFrame(data, "user_id string, session_start timestamp_ntz").repartition(6)
    got = {(r["user_id"], r["session_start"]): r["session_id"]
           for r in sessions.number_by_time(df, bucket_seconds=bucket).collect()}
    expected = {}
    for user in {u for u, _ in data}:
        for k, when in enumerate(sorted(w for u, w in data if u == user), start=1):
            expected[(user, when)] = k
    assert got == expected
