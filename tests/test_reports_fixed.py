"""The three reports on the golden and edge inputs, with hand-derived results."""

from __future__ import annotations

from tests.fixtures import edge, golden, rows, ts

from rewardlens.operators import engagement, redemptions, sessions


def test_peak_golden_contains_published_rows(spark):
    t = golden(spark)
    got = rows(engagement.peak_engagement(t["reward_transaction"], t["reward_campaign"], t["campaign"]))
    assert len(got) == 10  # one tied busiest hour per day
    for day in (12, 13, 14):
        assert ("My Camapign 1", 1, ts(f"2019-08-{day} 00:00:00"), ts(f"2019-08-{day} 19:00:00")) in got


def test_peak_edge(spark):
    t = edge(spark)
    got = rows(engagement.peak_engagement(t["reward_transaction"], t["reward_campaign"], t["campaign"]))
    assert got == sorted([
        ("Alpha", 2, ts("2019-08-12 00:00:00"), ts("2019-08-12 07:00:00")),
        ("Alpha", 2, ts("2019-08-12 00:00:00"), ts("2019-08-12 07:00:00")),
        ("Beta", 1, ts("2019-08-01 00:00:00"), ts("2019-08-01 00:00:00")),
        ("Beta", 1, ts("2019-08-30 00:00:00"), ts("2019-08-30 00:00:00")),
    ], key=repr)


def test_weekly_golden(spark):
    t = golden(spark)
    got = [tuple(r) for r in redemptions.weekly_redemptions(t["reward_transaction"], t["reward_campaign"]).collect()]
    assert got == [("My Reward", 7, 0.0, ts("2019-08-12 00:00:00")),
                   ("My Reward", 3, -57.14, ts("2019-08-19 00:00:00"))]


def test_weekly_edge_keeps_order_and_null_week_last(spark):
    t = edge(spark)
    got = [tuple(r) for r in redemptions.weekly_redemptions(t["reward_transaction"], t["reward_campaign"]).collect()]
    assert got == [
        ("Coffee", 1, 0.0, ts("2019-08-05 00:00:00")),
        ("Coffee", 2, 100.0, ts("2019-08-12 00:00:00")),
        ("Coffee", 1, -50.0, None),
        ("Coffee", 1, 0.0, ts("2019-08-05 00:00:00")),
        ("Ticket", 2, 0.0, ts("2019-07-29 00:00:00")),
        ("Ticket", 1, -50.0, ts("2019-08-26 00:00:00")),
    ]


def test_weekly_counts_sum_to_redeemed_rows(spark):
    t = edge(spark)
    weekly = redemptions.weekly_counts(t["reward_transaction"], t["reward_campaign"])
    total = sum(r["redeemed"] for r in weekly.collect())
    kept = t["reward_transaction"].where("status = 'redeemed' AND reward_campaign_id IN (10, 11, 20, 30)").count()
    assert total == kept


def test_sessions_golden(spark):
    t = golden(spark)
    got = rows(sessions.session_report(t["http_log"], t["reward_campaign_relationship"]))
    assert got == sorted([
        ("1009125", 1, ts("2019-08-27 03:20:49"), ts("2019-08-27 03:20:49"), (1127,), (), False),
        ("1014506", 1, ts("2019-08-26 17:25:19"), ts("2019-08-26 17:26:54"), (11, 11, 11), (7993,), False),
        ("1018910", 1, ts("2019-08-26 19:10:43"), ts("2019-08-26 19:10:43"), (1788,), (), False),
        ("1021245", 1, ts("2019-08-27 03:09:59"), ts("2019-08-27 03:09:59"), (1128,), (), False),
    ], key=repr)


EDGE_SESSIONS = [
    ("10", 1, ts("2019-08-26 10:00:00"), ts("2019-08-26 10:01:00"), (1,), (100,), True),
    ("11", 1, ts("2019-08-26 10:00:00"), ts("2019-08-26 10:08:00"), (2,), (200,), True),
    ("12", 1, ts("2019-08-26 10:00:00"), ts("2019-08-26 10:00:30"), (7, 3, 7), (100,), False),
    ("13", 1, ts("2019-08-26 10:00:00"), ts("2019-08-26 10:00:00"), (1,), (), False),
    ("13", 2, ts("2019-08-26 10:05:00.500000"), ts("2019-08-26 10:05:00.500000"), (), (100,), False),
    ("9", 1, ts("2019-08-26 10:00:00"), ts("2019-08-26 10:05:00"), (1,), (100,), True),
    ("9", 2, ts("2019-08-26 10:10:01"), ts("2019-08-26 10:10:01"), (), (100,), False),
]


def test_sessions_edge(spark):
    t = edge(spark)
    got = rows(sessions.session_report(t["http_log"], t["reward_campaign_relationship"]))
    assert got == sorted(EDGE_SESSIONS, key=repr)


def test_sessions_edge_ordered_only_changes_reward_before_view(spark):
    t = edge(spark)
    got = rows(sessions.session_report(t["http_log"], t["reward_campaign_relationship"], ordered=True))
    expected = [r if r[0] != "10" else r[:-1] + (False,) for r in EDGE_SESSIONS]
    assert got == sorted(expected, key=repr)


def test_session_report_is_sorted_by_user_then_session(spark):
    t = edge(spark)
    keys = [(r["user_id"], r["session_id"])
            for r in sessions.session_report(t["http_log"], t["reward_campaign_relationship"]).collect()]
    assert keys == sorted(keys)


def test_null_users_are_dropped_and_null_times_sort_last(spark):
    from tests.fixtures import frame
    from rewardlens import schemas
    log = frame(spark, [
        (1, ts("2019-08-26 10:00:00"), "GET", "/campaigns/1", "9"),
        (2, ts("2019-08-26 10:20:00"), "GET", "/campaigns/2", "9"),
        (3, None, "GET", "/campaigns/3", "9"),
        (4, None, "POST", "/rewards/4", "9"),
        (5, ts("2019-08-26 10:00:00"), "GET", "/campaigns/1", None),
    ], schemas.HTTP_LOG)
    got = {r["id"]: r["session_id"] for r in sessions.sessionize(log).collect()}
    assert got == {1: 1, 2: 2, 3: 2, 4: 3}
    report = rows(sessions.session_report(log, frame(spark, [], schemas.CAMPAIGN_REWARD)))
    assert report[-1] == ("9", 3, None, None, (), (4,), False)


def test_sql_report_binds_dates_as_values(spark):
    import pytest as _pytest
    from rewardlens.plans.sql_reports import peak_engagement_sql
    t = edge(spark)
    base = rows(peak_engagement_sql(spark, t["reward_transaction"], t["reward_campaign"], t["campaign"]))
    assert base == rows(engagement.peak_engagement(t["reward_transaction"], t["reward_campaign"], t["campaign"]))
    # A made-up hostile bound: it stays a value, so it fails to convert or matches nothing.
    hostile = "2019-08-01' OR '1'='1"
    try:
        got = peak_engagement_sql(spark, t["reward_transaction"], t["reward_campaign"], t["campaign"],
                                  hostile, "2019-08-30").collect()
    except Exception as err:
        assert "CAST" in str(err).upper() or "TIMESTAMP" in str(err).upper()
    else:
        assert got == []
    with _pytest.raises(Exception):
        peak_engagement_sql(spark, t["reward_transaction"], t["reward_campaign"], t["campaign"],
                            "2019-08-01", "x; DROP TABLE campaign").collect()
