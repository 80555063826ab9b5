"""Column helpers: time zone independence, exact rounding, path ids and id text."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rewardlens.functions import (
    epoch_micros, path_entity_id, path_segment, rounded_percent_change, to_local_time, trunc_day,
    trunc_hour, trunc_week,
)
from rewardlens.functions.text import log_fields, normalize_digit_text, normalize_digit_user, path_entity_id
from rewardlens.sources.log_lines import parse_log_timestamp


@pytest.fixture()
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_time_helpers_ignore_the_session_zone(new_york):
    df = new_york.sql("SELECT timestamp_ntz'2024-03-10 02:30:00.25' AS t")
    r = df.select(trunc_day("t").alias("d"), trunc_hour("t").alias("h"), trunc_week("t").alias("w"),
                  to_local_time("t").alias("sg"), epoch_micros("t").alias("us")).first()
    assert r["d"] == dt.datetime(2024, 3, 10)
    assert r["h"] == dt.datetime(2024, 3, 10, 2)
    assert r["w"] == dt.datetime(2024, 3, 4)
    assert r["sg"] == dt.datetime(2024, 3, 10, 10, 30, 0, 250000)
    assert r["us"] == int((dt.datetime(2024, 3, 10, 2, 30, 0, 250000) - dt.datetime(1970, 1, 1)).total_seconds() * 1e6)


@pytest.mark.parametrize("cur,prev,expected", [
    (183, 160, "14.38"), (31, 32, "-3.13"), (3, 7, "-57.14"), (2, 1, "100.00"), (1, 2, "-50.00"),
    (3, 8, "-62.50"), (1, 8, "-87.50"), (7, 7, "0.00"), (5, 0, None), (5, None, None),
])
def test_rounded_percent_change(spark, cur, prev, expected):
    df = spark.createDataFrame([(cur, prev)], "c long, p long")
    got = df.select(rounded_percent_change("c", "p").alias("x")).first()["x"]
    assert (None if got is None else str(got)) == expected


def test_half_hundredths_round_away_from_zero(spark):
    # 1/8 = 12.5 %: -87.5 and 12.5 are exact; 1/16 * 100 = 6.25 rounds to 6.25, 1/32 * 100 = 3.125 -> 3.13
    df = spark.createDataFrame([(33, 32), (31, 32)], "c long, p long")
    got = [str(r[0]) for r in df.select(rounded_percent_change("c", "p")).collect()]
    assert got == ["3.13", "-3.13"]


@pytest.mark.parametrize("path,segment,entity", [
    ("/campaigns/12", "12", 12), ("/campaigns/0012/detail", "0012", 12), ("/campaigns/", "", None),
    ("/health", None, None), ("/campaigns/12?ref=home", "12?ref=home", None), ("/rewards/r12", "r12", None),
    ("/rewards", None, None), ("/rewards/" + "9" * 30, "9" * 30, None),
])
def test_path_ids(spark, path, segment, entity):
    df = spark.createDataFrame([(path,)], "p string")
    r = df.select(path_segment("p").alias("s"), path_entity_id("p").alias("e")).first()
    assert (r["s"], r["e"]) == (segment, entity)


@pytest.mark.parametrize("raw,expected", [
    ("0042", "42"), (" 42", "42"), ("000", "0"), ("NA", "NA"), ("12a", "12a"), (None, None), ("7", "7"),
    (" 07 ", "7"), ("", ""),
])
def test_normalize_digit_text(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "v string")
    assert df.select(normalize_digit_text("v")).first()[0] == expected


def test_normalize_digit_user_keeps_spaces_and_letters(spark):
    df = spark.createDataFrame([("00123",), ("000",), ("u01",)], "v string")
    assert [r[0] for r in df.select(normalize_digit_user("v")).collect()] == ["123", "0", "u01"]


def test_log_fields_split_on_space_and_tab_runs(spark):
    df = spark.createDataFrame([("  2019-08-26T10:00:00\t GET  /campaigns/1 \t10 ",), ("   ",)], "l string")
    got = [r[0] for r in df.select(log_fields("l")).collect()]
    assert got == [["2019-08-26T10:00:00", "GET", "/campaigns/1", "10"], []]


@pytest.mark.parametrize("text,expected", [
    ("2019-08-26T10:00:00", dt.datetime(2019, 8, 26, 10)),
    ("2019-08-26T10:00:00Z", dt.datetime(2019, 8, 26, 10)),
    ("2019-08-26T10:00:00.5", dt.datetime(2019, 8, 26, 10, 0, 0, 500000)),
    ("2019-08-26T10:00:00.123456Z", dt.datetime(2019, 8, 26, 10, 0, 0, 123456)),
    ("2019-08-26T10:00:00.1234567", None), ("2019-02-30T10:00:00", None), ("2019-08-26T24:00:00", None),
    ("2019-08-26 10:00:00", None), ("#comment", None), ("2019-8-26T10:00:00", None),
])
def test_parse_log_timestamp(spark, text, expected):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(parse_log_timestamp(F.col("v"))).first()[0] == expected


def test_small_helpers(spark):
    from rewardlens.functions import (
        any_member, as_utc_instant, default_zero, ids_to_strings, is_empty_list, null_if_zero,
        parse_timestamp, round_half_up,
    )
    df = spark.sql("SELECT timestamp_ntz'2019-08-26 10:00:00.5' AS t, '2019-08-26 10:00:00' AS s, 'x' AS bad, "
                   "0 AS z, CAST(NULL AS INT) AS n, CAST(2.345 AS DECIMAL(10,3)) AS d, "
                   "array(7L, 11L) AS ids, array('11') AS texts, array() AS empty")
    r = df.select(as_utc_instant("t").alias("u"), parse_timestamp("s").alias("p"), parse_timestamp("bad").alias("b"),
                  null_if_zero("z").alias("nz"), default_zero("n").alias("dz"), round_half_up("d").alias("r"),
                  ids_to_strings("ids").alias("it"), is_empty_list("empty").alias("e"),
                  any_member(ids_to_strings("ids"), "texts").alias("m")).first()
    assert r["u"] == dt.datetime(2019, 8, 26, 10, 0, 0, 500000)  # session zone is UTC
    assert r["p"] == dt.datetime(2019, 8, 26, 10) and r["b"] is None
    assert r["nz"] is None and r["dz"] == 0 and str(r["r"]) == "2.35"
    assert r["it"] == ["7", "11"] and r["e"] and r["m"]


def test_conversion_failures(spark):
    from rewardlens import schemas
    from rewardlens.operators.quality import conversion_failures
    raw = spark.createDataFrame([("1", "ok", "2019-08-01 00:00:00", "5"), ("x", "b", "2019-02-30 00:00:00", None),
                                 ("3", None, None, "2147483648")],
                                "id string, status string, updated_at string, reward_campaign_id string")
    got = sorted(tuple(r) for r in conversion_failures(raw, schemas.REWARD_TRANSACTION, "id").collect())
    assert got == sorted([(None, "id", "x"), (None, "updated_at", "2019-02-30 00:00:00")])


def test_strict_report_fails_on_unusable_paths(spark):
    import pytest as _pytest
    from tests.fixtures import edge
    from rewardlens import schemas
    from rewardlens.operators.sessions import UnusablePaths, session_report
    t = edge(spark)
    assert session_report(t["http_log"], t["reward_campaign_relationship"], strict=True).count() == 7
    bad = t["http_log"].unionByName(spark.createDataFrame(
        [(99, dt.datetime(2019, 8, 26), "GET", "/health", "9")], schemas.HTTP_LOG))
    with _pytest.raises(UnusablePaths):
        session_report(bad, t["reward_campaign_relationship"], strict=True)


def test_reports_do_not_depend_on_the_session_zone(spark):
    from tests.fixtures import edge, rows
    from rewardlens.operators import engagement, projection, redemptions
    t = edge(spark)

    def compute():
        return (rows(engagement.peak_engagement(t["reward_transaction"], t["reward_campaign"], t["campaign"])),
                rows(redemptions.weekly_redemptions(t["reward_transaction"], t["reward_campaign"])),
                rows(projection.local_times(t["reward_transaction"])),
                rows(projection.weeks(t["reward_transaction"])))

    in_utc = compute()
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        in_new_york = compute()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert in_new_york == in_utc


def test_an_id_before_a_line_break_is_no_id(spark):
    df = spark.createDataFrame([("/campaigns/12\n",), ("/campaigns/12",)], "p string")
    assert [r[0] for r in df.select(path_entity_id("p")).collect()] == [None, 12]
