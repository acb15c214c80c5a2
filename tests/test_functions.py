"""Column functions on small rows built here, including edge cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wattline.functions.numbers import parse_locale_decimal, parse_number
from wattline.functions.text import make_code, normalize_text
from wattline.functions.times import local_to_utc, month_from_name, period_code, period_start, week_ending_sunday

T = dt.datetime


@pytest.mark.parametrize("zone,local,expected", [
    ("America/New_York", T(2021, 3, 14, 2, 30), T(2021, 3, 14, 7, 0)),     # skipped: start of hour, shifted
    ("America/New_York", T(2021, 3, 14, 2, 0), T(2021, 3, 14, 7, 0)),
    ("America/New_York", T(2021, 11, 7, 1, 30), None),                     # repeated hour
    ("America/New_York", T(2021, 11, 7, 0, 30), T(2021, 11, 7, 4, 30)),
    ("America/New_York", T(2021, 11, 7, 2, 0), T(2021, 11, 7, 7, 0)),
    ("Australia/Adelaide", T(2021, 10, 3, 2, 30), T(2021, 10, 2, 16, 30)),  # skipped, half-hour zone
    ("Australia/Adelaide", T(2021, 4, 4, 2, 30), None),
    ("Asia/Tokyo", T(2021, 6, 1, 9, 0), T(2021, 6, 1, 0, 0)),
    ("UTC", T(2021, 6, 1, 9, 0), T(2021, 6, 1, 9, 0)),
])
def test_local_to_utc_policy(spark, zone, local, expected):
    df = spark.createDataFrame([(local, zone)], "ts timestamp_ntz, tz string")
    assert df.select(local_to_utc(F.col("ts"), F.col("tz"))).first()[0] == expected


def test_local_to_utc_agrees_with_python_on_every_half_hour(spark):
    """Brute force over a whole year in two zones against the standard library."""
    from zoneinfo import ZoneInfo

    rows = []
    for zone in ("America/New_York", "Europe/Berlin"):
        t = T(2021, 1, 1)
        while t < T(2022, 1, 1):
            rows.append((t, zone))
            t += dt.timedelta(minutes=30)
    df = spark.createDataFrame(rows, "ts timestamp_ntz, tz string")
    got = {(r.ts, r.tz): r.u for r in df.select("ts", "tz", local_to_utc(F.col("ts"), F.col("tz")).alias("u")).collect()}
    for (ts, zone), u in got.items():
        z = ZoneInfo(zone)
        a = ts.replace(tzinfo=z, fold=0).astimezone(dt.timezone.utc).replace(tzinfo=None)
        b = ts.replace(tzinfo=z, fold=1).astimezone(dt.timezone.utc).replace(tzinfo=None)
        round_trip = a.replace(tzinfo=dt.timezone.utc).astimezone(z).replace(tzinfo=None)
        if round_trip != ts:      # skipped: start of the hour, shifted forward
            floor = ts.replace(minute=0)
            expected = floor.replace(tzinfo=z, fold=0).astimezone(dt.timezone.utc).replace(tzinfo=None)
        elif a != b:              # repeated
            expected = None
        else:
            expected = a
        assert u == expected, (ts, zone, u, expected)


def test_normalize_text(spark):
    df = spark.createDataFrame([("A_b-$[x]",), ("CRUDE OIL",), ("a-a",), ("Ｗｉｎｄ é",)], "t string")
    got = [r[0] for r in df.select(normalize_text(F.col("t"))).collect()]
    assert got == ["a_b dollars[x]", "crude oil", "a a", "      "]


def test_make_code(spark):
    df = spark.createDataFrame([("Lake falcon  Unit 2 (old)",), (" bay ",)], "t string")
    assert [r[0] for r in df.select(make_code(F.col("t"), "PLANT_")).collect()] == ["PLANT_LAKE_FALCON_UNIT_2", "PLANT_BAY"]


def test_parse_number(spark):
    texts = ["1,041.7", " 44.5 ", "-", "n/a", "12D", "1,2345", None, "  3", "-2.5", "1,234,567"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(parse_number(F.col("t"))).collect()] == [
        1041.7, 44.5, None, None, None, None, None, 3.0, -2.5, 1234567.0]


def test_parse_locale_decimal(spark):
    df = spark.createDataFrame([("2864,4",), ("2864.4",), ("-",), ("1.234,5",)], "t string")
    assert [r[0] for r in df.select(parse_locale_decimal(F.col("t"))).collect()] == [2864.4, 2864.4, None, None]


def test_month_names(spark):
    df = spark.createDataFrame([("JAN ",), ("september",), ("JLY",), ("Sept",)], "t string")
    assert [r[0] for r in df.select(month_from_name(F.col("t"))).collect()] == [1, 9, 7, None]
    assert df.select(month_from_name(F.col("t"), aliases=False)).collect()[2][0] is None


def test_period_codes_round_trip(spark):
    df = spark.createDataFrame([(dt.date(2020, 1, 1), "Annual"), (dt.date(2020, 4, 1), "Quarterly"),
                                (dt.date(2020, 1, 1), "Monthly")], "d date, f string")
    codes = [r[0] for r in df.select(period_code(F.col("d"), F.col("f"))).collect()]
    assert codes == ["2020", "2Q2020", "JAN2020"]
    back = spark.createDataFrame([(c,) for c in codes + ["13Q2020", "XYZ2020"]], "c string")
    assert [r[0] for r in back.select(period_start(F.col("c"))).collect()] == [
        dt.date(2020, 1, 1), dt.date(2020, 4, 1), dt.date(2020, 1, 1), None, None]


def test_week_ending_sunday(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 1, 7),)], "d date")
    assert [r[0] for r in df.select(week_ending_sunday(F.col("d"))).collect()] == [dt.date(2024, 1, 7)] * 2
