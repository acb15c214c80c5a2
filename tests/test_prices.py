"""Price curves and assessments: reference SQL, markets worked by hand, and a day-by-day comparison."""

import datetime as dt
import random

import pytest

from tests.oracle import assert_same, duck
from wattline.operators.intervals import disjoint_versions, version_on
from wattline.plans import prices

D = dt.date


@pytest.mark.parametrize("job,sql", [(prices.futures_curves, prices.FUTURES_CURVES_SQL), (prices.price_assessments, prices.PRICE_ASSESSMENTS_SQL)],
                         ids=["futures_curves", "price_assessments"])
@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)


def contracts(spark, *rows):
    """Rows of (start, months, price, when quoted), made up for the tests."""
    return spark.createDataFrame([("FRA", "CRUDE", s, m, float(p), False, a) for s, m, p, a in rows],
                                 "area string, product string, starts date, months int, price double, disputed boolean, at long")


def test_longer_contracts_fill_what_shorter_ones_leave(spark):
    curve = prices.monthly_curve(contracts(spark, (D(2023, 1, 1), 1, 80, 1), (D(2023, 1, 1), 3, 90, 1), (D(2023, 1, 1), 12, 100, 1)))
    found = {r.month.month: (r.price, r.contract, r.contradictory) for r in curve.collect()}
    rest_of_quarter, rest_of_year = (90 * 90 - 80 * 31) / 59, (100 * 365 - 90 * 90) / 275
    assert found[1] == (80.0, "month", False)
    assert found[2] == found[3] == (pytest.approx(rest_of_quarter), "quarter", False)
    assert all(found[m] == (pytest.approx(rest_of_year), "year", False) for m in range(4, 13))


def test_contradictory_contracts_are_marked(spark):
    months = [(D(2023, m, 1), 1, 50, 1) for m in (1, 2, 3)]
    curve = prices.monthly_curve(contracts(spark, *months, (D(2023, 1, 1), 3, 60, 1), (D(2023, 4, 1), 1, 500, 1), (D(2023, 4, 1), 3, 100, 1)))
    found = {r.month.month: (r.price, r.contradictory) for r in curve.collect()}
    assert found == {1: (50, True), 2: (50, True), 3: (50, True), 4: (500, True), 5: (100, True), 6: (100, True)}
    agreed = prices.monthly_curve(contracts(spark, *months, (D(2023, 1, 1), 3, 50.1, 1)))
    assert not any(r.contradictory for r in agreed.collect())


def test_newest_quote_of_a_contract_counts(spark):
    early, late = dt.datetime(2023, 5, 1), dt.datetime(2023, 6, 1)
    rows = [(None, "CRUDE", "USD_BBL", "Monthly", "JAN2023", 50.0, early, None), (None, "CRUDE", "USD_BBL", "Monthly", "JAN2023", 60.0, early, late),
            (None, "CRUDE", "USD_BBL", "Monthly", "JAN2023", 70.0, late, None), (None, "CRUDE", "USD_BBL", "Monthly", "JAN2023", float("nan"), late, None),
            (None, "CRUDE", "KT", "Monthly", "JAN2023", 1.0, late, None), (None, "CRUDE", "USD_BBL", "Weekly", "W1", 1.0, late, None)]
    facts = spark.createDataFrame(rows, "area string, product string, unit string, frequency string, period string, value double, "
                                        "date_created timestamp_ntz, date_modified timestamp_ntz")
    assert [(r.area, r.months, r.price, r.disputed) for r in prices.newest_contracts(facts).collect()] == [("None", 1, 65.0, True)]


def test_an_assessment_returns_after_a_newer_one_ends(spark):
    found = prices.assessments(contracts(spark, (D(2023, 1, 1), 12, 100, 5), (D(2023, 4, 1), 3, 90, 7), (D(2023, 5, 1), 1, 80, 6), (D(2023, 12, 1), 1, 70, 9)))
    assert [(r.valid_from, r.ends, r.price) for r in found.orderBy("valid_from").collect()] == [
        (D(2023, 1, 1), D(2023, 4, 1), 100), (D(2023, 4, 1), D(2023, 7, 1), 90), (D(2023, 7, 1), D(2023, 12, 1), 100), (D(2023, 12, 1), D(2024, 1, 1), 70)]


def test_one_version_a_day(spark):
    random.seed(8)
    base = D(2022, 12, 1)
    rows = []
    for i in range(400):
        start = random.randrange(60)
        end = random.choice([None, start, start + random.randrange(1, 40), start + 3])
        rows.append((random.choice(["a", "b", None]), base + dt.timedelta(start), end if end is None else base + dt.timedelta(end), random.randrange(50), i))
    rows.append(("a", None, base, 99, 999))
    versions = spark.createDataFrame(rows, "key string, since date, until date, rank int, id int")
    pieces = disjoint_versions(versions, ["key"], "since", "until", ["rank", "id"]).collect()
    for key in ("a", "b", None):
        for day in (base + dt.timedelta(i) for i in range(110)):
            on = [(r[3], r[4]) for r in rows if r[0] == key and r[1] and r[1] <= day and (r[2] is None or day < r[2])]
            found = [(p.rank, p.id) for p in pieces if p.key == key and p.since <= day and (p.until is None or day < p.until)]
            assert found == ([max(on)] if on else [])
    assert disjoint_versions(versions.limit(0), ["key"], "since", "until", ["rank"]).count() == 0


def test_facts_take_the_version_of_their_date(spark):
    versions = spark.createDataFrame([("a", D(2022, 12, 1), D(2024, 2, 1), 1), ("a", D(2024, 2, 1), D(2024, 3, 1), 2)], "key string, since date, until date, price int")
    facts = spark.createDataFrame([("a", D(2022, 11, 30)), ("a", D(2022, 12, 1)), ("a", D(2023, 6, 1)), ("a", D(2024, 2, 1)), ("a", None), ("b", D(2023, 1, 1))], "key string, day date")
    for most in (1_000_000, 0):
        found = version_on(facts, versions, ["key"], facts.day, "since", "until", most).select("key", "day", "price").collect()
        assert sorted(map(tuple, found), key=str) == sorted([("a", D(2022, 11, 30), None), ("a", D(2022, 12, 1), 1), ("a", D(2023, 6, 1), 1),
                                                             ("a", D(2024, 2, 1), 2), ("a", None, None), ("b", D(2023, 1, 1), None)], key=str)


def test_trade_is_valued_at_the_price_of_its_first_day(spark):
    assessed = prices.assessments(contracts(spark, (D(2023, 1, 1), 3, 80, 1)))
    trade = spark.createDataFrame([("P", "S", "FRA", "DEU", "IMPORTS", "CRUDE", "Monthly", p, d, v) for p, d, v in
                                   [("FEB2023", D(2023, 2, 1), 100.0), ("APR2023", D(2023, 4, 1), 5.0), ("MAR2023", D(2023, 3, 1), None)]],
                                  "provider string, source string, area string, partner string, flow string, product string, frequency string, period string, period_start date, kbd double")
    assert sorted((r.period, r.price, r.musd_per_day) for r in prices.trade_at_prices(trade, assessed).collect()) == [("APR2023", None, None), ("FEB2023", 80.0, 8.0)]
