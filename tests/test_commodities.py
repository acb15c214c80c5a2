"""Commodity reports, revisions and dimension loads: reference SQL and small tables worked by hand."""

import datetime as dt

import pytest

from tests.oracle import assert_same, duck
from wattline.operators.lookup import with_first_rule
from wattline.plans import commodities, production, readings, register, sheets

FACT = "provider string, source string, area string, to_area string, entity string, detail string, product string, flow string, " \
       "sector string, frequency string, period string, unit string, value double"


def facts(spark, *rows):
    """Rows of (area, partner, product, flow, frequency, period, unit, value), made up for the tests."""
    return spark.createDataFrame([("P", "S", a, to, "None", "None", p, f, "None", fr, pe, u, v) for a, to, p, f, fr, pe, u, v in rows], FACT)


@pytest.mark.parametrize("job,sql", [(commodities.labelled_facts, commodities.LABELLED_FACTS_SQL),
                                     (readings.reading_revisions, readings.READING_REVISIONS_SQL)], ids=["labelled_facts", "reading_revisions"])
@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)


def test_fresh_stocks_replace_history_from_their_first_month(spark):
    line = lambda period, value, unit="KT": ("FRA", "None", "CRUDE", "STOCKS", "Monthly", period, unit, value)
    history = facts(spark, line("JAN2024", 10.0), line("FEB2024", 12.0), line("MAR2024", 99.0), line("JAN2024", 5.0, "GWH"))
    fresh = facts(spark, line("MAR2024", 15.0), line("APR2024", 1.0), line("APR2024", 2.0))
    found = sorted(tuple(r)[8:] for r in commodities.spliced_stocks(history, fresh).collect())
    assert found == [(dt.date(2024, 1, 1), 10.0, None, False, "history"), (dt.date(2024, 2, 1), 12.0, 2.0, False, "history"),
                     (dt.date(2024, 3, 1), 15.0, 3.0, False, "fresh"), (dt.date(2024, 4, 1), None, None, True, "fresh")]


def test_trade_is_spread_over_the_days_of_its_period(spark):
    line = lambda frequency, period, unit, value: ("FRA", "DEU", "CRUDE", "IMPORTS", frequency, period, unit, value)
    found = commodities.trade_by_partner(facts(
        spark, line("Monthly", "FEB2024", "KBBL", 290.0), line("Monthly", "FEB2024", "KBD", 1.0), line("Monthly", "FEB2024", "KT", 7.0),
        line("Quarterly", "1Q2023", "KBBL", 90.0), line("Annual", "2023", "KT", float("nan")))).collect()
    assert sorted((r.period, r.kt, r.kbd) for r in found) == [("1Q2023", None, 1.0), ("FEB2024", 7.0, 11.0)]


def test_gas_balance_closes(spark):
    line = lambda flow, value, product="GAS": ("FRA", "None", product, flow, "Annual", "2023", "BCF", value)
    row = commodities.gas_lines(facts(spark, line("INDPROD", 10.0), line("IMPORTS", 5.0), line("EXPORTS", 2.0), line("DEMAND", 12.0),
                                      line("STOCKS", 3.0), line("DEMAND", 100.0, "COAL"))).first()
    assert (row.production, row.imports, row.exports, row.demand, row.stocks, row.unexplained) == (10.0, 5.0, 2.0, 12.0, 3.0, 1.0)


def test_revisions_compare_first_and_last_fetch(spark):
    day = dt.datetime(2024, 1, 5)
    rows = [(1, day, 1, 5.0), (1, day, 2, 50.0), (1, day, 3, 7.0), (1, day, 3, 6.0),
            (2, day, 1, None), (2, day, 2, float("nan")), (3, day, 1, 5.0), (3, day, 1, 9.0), (4, day, 1, None), (4, day, 2, 1.0)]
    found = readings.revisions(spark.createDataFrame(
        [(p, t, dt.datetime(2024, 2, e), v) for p, t, e, v in rows], "plant_id long, reading_ts timestamp_ntz, export_ts timestamp_ntz, mw double"))
    month = dt.date(2024, 1, 1)
    assert sorted(map(tuple, found.collect())) == [(1, month, 1, 1, 2.0), (2, month, 1, 0, None), (4, month, 1, 1, None)]


def test_stated_totals_beside_sums(spark):
    grid = [["Month", "A", None, "Total"], ["2024"], ["Jan", "1,000", "x", "5"], ["YTD", "1", "1", "1"], ["Note 1", "2"]]
    cells = spark.createDataFrame([("f", "s", r, c, text) for r, row in enumerate(grid) for c, text in enumerate(row)],
                                  "source string, sheet string, row int, col int, text string")
    assert [tuple(r) for r in sheets.total_check(cells).collect()] == [("f", "s", 2, dt.date(2024, 1, 1), 5.0, 1000.0, 1)]
    body = sheets.C.slice_between(cells)
    assert sorted((r.row, r.col) for r in body.collect()) == [(1, 0), (2, 0), (2, 1), (2, 2), (3, 0), (3, 1), (3, 2)]


def test_register_members_have_one_row_per_code(spark):
    plants = spark.createDataFrame([("Lake one (old)", "West"), ("Lake one", "West"), (None, None)], "plant_name string, region string")
    areas = spark.createDataFrame([("FRA", "France")], "code string, long_name string")
    assert sorted(map(tuple, register.register_members(plants, areas).collect())) == [
        ("FRA", "area", "France"), ("PLANT_LAKE_ONE", "plant", "Lake one"), ("REGION_WEST", "region", "West")]


@pytest.mark.parametrize("job,sql", [(commodities.seaborne_exports, commodities.SEABORNE_EXPORTS_SQL), (commodities.aligned_oil_flows, commodities.ALIGNED_OIL_FLOWS_SQL),
                                     (production.national_oil_series, production.NATIONAL_OIL_SERIES_SQL), (readings.region_output_index, readings.REGION_OUTPUT_INDEX_SQL)],
                         ids=["seaborne_exports", "aligned_oil_flows", "national_oil_series", "region_output_index"])
@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_regional_and_trade_series_match_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)


def test_the_first_rule_decides(spark):
    rules = spark.createDataFrame([(2, None, "DEU", "partner"), (2, "FRA", "DEU", "both"), (1, "NOR", None, "area"), (9, None, None, "rest")],
                                  "priority int, area string, partner string, market string")
    rows = spark.createDataFrame([("FRA", "DEU"), ("GBR", "DEU"), ("NOR", "DEU"), ("GBR", "USA"), (None, None), ("FRA", "DEU")], "area string, partner string")
    found = sorted(map(tuple, with_first_rule(rows, rules, ["area", "partner"]).collect()), key=str)
    assert found == sorted([("FRA", "DEU", "both"), ("GBR", "DEU", "partner"), ("NOR", "DEU", "area"), ("GBR", "USA", "rest"), (None, None, "rest"), ("FRA", "DEU", "both")], key=str)
    assert {r.market for r in with_first_rule(rows, rules.where("priority = 1"), ["area", "partner"]).collect()} == {"area", None}


def test_flows_are_aligned_with_gaps(spark):
    line = lambda flow, period, value: ("FRA", "None", "CRUDE", flow, "Monthly", period, "KBD", value)
    found = commodities.aligned_flows(facts(spark, line("IMPORTS", "NOV2023", 1.0), line("IMPORTS", "NOV2023", 2.0), line("DEMAND", "JAN2024", 5.0)))
    assert sorted((r.month, r.imports, r.demand, r.exports) for r in found.collect()) == [
        (dt.date(2023, 11, 1), 3.0, None, None), (dt.date(2023, 12, 1), None, None, None), (dt.date(2024, 1, 1), None, 5.0, None)]


def test_regions_add_up_to_the_country(spark):
    rows = [(dt.date(2023, 2, d), region, 1000.0 * d) for d in range(1, 29) for region in ("North", "South") if d % 2 or region == "North"]
    found = {r.region: (r.kbd, r.days, r.complete) for r in production.output_by_region(
        spark.createDataFrame([*rows, (None, "North", 5.0), (dt.date(2023, 2, 1), "East", None)], "obs_date date, region string, value double")).collect()}
    assert found["North"] == (406 / 28, 28, True) and found["South"] == (196 / 28, 14, False)
    assert found[None] == (pytest.approx(602 / 28), 28, True) and len(found) == 3


def test_output_is_set_against_its_weekday(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(7 * i) for i in range(4)] + [dt.date(2024, 1, 2)]
    daily = spark.createDataFrame([("North", d, v) for d, v in zip(days, (10.0, 20.0, 40.0, 60.0, 0.0))], "region string, local_date date, output double")
    assert [(r.baseline, r.share) for r in readings.weekday_index(daily).orderBy("output").collect()] == [(0, None), (30, 1 / 3), (30, 2 / 3), (30, 4 / 3), (30, 2)]
