"""Bulletin and utility jobs: checked against direct recomputation from the same tables."""

import pandas as pd
import pytest

from tests.oracle import duck
from wattline.plans import bulletins as B
from wattline.plans import readings as R
from wattline.plans import sheets as SH


def test_monthly_kbd_from_thousand_barrels(spark, data_dir):
    con = duck(data_dir)
    monthly = con.sql(SH.STACKED_YEAR_TABLES_SQL).df()
    vol = monthly[(monthly.sheet == "Production") & (monthly.unit == "Thousand barrels") & monthly.value.notna()].head(20)
    got = {(r.source, r.sheet, r.field, r.period): r.value
           for r in B.report_production(spark, data_dir).where("frequency = 'Monthly'").collect()}
    for row in vol.itertuples():
        month = pd.Timestamp(row.month)
        expected = round(row.value / month.days_in_month, 3)
        code = month.strftime("%b%Y").upper()
        assert abs(got[(row.source, row.sheet, row.field, code)] - expected) < 1e-9


def test_annual_figures_only_for_complete_years(spark, data_dir):
    out = B.report_production(spark, data_dir)
    annual = out.where("frequency = 'Annual'").collect()
    monthly = out.where("frequency = 'Monthly'").toPandas()
    for r in annual[:20]:
        months = monthly[(monthly.source == r.source) & (monthly.sheet == r.sheet) & (monthly.field == r.field)
                         & monthly.period.str.endswith(r.period)]
        assert len(months) == 12 and months.value.notna().all()


def test_product_balances_sides(spark, data_dir):
    out = B.product_balances(spark, data_dir)
    sides = {(r.subcategory, r.demand_supply) for r in out.select("subcategory", "demand_supply").distinct().collect()}
    assert ("Imports", "supply") in sides and ("Production", "supply") in sides
    assert {r.area for r in out.select("area").distinct().collect()} == {"None"}
    rejected = B.balance_rejects(spark, data_dir).collect()
    assert {r.sheet for r in rejected} == {"Table 2.1"}
    known = SH.stacked_year_tables(spark, data_dir).where("unit IS NOT NULL").count()
    assert out.count() + sum(r.rows for r in rejected) == known


def test_utility_demand_matches_recomputation(spark, data_dir):
    con = duck(data_dir)
    expected = con.sql(f"""
        SELECT regexp_extract(file_path, '(?:^|/)landing/([^/]+)/', 1) AS utility, reading_ts, sum(mw) * 10 AS value
        FROM ({R.LATEST_SQL}) l
        WHERE mw IS NOT NULL AND NOT isnan(mw) AND mw <> 0 AND minute(reading_ts) = 0 AND second(reading_ts) = 0
          AND (status IS NULL OR lower(trim(status)) NOT IN ('x', 'holiday', 'expired', 'eof'))
        GROUP BY 1, 2""").df()
    got = R.utility_demand(spark, data_dir).toPandas()
    assert len(got) == len(expected)
    merged = got.merge(expected, left_on=["utility", "local_datetime"], right_on=["utility", "reading_ts"])
    assert len(merged) == len(expected)
    assert ((merged.value_x - merged.value_y).abs() < 1e-6).all()


@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_utility_demand_matches_reference_sql(spark, request, which):
    from tests.oracle import assert_same

    root = request.getfixturevalue(which)
    assert_same(R.utility_demand(spark, root), duck(root), R.UTILITY_DEMAND_SQL)


def test_refinery_output_partitions_rows(spark, data_dir):
    """Accepted plus rejected rows equal all monthly values (each row fails at most one lookup
    here, since every sheet unit is known)."""
    out = B.refinery_output(spark, data_dir)
    rejects = B.refinery_rejects(spark, data_dir)
    monthly = SH.stacked_year_tables(spark, data_dir).count()
    assert rejects.where("lookup = 'unit'").count() == 0
    assert monthly == B._tagged_values(spark, data_dir).count()
    rejected_rows = rejects.agg({"rows": "sum"}).first()[0] or 0
    accepted = B._tagged_values(spark, data_dir).where("product IS NOT NULL AND std_unit IS NOT NULL").count()
    assert accepted + rejected_rows == monthly
    assert out.where("product IS NULL").count() == 0


def test_fiscal_years_are_complete(spark, data_dir):
    out = B.fiscal_year_tables(spark, data_dir).toPandas()
    monthly = B.standard_units(SH.monthly_values(SH.cells(spark, data_dir)),
                               spark.read.parquet(f"{data_dir}/unit_factors.parquet")).toPandas()
    for r in out.head(10).itertuples():
        m = monthly[(monthly.source == r.source) & (monthly.sheet == r.sheet) & (monthly.field == r.field)]
        months = pd.to_datetime(m.month)
        inside = m[((months.dt.year == r.fiscal_year) & (months.dt.month >= 4)) |
                   ((months.dt.year == r.fiscal_year + 1) & (months.dt.month < 4))]
        assert len(inside) == 12
        if r.unit != "KBD":
            assert abs(inside.value.sum() - r.value) < 1e-6
