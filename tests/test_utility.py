"""Daily generation of utilities, from readings and from wide files."""

import datetime as dt

import pytest

from tests.oracle import duck
from wattline.plans import readings as R
from wattline.plans import utility
from wattline.sources.tables import read_table


@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_generation_of_feeds_equals_direct_sums(spark, request, which):
    root = request.getfixturevalue(which)
    found = {(r.utility, r.date, r.product): r.value for r in utility.feed_generation(spark, root).collect()}
    con = duck(root)
    tags = {r.fuel_label: r.product for r in R.enriched_register(
        read_table(spark, root, "plants"), read_table(spark, root, "term_vocabulary"), read_table(spark, root, "areas")).select("fuel_label", "product").distinct().collect()}
    rows = con.sql(f"""
        SELECT regexp_extract(r.file_path, '(?:^|/)landing/([^/]+)/', 1), r.reading_ts::DATE, p.fuel_label, CASE WHEN isnan(r.mw) THEN NULL ELSE r.mw END
        FROM ({R.LATEST_SQL}) r JOIN plants p ON p.plant_id = r.plant_id AND p.valid_from <= r.reading_ts::DATE AND (p.valid_to IS NULL OR r.reading_ts::DATE <= p.valid_to)
        QUALIFY row_number() OVER (PARTITION BY r.plant_id, r.reading_ts ORDER BY p.valid_from DESC, p.valid_to NULLS LAST, p.fuel_label NULLS LAST) = 1""").fetchall()
    days = {}
    for feed, day, fuel, value in rows:
        if tags.get(fuel):
            days.setdefault((feed, day, tags[fuel]), []).append(value)
    expected = {k: sum(v for v in values if v is not None) for k, values in days.items() if any(v is not None for v in values) and any(v != 0 for v in values)}
    assert found.keys() == expected.keys()
    assert all(found[k] == pytest.approx(v, abs=1e-6) for k, v in expected.items())


def test_wide_files(spark, data_dir):
    # A made-up utility file: two gas columns, a product that is zero all day, a missing cell.
    text = "Report\n\nDATE;TIME;Wind;Natural Gas;Gas turbines;Solar\n05/01/2024;10:00;1,5;2;3;0\n05/01/2024;10:30;;4;-;0\n06/01/2024;10:00;;;;1\n"
    files = spark.createDataFrame([("north", text.encode())], "code string, content binary")
    found = {(r.utility, r.date.day, r.product): r.value for r in utility.utility_generation(files, read_table(spark, data_dir, "term_vocabulary")).collect()}
    assert found == {("north", 5, "WIND"): 1.5, ("north", 5, "GAS"): 9.0, ("north", 6, "SOLAR"): 1.0}


def test_a_broken_mix_is_not_stored(spark, tmp_path):
    schema = "country string, product string, utc_hour timestamp_ntz, value double"
    hour, first, second = dt.datetime(2024, 1, 1, 5), dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    good, bad = (spark.createDataFrame([("FRA", p, hour, 1.0)], schema) for p in ("WIND", "STEAM"))
    table = str(tmp_path / "mix")
    with pytest.raises(R.K.ContractError):
        R.append_generation_mix(bad, table, first)
    assert not (tmp_path / "mix").exists()
    R.append_generation_mix(good, table, first)
    assert [tuple(r) for r in R.append_generation_mix(good, table, second).collect()] == [("FRA", "WIND", hour, 1.0, second)]
    assert spark.read.parquet(table).count() == 2
