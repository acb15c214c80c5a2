"""Load jobs write what they return, and a second run neither repeats nor loses rows."""

import datetime as dt

from wattline.plans import facts, manifest, readings, series
from wattline.sinks import tables as sinks
from wattline.streaming import loads


def test_second_landed_load_adds_no_rows(spark, data_dir, tmp_path):
    rows, stored = str(tmp_path / "rows"), str(tmp_path / "manifest")
    first = manifest.run_landed_load(spark, data_dir, rows, stored).count()
    again = manifest.run_landed_load(spark, data_dir, rows, stored, dt.datetime(2025, 1, 2))
    assert first > 0 and again.count() == first


def test_two_appends_on_one_day_double_the_table(spark, data_dir, tmp_path):
    table, export = str(tmp_path / "table"), str(tmp_path / "export")
    first = readings.run_append_vintage(spark, data_dir, table, export, dt.datetime(2025, 1, 1, 6)).count()
    second = readings.run_append_vintage(spark, data_dir, table, export, dt.datetime(2025, 1, 1, 18)).count()
    assert first == second > 0 and spark.read.parquet(table).count() == 2 * first
    assert spark.read.option("header", True).csv(f"{export}/2025-01-01T180000").count() == first


def test_entities_of_series_facts_are_in_the_dimension(spark, data_dir, tmp_path):
    facts, entities, loaded = (str(tmp_path / n) for n in ("facts", "entities", "loaded"))
    used = series.run_bulk_series_load(spark, data_dir, facts, entities, loaded).where("entity <> 'None'").select("entity")
    known = sinks.read_current(spark, entities)
    assert used.count() > 0 and used.join(known, used.entity == known.code, "left_anti").count() == 0
    before = sinks.read_current(spark, facts).count()
    series.run_bulk_series_load(spark, data_dir, facts, entities, loaded)
    assert sinks.read_current(spark, facts).count() == before and sinks.read_current(spark, entities).count() == known.count()


def test_clean_table_reads_as_empty_while_every_file_is_quarantined(spark, tmp_path):
    clean, bad = str(tmp_path / "clean"), str(tmp_path / "quarantine")
    row = (1, dt.datetime(2024, 1, 1), None, None, "A", "f1", dt.datetime(2024, 1, 2))  # no output: the file is bad
    batch = spark.createDataFrame([row], loads.PLANT_READINGS)
    loads.drop_folder_batch(spark.createDataFrame([(1,)], "plant_id long"), clean, bad)(batch, 0)
    found = loads.read_appended(spark, clean, loads.PLANT_READINGS)
    assert found.count() == 0 and found.columns == loads.READING_COLUMNS
    assert loads.read_appended(spark, bad, loads.PLANT_READINGS).count() == 1


def test_late_rows_are_merged_into_the_table_without_a_copy_of_it(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", None)
    table, day = str(tmp_path / "latest"), dt.datetime(2024, 1, 1)
    for number, (plant, mw, fetched) in enumerate([(1, 5.0, 2), (2, 6.0, 2), (1, 7.0, 3), (2, 8.0, 1)]):
        row = (plant, day, mw, None, "A", f"f{number}", dt.datetime(2024, 1, fetched))
        loads.upsert_latest_batch(table)(spark.createDataFrame([row], loads.PLANT_READINGS), number)
    assert sorted((r.plant_id, r.mw) for r in loads.read_latest(spark, table).collect()) == [(1, 7.0), (2, 6.0)]


def test_compaction_deals_many_rows_over_files(spark, tmp_path):
    rows = spark.range(1_500_000)
    facts.compact(rows, str(tmp_path / "table"), ["id"])
    assert len(list((tmp_path / "table").rglob("part-*.parquet"))) == 2
    assert sinks.read_current(spark, str(tmp_path / "table")).distinct().count() == 1_500_000
