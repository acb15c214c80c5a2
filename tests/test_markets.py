"""Market jobs: node prices against their DuckDB reference SQL and on hand-built rows."""

import datetime as dt

import pytest

from tests.oracle import assert_same, duck
from wattline.plans import markets as M


def _write_tables(spark, folder, readings, plants):
    r_schema = "plant_id long, reading_ts timestamp_ntz, mw double, forecast_mw double, status string, file_path string, export_ts timestamp_ntz"
    p_schema = "plant_id long, valid_from date, valid_to date, plant_name string, time_zone string"
    spark.createDataFrame(readings, r_schema).write.parquet(f"{folder}/plant_readings.parquet")
    spark.createDataFrame(plants, p_schema).write.parquet(f"{folder}/plants.parquet")


def _files(spark, texts):
    return spark.createDataFrame([(code, text.encode("utf-8")) for code, text in texts], "code string, content binary")


def test_system_balance_from_wide_files(spark, data_dir):
    # Made-up operator file: preamble, decimal commas, an empty cell, a dash, an unparsable line.
    text = ("Operator balance report\n\n"
            "DATE;TIME;DEMAND;Wind;Natural Gas;Gas turbines;PRICE;Unknown stuff\n"
            "05/01/2024;10:00;100,0;10;20;5;50;1\n"
            "05/01/2024;10:30;120.0;;30;-;70;1\n"
            "05/01/2024;11:00;90;0;0;0;;1\n"
            "not a date;10:00;999;999;999;999;999;999\n")
    vocab = spark.read.parquet(f"{data_dir}/term_vocabulary.parquet")
    out = M.system_balance_from_files(_files(spark, [("op1", text)]), vocab)
    got = {(r.local_datetime.hour, r.metric, r.product): (r.value, r.slots) for r in out.collect()}
    assert got[(10, "Demand", "ELE")] == (110.0, 2)
    assert got[(10, "Prices", "ELE")] == (60.0, 2)
    assert got[(11, "Demand", "ELE")] == (90.0, 1)
    assert (11, "Prices", "ELE") not in got
    assert got[(10, "Generation", "WIND")] == (10.0, 1)
    # both gas columns go to one product: slot sums 25 and 30, hourly mean 27.5
    gas = [k for k in got if k[0] == 10 and k[1] == "Generation" and k[2] not in ("WIND",)]
    assert len(gas) == 1 and got[gas[0]] == (27.5, 2)
    assert all(r.operator == "op1" and r.utc_datetime == r.local_datetime for r in out.collect())


def test_system_balance_zones(spark, data_dir):
    # Made-up file with a local time in New York.
    text = "DATE;TIME;DEMAND\n05/07/2024;10:00;1\n"
    vocab = spark.read.parquet(f"{data_dir}/term_vocabulary.parquet")
    zones = spark.createDataFrame([("op1", "America/New_York")], "code string, time_zone string")
    row = M.system_balance_from_files(_files(spark, [("op1", text)]), vocab, zones).first()
    assert row.utc_datetime == dt.datetime(2024, 7, 5, 14, 0)
