"""Observation contract checks, standardisation and the reject split."""

import datetime as dt

import pytest

from tests.oracle import assert_same, duck
from wattline.plans import readings as R


def _obs(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_lookup_with_rejects(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(R.lookup_with_rejects(spark, root), duck(root), R.LOOKUP_WITH_REJECTS_SQL)


def test_rejects_and_matches_partition_the_readings(spark, data_dir, tmp_path):
    summary = R.run_lookup_with_rejects(spark, data_dir, str(tmp_path / "ok"), str(tmp_path / "bad"))
    ok = spark.read.parquet(str(tmp_path / "ok")).count()
    bad = spark.read.parquet(str(tmp_path / "bad")).count()
    total = R.latest_vintage(spark, data_dir).count()
    assert ok + bad == total
    assert summary.agg({"rows": "sum"}).first()[0] == bad


def test_contract_check_lists_generation_violations(spark, data_dir):
    out = R.electricity_contract_check(spark, data_dir)
    assert out.columns == ["rule", "column_name", "value", "rows"]
    assert {r.rule for r in out.collect()} <= {"unknown_metric", "disallowed_value", "null_product", "empty"}
