"""Fact-store jobs against their DuckDB reference SQL."""

import datetime as dt

import pytest

from tests.oracle import assert_same, duck
from wattline.plans import facts as FX

CASES = [
    ("batch_duplicate_keys", FX.batch_duplicate_keys, FX.BATCH_DUPLICATE_KEYS_SQL),
    ("collapse_duplicates", FX.collapse_duplicates, FX.COLLAPSE_DUPLICATES_SQL),
    ("full_reload", FX.full_reload, FX.FULL_RELOAD_SQL),
    ("replace_provider_rows", FX.replace_provider_rows, FX.REPLACE_PROVIDER_ROWS_SQL),
    ("insert_new_entities", FX.insert_new_entities, FX.INSERT_NEW_ENTITIES_SQL),
    ("change_report", FX.change_report, FX.CHANGE_REPORT_SQL),
    ("snapshot_delta", FX.snapshot_delta, FX.SNAPSHOT_DELTA_SQL),
    ("export_csv", FX.export_csv, FX.EXPORT_CSV_SQL),
    ("compact_fact_store", FX.compact_fact_store, FX.COMPACT_FACT_STORE_SQL),
    ("check_rules", FX.check_rules, FX.CHECK_RULES_SQL),
    ("world_oil_balance", FX.world_oil_balance, FX.WORLD_OIL_BALANCE_SQL),
    ("exports_by_destination", FX.exports_by_destination, FX.EXPORTS_BY_DESTINATION_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)
