"""Landed-file jobs against their DuckDB reference SQL, and the manifest round trip."""

import pytest

from tests.oracle import assert_same, duck
from wattline.plans import manifest as MF

CASES = [
    ("changed_sources", MF.changed_sources, MF.CHANGED_SOURCES_SQL),
    ("modified_sources", MF.modified_sources, MF.MODIFIED_SOURCES_SQL),
    ("commit_manifest", MF.commit_manifest, MF.COMMIT_MANIFEST_SQL),
    ("parse_landed_csv", MF.parse_landed_csv, MF.PARSE_LANDED_CSV_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)


def test_second_run_finds_nothing(spark, data_dir):
    """A manifest rebuilt from a load makes the next change detection empty."""
    files = MF.listing(spark, data_dir, ["code", "path", "modification_time", "content"])
    new_manifest = MF.commit_manifest(spark, data_dir)
    assert MF.changed_files(files, new_manifest).count() == 0


def test_load_appends_rows_then_commits_manifest(spark, data_dir, tmp_path):
    rows_table, manifest_table = str(tmp_path / "rows"), str(tmp_path / "manifest")
    MF.run_landed_load(spark, data_dir, rows_table, manifest_table)
    written = spark.read.parquet(rows_table)
    assert written.count() == MF.parse_landed_csv(spark, data_dir).count()
    assert written.where("path IS NULL").count() == 0
