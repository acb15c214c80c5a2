"""Sheet-cell jobs against their DuckDB reference SQL, plus the transpose law."""

import pytest

from tests.oracle import assert_same, duck
from wattline.operators.cells import transpose
from wattline.plans import sheets as SH

CASES = [
    ("promote_header", SH.promote_header, SH.PROMOTE_HEADER_SQL),
    ("split_blocks", SH.split_blocks, SH.SPLIT_BLOCKS_SQL),
    ("section_labels", SH.section_labels, SH.SECTION_LABELS_SQL),
    ("fill_down", SH.fill_down, SH.FILL_DOWN_SQL),
    ("melt_keep_nulls", SH.melt_keep_nulls, SH.MELT_KEEP_NULLS_SQL),
    ("transpose_cells", SH.transpose_cells, SH.TRANSPOSE_CELLS_SQL),
    ("stacked_year_tables", SH.stacked_year_tables, SH.STACKED_YEAR_TABLES_SQL),
    ("year_end_snapshot", SH.year_end_snapshot, SH.YEAR_END_SNAPSHOT_SQL),
    ("parse_numbers", SH.parse_numbers, SH.PARSE_NUMBERS_SQL),
    ("slice_between", SH.slice_between, SH.SLICE_BETWEEN_SQL),
    ("label_by_position", SH.label_by_position, SH.LABEL_BY_POSITION_SQL),
    ("bulletin_total_check", SH.bulletin_total_check, SH.BULLETIN_TOTAL_CHECK_SQL),
    ("month_from_name", SH.month_from_name, SH.MONTH_FROM_NAME_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)


def test_transpose_twice_is_identity(spark, data_dir):
    c = SH.cells(spark, data_dir)
    twice = transpose(transpose(c))
    assert twice.exceptAll(c).count() == 0 and c.exceptAll(twice).count() == 0
