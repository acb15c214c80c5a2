"""Series feed jobs against their DuckDB reference SQL."""

import pytest

from tests.oracle import assert_same, duck
from wattline.plans import series as SR

CASES = [
    ("series_points", SR.series_points, SR.SERIES_POINTS_SQL),
    ("series_catalogue", SR.series_catalogue, SR.SERIES_CATALOGUE_SQL),
    ("convert_units", SR.convert_units, SR.CONVERT_UNITS_SQL),
    ("resolve_series_periods", SR.resolve_series_periods, SR.RESOLVE_SERIES_PERIODS_SQL),
    ("tag_earliest", SR.tag_earliest, SR.TAG_EARLIEST_SQL),
    ("tag_last_match", SR.tag_last_match, SR.TAG_LAST_MATCH_SQL),
    ("keyword_pairs", SR.keyword_pairs, SR.KEYWORD_PAIRS_SQL),
    ("expected_period_grid", SR.expected_period_grid, SR.EXPECTED_PERIOD_GRID_SQL),
    ("bulk_series_facts", SR.bulk_series_facts, SR.BULK_SERIES_FACTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)
