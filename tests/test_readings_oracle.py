"""Reading and register jobs against their DuckDB reference SQL, on the sf0.01 tables and on the
odd copy (nulls, repeated rows, repeated keys)."""

import pytest

from tests.oracle import assert_same, duck
from wattline.plans import readings as R
from wattline.plans import register as G

CASES = [
    ("latest_vintage", R.latest_vintage, R.LATEST_VINTAGE_SQL),
    ("bound_values", R.bound_values, R.BOUND_VALUES_SQL),
    ("drop_sentinels", R.drop_sentinels, R.DROP_SENTINELS_SQL),
    ("actual_or_forecast", R.actual_or_forecast, R.ACTUAL_OR_FORECAST_SQL),
    ("sample_on_minutes", R.sample_on_minutes, R.SAMPLE_ON_MINUTES_SQL),
    ("drop_zero_series", R.drop_zero_series, R.DROP_ZERO_SERIES_SQL),
    ("plant_attributes_at_time", R.plant_attributes_at_time, R.PLANT_ATTRIBUTES_AT_TIME_SQL),
    ("local_to_utc", R.local_to_utc, R.LOCAL_TO_UTC_SQL),
    ("revision_window", R.revision_window, R.REVISION_WINDOW_SQL),
    ("weighted_region_value", R.weighted_region_value, R.WEIGHTED_REGION_VALUE_SQL),
    ("plant_daily_mean", R.plant_daily_mean, R.PLANT_DAILY_MEAN_SQL),
    ("generation_coverage_gaps", R.generation_coverage_gaps, R.GENERATION_COVERAGE_GAPS_SQL),
    ("splice_history", R.splice_history, R.SPLICE_HISTORY_SQL),
    ("file_load_audit", R.file_load_audit, R.FILE_LOAD_AUDIT_SQL),
    ("quarantine_files", R.quarantine_files, R.QUARANTINE_FILES_SQL),
    ("append_vintage", R.append_vintage, R.APPEND_VINTAGE_SQL),
    ("archive_readings_by_year", R.archive_readings_by_year, R.ARCHIVE_READINGS_BY_YEAR_SQL),
    ("plant_generation_mix", R.plant_generation_mix, R.PLANT_GENERATION_MIX_SQL),
    ("normalize_text", G.normalize_text, G.NORMALIZE_TEXT_SQL),
    ("make_plant_codes", G.make_plant_codes, G.MAKE_PLANT_CODES_SQL),
    ("country_iso3", G.country_iso3, G.COUNTRY_ISO3_SQL),
    ("recode_fuels", G.recode_fuels, G.RECODE_FUELS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)
