"""Records that differ, and topics that stand together."""

import datetime as dt
import json

import pytest

from tests.oracle import assert_same, duck
from wattline.plans import macro

D = dt.date


@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_forecasts_match_reference_sql(spark, request, which):
    root = request.getfixturevalue(which)
    found = macro.macro_forecasts(spark, root)
    assert_same(found, duck(root), macro.MACRO_FORECASTS_SQL)


def test_records_need_not_share_fields(spark):
    lines = [{"series_id": "a", "f": "A", "data": [["2023", 1.5], ["2024", "--"], ["2025", None]], "last_updated": "2024-06-01T00:00:00", "base": {"year": 2015}},
             {"series_id": "b", "Annual": {"2023": 7}, "Quarterly": {"20232": 8.5}}, {"series_id": "c", "f": "M"}, {"no": "code"},
             {"series_id": "a", "f": "A", "data": [["2023", 2.5]]}]
    feed = spark.createDataFrame([(i, json.dumps(x)) for i, x in enumerate(lines)] + [(9, "not json"), (10, None)], "line_no long, body string")
    found = {(r.code, r.frequency, r.period): (r.period_start, r.value, r.forecast, r.attributes) for r in macro.forecast_rows(feed).collect()}
    base = '{"base":{"year":2015}}'
    assert found == {("a", "Annual", "2023"): (D(2023, 1, 1), 1.5, False, base), ("a", "Annual", "2024"): (D(2024, 1, 1), None, False, base),
                     ("a", "Annual", "2025"): (D(2025, 1, 1), None, True, base), ("b", "Annual", "2023"): (D(2023, 1, 1), 7.0, None, None),
                     ("b", "Quarterly", "2Q2023"): (D(2023, 4, 1), 8.5, None, None), ("c", "Monthly", None): (None, None, None, None)}


def test_topics_are_counted_alone_and_together(spark):
    names = spark.createDataFrame([("FRA", "Crude oil exports"), ("FRA", "crude-oil stocks"), ("FRA", "Crude oil exports"), ("DEU", "Exports of gasoline"), ("DEU", None), ("DEU", "")],
                                  "area string, name string")
    terms = spark.createDataFrame([("CRUDE", "crude oil"), ("GAS", "gas"), ("EXPORTS", "exports"), ("STOCKS", "stocks")], "code string, term string")
    found = {(r.area, r.topic, r.other): (r.series, r.interest) for r in macro.topic_counts(names, terms).collect()}
    assert found == {("FRA", "CRUDE", None): (3, 100), ("FRA", "EXPORTS", None): (2, 100), ("DEU", "EXPORTS", None): (1, 50), ("FRA", "STOCKS", None): (1, 100),
                     ("FRA", "CRUDE", "EXPORTS"): (2, 100), ("FRA", "CRUDE", "STOCKS"): (1, 100)}


def test_interest_covers_every_area_with_names(spark, data_dir):
    rows = macro.search_interest(spark, data_dir).collect()
    single = {(r.area, r.topic): r.series for r in rows if r.other is None}
    assert single and all(r.series <= min(single[r.area, r.topic], single[r.area, r.other]) for r in rows if r.other)
