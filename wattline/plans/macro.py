"""Macro series whose records differ from line to line: forecasts as rows, and what countries are reported about."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.functions.text import normalize_text
from wattline.operators.lookup import broadcast_if_small, vocabulary_terms
from wattline.sources.series import json_number, parse_lines, series_period, split_geography
from wattline.sources.tables import read_table

KNOWN = ("series_id", "geography", "units", "f", "last_updated", "data", "Annual", "Quarterly", "Monthly")
FREQUENCIES = {"A": "Annual", "Q": "Quarterly", "M": "Monthly"}

# DuckDB reference SQL.
MACRO_FORECASTS_SQL = """
WITH l AS (SELECT line_no, body::JSON AS j FROM series_feed),
b AS (SELECT line_no, j->>'$.series_id' AS code, j->>'$.f' AS f, j->>'$.geography' AS geography, j->>'$.units' AS unit,
        left(j->>'$.last_updated', 10)::DATE AS updated, nullif(json_object('name', j->'$.name', 'source', j->'$.source')::VARCHAR, '{}') AS attributes,
        CASE WHEN json_array_length(j->'$.data') > 0 THEN (j->'$.data')::JSON[] ELSE [NULL] END AS data FROM l),
p AS (SELECT * EXCLUDE (data), unnest(data) AS pair FROM b),
q AS (SELECT *, pair->>'$[0]' AS p, CASE WHEN json_type(pair->'$[1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (pair->>'$[1]')::DOUBLE END AS value FROM p),
s AS (SELECT *, CASE WHEN length(p) = 4 THEN make_date(p::INTEGER, 1, 1) WHEN p LIKE '%Q%' THEN make_date(left(p, 4)::INTEGER, right(p, 1)::INTEGER * 3 - 2, 1)
        WHEN length(p) = 6 THEN make_date(left(p, 4)::INTEGER, right(p, 2)::INTEGER, 1) END AS period_start FROM q),
r AS (SELECT *, CASE f WHEN 'A' THEN 'Annual' WHEN 'Q' THEN 'Quarterly' WHEN 'M' THEN 'Monthly' END AS frequency FROM s
      QUALIFY row_number() OVER (PARTITION BY code, f, p ORDER BY updated DESC NULLS LAST, line_no DESC, value DESC NULLS LAST) = 1)
SELECT code, frequency, CASE f WHEN 'A' THEN p WHEN 'Q' THEN right(p, 1) || 'Q' || left(p, 4) ELSE strftime(period_start, '%b%Y').upper() END AS period,
  period_start, value, period_start > updated AS forecast, updated, geography, unit, attributes FROM r
"""


def _points(record: Column) -> Column:
    """All [period, value] pairs of a record, from a list ``data`` or from objects ``{period: value}`` named for their frequency."""
    pair = lambda period, value: F.struct(period.alias("period"), F.try_variant_get(value, "$", "string").alias("value"))
    listed = F.transform(F.try_variant_get(record, "$.data", "array<variant>"),
                         lambda p: pair(F.try_variant_get(p, "$[0]", "string"), F.try_variant_get(p, "$[1]", "variant")))
    named = [F.transform(F.map_entries(F.try_variant_get(record, f"$.{frequency}", "map<string,variant>")),
                         lambda e: pair(F.regexp_replace(e["key"], "^([0-9]{4})([1-4])$", "$1Q$2"), e["value"]))
             for frequency in FREQUENCIES.values()]
    nothing = F.array().cast("array<struct<period:string,value:string>>")
    return F.concat(*(F.coalesce(part, nothing) for part in (listed, *named)))


def forecast_rows(feed: DataFrame, body: str = "body", order: str = "line_no") -> DataFrame:
    """One row per ``code``, ``frequency`` and ``period`` of JSON records that need not share their fields.

    ``value`` is null for missing values and markers. ``forecast`` tells whether the period begins after the record was last
    ``updated``, and is null if that isn't stated. A record without values keeps one row without a period. Fields without a
    column of their own are kept in ``attributes``, as JSON. Where a period is given more than once, the record updated last
    counts, then the last one in ``order``. Lines that aren't JSON objects with a ``series_id`` are left out."""
    text = lambda name: F.try_variant_get("_v", f"$.{name}", "string")
    fields = F.try_variant_get("_v", "$", "map<string,variant>")
    records = feed.select(F.col(order).alias("_order"), F.try_parse_json(body).alias("_v")).select(
        "_order", text("series_id").alias("code"), text("f").alias("_f"), F.try_to_date(F.substring(text("last_updated"), 1, 10)).alias("updated"),
        text("geography").alias("geography"), text("units").alias("unit"), F.to_json(F.map_filter(fields, lambda k, _: ~k.isin(*KNOWN))).alias("attributes"),
        _points(F.col("_v")).alias("_points"))
    rows = records.where("code is not null").select("*", F.explode_outer("_points").alias("_p"))
    frequency, period, start = series_period(F.col("_p.period"))
    stated = F.coalesce(*(F.when(F.col("_f") == short, name) for short, name in FREQUENCIES.items()))
    newest = F.struct("updated", "_order", json_number(F.col("_p.value")).alias("value"), start.alias("period_start"), "geography", "unit", "attributes")
    kept = rows.groupBy("code", F.coalesce(frequency, stated).alias("frequency"), F.coalesce(period, "_p.period").alias("period")).agg(F.max(newest).alias("_n"))
    return kept.select("code", "frequency", "period", "_n.period_start", "_n.value", (F.col("_n.period_start") > F.col("_n.updated")).alias("forecast"),
                       "_n.updated", "_n.geography", "_n.unit", F.when(F.col("_n.attributes") != "{}", F.col("_n.attributes")).alias("attributes"))


def macro_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """The series feed as one row per series, frequency and period, told apart into known figures and forecasts."""
    return forecast_rows(read_table(spark, root, "series_feed"))


def topic_counts(names: DataFrame, terms: DataFrame) -> DataFrame:
    """How many ``names`` (``area``, ``name``) of each area are about a topic, and about two at once.

    ``terms`` (``code``, ``term``) are found as whole words. Pairs are built from the topics that stand in one name, so a pair
    that never occurs is never made. ``other`` is null for single topics. ``interest`` sets each count against the area in which it is the
    highest, which has 100."""
    counted = names.groupBy("area", normalize_text(F.col("name")).alias("name")).agg(F.count("*").alias("n"))
    words = F.filter(F.split("name", r"\s+"), lambda w: w != "")
    longest = terms.agg(F.max(F.size(F.split("term", " ")))).first()[0] or 1
    runs = F.flatten(F.transform(F.sequence(F.lit(1), F.lit(longest)), lambda k: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("words") - k + 1, F.lit(1))), lambda i: F.array_join(F.slice("words", i, k), " "))))
    said = counted.withColumn("words", words).select("area", "name", "n", F.explode(F.array_distinct(runs)).alias("term"))
    topics = said.join(broadcast_if_small(terms.select("term", "code").distinct()), "term").groupBy("area", "name", "n").agg(
        F.array_sort(F.collect_set("code")).alias("codes"))
    pairs = F.flatten(F.transform("codes", lambda a: F.transform(
        F.filter("codes", lambda b: b >= a), lambda b: F.struct(a.alias("topic"), F.when(b != a, b).alias("other")))))
    totals = topics.select("area", "n", F.explode(pairs).alias("p")).groupBy("area", "p.topic", "p.other").agg(F.sum("n").alias("series"))
    highest = F.max("series").over(Window.partitionBy("topic", "other"))
    return totals.withColumn("interest", 100 * F.col("series") / highest)


def search_interest(spark: SparkSession, root: str) -> DataFrame:
    """Which products and flows each country's series are about, alone and together."""
    lines = parse_lines(read_table(spark, root, "series_feed")).where("name is not null")
    terms = vocabulary_terms(read_table(spark, root, "term_vocabulary"))
    return topic_counts(lines.select(split_geography(F.col("geography"))[0].alias("area"), "name"), terms)
