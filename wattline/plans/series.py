"""Bulk series feed jobs: points, catalogue, units, periods, keyword tagging, the expected
period grid and the facts the feed produces."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.operators import merge as M
from wattline.operators.lookup import convert_units as to_standard_units
from wattline.operators.lookup import tag_texts
from wattline.plans.facts import entity_members
from wattline.schemas import FACT_KEYS
from wattline.session import run_folder
from wattline.sinks import tables as sinks
from wattline.sources import series as S
from wattline.sources.tables import read_table

PROVIDER = "BULKFEED"
RUN_TS = dt.datetime(2025, 1, 1)
DIMENSIONS = ["product", "flow", "sector"]

# DuckDB reference SQL. POINTS_SQL is the shared exploded-feed fragment.
LINES_SQL = """
SELECT line_no, b->>'series_id' AS series_id, b->>'name' AS name, b->>'units' AS units, b->>'f' AS f,
       b->>'geography' AS geography, b->>'source' AS source, json_extract(b, '$.data') AS data
FROM (SELECT line_no, CAST(body AS JSON) AS b FROM series_feed WHERE json_valid(body)) x
"""

POINTS_SQL = f"""
SELECT line_no, CAST(pos AS INTEGER) AS pos, series_id, units, f,
       CASE WHEN starts_with(geography, 'USA-') THEN 'USA' ELSE geography END AS area,
       CASE WHEN starts_with(geography, 'USA-') THEN substr(geography, 5) ELSE 'None' END AS entity,
       json_extract_string(data, '$[' || pos || '][0]') AS period,
       CASE WHEN regexp_full_match(json_extract_string(data, '$[' || pos || '][1]'), '-?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
            THEN CAST(json_extract_string(data, '$[' || pos || '][1]') AS DOUBLE) END AS value
FROM (SELECT *, unnest(range(CAST(json_array_length(data) AS BIGINT))) AS pos
      FROM ({LINES_SQL}) l WHERE json_type(data) = 'ARRAY') p
"""

SERIES_POINTS_SQL = POINTS_SQL

SERIES_CATALOGUE_SQL = f"""
SELECT series_id AS code, name AS long_name, 'series' AS category, units, f, geography, source,
       CAST(CASE WHEN json_type(data) = 'ARRAY' THEN json_array_length(data) ELSE 0 END AS INTEGER) AS points
FROM ({LINES_SQL}) l
WHERE series_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY line_no) = 1
"""

CONVERT_UNITS_SQL = f"""
WITH u AS (SELECT lower(trim(label, ' \t\n\r')) AS k, min(unit) AS unit, min(factor) AS factor FROM unit_factors GROUP BY 1)
SELECT p.line_no, p.pos, u.unit, p.value * u.factor AS value
FROM ({POINTS_SQL}) p JOIN u ON u.k = lower(trim(p.units, ' \t\n\r'))
"""

PERIODS_SQL = f"""
SELECT line_no, pos, series_id, period AS raw,
  CASE WHEN regexp_full_match(period, '[0-9]{{4}}') THEN 'Annual'
       WHEN regexp_full_match(period, '[0-9]{{4}}Q[1-4]') THEN 'Quarterly'
       WHEN regexp_full_match(period, '[0-9]{{4}}(0[1-9]|1[0-2])') THEN 'Monthly' END AS frequency,
  CASE WHEN regexp_full_match(period, '[0-9]{{4}}') THEN make_date(CAST(period AS INTEGER), 1, 1)
       WHEN regexp_full_match(period, '[0-9]{{4}}Q[1-4]')
         THEN make_date(CAST(substr(period, 1, 4) AS INTEGER), CAST(substr(period, 6, 1) AS INTEGER) * 3 - 2, 1)
       WHEN regexp_full_match(period, '[0-9]{{4}}(0[1-9]|1[0-2])')
         THEN make_date(CAST(substr(period, 1, 4) AS INTEGER), CAST(substr(period, 5, 2) AS INTEGER), 1) END AS period_start
FROM ({POINTS_SQL}) p
"""

RESOLVE_SERIES_PERIODS_SQL = f"""
SELECT line_no, pos, frequency,
  CASE frequency WHEN 'Annual' THEN strftime(period_start, '%Y')
                 WHEN 'Quarterly' THEN CAST(quarter(period_start) AS VARCHAR) || 'Q' || strftime(period_start, '%Y')
                 WHEN 'Monthly' THEN upper(strftime(period_start, '%b')) || strftime(period_start, '%Y') END AS period,
  period_start
FROM ({PERIODS_SQL}) r
"""

_TERMS = """
SELECT DISTINCT dimension, code, ordinal,
       lower(regexp_replace(replace(t, '$', 'dollars'), '[^A-z0-9\\s]', ' ', 'g')) AS term
FROM (SELECT dimension, code, ordinal, unnest(list_concat([code, long_name], keywords)) AS t
      FROM term_vocabulary WHERE code <> 'None') x
WHERE t IS NOT NULL
"""

_NAMES = f"""
SELECT line_no, lower(regexp_replace(replace(name, '$', 'dollars'), '[^A-z0-9\\s]', ' ', 'g')) AS norm
FROM ({LINES_SQL}) l WHERE name IS NOT NULL
"""

TAG_EARLIEST_SQL = f"""
WITH n AS ({_NAMES}), t AS ({_TERMS}),
h AS (SELECT n.line_no, t.dimension, arg_min(t.code, (instr(n.norm, t.term), t.ordinal)) AS code
      FROM n JOIN t ON length(t.term) > 0 AND instr(n.norm, t.term) > 0 GROUP BY 1, 2)
SELECT n.line_no,
  coalesce(max(h.code) FILTER (WHERE h.dimension = 'product'), 'None') AS product,
  coalesce(max(h.code) FILTER (WHERE h.dimension = 'flow'), 'None') AS flow,
  coalesce(max(h.code) FILTER (WHERE h.dimension = 'sector'), 'None') AS sector
FROM n LEFT JOIN h USING (line_no) GROUP BY n.line_no
"""

TAG_LAST_MATCH_SQL = f"""
WITH n AS ({_NAMES}), t AS ({_TERMS}),
h AS (SELECT n.line_no, t.dimension, arg_max(t.code, t.ordinal) AS code
      FROM n JOIN t ON length(t.term) > 0 AND instr(n.norm, t.term) > 0 GROUP BY 1, 2)
SELECT n.line_no,
  coalesce(max(h.code) FILTER (WHERE h.dimension = 'product'), 'None') AS product,
  coalesce(max(h.code) FILTER (WHERE h.dimension = 'flow'), 'None') AS flow,
  coalesce(max(h.code) FILTER (WHERE h.dimension = 'sector'), 'None') AS sector
FROM n LEFT JOIN h USING (line_no) GROUP BY n.line_no
"""

KEYWORD_PAIRS_SQL = """
WITH k AS (SELECT dimension, ordinal, unnest(keywords) AS keyword, unnest(range(len(keywords))) AS kpos
           FROM term_vocabulary)
SELECT a.dimension, a.keyword AS keyword_a, b.keyword AS keyword_b, a.ordinal AS ordinal_a, b.ordinal AS ordinal_b
FROM k a JOIN k b ON a.dimension = b.dimension AND (a.ordinal < b.ordinal OR (a.ordinal = b.ordinal AND a.kpos < b.kpos))
"""

EXPECTED_PERIOD_GRID_SQL = f"""
WITH p AS (SELECT series_id, frequency, period_start FROM ({PERIODS_SQL}) r WHERE period_start IS NOT NULL),
s AS (SELECT series_id, min(frequency) AS frequency, min(period_start) AS lo FROM p GROUP BY 1),
g AS (SELECT series_id, frequency, lo,
             CASE frequency WHEN 'Annual' THEN DATE '2024-01-01' WHEN 'Quarterly' THEN DATE '2024-10-01'
                            ELSE DATE '2024-12-01' END AS hi FROM s),
e AS (SELECT series_id, CAST(unnest(generate_series(lo, hi,
        CASE frequency WHEN 'Annual' THEN INTERVAL 12 MONTH WHEN 'Quarterly' THEN INTERVAL 3 MONTH
                       ELSE INTERVAL 1 MONTH END)) AS DATE) AS period_start FROM g WHERE lo <= hi)
SELECT e.series_id, e.period_start,
       EXISTS (SELECT 1 FROM p WHERE p.series_id = e.series_id AND p.period_start = e.period_start) AS present
FROM e
"""

BULK_SERIES_FACTS_SQL = f"""
WITH pts AS ({POINTS_SQL}),
u AS (SELECT lower(trim(label, ' \t\n\r')) AS k, min(unit) AS unit, min(factor) AS factor FROM unit_factors GROUP BY 1),
per AS ({RESOLVE_SERIES_PERIODS_SQL}),
tags AS ({TAG_EARLIEST_SQL}),
src AS (SELECT line_no, source FROM ({LINES_SQL}) l),
f AS (SELECT 'BULKFEED' AS provider, coalesce(src.source, 'None') AS source, coalesce(pts.area, 'None') AS area,
             'None' AS to_area, coalesce(pts.entity, 'None') AS entity, 'None' AS detail,
             coalesce(tags.product, 'None') AS product, coalesce(tags.flow, 'None') AS flow,
             coalesce(tags.sector, 'None') AS sector, per.frequency, per.period, u.unit, true AS original,
             pts.value * u.factor AS value, pts.line_no, pts.pos
      FROM pts JOIN u ON u.k = lower(trim(pts.units, ' \t\n\r'))
      JOIN per ON per.line_no = pts.line_no AND per.pos = pts.pos
      JOIN src ON src.line_no = pts.line_no
      LEFT JOIN tags ON tags.line_no = pts.line_no
      WHERE per.period IS NOT NULL)
SELECT provider, source, area, to_area, entity, detail, product, flow, sector, frequency, period, unit, original, value
FROM f
QUALIFY row_number() OVER (PARTITION BY provider, source, area, to_area, entity, detail, product, flow, sector,
                           frequency, period, unit ORDER BY line_no, pos) = 1
"""


def lines(spark: SparkSession, root: str) -> DataFrame:
    return S.parse_lines(read_table(spark, root, "series_feed"))


def series_points(spark: SparkSession, root: str) -> DataFrame:
    """One row per series and period pair, US states split into area and entity."""
    return S.series_points(lines(spark, root))


def catalogue(parsed: DataFrame) -> DataFrame:
    """Entity members from the feed: one per series id, attributes from its first line."""
    first = F.min(F.struct("line_no", "name", "units", "f", "geography", "source",
                           F.coalesce(F.size("data"), F.lit(0)).alias("points"))).alias("_first")
    per_id = parsed.where(F.col("series_id").isNotNull()).groupBy("series_id").agg(first)
    return per_id.select(F.col("series_id").alias("code"), F.col("_first.name").alias("long_name"),
                         F.lit("series").alias("category"), "_first.units", "_first.f", "_first.geography",
                         "_first.source", F.col("_first.points").cast("int").alias("points"))


def series_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Add the feed's series to the dimension of series, one member per id; returns the dimension."""
    return sinks.add_members(catalogue(lines(spark, root)), run_folder(spark, "series"))


def converted_points(points: DataFrame, unit_factors: DataFrame) -> DataFrame:
    return to_standard_units(points.withColumnRenamed("units", "unit"), "unit", "value", unit_factors)


def convert_units(spark: SparkSession, root: str) -> DataFrame:
    """Series points in standard units; points with an unknown unit label are dropped."""
    pts = converted_points(series_points(spark, root), read_table(spark, root, "unit_factors"))
    return pts.select("line_no", "pos", "unit", "value")


def with_periods(points: DataFrame) -> DataFrame:
    frequency, code, start = S.series_period(F.col("period"))
    return points.withColumn("frequency", frequency).withColumn("period_code", code).withColumn("period_start", start)


def resolve_series_periods(spark: SparkSession, root: str) -> DataFrame:
    """Each point's period as a project code, frequency and sortable start date."""
    pts = with_periods(series_points(spark, root))
    return pts.select("line_no", "pos", "frequency", F.col("period_code").alias("period"), "period_start")


def name_tags(parsed: DataFrame, vocabulary: DataFrame, rule: str) -> DataFrame:
    """(line_no, product, flow, sector) for lines with a name; ``None`` where nothing matches.

    Names are tagged once per distinct name and joined back to the lines.
    """
    named = parsed.where(F.col("name").isNotNull()).select("line_no", "name")
    names = named.select("name").distinct()
    tagged = tag_texts(names, "name", vocabulary, DIMENSIONS, rule=rule, default="None")
    return named.join(tagged, "name").select("line_no", *DIMENSIONS)


def tag_earliest(spark: SparkSession, root: str) -> DataFrame:
    """Product, flow and sector per series line by the earliest-occurring vocabulary term."""
    return name_tags(lines(spark, root), read_table(spark, root, "term_vocabulary"), "earliest")


def tag_last_match(spark: SparkSession, root: str) -> DataFrame:
    """Product, flow and sector per series line where the last matching member wins."""
    return name_tags(lines(spark, root), read_table(spark, root, "term_vocabulary"), "last")


def keyword_pairs(spark: SparkSession, root: str) -> DataFrame:
    """All ordered pairs of keywords within a vocabulary dimension, in (ordinal, position) order.

    The vocabulary is a fixed lookup; the pairs are the requested output, built with an equi-join
    on the dimension and an ordering condition."""
    vocab = read_table(spark, root, "term_vocabulary", ["dimension", "ordinal", "keywords"])
    flat = vocab.select("dimension", "ordinal", F.posexplode("keywords").alias("kpos", "keyword"))
    a, b = flat.alias("a"), flat.alias("b")
    before = (F.col("a.ordinal") < F.col("b.ordinal")) | (
        (F.col("a.ordinal") == F.col("b.ordinal")) & (F.col("a.kpos") < F.col("b.kpos")))
    return a.join(b, (F.col("a.dimension") == F.col("b.dimension")) & before).select(
        F.col("a.dimension").alias("dimension"), F.col("a.keyword").alias("keyword_a"),
        F.col("b.keyword").alias("keyword_b"), F.col("a.ordinal").alias("ordinal_a"), F.col("b.ordinal").alias("ordinal_b"))


def period_grid(points: DataFrame, as_of: dt.date) -> DataFrame:
    """Per series id, every period from its first to the last one published, given a delay of one
    period: the last expected period is the one before the period containing ``as_of``.
    ``present`` tells whether the feed has it."""
    p = points.where(F.col("period_start").isNotNull()).select("series_id", "frequency", "period_start")
    step = F.when(F.col("frequency") == "Annual", 12).when(F.col("frequency") == "Quarterly", 3).otherwise(1)
    asof = F.lit(as_of)
    current = F.when(F.col("frequency") == "Annual", F.trunc(asof, "year")) \
        .when(F.col("frequency") == "Quarterly", F.trunc(asof, "quarter")).otherwise(F.trunc(asof, "month"))
    spans = p.groupBy("series_id").agg(F.min("frequency").alias("frequency"), F.min("period_start").alias("lo")) \
        .withColumn("hi", F.add_months(current, -step)).withColumn("step", step)
    n = F.floor(F.months_between("hi", "lo") / F.col("step")).cast("int")
    grid = spans.where(F.col("lo") <= F.col("hi")).select(
        "series_id", F.explode(F.transform(F.sequence(F.lit(0), n), lambda i: F.add_months(F.col("lo"), i * F.col("step")))).alias("period_start"))
    have = p.select("series_id", "period_start").distinct().withColumn("present", F.lit(True))
    return grid.join(have, ["series_id", "period_start"], "left") \
        .select("series_id", "period_start", F.coalesce("present", F.lit(False)).alias("present"))


def expected_period_grid(spark: SparkSession, root: str, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Expected periods per series up to ``as_of`` less one period, flagged present or missing."""
    return period_grid(with_periods(series_points(spark, root)), as_of)


def feed_facts(parsed: DataFrame, vocabulary: DataFrame, unit_factors: DataFrame) -> DataFrame:
    """Datapoint facts from a parsed feed: tagged by name, converted to standard units, periods
    coded; on a repeated key the point with the smallest line and position wins."""
    pts = converted_points(S.series_points(parsed), unit_factors)
    pts = with_periods(pts).where(F.col("period_code").isNotNull())
    tags = name_tags(parsed, vocabulary, "earliest")
    src = parsed.select("line_no", "source")
    facts = pts.join(src, "line_no").join(tags, "line_no", "left").select(
        F.lit(PROVIDER).alias("provider"), F.coalesce("source", F.lit("None")).alias("source"),
        F.coalesce("area", F.lit("None")).alias("area"), F.lit("None").alias("to_area"),
        F.coalesce("entity", F.lit("None")).alias("entity"), F.lit("None").alias("detail"),
        *[F.coalesce(d, F.lit("None")).alias(d) for d in DIMENSIONS],
        "frequency", F.col("period_code").alias("period"), "unit", F.lit(True).alias("original"), "value",
        "line_no", "pos")
    first = Window.partitionBy(*FACT_KEYS).orderBy("line_no", "pos")
    return facts.withColumn("_r", F.row_number().over(first)).where("_r = 1").drop("_r", "line_no", "pos")


def bulk_series_facts(spark: SparkSession, root: str) -> DataFrame:
    """Load the bulk series feed into the fact store; returns its tagged, unit-converted facts."""
    folder = run_folder(spark, "series_facts")
    return run_bulk_series_load(spark, root, f"{folder}/facts", f"{folder}/entities", f"{folder}/loaded")


def run_bulk_series_load(spark: SparkSession, root: str, fact_table: str, entity_table: str, loaded_table: str,
                         run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Write the feed's facts once to ``loaded_table``, add the entities that they use to the entity
    dimension, then publish the fact store merged with them. Returns the feed's facts."""
    facts = sinks.published(feed_facts(lines(spark, root), read_table(spark, root, "term_vocabulary"),
                                       read_table(spark, root, "unit_factors")), loaded_table)
    sinks.add_members(entity_members(facts), entity_table)
    current = sinks.read_current(spark, fact_table)
    target = current if current is not None else read_table(spark, root, "fact_store")
    sinks.publish(M.merge_upsert(target, facts, list(FACT_KEYS), run_ts), fact_table)
    return facts
