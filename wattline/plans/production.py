"""Field production from landed field files: the full star-schema load.

Changed files (checksum against the manifest) are parsed; daily volumes are summed per field and
month and expressed in thousand barrels a day; each field becomes an entity member; the facts are
merged into the fact store; the manifest is committed last, so a failed load is retried.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.metadata import pack_metadata
from wattline.functions.numbers import to_kbd
from wattline.functions.text import make_code
from wattline.functions.times import period_code
from wattline.operators import merge as M
from wattline.operators.lookup import broadcast_if_small
from wattline.plans import manifest as MF
from wattline.schemas import FACT_KEYS, FACT_STORE, SOURCE_MANIFEST
from wattline.sinks import tables as sinks
from wattline.sources import landed as L
from wattline.sources.tables import read_table

PROVIDER = "LANDED"
RUN_TS = dt.datetime(2025, 1, 1)

# DuckDB reference SQL for the facts of changed field files.
FIELD_PRODUCTION_SQL = f"""
WITH c AS ({MF.CHANGED_SOURCES_SQL}),
f AS (SELECT s.code, 'FIELD_' || regexp_replace(upper(trim(split_part(regexp_extract(s.path, '([^/]+?)(\\.[^./]*)?$', 1), '(', 1))),
                                                '\\s+', '_', 'g') AS entity
      FROM source_files s JOIN c USING (code)),
p AS (SELECT code, CAST(date_trunc('month', obs_date) AS DATE) AS m, value FROM ({MF.PARSE_LANDED_CSV_SQL}) x
      WHERE obs_date IS NOT NULL),
g AS (SELECT code, m, sum(value) AS volume FROM p GROUP BY code, m HAVING count(value) > 0)
SELECT 'LANDED' AS provider, g.code AS source, 'None' AS area, 'None' AS to_area, f.entity, 'None' AS detail,
       'CRUDE' AS product, 'INDPROD' AS flow, 'None' AS sector, 'Monthly' AS frequency,
       upper(strftime(g.m, '%b%Y')) AS period, 'KBD' AS unit, true AS original,
       round_even(g.volume / 1000 / day(last_day(g.m)), 3) AS value
FROM g JOIN f USING (code)
"""


NATIONAL_OIL_SERIES_SQL = """
WITH f AS (SELECT content FROM source_files QUALIFY row_number() OVER (PARTITION BY md5(content) ORDER BY code) = 1),
c AS (SELECT string_split(trim(line, chr(13)), ';') AS c FROM (SELECT unnest(string_split(decode(content), chr(10))) AS line FROM f)),
p AS (SELECT try_strptime(c[1], '%d/%m/%Y')::DATE AS d, c[3] AS region, TRY_CAST(replace(c[4], ',', '.') AS DOUBLE) AS v FROM c)
SELECT CASE WHEN grouping(region) = 0 THEN region END AS region, date_trunc('month', d)::DATE AS month,
       sum(v) / 1000 / day(last_day(min(d))) AS kbd, count(DISTINCT d) AS days, count(DISTINCT d) = day(last_day(min(d))) AS complete
FROM p WHERE v IS NOT NULL AND d IS NOT NULL GROUP BY GROUPING SETS ((region, date_trunc('month', d)), (date_trunc('month', d)))
"""


def field_entities(files: DataFrame, stored: DataFrame) -> DataFrame:
    """One entity member per landed field file: code from the file name, long name from the
    manifest when known, the path and url as metadata."""
    stem = F.regexp_extract(F.col("path"), r"([^/]+?)(\.[^./]*)?$", 1)
    names = stored.select(F.col("code").alias("_m"), F.col("long_name").alias("_name"))
    j = files.join(broadcast_if_small(names), F.col("code") == F.col("_m"), "left")
    return j.select(make_code(stem, "FIELD_").alias("entity"), F.col("code").alias("file_code"),
                    F.coalesce("_name", stem).alias("long_name"), F.lit("field").alias("category"),
                    pack_metadata(["path", "url"]).alias("meta_data"))


def monthly_output(rows: DataFrame) -> DataFrame:
    """Daily field volumes (barrels) summed per file and month, as thousand barrels a day."""
    month = F.trunc("obs_date", "month")
    g = rows.where(F.col("obs_date").isNotNull()).groupBy("code", month.alias("month")).agg(
        F.sum("value").alias("volume"), F.count("value").alias("readings"))
    return g.where(F.col("readings") > 0).withColumn("value", to_kbd(F.col("volume"), F.col("month")))


def field_facts(monthly: DataFrame, entities: DataFrame, area: str = "None") -> DataFrame:
    """Monthly output as datapoint facts (crude oil production, kb/d) of each field entity."""
    j = monthly.join(broadcast_if_small(entities.select("file_code", "entity")), F.col("code") == F.col("file_code"))
    return j.select(
        F.lit(PROVIDER).alias("provider"), F.col("code").alias("source"), F.lit(area).alias("area"),
        F.lit("None").alias("to_area"), "entity", F.lit("None").alias("detail"), F.lit("CRUDE").alias("product"),
        F.lit("INDPROD").alias("flow"), F.lit("None").alias("sector"), F.lit("Monthly").alias("frequency"),
        period_code(F.col("month"), F.lit("Monthly")).alias("period"), F.lit("KBD").alias("unit"),
        F.lit(True).alias("original"), "value")


def _changed(spark: SparkSession, root: str, stored: DataFrame) -> DataFrame:
    files = MF.listing(spark, root, ["code", "url", "path", "modification_time", "content"])
    return MF.changed_files(files, stored)


def field_production(spark: SparkSession, root: str) -> DataFrame:
    """Monthly crude output per landed field file in thousand barrels a day, as facts."""
    stored = MF.manifest(spark, root)
    changed = _changed(spark, root, stored)
    entities = field_entities(changed.select("code", "path", "url"), stored)
    rows = L.observation_rows(changed.select("code", "path", "content"))
    return field_facts(monthly_output(rows), entities)


def run_field_production(spark: SparkSession, root: str, fact_table: str, entity_table: str, manifest_table: str,
                         run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Load changed field files: append new entity members, publish the merged fact store, then
    publish the manifest. Returns the facts loaded (none on a re-run with no changed file)."""
    current_manifest = sinks.read_current(spark, manifest_table, SOURCE_MANIFEST)
    stored = current_manifest if current_manifest is not None else MF.manifest(spark, root)
    changed = _changed(spark, root, stored).persist()
    entities = field_entities(changed.select("code", "path", "url"), stored)
    facts = field_facts(monthly_output(L.observation_rows(changed.select("code", "path", "content"))), entities).persist()
    members = entities.select(F.col("entity").alias("code"), "long_name", "category", "meta_data").distinct()
    known = sinks.read_current(spark, entity_table)
    if known is not None:
        members = M.new_members(members, known)
    sinks.publish(members if known is None else known.unionByName(members), entity_table)
    current = sinks.read_current(spark, fact_table, FACT_STORE)
    target = current if current is not None else read_table(spark, root, "fact_store")
    sinks.publish(M.merge_upsert(target, facts, list(FACT_KEYS), run_ts), fact_table)
    loaded = changed.select("code", "path", "modification_time", "checksum")
    sinks.publish(MF.updated_manifest(stored, loaded, run_ts), manifest_table)
    return facts


def output_by_region(rows: DataFrame) -> DataFrame:
    """Daily volumes (barrels) as thousand barrels a day, per region and month and, with a null region, for the whole country; both come
    from one aggregation, so the regions add up to the country. ``complete`` tells whether every ``days`` of the month has a
    volume. Rows without a region count for the country only as long as they have a date and a value."""
    known = rows.where("obs_date is not null and value is not null")
    daily = known.groupBy(F.coalesce("region", F.lit("")).alias("region"), "obs_date").agg(F.sum("value").alias("volume")) \
        .withColumn("month", F.trunc("obs_date", "month"))
    days = F.day(F.last_day("month"))
    totals = daily.groupingSets([["region", "month"], ["month"]], "region", "month").agg(
        F.sum("volume").alias("volume"), F.count_distinct("obs_date").alias("days"))
    return totals.select("region", "month", (F.col("volume") / 1000 / days).alias("kbd"), "days", (F.col("days") == days).alias("complete"))


def national_oil_series(spark: SparkSession, root: str) -> DataFrame:
    """Monthly oil output of every region and of the country. A file that landed more than once counts once."""
    files = MF.listing(spark, root, ["code", "content"])
    first = files.groupBy(L.content_md5(F.col("content"))).agg(F.min("code").alias("code"))
    return output_by_region(L.observation_rows(files.join(broadcast_if_small(first.select("code")), "code", "left_semi")))
