"""Fact-store jobs: keyed upsert with audit stamps, duplicate-key report, duplicate collapse,
full reload, provider replacement, new entity members, change report, snapshot delta, CSV export,
compaction and batch rule checks.

The store is the large side; batches are smaller. Merges stream the store past a broadcast batch
when the batch is proven small (see :mod:`wattline.operators.merge`).
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.numbers import nan_to_null
from wattline.functions.times import period_start
from wattline.operators import lookup as LK
from wattline.operators import merge as M
from wattline.operators.lookup import broadcast_if_small
from wattline.operators.quality import Rule
from wattline.operators.quality import check_rules as run_rules
from wattline.schemas import FACT_KEYS, FACT_STORE
from wattline.session import run_folder
from wattline.sinks import tables as sinks
from wattline.sources.tables import read_table

RUN_TS = dt.datetime(2025, 1, 1)
KEYS = list(FACT_KEYS)
STORE_COLUMNS = [*KEYS, "original", "value", "date_created", "date_modified"]

_K = ", ".join(KEYS)
_FILLED = ", ".join(f"coalesce({k}, 'None') AS {k}" for k in KEYS)
_ON = " AND ".join(f"s.{k} = b.{k}" for k in KEYS)
_PICK = ", ".join(f"coalesce(s.{k}, b.{k}) AS {k}" for k in KEYS)

# DuckDB reference SQL.
UPSERT_DATAPOINTS_SQL = f"""
WITH b AS (SELECT DISTINCT {_FILLED}, original, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, 1 AS in_b
           FROM fact_batch),
s AS (SELECT *, 1 AS in_s FROM fact_store),
j AS (SELECT {_PICK}, s.in_s, b.in_b, s.original AS s_original, s.value AS s_value, b.original AS b_original,
             b.value AS b_value, s.date_created, s.date_modified,
             (s.value IS DISTINCT FROM b.value OR s.original IS DISTINCT FROM b.original) AS diff
      FROM s FULL JOIN b ON {_ON})
SELECT {_K},
  CASE WHEN in_s IS NULL OR (in_b IS NOT NULL AND diff) THEN b_original ELSE s_original END AS original,
  CASE WHEN in_s IS NULL OR (in_b IS NOT NULL AND diff) THEN b_value ELSE s_value END AS value,
  CASE WHEN in_s IS NULL THEN TIMESTAMP '2025-01-01 00:00:00' ELSE date_created END AS date_created,
  CASE WHEN in_s IS NULL THEN NULL WHEN in_b IS NOT NULL AND diff THEN TIMESTAMP '2025-01-01 00:00:00'
       ELSE date_modified END AS date_modified
FROM j
"""

BATCH_DUPLICATE_KEYS_SQL = f"""
SELECT {_K}, sum(n) AS rows, count(*) AS distinct_rows FROM (
  SELECT {_K}, original, value, count(*) AS n FROM (
    SELECT {_FILLED}, original, CASE WHEN isnan(value) THEN NULL ELSE value END AS value FROM fact_batch) x
  GROUP BY ALL) y
GROUP BY {_K} HAVING sum(n) > 1
"""

COLLAPSE_DUPLICATES_SQL = f"""
SELECT {_K}, original, sum(value) AS value FROM (
  SELECT DISTINCT {_K}, original, CASE WHEN isnan(value) THEN NULL ELSE value END AS value FROM fact_batch) d
GROUP BY ALL
"""

FULL_RELOAD_SQL = f"""
SELECT {_K}, original, CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
       TIMESTAMP '2025-01-01 00:00:00' AS date_created, CAST(NULL AS TIMESTAMP) AS date_modified
FROM fact_batch
UNION ALL
SELECT * FROM fact_store WHERE NOT EXISTS (SELECT 1 FROM fact_batch)
"""

REPLACE_PROVIDER_ROWS_SQL = f"""
SELECT * FROM fact_store WHERE provider IS DISTINCT FROM 'OILWATCH'
UNION ALL
SELECT {_FILLED}, original, CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
       TIMESTAMP '2025-01-01 00:00:00' AS date_created, CAST(NULL AS TIMESTAMP) AS date_modified
FROM fact_batch WHERE provider = 'OILWATCH'
"""

INSERT_NEW_ENTITIES_SQL = """
SELECT entity AS code, 'entity' AS category, min(provider) AS provider
FROM fact_batch
WHERE entity IS NOT NULL AND entity <> 'None' AND entity NOT IN (SELECT entity FROM fact_store WHERE entity IS NOT NULL)
GROUP BY entity
"""

CHANGE_REPORT_SQL = """
WITH t AS (SELECT provider, source, frequency,
                  date_created > TIMESTAMP '2024-06-01 20:00:00' AS c,
                  date_modified > TIMESTAMP '2024-06-01 20:00:00' AND date_created <= TIMESTAMP '2024-06-01 20:00:00' AS m,
                  date_created, date_modified FROM fact_store)
SELECT provider, source, frequency, count(*) FILTER (WHERE c) AS created, count(*) FILTER (WHERE m) AS modified,
       max(greatest(CASE WHEN date_created > TIMESTAMP '2024-06-01 20:00:00' THEN date_created END,
                    CASE WHEN date_modified > TIMESTAMP '2024-06-01 20:00:00' THEN date_modified END)) AS latest_change
FROM t WHERE c OR m GROUP BY 1, 2, 3
"""

SNAPSHOT_DELTA_SQL = f"""
SELECT {_K}, value FROM fact_batch b
WHERE NOT EXISTS (SELECT 1 FROM fact_store s WHERE {" AND ".join(f"s.{k} IS NOT DISTINCT FROM b.{k}" for k in [*KEYS, "value"])})
"""

EXPORT_CSV_SQL = f"""
SELECT {_K}, CAST(original AS VARCHAR) AS original, CAST(value AS VARCHAR) AS value,
       strftime(date_created, '%Y-%m-%d %H:%M:%S') AS date_created,
       strftime(date_modified, '%Y-%m-%d %H:%M:%S') AS date_modified
FROM fact_store
"""

COMPACT_FACT_STORE_SQL = """
SELECT area, count(*) AS rows, sum(value) FILTER (WHERE NOT isnan(value)) AS value_sum, count(DISTINCT period) AS periods
FROM fact_store GROUP BY area
"""

CHECK_RULES_SQL = """
SELECT 'non_null_area' AS rule, count(*) FILTER (WHERE area IS NULL) AS failing FROM fact_batch
UNION ALL SELECT 'known_unit', count(*) FILTER (WHERE unit IS NULL OR unit NOT IN (SELECT unit FROM unit_factors)) FROM fact_batch
UNION ALL SELECT 'numeric_period', count(*) FILTER (WHERE frequency = 'Annual' AND NOT coalesce(regexp_matches(period, '^[0-9]{4}$'), false)) FROM fact_batch
UNION ALL SELECT 'value_present', count(*) FILTER (WHERE value IS NULL OR isnan(value)) FROM fact_batch
"""


WORLD_OIL_BALANCE_SQL = """
WITH v AS (SELECT dimension, code, long_name FROM term_vocabulary)
SELECT s.area, a.long_name AS country, a.iso_alpha_3 AS iso3, s.product, p.long_name AS product_name,
       s.flow, f.long_name AS flow_name, s.unit, s.frequency, s.period,
       CASE WHEN regexp_full_match(s.period, '[0-9]{4}') THEN make_date(CAST(s.period AS INTEGER), 1, 1)
            WHEN regexp_full_match(s.period, '[1-4]Q[0-9]{4}')
              THEN make_date(CAST(substr(s.period, 3, 4) AS INTEGER), CAST(substr(s.period, 1, 1) AS INTEGER) * 3 - 2, 1)
            WHEN regexp_full_match(s.period, '[A-Z]{3}[0-9]{4}')
                 AND list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], substr(s.period, 1, 3)) > 0
              THEN make_date(CAST(substr(s.period, 4, 4) AS INTEGER),
                             list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], substr(s.period, 1, 3)), 1)
       END AS period_start,
       s.value
FROM fact_store s
LEFT JOIN v p ON p.dimension = 'product' AND p.code = s.product
LEFT JOIN v f ON f.dimension = 'flow' AND f.code = s.flow
LEFT JOIN areas a ON a.code = s.area
WHERE s.product IN ('CRUDE', 'NGL', 'OIL', 'GASOLINE', 'GASDIES', 'JETKERO', 'RESFUEL')
  AND s.unit IN ('KBD', 'KT') AND s.value IS NOT NULL AND NOT isnan(s.value) AND s.value <> 0
"""


EXPORTS_BY_DESTINATION_SQL = """
WITH aliases AS (
  SELECT alias, arg_min(iso, priority) AS iso FROM (
    SELECT code AS alias, coalesce(iso_alpha_3, code) AS iso, 1 AS priority FROM areas WHERE code IS NOT NULL
    UNION ALL SELECT long_name, coalesce(iso_alpha_3, code), 2 FROM areas WHERE long_name IS NOT NULL
    UNION ALL SELECT iso_alpha_2, coalesce(iso_alpha_3, code), 3 FROM areas WHERE iso_alpha_2 IS NOT NULL) x
  GROUP BY alias)
SELECT s.area, coalesce(a.iso, s.to_area) AS destination, s.product, s.frequency, s.period, s.unit,
       sum(s.value) AS value, count(*) AS rows
FROM fact_store s LEFT JOIN aliases a ON a.alias = s.to_area
WHERE s.flow = 'EXPORTS' AND s.to_area <> 'None' AND s.value > 0 AND NOT isnan(s.value)
GROUP BY ALL
"""


def store(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fact_store", STORE_COLUMNS)


def batch(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fact_batch", [*KEYS, "original", "value"])


def stamped(df: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Batch rows as stored rows: created at ``run_ts``, never modified."""
    return df.select(*KEYS, "original", nan_to_null(F.col("value")).alias("value"),
                     F.lit(run_ts).cast("timestamp_ntz").alias("date_created"),
                     F.lit(None).cast("timestamp_ntz").alias("date_modified"))


def upsert_datapoints(spark: SparkSession, root: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Merge the batch into the fact store: new keys inserted, changed values updated with audit
    stamps, nothing deleted. Raises on conflicting duplicate batch keys. Returns the stored table."""
    folder = run_folder(spark, "fact_store")
    run_upsert_datapoints(spark, root, f"{folder}/facts", f"{folder}/entities", run_ts)
    return sinks.read_current(spark, f"{folder}/facts")


def batch_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Batch keys held by more than one row, with row and distinct-row counts."""
    return M.duplicate_keys(batch(spark, root), KEYS)


def collapse_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicate batch rows dropped, then values summed per codes and ``original``; null
    codes form their own groups."""
    b = batch(spark, root).withColumn("value", nan_to_null(F.col("value"))).distinct()
    return b.groupBy(*KEYS, "original").agg(F.sum("value").alias("value"))


def full_reload(spark: SparkSession, root: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Replace the table by the batch, stamped with ``run_ts``; an empty batch writes nothing and
    leaves the stored table. Returns the table."""
    b = batch(spark, root)
    if b.limit(1).count() == 0:
        return store(spark, root)
    return sinks.published(stamped(b, run_ts), run_folder(spark, "fact_store"))


def replace_provider_rows(spark: SparkSession, root: str, provider: str = "OILWATCH",
                          run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Replace all of one provider's rows in the shared store by that provider's batch rows; only the
    provider's folder of the partitioned table is written anew. Returns the table."""
    table = run_folder(spark, "facts_by_provider")
    sinks.overwrite_partitions(store(spark, root), table, ["provider"])
    incoming = stamped(M.fill_codes(batch(spark, root), KEYS), run_ts).where(F.col("provider") == provider)
    incoming.drop("provider").write.mode("overwrite").parquet(f"{table}/provider={provider}")
    return spark.read.schema(store(spark, root).schema).parquet(table).select(*STORE_COLUMNS)


def entity_members(rows: DataFrame) -> DataFrame:
    """The entities that facts use, each with the smallest provider using it."""
    return rows.where(F.col("entity").isNotNull() & (F.col("entity") != "None")).groupBy(F.col("entity").alias("code")) \
        .agg(F.min("provider").alias("provider")).select("code", F.lit("entity").alias("category"), "provider")


def new_entities(batch_df: DataFrame, store_df: DataFrame) -> DataFrame:
    """Entity codes of the batch not yet known to the store, with the smallest provider using them."""
    return M.new_members(entity_members(batch_df), store_df.select(F.col("entity").alias("code")))


def insert_new_entities(spark: SparkSession, root: str) -> DataFrame:
    """Add the batch's new entities to the entity dimension, as is done before facts are posted;
    returns them."""
    return sinks.add_members(new_entities(batch(spark, root), store(spark, root)), run_folder(spark, "entities"))


def change_report(spark: SparkSession, root: str, since: dt.datetime = dt.datetime(2024, 6, 1, 20),
                  excluded_providers=()) -> DataFrame:
    """Rows created or modified after ``since`` per provider, source and frequency. Counting
    happens before any name lookup, so only the small aggregate would be joined."""
    s = store(spark, root)
    if excluded_providers:
        s = s.where(~F.col("provider").isin(list(excluded_providers)))
    cut = F.lit(since).cast("timestamp_ntz")
    created = F.col("date_created") > cut
    modified = (F.col("date_modified") > cut) & (F.col("date_created") <= cut)
    latest = F.greatest(F.when(created, F.col("date_created")), F.when(F.col("date_modified") > cut, F.col("date_modified")))
    return s.where(created | modified).groupBy("provider", "source", "frequency").agg(
        F.count_if(created).alias("created"), F.count_if(modified).alias("modified"), F.max(latest).alias("latest_change"))


def snapshot_delta(spark: SparkSession, root: str) -> DataFrame:
    """Batch rows, repeats kept, absent from the stored snapshot on codes and value."""
    cols = [*KEYS, "value"]
    return M.absent_from(batch(spark, root).select(*cols), store(spark, root), cols)


def export_fact_store(store_df: DataFrame, folder: str, run_date: dt.date) -> DataFrame:
    """Write the store as a dated CSV folder and return what was written, read back as text."""
    spark = store_df.sparkSession
    path = sinks.export_csv(store_df, folder, run_date)
    return spark.read.option("header", True).schema(", ".join(f"{c} string" for c in STORE_COLUMNS)).csv(path)


def export_csv(spark: SparkSession, root: str, run_date: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Export the fact store as a dated CSV folder for downstream users; returns it read back."""
    return export_fact_store(store(spark, root), run_folder(spark, "fact_store_export"), run_date)


def compact(df: DataFrame, table: str, sort_by, rows_per_file: int = 1_000_000) -> int:
    """Rewrite ``df`` as a new version of ``table`` with few large files, range-partitioned and
    sorted on ``sort_by`` so readers can skip row groups. One task sorts and writes each file, so a
    file has a bounded number of rows. Returns the version number."""
    files = max(1, math.ceil(df.count() / rows_per_file))
    return sinks.publish(df, table, sort_within=list(sort_by), files=files)


def area_summary(df: DataFrame) -> DataFrame:
    return df.groupBy("area").agg(F.count(F.lit(1)).alias("rows"), F.sum(nan_to_null(F.col("value"))).alias("value_sum"),
                                  F.count_distinct("period").alias("periods"))


def compact_fact_store(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the fact store as few large files ordered by area and period; returns per-area
    counts of the rewritten table."""
    table = run_folder(spark, "fact_store_compacted")
    compact(store(spark, root), table, ["area", "period"])
    return area_summary(sinks.read_current(spark, table, FACT_STORE))


def batch_rules(units: DataFrame) -> list[Rule]:
    """Feed checks on an incoming fact batch. ``units`` must carry ``_known_unit``."""
    return [
        Rule("non_null_area", F.col("area").isNotNull()),
        Rule("known_unit", F.col("_known_unit").isNotNull()),
        Rule("numeric_period", (F.col("frequency") != "Annual") | F.col("period").rlike("^[0-9]{4}$")),
        Rule("value_present", F.col("value").isNotNull() & ~F.isnan("value")),
    ]


def check_rules(spark: SparkSession, root: str) -> DataFrame:
    """Failing batch rows per rule; all rules are always reported."""
    units = read_table(spark, root, "unit_factors", ["unit"]).distinct().select(F.col("unit").alias("_known_unit"))
    b = batch(spark, root).join(broadcast_if_small(units, 1_000_000), F.col("unit") == F.col("_known_unit"), "left")
    return run_rules(b, batch_rules(units))


def run_upsert_datapoints(spark: SparkSession, root: str, fact_table: str, entity_table: str,
                          run_ts: dt.datetime = RUN_TS) -> int:
    """Load a batch: append new entity members, then publish the merged fact store as a new
    version. The merge reads the current version of ``fact_table`` (the landed store if there is
    none). A re-run with the same batch publishes an identical table."""
    current = sinks.read_current(spark, fact_table, FACT_STORE)
    target = current if current is not None else store(spark, root)
    incoming = batch(spark, root)
    merged = M.merge_upsert(target, incoming, KEYS, run_ts)
    members = new_entities(incoming, target)
    sinks.add_members(members, entity_table)
    return sinks.publish(merged, fact_table)


OIL_PRODUCTS = ("CRUDE", "NGL", "OIL", "GASOLINE", "GASDIES", "JETKERO", "RESFUEL")


def oil_balance(store_df: DataFrame, vocabulary: DataFrame, areas: DataFrame, units=("KBD", "KT")) -> DataFrame:
    """A world oil balance view of the facts: only oil and its products in the given units, without empty or zero values,
    with product and flow names from the vocabulary, the area's name and ISO code, and a sortable
    period start. Lookups are small and broadcast; the facts are only scanned."""
    v = vocabulary.select("dimension", "code", "long_name")
    products = v.where(F.col("dimension") == "product").select(F.col("code").alias("product"), F.col("long_name").alias("product_name"))
    flows = v.where(F.col("dimension") == "flow").select(F.col("code").alias("flow"), F.col("long_name").alias("flow_name"))
    names = areas.select(F.col("code").alias("area"), F.col("long_name").alias("country"), F.col("iso_alpha_3").alias("iso3"))
    value = nan_to_null(F.col("value"))
    kept = store_df.where(F.col("unit").isin(list(units)) & F.col("product").isin(list(OIL_PRODUCTS)) & value.isNotNull() & (value != 0))
    j = kept.join(broadcast_if_small(products, 100_000), "product", "left") \
        .join(broadcast_if_small(flows, 100_000), "flow", "left") \
        .join(broadcast_if_small(names, 100_000), "area", "left")
    return j.select("area", "country", "iso3", "product", "product_name", "flow", "flow_name", "unit", "frequency",
                    "period", period_start(F.col("period")).alias("period_start"), "value")


def world_oil_balance(spark: SparkSession, root: str) -> DataFrame:
    """Oil balance figures in kb/d and kt with product, flow and country mapped."""
    return oil_balance(store(spark, root), read_table(spark, root, "term_vocabulary"), read_table(spark, root, "areas"))


def destination_aliases(areas: DataFrame) -> DataFrame:
    """(alias, code, priority): an area is known by its code, then its name, then its alpha-2
    code, and resolves to its alpha-3 code (its own code where it has none)."""
    iso = F.coalesce(F.col("iso_alpha_3"), F.col("code"))
    parts = [areas.where(F.col(c).isNotNull()).select(F.col(c).alias("alias"), iso.alias("code"), F.lit(p).alias("priority"))
             for p, c in ((1, "code"), (2, "long_name"), (3, "iso_alpha_2"))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def exports_by_destination(spark: SparkSession, root: str) -> DataFrame:
    """Positive export values per exporting area, destination country, product and period;
    destination labels that are aliases of one country (code, name, alpha-2) are summed
    together. Aliases are resolved once per distinct label, then the facts are aggregated."""
    s = store(spark, root)
    value = nan_to_null(F.col("value"))
    exports = s.where((F.col("flow") == "EXPORTS") & (F.col("to_area") != "None") & (value > 0))
    resolved = LK.resolve_cascade(exports, "to_area", destination_aliases(read_table(spark, root, "areas")), out="_dest")
    return resolved.groupBy("area", F.coalesce("_dest", "to_area").alias("destination"), "product", "frequency",
                            "period", "unit").agg(F.sum("value").alias("value"), F.count(F.lit(1)).alias("rows"))
