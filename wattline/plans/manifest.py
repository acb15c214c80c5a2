"""Landed-file jobs: change detection against the manifest, manifest commit, and parsing of the
changed files. The manifest is written only after the load it records has succeeded."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators.lookup import broadcast_if_small
from wattline.schemas import SOURCE_MANIFEST
from wattline.session import run_folder
from wattline.sinks import tables as sinks
from wattline.sources import landed as L
from wattline.sources.dialects import read_with_fallback
from wattline.sources.tables import read_table

RUN_TS = dt.datetime(2025, 1, 1)
MANIFEST_COLUMNS = ["code", "long_name", "url", "path", "checksum", "last_download", "last_update"]

# DuckDB reference SQL.
CHANGED_SOURCES_SQL = """
SELECT f.code, md5(f.content) AS checksum, CASE WHEN m.code IS NULL THEN 'new' ELSE 'changed' END AS reason
FROM source_files f LEFT JOIN source_manifest m ON m.code = f.code
WHERE m.code IS NULL OR m.checksum IS NULL
   OR md5(f.content) <> lower(regexp_replace(m.checksum, '^\\s+|\\s+$', '', 'g'))
"""

MODIFIED_SOURCES_SQL = """
SELECT f.code, f.path, f.modification_time, m.last_update
FROM source_files f LEFT JOIN source_manifest m ON m.code = f.code
WHERE m.code IS NULL OR m.last_update IS NULL OR f.modification_time > m.last_update
"""

COMMIT_MANIFEST_SQL = f"""
WITH loaded AS (SELECT f.code, f.path, f.modification_time, c.checksum
                FROM ({CHANGED_SOURCES_SQL}) c JOIN source_files f USING (code))
SELECT coalesce(m.code, l.code) AS code, m.long_name, m.url,
       CASE WHEN l.code IS NOT NULL THEN l.path ELSE m.path END AS path,
       CASE WHEN l.code IS NOT NULL THEN l.checksum ELSE m.checksum END AS checksum,
       CASE WHEN l.code IS NOT NULL THEN TIMESTAMP '2025-01-01 00:00:00' ELSE m.last_download END AS last_download,
       CASE WHEN l.code IS NOT NULL THEN l.modification_time ELSE m.last_update END AS last_update
FROM source_manifest m FULL JOIN loaded l ON l.code = m.code
"""

PARSE_LANDED_CSV_SQL = f"""
WITH f AS (SELECT s.code, string_split(replace(decode(s.content), chr(13), ''), chr(10)) AS lines
           FROM source_files s JOIN ({CHANGED_SOURCES_SQL}) c USING (code)),
l AS (SELECT code, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM f),
h AS (SELECT code, min(line_no) AS hdr FROM l WHERE starts_with(line, 'DATE') GROUP BY code),
hd AS (SELECT l.code, h.hdr, string_split(l.line, ';') AS names FROM l JOIN h ON l.code = h.code AND l.line_no = h.hdr),
d AS (SELECT l.code, l.line_no, string_split(l.line, ';') AS p, hd.names
      FROM l JOIN hd ON l.code = hd.code WHERE l.line_no > hd.hdr AND l.line <> ''),
v AS (SELECT code, line_no, p[list_position(names, 'DATE')] AS ds, p[list_position(names, 'TIME')] AS ts,
             p[list_position(names, 'REGION')] AS region, replace(trim(p[list_position(names, 'VALUE')]), ',', '.') AS vs
      FROM d)
SELECT code, CAST(line_no AS INTEGER) AS line_no, CAST(try_strptime(ds, '%d/%m/%Y') AS DATE) AS obs_date,
       try_strptime(ds || ' ' || trim(ts), '%d/%m/%Y %H:%M') AS obs_time, region,
       CASE WHEN regexp_full_match(vs, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN CAST(vs AS DOUBLE) END AS value
FROM v
"""


def listing(spark: SparkSession, root: str, columns=None) -> DataFrame:
    return read_table(spark, root, "source_files", columns or ["code", "url", "path", "modification_time", "length", "content"])


def manifest(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "source_manifest", MANIFEST_COLUMNS)


def changed_files(files: DataFrame, stored: DataFrame) -> DataFrame:
    """Listed files that are new, or whose content MD5 differs from the stored checksum (trimmed,
    lower-cased; a null stored checksum counts as changed). Adds ``checksum`` and ``reason``."""
    m = stored.select(F.col("code").alias("_mcode"), L.clean_checksum(F.col("checksum")).alias("_stored"))
    with_md5 = files.withColumn("checksum", L.content_md5(F.col("content")))
    j = with_md5.join(broadcast_if_small(m), F.col("code") == F.col("_mcode"), "left")
    absent = F.col("_mcode").isNull()
    changed = absent | F.col("_stored").isNull() | (F.col("checksum") != F.col("_stored"))
    return j.where(changed).withColumn("reason", F.when(absent, "new").otherwise("changed")).drop("_mcode", "_stored")


def changed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Landed files to load: new, or changed since the manifest's checksum."""
    return changed_files(listing(spark, root, ["code", "content"]), manifest(spark, root)).select("code", "checksum", "reason")


def modified_sources(spark: SparkSession, root: str) -> DataFrame:
    """Landed files absent from the manifest or modified strictly after their last update."""
    files = listing(spark, root, ["code", "path", "modification_time"])
    m = manifest(spark, root).select(F.col("code").alias("_mcode"), "last_update")
    j = files.join(broadcast_if_small(m), F.col("code") == F.col("_mcode"), "left")
    keep = F.col("_mcode").isNull() | F.col("last_update").isNull() | (F.col("modification_time") > F.col("last_update"))
    return j.where(keep).select("code", "path", "modification_time", "last_update")


def updated_manifest(stored: DataFrame, loaded: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The manifest after a load: loaded files get their checksum, path, download time and
    modification time; every other entry is copied unchanged; nothing is deleted."""
    l = loaded.select(F.col("code").alias("_lcode"), F.col("path").alias("_lpath"), F.col("checksum").alias("_lsum"),
                      F.col("modification_time").alias("_lmod"))
    j = stored.join(l, F.col("code") == F.col("_lcode"), "full")
    hit = F.col("_lcode").isNotNull()
    return j.select(
        F.coalesce("code", "_lcode").alias("code"), "long_name", "url",
        F.when(hit, F.col("_lpath")).otherwise(F.col("path")).alias("path"),
        F.when(hit, F.col("_lsum")).otherwise(F.col("checksum")).alias("checksum"),
        F.when(hit, F.lit(run_ts).cast("timestamp_ntz")).otherwise(F.col("last_download")).alias("last_download"),
        F.when(hit, F.col("_lmod")).otherwise(F.col("last_update")).alias("last_update"),
    )


def commit_manifest(spark: SparkSession, root: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Load the changed files, then replace the manifest; returns the stored manifest."""
    folder = run_folder(spark, "landed_files")
    run_landed_load(spark, root, f"{folder}/rows", f"{folder}/manifest", run_ts)
    return sinks.read_current(spark, f"{folder}/manifest")


def parse_landed_csv(spark: SparkSession, root: str) -> DataFrame:
    """Load the changed landed CSV files; returns the stored rows: code, line number, date, slot time,
    region, value."""
    folder = run_folder(spark, "landed_files")
    rows = run_landed_load(spark, root, f"{folder}/rows", f"{folder}/manifest")
    return rows.select("code", "line_no", "obs_date", "obs_time", "region", "value")


def landed_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every cell of every landed file, read in the dialect that fits the file best."""
    return read_with_fallback(listing(spark, root, ["code", "path", "content"]), "code")


def run_landed_load(spark: SparkSession, root: str, rows_table: str, manifest_table: str,
                    run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Load the files that changed since the current manifest: write their rows (with the file path)
    first, then publish the new manifest version. If the rows fail, the manifest is untouched; a
    retry with the same ``run_ts`` replaces the rows of the failed run. Returns the rows table."""
    current = sinks.read_current(spark, manifest_table, SOURCE_MANIFEST)
    stored = current if current is not None else manifest(spark, root)
    changed = changed_files(listing(spark, root, ["code", "path", "modification_time", "content"]), stored)
    rows = L.observation_rows(changed.select("code", "path", "content")) \
        .withColumn("load_run", F.lit(f"run-{run_ts:%Y%m%dT%H%M%S}"))
    sinks.overwrite_partitions(rows, rows_table, ["load_run"])
    loaded = changed.select("code", "path", "modification_time", "checksum")
    sinks.publish(updated_manifest(stored, loaded, run_ts), manifest_table)
    return spark.read.schema(rows.schema).parquet(rows_table)
