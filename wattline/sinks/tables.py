"""Writers for the load jobs.

Tables that are replaced as a whole (merges, full reloads, compaction) are *versioned folders*:
each publish writes a new ``version_NNNNNN`` folder through Spark's commit protocol, and a version
counts only once its ``_SUCCESS`` marker exists. Readers take the highest committed version, so a
failed or half-written publish is never seen, and no existing file is overwritten. One writer per
table is assumed.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"version_(\d{6})$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    """Committed version numbers of a versioned table, ascending."""
    fs, root, jvm = _fs(spark, table)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        m = _VERSION.search(status.getPath().getName())
        if m and status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(m.group(1)))
    return sorted(found)


def next_version(spark: SparkSession, table: str) -> int:
    """The number after every version folder of a table, those of failed writes included."""
    fs, root, _ = _fs(spark, table)
    names = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
    return max([int(m.group(1)) for m in map(_VERSION.search, names) if m], default=0) + 1


def version_path(table: str, version: int) -> str:
    return f"{table.rstrip('/')}/version_{version:06d}"


def read_current(spark: SparkSession, table: str, schema=None) -> DataFrame | None:
    """The latest committed version of a versioned table, or None if it has none."""
    versions = committed_versions(spark, table)
    if not versions:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(version_path(table, versions[-1]))


def publish(df: DataFrame, table: str, partition_by=None, sort_within=None, files: int | None = None) -> int:
    """Write ``df`` as the next version of ``table`` and return its number.

    The version becomes visible atomically when the write job commits. ``files`` repartitions by
    range on ``sort_within`` (or coalesces) to control the number of output files.
    """
    spark = df.sparkSession
    nxt = next_version(spark, table)
    out = df
    if files:
        out = out.repartitionByRange(files, *sort_within) if sort_within else out.repartition(files)
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version_path(table, nxt))
    return nxt


def published(df: DataFrame, table: str) -> DataFrame:
    """Write ``df`` as the next version of ``table`` and return that version as stored."""
    return df.sparkSession.read.parquet(version_path(table, publish(df, table)))


def add_members(members: DataFrame, table: str, code: str = "code") -> DataFrame:
    """Publish the versioned dimension ``table`` with the ``members`` whose ``code`` it lacks, stored
    ones unchanged; returns the new version."""
    known = read_current(members.sparkSession, table)
    if known is not None:
        members = known.unionByName(members.join(known.select(code), code, "left_anti"), allowMissingColumns=True)
    return published(members, table)


def append(df: DataFrame, path: str, partition_by=None) -> None:
    """Append rows to a Parquet table (no dedup against earlier runs)."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite); a re-run
    for the same input replaces rather than duplicates them."""
    # Rows are clustered by partition value, so that small partitions get one file; large ones are
    # split over several tasks.
    df.hint("rebalance", *partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(*partition_by).parquet(path)


def export_csv(df: DataFrame, folder: str, run_date: dt.date) -> str:
    """Write ``df`` as CSV with one header line into ``<folder>/<run_date>``; returns the path. A date
    with a time gives each run of a day its own folder.

    Timestamps are written as ``yyyy-MM-dd HH:mm:ss``, nulls as empty fields.
    """
    path = f"{folder.rstrip('/')}/{run_date:{'%Y-%m-%dT%H%M%S' if isinstance(run_date, dt.datetime) else '%Y-%m-%d'}}"
    df.write.mode("errorifexists").option("header", True).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss") \
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss").option("emptyValue", "").csv(path)
    return path
