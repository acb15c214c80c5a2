"""Reading the landed Parquet tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wattline.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` below ``root`` (one Parquet file or folder per table)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read a landed table with its declared schema, optionally pruned to ``columns``.

    Selecting here, before any transformation, lets the Parquet scan read only those columns
    (``ReadSchema`` in the plan).
    """
    reader = spark.read
    schema = TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(root, name))
    return df.select(*columns) if columns else df
