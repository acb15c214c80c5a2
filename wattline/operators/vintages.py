"""Vintages: the same plant and time fetched several times; the latest fetch wins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.numbers import nan_to_null

READING_KEY = ("plant_id", "reading_ts")


def vintage_order(columns, mw: str = "mw"):
    """Total order that picks one row per key: greatest ``export_ts``; then greatest ``mw``
    (NaN counts as null, nulls last); greatest ``forecast_mw``; smallest ``status``; smallest
    ``file_path``, as far as these are among ``columns``. Rows equal on all of these are exact repeats, so any of them
    is the same row."""
    order = {
        "export_ts": F.col("export_ts").desc_nulls_last(),
        mw: nan_to_null(F.col(mw)).desc_nulls_last(),
        "forecast_mw": F.col("forecast_mw").desc_nulls_last(),
        "status": F.col("status").asc_nulls_last(),
        "file_path": F.col("file_path").asc_nulls_last(),
    }
    return [by for column, by in order.items() if column in columns]


def latest_vintage(readings: DataFrame, keys=READING_KEY, count_col: str | None = None) -> DataFrame:
    """One row per ``keys``: the most recently fetched reading, with all its columns.

    Implemented as a window ranked within each (plant, time) key. The shuffle hashes on the whole
    key, so a plant holding a large share of the rows still spreads over all partitions; each
    window group is only the handful of vintages of one reading. ``count_col`` adds the number of
    input rows (repeats included) per key.
    """
    by_key = Window.partitionBy(*keys)
    ranked = readings.withColumn("_rank", F.row_number().over(by_key.orderBy(*vintage_order(readings.columns))))
    if count_col:
        ranked = ranked.withColumn(count_col, F.count(F.lit(1)).over(by_key))
    return ranked.where(F.col("_rank") == 1).drop("_rank")
