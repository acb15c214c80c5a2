"""Reshaping: wide to long (keeping or dropping nulls, splitting compound headers), long to wide
for fixed series lists, parallel arrays to rows, and period-keyed objects to rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def melt(df: DataFrame, ids, values, variable: str = "variable", value: str = "value", cast: str | None = "string") -> DataFrame:
    """Wide to long, keeping nulls. Mixed value types are cast to ``cast`` first (Spark refuses
    to unpivot mixed types)."""
    src = df.withColumns({c: F.col(c).cast(cast) for c in values}) if cast else df
    return src.unpivot(list(ids), list(values), variable, value)


def stack_values(df: DataFrame, ids, values, variable: str = "variable", value: str = "value", cast: str | None = None) -> DataFrame:
    """Wide to long, dropping null values."""
    return melt(df, ids, values, variable, value, cast).where(F.col(value).isNotNull())


def melt_split(df: DataFrame, ids, values, pattern: str, names, variable: str = "variable",
               value: str = "value") -> DataFrame:
    """Wide to long where one header encodes several attributes: each regex group of ``pattern``
    applied to the header becomes the column of the same position in ``names``."""
    long = melt(df, ids, values, variable, value, cast=None)
    parts = {n: F.regexp_extract(F.col(variable), pattern, i + 1) for i, n in enumerate(names)}
    return long.withColumns(parts)


def pivot_series(df: DataFrame, index, column: str, series: list, value: str, agg: str = "sum") -> DataFrame:
    """Long to wide: one column per listed series, aggregated with ``agg``. The series list is
    given, so no job is spent discovering it and the width is bounded."""
    return df.groupBy(*index).pivot(column, series).agg(F.expr(f"{agg}(`{value}`)"))


def zip_arrays(df: DataFrame, columns, keep=(), position: str | None = "pos") -> DataFrame:
    """Parallel arrays become rows (one per index), with the 0-based position."""
    zipped = F.arrays_zip(*[F.col(c) for c in columns])
    out = df.select(*keep, F.posexplode(zipped).alias("_pos", "_z"))
    cols = [F.col(f"_z.{c}").alias(c) for c in columns]
    return out.select(*keep, *([F.col("_pos").alias(position)] if position else []), *cols)


def explode_period_maps(df: DataFrame, keep, maps: dict) -> DataFrame:
    """``{period: value}`` JSON objects, one column per frequency, become (frequency, period, value)
    rows. ``maps`` names the column holding each frequency's object."""
    parts = []
    for frequency, column in maps.items():
        m = F.from_json(F.col(column), "map<string,string>")
        part = df.select(*keep, F.lit(frequency).alias("frequency"), F.explode(m).alias("period", "_v"))
        parts.append(part.select(*keep, "frequency", "period",
                                 F.when(F.col("_v").rlike(r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"),
                                        F.col("_v").try_cast("double")).alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
