"""Small composable operators: projection, filters, missing values, totals, rule-based
attributes, sign conventions, windows that need an explicit order, sorting, limits and set
operations. Each is a thin, lazy DataFrame function; ordering always comes from columns, never
from row position."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def project(df: DataFrame, rename: dict | None = None, constants: dict | None = None, drop=(),
            clean_names: bool = False) -> DataFrame:
    """Rename, add constant columns and drop columns; optionally trim and lower-case all names."""
    out = df
    if clean_names:
        out = out.toDF(*[c.strip().lower() for c in out.columns])
    if rename:
        out = out.withColumnsRenamed(rename)
    if constants:
        out = out.withColumns({k: F.lit(v) for k, v in constants.items()})
    return out.drop(*drop) if drop else out


def drop_missing(df: DataFrame, how: str = "any", subset=None, thresh: int | None = None) -> DataFrame:
    """Drop rows with any, all, or fewer than ``thresh`` non-null values (NaN counts as missing)."""
    return df.na.drop(how=how, thresh=thresh, subset=subset)


def drop_empty_columns(cells: DataFrame, how: str = "all") -> DataFrame:
    """Drop sheet columns with no text (``how='all'``) or with any missing text (``how='any'``),
    counted per (source, sheet, col) in one aggregate and joined back."""
    stats = cells.groupBy("source", "sheet", "col").agg(F.count("text").alias("_filled"), F.count(F.lit(1)).alias("_cells"))
    rows = cells.groupBy("source", "sheet").agg(F.count_distinct("row").alias("_rows"))
    keep = stats.join(rows, ["source", "sheet"])
    keep = keep.where(F.col("_filled") > 0) if how == "all" else keep.where(F.col("_filled") == F.col("_rows"))
    return cells.join(keep.select("source", "sheet", "col"), ["source", "sheet", "col"], "left_semi")


# Labels of total, average, year-to-date and change rows in bulletins.
TOTAL_PATTERN = r"(?i)^\s*(total|grand total|sub-?total|average|ytd|year to date|% ?change|change \(%\))\b"


def drop_totals(df: DataFrame, label: str, pattern: str = TOTAL_PATTERN) -> DataFrame:
    """Drop rows whose label matches a total, average, year-to-date or percent-change pattern."""
    return df.where(~F.coalesce(F.col(label).rlike(pattern), F.lit(False)))


def derive_attributes(df: DataFrame, column: str, rules: list[tuple[Column, object]], default=None) -> DataFrame:
    """Conditional assignment: for each (condition, value) rule the last matching rule wins;
    rows matching none get ``default``."""
    expr = F.lit(default)
    for cond, value in rules:
        expr = F.when(cond, value if isinstance(value, Column) else F.lit(value)).otherwise(expr)
    return df.withColumn(column, expr)


def clamp_negative(df: DataFrame, value: str, product: str, exempt=("HYDRO",)) -> DataFrame:
    """Negative totals become 0, except for exempt products (pumped hydro)."""
    neg = (F.col(value) < 0) & ~F.coalesce(F.col(product).isin(list(exempt)), F.lit(False))
    return df.withColumn(value, F.when(neg, F.lit(0.0)).otherwise(F.col(value)))


def signed_flows(df: DataFrame, value: str, flow: str, own_use: str = "Own use") -> DataFrame:
    """Own use is negated; a negative schedule is demand and a positive one generation.
    Adds ``metric`` and replaces ``value`` by its magnitude with the own-use sign."""
    v = F.col(value)
    metric = F.when(v < 0, F.lit("Demand")).otherwise(F.lit("Generation"))
    signed = F.when(F.col(flow) == own_use, -F.abs(v)).otherwise(F.abs(v))
    return df.withColumn("metric", metric).withColumn(value, signed)


def slice_dates(df: DataFrame, ts: str, start=None, end=None) -> DataFrame:
    """Rows with ``start <= ts < end``; a plain range predicate the Parquet scan can push down."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(ts) >= F.lit(start))
    if end is not None:
        cond = cond & (F.col(ts) < F.lit(end))
    return df.where(cond)


def keep_first(df: DataFrame, keys, order: list[Column]) -> DataFrame:
    """First row per key under an explicit total order."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def sequence_in_group(df: DataFrame, keys, order: list[Column], out: str = "seq") -> DataFrame:
    """1-based counter within each key, in ``order`` (completes a key such as entries per day)."""
    return df.withColumn(out, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))


def flag_latest(df: DataFrame, group, date: str, out: str = "price_type", latest: str = "live",
                earlier: str = "settle") -> DataFrame:
    """The group's last date is ``latest``; earlier dates are ``earlier``."""
    last = F.max(date).over(Window.partitionBy(*group))
    return df.withColumn(out, F.when(F.col(date) == last, latest).otherwise(earlier))


def dates_by_position(df: DataFrame, group, order: list[Column], anchor: Column, out: str = "month",
                      backwards: bool = False) -> DataFrame:
    """Consecutive months by position: the n-th row (1-based, in ``order``) gets
    ``anchor + (n - 1)`` months, or ``anchor - (n - 1)`` when counting backwards."""
    n = F.row_number().over(Window.partitionBy(*group).orderBy(*order)) - 1
    return df.withColumn(out, F.add_months(anchor, -n if backwards else n))


def sort_rows(df: DataFrame, by: list[str], ascending=True) -> DataFrame:
    """Multi-column sort with nulls last in both directions."""
    asc = [ascending] * len(by) if isinstance(ascending, bool) else list(ascending)
    return df.orderBy(*[F.col(c).asc_nulls_last() if a else F.col(c).desc_nulls_last() for c, a in zip(by, asc)])


def latest_n(df: DataFrame, order: list[Column], n: int, keys=None) -> DataFrame:
    """The first ``n`` rows in ``order`` overall, or per key (a top-n report)."""
    if not keys:
        return df.orderBy(*order).limit(n)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Bag union by column name; columns missing from a frame become null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def union_distinct(frames: list[DataFrame]) -> DataFrame:
    return union_all(frames).distinct()


def except_keys(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` not in ``b``."""
    return a.subtract(b)


def intersect_keys(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.intersect(b)


def group_sum(df: DataFrame, keys, values) -> DataFrame:
    """Sum per key; rows with a null key are dropped (that is how unmapped labels disappear) and
    a group of only nulls sums to 0. Partial sums are combined map-side."""
    kept = df.na.drop(subset=list(keys))
    return kept.groupBy(*keys).agg(*[F.coalesce(F.sum(v), F.lit(0.0)).alias(v) for v in values])


def group_mean(df: DataFrame, keys, value: str, out: str | None = None) -> DataFrame:
    """Unweighted mean per key."""
    return df.groupBy(*keys).agg(F.avg(value).alias(out or value))


def weighted_mean(df: DataFrame, keys, price: str, volume: str) -> DataFrame:
    """Volume-weighted price per key, emitted with the total volume: sum(p*v)/sum(v) and sum(v)."""
    return df.groupBy(*keys).agg(
        F.try_divide(F.sum(F.col(price) * F.col(volume)), F.sum(volume)).alias(price), F.sum(volume).alias(volume))


def attributed_sum(df: DataFrame, keys, value: str, rule: Column) -> DataFrame:
    """Sum of ``value`` per key over the rows the attribution ``rule`` selects."""
    return df.where(F.coalesce(rule, F.lit(False))).groupBy(*keys).agg(F.sum(value).alias(value))


def distinct_rows(df: DataFrame, columns=None) -> DataFrame:
    return (df.select(*columns) if columns else df).distinct()
