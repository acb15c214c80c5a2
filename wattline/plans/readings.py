"""Plant-reading jobs: vintage selection, validation, register attachment, zone conversion,
resampling, coverage and the generation mix.

The readings are the large table (one plant can hold a tenth of all rows). Every job keys its
shuffles on (plant, time) or on the output key, never on the plant alone, so a hot plant is spread
over all tasks; the register and lookups are joined as sized broadcasts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.functions.numbers import nan_to_null
from wattline.functions.times import hour_floor, local_to_utc as to_utc, week_ending_sunday
from wattline.operators import contracts as K
from wattline.operators import quality as Q
from wattline.operators import vintages as V
from wattline.operators.lookup import REGISTER_BROADCAST_ROWS, broadcast_if_small, has_at_most, versions_at
from wattline.plans.register import COUNTRY_ISO3_SQL, RECODE_FUELS_SQL, enriched_register
from wattline.session import run_folder
from wattline.sinks import tables as sinks
from wattline.sources.tables import read_table

READING_COLUMNS = ["plant_id", "reading_ts", "mw", "forecast_mw", "status", "file_path", "export_ts"]
RUN_TS = dt.datetime(2025, 1, 1)

# ---------------------------------------------------------------------------------------------
# DuckDB reference SQL. LATEST_SQL is the shared latest-vintage fragment.
LATEST_SQL = """
SELECT * EXCLUDE (rk) FROM (
  SELECT *, row_number() OVER (PARTITION BY plant_id, reading_ts ORDER BY export_ts DESC,
           CASE WHEN isnan(mw) THEN NULL ELSE mw END DESC NULLS LAST, forecast_mw DESC NULLS LAST,
           status ASC NULLS LAST, file_path ASC) AS rk,
         count(*) OVER (PARTITION BY plant_id, reading_ts) AS vintages
  FROM plant_readings) t WHERE rk = 1
"""

LATEST_VINTAGE_SQL = LATEST_SQL

BOUND_VALUES_SQL = """
SELECT * FROM plant_readings WHERE mw IS NOT NULL AND NOT isnan(mw) AND mw > -30000 AND mw < 1000000
"""

DROP_SENTINELS_SQL = """
SELECT * FROM plant_readings
WHERE (status IS NULL OR lower(trim(status)) NOT IN ('x', 'holiday', 'expired', 'eof'))
  AND (mw IS NULL OR mw <> 0)
"""

ACTUAL_OR_FORECAST_SQL = f"""
SELECT plant_id, reading_ts,
       CASE WHEN mw = 0 THEN (CASE WHEN isnan(forecast_mw) THEN NULL ELSE forecast_mw END)
            WHEN isnan(mw) THEN NULL ELSE mw END AS value,
       coalesce(mw = 0, false) AS used_forecast
FROM ({LATEST_SQL}) l
"""

SAMPLE_ON_MINUTES_SQL = f"""
SELECT plant_id, reading_ts, mw, forecast_mw, status, file_path, export_ts
FROM ({LATEST_SQL}) l WHERE minute(reading_ts) IN (0) AND second(reading_ts) = 0
"""

DROP_ZERO_SERIES_SQL = f"""
SELECT plant_id, reading_ts, CASE WHEN isnan(mw) THEN NULL ELSE mw END AS mw
FROM ({LATEST_SQL}) l
QUALIFY NOT bool_and(coalesce(mw = 0 AND NOT isnan(mw), false))
        OVER (PARTITION BY plant_id, CAST(reading_ts AS DATE))
"""

PLANT_ATTRIBUTES_AT_TIME_SQL = f"""
SELECT l.plant_id, l.reading_ts, p.valid_from, CASE WHEN isnan(l.mw) THEN NULL ELSE l.mw END AS mw,
       p.region, p.fuel_label, p.country, p.capacity_mw
FROM ({LATEST_SQL}) l JOIN plants p ON p.plant_id = l.plant_id
 AND p.valid_from <= CAST(l.reading_ts AS DATE)
 AND (p.valid_to IS NULL OR CAST(l.reading_ts AS DATE) <= p.valid_to)
"""

# Local wall clock to UTC under the project's daylight-saving policy, as a DuckDB expression
# over columns ``ts`` and ``tz``.
UTC_EXPR = """CASE
  WHEN timezone(tz, timezone(tz, ts)) <> ts THEN timezone('UTC', timezone(tz, date_trunc('hour', ts)))
  WHEN timezone(tz, timezone(tz, ts) + INTERVAL 1 HOUR) = ts
    OR timezone(tz, timezone(tz, ts) - INTERVAL 1 HOUR) = ts THEN NULL
  ELSE timezone('UTC', timezone(tz, ts)) END"""

LOCAL_TO_UTC_SQL = f"""
SELECT ts AS reading_ts, tz AS time_zone, utc_ts, CAST(utc_ts AS DATE) AS utc_date FROM (
  SELECT ts, tz, {UTC_EXPR} AS utc_ts FROM (
    SELECT DISTINCT r.reading_ts AS ts, z.time_zone AS tz
    FROM plant_readings r JOIN (SELECT DISTINCT plant_id, time_zone FROM plants) z ON z.plant_id = r.plant_id) a) b
"""

REVISION_WINDOW_SQL = f"""
SELECT plant_id, reading_ts, lag, CASE WHEN isnan(mw) THEN NULL ELSE mw END AS mw FROM (
  SELECT *, CAST(DATE '2024-12-31' - CAST(reading_ts AS DATE) AS INTEGER) AS lag FROM ({LATEST_SQL}) l) t
WHERE lag BETWEEN 1 AND 7 OR lag BETWEEN 30 AND 36 OR lag BETWEEN 90 AND 96
"""

# Version valid on the reading's local date, latest valid_from among overlaps.
_VERSIONED = f"""
SELECT * EXCLUDE (vr) FROM (
  SELECT l.plant_id, l.reading_ts, l.mw, p.valid_from, p.region, p.fuel_label, p.country, p.time_zone,
         p.capacity_mw,
         row_number() OVER (PARTITION BY l.plant_id, l.reading_ts ORDER BY p.valid_from DESC) AS vr
  FROM ({LATEST_SQL}) l JOIN plants p ON p.plant_id = l.plant_id
   AND p.valid_from <= CAST(l.reading_ts AS DATE)
   AND (p.valid_to IS NULL OR CAST(l.reading_ts AS DATE) <= p.valid_to)) v WHERE vr = 1
"""

WEIGHTED_REGION_VALUE_SQL = f"""
SELECT region, CAST(reading_ts AS DATE) AS local_date,
       sum(mw * capacity_mw) / sum(capacity_mw) AS weighted, sum(capacity_mw) AS capacity
FROM ({_VERSIONED}) v
WHERE mw IS NOT NULL AND NOT isnan(mw) AND region IS NOT NULL AND capacity_mw > 0 AND NOT isnan(capacity_mw)
GROUP BY 1, 2
"""

PLANT_DAILY_MEAN_SQL = f"""
WITH l AS (SELECT plant_id, CAST(reading_ts AS DATE) AS d, CASE WHEN isnan(mw) THEN NULL ELSE mw END AS mw
           FROM ({LATEST_SQL}) x),
b AS (SELECT plant_id, 'W' AS grain, CAST(d + CAST((7 - isodow(d)) % 7 AS INTEGER) AS DATE) AS period_end, mw FROM l
      UNION ALL SELECT plant_id, 'M', last_day(d), mw FROM l),
agg AS (SELECT plant_id, grain, period_end, avg(mw) AS mean_mw, count(mw) AS readings FROM b GROUP BY 1, 2, 3),
span AS (SELECT plant_id, grain, min(period_end) AS lo, max(period_end) AS hi FROM agg GROUP BY 1, 2),
grid AS (SELECT plant_id, grain, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS period_end
         FROM span WHERE grain = 'W'
         UNION ALL
         SELECT plant_id, grain, last_day(CAST(unnest(generate_series(date_trunc('month', lo), hi, INTERVAL 1 MONTH)) AS DATE))
         FROM span WHERE grain = 'M')
SELECT g.plant_id, g.grain, g.period_end, a.mean_mw, coalesce(a.readings, 0) AS readings
FROM grid g LEFT JOIN agg a USING (plant_id, grain, period_end)
"""

GENERATION_COVERAGE_GAPS_SQL = """
SELECT plant_id, prev + 1 AS gap_start, d - 1 AS gap_end, CAST(d - prev - 1 AS INTEGER) AS days FROM (
  SELECT plant_id, d, lag(d) OVER (PARTITION BY plant_id ORDER BY d) AS prev
  FROM (SELECT DISTINCT plant_id, CAST(reading_ts AS DATE) AS d FROM plant_readings) x) y
WHERE d - prev > 1
"""

SPLICE_HISTORY_SQL = f"""
WITH l AS (SELECT * FROM ({LATEST_SQL}) x WHERE plant_id = 7),
cur AS (SELECT * FROM l WHERE export_ts >= TIMESTAMP '2024-07-01'),
hist AS (SELECT * FROM l WHERE export_ts < TIMESTAMP '2024-07-01')
SELECT reading_ts, mw, 'history' AS origin FROM hist
WHERE (SELECT min(reading_ts) FROM cur) IS NULL OR reading_ts < (SELECT min(reading_ts) FROM cur)
UNION ALL SELECT reading_ts, mw, 'current' FROM cur
"""

FILE_LOAD_AUDIT_SQL = """
SELECT r.file_path, r.rows, r.null_value, r.below, r.above, r.rows - d.n AS duplicates, r.first_ts, r.last_ts
FROM (SELECT file_path, count(*) AS rows,
             count(*) FILTER (WHERE mw IS NULL OR isnan(mw)) AS null_value,
             count(*) FILTER (WHERE mw IS NOT NULL AND NOT isnan(mw) AND mw <= -30000) AS below,
             count(*) FILTER (WHERE mw >= 1000000) AS above,
             min(reading_ts) AS first_ts, max(reading_ts) AS last_ts
      FROM plant_readings GROUP BY 1) r
JOIN (SELECT file_path, count(*) AS n FROM (SELECT DISTINCT * FROM plant_readings) x GROUP BY 1) d USING (file_path)
"""

QUARANTINE_FILES_SQL = """
SELECT file_path, count(*) AS rows,
       count(*) FILTER (WHERE k.plant_id IS NULL OR mw IS NULL OR isnan(mw)
                        OR coalesce(upper(trim(status)) NOT IN ('A', 'F', 'E'), true)) AS bad_rows,
       CASE WHEN bad_rows > 0 THEN 'quarantined' ELSE 'passed' END AS verdict
FROM plant_readings r LEFT JOIN (SELECT DISTINCT plant_id FROM plants) k USING (plant_id)
GROUP BY file_path
"""

APPEND_VINTAGE_SQL = """
SELECT plant_id, reading_ts, mw, file_path, export_ts, TIMESTAMP '2025-01-01 00:00:00' AS export_run
FROM plant_readings WHERE mw IS NOT NULL AND NOT isnan(mw)
"""

ARCHIVE_READINGS_BY_YEAR_SQL = """
SELECT CAST(year(reading_ts) AS INTEGER) AS year, count(*) AS rows, count(DISTINCT plant_id) AS distinct_plants,
       sum(mw) FILTER (WHERE mw IS NOT NULL AND NOT isnan(mw)) AS mw_sum
FROM plant_readings GROUP BY 1
"""


PLANT_GENERATION_MIX_SQL = f"""
WITH v AS (
  SELECT * EXCLUDE (vr) FROM (
    SELECT l.plant_id, l.reading_ts, l.mw, p.fuel_label, p.country, p.time_zone,
           row_number() OVER (PARTITION BY l.plant_id, l.reading_ts ORDER BY p.valid_from DESC) AS vr
    FROM ({LATEST_SQL}) l JOIN plants p ON p.plant_id = l.plant_id
     AND p.valid_from <= CAST(l.reading_ts AS DATE)
     AND (p.valid_to IS NULL OR CAST(l.reading_ts AS DATE) <= p.valid_to)
    WHERE l.mw IS NOT NULL AND NOT isnan(l.mw) AND l.mw > -30000 AND l.mw < 1000000) x WHERE vr = 1),
fuel AS ({RECODE_FUELS_SQL}),
ctry AS ({COUNTRY_ISO3_SQL}),
h AS (
  SELECT c.iso3 AS country, f.product, mw, date_trunc('hour', reading_ts) AS ts, time_zone AS tz
  FROM v JOIN fuel f ON f.fuel_label = v.fuel_label JOIN ctry c ON c.country = v.country
  WHERE f.product IS NOT NULL),
u AS (SELECT country, product, mw, {UTC_EXPR} AS utc_hour FROM h)
SELECT country, product, utc_hour,
       CASE WHEN sum(mw) < 0 AND product <> 'HYDRO' THEN 0.0 ELSE sum(mw) END AS value
FROM u WHERE utc_hour IS NOT NULL GROUP BY 1, 2, 3
"""

LOOKUP_WITH_REJECTS_SQL = f"""
WITH fuel AS ({RECODE_FUELS_SQL}),
x AS (SELECT * FROM (
  SELECT l.plant_id, l.reading_ts, p.valid_from, p.region, p.fuel_label,
         row_number() OVER (PARTITION BY l.plant_id, l.reading_ts ORDER BY p.valid_from DESC) AS vr
  FROM ({LATEST_SQL}) l LEFT JOIN plants p ON p.plant_id = l.plant_id
   AND p.valid_from <= CAST(l.reading_ts AS DATE)
   AND (p.valid_to IS NULL OR CAST(l.reading_ts AS DATE) <= p.valid_to)) v WHERE vr = 1)
SELECT reason, label, count(*) AS rows FROM (
  SELECT CASE WHEN x.valid_from IS NULL THEN 'no_version' WHEN x.region IS NULL THEN 'no_region'
              WHEN f.product IS NULL THEN 'unmapped_fuel' END AS reason,
         CASE WHEN x.valid_from IS NULL THEN CAST(x.plant_id AS VARCHAR) WHEN x.region IS NULL THEN x.region
              ELSE x.fuel_label END AS label
  FROM x LEFT JOIN fuel f ON f.fuel_label = x.fuel_label) y
WHERE reason IS NOT NULL GROUP BY 1, 2
"""

STANDARDIZE_OBSERVATIONS_SQL = f"""
WITH r AS (SELECT DISTINCT plant_id, reading_ts, mw FROM plant_readings
           WHERE mw IS NOT NULL AND NOT isnan(mw) AND mw > -30000 AND mw < 1000000),
v AS (SELECT * FROM (
  SELECT r.*, p.country, row_number() OVER (PARTITION BY r.plant_id, r.reading_ts, r.mw ORDER BY p.valid_from DESC) AS vr
  FROM r JOIN plants p ON p.plant_id = r.plant_id AND p.valid_from <= CAST(r.reading_ts AS DATE)
   AND (p.valid_to IS NULL OR CAST(r.reading_ts AS DATE) <= p.valid_to)) x WHERE vr = 1),
s AS (SELECT plant_id, reading_ts, CAST(reading_ts AS DATE) AS local_date, country, sum(mw) AS value FROM v GROUP BY 1, 2, 3, 4),
c AS ({COUNTRY_ISO3_SQL})
SELECT s.plant_id, s.reading_ts AS local_datetime, s.local_date, c.iso3 AS country, s.value,
       TIMESTAMP '2025-01-01 00:00:00' AS export_ts
FROM s JOIN c ON c.country = s.country
"""

UTILITY_DEMAND_SQL = f"""
SELECT utility, reading_ts AS local_datetime, CAST(reading_ts AS DATE) AS local_date, 'Demand' AS metric,
       'ELE' AS product, sum(mw) * 10 AS value
FROM (SELECT *, regexp_extract(file_path, '(?:^|/)landing/([^/]+)/', 1) AS utility FROM ({LATEST_SQL}) l) x
WHERE mw IS NOT NULL AND NOT isnan(mw) AND mw <> 0 AND minute(reading_ts) = 0 AND second(reading_ts) = 0
  AND (status IS NULL OR lower(trim(status)) NOT IN ('x', 'holiday', 'expired', 'eof'))
GROUP BY utility, reading_ts
"""

# ---------------------------------------------------------------------------------------------
# DataFrame-level building blocks.

def readings_table(spark: SparkSession, root: str, columns=None) -> DataFrame:
    return read_table(spark, root, "plant_readings", columns or READING_COLUMNS)


def latest_readings(readings: DataFrame, count_col: str | None = None) -> DataFrame:
    """Latest vintage per (plant, time); see :func:`wattline.operators.vintages.latest_vintage`."""
    return V.latest_vintage(readings, count_col=count_col)


def attach_version(readings: DataFrame, register: DataFrame, latest_only: bool = True, small: bool | None = None) -> DataFrame:
    """Attach the register version valid on the reading's local date (inclusive range, open end).

    ``latest_only`` keeps one version per reading, the latest ``valid_from``; the ranking window
    is keyed like the vintage window, so it reuses that shuffle.
    """
    row_key = ["plant_id", "reading_ts"] if latest_only else None
    return versions_at(readings, register, "plant_id", F.to_date("reading_ts"), row_key=row_key, small=small)


def generation_mix(latest: DataFrame, register: DataFrame, small: bool | None = None) -> DataFrame:
    """Total generation per country, product and UTC hour from latest-vintage readings and an
    enriched register (see :func:`wattline.plans.register.enriched_register`).

    Out-of-range and missing values are dropped, the valid register version supplies product,
    country and zone, each reading's hour is converted to UTC (repeated local hours drop out),
    and negative totals become 0 except for hydro (pumping).
    """
    valid = Q.bound_values(latest.select("plant_id", "reading_ts", "mw"))
    reg = register.select("plant_id", "valid_from", "valid_to", "product", "iso3", "time_zone")
    attached = attach_version(valid, reg, small=small).where(F.col("product").isNotNull())
    hourly = attached.withColumn("utc_hour", to_utc(hour_floor(F.col("reading_ts")), F.col("time_zone"))) \
        .where(F.col("utc_hour").isNotNull())
    totals = hourly.groupBy(F.col("iso3").alias("country"), "product", "utc_hour").agg(F.sum("mw").alias("value"))
    return totals.withColumn(
        "value", F.when((F.col("value") < 0) & (F.col("product") != "HYDRO"), F.lit(0.0)).otherwise(F.col("value"))
    )


# ---------------------------------------------------------------------------------------------
# Jobs over the landed tables.

def latest_vintage(spark: SparkSession, root: str) -> DataFrame:
    """Most recently fetched reading per plant and local time, with the number of vintages."""
    return latest_readings(readings_table(spark, root), count_col="vintages")


def bound_values(spark: SparkSession, root: str) -> DataFrame:
    """Readings whose value lies strictly inside the plausible range, repeats kept."""
    return Q.bound_values(readings_table(spark, root))


def drop_sentinels(spark: SparkSession, root: str) -> DataFrame:
    """Readings without marker statuses or zero output, repeats kept."""
    return Q.drop_sentinels(readings_table(spark, root))


def actual_or_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Per latest reading, the forecast where the actual is exactly zero."""
    latest = latest_readings(readings_table(spark, root))
    zero = F.col("mw") == 0
    return latest.select(
        "plant_id", "reading_ts",
        F.when(zero, nan_to_null(F.col("forecast_mw"))).otherwise(nan_to_null(F.col("mw"))).alias("value"),
        F.coalesce(zero, F.lit(False)).alias("used_forecast"),
    )


def sample_on_minutes(spark: SparkSession, root: str, minutes=(0,)) -> DataFrame:
    """Latest readings on the given minutes of the hour (second 0), not averaged."""
    latest = latest_readings(readings_table(spark, root))
    return latest.where(F.minute("reading_ts").isin(list(minutes)) & (F.second("reading_ts") == 0))


def drop_zero_series(spark: SparkSession, root: str) -> DataFrame:
    """Latest readings, without plant-days whose every value is zero (a null is not zero)."""
    latest = latest_readings(readings_table(spark, root))
    day = Window.partitionBy("plant_id", F.to_date("reading_ts"))
    is_zero = F.coalesce((F.col("mw") == 0) & ~F.isnan("mw"), F.lit(False))
    return latest.withColumn("_all_zero", F.bool_and(is_zero).over(day)).where(~F.col("_all_zero")) \
        .select("plant_id", "reading_ts", nan_to_null(F.col("mw")).alias("mw"))


def plant_attributes_at_time(spark: SparkSession, root: str) -> DataFrame:
    """Each latest reading with every register version valid on its local date."""
    latest = latest_readings(readings_table(spark, root, ["plant_id", "reading_ts", "mw", "forecast_mw",
                                                          "status", "file_path", "export_ts"]))
    plants = read_table(spark, root, "plants", ["plant_id", "valid_from", "valid_to", "region", "fuel_label",
                                                "country", "capacity_mw"])
    joined = attach_version(latest.select("plant_id", "reading_ts", "mw"), plants, latest_only=False)
    return joined.select("plant_id", "reading_ts", "valid_from", nan_to_null(F.col("mw")).alias("mw"),
                         "region", "fuel_label", "country", "capacity_mw")


def local_to_utc(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct local reading time and plant zone, converted to UTC."""
    times = readings_table(spark, root, ["plant_id", "reading_ts"])
    zones = read_table(spark, root, "plants", ["plant_id", "time_zone"]).distinct()
    # One aggregate (with map-side combining) after a broadcast join: no shuffle of raw rows.
    pairs = times.join(broadcast_if_small(zones), "plant_id").select("reading_ts", "time_zone").distinct()
    utc = to_utc(F.col("reading_ts"), F.col("time_zone"))
    return pairs.select("reading_ts", "time_zone", utc.alias("utc_ts"), F.to_date(utc).alias("utc_date"))


def lag_filter(ts_col: str, as_of: dt.date, lags) -> F.Column:
    """Rows whose day lag behind ``as_of`` falls in one of the inclusive ``lags`` ranges, written
    as ranges on the timestamp so the scan can skip row groups."""
    cond = F.lit(False)
    for lo, hi in lags:
        start = dt.datetime.combine(as_of - dt.timedelta(days=hi), dt.time())
        end = dt.datetime.combine(as_of - dt.timedelta(days=lo - 1), dt.time())
        cond = cond | ((F.col(ts_col) >= F.lit(start).cast("timestamp_ntz")) & (F.col(ts_col) < F.lit(end).cast("timestamp_ntz")))
    return cond


def revision_window(spark: SparkSession, root: str, as_of: dt.date = dt.date(2024, 12, 31), offset: int = 1) -> DataFrame:
    """Latest readings whose local date lags ``as_of`` by offset..offset+6, 30..36 or 90..96 days."""
    lags = [(offset, offset + 6), (30, 36), (90, 96)]
    # The lag depends only on the key, so filtering before vintage selection is equivalent.
    recent = readings_table(spark, root).where(lag_filter("reading_ts", as_of, lags))
    latest = latest_readings(recent)
    return latest.select("plant_id", "reading_ts",
                         F.datediff(F.lit(as_of), F.to_date("reading_ts")).alias("lag"),
                         nan_to_null(F.col("mw")).alias("mw"))


def weighted_region_value(spark: SparkSession, root: str) -> DataFrame:
    """Capacity-weighted mean output per region and local day, with the total capacity."""
    latest = latest_readings(readings_table(spark, root))
    plants = read_table(spark, root, "plants", ["plant_id", "valid_from", "valid_to", "region", "capacity_mw"])
    valid = latest.select("plant_id", "reading_ts", nan_to_null(F.col("mw")).alias("mw")).where(F.col("mw").isNotNull())
    attached = attach_version(valid, plants)
    cap = nan_to_null(F.col("capacity_mw"))
    usable = attached.where(F.col("region").isNotNull() & (cap > 0))
    return usable.groupBy("region", F.to_date("reading_ts").alias("local_date")).agg(
        F.try_divide(F.sum(F.col("mw") * F.col("capacity_mw")), F.sum("capacity_mw")).alias("weighted"),
        F.sum("capacity_mw").alias("capacity"),
    )


def plant_daily_mean(spark: SparkSession, root: str) -> DataFrame:
    """Weekly (week ending Sunday) and monthly (month end) mean output per plant; bins between a
    plant's first and last bin without values appear with a null mean and 0 readings."""
    latest = latest_readings(readings_table(spark, root))
    day = F.to_date("reading_ts")
    base = latest.select("plant_id", day.alias("d"), nan_to_null(F.col("mw")).alias("mw"))
    binned = base.select("plant_id", F.lit("W").alias("grain"), week_ending_sunday(F.col("d")).alias("period_end"), "mw") \
        .unionByName(base.select("plant_id", F.lit("M").alias("grain"), F.last_day("d").alias("period_end"), "mw"))
    agg = binned.groupBy("plant_id", "grain", "period_end").agg(F.avg("mw").alias("mean_mw"), F.count("mw").alias("readings"))
    span = agg.groupBy("plant_id", "grain").agg(F.min("period_end").alias("lo"), F.max("period_end").alias("hi"))
    weeks = F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))
    months = F.transform(F.sequence(F.trunc("lo", "month"), F.col("hi"), F.expr("INTERVAL 1 MONTH")), lambda m: F.last_day(m))
    grid = span.select("plant_id", "grain", F.explode(F.when(F.col("grain") == "W", weeks).otherwise(months)).alias("period_end"))
    return grid.join(agg, ["plant_id", "grain", "period_end"], "left") \
        .select("plant_id", "grain", "period_end", "mean_mw", F.coalesce("readings", F.lit(0)).alias("readings"))


def generation_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive local days without any reading, between a plant's first and last day."""
    days = readings_table(spark, root, ["plant_id", "reading_ts"]).select("plant_id", F.to_date("reading_ts").alias("d")).distinct()
    prev = F.lag("d").over(Window.partitionBy("plant_id").orderBy("d"))
    with_prev = days.withColumn("prev", prev)
    gaps = with_prev.where(F.datediff("d", "prev") > 1)
    return gaps.select("plant_id", F.date_add("prev", 1).alias("gap_start"), F.date_sub("d", 1).alias("gap_end"),
                       (F.datediff("d", "prev") - 1).cast("int").alias("days"))


def splice(history: DataFrame, current: DataFrame, time_col: str) -> DataFrame:
    """History strictly before the first current row, then all current rows; all history when
    current is empty. ``origin`` tells which side a row came from."""
    cut = current.agg(F.min(time_col)).scalar()
    kept = history.where(cut.isNull() | (F.col(time_col) < cut))
    return kept.withColumn("origin", F.lit("history")).unionByName(current.withColumn("origin", F.lit("current")))


def splice_history(spark: SparkSession, root: str, plant_id: int = 7,
                   split: dt.datetime = dt.datetime(2024, 7, 1)) -> DataFrame:
    """Stored history of one plant spliced onto its fresh series (fetched on or after ``split``)."""
    readings = readings_table(spark, root).where(F.col("plant_id") == plant_id)
    latest = latest_readings(readings).select("reading_ts", "mw", "export_ts")
    fresh = F.col("export_ts") >= F.lit(split).cast("timestamp_ntz")
    out = splice(latest.where(~fresh), latest.where(fresh), "reading_ts")
    return out.select("reading_ts", "mw", "origin")


def file_load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Write the audit of the landed files (rows, and rows validation would drop, by cause) as its own
    table; returns it."""
    return sinks.published(Q.file_audit(readings_table(spark, root)), run_folder(spark, "file_audit"))


def quarantine_files(spark: SparkSession, root: str) -> DataFrame:
    """Part the rows of good files from those of bad ones; returns each file's rows, failing rows and
    verdict (passed / quarantined)."""
    folder = run_folder(spark, "validated_readings")
    return run_quarantine(spark, root, f"{folder}/clean", f"{folder}/quarantined")


def appended_vintage(readings: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Rows with a usable value, stamped with the run time; no dedup against earlier runs."""
    v = F.col("mw")
    return readings.where(v.isNotNull() & ~F.isnan(v)).select(
        "plant_id", "reading_ts", "mw", "file_path", "export_ts", F.lit(run_ts).cast("timestamp_ntz").alias("export_run"))


def append_vintage(spark: SparkSession, root: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Append the readings with a usable value to the observation table and export them; returns the
    appended rows."""
    folder = run_folder(spark, "observations")
    return run_append_vintage(spark, root, f"{folder}/table", f"{folder}/export", run_ts)


def year_summary(readings: DataFrame) -> DataFrame:
    """Per calendar year of the local reading time: rows, distinct plants and the sum of values."""
    v = nan_to_null(F.col("mw"))
    return readings.groupBy(F.year("reading_ts").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("plant_id").alias("distinct_plants"), F.sum(v).alias("mw_sum"))


def archive_readings_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Write the year-partitioned archive of the raw readings; returns its summary."""
    return run_archive_by_year(spark, root, run_folder(spark, "readings_archive"))


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """Profile of every column of the plant readings."""
    return Q.profile_columns(readings_table(spark, root))


def hourly_generation(spark: SparkSession, root: str) -> DataFrame:
    """Total generation per country, fuel product and UTC hour, computed from the landed tables."""
    readings = readings_table(spark, root, ["plant_id", "reading_ts", "mw", "export_ts"])
    plants = read_table(spark, root, "plants")
    small = has_at_most(plants, REGISTER_BROADCAST_ROWS)
    register = enriched_register(plants, read_table(spark, root, "term_vocabulary"), read_table(spark, root, "areas"), small)
    return generation_mix(latest_readings(readings), register, small)


def plant_generation_mix(spark: SparkSession, root: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Total generation per country, fuel product and UTC hour, as stored by this run."""
    stored = append_generation_mix(hourly_generation(spark, root), run_folder(spark, "generation_mix"), run_ts)
    return stored.select("country", "product", "utc_hour", "value")


def append_generation_mix(mix: DataFrame, table: str, run_ts: dt.datetime) -> DataFrame:
    """Check ``mix`` against the electricity observation contract, which fails before anything is written, and append it
    to ``table`` with the run's stamp ``export_ts``. Returns the rows of this run."""
    stamp = F.lit(run_ts).cast("timestamp_ntz")
    held = mix.persist()
    K.assert_valid(generation_observations(held, run_ts), K.ELECTRICITY)
    sinks.append(held.withColumn("export_ts", stamp), table)
    held.unpersist()
    return mix.sparkSession.read.parquet(table).where(F.col("export_ts") == stamp)


# Contract product names of the generation fuels, by vocabulary product code. A code that isn't listed has no
# electricity product and is reported by the check.
GENERATION_PRODUCTS = {
    "HYDRO": "Hydro", "WIND": "Wind", "SOLAR": "Solar", "NUCLEAR": "Nuclear", "COAL": "Coal",
    "GAS": "Natural Gas", "OIL": "Oil", "GASDIES": "Diesel", "RESFUEL": "Oil", "CRUDE": "Oil",
    "COMRENEW": "Biomass", "GASOLINE": "Oil", "JETKERO": "Oil", "NGL": "Oil",
}


def generation_observations(mix: DataFrame, run_ts: dt.datetime, products: dict | None = None,
                            source: str = "plant_readings") -> DataFrame:
    """Electricity observations (metric ``Generation``) from a generation mix."""
    names = F.create_map(*[F.lit(x) for kv in (products or GENERATION_PRODUCTS).items() for x in kv])
    return mix.select(
        F.col("utc_hour").alias("utc_datetime"), F.to_date("utc_hour").alias("utc_date"), "country",
        F.lit("Generation").alias("metric"), F.try_element_at(names, F.col("product")).alias("product"),
        F.lit(source).alias("source"), "value", F.lit(run_ts).cast("timestamp_ntz").alias("export_ts"))


def electricity_contract_check(spark: SparkSession, root: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Violations of the electricity observation contract by the generation observations built
    from the readings: (rule, column_name, value, rows)."""
    return K.contract_violations(generation_observations(hourly_generation(spark, root), run_ts), K.ELECTRICITY)


def run_generation_mix(spark: SparkSession, root: str, table: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Build the generation observations, check them against the electricity contract (raising
    on any violation, before writing), and append them with the run stamp. Returns the rows."""
    obs = generation_observations(hourly_generation(spark, root), run_ts).persist()
    K.assert_valid(obs, K.ELECTRICITY)
    sinks.append(obs, table, partition_by=["utc_date"])
    return obs


def standardize_observations(spark: SparkSession, root: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Append the readings, standardised into observations, to a table; fails before that on empty
    input or an unknown country. Returns the stored rows."""
    rows = K.standardize(readings_table(spark, root, ["plant_id", "reading_ts", "mw"]),
                         read_table(spark, root, "plants"), read_table(spark, root, "areas"), run_ts)
    table = run_folder(spark, "standard_observations")
    sinks.append(rows, table)
    return spark.read.parquet(table)


def resolved_readings(spark: SparkSession, root: str) -> DataFrame:
    """Latest readings with their register version (latest valid_from), null where none, and
    ``reason`` / ``label`` for readings that cannot be resolved to a region and fuel product."""
    latest = latest_readings(readings_table(spark, root)).select("plant_id", "reading_ts", "mw")
    register = enriched_register(read_table(spark, root, "plants"), read_table(spark, root, "term_vocabulary"),
                                 read_table(spark, root, "areas"))
    reg = register.select("plant_id", "valid_from", "valid_to", "region", "fuel_label", "product", "iso3")
    attached = versions_at(latest, reg, "plant_id", F.to_date("reading_ts"), row_key=["plant_id", "reading_ts"], how="left")
    reason = (F.when(F.col("valid_from").isNull(), "no_version").when(F.col("region").isNull(), "no_region")
              .when(F.col("product").isNull(), "unmapped_fuel"))
    label = (F.when(reason == "no_version", F.col("plant_id").cast("string"))
             .when(reason == "no_region", F.col("region")).otherwise(F.col("fuel_label")))
    return attached.withColumn("reason", reason).withColumn("label", label)


def lookup_with_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Write readings that resolve to a region and fuel onward and the others to a reject table;
    returns the rejects, counted per reason and label."""
    folder = run_folder(spark, "resolved_readings")
    return run_lookup_with_rejects(spark, root, f"{folder}/matched", f"{folder}/rejected")


def run_lookup_with_rejects(spark: SparkSession, root: str, matched_table: str, rejects_table: str) -> DataFrame:
    """Write resolved readings onward and rejected ones to the reject location, from one
    persisted, flagged frame; returns the reject summary."""
    rows = resolved_readings(spark, root).persist()
    sinks.append(rows.where(F.col("reason").isNull()).drop("reason", "label"), matched_table)
    sinks.append(rows.where(F.col("reason").isNotNull()), rejects_table)
    summary = rows.where(F.col("reason").isNotNull()).groupBy("reason", "label").agg(F.count(F.lit(1)).alias("rows"))
    return summary


class NoFilePassedError(RuntimeError):
    """Every landed file failed validation."""


def run_quarantine(spark: SparkSession, root: str, clean_table: str, quarantine_table: str) -> DataFrame:
    """Validate each file alone; append rows of passed files to the clean table and rows of
    quarantined files to the quarantine location. Fails, writing nothing, if no file passes.
    Input is never deleted."""
    readings = readings_table(spark, root)
    verdicts = Q.file_verdicts(readings, read_table(spark, root, "plants", ["plant_id"])).persist()
    if verdicts.where(F.col("verdict") == "passed").limit(1).count() == 0:
        raise NoFilePassedError("no landed file passed validation")
    tagged = readings.join(broadcast_if_small(verdicts.select("file_path", "verdict")), "file_path")
    sinks.append(tagged.where(F.col("verdict") == "passed").drop("verdict"), clean_table)
    sinks.append(tagged.where(F.col("verdict") == "quarantined").drop("verdict"), quarantine_table)
    return verdicts


def run_append_vintage(spark: SparkSession, root: str, table: str, export_folder: str,
                       run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Write the stamped readings as a CSV export of this run, then append them to the observation
    table; an export that fails leaves the table as it was. Returns the run's rows in the table."""
    rows = appended_vintage(readings_table(spark, root), run_ts)
    sinks.export_csv(rows, export_folder, run_ts)
    sinks.append(rows, table)
    return spark.read.parquet(table).where(F.col("export_run") == F.lit(run_ts).cast("timestamp_ntz"))


def run_archive_by_year(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Rewrite the raw readings as a year-partitioned Parquet table, replacing only the years
    present in the input, and return the per-year summary of what the table now holds for them."""
    readings = readings_table(spark, root).withColumn("year", F.year("reading_ts").cast("int"))
    sinks.overwrite_partitions(readings, table, ["year"])
    written = spark.read.parquet(table)
    years = readings.select("year").distinct()
    return year_summary(written.join(F.broadcast(years), "year", "left_semi"))


def feed_of(path_col: str = "file_path") -> F.Column:
    """The landing feed (utility or market operator) a file came from: the folder after
    ``landing/`` in its path."""
    return F.regexp_extract(F.col(path_col), r"(?:^|/)landing/([^/]+)/", 1)


def utility_demand(spark: SparkSession, root: str, scale: float = 10.0) -> DataFrame:
    """Hourly demand per utility: latest vintages of on-the-hour readings, without marker lines,
    zeros or missing values, summed per utility (the landing feed) and local hour, in landed
    units of ten MW multiplied by ``scale``."""
    latest = latest_readings(readings_table(spark, root))
    clean = Q.drop_sentinels(latest).where(F.col("mw").isNotNull() & ~F.isnan("mw"))
    hourly = clean.where((F.minute("reading_ts") == 0) & (F.second("reading_ts") == 0))
    return hourly.groupBy(feed_of().alias("utility"), F.col("reading_ts").alias("local_datetime")).agg(
        (F.sum("mw") * scale).alias("value")).select(
        "utility", "local_datetime", F.to_date("local_datetime").alias("local_date"),
        F.lit("Demand").alias("metric"), F.lit("ELE").alias("product"), "value")


READING_REVISIONS_SQL = """
WITH r AS (SELECT plant_id, reading_ts, export_ts, max(CASE WHEN isnan(mw) THEN NULL ELSE mw END) AS mw
           FROM plant_readings GROUP BY 1, 2, 3),
e AS (SELECT plant_id, reading_ts, min(export_ts) AS lo, max(export_ts) AS hi FROM r GROUP BY 1, 2 HAVING count(*) > 1)
SELECT e.plant_id, CAST(date_trunc('month', e.reading_ts) AS DATE) AS month, count(*) AS refetched,
       count(*) FILTER (WHERE a.mw IS DISTINCT FROM b.mw) AS revised, avg(abs(b.mw - a.mw)) AS mean_abs_change
FROM e JOIN r a ON a.plant_id = e.plant_id AND a.reading_ts = e.reading_ts AND a.export_ts = e.lo
JOIN r b ON b.plant_id = e.plant_id AND b.reading_ts = e.reading_ts AND b.export_ts = e.hi
GROUP BY 1, 2
"""


def revisions(readings: DataFrame) -> DataFrame:
    """Per plant and month, how many times were fetched more than once, how many of these changed from the
    first fetch to the last, and the mean change. Of rows of one fetch, the greatest output counts."""
    mw = nan_to_null(F.col("mw"))
    ends = readings.groupBy("plant_id", "reading_ts").agg(
        F.min("export_ts").alias("_first"), F.max("export_ts").alias("_last"),
        F.min_by(mw, F.struct("export_ts", mw.isNull(), -mw)).alias("first"), F.max_by(mw, F.struct("export_ts", mw)).alias("last"))
    return ends.where("_first < _last").groupBy("plant_id", F.trunc("reading_ts", "month").alias("month")).agg(
        F.count("*").alias("refetched"), F.count_if(~F.col("first").eqNullSafe(F.col("last"))).alias("revised"),
        F.avg(F.abs(F.col("last") - F.col("first"))).alias("mean_abs_change"))


def reading_revisions(spark: SparkSession, root: str) -> DataFrame:
    """How far later fetches changed each plant's output, per month."""
    return revisions(readings_table(spark, root, ["plant_id", "reading_ts", "export_ts", "mw"]))


REGION_OUTPUT_INDEX_SQL = f"""
WITH r AS (SELECT plant_id, reading_ts, mw FROM ({LATEST_SQL}) x WHERE NOT isnan(mw) AND mw > -30000 AND mw < 1000000),
v AS (SELECT r.*, p.region FROM r JOIN plants p ON p.plant_id = r.plant_id AND p.valid_from <= r.reading_ts::DATE
        AND (p.valid_to IS NULL OR r.reading_ts::DATE <= p.valid_to)
      QUALIFY row_number() OVER (PARTITION BY r.plant_id, r.reading_ts ORDER BY p.valid_from DESC, p.region NULLS LAST) = 1),
d AS (SELECT region, reading_ts::DATE AS local_date, sum(mw) AS output FROM v WHERE region IS NOT NULL GROUP BY 1, 2),
b AS (SELECT *, median(output) OVER (PARTITION BY region, dayofweek(local_date)) AS baseline FROM d)
SELECT region, local_date, output, baseline, output / nullif(baseline, 0) AS share FROM b
"""


def weekday_index(daily: DataFrame) -> DataFrame:
    """Daily ``output`` per region beside its usual value: the median of the region's output on that day of the week."""
    baseline = F.median("output").over(Window.partitionBy("region", F.dayofweek("local_date")))
    return daily.withColumn("baseline", baseline).withColumn("share", F.try_divide("output", "baseline"))


def region_output_index(spark: SparkSession, root: str) -> DataFrame:
    """Each region's daily plant output as a share of its usual output on that weekday."""
    latest = latest_readings(readings_table(spark, root, ["plant_id", "reading_ts", "mw", "export_ts"]))
    plants = read_table(spark, root, "plants", ["plant_id", "valid_from", "region", "valid_to"])  # equal starts: the smallest region
    placed = attach_version(Q.bound_values(latest.select("plant_id", "reading_ts", "mw")), plants).where("region is not null")
    return weekday_index(placed.groupBy("region", F.to_date("reading_ts").alias("local_date")).agg(F.sum("mw").alias("output")))
