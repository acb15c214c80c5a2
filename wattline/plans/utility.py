"""Daily generation of utilities by product, from plant readings or from wide landed CSVs (one column per fuel, one line
per time slot)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.numbers import nan_to_null, parse_locale_decimal
from wattline.operators.lookup import broadcast_if_small, tag_texts
from wattline.plans.readings import attach_version, feed_of, latest_readings, readings_table
from wattline.sources.landed import delimited_rows
from wattline.sources.tables import read_table


def fuel_cells(files: DataFrame, header_marker: str = "DATE", sep: str = ";", charset: str = "UTF-8",
               key_columns: int = 2) -> DataFrame:
    """Wide fuel files (``code``, ``content``) melted to one row per line and fuel column:
    code, line_no, date text, fuel label and value. The first ``key_columns`` header columns are
    the line keys (date and time); every other header names a fuel."""
    rows = delimited_rows(files.select("code", "content"), header_marker, sep, charset=charset)
    cells = rows.select("code", "line_no", F.col("fields")[0].alias("date_text"),
                        F.posexplode("header").alias("i", "fuel"), "fields")
    cells = cells.where(F.col("i") >= key_columns)
    return cells.select("code", "line_no", "date_text", F.trim("fuel").alias("fuel"),
                        parse_locale_decimal(F.try_element_at("fields", (F.col("i") + 1).cast("int"))).alias("value"))


def utility_generation(files: DataFrame, vocabulary: DataFrame, charset: str = "UTF-8") -> DataFrame:
    """Daily generation per utility (file code) and product from wide fuel files.

    Fuel headers are tagged with products once per distinct label (unmapped fuels drop out, as
    in a group sum with a null key); values are summed per day; a product whose every value that
    day is 0 is dropped (a missing value is not 0), and a day with no value at all gives no row."""
    cells = fuel_cells(files, charset=charset)
    return daily_generation(cells.select(F.col("code").alias("utility"), F.try_to_date("date_text", "dd/MM/yyyy").alias("date"), "fuel", "value"), vocabulary)


def daily_generation(values: DataFrame, vocabulary: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Daily generation per ``utility`` and product from values by ``fuel`` label; see :func:`utility_generation`. ``labels``: a small
    table that holds all labels in ``fuel``, so that they need not be gathered from the values."""
    # Grouping after tagging makes the product an aggregate output, so the optimizer cannot copy
    # the null test on the tag (a scan of the whole vocabulary) across the join onto every value.
    fuels = tag_texts((values if labels is None else labels).select("fuel").distinct(), "fuel", vocabulary, ["product"]) \
        .groupBy("fuel").agg(F.max("product").alias("product"))
    tagged = values.join(broadcast_if_small(fuels, 100_000), "fuel").where(F.col("product").isNotNull())
    daily = tagged.groupBy("utility", "date", "product").agg(
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("value"),
        F.bool_and(F.coalesce(F.col("value") == 0, F.lit(False))).alias("_all_zero"), F.count("value").alias("_n"))
    return daily.where(~F.col("_all_zero") & (F.col("_n") > 0) & F.col("date").isNotNull()).drop("_all_zero", "_n")


def feed_generation(spark: SparkSession, root: str) -> DataFrame:
    """Daily generation per utility, the feed that its plants' readings land in, and product. The values of a day are the latest
    readings, so a product counts as all zero only if every reading of the day is 0."""
    latest = latest_readings(readings_table(spark, root)).select("plant_id", "reading_ts", "mw", "file_path")
    plants = read_table(spark, root, "plants", ["plant_id", "valid_from", "valid_to", "fuel_label"])
    rows = attach_version(latest, plants).where(F.col("fuel_label").isNotNull())
    values = rows.select(feed_of().alias("utility"), F.to_date("reading_ts").alias("date"), F.trim("fuel_label").alias("fuel"), nan_to_null(F.col("mw")).alias("value"))
    return daily_generation(values, read_table(spark, root, "term_vocabulary"), plants.select(F.trim("fuel_label").alias("fuel")))
