"""System balance observations from wide operator files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.numbers import parse_locale_decimal
from wattline.functions.times import hour_floor, local_to_utc as to_utc
from wattline.operators.lookup import broadcast_if_small, tag_texts
from wattline.sources.landed import delimited_rows

# Column headers of wide operator files that carry system demand or prices rather than a fuel
# (compared in upper case, spaces trimmed).
DEMAND_HEADERS = ("DEMAND", "LOAD", "SYSTEM DEMAND", "TOTAL DEMAND")
PRICE_HEADERS = ("PRICE", "SPOT PRICE", "MARGINAL PRICE")


def operator_cells(files: DataFrame, header_marker: str = "DATE", sep: str = ";", charset: str = "UTF-8",
                   date_format: str = "dd/MM/yyyy") -> DataFrame:
    """Wide operator files (``code``, ``content``) melted to one row per line and value column:
    code, local slot time (``DATE`` day plus ``TIME`` hh:mm), column label and value (decimal
    comma or point; empty cells and dashes are null). Lines whose date or time does not parse
    drop out."""
    rows = delimited_rows(files.select("code", "content"), header_marker, sep, charset=charset)
    cell = lambda name: F.try_element_at("fields", F.array_position("header", name).cast("int"))
    lines = rows.select("code", cell("DATE").alias("_d"), cell("TIME").alias("_t"), "header", "fields")
    pattern = r"^\s*([0-9]{1,2}):([0-9]{2})\s*$"
    hh = F.regexp_extract("_t", pattern, 1).try_cast("int")
    mm = F.regexp_extract("_t", pattern, 2).try_cast("int")
    day = F.try_to_date("_d", date_format).cast("timestamp_ntz")
    slot = F.when((hh < 24) & (mm < 60), F.timestamp_add("MINUTE", hh * 60 + mm, day))
    lines = lines.select("code", slot.alias("slot"), F.arrays_zip("header", "fields").alias("_cells")) \
        .where(F.col("slot").isNotNull())
    cells = lines.select("code", "slot", F.explode("_cells").alias("_c"))
    cells = cells.select("code", "slot", F.trim(F.col("_c")["header"]).alias("label"),
                         parse_locale_decimal(F.col("_c")["fields"]).alias("value"))
    return cells.where(~F.col("label").isin("DATE", "TIME"))


def header_labels(files: DataFrame, header_marker: str = "DATE", sep: str = ";", charset: str = "UTF-8") -> DataFrame:
    """Distinct value-column labels of the files' header lines (one header per file, so this reads
    the headers only, not every line)."""
    lines = F.split(F.decode(F.col("content"), charset), r"\r?\n")
    header = F.try_element_at(F.filter(lines, lambda l: l.startswith(header_marker)), F.lit(1))
    labels = files.select(F.explode(F.split(header, F.lit(sep))).alias("label")).select(F.trim("label").alias("label"))
    return labels.where(~F.col("label").isin("DATE", "TIME")).distinct()


def system_balance_from_files(files: DataFrame, vocabulary: DataFrame, zones: DataFrame | None = None,
                              charset: str = "UTF-8") -> DataFrame:
    """Hourly electricity observations from wide operator files: demand, prices and generation
    per fuel product.

    A demand or price header gives metric ``Demand`` or ``Prices`` (product ``ELE``); any other
    header is a fuel, tagged with its product by the vocabulary once per distinct label, and gives
    ``Generation`` (unmapped fuels drop out). Several fuel columns of one product are summed
    within a slot (price columns are averaged); slots are averaged over the local hour (MW and prices are rates). ``zones``
    (code, time_zone) gives each file's zone; without it the times are taken as UTC. Hours that
    occur twice on a backward clock change drop out.
    """
    cells = operator_cells(files, charset=charset)
    up = F.upper(F.col("label"))
    metric = F.when(up.isin(*DEMAND_HEADERS), F.lit("Demand")) \
        .when(up.isin(*PRICE_HEADERS), F.lit("Prices")).otherwise(F.lit("Generation"))
    tags = tag_texts(header_labels(files, charset=charset), "label", vocabulary, ["product"])
    tags = tags.select("label", metric.alias("metric"),
                       F.when(metric == "Generation", F.col("product")).otherwise(F.lit("ELE")).alias("product"))
    # One row per distinct header label: bounded by the file layouts, not by the data. Grouping
    # makes metric and product aggregate outputs, so the optimizer cannot rewrite the null test
    # on the tag (a scan of the whole vocabulary) in terms of the label and copy it across the
    # join onto every cell.
    tags = tags.groupBy("label").agg(F.max("metric").alias("metric"), F.max("product").alias("product"))
    lookup = broadcast_if_small(tags.where(F.col("product").isNotNull()), 100_000)
    tagged = cells.join(lookup, "label")
    # Quantities of several columns add up within a slot; prices of several columns average.
    slots = tagged.groupBy("code", "slot", "metric", "product").agg(
        F.when(F.col("metric") == "Prices", F.avg("value")).otherwise(F.sum("value")).alias("value")) \
        .where(F.col("value").isNotNull())
    hourly = slots.groupBy("code", hour_floor(F.col("slot")).alias("local_datetime"), "metric", "product").agg(
        F.avg("value").alias("value"), F.count(F.lit(1)).alias("slots"))
    if zones is not None:
        hourly = hourly.join(broadcast_if_small(zones.select("code", "time_zone"), 100_000), "code", "left")
    else:
        hourly = hourly.withColumn("time_zone", F.lit("UTC"))
    utc = to_utc(F.col("local_datetime"), F.coalesce(F.col("time_zone"), F.lit("UTC")))
    return hourly.select(
        F.col("code").alias("operator"), "local_datetime", F.to_date("local_datetime").alias("local_date"),
        utc.alias("utc_datetime"), F.to_date(utc).alias("utc_date"), "metric", "product", "value", "slots",
    ).where(F.col("utc_datetime").isNotNull())
