"""Landed files held as rows of (code, path, content): change detection and delimited parsing.

A landed file is unsplittable, so one task reads each file; everything after the line split is
row-parallel. Files are never read on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.numbers import parse_locale_decimal


def content_md5(content: Column) -> Column:
    """Lower-case hex MD5 of the file bytes."""
    return F.md5(content)


def clean_checksum(c: Column) -> Column:
    """A stored checksum with surrounding white space (spaces, tabs, newlines) removed, lower case."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def numbered_lines(files: DataFrame, content: str = "content", charset: str = "UTF-8") -> DataFrame:
    """One row per line of each file: the file's other columns plus ``line_no`` (1-based) and
    ``line`` (without the line break)."""
    text = F.decode(F.col(content), charset)
    lines = F.split(text, r"\r?\n")
    rest = [c for c in files.columns if c != content]
    return files.select(*rest, F.posexplode(lines).alias("line_no", "line")) \
        .withColumn("line_no", (F.col("line_no") + 1).cast("int"))


def delimited_rows(files: DataFrame, header_marker: str, sep: str = ";", content: str = "content",
                   charset: str = "UTF-8") -> DataFrame:
    """Data lines of delimited files whose header is the first line starting with ``header_marker``.

    Lines before the header (a preamble) and empty lines are skipped. Each row carries
    ``line_no``, ``fields`` (the split line) and ``header`` (the split header line), so columns
    are located by header name rather than by position.
    """
    text = F.decode(F.col(content), charset)
    lines = F.split(text, r"\r?\n")
    rest = [c for c in files.columns if c != content]
    with_header = files.select(*rest, lines.alias("_lines")).withColumn(
        "_hdr", F.array_position(F.transform("_lines", lambda l: l.startswith(header_marker)), True))
    exploded = with_header.where(F.col("_hdr") > 0).select(
        *rest, F.element_at("_lines", F.col("_hdr").cast("int")).alias("_header_line"), "_hdr",
        F.posexplode("_lines").alias("_pos", "line"))
    data = exploded.where((F.col("_pos") + 1 > F.col("_hdr")) & (F.length("line") > 0))
    return data.select(*rest, (F.col("_pos") + 1).cast("int").alias("line_no"),
                       F.split("line", F.lit(sep)).alias("fields"), F.split("_header_line", F.lit(sep)).alias("header"))


def field(name: str) -> Column:
    """The value of header column ``name`` in a row from :func:`delimited_rows` (null if absent)."""
    idx = F.array_position(F.col("header"), name)
    return F.when(idx > 0, F.try_element_at(F.col("fields"), idx.cast("int")))


def observation_rows(files: DataFrame) -> DataFrame:
    """Typed rows of landed observation CSVs (``DATE;TIME;REGION;VALUE``): day-first date, the
    slot time as a timestamp, region text and a value with a decimal comma or point. Unparsable
    dates, times and values become null."""
    rows = delimited_rows(files, "DATE")
    date = F.try_to_date(field("DATE"), "dd/MM/yyyy")
    time = field("TIME")
    hh = F.regexp_extract(time, r"^\s*([0-9]{1,2}):([0-9]{2})\s*$", 1)
    mm = F.regexp_extract(time, r"^\s*([0-9]{1,2}):([0-9]{2})\s*$", 2)
    ts = F.when((hh != "") & date.isNotNull(), F.try_make_timestamp_ntz(
        F.year(date), F.month(date), F.dayofmonth(date), hh.cast("int"), mm.cast("int"), F.lit(0)))
    rest = [c for c in rows.columns if c not in ("fields", "header")]
    return rows.select(*rest, date.alias("obs_date"), ts.alias("obs_time"), field("REGION").alias("region"),
                       parse_locale_decimal(field("VALUE")).alias("value"))
