"""Delimited files whose dialect nobody states: each file is read in the way that fits it best.

A dialect is a separator and a way to write numbers. One scan tries all of them on every line and counts what fits,
so a feed that changes its format needs no new job, and no file is held whole to be judged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.operators.lookup import broadcast_if_small
from wattline.sources.files import decode_with_fallback

SEPARATORS = (";", ",", "\t", "|")
# How numbers are written, each with what a well-formed one looks like. ``either`` takes both marks, but no thousands marks.
NUMBERS = {
    "point": r"^[+-]?[0-9]+(,[0-9]{3})*(\.[0-9]+)?$",
    "comma": r"^[+-]?[0-9]+(\.[0-9]{3})*(,[0-9]+)?$",
    "either": r"^[+-]?[0-9]+([.,][0-9]+)?$",
}
_LIKE_A_NUMBER = r"^[+-]?[0-9][0-9.,]*$"


def _split(line: Column, separator: Column) -> Column:
    return F.transform(F.split(line, F.concat(F.lit("\\Q"), separator, F.lit("\\E")), -1), lambda cell: F.trim(cell))


def _lines(files: DataFrame, content: str) -> DataFrame:
    """Lines that hold text, numbered from 1. Text that isn't UTF-8 is read as Latin-1."""
    rest = [c for c in files.columns if c != content]
    lines = files.select(*rest, F.posexplode(F.split(decode_with_fallback(F.col(content)), r"\r?\n")).alias("_at", "line"))
    return lines.where(F.trim("line") != "").select(*rest, (F.col("_at") + 1).alias("line_no"), "line")


def best_dialects(files: DataFrame, key: str, content: str = "content") -> DataFrame:
    """``separator``, ``numbers`` (see ``NUMBERS``), ``width`` in columns and ``score`` of the best dialect of each file.

    For each separator, the most frequent width counts. The score is the share of lines of that width times the share of
    well-formed numbers among the cells that look like numbers. Of equal scores, the separator and the way that are listed
    first win. Files without two columns in any dialect are left out."""
    tried = _lines(files.select(key, content), content).withColumn("order", F.explode(F.array(*(F.lit(-i) for i in range(len(SEPARATORS))))))
    separator = F.element_at(F.array(*map(F.lit, SEPARATORS)), 1 - F.col("order"))
    cells = tried.select(key, "order", _split(F.col("line"), separator).alias("cells"))
    matching = lambda form: F.size(F.filter("cells", lambda cell: cell.rlike(form)))
    counted = cells.groupBy(key, "order", F.size("cells").alias("width")).agg(
        F.count("*").alias("lines"), F.sum(matching(_LIKE_A_NUMBER)).alias("like"), *(F.sum(matching(form)).alias(name) for name, form in NUMBERS.items()))
    widths = counted.groupBy(key, "order").agg(F.sum("lines").alias("all"), F.max(F.struct("lines", "width", "like", *NUMBERS)).alias("w"))
    ways = F.array(*(F.struct((F.col("w.lines") / F.col("all") * (F.col(f"w.{name}") + 1) / (F.col("w.like") + 1)).alias("score"), "order",
                              F.lit(-i).alias("way"), F.lit(name).alias("numbers"), F.col("w.width").alias("width")) for i, name in enumerate(NUMBERS)))
    best = widths.where("w.width > 1").groupBy(key).agg(F.max(F.array_max(ways)).alias("best"))
    chosen = F.element_at(F.array(*map(F.lit, SEPARATORS)), 1 - F.col("best.order"))
    return best.select(key, chosen.alias("separator"), "best.numbers", "best.width", "best.score")


def number_in(cell: Column, numbers: Column) -> Column:
    """A cell's value under a way to write numbers; null for what isn't well formed."""
    plain = {"point": F.translate(cell, ",", ""), "comma": F.translate(F.translate(cell, ".", ""), ",", "."), "either": F.translate(cell, ",", ".")}
    return F.coalesce(*(F.when((numbers == name) & cell.rlike(form), plain[name].try_cast("double")) for name, form in NUMBERS.items()))


def read_with_fallback(files: DataFrame, key: str, content: str = "content") -> DataFrame:
    """Cells of delimited files, each read in its best dialect: the files' other columns, ``separator``, ``numbers``, ``line_no``
    (from 1), ``column`` (its header's text), ``text`` (trimmed, null if empty) and ``number``. ``key`` names each file.

    The header is the first line of the usual width. What stands before it, lines without text and cells beyond the header are
    left out."""
    rest = [c for c in files.columns if c != content]
    dialects = best_dialects(files, key, content)
    lines = _lines(files, content).join(broadcast_if_small(dialects), key).withColumn("cells", _split(F.col("line"), F.col("separator")))
    usual = lines.where(F.size("cells") == F.col("width"))
    headers = usual.groupBy(key).agg(F.min_by("cells", "line_no").alias("names"), F.min("line_no").alias("first"))
    placed = lines.join(broadcast_if_small(headers), key).where("line_no > first")
    cells = placed.select(*rest, "separator", "numbers", "line_no", "names", F.posexplode("cells").alias("place", "cell")).where(F.col("place") < F.size("names"))
    return cells.select(*rest, "separator", "numbers", "line_no", F.element_at("names", F.col("place") + 1).alias("column"),
                        F.when(F.col("cell") != "", F.col("cell")).alias("text"), number_in(F.col("cell"), F.col("numbers")).alias("number"))
