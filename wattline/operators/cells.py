"""Operators on cell tables ``(source, sheet, row, col, text)``: the decoded form of workbooks and
HTML tables, where position carries meaning.

Row-order logic (year headings, forward fill) runs as windows over one sheet. A sheet is bounded
by its format (a workbook sheet holds at most 1,048,576 rows), and the windows see only the
label column (col 0) or the header row, so no group grows with the number of sheets; results
are joined back on (source, sheet, row).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.times import month_from_name

SHEET = ["source", "sheet"]


def year_heading(text: Column) -> Column:
    """The year of a heading cell (``2024`` or ``Year 2024`` once trimmed), else null."""
    t = F.trim(text)
    return F.when(t.rlike(r"^([0-9]{4}|Year [0-9]{4})$"), F.substring(t, -4, 4).cast("int"))


def header_rows(cells: DataFrame, marker: str = "Month") -> DataFrame:
    """(source, sheet, header_row): the first row whose col 0 text equals ``marker``."""
    return cells.where((F.col("col") == 0) & (F.col("text") == marker)) \
        .groupBy(*SHEET).agg(F.min("row").alias("header_row"))


def header_cells(cells: DataFrame, marker: str = "Month") -> DataFrame:
    """The cells of each sheet's header row: (source, sheet, header_row, col, name)."""
    hdr = header_rows(cells, marker)
    return cells.join(hdr, SHEET).where(F.col("row") == F.col("header_row")) \
        .select(*SHEET, "header_row", "col", F.col("text").alias("name"))


def slice_between(cells: DataFrame, start: str = "Month", stop: str = "Note", without: str = "Total") -> DataFrame:
    """The cells strictly between the first row labelled ``start`` and the next one whose label begins
    with ``stop`` (else the sheet's end), without the columns headed ``without``."""
    first = header_rows(cells, start)
    last = label_cells(cells).where(F.col("label").startswith(stop)).join(first, SHEET) \
        .where(F.col("row") > F.col("header_row")).groupBy(*SHEET).agg(F.min("row").alias("_stop"))
    left_out = header_cells(cells, start).where(F.col("name") == without).select(*SHEET, "col")
    body = cells.join(first, SHEET).join(last, SHEET, "left") \
        .where((F.col("row") > F.col("header_row")) & (F.col("_stop").isNull() | (F.col("row") < F.col("_stop"))))
    return body.join(left_out, [*SHEET, "col"], "left_anti").select(*SHEET, "row", "col", "text")


def label_by_position(cells: DataFrame, positions: dict[str, tuple[int, int]]) -> DataFrame:
    """One row per sheet with the text of the cell at each named (row, col); null if it is absent."""
    at = lambda place: (F.col("row") == place[0]) & (F.col("col") == place[1])
    return cells.groupBy(*SHEET).agg(*[F.max(F.when(at(place), F.col("text"))).alias(name) for name, place in positions.items()])


def label_cells(cells: DataFrame) -> DataFrame:
    """Col 0 cells, the row labels."""
    return cells.where(F.col("col") == 0).select(*SHEET, "row", F.col("text").alias("label"))


def section_years(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Each (source, sheet, row) of ``rows`` with the year of the closest heading at or above it."""
    marks = labels.select(*SHEET, "row", year_heading(F.col("label")).alias("_y"))
    w = Window.partitionBy(*SHEET).orderBy("row").rowsBetween(Window.unboundedPreceding, 0)
    return rows.join(marks, [*SHEET, "row"], "left").withColumn("year", F.last("_y", ignorenulls=True).over(w)).drop("_y")


def fill_down(df: DataFrame, column: str, keys, order: str, out: str) -> DataFrame:
    """Forward-fill ``column`` along ``order`` within ``keys``: blank (after trimming) or null
    values take the nearest earlier filled value; null if there is none."""
    value = F.when(F.length(F.trim(F.col(column))) > 0, F.col(column))
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(out, F.last(value, ignorenulls=True).over(w))


def transpose(cells: DataFrame) -> DataFrame:
    """Swap rows and columns of every sheet."""
    return cells.select(*SHEET, F.col("col").alias("row"), F.col("row").alias("col"), "text")


def month_rows(cells: DataFrame, marker: str = "Month") -> DataFrame:
    """Rows below each sheet's header whose label is an English month name or its three-letter
    form, with ``year`` from the closest heading above and ``month`` as the first day of it."""
    hdr = header_rows(cells, marker)
    labels = label_cells(cells).join(hdr, SHEET).where(F.col("row") > F.col("header_row"))
    with_year = section_years(labels.select(*SHEET, "row", "header_row"), labels)
    m = month_from_name(F.col("label"), aliases=False)
    rows = with_year.join(labels.select(*SHEET, "row", "label"), [*SHEET, "row"]).where(m.isNotNull())
    return rows.select(*SHEET, "row", "header_row", "year", m.alias("month_no"),
                       F.when(F.col("year").isNotNull(), F.make_date("year", m, F.lit(1))).alias("month"))


def grid_values(month: DataFrame, columns: DataFrame, cells: DataFrame) -> DataFrame:
    """Every (month row, header column) pair of a sheet with the cell text, null if the cell is
    absent. The pairs are generated per sheet by an equi-join on (source, sheet)."""
    pairs = month.join(columns, SHEET)
    return pairs.join(cells.select(*SHEET, "row", "col", "text"), [*SHEET, "row", "col"], "left")
