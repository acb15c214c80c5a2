"""Jobs over landed workbook cells: header promotion, year blocks and headings, header fill-down,
wide-to-long reshaping, transposition, stacked yearly tables, year-end snapshots, number parsing
and month names."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.functions.numbers import parse_number
from wattline.functions.times import MONTH_NAMES
from wattline.functions.times import month_from_name as month_number
from wattline.operators import cells as C
from wattline.operators import merge as M
from wattline.schemas import FACT_KEYS
from wattline.session import run_folder
from wattline.sinks import tables as sinks
from wattline.sources.tables import read_table

RUN_TS = dt.datetime(2025, 1, 1)

# DuckDB reference SQL; the fragments below are shared.
_MONTHS = ",".join(f"'{name}'" for name in MONTH_NAMES)
_ABBREVIATIONS = ",".join(f"'{name[:3]}'" for name in MONTH_NAMES)
_MONTH_NO = (f"CASE WHEN list_position([{_MONTHS}], upper(trim(label))) > 0 "
             f"THEN list_position([{_MONTHS}], upper(trim(label))) "
             f"WHEN list_position([{_ABBREVIATIONS}], upper(trim(label))) > 0 "
             f"THEN list_position([{_ABBREVIATIONS}], upper(trim(label))) END")
_YEAR = ("CASE WHEN regexp_full_match(trim(label), '[0-9]{4}|Year [0-9]{4}') "
         "THEN CAST(right(trim(label), 4) AS INTEGER) END")

_HDR = "SELECT source, sheet, min(row) AS header_row FROM sheet_cells WHERE col = 0 AND text = 'Month' GROUP BY 1, 2"

_MONTH_ROWS = f"""
SELECT source, sheet, row, header_row, year, month_no,
       CASE WHEN year IS NOT NULL THEN make_date(year, month_no, 1) END AS month FROM (
  SELECT l.source, l.sheet, l.row, h.header_row, l.label, {_MONTH_NO} AS month_no,
         last_value({_YEAR} IGNORE NULLS) OVER (PARTITION BY l.source, l.sheet ORDER BY l.row
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS year
  FROM (SELECT source, sheet, row, text AS label FROM sheet_cells WHERE col = 0) l
  JOIN ({_HDR}) h ON h.source = l.source AND h.sheet = l.sheet WHERE l.row > h.header_row) x
WHERE month_no IS NOT NULL
"""

PROMOTE_HEADER_SQL = f"""
SELECT c.source, c.sheet, h.header_row, c.col, c.text AS name
FROM sheet_cells c JOIN ({_HDR}) h ON h.source = c.source AND h.sheet = c.sheet AND c.row = h.header_row
"""

SPLIT_BLOCKS_SQL = f"""
WITH l AS (SELECT source, sheet, row, text AS label FROM sheet_cells WHERE col = 0),
last AS (SELECT source, sheet, max(row) AS last_row FROM sheet_cells GROUP BY 1, 2),
starts AS (SELECT source, sheet, row AS first_row, {_YEAR} AS year FROM l WHERE {_YEAR} IS NOT NULL),
b AS (SELECT s.source, s.sheet, s.first_row, s.year,
             coalesce((SELECT min(y.row) FROM l y WHERE y.source = s.source AND y.sheet = s.sheet
                       AND y.row > s.first_row AND trim(y.label) = 'YTD'), t.last_row) AS last_row
      FROM starts s JOIN last t ON t.source = s.source AND t.sheet = s.sheet)
SELECT b.source, b.sheet, CAST(row_number() OVER (PARTITION BY b.source, b.sheet ORDER BY b.first_row) AS INTEGER) AS block,
       b.year, b.first_row, b.last_row,
       CAST((SELECT count(*) FROM l m WHERE m.source = b.source AND m.sheet = b.sheet AND m.row BETWEEN b.first_row AND b.last_row
                AND {_MONTH_NO.replace('label', 'm.label')} IS NOT NULL) AS INTEGER) AS month_rows
FROM b
"""

SECTION_LABELS_SQL = f"""
SELECT r.source, r.sheet, r.row,
       last_value(y.year IGNORE NULLS) OVER (PARTITION BY r.source, r.sheet ORDER BY r.row
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS year
FROM (SELECT DISTINCT source, sheet, row FROM sheet_cells) r
LEFT JOIN (SELECT source, sheet, row, {_YEAR} AS year FROM (SELECT source, sheet, row, text AS label FROM sheet_cells WHERE col = 0) l) y
  ON y.source = r.source AND y.sheet = r.sheet AND y.row = r.row
"""

FILL_DOWN_SQL = f"""
SELECT source, sheet, col,
       last_value(CASE WHEN length(trim(name)) > 0 THEN name END IGNORE NULLS)
         OVER (PARTITION BY source, sheet ORDER BY col ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled
FROM ({PROMOTE_HEADER_SQL}) h
"""

MELT_KEEP_NULLS_SQL = f"""
SELECT m.source, m.sheet, m.row, h.col, h.name AS field, c.text
FROM ({_MONTH_ROWS}) m
JOIN ({PROMOTE_HEADER_SQL}) h ON h.source = m.source AND h.sheet = m.sheet AND h.col >= 1
LEFT JOIN sheet_cells c ON c.source = m.source AND c.sheet = m.sheet AND c.row = m.row AND c.col = h.col
"""

TRANSPOSE_CELLS_SQL = "SELECT source, sheet, col AS row, row AS col, text FROM sheet_cells"

_VALUE = """CASE WHEN regexp_full_match(replace(regexp_replace(c.text, '^[\\s\\xa0]+|[\\s\\xa0]+$', '', 'g'), ',', ''),
                                   '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
            THEN CAST(replace(regexp_replace(c.text, '^[\\s\\xa0]+|[\\s\\xa0]+$', '', 'g'), ',', '') AS DOUBLE) END"""

STACKED_YEAR_TABLES_SQL = f"""
SELECT m.source, m.sheet, h.name AS field, m.month,
       (SELECT substr(u.text, strpos(u.text, 'Unit: ') + 6) FROM sheet_cells u
        WHERE u.source = m.source AND u.sheet = m.sheet AND u.row = 0 AND u.col = 0 AND strpos(u.text, 'Unit: ') > 0) AS unit,
       {_VALUE} AS value
FROM ({_MONTH_ROWS}) m
JOIN ({PROMOTE_HEADER_SQL}) h ON h.source = m.source AND h.sheet = m.sheet AND h.col >= 1
 AND h.name IS NOT NULL AND h.name <> 'Total'
LEFT JOIN sheet_cells c ON c.source = m.source AND c.sheet = m.sheet AND c.row = m.row AND c.col = h.col
WHERE m.month IS NOT NULL
"""

YEAR_END_SNAPSHOT_SQL = f"""
SELECT source, sheet, field, CAST(year(month) AS INTEGER) AS year, max(month) AS through_month,
       month(max(month)) = 12 AS complete, sum(value) AS ytd
FROM ({STACKED_YEAR_TABLES_SQL}) s GROUP BY 1, 2, 3, 4
"""

PARSE_NUMBERS_SQL = """
SELECT source, sheet, row, col,
  CASE WHEN regexp_full_match(v, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN CAST(v AS DOUBLE) END AS value
FROM (SELECT *, regexp_replace(regexp_replace(t, ',([0-9]{3})($|[^0-9])', '\\1\\2', 'g'),
                               ',([0-9]{3})($|[^0-9])', '\\1\\2', 'g') AS v
      FROM (SELECT *, regexp_replace(text, '^[\\s\\xa0]+|[\\s\\xa0]+$', '', 'g') AS t
            FROM sheet_cells WHERE text IS NOT NULL) x) c
"""

MONTH_FROM_NAME_SQL = f"""
SELECT label, CAST(coalesce({_MONTH_NO}, CASE WHEN upper(trim(label)) = 'JLY' THEN 7 END) AS INTEGER) AS month
FROM (SELECT DISTINCT text AS label FROM sheet_cells WHERE col = 0 AND text IS NOT NULL) l
WHERE coalesce({_MONTH_NO}, CASE WHEN upper(trim(label)) = 'JLY' THEN 7 END) IS NOT NULL
"""

SLICE_BETWEEN_SQL = f"""
SELECT c.source, c.sheet, c.row, c.col, c.text
FROM sheet_cells c JOIN ({_HDR}) h ON h.source = c.source AND h.sheet = c.sheet
WHERE c.row > h.header_row
  AND NOT EXISTS (SELECT 1 FROM sheet_cells n WHERE n.source = c.source AND n.sheet = c.sheet AND n.col = 0
                  AND n.row > h.header_row AND n.row <= c.row AND n.text LIKE 'Note%')
  AND NOT EXISTS (SELECT 1 FROM sheet_cells t WHERE t.source = c.source AND t.sheet = c.sheet AND t.row = h.header_row
                  AND t.col = c.col AND t.text = 'Total')
"""

LABEL_BY_POSITION_SQL = f"""
SELECT source, sheet, unit_note, source_note, {_YEAR} AS newest_year, make_date({_YEAR}, 1, 1) AS first_month
FROM (SELECT source, sheet, max(text) FILTER (WHERE row = 0 AND col = 0) AS unit_note,
             max(text) FILTER (WHERE row = 1 AND col = 0) AS source_note, max(text) FILTER (WHERE row = 4 AND col = 0) AS label
      FROM sheet_cells GROUP BY 1, 2) x
"""

BULLETIN_TOTAL_CHECK_SQL = f"""
SELECT m.source, m.sheet, m.row, m.month, max({_VALUE}) FILTER (WHERE c.col = t.total) AS stated,
       coalesce(sum({_VALUE}) FILTER (WHERE c.col BETWEEN 1 AND t.total - 1), 0) AS summed,
       CAST(t.total - 1 - count({_VALUE}) FILTER (WHERE c.col BETWEEN 1 AND t.total - 1) AS INTEGER) AS missing
FROM ({_MONTH_ROWS}) m
JOIN (SELECT source, sheet, min(col) AS total FROM ({PROMOTE_HEADER_SQL}) h WHERE name = 'Total' GROUP BY 1, 2) t
  ON t.source = m.source AND t.sheet = m.sheet
JOIN sheet_cells c ON c.source = m.source AND c.sheet = m.sheet AND c.row = m.row
GROUP BY m.source, m.sheet, m.row, m.month, t.total
"""


def cells(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sheet_cells")


def promote_header(spark: SparkSession, root: str) -> DataFrame:
    """Each sheet's header row (first row labelled ``Month``) with the column names it defines."""
    return C.header_cells(cells(spark, root))


def blocks(sheet_cells: DataFrame) -> DataFrame:
    """Year blocks per sheet: from a year heading to the next ``YTD`` row (inclusive), or the
    sheet's last row; numbered in row order, with their count of month rows."""
    labels = C.label_cells(sheet_cells)
    last = sheet_cells.groupBy(*C.SHEET).agg(F.max("row").alias("_last"))
    starts = labels.select(*C.SHEET, F.col("row").alias("first_row"), C.year_heading(F.col("label")).alias("year")) \
        .where(F.col("year").isNotNull())
    ytd = labels.where(F.trim("label") == "YTD").select(*C.SHEET, F.col("row").alias("_ytd"))
    ends = starts.join(ytd, C.SHEET, "left").groupBy(*C.SHEET, "first_row", "year") \
        .agg(F.min(F.when(F.col("_ytd") > F.col("first_row"), F.col("_ytd"))).alias("_end"))
    b = ends.join(last, C.SHEET).withColumn("last_row", F.coalesce("_end", "_last"))
    months = labels.where(month_number(F.col("label"), aliases=False).isNotNull()).select(*C.SHEET, F.col("row").alias("_m"))
    counted = b.join(months, C.SHEET, "left").groupBy(*C.SHEET, "first_row", "last_row", "year").agg(
        F.count_if(F.col("_m").between(F.col("first_row"), F.col("last_row"))).cast("int").alias("month_rows"))
    numbered = counted.withColumn("block", F.row_number().over(Window.partitionBy(*C.SHEET).orderBy("first_row")).cast("int"))
    return numbered.select(*C.SHEET, "block", "year", "first_row", "last_row", "month_rows")


def split_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Numbered year blocks of each stacked sheet with their row ranges."""
    return blocks(cells(spark, root))


def section_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each row of each sheet with the year heading above it (null above the first)."""
    c = cells(spark, root)
    rows = c.select(*C.SHEET, "row").distinct()
    return C.section_years(rows, C.label_cells(c)).select(*C.SHEET, "row", "year")


def fill_down(spark: SparkSession, root: str) -> DataFrame:
    """Header cells with blanks filled from the left, as merged cells are read."""
    hdr = C.header_cells(cells(spark, root))
    return C.fill_down(hdr, "name", C.SHEET, "col", "filled").select(*C.SHEET, "col", "filled")


def melt_keep_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Month rows reshaped to one row per header column (Total included), absent cells as null."""
    c = cells(spark, root)
    hdr = C.header_cells(c).where(F.col("col") >= 1).select(*C.SHEET, "col", F.col("name").alias("field"))
    grid = C.grid_values(C.month_rows(c).select(*C.SHEET, "row"), hdr, c)
    return grid.select(*C.SHEET, "row", "col", "field", "text")


def transpose_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every sheet's cell grid with rows and columns swapped."""
    return C.transpose(cells(spark, root))


def bulletin_number(text):
    """Bulletin cell text as a number: trimmed, thousands commas removed; '-', 'n/a', empty and
    other text give null."""
    t = F.regexp_replace(F.regexp_replace(text, r"^[\s ]+|[\s ]+$", ""), ",", "")
    return F.when(t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), t.try_cast("double"))


def monthly_values(sheet_cells: DataFrame, places: bool = False) -> DataFrame:
    """One value per (source, sheet, field, month) of stacked yearly sheets, without totals,
    year-to-date or note rows, with the unit from the sheet's first cell; with ``places`` also its row and col."""
    hdr = C.header_cells(sheet_cells).where((F.col("col") >= 1) & F.col("name").isNotNull() & (F.col("name") != "Total")) \
        .select(*C.SHEET, "col", F.col("name").alias("field"))
    months = C.month_rows(sheet_cells).where(F.col("month").isNotNull()).select(*C.SHEET, "row", "month")
    grid = C.grid_values(months, hdr, sheet_cells)
    unit_cell = sheet_cells.where((F.col("row") == 0) & (F.col("col") == 0) & (F.instr("text", "Unit: ") > 0)) \
        .select(*C.SHEET, F.expr("substr(text, instr(text, 'Unit: ') + 6)").alias("unit"))
    return grid.join(unit_cell, C.SHEET, "left").select(
        *C.SHEET, "field", "month", "unit", bulletin_number(F.col("text")).alias("value"), *(["row", "col"] if places else []))


def stacked_year_tables(spark: SparkSession, root: str) -> DataFrame:
    """Monthly values per source, sheet and field from stacked yearly blocks, once they are upserted into
    the fact store."""
    run_stacked_year_load(spark, root, run_folder(spark, "fact_store"))
    return monthly_values(cells(spark, root))


def year_end(monthly: DataFrame) -> DataFrame:
    """Per field and year: the sum of months up to the latest month present, that month, and
    whether the year is complete (it reaches December)."""
    g = monthly.groupBy(*C.SHEET, "field", F.year("month").cast("int").alias("year"))
    return g.agg(F.max("month").alias("through_month"), F.sum("value").alias("ytd")).select(
        *C.SHEET, "field", "year", "through_month", (F.month("through_month") == 12).alias("complete"), "ytd")


def year_end_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Annual figures per field: December year-to-date, or the latest month of an open year."""
    return year_end(monthly_values(cells(spark, root)))


def parse_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Every non-empty cell parsed as a number under the bulletin's rules (null if not a number)."""
    c = cells(spark, root).where(F.col("text").isNotNull())
    return c.select(*C.SHEET, "row", "col", parse_number(F.col("text")).alias("value"))


def month_from_name(spark: SparkSession, root: str) -> DataFrame:
    """Distinct row labels that name a month, with the month number."""
    labels = cells(spark, root).where((F.col("col") == 0) & F.col("text").isNotNull()).select(F.col("text").alias("label")).distinct()
    return labels.select("label", month_number(F.col("label")).alias("month")).where(F.col("month").isNotNull())


def slice_between(spark: SparkSession, root: str) -> DataFrame:
    """The table body of each sheet: rows between its header and its footer note, without totals."""
    return C.slice_between(cells(spark, root))


def label_by_position(spark: SparkSession, root: str) -> DataFrame:
    """Register of the landed sheets: unit, source note and newest year, read from fixed cells."""
    found = C.label_by_position(cells(spark, root), {"unit_note": (0, 0), "source_note": (1, 0), "_heading": (4, 0)})
    return found.withColumn("newest_year", C.year_heading(F.col("_heading"))).select(
        *C.SHEET, "unit_note", "source_note", "newest_year", F.make_date("newest_year", F.lit(1), F.lit(1)).alias("first_month"))


def total_check(sheet_cells: DataFrame) -> DataFrame:
    """Each month row's stated total, the sum of the columns before it, and how many of these hold no number."""
    totals = C.header_cells(sheet_cells).where(F.col("name") == "Total").groupBy(*C.SHEET).agg(F.min("col").alias("_total"))
    rows = C.month_rows(sheet_cells).select(*C.SHEET, "row", "month").join(totals, C.SHEET)
    number, total = bulletin_number(F.col("text")), F.col("_total")
    field = F.when(F.col("col").between(1, total - 1), number)
    return rows.join(sheet_cells, [*C.SHEET, "row"]).groupBy(*C.SHEET, "row", "month", "_total").agg(
        F.max(F.when(F.col("col") == total, number)).alias("stated"), F.coalesce(F.sum(field), F.lit(0.0)).alias("summed"),
        F.count(field).alias("_numbers")).select(
        *C.SHEET, "row", "month", "stated", "summed", (total - 1 - F.col("_numbers")).cast("int").alias("missing"))


def bulletin_total_check(spark: SparkSession, root: str) -> DataFrame:
    """Stated monthly totals of the bulletins beside the sums of their field columns."""
    return total_check(cells(spark, root))


def monthly_facts(monthly: DataFrame, provider: str) -> DataFrame:
    """Monthly sheet values as datapoint facts: the file is the source, the sheet the flow label
    and the field the product label (both kept as given), with the ``JAN2024`` period code."""
    return monthly.where(F.col("month").isNotNull()).select(
        F.lit(provider).alias("provider"), F.col("source"), F.lit("None").alias("area"), F.lit("None").alias("to_area"),
        F.lit("None").alias("entity"), F.lit("None").alias("detail"), F.col("field").alias("product"),
        F.col("sheet").alias("flow"), F.lit("None").alias("sector"), F.lit("Monthly").alias("frequency"),
        F.upper(F.date_format("month", "MMMyyyy")).alias("period"), F.coalesce("unit", F.lit("None")).alias("unit"),
        F.lit(True).alias("original"), "value")


def run_stacked_year_load(spark: SparkSession, root: str, fact_table: str, provider: str = "SHEETS",
                          run_ts: dt.datetime = RUN_TS) -> int:
    """Upsert the monthly sheet values into the fact store and publish the new version. Of a
    month listed twice in one sheet, the first row counts."""
    monthly = monthly_values(cells(spark, root), places=True).groupBy(*C.SHEET, "field", "month", "unit").agg(
        F.min_by("value", F.struct("row", "col")).alias("value"))
    facts = monthly_facts(monthly, provider)
    current = sinks.read_current(spark, fact_table)
    target = current if current is not None else read_table(spark, root, "fact_store")
    return sinks.publish(M.merge_upsert(target, facts, list(FACT_KEYS), run_ts), fact_table)
