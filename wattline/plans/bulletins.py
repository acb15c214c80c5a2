"""Jobs over stacked monthly bulletin sheets: national production reports normalised to
thousand barrels a day, and supply/demand balance lines per product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.numbers import to_kbd
from wattline.functions.times import period_code
from wattline.operators.lookup import agreed_units, computed_once, tag_texts
from wattline.operators import cells as C
from wattline.plans.sheets import cells, monthly_values
from wattline.sources.tables import read_table

# Flow codes that count as supply and as demand in a balance.
SUPPLY_FLOWS = ("INDPROD", "IMPORTS")
DEMAND_FLOWS = ("DEMAND", "EXPORTS", "REFINOBS")


REFINED_PRODUCTS = ("OIL", "GASOLINE", "GASDIES", "JETKERO", "RESFUEL")


def standard_units(monthly: DataFrame, unit_factors: DataFrame) -> DataFrame:
    """Monthly values with the sheet unit resolved (case-insensitive label lookup) and scaled to
    its standard unit; volumes per month (KBBL) become thousand barrels a day (KBD). Rows with an
    unknown unit are dropped."""
    lk = agreed_units(unit_factors).select("label_key", F.col("unit").alias("std"), "factor")
    j = monthly.join(computed_once(lk), F.lower(F.trim("unit")) == F.col("label_key"))
    scaled = F.col("value") * F.col("factor")
    return j.select("source", "sheet", "field", "month",
                    F.when(F.col("std") == "KBBL", F.lit("KBD")).otherwise(F.col("std")).alias("unit"),
                    F.when(F.col("std") == "KBBL", to_kbd(scaled * 1000, F.col("month"))).otherwise(scaled).alias("value"))


def period_totals(monthly: DataFrame) -> DataFrame:
    """Monthly, quarterly and annual figures. Rates (KBD) aggregate as day-weighted means and
    quantities as sums; a quarter or year is emitted only when all its months are present.

    Each month is paired with its quarter and its year and both are aggregated in one pass (one
    shuffle instead of one per period length)."""
    days = F.dayofmonth(F.last_day("month"))
    rate = F.col("unit") == "KBD"
    m = monthly.withColumn("days", days)
    out = m.select("source", "sheet", "field", "unit", F.lit("Monthly").alias("frequency"),
                   period_code(F.col("month"), F.lit("Monthly")).alias("period"), "value")
    spans = F.array(
        F.struct(F.lit("Quarterly").alias("frequency"), F.trunc("month", "quarter").alias("start"), F.lit(3).alias("months")),
        F.struct(F.lit("Annual").alias("frequency"), F.trunc("month", "year").alias("start"), F.lit(12).alias("months")))
    paired = m.select("source", "sheet", "field", "unit", "month", "value", "days", F.explode(spans).alias("p")) \
        .select("source", "sheet", "field", "unit", "month", "value", "days", "p.*")
    g = paired.groupBy("source", "sheet", "field", "unit", "frequency", "start", "months").agg(
        F.count_distinct("month").alias("n"),
        F.sum(F.col("value") * F.col("days")).alias("vd"), F.sum("days").alias("d"), F.sum("value").alias("s"),
        F.count("value").alias("nv"))
    g = g.where((F.col("n") == F.col("months")) & (F.col("nv") == F.col("months")))
    return out.unionByName(g.select("source", "sheet", "field", "unit", "frequency",
                                    period_code(F.col("start"), F.col("frequency")).alias("period"),
                                    F.when(rate, F.bround(F.col("vd") / F.col("d"), 3)).otherwise(F.col("s")).alias("value")))


def field_labels(sheet_cells: DataFrame) -> DataFrame:
    """Distinct column names of the sheets' header rows: a superset of the fields of the monthly
    values, read from the header cells alone so that tagging does not recompute the values."""
    return C.header_cells(sheet_cells).where((F.col("col") >= 1) & F.col("name").isNotNull()) \
        .select(F.col("name").alias("field")).distinct()


def sheets_with_flow(sheet_cells: DataFrame, vocabulary: DataFrame, flow: str) -> DataFrame:
    """Names of the sheets that report ``flow``, by the words of their name."""
    names = tag_texts(sheet_cells.select("sheet").distinct(), "sheet", vocabulary, ["flow"], default="None")
    return names.where(F.col("flow") == flow).select("sheet")


def report_production(spark: SparkSession, root: str) -> DataFrame:
    """Production reported in the production sheets of monthly bulletins: each field's series in standard units (kb/d for
    oil volumes), tagged with a product code, as monthly, quarterly and annual figures."""
    c = cells(spark, root)
    monthly = standard_units(monthly_values(c), read_table(spark, root, "unit_factors"))
    vocabulary = read_table(spark, root, "term_vocabulary")
    totals = period_totals(monthly.join(computed_once(sheets_with_flow(c, vocabulary, "INDPROD")), "sheet", "left_semi"))
    tags = tag_texts(field_labels(c), "field", vocabulary, ["product"], default="None")
    return totals.join(computed_once(tags), "field") \
        .select("source", "sheet", "field", "product", "frequency", "period", "unit", "value")


def balance_lines(spark: SparkSession, root: str) -> DataFrame:
    """Monthly bulletin values with the flow that their sheet's name tells and the product that their column's does."""
    vocab = read_table(spark, root, "term_vocabulary")
    c = cells(spark, root)
    monthly = standard_units(monthly_values(c), read_table(spark, root, "unit_factors"))
    sheets = tag_texts(c.select("sheet").distinct(), "sheet", vocab, ["flow"], default="None")
    fields = tag_texts(field_labels(c), "field", vocab, ["product"], default="None")
    return monthly.join(computed_once(sheets), "sheet").join(computed_once(fields), "field")


def product_balances(spark: SparkSession, root: str) -> DataFrame:
    """Supply and demand lines per product, area and month. The flow decides the side of the balance; sheets that name none are
    listed by :func:`balance_rejects`. Bulletins cover their publisher's whole area and don't name it, so ``area`` is ``None``."""
    flow = F.col("flow")
    side = F.when(flow.isin(list(SUPPLY_FLOWS)), "supply").when(flow.isin(list(DEMAND_FLOWS)), "demand").when(flow == "STOCKS", "stocks")
    return balance_lines(spark, root).where(side.isNotNull()).select(
        "product", side.alias("demand_supply"), "flow", F.col("field").alias("category"), F.col("sheet").alias("subcategory"),
        F.lit("None").alias("area"), "source", F.col("month").alias("date"), "unit", "value")


def balance_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Sheets whose name tells no flow, with how many values they hold."""
    return balance_lines(spark, root).where(F.col("flow") == "None").groupBy("source", "sheet").agg(F.count("*").alias("rows"))


def _tagged_values(spark: SparkSession, root: str) -> DataFrame:
    """Monthly bulletin values with the year block they sit in, their product code (vocabulary
    tagging of the cleaned column label) and their resolved standard unit (null when unknown)."""
    from wattline.functions.text import clean_label
    from wattline.plans.sheets import blocks

    c = cells(spark, root)
    monthly = monthly_values(c).withColumn("label", clean_label(F.col("field")))
    b = blocks(c).select("source", "sheet", "block", F.col("year").alias("block_year"), "first_row", "last_row")
    # Grouping after tagging makes the product an aggregate output, so the optimizer cannot copy
    # a null test on the tag (a scan of the whole vocabulary) across the join onto every value.
    labels = field_labels(c).select(clean_label(F.col("field")).alias("label")).distinct()
    fields = tag_texts(labels, "label", read_table(spark, root, "term_vocabulary"), ["product"]) \
        .groupBy("label").agg(F.max("product").alias("product"))
    units = agreed_units(read_table(spark, root, "unit_factors")).select("label_key", F.col("unit").alias("std_unit"), "factor")
    j = monthly.join(computed_once(fields), "label", "left") \
        .join(computed_once(units), F.lower(F.trim("unit")) == F.col("label_key"), "left")
    # Each value goes to the block of its year (an equi-join on the year, so a value never meets
    # the other blocks of its sheet). Values of sheets without blocks keep a null block; values
    # of sheets with blocks but none of their year drop out.
    with_block = j.join(b, (j["source"] == b["source"]) & (j["sheet"] == b["sheet"]) &
                        (F.year(j["month"]) == b["block_year"]), "left") \
        .select(j["*"], *[b[c] for c in b.columns if c not in ("source", "sheet")])
    blocked = b.select("source", "sheet").distinct().withColumn("_blocked", F.lit(True))
    return with_block.join(blocked, ["source", "sheet"], "left") \
        .where(F.col("block").isNotNull() | F.col("_blocked").isNull()).drop("_blocked")


def refinery_output(spark: SparkSession, root: str) -> DataFrame:
    """Output rows of multi-table bulletin sheets: each year block is one table; rows whose
    column label maps to a refined product, on a production sheet of known unit, go on (see
    :func:`refinery_rejects` for unmapped labels). Values are in the unit shown."""
    made = sheets_with_flow(cells(spark, root), read_table(spark, root, "term_vocabulary"), "INDPROD")
    rows = _tagged_values(spark, root).join(computed_once(made), "sheet", "left_semi")
    ok = rows.where(F.col("product").isin(list(REFINED_PRODUCTS)) & F.col("std_unit").isNotNull())
    return ok.groupBy("source", "sheet", "block", "field", "product", "month", "std_unit").agg(
        F.sum(F.col("value") * F.col("factor")).alias("value")).withColumnRenamed("std_unit", "unit")


def refinery_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The reject list: (lookup, label, rows) for column labels without a product and sheet
    units without a standard unit."""
    rows = _tagged_values(spark, root)
    products = rows.where(F.col("product").isNull()).groupBy(F.lit("product").alias("lookup"), F.col("field").alias("label")) \
        .agg(F.count(F.lit(1)).alias("rows"))
    units = rows.where(F.col("std_unit").isNull()).groupBy(F.lit("unit").alias("lookup"), F.col("unit").alias("label")) \
        .agg(F.count(F.lit(1)).alias("rows"))
    return products.unionByName(units)


def fiscal_year_tables(spark: SparkSession, root: str, start_month: int = 4) -> DataFrame:
    """April-March fiscal-year figures per sheet and field from the monthly bulletin values:
    quantities summed and rates (kb/d) averaged by days, for fiscal years with all twelve months
    present; ``period`` is the fiscal year's start month code (``APR2023``)."""
    from wattline.functions.times import fiscal_year

    monthly = standard_units(monthly_values(cells(spark, root)), read_table(spark, root, "unit_factors"))
    fy = fiscal_year(F.col("month"), start_month)
    days = F.dayofmonth(F.last_day("month"))
    g = monthly.groupBy("source", "sheet", "field", "unit", fy.alias("fiscal_year")).agg(
        F.count_distinct("month").alias("months"), F.count("value").alias("values"),
        F.sum(F.col("value") * days).alias("vd"), F.sum(days).alias("d"), F.sum("value").alias("total"))
    full = g.where((F.col("months") == 12) & (F.col("values") == 12))
    value = F.when(F.col("unit") == "KBD", F.bround(F.col("vd") / F.col("d"), 3)).otherwise(F.col("total"))
    start = F.make_date(F.col("fiscal_year"), F.lit(start_month), F.lit(1))
    return full.select("source", "sheet", "field", "unit", "fiscal_year",
                       period_code(start, F.lit("Monthly")).alias("period"), value.alias("value"))
