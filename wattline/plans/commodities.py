"""Commodity reports from the fact store: named facts, spliced oil stocks, trade by partner and gas
balances. All of them scan the store once; names come from small lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.functions.numbers import nan_to_null
from wattline.functions.times import period_start
from wattline.operators.lookup import broadcast_if_small, with_first_rule
from wattline.operators.relational import attributed_sum
from wattline.operators.reshape import pivot_series
from wattline.plans.facts import KEYS, OIL_PRODUCTS, batch, store
from wattline.sources.tables import read_table

LOOKUP_ROWS = 100_000
SERIES = ["provider", "source", "area", "entity", "detail", "product", "sector", "unit"]

# DuckDB reference SQL.
LABELLED_FACTS_SQL = f"""
WITH v AS (SELECT dimension, code, arg_min(long_name, ordinal) AS name FROM term_vocabulary GROUP BY 1, 2)
SELECT {", ".join(f"s.{k}" for k in KEYS)}, s.value, a.long_name AS area_name, t.long_name AS to_area_name,
       p.name AS product_name, f.name AS flow_name, x.name AS sector_name,
       CASE WHEN regexp_full_match(s.period, '[0-9]{{4}}') THEN strptime(s.period || '0101', '%Y%m%d')::DATE
            WHEN regexp_full_match(s.period, '[1-4]Q[0-9]{{4}}')
              THEN make_date(right(s.period, 4)::INTEGER, left(s.period, 1)::INTEGER * 3 - 2, 1)
            WHEN regexp_full_match(s.period, '(JAN|FEB|MAR|APR|MAY|JUN|JUL|AUG|SEP|OCT|NOV|DEC)[0-9]{{4}}')
              THEN strptime('01' || s.period, '%d%b%Y')::DATE END AS period_start
FROM fact_store s
LEFT JOIN areas a ON a.code = s.area LEFT JOIN areas t ON t.code = s.to_area
LEFT JOIN v p ON p.dimension = 'product' AND p.code = s.product
LEFT JOIN v f ON f.dimension = 'flow' AND f.code = s.flow
LEFT JOIN v x ON x.dimension = 'sector' AND x.code = s.sector
"""


def with_names(facts: DataFrame, areas: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``facts`` with the names of their areas, product, flow and sector, and ``period_start``. Codes
    without a member have a null name; of members that share a code, the first by ordinal counts."""
    names = areas.groupBy("code").agg(F.min("long_name").alias("name"))
    terms = vocabulary.groupBy("dimension", "code").agg(F.min_by("long_name", "ordinal").alias("name"))
    for column in ("area", "to_area", "product", "flow", "sector"):
        lookup = names if column.endswith("area") else terms.where(F.col("dimension") == column)
        lookup = lookup.select(F.col("code").alias(column), F.col("name").alias(f"{column}_name"))
        facts = facts.join(broadcast_if_small(lookup, LOOKUP_ROWS), column, "left")
    return facts.withColumn("period_start", period_start(F.col("period")))


def labelled_facts(spark: SparkSession, root: str) -> DataFrame:
    """Every stored fact with the names behind its codes and a date that sorts."""
    named = with_names(store(spark, root), read_table(spark, root, "areas"), read_table(spark, root, "term_vocabulary"))
    return named.select(*KEYS, "value", "area_name", "to_area_name", "product_name", "flow_name", "sector_name", "period_start")


def spliced_stocks(history: DataFrame, fresh: DataFrame) -> DataFrame:
    """Month-end oil stocks per series: the stored history up to the first month that the fresh figures
    give, then these. ``value`` is null and ``conflicting`` true where one month has several figures;
    ``change`` is the difference to the calendar month before, null if that has none."""
    def monthly(facts: DataFrame, origin: str) -> DataFrame:
        kept = facts.na.fill("None", SERIES).where(
            (F.col("flow") == "STOCKS") & (F.col("frequency") == "Monthly") & F.col("unit").isin("KBBL", "KT")
            & F.col("product").isin(list(OIL_PRODUCTS)))
        value = nan_to_null(F.col("value"))
        return kept.groupBy(*SERIES, period_start(F.col("period")).alias("month")).agg(
            F.when(F.min(value) == F.max(value), F.min(value)).alias("value"),
            F.coalesce(F.min(value) < F.max(value), F.lit(False)).alias("conflicting")) \
            .where("month is not null").withColumn("origin", F.lit(origin))

    new = monthly(fresh, "fresh")
    starts = new.groupBy(*SERIES).agg(F.min("month").alias("_start"))
    old = monthly(history, "history").join(starts, SERIES, "left").where("_start is null or month < _start").drop("_start")
    stocks = old.unionByName(new)
    before = stocks.select(*SERIES, F.add_months("month", 1).alias("month"), F.col("value").alias("_before"))
    return stocks.join(before, [*SERIES, "month"], "left").select(
        *SERIES, "month", "value", (F.col("value") - F.col("_before")).alias("change"), "conflicting", "origin")


def stock_reports(spark: SparkSession, root: str) -> DataFrame:
    """Oil stocks with the incoming batch spliced onto the stored history."""
    return spliced_stocks(store(spark, root), batch(spark, root))


def _days(start: Column, frequency: Column) -> Column:
    months = F.when(frequency == "Monthly", 1).when(frequency == "Quarterly", 3).when(frequency == "Annual", 12)
    return F.datediff(F.add_months(start, months), start)


def trade_by_partner(facts: DataFrame) -> DataFrame:
    """Oil imports and exports per area, partner, product and period: ``kt`` is the sum of tonnages, ``kbd``
    of the volumes in thousand barrels a day, with those in thousand barrels spread over the days of their
    period. Different feeds are never added up."""
    value, unit = nan_to_null(F.col("value")), F.col("unit")
    start = period_start(F.col("period"))
    trade = facts.where(F.col("flow").isin("IMPORTS", "EXPORTS") & unit.isin("KT", "KBD", "KBBL") & value.isNotNull()
                        & F.col("product").isin(list(OIL_PRODUCTS)))
    by_day = F.when(unit == "KBD", value).when(unit == "KBBL", value / _days(start, F.col("frequency")))
    return trade.groupBy("provider", "source", "area", F.col("to_area").alias("partner"), "flow", "product", "frequency", "period",
                         start.alias("period_start")).agg(F.sum(F.when(unit == "KT", value)).alias("kt"), F.sum(by_day).alias("kbd"))


def customs_trade(spark: SparkSession, root: str) -> DataFrame:
    """Trade in oil and its products by partner, in kilotonnes and barrels a day."""
    return trade_by_partner(store(spark, root))


def gas_lines(facts: DataFrame) -> DataFrame:
    """Natural gas in billion cubic feet, one row per feed, area and period: each flow in a column of its
    own, and ``unexplained``, what is left of production and net imports after demand (null unless production
    and demand are known). Facts of sectors are summed; closing stocks stand beside the balance."""
    value = nan_to_null(F.col("value"))
    gas = facts.where((F.col("product") == "GAS") & (F.col("unit") == "BCF") & value.isNotNull())
    flows = {"production": "INDPROD", "imports": "IMPORTS", "exports": "EXPORTS", "demand": "DEMAND", "stocks": "STOCKS"}
    lines = gas.where(F.col("flow").isin(list(flows.values()))).groupBy(
        "provider", "source", "area", "frequency", "period", period_start(F.col("period")).alias("period_start")).agg(
        *[F.sum(F.when(F.col("flow") == code, value)).alias(name) for name, code in flows.items()])
    net = F.coalesce("imports", F.lit(0.0)) - F.coalesce("exports", F.lit(0.0))
    return lines.withColumn("unexplained", F.col("production") + net - F.col("demand"))


def gas_balance(spark: SparkSession, root: str) -> DataFrame:
    """Gas supply, trade, demand and stocks per area and period."""
    return gas_lines(store(spark, root))


OIL_FLOWS = {"INDPROD": "production", "IMPORTS": "imports", "EXPORTS": "exports", "DEMAND": "demand", "REFINOBS": "refinery_intake"}

ALIGNED_OIL_FLOWS_SQL = f"""
WITH f AS (SELECT provider, source, area, strptime('01' || period, '%d%b%Y')::DATE AS month, flow, value FROM fact_store
           WHERE product = 'CRUDE' AND unit = 'KBD' AND frequency = 'Monthly' AND NOT isnan(value) AND flow IN ({", ".join(f"'{x}'" for x in OIL_FLOWS)})),
g AS (SELECT provider, source, area, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM f GROUP BY 1, 2, 3)
SELECT g.*, {", ".join(f"sum(value) FILTER (flow = '{code}') AS {name}" for code, name in OIL_FLOWS.items())}
FROM g LEFT JOIN f USING (provider, source, area, month) GROUP BY ALL
"""


def aligned_flows(facts: DataFrame, flows: dict = OIL_FLOWS) -> DataFrame:
    """Monthly crude oil flows of each feed and area side by side, in thousand barrels a day: one column for each of ``flows`` (code
    to name). One aggregation aligns them all. Every month from the first to the last is there; what isn't known is null."""
    keys = ["provider", "source", "area"]
    value = nan_to_null(F.col("value"))
    known = facts.where((F.col("product") == "CRUDE") & (F.col("unit") == "KBD") & (F.col("frequency") == "Monthly") & value.isNotNull()
                        & F.col("flow").isin(list(flows))).select(*keys, period_start(F.col("period")).alias("month"), "flow", value.alias("value"))
    wide = pivot_series(known.where("month is not null"), [*keys, "month"], "flow", list(flows), "value").withColumnsRenamed(flows)
    until = F.lead("month").over(Window.partitionBy(*keys).orderBy("month"))
    # each row also stands for the empty months up to the next one
    months = F.sequence("month", F.coalesce(F.add_months(until, -1), "month"), F.expr("interval 1 month"))
    spread = wide.withColumn("_all", months).select("*", F.posexplode("_all").alias("_i", "_month"))
    return spread.select(*keys, F.col("_month").alias("month"), *(F.when(F.col("_i") == 0, F.col(name)).alias(name) for name in flows.values()))


def aligned_oil_flows(spark: SparkSession, root: str) -> DataFrame:
    """Crude oil production, trade, demand and refinery intake side by side."""
    return aligned_flows(store(spark, root))


# Who receives seaborne oil. The first rule that matches decides; None matches everything. Neighbours that trade overland are excluded,
# and so is the partner that stands for all others.
SEABORNE_RULES = [
    (1, None, "WORLD", False, "total"), (1, "WORLD", None, False, "total"),
    *((2, a, b, False, "overland") for x, y in (("USA", "MEX"), ("FRA", "DEU"), ("DEU", "DNK"), ("CHN", "IND")) for a, b in ((x, y), (y, x))),
    *((3, None, partner, True, "Atlantic") for partner in ("BRA", "CIV", "DEU", "DNK", "FRA", "GBR", "MEX", "NOR", "USA")),
    *((3, None, partner, True, "Pacific and Indian Ocean") for partner in ("AUS", "CHL", "CHN", "IND", "JPN", "KOR", "NZL", "OMN", "THA")),
    (4, None, "None", True, "Unknown"), (5, None, None, True, "Other"),
]
RULE_COLUMNS = "priority int, area string, partner string, include boolean, market string"

SEABORNE_EXPORTS_SQL = f"""
WITH rules(priority, r_area, r_partner, include, market) AS (VALUES
  {", ".join("(" + ", ".join("NULL" if v is None else repr(v) for v in rule) + ")" for rule in SEABORNE_RULES)}),
t AS (SELECT *, row_number() OVER () AS id, CASE frequency WHEN 'Monthly' THEN strptime('01' || period, '%d%b%Y')::DATE
        WHEN 'Quarterly' THEN make_date(right(period, 4)::INTEGER, left(period, 1)::INTEGER * 3 - 2, 1) ELSE make_date(period::INTEGER, 1, 1) END AS d
      FROM fact_store WHERE flow = 'EXPORTS' AND unit IN ('KBD', 'KBBL') AND value IS NOT NULL AND NOT isnan(value)
        AND product IN ({", ".join(f"'{p}'" for p in OIL_PRODUCTS)})),
x AS (SELECT *, CASE unit WHEN 'KBD' THEN value ELSE value / date_diff('day', d, (d + to_months(CASE frequency WHEN 'Monthly' THEN 1
        WHEN 'Quarterly' THEN 3 ELSE 12 END))::DATE) END AS kbd FROM t),
m AS (SELECT x.*, r.include, r.market FROM x JOIN rules r ON (r_area IS NULL OR r_area = area) AND (r_partner IS NULL OR r_partner = to_area)
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY priority) = 1)
SELECT provider, source, area, market, product, frequency, period, sum(kbd) AS kbd FROM m WHERE include GROUP BY ALL
"""


def attributed_exports(trade: DataFrame, rules: DataFrame) -> DataFrame:
    """Exports in thousand barrels a day (see :func:`trade_by_partner`) summed per ``market``. Each row goes where the first matching rule
    puts it, or nowhere, so none counts twice."""
    exports = trade.where((F.col("flow") == "EXPORTS") & F.col("kbd").isNotNull())
    return attributed_sum(with_first_rule(exports, rules, ["area", "partner"]),
                          ["provider", "source", "area", "market", "product", "frequency", "period"], "kbd", F.col("include"))


def seaborne_exports(spark: SparkSession, root: str) -> DataFrame:
    """Seaborne oil exports of every area by the market that receives them."""
    return attributed_exports(trade_by_partner(store(spark, root)), spark.createDataFrame(SEABORNE_RULES, RULE_COLUMNS))
