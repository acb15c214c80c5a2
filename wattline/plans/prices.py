"""Oil and gas prices from the fact store and the incoming batch: monthly curves, assessments with the days
on which they hold, and trade valued at them.

A market is a product in an area. Prices are quoted for contracts that deliver over a month, a quarter or
a year; of the quotes of one contract, the newest counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.functions.numbers import nan_to_null
from wattline.functions.times import period_code, period_start
from wattline.operators.intervals import disjoint_versions, version_on
from wattline.plans.commodities import trade_by_partner
from wattline.plans.facts import RUN_TS, batch, stamped, store

MARKET = ["area", "product"]
TOLERANCE = 0.005  # share by which a contract may differ from the average of the shorter ones within it
MONTHS = {"Monthly": 1, "Quarterly": 3, "Annual": 12}

# DuckDB reference SQL.
_CONTRACTS = """
f AS (SELECT coalesce(area, 'None') AS area, coalesce(product, 'None') AS product, provider, period, frequency, value,
             coalesce(date_modified, date_created) AS quoted FROM fact_store WHERE unit = 'USD_BBL'
      UNION ALL SELECT coalesce(area, 'None'), coalesce(product, 'None'), provider, period, frequency, value,
             TIMESTAMP '2025-01-01' FROM fact_batch WHERE unit = 'USD_BBL'),
q AS (SELECT area, product, provider, value, quoted,
        CASE frequency WHEN 'Monthly' THEN 1 WHEN 'Quarterly' THEN 3 WHEN 'Annual' THEN 12 END AS months,
        CASE frequency WHEN 'Monthly' THEN strptime('01' || period, '%d%b%Y')::DATE
          WHEN 'Quarterly' THEN make_date(right(period, 4)::INTEGER, left(period, 1)::INTEGER * 3 - 2, 1)
          WHEN 'Annual' THEN make_date(period::INTEGER, 1, 1) END AS starts
      FROM f WHERE value > 0 AND NOT isnan(value)),
newest AS (SELECT *, max(quoted) OVER (PARTITION BY area, product, starts, months) AS latest FROM q),
contracts AS (SELECT area, product, starts, months, (min(value) + max(value)) / 2 AS price, min(value) < max(value) AS disputed,
                     max(quoted) AS quoted FROM newest WHERE quoted = latest GROUP BY 1, 2, 3, 4)
"""

FUTURES_CURVES_SQL = f"""
WITH {_CONTRACTS},
m AS (SELECT area, product, (starts + to_months(i))::DATE AS month,
        max(price) FILTER (months = 1) AS m1, max(price) FILTER (months = 3) AS m3, max(price) FILTER (months = 12) AS m12,
        bool_or(disputed) AS disputed
      FROM (SELECT *, unnest(range(months)) AS i FROM contracts) GROUP BY 1, 2, 3),
d AS (SELECT *, day(last_day(month)) AS days, date_trunc('quarter', month) AS quarter, year(month) AS y FROM m),
a AS (SELECT *, sum(days) OVER w AS whole, coalesce(sum(days) FILTER (m1 IS NOT NULL) OVER w, 0) AS known,
        coalesce(sum(days * m1) OVER w, 0) AS worth FROM d WINDOW w AS (PARTITION BY area, product, quarter)),
b AS (SELECT *, (m3 * whole - worth) / nullif(whole - known, 0) AS rest,
        m3 IS NOT NULL AND CASE WHEN whole = known THEN abs(worth / whole - m3) > 0.005 * m3 ELSE m3 * whole <= worth END AS off3 FROM a),
c AS (SELECT * EXCLUDE (whole, known, worth, rest), coalesce(m1, CASE WHEN rest > 0 THEN rest ELSE m3 END) AS p3 FROM b),
e AS (SELECT *, sum(days) OVER w AS whole, coalesce(sum(days) FILTER (p3 IS NOT NULL) OVER w, 0) AS known,
        coalesce(sum(days * p3) OVER w, 0) AS worth FROM c WINDOW w AS (PARTITION BY area, product, y)),
g AS (SELECT *, (m12 * whole - worth) / nullif(whole - known, 0) AS rest,
        m12 IS NOT NULL AND CASE WHEN whole = known THEN abs(worth / whole - m12) > 0.005 * m12 ELSE m12 * whole <= worth END AS off12 FROM e)
SELECT area, product, month, coalesce(p3, CASE WHEN rest > 0 THEN rest ELSE m12 END) AS price,
  CASE WHEN m1 IS NOT NULL THEN 'month' WHEN m3 IS NOT NULL THEN 'quarter' ELSE 'year' END AS contract,
  disputed OR off3 OR off12 AS contradictory
FROM g
"""

PRICE_ASSESSMENTS_SQL = f"""
WITH {_CONTRACTS},
m AS (SELECT area, product, (starts + to_months(i))::DATE AS month, starts, months, price, disputed, quoted
      FROM (SELECT *, unnest(range(months)) AS i FROM contracts)),
w AS (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY area, product, month ORDER BY quoted DESC, months, starts DESC) = 1),
i AS (SELECT *, month - to_months((row_number() OVER (PARTITION BY area, product, starts, months ORDER BY month))::INTEGER) AS island FROM w)
SELECT area, product, min(month) AS valid_from, last_day(max(month)) AS valid_to, any_value(price) AS price,
  CASE months WHEN 1 THEN strftime(starts, '%b%Y').upper() WHEN 3 THEN quarter(starts) || 'Q' || year(starts)
    ELSE year(starts)::VARCHAR END AS contract, any_value(quoted) AS quoted_at, any_value(disputed) AS disputed
FROM i GROUP BY area, product, starts, months, island
"""


def newest_contracts(facts: DataFrame) -> DataFrame:
    """One row per market and contract (``starts``, length in ``months``): ``price``, when it was ``quoted`` and whether
    the newest quotes disagree (``disputed``; the price is then halfway between the lowest and the highest). ``facts``
    are stored facts; prices that are missing or not above zero, and malformed periods, are left out."""
    value = nan_to_null(F.col("value"))
    months = F.create_map(*(F.lit(x) for pair in MONTHS.items() for x in pair))
    quotes = facts.na.fill("None", MARKET).where((F.col("unit") == "USD_BBL") & (value > 0)).select(
        *MARKET, period_start(F.col("period")).alias("starts"), F.try_element_at(months, F.col("frequency")).alias("months"),
        value.alias("value"), F.unix_micros(F.coalesce("date_modified", "date_created").cast("timestamp")).alias("at"))
    newest = quotes.where("starts is not null and months is not null").groupBy(*MARKET, "starts", "months").agg(
        F.max(F.struct("at", "value")).alias("high"), F.min(F.struct((-F.col("at")).alias("before"), "value")).alias("low"))
    return newest.select(*MARKET, "starts", "months", ((F.col("high.value") + F.col("low.value")) / 2).alias("price"),
                         (F.col("low.value") < F.col("high.value")).alias("disputed"), F.col("high.at").alias("at"))


def _quotes(spark: SparkSession, root: str) -> DataFrame:
    """Stored facts and the incoming ones, which are newer."""
    columns = [*MARKET, "unit", "frequency", "period", "value", "date_created", "date_modified"]
    return store(spark, root).select(columns).unionByName(stamped(batch(spark, root), RUN_TS).select(columns))


def _spread(curve: DataFrame, known: str, whole: str, within: list[str]) -> tuple[Column, Column]:
    """What the longer contract ``whole`` leaves for the months ``within`` it that have no ``known`` price, and whether the two
    contradict each other."""
    span = Window.partitionBy(*MARKET, *within)
    days = F.sum("days").over(span)
    covered = F.coalesce(F.sum(F.when(F.col(known).isNotNull(), F.col("days"))).over(span), F.lit(0))
    worth = F.coalesce(F.sum(F.col(known) * F.col("days")).over(span), F.lit(0.0))
    price, left = F.col(whole), days - covered
    rest = F.when(left > 0, (price * days - worth) / F.greatest(left, F.lit(1)))
    apart = F.when(left == 0, F.abs(worth / days - price) > TOLERANCE * price).otherwise(rest <= 0)
    return F.coalesce(F.col(known), F.when(rest > 0, rest).otherwise(price)), price.isNotNull() & apart


def monthly_curve(contracts: DataFrame) -> DataFrame:
    """One price per market and month, the shortest contract first. A month without its own contract takes what the
    quarter's price leaves after the months that have one, weighted by days, and then likewise the year's; so the
    months of a contract average to its price. ``contradictory`` marks months for which that can't hold: nothing or less is
    left, or all months are known and average to another price; or whose quotes are disputed."""
    by_year = contracts.withColumn("year", F.year("starts")).repartition(*MARKET, "year")
    months = by_year.withColumn("month", F.explode(F.transform(F.sequence(F.lit(0), F.col("months") - 1), lambda i: F.add_months("starts", i))))
    length = lambda n: F.max(F.when(F.col("months") == n, F.col("price")))
    curve = months.groupBy(*MARKET, "year", F.quarter("month").alias("quarter"), "month").agg(
        length(1).alias("own"), length(3).alias("of_quarter"), length(12).alias("of_year"), F.bool_or("disputed").alias("disputed"))
    curve = curve.withColumn("days", F.day(F.last_day("month")))
    filled, apart = _spread(curve, "own", "of_quarter", ["year", "quarter"])
    curve = curve.withColumns({"filled": filled, "apart": apart})
    price, off = _spread(curve, "filled", "of_year", ["year"])
    contract = F.when(F.col("own").isNotNull(), "month").when(F.col("of_quarter").isNotNull(), "quarter").otherwise("year")
    return curve.select(*MARKET, "month", price.alias("price"), contract.alias("contract"), (F.col("disputed") | F.col("apart") | off).alias("contradictory"))


def futures_curves(spark: SparkSession, root: str) -> DataFrame:
    """Monthly price curve of every market, from contracts for months, quarters and years."""
    return monthly_curve(newest_contracts(_quotes(spark, root)))


def assessments(contracts: DataFrame) -> DataFrame:
    """Contracts as assessments that hold on the days from ``valid_from`` up to, not including, ``ends``: on each day the newest
    quote of those that cover it; of equally new ones, the shortest and then latest contract."""
    ranked = contracts.withColumns({"valid_from": F.col("starts"), "ends": F.add_months("starts", F.col("months")),
                                    "shortness": -F.col("months"), "day": F.unix_date("starts")})
    return disjoint_versions(ranked, MARKET, "valid_from", "ends", ["at", "shortness", "day"]).drop("shortness", "day")


def price_assessments(spark: SparkSession, root: str) -> DataFrame:
    """The price of every market on any day: disjoint periods, both ends inclusive, with the contract quoted and when."""
    frequency = F.when(F.col("months") == 1, "Monthly").when(F.col("months") == 3, "Quarterly").otherwise("Annual")
    return assessments(newest_contracts(_quotes(spark, root))).select(
        *MARKET, "valid_from", F.date_sub("ends", 1).alias("valid_to"), "price", period_code(F.col("starts"), frequency).alias("contract"),
        F.timestamp_micros("at").cast("timestamp_ntz").alias("quoted_at"), "disputed")


def trade_at_prices(trade: DataFrame, assessed: DataFrame) -> DataFrame:
    """Trade in thousand barrels a day (see ``trade_by_partner``) with the ``price`` that holds on the first day of its period, and its
    worth in million dollars a day. Both are null where no price holds."""
    priced = version_on(trade.where("kbd is not null"), assessed.select(*MARKET, "valid_from", "ends", "price"), MARKET, F.col("period_start"), "valid_from", "ends")
    return priced.select("provider", "source", "area", "partner", "flow", "product", "frequency", "period", "kbd", "price",
                         (F.col("kbd") * F.col("price") / 1000).alias("musd_per_day"))


def trade_value(spark: SparkSession, root: str) -> DataFrame:
    """Oil imports and exports valued at the price that held when their period began."""
    return trade_at_prices(trade_by_partner(store(spark, root)), assessments(newest_contracts(_quotes(spark, root))))
