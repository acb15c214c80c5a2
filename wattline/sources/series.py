"""JSON-lines bulk series feeds: one JSON object per line with a list of [period, value] pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fields read from each line; extra fields are ignored. Pair elements are read as text, so a
# number keeps its written form and a marker such as '--' survives until typed.
SERIES_LINE = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("units", T.StringType()),
    T.StructField("f", T.StringType()),
    T.StructField("geography", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("data", T.ArrayType(T.ArrayType(T.StringType()))),
])

_JSON_NUMBER = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def parse_lines(feed: DataFrame, body: str = "body") -> DataFrame:
    """The feed with its JSON fields as columns (``line_no`` and the other feed columns kept)."""
    rest = [c for c in feed.columns if c != body]
    parsed = feed.select(*rest, F.from_json(F.col(body), SERIES_LINE).alias("_j"))
    return parsed.select(*rest, "_j.*")


def json_number(c: Column) -> Column:
    """A JSON number's text as double; null, markers such as '--' and other text give null."""
    return F.when(c.rlike(_JSON_NUMBER), c.try_cast("double"))


def split_geography(geography: Column) -> tuple[Column, Column]:
    """(area, entity): a US state ``USA-xx`` is area ``USA`` with entity ``xx``; otherwise the
    geography is the area and the entity is ``None`` (not applicable)."""
    state = geography.startswith("USA-")
    return (F.when(state, F.lit("USA")).otherwise(geography),
            F.when(state, F.expr("substr(geography, 5)")).otherwise(F.lit("None")))


def series_points(lines: DataFrame) -> DataFrame:
    """One row per [period, value] pair of each parsed line that has a data list; ``pos`` is the
    0-based position of the pair. Repeated pairs and repeated series ids are all kept."""
    area, entity = split_geography(F.col("geography"))
    exploded = lines.where(F.col("data").isNotNull()).select(
        "line_no", "series_id", "units", "f", area.alias("area"), entity.alias("entity"),
        F.posexplode("data").alias("pos", "_pair"))
    return exploded.select(
        "line_no", F.col("pos").cast("int").alias("pos"), "series_id", "units", "f", "area", "entity",
        F.try_element_at("_pair", F.lit(1)).alias("period"),
        json_number(F.try_element_at("_pair", F.lit(2))).alias("value"))


def series_period(period: Column) -> tuple[Column, Column, Column]:
    """(frequency, period code, period start) of a feed period: ``2020`` is Annual ``2020``,
    ``2020Q1`` is Quarterly ``1Q2020`` and ``202001`` is Monthly ``JAN2020``; anything else is null."""
    annual = period.rlike(r"^[0-9]{4}$")
    quarterly = period.rlike(r"^[0-9]{4}Q[1-4]$")
    monthly = period.rlike(r"^[0-9]{4}(0[1-9]|1[0-2])$")
    year = F.substring(period, 1, 4)
    q = F.substring(period, 6, 1)
    m = F.substring(period, 5, 2)
    start = (F.when(annual, F.make_date(year.cast("int"), F.lit(1), F.lit(1)))
             .when(quarterly, F.make_date(year.cast("int"), q.cast("int") * 3 - 2, F.lit(1)))
             .when(monthly, F.make_date(year.cast("int"), m.cast("int"), F.lit(1))))
    frequency = F.when(annual, "Annual").when(quarterly, "Quarterly").when(monthly, "Monthly")
    code = (F.when(annual, year).when(quarterly, F.concat(q, F.lit("Q"), year))
            .when(monthly, F.concat(F.upper(F.date_format(start, "MMM")), year)))
    return frequency, code, start
