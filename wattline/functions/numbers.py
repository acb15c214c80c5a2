"""Number parsing for landed text and NaN handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain signed decimal: digits with an optional fraction, or a bare fraction. No exponent,
# no type suffix (Spark's cast would read '12D' as 12.0), no letters.
_PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def nan_to_null(c: Column) -> Column:
    """NaN means missing in the landed data; Spark treats it as a value (NaN > 0 holds)."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def parse_number(c: Column) -> Column:
    """Parse bulletin text as a double.

    Ordinary and non-breaking spaces are trimmed; a comma followed by exactly three digits is a
    thousands separator; ``.`` is the decimal point. Anything that is not then a plain signed
    decimal (``-``, ``n/a``, ``12D``, empty) gives null.
    """
    text = F.regexp_replace(c, r"^[\s\u00a0]+|[\s\u00a0]+$", "")
    text = F.regexp_replace(text, r",(?=[0-9]{3}(?![0-9]))", "")
    return F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast("double"))


def parse_locale_decimal(c: Column) -> Column:
    """Parse a number written with a decimal comma or point (``2864,4`` or ``2864.4``).

    ``-`` and anything else that is not a plain signed decimal give null.
    """
    text = F.translate(F.trim(c), ",", ".")
    return F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast("double"))


# Barrels in one cubic metre.
BARRELS_PER_CUBIC_METRE = 6.289811
# Multipliers of scale words in macro tables; a missing word means units.
SCALE_WORDS = {"Billions": 1e9, "Millions": 1e6, "Thousands": 1e3, "Units": 1.0}


def extract_number(c: Column, percent: bool = False) -> Column:
    """First number in the text (``12%`` with ``percent`` gives 0.12); null if there is none."""
    n = F.regexp_extract(c, r"(-?[0-9]+(?:\.[0-9]+)?)", 1)
    value = F.when(n != "", n.try_cast("double"))
    if percent:
        value = F.when(c.rlike(r"%"), value / 100).otherwise(value)
    return value


def split_quote(c: Column) -> Column:
    """A price with a trailing ``A`` (ask) or ``B`` (bid): struct(price, side)."""
    m = F.regexp_extract(c, r"^\s*(-?[0-9]+(?:\.[0-9]+)?)\s*([AB]?)\s*$", 1)
    side = F.regexp_extract(c, r"^\s*(-?[0-9]+(?:\.[0-9]+)?)\s*([AB]?)\s*$", 2)
    return F.struct(F.when(m != "", m.try_cast("double")).alias("price"),
                    F.when(side == "A", "Ask").when(side == "B", "Bid").alias("side"))


def to_kbd(volume: Column, period_start: Column, unit: str = "bbl", digits: int = 3) -> Column:
    """Monthly volume to thousand barrels a day: bbl / 1000 / days in the month, rounded half to
    even. ``unit='m3'`` converts cubic metres to barrels first."""
    bbl = volume * BARRELS_PER_CUBIC_METRE if unit == "m3" else volume
    return F.bround(bbl / 1000 / F.dayofmonth(F.last_day(period_start)), digits)


def rescale(c: Column, factor: float, digits: int | None = None) -> Column:
    """Multiply by a unit factor (kg to kt is 1e-6, GWh/day to MW is 1000/24), optionally rounded."""
    v = c * F.lit(factor)
    return F.bround(v, digits) if digits is not None else v


def apply_scale(value: Column, word: Column) -> Column:
    """Multiply by the scale word (Billions, Millions, Thousands, Units); null means units."""
    m = F.create_map(*[F.lit(x) for kv in SCALE_WORDS.items() for x in kv])
    return value * F.coalesce(F.try_element_at(m, word), F.lit(1.0))
