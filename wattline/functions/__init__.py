"""Column expressions used by the operators. All are built-in Spark expressions (no Python UDFs)."""

from wattline.functions.numbers import nan_to_null, parse_number, parse_locale_decimal
from wattline.functions.text import make_code, normalize_text, strip_spaces
from wattline.functions.times import (
    local_to_utc, month_from_name, period_code, period_start, week_ending_sunday,
)

__all__ = [
    "nan_to_null", "parse_number", "parse_locale_decimal",
    "make_code", "normalize_text", "strip_spaces",
    "local_to_utc", "month_from_name", "period_code", "period_start", "week_ending_sunday",
]
