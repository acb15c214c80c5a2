"""Time expressions: zone conversion with the project's daylight-saving policy, calendar
anchors, month names and period codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def _one_hour() -> Column:
    return F.expr("INTERVAL 1 HOUR")


# English month names, January first; three-letter forms are their first three letters.
MONTH_NAMES = (
    "JANUARY", "FEBRUARY", "MARCH", "APRIL", "MAY", "JUNE",
    "JULY", "AUGUST", "SEPTEMBER", "OCTOBER", "NOVEMBER", "DECEMBER",
)
# Extra month spellings seen in landed files, with their month number.
MONTH_ALIASES = {"JLY": 7}


def _as_column(zone: Column | str) -> Column:
    return F.lit(zone) if isinstance(zone, str) else zone


def local_to_utc(local_ts: Column, zone: Column | str) -> Column:
    """Convert a zone-less local wall-clock time to zone-less UTC.

    Policy for daylight-saving changes:

    * a local time skipped by a forward change converts as the start of its hour, shifted
      forward (New York 2021-03-14 02:30 gives 07:00 UTC);
    * a local time that occurs twice gives null (New York 2021-11-07 01:30).

    Let ``u`` be Spark's plain conversion, which shifts a skipped time forward by the gap and
    resolves a repeated time to its earlier instant. The time was skipped if ``u`` does not
    convert back to it; the start of its hour, shifted forward, is then ``u`` less the minutes
    and seconds past the hour. It is repeated if ``u`` plus one hour also converts back to it.
    Three zone conversions per row; this assumes one-hour changes that start on the hour, which
    holds for the zones the feeds use.
    """
    zone = _as_column(zone)
    utc = F.lit("UTC")
    u = F.convert_timezone(zone, utc, local_ts)
    skipped = F.convert_timezone(utc, zone, u) != local_ts
    repeated = F.convert_timezone(utc, zone, u + _one_hour()) == local_ts
    past_hour = local_ts - hour_floor(local_ts)
    return F.when(local_ts.isNull() | zone.isNull(), F.lit(None).cast("timestamp_ntz")) \
        .when(skipped, u - past_hour) \
        .when(repeated, F.lit(None).cast("timestamp_ntz")) \
        .otherwise(u)


def hour_floor(ts: Column) -> Column:
    """Floor a zone-less timestamp to the hour, keeping it zone-less."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def week_ending_sunday(d: Column) -> Column:
    """The Sunday on or after date ``d``."""
    return F.date_add(d, (F.lit(8) - F.dayofweek(d)) % 7)


def month_from_name(label: Column, aliases: bool = True) -> Column:
    """Month number (1-12) of an English month name, its first three letters or (with
    ``aliases``) an alias spelling, compared after trimming and upper-casing; null otherwise."""
    key = F.upper(F.trim(label))
    spellings = {}
    for number, name in enumerate(MONTH_NAMES, start=1):
        spellings[name] = spellings[name[:3]] = number
    if aliases:
        spellings.update(MONTH_ALIASES)
    pairs = []
    for spelling, number in spellings.items():
        pairs += [F.lit(spelling), F.lit(number)]
    return F.try_element_at(F.create_map(*pairs), key)


def period_code(start: Column, frequency: Column) -> Column:
    """Project period code of a period starting at ``start``: ``2020`` (Annual),
    ``1Q2020`` (Quarterly) or ``JAN2020`` (Monthly)."""
    year = F.year(start).cast("string")
    return (
        F.when(frequency == "Annual", year)
        .when(frequency == "Quarterly", F.concat(F.quarter(start).cast("string"), F.lit("Q"), year))
        .when(frequency == "Monthly", F.upper(F.date_format(start, "MMMyyyy")))
    )


def period_start(code: Column) -> Column:
    """Start date of a project period code (inverse of :func:`period_code`); null if malformed."""
    annual = code.rlike(r"^[0-9]{4}$")
    quarterly = code.rlike(r"^[1-4]Q[0-9]{4}$")
    monthly = code.rlike(r"^[A-Z]{3}[0-9]{4}$")
    month = month_from_name(F.substring(code, 1, 3))
    return (
        F.when(annual, F.make_date(code.cast("int"), F.lit(1), F.lit(1)))
        .when(quarterly, F.make_date(F.substring(code, 3, 4).cast("int"),
                                     F.substring(code, 1, 1).cast("int") * 3 - 2, F.lit(1)))
        .when(monthly & month.isNotNull(), F.make_date(F.substring(code, 4, 4).cast("int"), month, F.lit(1)))
    )


def fiscal_year(d: Column, start_month: int = 4) -> Column:
    """Fiscal year (named by its starting calendar year) of date ``d``; April start by default."""
    return F.year(F.add_months(d, 1 - start_month))


def fiscal_month_start(fiscal_year_col: Column, month: Column, start_month: int = 4) -> Column:
    """Calendar month start of a month number within a fiscal year: January of fiscal 2020 is
    January 2021 when the year starts in April."""
    year = F.when(month >= start_month, fiscal_year_col).otherwise(fiscal_year_col + 1)
    return F.make_date(year, month, F.lit(1))


def slot_start(day: Column, slot: Column, minutes: int = 60, base: int = 1) -> Column:
    """Start of a numbered slot of a day: hour-ending 1-24 (``minutes=60, base=1``), half-hour
    1-48 (``minutes=30``) or a 0-based hour (``base=0``). Hour-ending 24 is 23:00 the same day."""
    offset = (slot - F.lit(base)) * minutes
    return F.timestamp_add("MINUTE", offset, F.to_timestamp_ntz(F.date_format(day, "yyyy-MM-dd")))


def wall_clock(ts: Column) -> Column:
    """Drop the zone but keep the clock reading (session zone is UTC)."""
    return ts.cast("timestamp_ntz")


def from_epoch_days(c: Column) -> Column:
    return F.date_from_unix_date(c.cast("int"))


def from_epoch_seconds(c: Column) -> Column:
    return F.timestamp_seconds(c).cast("timestamp_ntz")


def from_parts(year: Column, month0: Column, day: Column, hour: Column | None = None) -> Column:
    """Timestamp from parts with a 0-based month."""
    return F.try_make_timestamp_ntz(year, month0 + 1, day, hour if hour is not None else F.lit(0), F.lit(0), F.lit(0))


def calendar_anchor(d: Column, anchor: str) -> Column:
    """Monday of the week, the latest Thursday on or before, month start or end, ISO week, or
    hour floor."""
    if anchor == "monday":
        return F.date_trunc("week", d).cast("date")
    if anchor == "thursday":
        return F.date_sub(F.next_day(d, "Thu"), 7)
    if anchor == "month_start":
        return F.trunc(d, "month")
    if anchor == "month_end":
        return F.last_day(d)
    if anchor == "iso_week":
        return F.weekofyear(d)
    if anchor == "hour":
        return hour_floor(d)
    raise ValueError(anchor)


def parse_time(c: Column, formats: list[str], two_digit_year_pivot: int = 69) -> Column:
    """Parse with the first format that fits; a weekday name prefix is stripped first (Spark
    patterns cannot parse it), and two-digit years from ``pivot`` to 99 mean 19xx."""
    text = F.regexp_replace(F.trim(c), r"^(?i)(mon|tue|wed|thu|fri|sat|sun)[a-z]*,?\s+", "")
    parsed = F.coalesce(*[F.try_to_timestamp(text, F.lit(fmt)) for fmt in formats]).cast("timestamp_ntz")
    if all("yy" in f and "yyyy" not in f for f in formats):
        parsed = F.when(F.year(parsed) >= 2000 + two_digit_year_pivot,
                        F.timestamp_add("YEAR", F.lit(-100), parsed)).otherwise(parsed)
    return parsed
