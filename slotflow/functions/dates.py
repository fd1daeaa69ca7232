"""Date parsing, calendar attributes and quarter-hour indexing.

A *quarter* is a quarter-hour index counted from 1970-01-01 00:00 UTC. Consecutive quarter hours
differ by 1 even across midnight, so runs and gaps are measured in this unit.
"""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    concat_ws,
    date_from_unix_date,
    get,
    lit,
    pmod,
    regexp_extract,
    substring_index,
    timestamp_micros,
    translate,
    unix_date,
    unix_micros,
    weekday,
    when,
)

from slotflow.schema import DATE, SLOT_MINUTES, SLOTS_PER_DAY

# Source files format dates as d/M/yyyy, with or without leading zeros.
_DMY_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
_ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

_DAY_NAMES = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]
_QUARTER_HOUR_MICROS = SLOT_MINUTES * 60 * 1_000_000


def parse_day(text: Column) -> Column:
    """Parse a ``d/M/yyyy`` date in the years 1 to 9999, returning null for any other input.

    Uses a cast because ``to_date`` handles edge cases differently depending on the session's
    parser policy and time zone.
    """
    day = substring_index(text, "/", 1)
    year = substring_index(text, "/", -1)
    month = substring_index(substring_index(text, "/", 2), "/", -1)
    date = concat_ws("-", year, month, day).try_cast("date")
    return when(text.rlike(_DMY_DATE_PATTERN) & ~text.endswith("/0000"), date)


def parse_iso_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null for any other input."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def day_problem(text: Column) -> Column:
    """Return why `parse_day` fails ('missing', 'format' or 'impossible'), or null if valid."""
    return (
        when(text.isNull() | (text == ""), "missing")
        .when(~text.rlike(_DMY_DATE_PATTERN), "format")
        .when(parse_day(text).isNull(), "impossible")
    )


def expiry_reason(cutoff: datetime.date) -> Column:
    """Return 'expired' if the row's date is before `cutoff`, otherwise null."""
    return when(unix_date(DATE) < (cutoff - datetime.date(1970, 1, 1)).days, "expired")


def parse_fallback_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd``, ``d.M.yyyy`` or ``d/M/yyyy 00:00``, returning null otherwise.

    These formats are unambiguous. Month-first dates are ambiguous and therefore not supported.
    """
    normalized = when(~text.contains("/"), translate(text, ".", "/"))
    date_part = regexp_extract(text, r"\A(.*) 00:00\z", 1)
    return coalesce(parse_iso_date(text), parse_day(normalized), parse_day(date_part))


def raw_table_name(date: Column) -> Column:
    """Return the name used to query a date's raw rows: ``raw_traffic_yyyy_MM_dd``."""
    return concat(lit("raw_traffic_"), translate(date.cast("string"), "-", "_"))


def year_and_month(date: Column | str = DATE) -> tuple[Column, Column]:
    """Extract the ``year`` and ``month`` columns from a date."""
    return F.year(date).alias("year"), F.month(date).alias("month")


def day_name(date: Column | str = DATE) -> Column:
    """Return the full English name of the day of the week."""
    return get(lit(_DAY_NAMES), weekday(date))


def is_weekday(date: Column | str = DATE) -> Column:
    """Return whether the date falls on Monday to Friday."""
    return weekday(date) < 5


def floor_divide(value: Column, divisor: int) -> Column:
    """Divide, rounding towards negative infinity. Exact for all 64-bit integers."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def slot_to_quarter_hour(date: Column | str, slot: Column) -> Column:
    """Convert a date and slot to a quarter-hour index."""
    return unix_date(date).cast("bigint") * SLOTS_PER_DAY + slot


def timestamp_to_quarter_hour(timestamp: Column | str) -> Column:
    """Return the index of the quarter hour containing a timestamp."""
    return floor_divide(unix_micros(timestamp), _QUARTER_HOUR_MICROS)


def quarter_date(quarter: Column) -> Column:
    """Convert a quarter-hour index to its date."""
    return date_from_unix_date(floor_divide(quarter, SLOTS_PER_DAY).cast("int"))


def quarter_hour_to_slot(quarter: Column) -> Column:
    """Convert a quarter-hour index to its slot number within the day."""
    return pmod(quarter, lit(SLOTS_PER_DAY)).cast("int")


def quarter_hour_to_timestamp(quarter: Column) -> Column:
    """Convert a quarter-hour index to its start timestamp."""
    return timestamp_micros(quarter * _QUARTER_HOUR_MICROS)
