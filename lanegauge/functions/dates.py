"""Helpers for date keys (yyyyMMdd integers). Parsing never raises and ignores time zones."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_sub,
    dayofmonth,
    lit,
    monthname,
    substring,
    try_make_timestamp_ntz,
    weekday,
    when,
)

_MIN_EIGHT_DIGIT_KEY = 10000101
_MIN_DATE_KEY = 10101
_MAX_DATE_KEY = 99991231


def date_literal(day: date) -> Column:
    """Build a literal for a date read from the data; ``lit`` fails on years such as 0001."""
    return lit(day.isoformat()).cast("date")


def date_key(day: Column) -> Column:
    """Convert a date or timestamp to a date key."""
    day = day.cast("date")
    key = F.year(day).cast("bigint") * 10000 + F.month(day) * 100 + dayofmonth(day)
    return key.try_cast("int")


def key_date(key: Column) -> Column:
    """Convert an integer key to a date, or null if it is not a valid eight-digit date."""
    return _parse_date_key(key, _MIN_EIGHT_DIGIT_KEY)


def parse_text_date(digits: Column) -> Column:
    """Parse a yyyyMMdd string as a date, returning null if it is invalid."""
    return _parse_date_key(digits.try_cast("int"), _MIN_DATE_KEY)


def _parse_date_key(key: Column, min_key: int) -> Column:
    # Three times as fast as parsing the key as a string; make_date would raise on invalid dates.
    year = (key / 10000).cast("int")
    month = (key / 100).cast("int") % 100
    day = key % 100
    midnight = try_make_timestamp_ntz(year, month, day, *[lit(0)] * 3)
    return when(key.between(min_key, _MAX_DATE_KEY), midnight.cast("date"))


def is_invalid_key(key: Column) -> Column:
    """Check whether a key is non-null but not a valid date."""
    return key.isNotNull() & key_date(key).isNull()


def day_label(digits: Column) -> Column:
    """Format ``20240105`` as ``05 Jan``, returning invalid dates unchanged."""
    label = concat(
        substring(digits, 7, 2), lit(" "), monthname(parse_text_date(digits))
    )
    return coalesce(label, digits)


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(day, weekday(day))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock difference between two ``timestamp_ntz`` values in fractional seconds."""
    return (end - start).cast("decimal(20,6)").cast("double")
