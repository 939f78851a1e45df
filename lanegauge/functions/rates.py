"""Percentage calculations, rounding and number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    format_number,
    lit,
    regexp_replace,
    replace,
    rint,
    when,
)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning null unless the denominator is positive."""
    return numerator / when(denominator > 0, denominator)


def safe_pct(numerator: Column, denominator: Column) -> Column:
    """Compute an uncapped percentage, returning 0 unless the denominator is positive."""
    return coalesce(safe_divide(numerator, denominator) * 100, lit(0.0))


def table_pct(numerator: Column, denominator: Column) -> Column:
    """Compute a table percentage, scaling to hundredths as a double and rounding half to even."""
    return rint(safe_pct(numerator, denominator) * 100) / 100


def headline_pct(numerator: Column, denominator: Column) -> Column:
    """Compute a headline percentage, rounding its exact binary value to two decimal places.

    Differs from ``table_pct`` near rounding ties: 1/20000 gives 0.01 here and 0 in a table.
    """
    return format_fixed_point(safe_pct(numerator, denominator), 2).try_cast("double")


def format_fixed_point(value: Column, decimals: int, grouped: bool = False) -> Column:
    """Format a double with a fixed number of decimal places, regardless of locale.

    ``format_number`` rounds the exact binary value half to even, so 12.35 (stored as
    12.3499...) gives 12.3. ``round`` and ``format_string`` would give 12.4.
    """
    formatted = format_number(value, decimals)
    return formatted if grouped else replace(formatted, lit(","))


def plain_number(value: Column) -> Column:
    """Format a double so it round-trips exactly, writing 12345678.0 for Spark's 1.2345678E7."""
    padded = value.try_cast("decimal(38,10)").cast("string")
    fixed_point = when(
        F.abs(value) >= 1e7, regexp_replace(padded, r"(\.\d+?)0*$", "$1")
    )
    return coalesce(fixed_point, value.cast("string"))
