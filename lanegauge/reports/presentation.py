"""Report presentation: search filtering, grading, number formatting and column labels."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, upper

from lanegauge.functions.bands import breach_band, success_band, volume_band, zrto_band
from lanegauge.functions.rates import format_fixed_point
from lanegauge.functions.text import WHITE_SPACE

Formats = Mapping[str, Callable[[Column], Column]]

# User-facing column headers.
LABELS = {
    "destination_city": "City",
    "seller_type": "Seller",
    "day_label": "Date",
    "volume": "Volume",
    "breach_pct": "Breach %",
    "fac_pct": "FAC %",
    "zrto_pct": "ZRTO %",
    "conv_pct": "Conv %",
    "cod_conv_pct": "COD Conv %",
    "prepaid_conv_pct": "Prepaid Conv %",
    "cod_share_pct": "COD Share %",
    "prepaid_share_pct": "Prepaid Share %",
}

BANDS: Formats = {
    "volume": volume_band,
    "breach_pct": breach_band,
    "fac_pct": success_band,
    "zrto_pct": zrto_band,
    "conv_pct": success_band,
    "cod_conv_pct": success_band,
    "prepaid_conv_pct": success_band,
}


@dataclass(frozen=True)
class NumberFormat:
    """Number formatter with fixed decimal places, optional thousands separators and a suffix."""

    decimals: int
    suffix: str = ""
    grouped: bool = False

    def __call__(self, value: Column) -> Column:
        return concat(
            format_fixed_point(value, self.decimals, self.grouped), lit(self.suffix)
        )


FORMATS: Formats = {
    "volume": NumberFormat(0, grouped=True),
    **{name: NumberFormat(1, "%") for name in LABELS if name.endswith("_pct")},
    "zrto_pct": NumberFormat(2, "%"),
}


def search_labels(report: DataFrame, label_col: str, search: str | None) -> DataFrame:
    """Filter to rows where ``label_col`` contains a match for the regular expression ``search``.

    A blank search keeps all rows, and an invalid pattern raises ValueError. Case is ignored by
    upper-casing both sides, which also turns ``\\d`` into ``\\D``: use ``[0-9]`` instead.
    """
    pattern = (search or "").strip(WHITE_SPACE).upper()
    if not pattern:
        return report
    try:
        # Validate the pattern eagerly; otherwise Spark only fails once a row reaches the filter.
        report.sparkSession.sql(
            "SELECT '' RLIKE :pattern", {"pattern": pattern}
        ).first()
    except SparkRuntimeException as error:
        raise ValueError(f"invalid search pattern {search!r}") from error
    # The flags enable Unicode character classes (U) and make LF the only line terminator (d).
    return report.filter(upper(label_col).rlike(f"(?Ud){pattern}"))


def _grade_columns(report: DataFrame) -> dict[str, Column]:
    banded_cols = (name for name in BANDS if name in report.columns)
    return {
        f"{name.removesuffix('_pct')}_band": BANDS[name](col(name))
        for name in banded_cols
    }


def grade_report(report: DataFrame, *keys: str) -> DataFrame:
    """Select the key columns and a grade for each metric that has a band."""
    return report.select(
        *keys, *(grade.alias(name) for name, grade in _grade_columns(report).items())
    )


def format_report(report: DataFrame, overrides: Formats | None = None) -> DataFrame:
    """Format a report's metrics as display strings; ``overrides`` sets the format of any column."""
    formats = {**FORMATS, **(overrides or {})}
    return report.withColumns(
        {name: formats[name](col(name)) for name in report.columns if name in formats}
    )


def scorecard(report: DataFrame, overrides: Formats | None = None) -> DataFrame:
    """Append grade columns to a report and format its metrics for display."""
    return format_report(report.withColumns(_grade_columns(report)), overrides)


def label_report(report: DataFrame) -> DataFrame:
    """Select the user-facing columns and rename them to their display headers."""
    display_cols = (name for name in report.columns if name in LABELS)
    return report.select(*(col(name).alias(LABELS[name]) for name in display_cols))
