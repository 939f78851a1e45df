"""Date-range sums that avoid joining every range to every day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lanegauge.functions.totals import sums
from lanegauge.operators.compare import null_safe_join

# Rollup hierarchy: a day's parent is its month, a month's is its year, and all years share a root.
_ROLLUP_LEVELS_EXPR = """stack(3,
    'day',   day_key div 100,   bigint(day_key),
    'month', day_key div 10000, day_key div 100,
    'year',  0L,                day_key div 10000
) AS (_level, _parent, _unit)"""

# A range decomposes into the days of its first and last month, the intervening months of its first
# and last year, and the intervening years. A null parent marks a redundant subrange.
_SUBRANGES_EXPR = """stack(5,
    'day',   first_month,                     bigint(first_key), bigint(last_key),
    'day',   nullif(last_month, first_month), bigint(first_key), bigint(last_key),
    'month', first_year,                      first_month + 1,   last_month - 1,
    'month', nullif(last_year, first_year),   first_month + 1,   last_month - 1,
    'year',  0L,                              first_year + 1,    last_year - 1
) AS (_level, _parent, _low, _high)"""


def sum_over_date_ranges(
    ranges_df: DataFrame,
    daily_df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Add the sums of ``measures`` from ``first_key`` to ``last_key`` to each row of ``ranges_df``.

    ``daily_df`` has one row per ``keys`` and ``day_key`` (yyyyMMdd); joins are null-safe. Each
    distinct range is computed once, from at most five subranges of daily, monthly or yearly
    rollups, so its cost does not grow with its length. Unlike prefix sums, this needs no
    subtraction, so a very large value outside a range cannot cause precision loss.
    """
    sum_exprs = sums(measures)
    range_keys = [*keys, "first_key", "last_key"]
    rollup_df = (
        daily_df.selectExpr(*keys, *measures, _ROLLUP_LEVELS_EXPR)
        .groupBy(*keys, "_level", "_parent", "_unit")
        .agg(*sum_exprs)
    )
    subranges_df = (
        ranges_df.select(*range_keys)
        .distinct()
        .selectExpr(
            "*",
            "first_key div 100 AS first_month",
            "last_key div 100 AS last_month",
            "first_key div 10000 AS first_year",
            "last_key div 10000 AS last_year",
        )
        .selectExpr(*range_keys, _SUBRANGES_EXPR)
        .filter("_parent IS NOT NULL AND _low <= _high")
    )
    range_sums_df = (
        null_safe_join(subranges_df, rollup_df, [*keys, "_level", "_parent"], "inner")
        .filter("_unit BETWEEN _low AND _high")
        .groupBy(*range_keys)
        .agg(*sum_exprs)
    )
    return null_safe_join(ranges_df, range_sums_df, range_keys, "left").fillna(
        0, subset=list(measures)
    )
