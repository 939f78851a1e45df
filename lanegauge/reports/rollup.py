"""Aggregate daily counts by arbitrary grouping keys and derive rates from the totals."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, grouping

from lanegauge.columns import LANE_KEYS
from lanegauge.functions.logic import all_of
from lanegauge.functions.rates import headline_pct, table_pct
from lanegauge.functions.totals import sums
from lanegauge.reports.cleaning import COD, PREPAID

Rates = Mapping[str, tuple[str, str]]

# Rate name -> (numerator, denominator), in report display order.
OVERALL_RATES: Rates = {
    "breach_pct": ("breach_num", "breach_den"),
    "fac_pct": ("first_attempt_delivered", "fac_deno"),
    "zrto_pct": ("zero_attempt_num", "phin"),
    "conv_pct": ("conv_num", "phin"),
}
PAYMENT_RATES: Rates = {
    "cod_conv_pct": ("cod_conv", "cod_vol"),
    "prepaid_conv_pct": ("pp_conv", "pp_vol"),
    "cod_share_pct": ("cod_vol", "phin"),
    "prepaid_share_pct": ("pp_vol", "phin"),
}
OPERATIONAL_RATES: Rates = {
    "pickup_pct": ("fm_picked", "fm_created"),
    "same_day_pickup_pct": ("fm_d0_picked", "fm_created"),
    "same_day_ofd_pct": ("d0_ofd", "dhin"),
    "attempt_success_pct": ("total_delivered_attempts", "total_attempts"),
    "reschedule_pct": ("rfr_num", "rfr_deno"),
    "long_breach_pct": ("breach_plus1_num", "breach_den"),
}

ROLLUP_MEASURES = (
    "phin",
    "conv_num",
    "zero_attempt_num",
    "first_attempt_delivered",
    "fac_deno",
    "breach_num",
    "breach_den",
)
_PAYMENT_SPLIT = {
    "cod_vol": (COD, "phin"),
    "cod_conv": (COD, "conv_num"),
    "pp_vol": (PREPAID, "phin"),
    "pp_conv": (PREPAID, "conv_num"),
}


def rate_columns(
    rates: Rates, percent: Callable[[Column, Column], Column] = table_pct
) -> list[Column]:
    """Return an aliased percentage column for each rate, computed from summed measures."""
    return [
        percent(col(num), col(denom)).alias(name)
        for name, (num, denom) in rates.items()
    ]


def kpi_columns() -> list[Column]:
    """Return integer volume and the four overall rates (headline rounding) from summed measures."""
    volume = col("phin").try_cast("bigint").alias("volume")
    return [volume, *rate_columns(OVERALL_RATES, headline_pct)]


def drop_null_keys(metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column."""
    return metrics.filter(all_of(col(key).isNotNull() for key in keys))


def rollup_aggregates(payment_split: bool = True) -> list[Column]:
    """Return the aggregate expressions needed to compute the rollup rates."""
    payment_aggs = (
        expr(f"sum(if(payment_norm = '{payment}', {measure}, 0)) AS {name}")
        for name, (payment, measure) in _PAYMENT_SPLIT.items()
    )
    return [*sums(ROLLUP_MEASURES), *(payment_aggs if payment_split else ())]


def rollup_metrics(
    metrics: DataFrame, keys: str | Sequence[str], payment_split: bool = True
) -> DataFrame:
    """Compute sums and rates grouped by ``keys``, excluding rows with a null key.

    The payment split is computed in the same aggregation, so the rollup needs only one shuffle of
    partial sums, and ``metrics`` may be a streaming DataFrame.
    """
    keys = [keys] if isinstance(keys, str) else keys
    rates = {**OVERALL_RATES, **(PAYMENT_RATES if payment_split else {})}
    totals = (
        drop_null_keys(metrics, keys)
        .groupBy(*keys)
        .agg(*rollup_aggregates(payment_split))
    )
    return totals.select("*", *rate_columns(rates))


def rate_table(
    metrics: DataFrame, keys: str | Sequence[str], payment_split: bool = True
) -> DataFrame:
    """Return a rollup with only the report columns: keys, volume and rates."""
    keys = [keys] if isinstance(keys, str) else keys
    rate_names = [*OVERALL_RATES, *(PAYMENT_RATES if payment_split else ())]
    rollup = rollup_metrics(metrics, keys, payment_split)
    return rollup.select(*keys, col("phin").alias("volume"), *rate_names)


def kpi_summary(metrics: DataFrame) -> DataFrame:
    """Return a single row with the row count, volume and four overall rates.

    Rows with null keys are included. Empty input yields zeros.
    """
    totals = metrics.agg(count("*").alias("row_count"), *sums(ROLLUP_MEASURES))
    return totals.select("row_count", *kpi_columns())


def operational_rates(metrics: DataFrame, keys: Sequence[str] = LANE_KEYS) -> DataFrame:
    """Compute pickup, dispatch, attempt and long-breach rates from counts the overviews omit."""
    measures = sorted({name for pair in OPERATIONAL_RATES.values() for name in pair})
    totals = drop_null_keys(metrics, keys).groupBy(*keys).agg(*sums(measures))
    return totals.select(*keys, *rate_columns(OPERATIONAL_RATES))


def subtotals(metrics: DataFrame) -> DataFrame:
    """Compute volume and overall rates over a cube of seller, city and payment class.

    Null dimension values are kept; the ``by_`` flags distinguish them from subtotal nulls. The
    input is pre-aggregated so the cube's 8x expansion applies to totals rather than input rows.
    """
    grouping_flags = {
        "by_seller": "seller_type",
        "by_city": "destination_city",
        "by_payment": "payment_norm",
    }
    dimensions = list(grouping_flags.values())
    pre_aggregated = metrics.groupBy(*dimensions).agg(*sums(ROLLUP_MEASURES))
    cube = pre_aggregated.cube(*dimensions).agg(
        *(
            (grouping(dimension) == 0).alias(flag)
            for flag, dimension in grouping_flags.items()
        ),
        *sums(ROLLUP_MEASURES),
    )
    return cube.select(
        *grouping_flags,
        *dimensions,
        col("phin").alias("volume"),
        *rate_columns(OVERALL_RATES),
    )
