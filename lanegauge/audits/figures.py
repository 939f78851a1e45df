"""Audits of stored metrics for invalid rates and reporting gaps."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    lead,
    lit,
    unix_date,
)

from lanegauge.columns import LANE_KEYS
from lanegauge.reports.rollup import OPERATIONAL_RATES, OVERALL_RATES
from lanegauge.reports.trends import daily_totals


def find_invalid_rates(metrics: DataFrame) -> DataFrame:
    """Count cleaned rows whose numerator exceeds the denominator, per rate and seller.

    Upload validation only checks columns and rates are never capped, so these rows silently
    inflate the reports. ``excess`` is the sum of numerator minus denominator over these rows.
    """
    excess_cols = [
        (col(numerator) - col(denominator)).alias(rate)
        for rate, (numerator, denominator) in {
            **OVERALL_RATES,
            **OPERATIONAL_RATES,
        }.items()
    ]
    return (
        metrics.unpivot(
            ["seller_type", "reporting_date"], excess_cols, "rate", "excess"
        )
        .filter(col("excess") > 0)
        .groupBy("rate", "seller_type")
        .agg(
            count("*").alias("row_count"),
            F.sum("excess").alias("excess"),
            F.min("reporting_date").alias("first_date"),
            F.max("reporting_date").alias("last_date"),
        )
    )


def find_reporting_gaps(
    metrics: DataFrame, end_date: date, steady_days: int = 7
) -> DataFrame:
    """Find date ranges through ``end_date`` in which a lane that had reported daily has no rows.

    Trend reports silently skip these days. A lane counts as daily after ``steady_days``
    consecutive days, whose mean volume is used to estimate the gap's ``expected_volume``. A gap is
    ``open`` if the lane has not reported since.
    """
    day, cutoff = col("report_day"), lit(end_date)
    # The windows run over one row per lane and day, regardless of a lane's input row count.
    lane_window = Window.partitionBy(*LANE_KEYS).orderBy(unix_date(day))
    lookback_window = lane_window.rangeBetween(1 - steady_days, 0)
    daily = daily_totals(metrics, *LANE_KEYS).filter(day <= cutoff)
    gaps = daily.select(
        *LANE_KEYS,
        date_add(day, 1).alias("first_day"),
        coalesce(date_sub(lead(day).over(lane_window), 1), cutoff).alias("last_day"),
        count("*").over(lookback_window).alias("days_reported"),
        avg("phin").over(lookback_window).alias("daily_volume"),
    )
    missing_days = datediff("last_day", "first_day") + 1
    return gaps.filter(
        (col("days_reported") == steady_days) & (missing_days > 0)
    ).select(
        *LANE_KEYS,
        "first_day",
        "last_day",
        missing_days.alias("missing_days"),
        (missing_days * col("daily_volume")).alias("expected_volume"),
        (col("last_day") == cutoff).alias("open"),
    )
