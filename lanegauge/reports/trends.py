"""Time-series reports by seller and city.

Each report first aggregates the metrics to one row per dimension value and valid date. Window
partitions therefore hold one row per day, even when the input is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, row_number, sqrt, unix_date, when

from lanegauge.functions.bands import breach_band
from lanegauge.functions.dates import key_date, week_start
from lanegauge.functions.rates import safe_divide, table_pct
from lanegauge.functions.totals import sums
from lanegauge.reports.rollup import (
    OVERALL_RATES,
    ROLLUP_MEASURES,
    rate_columns,
    drop_null_keys,
)

_CITY = "destination_city"


def daily_totals(metrics: DataFrame, *keys: str) -> DataFrame:
    """Sum the measures by ``keys`` and ``report_day``, excluding null keys and invalid dates."""
    return (
        drop_null_keys(metrics, keys)
        .groupBy(*keys, col("reporting_date").try_cast("int").alias("day_key"))
        .agg(*sums(ROLLUP_MEASURES))
        .select(*keys, key_date(col("day_key")).alias("report_day"), *ROLLUP_MEASURES)
        .filter(col("report_day").isNotNull())
    )


def _calendar_window(dimension: str) -> WindowSpec:
    return Window.partitionBy(dimension).orderBy(unix_date("report_day"))


def rolling_rates(
    metrics: DataFrame, dimension: str = "seller_type", days: int = 7
) -> DataFrame:
    """Compute volume and overall rates over the ``days`` calendar days ending on each report day."""
    rolling_window = _calendar_window(dimension).rangeBetween(1 - days, 0)
    totals = daily_totals(metrics, dimension).select(
        dimension,
        "report_day",
        count("*").over(rolling_window).alias("days_reported"),
        *(F.sum(name).over(rolling_window).alias(name) for name in ROLLUP_MEASURES),
    )
    volume = col("phin").alias("volume")
    return totals.select(
        dimension, "report_day", "days_reported", volume, *rate_columns(OVERALL_RATES)
    )


def week_over_week(metrics: DataFrame, dimension: str = _CITY) -> DataFrame:
    """Compare weekly volume, conversion and breach rate with the previous calendar week."""
    kpi_names = ["volume", "conv_pct", "breach_pct"]
    weekly = (
        daily_totals(metrics, dimension)
        .groupBy(dimension, week_start(col("report_day")).alias("week_start"))
        .agg(*sums(ROLLUP_MEASURES))
        .select(
            dimension,
            "week_start",
            col("phin").alias("volume"),
            *rate_columns(OVERALL_RATES),
        )
    )
    previous_week = (
        Window.partitionBy(dimension)
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    comparison = weekly.select(
        dimension,
        "week_start",
        *kpi_names,
        *(
            first(name).over(previous_week).alias(f"previous_{name}")
            for name in kpi_names
        ),
    )
    previous_volume = col("previous_volume")
    return comparison.withColumn(
        "volume_growth_pct",
        safe_divide(100 * (col("volume") - previous_volume), previous_volume),
    )


def breach_streaks(
    metrics: DataFrame, dimension: str = _CITY, min_days: int = 3
) -> DataFrame:
    """Find streaks of consecutive days in the bad breach band. A missing day ends a streak."""
    is_bad = breach_band(table_pct(col("breach_num"), col("breach_den"))) == "bad"
    # Gaps and islands: the date minus the row number is constant within a streak.
    streak_id = unix_date("report_day") - row_number().over(_calendar_window(dimension))
    return (
        daily_totals(metrics, dimension)
        .filter(is_bad)
        .withColumn("run", streak_id)
        .groupBy(dimension, "run")
        .agg(
            F.min("report_day").alias("first_day"),
            F.max("report_day").alias("last_day"),
            count("*").alias("streak_days"),
            *sums(["breach_num", "breach_den"]),
        )
        .filter(col("streak_days") >= min_days)
        .drop("run")
    )


def breach_spikes(
    metrics: DataFrame,
    dimension: str = _CITY,
    *,
    baseline_days: int = 28,
    min_promises: int = 20,
    min_baseline_promises: int = 200,
    z_limit: float = 3.0,
) -> DataFrame:
    """Detect days with anomalously high breach counts for each value of ``dimension``.

    Each day gets a binomial z-score against the breach rate of the preceding ``baseline_days``.
    Days are skipped if they or their baseline have too few promises for the normal approximation.
    """
    baseline_window = _calendar_window(dimension).rangeBetween(-baseline_days, -1)
    breaches = col("breach_num")
    promises = col("breach_den")
    baseline = col("baseline")
    baseline_promises = F.sum(promises).over(baseline_window)
    baseline_denom = when(baseline_promises >= min_baseline_promises, baseline_promises)
    variance = when(
        (baseline > 0) & (baseline < 1), promises * baseline * (1 - baseline)
    )
    return (
        daily_totals(metrics, dimension)
        .select(dimension, "report_day", breaches, promises)
        .withColumn(
            "baseline",
            safe_divide(F.sum(breaches).over(baseline_window), baseline_denom),
        )
        .filter(promises >= min_promises)
        .withColumn(
            "z_score", safe_divide(breaches - promises * baseline, sqrt(variance))
        )
        .filter(col("z_score") > z_limit)
    )
