"""Warehouse ingestion latency metrics, used to size the refresh lookback window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, percentile_approx

from lanegauge.functions.dates import key_date, seconds_between
from lanegauge.period import WINDOW_DAYS

REFRESH_HOUR = 8

_HOUR, _DAY = 3600, 86400


def late_task_arrivals(tasks: DataFrame, refresh_hour: int = REFRESH_HOUR) -> DataFrame:
    """Count daily attempts, bucketed by first load time relative to the next day's refresh.

    Attempts in the ``after_window`` bucket are missed by every refresh that covers their date.
    """
    task_date = key_date(col("task_date_key"))
    attempts_df = (
        tasks.filter(col("tracking_id").isNotNull() & col("tasklist_id").isNotNull())
        .filter(task_date.isNotNull())
        .groupBy("task_date_key", "tracking_id", "tasklist_id")
        .agg(F.min("loaded_at").alias("arrived_at"))
    )
    seconds_since_midnight = seconds_between(
        task_date.cast("timestamp_ntz"), col("arrived_at")
    )
    delay = col("overdue")
    week_seconds = 7 * _DAY
    window_seconds = (WINDOW_DAYS - 1) * _DAY
    return (
        attempts_df.withColumn(
            "overdue", seconds_since_midnight - (_DAY + refresh_hour * _HOUR)
        )
        .groupBy("task_date_key")
        .agg(
            count("*").alias("attempts"),
            count_if(delay <= 0).alias("on_time"),
            count_if((delay > 0) & (delay <= week_seconds)).alias("within_7_days"),
            count_if((delay > week_seconds) & (delay <= window_seconds)).alias(
                "within_window"
            ),
            count_if(delay > window_seconds).alias("after_window"),
            count_if(delay.isNull()).alias("unknown_arrival"),
        )
    )


def estimate_update_lag_percentiles(
    updates: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    relative_error: float = 0.001,
) -> DataFrame:
    """Estimate per-seller percentiles of the lag from shipment change to arrival, in seconds.

    Duplicate messages are counted once. Quantile summaries are mergeable, so memory use does not
    grow with a seller's volume.
    """
    lag = seconds_between(col("changed_at"), col("arrived_at"))
    quantiles = percentile_approx(
        "lag", [p / 100 for p in percentiles], int(1 / relative_error)
    )
    seller_stats_df = (
        updates.select("update_id", "seller_type", lag.alias("lag"))
        .distinct()
        .groupBy("seller_type")
        .agg(count("*").alias("updates"), quantiles.alias("quantiles"))
    )
    return seller_stats_df.select(
        "seller_type",
        "updates",
        *(
            col("quantiles")[i].alias(f"p{p}_seconds")
            for i, p in enumerate(percentiles)
        ),
    )
