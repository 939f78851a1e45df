"""Sketch-based estimates: distinct parcels attempted per rolling window, and heavy-hitter lanes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    concat_ws,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    left,
    length,
    split,
    substr,
    when,
    xxhash64,
)

from lanegauge.columns import LANE_KEYS
from lanegauge.functions.dates import key_date
from lanegauge.functions.delivery import is_customer_run
from lanegauge.operators.skew import find_frequent_values
from lanegauge.period import Period

# 2**14 registers: at most 16 KiB per sketch, and a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14


def build_daily_parcel_sketches(tasks: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the parcels attempted per seller and day.

    Daily distinct counts are not additive, since a parcel may be attempted on several days, but
    sketches can be merged over any date range.
    """
    customer_runs = tasks.filter(
        col("tracking_id").isNotNull()
        & col("seller_type").isNotNull()
        & is_customer_run()
        & key_date(col("task_date_key")).isNotNull()
    )
    # The ids are hashed first because the sketch would ignore an empty string.
    sketch = hll_sketch_agg(xxhash64("tracking_id"), _HLL_LG_CONFIG_K)
    return customer_runs.groupBy("seller_type", "task_date_key").agg(
        sketch.alias("sketch")
    )


def parcels_attempted(
    sketches: DataFrame, as_of: date, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct parcels attempted per seller and rolling window from daily sketches."""
    date_key = col("task_date_key")
    matching_windows = array(
        *(when(Period.rolling_window(as_of, n).holds(date_key), n) for n in window_days)
    )
    return (
        sketches.filter(Period.rolling_window(as_of, max(window_days)).holds(date_key))
        .withColumn("span_days", explode(array_compact(matching_windows)))
        .groupBy("seller_type", "span_days")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("parcels"))
    )


def find_heavy_hitter_lanes(
    shipments: DataFrame, min_share: float = 0.005, relative_error: float = 0.0005
) -> DataFrame:
    """Find and count the lanes with at least ``min_share`` of the shipments that have a city.

    Counts are accurate to within ``relative_error`` times the total of those shipments, so lanes
    within that margin of the threshold may also be returned. Only sketches are shuffled,
    regardless of lane cardinality.
    """
    shipments_with_city = shipments.filter(col("destination_city").isNotNull())
    # The sketch stores plain strings; the length prefix lets the composite key be split safely.
    lane_key = concat_ws(":", length("seller_type").cast("string"), concat(*LANE_KEYS))
    parts = split("value", ":", 2)
    seller_length = parts[0].cast("int")
    concatenated_keys = parts[1]
    return find_frequent_values(
        shipments_with_city, lane_key, min_share, relative_error
    ).select(
        left(concatenated_keys, seller_length).alias("seller_type"),
        substr(concatenated_keys, seller_length + 1).alias("destination_city"),
        col("row_count").alias("shipment_rows"),
    )
