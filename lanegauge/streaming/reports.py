"""Reports maintained incrementally from a stream of metric rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lanegauge.functions.bands import breach_band
from lanegauge.reports.cleaning import clean_metrics
from lanegauge.reports.rollup import rate_table, rollup_metrics
from lanegauge.streaming.live_table import LiveTable, upsert_streaming_aggregate


def live_rollup(
    metric_rows: DataFrame,
    root: str,
    keys: Sequence[str] = ("destination_city",),
    every: str | None = None,
) -> LiveTable:
    """Maintain volume and eight rates per ``keys``. The state is one row of sums per group."""
    return upsert_streaming_aggregate(
        rate_table(clean_metrics(metric_rows), keys), keys, root, every
    )


def breach_alerts(
    metric_rows: DataFrame, root: str, min_promises: int = 50, every: str | None = None
) -> LiveTable:
    """Maintain an alert for each seller type and day in the ``bad`` breach band.

    An alert requires at least ``min_promises`` promises, and is deleted when later rows clear it.
    """
    keys = ["seller_type", "reporting_date"]
    daily_rates = rollup_metrics(
        clean_metrics(metric_rows), keys, payment_split=False
    ).select(*keys, "breach_num", "breach_den", "breach_pct")
    should_alert = (col("breach_den") >= min_promises) & (
        breach_band(col("breach_pct")) == "bad"
    )
    return upsert_streaming_aggregate(
        daily_rates, keys, root, every, delete_if=~should_alert
    )
