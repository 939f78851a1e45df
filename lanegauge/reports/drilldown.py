"""Drill-down reports by date range, seller, city and day."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    row_number,
    when,
)

from lanegauge.columns import LANE_KEYS
from lanegauge.functions.dates import date_key, date_literal, day_label
from lanegauge.functions.totals import sums
from lanegauge.operators.range_sums import sum_over_date_ranges
from lanegauge.operators.running import with_rank
from lanegauge.period import Period
from lanegauge.reports.overview import date_bounds, order_by_volume, rank_by_volume
from lanegauge.reports.presentation import search_labels
from lanegauge.reports.rollup import (
    OVERALL_RATES,
    ROLLUP_MEASURES,
    kpi_columns,
    kpi_summary,
    rate_table,
    drop_null_keys,
)


def resolve_date_range(
    metrics: DataFrame, start: date | None, end: date | None, as_of: date
) -> tuple[date, date]:
    """Return the date range, defaulting omitted bounds to the dataset's ``date_bounds``."""
    if start and end:
        return start, end
    bounds = date_bounds(metrics, as_of).first()
    return start or bounds.first_date, end or bounds.last_date


def filter_date_range(metrics: DataFrame, start: date, end: date) -> DataFrame:
    """Filter to rows between ``start`` and ``end`` inclusive; the bounds may be in either order.

    Dates are compared as integer keys, so an invalid 20231399 falls between December and January.
    """
    period = Period.of_dates(start, end)
    return metrics.filter(period.holds(col("reporting_date").try_cast("int")))


def drill_options(metrics: DataFrame) -> DataFrame:
    """Return each seller and its cities with volume as menu options, numbered in code point order.

    A seller with no such city gets one row with a null city.
    """
    eligible_city = when(col("phin") > 0, col("destination_city"))
    seller_window = Window.partitionBy("seller_type").orderBy(
        asc_nulls_last("destination_city")
    )
    # The window runs over one row per lane, so partition size is bounded by the number of cities.
    options = (
        drop_null_keys(metrics, ["seller_type"])
        .groupBy(*LANE_KEYS)
        .agg(*sums(["phin"]))
        .select("seller_type", eligible_city.alias("destination_city"))
        .withColumn("place", row_number().over(seller_window))
        .filter(col("destination_city").isNotNull() | (col("place") == 1))
    )
    city_position = when(
        col("destination_city").isNotNull(), col("place").cast("bigint")
    )
    return (
        with_rank(options, col("seller_type"), "seller_position", dense=True)
        .select(*LANE_KEYS, "seller_position", city_position.alias("city_position"))
        .orderBy("seller_position", "city_position")
    )


def seller_kpis(metrics: DataFrame, seller: str) -> DataFrame:
    """Return one row with a seller's row count, volume and overall rates, or zeros if unknown."""
    return kpi_summary(metrics.filter(col("seller_type") == seller))


def seller_city_breakdown(
    metrics: DataFrame, seller: str, search: str | None = None
) -> DataFrame:
    """Return a seller's volume, rates and rank per city, sorted by descending volume.

    Only cities that have positive volume and match the search are included and ranked.
    """
    label_col = "destination_city"
    cities = rate_table(metrics.filter(col("seller_type") == seller), label_col)
    matches = search_labels(cities.filter(col("volume") > 0), label_col, search)
    return order_by_volume(rank_by_volume(matches), label_col)


def seller_city_trend(metrics: DataFrame, seller: str, city: str) -> DataFrame:
    """Return a lane's volume and overall rates for each day with data, oldest first."""
    lane_metrics = metrics.filter(
        (col("seller_type") == seller) & (col("destination_city") == city)
    )
    return _daily_trend(lane_metrics, []).orderBy("reporting_date")


def lane_trends(metrics: DataFrame) -> DataFrame:
    """Return the daily trend for each lane with positive total volume."""
    lane_volume = F.sum("volume").over(Window.partitionBy(*LANE_KEYS))
    daily_rates = _daily_trend(metrics, LANE_KEYS)
    return (
        daily_rates.withColumn("shown", lane_volume > 0).filter("shown").drop("shown")
    )


def _daily_trend(metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    daily_rates = rate_table(metrics, [*keys, "reporting_date"], payment_split=False)
    label = day_label(col("reporting_date")).alias("day_label")
    return daily_rates.select(*keys, "reporting_date", label, "volume", *OVERALL_RATES)


def request_kpis(requests: DataFrame, metrics: DataFrame, as_of: date) -> DataFrame:
    """Compute KPIs for a batch of requests, each with a seller and optional city and date bounds.

    Metrics are pre-aggregated to one row per day at both lane and seller level.
    Requests without a city use the seller-level totals.
    """
    first_date, last_date = map(
        date_literal, resolve_date_range(metrics, None, None, as_of)
    )
    bounds = coalesce("from_date", first_date), coalesce("to_date", last_date)
    request_ranges = requests.select(
        "request_id",
        *LANE_KEYS,
        least(*bounds).alias("range_start"),
        greatest(*bounds).alias("range_end"),
    ).withColumns(
        {
            "first_key": date_key(col("range_start")),
            "last_key": date_key(col("range_end")),
        }
    )
    city_grouping_keys = array_distinct(array("destination_city", lit(None)))
    daily_totals = (
        drop_null_keys(metrics, ["seller_type"])
        .withColumn("destination_city", explode(city_grouping_keys))
        .groupBy(*LANE_KEYS, col("reporting_date").try_cast("int").alias("day_key"))
        .agg(count("*").alias("row_count"), *sums(ROLLUP_MEASURES))
    )
    request_totals = sum_over_date_ranges(
        request_ranges, daily_totals, LANE_KEYS, ["row_count", *ROLLUP_MEASURES]
    )
    return request_totals.select(
        "request_id", "range_start", "range_end", "row_count", *kpi_columns()
    )
