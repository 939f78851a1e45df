"""Dashboard overview page: headline KPIs and the city and seller reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, lit, when

from lanegauge.columns import LANE_KEYS
from lanegauge.functions.dates import parse_text_date
from lanegauge.functions.totals import sums
from lanegauge.operators.running import with_rank
from lanegauge.reports.presentation import search_labels
from lanegauge.reports.rollup import ROLLUP_MEASURES, kpi_columns, rate_table

_COUNT_COLUMNS = ("row_count", "seller_count", "city_count")


def headline(metrics: DataFrame, as_of: date) -> DataFrame:
    """Return one row with volume, overall rates, row, seller and city counts, and date range."""
    return _grand_totals(metrics).select(
        *kpi_columns(), *_COUNT_COLUMNS, *_date_bound_columns(as_of)
    )


def dataset_profile(metrics: DataFrame) -> DataFrame:
    """Return one row with the row count and the distinct non-null seller and city counts."""
    return _grand_totals(metrics).select(*_COUNT_COLUMNS)


def date_bounds(metrics: DataFrame, as_of: date) -> DataFrame:
    """Return the min and max reporting dates in one row; both are ``as_of`` unless both parse."""
    return metrics.agg(*_date_key_bounds()).select(*_date_bound_columns(as_of))


def _grand_totals(metrics: DataFrame) -> DataFrame:
    # Two distinct counts make Spark expand its input threefold, so pre-aggregate by lane.
    lane_totals = metrics.groupBy(*LANE_KEYS).agg(
        *sums(ROLLUP_MEASURES), count("*").alias("row_count"), *_date_key_bounds()
    )
    return lane_totals.agg(
        *sums([*ROLLUP_MEASURES, "row_count"]),
        count_distinct("seller_type").alias("seller_count"),
        count_distinct("destination_city").alias("city_count"),
        F.min("first_key").alias("first_key"),
        F.max("last_key").alias("last_key"),
    )


def _date_key_bounds() -> list[Column]:
    # Cast to int, because min/max on strings needs a sort aggregate instead of a hash aggregate.
    day_key = col("reporting_date").try_cast("int")
    return [F.min(day_key).alias("first_key"), F.max(day_key).alias("last_key")]


def _date_bound_columns(as_of: date) -> list[Column]:
    first_date = parse_text_date(col("first_key"))
    last_date = parse_text_date(col("last_key"))
    both_valid = first_date.isNotNull() & last_date.isNotNull()
    return [
        when(both_valid, first_date).otherwise(lit(as_of)).alias("first_date"),
        when(both_valid, last_date).otherwise(lit(as_of)).alias("last_date"),
    ]


def dimension_members(metrics: DataFrame) -> DataFrame:
    """Return the distinct sellers, cities and dates with their row counts, in code point order."""
    dimensions = [*LANE_KEYS, "reporting_date"]
    return (
        metrics.unpivot([], dimensions, "dimension", "member")
        .filter(col("member").isNotNull())
        .groupBy("dimension", "member")
        .agg(count("*").alias("row_count"))
        .orderBy("dimension", "member")
    )


def rank_by_volume(report: DataFrame) -> DataFrame:
    """Add ``volume_rank`` by descending volume; ties share a rank and leave gaps."""
    return with_rank(report, -col("volume"), "volume_rank")


def order_by_volume(report: DataFrame, label_col: str) -> DataFrame:
    """Sort by descending volume, breaking ties by ``label_col``."""
    return report.orderBy(desc("volume"), label_col)


def overview(
    metrics: DataFrame, label_col: str, search: str | None = None
) -> DataFrame:
    """Return volume, overall and payment rates, and rank per ``label_col``, by descending volume.

    The search filter is applied after ranking, so it does not affect ranks.
    """
    ranked_df = rank_by_volume(rate_table(metrics, label_col))
    return order_by_volume(search_labels(ranked_df, label_col, search), label_col)


def city_overview(metrics: DataFrame, search: str | None = None) -> DataFrame:
    """Return the overview by destination city, excluding rows with a null city."""
    return overview(metrics, "destination_city", search)


def seller_overview(metrics: DataFrame, search: str | None = None) -> DataFrame:
    """Return the overview by seller, including rows with a null city."""
    return overview(metrics, "seller_type", search)


def compare_city_overview(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the city report after an append, with each city's previous volume (null if new)."""
    report = rate_table(after_df, "destination_city")
    previous_volumes = before_df.groupBy("destination_city").agg(
        F.sum("phin").alias("volume_before")
    )
    join_key, *metric_cols = report.columns
    return report.join(previous_volumes, join_key, "left").select(
        join_key, "volume_before", *metric_cols
    )
