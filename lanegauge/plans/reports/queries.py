"""Dashboard report queries over the stored ``metric_rows`` dataset."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lanegauge.columns import LANE_KEYS
from lanegauge.period import Period
from lanegauge.plans import settings
from lanegauge.plans.settings import (
    AS_OF,
    DRILL_CITY,
    DRILL_FROM,
    DRILL_SELLER,
    DRILL_TO,
)
from lanegauge.reports import (
    comparisons,
    drilldown,
    exports,
    overview,
    presentation,
    rollup,
    trends,
)
from lanegauge.reports.cleaning import prefilter_by_period, clean_metrics
from lanegauge.sources.scratch import materialize_in_order, work_folder
from lanegauge.sources.tables import read_table


def metrics_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load metrics, drop footers and malformed dates, parse measures and add the payment class."""
    return clean_metrics(read_table(spark, data_dir, "metric_rows"))


def _load_drilldown_metrics(
    spark: SparkSession,
    data_dir: str,
    seller: str | None = None,
    city: str | None = None,
    bounds: tuple[date, date] = (DRILL_FROM, DRILL_TO),
) -> DataFrame:
    raw_df = prefilter_by_period(
        read_table(spark, data_dir, "metric_rows"), Period.of_dates(*bounds)
    )
    return drilldown.filter_date_range(clean_metrics(raw_df, seller, city), *bounds)


def _materialize_and_export(
    report: DataFrame, kind: str, *name_parts: str
) -> DataFrame:
    """Materialize a report to avoid recomputation, export it as CSV and return it."""
    report = materialize_in_order(report)
    exports.export_report(
        report, work_folder(report.sparkSession, "exports"), kind, *name_parts
    )
    return report


def dashboard_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total volume, overall rates, row, seller and city counts, and the date range."""
    return overview.headline(metrics_load(spark, data_dir), AS_OF)


def headline_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the headline volume and overall rates for display."""
    kpis = rollup.kpi_summary(metrics_load(spark, data_dir))
    return presentation.format_report(kpis.drop("row_count"))


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row, seller and city counts shown before an upload."""
    return overview.dataset_profile(metrics_load(spark, data_dir))


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default date range for the drill-down."""
    return overview.date_bounds(metrics_load(spark, data_dir), AS_OF)


def dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct sellers, cities and dates with their row counts."""
    return overview.dimension_members(metrics_load(spark, data_dir))


def city_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, overall and payment rates, and rank per city, and export them as CSV."""
    return _materialize_and_export(
        overview.city_overview(metrics_load(spark, data_dir)), "city_performance"
    )


def seller_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, overall and payment rates, and rank per seller, and export them as CSV."""
    return _materialize_and_export(
        overview.seller_overview(metrics_load(spark, data_dir)), "seller_performance"
    )


def city_search_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cities matching a search as CSV and read the export back."""
    label_col = "destination_city"
    cities = rollup.rate_table(metrics_load(spark, data_dir), label_col)
    matches = presentation.search_labels(cities, label_col, settings.CITY_SEARCH)
    report = overview.order_by_volume(matches, label_col)
    path = exports.export_report(
        report, work_folder(spark, "exports"), "city_performance"
    )
    return exports.read_export(report, path)


def city_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each city's volume and rates against the service-level bands."""
    cities = rollup.rate_table(metrics_load(spark, data_dir), "destination_city")
    return presentation.grade_report(cities, "destination_city")


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seller report with formatted metrics and their grades."""
    return presentation.scorecard(
        rollup.rate_table(metrics_load(spark, data_dir), "seller_type")
    )


def seller_report_formatted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the seller report for display."""
    sellers = rollup.rate_table(metrics_load(spark, data_dir), "seller_type")
    return presentation.format_report(sellers)


def seller_city_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals, the payment split, and overall and payment rates per seller and city."""
    return rollup.rollup_metrics(metrics_load(spark, data_dir), LANE_KEYS)


def metrics_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume and overall rates for every grouping set of seller, city and payment class."""
    return rollup.subtotals(metrics_load(spark, data_dir))


def operational_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pickup, dispatch, attempt and long-breach rates per seller and city."""
    return rollup.operational_rates(metrics_load(spark, data_dir))


def drill_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seller and city options for the drill-down date range, in menu order."""
    return drilldown.drill_options(_load_drilldown_metrics(spark, data_dir))


def seller_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one seller's volume and overall rates for a date range with reversed bounds."""
    metrics = _load_drilldown_metrics(
        spark, data_dir, DRILL_SELLER, bounds=(DRILL_TO, DRILL_FROM)
    )
    return drilldown.seller_kpis(metrics, DRILL_SELLER)


def seller_city_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one seller's volume, rates and rank per city, and export them as CSV."""
    metrics = _load_drilldown_metrics(spark, data_dir, DRILL_SELLER)
    report = drilldown.seller_city_breakdown(metrics, DRILL_SELLER)
    return _materialize_and_export(report, "city_breakdown", DRILL_SELLER)


def seller_city_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return formatted metrics and grades for one seller's cities that match a search."""
    metrics = _load_drilldown_metrics(spark, data_dir, DRILL_SELLER)
    matches = drilldown.seller_city_breakdown(
        metrics, DRILL_SELLER, settings.CITY_SEARCH
    )
    return presentation.scorecard(matches)


def seller_city_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one lane's daily volume and overall rates, and export them as CSV."""
    metrics = _load_drilldown_metrics(spark, data_dir, DRILL_SELLER, DRILL_CITY)
    report = drilldown.seller_city_trend(metrics, DRILL_SELLER, DRILL_CITY)
    return _materialize_and_export(report, "daily", DRILL_SELLER, DRILL_CITY)


def drill_request_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume and overall rates for each drill-down request."""
    requests = read_table(spark, data_dir, "drill_requests")
    return drilldown.request_kpis(requests, metrics_load(spark, data_dir), AS_OF)


def seller_report_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily lane trends as one CSV export per seller and read them back."""
    lanes = drilldown.lane_trends(metrics_load(spark, data_dir))
    return exports.export_seller_pack(lanes, work_folder(spark, "seller-pack"))


def seller_rolling_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's volume and overall rates over the trailing seven calendar days."""
    return trends.rolling_rates(metrics_load(spark, data_dir))


def city_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's weekly volume, conversion and breach rate with the previous week."""
    return trends.week_over_week(metrics_load(spark, data_dir))


def breach_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more days on which a city's breach rate was graded bad."""
    return trends.breach_streaks(metrics_load(spark, data_dir))


def breach_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a city's breaches far exceeded its trailing four-week baseline."""
    return trends.breach_spikes(metrics_load(spark, data_dir))


def worst_cities_per_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three cities with the highest breach rate for each seller."""
    return comparisons.worst_cities_per_seller(metrics_load(spark, data_dir))


def seller_peer_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each seller's conversion against peers in the same cities and payment classes."""
    return comparisons.seller_peer_benchmark(metrics_load(spark, data_dir))


def conversion_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's contribution to the conversion change between consecutive fortnights."""
    metrics = metrics_load(spark, data_dir)
    return comparisons.decompose_conversion_change(
        metrics, settings.FORTNIGHT_BEFORE, settings.FORTNIGHT_AFTER
    )
