"""Queries for the daily metrics, their intermediate stages and diffs between two builds."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from lanegauge.metrics import changes, daily, get_sql_template_path, scope, stages
from lanegauge.metrics.attempt_counts import count_attempts
from lanegauge.metrics.drillthrough import build_drillthrough_items
from lanegauge.operators.compare import count_row_changes
from lanegauge.period import Period
from lanegauge.plans.settings import AS_OF, AS_OF_AFTER_UPDATES
from lanegauge.sources.tables import read_sources, read_table
from lanegauge.sources.windowed_sql import run_windowed_sql


def _aggregate_stage(
    stage: stages.Stage, spark: SparkSession, data_dir: str
) -> DataFrame:
    shipments_df = read_table(spark, data_dir, "shipments")
    geo_df = read_table(spark, data_dir, "geo")
    return stage.count(scope.weighted_shipments_in_scope(shipments_df, geo_df))


def geo_reporting_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each destination area to its reporting city."""
    return scope.reporting_cities(read_table(spark, data_dir, "geo"))


def shipments_in_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipments from external sellers, with their city and payment class."""
    shipments_df = read_table(spark, data_dir, "shipments")
    geo_df = read_table(spark, data_dir, "geo")
    return scope.shipments_in_scope(shipments_df, geo_df)


def shipment_city_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table between tracking IDs and their destination cities."""
    shipments_df = read_table(spark, data_dir, "shipments")
    geo_df = read_table(spark, data_dir, "geo")
    return scope.shipment_city_bridge(shipments_df, geo_df)


def tasks_in_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-scope tasks, with their parcel's city and their attempt key."""
    tasks_df = read_table(spark, data_dir, "tasks")
    return scope.tasks_in_scope(tasks_df, shipment_city_bridge(spark, data_dir))


def conversion_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parcels received, delivered and returned without an attempt, by receipt date."""
    return _aggregate_stage(stages.conversion_stage(), spark, data_dir)


def pickup_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parcels created, picked up and picked up the same day, by creation date."""
    return _aggregate_stage(stages.pickup_stage(), spark, data_dir)


def hub_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parcels received at the delivery hub and dispatched the same day, by hub date."""
    return _aggregate_stage(stages.hub_stage(), spark, data_dir)


def breach_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count promises due, breached and breached by more than a day, by promised date."""
    return _aggregate_stage(stages.breach_stage(AS_OF), spark, data_dir)


def attempt_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attempts, first attempts, their successes and reschedule requests, by task date."""
    sources = read_sources(spark, data_dir)
    return count_attempts(
        sources.tasks, scope.build_shipment_city_bridge(sources.shipments, sources.geo)
    )


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 17 counts per date, city, seller and payment type over the last 30 days."""
    return daily.daily_metrics(read_sources(spark, data_dir), AS_OF)


def daily_metrics_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily metrics, including keys with activity but no receipt at origin."""
    return daily.build_complete_daily_metrics(read_sources(spark, data_dir), AS_OF)


def metrics_drillthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parcels and attempts that contribute to each daily metric value."""
    return build_drillthrough_items(read_sources(spark, data_dir), AS_OF)


def windowed_sql_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each seller's receipts in the window using an editable SQL template."""
    tables = read_sources(spark, data_dir).by_name()
    return run_windowed_sql(
        spark, get_sql_template_path("seller_receipts"), tables, AS_OF
    )


def daily_metrics_from_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily metrics from the SQL template that analysts copy to change a definition."""
    tables = read_sources(spark, data_dir).by_name()
    return run_windowed_sql(
        spark, get_sql_template_path("daily_metrics"), tables, AS_OF
    )


def snapshot_change_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count row changes between yesterday's and today's daily metrics, per reporting date."""
    sources = read_sources(spark, data_dir)
    previous_df = daily.daily_metrics(sources, AS_OF - timedelta(1))
    current_df = daily.daily_metrics(sources, AS_OF)
    return count_row_changes(previous_df, current_df, ["reporting_date"])


def refresh_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the published values that a refresh will restate once the change feed is applied."""
    sources = read_sources(spark, data_dir)
    updates_df = read_table(spark, data_dir, "shipment_updates")
    updated_sources = replace(
        sources, shipments=changes.merge_updates(sources.shipments, updates_df)
    )
    overlap = Period.rolling_window(AS_OF) & Period.rolling_window(AS_OF_AFTER_UPDATES)
    return changes.find_restatements(
        daily.daily_metrics(sources, AS_OF, period=overlap),
        daily.daily_metrics(updated_sources, AS_OF_AFTER_UPDATES, period=overlap),
    )
