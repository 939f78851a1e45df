"""Data quality audits of the source tables, the daily metrics and the stored dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanegauge.audits import figures, losses, source_rows
from lanegauge.plans.reports.queries import metrics_load
from lanegauge.plans.settings import AS_OF, LAST_REPORTED_DAY
from lanegauge.sources.scratch import work_folder
from lanegauge.sources.tables import read_sources, read_table


def source_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and quarantine the source rows that fail each of nine data quality checks."""
    quarantine_dir = work_folder(spark, "quarantine")
    return source_rows.audit_sources(read_sources(spark, data_dir), quarantine_dir)


def repeated_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate tracking IDs and report how their rows differ."""
    shipments_df = read_table(spark, data_dir, "shipments")
    geo_df = read_table(spark, data_dir, "geo")
    return source_rows.repeated_shipments(shipments_df, geo_df)


def geo_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shipment destination keys that map to no city or to multiple cities."""
    shipments_df = read_table(spark, data_dir, "shipments")
    geo_df = read_table(spark, data_dir, "geo")
    return source_rows.audit_geo_coverage(shipments_df, geo_df)


def attempt_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find attempt keys shared by different attempts."""
    return source_rows.attempt_key_collisions(read_table(spark, data_dir, "tasks"))


def task_shipment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parcels whose shipment and task records are inconsistent."""
    shipments_df = read_table(spark, data_dir, "shipments")
    return source_rows.reconcile_tasks(
        shipments_df, read_table(spark, data_dir, "tasks")
    )


def stitch_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the volume dropped by the daily metrics joins, per stage, day and cause."""
    return losses.count_join_losses(read_sources(spark, data_dir), AS_OF)


def metrics_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data dropped or coerced to 0 on load, per column and cause; quarantine dropped rows."""
    raw_df = read_table(spark, data_dir, "metric_rows")
    return losses.audit_cleaning_losses(raw_df, work_folder(spark, "quarantine"))


def scope_exclusion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and parcels that each scope rule excludes from the metrics, per seller."""
    return losses.count_scope_exclusions(read_sources(spark, data_dir))


def impossible_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored rows whose numerator exceeds the denominator, per rate and seller."""
    return figures.find_invalid_rates(metrics_load(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing days in lanes that previously reported daily."""
    return figures.find_reporting_gaps(metrics_load(spark, data_dir), LAST_REPORTED_DAY)
