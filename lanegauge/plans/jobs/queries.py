"""End-to-end runs of each write job, from an empty directory to the final table."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lanegauge.jobs import by_day, intake, refresh
from lanegauge.metrics.daily import compute_daily_counts
from lanegauge.period import Period
from lanegauge.plans.metrics.queries import daily_metrics
from lanegauge.plans.reports.queries import metrics_load
from lanegauge.plans.settings import (
    AS_OF,
    AS_OF_AFTER_UPDATES,
    BACKFILL,
    BACKFILL_BEFORE_STOP,
)
from lanegauge.reports.cleaning import load_metrics
from lanegauge.reports.overview import dataset_profile
from lanegauge.sources.dataset import MetricsDataset
from lanegauge.sources.scratch import materialize, work_folder
from lanegauge.sources.tables import read_sources, read_table
from lanegauge.sources.versioned import DayPartitionedTable, VersionedTable
from lanegauge.uploads.parsing import inspect_uploads


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run yesterday's refresh, then today's twice, and return the published dataset."""
    sources = read_sources(spark, data_dir)
    dataset = MetricsDataset(spark, work_folder(spark, "published"))
    run_dates = [AS_OF - timedelta(days_ago) for days_ago in (1, 0, 0)]
    daily_counts = compute_daily_counts(sources, run_dates)
    for as_of in run_dates:
        refresh.refresh_metrics(sources, dataset, as_of, counted=daily_counts)
    return dataset.read()


def refresh_after_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the dataset after publishing, appending uploads, and a refresh that overwrites them."""
    sources = read_sources(spark, data_dir)
    dataset = MetricsDataset(spark, work_folder(spark, "published"))

    def profile_step(step: str) -> DataFrame:
        profile_df = dataset_profile(load_metrics(spark, dataset.root))
        return profile_df.select(lit(step).alias("step"), "*")

    refresh.refresh_metrics(sources, dataset, AS_OF)
    published_df = profile_step("published")
    uploads_df = inspect_uploads(read_table(spark, data_dir, "uploads"))
    intake.append_uploads(dataset, materialize(uploads_df))
    appended_df = profile_step("appended")
    refresh.refresh_metrics(sources, dataset, AS_OF)
    return reduce(
        DataFrame.unionByName, [published_df, appended_df, profile_step("refreshed")]
    )


def dated_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish three consecutive days, rerun the last one, and list the stored snapshots."""
    sources = read_sources(spark, data_dir)
    snapshots_dir = work_folder(spark, "snapshots")
    run_dates = [AS_OF - timedelta(days_ago) for days_ago in (2, 1, 0, 0)]
    daily_counts = compute_daily_counts(sources, run_dates)
    for as_of in run_dates:
        snapshot = refresh.resolve_snapshot(spark, snapshots_dir, as_of)
        refresh.refresh_metrics(sources, snapshot, as_of, counted=daily_counts)
    return refresh.list_snapshots(spark, snapshots_dir)


def metrics_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a partial backfill, resume it, and return the day-partitioned table."""
    sources = read_sources(spark, data_dir)
    table = DayPartitionedTable(spark, work_folder(spark, "backfill"))
    for period in (BACKFILL_BEFORE_STOP, BACKFILL):
        by_day.backfill(sources, table, period, AS_OF)
    return table.read()


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored window after advancing it by two days and applying the change feed."""
    sources = read_sources(spark, data_dir)
    updates_df = read_table(spark, data_dir, "shipment_updates")
    table = DayPartitionedTable(spark, work_folder(spark, "window"))
    by_day.initialize_window(sources, table, AS_OF)
    by_day.advance_window(sources, updates_df, table, AS_OF_AFTER_UPDATES)
    return table.read()


def metrics_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the long-term history table after overwriting the partitions in today's window."""
    table = DayPartitionedTable(spark, work_folder(spark, "history"))
    by_day.initialize_history(table, metrics_load(spark, data_dir))
    by_day.merge_into_history(
        table, daily_metrics(spark, data_dir), Period.rolling_window(AS_OF)
    )
    return table.read()


def shipments_merge_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the shipment fact table and return the stored result."""
    shipments_df = read_table(spark, data_dir, "shipments")
    updates_df = read_table(spark, data_dir, "shipment_updates")
    table = VersionedTable(spark, work_folder(spark, "shipments"))
    intake.merge_shipment_updates(shipments_df, updates_df, table)
    return table.read()
