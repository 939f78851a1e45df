"""Replay full source tables through each stream, with restarts, and return the final output."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lanegauge.jobs.refresh import refresh_metrics
from lanegauge.plans.settings import AS_OF
from lanegauge.sources.dataset import MetricsDataset
from lanegauge.sources.scratch import work_folder
from lanegauge.sources.tables import read_sources, read_table
from lanegauge.streaming import attempts, reports, shipments, uploads
from lanegauge.streaming.replay import Feed, replay


def _load_updates_feed(spark: SparkSession, data_dir: str) -> Feed:
    return Feed(read_table(spark, data_dir, "shipment_updates"), "arrived_at")


def upload_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the records of all accepted uploads, appending each exactly once."""
    feed = Feed(read_table(spark, data_dir, "uploads"), "received_at")
    return replay(uploads.ingest_uploads, work_folder(spark, "ingest"), feed)


def inbox_to_dashboard_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily refresh, then update the city overview as uploads are appended."""
    dataset = MetricsDataset(spark, work_folder(spark, "published"))
    refresh_metrics(read_sources(spark, data_dir), dataset, AS_OF)
    feed = Feed(read_table(spark, data_dir, "uploads"), "received_at")
    stream = partial(uploads.live_dashboard, dataset=dataset)
    return replay(stream, work_folder(spark, "live-dashboard"), feed)


def live_city_overview_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the city overview as metric rows arrive."""
    feed = Feed(read_table(spark, data_dir, "metric_rows"))
    return replay(reports.live_rollup, work_folder(spark, "live-cities"), feed)


def breach_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the breach alerts still open after all metric rows are processed."""
    feed = Feed(read_table(spark, data_dir, "metric_rows"))
    return replay(reports.breach_alerts, work_folder(spark, "alerts"), feed)


def attempt_stage_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the attempt stage as task rows arrive."""
    sources = read_sources(spark, data_dir)
    stream = partial(
        attempts.live_attempt_stage, shipments=sources.shipments, geo=sources.geo
    )
    return replay(
        stream, work_folder(spark, "live-attempts"), Feed(sources.tasks, "loaded_at")
    )


def shipment_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shipment's latest state from the change feed."""
    folder = work_folder(spark, "live-state")
    return replay(
        shipments.live_shipment_state, folder, _load_updates_feed(spark, data_dir)
    )


def conversion_stage_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the conversion stage as shipments are delivered, redirected or deleted."""
    stream = partial(
        shipments.live_conversion_stage,
        shipments=read_table(spark, data_dir, "shipments"),
        geo=read_table(spark, data_dir, "geo"),
    )
    return replay(
        stream,
        work_folder(spark, "live-conversion"),
        _load_updates_feed(spark, data_dir),
    )


def delivery_proof_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery reported in the change feed and whether a task confirms it."""
    feeds = _load_updates_feed(spark, data_dir), Feed(
        read_table(spark, data_dir, "tasks"), "loaded_at"
    )
    return replay(shipments.live_delivery_proofs, work_folder(spark, "proofs"), *feeds)
