"""Parcel-level and attempt-level analyses computed directly from the fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanegauge.journeys import arrivals, attempts, history, parcels, reach
from lanegauge.metrics.scope import weighted_shipments_in_scope
from lanegauge.plans.metrics.queries import shipments_in_scope
from lanegauge.plans.settings import AS_OF
from lanegauge.sources.scratch import work_folder
from lanegauge.sources.tables import read_table
from lanegauge.sources.versioned import DayPartitionedTable


def _load_weighted_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    shipments_df = read_table(spark, data_dir, "shipments")
    geo_df = read_table(spark, data_dir, "geo")
    return weighted_shipments_in_scope(shipments_df, geo_df)


def cohort_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the parcel milestone funnel for each seller and creation-date cohort."""
    return parcels.cohort_funnel(read_table(spark, data_dir, "shipments"))


def breach_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and still-open promise breaches per city, cause and lateness."""
    return parcels.breach_ageing(_load_weighted_shipments(spark, data_dir), AS_OF)


def zero_attempt_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the parcels counted as zero-attempt returns, with any attempts found in the tasks."""
    tasks_df = read_table(spark, data_dir, "tasks")
    return parcels.zero_attempt_returns(
        _load_weighted_shipments(spark, data_dir), tasks_df
    )


def hub_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's end-of-day hub backlog for every day in the window."""
    return parcels.compute_hub_backlog(_load_weighted_shipments(spark, data_dir), AS_OF)


def leg_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and tail durations in days for pickup, line haul and dispatch per city."""
    return parcels.leg_time_percentiles(_load_weighted_shipments(spark, data_dir))


def attempt_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parcel's delivery attempts in order, with one outcome per attempt."""
    return attempts.attempt_sequences(read_table(spark, data_dir, "tasks"))


def reattempt_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency, delay and success of reattempts for each failure type."""
    return attempts.reattempt_outcomes(read_table(spark, data_dir, "tasks"))


def eventual_delivery_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of eventual delivery after each failure type."""
    return attempts.estimate_delivery_probability(read_table(spark, data_dir, "tasks"))


def runsheet_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each run sheet's route from the parcels carried over between run sheets."""
    return attempts.infer_runsheet_routes(read_table(spark, data_dir, "tasks"))


def shipment_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each parcel's status history with validity intervals."""
    return history.build_status_history(read_table(spark, data_dir, "shipment_updates"))


def late_task_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the completeness of each day's attempt data at the next morning's refresh."""
    return arrivals.late_task_arrivals(read_table(spark, data_dir, "tasks"))


def approx_update_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate warehouse ingestion lag percentiles for shipment updates, per seller."""
    return arrivals.estimate_update_lag_percentiles(
        read_table(spark, data_dir, "shipment_updates")
    )


def approx_parcels_attempted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate parcels attempted per seller over 1, 7 and 30 days from stored daily sketches."""
    sketch_table = DayPartitionedTable(
        spark, work_folder(spark, "sketches"), "task_date_key"
    )
    sketch_table.replace(
        reach.build_daily_parcel_sketches(read_table(spark, data_dir, "tasks"))
    )
    return reach.parcels_attempted(sketch_table.read(), AS_OF)


def approx_heavy_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lanes that carry at least 0.5% of all shipments, with estimated volumes."""
    return reach.find_heavy_hitter_lanes(shipments_in_scope(spark, data_dir))
