"""Ingestion of validated uploads and shipment changes into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lanegauge.columns import MEASURES
from lanegauge.metrics.changes import merge_updates
from lanegauge.sources import folders
from lanegauge.sources.dataset import STORED_DAY, MetricsDataset, with_stored_day
from lanegauge.sources.scratch import materialize
from lanegauge.sources.versioned import DayPartitionedTable, VersionedTable
from lanegauge.uploads.effects import (
    BUSINESS_KEY,
    upsert_corrections,
    get_latest_corrections,
)
from lanegauge.uploads.parsing import parse_accepted_records, upload_problems


def append_uploads(dataset: MetricsDataset, uploads: DataFrame) -> DataFrame:
    """Atomically append the records from accepted uploads, without cleaning them.

    Returns the rejected files and those whose extra columns were dropped. The same rows are
    appended to the log in the dataset's ``upload_problems`` folder.
    """
    if not dataset.exists():
        raise FileNotFoundError(f"there is no dataset to append to at {dataset.root}")
    # Write the records last so that a job that fails earlier can be rerun without duplicating them.
    problem_log = VersionedTable(
        dataset.spark, folders.join(dataset.root, "upload_problems")
    )
    problems_df = problem_log.append(upload_problems(uploads))
    dataset.append(parse_accepted_records(uploads))
    return problems_df


def get_corrections_table(spark: SparkSession, root: str) -> DayPartitionedTable:
    """Return the corrections table at ``root``, which can be read with ``load_metrics``."""
    return DayPartitionedTable(spark, root, STORED_DAY)


def initialize_corrections(table: DayPartitionedTable, metrics: DataFrame) -> None:
    """Seed a corrections table with metrics. ``upload_id`` is null until a row is corrected."""
    null_upload_id = lit(None).cast("bigint").alias("upload_id")
    table.replace(
        with_stored_day(metrics.select(*BUSINESS_KEY, *MEASURES, null_upload_id))
    )


def upsert_uploads(table: DayPartitionedTable, uploads: DataFrame) -> None:
    """Upsert accepted uploads as corrections, rewriting only the affected day partitions.

    Each run overrides earlier corrections, so process batches in arrival order.
    """
    corrections_df = materialize(with_stored_day(get_latest_corrections(uploads)))
    # Safe to collect: there is at most one century of distinct days, regardless of the input.
    days = {day for (day,) in corrections_df.select(STORED_DAY).distinct().collect()}
    table.replace_days(days, upsert_corrections(table.read_days(days), corrections_df))


def merge_shipment_updates(
    shipments: DataFrame, updates: DataFrame, table: VersionedTable
) -> DataFrame:
    """Merge the change feed into ``shipments`` and overwrite ``table`` with the result.

    ``shipments`` may be read from ``table`` itself. Updates with a null tracking ID are quarantined
    in the table's ``set_aside`` folder. Returns all quarantined updates.
    """
    quarantine = VersionedTable(table.spark, folders.join(table.root, "set_aside"))
    invalid_df = updates.filter(col("tracking_id").isNull())
    if quarantine.exists():
        invalid_df = invalid_df.join(
            quarantine.read(), "update_id", "left_anti"
        ).select(*updates.columns)
    quarantine.append(invalid_df)
    table.replace(merge_updates(shipments, updates))
    return quarantine.read()
