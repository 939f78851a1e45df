"""Exactly-once streaming ingestion of uploads, and the dashboard built from them.

The input stream either has one whole file per row, or is ``watch_inbox`` with ``inspect_arrivals``
as ``inspect``. Rejected files and dropped columns are logged to the table ``<root>/problems``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lanegauge.reports.city_totals import CityTotals
from lanegauge.sources import folders
from lanegauge.sources.dataset import MetricsDataset
from lanegauge.sources.scratch import discarding_intermediates, materialize
from lanegauge.sources.tables import get_schema_ddl
from lanegauge.sources.versioned import VersionedTable
from lanegauge.streaming.live_table import LiveTable, apply_batches
from lanegauge.uploads.parsing import (
    parse_accepted_records,
    inspect_uploads,
    upload_problems,
)

UploadInspector = Callable[[DataFrame], DataFrame]


def ingest_uploads(
    upload_stream: DataFrame,
    root: str,
    inspect: UploadInspector = inspect_uploads,
    every: str | None = None,
) -> LiveTable:
    """Append each accepted upload's numbered records to the table ``<root>/records``."""
    schema = StructType.fromDDL(
        f"upload_id long, row_no long, {get_schema_ddl('metric_rows')}"
    )
    target = VersionedTable(upload_stream.sparkSession, folders.join(root, "records"))
    if not target.exists():
        target.create(schema, batch=-1)

    def write_records(records: DataFrame, batch_id: int) -> None:
        if target.current().notes["batch"] < batch_id:
            target.append(records.select(schema.names), batch=batch_id)

    return replace(
        _start_upload_stream(upload_stream, inspect, write_records, root, every),
        read=target.read,
    )


def live_dashboard(
    upload_stream: DataFrame,
    root: str,
    dataset: MetricsDataset,
    inspect: UploadInspector = inspect_uploads,
    every: str | None = None,
) -> LiveTable:
    """Append accepted uploads to the reporting dataset and keep its city totals up to date."""
    if not dataset.exists():
        raise FileNotFoundError(f"there is no dataset to append to at {dataset.root}")
    city_totals = CityTotals(dataset)
    # Store the stream name with the checkpoint, since batch IDs restart with each new checkpoint.
    name_file = folders.join(root, "checkpoint", "name")
    if not folders.exists(dataset.spark, name_file):
        folders.create_text(dataset.spark, name_file, folders.unique_name())
    stream_name = folders.read_text(dataset.spark, name_file)

    def write_records(records: DataFrame, batch_id: int) -> None:
        dataset.append(records, batch=(stream_name, batch_id))
        city_totals.catch_up()

    return replace(
        _start_upload_stream(upload_stream, inspect, write_records, root, every),
        read=city_totals.read,
    )


def _start_upload_stream(
    upload_stream: DataFrame,
    inspect: UploadInspector,
    write_records: Callable[[DataFrame, int], None],
    root: str,
    every: str | None,
) -> LiveTable:
    spark = upload_stream.sparkSession
    problem_log = VersionedTable(spark, folders.join(root, "problems"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with discarding_intermediates(spark):
            uploads = materialize(inspect(batch_df))
            problems = upload_problems(uploads)
            if problem_log.exists():
                problems = problems.join(problem_log.read(), "upload_id", "left_anti")
            problem_log.append(problems)
            write_records(parse_accepted_records(uploads), batch_id)

    return apply_batches(upload_stream, process_batch, root, every)
