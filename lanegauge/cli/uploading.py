"""Commands that validate and ingest uploaded CSV files, and import or export datasets."""

from __future__ import annotations

from argparse import Namespace
from typing import Any

from pyspark.sql import SparkSession

from lanegauge.cli import options
from lanegauge.jobs import intake
from lanegauge.reports.cleaning import load_metrics
from lanegauge.sources.dataset import MetricsDataset, read_stored_metrics
from lanegauge.uploads.effects import append_impact
from lanegauge.uploads.files import read_upload_files
from lanegauge.uploads.parsing import preview_uploads, validate_uploads


def register(subparsers: Any) -> None:
    parser = options.add_command(subparsers, "import", import_metrics)
    parser.add_argument("location", help="headed CSV, a .parquet path or table:db.name")
    parser.add_argument("--output", required=True, metavar="FOLDER")

    parser = options.add_command(subparsers, "export", export_metrics)
    parser.add_argument("dataset", help="a stored dataset")
    parser.add_argument("--output", required=True, metavar="FOLDER")

    group = options.add_command_group(
        subparsers, "upload", "Check uploaded CSV files or take them in."
    )
    for handler in (check, preview, impact, append, upsert):
        parser = options.add_command(group, handler.__name__, handler)
        parser.add_argument("files", help="a CSV file, or a folder of them")
        if handler in (impact, append):
            parser.add_argument("--dataset", required=True, metavar="LOCATION")
        if handler is upsert:
            parser.add_argument("--output", required=True, metavar="FOLDER")
            options.add_seed_option(parser)
        else:
            options.add_output_options(parser)


def import_metrics(spark: SparkSession, args: Namespace) -> None:
    """Import externally stored metrics into a dataset that accepts uploads, replacing its data."""
    MetricsDataset(spark, args.output).replace(
        read_stored_metrics(spark, args.location)
    )


def export_metrics(spark: SparkSession, args: Namespace) -> None:
    """Export a dataset and its appended uploads as CSV, then print the output path."""
    print(MetricsDataset(spark, args.dataset).export(args.output))


def check(spark: SparkSession, args: Namespace) -> None:
    """Validate each file and report whether it would be accepted, with any rejection reason."""
    options.deliver(validate_uploads(read_upload_files(spark, args.files)), args)


def preview(spark: SparkSession, args: Namespace) -> None:
    """Show the first records of each accepted file."""
    records = preview_uploads(read_upload_files(spark, args.files))
    options.deliver(records.orderBy("upload_id", "row_no"), args)


def impact(spark: SparkSession, args: Namespace) -> None:
    """Dry-run an append, showing the dataset's size before and after each file."""
    uploads = read_upload_files(spark, args.files)
    options.deliver(append_impact(load_metrics(spark, args.dataset), uploads), args)


def append(spark: SparkSession, args: Namespace) -> None:
    """Append the accepted files to the dataset, and list rejected files and dropped columns."""
    uploads = read_upload_files(spark, args.files)
    options.deliver(
        intake.append_uploads(MetricsDataset(spark, args.dataset), uploads), args
    )


def upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert corrections from the accepted files into a day-partitioned table."""
    table = intake.get_corrections_table(spark, args.output)
    if args.seed and not table.exists():
        intake.initialize_corrections(table, load_metrics(spark, args.seed))
    intake.upsert_uploads(table, read_upload_files(spark, args.files))
