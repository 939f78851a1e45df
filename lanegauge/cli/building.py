"""Commands that build tables from the sources."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from datetime import date
from typing import Any

from pyspark.sql import SparkSession

from lanegauge.audits.source_rows import audit_sources
from lanegauge.cli import options
from lanegauge.jobs import by_day, intake
from lanegauge.jobs.refresh import list_snapshots, refresh_metrics, resolve_snapshot
from lanegauge.metrics.daily import daily_metrics
from lanegauge.period import Period, date_to_key
from lanegauge.reports.cleaning import load_metrics
from lanegauge.sources.dataset import MetricsDataset
from lanegauge.sources.versioned import DayPartitionedTable, VersionedTable
from lanegauge.sources.windowed_sql import run_windowed_sql


def register(subparsers: Any) -> None:
    parser = _add_build_options(options.add_command(subparsers, "refresh", refresh))
    parser.add_argument(
        "--pattern", help="keep snapshots under this name, e.g. metrics_{date}"
    )
    parser.add_argument(
        "--sql", metavar="FILE", help="build the metrics with this query instead"
    )

    parser = options.add_command(subparsers, "snapshots", snapshots)
    parser.add_argument("root", help="the folder that holds the snapshots")
    options.add_output_options(parser)

    parser = options.add_command(subparsers, "superseded", superseded)
    parser.add_argument("root", help="a dataset or table stored by another command")

    parser = _add_build_options(options.add_command(subparsers, "backfill", backfill))
    parser.add_argument(
        "--first", type=date.fromisoformat, required=True, metavar="DATE"
    )
    parser.add_argument(
        "--last", type=date.fromisoformat, required=True, metavar="DATE"
    )
    parser.add_argument(
        "--step-days", type=int, default=by_day.BACKFILL_STEP_DAYS, metavar="N"
    )
    parser.add_argument("--rebuild", action="store_true", help="redo finished days too")

    _add_build_options(
        options.add_command(subparsers, "advance", advance), "shipment_updates"
    )

    parser = _add_build_options(
        options.add_command(subparsers, "keep-history", keep_history)
    )
    options.add_seed_option(parser)

    parser = options.add_command(subparsers, "merge-updates", merge_updates)
    options.add_table_options(parser, "shipments", "shipment_updates")
    parser.add_argument("--output", required=True, metavar="FOLDER")

    parser = options.add_command(subparsers, "audit", audit)
    options.add_table_options(parser, *options.SOURCE_TABLES)
    parser.add_argument(
        "--quarantine", required=True, metavar="FOLDER", help="a new folder"
    )
    options.add_output_options(parser)

    parser = options.add_command(subparsers, "sql", sql)
    parser.add_argument("file", help="a query that may use {start_date} and {end_date}")
    options.add_table_options(parser, *options.SOURCE_TABLES)
    options.add_as_of_option(parser)
    options.add_output_options(parser)


def _add_build_options(parser: ArgumentParser, *extra_tables: str) -> ArgumentParser:
    options.add_table_options(parser, *options.SOURCE_TABLES, *extra_tables)
    parser.add_argument("--output", required=True, metavar="FOLDER")
    options.add_as_of_option(parser)
    options.add_rules_option(parser)
    return parser


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Rebuild and publish the last 30 days of metrics, then print the CSV output path."""
    if args.pattern:
        dataset = resolve_snapshot(spark, args.output, args.as_of, args.pattern)
    else:
        dataset = MetricsDataset(spark, args.output)
    sources = options.load_sources_from_args(spark, args)
    rules = options.load_rules_from_args(spark, args)
    refresh_metrics(sources, dataset, args.as_of, rules, args.sql)
    print(dataset.csv_path())


def snapshots(spark: SparkSession, args: Namespace) -> None:
    """List the stored snapshots."""
    options.deliver(list_snapshots(spark, args.root), args)


def superseded(spark: SparkSession, args: Namespace) -> None:
    """Print the directories used only by older table versions, for a retention job to expire."""
    for path in MetricsDataset(spark, args.root).superseded_folders():
        print(path)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill a date range in a day-partitioned table, resuming where a previous run stopped."""
    by_day.backfill(
        options.load_sources_from_args(spark, args),
        DayPartitionedTable(spark, args.output),
        Period.between(date_to_key(args.first), date_to_key(args.last)),
        args.as_of,
        options.load_rules_from_args(spark, args),
        step_days=args.step_days,
        rebuild=args.rebuild,
    )


def advance(spark: SparkSession, args: Namespace) -> None:
    """Advance the rolling window after shipment updates, rewriting only changed partitions."""
    sources = options.load_sources_from_args(spark, args)
    rules = options.load_rules_from_args(spark, args)
    updates = options.load_table_from_args(spark, args, "shipment_updates")
    table = DayPartitionedTable(spark, args.output)
    if not table.exists():
        by_day.initialize_window(sources, table, args.as_of, rules)
    by_day.advance_window(sources, updates, table, args.as_of, rules)


def keep_history(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the last 30 days in a history table, leaving other partitions unchanged."""
    sources = options.load_sources_from_args(spark, args)
    rules = options.load_rules_from_args(spark, args)
    table = DayPartitionedTable(spark, args.output)
    if args.seed and not table.exists():
        by_day.initialize_history(table, load_metrics(spark, args.seed))
    metrics = daily_metrics(sources, args.as_of, rules)
    by_day.merge_into_history(table, metrics, Period.rolling_window(args.as_of))


def merge_updates(spark: SparkSession, args: Namespace) -> None:
    """Merge a change feed into the shipment fact table and write the result."""
    shipments = options.load_table_from_args(spark, args, "shipments")
    updates = options.load_table_from_args(spark, args, "shipment_updates")
    intake.merge_shipment_updates(
        shipments, updates, VersionedTable(spark, args.output)
    )


def audit(spark: SparkSession, args: Namespace) -> None:
    """Count and quarantine the source rows that a refresh would drop, misattribute or misdate."""
    options.deliver(
        audit_sources(options.load_sources_from_args(spark, args), args.quarantine),
        args,
    )


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query over shipments, tasks and geo, parameterized with the 30-day window."""
    tables = options.load_sources_from_args(spark, args).by_name()
    options.deliver(run_windowed_sql(spark, args.file, tables, args.as_of), args)
