"""Commands that run a streaming query, either until it has caught up or indefinitely."""

from __future__ import annotations

from argparse import Namespace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lanegauge.cli import options
from lanegauge.reports.city_totals import CityTotals
from lanegauge.sources.dataset import MetricsDataset
from lanegauge.sources.tables import stream_table
from lanegauge.streaming.attempts import live_attempt_stage
from lanegauge.streaming.live_table import LiveTable, read_result
from lanegauge.streaming.reports import breach_alerts, live_rollup
from lanegauge.streaming.shipments import (
    live_conversion_stage,
    live_delivery_proofs,
    live_shipment_state,
)
from lanegauge.streaming.uploads import ingest_uploads, live_dashboard
from lanegauge.uploads.files import inspect_arrivals, watch_inbox


def register(subparsers: Any) -> None:
    group = options.add_command_group(
        subparsers, "stream", "Keep a table current as files arrive."
    )
    for handler in (
        uploads,
        dashboard,
        cities,
        alerts,
        attempts,
        state,
        conversion,
        proofs,
    ):
        parser = options.add_command(group, handler.__name__, handler)
        parser.add_argument(
            "inbox", help="the folder into which finished files are moved"
        )
        if handler is proofs:
            parser.add_argument("task_inbox", help="the same for task rows")
        parser.add_argument(
            "--output", required=True, metavar="FOLDER", help="tables and checkpoint"
        )
        parser.add_argument(
            "--every",
            metavar="INTERVAL",
            help="keep running, with a batch every e.g. '1 minute' (default: catch up and stop)",
        )
        if handler is dashboard:
            parser.add_argument("--dataset", required=True, metavar="FOLDER")
        if handler in (attempts, conversion):
            options.add_table_options(parser, "shipments", "geo")
        if handler in (attempts, conversion, proofs):
            options.add_rules_option(parser)
        options.add_output_options(parser)

    parser = options.add_command(group, "show", show)
    parser.add_argument(
        "root", help="the stream's --output folder, or a dashboard's --dataset"
    )
    options.add_output_options(parser)


def _output_live_table(live_table: LiveTable, args: Namespace) -> None:
    live_table.wait()
    options.deliver(live_table.read(), args)


def _read_update_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return stream_table(spark, "shipment_updates", args.inbox)


def uploads(spark: SparkSession, args: Namespace) -> None:
    """Validate incoming CSV files and append their records exactly once."""
    file_stream = watch_inbox(spark, args.inbox)
    inspect_fn = partial(inspect_arrivals, folder=args.inbox)
    _output_live_table(
        ingest_uploads(file_stream, args.output, inspect_fn, args.every), args
    )


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Append incoming CSV files to a published dataset and update its city rollup."""
    file_stream = watch_inbox(spark, args.inbox)
    inspect_fn = partial(inspect_arrivals, folder=args.inbox)
    dataset = MetricsDataset(spark, args.dataset)
    _output_live_table(
        live_dashboard(file_stream, args.output, dataset, inspect_fn, args.every), args
    )


def cities(spark: SparkSession, args: Namespace) -> None:
    """Maintain the city rollup from a stream of metric rows."""
    metrics = stream_table(spark, "metric_rows", args.inbox)
    _output_live_table(live_rollup(metrics, args.output, every=args.every), args)


def alerts(spark: SparkSession, args: Namespace) -> None:
    """Maintain the open breach alerts from a stream of metric rows."""
    metrics = stream_table(spark, "metric_rows", args.inbox)
    _output_live_table(breach_alerts(metrics, args.output, every=args.every), args)


def attempts(spark: SparkSession, args: Namespace) -> None:
    """Maintain the daily attempt counts from a stream of task rows."""
    shipments, geo = (
        options.load_table_from_args(spark, args, name) for name in ("shipments", "geo")
    )
    tasks = stream_table(spark, "tasks", args.inbox)
    rules = options.load_rules_from_args(spark, args)
    _output_live_table(
        live_attempt_stage(tasks, args.output, shipments, geo, rules, every=args.every),
        args,
    )


def state(spark: SparkSession, args: Namespace) -> None:
    """Maintain each parcel's latest state from a stream of shipment updates."""
    _output_live_table(
        live_shipment_state(
            _read_update_stream(spark, args), args.output, every=args.every
        ),
        args,
    )


def conversion(spark: SparkSession, args: Namespace) -> None:
    """Maintain the conversion counts from a stream of shipment updates."""
    shipments, geo = (
        options.load_table_from_args(spark, args, name) for name in ("shipments", "geo")
    )
    updates = _read_update_stream(spark, args)
    rules = options.load_rules_from_args(spark, args)
    live_table = live_conversion_stage(
        updates, args.output, shipments, geo, rules, every=args.every
    )
    _output_live_table(live_table, args)


def proofs(spark: SparkSession, args: Namespace) -> None:
    """Match deliveries reported in the shipment update stream against the task stream."""
    tasks = stream_table(spark, "tasks", args.task_inbox)
    rules = options.load_rules_from_args(spark, args)
    live_table = live_delivery_proofs(
        _read_update_stream(spark, args), tasks, args.output, rules, every=args.every
    )
    _output_live_table(live_table, args)


def show(spark: SparkSession, args: Namespace) -> None:
    """Read the output table of a running or stopped stream."""
    dataset = MetricsDataset(spark, args.root)
    table = (
        CityTotals(dataset).read()
        if dataset.exists()
        else read_result(spark, args.root)
    )
    options.deliver(table, args)
