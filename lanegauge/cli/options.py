"""Shared command-line options and the helpers that resolve them."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lanegauge.rules import DEFAULT_RULES, Rules
from lanegauge.sources import folders
from lanegauge.sources.csv_files import csv_writer
from lanegauge.sources.tables import Sources, scan_table, table_path

SOURCE_TABLES = ("shipments", "tasks", "geo")


def add_command(
    subparsers: Any, name: str, handler: Callable[[SparkSession, Namespace], None]
) -> ArgumentParser:
    """Add a subcommand, using the handler's docstring as its help text."""
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    return parser


def add_command_group(subparsers: Any, name: str, description: str) -> Any:
    """Add a command group and return its nested subparsers."""
    parser = subparsers.add_parser(name, help=description, description=description)
    return parser.add_subparsers(required=True, metavar="KIND")


def add_as_of_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        metavar="DATE",
        help="the day of the run; the window ends the day before (default: today)",
    )


def add_table_options(parser: ArgumentParser, *table_names: str) -> None:
    parser.add_argument(
        "--sources", metavar="FOLDER", help="holds each table as <name>.parquet"
    )
    for name in table_names:
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            metavar="LOCATION",
            help="a Parquet path, a table stored by another command, or table:db.name",
        )


def load_table_from_args(spark: SparkSession, args: Namespace, name: str) -> DataFrame:
    location = getattr(args, name) or (args.sources and table_path(args.sources, name))
    if not location:
        raise ValueError(f"give --sources or --{name.replace('_', '-')}")
    return scan_table(spark, name, location)


def load_sources_from_args(spark: SparkSession, args: Namespace) -> Sources:
    return Sources(*(load_table_from_args(spark, args, name) for name in SOURCE_TABLES))


def add_rules_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--rules", metavar="FILE", help="a TOML file with the business codes"
    )


def load_rules_from_args(spark: SparkSession, args: Namespace) -> Rules:
    return (
        Rules.from_toml(folders.read_text(spark, args.rules))
        if args.rules
        else DEFAULT_RULES
    )


def add_seed_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--seed", metavar="LOCATION", help="metrics to start a new table from"
    )


def add_output_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--export", metavar="FOLDER", help="write all rows there as CSV"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="N",
        help="rows to print otherwise (default: 50)",
    )


def deliver(result: DataFrame, args: Namespace) -> None:
    """Write the result as CSV if ``--export`` is set; otherwise print the first ``--show`` rows."""
    if args.export:
        csv_writer(result).save(args.export)
    else:
        result.show(args.show, truncate=False)
