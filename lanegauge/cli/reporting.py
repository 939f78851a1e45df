"""Commands that print or export reports."""

from __future__ import annotations

from argparse import Namespace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lanegauge.cli import options
from lanegauge.period import Period
from lanegauge.plans.catalog import discover_queries
from lanegauge.reports import drilldown, exports, overview, presentation
from lanegauge.reports.cleaning import load_metrics


def register(subparsers: Any) -> None:
    group = options.add_command_group(
        subparsers, "report", "Print or export a report on stored metrics."
    )
    for handler in (headline, cities, sellers, menu, kpis, breakdown, trend, pack):
        parser = options.add_command(group, handler.__name__, handler)
        parser.add_argument(
            "dataset", help="a stored dataset, CSV, a .parquet path or table:db.name"
        )
        parser.add_argument(
            "--from", dest="start", type=date.fromisoformat, metavar="DATE"
        )
        parser.add_argument("--to", dest="end", type=date.fromisoformat, metavar="DATE")
        options.add_as_of_option(parser)
        parser.set_defaults(seller=None, city=None)
        if handler in (kpis, breakdown, trend):
            parser.add_argument("--seller", required=True)
        if handler is trend:
            parser.add_argument("--city", required=True)
        if handler in (cities, sellers, breakdown):
            parser.add_argument(
                "--search", metavar="PATTERN", help="a regular expression"
            )
        if handler is pack:
            parser.add_argument(
                "--export", required=True, metavar="FOLDER", help="a new folder"
            )
        else:
            options.add_output_options(parser)

    group = options.add_command_group(
        subparsers, "query", "Run a ready-made query on a folder of tables."
    )
    for name, query_fn in discover_queries().items():
        parser = group.add_parser(
            name, help=query_fn.__doc__, description=query_fn.__doc__
        )
        parser.add_argument("folder", help="holds each table as <name>.parquet")
        parser.set_defaults(run=query, function=query_fn)
        options.add_output_options(parser)


def query(spark: SparkSession, args: Namespace) -> None:
    options.deliver(args.function(spark, args.folder), args)


def _load_metrics_from_args(spark: SparkSession, args: Namespace) -> DataFrame:
    period = None
    if args.start or args.end:
        all_metrics = load_metrics(spark, args.dataset)
        period = Period.of_dates(
            *drilldown.resolve_date_range(all_metrics, args.start, args.end, args.as_of)
        )
    return load_metrics(spark, args.dataset, args.seller, args.city, period)


def _output_report(
    report: DataFrame, args: Namespace, kind: str, *name_parts: str
) -> None:
    """Export a report with unformatted numbers and print its path, or print it as a scorecard."""
    if args.export:
        print(exports.export_report(report, args.export, kind, *name_parts))
    else:
        presentation.scorecard(report).show(args.show, truncate=False)


def headline(spark: SparkSession, args: Namespace) -> None:
    """Report total volume, four rates, counts of rows, sellers and cities, and the date range."""
    summary = overview.headline(_load_metrics_from_args(spark, args), args.as_of)
    options.deliver(
        summary if args.export else presentation.format_report(summary), args
    )


def cities(spark: SparkSession, args: Namespace) -> None:
    """Report volume and eight rates per city."""
    _output_report(
        overview.city_overview(_load_metrics_from_args(spark, args), args.search),
        args,
        "city_performance",
    )


def sellers(spark: SparkSession, args: Namespace) -> None:
    """Report volume and eight rates per seller."""
    report = overview.seller_overview(_load_metrics_from_args(spark, args), args.search)
    _output_report(report, args, "seller_performance")


def menu(spark: SparkSession, args: Namespace) -> None:
    """List the sellers, and each seller's cities, available for drill-down."""
    options.deliver(drilldown.drill_options(_load_metrics_from_args(spark, args)), args)


def kpis(spark: SparkSession, args: Namespace) -> None:
    """Report volume and four rates for one seller."""
    _output_report(
        drilldown.seller_kpis(_load_metrics_from_args(spark, args), args.seller),
        args,
        "kpis",
        args.seller,
    )


def breakdown(spark: SparkSession, args: Namespace) -> None:
    """Report one seller's metrics by city."""
    report = drilldown.seller_city_breakdown(
        _load_metrics_from_args(spark, args), args.seller, args.search
    )
    _output_report(report, args, "city_breakdown", args.seller)


def trend(spark: SparkSession, args: Namespace) -> None:
    """Report the daily trend for one seller in one city."""
    report = drilldown.seller_city_trend(
        _load_metrics_from_args(spark, args), args.seller, args.city
    )
    _output_report(report, args, "daily", args.seller, args.city)


def pack(spark: SparkSession, args: Namespace) -> None:
    """Export the daily trends for every seller and city, as one CSV per seller."""
    exports.export_seller_pack(
        drilldown.lane_trends(_load_metrics_from_args(spark, args)), args.export
    )
