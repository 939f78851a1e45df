"""Delivery-performance analytics on Spark.

The exit status is 0 on success, 1 if the job failed and 2 if the arguments were invalid.
"""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from lanegauge.cli import building, reporting, streaming, uploading
from lanegauge.session import build_session
from lanegauge.sources.scratch import discarding_intermediates

log = logging.getLogger("lanegauge")


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="lanegauge", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in (building, uploading, reporting, streaming):
        module.register(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        spark = build_session(f"lanegauge {args.command}")
        with discarding_intermediates(spark):
            args.run(spark, args)
    except (ValueError, OSError, AnalysisException) as error:
        log.error("%s failed: %s", args.command, error)
        return 1
    except Exception:
        log.exception("%s failed", args.command)
        return 1
    return 0
