"""Run one corpus operator over a folder of tables, and store its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from lanegauge.llm import queries
from lanegauge.session import build_session
from lanegauge.sources.scratch import discarding_intermediates

_JOBS = (
    queries.page_main_text,
    queries.archived_captures,
    queries.quality_scores,
    queries.jaccard_groups,
    queries.embedding_groups,
    queries.benchmark_contamination,
    queries.personal_data_spans,
    queries.secret_spans,
    queries.curriculum_mix,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected on the command line. Fails if the output folder already exists."""
    parser = ArgumentParser(prog="python -m lanegauge.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for job in _JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "tables", help="the folder with documents.parquet and the like"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = build_session(f"lanegauge {args.command}")
    with discarding_intermediates(spark):
        args.job(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
