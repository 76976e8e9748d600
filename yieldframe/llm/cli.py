"""Command-line interface for the corpus jobs."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from yieldframe.runtime import build_session

Job = Callable[[SparkSession, str], DataFrame]


def run_job(jobs: Sequence[Job], argv: Sequence[str] | None = None) -> None:
    """Run the job selected on the command line and write its result to a new directory as Parquet."""
    parser = argparse.ArgumentParser(
        description="Prepare a text corpus for training on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%"), description=job.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="folder of the corpus tables"
        )
        subparser.add_argument(
            "--output",
            required=True,
            help="folder for the result; it must not exist yet",
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.data).write.parquet(args.output)
