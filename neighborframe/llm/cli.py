"""Command-line interface for the corpus jobs."""

from __future__ import annotations

import inspect
import sys
from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from neighborframe.llm.jobs import JOBS
from neighborframe.session import build_session
from neighborframe.sources.folders import resolve_output_folder

Job = Callable[..., DataFrame]


def main(argv: Sequence[str] | None = None, jobs: Sequence[Job] = JOBS) -> int:
    """Run the selected job on a folder of tables, write its result and print the output path."""
    args = _build_parser(jobs).parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        args.master, dict(args.conf)
    )
    accepts_output = "output" in inspect.signature(args.job).parameters
    try:
        result = args.job(
            spark, args.tables, *([args.output] if accepts_output else [])
        )
    except ValueError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    print((resolve_output_folder(spark, args.output) / "result").write(result).path)
    return 0


def _build_parser(jobs: Sequence[Job]) -> ArgumentParser:
    parser = ArgumentParser(
        description="Prepare a text corpus for training language models."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        summary = inspect.getdoc(job).splitlines()[0]
        subparser = subparsers.add_parser(job.__name__, help=summary.replace("%", "%%"))
        subparser.set_defaults(job=job)
        subparser.add_argument("tables", help="the folder of Parquet tables")
        subparser.add_argument(
            "--output", required=True, help="the folder for the results"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
        subparser.add_argument(
            "--conf", action="append", default=[], type=_setting, metavar="KEY=VALUE"
        )
    return parser


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value
