"""Command-line interface."""

from __future__ import annotations

import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from neighborframe.catalog import JOBS
from neighborframe.functions.grades import GOOD_GRADE_THRESHOLD
from neighborframe.functions.vectors import exclude_positions
from neighborframe.models.neighbor import NeighborModel
from neighborframe.operators.holdout import TRAIN_FRACTION, Holdout
from neighborframe.operators.parsing import LineFormat
from neighborframe.plans import exports, scoring, selection
from neighborframe.session import build_session
from neighborframe.sources.folders import Folder, resolve_output_folder
from neighborframe.sources.records import (
    filter_graded_samples,
    filter_graded_panel,
    valid_assays,
)
from neighborframe.sources.reports import format_metric_report
from neighborframe.sources.text import read_lines
from neighborframe.wine import COLORS, DEFAULT_K, K_RANGE, WIDTH

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and show the first rows of its result."""
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name:35}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    spark = SparkSession.getActiveSession() or build_session(
        options.master, dict(options.conf)
    )
    try:
        result = options.run(spark, options)
    except (ValueError, FileNotFoundError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if result is not None:
        result.show(options.show, truncate=60)
    return 0


def _run_job(spark: SparkSession, options: Namespace) -> DataFrame:
    """run a named job on a folder of tables and store its result"""
    job = JOBS[options.job]
    accepts_output = "output" in inspect.signature(job).parameters
    result = (
        job(spark, options.tables, options.output)
        if accepts_output
        else job(spark, options.tables)
    )
    result_folder = (_get_output_folder(spark, options) / "result").write(result)
    print(f"stored as Parquet in {result_folder.path}")
    return result_folder.read()


def _print_table_paths(spark: SparkSession, options: Namespace) -> None:
    """print the Parquet folder of a stored table's current version, or those of all its parts"""
    table = Folder(spark, options.input)
    for version in table.versions() if options.parts else [table.latest()]:
        print(version.path)


def _export_table(spark: SparkSession, options: Namespace) -> None:
    """copy a stored table to a new folder that any Parquet reader can open"""
    table = Folder(spark, options.input)
    (table.read_parts() if options.parts else table.read()).write.parquet(
        options.output
    )


def _ingest(spark: SparkSession, options: Namespace) -> DataFrame:
    """load text exports into one typed table"""
    return exports.ingest_exports(
        _read_exports(spark, options),
        _build_line_format(options),
        _get_output_folder(spark, options),
        options.strict,
    )


def _validate(spark: SparkSession, options: Namespace) -> DataFrame:
    """validate every line of text exports and report the results"""
    report = exports.validate_exports(
        _read_exports(spark, options), _build_line_format(options), options.strict
    )
    return report.orderBy("color", "verdict", "bad_field")


def _predict(spark: SparkSession, options: Namespace) -> DataFrame:
    """predict the held-out lines of an export"""
    return exports.report_predictions(
        _build_holdout(spark, options), options.k, _get_output_folder(spark, options)
    )


def _evaluate(spark: SparkSession, options: Namespace) -> DataFrame:
    """predict the held-out lines of an export and report the metrics"""
    metrics = exports.report_evaluation(
        _build_holdout(spark, options),
        options.k,
        _get_output_folder(spark, options),
        options.threshold,
    )
    return format_metric_report(metrics).select("line")


def _importance(spark: SparkSession, options: Namespace) -> DataFrame:
    """report the error without each feature of an export"""
    holdout = _build_holdout(spark, options)
    output = _get_output_folder(spark, options)
    return exports.report_importance(holdout, options.k, output).orderBy(
        "dropped_feature"
    )


def _sweep(spark: SparkSession, options: Namespace) -> DataFrame:
    """report the error for each k on an export, and the best k"""
    holdout = _build_holdout(spark, options)
    output = _get_output_folder(spark, options)
    return exports.report_sweep(holdout, _get_k_range(options), output).orderBy(
        "rmse", "k"
    )


def _build_error_curve(spark: SparkSession, options: Namespace) -> DataFrame:
    """store the table for a chart of error against k on an export"""
    holdout = _build_holdout(spark, options)
    output = _get_output_folder(spark, options)
    return exports.write_tuning_curve(holdout, _get_k_range(options), output).orderBy(
        "k"
    )


def _run_study(spark: SparkSession, options: Namespace) -> DataFrame:
    """select features, tune k and save the model, on a table of samples"""
    samples = filter_graded_samples(spark.read.parquet(options.input))
    return selection.select_features_and_tune(
        samples,
        WIDTH,
        options.k,
        _get_k_range(options),
        _get_output_folder(spark, options),
    )


def _fit_color_models(spark: SparkSession, options: Namespace) -> None:
    """save the red and the white model, fitted on a table of panel wines"""
    panel = filter_graded_panel(spark.read.parquet(options.input))
    scoring.save_color_models(panel, _get_output_folder(spark, options))


def _score_by_color(spark: SparkSession, options: Namespace) -> DataFrame:
    """score a table of assays with saved red and white models"""
    models = scoring.load_color_models(Folder(spark, options.model))
    return scoring.score_feed(
        spark.read.parquet(options.input), models, _get_output_folder(spark, options)
    )


def _score(spark: SparkSession, options: Namespace) -> DataFrame:
    """score a table of assays with one saved neighbor model"""
    model = NeighborModel.load(Folder(spark, options.model))
    feed = spark.read.parquet(options.input)
    if options.recall < 1:
        model = model.approximate(valid_assays(feed), options.recall)
    return scoring.apply_model(feed, model, _get_output_folder(spark, options))


def _get_output_folder(spark: SparkSession, options: Namespace) -> Folder:
    return resolve_output_folder(spark, options.output)


def _read_exports(spark: SparkSession, options: Namespace) -> dict[str, DataFrame]:
    paths = {color: path for color in COLORS if (path := getattr(options, color))}
    if not paths:
        raise ValueError("name at least one export with --red or --white")
    return {color: read_lines(spark, path) for color, path in paths.items()}


def _build_line_format(options: Namespace) -> LineFormat:
    requested_fields = options.features or range(options.label)
    features = exclude_positions(requested_fields, options.drop)
    return LineFormat(
        features,
        options.label,
        also_check=requested_fields,
        separator=options.separator,
    )


def _build_holdout(spark: SparkSession, options: Namespace) -> Holdout:
    lines = read_lines(spark, options.input)
    output = _get_output_folder(spark, options)
    return exports.prepare_export_holdout(
        lines, _build_line_format(options), output, options.strict, options.fraction
    )


def _get_k_range(options: Namespace) -> range:
    if options.k_range[0] > options.k_range[1]:
        raise ValueError("--k-range must not be empty")
    return range(options.k_range[0], options.k_range[1] + 1)


def positive(text: str) -> int:
    """Parse an argument as a positive integer."""
    if int(text) < 1:
        raise ValueError(text)
    return int(text)


def setting(text: str) -> tuple[str, str]:
    """Parse an argument of the form key=value."""
    key, value = text.split("=", 1)
    return key, value


_FIELD_LIST_OPTIONS = {"type": int, "nargs": "+", "default": (), "metavar": "FIELD"}
_ARGUMENTS = {
    "job": {"choices": JOBS, "metavar": "job", "help": "a name that 'jobs' lists"},
    "input": {"help": "a file or folder"},
    "--tables": {"required": True, "help": "the folder with the Parquet tables"},
    "--output": {
        "required": True,
        "help": "the folder for all that the command writes",
    },
    "--model": {"required": True, "help": "the folder of the saved model or models"},
    "--red": {"help": "the red export"},
    "--white": {"help": "the white export"},
    "--features": {
        **_FIELD_LIST_OPTIONS,
        "help": "read only these fields, from 0 (default: all)",
    },
    "--drop": {**_FIELD_LIST_OPTIONS, "help": "check these fields but don't use them"},
    "--label": {
        "type": int,
        "default": WIDTH,
        "help": "the label's field (default: %(default)s)",
    },
    "--separator": {"default": ";", "help": "between fields (default: %(default)s)"},
    "--strict": {"action": "store_true", "help": "fail on the first bad number"},
    "--fraction": {
        "type": float,
        "default": TRAIN_FRACTION,
        "help": "the share of lines that train (default: %(default)s)",
    },
    "--k": {
        "type": positive,
        "default": DEFAULT_K,
        "help": "neighbors (default: %(default)s)",
    },
    "--k-range": {
        "type": positive,
        "nargs": 2,
        "default": (K_RANGE[0], K_RANGE[-1]),
        "metavar": ("FIRST", "LAST"),
        "help": "the values of k to try (default: %(default)s)",
    },
    "--threshold": {
        "type": int,
        "default": GOOD_GRADE_THRESHOLD,
        "help": "the lowest good grade (default: %(default)s)",
    },
    "--recall": {
        "type": float,
        "default": 1.0,
        "help": "the share of true neighbors to find (default: as the model was saved)",
    },
    "--parts": {
        "action": "store_true",
        "help": "the table is one that a stream appends to",
    },
    "--show": {
        "type": int,
        "default": 30,
        "metavar": "ROWS",
        "help": "result rows to show",
    },
    "--master": {"help": "the Spark master, unless spark-submit sets it"},
    "--conf": {
        "type": setting,
        "action": "append",
        "default": [],
        "help": "a Spark key=value",
    },
}

_LINE_FORMAT_ARGS = ("--features", "--drop", "--label", "--separator", "--strict")
_HOLDOUT_ARGS = ("input", "--output", *_LINE_FORMAT_ARGS, "--fraction")
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {
    "run": (_run_job, ("job", "--tables", "--output")),
    "ingest": (_ingest, ("--red", "--white", "--output", *_LINE_FORMAT_ARGS)),
    "validate": (_validate, ("--red", "--white", *_LINE_FORMAT_ARGS)),
    "predict": (_predict, (*_HOLDOUT_ARGS, "--k")),
    "evaluate": (_evaluate, (*_HOLDOUT_ARGS, "--k", "--threshold")),
    "importance": (_importance, (*_HOLDOUT_ARGS, "--k")),
    "sweep": (_sweep, (*_HOLDOUT_ARGS, "--k-range")),
    "curve": (_build_error_curve, (*_HOLDOUT_ARGS, "--k-range")),
    "study": (_run_study, ("input", "--output", "--k", "--k-range")),
    "fit-colors": (_fit_color_models, ("input", "--output")),
    "score-colors": (_score_by_color, ("input", "--model", "--output")),
    "score": (_score, ("input", "--model", "--output", "--recall")),
    "locate": (_print_table_paths, ("input", "--parts")),
    "export": (_export_table, ("input", "--output", "--parts")),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "neighborframe", description="Nearest-neighbor regression on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("jobs", help="list the named jobs")
    for name, (command, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(run=command)
        for argument in (*arguments, "--show", "--master", "--conf"):
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser
