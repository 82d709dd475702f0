"""Jobs over raw text exports: ingestion, prediction, evaluation, feature importance and k tuning.

The generic functions accept any DataFrame of numbered lines; the jobs below configure them for the
red and white exports. Feature ranges are fitted before holding out the last 10% of the file, which
causes minor test set leakage. See ``plans.validation`` for stricter validation schemes.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from neighborframe.functions.grades import GOOD_GRADE_THRESHOLD, is_good, round_to_class
from neighborframe.operators.holdout import TRAIN_FRACTION, Holdout
from neighborframe.operators.importance import leave_one_feature_out
from neighborframe.operators.metrics import evaluate
from neighborframe.operators.ordering import with_row_index
from neighborframe.operators.parsing import (
    BadNumberError,
    LineFormat,
    get_header,
    select_valid_lines,
    parse_lines,
    select_rejected_lines,
    validate_numbers,
)
from neighborframe.operators.prediction import attach_labels, predict_pooled
from neighborframe.operators.small import materialize_summary
from neighborframe.operators.tuning import k_sweep, tuning_curve
from neighborframe.sources import reports
from neighborframe.sources.folders import Folder, resolve_output_folder
from neighborframe.sources.shared import checkpoint_df
from neighborframe.sources.tables import read_table
from neighborframe.wine import ALL_FEATURES, COLORS, DEFAULT_K, K_RANGE, PRESETS, WIDTH

__all__ = [
    "lines_ingest",
    "lines_validation_report",
    "red_feature_importance",
    "red_holdout_evaluation",
    "red_holdout_predictions",
    "red_k_sweep",
    "red_metric_report",
    "white_feature_importance",
    "white_holdout_classes",
    "white_holdout_evaluation",
    "white_prediction_report",
    "white_tuning_curve",
]

# The label field comes after the features. The red model requires its unused fields to be numeric
# too, while the white model does not validate its unused fields.
FULL_FORMAT = LineFormat(ALL_FEATURES, label=WIDTH)
RED_FORMAT = LineFormat(PRESETS["red"].features, label=WIDTH, also_check=ALL_FEATURES)
WHITE_FORMAT = LineFormat(PRESETS["white"].features, label=WIDTH)


def ingest_exports(
    exports: Mapping[str, DataFrame],
    layout: LineFormat,
    output: Folder,
    strict: bool = False,
) -> DataFrame:
    """Write each color's valid lines to ``vectors`` and its rejected lines to ``quarantine``."""
    parsed_df = checkpoint_df(_parse_exports(exports, layout))
    (output / "quarantine").write(select_rejected_lines(parsed_df, keep=["color"]))
    if strict:
        _require_numbers_by_color(parsed_df, exports)
    indexed_df = with_row_index(
        select_valid_lines(parsed_df, keep=["color"]), ["id"], by=["color"]
    )
    vectors_df = indexed_df.selectExpr(
        "color", "id AS line_no", "row_idx", "features", "label"
    )
    return (output / "vectors").write(vectors_df).read()


def validate_exports(
    exports: Mapping[str, DataFrame], layout: LineFormat, strict: bool = False
) -> DataFrame:
    """Count each export's lines by validation result and flag whether it passes strict mode."""
    parsed_df = _parse_exports(exports, layout)
    if strict:
        _require_numbers_by_color(parsed_df, exports)
    return (
        parsed_df.groupBy("color", "verdict", "bad_field")
        .agg(count("*").alias("line_count"), F.min("line_no").alias("first_line_no"))
        .selectExpr(
            "*",
            "every(verdict != 'bad_number') OVER (PARTITION BY color) AS strict_pass",
        )
    )


def prepare_export_holdout(
    lines_df: DataFrame,
    layout: LineFormat,
    output: Folder,
    strict: bool = False,
    fraction: float = TRAIN_FRACTION,
) -> Holdout:
    """Parse an export once, quarantine its rejected lines, then scale and split the rest."""
    parsed_df = checkpoint_df(parse_lines(lines_df, get_header(lines_df), layout))
    (output / "quarantine").write(select_rejected_lines(parsed_df))
    if strict:
        validate_numbers(parsed_df)
    return Holdout.split(select_valid_lines(parsed_df), len(layout.features), fraction)


def report_predictions(holdout: Holdout, k: int, output: Folder) -> DataFrame:
    """Predict each distinct test vector, pooling duplicates, and write one report line each."""
    predictions_df = checkpoint_df(
        predict_pooled(holdout.index, holdout.test, k).selectExpr(
            "first_id AS first_line_no", "copies AS test_rows", "features", "prediction"
        )
    )
    report_df = reports.format_prediction_report(
        predictions_df.filter("prediction IS NOT NULL")
    )
    reports.write_lines(report_df, output / "predictions")
    return predictions_df


def report_evaluation(
    holdout: Holdout, k: int, output: Folder, threshold: int = GOOD_GRADE_THRESHOLD
) -> DataFrame:
    """Write the predictions and their metrics. Classes at or above ``threshold`` count as good."""
    scored_df = attach_labels(
        report_predictions(holdout, k, output), holdout.test, ["features"]
    )
    # The labels' total sum of squares is defined even when there are no predictions.
    ss_total = expr("var_pop(label) * count(label) AS label_scatter")
    metrics_df = materialize_summary(
        evaluate(scored_df, threshold=threshold, also=[ss_total])
        .withColumnRenamed("row_count", "test_rows")
        .withColumn("ss_total", col("label_scatter"))
        .drop("scored_rows", "mean_actual", "label_scatter")
    )
    reports.write_summary(reports.format_metric_report(metrics_df), output / "metrics")
    return metrics_df


def report_importance(holdout: Holdout, k: int, output: Folder) -> DataFrame:
    """Write the change in pooled holdout error when each feature is left out."""
    ablation_df = leave_one_feature_out(holdout.index, holdout.test, k, pooled=True)
    importance_df = materialize_summary(
        ablation_df.selectExpr("feature AS dropped_feature", "rmse", "delta")
    )
    reports.write_summary(
        reports.format_importance_report(importance_df), output / "importance"
    )
    return importance_df


def report_sweep(holdout: Holdout, ks: Sequence[int], output: Folder) -> DataFrame:
    """Write the holdout error for each k, along with the best k."""
    sweep_df = materialize_summary(k_sweep(holdout, ks).drop("mae"))
    reports.write_summary(reports.format_sweep_report(sweep_df), output / "sweep")
    return sweep_df


def write_tuning_curve(
    holdout: Holdout, ks: Sequence[int], output: Folder
) -> DataFrame:
    """Write the data for plotting error against k."""
    return (output / "tuning_curve").write(tuning_curve(k_sweep(holdout, ks))).read()


def lines_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the red and white exports into one table of labeled vectors.

    Returns one row per valid line, with ``row_idx`` numbering each color's valid lines in file
    order. Downstream jobs can read the stored table instead of parsing the text again.
    """
    return ingest_exports(
        _read_exports(spark, data_dir),
        FULL_FORMAT,
        resolve_output_folder(spark, output),
    )


def lines_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines of both exports by validation result.

    Returns one row per color, verdict and failing field, with the first matching line number.
    ``strict_pass`` indicates whether the export would pass in strict mode.
    """
    return validate_exports(_read_exports(spark, data_dir), FULL_FORMAT)


def red_holdout_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the last 10% of the red export using all features and 10 neighbors.

    Duplicate test vectors are pooled, so there is one row per distinct vector, keyed by its first
    line number. The same rows are written as a text report.
    """
    holdout, folder = _load_export_holdout(
        spark, data_dir, "red_lines", FULL_FORMAT, output
    )
    return report_predictions(holdout, DEFAULT_K, folder).filter(
        "prediction IS NOT NULL"
    )


def red_holdout_evaluation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate the standard red model: 16 neighbors, excluding residual sugar and pH.

    Returns one row with regression metrics for the predicted grades and classification metrics for
    identifying good wines. Predictions and metrics are also written as text reports.
    """
    holdout, folder = _load_export_holdout(
        spark, data_dir, "red_lines", RED_FORMAT, output
    )
    return report_evaluation(holdout, PRESETS["red"].k, folder)


def white_holdout_evaluation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate the standard white model: 40 neighbors on three features.

    Produces the same outputs as ``red_holdout_evaluation``. Only those three fields and the grade
    must be numeric for a line to be valid.
    """
    holdout, folder = _load_export_holdout(
        spark, data_dir, "white_lines", WHITE_FORMAT, output
    )
    return report_evaluation(holdout, PRESETS["white"].k, folder)


def red_metric_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the red model's metrics, one per row, each with its report line.

    This long format suits dashboards and logs better than a single wide row.
    """
    return reports.format_metric_report(red_holdout_evaluation(spark, data_dir, output))


def white_prediction_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the white model's predictions with their report lines.

    There is one row per distinct test vector, with the number of test lines that share it.
    """
    holdout, folder = _load_export_holdout(
        spark, data_dir, "white_lines", WHITE_FORMAT, output
    )
    predictions_df = report_predictions(holdout, PRESETS["white"].k, folder)
    return reports.format_prediction_report(
        predictions_df.filter("prediction IS NOT NULL")
    ).drop("features")


def white_holdout_classes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the predicted and actual class of every white test line.

    These are the rows behind the confusion matrix, useful for tracing a false negative or false
    positive back to its source line.
    """
    holdout, _ = _load_export_holdout(
        spark, data_dir, "white_lines", WHITE_FORMAT, output
    )
    predictions_df = predict_pooled(holdout.index, holdout.test, PRESETS["white"].k)
    return attach_labels(predictions_df, holdout.test, ["features"]).select(
        col("id").alias("line_no"),
        "label",
        "prediction",
        round_to_class("label").alias("actual_class"),
        round_to_class("prediction").alias("predicted_class"),
        is_good("label").alias("is_good"),
        is_good("prediction").alias("predicted_good"),
    )


def red_feature_importance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute leave-one-out feature importance for red wines.

    Returns the holdout ``rmse`` with each feature dropped, plus a baseline row (feature -1) that
    uses all features. A larger ``delta`` means a more important feature.
    """
    holdout, folder = _load_export_holdout(
        spark, data_dir, "red_lines", FULL_FORMAT, output
    )
    return report_importance(holdout, DEFAULT_K, folder)


def white_feature_importance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute leave-one-out feature importance for white wines.

    Produces the same outputs as ``red_feature_importance``.
    """
    holdout, folder = _load_export_holdout(
        spark, data_dir, "white_lines", FULL_FORMAT, output
    )
    return report_importance(holdout, DEFAULT_K, folder)


def red_k_sweep(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sweep k from 1 to 100 on the red model's features.

    Returns the holdout ``rmse`` per ``k``, with the best one flagged. Test lines are not pooled.
    """
    holdout, folder = _load_export_holdout(
        spark, data_dir, "red_lines", RED_FORMAT, output
    )
    return report_sweep(holdout, K_RANGE, folder)


def white_tuning_curve(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the data for plotting error against k on the white model's features.

    Returns one row per ``k`` from 1 to 100. Each row includes the minimum, to annotate the plot.
    """
    holdout, folder = _load_export_holdout(
        spark, data_dir, "white_lines", WHITE_FORMAT, output
    )
    return write_tuning_curve(holdout, K_RANGE, folder)


def _load_export_holdout(
    spark: SparkSession,
    data_dir: str,
    table: str,
    layout: LineFormat,
    output: str | None,
) -> tuple[Holdout, Folder]:
    folder = resolve_output_folder(spark, output)
    return (
        prepare_export_holdout(read_table(spark, data_dir, table), layout, folder),
        folder,
    )


def _read_exports(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {color: read_table(spark, data_dir, f"{color}_lines") for color in COLORS}


def _parse_exports(exports: Mapping[str, DataFrame], layout: LineFormat) -> DataFrame:
    parsed_dfs = (
        parse_lines(lines_df, get_header(lines_df), layout).withColumn(
            "color", lit(color)
        )
        for color, lines_df in exports.items()
    )
    return reduce(DataFrame.union, parsed_dfs)


def _require_numbers_by_color(parsed_df: DataFrame, colors: Iterable[str]) -> None:
    for color in colors:
        try:
            validate_numbers(parsed_df.filter(col("color") == color))
        except BadNumberError as error:
            raise BadNumberError(f"{color} export, {error}") from None
