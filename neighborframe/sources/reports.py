"""Format and write results as human-readable text reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, format_string
from pyspark.sql.types import DoubleType

from neighborframe.sources.folders import Folder

# Report formats: predictions have two decimals and metrics four.
PREDICTION_FORMAT = "Predicted Quality: %.2f | Features: %s"
METRIC_FORMAT = "%.4f"
UNDEFINED = "undefined"


def format_prediction_report(predictions: DataFrame) -> DataFrame:
    """Add a ``line`` column with each row's formatted ``prediction`` and ``features``."""
    features_text = array_join(col("features").cast("array<string>"), ", ")
    return predictions.withColumn(
        "line", format_string(PREDICTION_FORMAT, "prediction", features_text)
    )


def format_metric_report(metrics: DataFrame) -> DataFrame:
    """Unpivot a single-row table into ``position``, ``metric``, ``value`` and ``line`` columns."""
    stack_args = []
    for position, field in enumerate(metrics.schema):
        column = f"`{field.name}`"
        text_sql = (
            _format_metric_sql(column)
            if field.dataType == DoubleType()
            else f"string({column})"
        )
        stack_args.append(
            f"{position}, '{field.name}', double({column}), '{field.name}: ' || {text_sql}"
        )
    return metrics.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (position, metric, value, line)"
    )


def format_importance_report(importance: DataFrame) -> DataFrame:
    """Format the baseline RMSE, followed by one line per dropped feature."""
    rmse_sql = _format_metric_sql("rmse")
    delta_sql = _format_metric_sql("delta")
    return importance.selectExpr(
        "dropped_feature AS position",
        f"""if(dropped_feature < 0,
               'all features: rmse ' || {rmse_sql},
               format_string('without feature %d: rmse %s, delta %s',
                             dropped_feature, {rmse_sql}, {delta_sql})) AS line""",
    )


def format_sweep_report(sweep_df: DataFrame) -> DataFrame:
    """Format one line per k, followed by a summary line for the best k."""
    line_sql = f"format_string('k = %d: rmse %s', k, {_format_metric_sql('rmse')})"
    best_df = sweep_df.filter("is_best").selectExpr(
        "double('inf')", f"'best ' || {line_sql}"
    )
    return sweep_df.selectExpr("k AS position", f"{line_sql} AS line").union(best_df)


def write_lines(report: DataFrame, folder: Folder) -> None:
    """Write a report of any size as text files. Line order is not guaranteed."""
    with folder.new_version() as version:
        report.select("line").write.text(version.path)


def write_summary(report: DataFrame, folder: Folder) -> None:
    """Collect a small report (a line per metric, feature or k) into one file, by ``position``."""
    lines = sorted(report.select("position", "line").collect())
    with folder.new_version() as version:
        version.write_text("report.txt", "".join(f"{line}\n" for _, line in lines))


def _format_metric_sql(column: str) -> str:
    return f"if({column} IS NULL, '{UNDEFINED}', format_string('{METRIC_FORMAT}', {column}))"
