"""DuckDB reference SQL for the final output of the jobs in ``monitoring``."""

from neighborframe.plans.common_sql import (
    ALL_ASSAYS,
    VALID_ASSAYS,
    CONFUSION_COUNTS,
    MAE,
    PANEL,
    RMSE,
    SCORES,
    expand_per_feature,
    ranges,
    utc_day,
    valid,
)

STREAM_RUNNING_RANGES = f"""
    SELECT lab_id, i::INT AS feature_index, count(*) AS assays, min(x[i + 1]) AS min_value,
           max(x[i + 1]) AS max_value, avg(x[i + 1]) AS mean_value
    FROM {VALID_ASSAYS}, range(11) positions(i) GROUP BY lab_id, i"""

_OUT_OF_RANGE = expand_per_feature(
    "x[{i}] NOT BETWEEN lo[{i}] AND hi[{i}]", separator=" OR "
)

STREAM_RANGE_ALERTS = f"""
    SELECT {utc_day("coalesce(measured_at, received_at)")} AS measured_day, count(*) AS assays,
           count(*) FILTER (NOT {valid("x")}) AS invalid_assays,
           count(*) FILTER (epoch_us(received_at) - epoch_us(measured_at) > 24 * 3600e6)
               AS late_assays,
           count(*) FILTER ({valid("x")} AND ({_OUT_OF_RANGE})) AS out_of_range,
           invalid_assays + out_of_range > assays / 10 AS alert
    FROM {ALL_ASSAYS} LEFT JOIN {ranges(PANEL)} ON true GROUP BY measured_day"""

STREAM_DAILY_METRICS = f"""
    SELECT model_name, {utc_day("scored_at")} AS scored_day, count(*) AS scored_rows,
           {MAE} AS mae, {RMSE} AS rmse, {CONFUSION_COUNTS}
    FROM {SCORES} GROUP BY model_name, scored_day"""
