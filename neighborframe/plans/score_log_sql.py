"""DuckDB SQL reference queries for the jobs in ``score_log``."""

from neighborframe.plans.common_sql import (
    CONFUSION_COUNTS,
    MAE,
    CLASSIFICATION_RATES,
    RMSE,
    SCORES,
    good,
    grade,
)

_MODELS = "(SELECT model_name, count(DISTINCT score_id) AS logged FROM score_log GROUP BY ALL)"

REGRESSION_METRICS = f"""
    WITH centered AS (
        SELECT *, y - avg(y) OVER (PARTITION BY model_name) AS deviation FROM {SCORES})
    SELECT model_name, count(y) AS scored_rows, logged - count(y) AS skipped_rows, {MAE} AS mae,
           avg((prediction - y) ** 2) AS mse, {RMSE} AS rmse, avg(y) AS mean_actual,
           sum(deviation ** 2) AS ss_total, sum((prediction - y) ** 2) AS ss_residual,
           if(min(y) < max(y), 1 - ss_residual / ss_total, NULL) AS r2
    FROM {_MODELS} LEFT JOIN centered USING (model_name) GROUP BY model_name, logged"""

CLASSIFICATION_METRICS = f"""
    SELECT model_name, {CONFUSION_COUNTS}, {CLASSIFICATION_RATES}
    FROM {_MODELS} LEFT JOIN {SCORES} USING (model_name) GROUP BY model_name"""

TOLERANCE_CONFUSION_MATRIX = f"""
    WITH cells AS (
        SELECT model_name, error_tolerance, {grade("y")} AS actual_class,
               if(abs(prediction - y) <= error_tolerance, {grade("y")}, {grade("prediction")})
                   AS predicted_class,
               count(*) AS row_count
        FROM {SCORES}, (SELECT unnest([0, 0.25, 0.5, 1])::DOUBLE AS error_tolerance) GROUP BY ALL)
    SELECT *, row_count / sum(row_count) OVER (
        PARTITION BY model_name, error_tolerance, actual_class) AS class_share
    FROM cells"""

_CUMULATIVE_COUNTS = f"""(
    SELECT model_name, prediction, {good("y")} AS good,
           count(*) FILTER (good) OVER at_least AS tp,
           count(*) FILTER (NOT good) OVER at_least AS fp,
           count(*) FILTER (good) OVER (PARTITION BY model_name) - tp AS fn,
           count(*) FILTER (NOT good) OVER (PARTITION BY model_name) - fp AS others_below,
           count(*) FILTER (NOT good) OVER (PARTITION BY model_name, prediction) AS others_tied
    FROM {SCORES} WINDOW at_least AS (PARTITION BY model_name ORDER BY prediction DESC))"""

THRESHOLD_SWEEP = f"""
    WITH curve AS (
        SELECT DISTINCT model_name, prediction AS cutoff, tp, fp, fn, tp / (tp + fp) AS "precision",
               coalesce(tp / nullif(tp + fn, 0), 0) AS recall, 2 * tp / (2 * tp + fp + fn) AS f1
        FROM {_CUMULATIVE_COUNTS})
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, cutoff) = 1 AS is_best
    FROM curve"""

RANKING_QUALITY = f"""
    SELECT model_name, count(*) FILTER (good) AS good_rows,
           count(*) FILTER (NOT good) AS other_rows,
           avg(others_below + others_tied / 2) FILTER (good) / nullif(other_rows, 0) AS roc_auc,
           avg(tp / (tp + fp)) FILTER (good) AS average_precision
    FROM {_CUMULATIVE_COUNTS} GROUP BY model_name"""

CALIBRATION_DECILES = f"""
    WITH placed AS (
        SELECT *, count(*) OVER (PARTITION BY model_name) AS n,
               row_number() OVER (PARTITION BY model_name ORDER BY prediction, score_id) - 1 AS p
        FROM {SCORES})
    SELECT model_name, (10 * p // n + 1)::INT AS decile, count(*) AS row_count,
           min(prediction) AS min_prediction, max(prediction) AS max_prediction,
           avg(prediction) AS mean_prediction, avg(y) AS mean_actual, {RMSE} AS rmse
    FROM placed GROUP BY model_name, decile"""

PAIRED_MODEL_COMPARISON = f"""
    WITH latest AS (
        SELECT model_name, query_id, abs(prediction - y) AS miss FROM {SCORES}
        QUALIFY row_number() OVER (
            PARTITION BY model_name, query_id ORDER BY scored_at DESC, score_id DESC) = 1)
    SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS shared_queries,
           sqrt(avg(a.miss ** 2)) AS rmse_a, sqrt(avg(b.miss ** 2)) AS rmse_b,
           count(*) FILTER (a.miss < b.miss) AS wins_a, count(*) FILTER (b.miss < a.miss) AS wins_b,
           count(*) FILTER (a.miss = b.miss) AS draws
    FROM latest a JOIN latest b ON a.query_id = b.query_id AND a.model_name < b.model_name
    GROUP BY model_a, model_b"""
