"""DuckDB reference queries for the jobs in ``comparisons``."""

from neighborframe.plans.common_sql import (
    GRADED_SAMPLES,
    MAE,
    RMSE,
    expand_per_feature,
    euclidean,
    holdout_ctes,
    with_row_position,
    predicted,
    scaled,
    predictions_per_k,
)

_ABS_DIFF = "abs(q.x[{i}] - t.x[{i}])"
_DISTANCE_BY_METRIC = f"""CASE metric
    WHEN 'euclidean' THEN {euclidean()}
    WHEN 'manhattan' THEN {expand_per_feature(_ABS_DIFF, separator=" + ")}
    ELSE greatest({expand_per_feature(_ABS_DIFF)}) END"""

DISTANCE_METRIC_COMPARISON = f"""
    WITH {holdout_ctes()},
    metrics AS (SELECT unnest(['euclidean', 'manhattan', 'chebyshev']) AS metric),
    asked AS (SELECT id, x, y, metric FROM test, metrics)
    SELECT metric, k, {MAE} AS mae, {RMSE} AS rmse
    FROM (SELECT metric, unnest([10, 16, 40]) AS k FROM metrics)
    LEFT JOIN {predictions_per_k("asked", "train", distance=_DISTANCE_BY_METRIC, per=["metric"])} USING (metric, k)
    GROUP BY metric, k"""

SCALER_COMPARISON = f"""
    WITH wines AS {with_row_position(GRADED_SAMPLES)},
    scalers AS (SELECT unnest(['none', 'min_max', 'standard', 'robust']) AS scaler),
    statistics AS (
        SELECT i, avg(x[i]) AS mean, stddev_pop(x[i]) AS deviation,
               list(x[i] ORDER BY x[i]) AS sorted,
               [sorted[ceil(j * len(sorted) / 4)::INT] FOR j IN [1, 2, 3]] AS quartile
        FROM wines, range(1, 12) positions(i) GROUP BY i),
    fitted AS (
        SELECT scaler, i, CASE scaler
            WHEN 'none' THEN [0, 1]
            WHEN 'min_max' THEN [sorted[1], sorted[-1] - sorted[1]]
            WHEN 'standard' THEN [mean, deviation]
            ELSE [quartile[2], quartile[3] - quartile[1]] END AS fit
        FROM statistics, scalers),
    copies AS (
        SELECT scaler, id, y, train,
               list(if(fit[2] = 0, 0, (x[i] - fit[1]) / fit[2]) ORDER BY i) AS x
        FROM wines, fitted GROUP BY scaler, id, y, train),
    train AS (FROM copies WHERE train),
    test AS (FROM copies WHERE NOT train)
    SELECT scaler, {MAE} AS mae, {RMSE} AS rmse
    FROM scalers
    LEFT JOIN {predicted("test", "train", on="q.scaler = t.scaler", per=["scaler"])} USING (scaler)
    GROUP BY scaler"""

PER_LAB_MODELS = f"""
    WITH wines AS {with_row_position(scaled(GRADED_SAMPLES, by="lab_id"), by="lab_id")},
    train AS (FROM wines WHERE train),
    test AS (FROM wines WHERE NOT train),
    scored AS {predicted("test", "train", on="q.lab_id IS NOT DISTINCT FROM t.lab_id")}
    SELECT lab_id, count(*) FILTER (train) AS train_rows, count(*) FILTER (NOT train) AS test_rows,
           {MAE} AS mae, {RMSE} AS rmse
    FROM wines LEFT JOIN (SELECT id, prediction FROM scored) USING (id) GROUP BY lab_id"""

_TRANSFER_PREDICTIONS = predicted(
    scaled("test", "train", by="train_color"),
    scaled("train", by="train_color"),
    on="q.train_color = t.train_color",
    per=["train_color"],
)

CROSS_COLOR_TRANSFER = f"""
    WITH wines AS (FROM {with_row_position(GRADED_SAMPLES, by="color")} WHERE color IN ('red', 'white')),
    models AS (SELECT unnest(['red', 'white', 'both']) AS train_color),
    train AS (FROM wines, models WHERE train AND train_color IN (color, 'both')),
    test AS (SELECT id, x, y, color AS test_color, train_color FROM wines, models WHERE NOT train),
    variants AS (
        SELECT train_color, test_color,
               (SELECT count(*) FROM train WHERE train_color = m.train_color) AS train_rows,
               (SELECT count(*) FROM wines WHERE color = test_color AND NOT train) AS test_rows
        FROM models m, (SELECT unnest(['red', 'white']) AS test_color))
    SELECT variants.*, {MAE} AS mae, {RMSE} AS rmse
    FROM variants LEFT JOIN {_TRANSFER_PREDICTIONS} USING (train_color, test_color) GROUP BY ALL"""
