"""DuckDB SQL reference queries for the jobs in ``validation``."""

from neighborframe.plans.common_sql import (
    GRADED_SAMPLES,
    MAE,
    RMSE,
    holdout_ctes,
    is_best,
    with_row_position,
    predicted,
    scaled,
    predictions_per_k,
    utc_day,
)

LEAVE_ONE_OUT_K_SWEEP = f"""
    WITH {holdout_ctes()},
    curve AS (
        SELECT k, {MAE} AS mae, {RMSE} AS rmse
        FROM {predictions_per_k("(SELECT id, x, y FROM wines)", "wines", on="q.id != t.id")} GROUP BY k)
    SELECT *, {is_best()} AS is_best FROM curve"""

CROSS_VALIDATED_K = f"""
    WITH {holdout_ctes()},
    folded AS (SELECT id, x, y, 10 * p // n AS fold FROM wines),
    folds AS (
        SELECT fold, k, {RMSE} AS rmse
        FROM {predictions_per_k("folded", "folded", on="q.fold != t.fold")} GROUP BY fold, k),
    curve AS (
        SELECT k, avg(rmse) AS mean_rmse, stddev_pop(rmse) AS stddev_rmse FROM folds GROUP BY k)
    SELECT *, {is_best("mean_rmse")} AS is_best FROM curve"""

TUNE_THEN_TEST = f"""
    WITH wines AS (FROM {with_row_position(GRADED_SAMPLES)} WHERE n >= 10),
    known AS (FROM wines WHERE train),
    test AS (FROM wines WHERE NOT train),
    fitting AS (FROM wines WHERE p < floor(0.8::DOUBLE * n)),
    validating AS (FROM known ANTI JOIN fitting USING (id)),
    best AS (
        SELECT k, {RMSE} AS validation_rmse
        FROM {predictions_per_k(scaled("validating", "fitting"), scaled("fitting"))}
        GROUP BY k ORDER BY round(validation_rmse, 9), k LIMIT 1)
    SELECT k AS best_k, validation_rmse, count(*) AS test_rows, {MAE} AS test_mae,
           {RMSE} AS test_rmse
    FROM {predictions_per_k(scaled("test", "known"), scaled("known"))} JOIN best USING (k)
    GROUP BY k, validation_rmse"""

_MONTHLY_SCORED = predicted(
    scaled("dated", "earlier", by="month_start"),
    scaled("earlier", by="month_start"),
    on="q.month_start = t.month_start",
)

WALK_FORWARD_BACKTEST = f"""
    WITH dated AS (
        SELECT id, x, y, date_trunc('month', {utc_day("measured_at")})::DATE AS month_start
        FROM {GRADED_SAMPLES} WHERE measured_at IS NOT NULL),
    earlier AS (
        SELECT id, x, y, months.month_start
        FROM dated JOIN (SELECT DISTINCT month_start FROM dated) months
            ON dated.month_start < months.month_start),
    sizes AS (SELECT month_start, count(*) AS train_rows FROM earlier GROUP BY month_start)
    SELECT month_start, train_rows, count(*) AS test_rows, {MAE} AS mae, {RMSE} AS rmse
    FROM {_MONTHLY_SCORED} JOIN sizes USING (month_start) GROUP BY month_start, train_rows"""

LEARNING_CURVE = f"""
    WITH {holdout_ctes()},
    sizes AS (
        SELECT range::INT AS tenths, (SELECT count(*) FROM train) * range // 10 AS train_rows
        FROM range(1, 11)),
    asked AS (SELECT id, x, y, tenths, train_rows FROM test, sizes)
    SELECT tenths, train_rows, {MAE} AS mae, {RMSE} AS rmse
    FROM sizes LEFT JOIN {predicted("asked", "train", on="t.p < train_rows", per=["tenths"])}
        USING (tenths, train_rows)
    GROUP BY tenths, train_rows"""
