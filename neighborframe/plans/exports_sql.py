"""DuckDB SQL reference queries for the jobs in ``exports``."""

from __future__ import annotations

from collections.abc import Sequence

from neighborframe.plans.common_sql import (
    CONFUSION_COUNTS,
    MAE,
    CLASSIFICATION_RATES,
    RMSE,
    expand_per_feature,
    euclidean,
    good,
    holdout_ctes,
    is_best,
    nearest,
    pooled,
    predictions_per_k,
)

_ALL = range(11)
_RED = (0, 1, 2, 4, 5, 6, 7, 9, 10)
_WHITE = (1, 4, 5)
_NUMBER_PATTERN = (
    r"^[[:space:]]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[[:space:]]*$"
)


def _validated_lines_sql(color: str, validated_indices: Sequence[int] = _ALL) -> str:
    return f"""(
        SELECT '{color}' AS color, line_no, string_split(rtrim(raw_line, ';'), ';') AS fields,
               [try_cast(regexp_extract(f, '{_NUMBER_PATTERN}', 1) AS DOUBLE) FOR f IN fields] AS numbers,
               [i FOR i IN {[*validated_indices, 11]} IF isfinite(numbers[i + 1]) IS NOT TRUE][1] AS bad,
               CASE WHEN raw_line = header THEN 'header' WHEN len(fields) < 12 THEN 'short'
                    WHEN bad IS NOT NULL THEN 'bad_number' ELSE 'ok' END AS verdict
        FROM {color}_lines, (SELECT arg_min(raw_line, line_no) AS header FROM {color}_lines))"""


def kept(
    color: str,
    feature_indices: Sequence[int] = _ALL,
    validated_indices: Sequence[int] = _ALL,
) -> str:
    """Return a subquery that selects an export's valid lines as labeled vectors."""
    return f"""(
        SELECT color, line_no AS id, [numbers[i + 1] FOR i IN {list(feature_indices)}] AS x,
               numbers[12] AS y
        FROM {_validated_lines_sql(color, validated_indices)} WHERE verdict = 'ok')"""


def _pooled_holdout_ctes(source_sql: str, width: int, k: int) -> str:
    """Return CTEs that define ``scored``: each test row with its vector's pooled prediction."""
    return f"""
        {holdout_ctes(source_sql, width)},
        pools AS (SELECT min(id) AS id, x, count(*) AS m FROM test GROUP BY x),
        guesses AS (
            SELECT id, {pooled(k)} AS prediction
            FROM {nearest("pools", "train", k, distance=euclidean(width))} GROUP BY id),
        scored AS (
            SELECT test.id, x, y, prediction
            FROM pools LEFT JOIN guesses USING (id) JOIN test USING (x))"""


def _evaluation_sql(scored_ctes: str) -> str:
    return f"""
        WITH {scored_ctes},
        centered AS (SELECT *, y - avg(y) OVER () AS deviation FROM scored)
        SELECT count(*) AS test_rows, {MAE} AS mae, avg((prediction - y) ** 2) AS mse,
               {RMSE} AS rmse, sum(deviation ** 2) AS ss_total,
               sum((prediction - y) ** 2) AS ss_residual,
               if(min(y) < max(y), 1 - ss_residual / ss_total, NULL) AS r2, {CONFUSION_COUNTS}, {CLASSIFICATION_RATES}
        FROM centered"""


def _importance_sql(color: str) -> str:
    ablated_distance = euclidean(counts="{i} != dropped + 1")
    return f"""
        WITH {holdout_ctes(kept(color))},
        variants AS (SELECT range::INT AS dropped FROM range(-1, 11)),
        asked AS (
            SELECT id, x, y, dropped, count(*) OVER (
                PARTITION BY dropped, {expand_per_feature("if({i} = dropped + 1, 0, x[{i}])")}) AS m
            FROM test, variants),
        scored AS (
            SELECT dropped, id, y, {pooled(10)} AS prediction
            FROM {nearest("asked", "train", 10, distance=ablated_distance, per=["dropped"])} GROUP BY ALL),
        errors AS (
            SELECT dropped, {RMSE} AS rmse
            FROM variants LEFT JOIN scored USING (dropped) GROUP BY dropped)
        SELECT dropped AS dropped_feature, rmse,
               rmse - (SELECT rmse FROM errors WHERE dropped = -1) AS delta
        FROM errors"""


def _k_sweep_sql(source_sql: str, width: int) -> str:
    return f"""
        WITH {holdout_ctes(source_sql, width)},
        curve AS (
            SELECT k, {RMSE} AS rmse
            FROM (SELECT range::INT AS k FROM range(1, 101))
            LEFT JOIN {predictions_per_k("test", "train", distance=euclidean(width))} USING (k) GROUP BY k)
        SELECT k, rmse, {is_best()} AS is_best FROM curve"""


_WHITE_SCORED = _pooled_holdout_ctes(kept("white", _WHITE, _WHITE), 3, 40)

LINES_INGEST = f"""
    SELECT color, id AS line_no, row_number() OVER (PARTITION BY color ORDER BY id) - 1 AS row_idx,
           x AS features, y AS label
    FROM ({kept("red")} UNION ALL {kept("white")})"""

LINES_VALIDATION_REPORT = f"""
    WITH judged AS ({_validated_lines_sql("red")} UNION ALL {_validated_lines_sql("white")})
    SELECT color, verdict, if(verdict = 'bad_number', bad, -1) AS bad_field,
           count(*) AS line_count, min(line_no) AS first_line_no,
           color NOT IN (SELECT color FROM judged WHERE verdict = 'bad_number') AS strict_pass
    FROM judged GROUP BY color, verdict, bad_field"""

RED_HOLDOUT_PREDICTIONS = f"""
    WITH {_pooled_holdout_ctes(kept("red"), 11, 10)}
    SELECT id AS first_line_no, m AS test_rows, x AS features, prediction
    FROM pools JOIN guesses USING (id)"""

RED_HOLDOUT_EVALUATION = _evaluation_sql(_pooled_holdout_ctes(kept("red", _RED), 9, 16))
WHITE_HOLDOUT_EVALUATION = _evaluation_sql(_WHITE_SCORED)
RED_FEATURE_IMPORTANCE = _importance_sql("red")
WHITE_FEATURE_IMPORTANCE = _importance_sql("white")
RED_K_SWEEP = _k_sweep_sql(kept("red", _RED), 9)

WHITE_TUNING_CURVE = f"""
    SELECT k, rmse, min(rmse) OVER () AS min_rmse, min(k) FILTER (is_best) OVER () AS best_k
    FROM ({_k_sweep_sql(kept("white", _WHITE, _WHITE), 3)})"""

WHITE_HOLDOUT_CLASSES = f"""
    WITH {_WHITE_SCORED}
    SELECT id AS line_no, y AS label, prediction, try_cast(floor(y + 0.5) AS INT) AS actual_class,
           try_cast(floor(prediction + 0.5) AS INT) AS predicted_class,
           {good("y")} AS is_good, {good("prediction")} AS predicted_good
    FROM scored"""
