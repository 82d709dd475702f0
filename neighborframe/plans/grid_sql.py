"""DuckDB SQL reference query for the job in ``grid``."""

from neighborframe.plans.common_sql import (
    COLOR,
    GRADED_SAMPLES,
    MAE,
    RMSE,
    euclidean,
    nearest,
    with_row_position,
    pooled,
    scaled,
)

_NEIGHBORS = nearest(
    "test",
    "(FROM uses WHERE trains)",
    "k",
    on="q.config_id = t.config_id",
    distance=euclidean(counts="{i} <= len(q.x)"),
    per=["config_id"],
)

CONFIG_GRID_EVALUATION = f"""
    WITH settings AS (
        SELECT * REPLACE ({COLOR} AS color) FROM model_configs
        WHERE color IS NOT NULL AND pooled IS NOT NULL AND k >= 1
          AND train_fraction > 0 AND train_fraction < 1 AND len(feature_indices) > 0
          AND list_unique(feature_indices) = len(feature_indices)
          AND list_min(feature_indices) >= 0 AND list_max(feature_indices) <= 10),
    uses AS MATERIALIZED (
        SELECT config_id, k, pooled, id, [x[i + 1] FOR i IN feature_indices] AS x, y,
               p < floor(train_fraction * n) AS trains
        FROM settings JOIN {with_row_position(scaled(GRADED_SAMPLES, by="color"), by="color")} USING (color)),
    test AS (
        SELECT *, if(pooled, count(*) OVER (PARTITION BY config_id, x), 1) AS m
        FROM uses WHERE NOT trains),
    scored AS (
        SELECT config_id, y, {pooled("k")} AS prediction
        FROM {_NEIGHBORS} GROUP BY config_id, id, y, k),
    results AS (
        SELECT config_id, count(*) AS test_rows, {MAE} AS mae, {RMSE} AS rmse
        FROM scored GROUP BY config_id)
    SELECT config_id,
           CASE WHEN config_id NOT IN (SELECT config_id FROM settings) THEN 'invalid'
                WHEN test_rows IS NULL THEN 'empty' ELSE 'ok' END AS status,
           test_rows, mae, rmse
    FROM model_configs LEFT JOIN results USING (config_id)"""
