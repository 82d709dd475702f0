"""DuckDB reference SQL for the job in ``refresh``, assuming all changes arrive in one batch."""

from neighborframe.plans.common_sql import (
    ALL_FEATURES_FINITE,
    VALID_ASSAYS,
    VECTOR,
    predicted,
    scaled,
    utc_day,
)

_SCORED = predicted(
    scaled("asked", "train", by="model_version"),
    scaled("train", by="model_version"),
    on="q.model_version = t.model_version",
)

STREAM_SCORING_WITH_MODEL_REFRESH = f"""
    WITH refits AS (
        SELECT max(changed_at) AS as_of, row_number() OVER (ORDER BY as_of)::INT AS model_version
        FROM sample_changes GROUP BY date_trunc('quarter', {utc_day("changed_at")})),
    winners AS (
        FROM sample_changes JOIN refits ON changed_at <= as_of
        WHERE change_kind IN ('upsert', 'delete')
        QUALIFY row_number() OVER (
            PARTITION BY model_version, sample_id ORDER BY changed_at DESC, change_id DESC) = 1),
    states AS (
        FROM (FROM wine_samples, (SELECT model_version FROM refits UNION SELECT 0))
        ANTI JOIN winners USING (model_version, sample_id)
        UNION ALL BY NAME FROM winners WHERE change_kind = 'upsert'),
    train AS MATERIALIZED (
        SELECT model_version, sample_id AS id, {VECTOR} AS x, quality AS y
        FROM states WHERE {ALL_FEATURES_FINITE} AND isfinite(quality)),
    asked AS MATERIALIZED (
        SELECT id, x, (SELECT count(*) FROM refits WHERE as_of <= received_at)::INT AS model_version
        FROM {VALID_ASSAYS})
    SELECT id AS assay_id, model_version, prediction
    FROM asked LEFT JOIN {_SCORED} USING (id, model_version)"""
