"""DuckDB SQL reference queries for the jobs in ``scoring``."""

from neighborframe.plans.common_sql import (
    ALL_ASSAYS,
    VALID_ASSAYS,
    GRADED_SAMPLES,
    MAE,
    PANEL,
    RMSE,
    euclidean,
    good,
    measured,
    nearest,
    predicted,
    scaled,
    valid,
)


def _color_predictions_sql(color: str, k: int, feature_filter: str) -> str:
    panel = f"(FROM {PANEL} WHERE color = '{color}')"
    assays = f"(SELECT id, x FROM {VALID_ASSAYS} WHERE color = '{color}')"
    return predicted(
        scaled(assays, panel),
        scaled(panel),
        k,
        distance=euclidean(counts=feature_filter),
    )


FEED_BATCH_SCORING = f"""
    WITH scored AS (
        {_color_predictions_sql("red", 16, "{i} - 1 NOT IN (3, 8)")}
        UNION ALL {_color_predictions_sql("white", 40, "{i} - 1 IN (1, 4, 5)")})
    SELECT id AS assay_id,
           CASE WHEN NOT {valid("x")} THEN 'invalid' WHEN prediction IS NULL THEN 'no_model'
                ELSE 'scored' END AS status,
           prediction, floor(prediction + 0.5)::INT AS predicted_class,
           {good("prediction")} AS is_good
    FROM {ALL_ASSAYS} LEFT JOIN scored USING (id)"""

_PARTIAL_DISTANCE = euclidean(counts="NOT list_contains(missing, {i} - 1)")

PARTIAL_VECTOR_SCORING = f"""
    WITH incomplete AS (
        SELECT id, x, [i::INT FOR i IN range(11) IF isfinite(x[i + 1]) IS NOT TRUE] AS missing
        FROM {ALL_ASSAYS} WHERE len(x) = 11 AND len(missing) BETWEEN 1 AND 10)
    SELECT id AS assay_id, missing AS missing_features, prediction
    FROM {predicted(scaled("incomplete", PANEL), scaled(PANEL), distance=_PARTIAL_DISTANCE)}"""

UNGRADED_SAMPLE_PREDICTIONS = f"""
    WITH ungraded AS (FROM {measured()} WHERE y IS NULL)
    SELECT id AS sample_id, sum(ny) / 10 AS prediction, list(nid ORDER BY r) AS neighbor_ids,
           min(ny) AS min_quality, max(ny) AS max_quality, max(d) AS farthest_distance
    FROM {nearest(scaled("ungraded", GRADED_SAMPLES), scaled(GRADED_SAMPLES), 10)} GROUP BY id"""

CONSENSUS_GRADES = """
    SELECT assay_id, count(*) AS tasters, median(grade::DOUBLE) AS quality,
           min(grade) AS min_grade, max(grade) AS max_grade
    FROM (FROM taster_grades WHERE grade BETWEEN 0 AND 10
          QUALIFY row_number() OVER (
              PARTITION BY assay_id, taster_id ORDER BY graded_at DESC, grade_id DESC) = 1)
    GROUP BY assay_id HAVING tasters >= 3"""

FEED_ACCURACY_BY_LAB = f"""
    WITH tasted AS (
        SELECT id, x, lab_id, quality AS y FROM {VALID_ASSAYS} JOIN ({CONSENSUS_GRADES}) ON id = assay_id)
    SELECT lab_id, count(*) AS assays, {MAE} AS mae, {RMSE} AS rmse,
           avg(({good("prediction")} = {good("y")})::INT) AS accuracy
    FROM {predicted(scaled("tasted", PANEL), scaled(PANEL))} GROUP BY lab_id"""
