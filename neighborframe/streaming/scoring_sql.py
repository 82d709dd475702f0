"""DuckDB reference SQL for the final output of the jobs in ``scoring``."""

from neighborframe.plans.common_sql import (
    VALID_ASSAYS,
    PANEL,
    nearest,
    predicted,
    scaled,
)

STREAM_FEED_SCORING = f"""
    WITH asked AS (SELECT id, x, color FROM {scaled(VALID_ASSAYS, PANEL, by="color")})
    SELECT id AS assay_id, sum(ny) / 10 AS prediction, arg_min(nid, r) AS nearest_panel_id,
           min(d) AS nearest_distance
    FROM {nearest("asked", scaled(PANEL, by="color"), 10, on="q.color = t.color")} GROUP BY id"""

STREAM_LATE_GRADE_JOIN = f"""
    WITH matched AS (
        SELECT DISTINCT grade_id, id, x, taster_id, grade
        FROM taster_grades JOIN {VALID_ASSAYS} ON id = assay_id
        WHERE grade BETWEEN 0 AND 10
          AND epoch_us(graded_at) - epoch_us(measured_at) BETWEEN 0 AND 336 * 3600e6),
    asked AS (SELECT DISTINCT id, x FROM matched)
    SELECT grade_id, id AS assay_id, taster_id, grade, prediction
    FROM matched LEFT JOIN {predicted(scaled("asked", PANEL), scaled(PANEL))} USING (id)"""
