"""DuckDB reference SQL for the final output of the jobs in ``training``."""

from neighborframe.plans.common_sql import (
    GRADED_SAMPLES,
    PANEL_QUERIES,
    nearest,
    with_row_position,
    predicted,
    scaled,
)

STREAM_NEIGHBOR_UPDATES = f"""
    SELECT id AS panel_id, list(nid ORDER BY r) AS neighbor_ids, max(d) AS farthest_distance,
           sum(ny) / 10 AS prediction
    FROM {nearest(scaled(PANEL_QUERIES), scaled(GRADED_SAMPLES, PANEL_QUERIES), 10)} GROUP BY id"""

STREAM_TEST_THEN_TRAIN = f"""
    WITH wines AS MATERIALIZED {with_row_position(scaled(GRADED_SAMPLES, PANEL_QUERIES))}
    SELECT id AS sample_id, y AS quality, p AS train_rows, prediction
    FROM wines
    LEFT JOIN {predicted("(SELECT id, x FROM wines)", "wines", on="t.id < q.id")} USING (id)"""
