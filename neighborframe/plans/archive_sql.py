"""DuckDB reference queries for the jobs in ``archive``."""

from neighborframe.plans.common_sql import GRADED_SAMPLES, measured, predicted, scaled

SAMPLE_CHANGES_MERGE = """
    WITH winners AS (
        FROM sample_changes WHERE change_kind IN ('upsert', 'delete')
        QUALIFY row_number() OVER (
            PARTITION BY sample_id ORDER BY changed_at DESC, change_id DESC) = 1)
    SELECT *, NULL::BIGINT AS last_change_id FROM wine_samples ANTI JOIN winners USING (sample_id)
    UNION ALL
    SELECT * EXCLUDE (change_id, change_kind, changed_at), change_id
    FROM winners WHERE change_kind = 'upsert'"""


def _ungraded_predictions_sql(snapshot: str) -> str:
    queries = f"(FROM {snapshot} WHERE y IS NULL)"
    train = f"(FROM {snapshot} WHERE y IS NOT NULL)"
    return f"""(
        SELECT id AS sample_id, coalesce(prediction, 0) AS prediction
        FROM {queries} LEFT JOIN {predicted(queries, train)} USING (id))"""


INCREMENTAL_PREDICTION_REFRESH = f"""
    WITH merged AS ({SAMPLE_CHANGES_MERGE}),
    old_state AS {scaled(measured(), GRADED_SAMPLES)},
    new_state AS {scaled(measured("merged"), GRADED_SAMPLES)}
    SELECT sample_id, a.prediction AS old_prediction, b.prediction AS new_prediction
    FROM {_ungraded_predictions_sql("old_state")} a FULL JOIN {_ungraded_predictions_sql("new_state")} b USING (sample_id)"""
