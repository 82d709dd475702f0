"""DuckDB SQL reference queries for the jobs in ``holdouts``."""

from neighborframe.plans.common_sql import (
    GRADED_SAMPLES,
    euclidean,
    good,
    grade,
    holdout_ctes,
    nearest,
    with_row_position,
    pooled,
    predicted,
    scaled,
    valid,
)

ORDERED_HOLDOUT_SPLIT = f"""
    SELECT id AS sample_id, row_idx, if(row_idx < cut, 'train', 'test') AS side,
           if(row_idx < cut, NULL, row_idx - cut) AS query_idx
    FROM (SELECT id, row_number() OVER (ORDER BY measured_at NULLS LAST, id) - 1 AS row_idx,
                 floor(0.9::DOUBLE * count(*) OVER ())::BIGINT AS cut
          FROM {GRADED_SAMPLES})"""

KNN_JOIN = f"""
    WITH {holdout_ctes()}
    SELECT id AS sample_id, r::INT AS neighbor_rank, nid AS neighbor_id, d AS distance,
           ny AS neighbor_quality
    FROM {nearest("test", "train", 10)}"""

_THREE_FEATURE_SAMPLES = f"""(
    SELECT sample_id AS id, [volatile_acidity, chlorides, free_sulfur_dioxide] AS x, quality AS y
    FROM wine_samples WHERE {valid("x", 3)} AND isfinite(y))"""

POOLED_VERSUS_ROW_PREDICTIONS = f"""
    WITH {holdout_ctes(_THREE_FEATURE_SAMPLES, 3)},
    asked AS (SELECT id, x, y, count(*) OVER (PARTITION BY x) AS m FROM test)
    SELECT id AS sample_id, y AS quality, m AS test_copies, sum(ny) / 40 AS row_prediction,
           {pooled(40)} AS pooled_prediction
    FROM {nearest("asked", "train", 40, distance=euclidean(3))} GROUP BY id, y, m"""

DISTANCE_WEIGHTED_PREDICTIONS = f"""
    WITH {holdout_ctes()}
    SELECT id AS sample_id, y AS quality, count(*) FILTER (d = 0)::INT AS exact_matches,
           coalesce(avg(ny) FILTER (d = 0), sum(ny / nullif(d, 0)) / sum(1 / nullif(d, 0)))
               AS prediction
    FROM {nearest("test", "train", 10)} GROUP BY id, y"""

NEIGHBOR_VOTE_CLASSIFIER = f"""
    WITH {holdout_ctes()},
    tally AS (
        SELECT id, y, {grade("ny")} AS class, count(*) AS votes, min(r) AS nearest_voter
        FROM {nearest("test", "train", 10)} GROUP BY ALL)
    SELECT id AS sample_id, {grade("y")} AS actual_class,
           first(class ORDER BY votes DESC, nearest_voter) AS predicted_class,
           max(votes)::INT AS votes, sum(if(class >= 7, votes, 0)) / sum(votes) AS good_share
    FROM tally GROUP BY id, y"""

RADIUS_PREDICTIONS = f"""
    WITH {holdout_ctes()}
    SELECT q.id AS sample_id, q.y AS quality, count(t.id) AS neighbors, avg(t.y) AS prediction
    FROM test q LEFT JOIN train t ON {euclidean()} <= 0.15::DOUBLE GROUP BY q.id, q.y"""

PREDICTION_INTERVALS = f"""
    WITH wines AS {with_row_position(GRADED_SAMPLES)},
    fitting AS (FROM wines WHERE p < floor(0.8::DOUBLE * n)),
    later AS (FROM wines ANTI JOIN fitting USING (id)),
    scored AS (
        SELECT *, abs(prediction - y) AS miss
        FROM {predicted(scaled("later", "fitting"), scaled("fitting"))}),
    calibration AS (
        SELECT list(miss ORDER BY miss)[ceil(0.9 * (count(*) + 1))::INT] AS margin
        FROM scored WHERE train)
    SELECT id AS sample_id, y AS quality, prediction, prediction - margin AS lower_bound,
           prediction + margin AS upper_bound, miss <= margin + 1e-9 AS covered
    FROM scored, calibration WHERE NOT train"""

_EMBEDDINGS = f"""(
    SELECT vec_id AS id, embedding::DOUBLE[] AS x, label::DOUBLE AS y
    FROM embeddings WHERE label IS NOT NULL AND {valid("embedding", 64)})"""

WIDE_VECTOR_HOLDOUT = f"""
    WITH {holdout_ctes(_EMBEDDINGS, 64)}
    SELECT id AS vec_id, y AS label, prediction, floor(prediction + 0.5)::INT AS predicted_class,
           {good("prediction")} AS is_positive
    FROM {predicted("test", "train", distance=euclidean(64))}"""
