"""DuckDB SQL reference queries for the jobs in ``features``."""

from neighborframe.plans.common_sql import (
    COLOR,
    RMSE,
    VECTOR,
    expand_per_feature,
    holdout_ctes,
    predicted,
)

PERMUTATION_IMPORTANCE = f"""
    WITH {holdout_ctes()},
    variants AS (SELECT range::INT AS moved FROM range(-1, 11)),
    places AS (
        SELECT id, x, y, row_number() OVER (ORDER BY id) - 1 AS j, count(*) OVER () AS size
        FROM test),
    asked AS (
        SELECT a.id, a.y, moved, [{expand_per_feature("if({i} = moved + 1, b.x[{i}], a.x[{i}])")}] AS x
        FROM places a JOIN places b ON b.j = (a.j + a.size // 2) % a.size, variants),
    errors AS (
        SELECT moved, {RMSE} AS rmse
        FROM variants LEFT JOIN {predicted("asked", "train", per=["moved"])} USING (moved)
        GROUP BY moved)
    SELECT e.moved AS feature_index, b.rmse AS baseline_rmse, e.rmse AS permuted_rmse,
           e.rmse - b.rmse AS delta
    FROM errors e, errors b WHERE e.moved >= 0 AND b.moved = -1"""

FEATURE_SENSITIVITY = f"""
    WITH {holdout_ctes()},
    typical AS (
        SELECT [{expand_per_feature("list(x[{i}] ORDER BY x[{i}])[ceil(count(*) / 2)::INT]")}] AS middle
        FROM wines),
    asked AS (
        SELECT 11 * f + step AS id, f::INT AS feature_index, step::INT AS level_no,
               [{expand_per_feature("if({i} = f + 1, step / 10, middle[{i}])")}] AS x
        FROM typical, range(11) positions(f), range(11) steps(step)),
    scored AS {predicted("asked", "wines")},
    swings AS (
        SELECT feature_index, max(prediction) - min(prediction) AS swing
        FROM scored GROUP BY feature_index)
    SELECT feature_index, level_no, prediction, swing,
           coalesce(swing / (SELECT nullif(sum(swing), 0) FROM swings), 0) AS importance
    FROM scored JOIN swings USING (feature_index)"""

FEATURE_CORRELATIONS = f"""
    WITH pairs AS (
        SELECT unnest(['red', 'white']) AS color, a::INT AS index_a, b::INT AS index_b
        FROM range(12) firsts(a), range(12) seconds(b) WHERE a < b),
    usable AS (
        SELECT pairs.*, v[index_a + 1] AS a, v[index_b + 1] AS b
        FROM pairs
        JOIN (SELECT {COLOR} AS color, {VECTOR} || [quality] AS v FROM wine_samples) USING (color)
        WHERE isfinite(a) AND isfinite(b)),
    ranked AS (
        SELECT *, (rank() OVER by_a + count(*) OVER by_a) / 2 AS rank_a,
               (rank() OVER by_b + count(*) OVER by_b) / 2 AS rank_b
        FROM usable
        WINDOW by_a AS (PARTITION BY color, index_a, index_b ORDER BY a),
               by_b AS (PARTITION BY color, index_a, index_b ORDER BY b))
    SELECT color, index_a, index_b, count(a) AS pair_rows,
           if(min(a) < max(a) AND min(b) < max(b), corr(a, b), NULL) AS pearson,
           if(min(a) < max(a) AND min(b) < max(b), corr(rank_a, rank_b), NULL) AS spearman
    FROM pairs LEFT JOIN ranked USING (color, index_a, index_b) GROUP BY color, index_a, index_b"""
