"""DuckDB SQL reference queries for the jobs in ``similarity``."""

from neighborframe.plans.common_sql import measured, nearest, scaled

_WINES_CTE = f"wines AS MATERIALIZED (SELECT id, x, y FROM {scaled(measured())})"

NEIGHBOR_DISTANCE_OUTLIERS = f"""
    WITH {_WINES_CTE},
    scores AS (
        SELECT id, avg(d) AS score
        FROM {nearest("wines", "wines", 10, on="q.id != t.id")} GROUP BY id)
    SELECT id AS sample_id, score AS outlier_score,
           row_number() OVER (ORDER BY round(score, 9) DESC, id) <= ceil(count(*) OVER () / 100)
               AS is_outlier
    FROM scores"""

LOCAL_OUTLIER_FACTOR = f"""
    WITH {_WINES_CTE},
    points AS (SELECT min(id) AS id, x, 0 AS y FROM wines GROUP BY x),
    edges AS {nearest("points", "points", 20, on="q.id != t.id")},
    radii AS (SELECT id, max(d) AS k_distance FROM edges GROUP BY id),
    densities AS (
        SELECT edges.id, 1 / avg(greatest(d, k_distance)) AS density
        FROM edges JOIN radii ON radii.id = nid GROUP BY edges.id),
    around AS (
        SELECT edges.id, avg(density) AS neighbor_density
        FROM edges JOIN densities ON densities.id = nid GROUP BY edges.id)
    SELECT wines.id AS sample_id, k_distance, neighbor_density / density AS lof
    FROM points JOIN radii USING (id) JOIN densities USING (id) JOIN around USING (id)
    JOIN wines USING (x)"""

GRADE_PROPAGATION = f"""
    WITH RECURSIVE {_WINES_CTE},
    start AS (SELECT avg(y) AS mean FROM wines HAVING count(y) > 0),
    ungraded AS (SELECT id, x, mean FROM wines, start WHERE y IS NULL),
    edges AS MATERIALIZED {nearest("ungraded", "wines", 10, on="q.id != t.id")},
    estimates AS (
        SELECT 0 AS step, id, mean AS estimate FROM ungraded
        UNION ALL
        SELECT done.step + 1, edges.id, avg(coalesce(ny, estimate))
        FROM edges CROSS JOIN (SELECT DISTINCT step FROM estimates WHERE step < 20) done
        LEFT JOIN estimates ON estimates.id = nid GROUP BY done.step, edges.id)
    SELECT id AS sample_id, count(ny)::INT AS graded_neighbors, estimate
    FROM estimates JOIN edges USING (id) WHERE step = 20 GROUP BY id, estimate"""
