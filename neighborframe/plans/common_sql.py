"""Shared SQL fragments for the DuckDB reference queries that the jobs are tested against.

The queries favor obvious correctness over speed: they cross join all rows and sort. Relations use
the columns ``id``, ``x`` (the features, indexed from 1) and ``y`` (the label).
"""

from __future__ import annotations

from collections.abc import Sequence

from neighborframe.wine import FEATURES, WIDTH

VECTOR = f"[{', '.join(FEATURES)}]"
ALL_FEATURES_FINITE = " AND ".join(f"isfinite({name})" for name in FEATURES)
COLOR = "lower(trim(color, ' '))"
MAE = "avg(abs(prediction - y))"
RMSE = "sqrt(avg((prediction - y) ** 2))"


def valid(vector: str, width: int = WIDTH) -> str:
    """Build a predicate that checks whether a list contains exactly ``width`` finite numbers."""
    finite_count = f"len(list_filter({vector}, lambda v: isfinite(v)))"
    return f"coalesce(len({vector}) = {width} AND {finite_count} = {width}, false)"


def good(score: str) -> str:
    """Build a predicate that checks whether a rounded score meets the good-wine threshold."""
    return f"(floor({score} + 0.5) >= 7)"


def grade(score: str) -> str:
    """Round a score to its class and clamp it to the 0-10 grading scale."""
    return f"least(greatest(floor({score} + 0.5), 0), 10)::INT"


def utc_day(timestamp: str) -> str:
    """Convert a timestamp to its UTC date."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def measured(table: str = "wine_samples") -> str:
    """Select samples whose features are all finite. ``y`` is null if there is no valid grade."""
    return f"""(
        SELECT sample_id AS id, {VECTOR} AS x, if(isfinite(quality), quality, NULL) AS y,
               lab_id, {COLOR} AS color, measured_at
        FROM {table} WHERE {ALL_FEATURES_FINITE})"""


GRADED_SAMPLES = f"(FROM {measured()} WHERE y IS NOT NULL)"
PANEL_QUERIES = f"(SELECT panel_id AS id, {VECTOR} AS x FROM panel_wines WHERE {ALL_FEATURES_FINITE})"
PANEL = f"""(
    SELECT panel_id AS id, {VECTOR} AS x, quality AS y, {COLOR} AS color
    FROM panel_wines WHERE {ALL_FEATURES_FINITE} AND isfinite(quality))"""
ALL_ASSAYS = f"""(
    SELECT DISTINCT assay_id AS id, features AS x, lab_id, {COLOR} AS color,
           measured_at, received_at
    FROM assay_feed)"""
VALID_ASSAYS = f"(FROM {ALL_ASSAYS} WHERE {valid('x')})"
SCORES = """(
    SELECT DISTINCT * EXCLUDE (actual), actual AS y
    FROM score_log WHERE isfinite(prediction) AND isfinite(actual))"""
CONFUSION_COUNTS = f"""
    count(*) FILTER ({good("prediction")} AND {good("y")}) AS tp,
    count(*) FILTER ({good("prediction")} AND NOT {good("y")}) AS fp,
    count(*) FILTER (NOT {good("prediction")} AND {good("y")}) AS fn,
    count(*) FILTER (NOT {good("prediction")} AND NOT {good("y")}) AS tn,
    (tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy"""
CLASSIFICATION_RATES = """
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1"""


def expand_per_feature(template: str, width: int = WIDTH, separator: str = ", ") -> str:
    """Render ``template`` once per feature, replacing ``{i}`` with the feature index."""
    return separator.join(template.format(i=i) for i in range(1, width + 1))


def euclidean(width: int = WIDTH, counts: str = "true") -> str:
    """Compute the Euclidean distance from ``q`` to ``t`` over features where ``counts`` is true."""
    squared_diff = "(q.x[{i}] - t.x[{i}]) * (q.x[{i}] - t.x[{i}])"
    return (
        f"sqrt({expand_per_feature(f'if({counts}, {squared_diff}, 0)', width, ' + ')})"
    )


def ranges(relation: str, width: int = WIDTH, by: str = "0") -> str:
    """Compute feature minima ``lo`` and maxima ``hi``, grouped by ``by`` (aliased as ``part``)."""
    return f"""(
        SELECT {by} AS part, [{expand_per_feature("min(x[{i}])", width)}] AS lo,
               [{expand_per_feature("max(x[{i}])", width)}] AS hi
        FROM {relation} GROUP BY part)"""


def scaled(
    relation: str, fit_on: str | None = None, width: int = WIDTH, by: str = "0"
) -> str:
    """Min-max scale ``relation`` using the ranges of ``fit_on``, or its own by default."""
    scaled_features = expand_per_feature(
        "if(hi[{i}] = lo[{i}], 0, (x[{i}] - lo[{i}]) / (hi[{i}] - lo[{i}]))", width
    )
    return f"""(
        SELECT s.* REPLACE ([{scaled_features}] AS x)
        FROM {relation} s JOIN {ranges(fit_on or relation, width, by)} ON part IS NOT DISTINCT FROM {by})"""


def with_row_position(relation: str, by: str = "0") -> str:
    """Add the row position ``p`` in id order, the group size ``n`` and a ``train`` flag."""
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY {by} ORDER BY id) - 1 AS p,
               count(*) OVER (PARTITION BY {by}) AS n, p < floor(0.9::DOUBLE * n) AS train
        FROM {relation})"""


def holdout_ctes(relation: str = GRADED_SAMPLES, width: int = WIDTH) -> str:
    """Define CTEs for ``wines``, scaled before splitting, and its ``train`` and ``test`` sets."""
    return f"""
        unscaled AS MATERIALIZED {relation},
        wines AS MATERIALIZED {with_row_position(scaled("unscaled", width=width))},
        train AS (FROM wines WHERE train),
        test AS (FROM wines WHERE NOT train)"""


def nearest(
    queries: str,
    train: str,
    k: int | str,
    on: str = "true",
    distance: str = euclidean(),
    per: Sequence[str] = (),
) -> str:
    """Select the ``k`` nearest neighbors of each query, keyed by ``id`` and the ``per`` columns.

    Each row has the neighbor's id ``nid``, label ``ny``, distance ``d`` and rank ``r``.
    """
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY {", ".join(["id", *per])} ORDER BY d, nid) AS r
        FROM (SELECT q.* EXCLUDE (x), t.id AS nid, t.y AS ny, {distance} AS d
              FROM {queries} q JOIN {train} t ON {on})
        QUALIFY r <= {k})"""


def predicted(queries: str, train: str, k: int = 10, **search_kwargs) -> str:
    """Compute the ``prediction`` for each query that has neighbors."""
    return f"""(
        SELECT * EXCLUDE (nid, ny, d, r), sum(ny) / {k} AS prediction
        FROM {nearest(queries, train, k, **search_kwargs)} GROUP BY ALL)"""


def predictions_per_k(queries: str, train: str, **search_kwargs) -> str:
    """Compute each query's ``prediction`` for every ``k`` from 1 to 100."""
    return f"""(
        SELECT * EXCLUDE (labels), list_sum(labels[1:k]) / k AS prediction
        FROM (SELECT * EXCLUDE (nid, ny, d, r), list(ny ORDER BY r) AS labels
              FROM {nearest(queries, train, 100, **search_kwargs)} GROUP BY ALL),
             (SELECT range::INT AS k FROM range(1, 101)))"""


def pooled(k: int | str, copies: str = "m") -> str:
    """Average the top ``k`` labels, counting each ranked neighbor ``copies`` times."""
    return f"sum(ny * least({copies}, greatest(0, {k} - (r - 1) * {copies}))) / {k}"


def is_best(error_col: str = "rmse") -> str:
    """Build a predicate for the row with the lowest error, breaking ties by smallest ``k``."""
    return f"({error_col} IS NOT NULL AND row_number() OVER (ORDER BY round({error_col}, 9), k) = 1)"
