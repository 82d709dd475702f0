"""DuckDB SQL reference queries for the jobs in ``feed``."""

from neighborframe.plans.common_sql import (
    VALID_ASSAYS,
    GRADED_SAMPLES,
    expand_per_feature,
    ranges,
    scaled,
    utc_day,
    valid,
)

VECTOR_SHAPE_AUDIT = f"""
    WITH judged AS (
        SELECT lab_id, assay_id, len(features)::INT AS width,
               CASE WHEN features IS NULL THEN 'missing' WHEN len(features) != 11 THEN 'width'
                    WHEN list_count(features) < 11 THEN 'null'
                    WHEN NOT {valid("features")} THEN 'infinite' ELSE 'valid' END AS verdict
        FROM assay_feed)
    SELECT lab_id, count(*) AS deliveries, count(DISTINCT assay_id) AS assays,
           min(width) AS min_width, max(width) AS max_width,
           count(DISTINCT assay_id) FILTER (verdict = 'missing') AS missing_vector,
           count(DISTINCT assay_id) FILTER (verdict = 'width') AS wrong_width,
           count(DISTINCT assay_id) FILTER (verdict = 'null') AS null_value,
           count(DISTINCT assay_id) FILTER (verdict = 'infinite') AS non_finite,
           count(DISTINCT assay_id) FILTER (verdict = 'valid') AS valid_assays
    FROM judged GROUP BY lab_id"""

FEATURE_RANGES = f"""
    SELECT color, i::INT AS feature_index, count(*) AS assays, min(x[i + 1]) AS min_value,
           max(x[i + 1]) AS max_value, min_value = max_value AS is_constant
    FROM {VALID_ASSAYS}, range(11) positions(i) GROUP BY color, i"""

MIN_MAX_SCALE = f"SELECT id AS assay_id, x AS scaled FROM {scaled(VALID_ASSAYS)}"

SUBSET_SCALE_SAVED_RANGES = f"""
    SELECT id AS assay_id, list_select(x, [1, 2, 3, 5, 6, 7, 8, 10, 11]) AS nine_features,
           list_select(x, [2, 5, 6]) AS three_features,
           list_sum([{expand_per_feature("(raw[{i}] NOT BETWEEN lo[{i}] AND hi[{i}])::INT")}])::INT
               AS out_of_range
    FROM {scaled(f"(SELECT id, x, x AS raw FROM {VALID_ASSAYS})", GRADED_SAMPLES)}, {ranges(GRADED_SAMPLES)}"""

_BIN = "least(greatest(floor(10 * x[i + 1]), 0), 9)"
_SHARE = f"(count(*) FILTER ({_BIN} = bin) + 0.5::DOUBLE) / (count(*) + 5)"

FEATURE_DRIFT = f"""
    WITH cells AS (FROM range(11) positions(i), range(10) bins(bin)),
    base AS (SELECT i, bin, {_SHARE} AS b FROM {scaled(GRADED_SAMPLES)}, cells GROUP BY i, bin),
    months AS (
        SELECT date_trunc('month', {utc_day("measured_at")})::DATE AS month_start, i, bin,
               count(*) AS assays, {_SHARE} AS a
        FROM {scaled(VALID_ASSAYS, GRADED_SAMPLES)}, cells WHERE measured_at IS NOT NULL
        GROUP BY month_start, i, bin)
    SELECT month_start, i::INT AS feature_index, assays, sum((a - b) * ln(a / b)) AS psi
    FROM months JOIN base USING (i, bin) GROUP BY ALL"""
