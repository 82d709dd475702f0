"""Tests for the approximate jobs, compared against exact results."""

import numpy as np
import pytest
from pytest import approx

from neighborframe.catalog import JOBS
from neighborframe.operators.search import approximate, calibrated_lists
from neighborframe.plans.feed import approx_feature_quantiles
from neighborframe.plans.holdouts import approx_wide_knn_join
from neighborframe.plans.scoring import approx_feed_scoring
from neighborframe.plans.similarity import approx_knn_graph
from tests import brute_force
from tests.helpers import settings, vectors
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.statements import assert_same_rows

CHECKED_QUERIES = 500


@pytest.fixture(params=["odd_dir", "larger_data_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def evenly_spaced_indices(count):
    return np.arange(0, count, count // CHECKED_QUERIES + 1)


def recall(true_distances, neighbor_indices):
    """Return recall@10, counting ties at the tenth distance as hits. Also checks neighbor order."""
    neighbor_distances = np.take_along_axis(true_distances, neighbor_indices, axis=1)
    deltas = np.diff(neighbor_distances, axis=1)
    assert (
        (deltas > 0) | ((deltas == 0) & (np.diff(neighbor_indices, axis=1) > 0))
    ).all()
    return (neighbor_distances <= np.sort(true_distances, axis=1)[:, 9:10]).mean()


def test_knn_graph_meets_recall_target(spark, tables):
    ids, points, _ = brute_force.read_samples(tables, graded=False)
    points = brute_force.scale(points)
    query_indices = evenly_spaced_indices(len(ids))
    graph = (
        approx_knn_graph(spark, tables)
        .toPandas()
        .sort_values(["sample_id", "neighbor_rank"])
    )
    assert (graph.sample_id == np.repeat(ids, 10)).all()
    neighbor_indices = np.searchsorted(ids, graph.neighbor_id).reshape(-1, 10)[
        query_indices
    ]
    true_distances = brute_force.pairwise_distances(points[query_indices], points)
    true_distances[np.arange(len(query_indices)), query_indices] = np.inf
    assert recall(true_distances, neighbor_indices) >= 0.9
    actual_distances = graph.distance.to_numpy().reshape(-1, 10)[query_indices]
    assert (
        actual_distances == np.take_along_axis(true_distances, neighbor_indices, axis=1)
    ).all()


def test_feed_scoring_meets_recall_target(spark, tables):
    ids, points, labels = brute_force.read_samples(tables)
    assay_ids, assays = brute_force.read_vectors(
        tables, "assay_feed", "assay_id", "features", 11
    )
    scored = (
        approx_feed_scoring(spark, tables).toArrow().to_pandas().sort_values("assay_id")
    )
    assert (scored.assay_id == assay_ids).all()
    neighbor_indices = np.searchsorted(ids, np.stack(scored.neighbor_ids.tolist()))
    query_indices = evenly_spaced_indices(len(assays))
    np.testing.assert_allclose(scored.prediction, labels[neighbor_indices].mean(axis=1))
    queries = brute_force.scale(assays[query_indices], points)
    assert (
        recall(
            brute_force.pairwise_distances(queries, brute_force.scale(points)),
            neighbor_indices[query_indices],
        )
        >= 0.9
    )


def test_wide_knn_join_meets_recall_target(spark, larger_data_dir, either_layout):
    ids, points = brute_force.read_vectors(
        larger_data_dir, "embeddings", "vec_id", "embedding", 64
    )
    points = brute_force.scale(points)
    train_size = int(0.9 * len(ids))
    pairs = approx_wide_knn_join(spark, larger_data_dir).toPandas()
    pairs = pairs.sort_values(["vec_id", "neighbor_rank"])
    neighbor_indices = np.searchsorted(ids, pairs.neighbor_id).reshape(-1, 10)
    assert (
        recall(
            brute_force.pairwise_distances(points[train_size:], points[:train_size]),
            neighbor_indices,
        )
        >= 0.8
    )


@pytest.mark.parametrize(
    "name", ["approx_feed_scoring", "approx_knn_graph", "approx_wide_knn_join"]
)
def test_broadcast_and_partitioned_layouts_return_same_rows(
    spark, request, medium_data_dir, name
):
    broadcast_result = JOBS[name](spark, medium_data_dir).toArrow()
    request.getfixturevalue("in_cells")
    assert_same_rows(JOBS[name](spark, medium_data_dir).toArrow(), broadcast_result)


def test_duplicate_assays_do_not_change_probes_or_neighbors(
    spark, odd_dir, tmp_path, output
):
    tables = make_edge_case_tables()
    duplicated_dir = write_tables(
        tmp_path / "tables", tables | {"assay_feed": tables["assay_feed"] * 4}
    )
    baseline_df, duplicated_df = (
        approx_feed_scoring(spark, data_dir, output.path)
        for data_dir in (odd_dir, duplicated_dir)
    )
    assert_same_rows(duplicated_df.toArrow(), baseline_df.toArrow())
    first_version, second_version = (output / "model").versions()
    assert first_version.settings == second_version.settings


@pytest.mark.parametrize(("width", "share"), [(5, 0.1), (64, 0.5)])
def test_probing_prunes_candidate_pairs(spark, width, share):
    train, queries = np.split(
        np.random.default_rng(0).random((20_300, width)), [20_000]
    )
    inverted_lists = calibrated_lists(
        vectors(spark, train), vectors(spark, queries), 10, 0.85
    )
    candidate_count = np.bincount(inverted_lists.leaf_of(train))[
        inverted_lists.probed(queries)[1]
    ].sum()
    assert candidate_count < share * len(train) * len(queries)


def test_feature_quantiles_are_within_rank_tolerance(spark, tables):
    _, assays = brute_force.read_vectors(
        tables, "assay_feed", "assay_id", "features", 11
    )
    rows = approx_feature_quantiles(spark, tables).collect()
    assert len(rows) == 77
    for row in rows:
        values = assays[:, row.feature_index]
        tolerance = 0.001 * len(assays) + 1
        min_rank = (values < row.estimate).sum() + 1
        max_rank = (values <= row.estimate).sum()
        assert row.assays == len(assays) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(assays) * row.percent_point / 100
            <= max_rank + tolerance
        )
