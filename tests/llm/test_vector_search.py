"""Tests for multi-index hashing, compared against brute-force search."""

import math

import numpy as np
import pytest
from pytest import approx

from neighborframe.llm import jobs
from neighborframe.llm.binary_codes import MultiIndex
from neighborframe.llm.vector_search import nearest_by_inner_product
from neighborframe.operators.small import create_local_df
from tests.brute_force import read_vectors
from tests.llm.corpus import sort_rows, collect_sorted_tuples

VECTOR_SCHEMA = "id bigint, vector array<double>, score string, shard string"


def recall(results, ids, vectors, k):
    """Return recall@k for ``(query, rank, id, score)`` rows, also validating ranks and scores."""
    index_by_id = {i: row for row, i in enumerate(ids)}
    hits = []
    for start in range(0, len(results), k):
        (query, *_), ranks, neighbor_ids, scores = zip(
            *sorted(results)[start : start + k]
        )
        products = vectors @ vectors[index_by_id[query]]
        products[index_by_id[query]] = -np.inf
        assert ranks == tuple(range(1, k + 1)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert scores == approx(
            [products[index_by_id[i]] for i in neighbor_ids], rel=1e-12
        )
        hits += [score >= np.sort(products)[-k] - 1e-12 for score in scores]
    return np.mean(hits)


@pytest.mark.parametrize("radius", [0, 3, 8, 23, 28, 64])
def test_multi_index_finds_exactly_the_codes_within_hamming_radius(radius):
    rng = np.random.default_rng(0)
    packed_bits = np.packbits(rng.random((900, 64)) < rng.random((900, 1)) / 2, axis=1)
    codes = packed_bits.view(np.uint64).ravel()
    expected = np.bitwise_count(codes[:60, None] ^ codes) <= radius
    assert (MultiIndex(codes).within(codes[:60], radius) == expected).all()


def test_embedding_neighbors_meets_recall_target(spark, larger_data_dir):
    ids, vectors = read_vectors(
        larger_data_dir, "embeddings", "vec_id", "embedding", 64
    )
    results = collect_sorted_tuples(
        jobs.embedding_neighbors(spark, larger_data_dir).drop("hamming")
    )
    assert len(results) == 20 * np.count_nonzero(ids % 20 == 0)
    assert recall(results, ids, vectors, 20) >= 0.9


def test_search_handles_unequal_norms_and_is_independent_of_block_size(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1200, 12)) * rng.lognormal(0, 0.5, (1200, 1))
    vectors[::3] = vectors[0]
    vectors_df = create_local_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    queries_df = vectors_df.filter("id < 600")
    result_dfs = (
        nearest_by_inner_product(vectors_df, queries_df, 5, block_values=n)
        for n in (1 << 20, 3000)
    )
    single_block, multi_block = (
        collect_sorted_tuples(df, "query_id", "rank", "id", "score")
        for df in result_dfs
    )
    assert single_block == multi_block and len(single_block) == 3000
    assert recall(single_block, range(1200), vectors, 5) >= 0.9


def test_excludes_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, -1.0]),
        (2, [2.0, -1.0]),
        (4, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    vectors_df = create_local_df(
        spark,
        [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)],
        VECTOR_SCHEMA,
    )
    result_df = nearest_by_inner_product(
        vectors_df, vectors_df.filter("id = 1 OR id >= 10"), 20
    )
    expected = [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)]
    assert collect_sorted_tuples(
        result_df, "query_id", "rank", "id", "score"
    ) == sort_rows(expected)
    assert nearest_by_inner_product(vectors_df.limit(0), vectors_df, 3).isEmpty()
    assert nearest_by_inner_product(vectors_df, vectors_df.limit(0), 3).isEmpty()
