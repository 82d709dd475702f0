"""Python memory usage of a cell-partitioned search stays bounded regardless of task size."""

import tracemalloc
from operator import length_hint
from unittest import mock

import numpy as np
import pyarrow as pa

from neighborframe.catalog import JOBS
from neighborframe.operators.batches import lists, serialize_batch, deserialize_batch
from neighborframe.operators.search.probes import NEIGHBOR_SCHEMA, KnnProbe
from neighborframe.operators.search.spool import reassemble_batches
from neighborframe.operators.search.standings import TopKState
from neighborframe.operators.search.tiles import _TileSearcher
from neighborframe.operators.search.views import View
from tests.statements import STATEMENTS, assert_matches_sql
from tests.traffic import record_calls


def run_with_max_payload_bytes(spark, job_name, input_dir):
    """Run a job and return its result and the size in bytes of its largest binary search input."""
    with record_calls(spark, "mapInArrow") as map_spy:
        result = JOBS[job_name](spark, input_dir).toArrow()
    input_dfs = [
        call.args[0]
        for call in map_spy.call_args_list
        if "neighbors" in str(call.args[2])
    ]
    return result, max(
        df.selectExpr(f"max(length({column}))").first()[0]
        for df in input_dfs
        for column, dtype in df.dtypes
        if dtype == "binary"
    )


def test_config_grid_receives_cells_in_small_chunks(spark, data_dir, in_cells):
    result, max_bytes = run_with_max_payload_bytes(
        spark, "config_grid_evaluation", data_dir
    )
    assert max_bytes <= 512
    assert_matches_sql(result, STATEMENTS["config_grid_evaluation"], data_dir)


def test_select_tune_evaluate_receives_cells_in_small_chunks(spark, data_dir, in_cells):
    result, max_bytes = run_with_max_payload_bytes(
        spark, "select_tune_evaluate", data_dir
    )
    assert max_bytes <= 512 and result.num_rows == 1


def test_top_k_merge_peak_memory_is_below_candidate_size():
    num_queries, k = 4000, 100
    queries = pa.record_batch({"features": [[0.0]] * num_queries})
    state = TopKState((), queries, KnnProbe(k, "euclidean"))
    distances = np.sort(np.random.default_rng(3).random((2, num_queries, k)))
    for batch_dists, ids in zip(distances, np.arange(distances.size).reshape(2, -1)):
        candidates = pa.StructArray.from_arrays(
            [batch_dists.ravel(), ids, batch_dists.ravel()], NEIGHBOR_SCHEMA.names
        )
        search = mock.Mock(
            return_value=lists(
                candidates, np.arange(num_queries).repeat(k), num_queries
            )
        )
        tracemalloc.start()
        state.meet(search, np.arange(num_queries))
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak_bytes < candidates.nbytes
    top_k_distances = state.neighbors().flatten().field("distance").to_numpy()
    assert np.array_equal(top_k_distances, np.sort(np.hstack(distances))[:, :k].ravel())


def test_queries_are_routed_to_regions_one_batch_at_a_time():
    router = mock.Mock()
    router.homes.return_value = router.ranks.return_value = 0
    batch = pa.record_batch({"features": [[0.5]] * 100, "_group": [1] * 100})
    with mock.patch("pyspark.TaskContext.get") as get_context:
        get_context().partitionId.return_value = 0
        (payload,) = _TileSearcher([], KnnProbe(10, "euclidean"), router, 64).line_up(
            [batch] * 30
        )
    assert len(deserialize_batch(payload["_rows"][0])) == 3000
    assert max(len(call.args[1]) for call in router.homes.call_args_list) == 100


def run_with_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_tile_peak_memory_does_not_grow_with_view_count():
    points = np.random.default_rng(4).random((20_000, 11))
    train = pa.record_batch(
        {"id": range(20_000), "features": list(points), "label": points[:, 0]}
    )

    def measure_peak_bytes(num_views):
        probe = KnnProbe(1, "euclidean", [View(range(11))] * num_views)
        query_batches = (
            pa.record_batch({"features": [points[n]], "view": [n]})
            for n in range(num_views)
        )
        states = [TopKState((), batch, probe) for batch in query_batches]
        searcher = _TileSearcher([], probe, None, 64)
        _, peak_bytes = run_with_peak_memory(
            lambda: searcher._meet(train, states, [np.arange(1)] * num_views)
        )
        assert [state.neighbors()[0][0]["id"].as_py() for state in states] == list(
            range(num_views)
        )
        return peak_bytes

    assert measure_peak_bytes(2) > measure_peak_bytes(12) / 1.2


def test_serialized_queries_are_chunked_in_every_search_step(spark, data_dir, in_cells):
    with record_calls(spark, "mapInArrow") as map_spy:
        result = JOBS["permutation_importance"](spark, data_dir).toArrow()
    payload_sizes = [
        df.selectExpr(f"max(length({column}))").first()[0]
        for df in (call.args[0] for call in map_spy.call_args_list)
        for column, dtype in df.dtypes
        if dtype == "binary"
    ]
    assert max(payload_sizes) <= 512
    assert_matches_sql(result, STATEMENTS["permutation_importance"], data_dir)


def test_chunks_are_reassembled_lazily_across_input_batches():
    batches = [pa.record_batch({"id": np.arange(900) ** power}) for power in (1, 2, 3)]
    chunks = [
        {"_at": chunk_idx, "_piece": payload[start : start + 100]}
        for payload in (serialize_batch(batch)[0].as_py() for batch in batches)
        for chunk_idx, start in enumerate(range(0, len(payload), 100))
    ]
    input_batches = iter(pa.Table.from_pylist(chunks).to_batches(7))
    reassembled = reassemble_batches(input_batches)
    assert next(reassembled) == batches[0] and length_hint(input_batches) > 0
    assert list(reassembled) == batches[1:]
