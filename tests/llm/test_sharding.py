"""Tests for size-balanced sharding that co-locates linked documents."""

import re
import zlib
from collections import Counter, defaultdict

from pyspark.sql import Row

from neighborframe.llm import jobs, sharding
from neighborframe.llm.sharding import (
    ShardQuotas,
    assign_shards,
    build_shared_line_links,
)
from neighborframe.operators.small import create_local_df
from neighborframe.sources.tables import read_table
from tests.helpers import physical_plan
from tests.llm.corpus import TextGenerator, documents, sort_rows, collect_sorted_tuples

LINK_SCHEMA = "doc_id bigint, other_id bigint, weight bigint"


def validate_shard_sizes(assignments, rows):
    """Validate document sizes, checksums and slots, and return the total bytes per shard."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = sort_rows(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded
    )
    assert (
        sort_rows((row.doc_id, row.size, row.text_crc32) for row in assignments)
        == expected
    )
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    for row in assignments:
        slots_by_shard[row.shard].append(row.slot)
        shard_sizes[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return shard_sizes


def test_job_balances_shard_sizes_and_colocates_identical_texts(spark, medium_data_dir):
    rows = collect_sorted_tuples(
        read_table(spark, medium_data_dir, "documents"), "doc_id", "text"
    )
    manifest = jobs.document_shards(spark, medium_data_dir)
    assignments = manifest.collect()
    shard_sizes = validate_shard_sizes(assignments, rows)
    max_doc_size = max(row.size for row in assignments)
    assert sorted(shard_sizes) == list(range(8))
    assert all(
        abs(size - shard_sizes.total() / 8) <= max_doc_size
        for size in shard_sizes.values()
    )
    assert len({(row.text_crc32, row.shard) for row in assignments}) == len(
        {text for _, text in rows}
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", physical_plan(manifest)
    )


def test_label_propagation_reduces_edge_cut_within_quotas(spark):
    generator = TextGenerator(1)
    rows = [(n, f"{n:04}") for n in range(800)]
    links = [
        (n, n - n % 8 + generator.randrange(8), 1) for n in range(800) for _ in range(3)
    ]
    invalid_links = [(1, None, 1), (1, 9999, 1), (2, 300, None)]
    assignments = assign_shards(
        documents(spark, rows),
        create_local_df(spark, links + invalid_links, LINK_SCHEMA),
        shards=4,
        slack=0.03,
    ).collect()
    shard_by_id = {row.doc_id: row.shard for row in assignments}
    # Random assignment would cut two thirds of the links.
    assert sum(shard_by_id[a] != shard_by_id[b] for a, b, _ in links) < 0.2 * len(links)
    assert all(
        970 <= size <= 1030 for size in validate_shard_sizes(assignments, rows).values()
    )


def test_label_propagation_iterates_until_long_chains_are_colocated(spark):
    rows = [(n, f"{n:04}") for n in range(80)]
    links = [(n, n - 1, 10 - n % 10) for n in range(80) if n % 10]
    assignments_df = assign_shards(
        documents(spark, rows), create_local_df(spark, links, LINK_SCHEMA), 4, slack=3
    )
    shard_by_id = dict(collect_sorted_tuples(assignments_df, "doc_id", "shard"))
    assert [(a, b) for a, b, _ in links if shard_by_id[a] != shard_by_id[b]] == []


def test_applies_all_moves_within_quota_across_many_shards(spark):
    nodes = spark.range(80_000).selectExpr(
        "id AS node",
        "1L AS bytes",
        "true AS movable",
        "int(pmod(xxhash64(id), 64)) AS shard",
    )
    edges = spark.range(1, 80_000, 2).selectExpr(
        "id AS node", "id - 1 AS neighbor", "true AS earlier", "1L AS weight"
    )
    quotas = ShardQuotas(
        dict(collect_sorted_tuples(nodes.groupBy("shard").count())), 0, 80_000
    )
    shard_by_node = dict(
        collect_sorted_tuples(
            sharding._run_propagation_round(nodes, edges, quotas, 0), "node", "shard"
        )
    )
    assert (
        sum(shard_by_node[n] != shard_by_node[n - 1] for n in range(1, 80_000, 2)) == 0
    )


def test_splits_skewed_group_and_assigns_slots_to_edge_case_rows(spark):
    generator = TextGenerator(2)
    rows = [(n, generator.prose(20) if n % 3 else "é" * 50) for n in range(900)]
    rows += [(None, None), (None, None), (5, ""), *[(7, "a repeated row" * 7)] * 300]
    assignments_df = assign_shards(
        documents(spark, rows), create_local_df(spark, [], LINK_SCHEMA), rounds=1
    )
    shard_sizes = validate_shard_sizes(assignments_df.collect(), rows)
    assert len(shard_sizes) == 8 and max(shard_sizes.values()) < 1.03 * min(
        shard_sizes.values()
    )


def test_documents_sharing_long_line_form_star_graph(spark):
    line = "a line that many documents have in common"
    huge_line = "b" * 2_000_000
    rows = [(3, f"{line}\n{huge_line}\nx"), (1, f"x\n{huge_line}\n{line}")]
    rows += [(2, line), (None, line), (4, "x")]
    assert collect_sorted_tuples(build_shared_line_links(documents(spark, rows))) == [
        (2, 1, 1),
        (3, 1, 2),
    ]


def test_move_is_deferred_until_target_shard_has_capacity():
    move_batch = Row("lot", "shard", "target", "bytes")
    quotas = ShardQuotas({0: 100, 1: 105, 2: 95}, 90, 110)
    assert quotas.grant(
        [move_batch(1, 0, 1, 10), move_batch(2, 1, 2, 10), move_batch(3, 0, 2, 1)]
    ) == [2, 3]
    quotas = ShardQuotas({0: 100, 1: 105, 2: 95}, 90, 110)
    assert quotas.grant([move_batch(1, 0, 1, 10), move_batch(2, 1, 2, 10)]) == [2, 1]
