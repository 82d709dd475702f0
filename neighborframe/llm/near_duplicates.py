"""Near-duplicate detection with MinHash LSH and connected components.

No step materializes all pairs in a bucket:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each member of an LSH bucket is compared with the bucket's hub (the member with the smallest id),
   first by signature and then on the full sets. This resolves large clusters in linear time.
3. If a bucket's other members still span several components, they are compared in bounded-size
   tiles that return only spanning edges, so no pair that shares a bucket is missed. Exact bounds
   first prune members with too many shingles unique to themselves or to their component.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    expr,
    max_by,
    monotonically_increasing_id,
    size,
    struct,
    to_json,
)

from neighborframe.llm.components import connected_components
from neighborframe.llm.documents import filter_by_doc_ids, select_texts
from neighborframe.llm.minhash import MinHash
from neighborframe.llm.words import iter_chunks
from neighborframe.operators.batches import to_single_batch
from neighborframe.operators.keyed import null_safe_join
from neighborframe.operators.small import broadcast_if_small, hint_broadcast_by_size
from neighborframe.sources.shared import checkpoint_df

BLOCK_SHINGLES = 500_000
# A document's weight is its shingle count with a minimum, which also bounds the rows per block.
_WEIGHT = "greatest(n_shingles, 500)"
_MIXED = "min(component_id) < max(component_id) AS mixed"


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Text is split on ASCII whitespace and A-Z is lowercased. ``component_id`` is the smallest id in
    the document's connected component of near-duplicates; the document with that id is kept.

    A text shorter than one shingle becomes a single shingle. A null or blank text has no shingles
    and matches nothing. Rows that share an id are treated as one document that can match through
    any of their texts, and all of them are returned. A row with a null id matches nothing, has a
    null component and is kept. ``block_shingles`` bounds per-task memory and never affects the
    result. Empty input gives an empty result, and extra input columns are ignored.
    """
    texts = select_texts(docs)
    sketches = checkpoint_df(_compute_sketches(texts, minhash))
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    exact_duplicates = _with_hub_ids(
        valid_sketches.select("fingerprint", "doc_id"), "fingerprint"
    )
    exact_duplicates = checkpoint_df(exact_duplicates.filter("doc_id > hub"))
    deduplicated = valid_sketches.join(
        hint_broadcast_by_size(exact_duplicates), ["fingerprint", "doc_id"], "left_anti"
    )
    banded = deduplicated.select(explode("buckets").alias("bucket"), "doc_id")
    members = checkpoint_df(_with_hub_ids(banded, "bucket"))
    sets = checkpoint_df(
        _build_shingle_sets(filter_by_doc_ids(texts, members), minhash)
    )

    hub_components = connected_components(_links_to_hubs(members, sets, minhash))
    remaining_edges = _link_remaining_members(
        members, hub_components, sets, minhash, block_shingles
    )
    components = connected_components(
        hub_components.union(remaining_edges).union(
            exact_duplicates.select("doc_id", "hub")
        )
    )
    labeled = _with_component_ids(sketches.select("doc_id", "n_shingles"), components)
    return labeled.withColumn("kept", expr("doc_id <=> component_id"))


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one row, with all its columns, per component found by ``find_near_duplicates``.

    If several rows share the kept id, the one whose text sorts last is retained. Rows with a null
    id are always retained.
    """
    labeled = find_near_duplicates(docs, minhash).filter("doc_id IS NOT NULL")
    duplicate_ids = (
        labeled.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )
    duplicate_ids = checkpoint_df(duplicate_ids)
    rows = docs.select("doc_id", "text", struct("*").alias("row"))
    unique_rows = rows.join(
        hint_broadcast_by_size(duplicate_ids.select("doc_id")), "doc_id", "left_anti"
    )
    sort_key = struct("text", to_json("row"))
    duplicates_by_id = filter_by_doc_ids(rows, duplicate_ids.filter("kept")).groupBy(
        "doc_id"
    )
    deduplicated = duplicates_by_id.agg(max_by("row", sort_key).alias("row"))
    return unique_rows.select("row.*").union(deduplicated.select("row.*"))


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], **minhash.sketch(chunk["text"])}
            )

    sketch_schema = (
        "n_shingles bigint, fingerprint binary, signature binary, buckets array<bigint>"
    )
    return texts.mapInArrow(sketch_partition, f"doc_id bigint, {sketch_schema}")


def _build_shingle_sets(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the signature, shingles and a unique ``set_id`` for each distinct (id, text) pair."""

    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            sketch = minhash.sketch(chunk["text"])
            shingles = pa.array(minhash.sets(chunk["text"]), pa.list_(pa.int64()))
            columns = [
                chunk["doc_id"],
                sketch["n_shingles"],
                sketch["signature"],
                shingles,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "n_shingles", "signature", "shingles"]
            )

    schema = (
        "doc_id bigint, n_shingles bigint, signature binary, shingles array<bigint>"
    )
    sets = texts.distinct().mapInArrow(shingle_partition, schema)
    return sets.withColumn("set_id", monotonically_increasing_id())


def _with_hub_ids(rows: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` is shared by several documents; add their smallest id as ``hub``."""
    id_ranges = rows.groupBy(key).agg(
        F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")
    )
    return rows.join(
        broadcast_if_small(id_ranges.filter("hub < last").drop("last")), key
    )


def _with_component_ids(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components, "doc_id", "left")
    return joined.withColumn("component_id", coalesce("component_id", "doc_id"))


def _links_to_hubs(members: DataFrame, sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Return matching (member, hub) edges, prefiltered by signature and verified on full sets."""

    def join_both_sides(pairs: DataFrame, column: str) -> DataFrame:
        hub_values = sets.selectExpr("doc_id AS hub", f"{column} AS of_hub")
        return pairs.join(hub_values, "hub").join(
            sets.select("doc_id", column), "doc_id"
        )

    def filter_by_signature(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signatures = (
                minhash.signatures(batch[name]) for name in ("signature", "of_hub")
            )
            yield batch.select(["doc_id", "hub"]).filter(
                minhash.may_be_alike(*signatures)
            )

    pairs = members.filter("doc_id > hub").select("doc_id", "hub").distinct()
    candidates = join_both_sides(pairs, "signature").mapInArrow(
        filter_by_signature, "doc_id bigint, hub bigint"
    )
    intersection = array_intersect("shingles", "of_hub")
    sizes = (
        size(shingles).cast("bigint")
        for shingles in (intersection, "shingles", "of_hub")
    )
    return (
        join_both_sides(candidates, "shingles")
        .filter(minhash.alike(*sizes))
        .select("doc_id", "hub")
    )


def _link_remaining_members(
    members: DataFrame,
    hub_components: DataFrame,
    sets: DataFrame,
    minhash: MinHash,
    block_shingles: int,
) -> DataFrame:
    """Return edges between matching bucket members that the hub pass left unconnected."""

    def link_tile(tile: pa.Table) -> pa.Table:
        sorted_tile = to_single_batch(tile.sort_by([("on_left", "descending")]))
        edges = [
            {"doc_id": a, "other": b} for a, b in minhash.spanning_links(sorted_tile)
        ]
        return pa.Table.from_pylist(
            edges, pa.schema({"doc_id": pa.int64(), "other": pa.int64()})
        )

    remaining = _with_component_ids(
        members.filter("doc_id > hub").drop("hub").distinct(), hub_components
    )
    bucket_flags = remaining.groupBy("bucket").agg(expr(_MIXED))
    remaining = checkpoint_df(
        null_safe_join(
            remaining, bucket_flags.filter("mixed").select("bucket"), ["bucket"]
        )
    )
    candidate_sizes = _filter_by_shared_shingles(
        filter_by_doc_ids(sets, remaining), minhash
    )
    remaining = _flag_skippable_members(
        checkpoint_df(remaining.join(candidate_sizes, "doc_id")),
        sets,
        minhash,
        block_shingles,
    )
    assignments = _in_tiles(remaining, block_shingles)
    tiles = assignments.join(sets.select("set_id", "signature", "shingles"), "set_id")
    by_tile = tiles.groupBy("bucket", "left", "right")
    return by_tile.applyInArrow(link_tile, "doc_id bigint, other bigint")


def _filter_by_shared_shingles(sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the ids and sizes of sets with enough non-unique shingles to match another set.

    Documents that share only boilerplate create large buckets, and this exact bound prunes them.
    """
    shingle_counts = sets.select(
        "set_id", explode("shingles").alias("shingle")
    ).groupBy("shingle")
    shingle_counts = shingle_counts.agg(
        F.min("set_id").alias("set_id"), count("*").alias("holders")
    )
    unique_counts = (
        shingle_counts.filter("holders = 1")
        .groupBy("set_id")
        .agg(count("*").alias("private"))
    )
    sizes = sets.select("set_id", "doc_id", "n_shingles").join(
        unique_counts, "set_id", "left"
    )
    num_shared = expr("n_shingles - coalesce(private, 0)")
    return sizes.filter(minhash.alike(num_shared, col("n_shingles"), num_shared)).drop(
        "private"
    )


def _flag_skippable_members(
    members: DataFrame, sets: DataFrame, minhash: MinHash, block_shingles: int
) -> DataFrame:
    """Flag as ``apart`` the members of a bucket that need not be compared with each other.

    A component is large if it fills a block by itself. All members of a bucket's largest such
    component are flagged, as are members of its other large components that provably match no
    member of a different large component.
    """
    weights = members.groupBy("bucket", "component_id").agg(
        expr(f"sum({_WEIGHT}) AS weight")
    )
    large_components = weights.filter(col("weight") >= block_shingles)
    bucket_stats = large_components.groupBy("bucket").agg(
        expr("max(struct(weight, component_id)).component_id AS largest"),
        expr("count(*) > 1 AS contested"),
    )
    large_components = checkpoint_df(
        large_components.drop("weight").join(bucket_stats, "bucket")
    )
    flagged = members.join(large_components, ["bucket", "component_id"], "left")
    if large_components.filter("contested").count() == 0:
        return flagged.selectExpr(*members.columns, "component_id <=> largest AS apart")
    far_flags = _flag_far_from_other_components(
        checkpoint_df(flagged.filter("contested")), sets, minhash
    )
    flagged = flagged.join(checkpoint_df(far_flags), ["bucket", "set_id"], "left")
    return flagged.selectExpr(
        *members.columns, "component_id <=> largest OR far <=> true AS apart"
    )


def _flag_far_from_other_components(
    members: DataFrame, sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Flag each (``bucket``, ``set_id``) as ``far`` if it cannot match in any other component.

    A cross-component pair can share only shingles that occur in several components, and its union
    includes all of the other set's shingles that are exclusive to that set's component.
    """
    set_components = broadcast_if_small(
        members.select("set_id", "component_id").distinct()
    )
    exploded = sets.join(set_components, "set_id").selectExpr(
        *set_components.columns, "explode(shingles) AS shingle"
    )
    shared_shingles = (
        exploded.groupBy("shingle").agg(expr(_MIXED)).filter("mixed").select("shingle")
    )
    shared_counts = (
        exploded.join(broadcast_if_small(shared_shingles), "shingle")
        .groupBy("set_id")
        .count()
    )
    member_counts = members.join(shared_counts, "set_id", "left")
    member_counts = checkpoint_df(
        member_counts.withColumn("shared", expr("coalesce(count, 0)"))
    )
    min_exclusive = member_counts.groupBy("bucket").agg(
        expr("min(n_shingles - shared) AS least_own")
    )
    may_match = minhash.alike(
        col("shared"), col("n_shingles"), expr("shared + least_own")
    )
    return null_safe_join(member_counts, min_exclusive, ["bucket"]).select(
        "bucket", "set_id", (~may_match).alias("far")
    )


def _in_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Hash-partition each bucket into blocks and replicate each member to all of its block pairs.

    Members flagged ``apart`` go to the bucket's last blocks, which aren't paired with each other.
    Large near-duplicate clusters are therefore compared only with the bucket's unflagged members.
    """
    block_counts = members.groupBy("bucket").agg(
        expr(_MIXED),
        expr(f"ceil(sum(if(apart, {_WEIGHT}, 0)) / {block_shingles}) AS crowd_blocks"),
        expr(f"ceil(sum(if(apart, 0, {_WEIGHT})) / {block_shingles}) AS stray_blocks"),
    )
    block_counts = checkpoint_df(block_counts.filter("mixed AND stray_blocks > 0"))
    block_pairs = members.join(block_counts, "bucket").selectExpr(
        *members.columns,
        """if(apart,
              stray_blocks + pmod(xxhash64(doc_id), crowd_blocks),
              pmod(xxhash64(doc_id), stray_blocks)) AS block""",
        "explode(sequence(0, stray_blocks - 1 + if(apart, 0, crowd_blocks))) AS partner",
    )
    return block_pairs.selectExpr(
        *members.columns,
        "least(block, partner) AS left",
        "greatest(block, partner) AS right",
        "block <= partner AS on_left",
        "block >= partner AS on_right",
    )
