"""Partition related documents into evenly sized shards using balanced label propagation.

Based on Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs" (2013).
Identical texts are contracted into one node, and nodes are initially spread evenly across shards.
Each round uses joins to find the shard with the most link weight for each node, then applies the
moves that the shard quotas allow. All row-level processing uses DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched, count

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    ceil,
    coalesce,
    explode,
    expr,
    floor,
    isnull,
    lit,
    octet_length,
    pmod,
    shiftright,
    split,
    xxhash64,
)

from neighborframe.llm.documents import text_key, select_texts
from neighborframe.operators.small import create_local_df
from neighborframe.sources.shared import checkpoint_df

MIN_LINE_BYTES = 40

# Prefix sums are split into ranges by this many leading hash bits to avoid a single-task window.
_HASH_RANGE_BITS = 12
_PIECES_PER_MARGIN = 16
# Moves are approved in batches ("lots") with the same source, target, gain class and hash bucket.
_NUM_MOVE_BUCKETS = 64
_NUM_GAIN_CLASSES = 8


def build_shared_line_links(
    docs: DataFrame, min_line_bytes: int = MIN_LINE_BYTES
) -> DataFrame:
    """Link each document to the lowest-id document containing each of its lines.

    Only lines of at least ``min_line_bytes`` bytes are considered. Returns ``doc_id``, ``other_id``
    and the number of such lines as ``weight``. Documents that share a line form a star graph, so
    there are never more links than lines.
    """
    lines = select_texts(docs).select(
        "doc_id", explode(split("text", "\n")).alias("line")
    )
    long_lines = lines.filter(octet_length("line") >= min_line_bytes)
    line_hashes = checkpoint_df(
        long_lines.select("doc_id", xxhash64("line").alias("line"))
    )
    id_ranges = line_hashes.groupBy("line").agg(
        F.min("doc_id").alias("other_id"), F.max("doc_id").alias("last")
    )
    shared_lines = line_hashes.join(
        checkpoint_df(id_ranges.filter("other_id < last")), "line"
    )
    doc_pairs = shared_lines.filter("doc_id > other_id").groupBy("doc_id", "other_id")
    return doc_pairs.agg(F.count("*").alias("weight"))


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    shards: int = 8,
    slack: float = 0.01,
    rounds: int | None = None,
) -> DataFrame:
    """Assign each row to a ``shard`` and a zero-based ``slot`` within that shard.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``. ``size`` is the text's
    UTF-8 byte length plus 1; null text is treated as empty. ``links`` contains ``doc_id``,
    ``other_id`` and a positive ``weight``; links with nulls or unknown ids are ignored.

    Shard sizes stay within roughly ``slack`` of the mean, or within the size of the largest
    document if that is greater. Identical texts share a shard unless their total size exceeds that
    margin, in which case they are split as needed for balance. Propagation continues while it
    reduces the total weight of cross-shard links, up to ``rounds`` rounds if set.

    Duplicate rows and rows with a null id each get a slot. On a tie, a node prefers its current
    shard, then the lower-numbered shard. Empty input gives an empty result, and other columns are
    ignored.
    """
    if shards < 1 or slack < 0:
        raise ValueError("shards must be positive and slack must not be negative")
    doc_stats = select_texts(docs).select(
        "doc_id",
        expr("octet_length(text) + 1L AS size"),
        expr("crc32(binary(text)) AS text_crc32"),
        text_key().alias("text_key"),
    )
    rows = checkpoint_df(_number_duplicate_rows(doc_stats))
    total_size, max_doc_size = rows.agg(F.sum("size"), F.max("size")).first()
    mean_shard_size = (total_size or 1) / shards
    rows = checkpoint_df(
        _assign_nodes(rows, max(slack * mean_shard_size, max_doc_size or 1))
    )
    nodes = checkpoint_df(_assign_initial_shards(rows, mean_shard_size))
    edges = checkpoint_df(_build_node_edges(links, rows))

    loads = dict.fromkeys(range(shards), 0) | dict(
        nodes.groupBy("shard").sum("bytes").collect()
    )
    quotas = ShardQuotas(
        loads, (1 - slack) * mean_shard_size, (1 + slack) * mean_shard_size
    )
    nodes = _propagate_until_converged(nodes, edges, quotas, rounds)

    sharded = rows.join(nodes.select("node", "shard"), "node")
    sharded = checkpoint_df(
        sharded.withColumn("draw", xxhash64("doc_id", "text_key", "repeat"))
    )
    with_slots = _with_prefix_sum(
        sharded, lit(1), ["draw", "doc_id", "repeat"], by=["shard"]
    )
    return with_slots.selectExpr(
        "doc_id", "size", "text_crc32", "shard", "before AS slot"
    )


@dataclass
class ShardQuotas:
    """Current shard sizes and the lower and upper bounds that moves must respect."""

    loads: dict[int, int]
    least: float
    most: float

    def grant(self, move_batches: Sequence[Row]) -> list[int]:
        """Approve move batches in order, updating ``loads``, and return the approved ids.

        A batch that would violate a bound is retried after other batches have been applied.
        """
        approved_ids = []
        while True:
            deferred = []
            for batch in move_batches:
                source_load = self.loads[batch.shard] - batch.bytes
                target_load = self.loads[batch.target] + batch.bytes
                if source_load >= self.least and target_load <= self.most:
                    self.loads |= {batch.shard: source_load, batch.target: target_load}
                    approved_ids.append(batch.lot)
                else:
                    deferred.append(batch)
            if len(deferred) == len(move_batches):
                return approved_ids
            move_batches = deferred


def _propagate_until_converged(
    nodes: DataFrame, edges: DataFrame, quotas: ShardQuotas, rounds: int | None
) -> DataFrame:
    """Propagate labels until a pair of rounds, one per direction, fails to reduce the cut weight.

    That final pair is discarded, because simultaneous moves by neighbors can increase the cut
    weight or oscillate.
    """
    cut_weight = _compute_cut_weight(nodes, edges)
    for round_pair in batched(count() if rounds is None else range(rounds), 2):
        updated = nodes
        for round_index in round_pair:
            updated = _run_propagation_round(updated, edges, quotas, round_index)
        if (
            updated is nodes
            or not (new_weight := _compute_cut_weight(updated, edges)) < cut_weight
        ):
            break
        nodes, cut_weight = updated, new_weight
    return nodes


def _compute_cut_weight(nodes: DataFrame, edges: DataFrame) -> float:
    """Return the total weight of links whose endpoints are in different shards."""
    endpoints = edges.filter("earlier").join(nodes.select("node", "shard"), "node")
    endpoints = endpoints.join(
        nodes.selectExpr("node AS neighbor", "shard AS other"), "neighbor"
    )
    return endpoints.filter("shard <> other").agg(F.sum("weight")).first()[0] or 0


def _run_propagation_round(
    nodes: DataFrame, edges: DataFrame, quotas: ShardQuotas, round_index: int
) -> DataFrame:
    """Propose moves to neighbors' shards and apply the batches that the quotas allow."""
    proposals = checkpoint_df(_propose_moves(nodes, edges, round_index))
    batches = proposals.groupBy("lot", "shard", "target", "gain").agg(
        F.sum("bytes").alias("bytes")
    )
    approved_ids = quotas.grant(
        sorted(batches.collect(), key=lambda row: (-row.gain, row.lot))
    )
    if not approved_ids:
        return nodes
    approved_df = create_local_df(nodes.sparkSession, zip(approved_ids), "lot bigint")
    moves = proposals.join(broadcast(approved_df), "lot", "left_semi").select(
        "node", "target"
    )
    updated = nodes.join(moves, "node", "left").withColumn(
        "shard", coalesce("target", "shard")
    )
    return _drop_size_estimate(checkpoint_df(updated.drop("target")))


def _drop_size_estimate(df: DataFrame) -> DataFrame:
    """Rebuild a checkpointed DataFrame without the size estimate that the checkpoint retains.

    Joins multiply size estimates, so the estimate's digit count would triple every round until
    query planning stalls.
    """
    spark, jdf = df.sparkSession, df._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.javaRDD(), jdf.schema()), spark
    )


def _propose_moves(nodes: DataFrame, edges: DataFrame, round_index: int) -> DataFrame:
    """Return nodes whose move to a ``target`` shard would reduce the cut, with batch id ``lot``.

    Two neighbors moving simultaneously would just swap shards. To avoid this, even rounds only
    target the shards of lower-id neighbors, and odd rounds only those of higher-id neighbors.
    """
    neighbors = edges.join(
        nodes.selectExpr("node AS neighbor", "shard AS target"), "neighbor"
    )
    is_eligible = F.col("earlier") if round_index % 2 == 0 else ~F.col("earlier")
    target_weights = neighbors.groupBy("node", "target").agg(
        F.sum("weight").alias("pull"), bool_or(is_eligible).alias("led")
    )
    best = target_weights.join(nodes.filter("movable"), "node").groupBy(
        "node", "shard", "bytes"
    )
    best = best.agg(
        expr("max(if(target = shard, pull, 0)) AS held"),
        expr("max(struct(pull, -target AS lower)) FILTER (WHERE led) AS best"),
    )
    proposals = best.filter("best.pull > held").selectExpr(
        "node",
        "shard",
        "bytes",
        "-best.lower AS target",
        f"least(int(log2(1 + best.pull - held)), {_NUM_GAIN_CLASSES}) AS gain",
    )
    bucket = pmod(xxhash64("node", lit(round_index)), lit(_NUM_MOVE_BUCKETS))
    return proposals.withColumn("lot", xxhash64("shard", "target", "gain", bucket))


def _number_duplicate_rows(df: DataFrame) -> DataFrame:
    """Add a ``repeat`` index that distinguishes duplicate rows, independent of row order."""
    counts = df.groupBy(*df.columns).count()
    chunk_starts = counts.withColumn(
        "first", expr("explode(sequence(0, count - 1, 65536))")
    )
    repeat_expr = "explode(sequence(first, least(first + 65535, count - 1))) AS repeat"
    return chunk_starts.selectExpr(*df.columns, repeat_expr)


def _assign_nodes(rows: DataFrame, margin: float) -> DataFrame:
    """Map identical texts to one ``node``, salting groups whose total size exceeds ``margin``."""
    groups = rows.groupBy("text_key").agg(ceil(F.sum("size") / margin).alias("pieces"))
    with_pieces = rows.join(
        checkpoint_df(groups.filter("pieces > 1")), "text_key", "left"
    )
    salt = pmod(xxhash64("doc_id", "repeat"), F.col("pieces") * _PIECES_PER_MARGIN)
    return with_pieces.withColumn("node", xxhash64("text_key", salt))


def _assign_initial_shards(rows: DataFrame, mean_shard_size: float) -> DataFrame:
    """Range-partition nodes by cumulative size in hash order, keeping a group's nodes adjacent."""
    nodes = rows.groupBy("node", "text_key", isnull("pieces").alias("movable"))
    nodes = checkpoint_df(nodes.agg(F.sum("size").alias("bytes")))
    shard = floor((F.col("before") + F.col("bytes") / 2) / mean_shard_size).cast("int")
    with_offsets = _with_prefix_sum(nodes, F.col("bytes"), ["text_key", "node"])
    return with_offsets.select("node", "bytes", "movable", shard.alias("shard"))


def _build_node_edges(links: DataFrame, rows: DataFrame) -> DataFrame:
    """Convert document links to node edges in both directions.

    ``earlier`` is true when the neighbor has the smaller document id.
    """
    doc_to_node = checkpoint_df(rows.groupBy("doc_id").agg(F.min("node")))
    edges = links.filter("doc_id <> other_id AND weight > 0").selectExpr(
        "greatest(doc_id, other_id) AS high_id",
        "least(doc_id, other_id) AS low_id",
        "weight",
    )
    for endpoint in ("high", "low"):
        edges = edges.join(
            doc_to_node.toDF(f"{endpoint}_id", endpoint), f"{endpoint}_id"
        )
    both_directions = (
        "stack(2, high, low, true, low, high, false) AS (node, neighbor, earlier)"
    )
    return edges.filter("high <> low").selectExpr(both_directions, "weight")


def _with_prefix_sum(
    df: DataFrame, value: Column, order_by: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value`` within each ``by`` group.

    The first column of ``order_by`` must be a 64-bit hash.
    """

    def exclusive_sum(col: Column, group: Sequence[str], keys: Sequence[str]) -> Column:
        window = (
            Window.partitionBy(*group)
            .orderBy(*keys)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(col).over(window) - col

    keys = [*by, "stretch"]
    df = df.withColumn("stretch", shiftright(order_by[0], 64 - _HASH_RANGE_BITS))
    totals = df.groupBy(*keys).agg(F.sum(value).alias("total"))
    offsets = totals.select(
        *keys, exclusive_sum(F.col("total"), by, ["stretch"]).alias("carried")
    )
    return df.join(offsets, keys).withColumn(
        "before", F.col("carried") + exclusive_sum(value, keys, order_by)
    )
