"""Build a globally sorted index of captures from many archives with an external k-way merge.

Each task sorts its captures into runs of bounded length and splits each run at sampled range
bounds. A shuffle groups the run segments by range, and a loser tree merges them. The bounds are
full sort keys, so a skewed URL with many captures is spread across several ranges.
"""

from __future__ import annotations

import bisect
import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    lower,
    regexp_extract,
    reverse,
    split,
    struct,
    when,
)

from neighborframe.operators.keyed import null_safe_join
from neighborframe.operators.ordering import with_row_index
from neighborframe.sources.shared import checkpoint_df

ROWS_PER_RANGE = 200_000

_SAMPLES_PER_RANGE = 64
# Captures the host and the rest of the URL, excluding scheme, user, www, default port and fragment.
_URL_PATTERN = r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)(?::(?:80|443)\b)?([^#]*)"


def url_key(url: Column) -> Column:
    """The form under which a URL is filed: http://www.Example.org/a#top is ``org,example)/a``."""
    host, rest = (regexp_extract(lower(url), _URL_PATTERN, group) for group in (1, 2))
    reversed_host = array_join(reverse(split(host, r"\.")), ",")
    return concat(reversed_host, lit(")"), when(rest == "", "/").otherwise(rest))


def build_capture_index(
    captures: DataFrame, range_rows: int = ROWS_PER_RANGE
) -> DataFrame:
    """Add ``url_key``, ``index_position`` and ``capture_number`` to the rows of ``read_archives``.

    ``index_position`` is zero-based and ordered by URL key, date and page id. ``capture_number`` is
    one-based within each URL key. Null URLs and dates sort first, and null ids sort last. Ties are
    broken by archive and offset. Existing columns with the same names are overwritten.
    ``range_rows`` bounds task memory and does not affect the result.
    """
    input_df = captures.drop("index_position", "capture_number")
    keyed_df = input_df.withColumn("url_key", coalesce(url_key(col("url")), lit("")))
    entries = checkpoint_df(
        keyed_df.select(_sort_key().alias("key"), struct("*").alias("capture"))
    )
    segments = checkpoint_df(
        _build_sorted_runs(
            entries, _sample_range_bounds(entries, range_rows), range_rows
        )
    )
    index = checkpoint_df(_merge_runs(segments)).select("capture.*", "index_position")
    first_positions = index.groupBy("url_key").agg(
        F.min("index_position").alias("capture_number")
    )
    capture_number = expr("index_position - capture_number + 1")
    return null_safe_join(index, first_positions, ["url_key"]).withColumn(
        "capture_number", capture_number
    )


def loser_tree_merge[T](runs: Sequence[Iterable[T]]) -> Iterator[T]:
    """Merge sorted runs with a loser tree, one comparison per level. Earlier runs win ties.

    Each internal node stores the loser of its comparison, so emitting an item only replays the path
    from its leaf to the root (Knuth, The Art of Computer Programming, 5.4.1).
    """
    iterators = [iter(run) for run in runs]
    num_runs = len(runs)

    def next_entry(run: int) -> tuple:
        return next(((False, item, run) for item in iterators[run]), (True, None, run))

    winners = [None] * num_runs + [next_entry(run) for run in range(num_runs)]
    losers = [None] * num_runs
    for node in reversed(range(1, num_runs)):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    winner = winners[1] if num_runs else (True,)
    while not winner[0]:
        _, item, run = winner
        yield item
        winner, node = next_entry(run), num_runs + run
        while node := node // 2:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner


def _sort_key() -> Column:
    """Build the index's string sort key. Flipping the sign bit makes integers sort as text."""

    def to_sortable_hex(column: str) -> Column:
        return expr(
            f"coalesce(lpad(hex(bigint({column}) ^ shiftleft(1L, 63)), 16, '0'), 'Z')"
        )

    date = coalesce("date", lit(""))
    return concat_ws(
        "\0",
        "url_key",
        date,
        to_sortable_hex("page_id"),
        "archive",
        to_sortable_hex("offset"),
    )


def _sample_range_bounds(entries: DataFrame, range_rows: int) -> list[str]:
    """Return the start key of each range, taken at even intervals from a sample sorted by Spark."""
    num_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_rows = min(range_rows, entries.count() // num_partitions + 1)
    sample_modulus = math.ceil(target_rows / _SAMPLES_PER_RANGE)
    sample = with_row_index(
        entries.select("key").filter(f"xxhash64(key) % {sample_modulus} = 0"), ["key"]
    )
    start_keys = sample.filter(f"row_idx % {target_rows // sample_modulus} = 0").select(
        "key"
    )
    return sorted(start_keys.toArrow()["key"].to_pylist())


def _build_sorted_runs(
    entries: DataFrame, bounds: list[str], run_rows: int
) -> DataFrame:
    """Sort each partition into runs and return one row per run segment (``piece``) in a range."""

    def sort_and_split_run(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        run = pa.concat_batches(batches).sort_by("key")
        row_range_ids = [bisect.bisect(bounds, key) for key in run["key"].to_pylist()]
        range_ids, starts = np.unique(row_range_ids, return_index=True)
        segments = pa.ListArray.from_arrays([*starts, len(run)], run.to_struct_array())
        return pa.record_batch({"range": range_ids, "piece": segments})

    def generate_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in filter(len, batches):
            buffer.append(batch)
            if sum(map(len, buffer)) >= run_rows:
                yield sort_and_split_run(buffer)
                buffer = []
        if buffer:
            yield sort_and_split_run(buffer)

    schema = entries.selectExpr(
        "0L AS range", "array(struct(*)) AS piece"
    ).schema.toNullable()
    return entries.mapInArrow(generate_runs, schema)


def _merge_runs(segments: DataFrame) -> DataFrame:
    """Merge each range's run segments and number the rows, offset by the earlier ranges' sizes."""
    range_sizes = sorted(
        segments.groupBy("range").agg(F.sum(F.size("piece"))).collect()
    )
    range_offsets = dict(
        zip(
            (range_id for range_id, _ in range_sizes),
            accumulate((size for _, size in range_sizes), initial=0),
        )
    )

    def merge_range(group: pa.Table) -> pa.Table:
        runs = group["piece"].combine_chunks()
        entries = runs.flatten()
        keys = entries.field("key").to_pylist()
        run_offsets = accumulate(runs.value_lengths().to_pylist(), initial=0)
        merged = loser_tree_merge(
            [
                zip(keys[start:end], range(start, end))
                for start, end in pairwise(run_offsets)
            ]
        )
        captures = entries.field("capture").take([row_idx for _, row_idx in merged])
        positions = range_offsets[group["range"][0].as_py()] + np.arange(len(keys))
        return pa.table({"capture": captures, "index_position": positions})

    schema = segments.selectExpr(
        "piece[0].capture AS capture", "0L AS index_position"
    ).schema
    return segments.groupBy("range").applyInArrow(merge_range, schema.toNullable())
