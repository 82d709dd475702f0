"""Helpers for processing Arrow record batches with NumPy."""

from __future__ import annotations

import ctypes
import functools
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

Worker = Callable[[pa.RecordBatch], pa.Array]

_ENCODED_FEATURES_COL = "_coded_features"
# For smaller batches, the dictionary overhead outweighs the savings.
_MIN_ROWS_TO_ENCODE = 512


def to_single_batch(table: pa.Table) -> pa.RecordBatch:
    """Combine a table's chunks into a single record batch."""
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.schema
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch],
    min_size: float,
    size_fn: Callable[[pa.RecordBatch], int] = len,
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until their total ``size_fn`` reaches ``min_size``.

    The last batch may be smaller. Empty batches are never yielded.
    """
    buffered, buffered_size = [], 0
    for batch in filter(len, batches):
        buffered.append(batch)
        if (buffered_size := buffered_size + size_fn(batch)) >= min_size:
            combined = to_single_batch(pa.Table.from_batches(buffered))
            buffered = []
            buffered_size = 0
            yield combined
    if buffered:
        combined = to_single_batch(pa.Table.from_batches(buffered))
        buffered = []
        yield combined


def serialize_batch(batch: pa.RecordBatch) -> pa.Array:
    """Serialize a batch to one compressed binary value, far cheaper to shuffle than its rows."""
    batch = _dictionary_encode(batch)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return pa.array([sink.getvalue().to_pybytes()], pa.binary())


def deserialize_batch(value: pa.BinaryScalar) -> pa.RecordBatch:
    """Deserialize a batch written by ``serialize_batch``."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return _dictionary_decode(
        pa.ipc.open_stream(value.as_py(), options=options).read_next_batch()
    )


def _dictionary_encode(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Dictionary-encode each feature if that at least halves the size of the feature data.

    Low-precision measurements repeat often, but use all eight bytes once scaled. Values are
    compared by bit pattern. ``features`` is replaced with empty lists to preserve the column's
    position and type.
    """
    features_index = batch.schema.get_field_index("features")
    if features_index < 0 or len(batch) < _MIN_ROWS_TO_ENCODE:
        return batch
    vectors = batch[features_index]
    values = vectors.flatten()
    lengths = vectors.value_lengths().unique()
    if (
        values.type != pa.float64()
        or values.null_count
        or len(lengths) > 1
        or not len(values)
    ):
        return batch
    columns = []
    for bits in values.to_numpy().view(np.int64).reshape(len(batch), -1).T:
        column = pa.array(bits).dictionary_encode()
        codes = column.indices.to_numpy().astype(
            np.min_scalar_type(len(column.dictionary) - 1)
        )
        columns.append(pa.DictionaryArray.from_arrays(codes, column.dictionary))
    encoded = pa.StructArray.from_arrays(columns, list(map(str, range(len(columns)))))
    if encoded.nbytes > values.nbytes / 2:
        return batch
    placeholder = pa.repeat(pa.scalar([], vectors.type), len(batch))
    return batch.set_column(
        features_index, batch.field(features_index), placeholder
    ).append_column(_ENCODED_FEATURES_COL, encoded)


def _dictionary_decode(batch: pa.RecordBatch) -> pa.RecordBatch:
    if _ENCODED_FEATURES_COL not in batch.schema.names:
        return batch
    bits = np.column_stack(
        [
            c.dictionary_decode().to_numpy()
            for c in batch[_ENCODED_FEATURES_COL].flatten()
        ]
    )
    features_index = batch.schema.get_field_index("features")
    field = batch.field("features")
    offsets = np.arange(0, bits.size + 1, bits.shape[1], dtype=np.int32)
    vectors = pa.ListArray.from_arrays(
        offsets, bits.view(np.float64).ravel(), field.type
    )
    return batch.set_column(features_index, field, vectors).drop_columns(
        [_ENCODED_FEATURES_COL]
    )


def release_memory() -> None:
    """Return unused memory to the OS, since Python workers are reused across tasks."""
    pa.default_memory_pool().release_unused()
    # The C allocator retains freed NumPy memory while live allocations sit above it on the heap.
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def column_to_numpy(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """Convert a numeric column to a NumPy array."""
    return batch[column].to_numpy(zero_copy_only=False)


def column_to_matrix(batch: pa.RecordBatch, column: str = "features") -> np.ndarray:
    """Convert equal-length vectors to a matrix, replacing NaN with infinity so it ranks last."""
    vectors = batch[column]
    values = vectors.flatten()
    lengths = vectors.value_lengths().unique().to_pylist()
    if vectors.null_count or values.null_count or len(lengths) > 1:
        raise ValueError(f"{column} must hold equally wide vectors without nulls")
    matrix = values.to_numpy().reshape(len(vectors), *lengths or [0])
    return np.where(np.isnan(matrix), np.inf, matrix)


def lists(
    values: pa.Array | np.ndarray, parent_indices: np.ndarray, num_lists: int
) -> pa.ListArray:
    """Group ``values`` into ``num_lists`` lists by ``parent_indices``, which must be ascending."""
    offsets = np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def factorize_keys(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return a zero-based integer code for each row's combination of key values."""
    codes = np.zeros(batch.num_rows, np.int64)
    for key in keys:
        encoded = batch[key].dictionary_encode(null_encoding="encode")
        combined = codes * len(encoded.dictionary) + encoded.indices.to_numpy()
        codes = np.unique(combined, return_inverse=True)[1]
    return codes


def group_rows(batch: pa.RecordBatch, keys: Sequence[str]) -> dict[tuple, np.ndarray]:
    """Map each combination of key values in a batch to its row indices."""
    codes = factorize_keys(batch, keys)
    order = np.argsort(codes, kind="stable")
    groups = np.split(order, np.cumsum(np.bincount(codes)))[:-1]
    return {
        tuple(batch[key][indices[0]].as_py() for key in keys): indices
        for indices in groups
    }


def append_column(
    batch: pa.RecordBatch, name: str, worker: Worker, chunk_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices of up to ``chunk_size`` rows with the worker's output appended as a column."""
    for start in range(0, batch.num_rows, chunk_size):
        chunk = batch.slice(start, chunk_size)
        # Extreme values may overflow to infinity, which is still a valid distance.
        with np.errstate(all="ignore"):
            column = worker(chunk)
        yield chunk.append_column(name, column)


def append_column_by_group(
    df: DataFrame,
    keys: Sequence[str],
    field: StructField,
    worker_factory: Callable[[tuple], Worker],
    chunk_size: int = 100_000,
) -> DataFrame:
    """Add a column computed by the worker for each row's group key, without a shuffle."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        get_worker = functools.cache(worker_factory)
        for batch in batches:
            indices_by_worker = defaultdict(list)
            for key, indices in group_rows(batch, keys).items():
                indices_by_worker[get_worker(key)].append(indices)
            for worker, indices in indices_by_worker.items():
                worker_batch = (
                    batch
                    if len(indices_by_worker) == 1
                    else batch.take(np.concatenate(indices))
                )
                yield from append_column(worker_batch, field.name, worker, chunk_size)
        get_worker.cache_clear()
        release_memory()

    return df.mapInArrow(process_partition, StructType([*df.schema, field]))
