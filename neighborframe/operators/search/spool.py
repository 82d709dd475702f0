"""Stream serialized batches to a task, spilling those that it reuses to a temporary file."""

from __future__ import annotations

import tempfile
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from typing import IO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from neighborframe.operators.batches import column_to_numpy, deserialize_batch

_CHUNK_BYTES = 512


def split_into_chunks(serialized_df: DataFrame) -> DataFrame:
    """Split serialized ``_rows`` into small chunks, as Spark sends Python thousands of rows at once.

    Any other columns become the ``_key`` struct that a ``Spool`` uses to look up the batch.
    """
    key_cols = ", ".join(name for name in serialized_df.columns if name != "_rows")
    key_exprs = [f"struct({key_cols}) AS _key"] if key_cols else []
    offsets_expr = f"sequence(1, length(_rows), {_CHUNK_BYTES})"
    split_expr = (
        f"transform({offsets_expr}, start -> substring(whole, start, {_CHUNK_BYTES}))"
    )
    # Bind the payload to a lambda variable so that it is read once per row, not once per chunk.
    chunks_expr = f"transform(array(_rows), whole -> {split_expr})[0]"
    return serialized_df.selectExpr(
        *key_exprs, f"posexplode({chunks_expr}) AS (_at, _piece)"
    )


def reassemble_batches(pieces: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lazily reassemble and deserialize the batches in a partition of ``split_into_chunks``."""
    buffer = []
    for batch in pieces:
        for chunk_index, chunk in zip(
            column_to_numpy(batch, "_at"),
            batch["_piece"].to_numpy(zero_copy_only=False),
        ):
            if buffer and not chunk_index:
                yield deserialize_batch(pa.scalar(b"".join(buffer), pa.binary()))
                buffer = []
            buffer.append(chunk)
    if buffer:
        yield deserialize_batch(pa.scalar(b"".join(buffer), pa.binary()))


class Spool:
    """File-backed store of one task's serialized batches, indexed by key."""

    def __init__(self, file: IO[bytes], pieces: Iterable[pa.RecordBatch]):
        keys, offsets = [], []
        for batch in pieces:
            sizes = pc.binary_length(batch["_piece"]).to_numpy()
            first_chunk_indices = np.flatnonzero(column_to_numpy(batch, "_at") == 0)
            keys += (
                tuple(key.values())
                for key in batch["_key"].take(first_chunk_indices).to_pylist()
            )
            offsets += (file.tell() + sizes.cumsum(dtype=np.int64) - sizes)[
                first_chunk_indices
            ].tolist()
            file.writelines(batch["_piece"].to_numpy(zero_copy_only=False))
        self._file, self._spans = file, defaultdict(list)
        for key, span in zip(keys, pairwise([*offsets, file.tell()])):
            self._spans[key].append(span)

    def __iter__(self) -> Iterator[tuple]:
        return iter(self._spans)

    def read(self, keys: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
        """Yield the batches stored under ``keys``, one at a time. Missing keys are skipped."""
        for key in keys:
            for start, end in self._spans.get(key, ()):
                self._file.seek(start)
                yield deserialize_batch(
                    pa.scalar(self._file.read(end - start), pa.binary())
                )


@contextmanager
def spooled(pieces: Iterable[pa.RecordBatch]) -> Iterator[Spool]:
    """Spill a partition of ``split_into_chunks`` to a temporary file that is deleted on exit."""
    with tempfile.TemporaryFile() as file:
        yield Spool(file, pieces)
