"""Shingle sets, MinHash signatures and the similarity checks that run within a task."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from neighborframe.llm.words import (
    Words,
    lengths_to_offsets,
    ranges,
    splitmix64,
    slices,
)
from neighborframe.operators.batches import column_to_numpy

_CACHED_SHINGLES = 1 << 15
_SIGNATURE_DEVIATIONS = 6


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations for near-duplicate detection.

    Two texts match if their sets of ``shingle_words``-grams have a Jaccard similarity of at least
    ``percent`` percent. A pair with similarity s collides in none of the ``bands`` with probability
    ``(1 - s ** band_rows) ** bands``. By default that is 5e-6 at the threshold and 7e-14 at 0.9.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_rows: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_rows) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(f"sizes must be positive and percent at most 100: {self}")

    @property
    def hashes(self) -> int:
        return self.bands * self.band_rows

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        shingles, offsets = Words.between_spaces(texts).ngrams(
            self.shingle_words, short_as_one=True
        )
        parts = [
            np.sort(part) for part in np.split(shingles.view(np.int64), offsets[1:-1])
        ]
        return [
            np.concatenate([part[:1], part[1:][part[1:] != part[:-1]]])
            for part in parts
        ]

    def sketch(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Return each text's shingle count, 128-bit set fingerprint, signature and LSH band keys.

        The signature stores the low byte of each MinHash value.
        """
        shingle_sets = self.sets(texts)
        min_hashes = self._minima(shingle_sets)
        band_keys = np.tile(
            np.arange(1, self.bands + 1, dtype=np.uint64), (len(shingle_sets), 1)
        )
        for row in range(self.band_rows):
            band_keys = splitmix64(band_keys) + min_hashes[:, row :: self.band_rows]
        return {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "fingerprint": pa.array(
                map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
            ),
            "signature": pa.array(map(bytes, min_hashes.astype(np.uint8)), pa.binary()),
            "buckets": pa.array(list(band_keys.view(np.int64)), pa.list_(pa.int64())),
        }

    def _minima(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute each set's MinHash values using a universal multiply-add-shift hash family."""
        hash_params = np.random.default_rng(self.seed).integers(
            0, 1 << 64, (self.hashes, 2), np.uint64
        )
        min_hashes = np.zeros((self.hashes, len(shingle_sets)), np.uint64)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        non_empty = np.flatnonzero(sizes)
        for start, end in slices(sizes[non_empty], _CACHED_SHINGLES):
            rows = non_empty[start:end]
            keys = (
                np.concatenate([shingle_sets[row] for row in rows]).view(np.uint64)
                >> 32
            )
            set_starts = lengths_to_offsets(sizes[rows])[:-1]
            hashed = np.empty_like(keys)
            for min_hash, (multiplier, increment) in zip(min_hashes, hash_params):
                np.add(np.multiply(keys, multiplier, out=hashed), increment, out=hashed)
                min_hash[rows] = np.minimum.reduceat(hashed, set_starts)
        return np.ascontiguousarray(min_hashes.T >> 32)

    def signatures(self, column: pa.Array) -> np.ndarray:
        """Convert a column of signatures to a matrix with one row per signature."""
        return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(
            -1, self.hashes
        )

    def may_be_alike(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check that signature agreement is at most six standard deviations below the threshold."""
        threshold = self.percent / 100
        margin = _SIGNATURE_DEVIATIONS * math.sqrt(
            threshold * (1 - threshold) / self.hashes
        )
        return (
            np.count_nonzero(left == right, axis=-1)
            >= (threshold - margin) * self.hashes
        )

    def alike(self, intersection_size, left_size, right_size):
        """Check the Jaccard threshold exactly, in integers, on NumPy arrays or Spark columns."""
        return 100 * intersection_size >= self.percent * (
            left_size + right_size - intersection_size
        )

    def spanning_links(self, tile: pa.RecordBatch) -> Iterator[tuple[int, int]]:
        """Yield spanning forest edges that connect a tile's components as all matching pairs would.

        There are always fewer edges than rows. Rows flagged ``on_left`` are compared with the later
        rows flagged ``on_right``.
        """
        doc_ids = column_to_numpy(tile, "doc_id")
        sizes = column_to_numpy(tile, "n_shingles")
        component_ids = column_to_numpy(tile, "component_id").copy()
        pending = column_to_numpy(tile, "on_right").copy()
        signatures = self.signatures(tile["signature"])
        offsets = lengths_to_offsets(sizes)
        encoded = tile["shingles"].flatten().dictionary_encode()
        shingles = encoded.indices.to_numpy()
        in_current_row = np.zeros(len(encoded.dictionary), np.int32)
        for row in np.flatnonzero(column_to_numpy(tile, "on_left")):
            pending[row] = False
            size_compatible = self.alike(
                np.minimum(sizes, sizes[row]), sizes, sizes[row]
            )
            candidates = np.flatnonzero(
                pending & size_compatible & (component_ids != component_ids[row])
            )
            candidates = candidates[
                self.may_be_alike(signatures[candidates], signatures[row])
            ]
            if not len(candidates):
                continue
            row_shingles = shingles[offsets[row] : offsets[row + 1]]
            in_current_row[row_shingles] = 1
            hits = in_current_row[
                shingles[ranges(offsets[candidates], sizes[candidates])]
            ]
            in_current_row[row_shingles] = 0
            intersection_sizes = np.add.reduceat(
                hits, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            for other in candidates[
                self.alike(intersection_sizes, sizes[candidates], sizes[row])
            ]:
                if component_ids[other] != component_ids[row]:
                    component_ids[component_ids == component_ids[other]] = (
                        component_ids[row]
                    )
                    yield int(doc_ids[row]), int(doc_ids[other])
