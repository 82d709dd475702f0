"""Learned 64-bit binary codes for vectors, and an index for Hamming radius search.

See Gong and Lazebnik, "Iterative Quantization" (2011), and Norouzi et al., "Fast Search in Hamming
Space with Multi-Index Hashing" (2012).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

CODE_BITS = 64
NUM_SUBSTRINGS = 8

_ROTATION_STEPS = 40


@dataclass(frozen=True)
class BinaryEncoder:
    """Encodes the sign bits of a rotated vector, so a small Hamming distance means a small angle.

    To reduce inner product search to angular search, each row is augmented with a component that
    raises its norm to ``largest_norm``, and each query with a zero (Neyshabur and Srebro, 2015).
    """

    rotation: np.ndarray
    largest_norm: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, largest_norm: float, seed: int = 0
    ) -> BinaryEncoder:
        """Learn the rotation that minimizes the sample's binary quantization error."""
        augmented = _augment_vectors(sample, largest_norm)
        cross_covariance = np.random.default_rng(seed).normal(
            size=(augmented.shape[1], CODE_BITS)
        )
        for _ in range(_ROTATION_STEPS):
            u, _, vt = np.linalg.svd(cross_covariance, full_matrices=False)
            cross_covariance = augmented.T @ np.sign(augmented @ u @ vt)
        return cls(u @ vt, largest_norm)

    def row_codes(self, vectors: np.ndarray) -> np.ndarray:
        return _pack_sign_bits(
            _augment_vectors(vectors, self.largest_norm) @ self.rotation
        )

    def query_codes(self, vectors: np.ndarray) -> np.ndarray:
        return _pack_sign_bits(vectors @ self.rotation[:-1])


class MultiIndex:
    """Multi-index hash with one table per code byte, mapping each byte value to its rows."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        self.tables = [
            _build_inverted_index(substring) for substring in _split_substrings(codes)
        ]

    def within(self, queries: np.ndarray, radius: int) -> np.ndarray:
        """Return a query-by-row mask of the codes within Hamming distance ``radius``.

        The radius is split across the substrings so that a code outside every substring's radius is
        also outside the full radius. Only the buckets within a substring's radius are probed.
        """
        matches = np.zeros((len(queries), len(self.codes)), bool)
        for table_idx, (table, substring) in enumerate(
            zip(self.tables, _split_substrings(queries))
        ):
            substring_radius = (radius - table_idx) // NUM_SUBSTRINGS
            for bucket_key, rows in table.items():
                probing_queries = np.flatnonzero(
                    np.bitwise_count(substring ^ bucket_key) <= substring_radius
                )
                distances = np.bitwise_count(
                    queries[probing_queries, None] ^ self.codes[rows]
                )
                query_idx, row_idx = np.divmod(
                    np.flatnonzero(distances <= radius), len(rows)
                )
                matches[probing_queries[query_idx], rows[row_idx]] = True
        return matches


def _augment_vectors(vectors: np.ndarray, largest_norm: float) -> np.ndarray:
    scaled = vectors / largest_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled * scaled).sum(1), 0))]
    )


def _pack_sign_bits(projections: np.ndarray) -> np.ndarray:
    return np.packbits(projections > 0, axis=1).view(np.uint64).ravel()


def _split_substrings(codes: np.ndarray) -> np.ndarray:
    return codes.view(np.uint8).reshape(-1, NUM_SUBSTRINGS).T


def _build_inverted_index(substring: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(substring, kind="stable")
    values, starts = np.unique(substring[order], return_index=True)
    return dict(zip(values.tolist(), np.split(order, starts[1:])))
