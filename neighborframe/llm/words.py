"""Splitting and hashing the words of many texts at once, inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 1 << 20

_SPACE = ord(" ")
# Byte tables that lower-case A-Z and turn every separator into a space.
_WHITESPACE_TABLE = bytes(_SPACE if 9 <= b <= 13 else b for b in range(256)).lower()
_PUNCTUATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else _SPACE for b in range(256)
).lower()
_UNICODE_PUNCTUATION_PATTERN = r"[^\x00-\x7f\pL\pN\pM]"

_LEADING_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def iter_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows in slices of about ``size`` bytes of ``text``. A text is never cut."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in slices(lengths, size):
            yield batch.slice(start, end - start)


def slices(lengths: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of items whose lengths add up to about ``size``."""
    starts = np.unique(lengths_to_offsets(lengths)[:-1] // size, return_index=True)[
        1
    ].tolist()
    return zip(starts, [*starts[1:], len(lengths)])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For every element, the number of the item that holds it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each pair, laid end to end."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finalizer: a bijection on 64-bit integers that spreads every bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Words:
    """The words of several texts. Text ``i`` holds words ``bounds[i]`` to ``bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Words:
        """Runs of anything but ASCII white space, with A-Z in lower case."""
        return cls._split(texts, _WHITESPACE_TABLE)

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> Words:
        """Runs of letters and digits of any script, in lower case."""
        plain = pc.replace_substring_regex(
            pc.utf8_lower(texts), _UNICODE_PUNCTUATION_PATTERN, " "
        )
        return cls._split(plain, _PUNCTUATION_TABLE)

    @classmethod
    def _split(cls, texts: pa.Array, table: bytes) -> Words:
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        data = b" ".join([b"", *encoded, b" " * 8]).translate(table)
        inside = np.frombuffer(data, np.uint8) != _SPACE
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        starts = edges[::2].copy()
        text_starts = lengths_to_offsets(
            np.array([len(text) + 1 for text in encoded], np.int64)
        )
        return cls(
            data, starts, edges[1::2] - starts, np.searchsorted(starts, text_starts)
        )

    def strings(self, which: np.ndarray) -> pa.Array:
        """The words with these numbers."""
        lengths = self.lengths[which]
        letters = np.frombuffer(self.data, np.uint8)[
            ranges(self.starts[which], lengths)
        ]
        buffers = map(
            pa.py_buffer, (lengths_to_offsets(lengths).astype(np.int32), letters)
        )
        return pa.StringArray.from_buffers(len(lengths), *buffers)

    def hashes(self, leading_bytes: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its stem of ``leading_bytes``."""
        lengths = (
            self.lengths
            if leading_bytes is None
            else np.minimum(self.lengths, leading_bytes)
        )
        eight_bytes_at = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def part(words: np.ndarray | slice, skip: int) -> np.ndarray:
            kept = _LEADING_BYTE_MASKS[np.minimum(lengths[words] - skip, 8)]
            return eight_bytes_at[self.starts[words] + skip] & kept

        hashes = splitmix64(
            splitmix64(part(slice(None), 0)) + lengths.astype(np.uint64)
        )
        longer = np.flatnonzero(lengths > 8)
        for skip in range(8, _LONG_WORD_BYTES, 8):
            hashes[longer] = splitmix64(hashes[longer] ^ part(longer, skip))
            longer = longer[lengths[longer] > skip + 8]
        for word, start, length in zip(longer, self.starts[longer], lengths[longer]):
            hashes[word] = xxhash.xxh3_64_intdigest(self.data[start : start + length])
        return hashes

    def ngrams(
        self, n: int, short_as_one: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """The hash of every run of ``n`` words in text order, and each text's bounds among them.

        With ``short_as_one``, a text of 1 to ``n - 1`` words has its whole sequence as one run.
        """
        hashes = self.hashes()
        counts = np.diff(self.bounds)
        # Zeros between the texts keep a run from reaching into the next one.
        starts = self.bounds[:-1] + n * np.arange(len(counts))
        spaced = np.zeros(len(hashes) + n * (len(counts) + 1), np.uint64)
        spaced[ranges(starts, counts)] = hashes
        runs = spaced[:-n]
        for shift in range(1, n):
            runs = splitmix64(runs) + spaced[shift : shift - n]
        kept = np.maximum(counts - n + 1, (counts > 0) & short_as_one)
        return runs[ranges(starts, kept)], lengths_to_offsets(kept)
