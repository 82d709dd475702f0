"""Byte-level BPE tokenizers loaded from rank files."""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import regex
import tiktoken

# Pre-tokenization pattern expected by the public byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from token bytes to ids. Serialized with tasks, so executors need no rank file."""

    ranks: dict[bytes, int]

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> Vocabulary:
        """Load the rank file ``name`` from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        lines = (
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            }
        )

    @property
    def size(self) -> int:
        return max(self.ranks.values()) + 1


class Encoder:
    """BPE encoder for a vocabulary, built once per task."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._encoding = tiktoken.Encoding(
            "subwords",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=vocabulary.ranks,
            special_tokens={},
        )
        self.token_bytes = np.zeros(vocabulary.size, np.int64)
        self.token_bytes[list(vocabulary.ranks.values())] = list(
            map(len, vocabulary.ranks)
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode the full text to token ids, treating special tokens as ordinary text."""
        try:
            return self._encoding.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            # tiktoken's splitter overflows its stack on a million consecutive whitespace
            # characters, so fall back to the regex module.
            pieces = regex.findall(SPLIT_PATTERN, text)
            return np.concatenate(
                list(map(self._encoding._encode_single_piece, pieces))
            )
