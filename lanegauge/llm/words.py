"""Vectorised tokenisation of text batches within a task, avoiding a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Tokenisation needs about 20 times the size of the text in memory.
_BYTES_PER_CHUNK = 4 * 1024**2


class TokenisedTexts:
    """The words of a text batch, flattened and dictionary-encoded as ``codes`` into ``vocabulary``.

    Texts are split on ASCII whitespace, and a null text has no words. ``owners`` holds the index
    of each word's source text, and ``counts`` the number of words in each text.
    """

    def __init__(self, texts: pa.Array) -> None:
        token_lists = pc.ascii_split_whitespace(texts)
        encoded_tokens = pc.dictionary_encode(pc.list_flatten(token_lists))
        self.vocabulary = encoded_tokens.dictionary
        codes = encoded_tokens.indices.to_numpy()
        is_non_empty = codes != pc.index(self.vocabulary, "").as_py()
        self.codes = codes[is_non_empty]
        self.owners = pc.list_parent_indices(token_lists).to_numpy()[is_non_empty]
        self.counts = np.bincount(self.owners, minlength=len(texts))

    def hashes(self) -> np.ndarray:
        vocabulary_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary_bytes), np.uint64)[
            self.codes
        ]

    def earlier(self, values: np.ndarray, offset: int) -> np.ndarray:
        """Lag per-word ``values`` by ``offset`` within each text, padding with zeros."""
        shifted = np.zeros_like(values)
        shifted[offset:] = values[:-offset] * (
            self.owners[offset:] == self.owners[:-offset]
        )
        return shifted

    def ngram_hashes(self, hashes: np.ndarray, ngram_size: int) -> np.ndarray:
        """Hash the n-gram ending at each word, using shorter n-grams at the start of a text."""
        multipliers = splitmix64(np.arange(ngram_size)) | np.uint64(1)
        combined = hashes * multipliers[0]
        for offset in range(1, ngram_size):
            combined += self.earlier(hashes, offset) * multipliers[offset]
        return combined

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word ``values`` for each text."""
        return np.bincount(self.owners, values, len(self.counts))


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of ``texts`` of a few megabytes each, never splitting a text."""
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    boundaries = np.flatnonzero(np.diff(end_offsets // _BYTES_PER_CHUNK)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each integer to 64 bits using the SplitMix64 output function and constants."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that occur more than once."""
    order = np.argsort(values)
    sorted_values = values[order]
    duplicate_positions = np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    mask = np.zeros(len(values), bool)
    mask[order[duplicate_positions]] = mask[order[duplicate_positions + 1]] = True
    return mask
