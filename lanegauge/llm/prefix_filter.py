"""Candidate filtering and verification for the Jaccard join within a single tile.

Based on Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection" (2008).
"""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc

from lanegauge.llm.tiles import Tile

# Number of ranges the suffix filter splits the tile's tokens into.
_SUFFIX_RANGES = 16


class PrefixIndex:
    """A tile's flattened token lists, with an inverted index over the prefixes of resident rows.

    An entry is one token of one row. Tokens are mapped to ranks in order of ascending frequency.
    """

    def __init__(self, tile: Tile, percent: int) -> None:
        self.percent, self.sizes = percent, tile["size"]
        token_lists = tile.rows["tokens"].combine_chunks()
        frequencies, self.tokens, self.weights, self.rests = (
            field.to_numpy() for field in pc.list_flatten(token_lists).flatten()
        )
        self.owners = pc.list_parent_indices(token_lists).to_numpy()
        self.bounds = np.searchsorted(self.owners, np.arange(len(token_lists) + 1))

        _, first_idx, inverse_idx = np.unique(
            self.tokens, return_index=True, return_inverse=True
        )
        self.ranks = np.argsort(np.argsort(frequencies[first_idx], kind="stable"))[
            inverse_idx
        ]
        self.held = np.zeros(len(first_idx), bool)

        self.in_prefix = 100 * self.rests >= percent * self.sizes[self.owners]
        indexed = np.flatnonzero(self.in_prefix & tile.resident[self.owners])
        self.indexed = indexed[np.argsort(self.ranks[indexed])]
        self.indexed_ranks = self.ranks[self.indexed]

        range_weights = np.zeros((len(token_lists), _SUFFIX_RANGES + 1), np.int64)
        reverse_range_idx = _SUFFIX_RANGES - self.ranks * _SUFFIX_RANGES // len(
            first_idx
        )
        np.add.at(range_weights, (self.owners, reverse_range_idx), self.weights)
        self.tails = np.cumsum(range_weights, axis=1)

    def first_common(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        """Return both entries of the first prefix token ``row`` shares with each resident row."""
        entries = np.arange(self.bounds[row], self.bounds[row + 1])
        prefix = entries[self.in_prefix[entries]]
        starts = np.searchsorted(self.indexed_ranks, self.ranks[prefix], "left")
        stops = np.searchsorted(self.indexed_ranks, self.ranks[prefix], "right")
        probes = np.repeat(prefix, stops - starts)
        matches = self.indexed[_concat_ranges(starts, stops)]
        first_idx = np.full(len(self.sizes), len(matches))
        np.minimum.at(first_idx, self.owners[matches], np.arange(len(matches)))
        first_idx = first_idx[first_idx < len(matches)]
        return probes[first_idx], matches[first_idx]

    def similar(self, row: int, probes: np.ndarray, matches: np.ndarray) -> np.ndarray:
        """Apply the length, positional and suffix filters, and return the verified candidates."""
        candidates = self.owners[matches]
        size = self.sizes[row]
        sizes = self.sizes[candidates]
        min_overlap = -(-self.percent * (size + sizes) // (100 + self.percent))
        length_mask = 100 * np.minimum(size, sizes) >= self.percent * np.maximum(
            size, sizes
        )
        position_mask = (
            np.minimum(self.rests[probes], self.rests[matches]) >= min_overlap
        )
        idx = np.flatnonzero(length_mask & position_mask)
        upper_bounds = np.minimum(
            self._suffix_ranges(probes[idx]), self._suffix_ranges(matches[idx])
        )
        idx = idx[upper_bounds.sum(axis=1) >= min_overlap[idx]]
        return candidates[idx[self._overlaps(row, candidates[idx]) >= min_overlap[idx]]]

    def _suffix_ranges(self, entries: np.ndarray) -> np.ndarray:
        """Return the weight per token range of the suffix that starts at each entry."""
        return np.diff(
            np.minimum(self.tails[self.owners[entries]], self.rests[entries, None])
        )

    def _overlaps(self, row: int, candidates: np.ndarray) -> np.ndarray:
        row_ranks = self.ranks[self.bounds[row] : self.bounds[row + 1]]
        starts = self.bounds[candidates]
        stops = self.bounds[candidates + 1]
        entries = _concat_ranges(starts, stops)
        self.held[row_ranks] = True
        shared_weights = self.weights[entries] * self.held[self.ranks[entries]]
        self.held[row_ranks] = False
        return np.add.reduceat(
            shared_weights, np.cumsum(stops - starts) - (stops - starts)
        )


def link_similar_sets(tile: Tile, percent: int, every_link: bool) -> None:
    """Link the rows of a tile that meet the Jaccard similarity threshold.

    This tile verifies a pair only if its first common token is in the row's ``homed`` list (or
    that list is null) and neither row is recorded in the other's ``tried`` column. Unless
    ``every_link`` is set, rows already known to be in the same ``group`` are not compared.
    """
    index = PrefixIndex(tile, percent)
    tile.groups, tried = tile["group"].copy(), tile["tried"]
    for row, assigned_tokens in enumerate(tile.rows["homed"]):
        probes, matches = index.first_common(row)
        candidates = index.owners[matches]
        to_verify = tile.meets(row, candidates)
        to_verify &= (tried[candidates] != tile.ids[row]) & (
            tried[row] != tile.ids[candidates]
        )
        if not every_link:
            to_verify &= tile.groups[candidates] != tile.groups[row]
        if assigned_tokens.is_valid:
            to_verify &= np.isin(
                index.tokens[probes], assigned_tokens.values.to_numpy()
            )
        if to_verify.any():
            tile.link(row, index.similar(row, probes[to_verify], matches[to_verify]))


def _concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate half-open integer ranges into a single array."""
    lengths = stops - starts
    return np.arange(lengths.sum()) + np.repeat(stops - np.cumsum(lengths), lengths)
