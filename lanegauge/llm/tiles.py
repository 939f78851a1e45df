"""Tiled pairwise comparison of the rows in a cell of any size, without materialising the pairs.

Resident rows are compared with every row in their cell, and visitor (non-resident) rows only with
its residents. A cell that is too large for one task is split into blocks, and each pair of blocks
that must be compared forms a tile. A tile returns at most one row per input row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from lanegauge.operators.components import connected_components
from lanegauge.sources.scratch import materialize

_VISITORS_PER_RESIDENT = 8
_MIN_FILL_RATIO = 1 / 16


class Tile:
    """The rows of one tile, with their link counts and local connected components."""

    def __init__(self, table: pa.Table) -> None:
        self.rows = table
        self.ids, self.resident, self.blocks = (
            self["id"],
            self["resident"],
            self["block"],
        )
        self.diagonal = self["low_block"][0] == self["high_block"][0]
        self.groups = self.ids.copy()
        self.links = np.zeros(len(table), np.int64)

    def __getitem__(self, column: str) -> np.ndarray:
        return self.rows[column].to_numpy()

    @cached_property
    def copies(self) -> np.ndarray:
        return self["copies"]

    def meets(
        self, row_indices: np.ndarray | int, resident_indices: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the row-resident pairs this tile compares, selecting each pair once."""
        is_canonical_order = ~self.resident[row_indices] | (
            resident_indices < row_indices
        )
        return is_canonical_order & (
            self.diagonal | (self.blocks[row_indices] != self.blocks[resident_indices])
        )

    def link(self, row_index: int, match_indices: np.ndarray) -> None:
        self.links[row_index] += self.copies[match_indices].sum()
        self.links[match_indices] += self.copies[row_index]
        matched_groups = self.groups[match_indices]
        if (matched_groups != self.groups[row_index]).any():
            self.groups[np.isin(self.groups, matched_groups)] = self.groups[row_index]

    def result(self) -> pa.Table:
        """Return each linked row with its link count and the smallest id in its local component."""
        linked_indices = np.flatnonzero(self.links)
        linked_indices = linked_indices[np.argsort(self.ids[linked_indices])]
        _, first_indices, group_indices = np.unique(
            self.groups[linked_indices], return_index=True, return_inverse=True
        )
        ids = self.ids[linked_indices]
        columns = [
            ids,
            self.resident[linked_indices],
            ids[first_indices][group_indices],
            self.links[linked_indices],
        ]
        return pa.table(columns, ["id", "resident", "joined_to", "links"])


def assign_blocks(df: DataFrame, cell: Sequence[str], capacity: int) -> DataFrame:
    """Hash-partition each cell into blocks with a total load of up to roughly ``capacity``.

    ``df`` must have ``id``, ``resident`` and ``load`` columns. The residents are replicated once
    per visitor block. Where that is cheap, the visitors are spread over more, smaller blocks.
    """
    is_resident = col("resident")
    resident_load, visitor_load = (
        F.sum(when(condition, col("load")).otherwise(0))
        for condition in (is_resident, ~is_resident)
    )
    target_load = greatest(
        _VISITORS_PER_RESIDENT * resident_load, lit(capacity * _MIN_FILL_RATIO)
    )
    num_resident_blocks = ceil(resident_load / capacity)
    num_blocks = greatest(
        num_resident_blocks, ceil(visitor_load / least(target_load, lit(capacity)))
    )
    large_cells = materialize(
        df.groupBy(*cell)
        .agg(num_resident_blocks.alias("resident_blocks"), num_blocks.alias("blocks"))
        .filter("blocks > 1")
    )
    resident_blocks, total_blocks = (
        greatest(name, lit(1)) for name in ("resident_blocks", "blocks")
    )
    return df.join(large_cells, list(cell), "left").select(
        *df.columns,
        pmod(
            xxhash64("id"), when(is_resident, resident_blocks).otherwise(total_blocks)
        ).alias("block"),
        when(is_resident, total_blocks).otherwise(resident_blocks).alias("blocks_met"),
    )


def map_tiles(
    blocks: DataFrame,
    cell: Sequence[str],
    func: Callable[[Tile], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to every tile and return the combined results."""

    def process_tile(table: pa.Table) -> pa.Table:
        return func(Tile(table))

    return (
        blocks.withColumn("met", explode(sequence(lit(0), col("blocks_met") - 1)))
        .withColumn("low_block", least("block", "met"))
        .withColumn("high_block", greatest("block", "met"))
        .drop("met", "blocks_met", "load")
        .groupBy(*cell, "low_block", "high_block")
        .applyInArrow(process_tile, schema)
    )


def link_in_tiles(
    blocks: DataFrame, cell: Sequence[str], compare: Callable[[Tile], None]
) -> DataFrame:
    """Run ``compare`` on every tile and materialise the results, weighting rows by ``copies``."""

    def find_links(tile: Tile) -> pa.Table:
        if tile.resident.any() and len(tile.ids) > 1:
            compare(tile)
        return tile.result()

    schema = "id bigint, resident boolean, joined_to bigint, links bigint"
    return materialize(map_tiles(blocks, cell, find_links, schema))


def with_links(members: DataFrame, tile_links: DataFrame) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to ``members`` by merging the per-tile results."""
    components = connected_components(tile_links, "id", "joined_to").withColumnRenamed(
        "node", "id"
    )
    link_counts = tile_links.groupBy("id").agg(F.sum("links").alias("links"))
    linked_nodes = materialize(
        components.join(link_counts, "id").withColumnRenamed("id", "original")
    )
    return members.join(linked_nodes, "original", "left").select(
        *members.columns,
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        coalesce("component", "original").alias("component_id"),
    )
