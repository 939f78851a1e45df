"""Connected components by randomised contraction.

Based on Boegeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration merges every node into the member of its neighbourhood with the smallest hash, shrinking
any graph by a constant factor on average. Even a long chain therefore converges in O(log n)
iterations, each cheaper than the last, and no neighbourhood is ever collected.

Stars and cliques, the common cases, contract in one iteration if the representative is the smallest
id. Ids are therefore used while each iteration at least halves the edge count, then hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from lanegauge.sources.scratch import materialize


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each non-isolated ``node`` with the smallest node id in its ``component``.

    Node ids must be integers. All joins read materialized tables, so adaptive query execution can
    split partitions skewed by high-degree nodes or large components.
    """
    edges = _normalize_edges(
        df.select(col(src_col).alias("a"), col(dst_col).alias("b"))
    )
    mappings = []
    edge_count = edges.count()
    rank_by_id = True
    while edge_count or not mappings:
        mapping = materialize(
            _choose_representatives(edges, None if rank_by_id else len(mappings))
        )
        mappings.append(mapping)
        edges = _normalize_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
        )
        prev_edge_count = edge_count
        edge_count = edges.count()
        rank_by_id = rank_by_id and 2 * edge_count <= prev_edge_count
    if len(mappings) == 1:
        return mappings[0].select("node", col("leader").alias("component"))

    # Compose the mappings in reverse, smallest first, to keep the total join size linear.
    labels = mappings.pop()
    while mappings:
        labels = _relabel_nodes(mappings.pop(), "leader", labels)
    labels = materialize(labels)
    component_ids = materialize(
        labels.groupBy("leader").agg(F.min("node").alias("component"))
    )
    return labels.join(component_ids, "leader").select("node", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return materialize(ordered.filter("a < b").distinct())


def _choose_representatives(edges: DataFrame, seed: int | None) -> DataFrame:
    """Map each node to a ``leader``: itself or a neighbour, by smallest hash (id if unseeded)."""

    def rank(node: Column) -> Column:
        return node if seed is None else xxhash64(lit(seed), node)

    a, b = col("a"), col("b")
    candidate = when(rank(a) < rank(b), a).otherwise(b)
    return (
        edges.select(explode(array(a, b)).alias("node"), candidate.alias("favourite"))
        .groupBy("node")
        .agg(min_by("favourite", rank(col("favourite"))).alias("leader"))
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace nodes in ``column`` with their representatives, leaving unmapped nodes unchanged."""
    lookup = mapping.select(col("node").alias("_from"), col("leader").alias("_to"))
    joined = df.join(lookup, col(column) == col("_from"), "left")
    return joined.withColumn(column, coalesce("_to", column)).drop("_from", "_to")
