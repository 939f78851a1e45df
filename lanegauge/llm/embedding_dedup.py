"""Near-duplicate detection for embeddings using a product-quantised inverted index (IVF-PQ).

Each distinct vector is assigned to the inverted list of its nearest centroid, and probes the next
nearest lists as an int8-quantised query. Within a list, lookup tables give its distance to the PQ
codes of the vectors assigned there (the residents). A pair is a candidate if its distance is within
the radius plus the product and scalar quantisation errors, so by the triangle inequality this
filter has no false negatives.

Full vectors are shuffled only after filtering, and only to the lists where they have a candidate,
for verification by exact cosine similarity. Pairs are never shuffled. A pair can be missed only if
neither vector probes the other's list.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from lanegauge.llm.copies import find_exact_duplicates
from lanegauge.llm.quantiser import Quantiser, scalar_quantise, normalise_vectors
from lanegauge.llm.tiles import (
    Tile,
    assign_blocks,
    link_in_tiles,
    map_tiles,
    with_links,
)
from lanegauge.operators.sieve import bloom_semi_join, null_safe_anti_join
from lanegauge.sources.scratch import materialize

_CELL_KEYS = ["label", "size", "list"]
_SAMPLES_PER_LIST = 8
# Allows for single-precision rounding error in the distance lookup tables.
_TOLERANCE = 2e-3


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    recall: float = 0.99,
    sample_rows: int = 32_768,
    block_rows: int = 1024,
) -> DataFrame:
    """Group near-duplicates, returning ``n_links``, ``component_id`` and ``kept`` per ``vec_id``.

    Two rows are linked if they share a ``label`` and the double-precision cosine similarity of
    their ``embedding`` is at least ``min_cosine``. The index is trained on at most ``sample_rows``
    vectors but covers all of them. It probes enough lists to reach ``recall`` for pairs at the
    threshold, with higher recall for more similar pairs. Each task compares two blocks of
    ``block_rows`` rows at a time.

    A row has no links if its label is null, or its vector is null, zero or has a null or
    non-finite component. Vectors of different dimensions are never linked. Rows that share an id
    are deduplicated deterministically. Rows with a null id are dropped.
    """
    label = col("label")
    embedding = col("embedding")
    is_finite = forall(embedding, lambda component: F.abs(component) < math.inf)
    is_valid = (
        label.isNotNull()
        & is_finite
        & exists(embedding, lambda component: component != 0)
    )
    rows = vectors.filter(isnotnull("vec_id")).select(
        col("vec_id").cast("bigint").alias("id"),
        xxhash64(label, size(embedding), embedding).alias("version"),
        size(embedding).alias("size"),
        label,
        embedding,
    )
    digest = struct(label, "version", xxhash64(embedding, label).alias("check"))
    fingerprints = rows.select(
        "id", "version", "size", when(is_valid, digest).alias("digest")
    )
    fingerprints = materialize(fingerprints)
    duplicates = find_exact_duplicates(fingerprints)

    join_keys = ["id", "version"]
    redundant_keys = materialize(
        fingerprints.select(join_keys).join(
            duplicates.originals, join_keys, "left_anti"
        )
    )
    distinct_vectors = null_safe_anti_join(rows, redundant_keys, join_keys)
    quantiser = _fit_quantiser(
        distinct_vectors, duplicates.originals, sample_rows, min_cosine, recall
    )
    candidates = _find_candidates(
        _build_index(distinct_vectors, quantiser), quantiser, min_cosine, block_rows
    )
    candidates = materialize(
        candidates.join(duplicates.originals.select(*join_keys, "copies"), "id")
    )

    candidate_vectors = (
        bloom_semi_join(rows, candidates, join_keys)
        .dropDuplicates(join_keys)
        .join(candidates, join_keys)
    )
    probes = _explode_probed_lists(materialize(candidate_vectors), "lists").drop(
        "version", "lists"
    )
    rerank = partial(_link_by_cosine, min_cosine=min_cosine)
    links = link_in_tiles(
        assign_blocks(probes, _CELL_KEYS, block_rows), _CELL_KEYS, rerank
    )
    return with_links(duplicates.members, links).select(
        col("id").alias("vec_id"),
        "n_links",
        "component_id",
        (col("id") == col("component_id")).alias("kept"),
    )


def _fit_quantiser(
    distinct_vectors: DataFrame,
    originals: DataFrame,
    sample_rows: int,
    cosine: float,
    recall: float,
) -> Quantiser:
    """Fit the quantiser on a sample of the vectors with the most common dimension.

    The number of inverted lists is the square root of the largest label's vector count, capped
    according to the sample size.
    """
    dimension_stats = (
        originals.groupBy("size", "digest.label")
        .count()
        .groupBy("size")
        .agg(F.sum("count").alias("vectors"), F.max("count").alias("largest_label"))
        .orderBy(desc("vectors"), "size")
        .first()
    )
    if dimension_stats is None:
        return Quantiser.fit(np.ones((1, 1)), 1, cosine, recall)
    hash_bucket = pmod(xxhash64("id"), lit(dimension_stats.vectors))
    sampled_vectors = distinct_vectors.filter(
        (col("size") == dimension_stats.size) & (hash_bucket < 2 * sample_rows + 64)
    )
    sampled_vectors = sampled_vectors.dropDuplicates(["id"]).orderBy(hash_bucket, "id")
    sample = sampled_vectors.limit(sample_rows).select("embedding").toArrow()
    num_lists = max(
        min(
            math.isqrt(dimension_stats.largest_label), len(sample) // _SAMPLES_PER_LIST
        ),
        1,
    )
    return Quantiser.fit(
        normalise_vectors(_lists_to_matrix(sample["embedding"])),
        num_lists,
        cosine,
        recall,
    )


def _build_index(distinct_vectors: DataFrame, quantiser: Quantiser) -> DataFrame:
    """Encode the vectors and materialize the index.

    Each row holds the ``probed`` lists, the PQ ``codes``, the int8 vector (``rough``) and the
    quantisation error of each encoding.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dimension in pc.unique(batch["size"]):
                rows = batch.filter(pc.equal(batch["size"], dimension))
                unit_vectors = normalise_vectors(_lists_to_matrix(rows["embedding"]))
                probed_lists, codes, pq_errors = quantiser.encode(unit_vectors)
                int8_vectors, rounding_errors = scalar_quantise(unit_vectors)
                yield (
                    rows.select(["id", "label", "size"])
                    .append_column(
                        "probed", pa.array(list(probed_lists), pa.list_(pa.int32()))
                    )
                    .append_column("codes", pa.array([row.tobytes() for row in codes]))
                    .append_column("coding_error", pa.array(pq_errors, pa.float32()))
                    .append_column(
                        "rough", pa.array([row.tobytes() for row in int8_vectors])
                    )
                    .append_column(
                        "rounding_error", pa.array(rounding_errors, pa.float32())
                    )
                )

    encoded_fields = StructType.fromDDL(
        "probed array<int>, codes binary, coding_error float, rough binary, rounding_error float"
    )
    schema = StructType(
        [*distinct_vectors.select("id", "label", "size").schema, *encoded_fields]
    )
    return materialize(
        distinct_vectors.mapInArrow(encode_batches, schema).dropDuplicates(["id"])
    )


def _explode_probed_lists(vectors: DataFrame, lists: str) -> DataFrame:
    """Explode the column named by ``lists`` into one row per vector and inverted list.

    ``resident`` marks the row for the vector's assigned list, which is the first in ``probed``.
    """
    return vectors.withColumn("list", explode(lists)).withColumns(
        {"resident": col("list") == col("probed")[0], "load": lit(1)}
    )


def _find_candidates(
    index: DataFrame, quantiser: Quantiser, cosine: float, block_rows: int
) -> DataFrame:
    """Return each ``id`` with a candidate match, its matching ``lists`` and all ``probed`` lists."""
    resident_only_columns = {
        name: when(col("resident"), col(name)) for name in ("codes", "coding_error")
    }
    probes = (
        _explode_probed_lists(index, "probed")
        .withColumns(resident_only_columns)
        .drop("probed")
    )
    filter_tile = partial(
        _filter_tile_candidates, quantiser=quantiser, radius=math.sqrt(2 - 2 * cosine)
    )
    candidates = map_tiles(
        assign_blocks(probes, _CELL_KEYS, block_rows),
        _CELL_KEYS,
        filter_tile,
        "id bigint, list int",
    )
    candidate_lists = candidates.groupBy("id").agg(collect_set("list").alias("lists"))
    return candidate_lists.join(index.select("id", "probed"), "id")


def _filter_tile_candidates(
    tile: Tile, quantiser: Quantiser, radius: float
) -> pa.Table:
    """Return rows that may have a neighbour within ``radius``, allowing for quantisation error."""
    probe_keys = tile.rows.select(["id", "list"])
    resident_indices = np.flatnonzero(tile.resident)
    if not len(resident_indices):
        return probe_keys.slice(0, 0)
    queries = normalise_vectors(_unpack_matrix(tile["rough"], np.int8))
    codes = _unpack_matrix(tile["codes"][resident_indices], np.uint8)
    error_bound = (
        tile["rounding_error"][:, None]
        + tile["coding_error"][resident_indices]
        + _TOLERANCE
    )
    is_candidate = (
        quantiser.distances(queries, tile["list"][0], codes) <= radius + error_bound
    )
    is_candidate &= tile.meets(np.arange(len(queries))[:, None], resident_indices)
    return probe_keys.take(
        np.union1d(
            np.flatnonzero(is_candidate.any(axis=1)),
            resident_indices[is_candidate.any(axis=0)],
        )
    )


def _link_by_cosine(tile: Tile, min_cosine: float) -> None:
    unit_vectors = normalise_vectors(_lists_to_matrix(tile.rows["embedding"]))
    probed_lists = _lists_to_matrix(tile.rows["probed"])
    current_list = tile["list"][0]
    resident_indices = np.flatnonzero(tile.resident)
    is_match = unit_vectors @ unit_vectors[resident_indices].T >= min_cosine
    is_match &= tile.meets(np.arange(len(unit_vectors))[:, None], resident_indices)

    for row in np.flatnonzero(is_match.any(axis=1)):
        neighbours = resident_indices[is_match[row]]
        assigned_list = probed_lists[row, 0]
        # If two vectors probe each other's lists, link them only in the lower-numbered list.
        if assigned_list < current_list:
            neighbours = neighbours[
                (probed_lists[neighbours] != assigned_list).all(axis=1)
            ]
        tile.link(row, neighbours)


def _unpack_matrix(rows: np.ndarray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(rows), kind).reshape(len(rows), -1)


def _lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)
