"""Convert documents to lists of shared shingles, sorted by ascending document frequency.

A shingle unique to one document cannot contribute to an overlap, so it is only counted. Shingles
that occur in exactly the same documents are equivalent in every comparison, so they are merged
into one weighted token. This losslessly reduces a pair of near-duplicates to a few tokens.
Shingles are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    size,
    sort_array,
    struct,
    zip_with,
)

from lanegauge.llm.copies import DuplicateGroups
from lanegauge.llm.expressions import exclusive_prefix_sums
from lanegauge.llm.words import (
    TokenisedTexts,
    iter_chunk_slices,
    duplicate_mask,
    splitmix64,
)
from lanegauge.operators.sieve import null_safe_anti_join
from lanegauge.operators.skew import get_shuffle_partitions
from lanegauge.sources.scratch import materialize

# A shingle is hot when it alone fills 1/16 of a bucket. About 32 of its occurrences are then
# sampled, which is enough to detect it.
_HOT_SHINGLES_PER_BUCKET = 16
_HOT_SAMPLE_THRESHOLD = 32
# The threshold scales with corpus size so that the list of hot shingles never exceeds 32 MB.
_MAX_HOT_SHINGLES = 2**22
_HOT_FREQUENCY_SENTINEL = 2**62


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, after lowercasing ASCII letters.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    words = TokenisedTexts(pc.ascii_lower(texts))
    hashes = words.ngram_hashes(words.hashes(), width).view(np.int64)
    ends = np.cumsum(words.counts)
    starts = ends - np.maximum(words.counts - width + 1, words.counts > 0)
    sorted_shingles = (np.sort(hashes[start:end]) for start, end in zip(starts, ends))
    return [shingles[_change_mask(shingles)] for shingles in sorted_shingles]


def compute_fingerprints(texts: DataFrame, width: int, bucket_size: int) -> DataFrame:
    """Materialize the shingle set ``size`` and ``digest`` per ``id``, ``version`` and ``text``.

    ``sighted`` holds a small random sample of the shingles, used only to find hot shingles to salt.
    """
    sample_modulus = np.uint64(
        max(bucket_size // (_HOT_SHINGLES_PER_BUCKET * _HOT_SAMPLE_THRESHOLD), 1)
    )

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            shingle_sets = build_shingle_sets(batch["text"], width)
            doc_ids, shingles = _build_postings(batch["id"].to_numpy(), shingle_sets)
            sample_idx = np.flatnonzero(
                (shingles.view(np.uint64) ^ splitmix64(doc_ids)) % sample_modulus == 0
            )
            sizes = np.array([len(hashes) for hashes in shingle_sets], np.int64)
            offsets = np.searchsorted(sample_idx, np.cumsum([0, *sizes])).astype(
                np.int32
            )
            digests = [
                xxhash.xxh3_128_digest(hashes) if len(hashes) else None
                for hashes in shingle_sets
            ]
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "version": batch["version"],
                    "size": sizes,
                    "digest": pa.array(digests, pa.binary()),
                    "sighted": pa.ListArray.from_arrays(offsets, shingles[sample_idx]),
                }
            )

    schema = (
        "id bigint, version bigint, size bigint, digest binary, sighted array<bigint>"
    )
    return materialize(texts.mapInArrow(fingerprint_batches, schema))


def build_token_lists(
    texts: DataFrame,
    fingerprints: DataFrame,
    duplicates: DuplicateGroups,
    width: int,
    percent: int,
    bucket_size: int,
) -> DataFrame:
    """Materialize the ``tokens`` of originals that share at least ``percent`` of their shingles.

    Tokens are sorted by ``frequency``, the number of originals that contain them, and then by
    ``token``. ``rest`` is the suffix sum of ``weight``, including the token itself.
    """
    join_keys = ["id", "version"]
    redundant = materialize(
        fingerprints.select(join_keys).join(
            duplicates.originals, join_keys, "left_anti"
        )
    )
    num_postings, num_sampled = (
        fingerprints.agg(F.sum("size"), F.sum(size("sighted"))).fillna(0).first()
    )
    sample_counts = (
        fingerprints.select(explode("sighted").alias("shingle"))
        .groupBy("shingle")
        .count()
    )
    hot_shingles = sample_counts.filter(
        col("count") > max(_HOT_SAMPLE_THRESHOLD, num_sampled // _MAX_HOT_SHINGLES)
    )
    num_buckets = max(4 * get_shuffle_partitions(texts), num_postings // bucket_size)
    shared_shingles = _find_shared_shingles(
        null_safe_anti_join(texts, redundant, join_keys),
        width,
        num_buckets,
        hot_shingles.toArrow()["shingle"].to_numpy(),
    )

    weighted_tokens = shared_shingles.groupBy("id", "frequency", "token").agg(
        count("*").alias("weight")
    )
    token_lists = weighted_tokens.groupBy("id").agg(
        sort_array(collect_list(struct("frequency", "token", "weight"))).alias(
            "tokens"
        ),
        F.sum("weight").alias("shared"),
    )
    tokens = zip_with(
        "tokens",
        exclusive_prefix_sums(col("tokens.weight")),
        lambda token, prefix_weight: token.withField(
            "rest", col("shared") - prefix_weight
        ),
    )
    return materialize(
        token_lists.join(duplicates.originals, "id")
        .filter(100 * col("shared") >= percent * col("size"))
        .select("id", "size", "copies", tokens.alias("tokens"))
    )


def _find_shared_shingles(
    texts: DataFrame, width: int, num_buckets: int, hot_shingles: np.ndarray
) -> DataFrame:
    """Return the ``id``, ``frequency`` and ``token`` of every occurrence of a shared shingle.

    Postings are shuffled to their buckets in packed arrays, at about nine bytes each. A hot shingle
    is salted across all buckets, keeps its own token, and sorts after all non-hot tokens.
    """
    hot_broadcast = texts.sparkSession.sparkContext.broadcast(np.sort(hot_shingles))

    def partition_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            ids, first_idx = np.unique(batch["id"].to_numpy(), return_index=True)
            doc_ids, shingles = _build_postings(
                ids, build_shingle_sets(batch["text"].take(first_idx), width)
            )
            keys = shingles.astype(np.uint64)
            is_hot = _isin_sorted(shingles, hot_broadcast.value)
            keys[is_hot] += splitmix64(doc_ids[is_hot])
            bucket_ids = (keys % np.uint64(num_buckets)).astype(
                np.min_scalar_type(num_buckets)
            )
            order = np.argsort(bucket_ids, kind="stable")
            starts = np.flatnonzero(_change_mask(bucket_ids[order]))
            groups = [
                order[start:stop] for start, stop in pairwise([*starts, len(order)])
            ]
            yield pa.record_batch(
                {
                    "bucket": bucket_ids[order[starts]].astype(np.int64),
                    "shingles": pa.array(
                        [shingles[idx].tobytes() for idx in groups], pa.binary()
                    ),
                    "owners": pa.array(
                        [_pack(doc_ids[idx]) for idx in groups], pa.binary()
                    ),
                }
            )

    def count_shingles(bucket: pa.Table) -> pa.Table:
        shingles = np.frombuffer(b"".join(bucket["shingles"].to_pylist()), np.int64)
        doc_ids = np.concatenate(
            [_unpack(packed) for packed in bucket["owners"].to_pylist()]
        )
        shared_idx = np.flatnonzero(
            duplicate_mask(shingles) | _isin_sorted(shingles, hot_broadcast.value)
        )
        shared_idx = shared_idx[np.lexsort((doc_ids[shared_idx], shingles[shared_idx]))]
        shared_idx = shared_idx[
            _change_mask(shingles[shared_idx]) | _change_mask(doc_ids[shared_idx])
        ]
        shingles = shingles[shared_idx]
        doc_ids = doc_ids[shared_idx]
        starts = np.flatnonzero(_change_mask(shingles))
        counts = np.diff(starts, append=len(shared_idx))
        doc_set_hashes = np.add.reduceat(splitmix64(doc_ids), starts).view(np.int64)
        is_hot = _isin_sorted(shingles[starts], hot_broadcast.value)
        return pa.table(
            {
                "id": doc_ids,
                "frequency": np.repeat(
                    np.where(is_hot, _HOT_FREQUENCY_SENTINEL, counts), counts
                ),
                "token": np.repeat(
                    np.where(is_hot, shingles[starts], doc_set_hashes), counts
                ),
            }
        )

    bucketed = texts.mapInArrow(
        partition_postings, "bucket bigint, shingles binary, owners binary"
    )
    return bucketed.groupBy("bucket").applyInArrow(
        count_shingles, "id bigint, frequency bigint, token bigint"
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch["text"])
    )


def _build_postings(
    ids: np.ndarray, shingle_sets: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    return np.repeat(ids, [len(hashes) for hashes in shingle_sets]), np.concatenate(
        shingle_sets
    )


def _change_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from the previous one."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def _pack(sorted_ids: np.ndarray) -> bytes:
    return zstandard.compress(np.diff(sorted_ids, prepend=0).tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.decompress(packed), np.int64))
