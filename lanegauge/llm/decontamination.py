"""Detect benchmark contamination in training documents using spaced seeds.

Texts are tokenized into lowercase runs of letters and digits. A document overlaps a benchmark item
if, under some alignment, 13 consecutive words have at most 3 mismatches. A seed hashes only the
words that its mask selects, so it tolerates substitutions at the other positions. Matching seeds
yield candidate alignments, and each alignment is verified once, word by word.

Based on Ma, Tromp and Li, "PatternHunter" (2002), and Kucherov, Noe and Roytberg, "Multiseed
lossless filtration" (2005). Only built-in DataFrame functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    col,
    count_distinct,
    explode,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from lanegauge.llm.expressions import let, null_to_empty
from lanegauge.operators.once import with_column_no_pushdown
from lanegauge.operators.sieve import bloom_semi_join, null_safe_anti_join
from lanegauge.sources.scratch import materialize

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def _get_mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SeedFamily:
    """Overlap thresholds and a lossless set of seed masks: every overlap matches at least one.

    An item with fewer than ``window - substitutions`` words must match exactly. Items with fewer
    than ``shortest_item`` words are indistinguishable from common phrases and never match.
    """

    window: int = 13
    substitutions: int = 3
    shortest_item: int = 7
    masks: tuple[str, ...] = (
        "1111011",
        "110101011",
        "111000111",
        "10001001111",
        "11010010011",
    )

    def __post_init__(self) -> None:
        if any(
            not (mask.startswith("1") and mask.endswith("1")) for mask in self.masks
        ):
            raise ValueError("a mask must select its first and its last word")
        if all(len(mask) > self.shortest_item for mask in self.masks):
            raise ValueError("no mask fits into the shortest item")
        placements = [
            {start + offset for offset in _get_mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(f"no mask survives substitutions at {mismatches}")


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, family: SeedFamily = SeedFamily()
) -> DataFrame:
    """Return one row per ``doc_id``, ``item_id`` and alignment on which they overlap.

    ``start_word`` and ``end_word`` (exclusive) bound the overlap in the document, and
    ``matched_words`` of the item's ``item_words`` match within it. Items with the same words are
    deduplicated to the smallest id. Null and empty texts never match. Rows that share an id,
    including null, count as one document, and duplicate rows do not affect the result.
    """
    items = materialize(
        benchmark.groupBy(_hash_words("text").alias("words"))
        .agg(F.min("item_id").alias("item_id"))
        .filter(size("words") >= family.shortest_item)
        .select(xxhash64("words").alias("item"), "item_id", "words")
    )
    texts = docs.select("doc_id", "text")
    alignments = materialize(_find_candidate_alignments(texts, items, family))
    return _verify_alignments(texts, items, alignments, family).distinct()


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, family: SeedFamily = SeedFamily()
) -> DataFrame:
    """Return each row's ``contaminated`` flag, matching item count and longest overlap."""
    overlaps_by_doc = find_benchmark_overlaps(docs, benchmark, family).groupBy(
        col("doc_id").alias("found")
    )
    overlaps_by_doc = overlaps_by_doc.agg(
        count_distinct(struct("item_id")).alias("n_items"),
        F.max("matched_words").alias("matched_words"),
    )
    return (
        docs.select("doc_id")
        .join(overlaps_by_doc, col("doc_id").eqNullSafe(col("found")), "left")
        .select(
            "doc_id",
            isnotnull("n_items").alias("contaminated"),
            "n_items",
            "matched_words",
        )
        .fillna(0, ["n_items", "matched_words"])
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, family: SeedFamily = SeedFamily()
) -> DataFrame:
    """Drop the rows of ``docs`` that overlap a benchmark item, preserving all columns."""
    contaminated_ids = materialize(
        find_benchmark_overlaps(docs, benchmark, family).select("doc_id").distinct()
    )
    return null_safe_anti_join(docs, contaminated_ids, ["doc_id"])


def _hash_words(text_col: str) -> Column:
    words = regexp_extract_all(lower(null_to_empty(text_col)), lit(_WORD_PATTERN), 0)
    return transform(words, lambda word: xxhash64(word))


def _generate_seeds(texts: DataFrame, key_col: str, family: SeedFamily) -> DataFrame:
    """Generate a ``seed`` per mask and position (``at``) in ``words``; null if out of bounds."""
    words, position = col("words"), col("at")
    seeds = (
        when(
            position + len(mask) <= size(words),
            xxhash64(
                lit(mask_index),
                *(get(words, position + offset) for offset in _get_mask_offsets(mask)),
            ),
        )
        for mask_index, mask in enumerate(family.masks)
    )
    # With an inner explode, Spark would tokenize each text a second time to filter out empty ones.
    exploded = texts.select(key_col, words, posexplode_outer(words).alias("at", "word"))
    return exploded.select(key_col, position, explode(array(*seeds)).alias("seed"))


def _find_candidate_alignments(
    texts: DataFrame, items: DataFrame, family: SeedFamily
) -> DataFrame:
    """Find each item-to-document offset (``shift``) with a seed hit, and the range to verify."""
    item_seeds = (
        _generate_seeds(items, "item", family)
        .dropna()
        .withColumnRenamed("at", "item_at")
    )
    item_seeds = materialize(item_seeds)
    doc_seeds = _generate_seeds(
        texts.withColumn("words", _hash_words("text")), "doc_id", family
    )
    hits = bloom_semi_join(doc_seeds, item_seeds, ["seed"]).join(item_seeds, "seed")
    shift = (col("at") - col("item_at")).alias("shift")
    hit_range = hits.groupBy("doc_id", "item", shift).agg(
        F.min("at").alias("first_hit"), F.max("at").alias("last_hit")
    )
    start = greatest(col("first_hit") - family.window, col("shift"), lit(0))
    length = col("last_hit") + family.window - start
    return hit_range.select(
        "doc_id", "item", "shift", start.alias("start"), length.alias("length")
    )


def _verify_alignments(
    texts: DataFrame, items: DataFrame, alignments: DataFrame, family: SeedFamily
) -> DataFrame:
    start, length = col("start"), col("length")
    candidate_docs = bloom_semi_join(texts, alignments, ["doc_id"]).select(
        col("doc_id").alias("suspect"), _hash_words("text").alias("words")
    )
    doc_excerpts = alignments.join(
        candidate_docs, col("doc_id").eqNullSafe(col("suspect"))
    ).select(*alignments.columns, F.slice("words", start + 1, length).alias("excerpt"))
    item_excerpt = F.slice("words", start - col("shift") + 1, length)
    match_flags = zip_with(
        "excerpt", item_excerpt, lambda doc_word, item_word: doc_word == item_word
    )
    match_positions = array_compact(
        transform(match_flags, lambda is_match, i: when(is_match, start + i))
    )
    min_matches = least(lit(family.window - family.substitutions), size("words"))
    overlap = let(
        match_positions,
        lambda positions: _find_dense_span(positions, min_matches, family.window),
    )
    with_overlap = with_column_no_pushdown(
        doc_excerpts.join(items, "item"), "overlap", overlap
    )
    return with_overlap.filter(isnotnull("overlap")).select(
        "doc_id", "item_id", "overlap.*", size("words").alias("item_words")
    )


def _find_dense_span(positions: Column, min_matches: Column, window: int) -> Column:
    """Return the span of all windows with ``min_matches`` of the sorted positions, or null."""
    window_starts = transform(
        positions,
        lambda position, i: when(
            get(positions, i + min_matches - 1) - position < window, i
        ),
    )

    def build_span(starts: Column) -> Column:
        first = array_min(starts)
        last = array_max(starts) + min_matches - 1
        bounds = struct(
            get(positions, first).alias("start_word"),
            (get(positions, last) + 1).alias("end_word"),
            (last - first + 1).alias("matched_words"),
        )
        return when(first.isNotNull(), bounds)

    return let(window_starts, build_span)
