"""Tests for spaced-seed decontamination against a brute-force sliding-window reference."""

from __future__ import annotations

import re
from random import Random

import pytest

from lanegauge.llm import queries
from lanegauge.llm.decontamination import (
    SeedFamily,
    find_benchmark_overlaps,
    flag_contamination,
    drop_contaminated,
)
from tests.llm.corpus import build, documents, read_parquet_rows, words
from tests.support import rows

ITEM_SCHEMA = "item_id bigint, text string"
QUESTION = "Which of the six rivers that cross the land reaches the sea first, and in what month?"


def has_ngram_overlap(document, item):
    min_matches = min(10, len(item))
    for offset in range(-len(item), len(document)) if len(item) >= 7 else ():
        positions = range(max(offset, 0), min(offset + len(item), len(document)))
        matches = [pos for pos in positions if document[pos] == item[pos - offset]]
        dense_windows = [
            (a, b) for a, b in zip(matches, matches[min_matches - 1 :]) if b - a < 13
        ]
        if dense_windows:
            start, last = dense_windows[0][0], dense_windows[-1][1]
            yield start, last + 1, sum(start <= pos <= last for pos in matches), len(
                item
            )


def test_overlaps_match_brute_force(spark):
    rng = Random(1)
    items = [words(rng, size) for size in (3, 6, 7, 9, 10, 12, 13, 20, 40, 70)] + [
        ["ha"] * 14
    ]
    texts = [["ha"] * 20]
    for _ in range(400):
        item, mutation_rate = rng.choice(items), rng.choice([0, 0.1, 0.25, 0.4])
        mutated = ["other" if rng.random() < mutation_rate else word for word in item]
        prefix, suffix = (words(rng, rng.choice([0, 1, 15])) for _ in range(2))
        texts.append(prefix + mutated[rng.choice([0, 0, 4]) :] + suffix)
    expected = {
        (doc_id, item_id, *overlap)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for overlap in has_ngram_overlap(text, item)
    }
    docs_df = documents(spark, enumerate(",\n".join(text).upper() for text in texts))
    result_df = find_benchmark_overlaps(
        docs_df, build(spark, ITEM_SCHEMA, enumerate(map(" ".join, items)))
    )
    assert rows(result_df) == sorted(expected)
    assert 100 < len({overlap[0] for overlap in expected}) < 300


def test_handles_edge_case_rows_and_overlap_at_end_of_long_text(spark):
    long_text = " ".join(words(Random(2), 100_000))
    texts = [
        (1, f"{long_text} {QUESTION}"),
        (2, long_text),
        (3, None),
        (4, ""),
        (None, QUESTION),
    ]
    docs_df = documents(spark, [*texts, (4, ""), (5, QUESTION), (5, QUESTION)])
    benchmark_df = build(
        spark, ITEM_SCHEMA, [(None, QUESTION), (None, QUESTION), (2, None), (3, "")]
    )
    assert rows(flag_contamination(docs_df, benchmark_df)) == [
        (doc_id, True, 1, 17) if doc_id in (None, 1, 5) else (doc_id, False, 0, 0)
        for doc_id in (None, 1, 2, 3, 4, 4, 5, 5)
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert rows(clean_df, "doc_id") == [(2,), (3,), (4,), (4,)]


def test_empty_benchmark_flags_no_documents(spark):
    result_df = flag_contamination(
        documents(spark, [(1, QUESTION)]), build(spark, ITEM_SCHEMA, [])
    )
    assert rows(result_df) == [(1, False, 0, 0)]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask survives"):
        SeedFamily(masks=("111111",))


def test_query_flags_only_documents_containing_benchmark_items(spark, medium_dir):
    def normalise_text(row):
        return " ".join(re.findall(r"\w+", row["text"].lower()))

    items = [
        normalise_text(item) for item in read_parquet_rows(medium_dir, "benchmark")
    ]
    texts = {
        row["doc_id"]: normalise_text(row)
        for row in read_parquet_rows(medium_dir, "documents")
    }
    expected = sorted(
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    )
    result_df = queries.benchmark_contamination(spark, medium_dir)
    assert rows(result_df, "doc_id", "contaminated") == expected
