"""Tests for the Jaccard join against a brute-force pairwise comparison."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations
from random import Random

import duckdb
import pytest

from lanegauge.llm import jaccard_join, queries
from lanegauge.llm.jaccard_join import JaccardJoin
from tests.llm.corpus import documents, reference_connected_components, words
from tests.support import rows

# Use low limits so that shingles become hot keys and groups are split into many tiles.
SMALL_BLOCK_JOIN = JaccardJoin(bucket_size=600, block_tokens=8000)


def shingles(text):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(tokens[pos : pos + 5]) for pos in range(max(len(tokens) - 4, 1))} - {
        ()
    }


def brute_force_matches(texts):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    edges = [
        (src, dst)
        for (src, a), (dst, b) in combinations(shingle_sets.items(), 2)
        if a and 100 * len(a & b) >= 75 * len(a | b)
    ]
    component_ids = reference_connected_components(shingle_sets, edges)
    degrees = Counter(sum(edges, ()))
    return [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id], degrees[doc_id])
        for doc_id in sorted(shingle_sets)
    ]


@pytest.fixture(scope="module")
def texts():
    rng = Random(1)

    def mutate(original, n_edits):
        mutated = list(original)
        for _ in range(n_edits):
            pos = rng.randrange(len(mutated))
            mutated[pos : pos + rng.randint(0, 2)] = words(rng, rng.randint(0, 2))
        return mutated

    token_lists = [words(rng, rng.randint(1, 80)) for _ in range(40)]
    for length, n_copies, max_edits in (
        (120, 90, 4),
        (40, 40, 2),
        (12, 25, 1),
        (30_000, 3, 900),
    ):
        original = words(rng, length)
        token_lists += [
            mutate(original, rng.randint(0, max_edits)) for _ in range(n_copies)
        ]
    chain_tokens = words(rng, 400)
    shared_suffix = words(rng, 60)
    token_lists += [chain_tokens[start : start + 70] for start in range(0, 330, 8)]
    token_lists += [words(rng, rng.randint(0, 25)) + shared_suffix for _ in range(50)]
    edge_cases = [
        None,
        "",
        " \t\n",
        "a b",
        "A\x0bB ",
        "b a",
        "É",
        "é",
        "a\xa0b",
        "x " * 900,
        "x " * 5,
    ]
    threshold_cases = [
        "1 2 3 4 5 6 7",
        "1 2 3 4 5 6 7 8",
        "p q r s t u",
        "p q r s t u v",
    ]
    all_texts = [
        *map(" ".join, token_lists),
        *edge_cases,
        *edge_cases,
        *threshold_cases,
    ]
    doc_ids = rng.sample(range(-(2**61), 2**61), len(all_texts))
    return dict(zip(doc_ids, all_texts))


@pytest.mark.parametrize(
    "join", [JaccardJoin(), SMALL_BLOCK_JOIN], ids=["roomy", "cramped"]
)
def test_groups_match_brute_force(spark, texts, join):
    result_df = join.groups(documents(spark, texts.items()))
    assert rows(result_df) == [row[:3] for row in brute_force_matches(texts)]


def test_counts_each_link_exactly_once(spark, texts):
    input_rows = [*texts.items(), *list(texts.items())[::3], (None, "a b")]
    assert rows(
        SMALL_BLOCK_JOIN.groups(documents(spark, input_rows), count_links=True)
    ) == brute_force_matches(texts)


def test_connects_dense_cluster_without_pairwise_comparison(spark, monkeypatch):
    original = words(Random(2), 200)
    comparison_counts = []
    near_duplicates = [
        [*original[:pos], f"typo{n}", *original[pos:]]
        for n in range(3)
        for pos in range(200)
    ]

    def link_in_tiles_spy(blocks_df, *args, original_fn=jaccard_join.link_in_tiles):
        comparison_counts.append(blocks_df.groupBy().sum("blocks_met").first()[0] or 0)
        return original_fn(blocks_df, *args)

    monkeypatch.setattr(jaccard_join, "link_in_tiles", link_in_tiles_spy)
    result_df = SMALL_BLOCK_JOIN.groups(
        documents(spark, enumerate(map(" ".join, near_duplicates)))
    )
    assert set(rows(result_df, "component_id")) == {(0,)}
    assert sum(comparison_counts) < 2 * len(near_duplicates)


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    text = " ".join(words(Random(3), 100))
    input_rows = [
        (5, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (7, "x"),
        (7, "y"),
        (8, None),
    ]
    docs_df = documents(spark, [*input_rows, (9, None), (None, text), (None, text)])
    deduplicated_df = JaccardJoin().one_of_each_group(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df, "doc_id", "copy") == [
        (doc_id, "my copy") for doc_id in (None, None, 2, 7, 8, 9)
    ]


def test_query_matches_sql_definition(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{medium_dir}/documents.parquet'"
        )
        expected = connection.execute(
            queries.read_sql_definition("jaccard_groups")
        ).fetchall()
    assert rows(queries.jaccard_groups(spark, medium_dir)) == sorted(expected)
