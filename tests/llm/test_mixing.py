"""Tests for mixing targets, sampling and training order against reference calculations."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest

from lanegauge.llm import mixing, queries
from tests.llm.corpus import DOCUMENT_SCHEMA, build
from tests.support import get_physical_plan, rows

SOURCE_SIZES = {"B": 40, "a": 3000, "b": 0, "c": 900, "é": 25, "😀": 200, None: 500}


def compute_expected_targets(sizes, weights):
    targets, remaining_budget = {}, sum(sizes.values())
    while True:
        uncapped = [name for name in sizes if name not in targets]
        shares = {
            name: remaining_budget * weights[name] / sum(map(weights.get, uncapped))
            for name in uncapped
        }
        capped = {
            name: 3 * sizes[name] for name in uncapped if shares[name] > 3 * sizes[name]
        }
        if not capped:
            return targets | shares
        targets |= capped
        remaining_budget -= sum(capped.values())


@pytest.fixture(scope="module")
def docs(spark):
    rng = Random(1)
    texts = [(None, "b"), (" \t", "b"), ("", "a")]
    for source, remaining_words in SOURCE_SIZES.items():
        while remaining_words:
            size = min(rng.randint(1, 12), remaining_words)
            texts.append((" \n".join(f"w\xa0{n}" for n in range(size)), source))
            remaining_words -= size
    return build(
        spark,
        DOCUMENT_SCHEMA,
        ((n, text, None, doc_source, 0) for n, (text, doc_source) in enumerate(texts)),
    )


@pytest.fixture(scope="module")
def plan(docs):
    return queries.plan_standard_mix(docs)


def test_sources_meet_redistributed_targets_to_nearest_word(plan):
    targets = compute_expected_targets(
        SOURCE_SIZES, dict(zip(SOURCE_SIZES, [5, 2, 1] * 3))
    )
    plan_rows = plan.collect()
    sampled_words = Counter()
    for row in plan_rows:
        assert row.source_size == SOURCE_SIZES[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )
    positions = [
        2 if row.first_position is None else row.first_position for row in plan_rows
    ]
    assert positions == sorted(positions)
    assert "Python" not in get_physical_plan(plan)


def test_positions_follow_cumulative_schedule_weights(plan):
    grid = np.linspace(0, 1, 100_001)
    plan_rows = plan.collect()
    for source, schedule in zip(SOURCE_SIZES, queries.SCHEDULES * 3):
        cum_weights = np.cumsum(np.interp(grid, [0, 0.5, 1], schedule))
        draws = [
            draw for row in plan_rows if row.source == source for draw in row.draws
        ]
        draws.sort(key=lambda draw: draw.position)
        sizes = np.array([draw.words for draw in draws])
        cdf = np.interp(
            [draw.position for draw in draws], grid, cum_weights / cum_weights[-1]
        )
        assert cdf * sizes.sum() == pytest.approx(np.cumsum(sizes) - sizes / 2, abs=0.1)
        assert [draw.epoch for draw in draws] == sorted(draw.epoch for draw in draws)


def test_plan_is_independent_of_partitioning(docs, plan):
    repartitioned_plan = queries.plan_standard_mix(docs.repartition(5))
    assert rows(repartitioned_plan, "doc_id", "taken") == rows(plan, "doc_id", "taken")


def test_training_order_contains_only_planned_words(docs, plan):
    samples = mixing.build_training_order(docs, plan).collect()
    texts = dict(rows(docs, "doc_id", "text"))
    assert [row.position for row in samples] == sorted(row.position for row in samples)
    assert all(texts[row.doc_id].startswith(row.text) for row in samples)
    assert all(
        row.text.count("w") == row.words and row.lot == "my lot" for row in samples
    )
    assert sum(row.words for row in samples) == sum(
        n_words for (n_words,) in rows(plan, "taken")
    )


def test_counts_duplicate_rows_and_excludes_unscheduled_sources(spark):
    input_rows = [(1, "a b", None, "x", 0)] * 3
    input_rows += [(None, "c d", None, "x", 0), (2, "e " * 8, None, "y", 0)]
    docs_df = build(spark, DOCUMENT_SCHEMA, input_rows)
    schedules_df = build(
        spark, "source string, schedule array<double>", [("x", [0.0, 0.0, 1.0, 0.0])]
    )
    samples_df = mixing.build_training_order(
        docs_df, mixing.plan_mix(mixing.compute_document_sizes(docs_df), schedules_df)
    )
    assert rows(samples_df, "doc_id", "text") == [(None, "c d")] * 2 + [(1, "a b")] * 6
    assert min(rows(samples_df, "position"))[0] > 1 / 3
