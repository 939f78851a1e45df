"""Tests for the quantised index against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math

import numpy as np

from lanegauge.llm import embedding_dedup
from lanegauge.llm.embedding_dedup import find_near_duplicate_vectors
from lanegauge.llm.quantiser import Quantiser, normalise_vectors
from tests.llm.corpus import build, reference_connected_components
from tests.support import rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def rotate_vectors(unit_vectors, cosines, rng):
    directions = rng.normal(size=unit_vectors.shape)
    directions = normalise_vectors(
        directions
        - unit_vectors * (directions * unit_vectors).sum(axis=1, keepdims=True)
    )
    return (
        unit_vectors * cosines[:, None] + directions * np.sqrt(1 - cosines**2)[:, None]
    )


def brute_force_adjacency(vectors, labels):
    unit_vectors = normalise_vectors(vectors)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    return adjacency & ~np.eye(len(unit_vectors), dtype=bool)


def build_embeddings_df(spark, vectors, labels):
    return build(
        spark, VECTOR_SCHEMA, zip(range(len(labels)), vectors.tolist(), labels.tolist())
    )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    originals = normalise_vectors(rng.normal(size=(2500, 64)))
    rotated = rotate_vectors(originals, rng.uniform(0.92, 0.945, len(originals)), rng)
    vectors = np.vstack([originals, 7 * rotated]).astype(np.float32)
    labels = np.zeros(5000, int)
    expected_degrees = brute_force_adjacency(vectors, labels).sum(axis=1)
    actual_degrees = np.array(
        rows(find_near_duplicate_vectors(build_embeddings_df(spark, vectors, labels)))
    )[:, 1]
    assert (actual_degrees <= expected_degrees).all()
    assert actual_degrees.sum() >= 0.97 * expected_degrees.sum() > 2000


def test_tiled_dense_cluster_matches_brute_force_at_full_recall(spark):
    rng = np.random.default_rng(2)
    centre = np.repeat(normalise_vectors(rng.normal(size=(1, 10))), 250, axis=0)
    cluster = rotate_vectors(centre, rng.uniform(0.9, 1, 250), rng)
    vectors = np.vstack(
        [cluster, cluster[:5].repeat(30, axis=0), rng.normal(size=(300, 10))]
    )
    vectors = vectors.astype(np.float32)
    labels = rng.integers(2, size=700)
    adjacency = brute_force_adjacency(vectors, labels)
    component_ids = reference_connected_components(
        range(700), np.argwhere(adjacency).tolist()
    )
    result_df = find_near_duplicate_vectors(
        build_embeddings_df(spark, vectors, labels), recall=1.0, block_rows=16
    )
    assert rows(result_df) == [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in range(700)
    ]


def test_shuffles_full_vectors_only_for_candidates(spark, monkeypatch):
    rng = np.random.default_rng(4)
    shuffled_counts = []
    originals = normalise_vectors(rng.normal(size=(2000, 64)))
    vectors = np.vstack(
        [originals, rotate_vectors(originals[:50], np.full(50, 0.99), rng)]
    ).astype(np.float32)

    def link_in_tiles_spy(blocks_df, *args, original_fn=embedding_dedup.link_in_tiles):
        shuffled_counts.append(blocks_df.count())
        return original_fn(blocks_df, *args)

    monkeypatch.setattr(embedding_dedup, "link_in_tiles", link_in_tiles_spy)
    result_df = find_near_duplicate_vectors(
        build_embeddings_df(spark, vectors, np.zeros(2050, int))
    )
    assert rows(result_df.filter("NOT kept"), "component_id") == [
        (n,) for n in range(50)
    ]
    assert 100 <= sum(shuffled_counts) <= 200


def test_invalid_vector_is_not_confused_with_valid_vector_with_same_id(spark):
    input_rows = [
        (vec_id, vector, 1)
        for vec_id in range(8)
        for vector in ([vec_id + 1.0], [vec_id + 1.0, None])
    ]
    actual = rows(
        find_near_duplicate_vectors(build(spark, VECTOR_SCHEMA, input_rows)),
        "vec_id",
        "n_links",
    )
    nonzero_degrees = [degree for _, degree in actual if degree]
    assert [vec_id for vec_id, _ in actual] == list(range(8))
    assert set(nonzero_degrees) <= {len(nonzero_degrees) - 1}


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    input_rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    input_rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0, 0.0], 1),
    ]
    input_rows += [
        (30, [1.0, 0.0], 1),
        (30, [1.0, 0.0], 1),
        (31, [3e38, 1.0], 1),
        (None, [1.0, 0.0], 1),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 20, 21, 22)]
    actual = rows(find_near_duplicate_vectors(build(spark, VECTOR_SCHEMA, input_rows)))
    assert actual == [*singletons, (30, 1, 30, True), (31, 1, 30, False)]


def test_empty_input_returns_no_groups(spark):
    assert rows(find_near_duplicate_vectors(build(spark, VECTOR_SCHEMA, []))) == []


def test_lookup_distance_error_is_bounded_by_quantisation_error():
    unit_vectors = normalise_vectors(np.random.default_rng(3).normal(size=(1000, 30)))
    quantiser = Quantiser.fit(unit_vectors, lists=8, cosine=0.93, recall=0.99)
    probed_lists, codes, errors = quantiser.encode(unit_vectors)
    in_first_list = probed_lists[:, 0] == 0
    exact_distances = np.linalg.norm(
        unit_vectors[:, None] - unit_vectors[in_first_list], axis=2
    )
    assert (
        abs(
            quantiser.distances(unit_vectors, 0, codes[in_first_list]) - exact_distances
        )
        <= errors[in_first_list] + 1e-3
    ).all()
    assert errors.mean() < 0.5 and quantiser.probes < 8
