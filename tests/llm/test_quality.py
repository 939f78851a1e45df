"""Tests for label model accuracy estimates and quality scoring on held-out labels."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from lanegauge.llm.quality import LabelModel, fit_quality_scorer, score_quality
from lanegauge.llm.queries import read_corpus_table
from tests.llm.corpus import documents, generate_text
from tests.support import rows


def test_label_model_recovers_accuracies_from_votes():
    rng = np.random.default_rng(1)
    tpr = np.array([0.98, 0.9, 0.7, 0.95, 0.55])
    tnr = np.array([0.6, 0.85, 0.9, 0.7, 0.55])
    is_good = rng.random((50_000, 1)) < 0.75
    is_correct = rng.random((50_000, 5)) < np.where(is_good, tpr, tnr)
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((50_000, 5)) < 0.8)
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.share_good == pytest.approx(0.75, abs=0.02)
    assert model.right_on_good == pytest.approx(tpr, abs=0.03)
    assert model.right_on_bad == pytest.approx(tnr, abs=0.03)


def test_scorer_matches_held_out_labels(spark, medium_dir):
    docs, labels = (
        read_corpus_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    scorer = fit_quality_scorer(
        docs.join(labels, "doc_id", "left_anti"), sample_rows=400
    )
    predictions_df = docs.join(labels, "doc_id").select(
        "quality", scorer.score("text") >= 0.5
    )
    is_good, predicted_good = np.array(predictions_df.collect(), bool).T
    assert predicted_good[is_good].mean() >= 0.99
    assert predicted_good[~is_good].mean() <= 0.1


def test_rejects_only_empty_documents_in_clean_corpus(spark):
    rng = Random(2)
    texts = [generate_text(rng, size) for size in [1, 2, 5, 20] * 20 + [20_000]] + [
        "Yes."
    ]
    docs = documents(
        spark, [*enumerate(texts), (0, texts[0]), (None, None), (-1, ""), (-2, " \n")]
    )
    actual = rows(score_quality(docs), "doc_id", "kept")
    assert actual[:3] == [(None, False), (-2, False), (-1, False)]
    assert actual[3:] == [(doc_id, True) for doc_id in (0, *range(len(texts)))]
