"""A weakly supervised quality classifier that needs no manual labels.

Overlapping heuristic rules each vote to keep or reject a document, or abstain.
Expectation-maximisation estimates each rule's accuracy from vote agreement across the corpus
(Dawid and Skene, 1979). The resulting soft labels train a linear scorer over hashed features,
which also covers documents where the rules abstain or conflict.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, octet_length, xxhash64

from lanegauge.llm.text_signals import NUM_HASH_FEATURES, WordSignals, decode_votes
from lanegauge.llm.words import iter_chunk_slices
from lanegauge.sources.scratch import materialize

# Label model pseudo-counts: each rule has a prior accuracy of 95%.
_PRIOR_RIGHT, _PRIOR_WRONG = 19, 1
_EM_ITERATIONS = 200

# SGD settings. Feature vectors have a norm of at most 2, so this step size is always stable.
_STEPS, _EXAMPLES_PER_STEP = 1500, 128
_STEP_SIZE = 1.5
_MOMENTUM = 0.9
_WEIGHT_DECAY = 1e-4


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents, and each rule's accuracy on good and bad documents."""

    share_good: float
    right_on_good: np.ndarray
    right_on_bad: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit to vote patterns (1 keep, -1 reject, 0 abstain), weighted by their ``counts``."""

        def accuracy(weights: np.ndarray, label: int) -> np.ndarray:
            total_votes = weights @ (votes != 0) + _PRIOR_RIGHT + _PRIOR_WRONG
            return (weights @ (votes == label) + _PRIOR_RIGHT) / total_votes

        # A single defect makes a document bad, so initialise from reject votes, not the majority.
        p_good = 0.25 ** (votes < 0).sum(axis=1)
        for _ in range(_EM_ITERATIONS):
            good, bad = counts * p_good, counts * (1 - p_good)
            model = cls(
                (good.sum() + 2) / (counts.sum() + 3),
                accuracy(good, 1),
                accuracy(bad, -1),
            )
            prev_p_good = p_good
            p_good = model.posterior(votes)
            if np.allclose(prev_p_good, p_good):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a document is good given its votes."""
        keep_log_ratio = np.log(self.right_on_good / (1 - self.right_on_bad))
        reject_log_ratio = np.log((1 - self.right_on_good) / self.right_on_bad)
        prior_logit = np.log(self.share_good / (1 - self.share_good))
        return _sigmoid(
            prior_logit + (votes > 0) @ keep_log_ratio + (votes < 0) @ reject_log_ratio
        )


@dataclass(frozen=True)
class QualityScorer:
    """A linear model over hashed features, and the label model that produced its soft labels."""

    weights: np.ndarray
    intercept: float
    label_model: LabelModel

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is good, or 0 if null or without words."""
        weights, intercept = self.weights, self.intercept

        def score_chunk(texts: pa.Array) -> np.ndarray:
            signals = WordSignals(texts)
            sums = signals.words.sums(
                sum(weights[indices] for indices in signals.feature_slots())
            )
            return _sigmoid(intercept + sums * signals.word_weights()) * (
                signals.words.counts > 0
            )

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [score_chunk(texts[chunk]) for chunk in iter_chunk_slices(texts)]
                )
            )

        return quality(text)


def fit_quality_scorer(
    docs: DataFrame, sample_rows: int = 10_000, sample_bytes: int = 32 * 1024**2
) -> QualityScorer:
    """Fit a quality scorer using only the ``text`` column of ``docs``.

    The label model counts votes on all rows, including duplicates. The scorer is trained on at
    most ``sample_rows`` distinct texts, sampled in hash order until they reach ``sample_bytes``.
    If the corpus has no words, the fitted model predicts 0.5.
    """

    @arrow_udf("bigint")
    def encode_votes(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    WordSignals(texts[chunk]).ballots()
                    for chunk in iter_chunk_slices(texts)
                ]
            )
        )

    texts = docs.select("text", xxhash64("text").alias("lot")).filter(
        col("text").rlike(r"\S")
    )
    size = octet_length("text").alias("size")
    votes = materialize(texts.select("lot", size, encode_votes("text").alias("ballot")))
    # Safe to collect: there are at most 3 ** (number of rules) distinct vote patterns.
    patterns = votes.groupBy("ballot").count().toArrow().sort_by("ballot")
    model = LabelModel.fit(
        decode_votes(patterns["ballot"].to_numpy()), patterns["count"].to_numpy()
    )
    if not len(patterns):
        return QualityScorer(np.zeros(NUM_HASH_FEATURES), 0.0, model)

    sample = (
        votes.select("lot", "size")
        .distinct()
        .orderBy("lot")
        .limit(sample_rows)
        .toArrow()
    )
    cutoff_idx = np.searchsorted(np.cumsum(sample["size"].to_numpy()), sample_bytes)
    max_hash = sample["lot"][min(cutoff_idx, len(sample) - 1)].as_py()
    examples = _build_training_examples(
        texts.filter(col("lot") <= max_hash).distinct(), model
    )
    return QualityScorer(
        *_fit_logistic_regression(examples.toArrow().sort_by("lot")), model
    )


def score_quality(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Fit a scorer on ``docs`` and return each row's ``doc_id``, ``score`` and ``kept`` flag."""
    scored = docs.select(
        "doc_id", fit_quality_scorer(docs).score("text").alias("score")
    )
    return scored.withColumn("kept", col("score") >= min_score)


def drop_low_quality(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Return the rows that ``score_quality`` flags as ``kept``, with all their columns."""
    return docs.filter(fit_quality_scorer(docs).score("text") >= min_score)


def _build_training_examples(sample: DataFrame, model: LabelModel) -> DataFrame:
    """Return each text's sparse features and soft label (the probability that it is ``good``)."""

    def featurise_chunk(batch: pa.RecordBatch) -> pa.RecordBatch:
        signals = WordSignals(batch["text"])
        flat_idx = signals.words.owners * NUM_HASH_FEATURES + np.vstack(
            signals.feature_slots()
        )
        flat_idx, counts = np.unique(flat_idx, return_counts=True)
        row_idx, feature_idx = np.divmod(flat_idx, NUM_HASH_FEATURES)
        offsets = np.searchsorted(row_idx, np.arange(len(batch) + 1)).astype(np.int32)
        values = counts * signals.word_weights()[row_idx]
        return pa.record_batch(
            {
                "lot": batch["lot"],
                "slots": pa.ListArray.from_arrays(
                    offsets, feature_idx.astype(np.int32)
                ),
                "values": pa.ListArray.from_arrays(offsets, values.astype(np.float32)),
                "good": model.posterior(decode_votes(signals.ballots())),
            }
        )

    def featurise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            featurise_chunk(batch[chunk])
            for batch in batches
            for chunk in iter_chunk_slices(batch["text"])
        )

    schema = "lot bigint, slots array<int>, values array<float>, good double"
    return sample.mapInArrow(featurise_batches, schema)


def _fit_logistic_regression(examples: pa.Table) -> tuple[np.ndarray, float]:
    """Fit the soft labels using SGD with momentum, and return the weights and intercept."""
    weights, velocity = np.zeros((2, NUM_HASH_FEATURES + 1))
    for batch in islice(cycle(examples.to_batches(_EXAMPLES_PER_STEP)), _STEPS):
        row_idx = pc.list_parent_indices(batch["slots"]).to_numpy()
        feature_idx, values = (
            batch[name].flatten().to_numpy() for name in ("slots", "values")
        )
        logits = np.bincount(row_idx, weights[feature_idx] * values) + weights[-1]
        errors = (_sigmoid(logits) - batch["good"].to_numpy()) / _EXAMPLES_PER_STEP
        gradient = np.bincount(feature_idx, errors[row_idx] * values, len(weights))
        gradient += _WEIGHT_DECAY * weights
        gradient[-1] = errors.sum()
        velocity = _MOMENTUM * velocity - _STEP_SIZE * gradient
        weights += velocity
    return weights[:-1], float(weights[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
