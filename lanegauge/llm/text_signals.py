"""Inputs to the text quality classifier: labelling function votes and hashed features."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lanegauge.llm.words import TokenisedTexts, duplicate_mask, splitmix64

NUM_HASH_FEATURES = 2**16

# Word shape patterns. None of them depends on a language's vocabulary.
_WORD_SHAPE_PATTERNS = {
    "plain": r"^[\"'(¿¡«“]?\pL[\p{Ll}\p{Lo}\pM'’，、。-]*[\"')»”]?[.,;:!?]?[\"')»”]?$",
    "short": r"^\p{Ll}{1,3}[.,]?$",
    "letterless": r"^\PL+$",
    "capitals": r"^\P{Ll}*\p{Lu}\P{Ll}*$",
    "symbols": r"[#$%&*|^~<>{}\\]",
    "piled_marks": r"[!?#$%&*|^~=]{2}",
    "full_stop": r"\.$",
}
_REPEAT_DISTANCE = 4
# Added to the word count when normalising features, so very short texts score near the average.
_SMOOTHING_WORDS = 8


class LabellingFunction(NamedTuple):
    """A rule that votes on a text based on the fraction of its words that have ``trait``.

    It votes to keep at or beyond the ``keep`` threshold and to reject at or beyond ``reject``. It
    abstains between the two thresholds and on texts with fewer than ``least_words`` words.
    """

    trait: str
    keep: float
    reject: float
    least_words: int

    def votes(self, fractions: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        reject_score = (fractions - self.keep) / (self.reject - self.keep)
        return ((reject_score <= 0).astype(np.int64) - (reject_score >= 1)) * (
            word_counts >= self.least_words
        )


LABELLING_FUNCTIONS = (
    LabellingFunction("plain", 0.75, 0.55, 5),
    LabellingFunction("short", 0.10, 0.03, 25),
    LabellingFunction("letterless", 0.15, 0.35, 8),
    LabellingFunction("capitals", 0.20, 0.50, 4),
    LabellingFunction("symbols", 0.05, 0.20, 1),
    LabellingFunction("piled_marks", 0.05, 0.20, 1),
    LabellingFunction("stutter", 0.10, 0.30, 8),
    LabellingFunction("echo", 0.20, 0.35, 12),
    LabellingFunction("recurring_phrase", 0.40, 0.75, 12),
)


class WordSignals:
    """Word shape and repetition flags for every word in a batch of texts."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = words = TokenisedTexts(texts)
        self.hashes = hashes = words.hashes()
        self.traits = {
            name: np.asarray(pc.match_substring_regex(words.vocabulary, pattern))[
                words.codes
            ]
            for name, pattern in _WORD_SHAPE_PATTERNS.items()
        }
        repeat_masks = [
            hashes == words.earlier(hashes, offset + 1)
            for offset in range(_REPEAT_DISTANCE)
        ]
        self.traits["stutter"] = repeat_masks[0]
        self.traits["echo"] = np.any(repeat_masks, axis=0)
        self.traits["recurring_phrase"] = duplicate_mask(
            words.ngram_hashes(hashes, 3) + words.owners.astype(np.uint64)
        )

    def ballots(self) -> np.ndarray:
        """Encode each text's votes as a base-3 integer, one digit per labelling function."""
        word_counts = self.words.counts
        votes = (
            rule.votes(
                self.words.sums(self.traits[rule.trait]) / np.maximum(word_counts, 1),
                word_counts,
            )
            for rule in LABELLING_FUNCTIONS
        )
        return sum((vote + 1) * 3**position for position, vote in enumerate(votes))

    def feature_slots(self) -> list[np.ndarray]:
        """Return the hashed feature indices of each word, its shape and its shape bigram."""
        shapes = sum(
            mask * np.uint16(2**bit) for bit, mask in enumerate(self.traits.values())
        )
        shapes = splitmix64(np.arange(2 ** len(self.traits)))[shapes]
        features = (self.hashes, shapes, self.words.ngram_hashes(shapes, 2))
        return [
            feature.view(np.int64) & (NUM_HASH_FEATURES - 1) for feature in features
        ]

    def word_weights(self) -> np.ndarray:
        """Return each text's per-word feature weight, the inverse of its smoothed word count."""
        return 1 / (self.words.counts + _SMOOTHING_WORDS)


def decode_votes(encoded_votes: np.ndarray) -> np.ndarray:
    """Decode each base-3 integer into a row of votes: 1 (keep), -1 (reject) or 0 (abstain)."""
    return encoded_votes[:, None] // 3 ** np.arange(len(LABELLING_FUNCTIONS)) % 3 - 1
