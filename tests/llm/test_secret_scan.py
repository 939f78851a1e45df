"""Tests for secret detection using reference regexes and synthetic keys and identifiers."""

from __future__ import annotations

import hashlib
import re
from random import Random

import numpy as np
from pyspark.sql.functions import col, lit

from lanegauge.llm import queries
from lanegauge.llm.secret_scan import ENCODINGS, find_secrets, randomness_p_value
from tests.llm.corpus import documents
from tests.support import rows

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 16),
}
TEXT_FRAGMENTS = [
    *" =:\"'😀\n",
    "token=",
    "Secret",
    "API_KEY: ",
    "toKen=",
    "AKIA",
    "QWERTY7",
    "0a1b2c3d",
]
IDENTIFIER_WORDS = "get user account report value index handler config table parse service release".split()


def detect_secret_kinds(spark, texts):
    results = sorted(find_secrets(documents(spark, enumerate(texts))).collect())
    return [[span.kind for span in spans] for _, spans in results]


def test_secret_spans_match_reference_regexes(spark, tmp_path):
    rng = Random(1)
    texts = [None, "", "a1" * 100_000, "é 0123456789abcdef" * 20_000, "x-1/" * 50_000]
    texts += ["".join(rng.choices(TEXT_FRAGMENTS, k=25)) for _ in range(800)]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    results = queries.secret_spans(spark, str(tmp_path)).collect()
    assert len(results) == len(texts)
    for row in results:
        expected_spans = sorted(
            (match.start(), f"{kind}:{match.start()}:{match.end()}")
            for kind, (pattern, predicate) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, texts[row.doc_id] or "")
            if predicate(match)
        )
        serialized_spans = ",".join(span for _, span in expected_spans)
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert {span for _, span in expected_spans} <= set(row.spans.split(","))
        assert all(
            row[f"n_{kind}"] == serialized_spans.count(kind) for kind in REFERENCE_RULES
        )


def test_detects_random_keys_but_not_identifiers(spark):
    rng = Random(2)
    keys = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in ENCODINGS.values()
        for length in (24, 32, 40, 64, 200) * 10
    ]
    names = [
        sep.join(
            [*map(case_fn, rng.sample(IDENTIFIER_WORDS, 5)), str(rng.randrange(2030))]
        )
        for sep, case_fn in (
            ("", str.title),
            ("_", str.lower),
            ("/", str.lower),
            ("_", str.upper),
        )
        for _ in range(100)
    ]
    patterns = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "Xy7" * 12, "Z" * 30 + "1"]
    detections = detect_secret_kinds(
        spark, [f"See ({token}) here." for token in keys + names + patterns]
    )
    assert np.mean([len(kinds) == 1 for kinds in detections[: len(keys)]]) >= 0.95
    assert np.mean([bool(kinds) for kinds in detections[len(keys) :]]) <= 0.1
    assert detections[-len(patterns) :] == [[]] * len(patterns)


def test_random_string_p_values_are_approximately_uniform(spark):
    rng, alphabet = Random(3), ENCODINGS["base64"]
    keys_df = documents(
        spark, ((n, "".join(rng.choices(alphabet, k=40))) for n in range(1000))
    )
    p_values = np.array(
        keys_df.select(randomness_p_value(col("text"), lit(alphabet))).collect()
    )
    assert all(
        abs((p_values < level).mean() - level) < 0.06 for level in (0.01, 0.1, 0.5, 0.9)
    )


def test_handles_duplicate_rows_and_empty_input(spark):
    docs = documents(spark, [(None, "token = 'q8Zr2LxV0bTn5KwE7hYc3MsA'")] * 2)
    assert rows(find_secrets(docs)) == [(None, [("assign", 0, 33)])] * 2
    assert detect_secret_kinds(spark, []) == []


def test_key_inside_assignment_is_reported_once(spark):
    key = "q8Zr2LxV0bTn5KwE7hYc3MsA"
    texts = [f"secret={key}==", f"token: v1.{key}.end", f"{key} passwd={key}.x {key}"]
    assert detect_secret_kinds(spark, texts) == [
        ["assign"],
        ["assign"],
        ["random_base62", "assign", "random_base62"],
    ]
