"""Credential detection using known patterns and statistical randomness tests.

Every long token that mixes letters and digits is assigned the smallest matching encoding and
tested against a uniform distribution over that alphabet: chi-squared over the symbols and over
their classes, a runs test, and serial correlation. Fisher's method combines the four p-values.

The Benjamini-Hochberg procedure then rejects tokens that are significantly non-random, bounding
the false discovery rate: the expected fraction of real keys among the rejected tokens. Test power
grows with length, so the procedure is stratified by encoding and log2 length bucket. Tokens that
are not rejected are reported. Only DataFrame functions are used.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    cbrt,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    desc,
    exp,
    floor,
    get,
    greatest,
    inline,
    length,
    lit,
    log,
    log10,
    log2,
    map_from_arrays,
    octet_length,
    position,
    regexp_extract,
    replace,
    signum,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from lanegauge.llm.expressions import let, find_regex_matches, null_to_empty
from lanegauge.sources.scratch import materialize

KNOWN_KINDS = ("assign", "access", "hex")

# Patterns for a secret assignment, a cloud access key id, and a long hexadecimal string.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{14,}"
_HEX_PATTERN = r"[0-9a-f]{16,}"
_MIN_VALUE_LENGTH = 12

# Alphabets used to encode keys, smallest first.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_letters,
    "base64": digits + ascii_letters + "+/",
    "base64url": digits + ascii_letters + "_-",
}

# Character classes whose frequencies in words, names and paths differ from random strings.
_CHARACTER_CLASSES = (
    digits,
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "AEIOU",
    "BCDFGHJKLMNPQRSTVWXYZ",
    "+/_-",
)

# P-values are rounded up into logarithmic bins so they can be counted instead of sorted.
_STEPS_PER_DECADE = 20
_DECADES = 20


def find_secrets(docs: DataFrame, min_length: int = 20, fdr: float = 0.01) -> DataFrame:
    """Return ``doc_id`` and ``spans`` (``kind``, ``start``, ``end``), sorted by start and kind.

    Spans of the ``KNOWN_KINDS`` are always reported. A token of at least ``min_length`` characters
    that passes the randomness tests is added as ``random_<encoding>``, unless a known span covers
    it. Offsets are in code points, and the end is exclusive. A null or empty text has no spans.
    There is one output row per input row, and repeated tokens count once towards the thresholds.
    """
    text = null_to_empty("text")
    scanned = materialize(
        docs.select(
            "doc_id",
            _find_known_spans(text).alias("known"),
            _score_tokens(text, min_length).alias("tokens"),
        )
    )
    tokens = (
        scanned.select(inline("tokens"))
        .select("stratum", "surprise", "digest")
        .distinct()
    )
    thresholds = _compute_rejection_thresholds(tokens, fdr)
    never_reject = lit(_STEPS_PER_DECADE * _DECADES + 1)
    random_tokens = F.filter(
        "tokens",
        lambda token: token.surprise
        < coalesce(try_element_at(thresholds, token.stratum), never_reject),
    )
    random_spans = transform(
        random_tokens, lambda token: _to_span(token, len(KNOWN_KINDS), token.kind)
    )
    spans = sort_array(
        concat("known", reduce(_find_uncovered_spans, KNOWN_KINDS, random_spans))
    )
    output_spans = transform(
        spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return scanned.select("doc_id", output_spans.alias("spans"))


def randomness_p_value(token: Column, alphabet: Column) -> Column:
    """Return the p-value for the hypothesis that ``token`` is uniform random over ``alphabet``."""
    alphabet_size = length(alphabet)
    centred = transform(
        split(token, ""),
        lambda symbol: position(symbol, alphabet) - (alphabet_size + 1) / 2,
    )
    return let(
        centred,
        lambda values: _fisher_combined_p_value(
            [
                _uniformity_test(token, alphabet, split(alphabet, "")),
                _uniformity_test(token, alphabet, lit(list(_CHARACTER_CLASSES))),
                _runs_test(values),
                _serial_correlation_test(values, alphabet_size),
            ]
        ),
    )


def _to_span(match: Column, rank: int, kind: Column) -> Column:
    start = match.start.alias("start")
    end = match.end.alias("end")
    return struct(start, lit(rank).alias("rank"), end, kind.alias("kind"))


def _find_known_spans(text: Column) -> Column:
    def label_matches(matches: Column, kind: str) -> Column:
        return transform(
            matches, lambda match: _to_span(match, KNOWN_KINDS.index(kind), lit(kind))
        )

    assignments = F.filter(
        find_regex_matches(text, _ASSIGNMENT_PATTERN),
        lambda match: length(regexp_extract(match.value, _ASSIGNMENT_PATTERN, 2))
        >= _MIN_VALUE_LENGTH,
    )
    matches = (
        assignments,
        find_regex_matches(text, _ACCESS_KEY_PATTERN),
        find_regex_matches(text, _HEX_PATTERN),
    )
    return concat(*map(label_matches, matches, KNOWN_KINDS))


def _find_uncovered_spans(tokens: Column, kind: str) -> Column:
    """Return the spans in ``tokens`` not contained in any ``known`` span of the given kind."""

    def drop_covered(known_spans: Column) -> Column:
        # Spans within each list are disjoint, so only the last known span starting at or before a
        # token can contain it. A token's merged index minus its own index counts those known spans.
        merged = sort_array(concat(known_spans, tokens))
        indexed = transform(
            merged, lambda span, i: struct(span.alias("span"), i.alias("place"))
        )
        return F.filter(
            F.filter(indexed, lambda x: x.span.kind != kind),
            lambda x, i: x.span.end
            > coalesce(get(known_spans, x.place - i - 1).end, lit(0)),
        ).getField("span")

    return let(F.filter("known", lambda span: span.kind == kind), drop_covered)


def _score_tokens(text: Column, min_length: int) -> Column:
    """Return the tokens that match an encoding, with their p-value bin as ``surprise``."""

    def with_encoding(token: Column) -> Column:
        matching_encodings = (
            when(token.value.rlike(f"^[{alphabet}]++$"), name)
            for name, alphabet in ENCODINGS.items()
        )
        return token.withField("encoding", coalesce(*matching_encodings))

    def score_token(token: Column) -> Column:
        alphabets = map_from_arrays(lit(list(ENCODINGS)), lit(list(ENCODINGS.values())))
        p_value = let(
            alphabets[token.encoding],
            lambda alphabet: randomness_p_value(token.value, alphabet),
        )
        neg_log_p = -log10(greatest(p_value, lit(10.0**-_DECADES)))
        length_bucket = floor(log2(length(token.value)))
        return struct(
            concat(lit("random_"), token.encoding).alias("kind"),
            token.start.alias("start"),
            token.end.alias("end"),
            concat_ws("/", token.encoding, length_bucket).alias("stratum"),
            floor(neg_log_p * _STEPS_PER_DECADE).cast("int").alias("surprise"),
            xxhash64(token.value).alias("digest"),
        )

    # Match a full base64 or base64url run, falling back to an alphanumeric run within it.
    base64_run = f"(?:[A-Za-z0-9+/]{{{min_length},}}+|[A-Za-z0-9_-]{{{min_length},}}+)"
    pattern = (
        f"(?<![A-Za-z0-9])(?=[A-Za-z0-9+/_-]{{{min_length}}})"
        f"(?:(?<![+/_-]){base64_run}(?![+/_-])|[A-Za-z0-9]{{{min_length},}})"
    )
    candidates = F.filter(
        find_regex_matches(text, pattern),
        lambda match: match.value.rlike("[0-9]") & match.value.rlike("[A-Za-z]"),
    )
    return transform(transform(candidates, with_encoding), score_token)


def _compute_rejection_thresholds(tokens: DataFrame, fdr: float) -> Column:
    """Map each stratum to the minimum ``surprise`` that Benjamini-Hochberg rejects in it."""
    stratum_window = Window.partitionBy("stratum")
    p_value_rank = F.sum("count").over(stratum_window.orderBy(desc("surprise")))
    critical_value = fdr * p_value_rank / F.sum("count").over(stratum_window)
    # The windows process one row per p-value bin, and there are at most 31 strata per encoding.
    thresholds = (
        tokens.groupBy("stratum", "surprise")
        .count()
        .withColumn("allowed", critical_value)
        .filter(F.pow(10.0, -col("surprise") / _STEPS_PER_DECADE) <= col("allowed"))
        .groupBy("stratum")
        .agg(F.min("surprise"))
        .collect()
    )
    return create_map(*(lit(value) for row in thresholds for value in row)).cast(
        "map<string, int>"
    )


def _array_sum(terms: Column) -> Column:
    return aggregate(terms, lit(0.0), lambda acc, term: acc + term)


def _uniformity_test(token: Column, alphabet: Column, bins: Column) -> Column:
    """Return the chi-squared p-value over ``bins`` of symbols (Wilson-Hilferty approximation)."""

    def count(text: Column, symbols: Column) -> Column:
        return _array_sum(
            transform(
                split(symbols, ""),
                lambda symbol: octet_length(text) - octet_length(replace(text, symbol)),
            )
        )

    def chi_squared_term(symbols: Column) -> Column:
        expected = length(token) * count(alphabet, symbols) / length(alphabet)
        return let(
            expected, lambda e: when(e > 0, F.pow(count(token, symbols) - e, 2) / e)
        )

    def compute_p_value(terms: Column) -> Column:
        dof = size(terms) - 1
        variance = 2 / (9 * dof)
        return _normal_tail(
            (cbrt(_array_sum(terms) / dof) - 1 + variance) / sqrt(variance)
        )

    return let(array_compact(transform(bins, chi_squared_term)), compute_p_value)


def _scaled_lag_product_sum(values: Column) -> Column:
    """Sum the products of adjacent values and divide by the square root of the pair count."""
    num_pairs = size(values) - 1
    products = transform(
        F.slice(values, 2, num_pairs), lambda value, i: value * values[i]
    )
    return _array_sum(products) / sqrt(num_pairs)


def _runs_test(values: Column) -> Column:
    """Return the two-sided p-value for how often symbols switch between the alphabet's halves."""
    signs = transform(values, lambda value: signum(value))
    return 2 * _normal_tail(F.abs(let(signs, _scaled_lag_product_sum)))


def _serial_correlation_test(values: Column, alphabet_size: Column) -> Column:
    variance = (alphabet_size * alphabet_size - 1) / 12
    return 2 * _normal_tail(F.abs(_scaled_lag_product_sum(values)) / variance)


def _normal_tail(z_score: Column) -> Column:
    """Return the standard normal upper-tail probability, using Page's approximation (1977)."""
    return let(z_score, lambda z: 1 / (1 + exp(1.5976 * z + 0.070565992 * z * z * z)))


def _fisher_combined_p_value(p_values: Sequence[Column]) -> Column:
    neg_log_sum = -sum(log(greatest(p_value, lit(1e-100))) for p_value in p_values)
    return let(
        neg_log_sum,
        lambda x: exp(-x)
        * sum(F.pow(x, k) / math.factorial(k) for k in range(len(p_values))),
    )
