"""Tests for PII spans against reference regexes. All addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import re
from random import Random

from lanegauge.llm import queries
from lanegauge.llm.personal_data import find_personal_data, mask_personal_data
from tests.llm.corpus import documents
from tests.support import rows


def digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    doubled = [sum(divmod(2 * digit, 10)) for digit in digits(text)[-2::-2]]
    return 16 <= len(digits(text)) <= 19 and sum(doubled + digits(text)[::-2]) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 8 <= len(digits(text)) <= 15),
}
TEXT_FRAGMENTS = [
    *" .-@+_(é😀\n",
    "a@b.c",
    "x.y",
    "4111111111111111",
    "4111 1111-1111 1111",
    "10.0.0.1",
]
TEXT_FRAGMENTS += ["0255.1", "256.", "+1 (555) 010-9999", "7", "00"]


def detect_spans(spark, *texts):
    results = sorted(find_personal_data(documents(spark, enumerate(texts))).collect())
    return [
        [
            (span.kind, texts[doc_id][span.start : span.end], span.score)
            for span in spans
        ]
        for doc_id, spans in results
    ]


def test_query_matches_reference_patterns(spark, tmp_path):
    rng = Random(1)
    texts = [
        None,
        "",
        *("".join(rng.choices(TEXT_FRAGMENTS, k=12)) for _ in range(1500)),
    ]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    actual = queries.personal_data_spans(spark, str(tmp_path)).collect()
    assert len(actual) == len(texts)
    for row in actual:
        spans = [
            (kind, *match.span())
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, texts[row.doc_id] or "")
            if is_valid(match[0])
        ]
        expected = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert row.base_sha256 == hashlib.sha256(expected.encode()).hexdigest()
        assert row.spans.startswith(expected)
        assert all(row[f"n_{kind}"] == expected.count(kind) for kind in REFERENCE_RULES)


def test_detection_uses_checksums_and_context(spark):
    assert detect_spans(
        spark,
        "Pay to GB82 WEST 1234 5698 7654 32 today",
        "Pay to GB83 WEST 1234 5698 7654 32 today",
        "My Amex is 3782 822463 10005.",
        "Parcel 378282246310005 left",
        "Call (555) 010-9999",
        "Rooms 555 010 9999",
        "SSN 123-45-6789",
        "Order 123-45-6789",
        "Version 1.2.3.4",
        "from host 2001:db8::8a2e:370:7334 at 12:30:45",
    ) == [
        [("iban", "GB82 WEST 1234 5698 7654 32", 0.8)],
        [],
        [("short_card", "3782 822463 10005", 0.7)],
        [],
        [("local_phone", "(555) 010-9999", 0.6)],
        [],
        [("ssn", "123-45-6789", 0.8)],
        [],
        [("ip", "1.2.3.4", 0.3)],
        [("ipv6", "2001:db8::8a2e:370:7334", 0.9)],
    ]


def test_iban_span_ends_where_checksum_is_valid(spark):
    iban = "BE68 5390 0754 7034"
    texts = (f"{iban} BIC ABCDBEBB", f"{iban} 2024 paid", f"XY12 {iban} {iban}")
    expected = [("iban", iban, 0.8)]
    assert detect_spans(spark, *texts) == [expected, expected, expected * 2]


def test_fully_scans_long_character_runs_in_linear_time(spark):
    runs = [fragment * 500_000 for fragment in ("a", "1", "1 ")]
    runs += ["+1" + "(" * 500_000, "9" * 9000 + ".1.1.1"]
    actual = detect_spans(spark, *(f"{run}, me@example.org" for run in runs))
    assert actual == [[("email", "me@example.org", 0.9)]] * len(runs)


def test_masking_preserves_all_rows_and_columns(spark):
    texts = [
        (1, "😀 10.0.0.1@example.org or +44 20 7946 0000!"),
        (2, None),
        (None, "7 up"),
    ]
    docs_df = documents(spark, texts * 2)
    masked_df = mask_personal_data(docs_df)
    assert masked_df.columns == docs_df.columns
    expected = [(None, "7 up"), (1, "😀 [EMAIL] or [PHONE]!"), (2, None)]
    assert rows(masked_df, "doc_id", "text") == [
        row for row in expected for _ in range(2)
    ]
    assert detect_spans(spark) == []


def test_detects_numbers_adjacent_to_other_digits(spark):
    card = "4111 1111 1111 1111"
    phone = "+44 20 7946 0000"
    assert detect_spans(
        spark,
        f"{card} 12/29 123",
        "3782 822463 10005 01/2030",
        f"Visa 2024 {card} 737",
        f"Readings 2024 {card} 7370",
        f"Ring {phone}. 2024 was the last time.",
        f"Card {card}, phone {phone}",
    ) == [
        [("dated_card", card, 0.7)],
        [("dated_card", "3782 822463 10005", 0.7)],
        [("adjoined_card", card, 0.7)],
        [],
        [("adjoined_phone", phone, 0.5)],
        [("card", card, 1.0), ("phone", phone, 1.0)],
    ]


def test_masked_text_matches_no_reference_patterns(spark):
    rng = Random(2)
    texts = ["10.0.0.1 4111111111111111"]
    texts += ["".join(rng.choices(TEXT_FRAGMENTS, k=12)) for _ in range(3000)]
    masked_rows = rows(
        mask_personal_data(documents(spark, enumerate(texts))), "doc_id", "text"
    )
    assert masked_rows[0] == (0, "[IP] [CARD]")
    assert not [
        text
        for _, text in masked_rows
        for pattern, is_valid in REFERENCE_RULES.values()
        if any(is_valid(match[0]) for match in re.finditer(pattern, text))
    ]
