"""Detection and masking of personally identifiable information (PII).

A regex finds candidate spans, a validator checks them (Luhn for cards, mod-97 for bank accounts,
range checks for the rest), and context words raise or lower their score. Unambiguous formats are
always reported. Formats shared with other numbers must reach a minimum context-adjusted score.
"""

from __future__ import annotations

import ipaddress
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, when

_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint, score: double>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "score": pa.float64(),
        }
    )
)

# Every PII span contains one of these characters, so other texts never have to leave the JVM.
_PII_PREFILTER_PATTERN = "[0-9@]"

_CONTEXT_CHARACTERS = 40
_CONTEXT_WEIGHT = 0.3
# Context words suggesting that a number identifies a thing rather than a person.
_NON_PII_CUES = frozenset(
    "build invoice isbn model order part serial sku tracking version".split()
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Detector:
    """Detects one kind of PII. If ``certain`` is set, its spans are reported regardless of score.

    ``grouped`` marks formats written in space-separated groups, where the trailing groups of a
    match may actually belong to the following text.
    """

    kind: str
    pattern: str
    confirms: Callable[[str], bool]
    score: float
    cues: str
    certain: bool = False
    grouped: bool = False

    def spans(self, text: str) -> Iterator[Span]:
        """Yield the leftmost valid matches. Only ``grouped`` ones are retried with fewer groups."""
        last_end = 0
        for match in regex.finditer(self.pattern, text, overlapped=self.grouped):
            start = match.start()
            if start >= last_end and (value := self._confirmed(match[0])):
                last_end = start + len(value)
                yield Span(
                    self.kind, start, last_end, self._score(text, start, last_end)
                )

    def _confirmed(self, value: str) -> str:
        while value and not self.confirms(value):
            value = value.rpartition(" ")[0] if self.grouped else ""
        return value

    def _score(self, text: str, start: int, end: int) -> float:
        left_context = text[max(start - _CONTEXT_CHARACTERS, 0) : start]
        context = f"{left_context} {text[end : end + _CONTEXT_CHARACTERS]}".lower()
        words = set(regex.findall(r"\p{L}+", context))
        context_signal = bool(words & set(self.cues.split())) - bool(
            words & _NON_PII_CUES
        )
        return min(round(self.score + _CONTEXT_WEIGHT * context_signal, 2), 1.0)


def passes_luhn(number: str) -> bool:
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(number)))
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Validate an IBAN's length and ISO 7064 mod-97 checksum."""
    compact = account.replace(" ", "")
    number = "".join(str(int(char, 36)) for char in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def _extract_digits(text: str) -> str:
    return regex.sub("[^0-9]+", "", text)


def _make_card_validator(min_digits: int, max_digits: int) -> Callable[[str], bool]:
    return lambda text: min_digits <= len(
        number := _extract_digits(text)
    ) <= max_digits and passes_luhn(number)


def _is_ipv4(text: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return len(_extract_digits(text)) >= 3


def _is_phone(text: str) -> bool:
    return 8 <= len(_extract_digits(text)) <= 15


def _is_social_security_number(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _with_token_boundaries(pattern: str) -> str:
    """Wrap ``pattern`` so that it cannot match inside a longer word or number."""
    return rf"(?<![\w+]|[0-9][ .-]){pattern}(?!\w|[ .-][0-9])"


_CARD_CUES = "card carte credit cvc cvv debit expires karte mastercard tarjeta visa"
_PHONE_CUES = "call fax mobile phone tel telefon teléfono téléphone"
_HOST_CUES = "address client host ip login server"

# Lookbehinds and possessive quantifiers keep matching linear in the length of the text.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda text: True,
        0.9,
        "contact email mail write",
        certain=True,
    ),
    Detector(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ipv4,
        0.6,
        _HOST_CUES,
        certain=True,
    ),
    Detector(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _make_card_validator(16, 19),
        0.7,
        _CARD_CUES,
        certain=True,
    ),
    Detector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _is_phone,
        0.7,
        _PHONE_CUES,
        certain=True,
    ),
    Detector(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        passes_mod_97,
        0.8,
        "account bank compte cuenta iban konto transfer",
        grouped=True,
    ),
    Detector(
        "short_card",
        _with_token_boundaries(r"[3-6](?:[ -]?[0-9]){12,14}"),
        _make_card_validator(13, 15),
        0.4,
        "amex card carte credit debit diners karte tarjeta visa",
    ),
    Detector(
        "ssn",
        _with_token_boundaries(r"[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        _is_social_security_number,
        0.5,
        "security social ssn taxpayer",
    ),
    Detector(
        "local_phone",
        _with_token_boundaries(
            r"(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])[0-9]{2,8}(?:[ .-][0-9]{2,4}){0,3}"
        ),
        _is_phone,
        0.3,
        _PHONE_CUES,
    ),
    Detector(
        "ipv6",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        _is_ipv6,
        0.6,
        _HOST_CUES,
    ),
    # Fallbacks: the greedy card and phone patterns consume adjacent digits, then fail validation.
    Detector(
        "dated_card",
        r"(?<![0-9])[2-6](?:[ -]?[0-9]){12,18}(?=[ -][01][0-9]/[0-9]{2})",
        _make_card_validator(13, 19),
        0.7,
        _CARD_CUES,
    ),
    Detector(
        "adjoined_card",
        r"(?<![0-9])[2-6][0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])",
        _make_card_validator(16, 16),
        0.4,
        _CARD_CUES,
        grouped=True,
    ),
    Detector(
        "adjoined_phone",
        r"(?<!\w)\+[0-9](?:[ ().-]{0,2}[0-9]){7,14}(?![0-9])",
        _is_phone,
        0.5,
        _PHONE_CUES,
    ),
)

CERTAIN_KINDS = tuple(detector.kind for detector in DETECTORS if detector.certain)


def find_personal_data(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans`` (``kind``, ``start``, ``end``, ``score``).

    Spans follow the order of ``DETECTORS``, then start offset. Spans of different kinds may
    overlap, but one from a non-``certain`` detector is dropped if earlier spans fully cover it.
    Offsets are in code points, and the end is exclusive. A null or empty text has no spans, and
    there is one output row per input row.
    """

    @arrow_udf(_SPANS_SCHEMA)
    def find(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_detect_spans(text.as_py(), min_score) for text in texts],
            _SPANS_ARROW_TYPE,
        )

    return docs.select("doc_id", find(_prefilter_text(col("text"))).alias("spans"))


def mask_personal_data(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Replace each PII span in ``text`` with a label for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and labelled with the kind of the first. Masking can expose a
    number that was concatenated with the masked one, so it repeats until no ``certain`` detector
    matches. All rows and columns are preserved, and null text stays null.
    """

    @arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_mask_text(text.as_py(), min_score) for text in texts], pa.string()
        )

    return docs.withColumn("text", coalesce(mask(_prefilter_text(col("text"))), "text"))


def _prefilter_text(text: Column) -> Column:
    return when(text.rlike(_PII_PREFILTER_PATTERN), text)


def _detect_spans(text: str | None, min_score: float) -> list[Span]:
    if not text:
        return []
    spans, covered = [], bytearray(len(text))
    for detector in DETECTORS:
        for span in detector.spans(text):
            span_slice = slice(span.start, span.end)
            if detector.certain or (
                span.score >= min_score and not all(covered[span_slice])
            ):
                spans.append(span)
                covered[span_slice] = b"\1" * (span.end - span.start)
    return spans


def _mask_text(text: str | None, min_score: float) -> str | None:
    """Return the masked text, or None if there is nothing to mask."""
    masked, spans = None, _detect_spans(text, min_score)
    while spans:
        masked = _replace_spans_with_labels(masked or text, spans)
        # Inserted labels would count as context words, so only rerun context-independent detectors.
        spans = [
            span
            for detector in DETECTORS
            if detector.certain
            for span in detector.spans(masked)
        ]
    return masked


def _replace_spans_with_labels(text: str, spans: list[Span]) -> str:
    parts, last_end = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= last_end:
            parts += [text[last_end : span.start], f"[{span.kind.upper()}]"]
        last_end = max(last_end, span.end)
    return "".join([*parts, text[last_end:]])
