"""Tests for date periods and business rule configuration."""

from __future__ import annotations

from datetime import date
from functools import reduce
from operator import or_

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lanegauge import Period, Rules

SPANS = st.lists(st.tuples(st.integers(0, 40), st.integers(0, 40)), max_size=5)


def members(period):
    return {key for key in range(-1, 42) if key in period}


def test_rolling_window_covers_thirty_days_ending_yesterday():
    assert Period.rolling_window(date(2024, 3, 1)).spans == ((20240131, 20240229),)


def test_period_contains_invalid_date_key_within_bounds():
    assert 20240132 in Period.rolling_window(date(2024, 2, 10))


def test_rejects_reversed_bounds():
    with pytest.raises(ValueError, match="after the last day"):
        Period.between(20240102, 20240101)


@given(SPANS, SPANS)
def test_periods_behave_like_sets(spans_a, spans_b):
    a = Period.of_spans(spans_a)
    b = Period.of_spans(spans_b)
    assert a | b == Period.of_days(members(a) | members(b))
    assert a - b == Period.of_days(members(a) - members(b))
    assert a & b == Period.of_days(members(a) & members(b))


@pytest.mark.parametrize("bounds", [(20231211, 20240209), (20231399, 20240132)])
@pytest.mark.parametrize("days", [1, 7, 400])
def test_split_covers_period_without_overlap(bounds, days):
    period = Period.between(*bounds) - Period.between(20240110, 20240112)
    chunks = period.split(days)
    assert reduce(or_, chunks) == period
    assert all(earlier.last < later.first for earlier, later in zip(chunks, chunks[1:]))


def test_rules_from_toml_use_defaults_for_omitted_keys():
    rules = Rules.from_toml('metro_label = "CAPITAL"\nexcluded_sellers = []')
    assert rules == Rules(metro_label="CAPITAL", excluded_sellers=())


@pytest.mark.parametrize(
    "text", ["metro = 'X'", "metro_towns = 'X'", "metro_label = ['X']"]
)
def test_rules_reject_unknown_keys_and_wrong_types(text):
    with pytest.raises(ValueError, match="rule"):
        Rules.from_toml(text)
