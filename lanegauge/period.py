"""Sets of reporting days, represented as ranges of yyyyMMdd date keys."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame

from lanegauge.functions.logic import any_of

WINDOW_DAYS = 30

_MAX_RANGES = 8


def date_to_key(day: date) -> int:
    """Convert a date to its yyyyMMdd key."""
    return day.year * 10000 + day.month * 100 + day.day


def key_to_date(key: int) -> date:
    """Convert a yyyyMMdd key to a date, raising ValueError if it is not a valid date."""
    return date(key // 10000, key // 100 % 100, key % 100)


@dataclass(frozen=True)
class Period:
    """Ordered, disjoint, inclusive ranges of date keys.

    Keys are compared as integers, so an invalid key such as 20240132 falls within a period that
    runs from January into February, and rows with that key are not dropped.
    """

    spans: tuple[tuple[int, int], ...] = ()

    @classmethod
    def of_spans(cls, spans: Iterable[tuple[int, int]]) -> Period:
        """Build a period by merging ranges that may be overlapping and unsorted."""
        merged: list[tuple[int, int]] = []
        for first, last in sorted(
            (first, last) for first, last in spans if first <= last
        ):
            if merged and first <= merged[-1][1] + 1:
                merged[-1] = (merged[-1][0], max(last, merged[-1][1]))
            else:
                merged.append((first, last))
        return cls(tuple(merged))

    @classmethod
    def of_days(cls, keys: Iterable[int]) -> Period:
        """Build a period containing exactly the given date keys."""
        return cls.of_spans((key, key) for key in keys)

    @classmethod
    def of_rows(cls, df: DataFrame, key: Column) -> Period:
        """Build a period from the date keys in ``df``, collecting only distinct, non-null keys."""
        return cls.of_days(
            day for (day,) in df.select(key).dropna().distinct().collect()
        )

    @classmethod
    def between(cls, first: int, last: int) -> Period:
        """Build a period of all keys from ``first`` to ``last``, inclusive."""
        if first > last:
            raise ValueError(f"the first day {first} is after the last day {last}")
        return cls(((first, last),))

    @classmethod
    def of_dates(cls, date_a: date, date_b: date) -> Period:
        """Build a period of all keys between two dates, given in either order."""
        return cls.between(*sorted([date_to_key(date_a), date_to_key(date_b)]))

    @classmethod
    def rolling_window(cls, as_of: date, days: int = WINDOW_DAYS) -> Period:
        """Build a period of ``days`` calendar days ending the day before ``as_of``."""
        return cls.between(
            date_to_key(as_of - timedelta(days)), date_to_key(as_of - timedelta(1))
        )

    @property
    def first(self) -> int:
        return self.spans[0][0]

    @property
    def last(self) -> int:
        return self.spans[-1][1]

    def holds(self, key: Column) -> Column:
        """Return a predicate on a date key that Spark can push down to the scan.

        Planning time is quadratic in the number of chained ranges, so all but the longest few
        spans are expanded into a single IN list.
        """
        spans = sorted(self.spans, key=lambda span: span[0] - span[1])
        predicates = [key.between(first, last) for first, last in spans[:_MAX_RANGES]]
        remaining_keys = [
            day for first, last in spans[_MAX_RANGES:] for day in range(first, last + 1)
        ]
        return any_of(
            [*predicates, key.isin(remaining_keys)] if remaining_keys else predicates
        )

    def enclosing_dates(self) -> tuple[date, date]:
        """Return the period's start and end dates, widening an invalid key to its year boundary."""

        def parse_bound(key: int, fallback_month: int, fallback_day: int) -> date:
            try:
                return key_to_date(key)
            except ValueError:
                return date(
                    min(max(key // 10000, date.min.year), date.max.year),
                    fallback_month,
                    fallback_day,
                )

        return parse_bound(self.first, 1, 1), parse_bound(self.last, 12, 31)

    def split(self, max_days: int) -> list[Period]:
        """Split the period into consecutive chunks of at most ``max_days`` calendar days."""
        if max_days < 1:
            raise ValueError("a piece needs at least one day")
        if not self:
            return []
        start, end = self.enclosing_dates()
        split_keys = [
            date_to_key(start + timedelta(n))
            for n in range(max_days, (end - start).days + 1, max_days)
        ]
        bounds = pairwise([self.first, *split_keys, self.last + 1])
        chunks = (self & Period.of_spans([(first, stop - 1)]) for first, stop in bounds)
        return [chunk for chunk in chunks if chunk]

    def __bool__(self) -> bool:
        return bool(self.spans)

    def __contains__(self, key: int) -> bool:
        return any(first <= key <= last for first, last in self.spans)

    def __or__(self, other: Period) -> Period:
        return Period.of_spans(self.spans + other.spans)

    def __sub__(self, other: Period) -> Period:
        remaining = self
        for other_first, other_last in other.spans:
            spans_before = [
                (first, min(last, other_first - 1)) for first, last in remaining.spans
            ]
            spans_after = [
                (max(first, other_last + 1), last) for first, last in remaining.spans
            ]
            remaining = Period.of_spans(spans_before + spans_after)
        return remaining

    def __and__(self, other: Period) -> Period:
        return self - (self - other)

    def __str__(self) -> str:
        parts = (
            str(first) if first == last else f"{first}-{last}"
            for first, last in self.spans
        )
        return ", ".join(parts) or "no days"
