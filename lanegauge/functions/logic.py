"""Boolean column helpers with explicit handling of nulls and empty lists."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, lit, lower, when


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    conditions = list(conditions)
    return reduce(operator.or_, conditions) if conditions else lit(False)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    conditions = list(conditions)
    return reduce(operator.and_, conditions) if conditions else lit(True)


def is_not_null_and_not_in(value: Column, codes: Sequence[str]) -> Column:
    """Check that a value is not in ``codes``. Nulls return false even if the list is empty."""
    return value.isNotNull() & ~value.isin(*codes)


def isin_ignore_case(value: Column, codes: Sequence[str]) -> Column:
    """Check whether a value is in ``codes``, ignoring case. Whitespace is not trimmed."""
    return lower(value).isin(*(code.lower() for code in codes))


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array with the name of every condition that is true for the row."""
    return array_compact(
        array(*(when(cond, name) for name, cond in conditions.items()))
    )
