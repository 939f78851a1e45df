"""Aggregate expressions that preserve their input column names."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def sums(col_names: Iterable[str]) -> list[Column]:
    """Build a sum for each column, aliased to the column name, with null sums replaced by 0."""
    return [expr(f"coalesce(sum({name}), 0) AS {name}") for name in col_names]
