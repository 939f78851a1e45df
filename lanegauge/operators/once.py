"""Predicate pushdown barrier that avoids re-evaluating expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column while preventing Spark from inlining its expression into downstream filters.

    Exploding a single-element array adds a generator that blocks predicate pushdown on the column.
    """
    return df.withColumn(name, explode(array(expr)))
