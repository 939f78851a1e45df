"""Null-safe joins and row comparisons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, struct

from lanegauge.functions.logic import all_of


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner, left, semi and anti joins."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def _count_row_occurrences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Count each distinct row's occurrences in both inputs, using one shuffle and no join."""
    combined = old.withColumn("_new", lit(False)).unionByName(
        new.withColumn("_new", lit(True))
    )
    return combined.groupBy(*old.columns).agg(
        count_if(~col("_new")).alias("_in_old"), count_if("_new").alias("_in_new")
    )


def count_row_changes(
    old: DataFrame, new: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Count the old, new, removed and added rows per group.

    The comparison is null-safe, ignores row order and counts duplicates. An updated row counts as
    both removed and added.
    """
    count_diff = col("_in_new") - col("_in_old")
    totals = (
        _count_row_occurrences(old, new)
        .groupBy(*group_cols)
        .agg(
            F.sum("_in_old").alias("old_rows"),
            F.sum("_in_new").alias("new_rows"),
            F.sum(greatest(-count_diff, lit(0))).alias("removed_rows"),
            F.sum(greatest(count_diff, lit(0))).alias("added_rows"),
        )
    )
    return totals.withColumn("changed", col("removed_rows") + col("added_rows") > 0)


def snapshot_changed(old: DataFrame, new: DataFrame) -> bool:
    """Return whether two snapshots differ in schema or in any row."""
    if old.dtypes != new.dtypes:
        return True
    return (
        not _count_row_occurrences(old, new)
        .filter(col("_in_old") != col("_in_new"))
        .isEmpty()
    )


def drop_conflicting_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate to one row per key, dropping keys that have conflicting rows.

    A key's rows are identical when their min equals their max. This takes a single shuffle of two
    rows per key and task, regardless of how many rows the key has.
    """
    values = struct(*(name for name in df.columns if name not in keys))
    min_max = df.groupBy(*keys).agg(
        F.min(values).alias("_least"), F.max(values).alias("_most")
    )
    return min_max.filter(col("_least") == col("_most")).select(*keys, "_least.*")
