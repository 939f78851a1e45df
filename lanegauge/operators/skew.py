"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from lanegauge.sources.scratch import materialize

SALT = "_salt"

_SKETCH_MERGE_GROUPS = 256
# Using more salts than partitions keeps the hash partitions roughly balanced.
_SALTS_PER_PARTITION = 4
# The sample detects keys with about 60 rows or more. Rarer keys cannot overload a task.
_SAMPLE_FRACTION = 1 / 8
_MIN_SAMPLE_COUNT = 8
# Approximate ratio of in-memory row size to Parquet size for keys and small counts.
_DECOMPRESSION_FACTOR = 16


def fits_broadcast_threshold(df: DataFrame, size_factor: int = 1) -> bool:
    """Check whether ``size_factor`` times the input size of ``df`` fits the broadcast threshold."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    size_bytes = sum(
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    return size_bytes * size_factor <= conf.autoBroadcastJoinThreshold()


def hint_shuffle_unless_small(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join unless ``df`` is small enough to broadcast once decompressed.

    Spark estimates a stored table from a fraction of its compressed size, and would otherwise
    collect millions of its keys to the driver for a broadcast.
    """
    return (
        df if fits_broadcast_threshold(df, _DECOMPRESSION_FACTOR) else df.hint("merge")
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions in the session of ``df``."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def find_frequent_values(
    df: DataFrame, value: Column, min_share: float, max_error: float
) -> DataFrame:
    """Return each ``value`` with at least ``min_share`` of the rows and its estimated ``row_count``.

    A single pass builds one frequent-items sketch per task, sized by ``max_error`` alone, and the
    sketches are merged in two stages. Estimates are within ``max_error`` times the row count.
    Every value with at least ``min_share`` is returned, and none below ``min_share - max_error``.
    """
    if not 0 < max_error <= min_share / 2:
        raise ValueError("the error must be positive and at most half of the share")
    # A sketch with m slots and a load factor of 0.75 has an error bound of 3.5 / m.
    max_items_tracked = int(4 / max_error) + 1
    top_k = min(max_items_tracked, int(1 / (min_share - max_error)) + 1)
    sketches_df = (
        df.select(value.alias("value"), spark_partition_id().alias("task"))
        .groupBy(col("task") % _SKETCH_MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(value, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("total"),
        )
    )
    # The grouping key is always true. Without one, Spark fails on a task with no sketch to merge.
    merged_df = sketches_df.groupBy(col("total") > 0).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("total").alias("total"),
    )
    return (
        merged_df.select(
            "total", inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
        )
        .filter(col("count") / col("total") >= min_share)
        .select(col("item").alias("value"), col("count").alias("row_count"))
    )


def find_hot_keys(df: DataFrame, key: str, with_null: bool = True) -> list[Any]:
    """Return the values of ``key`` that would overload a shuffle partition, possibly including null.

    A key is hot when it holds half the rows of an average partition, so there are at most four
    per partition. The list only affects how work is distributed, never the query result.
    """
    min_share = 1 / (2 * get_shuffle_partitions(df))
    frequent_rows = find_frequent_values(
        df, col(key), min_share, min_share / 2
    ).collect()
    return [row.value for row in frequent_rows if with_null or row.value is not None]


def find_fan_out_keys(fact_df: DataFrame, lookup_df: DataFrame, key: str) -> list[Any]:
    """Return the values of ``key`` that become hot once facts join to their distinct lookup rows.

    Adaptive execution misses this skew because it measures a join's input, not its output. The
    keys can be far too rare for a sketch, so they are counted in a sample. As with
    ``find_hot_keys``, the list only affects how work is distributed.
    """
    key_counts_df = (
        fact_df.select(key).sample(_SAMPLE_FRACTION, seed=0).groupBy(key).count()
    )
    count = col("count")
    is_null = col(key).isNull()
    is_candidate = ~is_null & (count >= _MIN_SAMPLE_COUNT)
    totals_df = key_counts_df.agg(
        F.sum(count), F.sum(when(is_null, count)), count_if(is_candidate)
    )
    sample_size, null_count, candidate_count = (
        total or 0 for total in totals_df.collect()[0]
    )
    skew_threshold = sample_size / (2 * get_shuffle_partitions(fact_df))
    # Null keys never match, so the lookup is only read if there are non-null candidates.
    hot_keys = [None] if null_count >= max(skew_threshold, _MIN_SAMPLE_COUNT) else []
    if candidate_count:
        candidates_df = materialize(key_counts_df.filter(is_candidate))
        matched_df = lookup_df.join(candidates_df, key, "left_semi").distinct()
        fan_out_df = matched_df.groupBy(key).agg(F.count("*").alias("copies"))
        output_count = count * coalesce("copies", lit(1))
        hot_keys_df = candidates_df.join(fan_out_df, key, "left").filter(
            output_count >= skew_threshold
        )
        hot_keys += [value for (value,) in hot_keys_df.select(key).collect()]
    return hot_keys


def null_safe_isin(key: str, values: Sequence[Any]) -> Column:
    """Return an ``isin`` predicate in which null matches null and the result is never null."""
    column = col(key)
    in_values = column.isin([value for value in values if value is not None])
    return (
        (column.isNull() | in_values)
        if None in values
        else (column.isNotNull() & in_values)
    )


def repartition_unless_skewed(
    df: DataFrame, key: str, hot_keys: Sequence[Any]
) -> DataFrame:
    """Repartition by ``key`` so downstream finer-grained aggregates and windows share one shuffle.

    Skipped if there are hot keys, so that the first aggregate can reduce the rows map-side.
    """
    return df if hot_keys else df.repartition(key)


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str,
    hot_keys: Sequence[Any] | None = None,
) -> DataFrame:
    """Join ``fact_df`` to a ``lookup_df`` with few rows per key, spreading hot keys over all tasks.

    Adaptive execution splits a skewed join only if both sides come directly from a shuffle, which
    is not the case when the lookup has just been aggregated by the join key. Here, fact rows with
    hot keys are salted with their source partition ID, which is stable across task retries, and
    only the hot keys' lookup rows are replicated. ``hot_keys`` defaults to those of ``fact_df``.

    A lookup whose input is below the broadcast threshold is broadcast without salting.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a salted join cannot be of type {how}")
    if fits_broadcast_threshold(lookup_df):
        return fact_df.join(broadcast(lookup_df), key, how)
    if hot_keys is None:
        hot_keys = find_hot_keys(fact_df, key)
    if not hot_keys:
        return fact_df.join(lookup_df, key, how)
    return (
        add_salt(fact_df, key, hot_keys)
        .join(replicate_per_salt(lookup_df, key, hot_keys), [key, SALT], how)
        .drop(SALT)
    )


def fan_out_join(
    fact_df: DataFrame, lookup_df: DataFrame, key: str, hot_keys: Sequence[Any]
) -> DataFrame:
    """Left join with salting to distribute the fan-out of ``hot_keys`` across all tasks."""
    if not hot_keys:
        return fact_df.join(lookup_df, key, "left")
    salted_df = add_salt(
        fact_df, key, hot_keys, xxhash64(*fact_df.columns, spark_partition_id())
    )
    # An explicit partition count stops adaptive execution from coalescing the small partitions.
    repartitioned_df = salted_df.repartition(get_shuffle_partitions(fact_df), key, SALT)
    return repartitioned_df.join(
        replicate_per_salt(lookup_df, key, hot_keys), [key, SALT], "left"
    ).drop(SALT)


def add_salt(
    fact_df: DataFrame, key: str, hot_keys: Sequence[Any], salt_by: Column | None = None
) -> DataFrame:
    """Salt the large side of a join using ``salt_by``, which defaults to the partition ID."""
    salt_by = spark_partition_id() if salt_by is None else salt_by
    return fact_df.withColumn(
        SALT, pmod(salt_by, _num_salts(fact_df, key, hot_keys)).cast("int")
    )


def replicate_per_salt(
    lookup_df: DataFrame, key: str, hot_keys: Sequence[Any]
) -> DataFrame:
    """Salt the lookup side of a join, replicating each hot key's rows once per salt value."""
    return lookup_df.withColumn(
        SALT, explode(sequence(lit(0), _num_salts(lookup_df, key, hot_keys) - 1))
    )


def _num_salts(df: DataFrame, key: str, hot_keys: Sequence[Any]) -> Column:
    return when(
        null_safe_isin(key, hot_keys), _SALTS_PER_PARTITION * get_shuffle_partitions(df)
    ).otherwise(1)
