"""Running totals, lag/lead values and ranks that never sort an unbounded group in one task.

Spark processes each window partition in a single task. That suits a parcel's few rows, but not a
whole table or a hot key that holds a third of one. Such data is range-partitioned into blocks
instead: the window is evaluated per block, and one summary row per block propagates the totals
and boundary values to the other blocks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    last,
    lead,
    lit,
    max_by,
    min_by,
    rank,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from lanegauge.operators.skew import null_safe_isin, get_shuffle_partitions
from lanegauge.sources.scratch import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """The sum or nearest non-null of ``value`` over the preceding or following rows."""

    value: Column
    adds: bool
    looks_back: bool

    def over(self, partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
        """Return the running aggregate as a window expression."""
        # Reverse the sort to aggregate following rows: a shrinking frame takes quadratic time.
        direction = asc if self.looks_back else desc
        window = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        if self.adds:
            return coalesce(F.sum(self.value).over(frame), lit(0))
        return last(self.value, ignorenulls=True).over(frame)

    def summary(self, order_by: Sequence[str]) -> Column:
        """Return the block's total or boundary value, to be carried over to the next block."""
        if self.adds:
            return F.sum(self.value)
        boundary_agg = max_by if self.looks_back else min_by
        return boundary_agg(self.value, when(self.value.isNotNull(), struct(*order_by)))

    def merge(self, local_value: Column, carry: Column) -> Column:
        """Combine the block-local running value with the carry-over from the other blocks."""
        return local_value + carry if self.adds else coalesce(local_value, carry)


def sum_before(value: Column) -> RunningAggregate:
    """Sum the preceding rows, excluding the current row; 0 for the first row."""
    return RunningAggregate(value, adds=True, looks_back=True)


def sum_after(value: Column) -> RunningAggregate:
    """Sum the following rows, excluding the current row; 0 for the last row."""
    return RunningAggregate(value, adds=True, looks_back=False)


def count_before() -> RunningAggregate:
    """Count the preceding rows."""
    return sum_before(lit(1))


def count_after() -> RunningAggregate:
    """Count the following rows."""
    return sum_after(lit(1))


def last_before(value: Column) -> RunningAggregate:
    """Take the last non-null value from the preceding rows."""
    return RunningAggregate(value, adds=False, looks_back=True)


def first_after(value: Column) -> RunningAggregate:
    """Take the first non-null value from the following rows."""
    return RunningAggregate(value, adds=False, looks_back=False)


def with_running_aggregates(
    df: DataFrame, order_by: Sequence[str], **columns: RunningAggregate
) -> DataFrame:
    """Add running aggregates over all rows, ascending by ``order_by``, which must have no ties."""
    return _aggregate_over_blocks(df, [], order_by, columns)


def with_running_aggregates_by_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    hot_keys: Sequence[Any],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per non-null ``key``, range-partitioning ``hot_keys`` into blocks."""
    if not hot_keys:
        return _aggregate_over_windows(df, [key], order_by, columns)
    is_hot = null_safe_isin(key, hot_keys)
    non_skewed_df = _aggregate_over_windows(
        df.filter(~is_hot), [key], order_by, columns
    )
    return non_skewed_df.unionByName(
        _aggregate_over_blocks(df.filter(is_hot), [key], order_by, columns)
    )


def with_rank(
    df: DataFrame, order_by: Column, output_col: str, dense: bool = False
) -> DataFrame:
    """Add a global 1-based rank, ascending by a non-null value. Ties share a rank.

    The rank counts preceding rows, or preceding distinct values if ``dense``. Each block is ranked
    locally and replicates its last row to every later block as a summary. The input is therefore
    read once and never materialized, and even a heavily skewed value is split across blocks.
    """
    if dense:
        with_value_df = materialize(df.withColumn("_value", order_by))
        ranks_df = with_rank(
            with_value_df.select("_value").distinct(), col("_value"), output_col
        )
        return with_value_df.join(ranks_df, "_value").select(*df.columns, output_col)

    block = col("block")
    preceding_count = col("ahead")
    is_summary = col("to") != col("block")
    source_window = Window.partitionBy(block).orderBy("value")
    local_rank = rank().over(source_window)
    tie_count = row_number().over(source_window) - local_rank + 1
    last_target_block = coalesce(
        lead(block).over(source_window), lit(get_shuffle_partitions(df) - 1)
    )
    with_summaries_df = (
        df.select(order_by.alias("value"), struct("*").alias("row"))
        .repartitionByRange("value", "row")
        .withColumn("block", spark_partition_id())
        .withColumns(
            {"ahead": local_rank - 1, "tied": tie_count, "farthest": last_target_block}
        )
        .withColumn("to", explode(sequence(block, "farthest")))
    )
    target_window = Window.partitionBy("to")
    running_window = target_window.orderBy("value", is_summary).rowsBetween(
        Window.unboundedPreceding, 0
    )
    base_offset = F.sum(when(is_summary, preceding_count).otherwise(0)).over(
        target_window
    )
    boundary_offset = F.sum(when(is_summary, col("tied")).otherwise(0)).over(
        running_window
    )
    ranked_df = with_summaries_df.withColumn(
        "rank", 1 + preceding_count + base_offset + boundary_offset
    )
    return ranked_df.filter(~is_summary).select("row.*", col("rank").alias(output_col))


def _aggregate_over_windows(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    columns: Mapping[str, RunningAggregate],
) -> DataFrame:
    return df.withColumns(
        {name: agg.over(partition_by, order_by) for name, agg in columns.items()}
    )


def _aggregate_over_blocks(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    columns: Mapping[str, RunningAggregate],
) -> DataFrame:
    # Spark resamples the range bounds on every evaluation, so materialize the blocks before use.
    partitioned_df = df.repartitionByRange(*partition_by, *order_by).withColumn(
        "_block", spark_partition_id()
    )
    blocks_df = materialize(partitioned_df)
    block_keys = [*partition_by, "_block"]
    summaries_df = blocks_df.groupBy(*block_keys).agg(
        *(agg.summary(order_by).alias(name) for name, agg in columns.items())
    )
    carry_df = summaries_df.select(
        *block_keys,
        *(
            replace(agg, value=col(name))
            .over(partition_by, ["_block"])
            .alias(f"_carried_{name}")
            for name, agg in columns.items()
        ),
    )
    # Safe to broadcast: at most one summary row per shuffle partition, plus one per hot key.
    joined_df = _aggregate_over_windows(blocks_df, block_keys, order_by, columns).join(
        broadcast(carry_df), block_keys
    )
    return joined_df.select(
        *df.columns,
        *(
            agg.merge(col(name), col(f"_carried_{name}")).alias(name)
            for name, agg in columns.items()
        ),
    )
