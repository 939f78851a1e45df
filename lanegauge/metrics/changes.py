"""Apply the shipment change feed, handling late, duplicate and out-of-order updates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    expr,
    lit,
    max_by,
    struct,
    when,
)

from lanegauge.columns import KEY_COLUMNS, MEASURES
from lanegauge.functions.delivery import is_delete
from lanegauge.functions.logic import any_of
from lanegauge.operators.sieve import bloom_semi_join, bloom_anti_join
from lanegauge.operators.skew import get_shuffle_partitions, hint_shuffle_unless_small
from lanegauge.sources.scratch import materialize
from lanegauge.sources.tables import SHIPMENT_COLUMNS


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return each parcel's latest update by ``changed_at``, breaking ties by highest ``update_id``.

    Updates with a null tracking id are ignored. This uses an aggregate rather than a window, so hot
    keys are partially aggregated before the shuffle and ``updates`` may be a streaming DataFrame.
    """
    value_columns = [name for name in updates.columns if name != "tracking_id"]
    latest = max_by(struct(*value_columns), struct("changed_at", "update_id"))
    return (
        updates.filter(col("tracking_id").isNotNull())
        .groupBy("tracking_id")
        .agg(latest.alias("winner"))
        .select("tracking_id", "winner.*")
    )


def apply_latest_updates(shipments: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Apply upserts and deletes, replacing or removing all existing rows of each updated parcel.

    ``latest_updates`` is read several times and should be materialised. Shipments that pass the
    Bloom filter are joined once and materialised. The rest are never shuffled, however often the
    result is read.
    """
    existing = shipments.select(*SHIPMENT_COLUMNS)
    join_keys = ["tracking_id"]
    changed_ids = latest_updates.select(*join_keys)
    # Both join sides come directly from a shuffle, so AQE can split a skewed partition.
    false_positives = bloom_semi_join(existing, changed_ids, join_keys).join(
        hint_shuffle_unless_small(changed_ids), join_keys, "anti"
    )
    upserts = latest_updates.filter(~is_delete()).select(*SHIPMENT_COLUMNS)
    merged = materialize(false_positives.unionByName(upserts))
    return bloom_anti_join(existing, changed_ids, join_keys).unionByName(merged)


def merge_updates(shipments: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge the change feed into the shipment fact table. The merge is idempotent."""
    return apply_latest_updates(shipments, materialize(get_latest_updates(updates)))


def find_restatements(old_metrics: DataFrame, new_metrics: DataFrame) -> DataFrame:
    """Return one row per key and measure that differs between two builds of the daily metrics.

    Null counts and missing rows are treated as 0. ``row_change`` indicates whether the key was
    added, removed or changed.
    """

    def sum_measure(name: str, side: str) -> Column:
        return expr(
            f"nvl(sum({name}) FILTER (WHERE side = '{side}'), 0) AS {side}_{name}"
        )

    def repartition_and_tag(df: DataFrame, side: str) -> DataFrame:
        # Without a repartition, the final stages of both builds can be coalesced into one task.
        return df.repartition(
            get_shuffle_partitions(old_metrics), *KEY_COLUMNS[:3]
        ).withColumn("side", lit(side))

    is_new = col("side") == "new"
    row_change = when(bool_and(is_new), "added").when(bool_or(is_new), "changed")
    changed_rows = (
        repartition_and_tag(old_metrics, "old")
        .unionByName(repartition_and_tag(new_metrics, "new"))
        .groupBy(*KEY_COLUMNS)
        .agg(
            row_change.otherwise("removed").alias("row_change"),
            *(sum_measure(name, side) for name in MEASURES for side in ("old", "new")),
        )
        .filter(any_of(expr(f"old_{name} != new_{name}") for name in MEASURES))
    )
    stack_args = ", ".join(f"'{name}', old_{name}, new_{name}" for name in MEASURES)
    return changed_rows.selectExpr(
        *KEY_COLUMNS,
        f"stack({len(MEASURES)}, {stack_args}) AS (measure, old_value, new_value)",
        "row_change",
    ).filter(col("old_value") != col("new_value"))
