"""Parcel status history from the change feed, and delivery reconciliation against tasks."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower, struct, when

from lanegauge.functions import delivery
from lanegauge.operators.running import (
    count_after,
    count_before,
    first_after,
    last_before,
    with_running_aggregates_by_key,
)
from lanegauge.operators.skew import repartition_unless_skewed, find_hot_keys
from lanegauge.rules import DEFAULT_RULES, Rules

DELIVERY_MATCH_TOLERANCE = timedelta(hours=24)

_UPDATE_SORT_KEYS = ("changed_at", "update_id")


def build_status_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 status history per parcel, with version numbers and validity intervals.

    Updates are deduplicated and ordered by event time.
    """
    valid_df = updates.filter(col("tracking_id").isNotNull())
    hot_keys = find_hot_keys(valid_df, "tracking_id")
    status = coalesce(lower("current_status"), lit("unknown"))
    state = when(delivery.is_delete(), "deleted").otherwise(status)
    events_df = valid_df.select("tracking_id", *_UPDATE_SORT_KEYS, state.alias("state"))
    state_changes_df = with_running_aggregates_by_key(
        repartition_unless_skewed(events_df, "tracking_id", hot_keys).distinct(),
        "tracking_id",
        _UPDATE_SORT_KEYS,
        hot_keys,
        previous=last_before(col("state")),
        later=count_after(),
    ).filter(~col("state").eqNullSafe(col("previous")))
    intervals_df = with_running_aggregates_by_key(
        state_changes_df,
        "tracking_id",
        _UPDATE_SORT_KEYS,
        hot_keys,
        earlier=count_before(),
        next=first_after(struct("changed_at", "later")),
    )
    return intervals_df.select(
        "tracking_id",
        (col("earlier") + 1).alias("version"),
        "state",
        col("changed_at").alias("valid_from"),
        col("next.changed_at").alias("valid_to"),
        (col("later") - coalesce("next.later", lit(-1))).alias("updates"),
    )


def build_delivery_evidence(
    updates: DataFrame, tasks: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Union delivered-status updates with proof-of-delivery tasks, whose ``update_id`` is null."""
    delivered_df = updates.filter(
        ~delivery.is_delete() & delivery.is_delivered(rules)
    ).select("tracking_id", col("changed_at").alias("moment"), "update_id")
    proofs_df = tasks.filter(
        delivery.is_customer_attempt() & delivery.is_actioned()
    ).select("tracking_id", col("loaded_at").alias("moment"))
    return delivered_df.unionByName(proofs_df, allowMissingColumns=True).filter(
        col("tracking_id").isNotNull() & col("moment").isNotNull()
    )


def verify_deliveries(
    evidence: DataFrame, tolerance: timedelta = DELIVERY_MATCH_TOLERANCE
) -> DataFrame:
    """Match each delivered-status update to the earliest proof of delivery within ``tolerance``.

    ``evidence`` is the output of ``build_delivery_evidence``. Each update is sorted among its
    parcel's proofs by the start of its tolerance window and compared only with the next proof,
    which avoids a range join.
    """
    event_time = col("moment")
    is_proof = col("update_id").isNull()
    hot_keys = find_hot_keys(evidence, "tracking_id")
    deduped_df = repartition_unless_skewed(evidence, "tracking_id", hot_keys).distinct()
    timeline_df = deduped_df.withColumns(
        {
            "position": when(is_proof, event_time).otherwise(event_time - tolerance),
            "is_proof": is_proof,
        }
    )
    matched_df = with_running_aggregates_by_key(
        timeline_df,
        "tracking_id",
        ["position", "is_proof", "update_id"],
        hot_keys,
        next_proof=first_after(when(is_proof, event_time)),
    )
    proof_at = when(col("next_proof") <= event_time + tolerance, col("next_proof"))
    return matched_df.filter(~is_proof).select(
        "update_id",
        "tracking_id",
        event_time.alias("changed_at"),
        proof_at.isNotNull().alias("proven"),
        proof_at.alias("proof_at"),
    )
