"""Streams over the shipment change feed, whose events may arrive out of order."""

from __future__ import annotations

from datetime import timedelta
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_date, when

from lanegauge.columns import KEY_COLUMNS
from lanegauge.functions.delivery import is_delete
from lanegauge.functions.totals import sums
from lanegauge.journeys.history import (
    DELIVERY_MATCH_TOLERANCE,
    build_delivery_evidence,
    verify_deliveries,
)
from lanegauge.metrics.changes import get_latest_updates
from lanegauge.metrics.scope import weighted_shipments_in_scope
from lanegauge.metrics.stages import conversion_stage
from lanegauge.operators.skew import salted_join, hint_shuffle_unless_small
from lanegauge.period import Period
from lanegauge.rules import DEFAULT_RULES, Rules
from lanegauge.sources import folders
from lanegauge.sources.literals import literal_frame
from lanegauge.sources.scratch import discarding_intermediates, materialize
from lanegauge.sources.tables import SHIPMENT_COLUMNS
from lanegauge.sources.versioned import DayPartitionedTable
from lanegauge.streaming.ledger import BATCH_COLUMN, BucketedLog
from lanegauge.streaming.live_table import (
    COMPACT_AFTER,
    LiveTable,
    apply_batches,
    upsert_streaming_aggregate,
    result_table,
)

_CLAIM_SCHEMA = (
    "update_id bigint, tracking_id string, changed_at timestamp_ntz, "
    "proven boolean, proof_at timestamp_ntz"
)


def live_shipment_state(
    updates: DataFrame, root: str, every: str | None = None
) -> LiveTable:
    """Maintain the latest state of each parcel.

    The streaming state retains a tombstone after a parcel is deleted from the table, so an older
    event that arrives late cannot reinsert it.
    """
    columns = ["update_id", "changed_at", *SHIPMENT_COLUMNS]
    latest = get_latest_updates(updates.select(*columns, "change_type"))
    states = latest.select(*columns, is_delete().alias("_gone"))
    return upsert_streaming_aggregate(
        states, ["tracking_id"], root, every, delete_if=col("_gone")
    )


def live_conversion_stage(
    updates: DataFrame,
    root: str,
    shipments: DataFrame,
    geo: DataFrame,
    rules: Rules = DEFAULT_RULES,
    every: str | None = None,
) -> LiveTable:
    """Maintain the conversion stage as the change feed updates the parcels in ``shipments``.

    Parcels contribute to distinct counts independently, so a batch retracts its parcels' previous
    contributions and adds their new ones. The only state is a log of each parcel's contributions
    and event version, in which a batch looks up its own parcels. Each batch reads the tables as
    they were before it ran, so a replay produces the same rows.
    """
    spark = updates.sparkSession
    stage = conversion_stage(rules)

    def compute_contributions(df: DataFrame) -> DataFrame:
        # Rows with a null ID are not counted and never change, but keep their group in the result.
        has_id = col("tracking_id").isNotNull()
        flags = {
            name: has_id & condition for name, condition in stage.tests.items()
        } | {"_pinned": ~has_id}
        agg_exprs = (
            F.max(when(condition, 1).otherwise(0)).alias(name)
            for name, condition in flags.items()
        )
        in_scope = stage.dated(weighted_shipments_in_scope(df, geo, rules))
        return in_scope.groupBy("tracking_id", *KEY_COLUMNS).agg(*agg_exprs)

    count_columns = [*stage.measures, "_pinned"]
    version = struct("changed_at", "update_id")
    initial_version = lit(None).cast(updates.select(version).schema[0].dataType)
    snapshot = compute_contributions(shipments).withColumn("version", initial_version)
    parcel_log = BucketedLog(
        spark,
        folders.join(root, "parcels"),
        "tracking_id",
        fold=_get_latest_parcel_rows,
    )
    parcel_log.start_with(snapshot.dropna(subset="tracking_id"), sized_like=shipments)
    result = result_table(spark, root, KEY_COLUMNS)
    result.start_with(snapshot.groupBy(*KEY_COLUMNS).agg(*sums(count_columns)))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with discarding_intermediates(spark):
            latest = materialize(get_latest_updates(batch_df))
            stored = materialize(
                _get_latest_parcel_rows(parcel_log.rows_for(latest, batch_id))
            )
            is_stale = (stored.tracking_id == latest.tracking_id) & (
                stored.version >= version
            )
            changes = latest.join(
                hint_shuffle_unless_small(stored), is_stale, "left_anti"
            )
            changes = changes.withColumn("version", version)
            # A parcel that no longer contributes gets one row of nulls to supersede its old rows.
            contributions = hint_shuffle_unless_small(
                compute_contributions(changes.filter(~is_delete()))
            )
            current = changes.select("tracking_id", "version").join(
                contributions, "tracking_id", "left"
            )
            current = materialize(current.select(snapshot.columns))
            previous = stored.join(
                hint_shuffle_unless_small(current), "tracking_id", "left_semi"
            )
            retractions = previous.selectExpr(
                *KEY_COLUMNS, *(f"-{name} AS {name}" for name in count_columns)
            )
            deltas = (
                current.select(retractions.columns)
                .union(retractions)
                .dropna(subset="phin")
            )
            result.add(deltas, batch_id, delete_if=col("phin") + col("_pinned") == 0)
            parcel_log.add(current, batch_id)

    return apply_batches(updates, process_batch, root, every)


def _get_latest_parcel_rows(contributions: DataFrame) -> DataFrame:
    """Return each parcel's rows from the latest batch that changed it."""
    latest_batch = F.max(BATCH_COLUMN).over(Window.partitionBy("tracking_id"))
    return (
        contributions.withColumn("_last", latest_batch)
        .filter(col(BATCH_COLUMN) == col("_last"))
        .drop("_last")
    )


def live_delivery_proofs(
    updates: DataFrame,
    tasks: DataFrame,
    root: str,
    rules: Rules = DEFAULT_RULES,
    tolerance: timedelta = DELIVERY_MATCH_TOLERANCE,
    every: str | None = None,
) -> LiveTable:
    """Maintain a table of all delivery claims, each matched to the task that proves it, if any.

    A stream-stream outer join would delay the latest claims and drop late proofs. The evidence is
    stored in a day-partitioned table instead, and each batch re-verifies only the claims of its
    own parcels on days close to those in the batch.
    """
    spark = updates.sparkSession
    evidence = build_delivery_evidence(updates, tasks, rules).withColumn(
        "epoch_day", unix_date(col("moment").cast("date"))
    )
    evidence_table = DayPartitionedTable(
        spark, folders.join(root, "evidence"), "epoch_day"
    )
    result = result_table(spark, root, ["update_id"])
    result.start_empty(like=literal_frame(spark, _CLAIM_SCHEMA))
    tolerance_days = ceil(tolerance / timedelta(days=1))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming = evidence_table.append(batch_df)
        day_spans = Period.of_rows(incoming, col("epoch_day")).spans

        def is_within_days(days: int) -> Column:
            padded_period = Period.of_spans(
                (first - days, last + days) for first, last in day_spans
            )
            return padded_period.holds(col("epoch_day"))

        is_proof = col("update_id").isNull()
        candidates = evidence_table.read().filter(
            is_within_days(2 * tolerance_days)
            & (is_proof | is_within_days(tolerance_days))
        )
        tracking_ids = incoming.select("tracking_id").distinct()
        affected = salted_join(candidates, tracking_ids, "tracking_id", "left_semi")
        with discarding_intermediates(spark):
            result.upsert(verify_deliveries(affected, tolerance), batch_id)
        evidence_table.compact(COMPACT_AFTER)

    return apply_batches(evidence, process_batch, root, every)
