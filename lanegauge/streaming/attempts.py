"""Maintain the attempt stage from a task stream with late and duplicate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from lanegauge.columns import ATTEMPT_MEASURES, KEY_COLUMNS
from lanegauge.metrics.attempt_counts import flag_attempts, count_flagged_attempts
from lanegauge.metrics.scope import shipment_city_bridge
from lanegauge.operators.skew import find_hot_keys, null_safe_isin
from lanegauge.rules import DEFAULT_RULES, Rules
from lanegauge.sources import folders
from lanegauge.sources.literals import literal_frame
from lanegauge.sources.scratch import discarding_intermediates, materialize
from lanegauge.streaming.ledger import BATCH_COLUMN, BucketedLog
from lanegauge.streaming.live_table import LiveTable, apply_batches, result_table

_RESULT_SCHEMA = ", ".join(
    [
        "reporting_date int",
        *(f"{name} string" for name in KEY_COLUMNS[1:]),
        *(f"{name} bigint" for name in ATTEMPT_MEASURES),
    ]
)


def live_attempt_stage(
    tasks: DataFrame,
    root: str,
    shipments: DataFrame,
    geo: DataFrame,
    rules: Rules = DEFAULT_RULES,
    every: str | None = None,
) -> LiveTable:
    """Incrementally maintain the six exact distinct counts of the attempt stage.

    The parcel-to-city mapping is stored on the first run, and each attempt's flags are stored
    independently of its cities. A batch looks up only its own attempts and parcels. It counts
    those attempts with and without its rows, using the batch job's logic, and applies the delta.
    """
    spark = tasks.sparkSession
    city_log = BucketedLog(spark, folders.join(root, "cities"), "tracking_id")
    city_log.start_with(
        shipment_city_bridge(shipments, geo, rules), sized_like=shipments
    )
    attempt_log = BucketedLog(
        spark, folders.join(root, "attempts"), "attempt_key", fold=_merge_attempt_flags
    )
    empty_flags = literal_frame(spark, flag_attempts(tasks, rules).schema)
    attempt_log.start_with(empty_flags, sized_like=shipments)
    result = result_table(spark, root, KEY_COLUMNS)
    result.start_empty(like=literal_frame(spark, _RESULT_SCHEMA))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with discarding_intermediates(spark):
            incoming = attempt_log.add(
                _merge_hot_attempts(flag_attempts(batch_df, rules)), batch_id
            )
            previous = materialize(
                attempt_log.rows_for(incoming, batch_id).drop(BATCH_COLUMN)
            )
            signed_previous = previous.withColumn("sign", explode(lit([1, -1])))
            signed = signed_previous.unionByName(incoming.withColumn("sign", lit(1)))
            counts = count_flagged_attempts(
                signed,
                city_log.buckets_of(signed).drop(BATCH_COLUMN),
                [*KEY_COLUMNS, "sign"],
            )
            delta_exprs = (f"sign * {name} AS {name}" for name in ATTEMPT_MEASURES)
            result.add(counts.selectExpr(*KEY_COLUMNS, *delta_exprs), batch_id)

    return apply_batches(tasks, process_batch, root, every)


def _merge_hot_attempts(flags: DataFrame) -> DataFrame:
    """Merge the rows of hot attempt keys to avoid task skew; leave the rest for compaction."""
    hot_keys = find_hot_keys(flags, "attempt_key")
    if not hot_keys:
        return flags
    is_hot = null_safe_isin("attempt_key", hot_keys)
    return flags.filter(~is_hot).unionByName(_merge_attempt_flags(flags.filter(is_hot)))


def _merge_attempt_flags(flags: DataFrame) -> DataFrame:
    """Return one row per attempt, keeping every flag that is set on any of its rows."""
    agg_columns = [
        name for name in flags.columns if name in (*ATTEMPT_MEASURES, BATCH_COLUMN)
    ]
    return flags.groupBy(flags.drop(*agg_columns).columns).agg(
        *(F.max(name).alias(name) for name in agg_columns)
    )
