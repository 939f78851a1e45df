"""Per-parcel delivery attempt sequences and reattempt outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_repeat,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    first,
    least,
    lit,
    lower,
    size,
    struct,
    when,
    zip_with,
)

from lanegauge.functions import delivery
from lanegauge.functions.dates import key_date
from lanegauge.functions.logic import isin_ignore_case
from lanegauge.operators.components import connected_components
from lanegauge.operators.running import (
    RunningAggregate,
    count_before,
    first_after,
    last_before,
    with_running_aggregates_by_key,
)
from lanegauge.operators.skew import (
    repartition_unless_skewed,
    find_hot_keys,
    salted_join,
)
from lanegauge.rules import DEFAULT_RULES, Rules
from lanegauge.sources.scratch import materialize

DELIVERED, OTHER = "delivered", "other"

_ATTEMPT_SORT_KEYS = ("attempt_day", "tasklist_id")


def _filter_customer_runs(tasks: DataFrame) -> DataFrame:
    return tasks.withColumn("attempt_day", key_date(col("task_date_key"))).filter(
        col("tracking_id").isNotNull()
        & col("tasklist_id").isNotNull()
        & delivery.is_customer_run()
        & col("attempt_day").isNotNull()
    )


def _build_attempt_sequence(
    tasks: DataFrame, rules: Rules, **aggregates: RunningAggregate
) -> DataFrame:
    """Build one row per parcel and run sheet, with running aggregates over each parcel's attempts."""
    status = col("undelivered_status")
    runs_df = _filter_customer_runs(tasks).select(
        "tracking_id",
        *_ATTEMPT_SORT_KEYS,
        "seller_type",
        delivery.is_actioned().alias("done"),
        when(isin_ignore_case(status, rules.failure_reasons), lower(status)).alias(
            "reason"
        ),
    )
    outcome = coalesce(when(bool_or("done"), DELIVERED), F.min("reason"), lit(OTHER))
    hot_keys = find_hot_keys(tasks, "tracking_id", with_null=False)
    attempts_df = (
        repartition_unless_skewed(runs_df, "tracking_id", hot_keys)
        .groupBy("tracking_id", "tasklist_id")
        .agg(
            F.min("attempt_day").alias("attempt_day"),
            F.min("seller_type").alias("seller_type"),
            outcome.alias("outcome"),
        )
    )
    return with_running_aggregates_by_key(
        attempts_df, "tracking_id", _ATTEMPT_SORT_KEYS, hot_keys, **aggregates
    )


def attempt_sequences(tasks: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate tasks into numbered attempts, with an outcome and days since the previous attempt.

    If an attempt has conflicting rows, any success marks it ``delivered``; otherwise the first
    known reason in code point order is used. The stored attempt number is ignored as unreliable.
    """
    day = col("attempt_day")
    attempts_df = _build_attempt_sequence(
        tasks, rules, earlier=count_before(), previous_day=last_before(day)
    )
    return attempts_df.withColumns(
        {"attempt_seq": col("earlier") + 1, "gap_days": datediff(day, "previous_day")}
    ).drop("earlier", "previous_day")


def _get_failed_attempts(tasks: DataFrame, rules: Rules) -> DataFrame:
    """Return failed attempts, with the following attempt's outcome and day (if any) in ``next``."""
    attempts_df = _build_attempt_sequence(
        tasks, rules, next=first_after(struct("outcome", "attempt_day"))
    )
    return attempts_df.filter(col("outcome") != DELIVERED)


def reattempt_outcomes(tasks: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute reattempt counts, successes and mean gap in days per seller and failure reason."""
    return (
        _get_failed_attempts(tasks, rules)
        .groupBy("seller_type", "outcome")
        .agg(
            count("*").alias("failures"),
            count("next").alias("reattempted"),
            count_if(col("next.outcome") == DELIVERED).alias("delivered_next"),
            avg(datediff("next.attempt_day", "attempt_day")).alias("mean_gap_days"),
        )
    )


def estimate_delivery_probability(
    tasks: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the probability of eventual delivery per seller and failure reason.

    Each seller's outcomes form an absorbing Markov chain, solved exactly by state elimination:
    transitions into each failure state are redistributed in proportion to its outgoing
    transitions. Each seller has one row per failure reason, so window partitions stay small.
    """
    states = sorted({OTHER, *(reason.lower() for reason in rules.failure_reasons)})
    next_outcome = col("next.outcome")
    # Count transitions to each failure state, to delivery, and to no further attempt.
    counts = array(
        *(
            count_if(next_outcome.eqNullSafe(target))
            for target in [*states, DELIVERED, None]
        )
    )
    transitions_df = (
        _get_failed_attempts(tasks, rules)
        .groupBy("seller_type", "outcome")
        .agg(count("*").alias("failures"), counts.cast("array<double>").alias("flows"))
    )
    for state in states:
        transitions_df = _eliminate_first_state(transitions_df, state)
    probability = least(col("flows")[0] / col("failures"), lit(1.0))
    return transitions_df.select(
        "seller_type", "outcome", "failures", probability.alias("delivery_chance")
    )


def _eliminate_first_state(transitions: DataFrame, state: str) -> DataFrame:
    """Eliminate ``state``, the first entry in ``flows``, and redistribute its transition weight.

    If the seller has no transitions out of that state, the weight is assigned to the last entry
    (no further attempt).
    """
    remaining_weights = F.slice("flows", 2, size("flows") - 1)
    has_outgoing = (col("outcome") == state) & (array_max(remaining_weights) > 0)
    fallback_weights = array_append(array_repeat(lit(0.0), size("flows") - 2), 1.0)
    seller_window = Window.partitionBy("seller_type")
    outgoing_weights = first(
        when(has_outgoing, remaining_weights), ignorenulls=True
    ).over(seller_window)

    def redistribute_weight(direct_weight: Column, outgoing_weight: Column) -> Column:
        return direct_weight + col("flows")[0] * outgoing_weight / col("all_exits")

    return (
        transitions.withColumn("exits", coalesce(outgoing_weights, fallback_weights))
        .withColumn("all_exits", aggregate("exits", lit(0.0), lambda acc, x: acc + x))
        .withColumn("flows", zip_with(remaining_weights, "exits", redistribute_weight))
        .drop("exits", "all_exits")
    )


def infer_runsheet_routes(tasks: DataFrame) -> DataFrame:
    """Infer routes as the connected components of run sheets that share parcels.

    The route ID is the component's minimum run sheet ID. Each of a parcel's run sheets is linked
    only to that parcel's minimum run sheet, which gives the same components as linking every pair.
    """
    attempts_df = materialize(
        _filter_customer_runs(tasks).select("tracking_id", "tasklist_id").distinct()
    )
    multi_sheet_parcels_df = (
        attempts_df.groupBy("tracking_id")
        .agg(F.min("tasklist_id").alias("first_sheet"), count("*").alias("sheets"))
        .filter(col("sheets") > 1)
    )
    edges_df = salted_join(attempts_df, multi_sheet_parcels_df, "tracking_id", "inner")
    components_df = connected_components(edges_df, "tasklist_id", "first_sheet")
    runsheets_df = materialize(
        attempts_df.groupBy("tasklist_id")
        .count()
        .join(
            components_df.withColumnRenamed("node", "tasklist_id"),
            "tasklist_id",
            "left",
        )
        .select(
            "tasklist_id",
            coalesce("component", "tasklist_id").alias("route_id"),
            "count",
        )
    )
    route_stats_df = runsheets_df.groupBy("route_id").agg(
        count("*").alias("route_sheets"), F.sum("count").alias("route_attempts")
    )
    return salted_join(runsheets_df, route_stats_df, "route_id", "inner").select(
        "tasklist_id", "route_id", "route_sheets", "route_attempts"
    )
