"""Compute the attempt stage counts directly from the task fact table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring

from lanegauge.columns import ATTEMPT_MEASURES, KEY_COLUMNS
from lanegauge.functions.logic import any_of
from lanegauge.functions.totals import sums
from lanegauge.metrics.scope import filter_reportable_tasks
from lanegauge.metrics.stages import attempt_stage
from lanegauge.operators.distinct_counts import count_distinct_where
from lanegauge.operators.skew import fan_out_join, find_fan_out_keys, null_safe_isin
from lanegauge.rules import DEFAULT_RULES, Rules
from lanegauge.sources.scratch import materialize

# Within a city, task rows that match on these columns count as the same attempt.
ATTEMPT_KEYS = ("reporting_date", "seller_type", "payment_type", "attempt_key")


def count_attempts(
    tasks: DataFrame, bridge: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the attempt measures, counting each reportable task in every city of its parcel.

    ``bridge`` maps tracking ids to cities. It may contain duplicates and cover the full history.
    """
    return count_flagged_attempts(flag_attempts(tasks, rules), bridge)


def flag_attempts(tasks: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the reportable tasks with one boolean flag column per attempt measure."""
    stage = attempt_stage(rules)
    flags = (condition.alias(name) for name, condition in stage.distinct_counts.items())
    return stage.dated(filter_reportable_tasks(tasks, rules)).select(
        *ATTEMPT_KEYS, "tracking_id", *flags
    )


def count_flagged_attempts(
    attempts: DataFrame, bridge: DataFrame, keys: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Count distinct flagged attempts grouped by ``keys``, which must include the city.

    A placeholder tracking id can account for a large share of the tasks and map to every city. To
    avoid a join explosion, attempts with such hot ids are pre-aggregated before the city join.
    """
    hot_ids = find_fan_out_keys(attempts, bridge, "tracking_id")
    if not hot_ids:
        return _count_distinct_attempts(_join_cities(attempts, bridge), keys)

    is_hot = null_safe_isin("tracking_id", hot_ids)
    hot_bridge = materialize(bridge.filter(is_hot).distinct())

    def join_hot_bridge(df: DataFrame) -> DataFrame:
        return fan_out_join(df, hot_bridge, "tracking_id", hot_ids)

    hot_attempts = attempts.filter(is_hot)
    colliding_keys = _find_colliding_keys(attempts, hot_ids)
    city_attempts = _join_cities(
        attempts.filter(~is_hot), bridge.filter(~is_hot)
    ).unionByName(
        join_hot_bridge(hot_attempts.join(colliding_keys, "attempt_key", "left_semi"))
    )
    parcel_keys = ["tracking_id" if key == "destination_city" else key for key in keys]
    hot_counts = join_hot_bridge(
        _count_distinct_attempts(
            hot_attempts.join(colliding_keys, "attempt_key", "left_anti"), parcel_keys
        )
    )
    return (
        _count_distinct_attempts(city_attempts, keys)
        .unionByName(hot_counts.drop("tracking_id"))
        .groupBy(*keys)
        .agg(*sums(ATTEMPT_MEASURES))
    )


def _join_cities(attempts: DataFrame, bridge: DataFrame) -> DataFrame:
    """Join attempts to their cities, filtering the bridge to their ids before deduplicating it."""
    matched_bridge = bridge.join(
        attempts.select("tracking_id"), "tracking_id", "left_semi"
    ).distinct()
    return attempts.join(matched_bridge, "tracking_id", "left")


def _count_distinct_attempts(attempts: DataFrame, keys: Sequence[str]) -> DataFrame:
    conditions = {name: col(name) for name in ATTEMPT_MEASURES}
    return count_distinct_where(attempts, keys, "attempt_key", conditions)


def _find_colliding_keys(
    attempts: DataFrame, hot_ids: Sequence[str | None]
) -> DataFrame:
    """Find attempt keys that start with a hot id but belong to a longer or shorter tracking id.

    The hot id may produce the same key, in which case the two attempts count once in any city
    that they share.
    """
    key = col("attempt_key")
    non_null_ids = [value for value in hot_ids if value is not None]
    may_collide = any_of(
        substring(key, 1, length).isin(non_null_ids)
        & (F.length("tracking_id") != length)
        for length in sorted(set(map(len, non_null_ids)))
    )
    return materialize(
        attempts.filter(may_collide & key.isNotNull()).select(key).distinct()
    )
