"""Drill through from a published metric to the underlying parcels and attempts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, greatest, isnotnull, lit

from lanegauge.columns import CONVERSION_MEASURES, KEY_COLUMNS, MEASURES
from lanegauge.metrics import scope
from lanegauge.metrics.attempt_counts import flag_attempts
from lanegauge.metrics.daily import build_shipment_events, get_shipment_stages
from lanegauge.operators.compare import null_safe_join
from lanegauge.period import Period
from lanegauge.rules import DEFAULT_RULES, Rules
from lanegauge.sources.scratch import materialize
from lanegauge.sources.tables import Sources


def build_drillthrough_items(
    sources: Sources, as_of: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per daily metrics key and contributing item, with the item's contributions.

    An item is a ``parcel``, identified by tracking id, or an ``attempt``, identified by attempt
    key. It contributes 0 or 1 to each measure except ``breach_den``, which counts every row of a
    parcel. Summing by the four key columns reproduces the published metrics.
    """
    period = Period.rolling_window(as_of)
    events = build_shipment_events(
        sources, get_shipment_stages(as_of, rules), period, rules
    )
    attempts = scope.add_task_city(
        flag_attempts(sources.tasks.filter(period.holds(col("task_date_key"))), rules),
        scope.shipment_city_bridge(sources.shipments, sources.geo, rules),
    )
    flagged_items = _to_item_rows(events, "parcel", "tracking_id").unionByName(
        _to_item_rows(attempts, "attempt", "attempt_key"), allowMissingColumns=True
    )
    items = flagged_items.groupBy(*KEY_COLUMNS, "item_type", "item_id").agg(
        *map(_measure_contribution, MEASURES)
    )
    # Materialise the keys so Spark can broadcast them if small, or else split a skewed partition.
    published_keys = materialize(events.filter("phin").select(*KEY_COLUMNS).distinct())
    return null_safe_join(
        items.filter(greatest(*MEASURES) > 0), published_keys, KEY_COLUMNS, "left_semi"
    )


def _to_item_rows(df: DataFrame, item_type: str, id_column: str) -> DataFrame:
    items = df.withColumns({"item_type": lit(item_type), "item_id": col(id_column)})
    return items.filter(isnotnull("item_id"))


def _measure_contribution(name: str) -> Column:
    condition = (
        name
        if name in CONVERSION_MEASURES
        else f"{name} AND destination_city IS NOT NULL"
    )
    if name == "breach_den":
        return expr(f"sum(if({condition}, {scope.AREA_ROWS}, 0)) AS {name}")
    return expr(f"max(if({condition}, 1L, 0L)) AS {name}")
