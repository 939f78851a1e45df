"""Incremental maintenance of day-partitioned metrics tables, minimising partition rewrites."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from lanegauge.columns import KEY_COLUMNS, MEASURES
from lanegauge.metrics.changes import apply_latest_updates, get_latest_updates
from lanegauge.metrics.daily import daily_metrics
from lanegauge.metrics.scope import shipment_city_bridge
from lanegauge.operators.compare import count_row_changes
from lanegauge.period import Period
from lanegauge.rules import DEFAULT_RULES, Rules
from lanegauge.sources.scratch import materialize
from lanegauge.sources.tables import Sources
from lanegauge.sources.versioned import DayPartitionedTable

BACKFILL_STEP_DAYS = 92

log = logging.getLogger(__name__)


def backfill(
    sources: Sources,
    table: DayPartitionedTable,
    period: Period,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
    *,
    step_days: int = BACKFILL_STEP_DAYS,
    rebuild: bool = False,
) -> Period:
    """Backfill and return the days in ``period`` that previous runs have not completed.

    Each batch commits its rows with metadata marking its days as complete, including empty days,
    so an interruption loses at most one batch. ``rebuild`` also reprocesses completed days.
    """
    latest_version = table.latest()
    completed = Period.of_spans(
        latest_version.notes.get("finished", []) if latest_version else []
    )
    pending = period if rebuild else period - completed
    batches = pending.split(step_days)
    # Every batch needs the shipment-to-city mapping for the full history, so compute it once.
    bridge_df = shipment_city_bridge(sources.shipments, sources.geo, rules)
    if len(batches) > 1:
        bridge_df = materialize(bridge_df)
    for batch in batches:
        completed |= batch
        metrics_df = daily_metrics(sources, as_of, rules, batch, bridge_df)
        table.replace_days(batch, metrics_df, finished=completed.spans)
        log.info("%s: finished %s", table.root, batch)
    return pending


def initialize_window(
    sources: Sources,
    table: DayPartitionedTable,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Write the full rolling window for ``as_of`` as the initial load for ``advance_window``."""
    table.replace(daily_metrics(sources, as_of, rules))


def advance_window(
    sources: Sources,
    updates: DataFrame,
    table: DayPartitionedTable,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
) -> Period:
    """Advance the stored rolling window to ``as_of`` and return the days that were rewritten.

    ``updates`` must contain all changes since ``sources.shipments`` was extracted, including those
    processed by earlier runs. The window is recomputed once and compared with the stored version.
    Identifying affected days up front would scan more data and miss late-arriving tasks and
    changes to areas or rules. Only changed partitions are written, and expired partitions are
    dropped in the same commit.
    """
    day = col("reporting_date")
    window = Period.rolling_window(as_of)
    latest_updates_df = materialize(get_latest_updates(updates))
    updated_sources = replace(
        sources, shipments=apply_latest_updates(sources.shipments, latest_updates_df)
    )
    metrics_df = materialize(daily_metrics(updated_sources, as_of, rules))
    diff_df = count_row_changes(
        table.read().filter(window.holds(day)), metrics_df, ["reporting_date"]
    )
    changed_days = Period.of_rows(diff_df.filter("changed"), day)
    expired_days = Period.of_days(table.days()) - window
    if changed_days or expired_days:
        table.replace_days(
            changed_days | expired_days, metrics_df.filter(changed_days.holds(day))
        )
    log.info(
        "%s as of %s: rewrote %s, removed %s",
        table.root,
        as_of,
        changed_days,
        expired_days,
    )
    return changed_days


def initialize_history(table: DayPartitionedTable, metrics: DataFrame) -> None:
    """Initialize the long-term history table from cleaned metrics."""
    table.replace(_to_history_rows(metrics, "history"))


def merge_into_history(
    table: DayPartitionedTable, metrics: DataFrame, window: Period
) -> None:
    """Overwrite all partitions in ``window`` with refreshed ``metrics``; others are not read."""
    table.replace_days(window, _to_history_rows(metrics, "refresh"))


def _to_history_rows(metrics: DataFrame, row_source: str) -> DataFrame:
    return metrics.selectExpr(
        "CAST(reporting_date AS int) AS reporting_date",
        *KEY_COLUMNS[1:],
        *(f"coalesce(CAST({name} AS double), 0) AS {name}" for name in MEASURES),
    ).withColumn("row_source", lit(row_source))
