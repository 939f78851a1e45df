"""Daily metrics for all five stages, with one row per date, city, seller and payment type.

Each stage uses its own event date (created, received, at the hub, attempted, promised), so a row
describes one day's activity rather than a single cohort of parcels.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, lit, posexplode, when

from lanegauge.columns import CONVERSION_MEASURES, KEY_COLUMNS, MEASURES
from lanegauge.functions.logic import any_of
from lanegauge.metrics import scope, stages
from lanegauge.metrics.attempt_counts import count_attempts
from lanegauge.operators.distinct_counts import count_distinct_where
from lanegauge.period import Period
from lanegauge.rules import DEFAULT_RULES, Rules
from lanegauge.sources.scratch import materialize
from lanegauge.sources.tables import Sources

# The only measure that depends on the as-of date, because open parcels grow more overdue each day.
_AGEING_MEASURE = "breach_plus1_num"


@dataclass(frozen=True)
class DailyCounts:
    """Materialised counts for ``period`` that do not depend on the as-of date."""

    sources: Sources
    rules: Rules
    period: Period
    counts: DataFrame

    def aged_to(self, as_of: date, period: Period) -> DataFrame:
        """Return the counts for ``period``, recomputing only the ageing measure for ``as_of``."""
        if missing := period - self.period:
            raise ValueError(f"the days {missing} have not been counted")
        stage = stages.breach_stage(as_of, self.rules)
        overdue = self.sources.shipments.filter(
            _promised_date_prefilter(period) & stage.tests[_AGEING_MEASURE]
        )
        overdue_counts = stage.count(
            scope.weighted_shipments_in_scope(overdue, self.sources.geo, self.rules)
        )
        return (
            self.counts.filter(period.holds(col("reporting_date")))
            .join(
                overdue_counts.select(*KEY_COLUMNS, _AGEING_MEASURE),
                list(KEY_COLUMNS),
                "left",
            )
            .withColumn(
                _AGEING_MEASURE,
                expr(f"if(breach_den IS NULL, NULL, nvl({_AGEING_MEASURE}, 0))"),
            )
        )


def compute_daily_counts(
    sources: Sources, as_of_dates: Sequence[date], rules: Rules = DEFAULT_RULES
) -> DailyCounts:
    """Precompute counts for the rolling windows of ``as_of_dates``, counting shared days once."""
    period = Period.of_spans(
        span for as_of in as_of_dates for span in Period.rolling_window(as_of).spans
    )
    counts = stage_counts(sources, max(as_of_dates), rules, period).dropna(
        subset="phin"
    )
    return DailyCounts(
        sources, rules, period, materialize(counts.drop(_AGEING_MEASURE))
    )


def daily_metrics(
    sources: Sources,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
    period: Period | None = None,
    bridge: DataFrame | None = None,
    counted: DailyCounts | None = None,
) -> DataFrame:
    """Build the published metrics for ``period``, by default the 30 days before ``as_of``.

    A key has a row only if parcels were received at origin for it. A stage with no data for that
    key has null counts, not 0, and a row with a null city has only its conversion counts. Use
    ``build_complete_daily_metrics`` to keep the omitted rows and counts.

    When building several periods, pass a materialised shipment-city ``bridge`` or, if the periods
    overlap, pass the result of ``compute_daily_counts`` for all of them as ``counted``.
    """
    period = Period.rolling_window(as_of) if period is None else period
    if counted is None:
        counts = stage_counts(sources, as_of, rules, period, bridge)
    elif (counted.sources, counted.rules) != (sources, rules):
        raise ValueError("the days were counted from other sources or by other rules")
    else:
        counts = counted.aged_to(as_of, period)
    return counts.filter(col("phin").isNotNull()).selectExpr(
        *KEY_COLUMNS,
        *(
            (
                name
                if name in CONVERSION_MEASURES
                else f"CASE WHEN destination_city IS NOT NULL THEN {name} END AS {name}"
            )
            for name in MEASURES
        ),
    )


def build_complete_daily_metrics(
    sources: Sources,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
    period: Period | None = None,
) -> DataFrame:
    """Build daily metrics for every key present in any stage, filling null counts with 0."""
    return stage_counts(sources, as_of, rules, period).fillna(0, subset=MEASURES)


def stage_counts(
    sources: Sources,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
    period: Period | None = None,
    bridge: DataFrame | None = None,
) -> DataFrame:
    """Compute all stage counts per key in the period, with nulls where a stage has no data."""
    period = Period.rolling_window(as_of) if period is None else period
    if bridge is None:
        bridge = scope.build_shipment_city_bridge(sources.shipments, sources.geo, rules)
    tasks = sources.tasks.filter(period.holds(col("task_date_key")))
    shipment_stages = get_shipment_stages(as_of, rules)
    shipment_counts = _aggregate_stage_counts(
        build_shipment_events(sources, shipment_stages, period, rules), shipment_stages
    )
    attempt_counts = count_attempts(tasks, bridge, rules)
    return (
        shipment_counts.unionByName(attempt_counts, allowMissingColumns=True)
        .groupBy(*KEY_COLUMNS)
        .agg(*(expr(f"max({name}) AS {name}") for name in MEASURES))
    )


def get_shipment_stages(as_of: date, rules: Rules) -> list[stages.Stage]:
    """Return the four stages that are computed from the shipment fact table."""
    return [
        stages.conversion_stage(rules),
        stages.pickup_stage(rules),
        stages.hub_stage(),
        stages.breach_stage(as_of, rules),
    ]


def build_shipment_events(
    sources: Sources, counted: Sequence[stages.Stage], period: Period, rules: Rules
) -> DataFrame:
    """Return one row per shipment, city and ``stage`` that the shipment reached in the period.

    ``counted`` is the result of ``get_shipment_stages``. Each measure is a boolean column that is
    true if the event contributes to it. The stages with integer date keys share one scan, where
    predicate pushdown skips older files and row groups. Spark cannot push down ``TIMESTAMP_NTZ``
    filters, so the breach stage uses a separate scan of the few columns it needs.
    """

    def explode_events(
        shipments: DataFrame, stage_subset: Sequence[stages.Stage]
    ) -> DataFrame:
        conditions = {
            name: condition
            for stage in stage_subset
            for name, condition in stage.tests.items()
        }
        event_dates = array(*(when(stage.applies, stage.day) for stage in stage_subset))
        stage_offset = [stage.name for stage in counted].index(stage_subset[0].name)
        return (
            scope.weighted_shipments_in_scope(shipments, sources.geo, rules)
            .withColumns({**conditions, "days": event_dates})
            .select("*", posexplode("days").alias("place", "reporting_date"))
            .filter(period.holds(col("reporting_date")))
            .selectExpr(
                *KEY_COLUMNS,
                "tracking_id",
                scope.AREA_ROWS,
                f"place + {stage_offset} AS stage",
                *(
                    f"place = {index} AND {name} AS {name}"
                    for index, stage in enumerate(stage_subset)
                    for name in stage.tests
                ),
            )
        )

    *date_key_stages, breach_stage = counted
    recent_shipments = sources.shipments.filter(
        any_of(period.holds(stage.day) for stage in date_key_stages)
    )
    due_shipments = sources.shipments.filter(_promised_date_prefilter(period))
    return explode_events(recent_shipments, date_key_stages).unionByName(
        explode_events(due_shipments, [breach_stage]), allowMissingColumns=True
    )


def _promised_date_prefilter(period: Period) -> Column:
    """Build a coarse range filter on ``promised_ts`` to drop older history before any join."""
    if not period:
        return lit(False)
    start_date, end_date = period.enclosing_dates()
    return expr(
        f"promised_ts BETWEEN TIMESTAMP_NTZ '{start_date}' AND TIMESTAMP_NTZ '{end_date} 23:59:59.999999'"
    )


def _aggregate_stage_counts(
    events: DataFrame, counted: Sequence[stages.Stage]
) -> DataFrame:
    """Aggregate all shipment stages with one large shuffle and no joins between stages."""
    counts = count_distinct_where(
        events,
        KEY_COLUMNS,
        "tracking_id",
        {name: col(name) for stage in counted for name in stage.distinct_counts},
        row_counts={name: col(name) for stage in counted for name in stage.row_counts},
        occurs={
            stage.name: col("stage") == index for index, stage in enumerate(counted)
        },
        weight=scope.AREA_ROWS,
    )
    return counts.selectExpr(
        *KEY_COLUMNS,
        *(
            f"CASE WHEN {stage.name} THEN {name} END AS {name}"
            for stage in counted
            for name in stage.measures
        ),
    )
