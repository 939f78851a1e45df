"""Metric definitions for the five shipment stages, each with its own reporting date.

Every stage is grouped by its date, destination city, seller and payment type. Rows with null or
invalid dates or null cities are retained as separate groups.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from lanegauge.columns import KEY_COLUMNS, MEASURES
from lanegauge.functions import delivery
from lanegauge.functions.dates import date_key
from lanegauge.metrics.scope import AREA_ROWS
from lanegauge.operators.distinct_counts import count_distinct_where
from lanegauge.rules import DEFAULT_RULES, Rules


@dataclass(frozen=True)
class Stage:
    """Metric definitions for one stage, shared by the batch and streaming jobs."""

    name: str
    day: Column
    distinct_counts: Mapping[str, Column]
    row_counts: Mapping[str, Column] = field(default_factory=dict)
    applies: Column = field(default_factory=lambda: lit(True))
    identity: str = "tracking_id"

    @property
    def tests(self) -> dict[str, Column]:
        """The row predicate for each measure, keyed by measure name."""
        return {**self.distinct_counts, **self.row_counts}

    @property
    def measures(self) -> list[str]:
        """The stage's measure names, in metric column order."""
        return [name for name in MEASURES if name in self.tests]

    def dated(self, df: DataFrame) -> DataFrame:
        """Filter to the stage's rows and add its date as ``reporting_date``."""
        return df.filter(self.applies).withColumn("reporting_date", self.day)

    def count(self, df: DataFrame, keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
        """Aggregate the stage's measures over in-scope shipments or tasks."""
        counts = count_distinct_where(
            self.dated(df),
            keys,
            self.identity,
            self.distinct_counts,
            row_counts=self.row_counts,
            weight=AREA_ROWS if AREA_ROWS in df.columns else None,
        )
        return counts.select(*keys, *self.measures)


def conversion_stage(rules: Rules = DEFAULT_RULES) -> Stage:
    """Define counts of parcels received at origin, delivered, and returned without an attempt.

    Reverse shipments count toward volume, although only forward shipments can be delivered.
    """
    return Stage(
        "conversion",
        day=col("origin_date_key"),
        distinct_counts={
            "phin": lit(True),
            "conv_num": delivery.is_forward(rules) & delivery.is_delivered(rules),
            "zero_attempt_num": delivery.is_zero_attempt_return(),
        },
    )


def pickup_stage(rules: Rules = DEFAULT_RULES) -> Stage:
    """Define counts of parcels created, picked up, and picked up on the day of creation."""
    created_date = col("created_date_key")
    pickup_date = col("origin_date_key")
    return Stage(
        "pickup",
        day=created_date,
        applies=delivery.is_not_reverse(rules),
        distinct_counts={
            "fm_created": lit(True),
            "fm_picked": pickup_date.isNotNull(),
            "fm_d0_picked": pickup_date == created_date,
        },
    )


def hub_stage() -> Stage:
    """Define counts of parcels received at the delivery hub and out for delivery the same day."""
    received_date = col("hub_date_key")
    return Stage(
        "hub",
        day=received_date,
        distinct_counts={
            "dhin": received_date.isNotNull(),
            "d0_ofd": received_date == col("first_ofd_date_key"),
        },
    )


def breach_stage(as_of: date, rules: Rules = DEFAULT_RULES) -> Stage:
    """Define counts of delivery promises due, breached, and breached by more than a day.

    The denominator counts rows and the numerators distinct parcels, so duplicates lower the rate.
    """
    is_breached = delivery.is_breached(rules)
    return Stage(
        "breach",
        day=date_key(col("promised_ts")),
        distinct_counts={
            "breach_num": is_breached,
            "breach_plus1_num": is_breached & (delivery.days_late(as_of) > 1),
        },
        row_counts={"breach_den": lit(True)},
    )


def attempt_stage(rules: Rules = DEFAULT_RULES) -> Stage:
    """Define counts of delivery attempts, first attempts, successes and reschedule requests.

    Unlike the others, the two reschedule counts are case-sensitive and include all task list types.
    """
    is_customer_run = delivery.is_customer_run()
    is_first_attempt = delivery.is_first_attempt()
    is_actioned = delivery.is_actioned()
    is_customer_attempt = col("attempt_type") == "Customer"
    return Stage(
        "attempt",
        day=col("task_date_key"),
        identity="attempt_key",
        distinct_counts={
            "first_attempt_delivered": is_customer_run & is_first_attempt & is_actioned,
            "fac_deno": is_customer_run & is_first_attempt,
            "total_delivered_attempts": is_customer_run & is_actioned,
            "total_attempts": is_customer_run,
            "rfr_num": is_customer_attempt
            & (col("undelivered_status") == rules.reschedule_status),
            "rfr_deno": is_customer_attempt,
        },
    )
