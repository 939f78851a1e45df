"""Shared business definitions for shipment, task and change feed records.

All jobs use these expressions so that breaches and attempts are defined consistently across the
daily metrics, audits, streams and models.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, datediff, lit, when

from lanegauge.functions.dates import key_date
from lanegauge.functions.logic import isin_ignore_case, is_not_null_and_not_in
from lanegauge.rules import Rules


def payment_bucket(payment_type: Column) -> Column:
    """Classify a payment type as ``prepaid`` (case-insensitive) or else ``cod``, including nulls."""
    return when(isin_ignore_case(payment_type, ["prepaid"]), "prepaid").otherwise("cod")


def is_forward(rules: Rules) -> Column:
    """Check whether the shipment is a forward (seller-to-customer) shipment."""
    return isin_ignore_case(col("shipment_type"), rules.forward_types)


def is_not_reverse(rules: Rules) -> Column:
    """Check whether the shipment type is non-null and not a reverse pickup from the customer."""
    shipment_type = col("shipment_type")
    return shipment_type.isNotNull() & ~isin_ignore_case(
        shipment_type, rules.reverse_types
    )


def is_delivered(rules: Rules) -> Column:
    """Check whether the current status is a delivered status."""
    return isin_ignore_case(col("current_status"), rules.delivered_statuses)


def is_zero_attempt_return() -> Column:
    """Check whether the parcel was returned after the promised date with no recorded attempt."""
    return (
        col("first_ofd_date_key").isNull()
        & col("first_undelivery_status").isNull()
        & col("last_undelivery_status").isNull()
        & (col("promised_date_key") < col("rto_date_key"))
    )


def is_breached(rules: Rules) -> Column:
    """Check whether the warehouse's breach bucket is set and is neither on-time nor not-yet-due."""
    return is_not_null_and_not_in(
        col("breach_bucket"), (rules.not_due_bucket, *rules.on_time_buckets)
    )


def settlement_date() -> Column:
    """Return the date the parcel stopped ageing: first dispatch, else return, or null if open."""
    return coalesce(key_date(col("first_ofd_date_key")), key_date(col("rto_date_key")))


def days_late(as_of: date) -> Column:
    """Return calendar days past the promised date, measured to ``as_of`` for open parcels."""
    return datediff(
        coalesce(settlement_date(), lit(as_of)), col("promised_ts").cast("date")
    )


def attempt_key() -> Column:
    """Concatenate the tracking ID and task list ID, returning null if either is null.

    There is no separator, so ``T1`` on list 23 and ``T12`` on list 3 are counted as one attempt.
    ``lanegauge.audits.source_rows.attempt_key_collisions`` reports these collisions.
    """
    return concat(col("tracking_id"), col("tasklist_id").cast("string"))


def is_customer_attempt() -> Column:
    """Check whether the task is a customer attempt, regardless of task list type."""
    return isin_ignore_case(col("attempt_type"), ["customer"])


def is_customer_run() -> Column:
    """Check whether the task is a customer attempt on a delivery run sheet."""
    return isin_ignore_case(col("tasklist_type"), ["runsheet"]) & is_customer_attempt()


def is_actioned() -> Column:
    """Check whether the task was completed (for a delivery, the parcel was handed over)."""
    return col("actioned_flag") == 1


def is_first_attempt() -> Column:
    """Check whether the task's recorded attempt number is 1."""
    return col("attempt_no") == 1


def is_delete() -> Column:
    """Check whether a change event is a delete. Null-safe: any other change type is an upsert."""
    return col("change_type").eqNullSafe("delete")
