"""Parcel-level predictions using only features available before the outcome."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    lit,
    lower,
    struct,
    weekday,
    when,
)

from lanegauge.functions import delivery
from lanegauge.functions.dates import key_date
from lanegauge.metrics import scope
from lanegauge.models.training import fit_classifier, fit_quantile, probability
from lanegauge.operators.compare import drop_conflicting_keys
from lanegauge.operators.skew import find_hot_keys, salted_join
from lanegauge.rules import DEFAULT_RULES, Rules
from lanegauge.sources.scratch import materialize
from lanegauge.sources.tables import Sources

MAX_JOURNEY_DAYS = 60

_BASE_FEATURES = ("seller_type", "destination_city", "payment_type", "weekday")


@dataclass(frozen=True)
class Predictor:
    """A prediction task, defined by its features, label and output column."""

    keys: Sequence[str]
    features: Sequence[str]
    label: str
    answer: str
    fit: Callable[[DataFrame, Sequence[str], str], PipelineModel] = fit_classifier
    read_answer: Callable[[], Column] = probability

    def train(self, examples: DataFrame, path: str) -> None:
        """Fit the model on the labelled examples and save it to ``path``, which must not exist."""
        self.fit(examples, self.features, self.label).save(path)

    def score(self, examples: DataFrame, path: str) -> DataFrame:
        """Return each example's keys, label (if known) and prediction from the model at ``path``."""
        scored = PipelineModel.load(path).transform(examples)
        return scored.select(
            *self.keys, self.label, self.read_answer().alias(self.answer)
        )

    def train_and_score(
        self, examples: DataFrame, split_date: date, path: str
    ) -> DataFrame:
        """Train on examples before ``split_date`` and score those on or after it."""
        examples = materialize(examples)
        is_train = col("day") < lit(split_date)
        self.train(examples.filter(is_train), path)
        return self.score(examples.filter(~is_train), path)


BREACH_RISK = Predictor(
    keys=["tracking_id"],
    features=[*_BASE_FEATURES, "kind", "promised_days"],
    label="breached",
    answer="risk",
)
RETURN_RISK = replace(BREACH_RISK, label="went_back")
PROMISE_DAYS = Predictor(
    keys=["tracking_id"],
    features=[*_BASE_FEATURES, "kind"],
    label="actual_days",
    answer="promise_days",
    fit=partial(fit_quantile, quantile=0.9),
    read_answer=partial(col, "prediction"),
)
FIRST_ATTEMPT = Predictor(
    keys=["tracking_id", "tasklist_id"],
    features=[*_BASE_FEATURES, "age_days", "days_past_promise"],
    label="delivered",
    answer="chance",
)


def _promised_day() -> Column:
    return coalesce(col("promised_ts").cast("date"), key_date(col("promised_date_key")))


def _clamp(days: Column, low: int, high: int) -> Column:
    """Clamp to ``[low, high]`` so outliers share the boundary categories, preserving nulls."""
    return when(days < low, low).when(days > high, high).otherwise(days)


def parcel_cases(
    shipments: DataFrame, geo: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build one example per parcel, dated by creation, with labels for the three parcel models.

    Parcels with conflicting rows or no valid creation date are dropped. Labels are null until the
    outcome is known.
    """
    shipments_with_id = shipments.filter(col("tracking_id").isNotNull())
    in_scope = scope.weighted_shipments_in_scope(shipments_with_id, geo, rules)
    parcels = drop_conflicting_keys(in_scope, ["tracking_id"]).withColumn(
        "day", key_date(col("created_date_key"))
    )
    is_due = col("breach_bucket") != rules.not_due_bucket
    is_returned = col("rto_date_key").isNotNull()
    return_label = when(is_returned, True).when(delivery.is_delivered(rules), False)
    actual_days = datediff(key_date(col("first_ofd_date_key")), "day")
    return parcels.filter(col("day").isNotNull()).select(
        "tracking_id",
        "day",
        "seller_type",
        "destination_city",
        "payment_type",
        weekday("day").alias("weekday"),
        lower("shipment_type").alias("kind"),
        _clamp(datediff(_promised_day(), "day"), 0, 14).alias("promised_days"),
        when(is_due, delivery.is_breached(rules)).alias("breached"),
        return_label.alias("went_back"),
        when(actual_days.between(0, MAX_JOURNEY_DAYS), actual_days).alias(
            "actual_days"
        ),
    )


def first_attempt_cases(sources: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build one example per first delivery attempt, dated by the attempt.

    Attempts with conflicting task rows, or whose parcel maps to multiple cities, are dropped.
    """
    keys = ["tracking_id", "tasklist_id"]
    attempts = (
        scope.filter_reportable_tasks(sources.tasks, rules)
        .select(*(name for name in scope.TASK_COLUMNS if name != "destination_city"))
        .withColumn("day", key_date(col("task_date_key")))
        .filter(delivery.is_customer_run() & delivery.is_first_attempt())
        .filter(col("attempt_key").isNotNull() & col("day").isNotNull())
    )
    city = struct("destination_city")
    parcels = (
        scope.add_destination_city(sources.shipments, sources.geo, rules)
        .groupBy("tracking_id")
        .agg(
            F.min(city)["destination_city"].alias("destination_city"),
            (F.min(city) != F.max(city)).alias("several_cities"),
            F.min(key_date(col("created_date_key"))).alias("created"),
            F.min(_promised_day()).alias("promised"),
        )
    )
    hot_keys = find_hot_keys(sources.tasks, "tracking_id")
    examples = salted_join(
        drop_conflicting_keys(attempts, keys), parcels, "tracking_id", "left", hot_keys
    )
    return examples.filter("several_cities IS NOT TRUE").select(
        *keys,
        "day",
        "seller_type",
        "destination_city",
        "payment_type",
        weekday("day").alias("weekday"),
        _clamp(datediff("day", "created"), 0, 14).alias("age_days"),
        _clamp(datediff("day", "promised"), 0, 3).alias("days_past_promise"),
        delivery.is_actioned().eqNullSafe(True).alias("delivered"),
    )
