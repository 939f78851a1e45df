"""Data quality checks for the source tables. Seller exclusions do not apply to these checks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bit_or,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    left,
    length,
    lit,
    struct,
    when,
)

from lanegauge.functions import delivery
from lanegauge.functions.dates import date_key, is_invalid_key, key_date
from lanegauge.functions.logic import any_of, matching_condition_names
from lanegauge.metrics.scope import reporting_cities, shipment_city_bridge
from lanegauge.operators.once import with_column_no_pushdown
from lanegauge.operators.skew import salted_join
from lanegauge.rules import DEFAULT_RULES, Rules
from lanegauge.sources import folders
from lanegauge.sources.scratch import materialize
from lanegauge.sources.tables import SHIPMENT_COLUMNS, Sources

_MILESTONE_DATE_KEYS = (
    "created_date_key",
    "origin_date_key",
    "hub_date_key",
    "first_ofd_date_key",
)
_DATE_KEYS = (*_MILESTONE_DATE_KEYS, "promised_date_key", "rto_date_key")


def audit_sources(sources: Sources, quarantine_path: str) -> DataFrame:
    """Count and quarantine the rows that fail each of nine data quality checks.

    Failing rows are written to ``<quarantine_path>/shipments`` and ``<quarantine_path>/tasks``,
    with the check names in ``failed_checks``.
    """
    shipments = _audit_table(
        "shipments",
        sources.shipments,
        *_build_shipment_checks(sources),
        quarantine_path,
    )
    tasks = _audit_table(
        "tasks", sources.tasks, *_build_task_checks(sources), quarantine_path
    )
    return shipments.unionByName(tasks)


def _build_shipment_checks(sources: Sources) -> tuple[DataFrame, Mapping[str, Column]]:
    geo_keys = sources.geo.selectExpr("geo_key", "geo_key AS dest_geo_key").distinct()
    with_geo = salted_join(sources.shipments, geo_keys, "dest_geo_key", "left")
    prepared = with_geo.withColumns(
        {f"{key}_day": key_date(col(key)) for key in _DATE_KEYS}
    )
    milestones = [col(f"{key}_day") for key in _MILESTONE_DATE_KEYS]
    return prepared, {
        "null_id": col("tracking_id").isNull(),
        "null_seller": col("seller_type").isNull(),
        "unknown_geo": col("geo_key").isNull(),
        "invalid_date": any_of(
            col(key).isNotNull() & col(f"{key}_day").isNull() for key in _DATE_KEYS
        ),
        "out_of_order": any_of(
            later < earlier
            for i, later in enumerate(milestones)
            for earlier in milestones[:i]
        ),
        "promise_mismatch": col("promised_date_key") != date_key(col("promised_ts")),
    }


def _build_task_checks(sources: Sources) -> tuple[DataFrame, Mapping[str, Column]]:
    # Anti-join the fact tables on ids alone, so full task rows only join to the few orphan ids.
    shipment_ids = sources.shipments.select("tracking_id").distinct()
    task_tracking_ids = sources.tasks.select("tracking_id").dropna().distinct()
    orphan_ids = materialize(
        task_tracking_ids.join(shipment_ids, "tracking_id", "left_anti")
    )
    orphan_flags = orphan_ids.withColumn("unknown", lit(True))
    return salted_join(sources.tasks, orphan_flags, "tracking_id", "left"), {
        "null_attempt_key": col("tracking_id").isNull() | col("tasklist_id").isNull(),
        "unknown_shipment": col("unknown").isNotNull(),
        "invalid_date": is_invalid_key(col("task_date_key")),
    }


def _audit_table(
    name: str,
    table: DataFrame,
    prepared: DataFrame,
    checks: Mapping[str, Column],
    quarantine_path: str,
) -> DataFrame:
    """Quarantine failing rows, then count from the written output so the checks run only once."""
    path = folders.join(quarantine_path, name)
    results = struct(*(condition.alias(check) for check, condition in checks.items()))
    failure_flags = {check: col("results")[check] for check in checks}
    failed_rows = (
        with_column_no_pushdown(prepared, "results", results)
        .filter(any_of(failure_flags.values()))
        .select(
            *table.columns,
            matching_condition_names(failure_flags).alias("failed_checks"),
        )
    )
    failed_rows.write.parquet(path)
    quarantined = table.sparkSession.read.schema(failed_rows.schema).parquet(path)
    failure_counts = quarantined.agg(
        *(
            count_if(array_contains("failed_checks", check)).alias(check)
            for check in checks
        )
    )
    return failure_counts.unpivot([], list(checks), "check_name", "failed_rows").select(
        lit(name).alias("table_name"),
        "*",
        table.agg(count("*")).scalar().alias("total_rows"),
    )


def repeated_shipments(
    shipments: DataFrame, geo: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find duplicate tracking ids, which lower breach rates or assign a parcel to two cities."""
    duplicate_ids = materialize(
        shipments.filter(col("tracking_id").isNotNull())
        .groupBy("tracking_id")
        .agg(count("*").alias("row_count"))
        .filter(col("row_count") > 1)
    )
    # Limit the full-row comparison to the few duplicated ids.
    duplicates = salted_join(
        shipments.select(*SHIPMENT_COLUMNS), duplicate_ids, "tracking_id", "inner"
    )
    versions = materialize(duplicates.distinct())
    cities = shipment_city_bridge(versions, geo, rules).select("tracking_id")
    duplicate_type = (
        when(col("versions") == 1, "exact_copy")
        .when(col("cities") > 1, "several_cities")
        .otherwise("conflicting")
    )
    # After the union, row_count is set on version rows and null on city rows.
    return (
        versions.select("tracking_id", "row_count")
        .unionByName(cities, allowMissingColumns=True)
        .groupBy("tracking_id")
        .agg(
            F.max("row_count").alias("row_count"),
            count("row_count").alias("versions"),
            count_if(col("row_count").isNull()).alias("cities"),
        )
        .withColumn("kind", duplicate_type)
    )


def audit_geo_coverage(
    shipments: DataFrame, geo: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find destination keys that map to no city or cause join fan-out, with shipment counts."""
    geo_stats = (
        reporting_cities(geo, rules)
        .groupBy(col("geo_key").alias("dest_geo_key"))
        .agg(
            count("*").alias("geo_rows"),
            count_distinct(struct("destination_city")).alias("cities"),
            count("destination_city").alias("named_rows"),
        )
    )
    problem = (
        when(col("dest_geo_key").isNull(), "null_key")
        .when(col("geo_rows").isNull(), "unmatched")
        .when(col("cities") > 1, "ambiguous")
        .when(col("named_rows") == 0, "no_city")
        .when(col("geo_rows") > 1, "repeated")
    )
    return (
        salted_join(
            shipments.select("tracking_id", "dest_geo_key"),
            geo_stats,
            "dest_geo_key",
            "left",
        )
        .withColumn("problem", problem)
        .filter(col("problem").isNotNull())
        .groupBy(
            "dest_geo_key", "problem", coalesce("geo_rows", lit(0)).alias("geo_rows")
        )
        .agg(
            count("*").alias("shipment_rows"),
            count_distinct("tracking_id").alias("parcels"),
        )
    )


def attempt_key_collisions(tasks: DataFrame) -> DataFrame:
    """Find attempt keys shared by distinct ``(tracking_id, tasklist_id)`` pairs.

    Colliding pairs differ only in where the concatenated key is split, so the length of
    ``tasklist_id`` distinguishes them and a single aggregation over integers is enough. The
    shortest tracking id also sorts first.
    """
    tasklist_id_length = length(col("tasklist_id").cast("string"))

    def strip_suffix(length_col: str) -> Column:
        return left("attempt_key", length("attempt_key") - col(length_col))

    return (
        tasks.filter(col("tracking_id").isNotNull() & col("tasklist_id").isNotNull())
        .select(
            delivery.attempt_key().alias("attempt_key"),
            tasklist_id_length.alias("digits"),
        )
        .groupBy("attempt_key")
        .agg(
            expr("bigint(bit_count(bit_or(shiftleft(1L, digits)))) AS pairs"),
            count("*").alias("task_rows"),
            F.max("digits").alias("most_digits"),
            F.min("digits").alias("fewest_digits"),
        )
        .filter(col("pairs") > 1)
        .select(
            "attempt_key",
            "pairs",
            "task_rows",
            strip_suffix("most_digits").alias("first_tracking_id"),
            strip_suffix("fewest_digits").alias("last_tracking_id"),
        )
    )


def reconcile_tasks(
    shipments: DataFrame, tasks: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find parcels whose shipment and task rows disagree on existence, delivery, seller or payment.

    Only customer delivery attempts are compared. The fact tables are unioned and aggregated to
    avoid a many-to-many join between a parcel's shipment rows and its tasks.
    """

    def to_common_schema(
        df: DataFrame, is_task: bool, is_delivered: Column
    ) -> DataFrame:
        return df.filter(col("tracking_id").isNotNull()).select(
            "tracking_id",
            "seller_type",
            lit(is_task).alias("is_task"),
            is_delivered.eqNullSafe(True).alias("done"),
            when(delivery.payment_bucket(col("payment_type")) == "prepaid", 1)
            .otherwise(2)
            .alias("payment_bit"),
        )

    combined = to_common_schema(
        shipments, False, delivery.is_delivered(rules)
    ).unionByName(
        to_common_schema(
            tasks.filter(delivery.is_customer_attempt()), True, delivery.is_actioned()
        )
    )
    per_seller = combined.groupBy("tracking_id", "seller_type").agg(
        expr("count_if(NOT is_task) AS shipment_rows"),
        expr("count_if(is_task) AS task_rows"),
        expr("bool_or(done AND NOT is_task) AS delivered"),
        expr("bool_or(done AND is_task) AS handed_over"),
        expr("bit_or(if(is_task, 0, payment_bit)) AS shipment_payments"),
        expr("bit_or(if(is_task, payment_bit, 0)) AS task_payments"),
    )
    per_parcel = per_seller.groupBy("tracking_id").agg(
        expr(
            "bool_or(seller_type IS NOT NULL AND shipment_rows = 0) AS foreign_seller"
        ),
        *(F.sum(name).alias(name) for name in ("shipment_rows", "task_rows")),
        *(bool_or(name).alias(name) for name in ("delivered", "handed_over")),
        *(bit_or(name).alias(name) for name in ("shipment_payments", "task_payments")),
    )
    has_shipment = col("shipment_rows") > 0
    issues = {
        "no_shipment": ~has_shipment,
        "delivered_without_task": expr("delivered AND NOT handed_over"),
        "task_without_delivery": has_shipment & expr("handed_over AND NOT delivered"),
        "seller_differs": has_shipment & col("foreign_seller"),
        "payment_differs": has_shipment
        & expr("task_payments & ~shipment_payments != 0"),
    }
    return per_parcel.filter(any_of(issues.values())).select(
        "tracking_id",
        explode(matching_condition_names(issues)).alias("issue"),
        "shipment_rows",
        "task_rows",
    )
