"""Audits for data lost while building the daily metrics or cleaning them for reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when

from lanegauge.columns import MEASURES, METRIC_COLUMNS
from lanegauge.functions.logic import isin_ignore_case
from lanegauge.functions.text import null_if_missing, parse_number
from lanegauge.metrics.daily import stage_counts
from lanegauge.operators.once import with_column_no_pushdown
from lanegauge.reports.cleaning import matches_date_format, normalize_payment
from lanegauge.rules import DEFAULT_RULES, Rules
from lanegauge.sources.tables import Sources

_STAGE_VOLUME_COLUMNS = {
    "pickup": "fm_created",
    "hub": "dhin",
    "attempt": "total_attempts",
    "breach": "breach_den",
}


def count_scope_exclusions(sources: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count the rows and parcels excluded by the scope rules, per table, reason and seller.

    Each row is counted under the first matching reason. The ``unknown_`` reasons indicate nulls,
    which are dropped along with the excluded codes. The two shipment type reasons only exclude a
    row from the pickup stage.
    """

    def tag_exclusions(
        table: str,
        excluded_sellers: Sequence[str],
        column: str,
        excluded_codes: Sequence[str],
    ) -> DataFrame:
        seller, code = col("seller_type"), col(column)
        reason = (
            when(seller.isNull(), "unknown_seller")
            .when(seller.isin(*excluded_sellers), "excluded_seller")
            .when(code.isNull(), f"unknown_{column}")
            .when(isin_ignore_case(code, excluded_codes), f"excluded_{column}")
        )
        return sources.by_name()[table].select(
            lit(table).alias("table_name"),
            reason.alias("reason"),
            seller,
            "tracking_id",
        )

    shipments = tag_exclusions(
        "shipments", rules.excluded_sellers, "shipment_type", rules.reverse_types
    )
    tasks = tag_exclusions(
        "tasks", rules.excluded_task_sellers, "facility_type", rules.excluded_facilities
    )
    return (
        shipments.unionByName(tasks)
        .filter(col("reason").isNotNull())
        .groupBy("table_name", "reason", "seller_type")
        .agg(
            count("*").alias("row_count"),
            count_distinct("tracking_id").alias("parcels"),
        )
    )


def count_join_losses(
    sources: Sources, as_of: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sum the volume retained in and dropped from the daily metrics, per stage and day.

    Volume is dropped when its city is null or its join key has no matching origin receipts.
    """
    volumes = stage_counts(sources, as_of, rules).unpivot(
        ["reporting_date", "destination_city", "phin"],
        [col(measure).alias(stage) for stage, measure in _STAGE_VOLUME_COLUMNS.items()],
        "stage",
        "volume",
    )
    has_city = col("destination_city").isNotNull()
    has_receipt = col("phin").isNotNull()

    def sum_volume_if(condition: Column) -> Column:
        return F.sum(when(condition, col("volume")).otherwise(0))

    return (
        volumes.filter(col("volume").isNotNull())
        .groupBy("stage", "reporting_date")
        .agg(
            F.sum("volume").alias("total"),
            sum_volume_if(has_city & has_receipt).alias("kept"),
            sum_volume_if(~has_city).alias("lost_no_city"),
            sum_volume_if(has_city & ~has_receipt).alias("lost_no_receipt"),
        )
    )


def audit_cleaning_losses(raw_metrics: DataFrame, quarantine_path: str) -> DataFrame:
    """Count the raw string values that cleaning drops, nulls or coerces to 0, per column and issue.

    Dropped rows are written unchanged to ``quarantine_path`` and counted only under the
    ``reporting_date`` column.
    """
    present_cols = [
        column_name
        for column_name in METRIC_COLUMNS
        if column_name in raw_metrics.columns
    ]
    string_metrics = raw_metrics.select(
        *(col(column_name).cast("string") for column_name in present_cols)
    )
    has_valid_date = matches_date_format(col("reporting_date").cast("string"))
    raw_metrics.filter(~has_valid_date).write.parquet(quarantine_path)

    column_name = col("column_name")
    value = col("cell")
    is_measure = column_name.isin(*MEASURES)
    number = parse_number("cell")
    issue = (
        when(~col("kept"), when(column_name == "reporting_date", "dropped"))
        .when(null_if_missing(value).isNull(), "missing")
        .when(is_measure & number.isNull(), "unparseable")
        .when(is_measure & (number < 0), "negative")
        .when(
            (column_name == "payment_type") & normalize_payment(value).isNull(),
            "unknown",
        )
    )
    # Values repeat heavily, so aggregate first and validate each distinct value once.
    value_counts = (
        string_metrics.withColumn("kept", has_valid_date)
        .unpivot("kept", present_cols, "column_name", "cell")
        .groupBy("kept", "column_name", "cell")
        .count()
    )
    return (
        with_column_no_pushdown(value_counts, "issue", issue)
        .filter(col("issue").isNotNull())
        .groupBy("column_name", "issue")
        .agg(F.sum("count").alias("row_count"))
    )
