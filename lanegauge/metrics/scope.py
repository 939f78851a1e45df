"""Filter shipments and tasks to the reporting scope and assign their destination cities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from lanegauge.functions.delivery import attempt_key, payment_bucket
from lanegauge.functions.logic import isin_ignore_case, is_not_null_and_not_in
from lanegauge.operators.skew import fan_out_join, find_fan_out_keys
from lanegauge.rules import DEFAULT_RULES, Rules

AREA_ROWS = "area_rows"

TASK_COLUMNS = (
    "tracking_id",
    "tasklist_id",
    "attempt_key",
    "task_date_key",
    "destination_city",
    "seller_type",
    "payment_type",
    "tasklist_type",
    "attempt_type",
    "actioned_flag",
    "attempt_no",
    "undelivered_status",
)


def reporting_cities(geo: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Map each destination area to its reporting city, grouping metro towns under one label."""
    in_metro = col("city").isin(*rules.metro_towns)
    city = when(in_metro, rules.metro_label).otherwise(col("city_combined"))
    return geo.select("geo_key", "pincode", "city", city.alias("destination_city"))


def add_destination_city(
    shipments: DataFrame, geo: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Left join each shipment to every city of its area. Unmatched shipments get a null city.

    Area rows are deduplicated before the join, so duplicates never multiply the shipments.
    ``area_rows`` holds the original number of rows as a weight for row counts.
    """
    grouped_areas = reporting_cities(geo, rules).groupBy("geo_key", "destination_city")
    shipments_with_city = _join_areas(
        shipments, grouped_areas.agg(count("*").alias(AREA_ROWS))
    )
    return shipments_with_city.fillna(1, subset=[AREA_ROWS])


def _join_areas(shipments: DataFrame, areas: DataFrame) -> DataFrame:
    # No broadcast hint: Spark broadcasts the areas when their files are small enough, and
    # otherwise uses a shuffle join and splits skewed partitions.
    return shipments.join(areas, col("dest_geo_key") == col("geo_key"), "left").drop(
        "geo_key"
    )


def filter_reportable_shipments(
    shipments: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Keep shipments from known external sellers and bucket payment types as prepaid or cod."""
    is_external_seller = is_not_null_and_not_in(
        col("seller_type"), rules.excluded_sellers
    )
    payment_type = payment_bucket(col("payment_type"))
    return shipments.filter(is_external_seller).withColumn("payment_type", payment_type)


def shipments_in_scope(
    shipments: DataFrame, geo: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the reportable shipments with their destination city, once per matching area row."""
    areas = reporting_cities(geo, rules).select("geo_key", "destination_city")
    return _join_areas(filter_reportable_shipments(shipments, rules), areas)


def weighted_shipments_in_scope(
    shipments: DataFrame, geo: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return ``shipments_in_scope`` for aggregation, weighted by ``area_rows``, not repeated."""
    return add_destination_city(
        filter_reportable_shipments(shipments, rules), geo, rules
    )


def build_shipment_city_bridge(
    shipments: DataFrame, geo: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the tracking id and city of every shipment, including duplicates.

    No seller or date filter is applied, as a recent task may belong to any historical shipment.
    """
    shipments_with_city = add_destination_city(
        shipments.select("tracking_id", "dest_geo_key"), geo, rules
    )
    return shipments_with_city.select("tracking_id", "destination_city")


def shipment_city_bridge(
    shipments: DataFrame, geo: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the distinct pairs of tracking id and city."""
    return build_shipment_city_bridge(shipments, geo, rules).distinct()


def filter_reportable_tasks(
    tasks: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Keep tasks from known external sellers at reportable facilities and add their attempt key."""
    facility = col("facility_type")
    return tasks.filter(
        is_not_null_and_not_in(col("seller_type"), rules.excluded_task_sellers)
        & facility.isNotNull()
        & ~isin_ignore_case(facility, rules.excluded_facilities)
    ).withColumns(
        {
            "payment_type": payment_bucket(col("payment_type")),
            "attempt_key": attempt_key(),
        }
    )


def add_task_city(tasks: DataFrame, bridge: DataFrame) -> DataFrame:
    """Left join each task to every city of its parcel. Unmatched tasks get a null city.

    A hot id with many tasks and many cities, such as a placeholder, is spread over all partitions.
    """
    return fan_out_join(
        tasks, bridge, "tracking_id", find_fan_out_keys(tasks, bridge, "tracking_id")
    )


def tasks_in_scope(
    tasks: DataFrame, bridge: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the reportable tasks with their destination city."""
    return add_task_city(filter_reportable_tasks(tasks, rules), bridge).select(
        *TASK_COLUMNS
    )
