"""Tests for stage counts and daily metrics, using hand-calculated expected results."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, desc

from lanegauge import Period, Rules
from lanegauge.columns import KEY_COLUMNS, MEASURES
from lanegauge.metrics import scope, stages
from lanegauge.metrics.attempt_counts import count_attempts
from lanegauge.metrics.changes import merge_updates
from lanegauge.metrics.daily import build_complete_daily_metrics, daily_metrics
from lanegauge.sources.tables import read_sources, read_table
from tests.support import collect_plan_metrics, rows, sources, table

AS_OF = date(2024, 2, 10)
BREACHED_SHIPMENT = {
    "promised_ts": datetime(2024, 1, 31, 18),
    "breach_bucket": "late_pickup",
}


def count(spark, stage, shipments, rules=Rules()):
    facts = sources(spark, shipments)
    return stage.count(scope.shipments_in_scope(facts.shipments, facts.geo, rules))


def attempts(spark, tasks, shipments=({},)):
    facts = sources(spark, shipments, tasks)
    return count_attempts(
        facts.tasks, scope.shipment_city_bridge(facts.shipments, facts.geo)
    )


def test_metro_label_requires_exact_city_match(spark):
    geo = [
        {"city": "ALVORIK", "city_combined": None},
        {"city": "alvorik"},
        {"city": None},
    ]
    cities_df = scope.reporting_cities(table(spark, "geo", geo))
    assert rows(cities_df, "city", "destination_city") == [
        (None, "A"),
        ("ALVORIK", "METRO"),
        ("alvorik", "A"),
    ]


def test_excludes_exact_seller_matches_and_always_drops_null_sellers(spark):
    shipments = [{"seller_type": code} for code in ("OWN", "own", "OWN ", None)]
    stage = stages.conversion_stage()
    assert rows(count(spark, stage, shipments), "seller_type") == [("OWN ",), ("own",)]
    assert len(rows(count(spark, stage, shipments, Rules(excluded_sellers=())))) == 3


def test_reverse_shipments_count_toward_volume_but_not_pickups_or_deliveries(spark):
    shipment_types = {"T1": "Forward", "T2": "RVP", "T3": None}
    shipments = [
        {
            "tracking_id": tracking_id,
            "shipment_type": shipment_type,
            "current_status": "DELIVERED",
        }
        for tracking_id, shipment_type in shipment_types.items()
    ]
    assert rows(
        count(spark, stages.conversion_stage(), shipments), "phin", "conv_num"
    ) == [(3, 1)]
    assert rows(count(spark, stages.pickup_stage(), shipments), "fm_created") == [(1,)]


@pytest.mark.parametrize(
    ("row", "expected"),
    [
        ({"rto_date_key": 20240110}, 0),
        ({"rto_date_key": 20240111}, 1),
        ({"rto_date_key": 20240111, "last_undelivery_status": ""}, 0),
        ({"rto_date_key": 20240111, "first_ofd_date_key": 0}, 0),
    ],
)
def test_zero_attempt_return_must_be_after_promised_date(spark, row, expected):
    counts_df = count(
        spark, stages.conversion_stage(), [{"promised_date_key": 20240110, **row}]
    )
    assert rows(counts_df, "zero_attempt_num") == [(expected,)]


def test_duplicate_row_increases_only_breach_denominator(spark):
    counts_df = count(
        spark,
        stages.breach_stage(AS_OF),
        [
            BREACHED_SHIPMENT,
            BREACHED_SHIPMENT,
            {**BREACHED_SHIPMENT, "tracking_id": None},
        ],
    )
    assert rows(counts_df, "reporting_date", "breach_num", "breach_den") == [
        (20240131, 1, 2)
    ]


@pytest.mark.parametrize(
    ("row", "as_of", "expected"),
    [
        ({"first_ofd_date_key": 20240201}, AS_OF, 0),
        ({"first_ofd_date_key": 20240202}, AS_OF, 1),
        ({"first_ofd_date_key": 20240202, "rto_date_key": 20240201}, AS_OF, 1),
        ({"first_ofd_date_key": 20240230, "rto_date_key": 20240201}, AS_OF, 0),
        ({}, date(2024, 2, 1), 0),
        ({}, date(2024, 2, 2), 1),
    ],
)
def test_delay_end_date_coalesces_dispatch_return_and_as_of(
    spark, row, as_of, expected
):
    counts_df = count(spark, stages.breach_stage(as_of), [{**BREACHED_SHIPMENT, **row}])
    assert rows(counts_df, "breach_plus1_num") == [(expected,)]


def test_reschedule_counts_are_case_sensitive_and_ignore_tasklist_type(spark):
    tasks = [
        {"attempt_type": "customer"},
        {
            "tasklist_id": 2,
            "tasklist_type": "Pickupsheet",
            "undelivered_status": "reschedule",
        },
        {"tasklist_id": 3, "facility_type": None},
    ]
    assert rows(attempts(spark, tasks), "total_attempts", "rfr_num", "rfr_deno") == [
        (1, 1, 1)
    ]


def test_attempt_counts_in_each_destination_city_of_shipment(spark):
    counts_df = attempts(spark, [{}], [{}, {}, {"dest_geo_key": 2}])
    assert rows(counts_df, "destination_city", "total_attempts") == [("A", 1), ("B", 1)]


@pytest.mark.parametrize("large", [False, True])
def test_colliding_attempt_keys_count_once_per_city(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    tasks = [{"tasklist_id": tasklist_id} for tasklist_id in range(20, 60)]
    tasks += [
        {"tracking_id": "T12", "tasklist_id": 3, "actioned_flag": 1},
        {"tasklist_id": None},
    ]
    counts_df = attempts(
        spark, tasks, [{}, {"dest_geo_key": 2}, {"tracking_id": "T12"}]
    )
    columns = ("destination_city", "total_attempts", "total_delivered_attempts")
    assert rows(counts_df, *columns) == [("A", 40, 1), ("B", 40, 0)]


def test_null_city_row_has_only_conversion_counts(spark):
    facts = sources(spark, [{"dest_geo_key": -1, "hub_date_key": 20240120}], [{}])
    assert rows(daily_metrics(facts, AS_OF)) == [
        (20240120, None, "S", "cod", 1, 0, 0, *[None] * 14)
    ]
    complete_df = build_complete_daily_metrics(facts, AS_OF)
    assert rows(complete_df, "fm_created", "dhin", "total_attempts", "breach_den") == [
        (1, 1, 1, 0)
    ]


def test_date_without_receipts_appears_only_in_complete_metrics(spark):
    facts = sources(spark, [{"hub_date_key": 20240122}])
    assert rows(daily_metrics(facts, AS_OF), "reporting_date", "dhin") == [
        (20240120, None)
    ]
    complete_df = build_complete_daily_metrics(facts, AS_OF)
    assert rows(complete_df, "reporting_date", "dhin") == [(20240120, 0), (20240122, 1)]


def test_task_city_lookup_ignores_shipment_date_and_seller_filters(spark):
    old_shipment = {
        "seller_type": "OWN",
        "created_date_key": 20200101,
        "origin_date_key": 20200101,
    }
    facts = sources(spark, [old_shipment, {"tracking_id": "T2"}], [{}])
    actual = rows(daily_metrics(facts, AS_OF), "destination_city", "phin", "fac_deno")
    assert actual == [("A", 1, 1)]


def test_reporting_window_includes_bounds_and_invalid_date_keys_in_range(spark):
    days = [20240110, 20240111, 20240132, 20240209, 20240210]
    facts = sources(spark, [{"origin_date_key": day} for day in days])
    assert rows(daily_metrics(facts, AS_OF), "reporting_date") == [
        (day,) for day in days[1:4]
    ]
    assert rows(daily_metrics(facts, AS_OF, period=Period())) == []


def test_duplicating_fact_tables_changes_only_breach_denominator(spark, odd_dir):
    facts = read_sources(spark, odd_dir)
    duplicated_facts = replace(
        facts,
        shipments=facts.shipments.union(facts.shipments).repartition(5),
        tasks=facts.tasks.union(facts.tasks),
    )
    expected_df = daily_metrics(facts, AS_OF).withColumn(
        "breach_den", col("breach_den") * 2
    )
    assert rows(daily_metrics(duplicated_facts, AS_OF)) == rows(expected_df)


def test_keys_are_unique_and_numerators_never_exceed_denominators(spark, odd_dir):
    metrics = build_complete_daily_metrics(
        read_sources(spark, odd_dir), AS_OF
    ).collect()
    assert len({tuple(row[key] for key in KEY_COLUMNS) for row in metrics}) == len(
        metrics
    )
    assert all(any(row[name] for row in metrics) for name in MEASURES)
    for row in metrics:
        assert row.conv_num <= row.phin and row.zero_attempt_num <= row.phin
        assert row.fm_d0_picked <= row.fm_picked <= row.fm_created
        assert row.first_attempt_delivered <= row.fac_deno <= row.total_attempts
        assert row.rfr_num <= row.rfr_deno and row.d0_ofd <= row.dhin
        assert row.breach_plus1_num <= row.breach_num <= row.breach_den


def test_merge_updates_is_idempotent(spark, odd_dir):
    updates_df = read_table(spark, odd_dir, "shipment_updates")
    merged_df = merge_updates(read_table(spark, odd_dir, "shipments"), updates_df)
    assert rows(
        merge_updates(merged_df, updates_df.orderBy(desc("arrived_at")))
    ) == rows(merged_df)


def test_duplicate_geo_rows_weight_breach_denominator_without_join_fanout(spark):
    geo = [{}] * 500 + [{"city_combined": "B"}]
    shipments = [
        {**BREACHED_SHIPMENT, "origin_date_key": 20240131, "dest_geo_key": key}
        for key in (1, -1)
    ]
    facts = sources(spark, shipments, geo=geo)
    weighted_df = scope.weighted_shipments_in_scope(facts.shipments, facts.geo)
    assert rows(weighted_df, "destination_city", "area_rows") == [
        (None, 1),
        ("A", 500),
        ("B", 1),
    ]
    stage = stages.breach_stage(AS_OF)
    unweighted_df = scope.shipments_in_scope(facts.shipments, facts.geo)
    assert rows(stage.count(weighted_df)) == rows(stage.count(unweighted_df))
    actual = rows(
        daily_metrics(facts, AS_OF), "destination_city", "breach_num", "breach_den"
    )
    assert actual == [(None, None, None), ("A", 1, 500), ("B", 1, 1)]


def test_merge_updates_does_not_shuffle_shipments(spark, as_if_large):
    shipments = [{"tracking_id": None}, *({"tracking_id": f"T{i}"} for i in range(200))]
    updates = [
        {"current_status": "delivered"},
        {"tracking_id": "T2", "change_type": "delete"},
    ]
    updates_df = table(spark, "shipment_updates", updates)
    merged_df = merge_updates(table(spark, "shipments", shipments), updates_df)
    assert rows(merged_df.groupBy("current_status").count()) == [
        ("delivered", 1),
        ("in_transit", 199),
    ]
    shuffle_metrics = collect_plan_metrics(
        merged_df, "Exchange", "shuffleRecordsWritten"
    )
    assert sum(records_written for _, records_written in shuffle_metrics) <= len(
        updates
    )
