"""Query tests on small synthetic datasets with hand-calculated expected results."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from lanegauge.plans.catalog import discover_queries
from tests.support import (
    HEADER,
    TWO_CITIES,
    assert_same_rows,
    format_csv_record,
    rows,
    write_tables,
)

QUERIES = discover_queries()
ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given tables and return the selected columns (all by default)."""

    def run_query(query_name, *columns, **tables):
        data_dir = write_tables(tmp_path, {"geo": TWO_CITIES, **tables})
        return rows(QUERIES[query_name](spark, data_dir), *columns)

    return run_query


def records(column_names, *values):
    return [dict(zip(column_names.split(), row, strict=True)) for row in values]


def make_string_records(column_names, *values):
    return records(
        column_names,
        *([field if field is None else str(field) for field in row] for row in values),
    )


def test_classifies_duplicate_shipments(run):
    input_rows = [
        ("copy", 1, "S"),
        ("moved", 1, "S"),
        ("sold", 1, "OWN"),
        (None, 1, "S"),
    ] * 2
    input_rows += [("moved", 9, "S"), ("sold", 1, None), ("once", 1, "S")]
    assert run(
        "repeated_shipments",
        shipments=records("tracking_id dest_geo_key seller_type", *input_rows),
    ) == [
        ("copy", 2, 1, 1, "exact_copy"),
        ("moved", 3, 2, 2, "several_cities"),
        ("sold", 3, 2, 1, "conflicting"),
    ]


def test_geo_coverage_audit_reports_first_issue_per_key(run):
    geo_rows = [
        (1, "A"),
        (2, "A"),
        (2, None),
        (3, None),
        (3, None),
        (4, "A"),
        (4, "A"),
        (None, "A"),
    ]
    shipment_rows = [("T", key) for key in (1, 2, 3, 4, 4, 5, None)] + [(None, 5)]
    assert run(
        "geo_coverage_audit",
        geo=records("geo_key city_combined", *geo_rows),
        shipments=records("tracking_id dest_geo_key", *shipment_rows),
    ) == [
        (None, "null_key", 0, 1, 1),
        (2, "ambiguous", 2, 1, 1),
        (3, "no_city", 2, 1, 1),
        (4, "repeated", 2, 2, 1),
        (5, "unmatched", 0, 2, 1),
    ]


def test_attempt_key_collisions_require_distinct_id_pairs(run):
    id_pairs = [("T1", 23), ("T1", 23), ("T12", 3), ("T9", 1), ("T9", 1), ("T91", None)]
    actual = run(
        "attempt_key_collisions", tasks=records("tracking_id tasklist_id", *id_pairs)
    )
    assert actual == [("T123", 2, 3, "T1", "T12")]


def test_reconciliation_reports_each_task_shipment_mismatch(run):
    shipments = records(
        "tracking_id current_status",
        ("fine", "Delivered"),
        ("claimed", "delivered"),
        ("odd", "x"),
    )
    tasks = records(
        "tracking_id actioned_flag seller_type payment_type attempt_type",
        ("fine", 1, None, None, "CUSTOMER"),
        ("claimed", 1, "S", "cod", "Hub"),
        ("odd", 1, "s", "Prepaid", "Customer"),
        *[("stray", 1, "S", "cod", "Customer")] * 2,
    )
    assert run("task_shipment_reconciliation", shipments=shipments, tasks=tasks) == [
        ("claimed", "delivered_without_task", 1, 0),
        ("odd", "payment_differs", 1, 1),
        ("odd", "seller_differs", 1, 1),
        ("odd", "task_without_delivery", 1, 1),
        ("stray", "no_shipment", 0, 2),
    ]


def test_loss_audit_reports_volume_dropped_for_missing_city_or_receipt(run):
    shipments = records(
        "tracking_id dest_geo_key origin_date_key hub_date_key",
        ("T1", 1, 20240120, 20240209),
        ("T2", 9, 20240120, 20240210),
        ("T3", 2, None, None),
    )
    assert run(
        "stitch_loss_audit", shipments=shipments, tasks=[{}, {"tracking_id": "T3"}]
    ) == [
        ("attempt", 20240120, 2, 1, 0, 1),
        ("hub", 20240209, 1, 0, 0, 1),
        ("pickup", 20240120, 3, 1, 1, 1),
    ]


def test_restatements_cover_only_overlapping_dates(run):
    column_names = (
        "tracking_id origin_date_key created_date_key dest_geo_key current_status"
    )
    shipment_rows = [("T1", 20240112, None, 1, ""), ("T2", 20240113, None, 1, "")]
    shipment_rows.append(("T3", 20240209, None, 9, ""))
    update_rows = [(1, "T1", 20240112, None, 2, ""), (2, "T2", 20240113, None, 2, "")]
    update_rows.append((3, "T3", 20240209, None, 9, "delivered"))
    assert run(
        "refresh_restatements",
        shipments=records(column_names, *shipment_rows),
        shipment_updates=records(f"update_id {column_names}", *update_rows),
    ) == [
        (20240113, "A", "S", "cod", "phin", 1, 0, "removed"),
        (20240113, "B", "S", "cod", "phin", 0, 1, "added"),
        (20240209, None, "S", "cod", "conv_num", 0, 1, "changed"),
    ]


def test_duplicate_upload_is_appended_and_reported_as_double_counted(run):
    lines = [format_csv_record(phin="4.0", payment_type=" COD")]
    lines.append(format_csv_record(destination_city="B", phin="1"))
    tables = {
        "uploads": [
            {"upload_id": n, "csv_text": "\n".join([HEADER, *lines])} for n in (1, 2)
        ],
        "metric_rows": make_string_records("phin conv_num", (4, 0), (8, 5)),
    }
    assert run("double_counted_keys", **tables) == [
        ("20240105", "A", "S", "COD", 4, 2, 2, 12.0),
        ("20240105", "B", "S", "COD", 2, 2, 1, 1.0),
    ]
    output_columns = ("destination_city", "volume_before", "volume", "conv_pct")
    assert run("append_to_city_overview", *output_columns, **tables) == [
        ("A", 12.0, 20.0, 25.0),
        ("B", None, 2.0, 0.0),
    ]


def test_subtotals_distinguish_null_city_from_all_cities(run):
    metric_rows = make_string_records(
        "destination_city phin conv_num", ("A", 3, 3), (None, 1, 0)
    )
    city_rows = [
        (True, "A", 3.0, 100.0),
        (True, None, 1.0, 0.0),
        (False, None, 4.0, 75.0),
    ]
    output_columns = (
        "by_seller",
        "by_payment",
        "by_city",
        "destination_city",
        "volume",
        "conv_pct",
    )
    assert_same_rows(
        run("metrics_subtotals", *output_columns, metric_rows=metric_rows),
        [
            (by_seller, by_payment, *row)
            for by_seller in (False, True)
            for by_payment in (False, True)
            for row in city_rows
        ],
    )


def test_operational_rates_are_uncapped_ratios_of_sums(run):
    column_names = "fm_created fm_picked fm_d0_picked dhin d0_ofd total_attempts total_delivered_attempts"
    metric_rows = make_string_records(
        f"{column_names} rfr_deno rfr_num", (30, 1, 0, 2, 3, 0, 5, 3, 2)
    )
    metric_rows += make_string_records(
        "fm_created fm_d0_picked breach_den breach_plus1_num", (2, 8, 8, 1)
    )
    actual = run("operational_rates", metric_rows=[*metric_rows, {"seller_type": "NA"}])
    assert actual == [("S", "A", 3.12, 25.0, 150.0, 0.0, 66.67, 12.5)]


def test_week_over_week_compares_only_consecutive_weeks(run):
    daily_rows = [
        (20231231, 4, 1),
        (20240101, 2, 2),
        (20240107, 3, 0),
        (20240115, 1, 1),
    ]
    output_columns = (
        "week_start",
        "volume",
        "conv_pct",
        "previous_conv_pct",
        "volume_growth_pct",
    )
    metric_rows = make_string_records(
        "reporting_date phin conv_num", *daily_rows, (20231399, 9, 9)
    )
    assert run("city_week_over_week", *output_columns, metric_rows=metric_rows) == [
        (date(2023, 12, 25), 4.0, 25.0, None, None),
        (date(2024, 1, 1), 5.0, 40.0, 25.0, 25.0),
        (date(2024, 1, 15), 1.0, 100.0, None, None),
    ]


def test_worst_cities_require_minimum_volume_and_break_ties_by_volume_and_name(run):
    city_rows = [
        ("a", 10, 50),
        ("B", 10, 50),
        ("C", 20, 100),
        ("D", 25, 50),
        ("E", 49, 49),
    ]
    metric_rows = make_string_records(
        "destination_city breach_num breach_den", *city_rows, (None, 6, 101)
    )
    assert run("worst_cities_per_seller", metric_rows=metric_rows) == [
        ("S", 1, "D", 25.0, 50.0, 50.0, 30.0),
        ("S", 2, "C", 20.0, 100.0, 20.0, 30.0),
        ("S", 3, "B", 10.0, 50.0, 20.0, 30.0),
    ]


def test_peer_benchmark_excludes_seller_from_own_baseline(run):
    input_rows = [
        ("P", "A", 10, 6),
        ("Q", "A", 20, 5),
        ("P", "B", 7, 7),
        ("R", "C", 4, 2),
    ]
    metric_rows = make_string_records(
        "seller_type destination_city phin conv_num", *input_rows, ("Q", "C", 2, 0)
    )
    assert_same_rows(
        run("seller_peer_benchmark", metric_rows=metric_rows),
        [
            ("P", 1, 10.0, 6.0, 2.5, 2.4),
            ("Q", 2, 22.0, 5.0, 13.0, 5 / 13),
            ("R", 1, 4, 2, 0, None),
        ],
    )


def test_rate_and_mix_effects(run):
    metric_rows = make_string_records(
        "reporting_date destination_city phin conv_num",
        (20240101, "A", 10, 5),
        (20240114, None, 10, 10),
        (20240115, "A", 30, 21),
        (20240128, None, 10, 10),
        (20240129, "A", 99, 0),
        (20240120, "new", 99, 0),
    )
    assert_same_rows(
        run("conversion_change_drivers", metric_rows=metric_rows),
        [
            ("A", 0.5, 0.75, 0.5, 0.7, 0.125, 0.15),
            (None, 0.5, 0.25, 1.0, 1.0, 0.0, -0.25),
        ],
    )


def test_dimension_members_and_profile_count_cleaned_rows(run):
    input_rows = [(" 20240105", "S", "A"), (20240105, "s", "N/A"), ("END", "X", "Y")]
    metric_rows = make_string_records(
        "reporting_date seller_type destination_city", *input_rows
    )
    assert run("dataset_profile", metric_rows=metric_rows) == [(2, 2, 1)]
    assert run("dimension_members", metric_rows=metric_rows) == [
        ("destination_city", "A", 1),
        ("reporting_date", "20240105", 2),
        ("seller_type", "S", 1),
        ("seller_type", "s", 1),
    ]


def test_funnel_steps_are_counted_independently(run):
    unscanned = {
        "origin_date_key": None,
        "first_ofd_date_key": 1,
        "current_status": "DELIVERED",
    }
    returned = {"tracking_id": "T2", "rto_date_key": 1, "breach_bucket": "late_pickup"}
    excluded = [
        {"tracking_id": "T3", "shipment_type": "rvp"},
        {"created_date_key": 20240132},
    ]
    actual = run("cohort_funnel", shipments=[unscanned, unscanned, returned, *excluded])
    assert actual == [(20240120, "S", 2, 1, 0, 1, 1, 1, 1)]


def test_breach_age_band_boundaries(run):
    ofd_rows = [
        ("a", 20240202),
        ("b", 20240203),
        ("c", 20240204),
        ("d", 20240205),
        ("e", 20240208),
    ]
    ofd_rows += [("f", 20240230), ("g", None), ("g", 20240131)]
    breach_fields = {"promised_ts": datetime(2024, 2, 1, 23), "breach_bucket": "late"}
    shipments = [
        breach_fields | record
        for record in records("tracking_id first_ofd_date_key", *ofd_rows)
    ]
    assert run(
        "breach_ageing", "age_band", "parcels", "open_parcels", shipments=shipments
    ) == [
        ("2_to_3", 2, 0),
        ("4_to_7", 2, 0),
        ("over_7", 2, 1),
        ("up_to_1", 1, 0),
    ]


def test_zero_attempt_returns_report_attempts_found_in_tasks(run):
    shipments = records(
        "tracking_id promised_date_key rto_date_key last_undelivery_status",
        ("T1", 3, 4, None),
        ("T1", 5, 6, None),
        ("T2", 5, 6, None),
        ("T3", 5, 5, None),
        ("T4", 5, 6, "refused"),
    )
    tasks = [{}, {}, {"tasklist_id": 2, "seller_type": "OWN"}, {"tasklist_id": None}]
    output_columns = (
        "tracking_id",
        "promised_date_key",
        "rto_date_key",
        "attempts_found",
    )
    actual = run(
        "zero_attempt_returns", *output_columns, shipments=shipments, tasks=tasks
    )
    assert actual == [("T1", 3, 6, 2), ("T2", 5, 6, 0)]


def test_leg_time_percentiles_are_not_interpolated(run):
    pickup_rows = [(f"T{n}", 20240120 + n) for n in range(9)] + [
        ("slow", 20240301),
        ("back", 20240119),
    ]
    shipments = records("tracking_id origin_date_key", *pickup_rows, *pickup_rows[:3])
    assert run("leg_time_percentiles", shipments=shipments) == [
        ("A", "pickup", 10, 4, 8, 41)
    ]


def test_attempt_sequences_and_reattempt_outcomes(run):
    tasks = records(
        "tasklist_id task_date_key actioned_flag undelivered_status",
        (9, 20240120, 0, "Refused"),
        (9, 20240125, 0, "NOT_HOME"),
        (3, 20240122, 0, "not_home"),
        (4, 20240123, 0, "not_home"),
        (4, 20240123, 1, None),
        (5, 20240123, 0, "a note"),
        (6, 20240132, 1, None),
    )
    output_columns = ("attempt_seq", "tasklist_id", "outcome", "gap_days")
    assert run("attempt_sequences", *output_columns, tasks=tasks) == [
        (1, 9, "not_home", None),
        (2, 3, "not_home", 2),
        (3, 4, "delivered", 1),
        (4, 5, "other", 0),
    ]
    assert run("reattempt_outcomes", tasks=tasks) == [
        ("S", "not_home", 2, 2, 1, 1.5),
        ("S", "other", 1, 0, 0, None),
    ]


def test_status_history_preserves_zero_length_intervals(run):
    ts1, ts2, ts3 = (datetime(2024, 2, 10, hour) for hour in (1, 2, 3))
    updates = records(
        "update_id changed_at change_type current_status",
        (5, ts3, "upsert", "at_hub"),
        (4, ts3, "delete", None),
        *[(9, ts1, "upsert", "AT_HUB")] * 2,
        (1, ts2, "upsert", "at_hub"),
    )
    assert run("shipment_status_history", shipment_updates=updates) == [
        ("T1", 1, "at_hub", ts1, ts3, 2),
        ("T1", 2, "deleted", ts3, ts3, 1),
        ("T1", 3, "at_hub", ts3, None, 1),
    ]


def test_task_arrival_deadlines_are_inclusive(run):
    deadlines = [datetime(2024, 1, 21, 8) + timedelta(days) for days in (0, 7, 29)]
    arrivals = [
        *deadlines,
        *(deadline + ONE_MICROSECOND for deadline in deadlines),
        None,
    ]
    tasks = records(
        "tasklist_id loaded_at", *enumerate(arrivals), (0, None), (0, deadlines[2])
    )
    assert run("late_task_arrivals", tasks=tasks) == [(20240120, 7, 1, 2, 2, 1, 1)]


def test_drillthrough_traces_metrics_to_shipments_and_attempts(run):
    breached = {
        "promised_ts": datetime(2024, 1, 20),
        "breach_bucket": "late",
        "hub_date_key": 20240121,
    }
    shipments = [
        breached,
        breached,
        {"tracking_id": "T12"},
        {**breached, "tracking_id": "T3", "dest_geo_key": 9},
    ]
    tasks = records(
        "tracking_id tasklist_id", ("T1", 23), ("T12", 3), ("T3", 1), ("T1", None)
    )
    output_columns = (
        "destination_city",
        "item_id",
        "phin",
        "dhin",
        "breach_num",
        "breach_den",
        "fac_deno",
    )
    assert run(
        "metrics_drillthrough", *output_columns, shipments=shipments, tasks=tasks
    ) == [
        (None, "T3", 1, 0, 0, 0, 0),
        ("A", "T1", 1, 0, 1, 2, 0),
        ("A", "T12", 1, 0, 0, 0, 0),
        ("A", "T123", 0, 0, 0, 0, 1),
    ]
