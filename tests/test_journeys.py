"""Brute-force checks of parcel and attempt analyses with no reference SQL, and quarantine tests."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from lanegauge.audits.losses import audit_cleaning_losses
from lanegauge.audits.source_rows import audit_sources
from lanegauge.journeys import attempts, parcels, reach
from lanegauge.metrics.scope import shipments_in_scope
from lanegauge.plans.journeys import queries
from tests.brute_force import components
from tests.support import (
    assert_same_rows,
    index_by_key,
    rows,
    sources,
    query_reference_rows,
    table,
)

AS_OF = date(2024, 2, 10)


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    if request.param == "odd_dir":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


def attempts_by_parcel(data_dir):
    return [
        sequence for (sequence,) in query_reference_rows(data_dir, "attempts_by_parcel")
    ]


def test_runsheet_routes_match_brute_force_connected_components(spark, data_dir):
    parcel_sheets = [
        [sheet for sheet, *_ in sequence] for sequence in attempts_by_parcel(data_dir)
    ]
    route_by_sheet = components(parcel_sheets)
    sheet_counts = Counter(route_by_sheet.values())
    attempt_counts = Counter(
        route_by_sheet[sheet] for sheets in parcel_sheets for sheet in sheets
    )
    expected = [
        (sheet, route, sheet_counts[route], attempt_counts[route])
        for sheet, route in route_by_sheet.items()
    ]
    assert_same_rows(rows(queries.runsheet_routes(spark, data_dir)), expected)


def test_delivery_probability_matches_fixed_point_iteration(spark, data_dir):
    transitions = defaultdict(Counter)
    for sequence in attempts_by_parcel(data_dir):
        for (_, seller, outcome), next_attempt in zip(
            sequence, [*sequence[1:], (None,) * 3]
        ):
            if outcome != "delivered":
                transitions[seller, outcome][next_attempt[2]] += 1
    probs = {}
    for _ in range(1000):
        for (seller, outcome), counts in transitions.items():
            weighted_probs = (
                n * probs.get((seller, state), state == "delivered")
                for state, n in counts.items()
            )
            probs[seller, outcome] = sum(weighted_probs) / counts.total()
    expected = [
        (*key, counts.total(), probs[key]) for key, counts in transitions.items()
    ]
    assert_same_rows(rows(queries.eventual_delivery_odds(spark, data_dir)), expected)


def test_delivery_probability_is_zero_when_delivered_state_is_unreachable(spark):
    outcomes = [("S", "not_home"), ("S", "refused"), ("R", "not_home"), ("R", None)]
    tasks = [
        {
            "tasklist_id": i,
            "seller_type": seller,
            "undelivered_status": failure_reason,
            "actioned_flag": int(not failure_reason),
        }
        for i, (seller, failure_reason) in enumerate(outcomes)
    ]
    assert rows(
        attempts.estimate_delivery_probability(table(spark, "tasks", tasks))
    ) == [
        ("R", "not_home", 1, 1.0),
        ("S", "not_home", 1, 0.0),
        ("S", "refused", 1, 0.0),
    ]


def test_approx_parcels_attempted_is_close_to_exact_counts(spark, data_dir):
    exact = index_by_key(query_reference_rows(data_dir, "parcels_attempted"))
    estimates = index_by_key(rows(queries.approx_parcels_attempted(spark, data_dir)))
    assert estimates == pytest.approx(exact, rel=0.05, abs=2)


def test_sketch_stays_small_and_accurate_at_high_cardinality(spark):
    parcel_ids = explode(F.sequence(lit(1), lit(200_000)))
    tasks = table(
        spark, "tasks", [{"task_date_key": 20240208}, {"task_date_key": 20240209}]
    )
    tasks = tasks.withColumn("n", parcel_ids).withColumn(
        "tracking_id", col("n").cast("string")
    )
    sketches = reach.build_daily_parcel_sketches(tasks)
    assert all(len(sketch) < 20_000 for (sketch,) in rows(sketches, "sketch"))
    assert rows(reach.parcels_attempted(sketches, AS_OF, [7])) == [
        ("S", 7, pytest.approx(200_000, rel=0.03))
    ]


def test_lag_percentiles_are_within_rank_error(spark, data_dir):
    lags_by_seller = dict(query_reference_rows(data_dir, "update_lags"))
    actual = rows(queries.approx_update_lag_percentiles(spark, data_dir))
    assert {seller: n for seller, n, *_ in actual} == {
        seller: len(lags) for seller, lags in lags_by_seller.items()
    }
    for seller, n, *estimates in actual:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in lags_by_seller[seller]
            assert (
                sum(lag < estimate for lag in lags_by_seller[seller])
                <= (quantile + 0.005) * n + 1
            )
            assert (
                sum(lag <= estimate for lag in lags_by_seller[seller])
                >= (quantile - 0.005) * n - 1
            )


def test_finds_all_heavy_hitter_lanes_with_counts_within_tolerance(spark, data_dir):
    lane_counts = Counter(index_by_key(query_reference_rows(data_dir, "lane_sizes")))
    estimates = index_by_key(rows(queries.approx_heavy_lanes(spark, data_dir)))
    assert {
        lane for lane, n in lane_counts.items() if n >= 0.005 * lane_counts.total()
    } <= set(estimates)
    for lane, estimate in estimates.items():
        assert lane_counts[lane] >= 0.004 * lane_counts.total()
        assert abs(estimate - lane_counts[lane]) <= 0.001 * lane_counts.total()


def test_finds_heavy_hitter_lanes_when_cardinality_exceeds_sketch_capacity(spark):
    seller_expr = "CASE WHEN id % 200 = 0 THEN '1:a' WHEN id % 260 = 1 THEN 'light' ELSE string(id) END"
    lanes = spark.range(400_000).selectExpr(
        f"{seller_expr} AS seller_type", "'b:2' AS destination_city"
    )
    assert rows(reach.find_heavy_hitter_lanes(lanes)) == [
        ("1:a", "b:2", pytest.approx(2000, abs=200))
    ]


def test_backlog_spanning_multiple_day_bitmasks(spark):
    shipments = [
        {"hub_date_key": 20231001, "first_ofd_date_key": 20240101},
        {
            "hub_date_key": 20231231,
            "first_ofd_date_key": 20240230,
            "rto_date_key": 20240105,
        },
    ]
    facts = sources(spark, shipments)
    backlog = parcels.compute_hub_backlog(
        shipments_in_scope(facts.shipments, facts.geo), AS_OF, days=200
    )
    days = [date(2023, 10, 1) + timedelta(n) for n in range(96)]
    days_without_aged_parcels = {*days[:3], date(2024, 1, 1), date(2024, 1, 2)}
    assert rows(backlog) == [
        ("A", day, 1, int(day not in days_without_aged_parcels)) for day in days
    ]


def test_invalid_source_rows_are_quarantined_with_failed_checks(spark, tmp_path):
    invalid_shipment = {
        "tracking_id": "T2",
        "seller_type": None,
        "hub_date_key": 20240119,
    }
    audit_sources(
        sources(spark, [{}, invalid_shipment], [{}, {"tracking_id": "t1"}]),
        str(tmp_path),
    )
    quarantined = {
        name: rows(
            spark.read.parquet(str(tmp_path / name)), "tracking_id", "failed_checks"
        )
        for name in ("shipments", "tasks")
    }
    assert quarantined == {
        "shipments": [("T2", ["null_seller", "out_of_order"])],
        "tasks": [("t1", ["unknown_shipment"])],
    }


def test_dropped_metric_rows_are_quarantined_unchanged(spark, tmp_path):
    raw_df = table(
        spark, "metric_rows", [{"phin": "-1"}, {"reporting_date": "NA", "phin": " x "}]
    )
    losses = audit_cleaning_losses(raw_df, str(tmp_path / "dropped"))
    assert rows(losses) == [("phin", "negative", 1), ("reporting_date", "dropped", 1)]
    dropped = rows(
        spark.read.parquet(str(tmp_path / "dropped")), "reporting_date", "phin"
    )
    assert dropped == [("NA", " x ")]
