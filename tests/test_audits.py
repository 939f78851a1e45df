"""Tests for audits of scope rules and stored metrics, using hand-calculated expected results."""

from __future__ import annotations

from datetime import date

import pytest

from lanegauge import Rules
from lanegauge.audits.figures import find_invalid_rates, find_reporting_gaps
from lanegauge.audits.losses import count_scope_exclusions
from lanegauge.metrics import scope, stages
from lanegauge.reports.cleaning import clean_metrics
from lanegauge.sources.tables import read_sources
from tests.support import rows, sources, table


def test_counts_only_first_exclusion_reason_per_row(spark):
    shipments = [
        {},
        {"seller_type": "OWN", "shipment_type": "rvp"},
        {"shipment_type": None},
    ]
    tasks = [
        {},
        {"facility_type": "LARGE"},
        {"facility_type": "large"},
        {"seller_type": None},
    ]
    assert rows(count_scope_exclusions(sources(spark, shipments, tasks))) == [
        ("shipments", "excluded_seller", "OWN", 1, 1),
        ("shipments", "unknown_shipment_type", "S", 1, 1),
        ("tasks", "excluded_facility_type", "S", 2, 1),
        ("tasks", "unknown_seller", None, 1, 1),
    ]


@pytest.mark.parametrize(
    "rules", [Rules(), Rules(excluded_sellers=(), excluded_facilities=())]
)
def test_excluded_and_reported_counts_reconcile_with_sources(spark, odd_dir, rules):
    facts = read_sources(spark, odd_dir)
    excluded = dict(
        rows(
            count_scope_exclusions(facts, rules).groupBy("table_name").sum("row_count")
        )
    )
    pickup_df = stages.pickup_stage(rules).dated(
        scope.filter_reportable_shipments(facts.shipments, rules)
    )
    assert excluded == {
        "shipments": facts.shipments.count() - pickup_df.count(),
        "tasks": facts.tasks.count()
        - scope.filter_reportable_tasks(facts.tasks, rules).count(),
    }


def test_detects_numerator_above_denominator_before_aggregation(spark):
    records = [
        {"phin": "100", "conv_num": "1"},
        {"phin": "2", "conv_num": "2"},
        {"phin": "2", "conv_num": "5"},
        {"phin": "1,204", "conv_num": "4", "reporting_date": "20240107"},
    ]
    invalid_df = find_invalid_rates(clean_metrics(table(spark, "metric_rows", records)))
    assert rows(invalid_df) == [("conv_pct", "S", 2, 7.0, "20240105", "20240107")]


def test_finds_closed_and_open_gaps_only_for_regularly_reporting_lanes(spark):
    days_by_seller = {
        "steady": [1, 2, 3, 3, 6, 7, 8, 20, 99],
        "sparse": [1, 3, 5],
        None: [1, 2, 3],
    }
    records = [
        {"seller_type": seller, "reporting_date": f"202401{day:02d}", "phin": "3"}
        for seller, days in days_by_seller.items()
        for day in days
    ]
    metrics_df = clean_metrics(table(spark, "metric_rows", records))
    assert rows(find_reporting_gaps(metrics_df, date(2024, 1, 9), steady_days=3)) == [
        ("steady", "A", date(2024, 1, 4), date(2024, 1, 5), 2, 8.0, False),
        ("steady", "A", date(2024, 1, 9), date(2024, 1, 9), 1, 3.0, True),
    ]
