"""Tests for model accuracy on holdout dates and for leakage of holdout data into training."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from lanegauge.models import forecast, predictions, root_causes, sellers
from lanegauge.plans.definitions import load_sql_definition
from lanegauge.plans.models import queries
from lanegauge.plans.settings import FIRST_SCORED_DAY, LAST_DAY_BEFORE_FORECAST
from lanegauge.reports.cleaning import clean_metrics
from lanegauge.sources.tables import read_sources, read_table
from tests.brute_force import area_under_roc
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    index_by_key,
    rows,
    sources,
    query_reference_pandas,
    query_reference_rows,
    table,
)


def labels(data_dir, query_name, columns, scored=True):
    """Return reference columns for the scoring set, or the training set if ``scored`` is false."""
    reference_pdf = query_reference_pandas(data_dir, query_name, dtype=object)
    split_pdf = reference_pdf[(reference_pdf.day >= FIRST_SCORED_DAY) == scored]
    return list(split_pdf[columns].itertuples(index=False, name=None))


@pytest.mark.parametrize(
    ("query", "least_area"),
    [
        (queries.breach_risk_model, 0.68),
        (queries.return_risk_model, 0.68),
        (queries.first_attempt_model, 0.68),
    ],
)
def test_risk_models_meet_holdout_auc_and_are_calibrated(
    spark, medium_dir, query, least_area
):
    scored_pdf = query(spark, medium_dir).toPandas().dropna()
    y_true = scored_pdf.iloc[:, -2].astype(bool)
    y_score = scored_pdf.iloc[:, -1]
    assert len(scored_pdf) >= 2000
    assert area_under_roc(y_true, y_score) >= least_area
    assert y_score.mean() == pytest.approx(y_true.mean(), abs=0.04)


@pytest.mark.parametrize(
    ("query", "cases", "highest"),
    [
        (queries.breach_risk_model, "parcel_cases", 1),
        (queries.return_risk_model, "parcel_cases", 1),
        (queries.promise_days_model, "parcel_cases", predictions.MAX_JOURNEY_DAYS),
        (queries.first_attempt_model, "first_attempt_cases", 1),
    ],
)
def test_edge_cases_get_expected_labels_and_in_range_predictions(
    spark, as_if_large, odd_dir, query, cases, highest
):
    scored_df = query(spark, odd_dir)
    actual = rows(scored_df)
    assert actual and all(0 <= row[-1] <= highest for row in actual)
    assert_same_rows(
        [row[:-1] for row in actual], labels(odd_dir, cases, scored_df.columns[:-1])
    )


def test_labelled_cases_match_reference_sql(spark, medium_dir):
    facts = read_sources(spark, medium_dir)
    parcels = predictions.parcel_cases(facts.shipments, facts.geo)
    labelled_df = parcels.select(
        "tracking_id", "day", "breached", "went_back", "actual_days"
    )
    assert_matches_sql(labelled_df, medium_dir, load_sql_definition("parcel_cases"))
    first_attempts = predictions.first_attempt_cases(facts)
    labelled_df = first_attempts.select(
        "tracking_id", "day", "tasklist_id", "delivered"
    )
    assert_matches_sql(
        labelled_df, medium_dir, load_sql_definition("first_attempt_cases")
    )


def test_holdout_labels_do_not_leak_into_model(spark, small_dir, tmp_path):
    facts = read_sources(spark, small_dir)
    cases_df = predictions.parcel_cases(facts.shipments, facts.geo)
    is_scored = col("day") >= lit(FIRST_SCORED_DAY)
    flipped_df = cases_df.withColumn("breached", col("breached") != is_scored)

    def predict_risks(df, model_name):
        model_path = str(tmp_path / model_name)
        scored_df = predictions.BREACH_RISK.train_and_score(
            df, FIRST_SCORED_DAY, model_path
        )
        return dict(rows(scored_df, "tracking_id", "risk"))

    assert predict_risks(flipped_df, "flipped") == pytest.approx(
        predict_risks(cases_df, "true"), abs=1e-6
    )


def test_promise_days_reach_p90_coverage_and_beat_constant_baseline(spark, medium_dir):
    scored_pdf = queries.promise_days_model(spark, medium_dir).toPandas().dropna()
    train_durations = [
        days
        for (days,) in labels(medium_dir, "parcel_cases", ["actual_days"], scored=False)
    ]
    baseline_days = np.percentile(
        [days for days in train_durations if days is not None], 90
    )

    def pinball_loss(predicted_days):
        residual = scored_pdf.actual_days - predicted_days
        return np.maximum(0.9 * residual, -0.1 * residual).mean()

    assert 0.88 <= (scored_pdf.actual_days <= scored_pdf.promise_days).mean() <= 0.97
    assert pinball_loss(scored_pdf.promise_days) < 0.97 * pinball_loss(baseline_days)


def test_forecast_beats_seasonal_naive_baseline(spark, medium_dir):
    volume = index_by_key(query_reference_rows(medium_dir, "city_day_volumes"))
    cities = {city for city, day in volume if day <= LAST_DAY_BEFORE_FORECAST}
    horizon = [LAST_DAY_BEFORE_FORECAST + timedelta(n) for n in range(1, 8)]
    forecast_rows = rows(queries.city_volume_forecast(spark, medium_dir))

    actuals = [
        (city, day, volume.get((city, day), 0.0)) for city in cities for day in horizon
    ]
    assert_same_rows([row[:3] for row in forecast_rows], actuals)
    forecast_error = sum(
        abs(predicted - actual) for *_, actual, predicted in forecast_rows
    )
    baseline_error = sum(
        abs(volume.get((city, day - timedelta(7)), 0) - actual)
        for city, day, actual in actuals
    )
    assert forecast_error < 0.85 * baseline_error


def test_future_rows_do_not_leak_into_forecast(spark, odd_dir):
    metrics = clean_metrics(read_table(spark, odd_dir, "metric_rows"))
    history = metrics.where(
        col("reporting_date") <= f"{LAST_DAY_BEFORE_FORECAST:%Y%m%d}"
    )
    with_future, without_future = (
        rows(
            forecast.city_volume_forecast(df, LAST_DAY_BEFORE_FORECAST).drop(
                "actual_volume"
            )
        )
        for df in (metrics, history)
    )
    assert_same_rows(with_future, without_future)
    assert all(0 <= predicted < float("inf") for *_, predicted in with_future)


def test_forecast_reproduces_stable_weekly_seasonality(spark):
    days = [LAST_DAY_BEFORE_FORECAST + timedelta(n) for n in range(-27, 8)]
    records = [
        {"reporting_date": f"{day:%Y%m%d}", "phin": str(10 * day.weekday())}
        for day in days
    ]
    metrics = clean_metrics(table(spark, "metric_rows", records))
    forecast_rows = rows(
        forecast.city_volume_forecast(metrics, LAST_DAY_BEFORE_FORECAST)
    )
    assert [predicted for *_, predicted in forecast_rows] == pytest.approx(
        [0, 10, 20, 30, 40, 50, 60]
    )


def test_segments_are_compact_and_assign_sellers_to_nearest_centroid(spark, medium_dir):
    segments_df = queries.seller_segments(spark, medium_dir)
    sql = load_sql_definition("segmented_sellers")
    assert_matches_sql(segments_df.drop("segment", "distance"), medium_dir, sql)

    segments_pdf = segments_df.toPandas()
    rates = segments_pdf.iloc[:, 1:5].to_numpy()
    points = (rates - rates.mean(axis=0)) / rates.std(axis=0)
    centroids = np.array(
        [points[segments_pdf.segment == i].mean(axis=0) for i in range(4)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distances.argmin(axis=1).tolist() == segments_pdf.segment.tolist()
    assert distances.min(axis=1) == pytest.approx(segments_pdf.distance.to_numpy())
    assert (segments_pdf.distance**2).sum() <= 0.45 * (points**2).sum()


@pytest.mark.parametrize(
    "delivered", [[7] * 30, [10, 10, 90], [10] * 200 + [11, 12, 90]]
)
def test_segment_count_is_capped_at_distinct_feature_vectors(spark, delivered):
    records = [
        {"seller_type": f"S{i}", "phin": "300", "conv_num": str(n)}
        for i, n in enumerate(delivered)
    ]
    actual = rows(
        sellers.seller_segments(clean_metrics(table(spark, "metric_rows", records))),
        "segment",
        "distance",
    )
    assert {segment for segment, _ in actual} == set(range(len(set(delivered))))
    assert [distance for _, distance in actual] == pytest.approx(
        [0] * len(delivered), abs=1e-9
    )


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_breach_factors_match_pandas_fit_after_twenty_iterations(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    column_mapping = {
        "seller_type": "seller",
        "destination_city": "city",
        "breach_num": "late",
        "breach_den": "due",
    }
    rollup = query_reference_pandas(data_dir, "seller_city_rollup")
    lanes = rollup.rename(columns=column_mapping).query("due > 0 and late >= 0")
    expected_late = lanes.due * lanes.late.sum() / lanes.due.sum()
    factors = {"city": pd.Series(1.0, index=lanes.city.unique())}
    for fit_dim, fixed_dim in [("seller", "city"), ("city", "seller")] * 20:
        expected = (
            (expected_late * lanes[fixed_dim].map(factors[fixed_dim]))
            .groupby(lanes[fit_dim])
            .sum()
        )
        factors[fit_dim] = (10 + lanes.groupby(fit_dim).late.sum()) / (10 + expected)
    assert_same_rows(
        rows(queries.seller_city_breach_factors(spark, data_dir)),
        [
            (
                dimension,
                member,
                float(lanes.due[lanes[dimension] == member].sum()),
                factor,
            )
            for dimension, fitted in factors.items()
            for member, factor in fitted.items()
        ],
    )


def promises(spark, breach_rate):
    """Generate 30 days of synthetic parcels that breach at ``breach_rate(seller, area, day)``."""
    rng, shipments = Random(2), []
    for i in range(12_000):
        seller = rng.choice("PQRS")
        area = rng.choice([1, 2])
        day = rng.randint(1, 30)
        is_late = rng.random() < breach_rate(seller, area, day)
        shipments.append(
            {
                "tracking_id": f"T{i}",
                "seller_type": seller,
                "dest_geo_key": area,
                "payment_type": rng.choice(["cod", "prepaid"]),
                "promised_ts": datetime(2024, 1, day),
                "breach_bucket": "late_linehaul" if is_late else "delivered_on_time",
            }
        )
    return sources(spark, shipments)


def test_injected_incidents_are_each_detected_once(spark):
    def breach_rate(seller, area, day):
        city_incident = area == 2 and 10 <= day <= 13
        lane_incident = (seller, area) == ("Q", 1) and 20 <= day <= 24
        return 0.7 if city_incident or lane_incident else 0.1

    causes = root_causes.breach_root_causes(promises(spark, breach_rate))
    columns = (
        "cause_rank",
        *root_causes.DIMENSIONS,
        "first_day",
        "last_day",
        "main_bucket",
    )
    assert rows(causes, *columns) == [
        (
            1,
            None,
            "B",
            None,
            None,
            date(2024, 1, 10),
            date(2024, 1, 13),
            "late_linehaul",
        ),
        (
            2,
            "Q",
            "A",
            None,
            None,
            date(2024, 1, 20),
            date(2024, 1, 24),
            "late_linehaul",
        ),
    ]


def test_long_incident_is_reported_once_and_truncation_is_flagged(spark):
    facts = promises(
        spark, lambda seller, area, day: 0.7 if area == 2 and 4 <= day <= 24 else 0.1
    )
    columns = ("destination_city", "first_day", "last_day", "more_causes")
    actual = rows(root_causes.breach_root_causes(facts), *columns)
    assert actual == [("B", date(2024, 1, 4), date(2024, 1, 24), False)]
    two_incidents = promises(
        spark, lambda seller, area, day: 0.7 if day // 4 == 2 * area else 0.1
    )
    assert rows(
        root_causes.breach_root_causes(two_incidents, causes=1), "more_causes"
    ) == [(True,)]


def test_consistently_high_seller_breach_rate_is_not_an_incident(spark):
    facts = promises(spark, lambda seller, area, day: 0.6 if seller == "P" else 0.1)
    assert rows(root_causes.breach_root_causes(facts)) == []


def test_days_with_only_short_promises_due_are_not_incidents(spark):
    shipments = [
        {
            "tracking_id": f"T{created_day}-{promise_days}-{i}",
            "created_date_key": 20240100 + created_day,
            "promised_ts": datetime(2024, 1, created_day + promise_days),
            "breach_bucket": "late_linehaul" if i < late_count else "delivered_on_time",
        }
        for promise_days, late_count in ((2, 60), (6, 5))
        for created_day in range(1, 31 - promise_days)
        for i in range(100)
    ]
    assert rows(root_causes.breach_root_causes(sources(spark, shipments))) == []


def test_early_deliveries_not_yet_due_do_not_cause_false_incidents(spark):
    facts = promises(spark, lambda seller, area, day: 0.2 if day < 13 else 0)
    assert rows(root_causes.breach_root_causes(facts, as_of=date(2024, 1, 13))) == []
