"""Model queries. Parcel-level models train on earlier parcels and score later ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanegauge.models import forecast, predictions, root_causes, sellers
from lanegauge.plans.reports.queries import metrics_load
from lanegauge.plans.settings import AS_OF, FIRST_SCORED_DAY, LAST_DAY_BEFORE_FORECAST
from lanegauge.sources.scratch import work_folder
from lanegauge.sources.tables import read_sources, read_table


def _predict_parcels(
    spark: SparkSession, data_dir: str, predictor: predictions.Predictor
) -> DataFrame:
    shipments_df = read_table(spark, data_dir, "shipments")
    geo_df = read_table(spark, data_dir, "geo")
    features_df = predictions.parcel_cases(shipments_df, geo_df)
    return predictor.train_and_score(
        features_df, FIRST_SCORED_DAY, work_folder(spark, "model")
    )


def breach_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each new parcel's risk of missing its promised date."""
    return _predict_parcels(spark, data_dir, predictions.BREACH_RISK)


def return_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each new parcel's return-to-origin risk."""
    return _predict_parcels(spark, data_dir, predictions.RETURN_RISK)


def promise_days_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the days to promise for each new parcel so that 90% go out for delivery on time."""
    return _predict_parcels(spark, data_dir, predictions.PROMISE_DAYS)


def first_attempt_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the success probability of each new first attempt."""
    features_df = predictions.first_attempt_cases(read_sources(spark, data_dir))
    model_dir = work_folder(spark, "model")
    return predictions.FIRST_ATTEMPT.train_and_score(
        features_df, FIRST_SCORED_DAY, model_dir
    )


def city_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each city's daily volume for one week, alongside the reported actuals."""
    return forecast.city_volume_forecast(
        metrics_load(spark, data_dir), LAST_DAY_BEFORE_FORECAST
    )


def seller_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sellers into four segments with similar rates."""
    return sellers.seller_segments(metrics_load(spark, data_dir))


def seller_city_breach_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of each seller and each city on the breach rate."""
    return sellers.breach_factors(metrics_load(spark, data_dir))


def breach_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top segments and periods that explain increases in breaches."""
    return root_causes.breach_root_causes(read_sources(spark, data_dir), as_of=AS_OF)
