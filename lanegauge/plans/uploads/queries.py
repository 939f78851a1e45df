"""Validate the files in ``uploads`` and ingest them into the stored ``metric_rows`` dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanegauge.jobs import intake
from lanegauge.jobs.refresh import refresh_metrics
from lanegauge.plans.reports.queries import metrics_load
from lanegauge.plans.settings import AS_OF
from lanegauge.reports.cleaning import nullify_missing_values, load_metrics
from lanegauge.reports.overview import compare_city_overview
from lanegauge.sources.csv_files import read_metrics_csv
from lanegauge.sources.dataset import MetricsDataset
from lanegauge.sources.scratch import materialize, work_folder
from lanegauge.sources.tables import read_sources, read_table
from lanegauge.uploads import effects, parsing


def _load_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsing.inspect_uploads(read_table(spark, data_dir, "uploads"))


def _create_stored_dataset(spark: SparkSession, data_dir: str) -> MetricsDataset:
    dataset = MetricsDataset(spark, work_folder(spark, "dataset"))
    dataset.replace(read_table(spark, data_dir, "metric_rows"))
    return dataset


def upload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's validation status, missing and extra columns, and size."""
    validation_results = parsing.validate_uploads(_load_uploads(spark, data_dir))
    return validation_results.drop("file_name", "received_at")


def upload_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 records of each accepted upload."""
    return parsing.preview_uploads(_load_uploads(spark, data_dir))


def upload_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, seller and city counts before each append, and the dataset size after it."""
    uploads = materialize(_load_uploads(spark, data_dir))
    return effects.append_impact(metrics_load(spark, data_dir), uploads)


def upload_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all accepted uploads and return the raw dataset with missing values set to null."""
    dataset = _create_stored_dataset(spark, data_dir)
    intake.append_uploads(dataset, materialize(_load_uploads(spark, data_dir)))
    return nullify_missing_values(dataset.read())


def append_to_city_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all accepted uploads and return the updated city overview with previous volumes."""
    dataset = _create_stored_dataset(spark, data_dir)
    before_df = load_metrics(spark, dataset.root)
    intake.append_uploads(dataset, materialize(_load_uploads(spark, data_dir)))
    return compare_city_overview(before_df, load_metrics(spark, dataset.root))


def dataset_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily refresh, append accepted uploads, export the result as CSV and read it back."""
    dataset = MetricsDataset(spark, work_folder(spark, "published"))
    refresh_metrics(read_sources(spark, data_dir), dataset, AS_OF)
    intake.append_uploads(dataset, materialize(_load_uploads(spark, data_dir)))
    return read_metrics_csv(spark, dataset.export(work_folder(spark, "exports")))


def upload_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the uploads as corrections and return the updated dataset."""
    table = intake.get_corrections_table(spark, work_folder(spark, "corrected"))
    intake.initialize_corrections(table, metrics_load(spark, data_dir))
    intake.upsert_uploads(table, _load_uploads(spark, data_dir))
    return load_metrics(spark, table.root)


def double_counted_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date, city and seller keys that appending the uploads would double-count."""
    uploads = _load_uploads(spark, data_dir)
    return effects.double_counted_keys(metrics_load(spark, data_dir), uploads)
