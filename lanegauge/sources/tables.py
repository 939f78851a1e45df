"""Schemas and readers for the source tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from lanegauge.columns import METRIC_COLUMNS
from lanegauge.sources import folders
from lanegauge.sources.versioned import VersionedTable

CATALOG_PREFIX = "table:"

_MAX_BYTES_PER_BATCH = 64 * 1024**3

_SHIPMENT_SCHEMA = {
    "tracking_id": "string",
    "dest_geo_key": "bigint",
    "seller_type": "string",
    "payment_type": "string",
    "shipment_type": "string",
    "current_status": "string",
    "created_date_key": "int",
    "origin_date_key": "int",
    "hub_date_key": "int",
    "first_ofd_date_key": "int",
    "promised_date_key": "int",
    "promised_ts": "timestamp_ntz",
    "rto_date_key": "int",
    "first_undelivery_status": "string",
    "last_undelivery_status": "string",
    "breach_bucket": "string",
}

SCHEMAS: Mapping[str, Mapping[str, str]] = {
    "geo": {
        "geo_key": "bigint",
        "pincode": "string",
        "city": "string",
        "city_combined": "string",
    },
    "shipments": _SHIPMENT_SCHEMA,
    "tasks": {
        "tracking_id": "string",
        "tasklist_id": "bigint",
        "task_date_key": "int",
        "seller_type": "string",
        "payment_type": "string",
        "tasklist_type": "string",
        "attempt_type": "string",
        "actioned_flag": "int",
        "attempt_no": "int",
        "undelivered_status": "string",
        "facility_type": "string",
        "loaded_at": "timestamp_ntz",
    },
    "shipment_updates": {
        "update_id": "bigint",
        "change_type": "string",
        "changed_at": "timestamp_ntz",
        "arrived_at": "timestamp_ntz",
        **_SHIPMENT_SCHEMA,
    },
    "metric_rows": dict.fromkeys(METRIC_COLUMNS, "string"),
    "uploads": {
        "upload_id": "bigint",
        "file_name": "string",
        "received_at": "timestamp_ntz",
        "csv_text": "string",
    },
    "drill_requests": {
        "request_id": "bigint",
        "seller_type": "string",
        "destination_city": "string",
        "from_date": "date",
        "to_date": "date",
    },
}

SHIPMENT_COLUMNS = tuple(_SHIPMENT_SCHEMA)


@dataclass(frozen=True)
class Sources:
    """The three source tables used to build the daily metrics."""

    shipments: DataFrame
    tasks: DataFrame
    geo: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {"shipments": self.shipments, "tasks": self.tasks, "geo": self.geo}


def get_schema_ddl(name: str) -> str:
    """Return the schema of the table ``name`` as a DDL string."""
    return ", ".join(f"{column} {dtype}" for column, dtype in SCHEMAS[name].items())


def scan_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Read the table ``name`` and cast it to its declared schema.

    ``location`` is a Parquet path, the root of a versioned table, or ``table:db.name``. Required
    columns are validated first: passing the schema to the reader would fill missing columns with
    nulls and silently produce incorrect metrics.
    """
    if location.startswith(CATALOG_PREFIX):
        df = spark.table(location.removeprefix(CATALOG_PREFIX))
    elif (versioned_table := VersionedTable(spark, location)).exists():
        df = versioned_table.read()
    else:
        df = spark.read.parquet(location)
    expected_schema = SCHEMAS[name]
    missing = sorted(set(expected_schema) - {column.lower() for column in df.columns})
    if missing:
        raise ValueError(f"{name} at {location} lacks the columns {', '.join(missing)}")
    return df.selectExpr(
        *(
            f"CAST({column} AS {dtype}) AS {column}"
            for column, dtype in expected_schema.items()
        )
    )


def inbox_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a file stream reader that processes any backlog in bounded micro-batches.

    By default, Spark skips files more than a week older than the newest one. ``maxFileAge`` is
    raised so that none are skipped.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", _MAX_BYTES_PER_BATCH)


def stream_table(spark: SparkSession, name: str, inbox: str) -> DataFrame:
    """Stream Parquet files from ``inbox`` using the schema of the table ``name``."""
    return inbox_reader(spark).schema(get_schema_ddl(name)).parquet(inbox)


def table_path(folder: str, name: str) -> str:
    return folders.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    return scan_table(spark, name, table_path(folder, name))


def scan_sources(spark: SparkSession, shipments: str, tasks: str, geo: str) -> Sources:
    """Read the three source tables from separate locations."""
    return Sources(
        scan_table(spark, "shipments", shipments),
        scan_table(spark, "tasks", tasks),
        scan_table(spark, "geo", geo),
    )


def read_sources(spark: SparkSession, folder: str) -> Sources:
    """Read the three source tables from one folder."""
    paths = (table_path(folder, name) for name in ("shipments", "tasks", "geo"))
    return scan_sources(spark, *paths)
