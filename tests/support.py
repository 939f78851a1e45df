"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path
from typing import Any
from unittest import mock

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from lanegauge.columns import FILE_HEADER, MEASURES
from lanegauge.plans.definitions import load_sql_definition
from lanegauge.sources import folders
from lanegauge.sources.tables import SCHEMAS, Sources, get_schema_ddl

Record = Mapping[str, Any]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

_DEFAULT_SHIPMENT = {
    "tracking_id": "T1",
    "dest_geo_key": 1,
    "seller_type": "S",
    "payment_type": "cod",
    "shipment_type": "forward",
    "current_status": "in_transit",
    "created_date_key": 20240120,
    "origin_date_key": 20240120,
}

# Default column values for test rows. Columns not listed here default to null.
DEFAULTS: Mapping[str, Record] = {
    "geo": {"geo_key": 1, "pincode": "010001", "city": "AVILLE", "city_combined": "A"},
    "shipments": _DEFAULT_SHIPMENT,
    "tasks": {
        "tracking_id": "T1",
        "tasklist_id": 1,
        "task_date_key": 20240120,
        "seller_type": "S",
        "payment_type": "cod",
        "tasklist_type": "Runsheet",
        "attempt_type": "Customer",
        "actioned_flag": 0,
        "attempt_no": 1,
        "facility_type": "Small",
    },
    "shipment_updates": {
        "update_id": 1,
        "change_type": "upsert",
        "changed_at": datetime(2024, 2, 10, 12),
        "arrived_at": datetime(2024, 2, 10, 13),
        **_DEFAULT_SHIPMENT,
    },
    "metric_rows": {
        "reporting_date": "20240105",
        "destination_city": "A",
        "seller_type": "S",
        "payment_type": "cod",
        **dict.fromkeys(MEASURES, "0"),
    },
    "uploads": {
        "upload_id": 1,
        "file_name": "a.csv",
        "received_at": datetime(2024, 2, 1),
    },
    "drill_requests": {"request_id": 1, "seller_type": "S"},
}

TWO_CITIES = [
    {},
    {"geo_key": 2, "pincode": "020001", "city": "BVILLE", "city_combined": "B"},
]
HEADER = ",".join(FILE_HEADER)


def build_arrow_table(name: str, records: Iterable[Record]) -> pa.Table:
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in SCHEMAS[name].items()}
    )
    records_with_defaults = [{**DEFAULTS[name], **record} for record in records]
    unknown = {column for record in records_with_defaults for column in record} - set(
        schema.names
    )
    assert not unknown, f"{name} has no columns {unknown}"
    return pa.Table.from_pylist(records_with_defaults, schema)


def table(spark: SparkSession, name: str, records: Iterable[Record]) -> DataFrame:
    """Create a source DataFrame from ``records``, filling missing columns from ``DEFAULTS``."""
    return spark.createDataFrame(build_arrow_table(name, records), get_schema_ddl(name))


def create_df(spark: SparkSession, schema: str, data: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame via Arrow so that Spark has size statistics for it."""
    columns = dict(column.split() for column in schema.split(","))
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}
    )
    records = [dict(zip(columns, row, strict=True)) for row in data]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def sources(
    spark: SparkSession,
    shipments: Iterable[Record] = (),
    tasks: Iterable[Record] = (),
    geo: Iterable[Record] = TWO_CITIES,
) -> Sources:
    return Sources(
        table(spark, "shipments", shipments),
        table(spark, "tasks", tasks),
        table(spark, "geo", geo),
    )


def write_tables(folder: Path, tables: Mapping[str, Iterable[Record]]) -> str:
    """Write all seven source tables as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            build_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def format_csv_record(**overrides: str) -> str:
    """Format a CSV line matching ``HEADER``, without quoting or escaping values."""
    return ",".join({**DEFAULTS["metric_rows"], **overrides}.values())


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    return sort_rows(map(tuple, df.select(*(columns or ["*"])).collect()))


def values(df: DataFrame, column: str) -> list[Any]:
    """Collect the values of one column, preserving row order."""
    return [row[column] for row in df.collect()]


def sort_rows(found: Iterable[tuple]) -> list[tuple]:
    """Sort by non-float values first so that rounding errors do not change the row order."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (0,) if cell is None or isinstance(cell, float) else (1, cell)
            for cell in row
        ]
        return exact_key, [
            (1, cell) if isinstance(cell, float) else (0,) for cell in row
        ]

    return sorted(found, key=sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, tolerating float differences from summation order."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or all(
            map(_cells_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _cells_equal(found: Any, expected: Any) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    """Run SQL over views of the source tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.execute(sql).fetchall()


def get_sql_columns(data_dir: str, sql: str) -> list[str]:
    return [name for name, *_ in query_duckdb(data_dir, f"DESCRIBE {sql}")]


def query_reference_rows(data_dir: str, name: str) -> list[tuple]:
    """Run one of the library's SQL definitions in DuckDB and return its rows."""
    return query_duckdb(data_dir, load_sql_definition(name))


def query_reference_pandas(
    data_dir: str, name: str, dtype: type | None = None
) -> pd.DataFrame:
    columns = get_sql_columns(data_dir, load_sql_definition(name))
    return pd.DataFrame(
        query_reference_rows(data_dir, name), columns=columns, dtype=dtype
    )


def index_by_key(found: Iterable[tuple]) -> dict[tuple, Any]:
    """Return each row's last value, keyed by the preceding columns."""
    return {row[:-1]: row[-1] for row in found}


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the SQL query result."""
    assert df.columns == get_sql_columns(data_dir, sql)
    assert_same_rows(map(tuple, df.collect()), query_duckdb(data_dir, sql))


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_conf = {name: spark.conf.get(name) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def stopping_at_commit(after: int = 0) -> Iterator[None]:
    """Simulate a failure between write and commit, once ``after`` commits have succeeded."""
    original_create_text = folders.create_text
    commit_counter = count()

    def mock_commit(*args: Any) -> None:
        if next(commit_counter) == after:
            raise InterruptedError
        original_create_text(*args)

    with mock.patch.object(folders, "create_text", mock_commit), pytest.raises(
        InterruptedError
    ):
        yield


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_plan_metrics(
    df: DataFrame, node_prefix: str | tuple, metric: str
) -> list[tuple[str, int]]:
    """Run a query and return (description, metric value) for each matching plan node."""

    def walk(node: Any) -> Iterator[tuple[str, int]]:
        name = node.nodeName()
        if name.startswith(node_prefix):
            yield node.simpleString(100), node.metrics().apply(metric).value()
        if name == "AdaptiveSparkPlan":
            yield from walk(node.executedPlan())
        elif name.endswith("QueryStage"):
            yield from walk(node.plan())
        for i in range(node.children().size()):
            yield from walk(node.children().apply(i))

    df.collect()
    return list(walk(df._jdf.queryExecution().executedPlan()))


def get_file_mtimes(folder: Path | str) -> dict[str, int]:
    """Return the modification time in nanoseconds of every file under ``folder``, keyed by path."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def read_csv_lines(folder: Path | str) -> Sequence[str]:
    """Read the lines of a CSV export's part files in order, keeping only the first header."""
    parts = [
        path.read_text().splitlines() for path in sorted(Path(folder).glob("part-*"))
    ]
    assert len({part[0] for part in parts}) == 1
    return [parts[0][0], *(line for part in parts for line in part[1:])]
