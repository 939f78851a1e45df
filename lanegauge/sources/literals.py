"""Build small DataFrames from literal values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import ArrayType, StructType

from lanegauge.functions.dates import date_literal


def literal_frame(
    spark: SparkSession,
    schema: StructType | str,
    rows: Iterable[Mapping[str, Any]] = (),
) -> DataFrame:
    """Build a small or empty DataFrame. Unlike ``createDataFrame``, it starts no Python workers."""
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    structs = (struct(*(_literal(row[name]) for name in schema.names)) for row in rows)
    row_array = array(*structs).cast(ArrayType(schema))
    return spark.range(1, numPartitions=1).select(inline(row_array))


def _literal(value: Any) -> Column:
    return date_literal(value) if type(value) is date else lit(value)
