"""Read and write CSV datasets: folders of part files with headers, preserving text verbatim."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    array_position,
    bool_or,
    col,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    replace,
    size,
    struct,
    transform,
    url_decode,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from lanegauge.columns import FILE_HEADER, KEY_COLUMNS, METRIC_COLUMNS
from lanegauge.functions.csv_text import has_closed_quotes, parse_cells
from lanegauge.functions.rates import plain_number
from lanegauge.sources.folders import escape_glob

# By default, Spark escapes quotes with backslashes and trims values on write.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a CSV writer with a header and nulls as empty fields. Fails on an existing path."""
    formatted_doubles = {
        name: plain_number(col(name)) for name, dtype in df.dtypes if dtype == "double"
    }
    return df.withColumns(formatted_doubles).write.format("csv").options(**_CSV_OPTIONS)


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType,
    multiline: bool = True,
) -> DataFrame:
    """Read CSV files with headers. Their columns must match ``schema``, in order.

    Files are splittable only if ``multiline`` is false, which requires that no field contains a
    line break.
    """
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=multiline)
        .csv(paths)
    )


def write_metrics_csv(metrics: DataFrame, path: str) -> None:
    """Write daily metrics in the CSV exchange format."""
    csv_writer(metrics.select(*METRIC_COLUMNS).toDF(*FILE_HEADER)).save(path)


def read_metrics_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a metrics CSV file or folder as strings, resolving columns by each file's header.

    By default, Spark applies one file's header to all files and misreads reordered columns. Unknown
    columns and measures absent from every file are omitted. A missing dataset raises an error.
    """
    files_by_layout = _group_files_by_layout(spark, path)
    if not files_by_layout:
        raise FileNotFoundError(f"no CSV file with a header at {path}")
    dfs = (
        _read_with_layout(spark, paths, *layout)
        for layout, paths in files_by_layout.items()
    )
    df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    return df.select(*(name for name in METRIC_COLUMNS if name in df.columns))


def _group_files_by_layout(spark: SparkSession, path: str) -> Mapping[tuple, list[str]]:
    """Group files by metric column positions, column count and presence of multiline fields.

    This cheap pre-scan allows even a single large file to be parsed in parallel. It collects only
    a path and 23 small values per file. Exact header matches take precedence over
    case-insensitive ones.
    """
    line = col("value")
    first_line = min_by(line, struct("_metadata.file_block_start", "number"))
    headers = (
        spark.read.text(path)
        .filter(line != "")
        .withColumn("number", monotonically_increasing_id())
        .groupBy("_metadata.file_path")
        .agg(
            parse_cells(first_line).alias("names"),
            bool_or(~has_closed_quotes(line)).alias("spans"),
        )
    )

    def find_position(name: Column) -> Column:
        ignore_case_pos = array_position(
            transform("names", lambda x: lower(x)), lower(name)
        )
        exact_pos = array_position("names", name)
        return when(exact_pos > 0, exact_pos).otherwise(ignore_case_pos)

    positions = transform(lit(list(FILE_HEADER)), find_position)
    # The metadata column holds a percent-encoded URI.
    decoded_path = url_decode(replace("file_path", lit("+"), lit("%2B")))
    layouts = headers.select(decoded_path, positions, size("names"), "spans")
    files_by_layout = defaultdict(list)
    for file_path, file_positions, *rest in layouts.collect():
        files_by_layout[tuple(file_positions), *rest].append(escape_glob(file_path))
    return files_by_layout


def _read_with_layout(
    spark: SparkSession,
    paths: list[str],
    positions: Sequence[int],
    num_cols: int,
    multiline: bool,
) -> DataFrame:
    position_by_name = {
        name: pos for name, pos in zip(METRIC_COLUMNS, positions) if pos
    }
    missing = [key for key in KEY_COLUMNS if key not in position_by_name]
    if missing:
        raise ValueError(f"{paths[0]} lacks the columns {', '.join(missing)}")
    schema = StructType(
        [StructField(f"cell_{n + 1}", StringType()) for n in range(num_cols)]
    )
    return read_csv(spark, paths, schema, multiline).select(
        *(col(f"cell_{pos}").alias(name) for name, pos in position_by_name.items())
    )
