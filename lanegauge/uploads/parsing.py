"""Validate each uploaded file against its own header and map its cells to the metric columns.

Uploads are split into records and validated once, by ``inspect_uploads`` for a table and by
``read_upload_files`` for a folder. Downstream functions take these inspected uploads: one row per
file chunk, with the chunk's ``records`` and ``first_row_no`` and the file's ``header``, ``status``
and ``row_count``. The header is row 0. No expression here can raise an error, so a malformed file
never blocks the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat_ws,
    expr,
    flatten,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    transform,
    try_element_at,
    when,
)

from lanegauge.columns import FILE_HEADER, METRIC_COLUMNS
from lanegauge.functions import csv_text
from lanegauge.functions.text import null_if_missing
from lanegauge.operators.once import with_column_no_pushdown

ACCEPTED = "accepted"
REJECTED = "rejected"
UNREADABLE = "unreadable"
PREVIEW_RECORDS = 100

INSPECTION_COLUMNS = ("records", "first_row_no", "header", "status", "row_count")


def inspect_uploads(uploads: DataFrame) -> DataFrame:
    """Split each upload into records and add its header, status and row count.

    Input rows must have an ``upload_id`` and the full file contents in ``csv_text``. Persist the
    result if it is used more than once.
    """
    records_df = with_column_no_pushdown(
        uploads, "records", csv_text.split_records(col("csv_text"))
    )
    header_df = with_column_no_pushdown(
        records_df, "header", csv_text.parse_cells(get("records", 0))
    )
    quotes_closed = csv_text.has_closed_quotes(try_element_at("records", lit(-1)))
    status = file_status(col("header"), max_cell_count(col("records")), quotes_closed)
    counts = {"first_row_no": lit(0), "row_count": size("records") - 1}
    return with_column_no_pushdown(
        header_df.drop("csv_text"), "status", status
    ).withColumns({name: count.cast("bigint") for name, count in counts.items()})


def max_cell_count(records: Column) -> Column:
    return array_max(transform(records, csv_text.count_cells))


def file_status(header: Column, max_cells: Column, is_intact: Column) -> Column:
    is_readable = header.isNotNull() & is_intact & (max_cells <= size(header))
    has_all_columns = size(array_except(lit(list(FILE_HEADER)), header)) == 0
    return when(
        is_readable, when(has_all_columns, ACCEPTED).otherwise(REJECTED)
    ).otherwise(UNREADABLE)


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Return one validation result per upload.

    A file is ``unreadable`` if it has no header, an unclosed quote or a record with more cells
    than its header; ``rejected`` if a required column is missing; and otherwise ``accepted``,
    regardless of its cell values. Column names must match exactly but may appear in any order.
    """
    is_readable = col("status") != UNREADABLE
    actual = col("names")
    expected = lit(list(FILE_HEADER))

    def format_difference(left: Column, right: Column) -> Column:
        return array_join(sort_array(array_except(left, right)), ", ")

    return _with_header_names(uploads.filter("first_row_no = 0")).select(
        *_metadata_columns(uploads),
        "status",
        when(is_readable, format_difference(expected, actual)).alias("missing_columns"),
        when(is_readable, format_difference(actual, expected)).alias("extra_columns"),
        when(is_readable, col("row_count")).alias("row_count"),
    )


def upload_problems(uploads: DataFrame) -> DataFrame:
    """Return the results to report to senders: failed uploads and dropped extra columns."""
    return validate_uploads(uploads).filter(
        (col("status") != ACCEPTED) | (col("extra_columns") != "")
    )


def parse_accepted_records(uploads: DataFrame, first: int | None = None) -> DataFrame:
    """Parse the records of accepted uploads into raw strings, in the standard column order.

    ``row_no`` is 1-based within each file. Extra columns are dropped. Absent cells, empty cells and
    missing-value tokens become null. ``first`` limits the number of records per file.
    """
    row_no = col("row_no")
    column_indices = transform(
        lit(list(FILE_HEADER)),
        lambda name: array_position("header", name).cast("int") - 1,
    )
    metadata_cols = _metadata_columns(uploads)
    records_df = (
        uploads.filter(col("status") == ACCEPTED)
        .withColumn("places", column_indices)
        .select("*", posexplode("records").alias("position", "record"))
        .selectExpr(
            *metadata_cols, "places", "record", "first_row_no + position AS row_no"
        )
        .filter(row_no > 0 if first is None else row_no.between(1, first))
        # A file stored as one table value is a single chunk; repartition to parse it in parallel.
        .repartition("upload_id", row_no)
    )
    cells_df = with_column_no_pushdown(
        records_df, "cells", csv_text.parse_cells(col("record"))
    )
    ordered_cells = transform(
        "places", lambda index: null_if_missing(get("cells", index))
    )
    return with_column_no_pushdown(cells_df, "bound", ordered_cells).select(
        *metadata_cols,
        row_no,
        *(
            expr(f"get(bound, {index}) AS {name}")
            for index, name in enumerate(METRIC_COLUMNS)
        ),
    )


def preview_uploads(uploads: DataFrame, limit: int = PREVIEW_RECORDS) -> DataFrame:
    """Return the first ``limit`` records of each accepted upload for review before appending."""
    return parse_accepted_records(
        uploads.select("upload_id", *INSPECTION_COLUMNS), first=limit
    )


def _metadata_columns(uploads: DataFrame) -> list[str]:
    return [name for name in uploads.columns if name not in INSPECTION_COLUMNS]


def _with_header_names(files_df: DataFrame) -> DataFrame:
    """Add the header's column ``names``, suffixing duplicates as ``name.1``, ``name.2`` and so on.

    Duplicates are numbered within runs of equal values in the sorted header. Comparing each cell
    with all preceding cells is quadratic and would stall on a file without line endings, where the
    entire file is the header.
    """
    cell_count = size("sorted")

    def is_run_start(index: Column) -> Column:
        return ~get("sorted", index).eqNullSafe(get("sorted", index - 1))

    def suffix_duplicates(start: Column, run_index: Column) -> Column:
        name = get("sorted", start)
        end = coalesce(get("starts", run_index + 1), cell_count)
        return transform(
            array_repeat(name, end - start),
            lambda cell, index: concat_ws(
                ".", cell, when(index > 0, index.cast("string"))
            ),
        )

    sorted_df = with_column_no_pushdown(files_df, "sorted", sort_array("header"))
    run_starts = F.filter(transform("sorted", lambda _, index: index), is_run_start)
    runs_df = with_column_no_pushdown(sorted_df, "starts", run_starts)
    return with_column_no_pushdown(
        runs_df, "names", flatten(transform("starts", suffix_duplicates))
    )
