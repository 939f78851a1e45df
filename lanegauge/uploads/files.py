"""Inspect uploaded files of any size, parallelizing each across as many tasks as it needs.

Files are read as lines, in input splits, and the lines are grouped into chunks. A chunk may start
inside a quoted cell, so its final quote state is computed for both cases, and a pass over these
small summaries resolves the actual state. Text that continues an earlier record is then moved to
the chunk where that record starts, producing pieces that contain only complete records.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    floor,
    from_json,
    get,
    inline,
    is_valid_utf8,
    lag,
    last,
    lead,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    replace,
    size,
    sort_array,
    struct,
    substr,
    substring_index,
    timestamp_millis,
    url_decode,
    when,
    xxhash64,
)

from lanegauge.functions import csv_text
from lanegauge.sources import folders
from lanegauge.sources.scratch import materialize
from lanegauge.sources.tables import inbox_reader
from lanegauge.uploads.parsing import file_status, max_cell_count

LINES_PER_CHUNK = 4096

# Like Spark, skip names that start with a dot or an underscore, such as temporary files.
_UPLOAD_NAME_PATTERN = re.compile(r"[^._].*\.csv", re.IGNORECASE | re.DOTALL)
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LISTING_SCHEMA = (
    "array<struct<name: string, path: string, size: bigint, modified_ms: bigint>>"
)
_MAX_FILES_PER_BATCH = 10_000
_BYTE_ORDER_MARK_BYTES = 3


def read_upload_files(
    spark: SparkSession, path: str, lines_per_chunk: int = LINES_PER_CHUNK
) -> DataFrame:
    """Inspect a ``*.csv`` file or a folder of them, identifying each by path and modification time.

    A file that is empty or not valid UTF-8 gets the status ``unreadable``.
    """
    return materialize(
        _inspect_files(spark, _list_upload_files(spark, path), lines_per_chunk)
    )


def watch_inbox(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ``name`` of each file moved into ``folder``, without opening the files."""
    reader = inbox_reader(spark, files_per_batch=_MAX_FILES_PER_BATCH)
    files = reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA).load(folder)
    return files.select(substring_index("path", "/", -1).alias("name"))


def inspect_arrivals(names: DataFrame, folder: str) -> DataFrame:
    """Inspect a ``watch_inbox`` batch, plus all empty files, for which Spark emits no rows."""
    batch_names = {name for (name,) in names.collect()}
    inbox_files = _list_upload_files(names.sparkSession, folder)
    files = [file for file in inbox_files if file.name in batch_names or not file.size]
    return _inspect_files(names.sparkSession, files, LINES_PER_CHUNK)


def _list_upload_files(spark: SparkSession, path: str) -> list[folders.FileInfo]:
    return [
        file
        for file in folders.list_files(spark, path)
        if _UPLOAD_NAME_PATTERN.fullmatch(file.name)
    ]


def _inspect_files(
    spark: SparkSession, files: Sequence[folders.FileInfo], lines_per_chunk: int
) -> DataFrame:
    pieces = materialize(
        _regroup_on_record_boundaries(
            materialize(_read_chunks(spark, files, lines_per_chunk))
        )
    )
    file_window = Window.partitionBy("name")
    n_records = col("n_records")
    first_record = min_by("first_record", when(n_records > 0, col("piece"))).over(
        file_window
    )
    piece_metadata = pieces.select(
        "name",
        "piece",
        (F.sum(n_records).over(file_window.orderBy("piece")) - n_records).alias(
            "first_row_no"
        ),
        csv_text.parse_cells(first_record).alias("header"),
        F.max("widest").over(file_window).alias("widest"),
        bool_and("intact").over(file_window).alias("intact"),
        (F.sum(n_records).over(file_window) - 1).alias("row_count"),
    )
    listing = from_json(
        lit(json.dumps([file._asdict() for file in files])), _LISTING_SCHEMA
    )
    non_empty_pieces = pieces.filter(n_records > 0).select("name", "piece", "records")
    modified_at = timestamp_millis("modified_ms")
    return (
        spark.range(1)
        .select(inline(listing))
        .join(
            piece_metadata.join(non_empty_pieces, ["name", "piece"], "left_semi"),
            "name",
            "left",
        )
        .join(non_empty_pieces, ["name", "piece"], "left")
        .select(
            xxhash64("path", modified_at).alias("upload_id"),
            col("name").alias("file_name"),
            modified_at.cast("timestamp_ntz").alias("received_at"),
            "records",
            coalesce("first_row_no", lit(0)).alias("first_row_no"),
            "header",
            file_status(col("header"), col("widest"), col("intact")).alias("status"),
            "row_count",
        )
    )


def _read_chunks(
    spark: SparkSession, files: Sequence[folders.FileInfo], lines_per_chunk: int
) -> DataFrame:
    """Read each file as ``text`` chunks of consecutive lines, with their possible quote states.

    ``if_plain`` and ``if_quoted`` indicate whether a chunk ends inside quotes when it starts
    outside or inside them, respectively. ``all_rest`` is true if no record begins in the chunk
    when it starts inside quotes.
    """
    lines = spark.read.text(
        [folders.escape_glob(file.path) for file in files], lineSep="\n"
    )
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    line_id, text = col("number"), col("text")
    position = struct(
        "_metadata.file_block_start", floor(line_id / lines_per_chunk).alias("chunk")
    )
    sorted_lines = sort_array(collect_list(struct(line_id, "value"))).getField("value")
    return (
        lines.withColumn("number", monotonically_increasing_id())
        .groupBy(
            file_name.alias("name"), col("_metadata.file_size"), position.alias("place")
        )
        .agg(concat(array_join(sorted_lines, "\n"), lit("\n")).alias("text"))
        .withColumn("bytes", octet_length(text))
        .withColumn("if_plain", ~csv_text.has_closed_quotes(text))
        .withColumn("if_quoted", ~csv_text.has_closed_quotes(concat(lit('"'), text)))
        .withColumn("all_rest", csv_text.extract_record_remainder(text) == text)
    )


def _regroup_on_record_boundaries(chunks: DataFrame) -> DataFrame:
    """Regroup chunks into numbered pieces of complete ``records``."""
    file_window = Window.partitionBy("name")
    running_window = file_window.orderBy("place")
    if_plain = col("if_plain")
    if_quoted = col("if_quoted")
    # A chunk preserves, flips or sets the quote state, so the state is determined by the last
    # chunk that set it and the number of flips since.
    flip_count = col("flips")
    last_set = last(
        when(if_plain == if_quoted, if_plain.cast("int") - flip_count), ignorenulls=True
    )
    # The reader strips a byte-order mark and does not report whether the file ends in a newline.
    extra_bytes = F.sum("bytes").over(file_window) - col("file_size")
    is_last = lead("place").over(running_window).isNull()
    quote_states = (
        chunks.withColumn("flips", count_if(if_plain & ~if_quoted).over(running_window))
        .withColumn(
            "ends_quoted",
            (coalesce(last_set.over(running_window), lit(0)) + flip_count) % 2 != 0,
        )
        .withColumn(
            "starts_quoted", lag("ends_quoted", default=False).over(running_window)
        )
        .withColumn("opens", expr("if(starts_quoted AND all_rest, 0, 1)"))
        .select(
            "name",
            "place",
            "starts_quoted",
            "opens",
            F.sum("opens").over(running_window).alias("opened"),
            (is_last & col("ends_quoted")).alias("cut_off"),
            (is_last & extra_bytes.isin(1, 1 - _BYTE_ORDER_MARK_BYTES)).alias(
                "unended"
            ),
        )
    )

    text = col("text")
    fragments = (
        chunks.join(quote_states, ["name", "place"])
        .withColumn("intact", is_valid_utf8(text) & ~col("cut_off"))
        .withColumn("text", left(text, length(text) - col("unended").cast("int")))
        .withColumn(
            "head", when(col("starts_quoted"), csv_text.extract_record_remainder(text))
        )
        .withColumn("body", substr(text, coalesce(length("head"), lit(0)) + 1))
        .selectExpr(
            "name",
            "place",
            "intact",
            "stack(2, opened - opens, head, opened, body) (piece, text)",
        )
    )
    sorted_fragments = sort_array(collect_list(struct("place", "text"))).getField(
        "text"
    )
    # Prepend an empty line so that a byte-order mark in the middle of a file is not stripped.
    records = csv_text.split_records(
        concat(lit("\n"), array_join(sorted_fragments, ""))
    )
    return (
        fragments.groupBy("name", "piece")
        .agg(records.alias("records"), bool_and("intact").alias("intact"))
        .withColumn("n_records", size("records"))
        .withColumn("first_record", get("records", 0))
        .withColumn("widest", max_cell_count(col("records")))
    )
