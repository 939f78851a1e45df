"""Export reports as CSV, with headers and unformatted values, in display order.

Each export is a folder of part files; reading them in file name order preserves the row order.
A small report produces a single file. Existing exports are never overwritten.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, floor, regexp_replace, sha2, substring
from pyspark.sql.types import StructType

from lanegauge.columns import LANE_KEYS
from lanegauge.operators.skew import get_shuffle_partitions
from lanegauge.reports.presentation import LABELS, label_report
from lanegauge.sources import folders
from lanegauge.sources.csv_files import csv_writer, read_csv
from lanegauge.sources.scratch import materialize

ROWS_PER_FILE = 1_000_000

_UNSAFE_CHARS_PATTERN = "[^A-Za-z0-9]+"
_MAX_SLUG_LENGTH = 40
_DIGEST_LENGTH = 20


def export_name(label: str) -> str:
    """Build a unique, path-safe file name for a seller or city label.

    The digest distinguishes ``QW/2`` from ``QW-2``, and ``qza`` from ``QZA`` even on a
    case-insensitive file system.
    """
    slug = re.sub(_UNSAFE_CHARS_PATTERN, "-", label)[:_MAX_SLUG_LENGTH]
    return f"{slug}-{hashlib.sha256(label.encode()).hexdigest()[:_DIGEST_LENGTH]}"


def export_name_column(label: Column) -> Column:
    """Return the column expression equivalent of ``export_name``."""
    slug = substring(
        regexp_replace(label, _UNSAFE_CHARS_PATTERN, "-"), 1, _MAX_SLUG_LENGTH
    )
    return concat_ws("-", slug, substring(sha2(label, 256), 1, _DIGEST_LENGTH))


def export_report(report: DataFrame, folder: str, kind: str, *name_parts: str) -> str:
    """Write a report under ``folder``, named from ``name_parts`` and ``kind``; return its path."""
    path = folders.child_path(folder, "_".join([*map(export_name, name_parts), kind]))
    csv_writer(label_report(report)).save(path)
    return path


def read_export(report: DataFrame, path: str) -> DataFrame:
    """Read the export of ``report`` back using the report's original column names."""
    export_schema = StructType(
        [field for field in report.schema if field.name in LABELS]
    )
    return read_csv(report.sparkSession, path, export_schema)


def export_seller_pack(
    trends: DataFrame, folder: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Write ``lane_trends`` partitioned by seller and sorted by city and date, then read it back.

    Each ``seller=<export name>`` partition normally holds one file. Sellers with more than
    ``rows_per_file`` rows are split at city boundaries so that multiple tasks can write them.
    """
    trends = materialize(trends)
    cumulative_window = Window.partitionBy("seller_type").orderBy("destination_city")
    row_offset = F.sum("count").over(cumulative_window) - col("count")
    lane_partitions = (
        trends.groupBy(*LANE_KEYS)
        .count()
        .select(
            *LANE_KEYS,
            export_name_column(col("seller_type")).alias("seller"),
            floor(row_offset / rows_per_file).alias("part"),
        )
    )
    sorted_df = (
        trends.join(lane_partitions, list(LANE_KEYS))
        .repartitionByRange(get_shuffle_partitions(trends), "seller", "part")
        .select(*trends.columns, "seller")
        .sortWithinPartitions("seller", "destination_city", "reporting_date")
    )
    csv_writer(sorted_df).partitionBy("seller").save(folder)
    return read_csv(trends.sparkSession, folder, trends.schema).select(*trends.columns)
