"""Compute the effect of appending inspected uploads or applying them as corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    max_by,
    struct,
    xxhash64,
)

from lanegauge.columns import LANE_KEYS, MEASURES
from lanegauge.functions.totals import sums
from lanegauge.operators.compare import null_safe_join
from lanegauge.operators.running import with_running_aggregates, sum_before
from lanegauge.reports.cleaning import clean_metrics
from lanegauge.operators.sieve import bloom_semi_join
from lanegauge.sources.scratch import materialize
from lanegauge.uploads.parsing import ACCEPTED, parse_accepted_records, validate_uploads

# Cleaned rows that match on these columns describe the same metrics. Comparison is null-safe.
BUSINESS_KEY = ("reporting_date", "destination_city", "seller_type", "payment_norm")

_ARRIVAL_ORDER = ("received_at", "upload_id")


def union_accepted_uploads(metrics: DataFrame, uploads: DataFrame) -> DataFrame:
    """Union the cleaned dataset with the accepted records, which keep their upload columns."""
    return metrics.unionByName(
        clean_metrics(parse_accepted_records(uploads)), allowMissingColumns=True
    )


def append_impact(metrics: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return the dataset's size before and after appending each accepted upload in arrival order.

    The current counts cover cleaned rows; the incoming counts cover all records. Intermediate
    dataset states are never rebuilt: each seller and city is attributed to the upload it first
    appears in, with existing rows ordered first, and the counts are summed as running totals.
    """
    lanes = materialize(
        union_accepted_uploads(metrics, uploads)
        .groupBy(*_ARRIVAL_ORDER, *LANE_KEYS)
        .count()
    )
    first_seen = (
        lanes.unpivot(list(_ARRIVAL_ORDER), list(LANE_KEYS), "dimension", "member")
        .filter(col("member").isNotNull())
        .groupBy("dimension", "member")
        .agg(F.min(struct(*_ARRIVAL_ORDER)).alias("first"))
        .select("first.*", "dimension")
    )
    accepted_files = validate_uploads(uploads).filter(col("status") == ACCEPTED)
    upload_counts = (
        accepted_files.select(*_ARRIVAL_ORDER, "row_count")
        .unionByName(lanes.select(*_ARRIVAL_ORDER, "count"), allowMissingColumns=True)
        .unionByName(first_seen, allowMissingColumns=True)
        .groupBy(*_ARRIVAL_ORDER)
        .agg(
            F.sum("row_count").alias("incoming_rows"),
            F.sum("count").alias("clean_rows"),
            count_if(col("dimension") == "seller_type").alias("new_sellers"),
            count_if(col("dimension") == "destination_city").alias("new_cities"),
        )
    )
    running_totals = {
        "current_rows": sum_before(col("clean_rows")),
        "current_sellers": sum_before(col("new_sellers")),
        "current_cities": sum_before(col("new_cities")),
    }
    return (
        with_running_aggregates(upload_counts, _ARRIVAL_ORDER, **running_totals)
        .filter(col("upload_id").isNotNull())
        .select("upload_id", "incoming_rows", *running_totals)
        .withColumn("total_after", col("current_rows") + col("incoming_rows"))
    )


def double_counted_keys(metrics: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return the business keys that have multiple rows once the uploads are appended.

    ``versions`` is 1 for exact duplicates. ``excess_volume`` is the total volume minus that of
    the largest row.
    """
    records = materialize(clean_metrics(parse_accepted_records(uploads)))
    combined = metrics.unionByName(records, allowMissingColumns=True)
    key_hash = xxhash64(*BUSINESS_KEY).alias("digest")
    duplicate_hashes = materialize(
        combined.groupBy(key_hash).count().filter("count > 1").drop("count")
    )

    def group_candidates(df: DataFrame) -> GroupedData:
        # The Bloom filter has a fixed size. The final filter removes its few false positives.
        return bloom_semi_join(
            df.select("*", key_hash), duplicate_hashes, ["digest"]
        ).groupBy(*BUSINESS_KEY)

    # In one aggregation, the two distinct counts would expand each row to three full-width copies.
    key_stats = group_candidates(combined).agg(
        count("*").alias("row_count"),
        count_distinct(*MEASURES).alias("versions"),
        (F.sum("phin") - F.max("phin")).alias("excess_volume"),
    )
    upload_counts = group_candidates(records).agg(
        count_distinct("upload_id").alias("upload_count")
    )
    return (
        key_stats.unionByName(upload_counts, allowMissingColumns=True)
        .groupBy(*BUSINESS_KEY)
        .agg(
            *sums(["row_count", "upload_count", "versions"]),
            F.max("excess_volume").alias("excess_volume"),
        )
        .filter("row_count > 1")
    )


def get_latest_corrections(uploads: DataFrame) -> DataFrame:
    """Return the latest cleaned record for each uploaded business key, with its ``upload_id``.

    Records are ordered by upload arrival, then by row number within the upload.
    """
    latest = max_by(struct(*MEASURES, "upload_id"), struct(*_ARRIVAL_ORDER, "row_no"))
    return (
        clean_metrics(parse_accepted_records(uploads))
        .groupBy(*BUSINESS_KEY)
        .agg(latest.alias("newest"))
        .select(*BUSINESS_KEY, "newest.*")
    )


def upsert_corrections(stored: DataFrame, corrections: DataFrame) -> DataFrame:
    """Replace all stored rows of each corrected business key, or insert it if it is new."""
    keys = corrections.select(*BUSINESS_KEY)
    return null_safe_join(stored, keys, BUSINESS_KEY, "left_anti").unionByName(
        corrections
    )
