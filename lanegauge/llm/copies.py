"""Exact deduplication, so that a similarity search processes identical content only once."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, min_by, struct

from lanegauge.sources.scratch import materialize


@dataclass(frozen=True)
class DuplicateGroups:
    """``originals`` holds the smallest id of each duplicate group; ``members`` holds every id."""

    originals: DataFrame
    members: DataFrame


def find_exact_duplicates(fingerprints: DataFrame) -> DuplicateGroups:
    """Group rows of ``id``, ``version``, ``digest`` and ``size`` by digest.

    Rows that share an id are counted in ``n_rows`` and deduplicated to the smallest version. A row
    with a null digest is treated as unique. Each member gets its group's canonical id
    (``original``) and member count (``copies``).
    """
    min_version = F.min(struct("version", "digest", "size")).alias("chosen")
    by_id = fingerprints.groupBy("id").agg(min_version, count("*").alias("n_rows"))
    by_id = by_id.select("id", "chosen.*", "n_rows")
    originals = materialize(
        by_id.filter(isnotnull("digest"))
        .groupBy("digest", "size")
        .agg(
            F.min("id").alias("id"),
            min_by("version", "id").alias("version"),
            count("*").alias("copies"),
        )
    )
    duplicate_groups = originals.filter("copies > 1").select(
        "digest", col("id").alias("original"), "copies"
    )
    members = by_id.join(duplicate_groups, "digest", "left").withColumns(
        {"original": coalesce("original", "id"), "copies": coalesce("copies", lit(1))}
    )
    return DuplicateGroups(originals, members.drop("digest"))
