"""Stream state, hash-bucketed by key so that a small batch reads only a fraction of it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from lanegauge.operators.sieve import bloom_semi_join
from lanegauge.operators.skew import hint_shuffle_unless_small
from lanegauge.sources.versioned import DayPartitionedTable
from lanegauge.streaming.live_table import COMPACT_AFTER

BATCH_COLUMN = "_batch"

_BUCKET_COLUMN = "id_bucket"
_ROWS_PER_BUCKET = 2_000_000
_MIN_BUCKETS = 32


class BucketedLog:
    """An append-only log partitioned by hash bucket of ``key``.

    Each row records its batch ID in ``BATCH_COLUMN``. ``fold`` may merge the rows of a key
    whenever a bucket is compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: str,
        fold: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        self._table = DayPartitionedTable(spark, root, _BUCKET_COLUMN)
        self._key = key
        self._fold = fold

    def start_with(self, df: DataFrame, sized_like: DataFrame) -> None:
        """Create the log if it does not exist, with enough buckets for ``sized_like``'s rows."""
        if not self._table.exists():
            buckets = max(sized_like.count() // _ROWS_PER_BUCKET, _MIN_BUCKETS)
            self._table.replace(
                self._stamped(df, -1, buckets), buckets=buckets, batch=-1
            )

    def add(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Idempotently append a batch's rows and return their stored copy."""
        metadata = self._table.current().notes
        if metadata["batch"] < batch_id:
            # Compact before appending, so rows that a replay must distinguish are never merged.
            self._table.compact(COMPACT_AFTER, self._fold)
            tagged = self._stamped(df, batch_id, metadata["buckets"])
            stored = self._table.append(tagged, batch=batch_id)
        else:
            stored = self._table.read().filter(col(BATCH_COLUMN) == batch_id)
        return stored.select(*df.columns)

    def rows_for(self, lookup_df: DataFrame, before_batch: int = 0) -> DataFrame:
        """Return earlier batches' rows for the keys in ``lookup_df``, reading only their buckets.

        A fixed-size Bloom filter drops most non-matching rows in those buckets before the shuffle.
        """
        keys = lookup_df.select(self._key)
        candidates = bloom_semi_join(
            self.buckets_of(lookup_df, before_batch), keys, [self._key]
        )
        return candidates.join(
            hint_shuffle_unless_small(keys.distinct()), self._key, "left_semi"
        )

    def buckets_of(self, lookup_df: DataFrame, before_batch: int = 0) -> DataFrame:
        """Return all earlier batches' rows in the buckets that hold the keys in ``lookup_df``."""
        bucket = self._bucket(self._table.current().notes["buckets"])
        bucket_ids = {
            bucket_id for (bucket_id,) in lookup_df.select(bucket).distinct().collect()
        }
        return (
            self._table.read_days(bucket_ids)
            .filter(col(BATCH_COLUMN) < before_batch)
            .drop(_BUCKET_COLUMN)
        )

    def _bucket(self, buckets: int) -> Column:
        return pmod(xxhash64(self._key), lit(buckets)).cast("int")

    def _stamped(self, df: DataFrame, batch_id: int, buckets: int) -> DataFrame:
        batch_id_col = lit(batch_id).cast("bigint")
        return df.withColumns(
            {BATCH_COLUMN: batch_id_col, _BUCKET_COLUMN: self._bucket(buckets)}
        )
