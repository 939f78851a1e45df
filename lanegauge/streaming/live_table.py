"""Streaming result tables and a handle to the queries that maintain them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lanegauge.functions.totals import sums
from lanegauge.operators.compare import null_safe_join
from lanegauge.operators.skew import hint_shuffle_unless_small
from lanegauge.sources import folders
from lanegauge.sources.scratch import materialize
from lanegauge.sources.versioned import VersionedTable

COMPACT_AFTER = 24

_INITIAL_BATCH_ID = -1
_RESULT_FOLDER = "result"


class KeyedTable:
    """A merge-on-read table with one row per key, supporting per-batch upserts and deletes.

    A batch writes only its own changes, so its cost does not depend on the size of the table.
    Readers merge the changes with the base rows, and the two are compacted periodically. Applying
    a batch is idempotent, which makes restarts safe.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        compact_after: int = COMPACT_AFTER,
    ) -> None:
        self.keys = list(keys)
        self._table = VersionedTable(spark, root)
        self._compact_after = compact_after

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> KeyedTable:
        """Open an existing table using the key columns it was created with."""
        return cls(spark, root, VersionedTable(spark, root).current().notes["keys"])

    def start_empty(self, like: DataFrame) -> None:
        """Create an empty table with the schema of ``like`` if it does not exist."""
        if not self._table.exists():
            schema = _stamped(like, _INITIAL_BATCH_ID).schema
            self._table.create(schema, batch=_INITIAL_BATCH_ID, keys=self.keys)

    def start_with(self, df: DataFrame) -> None:
        """Create the table from ``df`` if it does not exist."""
        if not self._table.exists():
            self._rebase(df, _INITIAL_BATCH_ID)

    def upsert(
        self, changes: DataFrame, batch_id: int, delete_if: Column | None = None
    ) -> DataFrame:
        """Upsert ``changes``, which must have one row per key, and return their stored copy."""
        if batch_id < self._table.current().notes["batch"]:
            raise ValueError(f"{self._table.root} is ahead of its stream's checkpoint")
        stored = self._table.append(
            _stamped(changes, batch_id, delete_if), batch=batch_id
        )
        if len(self._table.current().folders) > self._compact_after:
            self._rebase(self.read(), batch_id)
        return stored.select(*changes.columns)

    def add(
        self, deltas: DataFrame, batch_id: int, delete_if: Column | None = None
    ) -> None:
        """Add ``deltas`` to the counts stored for their keys before this batch.

        Only stored rows within the batch's range of the first key column are read.
        """
        deltas, first_key = materialize(deltas), col(self.keys[0])
        min_key, max_key = deltas.agg(F.min(first_key), F.max(first_key)).first()
        candidates = self.read(before_batch=batch_id).filter(
            first_key.between(min_key, max_key) | first_key.isNull()
        )
        matched = self._matched(candidates, deltas, "left_semi")
        sum_exprs = sums(name for name in deltas.columns if name not in self.keys)
        totals = matched.unionByName(deltas).groupBy(*self.keys).agg(*sum_exprs)
        self.upsert(totals, batch_id, delete_if)

    def read(self, before_batch: int | None = None) -> DataFrame:
        """Read the current snapshot, or the one before ``before_batch``, even during a replay."""
        if before_batch is None:
            version = self._table.current()
        else:
            version = next(
                v for v in self._table.history() if v.notes["batch"] < before_batch
            )
        df = self._table.read(replace(version, folders=version.folders[:1]))
        if len(version.folders) > 1:
            changes = self._table.read(replace(version, folders=version.folders[1:]))
            latest_first = Window.partitionBy(*self.keys).orderBy(desc("_batch"))
            latest = changes.withColumn("_age", row_number().over(latest_first)).filter(
                "_age = 1"
            )
            unchanged = self._matched(df, changes, "left_anti")
            df = unchanged.unionByName(latest.drop("_age"))
        return df.filter(~col("_deleted")).drop("_batch", "_deleted")

    def _matched(self, df: DataFrame, changes: DataFrame, how: str) -> DataFrame:
        changed_keys = hint_shuffle_unless_small(changes.select(*self.keys))
        return null_safe_join(df, changed_keys, self.keys, how)

    def _rebase(self, df: DataFrame, batch_id: int) -> None:
        clustered = df.hint("rebalance", self.keys[0]).sortWithinPartitions(
            self.keys[0]
        )
        self._table.replace(
            _stamped(clustered, batch_id), batch=batch_id, keys=self.keys
        )


def _stamped(
    df: DataFrame, batch_id: int, delete_if: Column | None = None
) -> DataFrame:
    is_deleted = lit(False) if delete_if is None else delete_if.eqNullSafe(True)
    return df.withColumns(
        {"_batch": lit(batch_id).cast("bigint"), "_deleted": is_deleted}
    )


def result_table(spark: SparkSession, root: str, keys: Sequence[str]) -> KeyedTable:
    """Return the result table of the stream that owns ``root``."""
    return KeyedTable(spark, folders.join(root, _RESULT_FOLDER), keys)


def read_result(spark: SparkSession, root: str) -> DataFrame:
    """Read a stream's result as of its last batch; safe from any process while the stream runs.

    Columns prefixed with an underscore are internal to the stream and are dropped.
    """
    df = KeyedTable.open(spark, folders.join(root, _RESULT_FOLDER)).read()
    return df.select(*(name for name in df.columns if not name.startswith("_")))


@dataclass(frozen=True)
class LiveTable:
    """A handle to started streaming queries; ``read`` returns their result at any time."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def wait(self) -> None:
        """Block until all queries terminate; if any of them fails, stop the others and raise."""
        running = list(self.queries)
        try:
            while running:
                running = [
                    query for query in running if not query.awaitTermination(timeout=5)
                ]
        finally:
            self.stop()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def start(
    writer: DataStreamWriter,
    root: str,
    every: str | None,
    checkpoint: str = "checkpoint",
) -> StreamingQuery:
    """Start a query with trigger interval ``every``, or with ``availableNow`` if it is None."""
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    checkpoint_path = folders.join(root, checkpoint)
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


def apply_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    root: str,
    every: str | None,
) -> LiveTable:
    """Start a query that updates the result by passing new or changed rows to ``process_batch``."""
    query = start(
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
        root,
        every,
    )
    return LiveTable([query], partial(read_result, stream_df.sparkSession, root))


def upsert_streaming_aggregate(
    aggregate: DataFrame,
    keys: Sequence[str],
    root: str,
    every: str | None,
    delete_if: Column | None = None,
) -> LiveTable:
    """Upsert a streaming aggregate into the result table, writing only the groups that change."""
    table = result_table(aggregate.sparkSession, root, keys)
    table.start_empty(like=aggregate)

    def upsert_batch(changes: DataFrame, batch_id: int) -> None:
        table.upsert(changes, batch_id, delete_if)

    return apply_batches(aggregate, upsert_batch, root, every)
