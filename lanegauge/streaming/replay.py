"""Replay stored tables through a stream, to test it or to backfill a new one."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from lanegauge.functions.dates import seconds_between
from lanegauge.sources import folders
from lanegauge.sources.tables import inbox_reader
from lanegauge.streaming.live_table import LiveTable

_QUANTILE_RELATIVE_ERROR = 0.01


@dataclass(frozen=True)
class Feed:
    """A table and its arrival timestamp column; without one, rows arrive in pseudo-random order."""

    rows: DataFrame
    arrived_at: str | None = None

    def arrival(self) -> Column:
        """Return a numeric sort key that orders rows by arrival, earliest first."""
        if self.arrived_at is None:
            return F.hash(*self.rows.columns).cast("double")
        return seconds_between(expr("TIMESTAMP_NTZ '1970-01-01'"), col(self.arrived_at))

    def write_deliveries(self, path: str, num_batches: int) -> None:
        """Write the rows in batches of roughly equal size; rows with a null timestamp go last."""
        with_arrival = self.rows.withColumn("_arrival", self.arrival())
        probabilities = [index / num_batches for index in range(1, num_batches)]
        bounds = with_arrival.approxQuantile(
            "_arrival", probabilities, _QUANTILE_RELATIVE_ERROR
        )
        batch_index = sum(
            ((col("_arrival") > bound).cast("int") for bound in bounds), lit(0)
        )
        batched = with_arrival.withColumn(
            "delivery", coalesce(batch_index, lit(num_batches - 1))
        )
        batched.drop("_arrival").write.partitionBy("delivery").parquet(path)


def replay(
    start_stream: Callable[..., LiveTable],
    folder: str,
    *feeds: Feed,
    num_batches: int = 3,
) -> DataFrame:
    """Run ``start_stream(*inputs, root)`` over entire tables and return its final result.

    The rows are moved into the stream's inboxes in batches. The stream is stopped after each
    batch and restarted from its checkpoint for the next. ``folder`` must be unused.
    """
    if num_batches < 1:
        raise ValueError("a replay needs at least one delivery")
    spark = feeds[0].rows.sparkSession
    feed_dirs = [folders.join(folder, f"feed-{index}") for index in range(len(feeds))]
    inputs = []
    for feed, feed_dir in zip(feeds, feed_dirs):
        feed.write_deliveries(folders.join(feed_dir, "waiting"), num_batches)
        reader = inbox_reader(spark).schema(feed.rows.schema)
        inputs.append(reader.parquet(folders.join(feed_dir, "inbox", "*")))
    for index in range(num_batches):
        for feed_dir in feed_dirs:
            staging_dir = folders.join(feed_dir, "waiting", f"delivery={index}")
            if folders.exists(spark, staging_dir):
                folders.commit_path(
                    spark, staging_dir, folders.join(feed_dir, "inbox", str(index))
                )
        live_table = start_stream(*inputs, folders.join(folder, "stream"))
        live_table.wait()
    return live_table.read()
