"""A globally sorted index over WARC archives, in which each URL's captures are contiguous.

The task that reads an archive sorts its entries into a run. The runs are range-partitioned into
shards of bounded size, and each shard does a k-way merge of its run segments with a loser tree
(Knuth, "The Art of Computer Programming", section 5.4.1). The sort key includes more than the
URL, so a URL with many captures can span several shards.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby, pairwise
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, coalesce, col, inline, lit, struct
from pyspark.sql.pandas.types import from_arrow_schema

from lanegauge.llm.warc import read_archive_files, read_records
from lanegauge.operators.skew import get_shuffle_partitions
from lanegauge.sources.scratch import materialize

_SORT_KEYS = ("url_key", "captured_at", "page_order", "archive", "offset")
_ENTRY_SCHEMA = pa.schema(
    {
        "url_key": pa.string(),
        "captured_at": pa.string(),
        "page_order": pa.int64(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "place_in_run": pa.int64(),
    }
)
_POSITION_COLUMNS = ("shard", "line", "capture_no")
_KEYS_BUFFERED_PER_RUN = 64
_ENTRIES_PER_BATCH = 8192

_URL_PATTERN = re.compile(
    r"(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www[0-9]*\.)?(?P<host>[^/?#:]*)"
    r"(?::(?:80|443)(?![^/?#]))?(?P<path>[^?#]*)\??(?P<query>[^#]*)"
)


def url_key(url: str) -> str:
    """Canonicalize a URL, lowercasing it and reversing the host so a site's pages sort together.

    Ignores the scheme, credentials, ``www``, default ports, trailing slashes, the fragment and
    the order of query parameters.
    """
    parts = _URL_PATTERN.match(url.lower())
    host = ",".join(reversed(parts["host"].strip(".").split(".")))
    query = "&".join(sorted(filter(None, parts["query"].split("&"))))
    return f"{host}){parts['path'].rstrip('/') or '/'}{'?' if query else ''}{query}"


def merge_runs(runs: Sequence[Iterable[Any]]) -> Iterator[Any]:
    """Merge sorted runs with a loser tree, using one comparison per tree level for each item."""
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    num_runs = len(iterators)

    def precedes(i: int, j: int) -> bool:
        return heads[j] is None or (heads[i] is not None and heads[i] < heads[j])

    losers = [0] * num_runs
    winners = [0] * num_runs + list(range(num_runs))
    for node in range(num_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if precedes(right, left) else (left, right)
        )

    winner = winners[1] if num_runs else None
    while num_runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = (winner + num_runs) // 2
        while node:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def build_capture_index(
    spark: SparkSession, folder: str, entries_per_shard: int = 250_000
) -> DataFrame:
    """Build an index with one entry per response or revisit record of the archives in ``folder``.

    ``shard`` and ``line`` give the global sort order: ``url_key``, ``captured_at``, ``page_id``
    (nulls first), then archive and offset. ``capture_no`` numbers each URL key's captures from 1.
    ``archive``, ``offset`` and ``length`` locate the record. Empty archives produce no entries,
    and duplicate records are kept.
    """
    runs = read_archive_files(spark, folder).mapInArrow(
        _build_sorted_runs, from_arrow_schema(_ENTRY_SCHEMA)
    )
    runs = materialize(runs)
    num_shards = max(
        get_shuffle_partitions(runs), runs.count() // entries_per_shard + 1
    )
    output_template = runs.withColumns(
        {name: lit(None).cast("bigint") for name in _POSITION_COLUMNS}
    )
    merged = materialize(
        runs.repartitionByRange(num_shards, *_SORT_KEYS)
        .sortWithinPartitions("archive", "place_in_run")
        .mapInArrow(_merge_shard, output_template.schema)
        .drop("page_order", "place_in_run")
    )
    # Safe to broadcast: there are at most two rows per shard.
    with_prior_counts = merged.join(
        broadcast(_count_prior_shard_captures(merged)), ["shard", "url_key"], "left"
    )
    capture_no = col("capture_no") + coalesce("earlier", lit(0))
    return with_prior_counts.withColumn("capture_no", capture_no).select(merged.columns)


def _build_sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            run = [
                {
                    **record._replace(payload=None)._asdict(),
                    "url_key": url_key(record.url),
                    "page_order": (
                        -(2**63) if record.page_id is None else record.page_id
                    ),
                    "archive": path.rpartition("/")[2],
                }
                for record in read_records(content.as_py())
            ]
            run.sort(key=itemgetter(*_SORT_KEYS))
            for position, entry in enumerate(run):
                entry["place_in_run"] = position
            yield pa.RecordBatch.from_pylist(run, _ENTRY_SCHEMA)


def _merge_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge a shard's sorted run segments, which arrive consecutively, and number the entries."""
    input_batches = list(batches)
    if not input_batches:
        return
    entries = pa.concat_batches(input_batches)
    keys = entries.select(_SORT_KEYS)
    archive_ids = entries["archive"].dictionary_encode().indices.to_numpy()
    run_bounds = [0, *(np.flatnonzero(np.diff(archive_ids)) + 1).tolist(), len(entries)]

    def iter_run_keys(start: int, stop: int) -> Iterator[tuple]:
        for row_indices in batched(range(start, stop), _KEYS_BUFFERED_PER_RUN):
            yield from zip(
                *keys.slice(row_indices[0], len(row_indices)).to_pydict().values(),
                row_indices,
            )

    merged = merge_runs(
        [iter_run_keys(start, stop) for start, stop in pairwise(run_bounds)]
    )
    url_groups = (enumerate(group, 1) for _, group in groupby(merged, itemgetter(0)))
    captures = (capture for group in url_groups for capture in group)
    shard = TaskContext.get().partitionId()
    lines = (
        (key[-1], shard, line, capture_no)
        for line, (capture_no, key) in enumerate(captures)
    )
    for chunk in batched(lines, _ENTRIES_PER_BATCH):
        row_indices, *positions = map(pa.array, zip(*chunk))
        yield pa.record_batch(
            [*entries.take(row_indices).columns, *positions],
            [*_ENTRY_SCHEMA.names, *_POSITION_COLUMNS],
        )


def _count_prior_shard_captures(merged: DataFrame) -> DataFrame:
    """Count captures in preceding shards (``earlier``) for each shard's first and last URL key."""
    boundaries = merged.groupBy("shard").agg(
        F.min(struct("url_key", lit(0).cast("bigint").alias("capture_no"))).alias(
            "first"
        ),
        F.max(struct("url_key", "capture_no")).alias("last"),
    )
    url_window = Window.partitionBy("url_key").orderBy("shard")
    prior_count = F.sum("capture_no").over(
        url_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    boundary_keys = boundaries.select("shard", inline(array("first", "last")))
    return boundary_keys.select(
        "shard", "url_key", prior_count.alias("earlier")
    ).distinct()
