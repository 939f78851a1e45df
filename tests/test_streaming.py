"""Tests for streaming queries, using manually written input and restarts between batches."""

from __future__ import annotations

import os
from datetime import datetime, timedelta
from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lanegauge.jobs.refresh import refresh_metrics
from lanegauge.metrics import scope
from lanegauge.metrics.stages import attempt_stage
from lanegauge.reports.cleaning import load_metrics
from lanegauge.sources.dataset import MetricsDataset
from lanegauge.sources.tables import stream_table
from lanegauge.sources.versioned import VersionedTable
from lanegauge.streaming import attempts, ledger, reports, shipments, uploads
from lanegauge.streaming.live_table import KeyedTable
from lanegauge.uploads.files import inspect_arrivals, watch_inbox
from tests.support import (
    HEADER,
    build_arrow_table,
    format_csv_record,
    create_df,
    collect_plan_metrics,
    rows,
    settings,
    sources,
)

NOON = datetime(2024, 2, 10, 12)


class Inbox:
    """A streaming source directory where tests write input rows for one table."""

    def __init__(self, spark, parent_dir, name):
        self.name = name
        self.folder = parent_dir / name
        self.numbers = count()
        self.folder.mkdir()
        self.stream = stream_table(spark, name, str(self.folder))

    def deliver(self, *records):
        staging_path = self.folder / "_draft"
        pq.write_table(build_arrow_table(self.name, records), staging_path)
        staging_path.rename(self.folder / f"{next(self.numbers)}.parquet")


@pytest.fixture
def inbox(spark, tmp_path):
    return partial(Inbox, spark, tmp_path)


@pytest.fixture
def root(tmp_path):
    return tmp_path / "stream"


def catch_up(live_table, *columns):
    live_table.wait()
    return rows(live_table.read(), *columns)


def delete_last_commit(checkpoint_dir):
    """Simulate a crash between writing a batch and committing it to the checkpoint."""
    commits_dir = checkpoint_dir / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    for checksum in commits_dir.glob(f"*{last_batch_id}.crc*"):
        checksum.unlink()


def test_keyed_table_upsert_is_idempotent_across_compaction(spark, tmp_path):
    def create_kv_df(*pairs):
        return create_df(spark, "key string, value int", pairs)

    target = KeyedTable(spark, str(tmp_path), ["key"], compact_after=3)
    target.start_with(create_kv_df(("a", 1), (None, 1)))
    state = {"a": 1, None: 1}
    batches = [
        [("b", 2), (None, 2)],
        [("a", None)],
        [],
        [("a", 3), ("b", None)],
        [("c", None)],
    ]
    for batch_id, batch in enumerate(batches):
        for _ in range(2):
            target.upsert(
                create_kv_df(*batch), batch_id, delete_if=col("value").isNull()
            )
        assert dict(rows(target.read(before_batch=batch_id))) == state
        state = {
            key: value
            for key, value in (state | dict(batch)).items()
            if value is not None
        }
        assert rows(target.read()) == rows(create_kv_df(*state.items()))
    assert rows(KeyedTable.open(spark, str(tmp_path)).read()) == rows(target.read())
    with pytest.raises(ValueError, match="ahead of its stream"):
        target.upsert(create_kv_df(), batch_id=0)


@pytest.mark.parametrize(("changed", "broadcast"), [(10, [10]), (20_000, [])])
def test_keys_that_are_small_only_on_disk_are_not_broadcast(
    spark, tmp_path, changed, broadcast
):
    def create_groups_df(num_rows, value):
        key_exprs = ("string(id div 200) AS city", "string(id % 200) AS seller")
        return spark.range(num_rows, numPartitions=1).selectExpr(
            *key_exprs, f"{value} AS value"
        )

    target = KeyedTable(spark, str(tmp_path), ["city", "seller"])
    target.start_with(create_groups_df(30_000, 0))
    target.upsert(create_groups_df(changed, 1), batch_id=0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "40k"}):
        totals_df = target.read().agg(F.count("*"), F.sum("value"))
        broadcast_rows = collect_plan_metrics(
            totals_df, "BroadcastExchange", "numOutputRows"
        )
    assert rows(totals_df) == [(30_000, changed)]
    assert [n for _, n in broadcast_rows] == broadcast


@pytest.fixture
def uploads_folder(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def bind_file_stream(spark, start_stream, folder, *args):
    inspect = partial(inspect_arrivals, folder=str(folder))
    return partial(
        start_stream, watch_inbox(spark, str(folder)), *args, inspect=inspect
    )


def test_uploaded_files_of_any_size_are_ingested_once(spark, uploads_folder, root):
    ingest = bind_file_stream(spark, uploads.ingest_uploads, uploads_folder, str(root))
    (uploads_folder / "huge.csv").write_text(
        "\n".join([HEADER, *[format_csv_record()] * 100])
    )
    (uploads_folder / "bad.csv").write_text(HEADER.replace("DHin", "dhin"))
    row_numbers = [(i + 1,) for i in range(100)]
    with settings(spark, {"spark.sql.sources.binaryFile.maxLength": "1000"}):
        assert catch_up(ingest(), "row_no") == row_numbers

    delete_last_commit(root / "checkpoint")
    (uploads_folder / "old copy.csv").write_text(f"{HEADER}\n{format_csv_record()}\n")
    os.utime(uploads_folder / "old copy.csv", (10**9, 10**9))
    assert catch_up(ingest(), "row_no") == [(1,), *row_numbers]
    (uploads_folder / "empty.csv").touch()
    ingest().wait()
    problems_df = VersionedTable(spark, str(root / "problems")).read()
    assert rows(problems_df, "file_name", "status", "missing_columns") == [
        ("bad.csv", "rejected", "DHin"),
        ("empty.csv", "unreadable", None),
    ]


def test_streamed_uploads_remain_in_dataset_until_next_refresh(
    spark, inbox, tmp_path, root
):
    dataset = MetricsDataset(spark, str(tmp_path / "dataset"))
    files = inbox("uploads")
    refresh = partial(refresh_metrics, sources(spark, [{}]), dataset, NOON.date())
    start_dashboard = partial(uploads.live_dashboard, files.stream, str(root), dataset)
    columns = ("published_rows", "uploaded_rows", "volume")

    def send_upload(upload_id, volume):
        files.deliver(
            {
                "upload_id": upload_id,
                "csv_text": f"{HEADER}\n{format_csv_record(phin=volume)}",
            }
        )

    refresh()
    send_upload(1, "10")
    assert catch_up(start_dashboard(), *columns) == [(1, 1, 11.0)]
    delete_last_commit(root / "checkpoint")
    send_upload(2, "100")
    assert catch_up(live_table := start_dashboard(), *columns) == [(1, 2, 111.0)]
    assert rows(load_metrics(spark, dataset.root), "phin") == [
        (1.0,),
        (10.0,),
        (100.0,),
    ]

    refresh()
    assert rows(live_table.read(), *columns) == [(1, 0, 1.0)]
    delete_last_commit(root / "checkpoint")
    send_upload(3, "1000")
    assert catch_up(start_dashboard(), *columns) == [(1, 1, 1001.0)]


def test_live_rollup_is_readable_after_every_batch(inbox, root):
    metric_rows = inbox("metric_rows")
    live_table = reports.live_rollup(metric_rows.stream, str(root), every="0 seconds")
    try:
        assert rows(live_table.read()) == []
        for volume, expected_rate in (("1", 100.0), ("7", 25.0)):
            metric_rows.deliver({"phin": volume, "conv_num": "1"})
            live_table.queries[0].processAllAvailable()
            assert rows(live_table.read(), "conv_pct") == [(expected_rate,)]
    finally:
        live_table.stop()


def test_breach_alert_is_raised_updated_and_cleared(inbox, root):
    metric_rows = inbox("metric_rows")
    steps = [((10, 49), []), ((0, 1), [(20.0,)]), ((5, 50), [(15.0,)]), ((0, 50), [])]
    for (breach_num, breach_den), expected in steps:
        metric_rows.deliver(
            {"breach_num": str(breach_num), "breach_den": str(breach_den)}
        )
        actual = catch_up(
            reports.breach_alerts(metric_rows.stream, str(root)), "breach_pct"
        )
        assert actual == expected


def test_resent_attempt_is_counted_once_per_measure(spark, inbox, root):
    tasks = inbox("tasks")
    inputs = sources(spark, [{}])
    columns = ("destination_city", "total_attempts", "total_delivered_attempts")
    for actioned_flag, expected_delivered in ((0, 0), (1, 1), (1, 1)):
        tasks.deliver({"actioned_flag": actioned_flag}, {"tracking_id": None})
        live_table = attempts.live_attempt_stage(
            tasks.stream, str(root), inputs.shipments, inputs.geo
        )
        assert catch_up(live_table, *columns) == [
            (None, 0, 0),
            ("A", 1, expected_delivered),
        ]


def test_new_attempts_are_written_only_to_ledger(spark, inbox, root, monkeypatch):
    materialized_counts = []
    materialize = attempts.materialize

    def spy_materialize(df):
        materialized_counts.append(df.count())
        return materialize(df)

    monkeypatch.setattr(attempts, "materialize", spy_materialize)
    tasks = inbox("tasks")
    inputs = sources(spark, [{}])
    run = partial(
        attempts.live_attempt_stage,
        tasks.stream,
        str(root),
        inputs.shipments,
        inputs.geo,
    )
    tasks.deliver(*({"tasklist_id": i} for i in range(20)), *[{}] * 30)
    assert catch_up(run(), "total_attempts") == [(20,)]
    delete_last_commit(root / "checkpoint")
    assert catch_up(run(), "total_attempts") == [(20,)]
    assert VersionedTable(spark, str(root / "attempts")).read().count() == 20
    assert materialized_counts == [0, 0]


def test_small_batch_lookup_prunes_ledger_buckets(spark, root):
    keys_df = spark.range(3200).selectExpr("string(id) AS key")
    bucketed_log = ledger.BucketedLog(spark, str(root), "key")
    bucketed_log.start_with(keys_df, sized_like=keys_df)
    result_df = bucketed_log.rows_for(keys_df.filter("key IN ('7', '8')"))
    assert rows(result_df, "key") == [("7",), ("8",)]
    assert (
        sum(
            n
            for _, n in collect_plan_metrics(result_df, "Scan parquet", "numOutputRows")
        )
        < 300
    )


def test_streaming_counts_match_batch_with_hot_and_colliding_keys(
    spark, inbox, root, monkeypatch
):
    monkeypatch.setattr(ledger, "COMPACT_AFTER", 0)
    geo = [{"geo_key": key, "city_combined": city} for key, city in enumerate("ABCDE")]
    hot_key_rows = [
        {"tracking_id": "H1", "dest_geo_key": key % 6} for key in range(300)
    ]
    colliding_rows = [
        {"tracking_id": "H12", "dest_geo_key": 1},
        {"tracking_id": "H", "dest_geo_key": 2},
    ]
    shipment_rows = [*hot_key_rows, *colliding_rows, {"dest_geo_key": 3}]
    # The first four pairs concatenate to the same attempt key. H123 has no matching shipment.
    pairs = [
        ("H1", 234),
        ("H12", 34),
        ("H", 1234),
        ("H123", 4),
        ("H1", 5),
        ("T1", 5),
        ("H1", None),
    ]
    task_rows = [
        {"tracking_id": tracking_id, "tasklist_id": tasklist_id}
        for tracking_id, tasklist_id in pairs
    ]
    task_rows += [
        {"tracking_id": "H1", "tasklist_id": i, "actioned_flag": 1} for i in range(300)
    ]
    tasks = inbox("tasks")
    inputs = sources(spark, shipment_rows, task_rows, geo)

    run = partial(
        attempts.live_attempt_stage,
        tasks.stream,
        str(root),
        inputs.shipments,
        inputs.geo,
    )
    tasks.deliver(*task_rows[:2])
    run().wait()
    delete_last_commit(root / "checkpoint")
    for batch in (task_rows[3:], task_rows[2:4]):
        tasks.deliver(*batch)
        actual = catch_up(run())
    bridge_df = scope.shipment_city_bridge(inputs.shipments, inputs.geo)
    assert actual == rows(
        attempt_stage().count(scope.tasks_in_scope(inputs.tasks, bridge_df))
    )


def test_only_newer_upsert_restores_deleted_shipment(inbox, root):
    updates = inbox("shipment_updates")
    steps = [
        (2, "upsert", [(2,)]),
        (4, "delete", []),
        (3, "upsert", []),
        (5, "upsert", [(5,)]),
    ]
    for update_id, change_type, expected in steps:
        updates.deliver({"update_id": update_id, "change_type": change_type})
        actual = catch_up(
            shipments.live_shipment_state(updates.stream, str(root)), "update_id"
        )
        assert actual == expected


def test_conversion_counts_are_retracted_correctly_across_replay(
    spark, inbox, root, monkeypatch
):
    monkeypatch.setattr(ledger, "COMPACT_AFTER", 1)
    null_id_shipment = {"tracking_id": None, "dest_geo_key": 2}
    updates = inbox("shipment_updates")
    inputs = sources(spark, [{}, {}, {"tracking_id": "T2"}, null_id_shipment])
    run = partial(
        shipments.live_conversion_stage,
        updates.stream,
        str(root),
        inputs.shipments,
        inputs.geo,
    )
    columns = ("destination_city", "phin", "conv_num")

    updates.deliver({"update_id": 5, "dest_geo_key": 2, "current_status": "delivered"})
    assert catch_up(run(), *columns) == [("A", 1, 0), ("B", 1, 1)]
    delete_last_commit(root / "checkpoint")
    updates.deliver({"update_id": 4})
    assert catch_up(run(), *columns) == [("A", 1, 0), ("B", 1, 1)]
    updates.deliver(
        {"update_id": 6, "change_type": "delete"},
        {"update_id": 7, "change_type": "delete", "tracking_id": "T2"},
    )
    assert catch_up(run(), *columns) == [("B", 0, 0)]


def test_delivery_claim_matches_earliest_proof_across_batches(inbox, root):
    updates = inbox("shipment_updates")
    tasks = inbox("tasks")
    run = partial(
        shipments.live_delivery_proofs, updates.stream, tasks.stream, str(root)
    )
    day = timedelta(days=1)
    microsecond = timedelta(microseconds=1)

    def send_proofs(*timestamps):
        tasks.deliver(
            *({"actioned_flag": 1, "loaded_at": timestamp} for timestamp in timestamps)
        )

    updates.deliver({"current_status": "Delivered"}, {"current_status": "Delivered"})
    send_proofs(NOON - day - microsecond, NOON + day + microsecond, None)
    assert catch_up(run(), "proven", "proof_at") == [(False, None)]
    send_proofs(NOON + day)
    assert catch_up(run(), "proven", "proof_at") == [(True, NOON + day)]
    delete_last_commit(root / "checkpoint")
    send_proofs(NOON - day)
    updates.deliver(
        {"update_id": 2, "current_status": "delivered", "changed_at": NOON + 2 * day}
    )
    assert catch_up(run(), "update_id", "proof_at") == [
        (1, NOON - day),
        (2, NOON + day),
    ]
