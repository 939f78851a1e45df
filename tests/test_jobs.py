"""Tests for the write jobs: which data they preserve and how they recover from interruption."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest

from lanegauge import Period, Rules
from lanegauge.jobs import by_day, intake, refresh
from lanegauge.metrics import daily
from lanegauge.metrics.changes import merge_updates
from lanegauge.metrics.daily import daily_metrics
from lanegauge.plans.jobs.queries import dated_snapshots
from lanegauge.reports.cleaning import clean_metrics, load_metrics
from lanegauge.sources.csv_files import read_metrics_csv
from lanegauge.sources.dataset import MetricsDataset
from lanegauge.sources.tables import read_sources
from lanegauge.sources.versioned import DayPartitionedTable, VersionedTable
from tests.support import (
    HEADER,
    read_csv_lines,
    get_file_mtimes,
    rows,
    sources,
    stopping_at_commit,
    table,
    write_tables,
)

YESTERDAY = date(2024, 2, 9)
TODAY = date(2024, 2, 10)
LATER = date(2024, 2, 12)


def make_received_shipments(*days, **overrides):
    return [
        {
            "tracking_id": f"P{day}",
            "created_date_key": day,
            "origin_date_key": day,
            **overrides,
        }
        for day in days
    ]


def get_partition_folders(target, day):
    return [folder for folder in target.current().folders if folder.endswith(f"={day}")]


def test_refresh_overwrites_dataset_and_skips_unchanged_run(spark, tmp_path):
    facts = sources(
        spark, make_received_shipments(20240110, 20240120, seller_type="NA")
    )
    dataset = MetricsDataset(spark, str(tmp_path))
    assert refresh.refresh_metrics(facts, dataset, YESTERDAY)
    assert refresh.refresh_metrics(facts, dataset, TODAY)
    mtimes_before = get_file_mtimes(tmp_path)
    assert not refresh.refresh_metrics(facts, dataset, TODAY)
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert rows(dataset.read(), "reporting_date", "seller_type", "dhin") == [
        (20240120, "NA", None)
    ]
    assert read_csv_lines(dataset.csv_path()) == [
        HEADER,
        "20240120,A,NA,cod,1,0,0,1,1,1" + "," * 11,
    ]


def test_interrupted_refresh_preserves_previous_dataset_and_rerun_completes(
    spark, tmp_path
):
    facts = sources(spark, make_received_shipments(20240110, 20240120))
    dataset = MetricsDataset(spark, str(tmp_path))
    refresh.refresh_metrics(facts, dataset, YESTERDAY)
    with stopping_at_commit():
        refresh.refresh_metrics(facts, dataset, TODAY)
    assert dataset.read().count() == 2 and len(read_csv_lines(dataset.csv_path())) == 3
    assert refresh.refresh_metrics(facts, dataset, TODAY)
    assert dataset.read().count() == 1


def test_refresh_supersedes_appended_records(spark, tmp_path):
    facts = sources(spark, make_received_shipments(20240120))
    dataset = MetricsDataset(spark, str(tmp_path))
    refresh.refresh_metrics(facts, dataset, TODAY)
    dataset.append(table(spark, "metric_rows", [{"phin": "12d"}]))
    assert rows(dataset.read(), "phin") == [("1",), ("12d",)]
    assert refresh.refresh_metrics(facts, dataset, TODAY)
    assert rows(dataset.read(), "phin") == [(1,)]
    superseded = dataset.superseded_folders()
    top_level_dirs = [
        Path(folder).relative_to(tmp_path).parts[0] for folder in superseded
    ]
    assert top_level_dirs == ["data", "csv", "appended"]
    assert dataset.csv_path() not in superseded


def test_snapshot_names(spark, tmp_path):
    facts = sources(spark, make_received_shipments(20240110))
    root = str(tmp_path)
    for as_of in (YESTERDAY, TODAY):
        for pattern in ("m_{date}", "latest"):
            refresh.refresh_metrics(
                facts, refresh.resolve_snapshot(spark, root, as_of, pattern), as_of
            )
    (tmp_path / "notes.txt").write_text("no snapshot")
    assert rows(refresh.list_snapshots(spark, root)) == [
        ("latest", 0, None, None, 0, 0),
        ("m_2024-02-09", 1, 20240110, 20240110, 1, 0),
        ("m_2024-02-10", 0, None, None, 0, 0),
    ]
    with pytest.raises(ValueError, match="directly under"):
        refresh.resolve_snapshot(spark, root, TODAY, "../{date}")


def test_interrupted_backfill_preserves_committed_partitions(spark, tmp_path):
    facts = sources(
        spark,
        make_received_shipments(20231220, 20231399, 20240105, 20240125),
        [{"tracking_id": "P20240125"}],
    )
    target = DayPartitionedTable(spark, str(tmp_path))
    period = Period.between(20231212, 20240131)
    with stopping_at_commit(after=1):
        by_day.backfill(facts, target, period, TODAY, step_days=20)
    committed_folders = target.current().folders

    resumed = by_day.backfill(facts, target, period, TODAY, step_days=20)
    assert resumed == Period.between(20240101, 20240131)
    assert set(committed_folders) < set(target.current().folders)
    assert rows(target.read()) == rows(daily_metrics(facts, TODAY, period=period))
    assert not by_day.backfill(facts, target, period, TODAY)
    assert (
        by_day.backfill(sources(spark), target, period, TODAY, rebuild=True) == period
    )
    assert target.days() == []


def test_advance_window_rewrites_only_changed_partitions(spark, tmp_path):
    open_breach = {"promised_ts": datetime(2024, 2, 9), "breach_bucket": "late"}
    old_shipment = make_received_shipments(20230101)[0]
    facts = sources(
        spark,
        [
            *make_received_shipments(
                20240111, 20240114, 20240115, 20240116, 20240117, 20240118, 20240211
            ),
            old_shipment,
        ]
        + make_received_shipments(20240209, **open_breach),
        [
            {"tracking_id": old_shipment["tracking_id"], "task_date_key": 20240117},
            {
                "tracking_id": "P20240118",
                "task_date_key": 20240118,
                "loaded_at": datetime(2024, 2, 11),
            },
        ],
    )
    feed = [
        {
            **make_received_shipments(20240115)[0],
            "update_id": 1,
            "current_status": "at_hub",
        },
        {"tracking_id": "P20240116", "update_id": 2, "change_type": "delete"},
        {**old_shipment, "update_id": 3, "dest_geo_key": 2},
    ]
    updates = table(spark, "shipment_updates", feed)
    target = DayPartitionedTable(spark, str(tmp_path))
    by_day.initialize_window(
        replace(facts, tasks=facts.tasks.filter("loaded_at IS NULL")), target, TODAY
    )
    unchanged_folders = get_partition_folders(target, 20240114) + get_partition_folders(
        target, 20240115
    )

    with stopping_at_commit():
        by_day.advance_window(facts, updates, target, LATER)
    rewritten = by_day.advance_window(facts, updates, target, LATER)

    assert rewritten == Period.of_days(
        [20240116, 20240117, 20240118, 20240209, 20240211]
    )
    assert set(unchanged_folders) < set(target.current().folders)
    merged = replace(facts, shipments=merge_updates(facts.shipments, updates))
    assert rows(target.read()) == rows(daily_metrics(merged, LATER))
    mtimes_before = get_file_mtimes(tmp_path)
    assert not by_day.advance_window(facts, updates, target, LATER)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_advance_window_detects_null_loaded_at_tasks_and_geo_and_rule_changes(
    spark, tmp_path
):
    parcels = [
        {},
        *make_received_shipments(20240121, dest_geo_key=2),
        *make_received_shipments(20240122, seller_type="R"),
    ]
    target = DayPartitionedTable(spark, str(tmp_path))
    no_updates = table(spark, "shipment_updates", [])
    by_day.initialize_window(sources(spark, parcels), target, TODAY)
    changed_facts = sources(spark, parcels, [{"loaded_at": None}], [{}, {"geo_key": 2}])
    rules = Rules(excluded_sellers=("R",))
    rewritten = by_day.advance_window(changed_facts, no_updates, target, TODAY, rules)
    assert rewritten == Period.between(20240120, 20240122)
    assert rows(target.read()) == rows(daily_metrics(changed_facts, TODAY, rules))


def test_export_replaces_previous_export_without_modifying_dataset(spark, tmp_path):
    dataset = MetricsDataset(spark, str(tmp_path / "data"))
    export_dir = str(tmp_path / "out")
    with pytest.raises(FileNotFoundError):
        dataset.export(export_dir)
    refresh.refresh_metrics(sources(spark, [{}]), dataset, TODAY)
    first_export = dataset.export(export_dir)
    values = ['a,"b"\r\nc', "\r", " 12.0 ", "#x", "\\"]
    dataset.append(
        table(spark, "metric_rows", [{"seller_type": v, "phin": v} for v in values])
    )
    mtimes_before = get_file_mtimes(dataset.root)

    assert rows(read_metrics_csv(spark, dataset.export(export_dir))) == rows(
        dataset.read()
    )
    assert rows(load_metrics(spark, export_dir)) == rows(
        load_metrics(spark, dataset.root)
    )
    assert first_export in MetricsDataset(spark, export_dir).superseded_folders()
    with pytest.raises(ValueError, match="not exports"):
        dataset.export(dataset.root)
    assert get_file_mtimes(dataset.root) == mtimes_before


def test_advance_window_retracts_superseded_feed_updates(spark, tmp_path):
    facts = sources(spark, [{}])
    target = DayPartitionedTable(spark, str(tmp_path))
    by_day.initialize_window(facts, target, TODAY)
    feed = []
    for day in (20240121, 20240122):
        feed.append({"update_id": day, "origin_date_key": day})
        by_day.advance_window(
            facts, table(spark, "shipment_updates", feed), target, TODAY
        )
        assert target.days() == [day]


def test_history_merge_preserves_partitions_outside_window(spark, tmp_path):
    target = DayPartitionedTable(spark, str(tmp_path))
    history_records = [
        {"reporting_date": day} for day in ("20231399", "20240110", "20240115")
    ]
    by_day.initialize_history(
        target, clean_metrics(table(spark, "metric_rows", history_records))
    )
    folders_outside_window = target.current().folders[:2]
    refreshed_df = daily_metrics(
        sources(spark, make_received_shipments(20240120)), TODAY
    )
    window = Period.rolling_window(TODAY)
    with stopping_at_commit():
        by_day.merge_into_history(target, refreshed_df, window)
    for _ in range(2):
        by_day.merge_into_history(target, refreshed_df, window)
    assert target.current().folders[:2] == folders_outside_window
    assert rows(target.read(), "reporting_date", "row_source", "dhin") == [
        (20231399, "history", 0.0),
        (20240110, "history", 0.0),
        (20240120, "refresh", 0.0),
    ]


def test_merge_quarantines_updates_without_tracking_id_once(spark, tmp_path):
    target = VersionedTable(spark, str(tmp_path))
    target.replace(table(spark, "shipments", [{}, {}, {"tracking_id": None}]))
    feed = [{"current_status": "delivered"}, {"update_id": 2, "tracking_id": None}]
    updates = table(spark, "shipment_updates", feed)
    with stopping_at_commit(after=1):
        intake.merge_shipment_updates(target.read(), updates, target)
    assert target.read().count() == 3
    quarantined_df = intake.merge_shipment_updates(target.read(), updates, target)
    assert rows(quarantined_df, "update_id") == [(2,)]
    assert rows(target.read(), "tracking_id", "current_status") == [
        (None, "in_transit"),
        ("T1", "delivered"),
    ]


def test_snapshots_aggregate_shared_days_once_and_respect_as_of_date(
    spark, tmp_path, monkeypatch
):
    periods, stage_counts = [], daily.stage_counts

    def spy_stage_counts(facts, as_of, rules, period, *args):
        periods.append(period)
        return stage_counts(facts, as_of, rules, period, *args)

    monkeypatch.setattr(daily, "stage_counts", spy_stage_counts)
    open_breach = {"promised_ts": datetime(2024, 2, 7), "breach_bucket": "late_pickup"}
    parcels = [
        {"origin_date_key": 20240109},
        {"tracking_id": "T2", "origin_date_key": 20240207, **open_breach},
        {"tracking_id": "T3", "origin_date_key": 20240209},
    ]
    data_dir = write_tables(tmp_path, {"shipments": parcels, "geo": [{}]})
    assert rows(dated_snapshots(spark, data_dir)) == [
        ("metrics_2024-02-08", 2, 20240109, 20240207, 2, 0),
        ("metrics_2024-02-09", 1, 20240207, 20240207, 1, 1),
        ("metrics_2024-02-10", 2, 20240207, 20240209, 2, 1),
    ]
    assert periods == [Period.between(20240109, 20240209)]


def test_precomputed_counts_match_full_build_and_reject_mismatched_inputs(
    spark, odd_dir
):
    facts = read_sources(spark, odd_dir)
    dates = [date(2024, 1, 22), date(2024, 2, 10)]
    daily_counts = daily.compute_daily_counts(facts, dates)
    for as_of in dates:
        actual_df = daily.daily_metrics(facts, as_of, counted=daily_counts)
        assert rows(actual_df) == rows(daily.daily_metrics(facts, as_of)) != []
    with pytest.raises(ValueError, match="not been counted"):
        daily.daily_metrics(facts, date(2024, 2, 11), counted=daily_counts)
    with pytest.raises(ValueError, match="other sources"):
        daily.daily_metrics(
            replace(facts, geo=facts.geo.limit(1)), dates[0], counted=daily_counts
        )
