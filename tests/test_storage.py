"""Tests for source readers, versioned tables, intermediate results and analyst-supplied SQL."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException, ParseException
from pyspark.sql.functions import col, lit, raise_error, upper, when

from lanegauge import Period
from lanegauge.sources import folders, scratch
from lanegauge.sources.tables import read_sources, scan_table
from lanegauge.sources.versioned import DayPartitionedTable, VersionedTable
from lanegauge.sources.windowed_sql import bind_window, run_windowed_sql
from tests.support import get_file_mtimes, create_df, get_physical_plan, rows, table

AS_OF = date(2024, 2, 10)


def days(spark, *records):
    return create_df(spark, "reporting_date int, figure string", records)


def test_missing_table_or_column_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_sources(spark, str(tmp_path))
    table(spark, "geo", [{}]).drop("city").write.parquet(str(tmp_path / "geo"))
    with pytest.raises(ValueError, match="lacks the columns city"):
        scan_table(spark, "geo", str(tmp_path / "geo"))


def test_catalog_table_is_read_with_declared_schema(spark):
    geo_df = table(spark, "geo", [{}])
    drifted_df = geo_df.withColumns(
        {"geo_key": col("geo_key").cast("int"), "more": lit(1)}
    )
    drifted_df.createOrReplaceTempView("areas")
    assert scan_table(spark, "geo", "table:areas").dtypes == geo_df.dtypes


@pytest.mark.parametrize(
    "name", ["", ".", "..", "../x", "/x", "a/../../x", "..\\x", "s3a:x", "*"]
)
def test_child_path_rejects_path_traversal(name):
    with pytest.raises(ValueError, match="directly under"):
        folders.child_path("/data", name)


def test_control_file_is_never_overwritten(spark, tmp_path):
    path = str(tmp_path / "note")
    folders.create_text(spark, path, "première")
    with pytest.raises(FileExistsError):
        folders.create_text(spark, path, "second")
    assert folders.read_text(spark, path) == "première"


@pytest.mark.parametrize("kind", [VersionedTable, DayPartitionedTable])
def test_failed_write_leaves_table_unchanged(spark, tmp_path, kind):
    target = kind(spark, str(tmp_path))
    target.replace(days(spark, (1, "old")))
    failing_df = (
        days(spark, (1, "new"), (2, "new"))
        .repartition(2)
        .withColumn(
            "figure",
            when(col("reporting_date") == 2, raise_error("lost")).otherwise("new"),
        )
    )
    with pytest.raises(Exception, match="lost"):
        target.replace(failing_df)
    assert rows(target.read()) == [(1, "old")]
    target.replace(target.read().withColumn("figure", upper("figure")))
    assert rows(target.read()) == [(1, "OLD")]


def test_reader_keeps_snapshot_and_superseded_folders_are_listed(spark, tmp_path):
    target = VersionedTable(spark, str(tmp_path))
    target.replace(days(spark, (1, "old")))
    snapshot_df = target.read()
    target.replace(days(spark, (1, "new")))
    assert rows(snapshot_df) == [(1, "old")]
    assert rows(spark.read.parquet(*target.superseded_folders())) == [(1, "old")]


def test_append_rejects_schema_mismatch(spark, tmp_path):
    target = VersionedTable(spark, str(tmp_path))
    target.replace(days(spark))
    with pytest.raises(ValueError, match="holds"):
        target.append(spark.range(1))


def test_day_partitions_are_replaced_deleted_and_pruned_independently(spark, tmp_path):
    target = DayPartitionedTable(spark, str(tmp_path))
    target.replace(days(spark, (1, "a"), (2, "b"), (3, "c")))
    mtimes_before = get_file_mtimes(tmp_path)
    target.replace_days(Period.between(2, 4), days(spark, (2, "B"), (4, None)))
    assert rows(target.read()) == [(1, "a"), (2, "B"), (4, None)]
    assert target.days() == [1, 2, 4]
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    assert "PartitionFilters: [isnotnull" in get_physical_plan(
        target.read().filter("reporting_date = 2")
    )


@pytest.mark.parametrize("day", [7, None])
def test_replace_days_rejects_rows_outside_target_partitions(spark, tmp_path, day):
    target = DayPartitionedTable(spark, str(tmp_path))
    with pytest.raises(ValueError):
        target.replace_days([1], days(spark, (day, "stray")))
    assert not target.exists()


def test_compaction_rewrites_only_fragmented_partitions(spark, tmp_path):
    target = DayPartitionedTable(spark, str(tmp_path))
    for records in ([(1, "a"), (2, "b")], [(2, "c")], [(2, "c")]):
        target.append(days(spark, *records))
    first_partition = target.current().folders[0]
    target.compact(most_pieces=2)
    assert rows(target.read()) == [(1, "a"), (2, "b"), (2, "c"), (2, "c")]
    assert (
        len(target.current().folders) == 2
        and first_partition in target.current().folders
    )


def test_only_intermediates_created_inside_context_are_deleted(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    outer_path = get_first_input_file(scratch.materialize(spark.range(3)))
    with scratch.discarding_intermediates(spark):
        inner_path = get_first_input_file(scratch.materialize(spark.range(3)))
        assert inner_path.is_relative_to(urlparse(scratch.get_scratch_dir(spark)).path)
    assert outer_path.exists() and not inner_path.exists()


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(cluster_session)


def test_bind_window_strips_comment_lines_and_substitutes_placeholders():
    sql = "  -- {start_date}\nSELECT {start_date}, {end_date}, {end_date} -- stays\n;\n-- end"
    assert (
        bind_window(sql, AS_OF).strip()
        == "SELECT 20240111, 20240209, 20240209 -- stays"
    )


@pytest.mark.parametrize("text", ["", " \n", "-- only\n\t-- comments", ";"])
def test_bind_window_rejects_empty_statement(text):
    with pytest.raises(ValueError, match="empty"):
        bind_window(text, AS_OF)


def test_windowed_sql_resolves_tables_without_changing_session_views(spark, tmp_path):
    path = tmp_path / "report.sql"
    tables = {"geo": table(spark, "geo", [{}])}
    with pytest.raises(FileNotFoundError):
        run_windowed_sql(spark, str(path), tables, AS_OF)
    path.write_text(
        "WITH g AS (SELECT * FROM geo) SELECT city, '{x}', {end_date} FROM g; -- done"
    )
    assert rows(run_windowed_sql(spark, str(path), tables, AS_OF)) == [
        ("AVILLE", "{x}", 20240209)
    ]
    assert not spark.catalog.tableExists("geo")
    path.write_text("SET spark.sql.shuffle.partitions = 1")
    with pytest.raises(ParseException):
        run_windowed_sql(spark, str(path), tables, AS_OF)
