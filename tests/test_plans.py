"""Tests for the physical plan properties that matter most at scale."""

from __future__ import annotations

import re
from statistics import median

import pytest
from pyspark.sql.functions import col, concat, lit, spark_partition_id, when

from lanegauge import Period
from lanegauge.metrics.attempt_counts import count_attempts
from lanegauge.metrics.scope import add_task_city, tasks_in_scope
from lanegauge.metrics.stages import attempt_stage
from lanegauge.plans.metrics import queries as metrics
from lanegauge.plans.reports import queries as reports
from lanegauge.plans.uploads import queries as uploads
from lanegauge.reports.cleaning import clean_metrics, load_metrics
from lanegauge.sources.dataset import MetricsDataset
from tests.support import get_physical_plan, collect_plan_metrics, rows, settings, table

# HotSpot does not JIT-compile larger methods, and interpreting them is several times slower.
HUGE_METHOD_LIMIT = 8000


@pytest.fixture(autouse=True)
def whole_scan_details(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        yield


def find_table_scans(df, table_name):
    scans = re.findall(r"FileScan .*?ReadSchema: \S+", get_physical_plan(df), re.DOTALL)
    return [scan for scan in scans if f"{table_name}.parquet" in scan]


def parse_pushed_filters(scan):
    return scan.partition("PushedFilters:")[2].partition("ReadSchema:")[0]


def parse_read_columns(scan):
    return set(re.findall(r"(\w+):\w+", scan.partition("ReadSchema:")[2]))


@pytest.fixture(scope="module")
def long_history(spark, tmp_path_factory):
    """Write 11 yearly files of 100 shipments each, with tasks for 10% of the latest file."""
    data_dir = tmp_path_factory.mktemp("history")
    for year in range(2014, 2025):
        date_keys = dict.fromkeys(
            ("created_date_key", "origin_date_key"), year * 10000 + 120
        )
        shipments = ({"tracking_id": f"{year}-{i}", **date_keys} for i in range(100))
        batch_df = table(spark, "shipments", shipments).coalesce(1)
        batch_df.write.mode("append").parquet(f"{data_dir}/shipments.parquet")
    tasks = ({"tracking_id": f"2024-{i}"} for i in range(10))
    table(spark, "tasks", tasks).write.parquet(f"{data_dir}/tasks.parquet")
    table(spark, "geo", [{}]).write.parquet(f"{data_dir}/geo.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "query", [metrics.daily_metrics, metrics.daily_metrics_from_sql]
)
def test_stages_with_integer_dates_skip_older_data(spark, long_history, query):
    scan_rows = collect_plan_metrics(
        query(spark, long_history), "Scan parquet", "numOutputRows"
    )
    assert [
        n for scan, n in scan_rows if "origin_date_key" in parse_read_columns(scan)
    ] == [100]
    assert all(len(parse_read_columns(scan)) <= 8 for scan, n in scan_rows if n > 100)


def test_sql_metrics_shuffle_one_row_per_stage_not_per_measure(spark, long_history):
    result_df = metrics.daily_metrics_from_sql(spark, long_history)
    shuffle_writes = collect_plan_metrics(
        result_df, "Exchange", "shuffleRecordsWritten"
    )
    receipts, pickups, attempts = 100, 100, 10
    assert max(n for _, n in shuffle_writes) == receipts + pickups + attempts


def test_bridge_contains_only_shipments_with_tasks_in_window(
    spark, as_if_large, long_history
):
    result_df = metrics.daily_metrics(spark, long_history)
    is_bridge = re.compile(r"keys=\[tracking_id#\d+, destination_city#\d+\]").search
    aggregate_rows = collect_plan_metrics(result_df, "HashAggregate", "numOutputRows")
    assert {n for node, n in aggregate_rows if is_bridge(node)} == {10}
    assert "Expand" not in get_physical_plan(result_df)


@pytest.mark.parametrize("one_in", [100, 20, 3])
def test_placeholder_id_fan_out_does_not_skew_partitions(spark, as_if_large, one_in):
    tracking_id = when(col("id") % one_in == 0, "NONE").otherwise(
        concat(lit("P"), "id")
    )
    ids_df = spark.range(24_000, numPartitions=2).withColumn("tracking_id", tracking_id)
    defaults = (
        table(spark, "tasks", [{}]).drop("tracking_id", "tasklist_id").first().asDict()
    )
    tasks_df = ids_df.withColumnRenamed("id", "tasklist_id").withColumns(
        {name: lit(value) for name, value in defaults.items()}
    )
    bridge_df = ids_df.selectExpr(
        "tracking_id", "string(id % 211) AS destination_city"
    ).distinct()

    joined_df = tasks_in_scope(tasks_df, bridge_df)
    sizes = [size for _, size in rows(joined_df.groupBy(spark_partition_id()).count())]
    assert sum(sizes) == 24_000 + 24_000 // one_in * 210
    assert len(sizes) == 8 and max(sizes) <= 3 * median(sizes)

    counts_df = count_attempts(tasks_df, bridge_df)
    assert rows(counts_df) == rows(attempt_stage().count(joined_df))
    join_nodes = ("SortMergeJoin", "ShuffledHashJoin")
    assert (
        max(n for _, n in collect_plan_metrics(counts_df, join_nodes, "numOutputRows"))
        <= 24_000
    )


def test_daily_metrics_does_not_force_broadcast(spark, as_if_large, small_dir):
    assert "Broadcast" not in get_physical_plan(metrics.daily_metrics(spark, small_dir))


def test_rollup_prunes_columns_and_shuffles_once(spark, small_dir):
    result_df = reports.seller_city_rollup(spark, small_dir)
    (scan,) = find_table_scans(result_df, "metric_rows")
    assert len(parse_read_columns(scan)) == 4 + 7
    assert get_physical_plan(result_df).count("Exchange") == 1


def test_seller_filter_is_pushed_down(spark, small_dir):
    (scan,) = find_table_scans(reports.seller_kpis(spark, small_dir), "metric_rows")
    assert "EqualTo(seller_type,QZA)" in parse_pushed_filters(scan)


def test_date_filter_is_pushed_down_to_raw_scan(spark, small_dir):
    (scan,) = find_table_scans(reports.seller_kpis(spark, small_dir), "metric_rows")
    assert "GreaterThanOrEqual(reporting_date,20231216)" in parse_pushed_filters(scan)


def test_date_range_prunes_partitions_and_parses_only_uploads(
    spark, small_dir, tmp_path
):
    dataset = MetricsDataset(spark, str(tmp_path))
    period = Period.between(20240131, 20240201)
    dataset.publish(metrics.daily_metrics(spark, small_dir))
    before_df = load_metrics(spark, dataset.root, period=period)
    assert [
        n for _, n in collect_plan_metrics(before_df, "Scan parquet", "numPartitions")
    ] == [2]

    days = ["20240120", "\u2003 20240131", "20240132", "20231399", "END"]
    dataset.append(
        table(spark, "metric_rows", ({"reporting_date": day} for day in days))
    )
    after_df = load_metrics(spark, dataset.root, period=period)
    assert after_df.count() == before_df.count() + 2
    assert [
        n for _, n in collect_plan_metrics(after_df, "Scan parquet", "numPartitions")
    ] == [2, 2]
    assert not re.search(r"cast\(phin#\d+L as string", get_physical_plan(after_df))


def test_null_tracking_ids_do_not_skew_city_join(spark, as_if_large):
    ids_df = spark.range(60_000, numPartitions=8)
    tasks_df = ids_df.selectExpr(
        "if(id % 3 = 0, NULL, string(id)) AS tracking_id", "sha2(string(id), 256)"
    )
    bridge_df = ids_df.selectExpr(
        "string(id) AS tracking_id", "string(id % 9) AS destination_city"
    ).distinct()
    partition_counts_df = (
        add_task_city(tasks_df, bridge_df).groupBy(spark_partition_id()).count()
    )
    sizes = [size for _, size in rows(partition_counts_df)]
    assert len(sizes) == 8 and max(sizes) <= 1.5 * median(sizes)


def test_filtering_uploaded_records_does_not_repeat_parsing(spark, small_dir):
    records_df = uploads.upload_preview(spark, small_dir)
    parse_count = get_physical_plan(records_df).count("regexp_extract_all")
    assert (
        get_physical_plan(clean_metrics(records_df)).count("regexp_extract_all")
        == parse_count
    )


@pytest.mark.parametrize(
    "query",
    [
        metrics.daily_metrics,
        metrics.breach_stage,
        reports.metrics_load,
        uploads.upload_preview,
    ],
)
def test_generated_methods_stay_within_jit_limit(spark, small_dir, query):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        execution = query(spark, small_dir)._jdf.queryExecution()
        code = spark._jvm.PythonSQLUtils.explainString(execution, "codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) <= HUGE_METHOD_LIMIT
    )
