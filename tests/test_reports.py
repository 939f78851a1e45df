"""Tests for metrics loading, rollups, drilldowns and exports."""

from __future__ import annotations

import csv
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import spark_partition_id, upper

from lanegauge.plans.reports import queries
from lanegauge.reports import drilldown, exports, overview, presentation, rollup, trends
from lanegauge.reports.cleaning import clean_metrics, load_metrics
from lanegauge.sources.csv_files import write_metrics_csv
from lanegauge.sources.tables import read_table
from tests.support import (
    HEADER,
    read_csv_lines,
    format_csv_record,
    create_df,
    rows,
    settings,
    table,
    values,
)

AS_OF = date(2024, 2, 10)


def metrics(spark, *records):
    return clean_metrics(table(spark, "metric_rows", records))


def build_volume_metrics(spark, column, volume_by_key):
    return metrics(
        spark, *({column: key, "phin": str(n)} for key, n in volume_by_key.items())
    )


def test_cleaning_keeps_eight_digit_dates_even_if_invalid(spark):
    days = [
        "20240105",
        " 20240106\xa0",
        "20241399",
        "2024-01-05",
        "END OF FILE",
        "202401051",
        None,
    ]
    cleaned_df = metrics(spark, *({"reporting_date": day} for day in days))
    assert values(cleaned_df, "reporting_date") == ["20240105", "20240106", "20241399"]


def test_csv_round_trip_preserves_rows(spark, odd_dir, tmp_path):
    source_df = read_table(spark, odd_dir, "metric_rows")
    write_metrics_csv(source_df.repartition(3), str(tmp_path / "csv"))
    assert read_csv_lines(tmp_path / "csv")[0] == HEADER
    assert rows(load_metrics(spark, str(tmp_path / "csv"))) == rows(
        clean_metrics(source_df)
    )


def test_each_csv_file_is_parsed_with_its_own_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        f"{HEADER}\n{format_csv_record(phin='4', conv_num='1')}\nEND OF FILE\n"
    )
    (tmp_path / "b [2] 50%+.csv").write_text(
        "\N{BYTE ORDER MARK}PHin,note,payment_type,seller_type,destination_city,reporting_date\r\n"
        "7,x,cod,S,B,20240106\r\n"
    )
    loaded_df = load_metrics(spark, str(tmp_path))
    assert rows(loaded_df, "destination_city", "phin", "conv_num") == [
        ("A", 4.0, 1.0),
        ("B", 7.0, 0.0),
    ]


@pytest.mark.parametrize(
    ("city", "splits"), [('"A, B"', True), ('"A\n20240105,B"', False)]
)
def test_large_csv_is_split_unless_it_has_multiline_fields(
    spark, tmp_path, city, splits
):
    path = tmp_path / "large.csv"
    path.write_text(
        "\n".join(
            [
                HEADER,
                *[format_csv_record()] * 2000,
                format_csv_record(destination_city=city),
            ]
        )
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        loaded_df = load_metrics(spark, str(path)).withColumn(
            "task", spark_partition_id()
        )
        actual = rows(loaded_df, "destination_city", "task")
    assert [name for name, _ in actual] == ["A"] * 2000 + [city.strip('"')]
    assert (len({partition_id for _, partition_id in actual}) > 1) == splits


def test_missing_measure_columns_are_skipped(spark, tmp_path):
    path = tmp_path / "few.csv"
    path.write_text(
        "reporting_date,destination_city,seller_type,payment_type,DHin\n20240105,A,S,cod,2"
    )
    assert rows(load_metrics(spark, str(path))) == [
        ("20240105", "A", "S", "cod", 2.0, "COD")
    ]


def test_missing_dataset_or_key_column_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        load_metrics(spark, str(tmp_path / "absent"))
    with pytest.raises(FileNotFoundError):
        load_metrics(spark, str(tmp_path))
    (tmp_path / "keyless.csv").write_text("PHin\n1\n")
    with pytest.raises(ValueError, match="lacks the columns reporting_date"):
        load_metrics(spark, str(tmp_path))


def test_unknown_payment_type_counts_toward_volume_but_neither_share(spark):
    overview_df = overview.city_overview(
        build_volume_metrics(spark, "payment_type", {"cod": 6, "Prepaid": 2, "pos": 2})
    )
    assert rows(overview_df, "volume", "cod_share_pct", "prepaid_share_pct") == [
        (10.0, 60.0, 20.0)
    ]


def test_null_key_counts_in_headline_but_is_excluded_from_overview(spark):
    cleaned_df = build_volume_metrics(
        spark, "destination_city", {"A": 2.5, "N/A": 1.25}
    )
    assert rows(overview.city_overview(cleaned_df), "destination_city", "volume") == [
        ("A", 2.5)
    ]
    assert rows(overview.headline(cleaned_df, AS_OF), "volume", "city_count") == [
        (3, 1)
    ]


def test_kpi_summary_returns_zeros_for_empty_input(spark):
    assert rows(rollup.kpi_summary(metrics(spark))) == [(0, 0, 0.0, 0.0, 0.0, 0.0)]


@pytest.mark.parametrize(
    ("days", "expected"),
    [
        (["20231231", "20231399", "20240102"], (date(2023, 12, 31), date(2024, 1, 2))),
        (["20231231", "20241399"], (AS_OF, AS_OF)),
        ([], (AS_OF, AS_OF)),
    ],
)
def test_date_bounds_fall_back_to_as_of_date(spark, days, expected):
    cleaned_df = metrics(spark, *({"reporting_date": day} for day in days))
    assert rows(overview.date_bounds(cleaned_df, AS_OF)) == [expected]


@pytest.mark.parametrize(
    ("start", "end", "kept"),
    [
        (date(2024, 1, 1), date(2023, 12, 31), slice(1, 4)),
        (None, date(2023, 12, 31), slice(0, 2)),
        (date(2024, 1, 1), None, slice(3, 5)),
        (date(2030, 1, 1), None, slice(4, 5)),
    ],
)
def test_date_range_resolves_reversed_and_missing_bounds(spark, start, end, kept):
    days = ["20231230", "20231231", "20231399", "20240101", "20240102"]
    cleaned_df = metrics(spark, *({"reporting_date": day} for day in days))
    bounds = drilldown.resolve_date_range(cleaned_df, start, end, AS_OF)
    filtered_df = drilldown.filter_date_range(cleaned_df, *bounds)
    assert sorted(values(filtered_df, "reporting_date")) == days[kept]


def test_unbounded_request_includes_placeholder_date(spark):
    cleaned_df = build_volume_metrics(
        spark, "reporting_date", {"00010101": 1, "20240105": 2}
    )
    kpis_df = drilldown.request_kpis(
        table(spark, "drill_requests", [{}]), cleaned_df, AS_OF
    )
    assert rows(kpis_df, "range_start", "volume") == [(date(1, 1, 1), 3)]


@pytest.mark.parametrize(
    ("search", "found"),
    [
        ("a.ia", [("Asia", 2)]),
        (" A.IA\t", [("Asia", 2)]),
        ("  ", [("AFRICA", 1), ("Asia", 2)]),
    ],
)
def test_search_is_case_insensitive_regex_and_only_overviews_preserve_ranks(
    spark, search, found
):
    cities_df = build_volume_metrics(
        spark, "destination_city", {"Asia": 1, "AFRICA": 2}
    )
    columns = ("destination_city", "volume_rank")
    assert rows(overview.city_overview(cities_df, search), *columns) == found
    reranked = [(city, rank) for rank, (city, _) in enumerate(found, 1)]
    assert (
        rows(drilldown.seller_city_breakdown(cities_df, "S", search), *columns)
        == reranked
    )


def test_exact_column_name_takes_precedence_over_case_insensitive_match(
    spark, tmp_path
):
    header = "reporting_date,destination_city,seller_type,payment_type,phin,PHin,DHIN"
    (tmp_path / "metrics.csv").write_text(f"{header}\n20240105,A,S,cod,999,1,2\n")
    assert rows(load_metrics(spark, str(tmp_path)), "phin", "dhin") == [(1.0, 2.0)]


def test_invalid_search_pattern_raises_even_on_empty_input(spark):
    with pytest.raises(ValueError, match="invalid search pattern"):
        overview.city_overview(metrics(spark), "(port")


def test_formats_can_be_overridden_and_grades_use_unrounded_values(spark):
    report_df = create_df(
        spark,
        "seller_type string, volume double, conv_pct double",
        [("s", 12345.5, 69.96)],
    )
    assert rows(presentation.scorecard(report_df)) == [
        ("s", "12,346", "70.0%", "active", "warn")
    ]
    overrides = {"conv_pct": presentation.NumberFormat(2, " pc"), "seller_type": upper}
    assert rows(presentation.format_report(report_df, overrides)) == [
        ("S", "12,346", "69.96 pc")
    ]


def test_export_is_labelled_quoted_and_sorted_by_volume_desc(
    spark, as_if_large, tmp_path
):
    cities_df = build_volume_metrics(
        spark, "destination_city", {" A ": 1, 'B, "Old"': 12345678, "C": 2.5}
    )
    report_df = overview.city_overview(cities_df)
    path = exports.export_report(report_df, str(tmp_path), "city_performance")
    header, *lines = read_csv_lines(path)
    assert header == (
        "City,Volume,Breach %,FAC %,ZRTO %,Conv %,"
        "COD Conv %,Prepaid Conv %,COD Share %,Prepaid Share %"
    )
    assert [fields[:2] for fields in csv.reader(lines)] == [
        ['B, "Old"', "12345678.0"],
        ["C", "2.5"],
        [" A ", "1.0"],
    ]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        exports.export_report(report_df, str(tmp_path), "city_performance")


def test_seller_overview_export_matches_returned_rows(
    spark, as_if_large, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(queries, "work_folder", lambda *_: str(tmp_path))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sellers = queries.seller_overview(spark, small_dir).collect()
    _, *lines = read_csv_lines(tmp_path / "seller_performance")
    assert [fields[0] for fields in csv.reader(lines)] == [
        row.seller_type for row in sellers
    ]
    assert [row.volume_rank for row in sellers] == sorted(
        row.volume_rank for row in sellers
    )


def test_trend_export_is_sorted_by_date_and_named_after_lane(spark, tmp_path):
    daily_df = build_volume_metrics(
        spark, "reporting_date", {"20240102": 1, "20231230": 0, "20231399": 3}
    )
    trend_df = drilldown.seller_city_trend(daily_df, "S", "A")
    path = Path(exports.export_report(trend_df, str(tmp_path), "daily", "../S", "A/B"))
    assert path.parent == tmp_path and "S-" in path.name and "_A-B-" in path.name
    assert [line.split(",")[0] for line in read_csv_lines(path)] == [
        "Date",
        "30 Dec",
        "20231399",
        "02 Jan",
    ]


@pytest.mark.parametrize("rows_per_file", [1000, 4])
def test_seller_pack_is_partitioned_by_seller_and_sorted(
    spark, tmp_path, rows_per_file
):
    sellers = ["QZA", "qza", "QW/2", "QW-2", "../..", "_x", "😀" * 300]
    lanes = [(city, day) for city in "ABCDEF" for day in ("20231231", "20240101")]
    records = [
        {
            "seller_type": seller,
            "destination_city": city,
            "reporting_date": day,
            "phin": "1",
        }
        for seller in sellers
        for city, day in reversed(lanes)
    ]
    output_dir = tmp_path / "pack"
    lane_trends_df = drilldown.lane_trends(metrics(spark, *records))
    exported = rows(
        exports.export_seller_pack(lane_trends_df, str(output_dir), rows_per_file)
    )
    assert exported == rows(lane_trends_df)
    for seller in sellers:
        lines = read_csv_lines(output_dir / f"seller={exports.export_name(seller)}")
        assert [tuple(fields[:3]) for fields in csv.reader(lines[1:])] == [
            (seller, *lane) for lane in lanes
        ]
    files = list(output_dir.glob("*/part-*"))
    assert len({file.parent.name.lower() for file in files}) == len(sellers)
    assert (len(files) == len(sellers)) == (rows_per_file >= len(lanes))


def test_rolling_window_uses_calendar_days_not_reported_days(spark):
    daily_df = build_volume_metrics(
        spark, "reporting_date", {"20231226": 1, "20240101": 2, "20240102": 4}
    )
    assert rows(
        trends.rolling_rates(daily_df), "report_day", "days_reported", "volume"
    ) == [
        (date(2023, 12, 26), 1, 1.0),
        (date(2024, 1, 1), 2, 3.0),
        (date(2024, 1, 2), 2, 6.0),
    ]


def test_missing_day_or_rate_at_threshold_ends_breach_streak(spark):
    breaches_by_day = {1: 11, 2: 11, 3: 11, 5: 11, 6: 11, 7: 10, 8: 11}
    records = (
        {
            "reporting_date": f"202401{day:02}",
            "breach_num": str(breach_num),
            "breach_den": "100",
        }
        for day, breach_num in breaches_by_day.items()
    )
    streaks_df = trends.breach_streaks(metrics(spark, *records))
    assert rows(streaks_df) == [
        ("A", date(2024, 1, 1), date(2024, 1, 3), 3, 33.0, 300.0)
    ]


def test_spike_z_score_uses_preceding_days_as_baseline(spark):
    baseline = {"reporting_date": "20240101", "breach_num": "20", "breach_den": "200"}
    spike = {"reporting_date": "20240129", "breach_num": "22", "breach_den": "100"}
    outside_window = {**spike, "reporting_date": "20240130", "breach_num": "90"}
    spikes_df = trends.breach_spikes(metrics(spark, baseline, spike, outside_window))
    assert rows(spikes_df, "report_day", "z_score") == [
        (date(2024, 1, 29), pytest.approx(4.0))
    ]
