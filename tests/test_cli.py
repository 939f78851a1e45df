"""End-to-end tests for common CLI workflows."""

from __future__ import annotations

import csv
import shlex

import pyarrow.parquet as pq
import pytest

from lanegauge.cli.main import main
from lanegauge.metrics import get_sql_template_path
from tests.support import (
    HEADER,
    TWO_CITIES,
    build_arrow_table,
    read_csv_lines,
    format_csv_record,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``~`` to ``tmp_path`` and returns captured stdout."""
    write_tables(
        tmp_path,
        {
            "geo": TWO_CITIES,
            "shipments": [
                {"current_status": "delivered"},
                {"tracking_id": "T2", "seller_type": "R"},
            ],
            "tasks": [{}],
            "shipment_updates": [{"dest_geo_key": 2}],
            "metric_rows": [{"phin": "1200"}],
        },
    )

    def run_command(command, status=0):
        assert main(shlex.split(command.replace("~", str(tmp_path)))) == status
        return capsys.readouterr().out

    return run_command


def shown(output, *columns):
    """Parse the table in a command's output and return the given columns as row tuples."""
    lines = [line for line in output.splitlines() if line.startswith("|")]
    header, *body = ([cell.strip() for cell in line.split("|")] for line in lines)
    return [tuple(cells[header.index(column)] for column in columns) for cells in body]


def test_refresh_upload_and_report(run, tmp_path):
    snapshot_dir = run("refresh --sources ~ --output ~/data --as-of 2024-02-10").strip()
    assert read_csv_lines(snapshot_dir)[0] == HEADER
    assert shown(run(f"report headline {snapshot_dir}"), "volume", "conv_pct") == [
        ("2", "50.0%")
    ]

    (tmp_path / "new.csv").write_text(
        f"{HEADER}\n{format_csv_record(phin='999', destination_city='B')}"
    )
    assert shown(run("upload check ~/new.csv"), "status") == [("accepted",)]
    assert shown(run("upload preview ~/new.csv"), "phin") == [("999",)]
    assert shown(run("upload impact ~/new.csv --dataset ~/data"), "total_after") == [
        ("3",)
    ]
    run("upload append ~/new.csv --dataset ~/data")
    sellers = shown(run("report sellers ~/data"), "seller_type", "volume")
    assert sellers == [("S", "1,000"), ("R", "1")]
    assert shown(run("report kpis ~/data --seller S --from 2024-01-10"), "volume") == [
        ("1",)
    ]
    assert shown(run("report trend ~/data --seller S --city B"), "day_label") == [
        ("05 Jan",)
    ]
    assert len(shown(run("report menu ~/data"), "city_position")) == 3

    export_dir = run(
        "report breakdown ~/data --seller S --search ^b --export ~/out"
    ).strip()
    assert [cells[:2] for cells in csv.reader(read_csv_lines(export_dir))] == [
        ["City", "Volume"],
        ["B", "999.0"],
    ]
    run("report pack ~/data --export ~/pack")
    assert len(list((tmp_path / "pack").glob("seller=*"))) == 2


def test_streamed_uploads_appear_in_dashboard_and_export(run, tmp_path):
    run("import ~/metric_rows.parquet --output ~/data")
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "new.csv").write_text(
        f"{HEADER}\n{format_csv_record(phin='34')}"
    )
    output = run("stream dashboard ~/inbox --dataset ~/data --output ~/live")
    assert shown(output, "uploaded_rows", "volume") == [("1", "1234.0")]
    assert run("stream show ~/data") == output
    header, *records = read_csv_lines(run("export ~/data --output ~/out").strip())
    assert (header, len(records)) == (HEADER, 2)


def test_import_and_upsert_dataset(run, tmp_path):
    (tmp_path / "fix.csv").write_text(f"{HEADER}\n{format_csv_record(phin='12')}")
    run("import ~/metric_rows.parquet --output ~/data")
    run("upload upsert ~/fix.csv --seed ~/data --output ~/fixed")
    assert shown(run("report cities ~/fixed"), "volume") == [("12",)]


def test_custom_rules_sql_and_snapshots(run, tmp_path):
    (tmp_path / "rules.toml").write_text('excluded_sellers = ["R"]')
    refresh = "refresh --sources ~ --output ~/kept --as-of 2024-02-10"
    run(f"{refresh} --pattern ruled_{{date}} --rules ~/rules.toml")
    run(f"{refresh} --pattern edited --sql '{get_sql_template_path('daily_metrics')}'")
    run(
        f"{refresh} --rules ~/rules.toml --sql '{get_sql_template_path('daily_metrics')}'",
        status=1,
    )
    snapshots = shown(run("snapshots ~/kept"), "snapshot_name", "phin")
    assert snapshots == [("edited", "2"), ("ruled_2024-02-10", "1")]
    receipts = run(
        f"sql '{get_sql_template_path('seller_receipts')}' --sources ~ --as-of 2024-02-10"
    )
    assert sorted(shown(receipts, "seller_type", "window_start")) == [
        ("R", "20240111"),
        ("S", "20240111"),
    ]


def test_reports_read_date_partitioned_tables(run):
    common_args = "--sources ~ --as-of 2024-02-10"
    run(
        f"backfill {common_args} --first 2024-01-01 --last 2024-01-31 --output ~/filled"
    )
    run(f"advance {common_args} --output ~/window")
    run(f"keep-history {common_args} --seed ~/metric_rows.parquet --output ~/history")
    run("merge-updates --sources ~ --output ~/merged")
    run(f"refresh {common_args} --shipments ~/merged --output ~/fresh")
    expected = {
        "filled": [("A", "2")],
        "window": [("A", "1"), ("B", "1")],
        "history": [("A", "1,202")],
        "fresh": [("A", "1"), ("B", "1")],
    }
    for name, cities in expected.items():
        assert (
            shown(run(f"report cities ~/{name}"), "destination_city", "volume")
            == cities
        )


def test_audit_and_builtin_queries(run, tmp_path):
    assert len(shown(run("audit --sources ~ --quarantine ~/bad"), "check_name")) == 9
    run("query shipment_city_bridge ~ --export ~/bridge")
    assert sorted(read_csv_lines(tmp_path / "bridge")[1:]) == ["T1,A", "T2,A"]


@pytest.mark.parametrize(
    ("arguments", "column", "expected"),
    [
        ("uploads ~/in-uploads", "phin", ["7"]),
        ("cities ~/in-metric_rows", "breach_pct", ["20.0"]),
        ("alerts ~/in-metric_rows", "breach_pct", ["20.0"]),
        ("attempts ~/in-tasks --sources ~", "total_attempts", ["1"]),
        ("state ~/in-shipment_updates", "tracking_id", ["T2"]),
        ("conversion ~/in-shipment_updates --sources ~", "conv_num", ["2"]),
        ("proofs ~/in-shipment_updates ~/in-tasks", "proven", ["false"]),
    ],
)
def test_streams_process_available_data_and_stop(
    run, tmp_path, arguments, column, expected
):
    input_records = {
        "metric_rows": {"breach_num": "10", "breach_den": "50"},
        "tasks": {},
        "shipment_updates": {"tracking_id": "T2", "current_status": "delivered"},
    }
    for name in [*input_records, "uploads"]:
        (tmp_path / f"in-{name}").mkdir()
    for name, record in input_records.items():
        pq.write_table(
            build_arrow_table(name, [record]), tmp_path / f"in-{name}" / "1.parquet"
        )
    (tmp_path / "in-uploads" / "1.csv").write_text(
        f"{HEADER}\n{format_csv_record(phin='7')}"
    )
    output = run(f"stream {arguments} --output ~/live")
    assert shown(output, column) == [(cell,) for cell in expected]
    if not arguments.startswith("uploads"):
        assert run("stream show ~/live") == output


def test_failures_return_nonzero_exit_code(run, tmp_path):
    run("refresh --sources ~/nowhere --output ~/data", status=1)
    run("refresh --output ~/data", status=1)
    run("refresh --sources ~ --output ~/data --pattern ../escape", status=1)
    run("sql ~/absent.sql --sources ~", status=1)
    assert not (tmp_path / "data").exists()
    with pytest.raises(SystemExit) as exc_info:
        main(["refresh", "--as-of", "yesterday"])
    assert exc_info.value.code == 2
