"""Tests for CSV upload ingestion. All files are synthetic, and many are deliberately malformed."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from random import Random

import pytest
from pyspark.sql.functions import substring_index

from lanegauge.columns import FILE_HEADER, METRIC_COLUMNS
from lanegauge.functions.text import MISSING_TOKENS
from lanegauge.jobs import intake
from lanegauge.reports.cleaning import clean_metrics, load_metrics
from lanegauge.sources.dataset import MetricsDataset
from lanegauge.uploads import effects, parsing
from lanegauge.uploads.files import read_upload_files
from tests.brute_force import csv_records
from tests.support import (
    HEADER,
    format_csv_record,
    get_file_mtimes,
    collect_plan_metrics,
    rows,
    settings,
    sort_rows,
    stopping_at_commit,
    table,
)

VALIDATION_COLUMNS = ("status", "missing_columns", "extra_columns", "row_count")
UNREADABLE_RESULT = ("unreadable", None, None, None)


def uploads(spark, *texts):
    upload_rows = (
        {"upload_id": upload_id, "csv_text": text}
        for upload_id, text in enumerate(texts)
    )
    return parsing.inspect_uploads(table(spark, "uploads", upload_rows))


def random_texts(count, longest):
    rng = Random(11)
    tokens = [
        ",",
        ",",
        '"',
        '"',
        '""',
        "\n",
        "\r\n",
        "\r",
        "a",
        " ",
        "NA",
        "\\",
        "😀",
        "\x85",
    ]
    tokens.append("\N{BYTE ORDER MARK}")

    def generate_noise(token_limit):
        return "".join(rng.choices(tokens, k=rng.randrange(token_limit)))

    headers = [HEADER, HEADER + "\n", ""]
    return [
        generate_noise(3) + rng.choice(headers) + generate_noise(longest)
        for _ in range(count)
    ]


def expected_validation_result(records):
    if not records or max(map(len, records)) > len(records[0]):
        return UNREADABLE_RESULT
    name_counts, columns = Counter(), set()
    for name in records[0]:
        columns.add(f"{name}.{name_counts[name]}" if name_counts[name] else name)
        name_counts[name] += 1
    missing = sorted(set(FILE_HEADER) - columns)
    extra = sorted(columns - set(FILE_HEADER))
    status = "rejected" if missing else "accepted"
    return status, ", ".join(missing), ", ".join(extra), len(records) - 1


def expected_records(records):
    header, *data_rows = records
    for row_no, fields in enumerate(data_rows, 1):
        padded = fields + [""] * len(header)
        ordered_fields = (padded[header.index(name)] for name in FILE_HEADER)
        yield row_no, *(
            None if field in MISSING_TOKENS else field for field in ordered_fields
        )


def test_validation_reports_status_columns_and_row_count(spark):
    cases = {
        "": UNREADABLE_RESULT,
        "\N{BYTE ORDER MARK}\r\n\n": UNREADABLE_RESULT,
        f'{HEADER}\n1,"cut off': UNREADABLE_RESULT,
        f'{HEADER}\n1,"cut off""': UNREADABLE_RESULT,
        f"{HEADER}\n{format_csv_record()},": UNREADABLE_RESULT,
        HEADER.replace("PHin", "phin"): ("rejected", "PHin", "phin", 0),
        HEADER.replace("DHin,", " DHin,"): ("rejected", "DHin", " DHin", 0),
        f"z,{HEADER},PHin,A,PHin": ("accepted", "", "A, PHin.1, PHin.2, z", 0),
        f'\N{BYTE ORDER MARK}\n{HEADER}\r\n\r\n5" wide\n"a\n\nb"\nEND\n': (
            "accepted",
            "",
            "",
            3,
        ),
    }
    results = rows(
        parsing.validate_uploads(uploads(spark, *cases)),
        "upload_id",
        *VALIDATION_COLUMNS,
    )
    assert [result[1:] for result in results] == list(cases.values())


def assert_matches_reference_parser(uploads_df, texts):
    parsed = dict(enumerate(map(csv_records, texts)))
    expected = {
        upload_id: expected_validation_result(records)
        for upload_id, records in parsed.items()
    }
    accepted_ids = [
        upload_id for upload_id, result in expected.items() if result[0] == "accepted"
    ]
    assert len(accepted_ids) > len(texts) / 10

    assert rows(
        parsing.validate_uploads(uploads_df), "upload_id", *VALIDATION_COLUMNS
    ) == [(upload_id, *result) for upload_id, result in expected.items()]
    actual = rows(
        parsing.parse_accepted_records(uploads_df),
        "upload_id",
        "row_no",
        *METRIC_COLUMNS,
    )
    assert actual == sort_rows(
        (upload_id, *record)
        for upload_id in accepted_ids
        for record in expected_records(parsed[upload_id])
    )


def write_and_read_uploads(spark, folder, texts, lines_per_chunk):
    for upload_id, text in enumerate(texts):
        (folder / f"{upload_id}.csv").write_bytes(text.encode())
    uploads_df = read_upload_files(spark, str(folder), lines_per_chunk)
    return uploads_df.withColumn(
        "upload_id", substring_index("file_name", ".", 1).cast("int")
    )


def test_random_text_matches_reference_parser(spark):
    texts = random_texts(3000, longest=25)
    assert_matches_reference_parser(uploads(spark, *texts), texts)


def test_chunked_random_files_match_reference_parser(spark, tmp_path):
    texts = random_texts(500, longest=90)
    assert_matches_reference_parser(
        write_and_read_uploads(spark, tmp_path, texts, lines_per_chunk=2), texts
    )


def test_parses_large_file_across_input_splits(spark, tmp_path):
    records = (
        format_csv_record(destination_city=f'"line\r\n""{n}"",\n\n"')
        for n in range(3000)
    )
    texts = ["\r\n".join([HEADER, *records])]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        chunks_df = write_and_read_uploads(spark, tmp_path, texts, lines_per_chunk=4096)
    assert (
        max(len(records) for (records,) in chunks_df.select("records").collect()) < 200
    )
    assert_matches_reference_parser(chunks_df, texts)


def test_parses_large_fields_and_long_files_without_truncation(spark):
    city = 'a "b",\n' * 50_000
    quoted = '"' + city.replace('"', '""') + '"'
    text = "\n".join(
        [
            HEADER,
            *[format_csv_record()] * 20_000,
            format_csv_record(destination_city=quoted),
        ]
    )
    last_row_df = parsing.parse_accepted_records(uploads(spark, text)).filter(
        "row_no > 20000"
    )
    assert rows(last_row_df, "row_no", "destination_city") == [(20_001, city)]
    assert parsing.preview_uploads(uploads(spark, text)).count() == 100


def test_long_file_without_line_feeds_parses_as_single_header(spark):
    text = "\r".join([HEADER, *[format_csv_record()] * 10_000])
    (result,) = rows(
        parsing.validate_uploads(uploads(spark, text)), *VALIDATION_COLUMNS
    )
    assert result == expected_validation_result(csv_records(text))


def test_validates_csv_files_on_disk_and_marks_binary_as_unreadable(spark, tmp_path):
    (tmp_path / "good.CSV").write_text(f"{HEADER}\n{format_csv_record()}\n")
    (tmp_path / "binary.csv").write_bytes(HEADER.encode() + b"\n\xff\xfe")
    (tmp_path / "empty.csv").touch()
    (tmp_path / "odd [1] +%20é.csv").write_text("a,b")
    (tmp_path / "notes.txt").write_text("not an upload")
    validation_df = parsing.validate_uploads(read_upload_files(spark, str(tmp_path)))
    assert rows(validation_df, "file_name", "status") == [
        ("binary.csv", "unreadable"),
        ("empty.csv", "unreadable"),
        ("good.CSV", "accepted"),
        ("odd [1] +%20é.csv", "rejected"),
    ]


def test_empty_directory_returns_no_validation_results(spark, tmp_path):
    assert rows(parsing.validate_uploads(read_upload_files(spark, str(tmp_path)))) == []


def test_append_impact_follows_arrival_order(spark):
    new_seller_record = format_csv_record(seller_type="NEW")
    upload_rows = [
        {"upload_id": 1, "received_at": datetime(2024, 2, 3), "csv_text": HEADER},
        {
            "upload_id": 2,
            "csv_text": f"{HEADER}\n{new_seller_record}\n{new_seller_record}\nEND",
        },
        {"upload_id": 3, "csv_text": "refused"},
    ]
    existing_df = clean_metrics(table(spark, "metric_rows", [{}]))
    impact_df = effects.append_impact(
        existing_df, parsing.inspect_uploads(table(spark, "uploads", upload_rows))
    )
    assert rows(impact_df) == [(1, 0, 3, 2, 1, 3), (2, 3, 1, 1, 1, 4)]


def test_append_preserves_existing_files_and_reports_validation_issues(spark, tmp_path):
    dataset = MetricsDataset(spark, str(tmp_path))
    dataset.replace(table(spark, "metric_rows", [{"phin": "1"}]))
    mtimes_before = get_file_mtimes(tmp_path)
    valid_csv = f"{HEADER},note\n{format_csv_record(phin='2')},x"

    issues_df = intake.append_uploads(
        dataset, uploads(spark, valid_csv, valid_csv, f'{valid_csv}\n"', HEADER)
    )

    assert rows(issues_df, "upload_id", "status", "extra_columns") == [
        (0, "accepted", "note"),
        (1, "accepted", "note"),
        (2, "unreadable", None),
    ]
    assert rows(load_metrics(spark, str(tmp_path)), "phin") == [(1.0,), (2.0,), (2.0,)]
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()


def test_append_raises_when_dataset_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        intake.append_uploads(
            MetricsDataset(spark, str(tmp_path)), uploads(spark, HEADER)
        )


def test_upsert_rewrites_only_affected_partitions_and_is_idempotent(spark, tmp_path):
    days = ["00000007", "20240104", "20240105", "20240105"]
    existing_df = table(
        spark, "metric_rows", ({"reporting_date": day, "phin": "1"} for day in days)
    )
    corrections_table = intake.get_corrections_table(spark, str(tmp_path))
    intake.initialize_corrections(corrections_table, clean_metrics(existing_df))
    unaffected_partition = corrections_table.current().folders[1]
    records = [
        format_csv_record(phin="8"),
        format_csv_record(phin="9"),
        format_csv_record(reporting_date="00000007"),
    ]
    uploads_df = uploads(spark, "\n".join([HEADER, *records]))

    with stopping_at_commit():
        intake.upsert_uploads(corrections_table, uploads_df)
    assert corrections_table.read().count() == len(days)
    for _ in range(2):
        intake.upsert_uploads(corrections_table, uploads_df)
        assert rows(
            corrections_table.read(), "reporting_date", "phin", "upload_id"
        ) == [
            ("00000007", 0.0, 0),
            ("20240104", 1.0, None),
            ("20240105", 9.0, 0),
        ]
    assert unaffected_partition in corrections_table.current().folders


def test_invalid_dates_share_one_partition(spark, tmp_path):
    corrections_table = intake.get_corrections_table(spark, str(tmp_path))
    intake.initialize_corrections(
        corrections_table, clean_metrics(table(spark, "metric_rows", [{}]))
    )
    records = (
        format_csv_record(reporting_date=f"{30_000_000 + n}")
        for n in range(9000)
        if n % 3
    )
    intake.upsert_uploads(
        corrections_table, uploads(spark, "\n".join([HEADER, *records]))
    )
    assert corrections_table.days() == [0, 20240105]
    assert load_metrics(spark, str(tmp_path)).count() == 6001


def test_double_counted_keys_avoids_row_fanout_and_key_broadcast(spark):
    cities = [None, *map(str, range(49))]
    records = (
        {"destination_city": city, "phin": phin} for city in cities for phin in "12"
    )
    existing_df = clean_metrics(
        table(spark, "metric_rows", [*records, {"seller_type": "single"}])
    )
    upload_row = {
        "csv_text": f"{HEADER}\n{format_csv_record(destination_city='', phin='2')}"
    }
    duplicates_df = effects.double_counted_keys(
        existing_df, parsing.inspect_uploads(table(spark, "uploads", [upload_row]))
    )
    actual = rows(
        duplicates_df, "row_count", "upload_count", "versions", "excess_volume"
    )
    assert actual == [(2, 0, 2, 1.0)] * 49 + [(3, 1, 2, 3.0)]
    assert (
        max(
            count
            for _, count in collect_plan_metrics(
                duplicates_df, "HashAggregate", "numOutputRows"
            )
        )
        <= 102
    )
    broadcasts = collect_plan_metrics(
        duplicates_df, "BroadcastExchange", "numOutputRows"
    )
    assert not any("string" in node for node, _ in broadcasts)
