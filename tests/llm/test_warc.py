"""Tests for WARC round trips and the sort order of the merged capture index."""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections import Counter
from itertools import chain
from pathlib import Path
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from lanegauge.llm import queries, warc
from lanegauge.llm.capture_index import build_capture_index, merge_runs, url_key
from tests.llm.corpus import build
from tests.support import rows, sort_rows

PAGE_SCHEMA = "page_id bigint, url string, html string, fetched bigint"
# Synthetic payloads, including one that mimics WARC record framing.
PAYLOADS = [
    None,
    "",
    "é😀\0",
    "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
    "<p>same</p>",
]
URLS = [
    None,
    "",
    "http://a.example/x\r\nWARC-Type: y",
    *["https://www.hot.example/"] * 3,
]


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.fixture(scope="module")
def pages():
    rng = Random(1)
    records = [
        (
            page_id,
            rng.choice([*URLS, f"http://site{page_id % 7}.example/{page_id % 11}"]),
            rng.choice([*PAYLOADS, *[f"<p>page {page_id}</p>"] * 5]),
            rng.choice([None, 1_700_000_000 + rng.randrange(9)]),
        )
        for page_id in rng.sample(range(-300, 300), 400)
    ]
    return [
        *records,
        *records[:30],
        (None, None, "<p>same</p>", None),
        (999, "u", "x" * 2**24, 5),
    ]


@pytest.fixture(scope="module")
def folder(spark, pages, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("warc") / "archives")
    warc.write_archives(
        build(spark, PAGE_SCHEMA, pages), path, col("fetched"), records_per_archive=25
    )
    return path


@pytest.fixture(scope="module")
def index(spark, folder):
    return (
        build_capture_index(spark, folder, entries_per_shard=30)
        .orderBy("shard", "line")
        .collect()
    )


def test_duplicate_payloads_refer_to_smallest_page_id(pages, index):
    def build_expected(page_id, html):
        matching_ids = (
            other_id for other_id, _, text, _ in pages if (text or "") == (html or "")
        )
        min_id = min(other_id for other_id in matching_ids if other_id is not None)
        type_and_ref = (
            ("response", None) if page_id in (None, min_id) else ("revisit", min_id)
        )
        return page_id, len((html or "").encode()), digest(html), *type_and_ref

    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    actual = (tuple(entry[name] for name in columns) for entry in index)
    assert sort_rows(actual) == sort_rows(
        build_expected(page_id, html) for page_id, _, html, _ in pages
    )


def test_captures_are_sorted_and_numbered_across_shards(index):
    keys = [(entry.url_key, entry.captured_at, entry.page_id) for entry in index]
    assert keys == sort_rows(keys)
    capture_counts = Counter()
    for entry in index:
        capture_counts[entry.url_key] += 1
        assert entry.capture_no == capture_counts[entry.url_key]
    assert len({entry.shard for entry in index if entry.url_key == "example,hot)/"}) > 3
    assert max(Counter(entry.shard for entry in index).values()) <= 60


def test_index_entry_points_to_matching_gzip_member(folder, index):
    for entry in index:
        content = Path(folder, entry.archive).read_bytes()
        record = gzip.decompress(content[entry.offset : entry.offset + entry.length])
        assert record.startswith(
            f"WARC/1.1\r\nWARC-Type: {entry.record_type}\r\n".encode()
        )
        assert record.endswith(b"\r\n\r\n") and entry.payload_digest.encode() in record


def test_round_trip_preserves_all_pages(spark, pages, folder):
    actual = rows(warc.read_pages(spark, folder), "page_id", "html")
    assert actual == sort_rows((page_id, html or "") for page_id, _, html, _ in pages)


def test_splits_archives_by_size_without_dropping_pages(spark, tmp_path):
    sizes = [30_000] * 60 + [250_000]
    data = [
        (page_id, "u", f"{page_id}".ljust(size), None)
        for page_id, size in enumerate(sizes)
    ]
    folder = tmp_path / "archives"
    warc.write_archives(
        build(spark, PAGE_SCHEMA, data), str(folder), bytes_per_archive=100_000
    )
    archives = [path.read_bytes() for path in folder.glob("*.warc.gz")]
    page_ids = [
        [record.page_id for record in warc.read_records(archive)]
        for archive in archives
    ]
    assert sorted(chain(*page_ids)) == list(range(len(sizes)))
    assert [
        ids
        for ids, archive in zip(page_ids, archives)
        if len(gzip.decompress(archive)) > 100_000
    ] == [[60]]


def test_truncated_or_corrupt_archive_raises(folder, index):
    entry = next(entry for entry in index if entry.page_id is None)
    content = Path(folder, entry.archive).read_bytes()[entry.offset :][: entry.length]
    with pytest.raises(ValueError, match="cut off"):
        list(warc.read_records(content[:-3]))
    with pytest.raises(ValueError, match="digest"):
        list(
            warc.read_records(
                gzip.compress(gzip.decompress(content).replace(b"same", b"sane"))
            )
        )


def test_empty_input_returns_no_captures(spark, tmp_path):
    build(spark, PAGE_SCHEMA, []).write.parquet(f"{tmp_path}/pages.parquet")
    assert rows(queries.archived_captures(spark, str(tmp_path))) == []


@given(st.lists(st.lists(st.integers(0, 20)).map(sorted), max_size=19))
def test_merge_runs_matches_builtin_sort(runs):
    assert list(merge_runs(runs)) == sorted(chain(*runs))


def test_url_variants_normalize_to_same_key():
    variants = (
        "HTTPS://me@WWW.Shop.Example:443/A/?b=2&a=1#top",
        "shop.example/a?a=1&b=2",
    )
    assert {url_key(url) for url in variants} == {"example,shop)/a?a=1&b=2"}
    assert url_key("http://shop.example:8080") == "example,shop):8080"
