"""Read and write pages as WARC 1.1 archives.

Each record is a separate gzip member, so an index can address it by offset. Payloads are
deduplicated: each is stored once in a response record, and its other captures become revisit
records. All I/O goes through Spark, so any file system it supports works and task retries leave no
partial output.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import time
import zlib
from collections.abc import Iterator, Mapping
from functools import partial
from typing import Any, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    octet_length,
    sha1,
    struct,
    unix_seconds,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lanegauge.llm.expressions import null_to_empty
from lanegauge.llm.words import iter_chunk_slices
from lanegauge.operators.sieve import null_safe_anti_join
from lanegauge.sources import folders
from lanegauge.sources.scratch import materialize

_SUFFIX = ".warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"
_PAGE_ID_PATTERN = re.compile(r"<urn:page:(-?[0-9]+):")
_UNSAFE_HEADER_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")
_COMPRESSION_LEVEL = 3
_BYTES_PER_READ = 16 * 1024


class WarcRecord(NamedTuple):
    """A capture with its offset and length in the archive. Only responses have a ``payload``."""

    page_id: int | None
    url: str
    captured_at: str
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    offset: int
    length: int
    payload: bytes | None


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: Column | None = None,
    min_revisit_bytes: int = 0,
    records_per_archive: int = 5000,
    bytes_per_archive: int = 32 * 1024**2,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new ``folder``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the rows with the
    smallest id become responses and the rest become revisit records. A row with a null id is always
    a response, and duplicate rows are all written. Null HTML defaults to an empty page, a null URL
    to ``about:blank`` and a missing timestamp to the Unix epoch. Spaces and control characters in
    URLs are percent-encoded.

    An archive holds at most ``records_per_archive`` records and, unless a single record is larger,
    ``bytes_per_archive`` uncompressed bytes. This bounds the memory of the task that reads it.
    """
    epoch_seconds = (
        lit(None)
        if captured_at is None
        else unix_seconds(captured_at.cast("timestamp"))
    )
    captures = pages.select(
        col("page_id").cast("bigint"),
        "url",
        coalesce(epoch_seconds, lit(0)).alias("seconds"),
        null_to_empty("html").cast("binary").alias("payload"),
    ).withColumns({"sha1": sha1("payload"), "size": octet_length("payload")})

    metadata = materialize(captures.drop("payload"))
    metadata = metadata.where(isnotnull("page_id") & (col("size") >= min_revisit_bytes))
    original_capture = F.min(struct("page_id", "seconds", "url")).alias("original")
    by_payload = metadata.groupBy("sha1").agg(
        original_capture, count("*").alias("captures")
    )
    originals = materialize(by_payload.where("captures > 1").drop("captures"))
    revisits = materialize(
        metadata.join(originals, "sha1").where("page_id > original.page_id")
    )
    responses = null_safe_anti_join(captures, revisits, ["page_id", "sha1"])
    pack = partial(
        _pack_archives, most_records=records_per_archive, most_bytes=bytes_per_archive
    )
    records = responses.unionByName(revisits, allowMissingColumns=True)
    archives = records.mapInArrow(pack, "archive binary").select(
        col("archive").cast("string")
    )
    # The text writer copies bytes unchanged. Its line separator supplies each archive's last byte.
    archives.write.options(lineSep="\0", compression="none", maxRecordsPerFile=1).text(
        folder
    )
    for name in folders.list_names(pages.sparkSession, folder):
        if name.endswith(".txt"):
            part_path = folders.join(folder, name)
            folders.commit_path(
                pages.sparkSession, part_path, part_path.removesuffix(".txt") + _SUFFIX
            )


def read_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``path`` and ``content`` of a folder's archives. Each must fit in task memory."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{_SUFFIX}")
        .load(folder)
    )
    return files.select("path", "content")


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``page_id``, ``url``, ``captured_at`` and ``html`` of every capture in a folder."""
    columns = ("page_id", "url", "captured_at", "payload_digest", "payload")
    schema = pa.schema(zip(columns, [pa.int64(), *[pa.string()] * 3, pa.binary()]))

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (content for batch in batches for content in batch["content"]):
            records = [record._asdict() for record in read_records(content.as_py())]
            yield pa.RecordBatch.from_pylist(records, schema)

    records = read_archive_files(spark, folder).mapInArrow(
        parse_archives, from_arrow_schema(schema)
    )
    payloads = records.where(isnotnull("payload")).select("payload_digest", "payload")
    payloads = materialize(payloads.dropDuplicates(["payload_digest"]))
    pages = records.drop("payload").join(payloads, "payload_digest", "left")
    return pages.select(*columns[:3], col("payload").cast("string").alias("html"))


def read_records(archive: bytes) -> Iterator[WarcRecord]:
    """Yield an archive's response and revisit records, raising an error on a corrupt record."""
    for offset, length, record in _iter_gzip_members(archive):
        raw_headers, _, body = record.partition(_BLANK_LINE)
        headers = _parse_headers(raw_headers)
        record_type = headers.get("warc-type")
        if record_type not in ("response", "revisit"):
            continue
        raw_http_headers, _, payload = body[: int(headers["content-length"])].partition(
            _BLANK_LINE
        )
        digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
        if record_type == "response":
            expected_digest = digest
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            if len(expected_digest) == len(digest) and expected_digest != digest:
                raise ValueError(
                    f"the payload at byte {offset} does not match its digest"
                )
            size = len(payload)
        else:
            size = int(_parse_headers(raw_http_headers).get("content-length", 0))
            payload = None
        yield WarcRecord(
            _parse_page_id(headers["warc-record-id"]),
            headers["warc-target-uri"],
            headers["warc-date"],
            record_type,
            _parse_page_id(headers.get("warc-refers-to", "")),
            size,
            digest,
            offset,
            length,
            payload,
        )


def _pack_archives(
    batches: Iterator[pa.RecordBatch], most_records: int, most_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Pack captures into archives and yield each archive without its trailing zero byte."""

    def finalise_archive(members: list[bytes]) -> pa.RecordBatch:
        # A gzip member ends in the high byte of its uncompressed size, which is non-zero from
        # 16 MiB. In that case, append an empty member so that the archive still ends in zero.
        padding = gzip.compress(b"", mtime=0) if members[-1][-1] else b""
        return pa.record_batch({"archive": [b"".join([*members, padding])[:-1]]})

    chunks = (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in iter_chunk_slices(batch["payload"])
    )
    members, size = [], 0
    for record in (
        _serialise_record(capture) for chunk in chunks for capture in chunk.to_pylist()
    ):
        if members and (
            len(members) == most_records or size + len(record) > most_bytes
        ):
            yield finalise_archive(members)
            members, size = [], 0
        members.append(gzip.compress(record, _COMPRESSION_LEVEL, mtime=0))
        size += len(record)
    if members:
        yield finalise_archive(members)


def _serialise_record(capture: Mapping[str, Any]) -> bytes:
    digest = base64.b32encode(bytes.fromhex(capture["sha1"])).decode()
    record_id, url, date = _format_capture_identity(capture, digest)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": capture["size"],
    }
    block = _serialise_headers("HTTP/1.1 200 OK", http_headers) + (
        capture["payload"] or b""
    )
    warc_headers = {
        "WARC-Type": "revisit" if capture["original"] else "response",
        "WARC-Record-ID": record_id,
        "WARC-Target-URI": url,
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if capture["original"]:
        header_names = (
            "WARC-Refers-To",
            "WARC-Refers-To-Target-URI",
            "WARC-Refers-To-Date",
        )
        warc_headers["WARC-Profile"] = _REVISIT_PROFILE
        warc_headers |= zip(
            header_names, _format_capture_identity(capture["original"], digest)
        )
    return _serialise_headers("WARC/1.1", warc_headers) + block + _BLANK_LINE


def _format_capture_identity(
    capture: Mapping[str, Any], digest: str
) -> tuple[str, str, str]:
    """Format a capture's record id, target URI and date as WARC header values."""
    url = _UNSAFE_HEADER_CHAR_PATTERN.sub(
        lambda match: quote(match[0]), capture["url"] or _PLACEHOLDER_URL
    )
    date = time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime(capture["seconds"]))
    return f"<urn:page:{capture['page_id']}:{capture['seconds']}:{digest}>", url, date


def _parse_page_id(record_id: str) -> int | None:
    match = _PAGE_ID_PATTERN.match(record_id)
    return int(match[1]) if match else None


def _serialise_headers(start_line: str, headers: Mapping[str, Any]) -> bytes:
    lines = [start_line, *(f"{name}: {value}" for name, value in headers.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    lines = (
        line.partition(":")
        for line in raw_headers.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}


def _iter_gzip_members(archive: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    end = 0
    while end < len(archive):
        start = end
        decompressor = zlib.decompressobj(wbits=31)
        parts = []
        while not decompressor.eof:
            chunk = archive[end : end + _BYTES_PER_READ]
            if not chunk:
                raise ValueError(f"the record at byte {start} is cut off")
            parts.append(decompressor.decompress(chunk))
            end += len(chunk) - len(decompressor.unused_data)
        yield start, end - start, b"".join(parts)
