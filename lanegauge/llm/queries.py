"""Predefined queries that run the corpus operators on a folder of Parquet tables."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    collect_list,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from lanegauge.llm import chat, mixing
from lanegauge.llm.capture_index import build_capture_index
from lanegauge.llm.decontamination import flag_contamination
from lanegauge.llm.embedding_dedup import find_near_duplicate_vectors
from lanegauge.llm.expressions import format_spans
from lanegauge.llm.jaccard_join import JaccardJoin
from lanegauge.llm.main_text import extract_main_text
from lanegauge.llm.personal_data import CERTAIN_KINDS, find_personal_data
from lanegauge.llm.quality import score_quality
from lanegauge.llm.secret_scan import KNOWN_KINDS, find_secrets
from lanegauge.llm.warc import write_archives
from lanegauge.sources.scratch import work_folder
from lanegauge.sources.tables import table_path

# Source weights at the start, middle and end of training. They average 5, 2 and 1: weight shifts
# from high-weight to low-weight sources as training progresses.
SCHEDULES = ((6.0, 5.0, 4.0), (2.0, 2.0, 2.0), (0.0, 1.0, 2.0))


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_sql_definition(name: str) -> str:
    """Read the reference SQL (DuckDB dialect) that defines the exact columns of query ``name``."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def plan_standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of ``docs`` using ``SCHEDULES``, with their total size as the budget."""
    sizes = mixing.compute_document_sizes(docs)
    return mixing.plan_mix(sizes, mixing.assign_schedules_round_robin(sizes, SCHEDULES))


def curriculum_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of training words sampled from each document, in order of first use."""
    return plan_standard_mix(read_corpus_table(spark, folder, "documents")).drop(
        "lot", "draws"
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report the personal data (PII) spans in each document."""
    detections = find_personal_data(read_corpus_table(spark, folder, "documents"))
    return _build_span_report(detections, CERTAIN_KINDS)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, even with some words replaced."""
    docs, benchmark = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark)


def round_trip_conversations(turns: DataFrame) -> DataFrame:
    """Format plain-text conversations, parse the output back, and hash the parsed text.

    Long conversations are formatted and parsed in segments. Partial SHA-256 digests cannot be
    merged, so the parsed segments are reassembled solely to compute the digests.
    """
    formatted = col("formatted")
    examples = chat.format_conversations(chat.with_text_parts(turns))
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    texts = {
        "lines": array_join(lines, ""),
        "trained": chat.extract_trained_text(formatted, col("loss_mask")),
    }
    counts = {
        "n_turns": size("turns").cast("bigint"),
        "formatted_chars": length(formatted).cast("bigint"),
        "n_tokens": col("n_tokens"),
    }
    parsed = examples.withColumn("turns", chat.parse_turns(formatted)).withColumns(
        texts | counts
    )
    segments = sort_array(collect_list(struct("segment", *texts))).alias("segments")
    merged = (
        parsed.filter("n_segments > 1")
        .groupBy("conv_id")
        .agg(segments, *(F.sum(name).alias(name) for name in counts))
        .withColumns({name: array_join(f"segments.{name}", "") for name in texts})
    )
    columns = ("conv_id", *texts, *counts)
    conversations = (
        parsed.filter("n_segments = 1").select(*columns).union(merged.select(*columns))
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        sha2("lines", 256).alias("turns_sha256"),
        length("trained").cast("bigint").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_tokens",
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report the credential spans in each document."""
    return _build_span_report(
        find_secrets(read_corpus_table(spark, folder, "documents")), KNOWN_KINDS
    )


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main article text of each web page."""
    return extract_main_text(read_corpus_table(spark, folder, "pages"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate embeddings by cosine similarity within each label."""
    return find_near_duplicate_vectors(read_corpus_table(spark, folder, "embeddings"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's probability of being good prose, training only on heuristic rules."""
    return score_quality(read_corpus_table(spark, folder, "documents"))


def archived_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the pages as WARC, and list the captures from the merged index of the archives."""
    archive_dir = work_folder(spark, "archives")
    write_archives(read_corpus_table(spark, folder, "pages"), archive_dir)
    record_columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return build_capture_index(spark, archive_dir).select(
        *record_columns, "url_key", "capture_no"
    )


def jaccard_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents by the Jaccard similarity of their five-word shingles."""
    return JaccardJoin().groups(read_corpus_table(spark, folder, "documents"))


def _build_span_report(detections: DataFrame, base_kinds: tuple[str, ...]) -> DataFrame:
    """Return all spans per document, with counts and a digest of those in ``base_kinds``."""
    counts = (
        size(col("kinds")) - size(array_remove("kinds", kind)) for kind in base_kinds
    )
    base_spans = F.filter("spans", lambda span: span.kind.isin(*base_kinds))
    return detections.withColumn("kinds", col("spans.kind")).select(
        "doc_id",
        *(
            count.cast("bigint").alias(f"n_{kind}")
            for count, kind in zip(counts, base_kinds)
        ),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
