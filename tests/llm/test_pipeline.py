"""Tests for the five pipeline stages on a synthetic corpus with a test case for each stage."""

from __future__ import annotations

from random import Random

import corpus_pipeline
from lanegauge.sources.scratch import materialize
from tests.llm.corpus import build, documents, generate_text
from tests.support import rows


def write_tables(spark, folder, texts, items):
    documents(spark, texts).write.parquet(f"{folder}/documents.parquet")
    build(spark, "item_id bigint, text string", items).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_affects_only_its_target_documents(spark, tmp_path):
    rng = Random(1)
    clean_texts = dict(enumerate(generate_text(rng, 20) for _ in range(80)))
    benchmark_item = generate_text(rng, 3)
    low_quality_texts = {
        100 + n: generate_text(rng, 9).upper().replace(" ", "!!! $$$ ")
        for n in range(10)
    }
    stage_cases = {
        110: None,
        200: clean_texts[1],
        201: f"{clean_texts[2]} Indeed.",
        300: f"{generate_text(rng, 9)} {benchmark_item} {generate_text(rng, 9)}",
        400: f"{generate_text(rng, 9)} Write to someone@example.org now.",
    }
    texts = [
        *(clean_texts | low_quality_texts | stage_cases).items(),
        (3, clean_texts[3]),
    ]
    folder = write_tables(spark, tmp_path, texts, [(1, benchmark_item)])

    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    dropped_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        result_df = materialize(stage(spark, docs_df, folder))
        assert result_df.columns[: len(docs_df.columns)] == docs_df.columns
        dropped_by_stage[name] = rows(
            docs_df.select("doc_id").exceptAll(result_df.select("doc_id"))
        )
        docs_df = result_df
    assert dropped_by_stage == {
        "quality": [(doc_id,) for doc_id in range(100, 111)],
        "near_duplicates": [(3,), (200,), (201,)],
        "decontamination": [(300,)],
        "personal_data": [],
        "mixing": [],
    }
    masked_row = docs_df.filter("doc_id = 400").first()
    assert masked_row.text.endswith(
        "Write to [EMAIL] now."
    ) and masked_row.n_chars == len(masked_row.text)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], []))) == []
