"""Build a training mix from raw documents: filter, deduplicate, decontaminate, mask and mix.

Each stage consumes the output of the previous one. The first stage drops rows with no words and
the second drops duplicate rows. Other nulls and extra columns pass through, and empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from lanegauge.llm.decontamination import drop_contaminated
from lanegauge.llm.jaccard_join import JaccardJoin
from lanegauge.llm.mixing import build_training_order
from lanegauge.llm.personal_data import mask_personal_data
from lanegauge.llm.quality import drop_low_quality
from lanegauge.llm.queries import read_corpus_table, plan_standard_mix
from lanegauge.sources.scratch import discarding_intermediates, work_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the same documents."""
    return drop_low_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id per group."""
    return JaccardJoin().one_of_each_group(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_personal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data (PII) in every document with placeholder labels."""
    return _recompute_char_count(mask_personal_data(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per occurrence of a document in the training mix, with its ``position``."""
    return _recompute_char_count(build_training_order(docs, plan_standard_mix(docs)))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("personal_data", mask_personal),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to the shared directory.

    A stage's intermediate data is deleted as soon as its result is written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_folder(spark, name)
        with discarding_intermediates(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _recompute_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("bigint"))
