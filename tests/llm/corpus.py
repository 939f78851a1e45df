"""Helpers for building small synthetic text corpora."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import accumulate, product
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

_SYLLABLES = "an be ci do el fa gu hi jo ka le mö ni op ré su".split()
_VOCABULARY = [
    "".join(word) for size in (1, 2, 3) for word in product(_SYLLABLES, repeat=size)
]
_CUMULATIVE_WORD_WEIGHTS = list(
    accumulate(1 / (rank + 3) for rank in range(len(_VOCABULARY)))
)

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = "id key row size words copy version lot spans score payload sha1 _slot position".split()


def words(rng: Random, count: int) -> list[str]:
    return rng.choices(_VOCABULARY, cum_weights=_CUMULATIVE_WORD_WEIGHTS, k=count)


def generate_text(rng: Random, n_sentences: int) -> str:
    sentences = (" ".join(words(rng, rng.randint(4, 14))) for _ in range(n_sentences))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def build(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with the given schema plus the ``COLLIDING_COLUMN_NAMES`` columns.

    The extra columns must not affect an operator's results.
    """
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
    return df.withColumns({name: lit(f"my {name}") for name in COLLIDING_COLUMN_NAMES})


def documents(
    spark: SparkSession, texts: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return build(
        spark,
        DOCUMENT_SCHEMA,
        ((doc_id, text, None, "web", None) for doc_id, text in texts),
    )


def read_parquet_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
