"""Materialize intermediate results in a shared scratch directory so they survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from lanegauge.sources import folders

SCRATCH_DIR_CONF_KEY = "spark.checkpoint.dir"

_scoped_scratch_paths: ContextVar[list[str] | None] = ContextVar(
    "written_in_block", default=None
)


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    A cluster has to set it. Only a local session, where there is one machine, falls back to a
    temporary folder.
    """
    scratch_dir = spark.conf.get(SCRATCH_DIR_CONF_KEY, None)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not scratch_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                f"set {SCRATCH_DIR_CONF_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(scratch_dir or tempfile.mkdtemp(prefix="lanegauge-"))
    return scratch_dir or sc.getCheckpointDir()


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the scratch directory."""
    return folders.join(get_scratch_dir(spark), f"{prefix}-{folders.unique_name()}")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the scratch directory and read the result back.

    A checkpoint would inherit its plan's size estimate, which is very inaccurate after a few joins.
    Parquet gives the optimizer the actual size for downstream planning and allows column pruning.
    """
    spark = rows.sparkSession
    path = work_folder(spark, "rows")
    rows.write.parquet(path)
    if (scratch_paths := _scoped_scratch_paths.get()) is not None:
        scratch_paths.append(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_in_order(rows: DataFrame) -> DataFrame:
    """Checkpoint a final, sorted result, since a Parquet round trip would lose its row order."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def discarding_intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the tables that ``materialize`` wrote within this context.

    DataFrames built inside the context must not be used after it exits.
    """
    scratch_paths: list[str] = []
    token = _scoped_scratch_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for path in scratch_paths:
            fs, hadoop_path = folders.resolve(spark, path)
            fs.delete(hadoop_path, True)
