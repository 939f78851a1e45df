"""Daily refresh job that rebuilds and publishes the rolling window of metrics."""

from __future__ import annotations

import logging
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from lanegauge.functions.totals import sums
from lanegauge.metrics.daily import DailyCounts, daily_metrics
from lanegauge.rules import DEFAULT_RULES, Rules
from lanegauge.sources import folders
from lanegauge.sources.dataset import MetricsDataset
from lanegauge.sources.literals import literal_frame
from lanegauge.sources.tables import Sources
from lanegauge.sources.windowed_sql import run_windowed_sql

SNAPSHOT_PATTERN = "metrics_{date}"

_SNAPSHOT_LIST_SCHEMA = (
    "snapshot_name string, row_count bigint, first_date int, last_date int, "
    "phin bigint, breach_plus1_num bigint"
)

log = logging.getLogger(__name__)


def refresh_metrics(
    sources: Sources,
    dataset: MetricsDataset,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
    sql_path: str | None = None,
    counted: DailyCounts | None = None,
) -> bool:
    """Overwrite the dataset with metrics for the 30 days before ``as_of``, if they have changed.

    Late-arriving changes within the window are included; older days and appended uploads are
    dropped. If ``sql_path`` is set, the metrics come from a custom query, which must return the 21
    metric columns and define its own business codes. To reuse counts when refreshing several dates
    from the same sources, pass the result of ``compute_daily_counts`` as ``counted``. Returns
    whether anything was published.
    """
    if sql_path is None:
        metrics_df = daily_metrics(sources, as_of, rules, counted=counted)
    elif counted is not None:
        raise ValueError("an edited query does its own counting")
    elif rules != DEFAULT_RULES:
        raise ValueError(
            "rules do not apply to an edited query; change the codes in its text"
        )
    else:
        metrics_df = run_windowed_sql(dataset.spark, sql_path, sources.by_name(), as_of)
    published = dataset.publish(metrics_df)
    log.info(
        "%s as of %s: %s",
        dataset.root,
        as_of,
        "published" if published else "no row changed",
    )
    return published


def resolve_snapshot(
    spark: SparkSession, root: str, as_of: date, pattern: str = SNAPSHOT_PATTERN
) -> MetricsDataset:
    """Return the dataset under ``root`` named by ``pattern``, with ``{date}`` set to ``as_of``.

    A pattern without the placeholder always resolves to the same dataset. Paths outside ``root``
    are rejected.
    """
    return MetricsDataset(
        spark, folders.child_path(root, pattern.replace("{date}", as_of.isoformat()))
    )


def list_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Scan the snapshots under ``root`` and list their row counts, date ranges and control totals."""
    day = col("reporting_date").try_cast("int")
    control_cols = ["phin", "breach_plus1_num"]
    names = folders.list_names(spark, root)
    datasets = {name: MetricsDataset(spark, folders.join(root, name)) for name in names}
    summaries = [
        dataset.read()
        .withColumns(
            {measure: col(measure).try_cast("bigint") for measure in control_cols}
        )
        .agg(
            lit(name).alias("snapshot_name"),
            count("*").alias("row_count"),
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
            *sums(control_cols),
        )
        for name, dataset in datasets.items()
        if dataset.exists()
    ]
    return reduce(
        DataFrame.unionByName, summaries, literal_frame(spark, _SNAPSHOT_LIST_SCHEMA)
    )
