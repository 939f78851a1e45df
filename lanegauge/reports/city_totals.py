"""Persisted per-city aggregates for a dataset, updated incrementally from new uploads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from lanegauge.functions.totals import sums
from lanegauge.reports.cleaning import clean_metrics
from lanegauge.reports.rollup import (
    OVERALL_RATES,
    PAYMENT_RATES,
    rate_columns,
    rollup_aggregates,
    drop_null_keys,
)
from lanegauge.sources import folders
from lanegauge.sources.dataset import MetricsDataset
from lanegauge.sources.versioned import VersionedTable

_CITY = "destination_city"
_ORIGIN_COUNT_COLUMNS = ("published_rows", "uploaded_rows")


class CityTotals:
    """Per-city totals stored with a dataset, tracking the version and appends they include."""

    def __init__(self, dataset: MetricsDataset) -> None:
        self._dataset = dataset
        self._table = VersionedTable(
            dataset.spark, folders.join(dataset.root, "city_totals")
        )

    def read(self) -> DataFrame:
        """Return each city's current row counts by origin, volume, and overall and payment rates.

        The result includes refreshes and appends not yet reflected in the persisted totals.
        """
        totals, _ = self._current()
        rates = rate_columns({**OVERALL_RATES, **PAYMENT_RATES})
        return totals.select(
            _CITY, *_ORIGIN_COUNT_COLUMNS, col("phin").alias("volume"), *rates
        )

    def catch_up(self) -> None:
        """Persist the current totals so that readers do not need to scan the dataset."""
        totals, high_water_mark = self._current()
        self._table.replace(totals, covered=high_water_mark)

    def _current(self) -> tuple[DataFrame, tuple[int, int]]:
        snapshot = self._table.latest()
        version, appends = snapshot.notes["covered"] if snapshot else (0, 0)
        contents = self._dataset.contents(known=(version, appends))
        if contents.version == version:
            partial_totals = [self._table.read(snapshot)]
        else:
            partial_totals = [_aggregate_by_city(contents.published, "published_rows")]
        if contents.appended is not None:
            partial_totals.append(
                _aggregate_by_city(contents.appended, "uploaded_rows")
            )
        union_df = reduce(DataFrame.unionByName, partial_totals)
        return union_df.groupBy(_CITY).agg(*sums(union_df.columns[1:])), (
            contents.version,
            contents.appends,
        )


def _aggregate_by_city(raw_df: DataFrame, origin_col: str) -> DataFrame:
    counts = (
        count_if(lit(name == origin_col)).alias(name) for name in _ORIGIN_COUNT_COLUMNS
    )
    return (
        drop_null_keys(clean_metrics(raw_df), [_CITY])
        .groupBy(_CITY)
        .agg(*counts, *rollup_aggregates())
    )
