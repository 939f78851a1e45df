"""Clean the stored dataset, which retains raw uploaded values, for reporting."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, nanvl, upper, when

from lanegauge.columns import KEY_COLUMNS, LANE_KEYS, MEASURES
from lanegauge.functions.logic import all_of
from lanegauge.functions.text import null_if_missing, parse_number, strip_space
from lanegauge.period import Period
from lanegauge.sources.dataset import (
    FALLBACK_DAY_PARTITION,
    STORED_DAY,
    read_stored_metric_parts,
)

COD, PREPAID = "COD", "Prepaid"


def matches_date_format(reporting_date: Column) -> Column:
    """Check for eight ASCII digits, optionally padded. Never null; does not validate the date."""
    matches_format = reporting_date.rlike(
        r"\A\p{IsWhite_Space}*+[0-9]{8}\p{IsWhite_Space}*+\z"
    )
    return reporting_date.isNotNull() & matches_format


def normalize_payment(payment: Column) -> Column:
    """Normalize to ``COD`` or ``Prepaid``, ignoring case and padding; other types become null."""
    normalized = upper(strip_space(payment))
    return when(normalized == "COD", COD).when(normalized == "PREPAID", PREPAID)


def nullify_missing_values(raw_df: DataFrame) -> DataFrame:
    """Replace empty strings and missing-value tokens with null, leaving other values unchanged."""
    string_columns = (name for name, dtype in raw_df.dtypes if dtype == "string")
    return raw_df.withColumns(
        {name: null_if_missing(col(name)) for name in string_columns}
    )


def only_members(
    rows: DataFrame, seller: str | None = None, city: str | None = None
) -> DataFrame:
    """Filter by exact match on ``seller`` and ``city``, skipping either filter if it is None."""
    filters = {
        name: value
        for name, value in zip(LANE_KEYS, (seller, city))
        if value is not None
    }
    return rows.filter(all_of(col(name) == value for name, value in filters.items()))


def clean_metrics(
    raw_df: DataFrame, seller: str | None = None, city: str | None = None
) -> DataFrame:
    """Drop footers and malformed dates, parse measures as numbers and add ``payment_norm``.

    Missing-value tokens in the keys become null, and missing or non-numeric measures become 0.
    Measures absent from ``raw_df`` are skipped, typed measures are not parsed again, and
    extra columns pass through unchanged.

    To filter by ``seller`` or ``city``, pass it here: the predicate is pushed down to the scan,
    unlike a filter on the cleaned keys.
    """
    dtypes = dict(raw_df.dtypes)
    reporting_date = col("reporting_date").cast("string")
    zero = lit(0.0)

    def parse_measure(name: str) -> Column:
        if dtypes[name] == "string":
            return coalesce(parse_number(name), zero)
        return coalesce(nanvl(col(name).cast("double"), zero), zero)

    valid_df = only_members(raw_df, seller, city).filter(
        matches_date_format(reporting_date)
    )
    return valid_df.withColumns(
        {
            "reporting_date": strip_space(reporting_date),
            **{name: null_if_missing(col(name)) for name in KEY_COLUMNS[1:]},
            **{name: parse_measure(name) for name in MEASURES if name in dtypes},
            "payment_norm": normalize_payment(col("payment_type")),
        }
    )


def prefilter_by_period(raw_df: DataFrame, period: Period) -> DataFrame:
    """Return a superset of the period's raw rows, using filters that support predicate pushdown.

    A filter on the cleaned date cannot be pushed down through the cleaning expressions.
    """
    if STORED_DAY in raw_df.columns:
        raw_df = raw_df.filter(
            period.holds(col(STORED_DAY)) | (col(STORED_DAY) == FALLBACK_DAY_PARTITION)
        )
    reporting_date = col("reporting_date")
    if dict(raw_df.dtypes)["reporting_date"] != "string":
        return raw_df.filter(period.holds(reporting_date))
    # Strings with leading whitespace sort before "!" or after "~".
    is_padded = (reporting_date < "!") | (reporting_date > "~")
    return raw_df.filter(
        reporting_date.between(f"{period.first:08d}", f"{period.last + 1:08d}")
        | is_padded
    )


def load_metrics(
    spark: SparkSession,
    location: str,
    seller: str | None = None,
    city: str | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Clean and union the parts from ``read_stored_metric_parts``. Raise if the dataset is missing.

    With a ``period``, day partitions outside it are pruned. Each part is cleaned separately, so
    published counts are never parsed, and already cleaned tables are not cleaned again.
    """

    def prepare_part(part_df: DataFrame) -> DataFrame:
        transform = only_members if "payment_norm" in part_df.columns else clean_metrics
        if period is None:
            return transform(part_df, seller, city)
        cleaned_df = transform(prefilter_by_period(part_df, period), seller, city)
        return cleaned_df.filter(period.holds(col("reporting_date").try_cast("int")))

    parts = map(prepare_part, read_stored_metric_parts(spark, location))
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts).drop(
        STORED_DAY
    )
