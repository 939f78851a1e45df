"""Parcel-level funnel, breach ageing, return, backlog and transit time metrics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    least,
    lit,
    when,
)

from lanegauge.columns import KEY_COLUMNS
from lanegauge.functions import delivery
from lanegauge.functions.dates import key_date
from lanegauge.metrics.scope import filter_reportable_shipments
from lanegauge.operators.distinct_counts import count_distinct_where
from lanegauge.operators.skew import salted_join
from lanegauge.period import WINDOW_DAYS, date_to_key
from lanegauge.rules import DEFAULT_RULES, Rules
from lanegauge.sources.scratch import materialize

# Start and end milestone columns for each leg.
LEGS = {
    "pickup": ("created_date_key", "origin_date_key"),
    "linehaul": ("origin_date_key", "hub_date_key"),
    "dispatch": ("hub_date_key", "first_ofd_date_key"),
}

_DAYS_PER_MASK = 60


def _drop_null_tracking_ids(shipments: DataFrame) -> DataFrame:
    return shipments.filter(col("tracking_id").isNotNull())


def cohort_funnel(shipments: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count the forward parcels that reached each milestone, per creation date and seller.

    Stages are counted independently, so a missing scan can make a later one exceed an earlier one.
    """
    cohorts_df = _drop_null_tracking_ids(
        filter_reportable_shipments(shipments, rules)
    ).filter(delivery.is_forward(rules) & key_date(col("created_date_key")).isNotNull())
    stages = {
        "created": lit(True),
        "picked": col("origin_date_key").isNotNull(),
        "at_hub": col("hub_date_key").isNotNull(),
        "dispatched": col("first_ofd_date_key").isNotNull(),
        "delivered": delivery.is_delivered(rules),
        "returned": col("rto_date_key").isNotNull(),
        "breached": delivery.is_breached(rules),
    }
    return count_distinct_where(
        cohorts_df, ["created_date_key", "seller_type"], "tracking_id", stages
    )


def breach_ageing(
    scoped_shipments: DataFrame, as_of: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count total and open breached parcels per city, breach bucket and age band.

    A parcel with multiple rows uses the maximum age and is open only if all its rows are open.
    """
    breaches_df = (
        _drop_null_tracking_ids(scoped_shipments)
        .filter(delivery.is_breached(rules) & col("promised_ts").isNotNull())
        .groupBy("destination_city", "breach_bucket", "tracking_id")
        .agg(
            F.max(delivery.days_late(as_of)).alias("age"),
            bool_and(delivery.settlement_date().isNull()).alias("open"),
        )
    )
    age = col("age")
    age_band = (
        when(age <= 1, "up_to_1").when(age <= 3, "2_to_3").when(age <= 7, "4_to_7")
    )
    return breaches_df.groupBy(
        "destination_city",
        "breach_bucket",
        age_band.otherwise("over_7").alias("age_band"),
    ).agg(count("*").alias("parcels"), count_if("open").alias("open_parcels"))


def zero_attempt_returns(scoped_shipments: DataFrame, tasks: DataFrame) -> DataFrame:
    """List parcels classified as zero-attempt returns, with their attempt counts from ``tasks``."""
    returns_df = materialize(
        _drop_null_tracking_ids(scoped_shipments)
        .filter(delivery.is_zero_attempt_return())
        .withColumnRenamed("origin_date_key", "reporting_date")
        .groupBy("tracking_id", *KEY_COLUMNS)
        .agg(
            F.min("promised_date_key").alias("promised_date_key"),
            F.max("rto_date_key").alias("rto_date_key"),
        )
    )
    runs_df = (
        _drop_null_tracking_ids(tasks)
        .filter(delivery.is_customer_run())
        .select("tracking_id", "tasklist_id")
    )
    attempt_counts_df = (
        salted_join(
            runs_df,
            returns_df.select("tracking_id").distinct(),
            "tracking_id",
            "left_semi",
        )
        .groupBy("tracking_id")
        .agg(count_distinct("tasklist_id").alias("attempts_found"))
    )
    return salted_join(returns_df, attempt_counts_df, "tracking_id", "left").fillna(
        0, ["attempts_found"]
    )


def compute_hub_backlog(
    scoped_shipments: DataFrame, as_of: date, days: int = WINDOW_DAYS
) -> DataFrame:
    """Compute the end-of-day hub backlog per city for each of the ``days`` before ``as_of``.

    A parcel is in the backlog from its hub date until it is dispatched or returned. Those days are
    encoded as a bitmask, which also merges the parcel's overlapping rows. Parcels are counted by
    bitmask before the masks are exploded into daily rows.
    """
    start_date = as_of - timedelta(days)

    def get_day_offset(key_col: str) -> Column:
        return datediff(key_date(col(key_col)), lit(start_date))

    def build_prefix_mask_sql(end_offset: str) -> str:
        num_bits = f"least(greatest({end_offset} - block_start, 0), {_DAYS_PER_MASK})"
        return f"(shiftleft(1L, {num_bits}) - 1)"

    def build_backlog_mask(start_offset: str) -> Column:
        return expr(
            f"{build_prefix_mask_sql('leaves')} & ~{build_prefix_mask_sql(start_offset)}"
        )

    departure_offset = least(
        get_day_offset("first_ofd_date_key"), get_day_offset("rto_date_key"), lit(days)
    )
    block_starts = lit(list(range(0, days, _DAYS_PER_MASK)))
    intervals_df = (
        _drop_null_tracking_ids(scoped_shipments)
        .filter(col("hub_date_key") < date_to_key(as_of))
        .select(
            "destination_city",
            "tracking_id",
            get_day_offset("hub_date_key").alias("arrives"),
            departure_offset.alias("leaves"),
        )
        .withColumn("block_start", explode(block_starts))
        .filter("arrives < leaves AND block_start < leaves")
    )
    mask_counts_df = (
        intervals_df.groupBy("destination_city", "block_start", "tracking_id")
        .agg(
            bit_or(build_backlog_mask("arrives")).alias("waits"),
            bit_or(build_backlog_mask("arrives + 3")).alias("overdue"),
        )
        .groupBy("destination_city", "block_start", "waits", "overdue")
        .count()
    )
    bit_index = col("bit")
    return (
        mask_counts_df.withColumn(
            "bit", explode(lit(list(range(min(days, _DAYS_PER_MASK)))))
        )
        .filter(bit_get("waits", bit_index) == 1)
        .groupBy(
            "destination_city",
            date_add(lit(start_date), col("block_start") + bit_index).alias(
                "report_day"
            ),
        )
        .agg(
            F.sum("count").alias("waiting"),
            F.sum(col("count") * bit_get("overdue", bit_index)).alias(
                "waiting_over_2_days"
            ),
        )
    )


def leg_time_percentiles(
    scoped_shipments: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact nearest-rank percentiles of each leg's duration in days, per city.

    Percentiles are derived from a histogram of whole days to avoid sorting each city's raw rows.
    """
    milestone_cols = sorted({key for endpoints in LEGS.values() for key in endpoints})
    stack_args = ", ".join(
        f"'{leg}', {start}, datediff({end}, {start})"
        for leg, (start, end) in LEGS.items()
    )
    histogram_df = (
        _drop_null_tracking_ids(scoped_shipments)
        .withColumns({key: key_date(col(key)) for key in milestone_cols})
        .selectExpr(
            "destination_city",
            "tracking_id",
            f"stack({len(LEGS)}, {stack_args}) AS (leg, start, days)",
        )
        .filter(col("days") >= 0)
        .distinct()
        .groupBy("destination_city", "leg", "days")
        .count()
    )
    leg_window = Window.partitionBy("destination_city", "leg")
    cumulative_df = histogram_df.withColumns(
        {
            "within": F.sum("count").over(leg_window.orderBy("days")),
            "observations": F.sum("count").over(leg_window),
        }
    )
    return cumulative_df.groupBy("destination_city", "leg", "observations").agg(
        *(
            expr(
                f"min(days) FILTER (WHERE 100 * within >= {percentile} * observations)"
            ).alias(f"p{percentile}_days")
            for percentile in percentiles
        )
    )
