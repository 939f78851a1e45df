"""Peer and period-over-period comparisons of sellers and cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    desc,
    expr,
    row_number,
    struct,
    when,
)

from lanegauge.columns import LANE_KEYS
from lanegauge.functions.rates import safe_divide, table_pct
from lanegauge.functions.totals import sums
from lanegauge.operators.running import (
    with_running_aggregates_by_key,
    sum_after,
    sum_before,
)
from lanegauge.operators.skew import find_hot_keys
from lanegauge.period import Period
from lanegauge.reports.rollup import drop_null_keys
from lanegauge.sources.scratch import materialize


def worst_cities_per_seller(
    metrics: DataFrame, top_n: int = 3, min_promises: int = 50
) -> DataFrame:
    """Return each seller's ``top_n`` cities by breach rate, with the seller's overall rate.

    Ties go to the city with more delivery promises. Cities below ``min_promises`` or with no
    breaches are not ranked but still count toward the seller's rate.
    """
    breach_count = col("breach_num")
    promise_count = col("breach_den")
    # The windows run over one row per lane, so partition size is bounded by the number of cities.
    seller_window = Window.partitionBy("seller_type")
    lanes = (
        drop_null_keys(metrics, ["seller_type"])
        .groupBy(*LANE_KEYS)
        .agg(*sums(["breach_num", "breach_den"]))
        .withColumn("breach_pct", table_pct(breach_count, promise_count))
        .withColumn(
            "seller_breach_pct",
            table_pct(
                F.sum(breach_count).over(seller_window),
                F.sum(promise_count).over(seller_window),
            ),
        )
    )
    rank_window = seller_window.orderBy(
        desc("breach_pct"), promise_count.desc(), "destination_city"
    )
    return (
        drop_null_keys(lanes, ["destination_city"])
        .filter((promise_count >= min_promises) & (breach_count > 0))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("seller_type", "place", *lanes.columns[1:])
    )


def seller_peer_benchmark(metrics: DataFrame) -> DataFrame:
    """Compare each seller's actual deliveries with those expected at its peers' conversion rates.

    A market is a city and payment class. Peer totals sum the preceding and following rows in each
    market, avoiding a self-join or subtraction. An index above 1 means the seller outperforms them.
    """
    market = concat_ws(":", "payment_norm", "destination_city").alias("market")
    volume = col("phin")
    delivered = col("conv_num")
    seller_market_totals = materialize(
        drop_null_keys(metrics, [*LANE_KEYS, "payment_norm"])
        .groupBy("seller_type", market)
        .agg(*sums(["phin", "conv_num"]))
    )
    with_peer_totals = with_running_aggregates_by_key(
        seller_market_totals,
        "market",
        ["seller_type"],
        find_hot_keys(seller_market_totals, "market"),
        volume_before=sum_before(volume),
        volume_after=sum_after(volume),
        delivered_before=sum_before(delivered),
        delivered_after=sum_after(delivered),
    )
    peer_volume = col("volume_before") + col("volume_after")
    peer_rate = safe_divide(
        col("delivered_before") + col("delivered_after"), peer_volume
    )
    return (
        with_peer_totals.filter((volume > 0) & (peer_volume > 0))
        .groupBy("seller_type")
        .agg(
            count("*").alias("cells"),
            F.sum(volume).alias("volume"),
            F.sum(delivered).alias("delivered"),
            F.sum(volume * peer_rate).alias("expected_delivered"),
        )
        .withColumn(
            "conversion_index", safe_divide(col("delivered"), col("expected_delivered"))
        )
    )


def decompose_conversion_change(
    metrics: DataFrame, before: Period, after: Period
) -> DataFrame:
    """Decompose the change in pooled conversion into each city's rate effect and mix effect.

    The rate effect reflects the change in a city's conversion rate, and the mix effect the change
    in its volume share. Only cities with volume in both periods are included, and their effects
    sum to the total change.
    """
    periods = {"before": before, "after": after}
    day_key = col("reporting_date").try_cast("int")
    city_totals = materialize(
        metrics.filter((before | after).holds(day_key))
        .groupBy("destination_city")
        .agg(
            *(
                F.sum(when(period.holds(day_key), col(measure))).alias(
                    f"{measure}_{name}"
                )
                for name, period in periods.items()
                for measure in ("phin", "conv_num")
            )
        )
        .filter("phin_before > 0 AND phin_after > 0")
    )
    total_volume = city_totals.agg(
        struct(*(F.sum(f"phin_{name}").alias(name) for name in periods))
    ).scalar()
    return city_totals.select(
        "destination_city",
        *(
            (col(f"phin_{name}") / total_volume[name]).alias(f"share_{name}")
            for name in periods
        ),
        *(expr(f"conv_num_{name} / phin_{name} AS rate_{name}") for name in periods),
    ).selectExpr(
        "*",
        "(rate_after - rate_before) * (share_before + share_after) / 2 AS rate_effect",
        "(share_after - share_before) * (rate_before + rate_after) / 2 AS mix_effect",
    )
