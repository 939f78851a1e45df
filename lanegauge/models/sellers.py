"""Seller models: breach rate attribution and k-means segmentation."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import islice

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    lit,
    sqrt,
    stddev_pop,
    struct,
)

from lanegauge.columns import LANE_KEYS
from lanegauge.functions.rates import safe_divide
from lanegauge.reports.rollup import OVERALL_RATES, rate_table, rollup_metrics
from lanegauge.sources.scratch import materialize

_SEEDS_PER_RESTART = 10


def breach_factors(
    metrics: DataFrame, num_iterations: int = 20, prior: float = 10.0
) -> DataFrame:
    """Model each lane's breach rate as base rate * seller factor * city factor.

    Each iteration refits the seller factors with the city factors fixed, then the reverse.
    ``prior`` is a pseudocount added to observed and expected breaches that shrinks low-volume
    factors toward 1. The factors stay distributed, so both dimensions can have high cardinality.
    """
    if num_iterations < 1:
        raise ValueError("the fit needs at least one sweep")
    lanes = materialize(
        rollup_metrics(metrics, LANE_KEYS, payment_split=False)
        .selectExpr(
            "seller_type AS seller",
            "destination_city AS city",
            "breach_num",
            "breach_den",
        )
        .filter("breach_den > 0 AND breach_num >= 0")
    )
    base_rate = (
        lanes.agg(safe_divide(F.sum("breach_num"), F.sum("breach_den"))).first()[0]
        or 0.0
    )
    expected = F.sum(col("breach_den") * base_rate * col("factor"))
    factor_aggs = [
        F.sum("breach_den").alias("breach_den"),
        ((prior + F.sum("breach_num")) / (prior + expected)).alias("factor"),
    ]

    def refit(dimension: str, other: str, factors: DataFrame) -> DataFrame:
        return (
            lanes.join(factors.select(other, "factor"), other)
            .groupBy(dimension)
            .agg(*factor_aggs)
        )

    city_factors = lanes.select("city", lit(1.0).alias("factor")).distinct()
    for _ in range(num_iterations):
        # Materialize to truncate lineage and let Spark broadcast the factors or split a hot city.
        seller_factors = refit("seller", "city", materialize(city_factors))
        city_factors = refit("city", "seller", seller_factors)

    def to_long_format(dimension: str, factors: DataFrame) -> DataFrame:
        renamed = factors.withColumnRenamed(dimension, "member")
        return renamed.select(lit(dimension).alias("dimension"), "*")

    return to_long_format("seller", seller_factors).unionByName(
        to_long_format("city", city_factors)
    )


def seller_segments(
    metrics: DataFrame,
    num_segments: int = 4,
    min_volume: float = 100,
    restarts: int = 4,
) -> DataFrame:
    """Cluster sellers with at least ``min_volume`` on their four standardised rates.

    ``distance`` is the Euclidean distance from a seller to its segment's centroid. All segments are
    non-empty unless there are fewer distinct rate vectors than ``num_segments``.
    """
    rate_cols = list(OVERALL_RATES)
    seller_rates = rate_table(metrics, "seller_type", payment_split=False)
    sellers = materialize(seller_rates.filter(col("volume") >= min_volume))
    z_scores = _standard_scores(sellers, rate_cols)
    features = array_to_vector(array(*z_scores))
    points = materialize(sellers.groupBy(*rate_cols).count()).withColumn(
        "features", features
    )
    num_segments = min(num_segments, points.count())
    if num_segments < 2:
        assigned = sellers.withColumn("segment", lit(0))
    else:
        model = _fit_best_kmeans(points, num_segments, restarts)
        assigned = model.transform(sellers.withColumn("features", features))

    centroids = assigned.groupBy("segment").agg(
        array(*map(avg, z_scores)).alias("centre")
    )
    squared_diffs = [
        (score - col("centre")[axis]) ** 2 for axis, score in enumerate(z_scores)
    ]
    # Safe to broadcast: there is one centroid per segment.
    return assigned.join(broadcast(centroids), "segment").select(
        "seller_type", *rate_cols, "segment", sqrt(sum(squared_diffs)).alias("distance")
    )


def _standard_scores(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Return a z-score expression for each column, or 0 for columns with zero variance."""
    moments = df.agg(*(struct(avg(name), stddev_pop(name)) for name in columns)).first()
    return [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(columns, moments)
    ]


def _fit_best_kmeans(
    points: DataFrame, num_clusters: int, restarts: int
) -> KMeansModel:
    """Return the lowest-cost model from several k-means runs on distinct, count-weighted points.

    Spark's initialisation sometimes yields too few centroids. Those runs are skipped, and the row
    solver is used because the block solver fails on them.
    """
    k_means = KMeans(
        k=num_clusters,
        initSteps=num_clusters,
        maxIter=100,
        solver="row",
        weightCol="count",
        predictionCol="segment",
    )
    models = (
        k_means.setSeed(seed).fit(points)
        for seed in range(restarts * _SEEDS_PER_RESTART)
    )
    valid_models = list(
        islice((model for model in models if all(model.summary.clusterSizes)), restarts)
    )
    if not valid_models:
        raise RuntimeError(
            f"k-means left one of {num_clusters} segments empty with every seed"
        )
    return min(valid_models, key=lambda model: model.summary.trainingCost)
