"""Training utilities for models with only categorical features.

Feature hashing keeps the model size fixed regardless of seller and city cardinality, and unseen
or null values contribute nothing to a score. Duplicate training rows are first aggregated into
one weighted row, so the solver processes far fewer rows than there are parcels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, rint

from lanegauge.sources.literals import literal_frame
from lanegauge.sources.scratch import materialize

_NUM_HASHED_FEATURES = 1 << 15
# Precision of the Gaussian prior (L2 penalty) that shrinks rare-category coefficients toward zero.
_SHRINKAGE = 8.0
_SOLVER_PARAMS = {
    "weightCol": "weight",
    "standardization": False,
    "maxIter": 50,
    "tol": 1e-5,
}


def fit_classifier(
    examples: DataFrame, features: Sequence[str], label: str
) -> PipelineModel:
    """Fit a logistic regression on a boolean ``label``; read its scores with ``probability``."""
    hasher, train_df, reg_param = _prepare_training_data(examples, features, label)
    return PipelineModel(
        [hasher, LogisticRegression(regParam=reg_param, **_SOLVER_PARAMS).fit(train_df)]
    )


def probability() -> Column:
    """Extract the positive-class probability from the output of a ``fit_classifier`` model."""
    return vector_to_array(col("probability"))[1]


def fit_quantile(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    quantile: float,
    bin_width: float = 0.2,
) -> PipelineModel:
    """Fit a model whose ``prediction`` is a quantile of a low-cardinality ``label``.

    A linear regression predicts the mean, and examples are binned by that prediction in steps of
    ``bin_width``. An isotonic regression is then fitted to the exact per-bin quantiles, so the
    margin above the mean is empirical and assumes no particular distribution.
    """
    hasher, train_df, reg_param = _prepare_training_data(examples, features, label)
    linear = LinearRegression(
        predictionCol="mean", regParam=reg_param, solver="l-bfgs", **_SOLVER_PARAMS
    )
    mean_model = linear.fit(train_df)
    bin_window = Window.partitionBy("mean")
    bins = (
        mean_model.transform(train_df)
        .groupBy((rint(col("mean") / bin_width) * bin_width).alias("mean"), "label")
        .agg(F.sum("weight").alias("examples"))
        .withColumn("weight", F.sum("examples").over(bin_window))
        .withColumn(
            "share", F.sum("examples").over(bin_window.orderBy("label")) / col("weight")
        )
        .filter(col("share") >= quantile)
        .groupBy("mean", "weight")
        .agg(F.min("label").alias("label"))
    )
    isotonic_model = IsotonicRegression(featuresCol="mean", weightCol="weight").fit(
        materialize(bins)
    )
    return PipelineModel([hasher, mean_model, isotonic_model])


def _prepare_training_data(
    examples: DataFrame, features: Sequence[str], label: str
) -> tuple[FeatureHasher, DataFrame, float]:
    """Return the hasher, the hashed and weighted rows, and an L2 penalty scaled by total weight."""
    labelled = examples.filter(col(label).isNotNull()).select(
        *features, col(label).cast("double").alias("label")
    )
    # Two synthetic examples keep the fit well-defined for empty or single-label training data.
    synthetic = literal_frame(
        examples.sparkSession, "label double", [{"label": 0}, {"label": 1}]
    )
    weighted = materialize(
        labelled.unionByName(synthetic, allowMissingColumns=True)
        .groupBy(*features, "label")
        .agg(count("*").cast("double").alias("weight"))
    )
    hasher = FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES,
        inputCols=list(features),
        categoricalCols=list(features),
        outputCol="features",
    )
    total_weight = weighted.agg(F.sum("weight")).first()[0]
    return hasher, hasher.transform(weighted), _SHRINKAGE / total_weight
