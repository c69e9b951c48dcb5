"""Logistic regression on binary features.

With k features there are at most 2**k distinct feature vectors. Spark counts the occurrences of
each, and the model is fitted to those counts, so training is deterministic and scans the data once.
"""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_repeat, col, exp, lit

from musterroll.functions.records import is_true
from musterroll.sources.scratch import ScratchFolder

# Boolean feature expressions by name. A saved model must be scored with the same features, in the
# same order, that it was trained on.
Features = Mapping[str, Column]

_REGULARISATION = 0.001
_TOLERANCE = 0.001
_SCORE_DIGITS = 6


def _feature_columns(features: Features) -> list[Column]:
    return [is_true(feature).cast("double") for feature in features.values()]


def train(examples: DataFrame, features: Features, label: Column, path: str) -> None:
    """Train a model to predict ``label`` and save it to ``path``, which must not already exist.

    One all-zero example is added per class, so that fitting succeeds even without labelled data.
    """
    counts_df = examples.groupBy(
        array(*_feature_columns(features)).alias("clues"),
        label.cast("double").alias("label"),
    ).count()
    pseudocounts_df = examples.sparkSession.range(2, numPartitions=1).select(
        array_repeat(lit(0.0), len(features)), col("id").cast("double"), lit(1)
    )
    weighted_df = (
        counts_df.union(pseudocounts_df)
        .repartition(1)
        .sortWithinPartitions("clues", "label", "count")
    )
    estimator = LogisticRegression(
        weightCol="count", regParam=_REGULARISATION, tol=_TOLERANCE
    )
    # Materialize the counts, because the estimator evaluates its input several times.
    with ScratchFolder(examples.sparkSession, "examples") as scratch:
        train_df = scratch.save(weighted_df).withColumn(
            "features", array_to_vector("clues")
        )
        estimator.fit(train_df).save(path)


def predict_probability(features: Features, path: str) -> Column:
    """Return the predicted probability of the model at ``path`` as a native column expression."""
    model = LogisticRegressionModel.load(path)
    terms = zip(
        model.coefficients.toArray().tolist(), _feature_columns(features), strict=True
    )
    log_odds = sum((weight * value for weight, value in terms), lit(model.intercept))
    return F.round(1 / (1 + exp(-log_odds)), _SCORE_DIGITS)
