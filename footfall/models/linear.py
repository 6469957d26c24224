"""Fit linear models and return them as column expressions that score rows without a UDF."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The ridge penalty is equivalent to this many rows, so it only matters for small training sets.
_PRIOR_ROWS = 10


def fit_regression(
    training: DataFrame, features: Sequence[str], target: Column
) -> Column:
    """Fit a ridge regression and return its prediction column.

    Returns a constant if the target is constant, or 0 if there are no training rows.
    """
    examples = _build_training_examples(training, features, target)
    num_rows, min_label, max_label = examples.agg(
        F.count("*"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return F.lit(min_label or 0.0)
    model = LinearRegression(solver="normal", regParam=_PRIOR_ROWS / num_rows).fit(
        examples
    )
    return _weighted_sum(features, model.coefficients, model.intercept)


def fit_classifier(
    training: DataFrame, features: Sequence[str], target: Column
) -> Column:
    """Fit a logistic regression and return its probability column.

    Falls back to a smoothed base rate if either class is missing.
    """
    examples = _build_training_examples(training, features, target)
    num_rows, num_positives = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if num_positives in (0, num_rows):
        return F.lit((num_positives + 1) / (num_rows + 2))
    model = LogisticRegression(regParam=_PRIOR_ROWS / num_rows, tol=1e-4).fit(examples)
    return 1 / (
        1 + F.exp(-_weighted_sum(features, model.coefficients, model.intercept))
    )


def _build_training_examples(
    training: DataFrame, features: Sequence[str], target: Column
) -> DataFrame:
    vector = array_to_vector(
        F.array(*(F.col(name).cast("double") for name in features))
    )
    return training.select(
        vector.alias("features"), target.cast("double").alias("label")
    )


def _weighted_sum(
    features: Sequence[str], weights: Sequence[float], intercept: float
) -> Column:
    terms = (
        F.col(name).cast("double") * float(weight)
        for name, weight in zip(features, weights)
    )
    return sum(terms, F.lit(float(intercept)))
