"""Linear models that are fitted with MLlib and applied as plain column expressions."""

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.sources.workspace import materialize_with_metrics

RIDGE_PENALTY = 0.003

# Partial sums from tasks are merged in nondeterministic order. Rounding the coefficients removes
# the resulting floating-point noise, so the same training data always gives the same predictions.
COEFFICIENT_DIGITS = 6


def fit_ridge(train_df: DataFrame, features: list[Column], label: Column) -> Column:
    """Fit a ridge regression and return its prediction as a column expression."""
    return _fit_glm(train_df, features, label, "gaussian")


def fit_logistic(train_df: DataFrame, features: list[Column], label: Column) -> Column:
    """Fit a logistic regression and return the positive-class probability as a column expression."""
    return 1 / (1 + F.exp(-_fit_glm(train_df, features, label, "binomial")))


def _fit_glm(
    train_df: DataFrame, features: list[Column], label: Column, family: str
) -> Column:
    features = [feature.cast("double") for feature in features]
    assembled_df, (n_rows, min_label, max_label) = materialize_with_metrics(
        train_df.select(
            F.array(*features).alias("inputs"), label.cast("double").alias("label")
        ),
        F.count("*"),
        F.min("label"),
        F.max("label"),
    )
    if min_label == max_label:
        return F.lit(_constant_prediction(min_label or 0.0, n_rows, family))

    estimator = GeneralizedLinearRegression(family=family, regParam=RIDGE_PENALTY)
    model = estimator.fit(
        assembled_df.withColumn("features", array_to_vector("inputs"))
    )
    weights = (
        round(float(weight), COEFFICIENT_DIGITS) for weight in model.coefficients
    )
    intercept = F.lit(round(model.intercept, COEFFICIENT_DIGITS))
    return sum(
        (feature * weight for feature, weight in zip(features, weights)), intercept
    )


def _constant_prediction(label: float, n_rows: int, family: str) -> float:
    """Return the fallback linear predictor for training data that is empty or has a constant label."""
    if family == "gaussian":
        return label
    return math.log((label * n_rows + 1) / ((1 - label) * n_rows + 1))
