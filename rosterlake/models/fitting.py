"""Fit MLlib models and return their predictions as native column expressions."""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.predicates import all_not_null

# Minimal regularisation to keep the fit well defined on collinear or separable data.
_REGULARISATION = 1e-3

# Log-odds are clipped to this magnitude so that probabilities are never exactly 0 or 1.
_MAX_LOG_ODDS = 10.0


def fit_linear(
    examples: DataFrame, features: Sequence[Column], label: Column, default: float
) -> Column:
    """Return the least-squares prediction of ``label``, or ``default`` without training data."""
    estimator = LinearRegression(solver="normal", regParam=_REGULARISATION)
    train_df, min_label, max_label = _prepare_training_set(examples, features, label)
    if min_label == max_label:
        return F.lit(default if min_label is None else min_label)
    return _fit_linear_predictor(estimator, train_df, features)


def fit_logistic(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Return the logistic probability of ``label``, or 0.5 if either class has no examples."""
    estimator = LogisticRegression(regParam=_REGULARISATION, tol=1e-4)
    train_df, min_label, max_label = _prepare_training_set(examples, features, label)
    if min_label == max_label:
        return F.lit(0.5)
    log_odds = _fit_linear_predictor(estimator, train_df, features)
    return 1 / (1 + F.exp(-clip(log_odds, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)))


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clip a non-null ``value`` to the range ``[lower, upper]``."""
    return F.least(F.greatest(value, F.lit(lower)), F.lit(upper))


def _prepare_training_set(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> tuple[DataFrame, float | None, float | None]:
    train_df = examples.select(
        array_to_vector(F.array(*features)).alias("features"),
        label.cast("double").alias("label"),
    ).filter(all_not_null("label"))
    return train_df, *train_df.agg(F.min("label"), F.max("label")).first()


def _fit_linear_predictor(
    estimator: Estimator, train_df: DataFrame, features: Sequence[Column]
) -> Column:
    model = estimator.fit(train_df)
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))
