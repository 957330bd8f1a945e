"""Fitting MLlib's linear models and applying them as plain column expressions.

Training is a distributed aggregation, and only the coefficients come back. Scoring with them stays
inside generated code. Features must not be null.
"""

from collections.abc import Callable, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit

from rungwise.sources.scratch import checkpoint

# A light ridge penalty keeps rare and collinear features harmless.
_REG_PARAM = 0.002


def fit_ridge_regression(
    examples: DataFrame, features: Sequence[Column], label: str
) -> Column:
    """An expression for the label's expected value, by ridge regression."""
    return _fit_glm(examples, features, label, "gaussian", lambda score: score)


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[Column], label: str
) -> Column:
    """An expression for the chance that a label of 0 or 1 is 1, by logistic regression."""
    return _fit_glm(
        examples, features, label, "binomial", lambda score: 1 / (1 + exp(-score))
    )


def _fit_glm(
    examples: DataFrame,
    features: Sequence[Column],
    label: str,
    family: str,
    response: Callable[[Column], Column],
) -> Column:
    """Fit a generalised linear model, or give a constant if there is nothing to learn from."""
    features = [feature.cast("double") for feature in features]
    vector = array_to_vector(array(*features)).alias("features")
    training = checkpoint(
        examples.select(vector, col(label).cast("double").alias("label"))
    )
    lowest, highest = training.agg(F.min("label"), F.max("label")).first()
    if lowest == highest:
        return response(lit(0.0)) if lowest is None else lit(lowest)
    model = GeneralizedLinearRegression(
        family=family, regParam=_REG_PARAM, tol=1e-3
    ).fit(training)
    terms = (
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    return response(sum(terms, lit(float(model.intercept))))
