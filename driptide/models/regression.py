"""Regression models fitted with MLlib and scored as native column expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, exp, expr, lit

from driptide.functions.columns import quoted


def weighted_sum(
    cols: Sequence[str], weights: Sequence[float], intercept: float = 0.0
) -> Column:
    terms = [
        f"{float(weight)!r}D * {quoted(name)}" for name, weight in zip(cols, weights)
    ]
    return expr(" + ".join([f"{float(intercept)!r}D", *terms]))


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[str], label: str, penalty: float
) -> Column:
    """Fit an L2-regularized logistic regression and return the probability that ``label`` is 1.

    Features must be finite. With fewer than two classes in the training data, returns the observed
    positive rate, or 0.5 if there are no rows.
    """
    positive_rate = train_df.agg(avg(label)).first()[0]
    if positive_rate in (None, 0, 1):
        return lit(0.5 if positive_rate is None else positive_rate)
    model = LogisticRegression(regParam=penalty, tol=1e-5).fit(
        _assemble_training_data(train_df, features, label)
    )
    return 1 / (
        1 + exp(-weighted_sum(features, model.coefficients.toArray(), model.intercept))
    )


def fit_ridge_regression(
    train_df: DataFrame, features: Sequence[str], label: str, penalty: float
) -> Column | None:
    """Fit a ridge regression in one pass and return its prediction, or None with too few rows."""
    if len(train_df.take(len(features) + 1)) <= len(features):
        return None
    regression = LinearRegression(regParam=penalty, solver="normal")
    model = regression.fit(_assemble_training_data(train_df, features, label))
    return weighted_sum(features, model.coefficients.toArray(), model.intercept)


def _assemble_training_data(
    train_df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    return train_df.select(
        array_to_vector(array(*features)).alias("features"),
        col(label).cast("double").alias("label"),
    )
