"""Principal component analysis (PCA) and anomaly detection for the daily fluid mix.

A day's mix is the vector of ln(1 + ml) per category. Both models need only its mean and
covariance, a few dozen values computed in a single aggregation.
"""

from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from driptide.functions.clock import to_date
from driptide.functions.columns import sum_columns, replace_each
from driptide.functions.numeric import log_volume
from driptide.models.regression import weighted_sum
from driptide.plans.records import sum_volumes_by_category, split_doses_by_day
from driptide.sources.tables import from_rows
from driptide.spec import CATEGORIES
from driptide.workspace import checkpoint

# The 99.9th percentile of the chi-squared distribution with nine degrees of freedom.
ANOMALY_THRESHOLD = 27.88


class Moments(NamedTuple):
    mean: np.ndarray
    covariance: np.ndarray


def daily_mixes(events: DataFrame) -> DataFrame:
    """Return one log-volume column per category and ``total_ml`` per stay and ``day`` with doses."""
    volumes = sum_volumes_by_category(split_doses_by_day(events), ["stay_id", "day"])
    return volumes.withColumns(
        {category: log_volume(category) for category in CATEGORIES}
    )


def mix_moments(mixes: DataFrame) -> Moments:
    """Compute the mean and population covariance of the mixes, or zeros for empty input.

    Values are shifted by one reference row before aggregating. This avoids catastrophic
    cancellation and makes the covariance of identical mixes exactly zero.
    """
    n_categories = len(CATEGORIES)
    reference = mixes.select(*CATEGORIES).first()
    if reference is None:
        return Moments(np.zeros(n_categories), np.zeros((n_categories, n_categories)))
    shifted = mixes.selectExpr(*(f"{c} - {reference[c]!r}D AS {c}" for c in CATEGORIES))
    products = (
        f"avg({a} * {b})" for a, b in combinations_with_replacement(CATEGORIES, 2)
    )
    averages = np.array(
        shifted.selectExpr(*(f"avg({c})" for c in CATEGORIES), *products).first()
    )
    shifted_mean = averages[:n_categories]
    upper = np.zeros((n_categories, n_categories))
    upper[np.triu_indices(n_categories)] = averages[n_categories:]
    covariance = upper + np.triu(upper, 1).T - np.outer(shifted_mean, shifted_mean)
    return Moments(np.array(reference) + shifted_mean, covariance)


def intake_mix_components(events: DataFrame, n_components: int = 3) -> DataFrame:
    """Run PCA on the daily mix, returning category loadings and explained variance ratios.

    Each component is signed so that its largest-magnitude loading is positive. The result is empty
    if the mixes have zero variance.
    """
    covariance = mix_moments(
        checkpoint(daily_mixes(events).select(*CATEGORIES))
    ).covariance
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    rows = []
    if (total_variance := np.trace(covariance)) > 0:
        for component in range(1, n_components + 1):
            eigenvector = eigenvectors[:, -component]
            loadings = eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()])
            variance_ratio = float(max(eigenvalues[-component], 0) / total_variance)
            rows += [
                (component, c, float(loading), variance_ratio)
                for c, loading in zip(CATEGORIES, loadings)
            ]
    schema = "component int, category string, loading double, variance_share double"
    return from_rows(events.sparkSession, rows, schema)


def unusual_intake_days(
    events: DataFrame, threshold: float = ANOMALY_THRESHOLD, ridge: float = 0.001
) -> DataFrame:
    """Score each day by its squared Mahalanobis distance from the mean mix.

    Scores above ``threshold`` are flagged. ``ridge`` is added to the covariance diagonal to keep
    the matrix invertible when a category has zero variance.
    """
    mixes = checkpoint(daily_mixes(events))
    mean, covariance = mix_moments(mixes)
    whitening = np.linalg.inv(
        np.linalg.cholesky(covariance + ridge * np.eye(len(mean)))
    )
    whitened = mixes.withColumns(
        {
            c: weighted_sum(CATEGORIES, row, -row @ mean)
            for c, row in zip(CATEGORIES, whitening)
        }
    )
    score = sum_columns(CATEGORIES)
    return replace_each(whitened, "pow({0}, 2)", CATEGORIES).select(
        "stay_id",
        to_date("day").alias("chart_date"),
        "total_ml",
        score.alias("score"),
        (score > threshold).alias("is_unusual"),
    )
