"""Estimate the effect of generous early fluid on mortality with a marginal structural model.

Severity is a time-varying confounder: sicker patients get more fluid, and fluid changes their
readings an hour later. Adjusting for the readings directly would therefore mask part of the effect.
Instead, each stay is weighted by the inverse probability of its observed hourly treatments (Robins,
Hernan and Brumback, Epidemiology 2000). The estimate is causal only to the extent that the readings
capture why fluid was given (no unmeasured confounding).
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    expr,
    greatest,
    isnull,
    lag,
    least,
    lit,
    ln,
    struct,
    when,
)

from driptide.functions.clock import HOUR, to_minute_index
from driptide.models.course import VITALS, clinical_course
from driptide.models.features import age, body_weight
from driptide.models.regression import fit_logistic_regression
from driptide.operators.joins import lookup_join
from driptide.plans.records import get_arrivals
from driptide.sources.tables import from_rows
from driptide.workspace import checkpoint, stage_to_parquet

# The two strategies being compared, as the fraction of early hours with generous fluid.
RESTRICTIVE_SHARE = 0.25
GENEROUS_SHARE = 0.75

_HISTORY_FEATURES = ["step", "is_first_hour", "was_generous", "generous_so_far"]
_SEVERITY_FEATURES = [*VITALS, "hypotension", "on_vasopressor", "age", "weight"]

_RESULT_SCHEMA = (
    "method string, n_stays bigint, effective_stays double, restrictive_risk double, "
    "generous_risk double, risk_difference double, difference_low double, difference_high double"
)


def early_volume_effect(
    events: DataFrame,
    chart_events: DataFrame,
    stays: DataFrame,
    admissions: DataFrame,
    patients: DataFrame,
    items: DataFrame,
    hours: int = 24,
    generous_ml_per_kg: float = 1.5,
) -> DataFrame:
    """Estimate ``crude`` and ``adjusted`` mortality under restrictive and generous strategies.

    An hour is generous if intake is at least ``generous_ml_per_kg``. The cohort is each admission's
    first stay, provided it lasted at least ``hours`` and has a known outcome. The risk difference
    has a 95% confidence interval. Risks are null if they are not identifiable from the cohort.
    """
    cohort = stage_to_parquet(_select_cohort(stays, admissions, patients, hours))
    stay_window = Window.partitionBy("stay_id").orderBy("step")
    history_window = stay_window.rowsBetween(Window.unboundedPreceding, -1)
    treatments = (
        clinical_course(events, chart_events, cohort, items, HOUR, hours)
        .join(cohort, "stay_id")
        .withColumn(
            "generous", (expr("given_ml / weight") >= generous_ml_per_kg).cast("int")
        )
        .withColumns(
            {
                "is_first_hour": expr("int(step = 0)"),
                "was_generous": lag("generous", default=0).over(stay_window),
                "generous_so_far": coalesce(
                    avg("generous").over(history_window), lit(0.0)
                ),
                "hypotension": expr("greatest(65 - pressure, 0)"),
            }
        )
        .select("stay_id", "died", "generous", *_HISTORY_FEATURES, *_SEVERITY_FEATURES)
    )
    # Safe to collect: at most two rows, one per outcome, for each count of generous hours.
    group_stats = (
        _compute_stabilised_weights(checkpoint(treatments))
        .groupBy("generous_share", "died")
        .agg(F.count("*"), F.sum("weight"), expr("sum(weight * weight)"))
        .collect()
    )
    share, died, count, weight, squared_weight = (
        np.array(group_stats, dtype=float).reshape(-1, 5).T
    )
    rows = [
        ("crude", int(count.sum()), *_estimate_contrast(share, died, count, count)),
        (
            "adjusted",
            int(count.sum()),
            *_estimate_contrast(share, died, weight, squared_weight),
        ),
    ]
    return from_rows(events.sparkSession, rows, _RESULT_SCHEMA)


def _select_cohort(
    stays: DataFrame, admissions: DataFrame, patients: DataFrame, hours: int
) -> DataFrame:
    first_stay = F.min(
        struct("arrival", "stay_id", "subject_id", "intime", "outtime", "weight_kg")
    )
    meets_min_duration = isnull("outtime") | (
        to_minute_index("outtime") >= col("arrival") + hours * HOUR
    )
    outcomes = admissions.selectExpr("hadm_id", "hospital_expire_flag AS died")
    first_stays = (
        get_arrivals(stays)
        .groupBy("hadm_id")
        .agg(first_stay.alias("first"))
        .select("hadm_id", "first.*")
        .filter(meets_min_duration)
        .join(outcomes.filter("died IN (0, 1)"), "hadm_id")
    )
    return lookup_join(first_stays, patients, "subject_id", "left").select(
        "stay_id",
        "intime",
        "outtime",
        "died",
        age().alias("age"),
        body_weight().alias("weight"),
    )


def _compute_stabilised_weights(treatments: DataFrame) -> DataFrame:
    """Compute each stay's stabilised weight, clipped to the 1st and 99th percentiles."""

    def fit_log_likelihood(features: list[str]) -> Column:
        propensity = fit_logistic_regression(
            treatments, features, "generous", penalty=1e-4
        )
        likelihood = when(col("generous") == 1, propensity).otherwise(1 - propensity)
        return ln(greatest(likelihood, lit(1e-6)))

    log_ratio = fit_log_likelihood(_HISTORY_FEATURES) - fit_log_likelihood(
        _HISTORY_FEATURES + _SEVERITY_FEATURES
    )
    weighted = checkpoint(
        treatments.groupBy("stay_id", "died").agg(
            avg("generous").alias("generous_share"),
            exp(F.sum(log_ratio)).alias("weight"),
        )
    )
    low, high = weighted.approxQuantile("weight", [0.01, 0.99], 0.0001) or (1.0, 1.0)
    return weighted.withColumn("weight", least(greatest("weight", lit(low)), lit(high)))


def _estimate_contrast(
    share: np.ndarray, died: np.ndarray, weight: np.ndarray, squared_weight: np.ndarray
) -> tuple[float | None, ...]:
    """Fit logit(risk) = a + b * share to weighted groups and compare the two strategies.

    ``squared_weight`` is each group's sum of squared weights, used for the sandwich variance.
    """
    effective_n = (
        float(weight.sum() ** 2 / squared_weight.sum()) if len(weight) else 0.0
    )
    dead, alive = share[died == 1], share[died == 0]
    if not (
        len(dead)
        and len(alive)
        and dead.min() < alive.max()
        and alive.min() < dead.max()
    ):
        return (effective_n, None, None, None, None, None)

    design = np.column_stack([np.ones_like(share), share])
    coefficients = np.zeros(2)
    for _ in range(50):
        risk = _logistic(design @ coefficients)
        inv_hessian = np.linalg.pinv(design.T * (weight * risk * (1 - risk)) @ design)
        coefficients += inv_hessian @ design.T @ (weight * (died - risk))
    covariance = (
        inv_hessian
        @ (design.T * (squared_weight * (died - risk) ** 2) @ design)
        @ inv_hessian
    )

    strategies = np.array([[1, RESTRICTIVE_SHARE], [1, GENEROUS_SHARE]])
    restrictive, generous = risks = _logistic(strategies @ coefficients)
    gradient = (np.array([-1, 1]) * risks * (1 - risks)) @ strategies
    difference = generous - restrictive
    margin = 1.96 * np.sqrt(gradient @ covariance @ gradient)
    estimates = (
        restrictive,
        generous,
        difference,
        difference - margin,
        difference + margin,
    )
    return (effective_n, *map(float, estimates))


def _logistic(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
