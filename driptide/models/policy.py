"""Learn a fluid dosing policy from historical stays. For research only, not for prescribing.

Stays are modelled as a Markov decision process with four-hour steps. The state is the patient's
condition at the start of a step (one of a few hundred), the action is one of five doses, and the
reward is survival to hospital discharge. Spark aggregates the history into (state, dose, next
state) transition counts, whose size is bounded by the number of buckets. These give the survival
probability after each dose, assuming usual care afterwards.

The policy applies one conservative improvement step to usual care: it recommends a different dose
only if that dose has enough observations and a statistically significant survival gain.
"""

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, coalesce, col, expr, lead, lit, when

from driptide.functions.clock import HOUR, index_to_timestamp
from driptide.models.course import clinical_course
from driptide.models.features import body_weight
from driptide.operators.joins import lookup_join
from driptide.plans.records import get_arrivals
from driptide.sources.tables import from_rows
from driptide.workspace import checkpoint

STEP = 4 * HOUR

# State features and their bucket thresholds.
STATE_BANDS = {
    "pressure": (65, 80),
    "lactate": (2, 4),
    "heart_rate": (100,),
    "on_vasopressor": (1,),
    "last_output_ml / weight": (2,),
    "net_ml / weight": (50,),
}
# Dose bucket thresholds in ml per step, and the volume to recommend for each bucket.
DOSE_THRESHOLDS = (125, 375, 750, 1250)
DOSE_ML = (0.0, 250.0, 500.0, 1000.0, 1500.0)

_N_STATES = math.prod(len(thresholds) + 1 for thresholds in STATE_BANDS.values())
_SURVIVED, _DIED = _N_STATES, _N_STATES + 1


class Recommendation(NamedTuple):
    """The policy's recommendation for one state and the number of observed steps supporting it."""

    state: int
    usual_ml: float
    recommended_ml: float
    usual_survival: float | None
    recommended_survival: float | None
    n_precedents: int


_RECOMMENDATION_SCHEMA = (
    "state int, usual_ml double, recommended_ml double, usual_survival double, "
    "recommended_survival double, n_precedents bigint"
)


def fluid_dosing_policy(
    events: DataFrame,
    output_events: DataFrame,
    chart_events: DataFrame,
    stays: DataFrame,
    admissions: DataFrame,
    items: DataFrame,
    min_precedents: int = 30,
) -> DataFrame:
    """Return the actual, usual and recommended dose in ml for every step of every stay.

    The policy is trained on stays with a known outcome and applied to all stays.
    """
    outcomes = lookup_join(
        get_arrivals(stays).select(
            "stay_id", "hadm_id", "arrival", body_weight().alias("weight")
        ),
        admissions.select("hadm_id", "hospital_expire_flag"),
        "hadm_id",
        "left",
    )
    terminal_state = expr(
        f"CASE hospital_expire_flag WHEN 0 THEN {_SURVIVED} WHEN 1 THEN {_DIED} END"
    )
    next_state = lead("state").over(Window.partitionBy("stay_id").orderBy("step"))
    steps = checkpoint(
        clinical_course(
            events, chart_events, stays, items, STEP, output_events=output_events
        )
        .join(outcomes, "stay_id")
        .withColumn("state", _encode_state())
        .select(
            "stay_id",
            index_to_timestamp(col("arrival") + col("step").cast("long") * STEP).alias(
                "step_start"
            ),
            "state",
            "given_ml",
            _bucketize("given_ml", DOSE_THRESHOLDS).alias("dose"),
            when(
                terminal_state.isNotNull(), coalesce(next_state, terminal_state)
            ).alias("next_state"),
        )
    )
    transition_counts = np.zeros((_N_STATES, len(DOSE_ML), _N_STATES + 2))
    transitions = (
        steps.filter("next_state IS NOT NULL")
        .groupBy("state", "dose", "next_state")
        .count()
    )
    state, dose, successor, count = (
        column.to_numpy() for column in transitions.toArrow().columns
    )
    transition_counts[state, dose, successor] = count
    policy = from_rows(
        events.sparkSession,
        improve_policy(transition_counts, min_precedents),
        _RECOMMENDATION_SCHEMA,
    )
    # Safe to broadcast: one row per state, regardless of input size.
    return steps.join(broadcast(policy), "state").select(
        "stay_id", "step_start", "state", "given_ml", *Recommendation._fields[1:]
    )


def improve_policy(
    transition_counts: np.ndarray, min_precedents: int
) -> list[Recommendation]:
    """Compute a recommendation per state from ``transition_counts[state, dose, next_state]``.

    The last two next states, survival and death, are terminal. Every stay ends in one of them, so
    the survival probability under usual care is the solution of a linear system.
    """
    n_states = len(transition_counts)
    dose_counts = transition_counts.sum(axis=2)
    transition_probs = (
        transition_counts.sum(axis=1) / np.maximum(dose_counts.sum(axis=1), 1)[:, None]
    )
    survival = np.linalg.solve(
        np.eye(n_states) - transition_probs[:, :n_states], transition_probs[:, n_states]
    )
    state_values = np.r_[survival, 1.0, 0.0]
    q_values = transition_counts @ state_values / np.maximum(dose_counts, 1)
    # Add a pseudocount of one death so a dose with no observed deaths still has nonzero variance.
    sum_squares = transition_counts @ state_values**2 - dose_counts * q_values**2 + 1
    variance = sum_squares / np.maximum(dose_counts, 1) ** 2

    recommendations = []
    for state in range(n_states):
        if not dose_counts[state].any():
            most_common_ml = DOSE_ML[dose_counts.sum(axis=0).argmax()]
            recommendations.append(
                Recommendation(state, most_common_ml, most_common_ml, None, None, 0)
            )
            continue
        usual = dose_counts[state].argmax()
        survival_probs = q_values[state]
        margin = 1.96 * np.sqrt(variance[state] + variance[state, usual])
        gain_lower_bound = survival_probs - survival_probs[usual] - margin
        gain_lower_bound[dose_counts[state] < min_precedents] = -np.inf
        best = gain_lower_bound.argmax() if gain_lower_bound.max() > 0 else usual
        stats = (
            float(survival_probs[usual]),
            float(survival_probs[best]),
            int(dose_counts[state, best]),
        )
        recommendations.append(
            Recommendation(state, DOSE_ML[usual], DOSE_ML[best], *stats)
        )
    return recommendations


def _bucketize(expression: str, thresholds: tuple[float, ...]) -> Column:
    return expr(
        " + ".join(f"int({expression} >= {threshold})" for threshold in thresholds)
    )


def _encode_state() -> Column:
    state = lit(0)
    for feature, thresholds in STATE_BANDS.items():
        state = state * (len(thresholds) + 1) + _bucketize(feature, thresholds)
    return state
