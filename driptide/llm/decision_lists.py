"""Learn ordered threshold rules by sequential covering with reduced-error pruning.

The method follows IREP (Fürnkranz and Widmer, 1994) and RIPPER (Cohen, 1995). Each rule is grown on
two thirds of the examples by adding the condition with the highest information gain until there are
no false positives. It is then pruned to the prefix that scores best on the held-out third. The
examples it covers are removed, and the next rule is learned from the rest.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

from driptide.functions.columns import quoted

Features = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    feature: str
    is_above: bool
    threshold: float

    def holds(self, features: Features) -> np.ndarray:
        return (features[self.feature] > self.threshold) == self.is_above

    def sql(self) -> str:
        return f"{quoted(self.feature)} {'>' if self.is_above else '<='} {self.threshold!r}D"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules, where a row is flagged by the first rule whose conditions all hold.

    A null feature never satisfies a condition.
    """

    rules: tuple[Rule, ...] = ()

    def sql(self) -> str:
        """Return Spark SQL for the 1-based index of the first matching rule, or null if none."""
        cases = [
            f"WHEN {' AND '.join(condition.sql() for condition in rule)} THEN {index}"
            for index, rule in enumerate(self.rules, 1)
        ]
        return "\n".join(["CASE", *cases, "END"]) if cases else "CAST(NULL AS int)"

    def first_match(self) -> Column:
        return expr(self.sql())


def learn(
    features: Features,
    is_positive: np.ndarray,
    max_rules: int = 16,
    max_conditions: int = 4,
    min_precision: float = 0.6,
    min_covered: int = 3,
) -> DecisionList:
    """Learn rules that flag the positive examples. The examples must be in random order.

    Learning stops at the first rule that covers fewer than ``min_covered`` positives, or whose
    Laplace-smoothed precision on the held-out third is below ``min_precision``.
    """
    rules = []
    remaining = np.ones(len(is_positive), bool)
    held_out = np.arange(len(is_positive)) % 3 == 2
    while len(rules) < max_rules:
        unpruned_rule = _grow(
            features, is_positive, remaining & ~held_out, max_conditions
        )
        rule, covered = _prune_rule(
            unpruned_rule, features, is_positive, remaining & held_out
        )
        held_out_labels = is_positive[covered & remaining & held_out]
        is_precise = (held_out_labels.sum() + 1) / (
            len(held_out_labels) + 2
        ) >= min_precision
        if (
            not rule
            or not is_precise
            or (covered & remaining & is_positive).sum() < min_covered
        ):
            break
        rules.append(rule)
        remaining &= ~covered
    return DecisionList(tuple(rules))


def _grow(
    features: Features,
    is_positive: np.ndarray,
    covered: np.ndarray,
    max_conditions: int,
) -> Rule:
    rule = ()
    while len(rule) < max_conditions and 0 < is_positive[covered].sum() < covered.sum():
        splits = (
            _find_best_split(name, values[covered], is_positive[covered])
            for name, values in features.items()
        )
        score, condition = max(splits, key=lambda split: split[0])
        if score[0] <= 0:
            break
        rule, covered = (*rule, condition), covered & condition.holds(features)
    return rule


def _find_best_split(
    name: str, values: np.ndarray, is_positive: np.ndarray
) -> tuple[tuple[float, float], Condition | None]:
    """Return ``((gain, margin), condition)`` for the threshold with the highest information gain.

    The margin is the relative gap around the threshold and serves as a tiebreaker.
    """
    order = np.argsort(values, kind="stable")
    values = values[order]
    cum_positives = np.cumsum(is_positive[order])
    splits = np.flatnonzero(values[1:] > values[:-1])
    if not len(splits):
        return (0.0, 0.0), None
    n_positives = np.stack(
        [cum_positives[splits], cum_positives[-1] - cum_positives[splits]]
    )
    n_covered = np.stack([splits + 1, len(values) - splits - 1])
    gains = n_positives * np.log2(
        np.maximum(n_positives, 1) / n_covered * len(values) / cum_positives[-1]
    )
    is_above, best_index = np.unravel_index(gains.argmax(), gains.shape)
    low = float(values[splits[best_index]])
    high = float(values[splits[best_index] + 1])
    condition = Condition(name, bool(is_above), _round_between(low, high))
    return (float(gains.max()), (high - low) / float(values[-1] - values[0])), condition


def _round_between(low: float, high: float) -> float:
    """Return a value near the midpoint with as few significant digits as possible."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (x for x in rounded if abs(x - midpoint) <= (high - low) / 4 and x < high), low
    )


def _prune_rule(
    rule: Rule, features: Features, is_positive: np.ndarray, held_out: np.ndarray
) -> tuple[Rule, np.ndarray]:
    """Return the rule's shortest best-scoring prefix and a mask of the examples it covers.

    The score is true positives minus false positives on the held-out examples.
    """
    if not rule:
        return rule, np.zeros(len(is_positive), bool)
    covered = np.logical_and.accumulate(
        [condition.holds(features) for condition in rule]
    )
    best_index = int(((covered & held_out) @ np.where(is_positive, 1, -1)).argmax())
    return rule[: best_index + 1], covered[best_index]
