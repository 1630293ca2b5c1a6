"""Ordered threshold rules, learned by sequential covering with reduced-error pruning.

The learner follows IREP (Fürnkranz and Widmer, 1994) with the pruning metric of Cohen (1995).
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Features = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A predicate on one feature: ``> threshold`` if ``above`` is set, otherwise ``<= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on NumPy arrays or Spark columns keyed by feature name."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, features):
        """Evaluate the rule on NumPy arrays or Spark columns keyed by feature name."""
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a ``CASE WHEN`` expression that returns the text of the first matching rule, or null."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def learn_rules(
    features: Features,
    labels: np.ndarray,
    min_precision: float = 0.8,
    min_coverage: float = 0.001,
    max_conditions: int = 4,
) -> list[Rule]:
    """Learn rules that cover the positive examples. The examples should be in random order.

    Each rule is grown on two thirds of the uncovered examples and pruned on the remaining third.
    Learning stops at the first rule that is mostly wrong on the pruning set, has an overall precision
    below ``min_precision``, or covers less than ``min_coverage`` of all examples or fewer than three.
    """
    rules: list[Rule] = []
    uncovered = np.ones(len(labels), bool)
    while (uncovered & labels).any():
        rank_in_class = np.where(
            labels, np.cumsum(uncovered & labels), np.cumsum(uncovered & ~labels)
        )
        pruning_mask = uncovered & (rank_in_class % 3 == 0)
        conditions = _grow_rule(
            features, labels, uncovered & ~pruning_mask, max_conditions
        )
        if not conditions:
            break
        rule, score = _prune_rule(conditions, features, labels, pruning_mask)
        covered = uncovered & rule.holds(features)
        below_min_coverage = covered.sum() < max(3, min_coverage * len(labels))
        if score < 0 or below_min_coverage or labels[covered].mean() < min_precision:
            break
        rules.append(rule)
        uncovered &= ~covered
    return rules


def _grow_rule(
    features: Features, labels: np.ndarray, covered: np.ndarray, max_conditions: int
) -> list[Condition]:
    """Greedily add up to ``max_conditions`` conditions, until only positives are covered or there is no gain."""
    conditions: list[Condition] = []
    while (
        len(conditions) < max_conditions and 0 < labels[covered].sum() < covered.sum()
    ):
        candidates = [
            _find_best_threshold(name, above, values[covered], labels[covered])
            for name, values in features.items()
            for above in (True, False)
        ]
        gain, best_condition = max(candidates, key=operator.itemgetter(0))
        if gain <= 0:
            break
        conditions.append(best_condition)
        covered = covered & best_condition.holds(features)
    return conditions


def _find_best_threshold(
    feature: str, above: bool, values: np.ndarray, labels: np.ndarray
) -> tuple[float, Condition | None]:
    """Return the highest FOIL gain and its condition, with the threshold midway between two adjacent values."""
    order = np.argsort(-values if above else values, kind="stable")
    sorted_values = values[order]
    true_positives = np.cumsum(labels[order])
    splits = np.flatnonzero(
        (sorted_values[1:] != sorted_values[:-1]) & (true_positives[:-1] > 0)
    )
    if not len(splits):
        return 0.0, None
    gains = true_positives[splits] * np.log2(
        true_positives[splits] / (splits + 1) / labels.mean()
    )
    best_split = splits[gains.argmax()]
    return gains.max(), Condition(
        feature,
        above,
        float(sorted_values[best_split] + sorted_values[best_split + 1]) / 2,
    )


def _prune_rule(
    conditions: list[Condition],
    features: Features,
    labels: np.ndarray,
    pruning_mask: np.ndarray,
) -> tuple[Rule, float]:
    """Prune to the shortest prefix of ``conditions`` that scores best on the pruning set. Return the rule and score."""

    def score_rule(rule: Rule) -> float:
        covered_labels = labels[pruning_mask & rule.holds(features)]
        return (2 * covered_labels.sum() - len(covered_labels)) / (
            len(covered_labels) + 2
        )

    best_rule = max(
        (Rule(tuple(conditions[: end + 1])) for end in range(len(conditions))),
        key=score_rule,
    )
    return best_rule, score_rule(best_rule)
