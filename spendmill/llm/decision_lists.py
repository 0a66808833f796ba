"""Decision lists of threshold conjunctions, learned by sequential covering.

Each rule is grown on two thirds of the examples not covered by earlier rules and pruned on the
remaining third, as in Cohen, "Fast Effective Rule Induction" (1995).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

Examples = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    """The predicate ``feature > threshold`` if ``above``, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}"


@dataclass(frozen=True)
class CoveringParams:
    """Hyperparameters. Each rule must cover ``min_support`` positives and reach ``min_precision``."""

    max_rules: int = 32
    max_conditions: int = 4
    min_support: int = 3
    min_precision: float = 0.7


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules that predict the positive class. Rows matching no rule are negative."""

    rules: tuple[tuple[Condition, ...], ...]

    def predicates(self) -> list[str]:
        """Return each rule as a SQL predicate, in order."""
        return [" AND ".join(map(str, rule)) for rule in self.rules]

    def first_rule(self) -> Column:
        """Build a CASE expression that returns the text of the first matching rule, or null."""
        branches = "".join(f" WHEN {rule} THEN '{rule}'" for rule in self.predicates())
        return expr(f"CASE{branches} END" if branches else "string(NULL)")


def learn_decision_list(
    examples: Examples, labels: np.ndarray, params: CoveringParams = CoveringParams()
) -> DecisionList:
    """Learn up to ``max_rules`` rules, stopping when none has enough support and precision.

    ``examples`` holds one column per feature, and its rows must be in random order.
    """
    rules, uncovered = [], np.arange(len(labels))
    while len(rules) < params.max_rules:
        if not (rule := _learn_next_rule(examples, labels, uncovered, params)):
            break
        rules.append(tuple(rule))
        uncovered = np.setdiff1d(uncovered, _covered_rows(rule, examples, uncovered))
    return DecisionList(tuple(rules))


def _learn_next_rule(
    examples: Examples, labels: np.ndarray, rows: np.ndarray, params: CoveringParams
) -> list[Condition]:
    """Grow and prune the next rule, returning an empty list if none qualifies.

    Each of three folds is held out in turn, since rare positives may be missing from one split.
    """
    for fold in range(3):
        train_rows, holdout_rows = rows[rows % 3 != fold], rows[rows % 3 == fold]
        unpruned_rule = _grow_rule(examples, labels, train_rows, params.max_conditions)
        rule = _prune_rule(unpruned_rule, examples, labels, holdout_rows)
        covered_labels, holdout_labels = (
            labels[_covered_rows(rule, examples, subset)]
            for subset in (rows, holdout_rows)
        )
        has_support = (
            rule and len(holdout_labels) and covered_labels.sum() >= params.min_support
        )
        if (
            has_support
            and min(covered_labels.mean(), holdout_labels.mean())
            >= params.min_precision
        ):
            return rule
    return []


def _covered_rows(
    rule: Sequence[Condition], examples: Examples, rows: np.ndarray
) -> np.ndarray:
    for feature, above, threshold in rule:
        rows = rows[(examples[feature][rows] > threshold) == above]
    return rows


def _grow_rule(
    examples: Examples, labels: np.ndarray, rows: np.ndarray, max_conditions: int
) -> list[Condition]:
    rule: list[Condition] = []
    while len(rule) < max_conditions and 0 < labels[rows].sum() < len(rows):
        candidates = (
            _best_threshold(feature, values[rows], labels[rows], above)
            for feature, values in examples.items()
            for above in (True, False)
        )
        gain, _, condition = max(candidates, key=lambda candidate: candidate[:2])
        if gain <= 0:
            break
        rule.append(condition)
        rows = _covered_rows([condition], examples, rows)
    return rule


def _best_threshold(
    feature: str, values: np.ndarray, labels: np.ndarray, above: bool
) -> tuple[float, float, Condition | None]:
    """Return the information gain, tie-breaking margin and condition of a feature's best split."""
    order = np.argsort(-values if above else values)
    values = values[order]
    true_positives = np.cumsum(labels[order])[:-1]
    splits = np.flatnonzero((values[:-1] != values[1:]) & (true_positives > 0))
    if not len(splits):
        return 0.0, 0.0, None
    gains = true_positives[splits] * np.log2(
        true_positives[splits] / (splits + 1) / labels.mean()
    )
    best_split = splits[gains.argmax()]
    low, high = sorted(values[best_split : best_split + 2].tolist())
    margin = (high - low) / (abs(high) + abs(low))
    return (
        float(gains.max()),
        margin,
        Condition(feature, above, _rounded_midpoint(low, high)),
    )


def _rounded_midpoint(low: float, high: float) -> float:
    """Return a value near the midpoint with as few significant digits as possible."""
    midpoint = (low + high) / 2
    tolerance = (high - low) / 4
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 17))
    return next((value for value in rounded if abs(value - midpoint) < tolerance), low)


def _prune_rule(
    rule: list[Condition],
    examples: Examples,
    labels: np.ndarray,
    holdout_rows: np.ndarray,
) -> list[Condition]:
    """Return the shortest rule prefix that maximises accuracy on ``holdout_rows``."""

    def score_prefix(length: int) -> int:
        covered = _covered_rows(rule[:length], examples, holdout_rows)
        return 2 * labels[covered].sum() - len(covered)

    return rule[: max(range(1, len(rule) + 1), key=score_prefix, default=0)]
