"""A sparse ensemble of interpretable rules (RuleFit; Friedman and Popescu, 2008).

Shallow boosted trees generate candidate rules: the path to each node is a conjunction of threshold conditions.
Logistic regression with a lasso penalty selects a few, and the result compiles to one Spark column expression.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

Features = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    """A threshold predicate: ``feature > threshold`` if ``above``, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds[T: (Column, np.ndarray)](self, features: Mapping[str, T]) -> T:
        """Evaluate the condition on a Spark struct or on NumPy columns."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleSearchConfig:
    """Hyperparameters for rule generation and selection. ``penalty`` is the L1 weight relative to the mean log-loss."""

    trees: int = 50
    depth: int = 3
    min_leaf: int = 2
    learning_rate: float = 0.1
    penalty: float = 5e-4
    seed: int = 0


@dataclass(frozen=True)
class RuleEnsemble:
    """A model of the log-odds of label 1: an ``intercept`` plus the weight of each matching rule."""

    intercept: float
    weights: Mapping[Rule, float]

    @classmethod
    def fit(
        cls,
        features: Features,
        labels: np.ndarray,
        search: RuleSearchConfig = RuleSearchConfig(),
    ) -> RuleEnsemble:
        """Fit the ensemble to 0/1 labels.

        If either class is missing, the model has no rules and its odds are (positives + 1) : (negatives + 1).
        """
        n_positive = int(labels.sum())
        prior = math.log((n_positive + 1) / (len(labels) - n_positive + 1))
        if n_positive in (0, len(labels)):
            return cls(prior, {})
        rules_by_coverage: dict[bytes, Rule] = {}
        for rule in sorted(
            set(_generate_candidate_rules(features, labels, prior, search)),
            key=lambda rule: (len(rule), rule),
        ):
            rules_by_coverage.setdefault(
                np.packbits(_evaluate_rule(rule, features)).tobytes(), rule
            )
        rules = list(rules_by_coverage.values())
        design = np.array(
            [np.ones(len(labels)), *(_evaluate_rule(rule, features) for rule in rules)],
            bool,
        ).T
        intercept, *weights = lasso_logistic(design, labels, search.penalty).tolist()
        return cls(
            intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
        )

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1, given a struct column of features."""
        terms = (
            when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def __str__(self) -> str:
        sorted_rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = (
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in sorted_rules
        )
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def _evaluate_rule[T: (Column, np.ndarray)](rule: Rule, features: Mapping[str, T]) -> T:
    return reduce(operator.and_, (condition.holds(features) for condition in rule))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _best_split(
    features: Features, residuals: np.ndarray, min_leaf: int
) -> tuple[str, float] | None:
    """Find the feature and threshold that most reduce residual variance. Thresholds are midpoints between values."""
    best, best_gain = None, 1e-12
    n_left = np.arange(1, len(residuals))
    n_right = len(residuals) - n_left
    for name, values in features.items():
        order = np.argsort(values, kind="stable")
        sorted_values = values[order]
        left_sums = np.cumsum(residuals[order] - residuals.mean())[:-1]
        is_valid = (sorted_values[1:] > sorted_values[:-1]) & (
            np.minimum(n_left, n_right) >= min_leaf
        )
        gains = np.where(is_valid, left_sums**2 * (1 / n_left + 1 / n_right), 0)
        if gains[index := gains.argmax()] > best_gain:
            best = (name, float(sorted_values[index : index + 2].mean()))
            best_gain = gains[index]
    return best


def _generate_candidate_rules(
    features: Features, labels: np.ndarray, prior: float, search: RuleSearchConfig
) -> Iterator[Rule]:
    """Yield the path to each node of gradient-boosted trees, sampling rows per tree and half the features per split."""
    rng = np.random.default_rng(search.seed)
    log_odds = np.full(len(labels), prior)
    for _ in range(search.trees):
        probs = _sigmoid(log_odds)
        sample_mask = rng.random(len(labels)) < 0.7
        nodes: list[tuple[Rule, np.ndarray]] = [((), np.ones(len(labels), bool))]
        while nodes:
            path, node_mask = nodes.pop()
            rows = np.flatnonzero(node_mask & sample_mask)
            residuals = labels[rows] - probs[rows]
            split = None
            if len(path) < search.depth and len(rows) > 1:
                names = rng.permutation(list(features))[
                    : (len(features) + 1) // 2
                ].tolist()
                split = _best_split(
                    {name: features[name][rows] for name in names},
                    residuals,
                    search.min_leaf,
                )
            if split is None:
                hessian = 1 + np.sum(probs[rows] * (1 - probs[rows]))
                log_odds[node_mask] += search.learning_rate * residuals.sum() / hessian
                continue
            for above in (False, True):
                condition = Condition(split[0], above, split[1])
                nodes.append(
                    ((*path, condition), node_mask & condition.holds(features))
                )
                # Keep the last condition per feature and direction, since it is the tightest bound.
                yield tuple(
                    sorted(
                        {
                            (cond.feature, cond.above): cond
                            for cond in (*path, condition)
                        }.values()
                    )
                )


def lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimise the mean log-loss plus ``penalty`` times the L1 norm of the weights; the first column is not penalised.

    Each step solves the penalised quadratic approximation by coordinate descent, and is halved until the loss no longer
    increases (backtracking line search).
    """
    design = design.astype(float)
    penalties = np.append(0, np.full(design.shape[1] - 1, penalty))

    def loss(weights: np.ndarray) -> float:
        return np.logaddexp(
            0, (1 - 2 * labels) * (design @ weights)
        ).mean() + penalties @ np.abs(weights)

    weights = np.zeros(design.shape[1])
    for _ in range(50):
        probs = _sigmoid(design @ weights)
        neg_gradient = (labels - probs) @ design / len(labels)
        active = np.flatnonzero((weights != 0) | (np.abs(neg_gradient) >= penalties))
        scaled = (
            design[:, active]
            * np.sqrt((probs * (1 - probs) + 1e-9) / len(labels))[:, None]
        )
        step = np.zeros_like(weights)
        step[active] = (
            _coordinate_descent(
                scaled.T @ scaled,
                neg_gradient[active],
                weights[active],
                penalties[active],
            )
            - weights[active]
        )
        previous_loss = loss(weights)
        while (gain := previous_loss - loss(weights + step)) < 0:
            step /= 2
        weights += step
        if gain < 1e-8:
            break
    return weights


def _coordinate_descent(
    hessian: np.ndarray,
    neg_gradient: np.ndarray,
    weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    for _ in range(100):
        previous_weights = weights.copy()
        for index, curvature in enumerate(np.diag(hessian)):
            unpenalised = neg_gradient[index] + curvature * weights[index]
            new_weight = (
                math.copysign(max(abs(unpenalised) - penalties[index], 0), unpenalised)
                / curvature
            )
            if new_weight != weights[index]:
                neg_gradient -= (new_weight - weights[index]) * hessian[index]
                weights[index] = new_weight
        if np.abs(weights - previous_weights).max() < 1e-5:
            break
    return weights
