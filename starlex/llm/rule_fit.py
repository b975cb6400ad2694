"""Fit a sparse rule ensemble (RuleFit; Friedman and Popescu, 2008) to a bounded sample of labelled statistics."""

import math
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

Statistics = Mapping[str, np.ndarray]

_LEARNING_RATE = 0.1
_MIN_LEAF_ROWS = 2
_LASSO_MAX_ITERATIONS = 5000
_LASSO_TOLERANCE = 0.02


class Condition(NamedTuple):
    """A comparison of one statistic against a threshold."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, values):
        """Evaluate the condition on a numpy array or a Spark column."""
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _evaluate_rule(rule: Rule, statistics: Statistics) -> np.ndarray:
    return np.logical_and.reduce(
        [condition.holds(statistics[condition.statistic]) for condition in rule]
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _best_split(values: np.ndarray, residuals: np.ndarray) -> tuple[float, float]:
    """Return the best split's reduction in squared error and its threshold, the midpoint of two adjacent values."""
    order = np.argsort(values, kind="stable")
    values, n_rows = values[order], len(values)
    n_left = np.arange(1, n_rows)
    gains = (
        np.cumsum(residuals[order] - residuals.mean())[:-1] ** 2
        * n_rows
        / (n_left * (n_rows - n_left))
    )
    gains[
        (values[1:] == values[:-1])
        | (np.minimum(n_left, n_rows - n_left) < _MIN_LEAF_ROWS)
    ] = 0
    best = gains.argmax()
    return float(gains[best]), float(values[best : best + 2].mean())


def _grow_tree(
    statistics: Statistics,
    residuals: np.ndarray,
    rows: np.ndarray,
    depth: int,
    path: Rule = (),
) -> Iterator[tuple[Rule, bool]]:
    """Grow a regression tree and yield ``(path, is_leaf)`` for each node below the root."""
    gain = 0.0
    if depth and len(rows) >= 2 * _MIN_LEAF_ROWS:
        splits = (
            (*_best_split(values[rows], residuals[rows]), name)
            for name, values in statistics.items()
        )
        gain, threshold, name = max(splits)
    is_leaf = gain < 1e-9
    if path:
        yield path, is_leaf
    if not is_leaf:
        for above in (False, True):
            condition = Condition(name, above, threshold)
            child_rows = rows[condition.holds(statistics[name][rows])]
            yield from _grow_tree(
                statistics, residuals, child_rows, depth - 1, (*path, condition)
            )


def extract_rules(
    statistics: Statistics, labels: np.ndarray, trees: int, depth: int, seed: int
) -> list[Rule]:
    """Extract candidate rules from the decision paths of boosted trees.

    Each tree is grown on a random half of the rows and a third of the statistics. Paths that match the same rows are
    deduplicated, keeping the shortest.
    """
    rng = np.random.default_rng(seed)
    residuals = labels.astype(np.float64)
    rules: dict[bytes, Rule] = {}
    for _ in range(trees):
        rows = rng.permutation(len(labels))[: (len(labels) + 1) // 2]
        names = rng.permutation(sorted(statistics))[
            : math.ceil(len(statistics) / 3)
        ].tolist()
        for path, is_leaf in list(
            _grow_tree(
                {name: statistics[name] for name in names}, residuals, rows, depth
            )
        ):
            matched = _evaluate_rule(path, statistics)
            key = np.packbits(matched).tobytes()
            rules[key] = min(rules.get(key, path), path, key=len)
            if is_leaf:
                residuals[matched] -= _LEARNING_RATE * residuals[matched].mean()
    return list(rules.values())


def fit_lasso_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise mean log loss plus ``penalty`` times the weights' L1 norm.

    Uses greedy coordinate descent: each iteration takes a proximal Newton step on the coordinate with the largest
    optimality violation.
    """
    columns = np.vstack(
        [np.ones(len(labels), np.float32), features.T], dtype=np.float32
    )
    means = np.append(0, columns[1:].mean(axis=1)).astype(np.float32)
    columns -= means[:, None]
    penalties = np.append(0, np.full(features.shape[1], penalty))
    weights = np.zeros(len(columns))
    margins = np.zeros(len(labels))
    for _ in range(_LASSO_MAX_ITERATIONS):
        probs = _sigmoid(margins)
        grad = columns @ (probs - labels).astype(np.float32) / len(labels)
        violations = np.where(
            weights == 0,
            np.abs(grad) - penalties,
            np.abs(grad + penalties * np.sign(weights)),
        )
        coord = violations.argmax()
        if violations[coord] <= _LASSO_TOLERANCE * penalty:
            break
        curvature = np.mean(columns[coord] ** 2 * probs * (1 - probs)) + 1e-12
        new_weight = weights[coord] - grad[coord] / curvature
        new_weight = np.sign(new_weight) * max(
            abs(new_weight) - penalties[coord] / curvature, 0
        )
        new_weight = np.clip(new_weight, weights[coord] - 1, weights[coord] + 1)
        margins += (new_weight - weights[coord]) * columns[coord]
        weights[coord] = new_weight
    return float(weights[0] - weights @ means), weights[1:]


def fit_rules(
    statistics: Statistics,
    labels: np.ndarray,
    trees: int,
    depth: int,
    sparsity: float,
    seed: int,
) -> tuple[float, dict[Rule, float]]:
    """Fit the ensemble and return its intercept and the rules with non-zero lasso weights.

    Unless both classes are present, the result is the smoothed log-odds and no rules.
    """
    n_positive = int(labels.sum())
    if n_positive in (0, len(labels)):
        return math.log((n_positive + 1) / (len(labels) - n_positive + 1)), {}
    rules = extract_rules(statistics, labels, trees, depth, seed)
    features = (
        np.array([_evaluate_rule(rule, statistics) for rule in rules], bool)
        .reshape(len(rules), len(labels))
        .T
    )
    intercept, weights = fit_lasso_logistic(
        features, labels, sparsity / math.sqrt(len(labels))
    )
    return intercept, {
        rule: float(weight) for rule, weight in zip(rules, weights) if weight
    }
