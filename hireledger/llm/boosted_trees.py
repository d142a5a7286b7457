"""Gradient-boosted trees with monotonic constraints, stored as flat node arrays."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from hireledger.llm.arrays import sigmoid


@dataclass(frozen=True)
class Forest:
    """A tree ensemble as parallel node arrays. A leaf is its own ``left`` and ``right`` child."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    intercept: float

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Predict each row's log odds. Each level is vectorized across all rows and trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = np.where(
                feature_values <= self.threshold[nodes],
                self.left[nodes],
                self.right[nodes],
            )
        return self.intercept + self.value[nodes].sum(axis=1)


class _Split(NamedTuple):
    gain: float
    feature: int
    threshold: float
    # Midpoint of the two child values. Under a monotonic constraint, it bounds descendant leaves.
    divide: float


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for Newton boosting on the logistic loss with exact greedy split finding."""

    trees: int = 40
    depth: int = 4
    learning_rate: float = 0.3
    min_leaf_rows: int = 2
    min_gain: float = 0.1
    l2: float = 1.0

    def fit(
        self, features: np.ndarray, labels: np.ndarray, constraints: Sequence[int]
    ) -> Forest:
        """Fit the ensemble to 0/1 ``labels``. With no training rows, all log odds are 0.

        ``constraints`` holds one monotonic constraint per feature: 1 for non-decreasing
        predictions, -1 for non-increasing predictions and 0 for unconstrained.
        """
        intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        margins = np.full(len(labels), intercept)
        columns = np.ascontiguousarray(features.T)
        nodes, roots = [], []

        def build_subtree(
            sorted_indices: np.ndarray, depth: int, low: float, high: float
        ) -> int:
            """Add a subtree and return its root. ``sorted_indices`` orders its rows per feature."""
            node, rows = len(nodes), sorted_indices[0]
            value = self.learning_rate * self._step(
                *grad_hess[:, rows].sum(axis=1), low, high
            )
            nodes.append((0, 0.0, node, node, value))
            split = depth and self._best_split(
                columns, sorted_indices, grad_hess, constraints, low, high
            )
            if not split:
                margins[rows] += value
                return node
            lower_range = (low, split.divide)
            upper_range = (split.divide, high)
            full_range = (low, high)
            child_bounds = {
                1: (lower_range, upper_range),
                -1: (upper_range, lower_range),
                0: (full_range, full_range),
            }
            left_mask = columns[split.feature][sorted_indices] <= split.threshold
            children = [
                build_subtree(
                    sorted_indices[mask].reshape(len(columns), -1), depth - 1, *bounds
                )
                for mask, bounds in zip(
                    (left_mask, ~left_mask), child_bounds[constraints[split.feature]]
                )
            ]
            nodes[node] = (split.feature, split.threshold, *children, 0.0)
            return node

        presorted_indices = np.argsort(columns, axis=1, kind="stable")
        for _ in range(self.trees):
            probs = sigmoid(margins)
            grad_hess = np.array([probs - labels, probs * (1 - probs)])
            roots.append(build_subtree(presorted_indices, self.depth, -np.inf, np.inf))
        return Forest(
            *map(np.array, zip(*nodes)), np.array(roots), self.depth, intercept
        )

    def _step(self, gradient, hessian, low: float, high: float):
        return np.clip(-gradient / (hessian + self.l2), low, high)

    def _loss(self, gradient, hessian, step):
        return gradient * step + 0.5 * (hessian + self.l2) * step**2

    def _best_split(
        self,
        columns: np.ndarray,
        sorted_indices: np.ndarray,
        grad_hess: np.ndarray,
        constraints: Sequence[int],
        low: float,
        high: float,
    ) -> _Split | None:
        """Find the highest-gain split that satisfies its feature's monotonic constraint."""
        best = None
        for feature, rows in enumerate(sorted_indices):
            values = columns[feature][rows]
            left_sizes = np.flatnonzero(values[1:] > values[:-1]) + 1
            left_sizes = left_sizes[
                np.minimum(left_sizes, len(rows) - left_sizes) >= self.min_leaf_rows
            ]
            if not len(left_sizes):
                continue
            prefix_sums = np.cumsum(grad_hess.take(rows, axis=1), axis=1)
            parent_sums = prefix_sums[:, -1:]
            left_sums = prefix_sums.take(left_sizes - 1, axis=1)
            node_sums = (parent_sums, left_sums, parent_sums - left_sums)
            steps = [self._step(*sums, low, high) for sums in node_sums]
            parent_loss, *child_losses = (
                self._loss(*sums, step) for sums, step in zip(node_sums, steps)
            )
            is_monotonic = constraints[feature] * (steps[2] - steps[1]) >= 0
            gains = np.where(is_monotonic, parent_loss - sum(child_losses), 0)
            best_idx = gains.argmax()
            if gains[best_idx] > (best.gain if best else self.min_gain):
                lower = values[left_sizes[best_idx] - 1]
                upper = values[left_sizes[best_idx]]
                threshold = min((lower + upper) / 2, np.nextafter(upper, lower))
                best = _Split(
                    gains[best_idx],
                    feature,
                    threshold,
                    (steps[1][best_idx] + steps[2][best_idx]) / 2,
                )
        return best
