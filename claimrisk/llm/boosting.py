"""Gradient-boosted trees for binary classification, with monotonic constraints, stored as flat node arrays.

Splits are chosen from histograms by second-order gain, as in Chen and Guestrin, "XGBoost" (2016).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_BINS = 64
_ROWS_PER_BATCH = 2_048


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for ensemble size and regularization."""

    trees: int = 50
    depth: int = 4
    learning_rate: float = 0.3
    leaf_penalty: float = 1.0
    min_gain: float = 0.1


@dataclass(frozen=True)
class Forest:
    """A tree ensemble whose nodes are stored in parallel arrays.

    A row goes to child ``left`` if its ``feature`` is at most the ``threshold``, and to ``left + 1``
    otherwise. Leaves point to themselves, so all rows can traverse all trees in lockstep.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Predict the log-odds of the positive class for each row of a feature matrix."""
        margins = np.empty(len(features))
        for start in range(0, len(features), _ROWS_PER_BATCH):
            batch = features[start : start + _ROWS_PER_BATCH]
            nodes = np.tile(self.roots, (len(batch), 1))
            for _ in range(self.depth):
                nodes = self.left[nodes] + (
                    np.take_along_axis(batch, self.feature[nodes], 1)
                    > self.threshold[nodes]
                )
            margins[start : start + len(batch)] = self.bias + self.value[nodes].sum(
                axis=1
            )
        return margins


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    settings: BoostingSettings = BoostingSettings(),
) -> Forest:
    """Minimize log loss under per-feature monotonic ``constraints``: 1 non-decreasing, -1 non-increasing, 0 none.

    With no training examples, every margin is 0.
    """
    builder = _TreeBuilder(features, np.array(constraints), settings)
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins, roots = np.full(len(labels), bias), []
    for _ in range(settings.trees):
        roots.append(len(builder.nodes))
        probabilities = sigmoid(margins)
        margins += builder.add_tree(
            labels - probabilities, probabilities * (1 - probabilities)
        )
    return Forest(
        *map(np.array, zip(*builder.nodes, strict=True)),
        np.array(roots),
        settings.depth,
        bias,
    )


class _TreeBuilder:
    """Grows trees on binned training rows, accumulating nodes as (feature, threshold, left, value) tuples."""

    def __init__(
        self, features: np.ndarray, constraints: np.ndarray, settings: BoostingSettings
    ):
        self._cuts = [_cuts(column) for column in features.T]
        self._bins = np.column_stack(
            [
                np.searchsorted(*pair)
                for pair in zip(self._cuts, features.T, strict=True)
            ]
        )
        self._cells = (self._bins + _BINS * np.arange(len(constraints))).astype(
            np.int32
        )
        self._directions = constraints[:, None]
        self._settings = settings
        self.nodes: list[tuple[int, float, int, float] | None] = []

    def add_tree(self, residuals: np.ndarray, hessians: np.ndarray) -> np.ndarray:
        """Grow one tree and return its contribution to each row's margin."""
        updates = np.empty(len(residuals))
        stack = [(len(self.nodes), np.arange(len(residuals)), 0, (-np.inf, np.inf))]
        self.nodes.append(None)
        while stack:
            node, rows, depth, bounds = stack.pop()
            split = depth < self._settings.depth and self._best_split(
                rows, residuals, hessians, bounds
            )
            if not split:
                value, _ = self._leaf(
                    residuals[rows].sum(), hessians[rows].sum(), bounds
                )
                updates[rows] = update = self._settings.learning_rate * value
                self.nodes[node] = (0, np.inf, node, update)
                continue
            feature, split_bin, midpoint = split
            # To preserve monotonicity, each subtree of a constrained split must stay on its side of the midpoint.
            halves = [(bounds[0], midpoint), (midpoint, bounds[1])]
            left_bounds, right_bounds = {1: halves, -1: halves[::-1], 0: [bounds] * 2}[
                self._directions[feature, 0]
            ]
            left = len(self.nodes)
            goes_left = self._bins[rows, feature] <= split_bin
            self.nodes[node] = (feature, self._cuts[feature][split_bin], left, 0.0)
            self.nodes += [None, None]
            stack.append((left, rows[goes_left], depth + 1, left_bounds))
            stack.append((left + 1, rows[~goes_left], depth + 1, right_bounds))
        return updates

    def _best_split(
        self,
        rows: np.ndarray,
        residuals: np.ndarray,
        hessians: np.ndarray,
        bounds: tuple[float, float],
    ) -> tuple[int, int, float] | None:
        """Return the best split's feature, last left bin and midpoint of child values; None if the gain is too low."""
        bins = self._cells[rows].ravel()
        num_features = len(self._cuts)
        histograms = [
            np.bincount(bins, stat[rows].repeat(num_features), num_features * _BINS)
            for stat in (residuals, hessians)
        ]
        left_sums = np.reshape(histograms, (2, num_features, _BINS)).cumsum(axis=2)
        totals = left_sums[..., -1:]
        left_value, left_gain = self._leaf(*left_sums, bounds)
        right_value, right_gain = self._leaf(*(totals - left_sums), bounds)
        gains = left_gain + right_gain - self._leaf(*totals, bounds)[1]
        gains[self._directions * (right_value - left_value) < 0] = 0
        best = np.unravel_index(gains.argmax(), gains.shape)
        return (
            (*best, (left_value[best] + right_value[best]) / 2)
            if gains[best] > self._settings.min_gain
            else None
        )

    def _leaf(
        self, residual: np.ndarray, hessian: np.ndarray, bounds: tuple[float, float]
    ) -> tuple[np.ndarray, ...]:
        """Return the optimal leaf value within ``bounds`` and the resulting loss reduction."""
        regularized_hessian = hessian + self._settings.leaf_penalty
        value = np.clip(residual / regularized_hessian, *bounds)
        return value, value * residual - regularized_hessian * value**2 / 2


def _cuts(column: np.ndarray) -> np.ndarray:
    """Return bin thresholds midway between adjacent values, placed at quantiles and in the widest gaps."""
    values, counts = np.unique(column, return_counts=True)
    gap_indices = np.argsort(-np.diff(values), kind="stable")
    if len(values) > _BINS:
        quantile_indices = np.searchsorted(
            np.cumsum(counts), np.linspace(0, len(column), _BINS * 3 // 4)
        )
        gap_indices = np.append(
            gap_indices[: _BINS // 4 - 1], np.minimum(quantile_indices, len(values) - 2)
        )
    gap_indices = np.unique(gap_indices)
    return (values[gap_indices] + values[gap_indices + 1]) / 2
