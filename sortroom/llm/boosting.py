"""Gradient-boosted trees that are fitted on a small table and applied as a native expression.

The trees are oblivious: all nodes of a level ask the same question, so a leaf's number is the
answers read as bits. That makes a whole model one literal and its prediction two nested folds.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, exp, lit

from sortroom.llm.columns import nested_literal
from sortroom.llm.training import minimize, sigmoid

_TREES_TYPE = "array<struct<splits array<struct<feature int, bound double>>, leaves array<double>>>"
_MAX_BINS = 32
_LEAF_L2_PENALTY = 1.0


@dataclass(frozen=True)
class Split:
    feature: int
    bound: float


@dataclass(frozen=True)
class Tree:
    splits: list[Split]
    leaves: list[float]

    def predict(self, features: np.ndarray) -> np.ndarray:
        leaf = np.zeros(len(features), np.intp)
        for split in self.splits:
            leaf = 2 * leaf + (features[:, split.feature] > split.bound)
        return np.array(self.leaves)[leaf]


@dataclass(frozen=True)
class BoostedTrees:
    """The probability of a row is the sigmoid of ``slope`` times the sum of its leaves, plus ``intercept``."""

    trees: list[Tree]
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        rounds: int,
        depth: int,
        rate: float = 0.3,
    ) -> BoostedTrees:
        """Newton boosting of the logistic loss."""
        bounds = [_compute_bin_bounds(column) for column in features.T]
        bins = [np.searchsorted(own, column) for own, column in zip(bounds, features.T)]
        trees, margins = [], np.zeros(len(labels))
        for _ in range(rounds):
            chances = sigmoid(margins)
            trees.append(
                _fit_tree(
                    bins, bounds, labels - chances, chances * (1 - chances), depth, rate
                )
            )
            margins += trees[-1].predict(features)
        return cls(trees)

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Platt scaling on rows that the trees have not seen. Its softened labels keep the slope finite."""
        inputs = np.column_stack([self._margins(features), np.ones(len(labels))])
        positives = labels.sum()
        targets = np.where(
            labels, (positives + 1) / (positives + 2), 1 / (len(labels) - positives + 2)
        )

        def objective(line: np.ndarray) -> tuple[float, np.ndarray]:
            margins = inputs @ line
            return (np.logaddexp(0, margins) - targets * margins).sum(), (
                sigmoid(margins) - targets
            ) @ inputs

        slope, intercept = minimize(objective, np.array([1.0, 0.0]), steps=50)
        return replace(self, slope=float(slope), intercept=float(intercept))

    def predict(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * self._margins(features) + self.intercept)

    def probability(self, features: Column) -> Column:
        """``predict`` for an array of doubles, which is read many times and so should be bound by ``let``."""

        def descend(leaf: Column, split: Column) -> Column:
            return 2 * leaf + (features[split.feature] > split.bound).cast("int")

        def add_leaf(total: Column, tree: Column) -> Column:
            return total + tree.leaves[aggregate(tree.splits, lit(0), descend)]

        margin = aggregate(
            nested_literal([asdict(tree) for tree in self.trees], _TREES_TYPE),
            lit(0.0),
            add_leaf,
        )
        return 1 / (1 + exp(-(margin * self.slope + self.intercept)))

    def _margins(self, features: np.ndarray) -> np.ndarray:
        return sum(
            (tree.predict(features) for tree in self.trees), np.zeros(len(features))
        )


def _compute_bin_bounds(column: np.ndarray) -> np.ndarray:
    values = np.unique(np.append(column, 0.0))
    return values[:: -(-len(values) // _MAX_BINS)]


def _fit_tree(
    bins: list[np.ndarray],
    bounds: list[np.ndarray],
    residuals: np.ndarray,
    curvatures: np.ndarray,
    depth: int,
    rate: float,
) -> Tree:
    leaf = np.zeros(len(residuals), np.intp)
    splits = []
    for level in range(depth):
        gains = []
        for own_bins, own_bounds in zip(bins, bounds):
            width = len(own_bounds) + 1
            cells = leaf * width + own_bins
            pull = (
                np.bincount(cells, residuals, width << level)
                .reshape(-1, width)
                .cumsum(axis=1)
            )
            mass = (
                np.bincount(cells, curvatures, width << level)
                .reshape(-1, width)
                .cumsum(axis=1)
            )
            below = pull**2 / (mass + _LEAF_L2_PENALTY)
            above = (pull[:, -1:] - pull) ** 2 / (
                mass[:, -1:] - mass + _LEAF_L2_PENALTY
            )
            gains.append((below + above).sum(axis=0)[:-1])
        feature = int(np.argmax([gain.max() for gain in gains]))
        at = gains[feature].argmax()
        splits.append(Split(feature, float(bounds[feature][at])))
        leaf = 2 * leaf + (bins[feature] > at)
    values = np.bincount(leaf, residuals, 1 << depth) / (
        np.bincount(leaf, curvatures, 1 << depth) + _LEAF_L2_PENALTY
    )
    return Tree(splits, (rate * values).tolist())
