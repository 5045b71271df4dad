"""Histogram-based gradient boosting: per-block histogram computation and split finding.

A tree is stored in binary heap layout: the root is node 1, and node ``n`` has children ``2n`` and
``2n + 1``. A node without a split routes all its rows to the left child.

The first tree is fitted to the labels encoded as -1 and 1, and each later tree to the gradient of
the logistic loss (Friedman, 2001). Residuals are accumulated as integers and rows are sampled by
hash, so the trees do not depend on partitioning or row order.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np

NUM_BINS = 32
BLOCK_ROWS = (1 << 16) - 1

# One double exactly holds a block's row count (high bits) and fixed-point residual sum (low bits).
_RESIDUAL_UNIT = 1 << 21
_RESIDUAL_BITS = 37

# Up to this many bytes per row, scanning all rows at each node of a level beats per-row lookups.
_SCAN_BYTES = 32

# From this many rows per node, it is faster to build joint histograms of feature pairs and
# marginalize them afterwards.
_PAIRED_ROWS = 1000


@dataclass(frozen=True)
class BinnedBlock:
    """A block of rows: ``bins`` indexed by feature and row, ``labels``, and hashes (``lots``)."""

    bins: np.ndarray
    labels: np.ndarray
    lots: np.ndarray

    @cached_property
    def _pairs(self) -> np.ndarray:
        """Per-row joint bin indices, pairing the first half of the features with the second."""
        half = (len(self.bins) + 1) // 2
        return np.ascontiguousarray(
            (self.bins[:half] * np.uint16(NUM_BINS) + self.bins[-half:]).T
        )

    def sum_by_bin(
        self,
        row_indices: np.ndarray,
        nodes: np.ndarray,
        n_nodes: int,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Sum the ``weights`` of the given rows by label, node, feature and bin."""
        group_ids = self.labels.take(row_indices) * np.intp(n_nodes) + nodes

        def build_histograms(bin_matrix: np.ndarray, n_bins: int) -> np.ndarray:
            offsets = group_ids * n_bins
            size = 2 * n_nodes * n_bins
            return np.array(
                [np.bincount(offsets + bins, weights, size) for bins in bin_matrix.T]
            )

        pairs = self._pairs.take(row_indices, axis=0)
        if len(row_indices) >= _PAIRED_ROWS * n_nodes:
            joint = build_histograms(pairs, NUM_BINS * NUM_BINS).reshape(
                -1, 2 * n_nodes, NUM_BINS, NUM_BINS
            )
            first_half = joint @ np.ones(NUM_BINS)
            second_half = np.ones(NUM_BINS) @ joint
        else:
            first_half = build_histograms(pairs // NUM_BINS, NUM_BINS)
            second_half = build_histograms(pairs & NUM_BINS - 1, NUM_BINS)
        sums = np.concatenate([first_half[: len(self.bins) // 2], second_half])
        return (
            sums.reshape(-1, 2, n_nodes, NUM_BINS)
            .transpose(1, 2, 0, 3)
            .astype(np.int64, "C")
        )


class Tree(NamedTuple):
    """Each node's split feature and threshold, and the leaf values. Rows above ``cut`` go right."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray

    @property
    def depth(self) -> int:
        return len(self.value).bit_length() - 1

    def descend(
        self, columns: np.ndarray, nodes: np.ndarray, levels: range
    ) -> np.ndarray:
        """Route each row from its node through ``levels``. Node indices are relative to a level."""
        for width in (1 << level for level in levels):
            features = self.feature[width : 2 * width]
            thresholds = self.cut[width : 2 * width]
            if width * columns.itemsize <= _SCAN_BYTES:
                goes_right = np.zeros(len(nodes), bool)
                for node, (feature, threshold) in enumerate(zip(features, thresholds)):
                    goes_right |= (columns[feature] > threshold) & (nodes == node)
            else:
                nodes = nodes.astype(np.intp, copy=False)
                flat_indices = (features * np.intp(len(nodes))).take(nodes) + np.arange(
                    len(nodes)
                )
                goes_right = columns.take(flat_indices) > thresholds.take(nodes)
            nodes = nodes + nodes + goes_right.view(np.uint8)
        return nodes

    def predict(self, columns: np.ndarray) -> np.ndarray:
        roots = np.zeros(columns.shape[1], np.uint8)
        return self.value.take(self.descend(columns, roots, range(self.depth)))


class Progress:
    """A block's training state in one fit: each row's margin and node in the tree being built."""

    def __init__(self, block: BinnedBlock, margins: np.ndarray | None = None) -> None:
        self.block, self.margins = block, margins
        self._nodes, self._depth = None, 0

    def reach(self, tree: Tree, depth: int) -> np.ndarray:
        """Return each row's node at ``depth``, resuming so that no level is traversed twice."""
        nodes = self._nodes if self._depth else np.zeros(len(self.block.lots), np.uint8)
        self._nodes = tree.descend(self.block.bins, nodes, range(self._depth, depth))
        self._depth = depth
        return self._nodes

    def after(self, tree: Tree) -> "Progress":
        leaf_values = tree.value.astype(np.float32).take(self.reach(tree, tree.depth))
        return Progress(
            self.block,
            leaf_values if self.margins is None else leaf_values + self.margins,
        )


class TreeParams(NamedTuple):
    """Hyperparameters for one fit. ``min_gain`` is the minimum reduction in residual variance."""

    n_trees: int
    depth: int
    learning_rate: float
    min_leaf_rows: int
    min_gain: float
    row_share: float
    n_features: int
    features_per_split: int
    positive_weight: float
    seed: int


@dataclass(frozen=True)
class TreeLevel:
    """The ``nodes`` that need histograms at one ``depth`` of a partially built tree."""

    tree: Tree
    depth: int
    nodes: np.ndarray
    multiplier: np.uint32
    row_share: float

    def tally(self, progress: Progress) -> np.ndarray:
        """Return sampled row counts and absolute residual sums by label, node, feature and bin."""
        block = progress.block
        row_nodes = progress.reach(self.tree, self.depth)
        mask = np.isin(row_nodes, self.nodes.astype(row_nodes.dtype), kind="sort")
        mask &= block.lots * self.multiplier <= int(self.row_share * (2**32 - 1))
        row_indices = np.flatnonzero(mask)
        node_to_index = np.zeros(1 << self.depth, np.intp)
        node_to_index[self.nodes] = np.arange(len(self.nodes))

        if progress.margins is None:
            abs_residuals = np.full(len(row_indices), 0.25)
        else:
            abs_residuals = np.abs(
                block.labels.take(row_indices)
                - probability(progress.margins.take(row_indices))
            )
        packed = np.rint(abs_residuals * _RESIDUAL_UNIT).astype(float) + (
            1 << _RESIDUAL_BITS
        )
        sums = block.sum_by_bin(
            row_indices,
            node_to_index.take(row_nodes.take(row_indices)),
            len(self.nodes),
            packed,
        )
        return np.array([sums >> _RESIDUAL_BITS, sums & (1 << _RESIDUAL_BITS) - 1])


class TreeBuilder:
    """Builds a tree level by level from histograms. ``level`` is None once the tree is complete."""

    def __init__(self, params: TreeParams, tree_index: int) -> None:
        self._rules = params
        self._rng = np.random.default_rng([params.seed, tree_index])
        self._step = params.learning_rate if tree_index else 1.0
        self._parents = None
        n_leaves = 1 << params.depth
        self.tree = Tree(
            np.zeros(n_leaves, np.int16),
            np.full(n_leaves, 255, np.uint8),
            np.zeros(n_leaves),
        )
        self.gains = np.zeros(params.n_features)
        multiplier = self._rng.integers(2**32, dtype=np.uint32) | 1
        self.level = TreeLevel(
            self.tree, 0, np.array([0]), multiplier, params.row_share
        )

    def grow(self, histograms: np.ndarray) -> None:
        """Split the current level's nodes and advance to the next level.

        Only the smaller child of each split needs a histogram. Its sibling's is derived by
        subtracting it from the parent's.
        """
        level = self.level
        params = self._rules
        nodes = self.level.nodes
        if level.depth:
            histograms = np.concatenate(
                [histograms, self._parents - histograms], axis=2
            )
            nodes = np.concatenate([nodes, nodes ^ 1])
        permutations = self._rng.random((len(nodes), params.n_features)).argsort(axis=1)
        sampled_features = np.nonzero(permutations < params.features_per_split)[
            1
        ].reshape(len(nodes), -1)
        flat_indices = (
            sampled_features + params.n_features * np.arange(len(nodes))[:, None]
        )
        cumulative = (
            histograms.reshape(2, 2, -1, NUM_BINS)
            .take(flat_indices, axis=2)
            .cumsum(axis=-1)
        )
        left_count, left_weight, left_mean = self._describe(cumulative)
        right_count, right_weight, right_mean = self._describe(
            cumulative[..., -1:] - cumulative
        )
        if not level.depth:
            self.tree.value[:] = self._step * left_mean[0, 0, -1]

        weight = left_weight + right_weight
        gain = (
            _safe_divide(left_weight * right_weight, weight**2)
            * (left_mean - right_mean) ** 2
        )
        gain[np.minimum(left_count, right_count) < params.min_leaf_rows] = 0
        gain_by_node = gain.reshape(len(nodes), -1)
        max_gain = gain_by_node.max(axis=1)
        split_indices = np.flatnonzero((max_gain > 0) & (max_gain >= params.min_gain))
        feature_positions, bins = np.divmod(
            gain_by_node[split_indices].argmax(axis=1), NUM_BINS
        )
        best = (split_indices, feature_positions, bins)
        features = sampled_features[split_indices, feature_positions]
        nodes = nodes[split_indices]

        self.tree.feature[(1 << level.depth) + nodes] = features
        self.tree.cut[(1 << level.depth) + nodes] = bins
        leaves = self.tree.value.reshape(1 << level.depth, 2, -1)
        leaves[nodes] = (
            self._step * np.column_stack([left_mean[best], right_mean[best]])[..., None]
        )
        np.add.at(self.gains, features, gain[best] * weight[best])

        self._parents, self.level = histograms.take(split_indices, axis=2), None
        if len(nodes) and level.depth + 1 < params.depth:
            smaller_children = 2 * nodes + (right_count[best] < left_count[best])
            self.level = replace(level, depth=level.depth + 1, nodes=smaller_children)

    def _describe(
        self, histograms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row count, total weight and weighted mean residual."""
        (counts, abs_residuals), positive_weight = (
            histograms,
            self._rules.positive_weight,
        )
        weight = counts[0] + positive_weight * counts[1]
        residual_sum = (positive_weight * abs_residuals[1] - abs_residuals[0]) * (
            4 / _RESIDUAL_UNIT
        )
        return counts[0] + counts[1], weight, _safe_divide(residual_sum, weight)


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, np.finfo(float).tiny)


def probability(margins: np.ndarray) -> np.ndarray:
    """Return the positive-class probability. A margin (summed tree output) is half the log-odds."""
    return (1 + np.tanh(margins)) / 2


def compute_bin_edges(sample: np.ndarray) -> np.ndarray:
    """Return approximately equal-frequency bin edges, at midpoints between adjacent values."""
    values, counts = np.unique(sample, return_counts=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= NUM_BINS:
        return midpoints
    cum_counts = counts.cumsum()
    edge_ranks = np.arange(1, NUM_BINS)
    indices = np.searchsorted(
        (cum_counts[:-1] + cum_counts[1:]) / 2,
        edge_ranks * len(sample) / NUM_BINS,
        "right",
    )
    indices = np.maximum.accumulate(indices - edge_ranks) + edge_ranks
    return midpoints[indices[indices < len(midpoints)]]


def to_raw_thresholds(tree: Tree, edges: Sequence[np.ndarray]) -> Tree:
    """Return the tree with its thresholds converted from bin indices to feature values."""
    thresholds = [
        edges[feature][bin_index] if bin_index < NUM_BINS else np.inf
        for feature, bin_index in zip(tree.feature.tolist(), tree.cut.tolist())
    ]
    return tree._replace(cut=np.array(thresholds))
