"""Split finding on aggregated histograms. No rows are read here, so the cost is independent of table size.

Histograms and leaf statistics store the gradient sum, Hessian sum and row count along their first axis.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

from factorloom.models.trees import Nodes

_MISSING_BIN = 0
_MIN_SPLIT_GAIN = 1e-6


class Boosting(NamedTuple):
    """Gradient boosting hyperparameters. `l2` regularizes leaf values, and `bins` is the bin count per feature.

    A positive `max_depth` grows trees level-wise. With 0, depth is unlimited and higher-gain leaves are split first.
    """

    max_rounds: int = 200
    patience: int = 50
    rate: float = 0.1
    max_leaves: int = 30
    max_depth: int = 5
    min_leaf_rows: int = 20
    l2: float = 1.0
    bins: int = 32
    rows_per_shard: int = 100_000


class BinnedNodes(Nodes):
    """Tree nodes whose thresholds are bin indices."""

    def goes_left(self, node, values):
        return (values <= self.threshold[node]) & (
            (values != _MISSING_BIN) | self.missing_left[node]
        )


class Binning:
    """The bins of all features, concatenated into a flat array of histogram cells.

    Bin 0 holds missing values. The remaining bins are right-closed intervals defined by the feature's `edges`.
    """

    def __init__(self, edges: Sequence[np.ndarray]):
        bin_counts = np.array([len(feature_edges) + 2 for feature_edges in edges])
        self.edges = edges
        self.n_cells = int(bin_counts.sum())
        self.starts = np.cumsum(bin_counts) - bin_counts
        self.feature_of = np.repeat(np.arange(len(edges)), bin_counts)
        self.zero_bins = self.bins(np.zeros((1, len(edges))))[0]

    def bins(self, x: np.ndarray) -> np.ndarray:
        indices = np.array(
            [np.searchsorted(edges, column) for edges, column in zip(self.edges, x.T)],
            np.uint8,
        )
        return np.where(np.isfinite(x), indices.T + 1, _MISSING_BIN)

    def with_real_thresholds(self, nodes: Nodes) -> Nodes:
        max_float = np.finfo(float).max
        upper_edges = np.concatenate(
            [
                np.r_[-max_float, feature_edges, max_float]
                for feature_edges in self.edges
            ]
        )
        thresholds = upper_edges[self.starts[nodes.feature] + nodes.threshold]
        return nodes._replace(threshold=np.where(nodes.is_split, thresholds, 0.0))


class _Split(NamedTuple):
    gain: float
    cell: int
    missing_left: bool
    sides: tuple[np.ndarray, np.ndarray]


def _newton_step(stats: np.ndarray, settings: Boosting) -> np.ndarray:
    return -stats[0] / (np.maximum(stats[1], 1e-9) + settings.l2)


def _find_best_split(
    histogram: np.ndarray, stats: np.ndarray, binning: Binning, settings: Boosting
) -> _Split | None:
    """Find the best split for a leaf, trying missing values on both sides. The histogram's zero bins are unfilled."""
    stats = stats[:, None]
    min_rows = settings.min_leaf_rows - 0.5
    nonzero_stats = np.add.reduceat(histogram, binning.starts, axis=1)
    features = np.flatnonzero(nonzero_stats[2] > min_rows)
    if not len(features):
        return None
    cells = np.flatnonzero((nonzero_stats[2] > min_rows)[binning.feature_of])
    cell_stats = histogram[:, cells]
    offsets = np.searchsorted(cells, binning.starts[features])
    cell_stats[:, offsets + binning.zero_bins[features]] = (
        stats - nonzero_stats[:, features]
    )
    missing_stats = np.repeat(
        cell_stats[:, offsets], np.diff(offsets, append=len(cells)), axis=1
    )
    # Each feature's cells sum to the leaf totals, so subtracting the totals resets the cumulative sum per feature.
    cell_stats[:, offsets[1:]] -= stats
    cumulative = cell_stats.cumsum(axis=1)
    missing_indices = np.flatnonzero(missing_stats[2])
    left = np.concatenate(
        [
            cumulative,
            cumulative[:, missing_indices] - missing_stats[:, missing_indices],
        ],
        axis=1,
    )
    right = stats - left

    def score(node_stats: np.ndarray) -> np.ndarray:
        return -node_stats[0] * _newton_step(node_stats, settings)

    gains = np.where(
        np.minimum(left[2], right[2]) > min_rows,
        score(left) + score(right) - score(stats),
        0.0,
    )
    best = int(gains.argmax())
    cell_index = best if best < len(cells) else missing_indices[best - len(cells)]
    missing_left = (
        best == cell_index
        if missing_stats[2, cell_index]
        else left[2, best] >= right[2, best]
    )
    child_stats = left[:, best], right[:, best]
    return (
        _Split(gains[best], cells[cell_index], missing_left, child_stats)
        if gains[best] > _MIN_SPLIT_GAIN
        else None
    )


def find_best_splits(
    histograms: np.ndarray, stats: np.ndarray, binning: Binning, settings: Boosting
) -> np.ndarray:
    """Find the best split for each leaf along the inputs' second axis.

    Returns one row per leaf: gain, cell, missing_left and both children's statistics, or zeros if no split qualifies.
    """
    splits = np.zeros((stats.shape[1], 3 + 2 * len(stats)))
    for leaf, row in enumerate(splits):
        if split := _find_best_split(
            histograms[:, leaf], stats[:, leaf], binning, settings
        ):
            row[:] = np.concatenate([split[:3], *split.sides])
    return splits


class GrowingTree:
    """A tree grown incrementally over several passes. `open` lists the new leaves awaiting split evaluation."""

    def __init__(self, settings: Boosting):
        self.settings = settings
        self.size = 1
        self.depth = 0
        self.open = [0]
        self._waiting: dict[int, _Split] = {}
        max_nodes = 2 * settings.max_leaves - 1
        self._room = Nodes(
            roots=np.zeros(1, np.intp),
            feature=np.zeros(max_nodes, np.intp),
            threshold=np.zeros(max_nodes, np.uint8),
            missing_left=np.zeros(max_nodes, bool),
            left=np.arange(max_nodes),
            right=np.arange(max_nodes),
            value=np.zeros(max_nodes),
            cover=np.zeros(max_nodes),
            gain=np.zeros(max_nodes),
        )

    @property
    def nodes(self) -> Nodes:
        return Nodes(*(values[: self.size] for values in self._room))

    @property
    def is_grown(self) -> bool:
        return not self.open and not self._waiting

    def advance(
        self, stats: np.ndarray, splits: Mapping[int, np.ndarray], binning: Binning
    ) -> None:
        """Update values and covers from leaf statistics, then apply `find_best_splits` results by descending gain."""
        nodes = self.nodes
        buffer = self._room
        settings = self.settings
        nodes.value[:] = settings.rate * _newton_step(stats, settings)
        nodes.cover[:] = stats[2]
        for node in np.flatnonzero(nodes.is_split)[::-1]:
            nodes.cover[node] = (
                nodes.cover[nodes.left[node]] + nodes.cover[nodes.right[node]]
            )

        for node in self.open:
            (gain, cell, missing_left), left, right = splits[node].reshape(3, -1)
            if gain:
                self._waiting[node] = _Split(
                    gain, int(cell), bool(missing_left), (left, right)
                )
        candidates = sorted(self._waiting, key=lambda node: -self._waiting[node].gain)
        if not settings.max_depth:
            # Defer the lower-gain half so it competes with the next pass's leaves for the remaining leaf budget.
            candidates = candidates[: len(candidates) // 2 + 1]
        self.open, self.depth = [], self.depth + 1
        for node in candidates[: (len(buffer.left) - self.size) // 2]:
            buffer.gain[node], cell, buffer.missing_left[node], children = (
                self._waiting.pop(node)
            )
            buffer.feature[node] = binning.feature_of[cell]
            buffer.threshold[node] = cell - binning.starts[buffer.feature[node]]
            buffer.left[node], buffer.right[node] = self.size, self.size + 1
            for child_stats in children:
                buffer.value[self.size] = settings.rate * _newton_step(
                    child_stats, settings
                )
                if child_stats[2] >= 2 * settings.min_leaf_rows:
                    self.open.append(self.size)
                self.size += 1
        if self.depth == settings.max_depth or self.size == len(buffer.left):
            self.open, self._waiting = [], {}
