"""Gradient-boosted trees for binary classification, trained on histograms that Spark aggregates across shards.

Growing one tree at a time costs a pass over the table per level. Here tree growth is pipelined
instead: every pass starts a tree, deepens each unfinished one by a level and completes the oldest, so a
boosting round costs one pass. A newer tree chooses its splits using the provisional leaf values of the
preceding trees. Its own leaf values are set last, by an exact Newton step from completed trees only.

Histograms stay on the executors: the final aggregation task chooses the splits and returns those instead.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, percentile_approx, when

from factorloom.models.layers import sigmoid, softplus
from factorloom.models.tree_growth import (
    Binning,
    BinnedNodes,
    Boosting,
    GrowingTree,
    find_best_splits,
)
from factorloom.models.trees import Forest, Nodes, join_trees
from factorloom.operators.statistics import as_vector, unpivot_non_zero
from factorloom.plans.batches import (
    Arrays,
    Batch,
    add_into,
    map_batches,
    matrix,
    pack_rows,
    column_to_numpy,
    iter_batch_slices,
    unpack_rows,
)
from factorloom.plans.lineage import cached, pin
from factorloom.plans.shards import SHARD_COLUMN, Shards, compute_shard_count

# Number of completed trees between refreshes of the cached margins.
_TREES_PER_RENEWAL = 20
_ROWS_PER_BATCH = 16_384
_PASSTHROUGH_COLUMNS = (SHARD_COLUMN, "label", "held_out", "bins")


class BoostingResult(NamedTuple):
    """The forest up to the best round, the validation log loss per round, and the forest from all rounds."""

    forest: Forest
    valid_losses: list[float]
    all_rounds: Forest


class _PassRequest(NamedTuple):
    """Inputs for computing a shard's statistics for `trees`, of which the first `completed` are final."""

    trees: BinnedNodes
    completed: int
    # The 1-based histogram index of each node, or 0 if it needs no histogram.
    slots: np.ndarray
    starts: np.ndarray
    zero_bins: np.ndarray
    n_cells: int

    def sums(self, shard: int, rows: pa.Table) -> Arrays:
        """Sum the validation loss, and the gradients, Hessians and row counts per unfinished leaf and histogram bin."""
        sums: Arrays = {}
        for batch in iter_batch_slices(rows, _ROWS_PER_BATCH):
            add_into(sums, self._batch_sums(batch))
        return sums

    def _histograms(
        self, bins: np.ndarray, leaves: np.ndarray, stats: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Build histograms. Zeros dominate sparse data, so they are skipped and later inferred from leaf totals."""
        row, feature = np.divmod(np.flatnonzero(bins != self.zero_bins), bins.shape[1])
        cell = self.starts[feature] + bins[row, feature]
        flat_indices = (
            (self.slots[leaves] * self.n_cells).take(row, axis=0) + cell[:, None]
        ).ravel()
        histograms = np.empty((len(stats), (self.slots.max() + 1) * self.n_cells))
        for histogram, stat in zip(histograms, stats):
            histogram[:] = np.bincount(
                flat_indices, stat.take(row, axis=0).ravel(), len(histogram)
            )
        return histograms.reshape(len(stats), -1, self.n_cells)[:, 1:]

    def _batch_sums(self, batch: Batch) -> Arrays:
        bins = unpack_rows(batch, "bins", np.uint8)
        labels = column_to_numpy(batch, "label")
        held_out = column_to_numpy(batch, "held_out")
        leaf_indices = self.trees.leaves(bins)
        # Column t is the cumulative margin before tree t.
        margins = np.column_stack(
            [column_to_numpy(batch, "margin"), self.trees.value[leaf_indices]]
        ).cumsum(axis=1)
        valid_loss = softplus(
            margins[held_out, self.completed] * (1 - 2 * labels[held_out])
        ).sum()

        leaves = leaf_indices[~held_out, self.completed :]
        probs = sigmoid(margins[~held_out, self.completed : -1])
        stats = (
            probs - labels[~held_out, None],
            probs * (1 - probs),
            np.ones_like(probs),
        )
        leaf_totals = [
            np.bincount(leaves.ravel(), stat.ravel(), len(self.slots)) for stat in stats
        ]
        return {
            "valid_loss": valid_loss,
            "leaves": np.array(leaf_totals, np.float64),
            "cells": self._histograms(bins[~held_out], leaves, stats),
        }


class _TreeQueue:
    """The completed and in-progress trees of the training pipeline, oldest first."""

    def __init__(self, binning: Binning, settings: Boosting, n_held_out: int):
        self.binning = binning
        self.settings = settings
        self.n_held_out = n_held_out
        self.completed: list[Nodes] = []
        self.growing: list[GrowingTree] = []
        self.losses: list[float] = []

    @property
    def best_round(self) -> int:
        return (
            int(np.argmin(self.losses)) + 1
            if self.losses and self.n_held_out
            else len(self.losses)
        )

    @property
    def has_stopped(self) -> bool:
        return len(self.losses) >= min(
            self.settings.max_rounds, self.best_round + self.settings.patience
        )

    def advance(self, shards: Shards, n_cached_trees: int) -> None:
        """Run one pass over shards whose cached margins include the first `n_cached_trees` trees."""
        if len(self.completed) + len(self.growing) < self.settings.max_rounds:
            self.growing.append(GrowingTree(self.settings))
        uncached = self.completed[n_cached_trees:]
        trees = BinnedNodes(
            *join_trees([*uncached, *(tree.nodes for tree in self.growing)])
        )
        trees_with_roots = list(zip(self.growing, trees.roots[len(uncached) :]))
        open_nodes = [
            root + node for tree, root in trees_with_roots for node in tree.open
        ]
        slots = np.zeros(len(trees.left), np.intp)
        slots[open_nodes] = np.arange(len(open_nodes)) + 1
        layout = self.binning.starts, self.binning.zero_bins, self.binning.n_cells
        binning, settings = self.binning, self.settings

        def choose_splits(sums: Arrays) -> Arrays:
            splits = find_best_splits(
                sums["cells"], sums["leaves"][:, open_nodes], binning, settings
            )
            return {
                "valid_loss": sums["valid_loss"],
                "leaves": sums["leaves"],
                "splits": splits,
            }

        sums = shards.concluding(choose_splits).add_up(
            _PassRequest(trees, len(uncached), slots, *layout).sums
        )
        if len(self.losses) < len(self.completed):
            self.losses.append(float(sums["valid_loss"]) / max(self.n_held_out, 1))
        oldest_is_grown = bool(self.growing) and self.growing[0].is_grown
        for tree, root in trees_with_roots:
            splits = {
                node: sums["splits"][slots[root + node] - 1] for node in tree.open
            }
            tree.advance(sums["leaves"][:, root : root + tree.size], splits, binning)
        if oldest_is_grown:
            self.completed.append(self.growing.pop(0).nodes)


def _fit_binning(df: DataFrame, features: Sequence[str], bins: int) -> Binning:
    """Fit quantile bins to each feature's non-zero values, with a dedicated bin for zero."""
    if not 2 <= bins <= 250:
        raise ValueError("A feature needs between 2 and 250 bins.")
    quantiles = percentile_approx("value", [i / bins for i in range(1, bins)], 1000)
    bin_edges = dict(
        unpivot_non_zero(df, features)
        .dropna()
        .groupBy("column_no")
        .agg(quantiles)
        .collect()
    )
    return Binning(
        [
            np.unique([-np.finfo(float).tiny, 0.0, *bin_edges.get(i, [])])
            for i in range(len(features))
        ]
    )


def _build_binned_shards(
    rows: DataFrame,
    key: str,
    features: Sequence[str],
    binning: Binning,
    base_margin: float,
    count: int,
) -> Shards:
    """Quantize each feature to one byte before shuffling the rows into shards."""

    def bin_features(batch: Batch) -> Arrays:
        return {"bins": pack_rows(binning.bins(matrix(batch, "values")))}

    columns = [key, "label", "held_out"]
    binned_df = map_batches(
        rows.select(*columns, as_vector(features).alias("values")),
        bin_features,
        columns,
        "bins binary",
    )
    shards = Shards.deal(binned_df, [key], count)
    return replace(
        shards,
        rows=pin(
            shards.rows.select(*_PASSTHROUGH_COLUMNS, lit(base_margin).alias("margin"))
        ),
    )


def _update_margins(shards: Shards, completed_trees: Sequence[Nodes]) -> Shards:
    trees = BinnedNodes(*join_trees(completed_trees))

    def add_margins(batch: Batch) -> Arrays:
        return {
            "margin": column_to_numpy(batch, "margin")
            + trees.margins(unpack_rows(batch, "bins", np.uint8))
        }

    return replace(
        shards,
        rows=map_batches(
            shards.rows,
            add_margins,
            _PASSTHROUGH_COLUMNS,
            "margin double",
            _ROWS_PER_BATCH,
        ),
    )


def _grow_trees(queue: _TreeQueue, binned_shards: Shards) -> None:
    """Run training passes until the stopping criterion is met. Passes read cached bins and margins, with no writes.

    Margins derive from the checkpointed bins and the completed trees, so a lost cache block is recomputed in one step.
    """
    n_cached_trees = 0
    while not queue.has_stopped:
        shards = (
            _update_margins(binned_shards, queue.completed[:n_cached_trees])
            if n_cached_trees
            else binned_shards
        )
        with cached(shards.rows):
            while (
                not queue.has_stopped
                and len(queue.completed) <= n_cached_trees + _TREES_PER_RENEWAL
            ):
                queue.advance(shards, n_cached_trees)
        n_cached_trees += _TREES_PER_RENEWAL


def fit_boosted(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    label: str,
    held_out: Column,
    settings: Boosting = Boosting(),
) -> BoostingResult:
    """Fit boosted trees with log loss, stopping early after `patience` rounds without improvement on `held_out` rows.

    Null and non-finite feature values are treated as missing, and each split learns a default direction for them.
    """
    if min(settings.max_rounds, settings.patience) < 1:
        raise ValueError(
            "Boosting needs at least one tree and a patience of at least one."
        )
    labeled_df = df.withColumns({"label": col(label), "held_out": held_out})
    is_train = ~col("held_out")
    positives = F.sum(when(is_train, col("label")))
    n, n_train, n_positive = labeled_df.agg(
        F.count("*"), count_if(is_train), positives
    ).first()
    if not n_train:
        constant_forest = Forest(
            GrowingTree(settings).nodes._replace(threshold=np.zeros(1)), features, True
        )
        return BoostingResult(constant_forest, [], constant_forest)
    base_margin = math.log((n_positive + 0.5) / (n_train - n_positive + 0.5))
    binning = _fit_binning(labeled_df.filter(is_train), features, settings.bins)
    shards = _build_binned_shards(
        labeled_df,
        key,
        features,
        binning,
        base_margin,
        compute_shard_count(n, settings.rows_per_shard),
    )
    queue = _TreeQueue(binning, settings, n - n_train)
    _grow_trees(queue, shards)

    def build_forest(n_rounds: int) -> Forest:
        first, *others = queue.completed[:n_rounds]
        nodes = binning.with_real_thresholds(
            join_trees([first._replace(value=first.value + base_margin), *others])
        )
        return Forest(nodes, features, infinite_is_missing=True)

    return BoostingResult(
        build_forest(queue.best_round), queue.losses, build_forest(len(queue.losses))
    )
