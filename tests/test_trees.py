"""Test Shapley values against a brute-force reference and check the invariants of each boosting round."""

from itertools import combinations
from math import comb

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from factorloom.jobs.satisfaction_sql import DECISIONS_FOR_ALL
from factorloom.models.boosting import Boosting, fit_boosted
from factorloom.models.tree_growth import Binning, _find_best_split
from factorloom.operators import explanations
from factorloom.plans.batches import to_table
from tests.compare import collect_by_key, close, pairwise_auc, sigmoid

FEATURES = ["a", "b", "c", "sparse", "constant"]
SETTINGS = Boosting(
    max_rounds=25, patience=25, rate=0.2, max_leaves=9, min_leaf_rows=10
)
RNG = np.random.default_rng(0)
X = np.column_stack(
    [RNG.normal(size=(900, 3)).round(1), RNG.random(900) < 0.1, np.full(900, 7.0)]
)
X[RNG.random(900) < 0.2, 2] = np.nan
X[5, 0] = np.inf
LABELS = np.int32(
    RNG.random(900)
    < sigmoid(2 * (X[:, 0] > 0) * X[:, 1] + 3 * np.isnan(X[:, 2]) + 2 * X[:, 3] - 1)
)
HELD_OUT_MASK = np.arange(900) >= 700


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(
        to_table({"id": np.arange(900), "y": LABELS, **dict(zip(FEATURES, X.T))})
    )


@pytest.fixture(scope="module")
def boosted(rows):
    return fit_boosted(rows, "id", FEATURES, "y", col("id") >= 700, SETTINGS)


def _coalition_value(nodes, node: int, row: np.ndarray, coalition: tuple) -> float:
    children = (nodes.left[node], nodes.right[node])
    feature = nodes.feature[node]
    if children[0] == node:
        return nodes.value[node]
    if feature in coalition:
        goes_left = (
            row[feature] <= nodes.threshold[node]
            if np.isfinite(row[feature])
            else nodes.missing_left[node]
        )
        return _coalition_value(nodes, children[0 if goes_left else 1], row, coalition)
    return (
        sum(
            nodes.cover[child] * _coalition_value(nodes, child, row, coalition)
            for child in children
        )
        / nodes.cover[node]
    )


def _brute_force_shapley(nodes, row: np.ndarray) -> tuple[float, list[float]]:
    n = len(row)
    coalitions = [
        frozenset(subset)
        for size in range(n + 1)
        for subset in combinations(range(n), size)
    ]
    values = {
        subset: sum(_coalition_value(nodes, root, row, subset) for root in nodes.roots)
        for subset in coalitions
    }
    return values[frozenset()], [
        sum(
            (values[subset | {i}] - values[subset]) / (n * comb(n - 1, len(subset)))
            for subset in coalitions
            if i not in subset
        )
        for i in range(n)
    ]


def test_leaf_values_are_newton_steps_from_previous_margins(boosted):
    nodes = boosted.forest.nodes
    leaves = nodes.leaves(np.where(np.isinf(X), np.nan, X))
    margins = nodes.value[leaves].cumsum(axis=1)
    train_mask = ~HELD_OUT_MASK
    for tree in range(1, len(nodes.roots)):
        probs = sigmoid(margins[:, tree - 1])
        assert len(set(leaves[:, tree])) <= SETTINGS.max_leaves
        for leaf in set(leaves[:, tree]):
            leaf_mask = train_mask & (leaves[:, tree] == leaf)
            step = (LABELS - probs)[leaf_mask].sum() / (
                (probs * (1 - probs))[leaf_mask].sum() + SETTINGS.l2
            )
            assert close(nodes.value[leaf], SETTINGS.rate * step)
            assert nodes.cover[leaf] == leaf_mask.sum() >= SETTINGS.min_leaf_rows
    losses = np.logaddexp(0, margins * (1 - 2 * LABELS[:, None]))[HELD_OUT_MASK].mean(
        axis=0
    )
    assert (
        close(boosted.valid_losses[: len(losses)], losses)
        and np.argmin(boosted.valid_losses) == len(losses) - 1
    )
    assert pairwise_auc(LABELS[HELD_OUT_MASK], margins[HELD_OUT_MASK, -1]) > 0.8


def test_boosting_stops_early_after_patience_rounds(rows):
    forest, losses, _ = fit_boosted(
        rows, "id", FEATURES, "y", col("id") >= 700, Boosting(patience=3, rate=1.0)
    )
    assert len(losses) == len(forest.nodes.roots) + 3


def test_best_split_finds_rare_feature_in_large_leaf():
    binning = Binning([np.array([-1e-300, 0.0])])
    histogram = np.zeros((3, binning.n_cells))
    histogram[:, -1] = -4400, 528, 5000
    split = _find_best_split(
        histogram, np.array([0, 1.056e9, 1e10]), binning, Boosting()
    )
    assert split.gain > 36_000 and [side[2] for side in split.sides] == [
        1e10 - 5000,
        5000,
    ]


def test_boosting_keeps_all_rounds_without_validation_set(rows):
    forest, *_ = fit_boosted(
        rows, "id", ["constant"], "y", lit(False), Boosting(max_rounds=2)
    )
    [row] = explanations.explain_wide(forest, rows.limit(1), ["id"]).collect()
    assert (
        len(forest.nodes.roots) == 2
        and row.contributions == [0]
        and close(row.margin, row.base_value)
    )


@pytest.mark.parametrize("explained_rows", [7, 900])
def test_shapley_values_match_brute_force_reference(rows, boosted, explained_rows):
    subset_df = rows.filter(col("id") < explained_rows)
    shap_by_id = collect_by_key(
        explanations.explain_wide(boosted.forest, subset_df, ["id"]), "id"
    )
    for key in range(7):
        base, contributions = _brute_force_shapley(boosted.forest.nodes, X[key])
        assert close(shap_by_id[key]["contributions"], contributions) and close(
            shap_by_id[key]["base_value"], base
        )
        assert close(shap_by_id[key]["margin"], base + sum(contributions))
