"""Exact SHAP values and summary tables for boosted trees.

The value of a feature subset is the expected margin when splits on those features follow the row and all other
splits take the cover-weighted average of their children (Lundberg et al., 2018).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    covar_pop,
    desc,
    lit,
    posexplode,
    stddev_pop,
    try_divide,
    when,
)

from factorloom.functions.arrays import constant
from factorloom.functions.numeric import TIE_DECIMALS, finite_or_null, nan_to_null
from factorloom.models.trees import Forest, Nodes
from factorloom.operators.ranking import top_k_rows, explode_ranked
from factorloom.operators.statistics import summarize_counts
from factorloom.plans.batches import Arrays
from factorloom.plans.lineage import pin


def _leaf_paths(
    nodes: Nodes, columns: np.ndarray
) -> Iterator[tuple[int, dict[int, tuple[float, np.ndarray]]]]:
    """Yield each leaf with, per path feature, the cover fraction and a mask of rows satisfying all its splits."""
    stack = [(root, {}) for root in nodes.roots]
    is_split = nodes.is_split
    while stack:
        node, path = stack.pop()
        if not is_split[node]:
            yield node, path
            continue
        feature = nodes.feature[node]
        cover_fraction, row_mask = path.get(feature, (1.0, True))
        left_mask = nodes.goes_left(node, columns[feature])
        for child, branch_mask in (
            (nodes.left[node], left_mask),
            (nodes.right[node], ~left_mask),
        ):
            path_entry = (
                cover_fraction * nodes.cover[child] / nodes.cover[node],
                row_mask & branch_mask,
            )
            stack.append((child, path | {feature: path_entry}))


def base_value(nodes: Nodes) -> float:
    """Return the SHAP base value: each tree's cover-weighted mean leaf value, summed over all trees."""
    leaves = np.flatnonzero(~nodes.is_split)
    roots = nodes.roots[np.searchsorted(nodes.roots, leaves, side="right") - 1]
    weights = np.divide(
        nodes.cover[leaves],
        nodes.cover[roots],
        out=np.ones(len(leaves)),
        where=leaves != roots,
    )
    return float(nodes.value[leaves] @ weights)


def compute_shap_values(nodes: Nodes, x: np.ndarray) -> np.ndarray:
    """Compute the SHAP value of every feature for every row.

    A leaf's value function is a product with one factor per path feature: 0 or 1 if the feature is in the
    subset, and its cover fraction otherwise. The Shapley value of this product is a polynomial integral, which
    Gauss-Legendre quadrature evaluates exactly. It depends only on which features' splits a row satisfies, so it
    is computed per pattern and looked up per row.
    """
    contributions = np.zeros((x.shape[1], len(x)))
    quadrature_cache = {}
    for leaf, path in _leaf_paths(nodes, np.ascontiguousarray(x.T)):
        if not (depth := len(path)):
            continue
        cover_fractions, row_masks = (np.array(part) for part in zip(*path.values()))
        if depth not in quadrature_cache:
            points, weights = np.polynomial.legendre.leggauss((depth + 1) // 2)
            quadrature_cache[depth] = (points[:, None, None] + 1) / 2, weights[
                :, None, None
            ] / 2
        if 2**depth < len(x):
            bits = np.arange(depth)[:, None]
            patterns = (np.arange(2**depth) >> bits) & 1
            pattern_indices = (row_masks << bits).sum(axis=0)
        else:
            patterns = row_masks
            pattern_indices = np.arange(len(x))
        points, weights = quadrature_cache[depth]
        deltas = patterns - cover_fractions[:, None]
        factors = cover_fractions[:, None] + points * deltas
        integrals = (weights * factors.prod(axis=1, keepdims=True) / factors).sum(
            axis=0
        )
        for feature, pattern_contributions in zip(
            path, nodes.value[leaf] * deltas * integrals
        ):
            contributions[feature] += pattern_contributions.take(pattern_indices)
    return contributions.T


def explain_wide(forest: Forest, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return each row's `margin`, `base_value` and `contributions` (one per feature, including unused features)."""
    pruned_forest = forest.pruned()
    nodes = pruned_forest.nodes
    n_features = len(forest.features)
    used_indices = [forest.features.index(name) for name in pruned_forest.features]

    def explain_batch(x: np.ndarray) -> Arrays:
        contributions = np.zeros((len(x), n_features))
        contributions[:, used_indices] = compute_shap_values(nodes, x)
        return {"margin": nodes.margins(x), "contributions": contributions}

    shap_df = pruned_forest.map_rows(
        df, explain_batch, keep_cols, "margin double, contributions array<double>"
    )
    return shap_df.select(
        *keep_cols,
        "margin",
        lit(base_value(nodes)).alias("base_value"),
        "contributions",
    )


def _compute_contributions(
    pruned_forest: Forest, df: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    nodes = pruned_forest.nodes
    schema = "contributions array<double>"
    return pruned_forest.map_rows(
        df,
        lambda x: {"contributions": compute_shap_values(nodes, x)},
        keep_cols,
        schema,
    )


def _feature_name(features: Sequence[str]) -> Column:
    return constant(list(features), "array<string>")[col("column_no")].alias("feature")


def _explode_contributions(shap_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    long_df = shap_df.select(
        *keep_cols,
        "values",
        posexplode("contributions").alias("column_no", "contribution"),
    )
    return long_df.withColumn(
        "feature_value", nan_to_null(col("values")[col("column_no")])
    ).drop("values")


def explain_long(forest: Forest, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return one row per input row and used `feature`, with `feature_value`, `contribution` and `base_value`."""
    pruned_forest = forest.pruned()
    long_df = _explode_contributions(
        _compute_contributions(pruned_forest, df, [*keep_cols, "values"]), keep_cols
    )
    base = lit(base_value(pruned_forest.nodes)).alias("base_value")
    return long_df.select(
        *keep_cols,
        _feature_name(pruned_forest.features),
        "feature_value",
        "contribution",
        base,
    )


def explain_paths(forest: Forest, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return each row's SHAP waterfall from base value to margin: `rank`, `feature`, `contribution`, `running_margin`.

    Features are sorted by descending absolute contribution within each row, so no shuffle is needed.
    """
    pruned_forest = forest.pruned()
    nodes = pruned_forest.nodes
    base = base_value(pruned_forest.nodes)

    def explain_batch(x: np.ndarray) -> Arrays:
        contributions = compute_shap_values(nodes, x)
        order = np.argsort(
            -np.abs(contributions).round(TIE_DECIMALS), axis=1, kind="stable"
        )
        sorted_shap = np.take_along_axis(contributions, order, axis=1)
        return {
            "column_no": order,
            "contribution": sorted_shap,
            "running_margin": base + sorted_shap.cumsum(axis=1),
        }

    schema = (
        "column_no array<int>, contribution array<double>, running_margin array<double>"
    )
    steps_df = explode_ranked(
        pruned_forest.map_rows(df, explain_batch, keep_cols, schema), keep_cols
    )
    return steps_df.select(
        *keep_cols,
        "rank",
        _feature_name(pruned_forest.features),
        "contribution",
        "running_margin",
    )


def summarize_dependence(forest: Forest, df: DataFrame, feature: str) -> DataFrame:
    """Return the row count `n` and the mean, min and max contribution per non-null `feature_value` of a feature."""
    pruned_forest = forest.pruned()
    feature_df = df.withColumn("feature_value", col(feature)).dropna(
        subset="feature_value"
    )
    contribution = lit(0.0)
    if feature in pruned_forest.features:
        feature_df = _compute_contributions(
            pruned_forest, feature_df, ["feature_value"]
        )
        contribution = col("contributions")[pruned_forest.features.index(feature)]
    return feature_df.groupBy("feature_value").agg(
        count("*").alias("n"),
        avg(contribution).alias("mean_contribution"),
        F.min(contribution).alias("min_contribution"),
        F.max(contribution).alias("max_contribution"),
    )


def rank_feature_importance(
    shap_df: DataFrame, features: Sequence[str], k: int
) -> DataFrame:
    """Return the top `k` features by mean absolute contribution (`mean_abs`) from `explain_wide` output."""
    long_df = shap_df.select(
        posexplode("contributions").alias("column_no", "contribution")
    )
    importance_df = long_df.groupBy("column_no").agg(
        avg(F.abs("contribution")).alias("mean_abs")
    )
    top_df = top_k_rows(importance_df, [desc("mean_abs"), col("column_no")], k)
    return top_df.select("rank", _feature_name(features), "mean_abs")


def summary(forest: Forest, df: DataFrame, k: int) -> DataFrame:
    """Return the top `k` features by `mean_abs`, with the range and exact median of their contributions.

    `correlation` compares a feature's finite values with their contributions, and is null if either is constant.
    """
    pruned_forest = forest.pruned()
    long_df = _explode_contributions(
        pin(_compute_contributions(pruned_forest, df, ["values"])), []
    )
    value = finite_or_null(col("feature_value"))
    contribution = when(value.isNotNull(), col("contribution"))
    correlation = try_divide(
        covar_pop(value, contribution), stddev_pop(value) * stddev_pop(contribution)
    )
    importance_df = long_df.groupBy("column_no").agg(
        avg(F.abs("contribution")).alias("mean_abs"), correlation.alias("correlation")
    )
    top_df = pin(top_k_rows(importance_df, [desc("mean_abs"), col("column_no")], k))
    top_shap_df = long_df.join(
        broadcast(top_df), "column_no", "left_semi"
    ).withColumnRenamed("contribution", "value")
    return (
        summarize_counts(
            top_shap_df.groupBy("column_no", "value").count(), {"median": 0.5}
        )
        .join(broadcast(top_df), "column_no")
        .select(
            "rank",
            _feature_name(pruned_forest.features),
            "mean_abs",
            "minimum",
            "median",
            "maximum",
            "correlation",
        )
    )
