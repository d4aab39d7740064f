"""Exact inference in tree-structured graphical models by sum-product, for many trees at once."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def _softmax_and_logsumexp(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the softmax and log-sum-exp of log-potentials along the last axis."""
    max_score = scores.max(axis=-1, keepdims=True)
    weights = np.exp(scores - max_score)
    total = weights.sum(axis=-1, keepdims=True)
    return weights / total, (max_score + np.log(total))[..., 0]


def sum_product(
    parents: np.ndarray,
    levels: Sequence[np.ndarray],
    unary: np.ndarray,
    pairwise: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the node marginals and the joint marginals of each parent-child pair.

    `levels` lists the nodes at each depth. `unary[node, state]` and `pairwise[node, parent_state, state]` are
    log-potentials. Messages pass upward, marginalizing out each subtree, and then downward from the roots.
    """
    beliefs = unary.copy()
    edge_probs = np.zeros_like(pairwise)
    for level in levels[:0:-1]:
        edge_probs[level], messages = _softmax_and_logsumexp(
            pairwise[level] + beliefs[level, None, :]
        )
        np.add.at(beliefs, parents[level], messages)
    marginals = np.empty_like(unary)
    marginals[levels[0]] = _softmax_and_logsumexp(beliefs[levels[0]])[0]
    for level in levels[1:]:
        edge_probs[level] *= marginals[parents[level], :, None]
        marginals[level] = edge_probs[level].sum(axis=1)
    return marginals, edge_probs
