"""Plain, deep and attentional factorization machines for rows with one feature per field.

Examples consist of the `feature_nos` and `feature_values` from `FieldEncoder.to_rows`. Every embedding
table row starts with its feature's linear weight.
"""

from __future__ import annotations

import numpy as np

from factorloom.functions.numeric import TIE_DECIMALS
from factorloom.models.descent import RowGradient, aggregate_row_gradient
from factorloom.models.embeddings import TABLE, TableLearner
from factorloom.models.factorization import SparseRows, pair_term
from factorloom.models.layers import (
    Dense,
    Dropout,
    Relu,
    Sequential,
    build_mlp,
    sigmoid,
    softmax,
)
from factorloom.plans.batches import Arrays, Batch, matrix, scatter_add_rows

# Dense multiplication is faster than sparse for matrices with at most this many cells per stored entry.
_DENSE_CELLS_PER_ENTRY = 64


class _DesignMatrix:
    """Design matrix `x` restricted to the features present in a batch. Its size is linear in the batch size."""

    def __init__(self, table: np.ndarray, batch: Batch):
        slots = matrix(batch, "slots", np.intp)
        self.used, col_indices = np.unique(slots, return_inverse=True)
        col_indices = col_indices.reshape(slots.shape)
        self.rows = table[self.used]
        values = matrix(batch, "feature_values", table.dtype)
        if len(self.used) > _DENSE_CELLS_PER_ENTRY * slots.shape[1]:
            self.x = SparseRows(col_indices, values, len(self.used))
        else:
            self.x = np.zeros((len(slots), len(self.used)), table.dtype)
            np.put_along_axis(self.x, col_indices, values, axis=1)
        self.fields = np.zeros(len(self.used), np.intp)
        self.fields[col_indices] = np.arange(slots.shape[1])


class PlainMachine(TableLearner):
    """Factorization machine with a bias `w0`, linear weights and one latent vector per feature."""

    def __init__(self, factors: int = 3):
        self.width = 1 + factors

    def initial(self, rng):
        return {"w0": np.zeros((1, 1))}

    def initial_spread(self):
        return np.r_[0.0, np.full(self.width - 1, 0.1)]

    def margins(self, weights, batch, rng=None):
        design = _DesignMatrix(weights[TABLE], batch)
        interactions, interaction_backward = pair_term(design.x, design.rows[:, 1:])

        def backward(d_margins, gradients):
            gradients["w0"] = d_margins.sum().reshape(1, 1)
            gradients[TABLE] = RowGradient(
                design.used,
                np.column_stack(
                    [d_margins @ design.x, interaction_backward(d_margins)]
                ),
            )

        return weights["w0"][0] + design.x @ design.rows[:, 0] + interactions, backward


class DeepMachine(TableLearner):
    """DeepMachine (Guo et al., 2017): one output unit combines linear and interaction terms with a ReLU tower.

    The tower takes the scaled factors as input. After the linear weight, each embedding row holds the
    feature's block of the tower's first layer, so only the blocks of active features are multiplied.
    Factors are stored per field (`v`) or, with `by_feature`, per feature at the end of each embedding row.
    See `pair_term` for `pooled`.
    """

    def __init__(
        self,
        fields: int,
        factors: int = 15,
        hidden_sizes: tuple[int, ...] = (64, 16, 2),
        pooled: bool = True,
        by_feature: bool = False,
        dropout: float = 0.0,
    ):
        self.fields = fields
        self.factors = factors
        self.hidden = hidden_sizes
        self.pooled, self.by_feature = pooled, by_feature
        self.block_end = 1 + factors * hidden_sizes[0]
        self.width = self.block_end + factors * by_feature
        activation = Sequential(Relu(), Dropout(dropout)) if dropout else Relu()
        self.tower = Sequential(
            activation, build_mlp(hidden_sizes, activation, first=2), Relu()
        )
        self.head = Dense(f"l{len(hidden_sizes) + 1}", 2 + hidden_sizes[-1], 1)

    def initial(self, rng):
        weights = (
            {"l1_b": np.zeros((1, self.hidden[0]))}
            | self.tower.initial(rng)
            | self.head.initial(rng)
        )
        # Initialize so that both FM terms contribute from the first step and the narrow last layer's ReLUs are active.
        weights[self.head.name][:2] = 1.0
        weights[f"l{len(self.hidden)}_b"] += 0.5
        return (
            weights
            if self.by_feature
            else weights | {"v": rng.uniform(-0.1, 0.1, (self.fields, self.factors))}
        )

    def initial_spread(self):
        return np.r_[0.0, np.full(self.width - 1, 0.1)]

    def _vectors(self, weights: Arrays, design: _DesignMatrix) -> np.ndarray:
        return (
            design.rows[:, self.block_end :]
            if self.by_feature
            else weights["v"][design.fields]
        )

    def terms(self, weights: Arrays, batch: Batch) -> Arrays:
        """Return the FM component's linear term and its pooled and per-factor interaction terms."""
        design = _DesignMatrix(weights[TABLE], batch)
        vectors = self._vectors(weights, design)
        return {
            "linear_term": design.x @ design.rows[:, 0],
            "pooled_term": pair_term(design.x, vectors, pooled=True)[0],
            "per_factor_term": pair_term(design.x, vectors)[0],
        }

    def margins(self, weights, batch, rng=None):
        design = _DesignMatrix(weights[TABLE], batch)
        vectors = self._vectors(weights, design)
        blocks = design.rows[:, 1 : self.block_end].reshape(
            len(vectors), self.factors, -1
        )
        interactions, interaction_backward = pair_term(design.x, vectors, self.pooled)
        first_output = design.x @ (vectors[:, None] @ blocks)[:, 0] + weights["l1_b"]
        tower_output, tower_backward = self.tower(weights, first_output, rng)
        logits, head_backward = self.head(
            weights,
            np.column_stack([design.x @ design.rows[:, 0], interactions, tower_output]),
        )

        def backward(d_margins, gradients):
            d_terms = head_backward(d_margins[:, None], gradients)
            d_first = tower_backward(d_terms[:, 2:], gradients)
            gradients["l1_b"] = d_first.sum(axis=0, keepdims=True)
            d_projected = (d_first.T @ design.x).T
            d_vectors = (
                interaction_backward(d_terms[:, 1])
                + (blocks @ d_projected[:, :, None])[:, :, 0]
            )
            d_rows = [
                d_terms[:, 0] @ design.x,
                (vectors[:, :, None] * d_projected[:, None]).reshape(len(vectors), -1),
            ]
            if self.by_feature:
                d_rows.append(d_vectors)
            else:
                gradients["v"] = scatter_add_rows(design.fields, d_vectors, self.fields)
            gradients[TABLE] = RowGradient(design.used, np.column_stack(d_rows))

        return logits[:, 0], backward


class _FieldPairs:
    """A batch's scaled field vectors and their elementwise products for all field pairs i < j."""

    def __init__(self, weights: Arrays, batch: Batch):
        self.slots = matrix(batch, "slots", np.intp)
        self.values = matrix(batch, "feature_values", weights[TABLE].dtype)[:, :, None]
        scaled = weights[TABLE][self.slots] * self.values
        self.linear = weights["w0"][0] + scaled[:, :, 0].sum(axis=1)
        self.vectors = scaled[:, :, 1:]
        self.left, self.right = np.triu_indices(self.slots.shape[1], 1)
        self.lefts = self.vectors.take(self.left, axis=1)
        self.rights = self.vectors.take(self.right, axis=1)
        self.products = self.lefts * self.rights

    def gradient(self, d_linear: np.ndarray, d_products: np.ndarray) -> RowGradient:
        field_one_hot = np.eye(self.slots.shape[1], dtype=d_products.dtype)
        d_vectors = field_one_hot[:, self.left] @ (d_products * self.rights)
        d_vectors += field_one_hot[:, self.right] @ (d_products * self.lefts)
        d_scaled = np.concatenate(
            [np.broadcast_to(d_linear[:, None, None], self.values.shape), d_vectors],
            axis=2,
        )
        return aggregate_row_gradient(
            self.slots.ravel(), (d_scaled * self.values).reshape(self.slots.size, -1)
        )


class AttentionMachine(TableLearner):
    """Attentional factorization machine (Xiao et al., 2017).

    Field pairs are weighted by a softmax over `h . ReLU(att(product))` and projected by `p`. The loss adds
    `penalty` times the sum of squared linear weights. If `attend` is False, every pair has weight 1.
    """

    def __init__(
        self,
        factors: int = 10,
        units: int = 64,
        penalty: float = 0.01,
        attend: bool = True,
    ):
        self.factors = factors
        self.units = units
        self.attend = attend
        self.width = 1 + factors
        self.penalties = np.r_[penalty, np.zeros(factors)]
        self.scorer = Dense("att", factors, units)

    def initial(self, rng):
        if not self.attend:
            return {"w0": np.zeros((1, 1)), "p": rng.normal(0, 0.1, (1, self.factors))}
        # Attention weights sum to 1, so the projection starts large enough for a single pair to matter.
        h = rng.normal(0, 0.1, (1, self.units))
        p = rng.normal(0, 4, (1, self.factors))
        return self.scorer.initial(rng) | {"w0": np.zeros((1, 1)), "h": h, "p": p}

    def initial_spread(self):
        return np.r_[0.0, np.full(self.factors, 0.3)]

    def _attend(self, weights: Arrays, products: np.ndarray):
        """Return the attention weights and their backward function.

        Hidden activations are by far the largest array, so backpropagation uses only their ReLU mask
        instead of materializing their gradient.
        """
        if not self.attend:
            return (
                np.ones(products.shape[:2], products.dtype),
                lambda d_attention, gradients: 0,
            )
        flat_products = products.reshape(-1, self.factors)
        h = weights["h"]
        hidden = self.scorer(weights, flat_products)[0]
        attention = softmax(
            (np.maximum(hidden, 0, out=hidden) @ h[0]).reshape(products.shape[:2])
        )

        def backward(d_attention, gradients):
            centred = d_attention - (attention * d_attention).sum(axis=1, keepdims=True)
            d_logits = (attention * centred).reshape(-1, 1)
            relu_mask = (hidden > 0).astype(hidden.dtype)
            gradients["h"] = d_logits.T @ hidden
            gradients["att"] = (flat_products * d_logits).T @ relu_mask * h
            gradients["att_b"] = d_logits.T @ relu_mask * h
            return (d_logits * (relu_mask @ (weights["att"] * h).T)).reshape(
                products.shape
            )

        return attention, backward

    def attention(self, weights: Arrays, batch: Batch) -> Arrays:
        return {
            "attention": self._attend(weights, _FieldPairs(weights, batch).products)[0]
        }

    def strongest_pairs(self, weights: Arrays, batch: Batch, k: int) -> Arrays:
        """Return `pair_no`, `attention` and `contribution` for each row's top `k` field pairs by absolute effect on log-odds."""
        products = _FieldPairs(weights, batch).products
        attention = self._attend(weights, products)[0]
        contributions = attention * (products @ weights["p"][0])
        top_pairs = np.argsort(
            -np.abs(contributions).round(TIE_DECIMALS), axis=1, kind="stable"
        )[:, :k]
        top_indices = np.arange(len(top_pairs))[:, None], top_pairs
        return {
            "pair_no": top_pairs,
            "attention": attention[top_indices],
            "contribution": contributions[top_indices],
        }

    def with_and_without_attention(self, weights: Arrays, batch: Batch) -> Arrays:
        """Return `probability` using the learned attention, and `unit_probability` with every attention weight set to 1."""
        pairs = _FieldPairs(weights, batch)
        projected = pairs.products @ weights["p"][0]
        attention = self._attend(weights, pairs.products)[0]
        return {
            "probability": sigmoid(pairs.linear + (attention * projected).sum(axis=1)),
            "unit_probability": sigmoid(pairs.linear + projected.sum(axis=1)),
        }

    def margins(self, weights, batch, rng=None):
        pairs = _FieldPairs(weights, batch)
        attention, attention_backward = self._attend(weights, pairs.products)
        projected = pairs.products @ weights["p"][0]

        def backward(d_margins, gradients):
            d_projected = d_margins[:, None] * attention
            gradients["w0"] = d_margins.sum().reshape(1, 1)
            gradients["p"] = d_projected.reshape(1, -1) @ pairs.products.reshape(
                -1, self.factors
            )
            d_products = d_projected[:, :, None] * weights["p"]
            d_products += attention_backward(d_margins[:, None] * projected, gradients)
            gradients[TABLE] = pairs.gradient(d_margins, d_products)

        return pairs.linear + (attention * projected).sum(axis=1), backward
