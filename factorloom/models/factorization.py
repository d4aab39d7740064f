"""Second-order factorization machine for a small number of dense columns (Rendle, 2010)."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from factorloom.functions.numeric import margin_log_loss, sigmoid
from factorloom.models.descent import LossContext, Loss, binary_loss
from factorloom.plans.batches import Arrays, Batch, matrix, scatter_add_rows
from factorloom.plans.lineage import cached


class SparseRows:
    """A sparse matrix with `width` columns and a fixed entry count per row. Product cost scales with stored entries."""

    # Makes NumPy delegate `array @ self` to `__rmatmul__`.
    __array_ufunc__ = None

    def __init__(self, columns: np.ndarray, values: np.ndarray, width: int):
        self.columns = columns
        self.values = values
        self.width = width

    def __pow__(self, exponent: int) -> SparseRows:
        return SparseRows(self.columns, self.values**exponent, self.width)

    def __matmul__(self, right: np.ndarray) -> np.ndarray:
        return np.einsum("re,re...->r...", self.values, right[self.columns])

    def __rmatmul__(self, left: np.ndarray) -> np.ndarray:
        terms = np.einsum("re,...r->re...", self.values, left).reshape(
            self.values.size, -1
        )
        return scatter_add_rows(self.columns.ravel(), terms, self.width).T.reshape(
            *left.shape[:-1], self.width
        )


def pair_term(
    design_matrix: np.ndarray | SparseRows, vectors: np.ndarray, pooled: bool = False
) -> tuple[np.ndarray, Callable[[np.ndarray], np.ndarray]]:
    """Return each row's pairwise interaction term and a function for its gradient with respect to `vectors`.

    The term is half the difference between the squared sum and the sum of squares, which avoids materializing the
    pairs. `pooled` sums over all factors before squaring, so different factors also interact.
    """
    sums, squares = design_matrix @ vectors, design_matrix**2
    if pooled:
        sums = sums.sum(axis=1, keepdims=True)
    interactions = (
        (sums * sums).sum(axis=1) - squares @ (vectors * vectors).sum(axis=1)
    ) / 2
    return (
        interactions,
        lambda grad_output: ((grad_output * sums.T) @ design_matrix).T
        - (grad_output @ squares)[:, None] * vectors,
    )


class FactorizationMachine:
    """Binary classifier that predicts `label` from the array column `inputs`, with weights `w0`, `w` and `v`."""

    def __init__(self, inputs: int, factors: int = 3):
        self.inputs, self.factors = inputs, factors

    def initial(self, rng: np.random.Generator) -> Arrays:
        vectors = rng.normal(size=(self.inputs, self.factors))
        return {"w0": np.zeros((1, 1)), "w": np.zeros((self.inputs, 1)), "v": vectors}

    def loss(self, weights: Arrays, batch: Batch, context: LossContext) -> Loss:
        x = matrix(batch, "inputs", weights["w"].dtype)
        interactions, compute_pair_gradient = pair_term(x, weights["v"])

        def backward(grad_output: np.ndarray, gradients: Arrays) -> None:
            gradients.update(
                w0=grad_output.sum().reshape(1, 1),
                w=(grad_output @ x)[:, None],
                v=compute_pair_gradient(grad_output),
            )

        return binary_loss(
            batch, weights["w0"][0] + x @ weights["w"][:, 0] + interactions, backward
        )


def _build_polynomial_sql(inputs: Sequence[str]) -> tuple[list[str], list[str]]:
    """Return SQL for a small set of inputs and their pairwise products (i < j). The log-odds are linear in these."""
    linear_exprs = [f"`{name}`" for name in inputs]
    return linear_exprs, [
        f"{left} * {right}" for left, right in combinations(linear_exprs, 2)
    ]


def _with_margin_terms(
    df: DataFrame, inputs: Sequence[str], weights: Arrays
) -> DataFrame:
    def build_weighted_sum(exprs: Sequence[str], coefficients: np.ndarray) -> str:
        terms = (
            f"{weight!r}D * {expr}"
            for weight, expr in zip(coefficients.tolist(), exprs)
        )
        return " + ".join(terms) or "0D"

    linear_exprs, pair_exprs = _build_polynomial_sql(inputs)
    pair_weights = (weights["v"] @ weights["v"].T)[np.triu_indices(len(inputs), 1)]
    terms = (
        f"{build_weighted_sum(linear_exprs, weights['w'][:, 0])} AS linear_term",
        f"{build_weighted_sum(pair_exprs, pair_weights)} AS pair_term",
    )
    margin = f"{weights['w0'].item()!r}D + linear_term + pair_term AS margin"
    return df.selectExpr("*", *terms).selectExpr("*", margin)


def score_dense(df: DataFrame, inputs: Sequence[str], weights: Arrays) -> DataFrame:
    """Add `linear_term`, `pair_term` and `probability` columns, computed entirely in generated JVM code."""
    return (
        _with_margin_terms(df, inputs, weights)
        .withColumn("probability", sigmoid(col("margin")))
        .drop("margin")
    )


def iter_gradient_steps(
    df: DataFrame,
    inputs: Sequence[str],
    weights: Arrays,
    learning_rate: float,
    n_steps: int,
) -> Iterator[tuple[Arrays, float]]:
    """Run full-batch gradient descent, yielding the weights and mean log loss initially and after each step.

    Each step is a single aggregation: the mean of the error times each input and each pairwise product.
    """
    label, margin = col("label"), col("margin")
    error = sigmoid(margin) - label
    linear_exprs, pair_exprs = _build_polynomial_sql(inputs)
    agg_exprs = [avg(margin_log_loss(label, margin))]
    agg_exprs += [
        F.expr(f"avg(error * {term})") for term in ["1", *linear_exprs, *pair_exprs]
    ]
    with cached(df.select("label", *inputs)) as train_df:
        for _ in range(n_steps + 1):
            loss, bias_grad, *term_grads = (
                _with_margin_terms(train_df, inputs, weights)
                .withColumn("error", error)
                .agg(*agg_exprs)
                .first()
            )
            if loss is None:
                return
            yield weights, loss
            pair_grad = np.zeros((len(inputs), len(inputs)))
            linear_grad, pair_grad[np.triu_indices(len(inputs), 1)] = np.split(
                np.array(term_grads), [len(inputs)]
            )
            gradients = {
                "w0": bias_grad,
                "w": linear_grad[:, None],
                "v": (pair_grad + pair_grad.T) @ weights["v"],
            }
            weights = {
                name: weights[name] - learning_rate * gradient
                for name, gradient in gradients.items()
            }
