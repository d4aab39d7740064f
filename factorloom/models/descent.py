"""Per-shard training: one epoch of minibatch Adam and the metrics it reports."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa

from factorloom.models.layers import sigmoid, softplus
from factorloom.models.products import aligned_zeros
from factorloom.operators.metrics import ROC_BUCKETS
from factorloom.plans.batches import (
    Arrays,
    Batch,
    add_into,
    column_to_numpy,
    iter_batch_slices,
    sum_by_row,
)
from factorloom.plans.shards import compute_shard_count

_ADAM_BETA1 = 0.9
_ADAM_BETA2 = 0.99
_EPSILON = 5e-7
# Added to gradients so the accumulators of inactive weights do not decay into subnormal floats, which are very slow.
_NEGLIGIBLE_MAGNITUDE = 1e-15
# Minimum batches per shard. Averaging shards after only one or two steps each would waste most of an epoch.
_MIN_BATCHES = 20
# An update makes about a dozen passes over its arrays, so process weights in chunks that fit in the CPU cache.
_UPDATE_CHUNK_SIZE = 2**15
_MAX_STALLS = 3
_STALL_RATE_DECAY = 0.4


class Schedule(NamedTuple):
    """Training settings, with a learning rate that decays linearly from `rate` to `rate * final_rate_share`.

    If `tolerance` is set, an epoch counts as a stall when its relative improvement on the best training loss is
    below that threshold. Each stall reduces the learning rate, and the third triggers early stopping. Validation
    data is not used for this decision.
    """

    epochs: int
    batch_size: int
    rate: float
    final_rate_share: float = 0.2
    rows_per_shard: int = 100_000
    tolerance: float | None = None
    seed: int = 0

    def after(self, losses: Sequence[float]) -> Schedule | None:
        """Return the next epoch's schedule given the training losses so far, or None if they have plateaued."""
        if not self.tolerance:
            return self
        best_losses = accumulate(losses, min)
        stalls = sum(
            loss >= best - self.tolerance * abs(best)
            for loss, best in zip(losses[1:], best_losses)
        )
        return (
            self._replace(rate=self.rate * _STALL_RATE_DECAY**stalls)
            if stalls < _MAX_STALLS
            else None
        )

    def shards(self, n_rows: int) -> int:
        return compute_shard_count(
            n_rows, self.rows_per_shard, fewest_rows=_MIN_BATCHES * self.batch_size
        )

    def rate_in(self, epoch: int) -> float:
        return self.rate * (
            1 - (1 - self.final_rate_share) * epoch / max(self.epochs - 1, 1)
        )

    def rng(self, *seed_keys: int) -> np.random.Generator:
        """Return a generator seeded by keys such as epoch and shard, so task retries are deterministic."""
        return np.random.default_rng([self.seed, *seed_keys])


class LossContext(NamedTuple):
    """Additional loss inputs: a random generator and the start-of-epoch weights common to all shards."""

    rng: np.random.Generator
    frozen: Arrays
    training: bool

    @property
    def dropout(self) -> np.random.Generator | None:
        return self.rng if self.training else None


class Loss(NamedTuple):
    """Metrics summed over a batch's rows, and a function that computes the gradients of its mean `loss`."""

    measures: Arrays
    gradients: Callable[[], dict]


class RowGradient(NamedTuple):
    """A sparse gradient for a subset of distinct matrix rows."""

    rows: np.ndarray | slice
    values: np.ndarray


class Learner(Protocol):
    """Interface for a trainable model: named weight matrices and a loss over a batch of rows.

    To share computation across batches, a learner may also implement `losses(weights, rows, batch_size, context)`,
    which yields the loss of each batch in order.
    """

    def initial(self, rng: np.random.Generator) -> Arrays: ...

    def loss(self, weights: Arrays, batch: Batch, context: LossContext) -> Loss: ...


def aggregate_row_gradient(row_indices: np.ndarray, values: np.ndarray) -> RowGradient:
    return RowGradient(*sum_by_row(row_indices, values))


def collect_gradients(
    backward: Callable[[np.ndarray, dict], object], grad_output: np.ndarray
) -> dict:
    """Run a backward pass and collect the weight gradients that it records."""
    gradients: dict = {}
    backward(grad_output, gradients)
    return gradients


def compute_binary_metrics(labels: np.ndarray, margins: np.ndarray) -> Arrays:
    """Return the total log loss, the number of correct predictions and per-class counts for each ROC bucket."""
    buckets = np.clip(
        np.ceil(sigmoid(margins) * ROC_BUCKETS) - 1, 0, ROC_BUCKETS - 1
    ).astype(np.intp)
    return {
        "loss": softplus(np.where(labels == 1, -margins, margins)).sum(),
        "accuracy": ((margins > 0) == labels).sum(),
        "roc": np.bincount(labels * ROC_BUCKETS + buckets, minlength=2 * ROC_BUCKETS),
    }


def binary_loss(
    batch: Batch, margins: np.ndarray, backward: Callable[[np.ndarray, dict], object]
) -> Loss:
    """Compute the log loss of log-odds against `label`. `backward` propagates the margin gradient to the weights."""
    labels = column_to_numpy(batch, "label")
    grad_output = (sigmoid(margins) - labels).astype(margins.dtype) / len(labels)
    return Loss(
        compute_binary_metrics(labels, margins),
        lambda: collect_gradients(backward, grad_output),
    )


def summarize_metrics(metrics: Arrays, n_rows: float = 1.0) -> dict[str, float | None]:
    """Average the metrics over rows and compute AUC from the ROC bucket counts."""
    summary = {
        name: float(value / n_rows) for name, value in metrics.items() if name != "roc"
    }
    if "roc" in metrics:
        negative, positive = metrics["roc"].astype(np.float64).reshape(2, -1)
        n_pairs = positive.sum() * negative.sum()
        summary["auc"] = (
            float(positive @ (negative.cumsum() - negative / 2) / n_pairs)
            if n_pairs
            else None
        )
    return summary


class _Adam:
    """Adam optimizer that tracks exponentially decayed sums of gradients and squared gradients.

    Updates weights in place and overwrites the input gradients. Weights whose squared-gradient sums are restored
    from earlier epochs through `initial_squares` need no bias correction.
    """

    def __init__(self, weights: Arrays, rate: float, initial_squares: Arrays):
        self.weights = weights
        self.rate = rate
        self.carried = initial_squares
        self.sums = {
            name: aligned_zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }
        for name, squares in initial_squares.items():
            self.sums[name][1] = squares
        self.gradient_count = self.square_count = 0.0

    def apply(self, gradients: dict) -> None:
        self.gradient_count = _ADAM_BETA1 * self.gradient_count + 1
        self.square_count = _ADAM_BETA2 * self.square_count + 1
        corrected_rate = self.rate * self.square_count**0.5 / self.gradient_count
        for name, gradient in gradients.items():
            weights = self.weights[name]
            moments = self.sums[name]
            rate = self.rate if name in self.carried else corrected_rate
            if isinstance(gradient, RowGradient):
                row_moments = moments[:, gradient.rows]
                weights[gradient.rows] -= self._change(
                    row_moments, gradient.values, rate
                )
                moments[:, gradient.rows] = row_moments
                continue
            rows_per_chunk = (
                _UPDATE_CHUNK_SIZE * len(gradient) // max(gradient.size, 1) + 1
            )
            for start in range(0, len(gradient), rows_per_chunk):
                rows = slice(start, start + rows_per_chunk)
                weights[rows] -= self._change(moments[:, rows], gradient[rows], rate)

    @staticmethod
    def _change(moments: np.ndarray, buffer: np.ndarray, rate: float) -> np.ndarray:
        """Update both moments from the gradient in `buffer`, then overwrite it with the step to subtract."""
        gradient_sum, square_sum = moments[0], moments[1]
        buffer += _NEGLIGIBLE_MAGNITUDE
        gradient_sum *= _ADAM_BETA1
        gradient_sum += buffer
        square_sum *= _ADAM_BETA2
        square_sum += np.square(buffer, out=buffer)
        np.sqrt(square_sum, out=buffer)
        buffer += _EPSILON
        np.divide(gradient_sum, buffer, out=buffer)
        buffer *= rate
        return buffer


def _accumulate_metrics(totals: Arrays, metrics: Arrays) -> None:
    add_into(
        totals, {name: np.asarray(value, np.float64) for name, value in metrics.items()}
    )


def _iter_batch_losses(
    learner: Learner,
    weights: Arrays,
    rows: pa.Table,
    batch_size: int,
    context: LossContext,
) -> Iterator[Loss]:
    """Lazily compute the loss of each batch, so each one uses the latest weights."""
    if hasattr(learner, "losses"):
        return learner.losses(weights, rows, batch_size, context)
    return (
        learner.loss(weights, batch, context)
        for batch in iter_batch_slices(rows, batch_size)
    )


def descend(
    learner: Learner,
    weights: Arrays,
    rows: pa.Table,
    schedule: Schedule,
    epoch: int,
    shard: int,
    frozen: Arrays | None = None,
    squares: Arrays | None = None,
) -> Arrays:
    """Train one shuffled epoch, updating `weights` and any `squares` in place, and return the summed metrics."""
    context = LossContext(schedule.rng(epoch, shard), frozen or weights, training=True)
    optimizer = _Adam(weights, schedule.rate_in(epoch), squares or {})
    totals = {}
    shuffled = rows.take(context.rng.permutation(rows.num_rows))
    for loss in _iter_batch_losses(
        learner, weights, shuffled, schedule.batch_size, context
    ):
        optimizer.apply(loss.gradients())
        _accumulate_metrics(totals, loss.measures)
    for name, values in optimizer.carried.items():
        values[:] = optimizer.sums[name][1]
    return totals


def evaluate_learner(
    learner: Learner, weights: Arrays, rows: pa.Table, schedule: Schedule, shard: int
) -> Arrays:
    """Return the metrics summed over `rows` without updating the weights."""
    context = LossContext(schedule.rng(shard), weights, training=False)
    totals = {}
    for loss in _iter_batch_losses(
        learner, weights, rows, schedule.batch_size, context
    ):
        _accumulate_metrics(totals, loss.measures)
    return totals
