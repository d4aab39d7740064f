"""A Q-network trained offline on logged transitions (Mnih et al., 2015; Ernst et al., 2005)."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, percentile_approx

from factorloom.functions.numeric import clip
from factorloom.models.averaging import Fitted, fit_averaged
from factorloom.models.descent import LossContext, Loss, Schedule, collect_gradients
from factorloom.models.layers import Tanh, build_mlp
from factorloom.models.networks import get_weights_dtype
from factorloom.models.packed import PackedPasses, PackedLayout
from factorloom.operators.transitions import TERMINAL_REWARD
from factorloom.plans.batches import Arrays, Batch, map_batches, matrix, column_to_numpy

# For a normal distribution, these quantiles are the mean and one standard deviation to either side.
_SPREAD_QUANTILES = (0.16, 0.5, 0.84)
# Clipping bound: well above any valid scaled input, and well below float32 overflow.
_MAX_ABS_INPUT = 1e6
_PACKED = "packed"


def _squared_td_loss(
    q_values: np.ndarray,
    action_mask: np.ndarray,
    targets: np.ndarray,
    backward: Callable,
) -> Loss:
    """Compute squared TD error. `action_mask` one-hot encodes logged actions; `backward` maps output to weight gradients."""
    td_error = (q_values * action_mask).sum(axis=1) - targets
    output_grad = (2 / len(td_error) * td_error[:, None] * action_mask).astype(
        q_values.dtype
    )
    return Loss({"loss": td_error @ td_error}, lambda: backward(output_grad))


class ActionValueNetwork:
    """An MLP with tanh activations that maps `obs` to one Q-value per action.

    A transition's TD target is its reward plus, unless it is `done`, the discounted maximum Q-value of `next_obs`
    under a frozen target network. All shards share one target network, refreshed at the start of each pass.
    Refreshing it per shard would compound each shard's errors, and Q-values would drift upward as the log grows.
    """

    def __init__(
        self,
        obs_dim: int,
        n_actions: int,
        hidden_sizes: Sequence[int] = (200, 200),
        discount: float = 0.99,
    ):
        self.network = build_mlp(
            [obs_dim, *hidden_sizes, n_actions], Tanh()
        ).reading_data()
        self.packing = PackedLayout([obs_dim, *hidden_sizes, n_actions])
        self.readings = obs_dim
        self.actions = n_actions
        self.discount = discount
        self.last = f"l{len(hidden_sizes) + 1}"

    def initial(self, rng: np.random.Generator) -> Arrays:
        """Initialize weights so that all Q-values are 0 and first-layer units have random activation thresholds.

        With zero biases the network would be an odd function, unable to assign low values to both extremes of an input.
        """
        weights = self.network.initial(rng)
        first_layer = {
            "l1": rng.normal(0, 0.7, weights["l1"].shape),
            "l1_b": rng.normal(0, 2, weights["l1_b"].shape),
        }
        return weights | first_layer | {self.last: np.zeros_like(weights[self.last])}

    def values(self, weights: Arrays, batch: Batch, obs_col: str) -> np.ndarray:
        return self.network(
            weights, matrix(batch, obs_col, get_weights_dtype(weights))
        )[0]

    def targets(self, batch: Batch, next_q_values: np.ndarray) -> np.ndarray:
        return column_to_numpy(batch, "reward") + np.where(
            column_to_numpy(batch, "done"), 0, self.discount * next_q_values.max(axis=1)
        )

    def taken(self, batch: Batch) -> np.ndarray:
        return np.eye(self.actions)[column_to_numpy(batch, "action_no")]

    def loss(self, weights: Arrays, batch: Batch, context: LossContext) -> Loss:
        targets = self.targets(batch, self.values(context.frozen, batch, "next_obs"))
        q_values, backward = self.network(
            weights, matrix(batch, "obs", get_weights_dtype(weights))
        )
        return _squared_td_loss(
            q_values,
            self.taken(batch),
            targets,
            lambda grad: collect_gradients(backward, grad),
        )

    def fit(
        self,
        transitions: DataFrame,
        schedule: Schedule,
        reward_scale: float = -TERMINAL_REWARD,
    ) -> Fitted:
        """Train on transitions, each of which must have a unique `step_id`.

        For training, observations are standardized and rewards are divided by `reward_scale`. Both transforms are
        then folded into the first and last layers, so the returned weights apply to raw observations.
        """
        quantile_exprs = (
            percentile_approx(col("obs")[i], list(_SPREAD_QUANTILES), 1000)
            for i in range(self.readings)
        )
        lower, median, upper = np.array(
            [
                quantiles or [0.0] * 3
                for quantiles in transitions.agg(*quantile_exprs).first()
            ]
        ).T
        obs_scale = np.where(upper > lower, (upper - lower) / 2, 1.0)

        def scale_and_clip(value: Column, offset: float, scale: float) -> Column:
            return clip((value - offset) / scale, -_MAX_ABS_INPUT, _MAX_ABS_INPUT)

        def standardize(obs_col: str) -> Column:
            feature_stats = enumerate(zip(median.tolist(), obs_scale.tolist()))
            return array(
                *(scale_and_clip(col(obs_col)[i], *stats) for i, stats in feature_stats)
            )

        scaled_cols = {name: standardize(name) for name in ("obs", "next_obs")}
        scaled_cols["reward"] = scale_and_clip(col("reward"), 0.0, reward_scale)
        learner = PackedLearner(self)
        packed, history = fit_averaged(
            transitions.withColumns(scaled_cols), "step_id", learner, schedule
        )
        weights = learner.unpack(packed)
        weights["l1"] /= obs_scale[:, None]
        weights["l1_b"] -= median @ weights["l1"]
        weights[self.last] *= reward_scale
        weights[f"{self.last}_b"] *= reward_scale
        return Fitted(
            weights,
            [
                metrics | {"loss": metrics["loss"] * reward_scale**2}
                for metrics in history
            ],
        )

    def score(
        self, steps: DataFrame, keep_cols: Sequence[str], **outputs: tuple[Arrays, str]
    ) -> DataFrame:
        """Add a Q-value array column for each named (weights, observation column) pair, in a single pass."""

        def score_batch(batch: Batch) -> Arrays:
            return {
                name: self.values(weights, batch, obs_col)
                for name, (weights, obs_col) in outputs.items()
            }

        input_cols = dict.fromkeys(
            [*keep_cols, *(obs_col for _, obs_col in outputs.values())]
        )
        output_schema = ", ".join(f"{name} array<double>" for name in outputs)
        return map_batches(
            steps.select(*input_cols), score_batch, keep_cols, output_schema, rows=256
        )


class PackedLearner:
    """Training adapter for `ActionValueNetwork` that computes the same losses with weights packed into one array."""

    def __init__(self, network: ActionValueNetwork):
        self.network = network

    def pack(self, weights: Arrays) -> Arrays:
        return {_PACKED: self.network.packing.pack(weights)}

    def unpack(self, packed: Arrays) -> Arrays:
        return self.network.packing.unpack(packed[_PACKED])

    def initial(self, rng: np.random.Generator) -> Arrays:
        return self.pack(self.network.initial(rng))

    def loss(self, weights: Arrays, batch: Batch, context: LossContext) -> Loss:
        loss = self.network.loss(
            self.unpack(weights),
            batch,
            context._replace(frozen=self.unpack(context.frozen)),
        )
        return Loss(loss.measures, lambda: self.pack(loss.gradients()))

    def losses(
        self, weights: Arrays, rows: pa.Table, size: int, context: LossContext
    ) -> Iterator[Loss]:
        """Yield one loss per batch. Full batches share buffers, so compute each loss's gradients before advancing."""
        if full_batch_rows := rows.num_rows - rows.num_rows % size:
            yield from self._full_batches(
                weights[_PACKED],
                context.frozen[_PACKED],
                rows.slice(0, full_batch_rows),
                size,
            )
        if full_batch_rows < rows.num_rows:
            yield self.loss(weights, rows.slice(full_batch_rows), context)

    def _full_batches(
        self, packed: np.ndarray, frozen: np.ndarray, rows: pa.Table, size: int
    ) -> Iterator[Loss]:
        def to_batches(values: np.ndarray) -> np.ndarray:
            return values.reshape(-1, size, *values.shape[1:])

        online_net, target_net = (
            PackedPasses(self.network.packing, weights, size)
            for weights in (packed, frozen)
        )
        obs, next_obs = (
            to_batches(matrix(rows, obs_col, packed.dtype))
            for obs_col in ("obs", "next_obs")
        )
        # The target network is fixed for the whole pass. Precompute targets so the networks don't compete for CPU cache.
        targets = self.network.targets(
            rows, np.concatenate([target_net.forward(x) for x in next_obs])
        )
        for x, action_mask, y in zip(
            obs, to_batches(self.network.taken(rows)), to_batches(targets)
        ):
            yield _squared_td_loss(
                online_net.forward(x),
                action_mask,
                y,
                lambda grad: {_PACKED: online_net.backward(grad)},
            )
