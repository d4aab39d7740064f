"""Embedding models with one parameter row per feature, user or item, and their scoring logic.

The embedding table grows with the data, so it stays a DataFrame of (feature_no, vals). Examples reference rows
through the array column `feature_nos`, where -1 means missing. Within a task, the rows are in `weights["table"]`
and the `slots` column holds each example's indices into it; slot -1 is a zero padding row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode_outer

from factorloom.models.descent import (
    LossContext,
    Loss,
    Schedule,
    binary_loss,
    compute_binary_metrics,
    descend,
)
from factorloom.models.layers import LayerOutput, sigmoid
from factorloom.plans.batches import (
    Arrays,
    Batch,
    OutputSchema,
    flatten_array_column,
    map_batches,
    column_to_numpy,
    iter_batch_slices,
    get_contiguous_column,
)
from factorloom.plans.joins import salted_join
from factorloom.plans.lineage import pin
from factorloom.plans.shards import SHARD_COLUMN, Shards, compute_shard_count
from factorloom.plans.sizing import fits_broadcast
from factorloom.sources.model_store import StoredModel, to_tensors, to_weights

ComputeFn = Callable[[Arrays, Batch], Arrays]
TABLE = "table"
# Per-row training state: the optimizer's squared-gradient sums, and the probability that the row is
# used by a batch sampled from all examples.
SQUARED_GRADIENTS = "squares"
PRESENCE = "presence"
_SCORED_ROWS_PER_SHARD = 50_000
_SCORED_ROWS_PER_BATCH = 256


class TableLearner:
    """Base learner for embeddings of dimension `width`. Defaults to a binary classifier trained with Adam."""

    width: int
    # L2 regularization coefficient for each embedding dimension.
    penalties: np.ndarray | None = None
    # Approximate number of occurrences in one epoch after which a row's update saturates.
    settling_uses = 20
    # Column indices when training a subset of a wider model, so initialization matches the full model.
    columns: np.ndarray | None = None

    @property
    def squares_width(self) -> int:
        return self.width

    def initial(self, rng: np.random.Generator) -> Arrays:
        """Return the initial dense weights."""
        return {}

    def initial_spread(self) -> np.ndarray:
        """Return the random initialization bound for each embedding dimension."""
        raise NotImplementedError

    def margins(
        self, weights: Arrays, batch: Batch, rng: np.random.Generator | None = None
    ) -> LayerOutput:
        raise NotImplementedError

    def probabilities(self, weights: Arrays, batch: Batch) -> Arrays:
        return {"probability": sigmoid(self.margins(weights, batch)[0])}

    def loss(self, weights: Arrays, batch: Batch, context: LossContext) -> Loss:
        base_loss = binary_loss(batch, *self.margins(weights, batch, context.dropout))
        if self.penalties is None:
            return base_loss
        # A batch regularizes only the rows it uses, so divide each penalty by the row's probability of being used.
        slots = np.unique(flatten_array_column(batch, "slots"))
        active_rows = weights[TABLE][slots]
        penalties = (
            self.penalties / weights[PRESENCE][slots]
            if PRESENCE in weights
            else self.penalties
        )

        def compute_gradients() -> dict:
            gradients = base_loss.gradients()
            gradients[TABLE].values[:] += 2 * penalties * active_rows
            return gradients

        penalty = batch.num_rows * (penalties * active_rows * active_rows).sum()
        return Loss(
            base_loss.measures | {"loss": base_loss.measures["loss"] + penalty},
            compute_gradients,
        )

    def blank_measures(self) -> Arrays:
        return compute_binary_metrics(np.zeros(0, np.intp), np.zeros(0))

    def train(
        self,
        weights: Arrays,
        rows: pa.Table,
        schedule: Schedule,
        epoch: int,
        shard: int,
    ) -> Arrays:
        """Train one epoch on a shard, updating `weights` in place, and return the summed metrics."""
        return descend(
            self,
            weights,
            rows,
            schedule,
            epoch,
            shard,
            squares={TABLE: weights[SQUARED_GRADIENTS]},
        )


def with_slots(examples: Batch, feature_nos: np.ndarray) -> Batch:
    """Add a `slots` column with each feature's index in the sorted `feature_nos`, or -1 if it is not found."""
    lookup_keys = flatten_array_column(examples, "feature_nos")
    offsets = get_contiguous_column(examples, "feature_nos").offsets.to_numpy()
    indices = np.searchsorted(feature_nos, lookup_keys)
    is_known = (
        len(feature_nos) and feature_nos.take(indices, mode="clip") == lookup_keys
    )
    slots = pa.ListArray.from_arrays(
        offsets - offsets[0], np.where(is_known, indices, -1)
    )
    return examples.append_column("slots", slots)


def append_zero_row(rows: np.ndarray) -> np.ndarray:
    return np.pad(rows, ((0, 1), (0, 0)))


class TableModel(NamedTuple):
    """A fitted embedding table of dimension `width`, with the model's dense weights and per-epoch metrics."""

    table: DataFrame
    width: int
    weights: Arrays
    history: Sequence[dict] = ()

    def apply(
        self,
        examples: DataFrame,
        compute: ComputeFn,
        key_columns: Sequence[str],
        result_schema: str,
    ) -> DataFrame:
        """Run `compute(weights, batch)` over all examples. `key_columns` are retained and must uniquely identify a row.

        The embedding table is broadcast if it is small enough. Otherwise each shard fetches its rows with a join.
        """
        weights, width = self.weights, self.width

        def make_scorer(table: pa.Table) -> Callable[[Batch], Arrays]:
            sorted_table = table.sort_by("feature_no")
            feature_nos = column_to_numpy(sorted_table, "feature_no")
            all_weights = weights | {
                TABLE: append_zero_row(
                    flatten_array_column(sorted_table, "vals")
                    .astype(np.float64)
                    .reshape(-1, width)
                )
            }
            return lambda batch: compute(all_weights, with_slots(batch, feature_nos))

        if fits_broadcast(self.table):
            return map_batches(
                examples,
                make_scorer(self.table.toArrow()),
                key_columns,
                result_schema,
                _SCORED_ROWS_PER_BATCH,
            )

        output_schema = OutputSchema(examples, key_columns, result_schema)
        n_shards = compute_shard_count(examples.count(), _SCORED_ROWS_PER_SHARD)

        def score_shard(rows: pa.Table, table: pa.Table) -> pa.Table:
            score = make_scorer(table)
            return pa.concat_tables(
                output_schema.table(batch, score(batch))
                for batch in iter_batch_slices(rows, _SCORED_ROWS_PER_BATCH)
            )

        shards = Shards.deal(examples, key_columns, n_shards)
        shard_features = shards.rows.select(
            SHARD_COLUMN, explode_outer("feature_nos").alias("feature_no")
        ).distinct()
        shard_embeddings = salted_join(
            pin(shard_features), self.table, ["feature_no"], "inner"
        )
        return shards.meet_each(shard_embeddings, score_shard, output_schema.schema)

    def stored(self, **settings: object) -> StoredModel:
        tables = {"rows": self.table}
        if self.weights:
            tables["tensors"] = to_tensors(self.table.sparkSession, self.weights)
        return StoredModel(
            {**settings, "width": self.width, "history": list(self.history)}, tables
        )

    @classmethod
    def from_stored(cls, model: StoredModel) -> TableModel:
        weights = (
            to_weights(model.tables["tensors"]) if "tensors" in model.tables else {}
        )
        return cls(
            model.tables["rows"],
            model.settings["width"],
            weights,
            model.settings["history"],
        )
