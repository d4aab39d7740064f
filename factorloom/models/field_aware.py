"""Field-aware factorization machine (Juan et al., 2016) for rows with a variable number of tokens.

Each embedding table row holds a feature's linear weight followed by its latent factors for each field.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    array_remove,
    col,
    explode,
    expr,
    lit,
    sort_array,
    transform,
    when,
)

from factorloom.functions.arrays import constant, unit_length
from factorloom.models.descent import Schedule, aggregate_row_gradient
from factorloom.models.embeddings import TABLE, TableLearner, TableModel
from factorloom.models.exchange import fit_embeddings
from factorloom.plans.batches import (
    element_row_indices,
    flatten_array_column,
    column_to_numpy,
    scatter_add_rows,
)
from factorloom.plans.lineage import pin
from factorloom.plans.sizing import collect_bounded
from factorloom.sources.model_store import StoredModel

MAX_FIELDS = 128
DEFAULT_SCHEDULE = Schedule(epochs=100, batch_size=64, rate=0.05, tolerance=0.03)


class FieldAwareFM(TableLearner):
    """Trains `members` independent models in shared data passes. The `member` column assigns each example to a model."""

    def __init__(
        self, fields: int, factors: int = 3, l2: float = 2e-5, members: int = 1
    ):
        self.fields = fields
        self.factors = factors
        self.members = members
        self.width = 1 + fields * factors
        self.penalties = np.full(self.width, l2 / 2 / members)

    def initial(self, rng):
        return {"w0": np.zeros((self.members, 1))}

    def initial_spread(self):
        return np.r_[0.0, np.full(self.width - 1, 0.2)]

    def margins(self, weights, batch, rng=None):
        """Compute margins from each row's per-field factor sums, which avoids materializing token pairs."""
        table, n = weights[TABLE], batch.num_rows
        row_indices = element_row_indices(batch, "slots")
        slots = flatten_array_column(batch, "slots")
        member = column_to_numpy(batch, "member")
        fields = np.maximum(flatten_array_column(batch, "field_places"), 0)
        token_indices = np.arange(len(slots))
        x = np.where(
            slots >= 0, flatten_array_column(batch, "feature_values"), 0
        ).astype(table.dtype)[:, None]
        scaled = table[slots] * x
        field_sums = scatter_add_rows(
            row_indices * self.fields + fields, scaled[:, 1:], n * self.fields
        )
        field_sums = field_sums.reshape(n, self.fields, self.fields, self.factors)
        self_factors = scaled[:, 1:].reshape(len(slots), self.fields, self.factors)[
            token_indices, fields
        ]
        unary_terms = np.bincount(
            row_indices, scaled[:, 0] - (self_factors * self_factors).sum(axis=1) / 2, n
        ).astype(table.dtype)

        def backward(d_margins, gradients):
            d_factors = field_sums[row_indices, :, fields]
            d_factors[token_indices, fields] -= self_factors
            d_scaled = np.column_stack(
                [np.ones_like(x), d_factors.reshape(len(slots), self.width - 1)]
            )
            gradients[TABLE] = aggregate_row_gradient(
                slots, d_scaled * x * d_margins[row_indices, None]
            )
            gradients["w0"] = scatter_add_rows(member, d_margins[:, None], self.members)

        return (
            weights["w0"][member, 0]
            + unary_terms
            + np.einsum("nfgk,ngfk->n", field_sums, field_sums) / 2,
            backward,
        )


def _build_examples(
    df: DataFrame,
    keep_cols: Sequence[str],
    fields: Sequence[int],
    member: Column,
    members: int,
) -> DataFrame:
    """L2-normalize each row's values, then mask tokens from unknown fields.

    Tokens are sorted so that results are bitwise identical regardless of their input order.
    """
    known_fields = constant(list(fields), "array<int>")

    def get_field_index(token: Column) -> Column:
        return (array_position(known_fields, token["field_no"]) - 1).cast("int")

    def get_embedding_index(token: Column) -> Column:
        return when(
            get_field_index(token) >= 0, token["feature_no"] * members + col("member")
        ).otherwise(-1)

    return df.select(
        *keep_cols, member.alias("member"), sort_array("tokens").alias("tokens")
    ).select(
        *keep_cols,
        "member",
        transform("tokens", get_field_index).alias("field_places"),
        transform("tokens", get_embedding_index).alias("feature_nos"),
        unit_length(col("tokens.value")).alias("feature_values"),
    )


class FieldAwareModel(NamedTuple):
    """A fitted field-aware FM for rows with `tokens`. `fields` lists the known field numbers in embedding layout order."""

    parameters: TableModel
    fields: Sequence[int]
    factors: int = 3

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        key_col: str,
        schedule: Schedule = DEFAULT_SCHEDULE,
        factors: int = 3,
        folds: int | None = None,
    ) -> FieldAwareModel:
        """Fit to `label`. With `folds`, train one model per `fold` value on the other folds, all in a single run."""
        fields_df = df.select(explode("tokens.field_no").alias("field_no")).distinct()
        fields = sorted(
            collect_bounded(fields_df, MAX_FIELDS, "fields")["field_no"].to_pylist()
        ) or [0]
        members = folds or 1
        member = (
            explode(array_remove(lit(list(range(folds))), col("fold")))
            if folds
            else lit(0)
        )
        examples = _build_examples(df, [key_col, "label"], fields, member, members)
        learner = FieldAwareFM(len(fields), factors, members=members)
        return cls(
            fit_embeddings(examples, [key_col, "member"], learner, schedule),
            fields,
            factors,
        )

    def restricted_to(self, df: DataFrame) -> FieldAwareModel:
        """Return the model with only the embedding rows needed to score `df`, filtered on the executors."""
        used_features_df = (
            df.select(explode("tokens.feature_no").alias("used"))
            .distinct()
            .hint("merge")
        )
        join_condition = expr(
            f"feature_no div {len(self.parameters.weights['w0'])} = used"
        )
        embeddings_df = pin(
            self.parameters.table.join(used_features_df, join_condition, "left_semi")
        )
        return self._replace(parameters=self.parameters._replace(table=embeddings_df))

    def score(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Predict each row's `probability`. If fitted with folds, use the model that held out the row's `fold`."""
        members = len(self.parameters.weights["w0"])
        examples = _build_examples(
            df, keep_cols, self.fields, col("fold") if members > 1 else lit(0), members
        )
        learner = FieldAwareFM(len(self.fields), self.factors, members=members)
        return self.parameters.apply(
            examples, learner.probabilities, keep_cols, "probability double"
        )

    def stored(self) -> StoredModel:
        return self.parameters.stored(fields=list(self.fields), factors=self.factors)

    @classmethod
    def from_stored(cls, model: StoredModel) -> FieldAwareModel:
        return cls(
            TableModel.from_stored(model),
            model.settings["fields"],
            model.settings["factors"],
        )
