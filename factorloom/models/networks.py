"""Small neural networks for classification, regression and compression."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from factorloom.models import layers
from factorloom.models.descent import (
    LossContext,
    Loss,
    binary_loss,
    collect_gradients,
    aggregate_row_gradient,
)
from factorloom.models.layers import (
    Convolution,
    Dense,
    Dropout,
    Relu,
    Reshape,
    Sigmoid,
    GlobalAveragePooling,
    Sequential,
    build_mlp,
)
from factorloom.operators.images import CLASSES, PIXELS, SIDE, scaled_pixels
from factorloom.plans.batches import (
    Arrays,
    Batch,
    map_batches,
    matrix,
    column_to_numpy,
    scatter_add_rows,
)


def get_weights_dtype(weights: Arrays) -> np.dtype:
    """Return the weights' dtype, which inputs are cast to: single precision for training, double for scoring."""
    return next(iter(weights.values())).dtype


class ImageClassifier:
    """Predicts `digit` from `pixels`, trained with cross-entropy loss."""

    def __init__(self, network: Sequential):
        self.network = network

    @classmethod
    def dense(
        cls, hidden_sizes: Sequence[int] = (128,), dropout: float = 0.2
    ) -> ImageClassifier:
        return cls(
            build_mlp(
                [PIXELS, *hidden_sizes, CLASSES], Sequential(Relu(), Dropout(dropout))
            )
        )

    @classmethod
    def convolutional(cls, filters: int = 16) -> ImageClassifier:
        conv_layers = (
            Convolution("c1", 1, filters),
            Relu(),
            Convolution("c2", filters, filters),
            Relu(),
        )
        network = Sequential(
            Reshape(SIDE, SIDE, 1),
            *conv_layers,
            GlobalAveragePooling(),
            Dense("l1", filters, CLASSES),
        )
        return cls(network.reading_data())

    def initial(self, rng: np.random.Generator) -> Arrays:
        return self.network.initial(rng)

    def logits(self, weights: Arrays, scaled_images: np.ndarray) -> np.ndarray:
        return self.network(weights, scaled_images)[0]

    def loss(self, weights: Arrays, batch: Batch, context: LossContext) -> Loss:
        labels = column_to_numpy(batch, "digit")
        logits, backward = self.network(
            weights, scaled_pixels(batch, get_weights_dtype(weights)), context.dropout
        )
        probabilities = layers.softmax(logits)
        one_hot_labels = np.eye(CLASSES, dtype=logits.dtype)[labels]
        metrics = {
            "loss": -np.log(
                (probabilities * one_hot_labels).sum(axis=1)
                + np.finfo(logits.dtype).tiny
            ).sum(),
            "accuracy": (logits.argmax(axis=1) == labels).sum(),
        }
        return Loss(
            metrics,
            lambda: collect_gradients(
                backward, (probabilities - one_hot_labels) / len(labels)
            ),
        )


class Autoencoder:
    """Encodes `pixels` to a latent code with ReLU and sigmoid layers, trained on squared reconstruction error."""

    def __init__(self, hidden_size: int = 128, code: int = 64):
        self.encoder = Sequential(
            build_mlp([PIXELS, hidden_size, code], Relu()), Sigmoid()
        )
        self.decoder = Sequential(Dense("l3", code, PIXELS), Sigmoid())

    def initial(self, rng: np.random.Generator) -> Arrays:
        # Most pixels are dark, so start with a negative output bias. Otherwise early steps saturate the code to darken outputs.
        return (
            self.encoder.initial(rng)
            | self.decoder.initial(rng)
            | {"l3_b": np.full((1, PIXELS), -2.0)}
        )

    def loss(self, weights: Arrays, batch: Batch, context: LossContext) -> Loss:
        x = scaled_pixels(batch, get_weights_dtype(weights))
        reconstruction, backward = Sequential(self.encoder, self.decoder)(weights, x)
        error = reconstruction - x
        return Loss(
            {"loss": (error * error).sum() / PIXELS},
            lambda: collect_gradients(backward, 2 * error / error.size),
        )

    def reconstruct(
        self, weights: Arrays, images_df: DataFrame, keep_cols: Sequence[str]
    ) -> DataFrame:
        """Return each image's `code`, `reconstruction` and `mse`."""

        def reconstruct_batch(batch: Batch) -> Arrays:
            x = scaled_pixels(batch)
            code = self.encoder(weights, x)[0]
            reconstruction = self.decoder(weights, code)[0]
            return {
                "code": code,
                "reconstruction": reconstruction,
                "mse": ((reconstruction - x) ** 2).mean(axis=1),
            }

        output_schema = "code array<double>, reconstruction array<double>, mse double"
        return map_batches(
            images_df.select(*keep_cols, "pixels"),
            reconstruct_batch,
            keep_cols,
            output_schema,
        )


class Regressor:
    """Predicts `target` from the array column `inputs`, trained with squared error loss.

    Targets are standardized by `centre` and `spread`, so one learning rate works for any target scale.
    """

    def __init__(
        self,
        inputs: int,
        hidden_sizes: Sequence[int] = (64, 64),
        centre: float = 0.0,
        spread: float = 1.0,
    ):
        self.network = build_mlp([inputs, *hidden_sizes, 1], Relu())
        self.centre = centre
        self.spread = spread

    def initial(self, rng: np.random.Generator) -> Arrays:
        return self.network.initial(rng)

    def _predictions(self, weights: Arrays, batch: Batch) -> layers.LayerOutput:
        output, backward = self.network(
            weights, matrix(batch, "inputs", get_weights_dtype(weights))
        )
        return output[:, 0].astype(np.float64) * self.spread + self.centre, backward

    def loss(self, weights: Arrays, batch: Batch, context: LossContext) -> Loss:
        predictions, backward = self._predictions(weights, batch)
        error = predictions - column_to_numpy(batch, "target")
        scaled_error = (error / self.spread).astype(get_weights_dtype(weights))
        metrics = {
            "loss": scaled_error @ scaled_error,
            "mse": error @ error,
            "mae": np.abs(error).sum(),
        }
        return Loss(
            metrics,
            lambda: collect_gradients(backward, 2 * scaled_error[:, None] / len(error)),
        )

    def score(
        self, weights: Arrays, df: DataFrame, keep_cols: Sequence[str]
    ) -> DataFrame:
        def score_batch(batch: Batch) -> Arrays:
            return {"prediction": self._predictions(weights, batch)[0]}

        return map_batches(
            df.select(*keep_cols, "inputs"), score_batch, keep_cols, "prediction double"
        )


class TabularClassifier:
    """Predicts `label` from dense `inputs`, a learned embedding and a hashed feature cross.

    `category` indexes the embedding, and -1 maps to a zero vector. One-hot encoding `cross_bucket` would
    select one row of the first layer's weights, so a lookup replaces the matrix multiplication.
    """

    def __init__(
        self,
        inputs: int,
        categories: int,
        embedding: int,
        buckets: int,
        hidden_sizes: Sequence[int] = (128, 128),
    ):
        self.inputs = inputs
        self.categories = categories
        self.embedding = embedding
        self.buckets = buckets
        self.first = Dense("l1", inputs + embedding, hidden_sizes[0])
        self.rest = Sequential(Relu(), build_mlp([*hidden_sizes, 1], Relu(), first=2))

    def initial(self, rng: np.random.Generator) -> Arrays:
        lookup_tables = {
            "embedding": rng.normal(
                0, self.embedding**-0.5, (self.categories, self.embedding)
            ),
            "cross": np.zeros((self.buckets, self.first.outputs)),
        }
        return self.first.initial(rng) | self.rest.initial(rng) | lookup_tables

    def _margins(self, weights: Arrays, batch: Batch) -> layers.LayerOutput:
        categories = column_to_numpy(batch, "category")
        buckets = column_to_numpy(batch, "cross_bucket")
        is_known = categories >= 0
        embedded = weights["embedding"][categories] * is_known[:, None]
        x = np.column_stack(
            [matrix(batch, "inputs", get_weights_dtype(weights)), embedded]
        )
        first_output, first_backward = self.first(weights, x)
        output, rest_backward = self.rest(
            weights, first_output + weights["cross"][buckets]
        )

        def backward(d_margins, gradients):
            d_first = rest_backward(d_margins[:, None], gradients)
            d_embedded = first_backward(d_first, gradients)[is_known, self.inputs :]
            gradients["embedding"] = scatter_add_rows(
                categories[is_known], d_embedded, self.categories
            )
            gradients["cross"] = aggregate_row_gradient(buckets, d_first)

        return output[:, 0], backward

    def loss(self, weights: Arrays, batch: Batch, context: LossContext) -> Loss:
        return binary_loss(batch, *self._margins(weights, batch))

    def score(
        self, weights: Arrays, df: DataFrame, keep_cols: Sequence[str]
    ) -> DataFrame:
        def score_batch(batch: Batch) -> Arrays:
            return {"probability": layers.sigmoid(self._margins(weights, batch)[0])}

        features_df = df.select(*keep_cols, "inputs", "category", "cross_bucket")
        return map_batches(features_df, score_batch, keep_cols, "probability double")
