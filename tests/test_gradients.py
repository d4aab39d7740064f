"""Check learner gradients against finite differences, and convolutions against loop-based implementations."""

import tracemalloc
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from factorloom.models import layers, networks
from factorloom.models.descent import LossContext, RowGradient
from factorloom.models.embeddings import TABLE
from factorloom.models.field_machines import PlainMachine
from factorloom.plans.batches import to_table
from tests.compare import close

RNG = np.random.default_rng(0)
DENSE = to_table(
    {
        "label": np.array([0, 1, 1]),
        "digit": np.array([7, 0, 9]),
        "target": np.array([20.0, 31.0, 12.0]),
        "inputs": RNG.normal(size=(3, 4)),
        "pixels": RNG.integers(256, size=(3, 784)),
        "category": np.array([-1, 2, 2]),
        "cross_bucket": np.array([4, 4, 0]),
        "obs": RNG.normal(size=(3, 4)),
        "next_obs": RNG.normal(size=(3, 4)),
        "action_no": np.array([0, 1, 1]),
        "reward": np.array([1.0, -200.0, 1.0]),
        "done": np.array([False, True, False]),
    }
)
FIELDS = pa.table(
    {
        "label": [0, 1, 1],
        "slots": [[0, 1, 4], [0, 2, -1], [0, 1, 5]],
        "feature_values": [[0.3, 1.0, 1.0], [0.0, 1.0, 0.0], [0.9, 1.0, 1.0]],
    }
)
TOKENS = pa.table(
    {
        "label": [0, 1, 1],
        "member": [0, 1, 1],
        "slots": [[0, 1, 1, 4], [-1], [0, 2, 5]],
        "field_places": [[0, 1, 1, 2], [-1], [0, 2, 2]],
        "feature_values": [[0.3, 0.5, 0.5, -0.6], [1.0], [0.9, 0.2, 0.1]],
    }
)


def loss_and_gradients(learner, batch, embedding_table) -> np.ndarray:
    weights = learner.initial(np.random.default_rng(1)) | {TABLE: embedding_table}
    loss = learner.loss(
        weights,
        batch,
        LossContext(np.random.default_rng(2), frozen=weights, training=True),
    )
    gradients = [
        grad.values if isinstance(grad, RowGradient) else grad
        for grad in loss.gradients().values()
    ]
    return np.concatenate(
        [np.ravel(values) for values in [loss.measures["loss"], *gradients]]
    )


def test_memory_is_linear_in_batch_size_when_all_features_are_distinct():
    slots = np.arange(12_000).reshape(-1, 3)
    learner = PlainMachine()
    batch = to_table(
        {
            "label": slots[:, 0] % 2,
            "slots": slots,
            "feature_values": np.ones(slots.shape),
        }
    )
    embedding_table = RNG.normal(0, 0.3, (slots.size, learner.width))
    tracemalloc.start()
    loss_and_gradients(learner, batch, embedding_table)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 50 * embedding_table.nbytes


def test_strided_convolution_matches_reference():
    layer = layers.Convolution("c", 2, 3, stride=2)
    x = RNG.normal(size=(1, 8, 8, 2))
    weights = layer.initial(RNG)
    expected = [
        [x[0, i : i + 3, j : j + 3].ravel() @ weights["c"] for j in (0, 2, 4)]
        for i in (0, 2, 4)
    ]
    assert close(layer(weights, x)[0], [expected])


@pytest.mark.parametrize(("stride", "cut"), [(1, 1), (2, 0)])
def test_transposed_convolution_matches_reference(stride, cut):
    layer = layers.TransposedConvolution("t", 2, 3, stride)
    x = RNG.normal(size=(1, 4, 4, 2))
    weights = layer.initial(RNG)
    padded = np.zeros((12, 12, 3))
    for i, j in product(range(4), repeat=2):
        padded[i * stride : i * stride + 3, j * stride : j * stride + 3] += (
            x[0, i, j] @ weights["t"]
        ).reshape(3, 3, 3)
    assert close(
        layer(weights, x)[0], [padded[cut : cut + 4 * stride, cut : cut + 4 * stride]]
    )


def test_transposed_convolution_does_not_materialize_all_windows():
    layer = layers.TransposedConvolution("t", 8, 8)
    x = np.ones((4, 28, 28, 8))
    weights = layer.initial(np.random.default_rng(0))
    tracemalloc.start()
    images, _ = layer(weights, x)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 7 * images.nbytes


def test_convolutional_classifier_skips_input_gradient():
    network = networks.ImageClassifier.convolutional().network
    gradients = {}
    weights = network.initial(np.random.default_rng(0))
    output, backward = network(weights, np.ones((2, 784)))
    assert backward(output, gradients) is None and gradients.keys() == weights.keys()


def test_transposed_convolution_backward_does_not_materialize_all_windows():
    layer = layers.TransposedConvolution("t", 8, 32, stride=2)
    x = np.ones((32, 14, 14, 8))
    images, backward = layer(layer.initial(np.random.default_rng(0)), x)
    tracemalloc.start()
    backward(images, {})
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < images.nbytes


@pytest.mark.parametrize("batch", [1, 7, 16])
@pytest.mark.parametrize(
    ("stride", "filters"), [(1, 1), (1, 5), (2, 1), (2, 64), (3, 2)]
)
def test_batched_transposed_convolution_matches_reference(batch, stride, filters):
    layer = layers.TransposedConvolution("t", 48, filters, stride)
    rng = np.random.default_rng(0)
    weights = layer.initial(rng)
    x = rng.normal(size=(batch, 7, 28, 48))
    (y, backward), gradients, pad = layer(weights, x), {}, (3 - stride) // 2
    dy = rng.normal(size=y.shape)
    crop = np.s_[:, pad : pad + 7 * stride, pad : pad + 28 * stride]
    padded, d_padded = np.zeros((2, batch, 7 * stride + 2, 28 * stride + 2, filters))
    d_padded[crop] = dy
    dx, d_kernels = np.zeros(x.shape), 0
    for i, j in product(range(7), range(28)):
        window = np.s_[:, i * stride : i * stride + 3, j * stride : j * stride + 3]
        padded[window] += (x[:, i, j] @ weights["t"]).reshape(batch, 3, 3, filters)
        dx[:, i, j] = d_padded[window].reshape(batch, -1) @ weights["t"].T
        d_kernels += x[:, i, j].T @ d_padded[window].reshape(batch, -1)
    assert (
        close(y, padded[crop])
        and close(backward(dy, gradients), dx)
        and close(gradients["t"], d_kernels)
    )


def test_in_place_relu_matches_relu():
    x, dy = np.random.default_rng(0).normal(size=(2, 3, 5, 5, 4))
    expected, expected_backward = layers.Relu()({}, x)
    y, backward = layers.InPlaceRelu()({}, x.copy())
    assert np.array_equal(y, expected) and np.array_equal(
        backward(dy.copy(), {}), expected_backward(dy, {})
    )
