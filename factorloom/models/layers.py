"""The few layers that the networks are made of, as NumPy kernels for one batch inside a task.

Applying a layer gives its output and a function that takes the loss gradient of that output, records
the gradients of the layer's weights and returns the gradient of its input. Layer `t` owns the matrices
`t` and `t_b`. Images have the shape (batch, height, width, channels).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import pairwise, product

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from factorloom.models.products import (
    aligned_copy,
    aligned_empty,
    blocked_matmul,
    parts,
    sum_outer_products,
)
from factorloom.plans.batches import Arrays

BackwardFn = Callable[[np.ndarray, Arrays], np.ndarray]
LayerOutput = tuple[np.ndarray, BackwardFn]
KERNEL_SIZE = 3
# Convolutions lay out the windows of as many images at a time as stay in the CPU's cache.
_WINDOW_BYTES = 2**19


def sigmoid(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-x))


def softplus(x: np.ndarray) -> np.ndarray:
    return np.maximum(x, 0) + np.log1p(np.exp(-np.abs(x)))


def softmax(x: np.ndarray) -> np.ndarray:
    powers = np.exp(x - x.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


class Layer:
    def initial(self, rng: np.random.Generator) -> Arrays:
        return {}

    def __call__(
        self, weights: Arrays, x: np.ndarray, rng: np.random.Generator | None = None
    ) -> LayerOutput:
        """`rng` is given in training only."""
        raise NotImplementedError


class Relu(Layer):
    def __call__(self, weights, x, rng=None):
        return np.maximum(x, 0), lambda dy, gradients: dy * (x > 0)


class InPlaceRelu(Layer):
    """A ReLU between layers with weights, for images: it overwrites its input and its gradient to spare copies."""

    def __call__(self, weights, x, rng=None):
        # NumPy compares with an array of zeros several times faster than with the number.
        np.maximum(x, np.zeros(x.shape[1:], x.dtype), out=x)
        return x, lambda dy, gradients: np.multiply(dy, x > 0, out=dy)


class Tanh(Layer):
    def __call__(self, weights, x, rng=None):
        y = np.tanh(x)
        return y, lambda dy, gradients: dy * (1 - y * y)


class Sigmoid(Layer):
    def __call__(self, weights, x, rng=None):
        y = sigmoid(x)
        return y, lambda dy, gradients: dy * y * (1 - y)


class Dropout(Layer):
    """In training, zeroes a share of the values and scales up the others."""

    def __init__(self, rate: float):
        self.rate = rate

    def __call__(self, weights, x, rng=None):
        kept = (
            1
            if rng is None
            else (rng.random(x.shape) >= self.rate).astype(x.dtype) / (1 - self.rate)
        )
        return x * kept, lambda dy, gradients: dy * kept


class Reshape(Layer):
    def __init__(self, *shape: int):
        self.shape = shape

    def __call__(self, weights, x, rng=None):
        return x.reshape(len(x), *self.shape), lambda dy, gradients: dy.reshape(x.shape)


class GlobalAveragePooling(Layer):
    """Each channel's mean over all positions."""

    def __call__(self, weights, x, rng=None):
        positions = x.shape[1] * x.shape[2]
        return x.mean(axis=(1, 2)), lambda dy, gradients: np.broadcast_to(
            dy[:, None, None] / positions, x.shape
        )


class Dense(Layer):
    """xW + b over the last axis."""

    # Nothing learns from the gradient of raw data, so a layer that reads it returns None instead.
    reads_data = False

    def __init__(self, name: str, inputs: int, outputs: int):
        self.name = name
        self.bias = f"{name}_b"
        self.inputs = inputs
        self.outputs = outputs

    def initial(self, rng):
        limit = np.sqrt(6 / (self.inputs + self.outputs))
        start = rng.uniform(-limit, limit, (self.inputs, self.outputs))
        return {self.name: start, self.bias: np.zeros((1, self.outputs))}

    def __call__(self, weights, x, rng=None):
        flat = x.reshape(-1, self.inputs)
        y = flat @ weights[self.name]
        y += weights[self.bias]

        def backward(dy, gradients):
            dy = dy.reshape(-1, self.outputs)
            gradients[self.name] = flat.T @ dy
            gradients[self.bias] = _column_sums(dy)
            return (
                None
                if self.reads_data
                else (dy @ weights[self.name].T).reshape(x.shape)
            )

        return y.reshape(*x.shape[:-1], self.outputs), backward


def _column_sums(rows: np.ndarray) -> np.ndarray:
    return np.ones((1, len(rows)), rows.dtype) @ rows


def _add_bias(images: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Adding a whole image of biases at once is much faster than adding them pixel by pixel."""
    images += np.tile(bias, (*images.shape[1:3], 1))
    return images


def _extract_patches(images: np.ndarray, stride: int) -> np.ndarray:
    """Every `stride`-th 3x3 window, flattened along the last axis."""
    windows = sliding_window_view(images, (KERNEL_SIZE, KERNEL_SIZE), axis=(1, 2))[
        :, ::stride, ::stride
    ]
    if images.shape[3] == 1:
        # With one plane for each place in the window, whole rows are copied rather than three values at a time.
        return (
            aligned_copy(windows.transpose(3, 4, 5, 0, 1, 2))
            .reshape(-1, *windows.shape[:3])
            .transpose(1, 2, 3, 0)
        )
    return aligned_copy(windows.transpose(0, 1, 2, 4, 5, 3)).reshape(
        *windows.shape[:3], -1
    )


def _extract_padded_patches(images: np.ndarray, stride: int) -> np.ndarray:
    """The windows that a transposed convolution added onto `images`, as rows, with zeros where it cut them off."""
    batch, height, width, channels = images.shape
    excess = KERNEL_SIZE - stride
    lead = excess // 2
    uncut = np.zeros((batch, height + excess, width + excess, channels), images.dtype)
    uncut[:, lead : lead + height, lead : lead + width] = images
    return _extract_patches(uncut, stride).reshape(-1, KERNEL_SIZE**2 * channels)


@lru_cache(maxsize=8)
def _patch_pixel_indices(
    shape: tuple[int, int, int], stride: int
) -> list[tuple[slice, np.ndarray, np.ndarray]]:
    """For each part of the `_uncut_patches`: the numbers of its pixels, and which of them were cut off."""
    pixels = (
        _extract_padded_patches(
            np.arange(1, math.prod(shape) + 1).reshape(*shape, 1), stride
        )
        - 1
    )
    return [
        (part, pixels[part].ravel(), np.flatnonzero(pixels[part] < 0))
        for part in parts(len(pixels))
    ]


def _iter_padded_patch_chunks(
    images: np.ndarray, stride: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """The `_uncut_patches` in parts of the shape (windows, 9, channels). Each overwrites the one before."""
    channels = images.shape[3]
    flat = images.reshape(-1, channels)
    places = _patch_pixel_indices(images.shape[:3], stride)
    room = aligned_empty(
        (max(len(pixels) for _, pixels, _ in places), channels), images.dtype
    )
    for part, pixels, cut_off in places:
        patches = flat.take(pixels, axis=0, out=room[: len(pixels)], mode="clip")
        patches[cut_off] = 0
        yield part, patches.reshape(-1, KERNEL_SIZE**2, channels)


def _iter_kernel_taps(
    x: np.ndarray, kernels: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """The windows `x @ kernels` with their 3x3 places as the first axes. Each few images overwrite those before."""
    batch, rows, columns, channels = x.shape
    filters = kernels.shape[1] // KERNEL_SIZE**2
    if filters == 1:
        # Windows of one filter are small, and nine products with a single column would each read all of x.
        yield slice(None), blocked_matmul(x.reshape(-1, channels), kernels).T.reshape(
            KERNEL_SIZE, KERNEL_SIZE, *x.shape[:3], 1
        )
        return
    by_place = kernels.reshape(channels, -1, filters).swapaxes(0, 1)
    if batch > 1:
        by_place = aligned_copy(by_place)
    at_once = max(1, _WINDOW_BYTES // (rows * columns * kernels[0].nbytes))
    room = aligned_empty(
        (KERNEL_SIZE**2, min(batch, at_once) * rows * columns, filters),
        np.result_type(x, kernels),
    )
    for first in range(0, batch, at_once):
        own = slice(first, first + at_once)
        flat = x[own].reshape(-1, channels)
        yield own, np.matmul(flat, by_place, room[:, : len(flat)]).reshape(
            KERNEL_SIZE, KERNEL_SIZE, -1, rows, columns, filters
        )


def _add_shifted(images: np.ndarray, tap: np.ndarray, down: int, right: int) -> None:
    """Add `tap`, moved by some pixels, onto images that are just as large or else have room for all of it."""
    if images.shape != tap.shape:
        images[:, down : down + tap.shape[1], right : right + tap.shape[2]] += tap
        return
    # Pixels that would leave their image are cleared, so that all can be added as one run.
    if down:
        tap[:, slice(-down, None) if down > 0 else slice(-down)] = 0
    if right:
        tap[:, :, slice(-right, None) if right > 0 else slice(-right)] = 0
    shift = (down * tap.shape[2] + right) * tap.shape[3]
    length = max(tap.size - abs(shift), 0)
    target = images.reshape(-1)[max(shift, 0) :][:length]
    target += tap.reshape(-1)[max(-shift, 0) :][:length]


def _overlap_add(
    x: np.ndarray,
    kernels: np.ndarray,
    stride: int,
    height: int,
    width: int,
    lead: int = 0,
) -> np.ndarray:
    """Add the windows `x @ kernels` onto blank images: the transpose of `_patches`.

    The first window begins `lead` pixels outside. Pixels that lie `stride` apart are summed in a plane of their own.
    """
    high = math.ceil(height / stride)
    wide = math.ceil(width / stride)
    filters = kernels.shape[1] // KERNEL_SIZE**2
    images = aligned_empty(
        (len(x), high, stride, wide, stride, filters), np.result_type(x, kernels)
    )
    # If the first tap of every plane just covers it, the others are added right onto that tap.
    in_place = (
        x.shape[1:3] == (high, wide)
        and lead == 0
        and filters > 1
        and stride <= KERNEL_SIZE
    )
    for own, taps in _iter_kernel_taps(x, kernels):
        shape = (stride, stride, taps.shape[2], high, wide, filters)
        planes = taps[:stride, :stride] if in_place else np.zeros(shape, taps.dtype)
        for i, j in product(range(KERNEL_SIZE), repeat=2):
            (down, top), (right, left) = divmod(i - lead, stride), divmod(
                j - lead, stride
            )
            if down or right or not in_place:
                _add_shifted(planes[top, left], taps[i, j], down, right)
        images[own] = planes.transpose(2, 3, 0, 4, 1, 5)
    return np.ascontiguousarray(
        images.reshape(len(x), high * stride, wide * stride, filters)[
            :, :height, :width
        ]
    )


class Convolution(Dense):
    """An unpadded 3x3 convolution: a dense layer over every window."""

    def __init__(self, name: str, channels: int, filters: int, stride: int = 1):
        super().__init__(name, KERNEL_SIZE * KERNEL_SIZE * channels, filters)
        self.stride = stride

    def __call__(self, weights, x, rng=None):
        patches = _extract_patches(x, self.stride)
        flat = patches.reshape(-1, self.inputs)
        y = blocked_matmul(flat, weights[self.name]).reshape(
            *patches.shape[:3], self.outputs
        )

        def backward(dy, gradients):
            gradients[self.name] = flat.T @ dy.reshape(-1, self.outputs)
            gradients[self.bias] = _column_sums(dy.reshape(-1, self.outputs))
            return (
                None
                if self.reads_data
                else _overlap_add(dy, weights[self.name].T, self.stride, *x.shape[1:3])
            )

        return _add_bias(y, weights[self.bias]), backward


class TransposedConvolution(Dense):
    """A 3x3 transposed convolution that enlarges an image by exactly its stride."""

    def __init__(self, name: str, channels: int, filters: int, stride: int = 1):
        super().__init__(name, channels, KERNEL_SIZE * KERNEL_SIZE * filters)
        self.filters, self.stride = filters, stride

    def initial(self, rng):
        return super().initial(rng) | {self.bias: np.zeros((1, self.filters))}

    def __call__(self, weights, x, rng=None):
        height = x.shape[1] * self.stride
        width = x.shape[2] * self.stride
        y = _overlap_add(
            x,
            weights[self.name],
            self.stride,
            height,
            width,
            lead=(KERNEL_SIZE - self.stride) // 2,
        )

        def backward(dy, gradients):
            dx, d_kernels = self._gradients(
                x.reshape(-1, self.inputs), aligned_copy(weights[self.name].T), dy
            )
            gradients[self.name] = d_kernels
            gradients[self.bias] = _column_sums(dy.reshape(-1, self.filters))
            return dx.reshape(x.shape)

        return _add_bias(y, weights[self.bias]), backward

    def _gradients(
        self, flat: np.ndarray, transposed: np.ndarray, dy: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The gradients of the input's pixels and of the kernels."""
        if self.filters == 1:
            spread = _extract_padded_patches(dy, self.stride)
            return (
                blocked_matmul(spread, transposed),
                sum_outer_products(spread, flat).T.copy(),
            )
        dx = aligned_empty(flat.shape, np.result_type(dy, transposed))
        by_place = 0
        for part, spread in _iter_padded_patch_chunks(dy, self.stride):
            blocked_matmul(spread.reshape(-1, self.outputs), transposed, dx[part])
            by_place += flat[part].T @ spread.swapaxes(0, 1)
        return dx, by_place.swapaxes(0, 1).reshape(self.inputs, self.outputs)


class Sequential(Layer):
    """Layers applied one after the other."""

    def __init__(self, *layers: Layer):
        self.layers = layers

    def reading_data(self) -> Sequential:
        """Declare the input to be raw data, so that the backward pass ends at the first layer with weights."""
        next(layer for layer in self.layers if isinstance(layer, Dense)).reads_data = (
            True
        )
        return self

    def initial(self, rng):
        return {
            name: values
            for layer in self.layers
            for name, values in layer.initial(rng).items()
        }

    def __call__(self, weights, x, rng=None):
        steps = []
        for layer in self.layers:
            x, step = layer(weights, x, rng)
            steps.append(step)

        def backward(dy, gradients):
            for step in reversed(steps):
                if (dy := step(dy, gradients)) is None:
                    break
            return dy

        return x, backward


def build_mlp(
    sizes: Sequence[int], between: Layer, prefix: str = "l", first: int = 1
) -> Sequential:
    """Dense layers `l1`, `l2`, ... from `sizes[0]` inputs to `sizes[-1]` linear outputs."""
    dense = [
        Dense(f"{prefix}{number}", *shape)
        for number, shape in enumerate(pairwise(sizes), first)
    ]
    return Sequential(*[layer for each in dense for layer in (each, between)][:-1])
