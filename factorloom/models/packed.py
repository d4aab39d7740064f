"""A small tanh MLP optimized for many small batches, with weights packed into one array and preallocated buffers."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from factorloom.models.products import CACHE_LINE_BYTES, aligned_zeros, split_matmul
from factorloom.plans.batches import Arrays

_VALUES_PER_CACHE_LINE = CACHE_LINE_BYTES // np.dtype(np.float32).itemsize


def _round_up_to_cache_line(num_values: int) -> int:
    return math.ceil(num_values / _VALUES_PER_CACHE_LINE) * _VALUES_PER_CACHE_LINE


class PackedLayout:
    """Memory layout of the weights of `build_mlp(sizes, Tanh())` in a single packed array.

    Each layer's biases are the last row of its matrix. Hidden layer rows are padded to whole cache lines.
    """

    def __init__(self, sizes: Sequence[int]):
        self.sizes = list(sizes)
        widths = [
            *(_round_up_to_cache_line(size + 1) for size in sizes[1:-1]),
            sizes[-1],
        ]
        self.shapes = [
            (input_size + 1, width) for input_size, width in zip(sizes, widths)
        ]
        self.ends = np.cumsum([math.prod(shape) for shape in self.shapes])

    def matrices(self, packed: np.ndarray) -> list[np.ndarray]:
        return [
            segment.reshape(shape)
            for segment, shape in zip(
                np.split(packed.reshape(-1), self.ends), self.shapes
            )
        ]

    def _views(self, packed: np.ndarray) -> Arrays:
        views = {}
        for layer_no, (matrix, size) in enumerate(
            zip(self.matrices(packed), self.sizes[1:]), 1
        ):
            views |= {
                f"l{layer_no}": matrix[:-1, :size],
                f"l{layer_no}_b": matrix[-1:, :size],
            }
        return views

    def pack(self, weights: Arrays) -> np.ndarray:
        packed = aligned_zeros(
            (math.ceil(self.ends[-1] / _VALUES_PER_CACHE_LINE), _VALUES_PER_CACHE_LINE),
            weights["l1"].dtype,
        )
        for name, view in self._views(packed).items():
            view[...] = weights[name]
        return packed

    def unpack(self, packed: np.ndarray) -> Arrays:
        return {name: view.copy() for name, view in self._views(packed).items()}


def _run_matmuls(matmuls: list[tuple]) -> None:
    for args in matmuls:
        np.matmul(*args)


class PackedPasses:
    """Forward and backward passes for batches of exactly `rows` rows. In-place updates to `packed` apply immediately."""

    def __init__(self, layout: PackedLayout, packed: np.ndarray, rows: int):
        def allocate_buffer(num_rows: int, size: int) -> np.ndarray:
            return aligned_zeros(
                (num_rows, _round_up_to_cache_line(size + 1)), packed.dtype
            )

        self._sizes = sizes = layout.sizes
        self._gradient = aligned_zeros(packed.shape, packed.dtype)
        self._weights, self._gradients = layout.matrices(packed), layout.matrices(
            self._gradient
        )
        self._ones = np.ones((1, rows), packed.dtype)
        self._inputs = [allocate_buffer(rows, size) for size in sizes[:-1]]
        self._slopes = [
            aligned_zeros((rows, width), packed.dtype) for _, width in layout.shapes
        ]
        self._turned = [
            allocate_buffer(output_size, input_size)
            for input_size, output_size in pairwise(sizes)
        ]
        self._forward = []
        self._to_weights = []
        self._to_inputs = []
        for x, size, weights, y in zip(
            self._inputs, sizes, self._weights, self._inputs[1:]
        ):
            self._forward.append(split_matmul(x[:, : size + 1], weights, y))
        for x, size, dy, gradients in zip(
            self._inputs, sizes, self._slopes, self._gradients
        ):
            self._to_weights.append(split_matmul(x[:, :size].T, dy, gradients[:-1]))
        for dy, weights_t, dx in zip(self._slopes[1:], self._turned[1:], self._slopes):
            self._to_inputs.append(split_matmul(dy[:, : len(weights_t)], weights_t, dx))

    def forward(self, x: np.ndarray) -> np.ndarray:
        self._inputs[0][:, : self._sizes[0]] = x
        for (inputs, y), size, matmuls in zip(
            pairwise(self._inputs), self._sizes, self._forward
        ):
            # A trailing input of 1 makes the matmul add the biases.
            inputs[:, size] = 1
            _run_matmuls(matmuls)
            np.tanh(y, out=y)
        return (
            self._inputs[-1][:, : self._sizes[-2]] @ self._weights[-1][:-1]
            + self._weights[-1][-1]
        )

    def backward(self, d_output: np.ndarray) -> np.ndarray:
        """Return the packed weight gradient, given the output gradient of the latest forward pass.

        Overwrites the cached activations, so it can only be called once per forward pass.
        """
        self._slopes[-1][...] = d_output
        for layer in reversed(range(len(self._weights))):
            input_size, output_size = self._sizes[layer : layer + 2]
            _run_matmuls(self._to_weights[layer])
            np.matmul(
                self._ones,
                self._slopes[layer][:, :output_size],
                self._gradients[layer][-1:, :output_size],
            )
            self._gradients[layer][-1, output_size:] = 0
            if layer:
                x = self._inputs[layer]
                dx = self._slopes[layer - 1]
                self._turned[layer][:, :input_size] = self._weights[layer][
                    :-1, :output_size
                ].T
                _run_matmuls(self._to_inputs[layer - 1])
                dx *= np.subtract(1, np.square(x, out=x), out=x)
        return self._gradient
