"""Per-batch matrix multiplication, blocked and memory-aligned for CPU cache efficiency."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

CACHE_LINE_BYTES = 64
# NumPy's BLAS computes products of up to this many terms directly. For larger ones it first copies both operands.
_MAX_DIRECT_TERMS = 10**6
# BLAS also accumulates long float32 sums in blocks of this size, so using the same blocks preserves its rounding.
_BLOCK_SIZE = 448
_BLOCK_SIZE_STEP = 16
_ROWS_PER_TILE = 6
_MAX_REUSED_BYTES = 31 * 2**20


def aligned_empty(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate an uninitialized, cache-line-aligned array so that vector loads never span two cache lines."""
    buffer = np.empty(
        math.prod(shape) * np.dtype(dtype).itemsize + CACHE_LINE_BYTES, np.uint8
    )
    return np.ndarray(shape, dtype, buffer, -buffer.ctypes.data % CACHE_LINE_BYTES)


def aligned_zeros(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    zeros = aligned_empty(shape, dtype)
    zeros.fill(0)
    return zeros


def aligned_copy(values: np.ndarray) -> np.ndarray:
    copy = aligned_empty(values.shape, values.dtype)
    copy[...] = values
    return copy


def reuse_freed_memory() -> None:
    """Make the allocator retain freed memory instead of returning it to the OS, avoiding page faults on every batch.

    glibc malloc retains up to twice the size of the largest block freed so far. The block allocated here is never accessed.
    """
    np.empty(_MAX_REUSED_BYTES, np.uint8)


def parts(length: int) -> Iterator[slice]:
    """Yield slices that split a reduction axis into blocks of bounded size, the last two roughly equal."""
    start = 0
    while (remaining := length - start) > 0:
        size = (
            remaining
            if remaining <= _BLOCK_SIZE
            else min(
                _BLOCK_SIZE,
                math.ceil(remaining // 2 / _BLOCK_SIZE_STEP) * _BLOCK_SIZE_STEP,
            )
        )
        yield slice(start, start + size)
        start += size


def split_matmul(
    a: np.ndarray, b: np.ndarray, out: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Return `np.matmul` argument tuples that together write `a @ b` to `out` in row blocks. All arrays are views."""
    block_rows = _MAX_DIRECT_TERMS // b.size // _ROWS_PER_TILE * _ROWS_PER_TILE
    if not 0 < block_rows < len(a):
        return [(a, b, out)]
    split = len(a) - len(a) % block_rows
    stacked = (
        a[:split].reshape(-1, block_rows, a.shape[1]),
        b,
        out[:split].reshape(-1, block_rows, out.shape[1]),
    )
    return [stacked] if split == len(a) else [stacked, (a[split:], b, out[split:])]


def blocked_matmul(
    a: np.ndarray, b: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Compute `a @ b` in blocks for a narrow `b`. Fastest when the rows of `b` are cache-line-aligned."""
    if out is None:
        out = aligned_empty((len(a), b.shape[1]), np.result_type(a, b))
    scratch = aligned_empty(out.shape, out.dtype) if len(b) > _BLOCK_SIZE else None
    for block in parts(len(b)):
        for matmul_args in split_matmul(
            a[:, block], b[block], scratch if block.start else out
        ):
            np.matmul(*matmul_args)
        if block.start:
            out += scratch
    return out


def sum_outer_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute `a.T @ b` for two tall-and-skinny matrices."""
    if len(a) % _BLOCK_SIZE or a.size * b.shape[1] <= _MAX_DIRECT_TERMS:
        return a.T @ b
    return (
        a.reshape(-1, _BLOCK_SIZE, a.shape[1]).swapaxes(1, 2)
        @ b.reshape(-1, _BLOCK_SIZE, b.shape[1])
    ).sum(axis=0)
