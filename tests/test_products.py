"""Check blocked matrix products against direct NumPy matrix multiplication."""

import numpy as np
import pytest

from factorloom.models.products import (
    CACHE_LINE_BYTES,
    aligned_copy,
    blocked_matmul,
    sum_outer_products,
)
from tests.compare import close


@pytest.mark.parametrize(
    ("rows", "terms", "columns"),
    [(1, 1, 1), (96, 288, 64), (101, 449, 32), (50, 1400, 500)],
)
def test_blocked_matmul_matches_numpy(rows, terms, columns):
    rng = np.random.default_rng(0)
    a = rng.normal(size=(rows, terms))
    b = rng.normal(size=(terms, columns))
    assert close(blocked_matmul(a, b), a @ b) and close(
        blocked_matmul(np.asfortranarray(a), b), a @ b
    )


@pytest.mark.parametrize("rows", [1, 448, 4480, 4481])
def test_sum_outer_products_matches_numpy(rows):
    rng = np.random.default_rng(0)
    a = rng.normal(size=(rows, 9))
    b = rng.normal(size=(rows, 32))
    assert close(sum_outer_products(a, b), a.T @ b)


def test_aligned_copies_start_on_cache_lines():
    for length in range(1, 20):
        values = np.arange(length, dtype=np.float32)
        copy = aligned_copy(values)
        assert (
            copy.ctypes.data % CACHE_LINE_BYTES == 0
            and copy.dtype == values.dtype
            and np.array_equal(copy, values)
        )
