"""Hilbert curve indexing, where consecutive indices always map to adjacent grid cells."""

from __future__ import annotations

import numpy as np


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of `coords` using Skilling's transform (2004).

    Coordinates must be less than 2**bits, and the index must fit in 63 bits.
    """
    axes = np.array(coords.T, np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            current_bit = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - current_bit)
            axes[0] ^= swap_mask | low_mask * current_bit
            axis ^= swap_mask
    keys, parity = np.zeros((2, len(coords)), np.int64)
    # The interleaved bits are the Gray code of the Hilbert index.
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            parity ^= axis >> level & 1
            keys = keys << 1 | parity
    return keys
