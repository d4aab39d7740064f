"""Deterministic random sampling based only on a seed and a row's keys.

Unlike `rand` and `randn`, the results are stable across repartitioning and task retries.
Different seeds produce independent samples.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    cos,
    lit,
    log,
    pmod,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

from factorloom.functions.numeric import total

_FRACTION_BITS = 52


def row_hash(seed: str, *keys: Column | str) -> Column:
    """Compute a seeded 64-bit hash. It is collision-free for a single integer key, so distinct IDs never tie."""
    return xxhash64(lit(seed), *keys)


def uniform(seed: str, *keys: Column | str) -> Column:
    """Sample uniformly from the open interval (0, 1)."""
    return (
        shiftrightunsigned(row_hash(seed, *keys), 64 - _FRACTION_BITS) + 0.5
    ) / float(2**_FRACTION_BITS)


def uniform_int(bound: Column | int, seed: str, *keys: Column | str) -> Column:
    """Sample an integer uniformly from [0, bound)."""
    return pmod(row_hash(seed, *keys), lit(bound)).cast("int")


def normal(seed: str, *keys: Column | str) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = sqrt(-2 * log(uniform(f"{seed}/radius", *keys)))
    return radius * cos(2 * math.pi * uniform(f"{seed}/angle", *keys))


def normal_vector(size: int, seed: str, *keys: Column | str) -> Column:
    return array(*(normal(f"{seed}/{i}", *keys) for i in range(size)))


def correlated_normals(
    mean: Sequence[float],
    covariance: Sequence[Sequence[float]],
    seed: str,
    *keys: Column | str,
) -> list[Column]:
    """Sample from a multivariate normal distribution, returning one column per dimension."""
    standard_normals = [normal(f"{seed}/{i}", *keys) for i in range(len(mean))]
    cholesky_factor = np.linalg.cholesky(covariance).tolist()
    return [
        mu + total(coef * z for coef, z in zip(row, standard_normals) if coef)
        for mu, row in zip(mean, cholesky_factor)
    ]
