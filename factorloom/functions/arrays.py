"""Expressions over array columns: vector algebra, reductions and reshaping."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_position,
    coalesce,
    exp,
    from_json,
    lit,
    log,
    map_from_arrays,
    nullif,
    sequence,
    sqrt,
    transform,
    try_element_at,
    zip_with,
)

from factorloom.functions.numeric import total

# Replaces the norm of a zero vector, so its cosine similarity with any vector is 0.
NORM_EPSILON = 1e-10


def constant(values: object, data_type: str) -> Column:
    """Build a nested literal of any size in one call; the optimizer constant-folds it."""
    return from_json(lit(json.dumps(values)), data_type, {"mode": "FAILFAST"})


def lookup(key: Column, mapping: Mapping[str, object], value_type: str) -> Column:
    """Look up a string key in a small mapping, returning null if it is missing."""
    keys = constant(list(mapping), "array<string>")
    return try_element_at(
        map_from_arrays(keys, constant(list(mapping.values()), f"array<{value_type}>")),
        key,
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once per row even if it is referenced inside an array lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


def is_valid_vector(vector: Column, size: int) -> Column:
    """Check that the vector has exactly `size` non-null, finite elements. Never returns null.

    Avoids lambdas, which do not support codegen. Instead it relies on Spark ordering NaN above all other values,
    and on `array_contains` returning null when there is no match and an element is null.
    """
    all_finite = ~array_contains(vector, -math.inf) & (array_max(vector) < math.inf)
    return coalesce((F.size(vector) == size) & all_finite, lit(False))


def array_sum(vector: Column) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x)


def multiply(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda a, b: a.cast("double") * b)


def dot(left: Column, right: Column, size: int | None = None) -> Column:
    """Compute the dot product. Passing `size` unrolls the sum, which is several times faster."""
    if size is None:
        return array_sum(multiply(left, right))
    return total(left[i].cast("double") * right[i] for i in range(size))


def norm(vector: Column) -> Column:
    return sqrt(dot(vector, vector))


def unit_length(vector: Column) -> Column:
    """L2-normalize the vector; a zero vector stays zero."""
    safe_norm = coalesce(nullif(norm(vector), lit(0.0)), lit(NORM_EPSILON))
    return bind_once(
        safe_norm, lambda divisor: transform(vector, lambda x: x / divisor)
    )


def argmax(vector: Column) -> Column:
    """Return the zero-based index of the first maximum."""
    return (array_position(vector, array_max(vector)) - 1).cast("int")


def log_sum_exp(vector: Column) -> Column:
    """Compute ln(sum(e^x)) without overflowing on large values."""
    return bind_once(
        array_max(vector),
        lambda x_max: x_max
        + log(array_sum(transform(vector, lambda x: exp(x - x_max)))),
    )


def softmax(vector: Column) -> Column:
    return bind_once(
        log_sum_exp(vector), lambda shift: transform(vector, lambda x: exp(x - shift))
    )


def reshape(vector: Column, n_rows: int, n_cols: int) -> Column:
    """Reshape a flat array into `n_rows` arrays of `n_cols` elements. The inverse of `flatten`."""
    starts = sequence(lit(1), lit(n_rows * n_cols), lit(n_cols))
    return bind_once(
        vector,
        lambda flat: transform(starts, lambda start: F.slice(flat, start, n_cols)),
    )


def one_hot(value: Column, vocabulary: Sequence[object]) -> Column:
    """One-hot encode the value over `vocabulary`; null and unknown values produce all zeros."""
    return array(*(value.eqNullSafe(entry) for entry in vocabulary)).cast(
        "array<double>"
    )
