"""Stateless feature transforms: bucketing, hashing, feature crosses and fixed embeddings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, array_repeat, coalesce, concat, lit, when

from factorloom.functions.arrays import lookup
from factorloom.functions.draws import uniform_int


def bucketize(value: Column, boundaries: Sequence[float]) -> Column:
    """Return the bucket index: the number of ascending `boundaries` at or below the value. Nulls stay null."""
    bucket = when(value.isNull(), None)
    for index, boundary in enumerate(boundaries):
        bucket = bucket.when(value < boundary, index)
    return bucket.otherwise(len(boundaries))


def hash_bucket(n_buckets: int, *values: Column) -> Column:
    """Hash a category or ordered feature cross to a zero-based bucket, or null if any input is null or empty."""
    strings = [value.cast("string") for value in values]
    all_present = lit(True)
    for string in strings:
        all_present &= string != ""
    return when(all_present, uniform_int(n_buckets, "bucket", *strings))


def embed(value: Column, embeddings: Mapping[str, Sequence[float]], dim: int) -> Column:
    """Look up a category's embedding in a small vocabulary. Null and unknown values map to the zero vector."""
    return coalesce(
        lookup(value, embeddings, "array<double>"), array_repeat(lit(0.0), dim)
    )


def assemble_features(
    scalars: Mapping[str, Column], arrays: Mapping[str, Column]
) -> Column:
    """Concatenate scalar and array features into one vector, sorted by feature name."""
    features = {name: array(value) for name, value in scalars.items()} | dict(arrays)
    return concat(*(features[name].cast("array<double>") for name in sorted(features)))
