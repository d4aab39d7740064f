"""Fit a convex model on a bounded sample by training one shard per task and averaging the weights."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from factorloom.plans.batches import matrix, column_to_numpy, to_table
from factorloom.plans.sizing import collect_bounded

_HASH_RANGE = 2**53


def sample_distinct(df: DataFrame, fraction: float) -> DataFrame:
    """Deterministically sample a `fraction` of the distinct rows by row hash, which is added as column `draw`."""
    hashed_df = df.withColumn("draw", pmod(xxhash64(*df.columns), lit(_HASH_RANGE)))
    return hashed_df.filter(
        col("draw") < math.ceil(min(1.0, fraction) * _HASH_RANGE)
    ).distinct()


def fit_on_sample(
    examples: DataFrame,
    num_examples: int,
    fit_fn: Callable[[pa.Table], np.ndarray],
    max_rows: int,
    rows_per_shard: int,
) -> np.ndarray | None:
    """Sample at most `max_rows` examples, run `fit_fn` on each shard and average the results, weighted by row count.

    Return None if the sample is empty.
    """
    num_shards = max(1, math.ceil(min(num_examples, max_rows) / rows_per_shard))

    def fit_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            shard = (
                pa.Table.from_batches(batches)
                .sort_by("draw")
                .slice(0, max_rows // num_shards)
            )
            yield from to_table(
                {"rows": np.array([shard.num_rows]), "weights": fit_fn(shard)[None]}
            ).to_batches()

    sample = sample_distinct(examples, max_rows / max(1, num_examples))
    sharded = sample.repartitionById(num_shards, (col("draw") % num_shards).cast("int"))
    models = collect_bounded(
        sharded.mapInArrow(fit_shard, "rows bigint, weights array<double>"),
        num_shards,
        "fitted shards",
    )
    return (
        np.average(
            matrix(models, "weights"), axis=0, weights=column_to_numpy(models, "rows")
        )
        if models.num_rows
        else None
    )


def minimize(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    num_weights: int,
    steps: int,
    rate: float,
) -> np.ndarray:
    """Run Adam from zero-initialised weights, with the learning rate decaying linearly from `rate` towards zero."""
    weights, first_moment, second_moment = np.zeros((3, num_weights))
    for step in range(1, steps + 1):
        grad = gradient_fn(weights)
        first_moment += 0.2 * (grad - first_moment)
        second_moment += 0.1 * (grad**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.8**step)
            / (np.sqrt(second_moment / (1 - 0.9**step)) + 1e-8)
        )
        weights -= rate * (1 - (step - 1) / steps) * direction
    return weights
