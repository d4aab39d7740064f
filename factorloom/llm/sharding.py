"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

The shard depends only on the key and the shard count, so no lookup table is needed. When shards are added, rows
move only to the new shards, and only in proportion to the number added.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    spark_partition_id,
    xxhash64,
)

from factorloom.llm.rows import AliasedFrame
from factorloom.plans.joins import hash_all_columns
from factorloom.plans.ordering import number_rows

# The multiplier of the published algorithm's linear congruential generator.
_MULTIPLIER = 2862933555777941757


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard of each 64-bit key, in about log(num_shards) iterations per key."""
    states = keys.astype(np.uint64)
    shard_ids = np.zeros(len(keys), np.int32)
    active = np.arange(len(keys))
    while len(active):
        states = states * np.uint64(_MULTIPLIER) + np.uint64(1)
        next_shards = (
            (shard_ids[active] + 1) * (2.0**31 / ((states >> np.uint64(33)) + 1))
        ).astype(np.int64)
        in_range = next_shards < num_shards
        active = active[in_range]
        states = states[in_range]
        shard_ids[active] = next_shards[in_range]
    return shard_ids


def shard_for_key(key: Column, num_shards: int) -> Column:
    """Return the zero-based shard for a key of any hashable type. Null is treated as a regular key."""
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")

    def compute_shards(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(), num_shards))

    return arrow_udf(compute_shards, "int")(xxhash64(key))


def assign_shards(
    docs: DataFrame, num_shards: int, num_new_shards: int = 1, key_col: str = "doc_id"
) -> DataFrame:
    """Assign each row a shard and a position within it.

    Adds or replaces `shard`, `slot` (contiguous from 0 per shard, in deterministic pseudo-random order) and
    `grown_shard`, the row's shard after adding `num_new_shards`. The result is range-partitioned by shard and
    slot, so a large shard, or even a single hot key, is spread across many tasks.

    The shard depends only on the key; other columns may hold anything, including nulls and long texts. Rows with
    the same key, including null, share a shard, and every row gets a unique slot, even duplicates. Empty input
    produces no rows.
    """
    aliased = AliasedFrame(docs)
    sharded_df = aliased.rows.withColumns(
        {
            "shard": shard_for_key(aliased[key_col], num_shards),
            "grown_shard": shard_for_key(aliased[key_col], num_shards + num_new_shards),
            "draw": xxhash64(lit("slot"), aliased[key_col]),
            "content": hash_all_columns(aliased.rows),
            "origin": spark_partition_id(),
        }
    )
    numbered_df = number_rows(
        sharded_df, ["shard", "draw", "content", "origin"], "place"
    ).rows
    offsets_df = numbered_df.groupBy("shard").agg(F.min("place").alias("first"))
    result_df = numbered_df.join(broadcast(offsets_df), "shard").withColumn(
        "slot", col("place") - col("first")
    )
    return aliased.release(result_df, "shard", "slot", "grown_shard")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by shard and sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
