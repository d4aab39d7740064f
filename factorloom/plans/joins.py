"""Lookup joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from factorloom.plans.lineage import pin
from factorloom.plans.sizing import fits_broadcast, get_parallelism

# Number of hash buckets used to count keys, which bounds the size of the hot-key table.
_HASH_SLOTS = 2**18
# Hot keys are salted into groups, sized so that this many add up to the average row count per task.
_SALTS_PER_TASK = 4


def hash_all_columns(df: DataFrame) -> Column:
    """Hash all columns. Maps and variants, which Spark cannot hash, are cast to string first."""
    unhashable_types = ("map<", "variant")
    return xxhash64(
        *(
            (
                col(name).cast("string")
                if any(map(dtype.count, unhashable_types))
                else name
            )
            for name, dtype in df.dtypes
        )
    )


def join_null_safe(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform an equi-join in which null keys match each other. The join keys appear once in the result."""
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(lookup.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    counted: DataFrame | None = None,
) -> DataFrame:
    """Perform a shuffle join, salting each hot key across tasks in proportion to its row count.

    Only lookup rows with hot keys are replicated. `how` must be inner, left, left_semi or left_anti. Key counts
    come from `rows` by default; pass `counted` if it holds the same keys and is cheaper to scan.
    """
    hash_bucket = pmod(
        xxhash64(*(col(key).cast(rows.schema[key].dataType) for key in keys)),
        lit(_HASH_SLOTS),
    )
    counts_df = pin(
        (rows if counted is None else counted)
        .groupBy(hash_bucket.alias("_slot"))
        .count()
    )
    rows_per_salt = (counts_df.agg(F.sum("count")).first()[0] or 0) // (
        _SALTS_PER_TASK * get_parallelism(rows.sparkSession)
    ) + 1
    hot_buckets_df = counts_df.filter(col("count") > rows_per_salt).select(
        "_slot", ceil(col("count") / rows_per_salt).alias("_ways")
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_slot", hash_bucket)
            .join(broadcast(hot_buckets_df), "_slot", "left")
            .drop("_slot")
        )

    salt_count = coalesce("_ways", lit(1))
    salted_df = (
        with_salt_count(rows)
        .withColumn("_salt", pmod(hash_all_columns(rows), salt_count))
        .drop("_ways")
    )
    replicated_lookup_df = (
        with_salt_count(lookup)
        .withColumn("_salt", explode(sequence(lit(0), salt_count - 1)))
        .drop("_ways")
    )
    return join_null_safe(salted_df, replicated_lookup_df, [*keys, "_salt"], how).drop(
        "_salt"
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `lookup` to `rows`, using a broadcast join if it is small enough and a salted shuffle join otherwise.

    Null keys match each other. Both inputs may be read twice, so checkpoint any that is expensive to compute.
    """
    return join_lookups(rows, [(lookup, keys)], how)


def join_lookups(
    rows: DataFrame,
    lookups: Sequence[tuple[DataFrame, Sequence[str]]],
    how: str = "left",
) -> DataFrame:
    """Join several (lookup, keys) pairs as in `join_lookup`, without recomputing earlier joins to detect hot keys."""
    joined_df = rows
    for lookup, keys in lookups:
        if fits_broadcast(lookup):
            joined_df = join_null_safe(joined_df, broadcast(lookup), keys, how)
        else:
            joined_df = salted_join(joined_df, lookup, keys, how, counted=rows)
    return joined_df
