"""Column profiles, quantiles, histograms and previews."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    desc,
    expr,
    first,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    percentile_approx,
    posexplode,
    sqrt,
    try_divide,
    when,
)

from factorloom.functions.arrays import constant
from factorloom.functions.numeric import finite_or_null
from factorloom.operators.columns import bucketize
from factorloom.operators.ranking import top_k_rows
from factorloom.plans.lineage import pin
from factorloom.plans.ordering import partition_by_range, with_running_totals
from factorloom.sources.tables import create_small_table

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
_COLUMNS_PER_SCAN = 50


def null_counts(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    return (
        df.agg(*(count_if(isnull(name)).alias(name) for name in columns))
        .first()
        .asDict()
    )


def as_vector(columns: Sequence[str]) -> Column:
    """Combine any number of numeric columns into one array of doubles."""
    return expr(
        "array({})".format(", ".join(f"double(`{name}`)" for name in columns))
    ).cast("array<double>")


def unpivot_non_zero(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot non-zero cells into rows of zero-based `column_no` and `value`. Non-finite values become null.

    Wide tables are mostly zeros, and the number of zeros can be derived from the row count.

    Columns are read in small groups. With a columnar file, each scan then reads only its own columns and keeps
    vectorized reads and whole-stage code generation, which are lost with hundreds of columns.
    """

    def unpivot_group(start: int) -> DataFrame:
        names = columns[start : start + _COLUMNS_PER_SCAN]
        column_nos = constant(list(range(start, start + len(names))), "array<int>")
        exploded_df = df.select(posexplode(as_vector(names)).alias("place", "value"))
        return exploded_df.filter("value IS DISTINCT FROM 0").select(
            get(column_nos, "place").alias("column_no"), "value"
        )

    unpivoted_df = reduce(
        DataFrame.union, map(unpivot_group, range(0, len(columns), _COLUMNS_PER_SCAN))
    )
    return unpivoted_df.withColumn("value", finite_or_null(col("value")))


def summarize_counts(
    value_counts_df: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute per-column counts, mean, sample std, min, max and exact quantiles from (column_no, value, count) rows.

    Distinct values are range-partitioned for ranking, so no task has to hold an entire column.
    """
    counts_df = pin(partition_by_range(value_counts_df, ["column_no", "value"]))
    value, count = col("value"), col("count")
    non_null_count = when(value.isNotNull(), count).otherwise(0)
    # Safe to broadcast: one row per column, so the schema bounds its size.
    totals_df = counts_df.groupBy("column_no").agg(
        F.sum(non_null_count).alias("n"),
        try_divide(F.sum(value * count), F.sum(non_null_count)).alias("mean"),
    )
    ranked_df = with_running_totals(
        counts_df, ["column_no"], ["value"], upto=non_null_count
    ).join(broadcast(totals_df), "column_no")
    n = col("n")

    def interpolate_quantile(probability: float) -> Column:
        position = (n - 1) * probability
        lower, upper = (
            F.min(when(col("upto") > round_fn(position), value))
            for round_fn in (floor, ceil)
        )
        return lower + (upper - lower) * (position - floor(position))

    sum_of_squares = when(
        F.min(value) < F.max(value), F.sum(count * (value - col("mean")) ** 2)
    ).otherwise(0.0)
    return ranked_df.groupBy("column_no", "n").agg(
        F.sum(count - non_null_count).alias("n_missing"),
        first("mean").alias("mean"),
        when(n > 1, sqrt(sum_of_squares / (n - 1))).alias("std"),
        F.min(value).alias("minimum"),
        *(
            interpolate_quantile(probability).alias(name)
            for name, probability in quantiles.items()
        ),
        F.max(value).alias("maximum"),
    )


def _build_column_lookup(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return create_small_table(
        df.sparkSession, enumerate(columns), "column_no int, feature string"
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one summary row per column, with exact quartiles. Null and non-finite values count only in `n_missing`."""
    names_df = _build_column_lookup(df, columns)
    non_zero_counts_df = (
        unpivot_non_zero(df, columns).groupBy("column_no", "value").count()
    )
    zero_counts_df = (
        names_df.select("column_no", lit(df.count()).alias("count"))
        .union(non_zero_counts_df.select("column_no", -col("count")))
        .groupBy("column_no")
        .agg(lit(0.0).alias("value"), F.sum("count").alias("count"))
        .filter(col("count") > 0)
    )
    summary_df = summarize_counts(
        non_zero_counts_df.unionByName(zero_counts_df), QUARTILES
    )
    return (
        names_df.join(broadcast(summary_df), "column_no", "left")
        .drop("column_no")
        .fillna(0, ["n", "n_missing"])
    )


def approximate_quartiles(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.002
) -> DataFrame:
    """Compute exact counts and approximate quartiles in one pass. Each estimate is an actual value from its column.

    The quantile sketch covers only non-zero values. Each quartile's rank is then located below, among or above the zeros.
    """
    accuracy = math.ceil(2 / rank_error)
    probabilities = constant(
        [step / accuracy for step in range(accuracy + 1)], "array<double>"
    )
    sketches_df = (
        unpivot_non_zero(df, columns)
        .groupBy("column_no")
        .agg(
            F.count("value").alias("sketched"),
            count_if(col("value") < 0).alias("negative"),
            count_if(isnull("value")).alias("n_missing"),
            percentile_approx("value", probabilities, accuracy).alias("grid"),
        )
    )
    n = df.count() - col("n_missing")
    zero_count = n - col("sketched")

    def get_sketch_value(rank: Column) -> Column:
        return get(
            "grid", F.round(try_divide(rank - 0.5, "sketched") * accuracy).cast("int")
        )

    def estimate_quartile(probability: float) -> Column:
        # If the column contains zeros, clamp the estimate so that sketch error cannot flip its sign.
        rank = ceil(n * probability)
        zero_bound = when(zero_count > 0, 0.0)
        return (
            when(rank <= col("negative"), least(get_sketch_value(rank), zero_bound))
            .when(
                rank > col("negative") + zero_count,
                greatest(get_sketch_value(rank - zero_count), zero_bound),
            )
            .otherwise(0.0)
        )

    named_sketches_df = (
        _build_column_lookup(df, columns)
        .join(broadcast(sketches_df), "column_no", "left")
        .fillna(0)
    )
    quartiles = (
        estimate_quartile(probability).alias(name)
        for name, probability in QUARTILES.items()
    )
    return named_sketches_df.select("feature", n.alias("n"), "n_missing", *quartiles)


def histogram(df: DataFrame, value_col: str, num_bins: int) -> DataFrame:
    """Return `bin_no`, `lower_edge`, `upper_edge` and `n` for equal-width bins over a column of finite values.

    Each bin includes its lower edge, and the last also includes its upper edge. Empty bins are kept.
    The range of a constant column is extended by 0.5 on each side.
    """
    low, high = df.agg(F.min(value_col), F.max(value_col)).first()
    if low is None:
        return create_small_table(
            df.sparkSession,
            [],
            "bin_no int, lower_edge double, upper_edge double, n bigint",
        )
    margin = 0.5 if low == high else 0.0
    edges = np.linspace(low - margin, high + margin, num_bins + 1).tolist()
    binned_df = (
        df.dropna(subset=value_col)
        .select(bucketize(col(value_col), edges[1:-1]), lit(1))
        .toDF("bin_no", "n")
    )
    all_bins_df = df.sparkSession.range(0, num_bins, 1, 1).select(
        col("id").cast("int"), lit(0)
    )
    edge_array = constant(edges, "array<double>")
    bin_no = col("bin_no")
    return (
        binned_df.union(all_bins_df)
        .groupBy("bin_no")
        .agg(
            edge_array[bin_no].alias("lower_edge"),
            edge_array[bin_no + 1].alias("upper_edge"),
            F.sum("n").alias("n"),
        )
    )


def head_and_tail(df: DataFrame, order_col: str, num_rows: int) -> DataFrame:
    """Return the first and last `num_rows` rows by a unique column, with their `side` and one-based `position`."""
    dfs_by_side = {"head": df, "tail": df.orderBy(desc(order_col)).limit(num_rows)}
    head_df, tail_df = (
        top_k_rows(side_df, [col(order_col)], num_rows, "position").select(
            lit(side).alias("side"), "position", *df.columns
        )
        for side, side_df in dfs_by_side.items()
    )
    return head_df.unionByName(tail_df)
