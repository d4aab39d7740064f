"""Row numbers, running totals and order statistics without a window over an entire table or group.

Rows are range-partitioned on the group and order keys together, so a skewed group spans many tasks.
Each partition is processed independently and then offset by the totals of the preceding partitions.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    explode,
    floor,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from factorloom.functions.arrays import constant
from factorloom.plans.joins import join_null_safe
from factorloom.plans.lineage import pin
from factorloom.plans.sizing import collect_bounded, get_partition_count

RANGE_COLUMN = "_range"
# `monotonically_increasing_id` stores the row's position within its partition in the lower 33 bits.
_POSITION_MASK = 2**33 - 1
_HISTOGRAM_BITS = 11
_MAX_HISTOGRAM_ROWS = 2**21


class NumberedRows(NamedTuple):
    rows: DataFrame
    count: int


def partition_by_range(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Repartition `df` into balanced, ascending ranges of `keys` and store the partition ID in `RANGE_COLUMN`.

    Every action resamples the range boundaries, so checkpoint the result before reading it twice.
    """
    return df.repartitionByRange(*keys).withColumn(RANGE_COLUMN, spark_partition_id())


def number_rows(
    df: DataFrame, order_cols: Sequence[Column | str], output_col: str, start: int = 0
) -> NumberedRows:
    """Assign consecutive row numbers from `start`, ordered by `order_cols`, which must have no ties."""
    position = monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    partitioned_df = pin(
        partition_by_range(df, order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn(output_col, position)
    )
    partition_sizes = dict(partitioned_df.groupBy(RANGE_COLUMN).count().collect())
    offsets = list(
        accumulate(
            (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
            initial=start,
        )
    )
    numbered_df = partitioned_df.withColumn(
        output_col,
        col(output_col) + constant(offsets, "array<bigint>")[col(RANGE_COLUMN)],
    )
    return NumberedRows(numbered_df.drop(RANGE_COLUMN), sum(partition_sizes.values()))


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    **exprs: Column,
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each named expression.

    `order_cols` must have no ties within a group. The result keeps `RANGE_COLUMN`, so a later call whose
    group and order keys form the same sequence can reuse the range partitioning.
    """
    partitioned_df = window_input_df = df
    if RANGE_COLUMN not in df.columns:
        partitioned_df = pin(partition_by_range(df, [*group_cols, *order_cols]))
        # The window would otherwise hash-partition the ranges, assigning several to the same task.
        window_input_df = partitioned_df.repartitionById(
            max(1, get_partition_count(partitioned_df)), RANGE_COLUMN
        )
    prior_ranges_window = (
        Window.partitionBy(*group_cols)
        .orderBy(RANGE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_cols = {name: f"_carried_{name}" for name in exprs}
    # Safe to broadcast: only a group continuing from an earlier range has an offset, so there are fewer rows than ranges.
    offsets_df = (
        partitioned_df.groupBy(*group_cols, RANGE_COLUMN)
        .agg(*(F.sum(expr).alias(offset_cols[name]) for name, expr in exprs.items()))
        .withColumns(
            {
                offset_col: F.sum(offset_col).over(prior_ranges_window)
                for offset_col in offset_cols.values()
            }
        )
        .dropna(how="all", subset=list(offset_cols.values()))
    )
    running_window = (
        Window.partitionBy(*group_cols, RANGE_COLUMN)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.sum(expr).over(running_window) + zeroifnull(offset_cols[name])
        for name, expr in exprs.items()
    }
    return (
        join_null_safe(
            window_input_df, broadcast(offsets_df), [*group_cols, RANGE_COLUMN]
        )
        .withColumns(totals)
        .drop(*offset_cols.values())
    )


def trailing_mean(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    preceding: int,
    output_col: str,
) -> DataFrame:
    """Add the moving average of `value_col` over the current row and up to `preceding` earlier rows in its group.

    Groups are split into blocks, and the last rows of each block are replicated into the next to complete its windows.
    """
    block_size = 32 * (preceding + 1)
    numbered_df = with_running_totals(df, group_cols, order_cols, _row=lit(1))
    primary_block = floor(col("_row") / block_size)
    last_block = floor((col("_row") + preceding) / block_size)
    trailing_window = (
        Window.partitionBy(*group_cols, "_block")
        .orderBy("_row")
        .rowsBetween(-preceding, 0)
    )
    return (
        numbered_df.withColumn("_block", explode(sequence(primary_block, last_block)))
        .withColumn(output_col, avg(value_col).over(trailing_window))
        .filter(col("_block") == primary_block)
        .drop("_row", "_block", RANGE_COLUMN)
    )


class _RankSearch(NamedTuple):
    """Search state: the target is the `rank`-th smallest value (one-based) in the interval [`low`, `high`]."""

    rank: int
    low: int
    high: int


def _histograms(df: DataFrame) -> dict[Hashable, list[tuple[int, int, int]]]:
    """Collect one histogram per `owner`: the (min, max, count) of `value` for each `bucket`, in ascending order."""
    buckets_df = (
        df.groupBy("owner", "bucket")
        .agg(F.min("value"), F.max("value"), F.count("*"))
        .drop("bucket")
    )
    histograms = defaultdict(list)
    for key, *bucket in zip(
        *collect_bounded(buckets_df, _MAX_HISTOGRAM_ROWS, "histogram buckets")
        .to_pydict()
        .values()
    ):
        histograms[key].append(tuple(bucket))
    return {key: sorted(buckets) for key, buckets in histograms.items()}


def _narrow_search(rank: int, histogram: Sequence[tuple[int, int, int]]) -> _RankSearch:
    for low, high, count in histogram:
        if rank <= count:
            return _RankSearch(
                rank, high if rank == count else low, low if rank == 1 else high
            )
        rank -= count
    raise ValueError("The rank lies beyond the last row.")


def order_statistics(
    df: DataFrame,
    value: Column,
    stratum: Column,
    get_ranks: Callable[[Mapping[Hashable, int]], Mapping[Hashable, Sequence[int]]],
) -> dict[Hashable, list[tuple[int, int | None]]]:
    """Find exact k-th smallest values of an integer expression without sorting or shuffling the input rows.

    `get_ranks` maps stratum sizes to the ranks to find in each stratum. The result pairs each rank with its
    value, or None for rank 0. Each pass counts the candidates in about 2,000 buckets and narrows the search
    to one bucket, so a trillion rows take four passes.
    """
    values_df = df.select(stratum.alias("stratum"), value.cast("bigint").alias("value"))
    coarse_histograms = _histograms(
        values_df.withColumns(
            {
                "owner": col("stratum"),
                "bucket": shiftright("value", 64 - _HISTOGRAM_BITS),
            }
        )
    )
    target_ranks = get_ranks(
        {
            key: sum(count for _, _, count in histogram)
            for key, histogram in coarse_histograms.items()
        }
    )
    searches = {
        (key, rank): _narrow_search(rank, coarse_histograms[key])
        for key, ranks in target_ranks.items()
        for rank in ranks
        if rank
    }

    def build_candidate(search_id: int, key: Hashable, search: _RankSearch) -> Column:
        shift = max(0, (search.high - search.low).bit_length() - _HISTOGRAM_BITS)
        is_candidate = col("stratum").eqNullSafe(key) & col("value").between(
            search.low, search.high
        )
        return struct(
            when(is_candidate, search_id).alias("owner"),
            shiftright("value", shift).alias("bucket"),
        )

    while unresolved := [
        target for target, search in searches.items() if search.low < search.high
    ]:
        candidates = array(
            *(
                build_candidate(i, target[0], searches[target])
                for i, target in enumerate(unresolved)
            )
        )
        refined_histograms = _histograms(
            values_df.select("value", inline(candidates)).dropna(subset="owner")
        )
        searches.update(
            {
                target: _narrow_search(searches[target].rank, refined_histograms[i])
                for i, target in enumerate(unresolved)
            }
        )
    return {
        key: [(rank, searches[key, rank].low if rank else None) for rank in ranks]
        for key, ranks in target_ranks.items()
    }
