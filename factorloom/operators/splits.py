"""Exact-size holdout splits, folds and shuffles that are independent of partitioning and row order.

A split orders rows by a hash of their unique integer key and computes exact cutoff values.
Rows are then labelled by comparison with the cutoffs, so the table itself is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode, expr, lit, when

from factorloom.functions.draws import row_hash
from factorloom.plans.ordering import number_rows, order_statistics

TRAIN = "train"
VALID = "valid"
TEST = "test"


def _exact_share(fraction: float, num_rows: int) -> Fraction:
    """Return fraction * num_rows without rounding error, treating `fraction` as an exact decimal."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"A share must lie between 0 and 1, not {fraction}.")
    return Fraction(str(fraction)) * num_rows


def _shuffle_key(key_col: str, seed: str) -> Column:
    return row_hash(seed, col(key_col).cast("bigint"))


def _assign_splits(
    df: DataFrame,
    sort_key: Column,
    splits: Sequence[object],
    get_sizes: Callable[[int], Sequence[int]],
) -> Column:
    """Assign rows to `splits` in `sort_key` order. `get_sizes(n)` sizes all but the last, which gets the remainder."""
    cutoffs = order_statistics(
        df,
        sort_key,
        lit(0),
        lambda counts: {
            stratum: list(accumulate(get_sizes(n))) for stratum, n in counts.items()
        },
    )
    cases = (
        when(sort_key <= cutoff, split)
        for split, (rank, cutoff) in zip(splits, cutoffs.get(0, []))
        if rank
    )
    return coalesce(*cases, lit(splits[-1]))


def split_random(
    df: DataFrame, key_col: str, test_share: float, seed: str = "split"
) -> DataFrame:
    """Add a `split` column: 'test' for ceil(test_share * n) random rows and 'train' for the rest."""
    split = _assign_splits(
        df,
        _shuffle_key(key_col, seed),
        [TEST, TRAIN],
        lambda n: [math.ceil(_exact_share(test_share, n))],
    )
    return df.withColumn("split", split)


def split_sample(
    df: DataFrame, key_col: str, train_share: float, seed: str = "split"
) -> DataFrame:
    """Add a `split` column: 'train' for a sample of round(train_share * n) rows and 'test' for the rest."""
    split = _assign_splits(
        df,
        _shuffle_key(key_col, seed),
        [TRAIN, TEST],
        lambda n: [round(_exact_share(train_share, n))],
    )
    return df.withColumn("split", split)


def split_three_way(
    df: DataFrame,
    key_col: str,
    test_share: float,
    valid_share: float,
    seed: str = "split",
) -> DataFrame:
    """Add a `split` column: 'test' for `test_share` of all rows, 'valid' for `valid_share` of the rest, else 'train'."""

    def get_sizes(n: int) -> list[int]:
        test_size = math.ceil(_exact_share(test_share, n))
        return [test_size, math.ceil(_exact_share(valid_share, n - test_size))]

    return df.withColumn(
        "split",
        _assign_splits(
            df, _shuffle_key(key_col, seed), [TEST, VALID, TRAIN], get_sizes
        ),
    )


def is_in_tail(df: DataFrame, order_col: str, share: float) -> Column:
    """Return a condition matching the last ceil(share * n) rows of `df`, ordered by a unique integer column."""
    return _assign_splits(
        df,
        col(order_col),
        [False, True],
        lambda n: [n - math.ceil(_exact_share(share, n))],
    )


def assign_folds(
    df: DataFrame, key_col: str, num_folds: int, seed: str = "folds"
) -> DataFrame:
    """Add a random, zero-based `fold` column. Fold sizes differ by at most one."""
    fold = _assign_splits(
        df,
        _shuffle_key(key_col, seed),
        range(num_folds),
        lambda n: [(n + i) // num_folds for i in range(num_folds - 1)],
    )
    return df.withColumn("fold", fold)


def allocate_class_quotas(
    class_sizes: Mapping[Hashable, int], share: float
) -> dict[Hashable, int]:
    """Allocate ceil(share * n) rows across classes by the largest remainder method. Ties go to the lower label."""
    num_rows = sum(class_sizes.values())
    total_quota = math.ceil(_exact_share(share, num_rows))
    quotas = {
        label: total_quota * size // num_rows for label, size in class_sizes.items()
    }
    by_remainder = sorted(
        class_sizes,
        key=lambda label: (
            -(total_quota * class_sizes[label] % num_rows),
            label is None,
            label,
        ),
    )
    for label in by_remainder[: total_quota - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def split_stratified(
    df: DataFrame,
    key_col: str,
    label_col: str,
    share: float,
    holdout: str = TEST,
    seed: str = "split",
) -> DataFrame:
    """Add a `split` column with a stratified holdout of ceil(share * n) rows, and each class's `label_quota`."""

    def get_cutoff_ranks(
        class_sizes: Mapping[Hashable, int],
    ) -> dict[Hashable, list[int]]:
        return {
            label: [quota]
            for label, quota in allocate_class_quotas(class_sizes, share).items()
        }

    sort_key = _shuffle_key(key_col, seed)
    cutoffs = order_statistics(df, sort_key, col(label_col), get_cutoff_ranks)
    holdout_rules = [
        (col(label_col).eqNullSafe(label), quota, cutoff)
        for label, [(quota, cutoff)] in cutoffs.items()
        if quota
    ]
    return df.withColumns(
        {
            "label_quota": coalesce(
                *(when(in_class, quota) for in_class, quota, _ in holdout_rules), lit(0)
            ).cast("bigint"),
            "split": coalesce(
                *(
                    when(in_class & (sort_key <= cutoff), holdout)
                    for in_class, _, cutoff in holdout_rules
                ),
                lit(TRAIN),
            ),
        }
    )


def filter_splits(df: DataFrame, *splits: str) -> DataFrame:
    """Return the rows whose `split` is in `splits`."""
    return df.filter(col("split").isin(*splits))


def shuffle_batches(
    df: DataFrame,
    key_col: str,
    epochs: int,
    batch_size: int,
    shuffle: bool = True,
    seed: str = "shuffle",
) -> DataFrame:
    """Repeat the rows for each epoch, adding `epoch_no`, `position` within the epoch, `batch_no` and `n_batches`.

    Each epoch reshuffles the whole table, or is ordered by `key_col` if `shuffle` is false.
    """
    repeated_df = df.withColumn(
        "epoch_no", explode(lit(list(range(epochs))).cast("array<int>"))
    )
    sort_key = (
        row_hash(seed, "epoch_no", col(key_col).cast("bigint"))
        if shuffle
        else col(key_col)
    )
    numbered_df, total_rows = number_rows(
        repeated_df, ["epoch_no", sort_key], "position"
    )
    epoch_size = total_rows // max(epochs, 1)
    return numbered_df.withColumn(
        "position", col("position") - col("epoch_no").cast("bigint") * epoch_size
    ).withColumns(
        {
            "batch_no": expr(f"position div {batch_size:d}"),
            "n_batches": lit(-(-epoch_size // batch_size)).cast("bigint"),
        }
    )
