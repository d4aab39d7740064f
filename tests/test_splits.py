import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from factorloom.jobs.census import census_shuffle_batches, census_split_stratified
from factorloom.jobs.ratings import ratings_split_weights
from factorloom.operators import splits
from tests.compare import collect_by_key, query_records


def _sizes(df, column="split") -> Counter:
    return Counter(row[0] for row in df.select(column).collect())


@pytest.mark.parametrize("n", [0, 1, 10, 5003])
def test_splits_have_exact_sizes(spark, n):
    df, n_test = spark.range(n), -(-n // 5)
    n_valid = -(-(n - n_test) // 5)
    assert _sizes(splits.split_random(df, "id", 0.3))["test"] == -(-3 * n // 10)
    assert _sizes(splits.split_sample(df, "id", 0.8))["train"] == round(4 * n / 5)
    three_way_sizes = _sizes(splits.split_three_way(df, "id", 0.2, 0.2))
    assert three_way_sizes == Counter(
        test=n_test, valid=n_valid, train=n - n_test - n_valid
    )
    fold_sizes = _sizes(splits.assign_folds(df, "id", 3), "fold")
    assert sorted(fold_sizes[fold] for fold in range(3)) == [
        n // 3,
        (n + 1) // 3,
        (n + 2) // 3,
    ]


def test_is_in_tail_selects_last_rows_by_key(spark):
    df = spark.range(-50, 53)
    assert sorted(
        row.id for row in df.where(splits.is_in_tail(df, "id", 0.1)).collect()
    ) == list(range(42, 53))


def test_random_split_is_uniform_and_independent_of_partitioning(spark):
    def get_holdout_ids(df):
        return sorted(
            row.id
            for row in splits.filter_splits(
                splits.split_random(df, "id", 0.2), "test"
            ).collect()
        )

    ids = get_holdout_ids(spark.range(5000))
    assert ids == get_holdout_ids(spark.range(5000).repartition(7))
    assert np.abs(np.bincount(np.array(ids) // 1000) - 200).max() < 50


@given(
    st.dictionaries(st.integers(0, 5), st.integers(1, 10**12), min_size=1),
    st.integers(0, 100),
)
def test_class_quotas_are_proportional_and_sum_to_holdout_size(class_sizes, percent):
    quotas = splits.allocate_class_quotas(class_sizes, percent / 100)
    n_rows = sum(class_sizes.values())
    n_holdout = -(-percent * n_rows // 100)
    assert sum(quotas.values()) == n_holdout
    assert all(
        abs(quotas[label] * n_rows - n_holdout * size) < n_rows
        for label, size in class_sizes.items()
    )


def test_class_quotas_break_remainder_ties_by_lowest_label():
    assert splits.allocate_class_quotas({1: 2, 0: 2}, 0.2) == {0: 1, 1: 0}


def test_random_split_rejects_fraction_above_one(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        splits.split_random(spark.range(3), "id", 20)


def test_stratified_holdout_matches_class_quotas(spark, odd_dir):
    people = collect_by_key(census_split_stratified(spark, odd_dir), "person_id")
    labels = query_records(
        odd_dir,
        "SELECT person_id, income FROM census WHERE income IN (' <=50K', ' >50K')",
    )
    expected = {row["person_id"]: row["income"] == " >50K" for row in labels}
    assert {key: row["label"] for key, row in people.items()} == expected
    holdout_counts = Counter(
        row["label"] for row in people.values() if row["split"] == "test"
    )
    assert holdout_counts.total() == math.ceil(len(people) / 5)
    assert all(
        row["label_quota"] == holdout_counts[row["label"]] for row in people.values()
    )


def test_epochs_are_shuffled_independently(spark, tiny_dir):
    rows = census_shuffle_batches(spark, tiny_dir).toPandas()
    positions = rows.pivot(index="person_id", columns="epoch_no", values="position")
    n = len(positions)
    assert all(sorted(positions[epoch]) == list(range(n)) for epoch in range(3))
    assert (rows.batch_no == rows.position // 256).all() and (
        rows.n_batches == math.ceil(n / 256)
    ).all()
    assert np.abs(positions.reset_index().corr().to_numpy() - np.eye(4)).max() < 0.2


def test_unshuffled_batches_are_ordered_by_key(spark):
    batches_df = splits.shuffle_batches(
        spark.range(5), "id", epochs=1, batch_size=2, shuffle=False
    )
    assert [row.batch_no for row in batches_df.orderBy("id").collect()] == [
        0,
        0,
        1,
        1,
        2,
    ]


def test_ratings_are_split_individually_and_aggregated_by_pair(spark, odd_dir):
    pairs = collect_by_key(ratings_split_weights(spark, odd_dir), "user_id", "book_id")
    totals = Counter(
        (row["user_id"], row["book_id"])
        for row in query_records(odd_dir, "FROM ratings")
    )
    non_null_totals = {pair: n for pair, n in totals.items() if None not in pair}
    assert {pair: row["total_count"] for pair, row in pairs.items()} == non_null_totals
    assert (
        sum(row["train_count"] for row in pairs.values())
        == sum(totals[pair] for pair in pairs) * 9 // 10
    )
    assert any(row["train_count"] and row["test_count"] for row in pairs.values())
    for row in pairs.values():
        assert row["train_count"] + row["test_count"] == row["total_count"]
        assert row["train_weight"] == row["train_count"] * row["total_count"]
