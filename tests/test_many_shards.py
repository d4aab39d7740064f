"""Test that model quality is similar whether the same examples are split into a few shards or hundreds.

The per-shard training and merge steps are called directly, since running that many Spark tasks only adds overhead.
"""

import numpy as np
import pyarrow as pa
import pytest

from factorloom.models.descent import Schedule
from factorloom.models.embeddings import TABLE, with_slots, append_zero_row
from factorloom.models.exchange import _EpochTrainer, _ReplicaMeans
from factorloom.models.field_aware import FieldAwareFM
from factorloom.models.recommender import (
    BATCH_SIZE,
    RankingLearner,
    Recommender,
    Hyperparameters,
    hashed_item_feature_nos,
    pools_per_item,
    rank_weights,
)
from factorloom.plans.batches import matrix, column_to_numpy, to_table
from factorloom.plans.shards import SHARD_COLUMN
from factorloom.sources.tables import create_small_table
from tests.compare import connect, pairwise_auc


def _split_by_shard(table: pa.Table) -> list[pa.Table]:
    table = table.sort_by(SHARD_COLUMN)
    _, starts, sizes = np.unique(
        column_to_numpy(table, SHARD_COLUMN), return_index=True, return_counts=True
    )
    return [table.slice(start, size) for start, size in zip(starts, sizes)]


def _fit(
    examples: pa.Table, learner, schedule: Schedule
) -> tuple[np.ndarray, np.ndarray]:
    shards = _split_by_shard(examples)
    replicas = map(_EpochTrainer(learner, schedule, 0).announce, shards)
    for epoch in range(schedule.epochs):
        averaged_weights = _split_by_shard(
            _ReplicaMeans(pa.concat_tables(replicas)).for_every_sender()
        )
        replicas = map(
            _EpochTrainer(learner, schedule, epoch).train, shards, averaged_weights
        )
    table = _ReplicaMeans(pa.concat_tables(replicas)).as_table()
    return (
        column_to_numpy(table, "feature_no"),
        matrix(table, "vals")[:, : learner.width],
    )


def held_out_hits(data_dir: str, n_shards: int, epochs: int = 10) -> tuple[int, int]:
    """Return held-out top-5 hit counts for a model trained on `n_shards` shards and for a popularity baseline."""
    ratings = (
        connect(data_dir)
        .sql("SELECT user_id, book_id FROM ratings ORDER BY rating_id")
        .df()
        .dropna()
    )
    users, books = (
        np.unique(ratings[name], return_inverse=True)[1] for name in ratings
    )
    n_users = users.max() + 1
    n_books = books.max() + 1
    rng = np.random.default_rng(0)
    is_test = rng.random(len(users)) < 0.1
    pairs, weights = np.unique((users * n_books + books)[~is_test], return_counts=True)
    n_pools = pools_per_item(len(pairs), n_books, n_shards)
    user = np.r_[pairs // n_books, np.full(n_books * n_pools, -1)]
    book = np.r_[pairs % n_books, np.repeat(np.arange(n_books), n_pools)]
    shard = (
        np.r_[
            pairs // n_books,
            (rng.integers(n_shards, size=(n_books, 1)) + np.arange(n_pools)).ravel(),
        ]
        % n_shards
    )
    examples = {
        "item_no": book,
        "weight": np.pad(weights, (0, n_books * n_pools)),
        "feature_nos": np.column_stack([user, n_users + book]),
        "feature_weights": np.ones((len(book), 1)),
        SHARD_COLUMN: shard,
    }
    feature_nos, vectors = _fit(
        to_table(examples),
        RankingLearner([Hyperparameters(20, 0.05)], n_books),
        Schedule(epochs, BATCH_SIZE, 0),
    )
    embeddings = np.zeros((n_users + n_books, 21), np.float32)
    embeddings[feature_nos[feature_nos >= 0]] = vectors[feature_nos >= 0]
    embeddings[:n_users, -1] = 1
    user_batches = np.array_split(embeddings[:n_users], 50)
    top_k = np.vstack(
        [
            np.argpartition(batch @ embeddings[n_users:].T, -5)[:, -5:].copy()
            for batch in user_batches
        ]
    )
    test_users, test_books = np.divmod(
        np.unique((users * n_books + books)[is_test]), n_books
    )
    popular_books = np.argsort(np.bincount(books[~is_test]))[-5:]
    return (top_k[test_users] == test_books[:, None]).sum(), np.isin(
        test_books, popular_books
    ).sum()


def held_out_auc(n_shards: int, epochs: int = 6) -> float:
    """Return the held-out AUC of a field-aware FM trained on data where each feature occurs about 30 times."""
    rng, n = np.random.default_rng(0), 36_000
    features = rng.integers(1000, size=(n, 3)) + [0, 1000, 2000]
    labels = (
        rng.normal(size=3000)[features].sum(axis=1) + rng.logistic(size=n) > 0.5
    ).astype(int)
    examples = to_table(
        {
            "label": labels,
            "member": np.zeros(n, int),
            "feature_nos": features,
            "field_places": features // 1000,
            "feature_values": np.full((n, 3), 3**-0.5),
            SHARD_COLUMN: np.arange(n) % n_shards,
        }
    )
    model = FieldAwareFM(3)
    train = examples[4000:]
    test = examples[:4000]
    feature_nos, vectors = _fit(train, model, Schedule(epochs, 64, 0.05))
    weights = {
        TABLE: append_zero_row(vectors[feature_nos >= 0]),
        "w0": np.zeros((1, 1)),
    }
    return pairwise_auc(
        labels[:4000],
        model.margins(weights, with_slots(test, feature_nos[feature_nos >= 0]))[0],
    )


def test_recommender_hits_are_comparable_with_8_and_400_shards(medium_dir):
    (hits_8, baseline_hits), (hits_400, _) = (
        held_out_hits(medium_dir, n_shards) for n_shards in (8, 400)
    )
    assert hits_400 > baseline_hits and hits_400 >= 0.9 * hits_8


def test_ffm_auc_is_comparable_with_8_and_400_shards():
    assert held_out_auc(400) >= held_out_auc(8) - 0.01 >= 0.72


def test_rank_weights_do_not_saturate_for_large_catalogue():
    assert rank_weights(300_000)[[0, -1]] == pytest.approx(np.log([299_999, 29_999]))


@pytest.mark.parametrize("heavy", [0, 1])
def test_item_with_higher_interaction_weight_ranks_higher(spark, heavy):
    """Two user groups with otherwise disjoint items both rate items 0 and 1, but with the weights swapped."""
    rows = [
        (user, item, 20 if (user + item) % 2 == heavy else 2)
        for user in range(100)
        for item in (0, 1)
    ]
    rows += [
        (user, 2 + user % 2 + 2 * ((7 * user + i) % 50), 5)
        for user in range(100)
        for i in range(12)
    ]
    df = create_small_table(spark, rows, "user int, item int, weight int")
    model = Recommender.fit(
        df, "user", "item", [Hyperparameters(4, 0.05)], epochs=4, batch_size=64
    )
    items_df = df.filter("user = 0 AND item < 2").withColumn(
        "feature_nos", hashed_item_feature_nos("item", {})
    )
    item_0, item_1 = (
        row.vals for row in sorted(model.items(items_df, "item").collect())
    )
    users = np.array(
        [
            [*row.vals[:-1], 1]
            for row in sorted(model.users(df.filter("item = 0"), "user").collect())
        ]
    )
    assert (
        (users @ item_0 > users @ item_1) == (np.arange(100) % 2 == heavy)
    ).mean() > 0.9


def test_early_stopping_triggers_on_third_plateau():
    schedule = Schedule(100, 64, rate=1.0, tolerance=0.01)
    assert (
        schedule.after([1.0, 0.9, 0.8]).rate
        == 1
        > schedule.after([1.0, 0.9, 0.899]).rate
    )
    assert schedule.after([1.0, 1.1, 0.8, 0.799, 0.798]) is None
    assert schedule._replace(tolerance=None).after([1.0] * 9).rate == 1
