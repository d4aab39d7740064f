"""Test that training tasks bound memory use and data transfer without changing the learned parameters."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from factorloom.models import exchange, recommender
from factorloom.models.descent import Schedule
from factorloom.models.field_machines import PlainMachine
from factorloom.models.recommender import Recommender, Hyperparameters
from factorloom.plans.batches import to_table
from factorloom.plans.shards import SHARD_COLUMN, Shards, sharded
from tests.test_bounded_resources import _measure_peak_bytes
from tests.test_executor_loss import simulate_executor_loss


def _fit_recommender(spark) -> np.ndarray:
    """Fit a recommender on twelve shards and return its embeddings ordered by feature."""
    pairs_df = spark.range(6000).selectExpr(
        "id % 500 AS user", "id % 397 AS item", "1 AS weight"
    )
    model = Recommender.fit(
        pairs_df,
        "user",
        "item",
        [Hyperparameters(4, 0.05)],
        epochs=2,
        rows_per_shard=500,
    )
    return np.array([row.vals for row in sorted(model.parameters.table.collect())])


def test_task_receives_side_inputs_then_shards_in_bounded_batches(spark):
    def summarize_shards(shards, side_inputs):
        payloads = sorted(pa.concat_tables(side_inputs)["gift"].to_pylist())
        for rows in shards:
            sizes = [batch.num_rows for batch in rows.to_batches()]
            yield pa.table(
                {
                    SHARD_COLUMN: rows[SHARD_COLUMN][:1],
                    "rows": [sum(sizes)],
                    "most": [max(sizes)],
                    "gifts": [payloads],
                }
            )

    side_df = spark.range(5).selectExpr(f"int(id) AS {SHARD_COLUMN}", "id AS gift")
    with sharded(
        spark.range(125_000).selectExpr("id", f"int(id % 5) AS {SHARD_COLUMN}"),
        ["id"],
        5,
        teams=2,
    ) as shards:
        actual = shards.meet(
            side_df,
            summarize_shards,
            f"{SHARD_COLUMN} int, rows bigint, most bigint, gifts array<bigint>",
        ).collect()
    assert sorted(map(tuple, actual)) == [
        (shard, 25_000, 10_000, [*range(shard % 2, 5, 2)]) for shard in range(5)
    ]


def test_task_keeps_only_active_shard_embeddings_on_heap():
    learner = recommender.RankingLearner([Hyperparameters(500, 0.05)], 40_000)
    items = np.arange(40_000)
    users = np.where(items < 512, 40_000, -1)
    columns = {
        "item_no": items,
        "weight": np.ones(40_000),
        "feature_nos": np.column_stack([users, items]),
    }
    shards = [
        to_table(
            columns
            | {"feature_weights": np.ones((40_000, 1)), SHARD_COLUMN: items * 0 + n}
        )
        for n in range(2)
    ]
    trainer = exchange._EpochTrainer(learner, Schedule(1, 512, 0.0), 0)
    replicas = trainer.announce_team(shards, 1).to_batches()
    n_sent, peak_bytes = _measure_peak_bytes(
        lambda: sum(map(len, trainer.train_team(shards, replicas, 1)))
    )
    assert n_sent == 40_002 and peak_bytes < 1.7 * 40_000 * 502 * 4


def test_key_set_membership_is_exact():
    rng = np.random.default_rng(0)
    keys = rng.integers(-50, 20_000, size=3000)
    lookup_keys = rng.integers(-100, 21_000, size=(40, 16, 10))
    assert np.array_equal(
        recommender._KeySet(keys).holds(lookup_keys), np.isin(lookup_keys, keys)
    )


def test_recommender_recovers_from_executor_loss_before_every_epoch(spark, monkeypatch):
    expected = _fit_recommender(spark)
    original_meet = Shards.meet

    def meet_after_executor_loss(*args):
        simulate_executor_loss(spark)
        return original_meet(*args)

    monkeypatch.setattr(Shards, "meet", meet_after_executor_loss)
    assert np.array_equal(_fit_recommender(spark), expected)


def _fit_in_tasks(spark, monkeypatch, n_tasks: int) -> tuple[np.ndarray, int]:
    """Return the learned embeddings and the number of parameter bytes routed to the shards for the last epoch."""
    original_meet, bytes_sent = Shards.meet, []

    def record_bytes_sent(shards, side_df, *args):
        bytes_sent.append(side_df.agg(F.sum(octet_length("vals"))).first()[0])
        return original_meet(shards, side_df, *args)

    spark.conf.set(recommender.TASKS_SETTING, str(n_tasks))
    try:
        with monkeypatch.context() as patch:
            patch.setattr(Shards, "meet", record_bytes_sent)
            return _fit_recommender(spark), bytes_sent[-1]
    finally:
        spark.conf.unset(recommender.TASKS_SETTING)


@pytest.mark.parametrize("most_copies", [2, 1024], ids=["in_a_tree", "at_once"])
def test_shards_in_same_task_share_replicas_without_changing_results(
    spark, monkeypatch, most_copies
):
    ungrouped, ungrouped_bytes = _fit_in_tasks(spark, monkeypatch, 12)
    monkeypatch.setattr("factorloom.models.exchange.MAX_COPIES", most_copies)
    grouped, grouped_bytes = _fit_in_tasks(spark, monkeypatch, 3)
    assert (
        np.allclose(grouped, ungrouped, rtol=0, atol=1e-5)
        and grouped_bytes < ungrouped_bytes / 3
    )


def test_embeddings_shared_by_all_tasks_are_sent_once_without_changing_results(
    spark, monkeypatch
):
    shared, routed_bytes = _fit_in_tasks(spark, monkeypatch, 3)
    n_users, n_items, row_bytes = 500, 397, 4 * 6
    assert routed_bytes == n_users * row_bytes
    monkeypatch.setattr(
        exchange, "_own_and_common", lambda merged, n_tasks: (merged, None)
    )
    replicated, replicated_bytes = _fit_in_tasks(spark, monkeypatch, 3)
    assert (
        np.array_equal(shared, replicated)
        and replicated_bytes >= (n_users + 3 * n_items) * row_bytes
    )


@pytest.mark.parametrize("n_common", [0, 2])
def test_every_task_receives_shared_side_inputs_before_sorted_rows(spark, n_common):
    def collect_task_inputs(shards, side_inputs):
        payloads = sorted(
            payload for batch in side_inputs for payload in batch["gift"].to_pylist()
        )
        for rows in shards:
            yield pa.table(
                {
                    "ids": [rows["id"].to_pylist()],
                    "gifts": pa.array([payloads], pa.list_(pa.int64())),
                }
            )

    side_df = spark.range(1).selectExpr(f"0 AS {SHARD_COLUMN}", "9L AS gift")
    shared_df = spark.range(n_common).toDF("gift")
    with sharded(
        spark.range(50).selectExpr("id", f"int(id % 5) AS {SHARD_COLUMN}"),
        ["id"],
        5,
        teams=3,
    ) as shards:
        actual = shards.meet(
            side_df,
            collect_task_inputs,
            "ids array<bigint>, gifts array<bigint>",
            shared_df,
        ).collect()
    expected = [
        ([*range(shard, 50, 5)], [*range(n_common), *[9] * (shard % 3 == 0)])
        for shard in range(5)
    ]
    assert sorted(map(tuple, actual)) == expected


def test_shards_share_task_only_within_memory_budget(spark, monkeypatch):
    users_df = spark.range(10_000)
    items_df = spark.range(1000).selectExpr("array(id) AS feature_nos")
    monkeypatch.setattr(recommender, "_TEAM_TABLE_BYTES", 15_000)
    assert [
        recommender._choose_task_count(users_df, items_df, 100, row_bytes)
        for row_bytes in (1, 10, 20)
    ] == [8, 24, 100]


def test_training_epoch_does_not_copy_full_feature_index_array():
    rng, n = np.random.default_rng(0), 60_000
    feature_nos = rng.integers(-1, 50, size=(n, 14))
    columns = {
        "label": rng.integers(2, size=n),
        "feature_nos": feature_nos,
        "feature_values": np.ones((n, 14)),
    }
    examples = to_table(columns | {SHARD_COLUMN: np.zeros(n, int)})
    trainer = exchange._EpochTrainer(PlainMachine(), Schedule(1, 256, 0.01), 0)
    replicas = exchange._ReplicaMeans(trainer.announce(examples)).for_every_sender()
    updates, peak_bytes = _measure_peak_bytes(lambda: trainer.train(examples, replicas))
    assert (
        updates["uses"].to_pylist()[-50:]
        == np.bincount(feature_nos[feature_nos >= 0]).tolist()
    )
    assert peak_bytes < feature_nos.nbytes
