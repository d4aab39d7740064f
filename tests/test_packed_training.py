"""Check training with packed weights and bundled rows against the standard layers and unbundled shards."""

import numpy as np
import pyarrow as pa
import pytest

from factorloom.models import q_network
from factorloom.models.descent import Schedule, descend, evaluate_learner
from factorloom.models.q_network import ActionValueNetwork, PackedLearner
from factorloom.plans.batches import (
    flatten_array_column,
    matrix,
    column_to_numpy,
    to_table,
)
from factorloom.plans.shards import bundled, sharded, deserialize_bundles
from tests.compare import close

SCHEDULE = Schedule(epochs=1, batch_size=64, rate=0.002)


def make_transitions(n_rows: int) -> pa.Table:
    rng = np.random.default_rng(0)
    observations = {name: rng.normal(size=(n_rows, 4)) for name in ("obs", "next_obs")}
    outcomes = {"reward": rng.normal(size=n_rows), "done": rng.random(n_rows) < 0.2}
    return to_table(
        {"action_no": rng.integers(3, size=n_rows), **observations, **outcomes}
    )


def train_one_epoch(learner, init_weights, rows):
    weights = {name: values.copy() for name, values in init_weights.items()}
    return (
        weights,
        descend(
            learner, weights, rows, SCHEDULE, epoch=0, shard=0, frozen=init_weights
        )["loss"],
    )


@pytest.mark.parametrize("hidden", [(), (16,), (200, 200), (7, 31, 5)])
@pytest.mark.parametrize("count", [1, 64, 330])
def test_packed_training_matches_unpacked_training(hidden, count):
    network = ActionValueNetwork(4, 3, hidden)
    rows = make_transitions(count)
    rng = np.random.default_rng(1)
    init_weights = {
        name: values + rng.normal(0, 0.1, values.shape)
        for name, values in network.initial(rng).items()
    }
    learner = PackedLearner(network)
    expected, expected_loss = train_one_epoch(network, init_weights, rows)
    packed, loss = train_one_epoch(learner, learner.pack(init_weights), rows)
    assert close(loss, expected_loss) and all(
        close(learner.unpack(packed)[key], expected[key]) for key in init_weights
    )
    metrics = evaluate_learner(learner, packed, rows, SCHEDULE, shard=0)
    assert close(
        metrics["loss"],
        evaluate_learner(network, expected, rows, SCHEDULE, shard=0)["loss"],
    )


def test_observations_are_converted_once_per_epoch(monkeypatch):
    learner = PackedLearner(ActionValueNetwork(4, 3))
    converted_cols = []

    def matrix_spy(batch, name, dtype):
        converted_cols.append(name)
        return matrix(batch, name, dtype)

    monkeypatch.setattr(q_network, "matrix", matrix_spy)
    train_one_epoch(
        learner,
        learner.initial(np.random.default_rng(1)),
        make_transitions(20 * SCHEDULE.batch_size),
    )
    assert converted_cols == ["obs", "next_obs"]


def test_action_value_network_skips_input_gradient():
    network = ActionValueNetwork(4, 2).network
    gradients = {}
    weights = network.initial(np.random.default_rng(0))
    output, backward = network(weights, np.ones((2, 4)))
    assert backward(output, gradients) is None and gradients.keys() == weights.keys()


@pytest.mark.parametrize("count", [0, 2, 45_000])
def test_bundle_count_is_bounded_and_shard_row_order_is_preserved(spark, count):
    df = spark.range(count).selectExpr(
        "id", "array(id / 2, -id) AS pair", "nullif(id % 3, 0) AS gappy"
    )

    def flatten_shard(shard, rows):
        columns = (
            column_to_numpy(rows, "id"),
            flatten_array_column(rows, "pair"),
            np.nan_to_num(column_to_numpy(rows, "gappy"), nan=-1),
        )
        return {str(shard): np.concatenate(columns)}

    with sharded(df, ["id"], 3) as shards:
        expected = shards.add_up(flatten_shard)
    with bundled(df, ["id"], 3) as shards:
        actual = shards.add_up(
            lambda shard, bundles: flatten_shard(shard, deserialize_bundles(bundles))
        )
        assert shards.rows.count() <= 3 + count / 1000
    assert actual.keys() == expected.keys() and all(
        np.array_equal(actual[shard], expected[shard]) for shard in actual
    )
