from collections import Counter, defaultdict

import numpy as np
import pytest

from factorloom.jobs import agents
from factorloom.models import q_tables
from factorloom.plans.batches import to_table
from tests.compare import (
    JobOutput,
    assert_same_rows,
    collect_by_key,
    close,
    query_records,
)
from tests.odd_tables import write_table


def _replay_action_values(steps: list[dict]) -> list[tuple]:
    tables_by_run = defaultdict(lambda: np.zeros((500, 6)))
    visits = Counter()
    for step in sorted(steps, key=lambda step: step["step_id"]):
        q_table = tables_by_run[step["run_id"]]
        state_action = (step["state_no"], step["action_no"])
        q_table[state_action] = 0.9 * q_table[state_action] + 0.1 * (
            step["reward"] + 0.6 * q_table[step["next_state_no"]].max()
        )
        visits[(step["run_id"], *state_action)] += 1
    return [
        (run, state, action, n, tables_by_run[run][state, action])
        for (run, state, action), n in sorted(visits.items())
    ]


@pytest.fixture(scope="module")
def long_log():
    """Return a skewed step log in which one run has most of the steps and some states are rarely visited."""
    rng, n = np.random.default_rng(0), 3000
    states = np.int32(
        np.where(
            rng.random((2, n)) < 0.01,
            rng.integers(4, 30, (2, n)),
            rng.integers(4, size=(2, n)),
        )
    )
    transitions = {
        "state_no": states[0],
        "action_no": np.int32(rng.integers(6, size=n)),
        "next_state_no": states[1],
    }
    ids = {"step_id": rng.permutation(n), "run_id": np.int64(rng.random(n) < 0.1)}
    return to_table({**ids, "reward": rng.normal(size=n), **transitions})


def test_q_learning_replays_steps_in_order_per_run(spark, odd_dir, tmp_path):
    valid_predicate = """game = 'taxi' AND action_no < 6 AND state_no < 500 AND next_state_no < 500 AND isfinite(reward)"""
    expected = _replay_action_values(
        query_records(
            odd_dir, f"SELECT DISTINCT * FROM agent_steps WHERE {valid_predicate}"
        )
    )
    assert close(
        sorted(agents.taxi_q_learning(spark, odd_dir, str(tmp_path)).collect()),
        expected,
    )
    output = JobOutput(spark, tmp_path)
    q_values_by_run = {
        row["run_id"]: row["q_values"] for row in output.table("shown_state")
    }
    assert all(
        close(q_values_by_run[run][action], q)
        for run, state, action, _, q in expected
        if state == 328
    )
    all_steps = query_records(
        odd_dir, "SELECT DISTINCT step_id FROM agent_steps WHERE game = 'taxi'"
    )
    assert len(output.table("quarantine")) + sum(row[3] for row in expected) == len(
        all_steps
    )


def test_chunked_replay_matches_sequential_replay(spark, long_log):
    q_values_df = q_tables.replay_runs(
        spark.createDataFrame(long_log), agents.TAXI_Q_LEARNING, chunk_steps=600
    )
    assert close(
        sorted(q_values_df.collect()),
        _replay_action_values(long_log.to_pylist()),
        1e-11,
    )


def test_join_based_q_iteration_matches_in_memory(spark, long_log, request):
    steps_df = spark.createDataFrame(long_log)
    in_memory = q_tables.run_q_iteration(steps_df, agents.TAXI_Q_LEARNING, 3).toArrow()
    request.getfixturevalue("no_broadcast")
    assert_same_rows(
        q_tables.run_q_iteration(steps_df, agents.TAXI_Q_LEARNING, 3).toArrow(),
        in_memory,
    )


def test_samples_uniformly_from_buffers_meeting_minimum_size(spark, odd_dir):
    buffers = collect_by_key(
        agents.replay_buffer(spark, odd_dir, capacity=150), "step_id"
    )
    steps = query_records(
        odd_dir,
        "SELECT DISTINCT step_id FROM agent_steps WHERE game = 'pole' AND run_id = 1 ORDER BY 1",
    )
    assert [buffers[step["step_id"]]["slot"] for step in steps[-150:]] == list(
        range(150)
    )
    samples = agents.replay_sample(
        spark, odd_dir, capacity=150, minimum=150, batch_size=600
    ).collect()
    assert sorted(row[:3] for row in samples) == [
        (1, draw_no, 150) for draw_no in range(600)
    ]
    assert (
        np.abs(
            np.bincount([buffers[row.step_id]["slot"] // 50 for row in samples]) - 200
        ).max()
        < 50
    )


def test_trailing_mean_spans_101_episodes(spark, tmp_path):
    steps = [
        (i, 1, "pole", 2 * i, 0, None, None, 0, float(i), None, None, True)
        for i in range(151)
    ]
    write_table(tmp_path, "agent_steps", steps)
    assert (
        max(agents.trailing_reward(spark, str(tmp_path)).collect()).trailing_mean == 100
    )
