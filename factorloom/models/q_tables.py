"""Tabular Q-learning from logged (state_no, action_no, reward, next_state_no) steps.

State-action pairs that never appear in the log have a Q-value of 0.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    max_by,
    transform,
    when,
)

from factorloom.plans.batches import column_to_numpy, to_table
from factorloom.plans.joins import join_lookup
from factorloom.plans.lineage import pin
from factorloom.plans.ordering import RANGE_COLUMN, with_running_totals
from factorloom.plans.sizing import fits_broadcast, get_parallelism

STATE_ACTION_KEYS = ("state_no", "action_no")
_CHUNK_KEYS = ("run_id", "chunk")
_KEY_SCHEMA = "run_id bigint, chunk bigint, state_no int, action_no int"
_REPLAYED_SCHEMA = f"{_KEY_SCHEMA}, visits bigint, start double, q double"
_START_VALUES_SCHEMA = f"{_KEY_SCHEMA}, start double, moved boolean"
# A start value has converged once its relative change is below this threshold.
_CONVERGENCE_TOLERANCE = 1e-12


class QLearning(NamedTuple):
    """Parameters of the update Q(s, a) += `rate` * (reward + `discount` * max Q(next state) - Q(s, a))."""

    actions: int
    rate: float = 0.1
    discount: float = 0.6


def _index_states(steps: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct states, and the indices of each step's state and next state in that array."""
    states, indices = np.unique(
        [column_to_numpy(steps, "state_no"), column_to_numpy(steps, "next_state_no")],
        return_inverse=True,
    )
    return states, *indices.reshape(2, -1)


def _replay_chunk(
    rule: QLearning, steps: pa.Table, start_values: pa.Table | None
) -> pa.Table:
    """Replay a chunk's steps in order and return the start and end Q-values for every action of each state it contains."""
    steps = steps.sort_by("step_id")
    n_actions, rate, discount = rule
    states, state_idx, next_state_idx = _index_states(steps)
    start_q = np.zeros((len(states), n_actions))
    if start_values is not None:
        indices = np.searchsorted(
            states, column_to_numpy(start_values, "state_no")
        ), column_to_numpy(start_values, "action_no")
        start_q[indices] = column_to_numpy(start_values, "start")
    q_table = start_q.tolist()
    actions = column_to_numpy(steps, "action_no")
    step_cols = (
        column.tolist()
        for column in (
            state_idx,
            actions,
            column_to_numpy(steps, "reward"),
            next_state_idx,
        )
    )
    for state, action, reward, next_state in zip(*step_cols):
        q_table[state][action] += rate * (
            reward + discount * max(q_table[next_state]) - q_table[state][action]
        )
    return to_table(
        {
            **{
                name: np.full(start_q.size, steps[name][0].as_py())
                for name in _CHUNK_KEYS
            },
            "state_no": np.repeat(states, n_actions).astype(np.int32),
            "action_no": np.tile(np.arange(n_actions, dtype=np.int32), len(states)),
            "visits": np.bincount(
                state_idx * n_actions + actions, minlength=start_q.size
            ),
            "start": start_q.ravel(),
            "q": np.ravel(q_table),
        }
    )


def _refine_start_values(rule: QLearning, replayed: pa.Table) -> pa.Table:
    """Recompute each chunk's start values for one state of one run, flagging those that changed as `moved`.

    A chunk starts from the previous chunk's end values, corrected for that chunk's start error, which decays with each visit.
    """
    rows = replayed.sort_by([("chunk", "ascending"), ("action_no", "ascending")])
    start_q, end_q, visits = (
        column_to_numpy(rows, name).reshape(-1, rule.actions)
        for name in ("start", "q", "visits")
    )
    decay = (1 - rule.rate) ** visits
    refined_q = np.zeros_like(start_q)
    for chunk in range(len(start_q) - 1):
        refined_q[chunk + 1] = end_q[chunk] + decay[chunk] * (
            refined_q[chunk] - start_q[chunk]
        )
    changed = np.abs(refined_q - start_q) > _CONVERGENCE_TOLERANCE * (
        1 + np.abs(start_q)
    )
    key_cols = {name: rows[name] for name in (*_CHUNK_KEYS, *STATE_ACTION_KEYS)}
    return to_table(key_cols | {"start": refined_q.ravel(), "moved": changed.ravel()})


def _group_by_chunk(df: DataFrame) -> GroupedData:
    return df.repartition(get_parallelism(df.sparkSession), *_CHUNK_KEYS).groupBy(
        *_CHUNK_KEYS
    )


def _replay_until_converged(
    replayed: DataFrame, chunks: DataFrame, rule: QLearning
) -> DataFrame:
    """Replay chunks whose start values changed until all of them converge."""
    while True:
        by_state = replayed.groupBy("run_id", "state_no")
        start_values = pin(
            by_state.applyInArrow(
                lambda rows: _refine_start_values(rule, rows), _START_VALUES_SCHEMA
            )
        )
        stale_keys = start_values.filter("moved").select(*_CHUNK_KEYS).distinct()
        if stale_keys.isEmpty():
            return replayed
        steps, starts = (
            _group_by_chunk(df.join(stale_keys, list(_CHUNK_KEYS), "left_semi"))
            for df in (chunks, start_values)
        )
        updated = steps.cogroup(starts).applyInArrow(
            lambda rows, values: _replay_chunk(rule, rows, values), _REPLAYED_SCHEMA
        )
        replayed = pin(
            replayed.join(stale_keys, list(_CHUNK_KEYS), "left_anti").unionByName(
                updated
            )
        )


def replay_runs(
    steps: DataFrame, rule: QLearning, chunk_steps: int = 500_000
) -> DataFrame:
    """Replay each run's distinct steps in `step_id` order, returning `visits` and `q` per run and state-action pair.

    The update rule is sequential, but no task holds more than `chunk_steps` steps. Longer runs are split into
    chunks that are replayed in parallel from estimated start values, then replayed again as the estimates improve.
    Each pass shrinks the error by at least the discount factor, regardless of the number of chunks, and the k-th
    chunk is exact after k passes.
    """
    projected = steps.select(
        "run_id", "step_id", *STATE_ACTION_KEYS, "reward", "next_state_no"
    )
    numbered = with_running_totals(projected, ["run_id"], ["step_id"], position=lit(1))
    chunks = numbered.withColumn(
        "chunk", expr(f"(position - 1) div {chunk_steps:d}")
    ).drop(RANGE_COLUMN, "position")
    replayed = pin(
        _group_by_chunk(chunks).applyInArrow(
            lambda rows: _replay_chunk(rule, rows, None), _REPLAYED_SCHEMA
        )
    )

    long_runs = replayed.filter(col("chunk") == 1).select("run_id").distinct()
    if not long_runs.isEmpty():
        unconverged = (
            pin(join_lookup(df, long_runs, ["run_id"], "left_semi"))
            for df in (replayed, chunks)
        )
        replayed = _replay_until_converged(*unconverged, rule).unionByName(
            join_lookup(replayed, long_runs, ["run_id"], "left_anti")
        )
    visited = replayed.filter(col("visits") > 0)
    return visited.groupBy("run_id", *STATE_ACTION_KEYS).agg(
        F.sum("visits").alias("visits"), max_by("q", "chunk").alias("q")
    )


def _sweep_in_memory(outcomes: DataFrame, rule: QLearning, sweeps: int) -> DataFrame:
    rows = outcomes.toArrow().sort_by(
        [(name, "ascending") for name in (*STATE_ACTION_KEYS, "next_state_no")]
    )
    states, state_idx, next_state_idx = _index_states(rows)
    pairs, pair_idx = np.unique(
        state_idx * rule.actions + column_to_numpy(rows, "action_no"),
        return_inverse=True,
    )
    counts = column_to_numpy(rows, "visits")
    rewards = column_to_numpy(rows, "rewards")
    visits = np.bincount(pair_idx, counts)
    q_table = np.zeros((len(states), rule.actions))
    for _ in range(sweeps):
        targets = (
            np.bincount(
                pair_idx,
                rewards + rule.discount * counts * q_table.max(axis=1)[next_state_idx],
            )
            / visits
        )
        q_table.flat[pairs] = (1 - rule.rate) * q_table.flat[
            pairs
        ] + rule.rate * targets
    output_cols = {
        "state_no": states[pairs // rule.actions].astype(np.int32),
        "action_no": (pairs % rule.actions).astype(np.int32),
        "visits": visits.astype(np.int64),
        "q": q_table.flat[pairs],
    }
    return outcomes.sparkSession.createDataFrame(to_table(output_cols))


def _sweep_by_joins(outcomes: DataFrame, rule: QLearning, sweeps: int) -> DataFrame:
    q_table = outcomes.groupBy(*STATE_ACTION_KEYS).agg(
        F.sum("visits").alias("visits"), lit(0.0).alias("q")
    )
    max_q = greatest(F.max("q"), when(count("*") < rule.actions, 0.0)).alias("best")
    returns = col("rewards") + rule.discount * col("visits") * coalesce(
        "best", lit(0.0)
    )
    updated_q = (1 - rule.rate) * col("q") + rule.rate * col("returns") / col("visits")
    for _ in range(sweeps):
        state_values = q_table.groupBy(col("state_no").alias("next_state_no")).agg(
            max_q
        )
        targets = (
            join_lookup(outcomes, state_values, ["next_state_no"])
            .groupBy(*STATE_ACTION_KEYS)
            .agg(F.sum(returns).alias("returns"))
        )
        q_table = pin(
            q_table.join(targets, list(STATE_ACTION_KEYS)).select(
                *STATE_ACTION_KEYS, "visits", updated_q.alias("q")
            )
        )
    return q_table


def _aggregate_transitions(steps: DataFrame) -> DataFrame:
    """Aggregate to one row per distinct transition. The result's size depends on the environment, not the log length."""
    agg_exprs = count("*").alias("visits"), F.sum("reward").alias("rewards")
    return pin(steps.groupBy(*STATE_ACTION_KEYS, "next_state_no").agg(*agg_exprs))


def _run_sweeps(outcomes: DataFrame, rule: QLearning, sweeps: int) -> DataFrame:
    return (_sweep_in_memory if fits_broadcast(outcomes) else _sweep_by_joins)(
        outcomes, rule, sweeps
    )


def run_q_iteration(steps: DataFrame, rule: QLearning, sweeps: int) -> DataFrame:
    """Run synchronous Q-iteration over all runs combined, returning `visits` and `q` per state-action pair.

    The log is scanned once and aggregated into transition counts. Each sweep updates every pair towards its mean
    target, on the driver if the counts are small enough to broadcast and with distributed joins otherwise.
    """
    return _run_sweeps(_aggregate_transitions(steps), rule, sweeps)


def solve_q_table(
    steps: DataFrame, n_actions: int, discount: float, tolerance: float = 1e-11
) -> DataFrame:
    """Return the converged Q-table for all runs combined, accurate to within `tolerance`.

    Each sweep contracts the error by a factor of `discount`, so the number of sweeps can be computed up front.
    """
    outcomes = _aggregate_transitions(steps)
    max_abs_reward = (
        outcomes.agg(F.max(F.abs(col("rewards") / col("visits")))).first()[0] or 1.0
    )
    sweeps = (
        math.ceil(
            (math.log(tolerance * (1 - discount)) - math.log(max_abs_reward))
            / math.log(discount)
        )
        if discount
        else 1
    )
    return _run_sweeps(outcomes, QLearning(n_actions, 1.0, discount), max(sweeps, 1))


def greedy_policy(
    q_table: DataFrame,
    n_actions: int,
    group_cols: Sequence[str] = (),
    tolerance: float = 1e-6,
) -> DataFrame:
    """Return `q_values`, the best overall action and the best logged action for each `state_no`.

    Ties within `tolerance` go to the lowest action number.
    """
    logged_q = array(
        *(
            F.max(when(col("action_no") == action, col("q")))
            for action in range(n_actions)
        )
    )
    states = q_table.groupBy(*group_cols, "state_no").agg(logged_q.alias("logged"))
    states = states.withColumn(
        "q_values", transform("logged", lambda q: coalesce(q, lit(0.0)))
    )

    def select_best_action(q_col: str) -> Column:
        is_near_max = transform(q_col, lambda q: q >= array_max(q_col) - tolerance)
        return (array_position(is_near_max, True) - 1).cast("int")

    action_cols = {
        "best_action": select_best_action("q_values"),
        "best_logged_action": select_best_action("logged"),
    }
    return states.withColumns(action_cols).drop("logged")
