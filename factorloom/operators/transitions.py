"""Build transitions, episode summaries, replay buffers and action choices from agent step logs.

Rows with the same `step_id` are duplicates.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    min_by,
    row_number,
    shiftright,
    size,
    when,
)

from factorloom.functions.arrays import argmax, constant, is_valid_vector
from factorloom.functions.draws import uniform_int, uniform
from factorloom.functions.numeric import finite_or_null, is_finite
from factorloom.operators.cleaning import ValidationResult, validate_rows
from factorloom.plans.joins import join_lookup
from factorloom.plans.lineage import pin
from factorloom.plans.ordering import with_running_totals

TERMINAL_REWARD = -200.0
PENALTY = -10.0
EPISODE_KEYS = ("run_id", "episode_no")
TRANSITION_COLUMNS = ("obs", "action_no", "reward", "next_obs", "done")
_BLOCK_BITS = 12


def distinct_steps(steps: DataFrame) -> DataFrame:
    return steps.dropDuplicates(["step_id"])


def validate_steps(
    steps: DataFrame, num_actions: int, checks: Mapping[str, Column]
) -> ValidationResult:
    """Return deduplicated valid and rejected steps. Valid steps pass `checks` and have a known action and finite reward."""
    base_checks = {
        "unknown action": col("action_no").between(0, num_actions - 1),
        "no finite reward": is_finite(col("reward")),
    }
    return ValidationResult(
        *map(distinct_steps, validate_rows(steps, {**checks, **base_checks}))
    )


def with_terminal_reward(steps: DataFrame) -> DataFrame:
    """Replace the reward of each terminal step with the failure penalty, `TERMINAL_REWARD`."""
    return steps.withColumn(
        "reward", when(col("done"), TERMINAL_REWARD).otherwise(col("reward"))
    )


def validate_observed_steps(
    steps: DataFrame, obs_dim: int, num_actions: int
) -> ValidationResult:
    """Run `validate_steps`, also requiring valid `obs` and `next_obs` vectors."""
    checks = {
        f"unsound {name}": is_valid_vector(col(name), obs_dim)
        for name in ("obs", "next_obs")
    }
    return validate_steps(steps, num_actions, checks)


def _backfill_next_obs(
    invalid_df: DataFrame, steps: DataFrame, obs_dim: int
) -> DataFrame:
    """Replace an invalid `next_obs` with the episode's `obs` at `step_no + 1`, or null if that is missing or invalid."""
    step_no = col("step_no").cast("bigint")
    join_keys = [*EPISODE_KEYS, "wanted_no"]
    to_backfill_df = pin(invalid_df.withColumn("wanted_no", step_no + 1))
    valid_obs_df = steps.filter(is_valid_vector(col("obs"), obs_dim)).withColumn(
        "wanted_no", step_no
    )
    matched_df = join_lookup(
        valid_obs_df.select("step_id", *join_keys, "obs"),
        to_backfill_df.select(*join_keys).distinct(),
        join_keys,
        "left_semi",
    )
    successors_df = matched_df.groupBy(*join_keys).agg(
        min_by("obs", "step_id").alias("restored")
    )
    next_obs = when(
        is_valid_vector(col("next_obs"), obs_dim), col("next_obs")
    ).otherwise(col("restored"))
    return pin(
        to_backfill_df.join(successors_df, join_keys, "left")
        .withColumn("next_obs", next_obs)
        .select(*steps.columns)
    )


def build_transitions(
    steps: DataFrame, obs_dim: int, num_actions: int
) -> ValidationResult:
    """Build training transitions with the terminal reward applied.

    A missing or invalid `next_obs` is backfilled from the next step, and may stay null for a `done` step. Only
    steps that fail validation go through the backfill join.
    """
    valid_df, invalid_df = validate_observed_steps(steps, obs_dim, num_actions)
    checks = {
        "unsound obs": is_valid_vector(col("obs"), obs_dim),
        "no next observation": col("next_obs").isNotNull() | col("done"),
    }
    backfilled_df, rejected_df = validate_steps(
        _backfill_next_obs(invalid_df, steps, obs_dim), num_actions, checks
    )
    return ValidationResult(
        with_terminal_reward(valid_df.unionByName(backfilled_df)).select(
            "step_id", "run_id", *TRANSITION_COLUMNS
        ),
        rejected_df,
    )


def summarize_episodes(steps: DataFrame) -> DataFrame:
    """Compute `n_steps`, raw `total_reward`, `n_penalties` and `finished` per episode, for batch or streaming input."""
    reward = col("reward")
    return (
        distinct_steps(steps.select("step_id", *EPISODE_KEYS, "reward", "done"))
        .groupBy(*EPISODE_KEYS)
        .agg(
            count("*").alias("n_steps"),
            coalesce(F.sum(finite_or_null(reward)), lit(0.0)).alias("total_reward"),
            count_if(reward == PENALTY).alias("n_penalties"),
            F.max("done").alias("finished"),
        )
    )


def exploration_rate(
    episode_no: Column,
    initial_rate: float = 0.99,
    decay: float = 0.9999,
    min_rate: float = 0.1,
) -> Column:
    """Return epsilon, the probability of a random action, which decays once before every episode."""
    return greatest(
        lit(min_rate), initial_rate * F.pow(lit(decay), episode_no.cast("double") + 1)
    )


def choose_actions(scored_df: DataFrame, seed: str = "explore") -> DataFrame:
    """Apply an epsilon-greedy policy to `q_values`, adding `greedy_action`, `epsilon`, `explored` and `chosen_action`."""
    greedy_action = argmax(col("q_values"))
    epsilon = exploration_rate(col("episode_no"))
    explored = uniform(f"{seed}/whether", "step_id") < epsilon
    chosen_action = when(
        explored, uniform_int(size("q_values"), f"{seed}/which", "step_id")
    ).otherwise(greedy_action)
    action_cols = {
        "greedy_action": greedy_action,
        "epsilon": epsilon,
        "explored": explored,
        "chosen_action": chosen_action,
    }
    return scored_df.withColumns(action_cols)


def td_target(next_q_values: Column, discount: float) -> Column:
    """Return the TD target: the terminal reward if `done`, else the reward plus the discounted maximum next Q-value."""
    return when(col("done"), TERMINAL_REWARD).otherwise(
        col("reward") + discount * array_max(next_q_values)
    )


def _build_buffers_with_size(steps: DataFrame, capacity: int) -> DataFrame:
    """Build replay buffers with a `buffer_size` column.

    To avoid sorting an entire run, step IDs are counted per block and only the latest blocks needed to fill the
    buffer are read in full. This bounds the size of each window partition.
    """
    steps_with_block_df = steps.select(
        "step_id",
        "run_id",
        *TRANSITION_COLUMNS,
        shiftright("step_id", _BLOCK_BITS).alias("block"),
    )
    block_sizes_df = steps_with_block_df.groupBy("run_id", "block").agg(
        count_distinct("step_id").alias("size")
    )
    cumulative_sizes_df = with_running_totals(
        block_sizes_df, ["run_id"], [desc("block")], filled=col("size")
    )
    latest_blocks_df = pin(
        cumulative_sizes_df.filter(col("filled") - col("size") < capacity).select(
            "run_id", "block"
        )
    )
    latest_first_window = Window.partitionBy("run_id").orderBy(desc("step_id"))
    full_run_window = latest_first_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    buffer_size = least(count("*").over(full_run_window), lit(capacity)).cast("int")
    candidates_df = distinct_steps(
        join_lookup(
            steps_with_block_df, latest_blocks_df, ["run_id", "block"], "left_semi"
        )
    )
    indexed_df = candidates_df.withColumns(
        {
            "buffer_size": buffer_size,
            "slot": buffer_size - row_number().over(latest_first_window),
        }
    )
    return with_terminal_reward(indexed_df.filter(col("slot") >= 0))


def build_replay_buffers(steps: DataFrame, capacity: int) -> DataFrame:
    """Return each run's last `capacity` distinct steps by `step_id` as transitions, with a zero-based `slot` in ID order."""
    return _build_buffers_with_size(steps, capacity).select(
        "step_id", "run_id", "slot", *TRANSITION_COLUMNS
    )


def sample_buffers(
    steps: DataFrame,
    capacity: int,
    min_size: int,
    num_samples: int,
    seed: str = "replay",
) -> DataFrame:
    """Sample `num_samples` transitions uniformly with replacement from each replay buffer of at least `min_size` steps."""
    return (
        _build_buffers_with_size(steps, capacity)
        .filter(col("buffer_size") >= min_size)
        .withColumn(
            "draw_no", explode(constant(list(range(num_samples)), "array<int>"))
        )
        .filter(
            col("slot") == uniform_int(col("buffer_size"), seed, "run_id", "draw_no")
        )
        .select("run_id", "draw_no", "buffer_size", "step_id", *TRANSITION_COLUMNS)
    )
