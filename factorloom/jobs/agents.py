"""Monitoring and offline reinforcement learning jobs for the step logs of pole-balancing and taxi agents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from factorloom.functions.arrays import argmax, is_valid_vector
from factorloom.models import q_tables
from factorloom.models.descent import Schedule
from factorloom.models.q_network import ActionValueNetwork
from factorloom.operators import transitions
from factorloom.operators.cleaning import ValidationResult
from factorloom.operators.transitions import EPISODE_KEYS, TRANSITION_COLUMNS
from factorloom.plans.joins import join_lookup
from factorloom.plans.lineage import pin
from factorloom.plans.ordering import trailing_mean
from factorloom.sources.model_store import read_saved_tensors, to_weights
from factorloom.sources.outputs import deliver
from factorloom.sources.tables import read_table

__all__ = [
    "episode_summary",
    "pole_q_network_train",
    "pole_transitions",
    "q_network_actions",
    "replay_buffer",
    "replay_sample",
    "taxi_greedy_policy",
    "taxi_q_learning",
    "taxi_q_sweeps",
    "td_targets_and_loss",
    "trailing_reward",
]

POLE_OBSERVATION_SIZE = 4
POLE_ACTIONS = 2
TAXI_STATES = 500
TAXI_ACTIONS = 6
TAXI_Q_LEARNING = q_tables.QLearning(TAXI_ACTIONS)
BUFFER_CAPACITY = 10_000
TRAILING_EPISODES = 100


def _read_steps(spark: SparkSession, data_dir: str, game: str) -> DataFrame:
    return read_table(spark, data_dir, "agent_steps").filter(col("game") == game)


def _validate_pole_steps(spark: SparkSession, data_dir: str) -> ValidationResult:
    return transitions.validate_observed_steps(
        _read_steps(spark, data_dir, "pole"), POLE_OBSERVATION_SIZE, POLE_ACTIONS
    )


def _validate_taxi_steps(spark: SparkSession, data_dir: str) -> ValidationResult:
    checks = {
        f"unknown {name}": col(name).between(0, TAXI_STATES - 1)
        for name in ("state_no", "next_state_no")
    }
    return transitions.validate_steps(
        _read_steps(spark, data_dir, "taxi"), TAXI_ACTIONS, checks
    )


def episode_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total reward, step count and penalty count of each logged episode."""
    return transitions.summarize_episodes(read_table(spark, data_dir, "agent_steps"))


def trailing_reward(
    spark: SparkSession, data_dir: str, preceding: int = TRAILING_EPISODES
) -> DataFrame:
    """Compute each pole episode's return, moving average over it and `preceding` episodes, and scheduled epsilon."""
    episodes_df = transitions.summarize_episodes(
        _read_steps(spark, data_dir, "pole")
    ).select(*EPISODE_KEYS, "total_reward")
    moving_avg_df = trailing_mean(
        episodes_df,
        ["run_id"],
        ["episode_no"],
        "total_reward",
        preceding,
        "trailing_mean",
    )
    return moving_avg_df.withColumn(
        "epsilon", transitions.exploration_rate(col("episode_no"))
    )


def pole_transitions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build training transitions from pole steps, backfilling missing next observations from the log where possible."""
    with deliver(spark, "pole_transitions", output_dir) as writer:
        steps_df = _read_steps(spark, data_dir, "pole")
        return writer.quarantine(
            transitions.build_transitions(steps_df, POLE_OBSERVATION_SIZE, POLE_ACTIONS)
        )


def replay_buffer(
    spark: SparkSession, data_dir: str, capacity: int = BUFFER_CAPACITY
) -> DataFrame:
    """Build each pole run's replay buffer from its latest transitions."""
    return transitions.build_replay_buffers(
        _read_steps(spark, data_dir, "pole"), capacity
    )


def replay_sample(
    spark: SparkSession,
    data_dir: str,
    capacity: int = BUFFER_CAPACITY,
    minimum: int = 100,
    batch_size: int = 32,
) -> DataFrame:
    """Sample one training batch, with replacement, from each replay buffer with at least `minimum` steps."""
    return transitions.sample_buffers(
        _read_steps(spark, data_dir, "pole"), capacity, minimum, batch_size
    )


def q_network_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid observation with the saved Q-network and select greedy and epsilon-greedy actions."""
    steps_df = transitions.distinct_steps(
        _read_steps(spark, data_dir, "pole").filter(
            is_valid_vector(col("obs"), POLE_OBSERVATION_SIZE)
        )
    )
    network = ActionValueNetwork(POLE_OBSERVATION_SIZE, POLE_ACTIONS)
    weights = to_weights(read_saved_tensors(spark, data_dir, "qnet"))
    scored_df = network.score(
        steps_df, ["step_id", "episode_no"], q_values=(weights, "obs")
    )
    return transitions.choose_actions(scored_df).drop("episode_no")


def td_targets_and_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each step's temporal-difference target, Q-value estimate and episode loss using the saved networks."""
    online_weights, target_weights = (
        to_weights(read_saved_tensors(spark, data_dir, name))
        for name in ("qnet", "qtarget")
    )
    network = ActionValueNetwork(POLE_OBSERVATION_SIZE, POLE_ACTIONS)
    scored_df = network.score(
        _validate_pole_steps(spark, data_dir).kept,
        ["step_id", *EPISODE_KEYS, "action_no", "reward", "done"],
        now=(online_weights, "obs"),
        later=(target_weights, "next_obs"),
    )
    td_target = transitions.td_target(col("later"), network.discount).alias("td_target")
    steps_df = pin(
        scored_df.select(
            "step_id",
            *EPISODE_KEYS,
            td_target,
            col("now")[col("action_no")].alias("estimate"),
        )
    )
    losses_df = steps_df.groupBy(*EPISODE_KEYS).agg(
        F.sum((col("td_target") - col("estimate")) ** 2).alias("episode_loss")
    )
    return join_lookup(steps_df, losses_df, EPISODE_KEYS).drop(*EPISODE_KEYS)


def pole_q_network_train(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    epochs: int = 30,
    batch_size: int = 128,
    rate: float = 0.002,
) -> DataFrame:
    """Train one Q-network on all logged pole steps and return each step's Q-values and greedy action."""
    with deliver(spark, "pole_q_network_train", output_dir) as writer:
        writer.write(
            "episode_returns",
            lambda path: trailing_reward(spark, data_dir).write.parquet(path),
        )
        valid_df = writer.quarantine(_validate_pole_steps(spark, data_dir))
        steps_df = pin(
            transitions.with_terminal_reward(valid_df).select(
                "step_id", *TRANSITION_COLUMNS
            )
        )
        network = ActionValueNetwork(POLE_OBSERVATION_SIZE, POLE_ACTIONS)
        fitted = network.fit(steps_df, Schedule(epochs, batch_size, rate))
        writer.model("model", fitted.stored(spark))
        writer.report("training", fitted.history)
    scored_df = network.score(
        steps_df, ["step_id", "action_no", "done"], q_values=(fitted.weights, "obs")
    )
    return scored_df.withColumn("greedy_action", argmax(col("q_values")))


def taxi_q_learning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shown_state: int = 328,
) -> DataFrame:
    """Learn one Q-table per run by replaying its taxi steps in order, and write the Q-values of `shown_state`."""
    with deliver(spark, "taxi_q_learning", output_dir) as writer:
        q_tables_df = q_tables.replay_runs(
            writer.quarantine(_validate_taxi_steps(spark, data_dir)), TAXI_Q_LEARNING
        )
        state_df = q_tables_df.filter(col("state_no") == shown_state)
        writer.table(
            "shown_state", q_tables.greedy_policy(state_df, TAXI_ACTIONS, ["run_id"])
        )
    return q_tables_df


def taxi_q_sweeps(spark: SparkSession, data_dir: str, sweeps: int = 20) -> DataFrame:
    """Learn one Q-table from all taxi steps using a fixed number of synchronous Q-iteration sweeps."""
    return q_tables.run_q_iteration(
        _validate_taxi_steps(spark, data_dir).kept, TAXI_Q_LEARNING, sweeps
    )


def taxi_greedy_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the converged Q-values and greedy action for each taxi state."""
    q_table_df = q_tables.solve_q_table(
        _validate_taxi_steps(spark, data_dir).kept,
        TAXI_ACTIONS,
        TAXI_Q_LEARNING.discount,
    )
    return q_tables.greedy_policy(q_table_df, TAXI_ACTIONS)
