"""Streaming jobs that incrementally update their results.

Each job processes the Parquet files added to `arrivals_dir` since its last run with the same
`output_dir`, and returns the stored result. Without `arrivals_dir` it backfills from the table in `data_dir`,
and without `output_dir` it starts from empty state under the shared checkpoint directory.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from factorloom.jobs import agents, loans, ratings, satisfaction, trials
from factorloom.operators.interactions import (
    count_pairs,
    pair_count_aggregates,
    validate_pairs,
)
from factorloom.operators.transitions import (
    EPISODE_KEYS,
    TRANSITION_COLUMNS,
    summarize_episodes,
)
from factorloom.plans.lineage import get_checkpoint_dir
from factorloom.sources.tables import SCHEMAS, table_path
from factorloom.streaming import state
from factorloom.streaming.arrivals import read_parquet_stream, read_backfill

__all__ = [
    "stream_dictionary",
    "stream_episode_returns",
    "stream_interaction_counts",
    "stream_metrics",
    "stream_replay_buffer",
    "stream_tree_decisions",
]


def _open_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    arrivals_dir: str | None,
    table: str,
    columns: Sequence[str],
) -> tuple[DataFrame, str]:
    """Return a stream of `columns` from the table's declared schema, and the directory for checkpoints and results."""
    job_dir = (
        output_dir or f"{get_checkpoint_dir(spark)}/streams/{table}-{uuid.uuid4().hex}"
    )
    schema = StructType(
        [field for field in StructType.fromDDL(SCHEMAS[table]) if field.name in columns]
    )
    if arrivals_dir:
        return read_parquet_stream(spark, arrivals_dir, schema), job_dir
    return (
        read_backfill(
            spark, table_path(data_dir, table), schema, f"{job_dir}/backfill"
        ),
        job_dir,
    )


def stream_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arrivals_dir: str | None = None,
) -> DataFrame:
    """Incrementally update each trial's accuracy and ROC AUC, handling duplicate predictions."""
    columns = ["prediction_id", *trials.PHASE_KEY, trials.LABEL, trials.PROBABILITY]
    prediction_log, job_dir = _open_stream(
        spark, data_dir, output_dir, arrivals_dir, "prediction_log", columns
    )
    predictions = trials.clean_predictions(prediction_log, *trials.PHASE_KEY)
    return state.upsert_metrics(
        predictions, trials.LABEL, trials.PROBABILITY, trials.PHASE_KEY, job_dir
    )


def stream_replay_buffer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arrivals_dir: str | None = None,
    capacity: int = agents.BUFFER_CAPACITY,
) -> DataFrame:
    """Maintain a replay buffer of each pole run's latest transitions, handling late, duplicate or out-of-order steps."""
    columns = ["step_id", "run_id", "game", *TRANSITION_COLUMNS]
    steps, job_dir = _open_stream(
        spark, data_dir, output_dir, arrivals_dir, "agent_steps", columns
    )
    return state.update_replay_buffers(
        steps.filter(col("game") == "pole"), capacity, job_dir
    )


def stream_episode_returns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arrivals_dir: str | None = None,
) -> DataFrame:
    """Incrementally update each episode's return, length and penalties as steps arrive."""
    columns = ["step_id", *EPISODE_KEYS, "reward", "done"]
    steps, job_dir = _open_stream(
        spark, data_dir, output_dir, arrivals_dir, "agent_steps", columns
    )
    return state.upsert_aggregate(summarize_episodes(steps), EPISODE_KEYS, job_dir)


def stream_interaction_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arrivals_dir: str | None = None,
) -> DataFrame:
    """Incrementally update user-book interaction counts as ratings arrive."""
    stream_df, job_dir = _open_stream(
        spark,
        data_dir,
        output_dir,
        arrivals_dir,
        "ratings",
        ["rating_id", *ratings.USER_BOOK_KEY],
    )
    valid_df = validate_pairs(stream_df, ratings.USER_BOOK_KEY).kept
    count_fn = partial(count_pairs, pair=ratings.USER_BOOK_KEY, event_id="rating_id")
    return state.upsert_totals(
        valid_df,
        count_fn,
        pair_count_aggregates("rating_id"),
        ratings.USER_BOOK_KEY,
        job_dir,
    )


def stream_dictionary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arrivals_dir: str | None = None,
) -> DataFrame:
    """Assign stable codes to education and employer values in incoming loans, so previously encoded rows stay valid."""
    encoder = loans.BACKGROUND_FIELDS
    stream_df, job_dir = _open_stream(
        spark,
        data_dir,
        output_dir,
        arrivals_dir,
        "loans",
        ["loan_id", *encoder.categorical],
    )
    dictionary = state.update_category_dictionary(
        stream_df, encoder, "loan_id", job_dir
    )
    return dictionary.withColumnsRenamed(
        {"lowest_key": "lowest_loan_id", "n_rows": "n_loans"}
    )


def stream_tree_decisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arrivals_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score incoming customers with the saved trees and append each decision exactly once."""
    forest = satisfaction.saved_forest(spark, data_dir, model_dir).pruned()
    columns = ["id", "var3", *forest.features]
    customers, job_dir = _open_stream(
        spark, data_dir, output_dir, arrivals_dir, "satisfaction", columns
    )
    decisions = forest.decide(
        satisfaction.without_sentinel(customers),
        ["id"],
        satisfaction.DECISION_THRESHOLD,
    )
    return state.append_rows(decisions, job_dir)
