"""Tables maintained incrementally from a stream.

Each function processes all available input and returns the stored result. Calling it again with the same
`state_dir` resumes without losing or duplicating rows. None uses a watermark, so late rows are never dropped; the
trade-off is that deduplication keeps one state entry per ID, which `get_session` puts in RocksDB rather than
on the heap. A batch reads and writes only the buckets of the stored table that contain its keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, zeroifnull
from pyspark.sql.types import StructType

from factorloom.operators.dictionaries import ENTRY, FieldCoder
from factorloom.operators.metrics import threshold_counts, threshold_metrics
from factorloom.operators.transitions import TRANSITION_COLUMNS, build_replay_buffers
from factorloom.plans.joins import join_null_safe
from factorloom.plans.lineage import pin
from factorloom.plans.ordering import number_rows
from factorloom.sources.folders import exists
from factorloom.streaming.arrivals import run_available_now, run_foreach_batch
from factorloom.streaming.keyed_table import KeyedTable

# Minimum batch size for a full table rewrite, as a fraction of all previous events. This amortizes the rewrite cost.
_REWRITE_THRESHOLD = 0.25


def upsert_aggregate(
    aggregate_df: DataFrame, keys: Sequence[str], state_dir: str
) -> DataFrame:
    """Upsert the groups of a streaming aggregate as they change."""
    table = KeyedTable(
        aggregate_df.sparkSession, f"{state_dir}/table", aggregate_df.schema, keys
    )
    run_foreach_batch(aggregate_df, table.upsert, state_dir)
    return table.read()


def upsert_totals(
    events_df: DataFrame,
    summarize: Callable[[DataFrame], DataFrame],
    agg_exprs: Sequence[Column],
    keys: Sequence[str],
    state_dir: str,
) -> DataFrame:
    """Like `upsert_aggregate` on `summarize(events_df)`, for partial aggregates that can be merged with `agg_exprs`.

    The stored table is the only state, so executors are stateless between batches.
    """
    spark = events_df.sparkSession
    # A stream that was started with a state store cannot be resumed without it.
    if exists(spark, f"{state_dir}/progress/state"):
        return upsert_aggregate(summarize(events_df), keys, state_dir)
    table = KeyedTable(spark, f"{state_dir}/table", summarize(events_df).schema, keys)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_count = table.summary(batch_id).get("n_events", 0)
        batch_count = batch_df.count()
        if batch_count >= _REWRITE_THRESHOLD * previous_count:
            table.fold_in(
                summarize(batch_df),
                agg_exprs,
                batch_id,
                n_events=previous_count + batch_count,
            )
            return
        incoming_df = summarize(batch_df)
        existing_df = join_null_safe(
            table.read(batch_id, near=batch_df),
            batch_df.select(*keys),
            keys,
            "left_semi",
        )
        table.upsert(
            incoming_df.unionByName(existing_df).groupBy(*keys).agg(*agg_exprs),
            batch_id,
            n_events=previous_count + batch_count,
        )

    run_foreach_batch(events_df, merge_batch, state_dir)
    return table.read()


def append_rows(stream_df: DataFrame, state_dir: str) -> DataFrame:
    """Append every row exactly once."""
    run_available_now(
        stream_df.writeStream.format("parquet").option("path", f"{state_dir}/table"),
        state_dir,
    )
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(
        f"{state_dir}/table"
    )


def upsert_metrics(
    predictions_df: DataFrame,
    label_col: str,
    probability_col: str,
    group_cols: Sequence[str],
    state_dir: str,
) -> DataFrame:
    """Upsert `n`, `accuracy` and thresholded `auc` for the groups affected by each batch."""
    spark = predictions_df.sparkSession
    counts_df = threshold_counts(predictions_df, label_col, probability_col, group_cols)
    counts_table = KeyedTable(
        spark,
        f"{state_dir}/counts",
        counts_df.schema,
        [*group_cols, "bucket"],
        bucket_keys=group_cols,
    )
    metrics_table = KeyedTable(
        spark,
        f"{state_dir}/table",
        threshold_metrics(counts_table.read(before=0), group_cols).schema,
        group_cols,
    )

    def publish_metrics(updates_df: DataFrame, batch_id: int) -> None:
        counts_table.upsert(updates_df, batch_id)
        groups_df = counts_table.changes(batch_id).select(*group_cols)
        affected_df = join_null_safe(
            counts_table.read(batch_id + 1, near=groups_df),
            groups_df,
            group_cols,
            "left_semi",
        )
        metrics_table.upsert(threshold_metrics(affected_df, group_cols), batch_id)

    run_foreach_batch(counts_df, publish_metrics, state_dir)
    return metrics_table.read()


def update_replay_buffers(
    steps_df: DataFrame, capacity: int, state_dir: str
) -> DataFrame:
    """Retain each run's latest `capacity` steps. Each batch is merged only with the buffers of the runs it contains."""
    transitions_df = steps_df.select("step_id", "run_id", *TRANSITION_COLUMNS)
    schema = transitions_df.select(
        "step_id", "run_id", lit(0).alias("slot"), *TRANSITION_COLUMNS
    ).schema
    buffers = KeyedTable(
        steps_df.sparkSession, f"{state_dir}/table", schema, ["run_id"]
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_ids_df = batch_df.select("run_id").distinct()
        existing_df = (
            buffers.read(batch_id, near=run_ids_df)
            .join(run_ids_df, "run_id", "left_semi")
            .drop("slot")
        )
        buffers.upsert(
            build_replay_buffers(batch_df.unionByName(existing_df), capacity), batch_id
        )

    run_foreach_batch(transitions_df, merge_batch, state_dir)
    return buffers.read()


def update_category_dictionary(
    stream_df: DataFrame, coder: FieldCoder, key_col: str, state_dir: str
) -> DataFrame:
    """Assign each category a permanent `code`, and track its `lowest_key` and `n_rows`.

    New values in a batch get the next available codes, ordered by `key_col` and then by field.
    """
    schema = StructType.fromDDL(
        "field_no int, lowest_key bigint, token string, n_rows bigint, code bigint"
    )
    dictionary = KeyedTable(stream_df.sparkSession, f"{state_dir}/table", schema, ENTRY)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        categories_df = coder.categories(batch_df, [key_col])
        existing_df = dictionary.read(batch_id, near=categories_df)
        next_code = dictionary.summary(batch_id).get("next_code", coder.first_code)
        incoming_df = categories_df.groupBy(*ENTRY).agg(
            F.min(key_col).alias("first"), count("*").alias("more")
        )
        merge_exprs = {
            "lowest_key": least("lowest_key", "first"),
            "n_rows": zeroifnull("n_rows") + col("more"),
        }
        merged_df = pin(
            join_null_safe(incoming_df, existing_df, ENTRY).withColumns(merge_exprs)
        )
        is_new = col("code").isNull()
        new_df, new_count = number_rows(
            merged_df.filter(is_new), ["lowest_key", *ENTRY], "code", next_code
        )
        dictionary.upsert(
            merged_df.filter(~is_new).unionByName(new_df),
            batch_id,
            next_code=next_code + new_count,
        )

    run_foreach_batch(stream_df, merge_batch, state_dir)
    return dictionary.read()
