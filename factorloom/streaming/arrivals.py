"""Parquet file stream sources and helpers that run a streaming query over all available data."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter

from factorloom.sources.folders import (
    require_latest_version,
    find_latest_version,
    new_version,
    get_size_bytes,
)

BATCH_BYTES_SETTING = "spark.factorloom.streamBatchBytes"
DEFAULT_BATCH_BYTES = 64 * 2**30
MIN_BACKFILL_BATCHES = 3
_STAGED_FILE_BYTES = 128 * 2**20


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType, max_bytes: float = math.inf
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder or its partitions, limiting the bytes per micro-batch."""
    limit = min(
        int(spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))), max_bytes
    )
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", limit)
        .parquet(folder)
        .select(*schema.names)
    )


def read_backfill(
    spark: SparkSession, path: str, schema: StructType, staging_dir: str
) -> DataFrame:
    """Stream an existing table in place, in several micro-batches of bounded size.

    A file cannot be split across micro-batches, so a table with only one or two files is first repartitioned into
    more files under `staging_dir`. It is staged only once, so that a restarted stream sees the same files.
    """
    df = spark.read.schema(schema).parquet(path)
    if len(df.inputFiles()) < MIN_BACKFILL_BATCHES:
        if find_latest_version(spark, staging_dir) is None:
            num_files = max(
                MIN_BACKFILL_BATCHES,
                math.ceil(get_size_bytes(spark, path) / _STAGED_FILE_BYTES),
            )
            with new_version(spark, staging_dir) as staged_path:
                df.repartition(num_files).write.parquet(staged_path)
        path = require_latest_version(spark, staging_dir)
    return read_parquet_stream(
        spark, path, schema, get_size_bytes(spark, path) // MIN_BACKFILL_BATCHES + 1
    )


def run_available_now(writer: DataStreamWriter, folder: str) -> None:
    """Process all data that has arrived since the last checkpoint in `folder`, then stop."""
    writer.option("checkpointLocation", f"{folder}/progress").trigger(
        availableNow=True
    ).start().awaitTermination()


def run_foreach_batch(
    stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None], folder: str
) -> None:
    """Pass each micro-batch's new or updated rows to `process_batch`, which must be idempotent to handle replays."""
    run_available_now(
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch), folder
    )
