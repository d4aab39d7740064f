"""Checkpointing to shared storage, and caching with guaranteed cleanup."""

from __future__ import annotations

import posixpath
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in a single process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session, where all tasks share one machine, falls back to a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or posixpath.normpath(urlparse(configured_dir).path) not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
        return configured_dir
    if current_dir is None:
        if not is_local(spark):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="factorloom-"))
    return sc.getCheckpointDir()


def pin(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage so that it survives executor loss."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_and_clean_shuffles(frame: DataFrame) -> DataFrame:
    """Checkpoint with `pin`, then delete upstream shuffle files without waiting for garbage collection.

    Shuffle files upstream of a cache are kept so that lost blocks can be recomputed.
    """
    checkpointed_df = pin(frame)
    frame._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    return checkpointed_df


class RollingCheckpoint:
    """Keep only the latest checkpoint on disk, for loops in which each state derives from the previous one."""

    def __init__(self):
        self._written = None

    def pin(self, frame: DataFrame) -> DataFrame:
        """Checkpoint the next state, then delete the previous checkpoint."""
        checkpointed_df = checkpoint_and_clean_shuffles(frame)
        spark = frame.sparkSession
        if self._written is not None:
            self._written.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                self._written, True
            )
        checkpoint_path = (
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        self._written = spark._jvm.org.apache.hadoop.fs.Path(checkpoint_path)
        return checkpointed_df


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse and unpersist it on exit. Lost blocks are recomputed from its lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def with_column_no_pushdown(
    frame: DataFrame, output_col: str, expr: Column
) -> DataFrame:
    """Add an expensive column, blocking predicate pushdown so that downstream filters do not recompute it."""
    return frame.withColumn(output_col, explode(array(expr)))
