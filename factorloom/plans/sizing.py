"""Size checks that guard every broadcast and collect."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, count, octet_length, to_json
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from factorloom.plans.lineage import is_local

BROADCAST_SETTING = "spark.factorloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_WORD_BYTES = 8


def get_broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def _variable_width_bytes(value: Column, data_type: DataType) -> Column | None:
    """Return the bytes a value uses beyond its one-word slot in the row, or None for fixed-width types."""
    if isinstance(data_type, (StringType, BinaryType)):
        return octet_length(value)
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return array_size(value) * _WORD_BYTES
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        return octet_length(to_json(value)) * 2
    return None


def measure_size_bytes(df: DataFrame) -> int:
    """Measure a DataFrame's in-memory size from its rows rather than from plan statistics."""
    size_exprs = [
        _variable_width_bytes(df[field.name], field.dataType) for field in df.schema
    ]
    row_count, *sizes = df.agg(
        count("*"), *(F.sum(expr) for expr in size_exprs if expr is not None)
    ).collect()[0]
    return row_count * _WORD_BYTES * (len(size_exprs) + 1) + sum(
        size or 0 for size in sizes
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's measured size is within the session's broadcast limit. Runs one aggregation."""
    return measure_size_bytes(df) <= get_broadcast_limit(df.sparkSession)


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a DataFrame that is expected to be small, raising rather than truncating if it exceeds `max_rows`."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(f"Too many {description}: at most {max_rows:,} are supported.")
    return table


@contextmanager
def arrow_batches_within(spark: SparkSession, size: int) -> Iterator[None]:
    """Temporarily limit Arrow batches sent to Python to about `size` bytes, unless the session already sets a limit."""
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_ARROW_BATCH_SETTING, str(size))
    try:
        yield
    finally:
        spark.conf.unset(_ARROW_BATCH_SETTING)


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for a wide stage. A cluster may scale up, so its core count is only a lower bound."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def get_partition_count(scan_df: DataFrame) -> int:
    """Return the partition count of a file scan or checkpoint without triggering a job."""
    return scan_df.rdd.getNumPartitions()


def spread(scan_df: DataFrame) -> DataFrame:
    """Repartition a scan with too few partitions across all cores, ahead of expensive per-row work.

    A large table already has enough partitions and is not shuffled.
    """
    cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df if get_partition_count(scan_df) >= cores else scan_df.repartition(cores)
    )
