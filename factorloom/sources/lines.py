"""Text files as rows of (line_id, file_name, line_text), the input to every text parser."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    size,
    split,
    url_decode,
)

from factorloom.plans.joins import join_lookup
from factorloom.plans.lineage import pin
from factorloom.plans.ordering import with_running_totals
from factorloom.sources.folders import get_path_depth
from factorloom.sources.tables import read_table

LINE_COLUMNS = ("line_id", "file_name", "line_text")


def _relative_file_path(spark: SparkSession, folder: str) -> Column:
    """Return a scanned file's path relative to `folder` or a glob's base folder. For a single file, return its name."""
    depth = get_path_depth(spark, re.sub(r"[^/]*[*?\[{].*", "", folder) or ".")
    parts = split(regexp_replace("_metadata.file_path", "^[^/]*(//[^/]*)?/", ""), "/")
    relative_path = array_join(
        F.slice(parts, least(lit(depth + 1), size(parts)), size(parts)), "/"
    )
    return url_decode(replace(relative_path, lit("+"), lit("%2B")))


def add_row_numbers(
    scan_df: DataFrame, id_column: str, **extra_columns: Column
) -> DataFrame:
    """Number the rows of a file scan from 1, by file and position. `extra_columns` may reference file metadata.

    Only the per-split row counts are sorted, not the rows themselves.
    """
    split_key = ["_file", "_start"]
    split_columns = {
        "_file": col("_metadata.file_path"),
        "_start": col("_metadata.file_block_start"),
    }
    with_metadata_df = scan_df.withColumns(split_columns | extra_columns)
    indexed_df = pin(
        with_metadata_df.withColumn(id_column, monotonically_increasing_id())
    )
    splits_df = indexed_df.groupBy(*split_key).agg(
        count("*").alias("rows"), F.max(id_column).alias("last_read")
    )
    cumulative_df = with_running_totals(splits_df, [], split_key, last=col("rows"))
    offsets_df = pin(
        cumulative_df.select(
            *split_key, (col("last") - col("last_read")).alias("_shift")
        )
    )
    return (
        join_lookup(indexed_df, offsets_df, split_key)
        .withColumn(id_column, col(id_column) + col("_shift"))
        .drop(*split_key, "_shift")
    )


def read_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read all lines under a folder, numbered by file and position. `file_name` is the relative path."""
    scan_df = spark.read.schema("line_text string").text(
        folder, recursiveFileLookup=True
    )
    return add_row_numbers(
        scan_df, "line_id", file_name=_relative_file_path(spark, folder)
    ).select(*LINE_COLUMNS)


def read_lines(
    spark: SparkSession, data_dir: str, file_kind: str, text_dir: str | None = None
) -> DataFrame:
    """Read the lines for `file_kind` from the `file_lines` table, or from the files in `text_dir` if given."""
    if text_dir is not None:
        return read_text_folder(spark, text_dir)
    return (
        read_table(spark, data_dir, "file_lines")
        .filter(col("file_kind") == file_kind)
        .select(*LINE_COLUMNS)
    )


def get_first_lines(lines_df: DataFrame) -> DataFrame:
    """Return each file's `first_line_id` and `first_line`, using partial aggregation before the shuffle."""
    return lines_df.groupBy("file_name").agg(
        F.min("line_id").alias("first_line_id"),
        min_by("line_text", "line_id").alias("first_line"),
    )


def write_lines(frame: DataFrame, line: Column | str, order: str, folder: str) -> None:
    """Write one line per row. Reading the part files in name order gives the lines sorted by `order`."""
    text = (col(line) if isinstance(line, str) else line).cast("string").alias("_line")
    frame.select(order, text).orderBy(order).select("_line").write.text(folder)
