"""Row validation and data cleaning applied before encoding."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct, when


class ValidationResult(NamedTuple):
    """Valid and rejected rows. Each input row appears in exactly one, and rejected rows have a `reason` column."""

    kept: DataFrame
    rejected: DataFrame


def validate_rows(df: DataFrame, checks: Mapping[str, Column]) -> ValidationResult:
    """Keep rows that pass every check and reject the rest, with `reason` naming the first false or null check."""
    is_valid, reasons = lit(True), []
    for reason, check in checks.items():
        is_valid &= check
        reasons.append(when(check, None).otherwise(reason))
    rejected_df = df.filter(~is_valid.eqNullSafe(True)).withColumn(
        "reason", coalesce(*reasons)
    )
    return ValidationResult(df.filter(is_valid), rejected_df)


def map_labels(value: Column, labels: Mapping[str, int]) -> Column:
    """Map a value to its label by exact match, returning null for unmapped values."""
    return coalesce(*(when(value == text, label) for text, label in labels.items()))


def with_label(
    df: DataFrame, column: str, labels: Mapping[str, int]
) -> ValidationResult:
    """Replace `column` with an integer `label`, rejecting rows with unmapped values."""
    valid_df, rejected_df = validate_rows(
        df, {f"unknown {column}": col(column).isin(*labels)}
    )
    return ValidationResult(
        valid_df.withColumn("label", map_labels(col(column), labels)).drop(column),
        rejected_df,
    )


def replace_sentinel(
    df: DataFrame, column: str, sentinel: float, replacement: float
) -> DataFrame:
    return df.withColumn(
        column, when(col(column) == sentinel, replacement).otherwise(col(column))
    )


def deduplicate_by_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Keep the row with the lowest `order_col` per key, preserving nulls, and add the key's row count as `entries`."""
    value_cols = [name for name in df.columns if name not in keys]
    deduped_df = df.groupBy(*keys).agg(
        min_by(struct(*value_cols), order_col).alias("first"),
        count("*").alias("entries"),
    )
    return deduped_df.select(*keys, "first.*", "entries")
