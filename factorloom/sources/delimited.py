"""Strict line parsers for comma- and space-delimited text, plus readers and writers for standard quoted CSV."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_remove,
    col,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import StructType

from factorloom.functions import text
from factorloom.operators.cleaning import ValidationResult, validate_rows
from factorloom.plans.joins import join_lookup
from factorloom.plans.lineage import with_column_no_pushdown, pin
from factorloom.plans.sizing import collect_bounded
from factorloom.sources.lines import LINE_COLUMNS, get_first_lines, add_row_numbers


class CellType(NamedTuple):
    """A cell's data type, validation regex (None accepts any value) and null marker."""

    data_type: str
    pattern: str | None
    null_mark: str = ""


TEXT = CellType("string", None)
NUMBER = CellType("double", text.padded(text.NUMBER))
LABEL = CellType("int", text.padded(text.LABEL))
INTEGER_OR_EMPTY = CellType("int", f"{text.padded(text.INTEGER)}|")
NULLABLE_NUMBER = CellType("double", rf"{text.NUMBER}|\?", null_mark="?")


def _validate_and_cast_cells(
    lines_df: DataFrame,
    cells: Column,
    columns: Mapping[str, CellType],
    positions: Sequence[Column | int],
    prechecks: Mapping[str, Column],
) -> ValidationResult:
    """Validate and cast the `cells` of each line, reading each column from its index in `positions`."""
    raw_values = {
        name: get("cells", position) for name, position in zip(columns, positions)
    }
    checks = {**prechecks, f"not {len(columns)} cells": size("cells") == len(columns)}
    checks |= {
        f"bad {name}": text.matches(raw_values[name], cell_type.pattern)
        for name, cell_type in columns.items()
        if cell_type.pattern
    }
    valid_df, rejected_df = validate_rows(
        with_column_no_pushdown(lines_df, "cells", cells), checks
    )
    typed_values = (
        when(raw_values[name] != cell_type.null_mark, raw_values[name])
        .try_cast(cell_type.data_type)
        .alias(name)
        for name, cell_type in columns.items()
    )
    return ValidationResult(
        valid_df.select("line_id", "file_name", *typed_values),
        rejected_df.select(*LINE_COLUMNS, "reason"),
    )


def parse_positional(
    lines_df: DataFrame, columns: Mapping[str, CellType]
) -> ValidationResult:
    """Parse headerless comma-separated lines. Quoting is not supported and strings are not trimmed."""
    return _validate_and_cast_cells(
        lines_df, split("line_text", ","), columns, range(len(columns)), {}
    )


def parse_space_delimited(
    lines_df: DataFrame, columns: Mapping[str, CellType]
) -> ValidationResult:
    """Parse cells separated by one or more spaces. A tab starts a comment that runs to the end of the line."""
    return _validate_and_cast_cells(
        lines_df,
        text.words(substring_index("line_text", "\t", 1)),
        columns,
        range(len(columns)),
        {},
    )


def parse_with_headers(
    lines_df: DataFrame, columns: Mapping[str, CellType]
) -> tuple[ValidationResult, DataFrame]:
    """Parse comma-separated files whose header lists each declared column exactly once, in any order.

    Also returns the files with invalid headers, with their `undeclared`, `missing` and `repeated` columns.
    """
    declared_names = lit(list(columns))
    header_names = split("first_line", ",")
    headers_df = pin(
        get_first_lines(lines_df).select(
            "file_name",
            "first_line_id",
            (sort_array(header_names) == sort_array(declared_names)).alias("accepted"),
            transform(
                declared_names,
                lambda name: (array_position(header_names, name) - 1).cast("int"),
            ).alias("positions"),
            array_except(header_names, declared_names).alias("undeclared"),
            array_except(declared_names, header_names).alias("missing"),
            F.filter(
                declared_names,
                lambda name: size(array_remove(header_names, name))
                < size(header_names) - 1,
            ).alias("repeated"),
        )
    )
    joined_df = join_lookup(
        lines_df,
        headers_df.select("file_name", "first_line_id", "accepted", "positions"),
        ["file_name"],
    )
    body_df = joined_df.filter(
        (col("line_id") > col("first_line_id")) | ~col("accepted")
    )
    positions = [get("positions", i) for i in range(len(columns))]
    parsed = _validate_and_cast_cells(
        body_df,
        split("line_text", ","),
        columns,
        positions,
        {"refused header": col("accepted")},
    )
    return parsed, headers_df.filter(~col("accepted")).select(
        "file_name", "undeclared", "missing", "repeated"
    )


# Quoted CSV as in RFC 4180. Since a cell may contain line breaks, each file is read by a single task.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "enforceSchema": False,
    "mode": "FAILFAST",
}
_DOUBLE = r"[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|Infinity)"
# Ordered from narrowest to widest.
_INFERRED_TYPES = ("bigint", "double", "string")


def write_csv(df: DataFrame, folder: str) -> None:
    """Write standard CSV files with headers. Nulls are written as empty cells and empty strings are quoted."""
    df.write.options(**_CSV_DIALECT, lineSep="\n").csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read the output of `write_csv` losslessly. A header or value that does not match `schema` is an error."""
    # Use a null marker that matches no real value; otherwise Spark also reads quoted empty strings as null.
    return (
        spark.read.schema(schema)
        .options(**_CSV_DIALECT, lineSep="\n", nullValue=uuid.uuid4().hex)
        .csv(folder)
    )


def read_plain_csv(
    spark: SparkSession, path: str, row_id_column: str | None = None
) -> DataFrame:
    """Read standard CSV files with headers and infer the schema, adding row numbers in `row_id_column` if given.

    Empty cells and NaN are read as null. Each column gets the narrowest of bigint, double and string that fits all
    its non-null values. The files are parsed only once.
    """
    scan_df = spark.read.options(**_CSV_DIALECT, recursiveFileLookup=True).csv(path)
    raw_df = (
        pin(scan_df)
        if row_id_column is None
        else add_row_numbers(scan_df, row_id_column)
    )
    id_columns = [] if row_id_column is None else [row_id_column]
    quoted_names = ["`{}`".format(name.replace("`", "``")) for name in scan_df.columns]

    cell = col("cell")
    is_integer = text.matches(cell, "[+-]?[0-9]+") & cell.try_cast("bigint").isNotNull()
    type_rank = when(is_integer, 0).when(text.matches(cell, _DOUBLE), 1).otherwise(2)
    cells_df = raw_df.select(
        posexplode(array(*quoted_names)).alias("position", "cell")
    ).filter(~cell.isin("", "NaN"))
    max_ranks = collect_bounded(
        cells_df.groupBy("position").agg(F.max(type_rank)), len(quoted_names), "columns"
    )
    rank_by_position = dict(zip(*max_ranks.to_pydict().values()))
    cast_exprs = (
        f"cast(if({name} IN ('', 'NaN'), NULL, {name}) AS {_INFERRED_TYPES[rank_by_position.get(position, -1)]}) AS {name}"
        for position, name in enumerate(quoted_names)
    )
    return raw_df.selectExpr(*id_columns, *cast_exprs)


def write_decisions(
    df: DataFrame, key_column: str, decision_column: str, folder: str
) -> None:
    """Write binary decisions as integers to CSV with the header ID,TARGET."""
    df.select(
        col(key_column).alias("ID"), col(decision_column).cast("int").alias("TARGET")
    ).write.csv(folder, header=True)
