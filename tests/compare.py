"""Helpers for comparing results regardless of row order and for querying tables with DuckDB."""

from __future__ import annotations

import json
from operator import itemgetter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from factorloom.sources.folders import require_latest_version


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for every table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def _assert_same_values(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name}: nulls differ"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(
            pc.list_value_length(expected)
        ), f"{name}: lengths differ"
        _assert_same_values(name, pc.list_flatten(actual), pc.list_flatten(expected))
        return
    assert actual.type == expected.type, f"{name}: {actual.type} is not {expected.type}"
    actual_values = actual.to_numpy()
    expected_values = expected.to_numpy()
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual_values, expected_values, rtol=1e-9, atol=1e-10, err_msg=name
        )
    else:
        np.testing.assert_array_equal(actual_values, expected_values, err_msg=name)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Non-float scalar columns must form a unique key."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    non_key_checks = (pa.types.is_floating, pa.types.is_nested)
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not any(check(field.type) for check in non_key_checks)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(name, actual[name], expected[name])


def query_records(data_dir: str, sql: str) -> list[dict]:
    return connect(data_dir).sql(sql).to_arrow_table().to_pylist()


def collect_by_key(df: DataFrame, *key_cols: str) -> dict:
    """Collect rows into a dict keyed by `key_cols`, asserting that the keys are unique."""
    rows = df.toArrow().to_pylist()
    rows_by_key = {itemgetter(*key_cols)(row): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def close(actual, expected, tolerance: float = 1e-9) -> bool:
    return np.shape(actual) == np.shape(expected) and np.allclose(
        actual, expected, rtol=tolerance, atol=tolerance
    )


def pairwise_auc(labels, scores) -> float:
    """Compute ROC AUC by comparing every positive with every negative."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def sigmoid(x):
    return 1 / (1 + np.exp(-x))


class JobOutput:
    """Reader for the latest version of a job's output directory."""

    def __init__(self, spark: SparkSession, output_dir: Path):
        self.folder = Path(require_latest_version(spark, str(output_dir)))

    def report(self, name: str):
        return json.loads((self.folder / f"{name}.json").read_text())

    def table(self, name: str) -> list[dict]:
        return pq.read_table(self.folder / name).to_pylist()

    def lines(self, name: str) -> list[str]:
        files = sorted((self.folder / name).glob("[!._]*"))
        return [line for file in files for line in file.read_text().splitlines()]
