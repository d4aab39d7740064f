"""Conversions between DataFrames and NumPy, for matrix products that Spark has no built-in expression for."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

Arrays = dict[str, np.ndarray]
Batch = pa.RecordBatch | pa.Table


def get_contiguous_column(batch: Batch, name: str) -> pa.Array:
    column = batch[name]
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def column_to_numpy(batch: Batch, name: str) -> np.ndarray:
    """Convert a scalar column to a 1-D array. Nulls in numeric columns become NaN."""
    return batch[name].to_numpy(zero_copy_only=False)


def flatten_array_column(batch: Batch, name: str) -> np.ndarray:
    """Flatten an array column into a 1-D array in row order."""
    return pc.list_flatten(batch[name]).to_numpy(zero_copy_only=False)


def element_row_indices(batch: Batch, name: str) -> np.ndarray:
    """Return the source row index of each element returned by `flatten_array_column`."""
    lengths = (
        pc.list_value_length(batch[name]).fill_null(0).to_numpy(zero_copy_only=False)
    )
    return np.repeat(np.arange(batch.num_rows), lengths)


def matrix(batch: Batch, name: str, dtype: np.dtype | type = np.float64) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix."""
    return (
        flatten_array_column(batch, name)
        .astype(dtype, copy=False)
        .reshape(batch.num_rows, -1)
    )


def pack_runs(values: np.ndarray, start_indices: np.ndarray) -> pa.Array:
    """Split `values` along its first axis at the ascending `start_indices` and pack each run as one binary value."""
    offsets = np.append(start_indices, len(values)).astype(np.int64) * values[:1].nbytes
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(start_indices), buffers).cast(
        pa.binary()
    )


def unpack_runs(batch: Batch, name: str, dtype: np.dtype | type) -> np.ndarray:
    """Unpack a non-empty binary column into one concatenated, read-only array."""
    packed = get_contiguous_column(batch, name).cast(pa.large_binary())
    _, offsets, data = packed.buffers()
    start, stop = np.frombuffer(offsets, np.int64)[
        [packed.offset, packed.offset + len(packed)]
    ]
    return np.frombuffer(data[start:stop], dtype)


def pack_rows(rows: np.ndarray) -> pa.Array:
    """Pack each matrix row as one binary value, which Spark transfers much faster than an array."""
    return pack_runs(rows, np.arange(len(rows)))


def unpack_rows(batch: Batch, name: str, dtype: np.dtype | type) -> np.ndarray:
    """Unpack a non-empty column produced by `pack_rows` into a read-only matrix."""
    return unpack_runs(batch, name, dtype).reshape(batch.num_rows, -1)


def _to_arrow(
    values: np.ndarray | pa.Array | pa.ChunkedArray,
) -> pa.Array | pa.ChunkedArray:
    if not isinstance(values, np.ndarray):
        return values
    if values.ndim == 1:
        return pa.array(values)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))


def to_table(
    columns: Mapping[str, np.ndarray | pa.Array | pa.ChunkedArray],
) -> pa.Table:
    """Build an Arrow table, converting vectors to scalar columns and matrices to array columns."""
    return pa.table({name: _to_arrow(values) for name, values in columns.items()})


def iter_batch_slices(batch: Batch, rows: int) -> Iterator[Batch]:
    return (batch.slice(start, rows) for start in range(0, batch.num_rows, rows))


def add_into(sums: Arrays, arrays: Arrays) -> None:
    """Accumulate `arrays` into `sums` by name, initializing any missing entries."""
    for name, values in arrays.items():
        sums[name] = sums[name] + values if name in sums else values


def _add_rows(sums: np.ndarray, rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    width = values.shape[1]
    np.add.at(
        sums.reshape(-1),
        (rows.astype(np.intp)[:, None] * width + np.arange(width)).ravel(),
        values.ravel(),
    )
    return sums


def scatter_add_rows(rows: np.ndarray, values: np.ndarray, num_rows: int) -> np.ndarray:
    """Scatter-add `values` into a zero matrix with `num_rows` rows, at the row indices in `rows`."""
    return _add_rows(np.zeros((num_rows, values.shape[1]), values.dtype), rows, values)


def sum_by_row(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique indices in `rows` and the sum of `values` for each."""
    unique_rows, first_indices, inverse = np.unique(
        rows, return_index=True, return_inverse=True
    )
    sums = values.take(first_indices, axis=0)
    duplicate_indices = np.flatnonzero(first_indices[inverse] != np.arange(len(rows)))
    return unique_rows, _add_rows(
        sums, inverse[duplicate_indices], values.take(duplicate_indices, axis=0)
    )


class OutputSchema:
    """Output schema of a batch function: passthrough input columns followed by the computed columns."""

    def __init__(self, df: DataFrame, keep_cols: Sequence[str], return_schema: str):
        self.keep = list(keep_cols)
        self.schema = StructType(
            [df.schema[name] for name in keep_cols]
            + StructType.fromDDL(return_schema).fields
        )
        self.arrow_schema = to_arrow_schema(self.schema)

    def table(self, batch: Batch, computed: Arrays) -> pa.Table:
        columns = {
            name: batch[name] if name in self.keep else computed[name]
            for name in self.schema.names
        }
        return to_table(columns).cast(self.arrow_schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Batch], Arrays],
    keep_cols: Sequence[str],
    return_schema: str,
    rows: int = 1024,
) -> DataFrame:
    """Apply `func` to slices of at most `rows` rows, without a shuffle.

    `func` must return one value per row for each column in `return_schema`, a DDL string. Every column of `df`
    is sent to Python, so select only the required columns first.
    """
    output_schema = OutputSchema(df, keep_cols, return_schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch, rows):
                yield from output_schema.table(
                    batch_slice, func(batch_slice)
                ).to_batches()

    return df.mapInArrow(process_partition, output_schema.schema)
