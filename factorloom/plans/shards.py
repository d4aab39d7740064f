"""Partition training rows into bounded-size shards and aggregate arrays across them."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, struct
from pyspark.sql.types import StructType

from factorloom.functions.draws import uniform_int
from factorloom.plans.batches import (
    Arrays,
    add_into,
    column_to_numpy,
    iter_batch_slices,
)
from factorloom.plans.lineage import cached

SHARD_COLUMN = "shard"
# Small tables are split into up to this many shards, subject to the minimum row count per shard.
_SMALL_TABLE_SHARD_COUNT = 8
# Above this many shards, each task processes several sequentially, which keeps stages and shuffles schedulable.
MAX_TASKS = 20_000
# Maximum number of partial results merged by a single task or collect.
FAN_IN = 16
_PARTIAL_SCHEMA = f"{SHARD_COLUMN} int, arrays binary"
_SIDE_INPUT = "_visitor"
_BUNDLE = "bundle"
_BUNDLE_BYTES = 2**17


def compute_shard_count(
    row_count: int, rows_per_shard: int, fewest_rows: int = 256
) -> int:
    """Compute the shard count from the data size alone, so training takes the same steps on any cluster."""
    return max(
        1,
        min(_SMALL_TABLE_SHARD_COUNT, row_count // fewest_rows),
        math.ceil(row_count / rows_per_shard),
    )


def _serialize_partial(shard_id: int, arrays: Arrays) -> pa.Table:
    """Serialize the arrays into a single row, using a sparse encoding for those that are mostly zero."""

    def encode_array(values: np.ndarray) -> tuple:
        flat = values.ravel()
        nonzero = flat != 0
        indices = (
            np.flatnonzero(nonzero).astype(np.int32)
            if 3 * np.count_nonzero(nonzero) < len(flat)
            else slice(None)
        )
        return values.shape, indices, flat[indices]

    payload = pickle.dumps(
        {name: encode_array(np.asarray(values)) for name, values in arrays.items()},
        protocol=5,
    )
    return pa.table(
        {SHARD_COLUMN: pa.array([shard_id], pa.int32()), "arrays": [payload]}
    )


def _sum_partials(partials: pa.Table) -> Arrays:
    sums: Arrays = {}
    for row_index in np.argsort(column_to_numpy(partials, SHARD_COLUMN)):
        for name, (shape, indices, values) in pickle.loads(
            partials["arrays"][row_index].as_buffer()
        ).items():
            if name not in sums:
                sums[name] = np.zeros(shape, values.dtype)
            sums[name].reshape(-1)[indices] += values
    return sums


def _merge_partials(key: tuple[pa.Scalar, ...], partials: pa.Table) -> pa.Table:
    return _serialize_partial(key[0].as_py(), _sum_partials(partials))


def _iter_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """Yield (shard ID, rows) for each shard in a partition that is sorted by shard."""

    def iter_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            for shard_id, start, length in zip(
                *np.unique(
                    column_to_numpy(batch, SHARD_COLUMN),
                    return_index=True,
                    return_counts=True,
                )
            ):
                yield int(shard_id), batch.slice(start, length)

    for shard_id, shard_slices in groupby(iter_slices(), itemgetter(0)):
        yield shard_id, pa.Table.from_batches(
            batch_slice for _, batch_slice in shard_slices
        )


def _read_side_inputs(
    batches: Iterator[pa.RecordBatch],
) -> tuple[list[pa.Table], Iterator[pa.RecordBatch]]:
    """Read the side inputs at the start of a partition and return them with the remaining shard batches."""
    side_inputs = []
    for batch in batches:
        if side_row_count := batch[SHARD_COLUMN].null_count:
            side_inputs.append(
                pa.Table.from_struct_array(batch[_SIDE_INPUT][:side_row_count])
            )
        if side_row_count < batch.num_rows:
            # Copy these rows, since a slice would keep the side input buffers alive.
            first_batch = batch.take(np.arange(side_row_count, batch.num_rows))
            return side_inputs, (
                shard_batch.drop_columns(_SIDE_INPUT)
                for shard_batch in chain([first_batch], batches)
            )
    return side_inputs, iter(())


def _with_shared_rows(combined_df: DataFrame, shared_df: DataFrame) -> DataFrame:
    """Replace each null side input with all rows of `shared_df`, which are shuffled once and read by every task.

    Every other row matches only a null row appended to `shared_df`, so it passes through in its original order.
    """
    null_row_df = shared_df.sparkSession.range(1, numPartitions=1).select()
    shuffled_df = (
        shared_df.select(struct("*").alias("_common"))
        .unionByName(null_row_df, allowMissingColumns=True)
        .repartition(1)
    )
    # Without a step between the shuffle and the join, task locality would follow that shuffle instead of the shards.
    flagged_df = shuffled_df.withColumn("_fills", isnotnull("_common")).hint(
        "shuffle_replicate_nl"
    )
    joined_df = combined_df.join(
        flagged_df, (isnull(SHARD_COLUMN) & isnull(_SIDE_INPUT)) == col("_fills")
    )
    return joined_df.withColumn(_SIDE_INPUT, coalesce(_SIDE_INPUT, "_common")).drop(
        "_common", "_fills"
    )


@dataclass(frozen=True)
class Shards:
    """Rows with a shard ID in `SHARD_COLUMN`. Each of the `tasks` partitions holds whole shards, in order.

    If `teamed` is set, the shards in a task form a group that shares side inputs and returns a combined result.
    """

    rows: DataFrame
    count: int
    tasks: int
    conclude: Callable[[Arrays], Arrays] | None = None
    teamed: bool = False

    @classmethod
    def deal(
        cls, frame: DataFrame, key: Sequence[str], count: int, teams: int | None = None
    ) -> Shards:
        """Shard rows by `SHARD_COLUMN` if present, else by a hash of their unique `key`, and sort deterministically."""
        # Spark may reshuffle a single partition before a join, which would separate it from its side inputs.
        is_grouped = teams is not None and 1 < min(count, teams) <= MAX_TASKS
        num_tasks = min(count, teams if is_grouped else MAX_TASKS)
        sharded_df = (
            frame
            if SHARD_COLUMN in frame.columns
            else frame.withColumn(SHARD_COLUMN, uniform_int(count, "shard", *key))
        )
        return cls(
            sharded_df.repartitionById(num_tasks, SHARD_COLUMN).sortWithinPartitions(
                SHARD_COLUMN, *key
            ),
            count,
            num_tasks,
            teamed=is_grouped,
        )

    @property
    def addresses(self) -> int:
        """The number of routing destinations: one per shard group if `teamed`, otherwise one per shard."""
        return self.tasks if self.teamed else self.count

    def each_task(
        self, func: Callable[[Iterator[pa.Table]], pa.Table], schema: str
    ) -> DataFrame:
        """Call `func` once per non-empty task with an iterator over that task's shards."""
        num_tasks = self.tasks

        def process_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, task_shards in groupby(
                _iter_shards(batches), lambda shard: shard[0] % num_tasks
            ):
                yield from func(rows for _, rows in task_shards).to_batches()

        return self.rows.mapInArrow(process_partition, schema)

    def meet(
        self,
        side_df: DataFrame,
        func: Callable[[Iterator[pa.Table], list[pa.Table]], Iterable[pa.Table]],
        schema: str,
        shared_df: DataFrame | None = None,
    ) -> DataFrame:
        """Route each row of `side_df` to the task holding the shard in its `SHARD_COLUMN`, and call `func` per task.

        `func` receives an iterator over the task's shards and a list of side inputs that it may clear. Both are sent
        to Python in small batches, whereas a cogroup would buffer them in full. Side inputs have negative join keys
        that match no shard, so the sort-merge join simply places them before the rows already in the partition.

        `shared_df` is replicated to every task. Keep it small, as each of its rows is compared with all of a task's rows.
        """
        join_key = (col(SHARD_COLUMN) % self.tasks - self.tasks).alias("_address")
        payload_columns = side_df.drop(SHARD_COLUMN).columns
        routed_df = side_df.select(
            join_key, struct(*payload_columns).alias(_SIDE_INPUT)
        )
        if shared_df is not None:
            task_ids_df = side_df.sparkSession.range(
                self.tasks, numPartitions=1
            ).select(col("id").cast("int").alias(SHARD_COLUMN))
            routed_df = routed_df.unionByName(
                task_ids_df.select(join_key), allowMissingColumns=True
            )
        routed_df = routed_df.repartitionById(self.tasks, "_address").hint("merge")

        def process_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            side_inputs, shard_batches = _read_side_inputs(iter(batches))
            for result in func(
                (rows for _, rows in _iter_shards(shard_batches)), side_inputs
            ):
                yield from result.to_batches()

        combined_df = self.rows.join(
            routed_df, col(SHARD_COLUMN) == col("_address"), "full"
        ).drop("_address")
        if shared_df is not None:
            combined_df = _with_shared_rows(
                combined_df, shared_df.select(*payload_columns)
            )
        return combined_df.mapInArrow(process_partition, schema)

    def meet_each(
        self,
        side_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup with `side_df` on `SHARD_COLUMN`, and call `func` with each shard's rows and side input."""
        routed_df = side_df.withColumnRenamed(SHARD_COLUMN, "_address").repartitionById(
            self.tasks, "_address"
        )
        cogrouped = self.rows.groupBy(SHARD_COLUMN).cogroup(
            routed_df.groupBy("_address")
        )
        return cogrouped.applyInArrow(
            lambda rows, side_input: func(rows, side_input), schema
        )

    def concluding(self, finalize: Callable[[Arrays], Arrays]) -> Shards:
        """Return a copy whose `add_up` applies `finalize` to the sums on an executor and collects only the result."""
        return replace(self, conclude=finalize)

    def add_up(self, compute_partial: Callable[[int, pa.Table], Arrays]) -> Arrays:
        """Sum `compute_partial(shard_id, rows)` over all non-empty shards using a fixed-order tree aggregation."""
        num_tasks, finalize = self.tasks, self.conclude

        def aggregate_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums: Arrays = {}
            for shard_id, rows in _iter_shards(batches):
                add_into(sums, compute_partial(shard_id, rows))
            if sums:
                yield from _serialize_partial(
                    shard_id % num_tasks,
                    finalize(sums) if finalize and num_tasks == 1 else sums,
                ).to_batches()

        def finalize_partials(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if partial_batches := list(batches):
                yield from _serialize_partial(
                    0, finalize(_sum_partials(pa.Table.from_batches(partial_batches)))
                ).to_batches()

        partials = self.rows.mapInArrow(aggregate_partition, _PARTIAL_SCHEMA)
        num_partials = num_tasks
        while num_partials > FAN_IN:
            num_partials = math.ceil(num_partials / FAN_IN)
            by_parent_df = partials.withColumn(
                "parent", col(SHARD_COLUMN) % num_partials
            ).repartitionById(num_partials, "parent")
            partials = by_parent_df.groupBy("parent").applyInArrow(
                _merge_partials, _PARTIAL_SCHEMA
            )
        if finalize and num_tasks > 1:
            partials = partials.repartition(1).mapInArrow(
                finalize_partials, _PARTIAL_SCHEMA
            )
        return _sum_partials(partials.toArrow())


@contextmanager
def sharded(
    frame: DataFrame, key: Sequence[str], count: int, teams: int | None = None
) -> Iterator[Shards]:
    """Yield shards that are cached for repeated passes."""
    shards = Shards.deal(frame, key, count, teams)
    with cached(shards.rows):
        yield shards


def _serialize_bundles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard_id, rows in _iter_shards(batches):
        for chunk in iter_batch_slices(
            rows, math.ceil(_BUNDLE_BYTES * rows.num_rows / rows.nbytes)
        ):
            stream = pa.BufferOutputStream()
            with pa.ipc.new_stream(stream, chunk.schema) as writer:
                writer.write_table(chunk)
            yield pa.record_batch(
                {
                    SHARD_COLUMN: pa.array([shard_id], pa.int32()),
                    _BUNDLE: [stream.getvalue().to_pybytes()],
                }
            )


def deserialize_bundles(bundles: pa.Table) -> pa.Table:
    """Deserialize one shard produced by `bundled`, preserving row order."""
    return pa.concat_tables(
        pa.ipc.open_stream(bundle.as_py()).read_all() for bundle in bundles[_BUNDLE]
    )


@contextmanager
def bundled(frame: DataFrame, key: Sequence[str], count: int) -> Iterator[Shards]:
    """Like `sharded`, but cache the rows as Arrow IPC bundles to avoid per-value conversion on each pass."""
    shards = Shards.deal(frame, key, count)
    with cached(
        shards.rows.mapInArrow(
            _serialize_bundles, f"{SHARD_COLUMN} int, {_BUNDLE} binary"
        )
    ) as bundles_df:
        yield replace(shards, rows=bundles_df)
