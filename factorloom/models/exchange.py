"""Distributed training of embedding tables that need not fit on a single machine.

Each epoch takes two shuffles. Every shard trains local replicas of only the rows its examples use. The replicas
are then grouped by row, averaged with each shard's usage count as the weight, and sent back to their source
shards. Examples stay in their partitions, and even a very frequent feature shuffles only one row per shard.
Dense weights are synchronized the same way, as rows with negative feature numbers replicated on every shard.

With plain averaging, a row used once in each of fifty shards would advance by only one step. Each shard therefore
first extrapolates its update to the row's global usage count: updates to rare rows are effectively summed, while
updates to frequent rows, which saturate within each shard, are averaged. Optimizer state is sent with the rows.

Replicas far outnumber rows. They are batched into messages, one Spark row for many replicas with the same address,
and are never persisted: each epoch checkpoints only the averaged rows, then releases its shuffle data and the
previous checkpoint. Shards grouped into one task share one replica of each row and pre-aggregate their results
before the shuffle. A row used by every shard group is sent back as a single replica that all groups read.

With thousands of shards, a frequent row has too many replicas for one task. They are then averaged by tree
aggregation, and shards fetch the result with a join.
"""

from __future__ import annotations

import mmap
import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import nullcontext
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length

from factorloom.models.descent import Schedule, summarize_metrics
from factorloom.models.embeddings import (
    PRESENCE,
    SQUARED_GRADIENTS,
    TABLE,
    TableLearner,
    TableModel,
)
from factorloom.plans.batches import (
    Arrays,
    Batch,
    matrix,
    pack_rows,
    pack_runs,
    column_to_numpy,
    iter_batch_slices,
    sum_by_row,
    to_table,
    unpack_rows,
    unpack_runs,
)
from factorloom.plans.joins import join_lookup
from factorloom.plans.lineage import RollingCheckpoint, pin
from factorloom.plans.shards import SHARD_COLUMN, Shards, sharded
from factorloom.plans.sizing import arrow_batches_within

MAX_COPIES = 1024
_REPLICA_SCHEMA = f"feature_no bigint, {SHARD_COLUMN} int, uses bigint, vals binary"
_MERGED_SCHEMA = "feature_no bigint, senders binary, uses bigint, vals binary"
_MESSAGE_SCHEMA = (
    "address int, feature_nos binary, senders binary, uses binary, vals binary"
)
_TABLE_SCHEMA = "feature_no bigint, vals array<float>"
# Process replicas in chunks of about this size to limit the memory used by temporary arrays.
_CHUNK_BYTES = 4 * 2**20
_REDUCERS_PER_SHARD = 8
_MAX_COMMON_MESSAGES = 16
_NOISE_VALUES_PER_BATCH = 2**16


def keyed_noise(
    feature_nos: np.ndarray, width: int, seed: int, columns: np.ndarray | None = None
) -> np.ndarray:
    """Return uniform noise in (-1, 1) keyed by seed, feature and column, so all shards initialize a row identically."""
    columns = np.arange(width) if columns is None else columns
    column_seeds = np.random.default_rng(seed).integers(
        2**64, size=columns.max(initial=0) + 1, dtype=np.uint64
    )[columns]
    noise = np.empty((len(feature_nos), width), np.float32)
    n_chunks = noise.size // _NOISE_VALUES_PER_BATCH + 1
    for keys, rows in zip(
        np.array_split(feature_nos.astype(np.uint64), n_chunks),
        np.array_split(noise, n_chunks),
    ):
        state = keys[:, None] + column_seeds
        # The shifts and multipliers of the SplitMix64 mixing function.
        for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            state ^= state >> np.uint64(shift)
            state *= np.uint64(multiplier)
        rows[:] = state.view(np.int64) / 2**63
    return noise


def _flatten_to_rows(arrays: Arrays, width: int) -> np.ndarray:
    flat = np.concatenate([values.ravel() for values in arrays.values()])
    return np.pad(flat, (0, -len(flat) % width)).reshape(-1, width).astype(np.float32)


def _unflatten_rows(rows: np.ndarray, template: Arrays) -> Arrays:
    segments = np.split(
        rows.ravel(), np.cumsum([values.size for values in template.values()])
    )
    return {
        name: segment.reshape(values.shape).copy()
        for (name, values), segment in zip(template.items(), segments)
    }


def _init_shared_state(learner: TableLearner, schedule: Schedule) -> Arrays:
    """Initialize the dense weights and a log of per-epoch mean metrics, which is averaged along with them."""
    empty_metrics = learner.blank_measures()
    metrics_log = {
        f"log/{name}": np.zeros((schedule.epochs, *np.shape(metric)))
        for name, metric in empty_metrics.items()
    }
    return learner.initial(schedule.rng()) | metrics_log


def _payload_width(learner: TableLearner) -> int:
    return learner.width + learner.squares_width


def _count_features(examples: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct features and their usage counts. Counting runs in Arrow to avoid a copy."""
    feature_counts = pa.Table.from_struct_array(
        pc.value_counts(pc.list_flatten(examples["feature_nos"]))
    )
    feature_counts = feature_counts.filter(
        pc.greater_equal(feature_counts["values"], 0)
    )
    order = np.argsort(feature_nos := column_to_numpy(feature_counts, "values"))
    return feature_nos[order], column_to_numpy(feature_counts, "counts")[order]


def _replace_features_with_slots(
    examples: pa.Table, feature_nos: np.ndarray
) -> pa.Table:
    """Like `with_slots` for a whole shard, but replace the `feature_nos` column and avoid copying it."""
    slots = pc.index_in(pc.list_flatten(examples["feature_nos"]), pa.array(feature_nos))
    slots = pa.chunked_array(
        (chunk.fill_null(-1) for chunk in slots.chunks), slots.type
    ).combine_chunks()
    lengths = pc.list_value_length(examples["feature_nos"]).fill_null(0).to_numpy()
    slot_lists = pa.ListArray.from_arrays(
        np.r_[0, lengths.cumsum()].astype(np.int32), slots
    )
    return examples.drop_columns("feature_nos").append_column("slots", slot_lists)


def _pack_messages(copies: Batch, addresses: np.ndarray) -> pa.Table:
    """Pack replicas into one message row per destination address."""
    order = np.argsort(addresses, kind="stable")
    unique_addresses, offsets = np.unique(addresses[order], return_index=True)
    payload = {
        "feature_nos": column_to_numpy(copies, "feature_no"),
        "senders": column_to_numpy(copies, SHARD_COLUMN),
        "uses": column_to_numpy(copies, "uses"),
        "vals": unpack_rows(copies, "vals", np.float32),
    }
    packed = {
        name: pack_runs(values.take(order, axis=0), offsets)
        for name, values in payload.items()
    }
    return to_table({"address": unique_addresses.astype(np.int32), **packed})


def _unpack_messages(parcels: pa.Table) -> pa.Table:
    """Unpack messages into one row per replica without copying the values."""

    def unpack_batch(batch: Batch) -> pa.Table:
        feature_nos = unpack_runs(batch, "feature_nos", np.int64)
        return to_table(
            {
                "feature_no": feature_nos,
                SHARD_COLUMN: unpack_runs(batch, "senders", np.int32),
                "uses": unpack_runs(batch, "uses", np.int64),
                "vals": pack_rows(
                    unpack_runs(batch, "vals", np.float32).reshape(len(feature_nos), -1)
                ),
            }
        )

    return pa.concat_tables(
        unpack_batch(batch) for batch in parcels.to_batches() if batch.num_rows
    )


def _route_to_reducers(copies: pa.Table, n_shards: int, neighbours: int) -> pa.Table:
    """Pack messages so a row's replicas from each block of `neighbours` consecutive shards reach the same reducer."""

    def compute_reducer_ids(batch: Batch) -> np.ndarray:
        hashed = column_to_numpy(batch, "feature_no").astype(np.uint64) * np.uint64(
            0x9E3779B97F4A7C15
        ) >> np.uint64(32)
        return (
            hashed.astype(np.int64) + column_to_numpy(batch, SHARD_COLUMN) // neighbours
        ) % (n_shards * _REDUCERS_PER_SHARD)

    return pa.concat_tables(
        _pack_messages(batch, compute_reducer_ids(batch))
        for batch in copies.to_batches()
        if batch.num_rows
    )


def _route_to_shards(copies: Batch) -> pa.Table:
    return _pack_messages(copies, column_to_numpy(copies, SHARD_COLUMN))


def _sender_counts(merged: Batch) -> np.ndarray:
    return pc.binary_length(merged["senders"]).to_numpy() // np.int32().itemsize


def _explode_senders(merged: Batch) -> pa.Table:
    indices = np.repeat(np.arange(merged.num_rows), _sender_counts(merged))
    replicas = pa.table(merged.select(["feature_no", "uses", "vals"]).take(indices))
    return replicas.add_column(
        1, SHARD_COLUMN, pa.array(unpack_runs(merged, "senders", np.int32))
    )


def _chunk_slices(rows: np.ndarray) -> Iterator[slice]:
    rows_per_chunk = _CHUNK_BYTES // (rows.itemsize * rows.shape[1]) + 1
    return (
        slice(start, start + rows_per_chunk)
        for start in range(0, len(rows), rows_per_chunk)
    )


def _allocate_spillable_rows(count: int, width: int) -> np.ndarray:
    """Allocate zeroed rows. Large arrays are memory-mapped to a temporary file so they can spill while a shard trains."""
    if 4 * count * width <= _CHUNK_BYTES:
        return np.zeros((count, width), np.float32)
    with tempfile.TemporaryFile() as file:
        file.truncate(4 * count * width)
        return np.ndarray((count, width), np.float32, mmap.mmap(file.fileno(), 0))


def _spill_rows(rows: np.ndarray) -> None:
    """Release memory-mapped rows from `_allocate_spillable_rows` from process memory until their next access."""
    if isinstance(rows.base, mmap.mmap) and hasattr(mmap, "MADV_DONTNEED"):
        rows.base.madvise(mmap.MADV_DONTNEED)


class _EmbeddingRows(NamedTuple):
    """Embedding rows and their usage counts, sorted by feature number so the shared rows come first."""

    feature_nos: np.ndarray
    uses: np.ndarray
    vals: np.ndarray

    @property
    def n_shared(self) -> int:
        return int(np.searchsorted(self.feature_nos, 0))

    def places(self, feature_nos: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.feature_nos, feature_nos)
        if (
            not self.n_shared
            or (self.feature_nos.take(indices, mode="clip") != feature_nos).any()
        ):
            raise RuntimeError(
                "A shard did not receive all the parameter rows that it uses."
            )
        return indices

    def sent_by(self, sender: int, part: slice = slice(None)) -> pa.Table:
        feature_nos, counts = (
            column[part].astype(np.int64, copy=False)
            for column in (self.feature_nos, self.uses)
        )
        senders = np.full(len(feature_nos), sender, np.int32)
        return to_table(
            {
                "feature_no": feature_nos,
                SHARD_COLUMN: senders,
                "uses": counts,
                "vals": pack_rows(self.vals[part]),
            }
        )


class _EpochTrainer(NamedTuple):
    learner: TableLearner
    schedule: Schedule
    number: int

    def _starts(self, copies: list[Batch]) -> _EmbeddingRows:
        """Build the epoch's initial rows with their global usage counts. Empties `copies` to free memory."""
        learner = self.learner
        width = _payload_width(self.learner)
        feature_nos = np.concatenate(
            [
                np.zeros(0, np.int64),
                *(column_to_numpy(chunk, "feature_no") for chunk in copies),
            ]
        )
        feature_nos.sort()
        initial_rows = _EmbeddingRows(
            feature_nos,
            np.zeros_like(feature_nos),
            _allocate_spillable_rows(len(feature_nos), width),
        )
        while copies:
            batch = copies.pop()
            indices = np.searchsorted(feature_nos, column_to_numpy(batch, "feature_no"))
            initial_rows.uses[indices] = column_to_numpy(batch, "uses")
            if self.number and batch.num_rows:
                initial_rows.vals[indices] = unpack_rows(batch, "vals", np.float32)
        if not self.number and (n_shared := initial_rows.n_shared):
            initial_rows.vals[:n_shared] = _flatten_to_rows(
                _init_shared_state(learner, self.schedule), width
            )
            for chunk in _chunk_slices(feature_rows := initial_rows.vals[n_shared:]):
                noise = keyed_noise(
                    feature_nos[n_shared:][chunk],
                    learner.width,
                    self.schedule.seed,
                    learner.columns,
                )
                feature_rows[chunk, : learner.width] = noise * learner.initial_spread()
        return initial_rows

    def _stretched(
        self,
        start: np.ndarray,
        end: np.ndarray,
        local_counts: np.ndarray,
        total: np.ndarray,
    ) -> np.ndarray:
        """Return rows with their updates extrapolated from a shard's `local_counts` to the `total` usage counts."""
        saturation_count = self.learner.settling_uses
        width = self.learner.width
        prior_epochs = self.number
        scale = (
            np.expm1(-total / saturation_count)
            / np.expm1(-local_counts / saturation_count)
        ).astype(np.float32)[:, None]
        delta = scale * (end - start)
        # Step size shrinks with the square root of the accumulated squared gradients, so damp the extrapolated steps.
        delta[:, :width] *= (
            np.sqrt(prior_epochs + 1 / scale) + prior_epochs**0.5
        ) / ((prior_epochs + 1) ** 0.5 + prior_epochs**0.5)
        delta[:, width:] = np.maximum(delta[:, width:], -start[:, width:])
        return start + delta

    def announce(self, examples: pa.Table) -> pa.Table:
        """Report a shard's required rows and usage counts before the first epoch, with placeholder values."""
        feature_nos, counts = _count_features(examples)
        n_shared = len(
            _flatten_to_rows(
                _init_shared_state(self.learner, self.schedule),
                _payload_width(self.learner),
            )
        )
        counts = np.r_[np.full(n_shared, examples.num_rows), counts]
        rows = _EmbeddingRows(
            np.r_[-n_shared:0, feature_nos],
            counts,
            np.zeros((len(counts), 1), np.float32),
        )
        return rows.sent_by(examples[SHARD_COLUMN][0].as_py())

    def announce_team(self, shards: Iterable[pa.Table], n_groups: int) -> pa.Table:
        """Like `announce`, but aggregated over all shards in a task."""
        usage = reduce(
            lambda *tables: _ReplicaMeans(pa.concat_tables(tables)).as_one_copy(),
            map(self.announce, shards),
        )
        return usage.set_column(
            1,
            SHARD_COLUMN,
            pa.array(column_to_numpy(usage, SHARD_COLUMN) % np.int32(n_groups)),
        )

    def _pass(
        self, examples: pa.Table, initial_rows: _EmbeddingRows
    ) -> Iterator[_EmbeddingRows]:
        """Train one shard and yield its updated rows and local usage counts in chunks."""
        learner = self.learner
        schedule = self.schedule
        n_shared = initial_rows.n_shared
        feature_nos, counts = _count_features(examples)
        indices = initial_rows.places(feature_nos)
        indexed_examples = _replace_features_with_slots(examples, feature_nos)
        # Arrow would otherwise retain the memory used by these lookups for the whole epoch.
        pa.default_memory_pool().release_unused()
        shared_state = _unflatten_rows(
            initial_rows.vals[:n_shared], _init_shared_state(learner, schedule)
        )

        # The last slot is the zero padding row, which counts as used by every example.
        n_examples = initial_rows.uses[0]
        n_slots = len(indices) + 1
        chunks = list(_chunk_slices(initial_rows.vals[: len(indices)]))
        table, squares = (
            np.zeros((n_slots, size), np.float32)
            for size in (learner.width, learner.squares_width)
        )
        for chunk in chunks:
            table[:-1][chunk], squares[:-1][chunk] = np.hsplit(
                initial_rows.vals.take(indices[chunk], axis=0), [learner.width]
            )
            _spill_rows(initial_rows.vals)
        absence_prob = (
            1
            - np.minimum(np.r_[initial_rows.uses[indices], n_examples] / n_examples, 1)[
                :, None
            ]
        )
        weights = shared_state | {
            PRESENCE: 1 - absence_prob**schedule.batch_size,
            TABLE: table,
            SQUARED_GRADIENTS: squares,
        }
        shard = examples[SHARD_COLUMN][0].as_py()
        metrics = learner.train(weights, indexed_examples, schedule, self.number, shard)
        for name, total in metrics.items():
            shared_state[f"log/{name}"][self.number] = total / examples.num_rows

        shared_rows = _flatten_to_rows(shared_state, _payload_width(learner))
        yield _EmbeddingRows(
            initial_rows.feature_nos[:n_shared],
            np.full(n_shared, examples.num_rows),
            shared_rows,
        )
        for chunk in chunks:
            start = initial_rows.vals.take(indices[chunk], axis=0)
            end = np.hstack([table[:-1][chunk], squares[:-1][chunk]])
            extrapolated = self._stretched(
                start, end, counts[chunk], initial_rows.uses[indices[chunk]]
            )
            _spill_rows(initial_rows.vals)
            yield _EmbeddingRows(feature_nos[chunk], counts[chunk], extrapolated)

    def train(self, examples: pa.Table, copies: pa.Table) -> pa.Table:
        """Train one shard from the averaged replicas in `copies`, or from initial values in the first epoch."""
        updated_chunks = self._pass(examples, self._starts(copies.to_batches()))
        return pa.concat_tables(
            rows.sent_by(examples[SHARD_COLUMN][0].as_py()) for rows in updated_chunks
        )

    def train_team(
        self, shards: Iterable[pa.Table], copies: list[Batch], n_groups: int
    ) -> Iterator[pa.Table]:
        """Train each shard in a task from the same initial rows and yield their weighted mean in chunks."""
        initial_rows, group_id = self._starts(copies), 0
        means = _EmbeddingRows(
            initial_rows.feature_nos,
            np.zeros_like(initial_rows.uses),
            _allocate_spillable_rows(*initial_rows.vals.shape),
        )
        for examples in shards:
            group_id = examples[SHARD_COLUMN][0].as_py() % n_groups
            for feature_nos, counts, vals in self._pass(examples, initial_rows):
                indices = means.places(feature_nos)
                means.uses[indices] += counts
                previous_means = means.vals.take(indices, axis=0)
                replica_weights = (counts / means.uses[indices]).astype(np.float32)
                means.vals[indices] = previous_means + replica_weights[:, None] * (
                    vals - previous_means
                )
                _spill_rows(means.vals)
        for chunk in _chunk_slices(means.vals):
            yield means.sent_by(group_id, chunk)
            _spill_rows(means.vals)


class _ReplicaMeans:
    """The usage-weighted mean of each row's replicas, with conversions to each output schema."""

    def __init__(self, copies: pa.Table):
        self.copies = copies.sort_by(SHARD_COLUMN)
        feature_nos = column_to_numpy(self.copies, "feature_no")
        counts = column_to_numpy(self.copies, "uses")
        self.feature_nos, self.firsts, self.owners = np.unique(
            feature_nos, return_index=True, return_inverse=True
        )
        self.uses = np.bincount(self.owners, counts).astype(np.int64)
        replica_weights = (counts / self.uses[self.owners]).astype(np.float32)
        _, self.means = sum_by_row(
            self.owners,
            unpack_rows(self.copies, "vals", np.float32) * replica_weights[:, None],
        )

    def with_senders(self) -> pa.Table:
        order = np.argsort(self.owners, kind="stable")
        offsets = np.searchsorted(self.owners[order], np.arange(len(self.feature_nos)))
        senders = pack_runs(column_to_numpy(self.copies, SHARD_COLUMN)[order], offsets)
        vals = pack_rows(self.means)
        return to_table(
            {
                "feature_no": self.feature_nos,
                "senders": senders,
                "uses": self.uses,
                "vals": vals,
            }
        )

    def for_every_sender(self) -> pa.Table:
        return _explode_senders(self.with_senders())

    def as_one_copy(self) -> pa.Table:
        senders = column_to_numpy(self.copies, SHARD_COLUMN)[self.firsts]
        vals = pack_rows(self.means)
        return to_table(
            {
                "feature_no": self.feature_nos,
                SHARD_COLUMN: senders,
                "uses": self.uses,
                "vals": vals,
            }
        )

    def as_table(self) -> pa.Table:
        return to_table({"feature_no": self.feature_nos, "vals": self.means})


def _average_replicas(
    parcels: DataFrame,
    shards: Shards,
    form: Callable[[_ReplicaMeans], pa.Table],
    result_schema: str,
) -> DataFrame:
    """Average each row's replicas by tree aggregation, merging at most `MAX_COPIES` of them at a time."""
    n_shards = shards.addresses

    def reduce_messages(
        rows: DataFrame, form: Callable[[_ReplicaMeans], pa.Table], result_schema: str
    ) -> DataFrame:
        grouped = rows.repartitionById(shards.tasks, "address").groupBy("address")
        return grouped.applyInArrow(
            lambda messages: form(_ReplicaMeans(_unpack_messages(messages))),
            result_schema,
        )

    def route_to_next_level(neighbours: int, means: _ReplicaMeans) -> pa.Table:
        return _route_to_reducers(means.as_one_copy(), n_shards, neighbours)

    neighbours = MAX_COPIES
    while neighbours < n_shards:
        neighbours = neighbours * MAX_COPIES
        parcels = reduce_messages(
            parcels, partial(route_to_next_level, neighbours), _MESSAGE_SCHEMA
        )
    return reduce_messages(parcels, form, result_schema)


def _map_replicas(
    rows: DataFrame, form: Callable[[pa.Table], pa.Table], result_schema: str
) -> DataFrame:
    """Apply `form` to replicas in chunks. Rows with `senders` are first exploded into one replica per sender."""

    def iter_chunks(batch: Batch) -> Iterator[pa.Table]:
        if "senders" not in batch.column_names:
            yield pa.table(batch)
            return
        exploded_bytes = (
            _sender_counts(batch).astype(np.int64)
            * pc.binary_length(batch["vals"]).to_numpy()
        )
        _, offsets, lengths = np.unique(
            exploded_bytes.cumsum() // _CHUNK_BYTES,
            return_index=True,
            return_counts=True,
        )
        yield from (
            _explode_senders(batch.slice(offset, length))
            for offset, length in zip(offsets, lengths)
        )

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch):
                yield from form(chunk).to_batches()

    return rows.mapInArrow(map_partition, result_schema)


def _own_and_common(merged: DataFrame, n_groups: int) -> tuple[DataFrame, DataFrame]:
    """Return the rows used by only some shard groups, and a few messages with one replica of each row used by all."""

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if non_empty_batches := [batch for batch in batches if batch.num_rows]:
            yield from _route_to_shards(
                pa.Table.from_batches(non_empty_batches)
            ).to_batches()

    is_common = octet_length("senders") == n_groups * np.int32().itemsize
    common_replicas = (
        merged.filter(is_common).drop("senders").withColumn(SHARD_COLUMN, lit(0))
    )
    return merged.filter(~is_common), common_replicas.coalesce(
        _MAX_COMMON_MESSAGES
    ).mapInArrow(pack_partition, _MESSAGE_SCHEMA)


def _collect_epoch_losses(
    merged: DataFrame, learner: TableLearner, schedule: Schedule
) -> list[float]:
    """Return per-epoch training losses from the deduplicated shared rows, or an empty list if there are no examples."""
    shared_rows = (
        merged.filter(col("feature_no") < 0)
        .dropDuplicates(["feature_no"])
        .toArrow()
        .sort_by("feature_no")
    )
    if not shared_rows.num_rows:
        return []
    return _unflatten_rows(
        unpack_rows(shared_rows, "vals", np.float32),
        _init_shared_state(learner, schedule),
    )["log/loss"].tolist()


def _train(
    shards: Shards, learner: TableLearner, schedule: Schedule
) -> tuple[DataFrame, int]:
    """Train and return the final (feature_no, vals) rows, including shared rows, and the number of epochs run."""
    initial_trainer = _EpochTrainer(learner, schedule, 0)
    n_addresses = shards.addresses
    checkpoint = RollingCheckpoint()
    route = partial(_route_to_reducers, n_shards=n_addresses, neighbours=MAX_COPIES)
    use_tree_aggregation = n_addresses > MAX_COPIES

    def report_usage(
        form: Callable[[pa.Table], pa.Table], result_schema: str
    ) -> DataFrame:
        if shards.teamed:
            return shards.each_task(
                lambda shard_group: form(
                    initial_trainer.announce_team(shard_group, n_addresses)
                ),
                result_schema,
            )
        return shards.rows.groupBy(SHARD_COLUMN).applyInArrow(
            lambda examples: form(initial_trainer.announce(examples)), result_schema
        )

    def train_shard_group(
        trainer: _EpochTrainer, shard_group: Iterator[pa.Table], parcels: list[pa.Table]
    ) -> Iterator[pa.Table]:
        parcels[:] = map(_unpack_messages, parcels)
        return map(route, trainer.train_team(shard_group, parcels, n_addresses))

    def train_epoch(trainer: _EpochTrainer, averaged_rows: DataFrame) -> DataFrame:
        # With one task per shard, the table is small relative to the cluster, so skip the extra stage.
        share_common_rows = n_addresses < shards.count and not use_tree_aggregation
        routed_rows, common_messages = (
            _own_and_common(averaged_rows, n_addresses)
            if share_common_rows
            else (averaged_rows, None)
        )
        shard_messages = _map_replicas(
            routed_rows, _route_to_shards, _MESSAGE_SCHEMA
        ).withColumnRenamed("address", SHARD_COLUMN)
        if shards.teamed:
            return shards.meet(
                shard_messages,
                partial(train_shard_group, trainer),
                _MESSAGE_SCHEMA,
                common_messages,
            )
        return shards.meet_each(
            shard_messages,
            lambda examples, messages: route(
                trainer.train(examples, _unpack_messages(messages))
            ),
            _MESSAGE_SCHEMA,
        )

    reducer_messages = report_usage(route, _MESSAGE_SCHEMA)
    if use_tree_aggregation:
        shard_features = pin(
            report_usage(lambda copies: copies, _REPLICA_SCHEMA).select(
                "feature_no", SHARD_COLUMN
            )
        )
    output_format = (
        (_ReplicaMeans.as_one_copy, _REPLICA_SCHEMA)
        if use_tree_aggregation
        else (_ReplicaMeans.with_senders, _MERGED_SCHEMA)
    )
    for epoch in range(schedule.epochs):
        merged = checkpoint.pin(
            _average_replicas(reducer_messages, shards, *output_format)
        )
        epoch_schedule = schedule
        if schedule.tolerance and epoch > 1:
            losses = _collect_epoch_losses(merged, learner, schedule)[:epoch]
            if not losses or (epoch_schedule := schedule.after(losses)) is None:
                return (
                    checkpoint.pin(
                        _map_replicas(
                            merged,
                            lambda copies: _ReplicaMeans(copies).as_table(),
                            _TABLE_SCHEMA,
                        )
                    ),
                    epoch,
                )
        averaged_rows = (
            join_lookup(
                shard_features, merged.drop(SHARD_COLUMN), ["feature_no"], "inner"
            )
            if use_tree_aggregation
            else merged
        )
        reducer_messages = train_epoch(
            _EpochTrainer(learner, epoch_schedule, epoch), averaged_rows
        )
    return (
        checkpoint.pin(
            _average_replicas(
                reducer_messages, shards, _ReplicaMeans.as_table, _TABLE_SCHEMA
            )
        ),
        schedule.epochs,
    )


def fit_embeddings(
    examples: DataFrame, key: Sequence[str], learner: TableLearner, schedule: Schedule
) -> TableModel:
    """Fit `learner` on examples uniquely identified by the `key` columns."""
    with sharded(examples, key, schedule.shards(examples.count())) as shards:
        return fit_on_shards(shards, learner, schedule)


def fit_on_shards(
    shards: Shards, learner: TableLearner, schedule: Schedule
) -> TableModel:
    """Like `fit_embeddings`, but on cached shards that can be reused across fits."""
    if schedule.epochs < 1:
        raise ValueError("Training needs at least one epoch.")
    with (
        arrow_batches_within(shards.rows.sparkSession, _CHUNK_BYTES)
        if shards.teamed
        else nullcontext()
    ):
        rows, epochs = _train(shards, learner, schedule)
    shared_state = _init_shared_state(learner, schedule)
    is_shared = col("feature_no") < 0
    if (shared_rows := rows.filter(is_shared).toArrow()).num_rows:
        shared_state = _unflatten_rows(
            matrix(shared_rows.sort_by("feature_no"), "vals"), shared_state
        )
    metrics_log = {
        name: shared_state.pop(f"log/{name}") for name in learner.blank_measures()
    }
    history = [
        {
            "epoch": epoch,
            **summarize_metrics(
                {name: values[epoch] for name, values in metrics_log.items()}
            ),
        }
        for epoch in range(epochs if shared_rows.num_rows else 0)
    ]
    table = rows.filter(~is_shared).withColumn(
        "vals", F.slice("vals", 1, learner.width)
    )
    return TableModel(table, learner.width, shared_state, history)
