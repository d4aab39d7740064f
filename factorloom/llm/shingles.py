"""Frequency-ordered shingle sets and adaptive prefixes for prefix filtering in a Jaccard similarity join.

Distinct texts are hash-partitioned into chunks. Shingles are counted per chunk and aggregated by hash range, and
only totals above 1 are sent back to each chunk. Most texts have too few shared shingles to match another and are
pruned here. The rest keep only their shared shingles, since unique ones cannot be in an intersection.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lit, octet_length, pmod, xxhash64
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_type

from factorloom.llm.rows import null_to_empty, text_id
from factorloom.llm.words import TokenizedTexts, lengths_to_offsets, spans, text_slices
from factorloom.plans.batches import (
    element_row_indices,
    flatten_array_column,
    column_to_numpy,
)
from factorloom.plans.lineage import pin
from factorloom.plans.sizing import get_parallelism

CHUNK_BYTES = 6 * 2**20
_CODEC = "zstd"
_PREFIX_SCHEMA = "shared array<bigint>, matches int, probing int, indexed int, home bigint, typical double"
# Cost of verifying one shingle of a candidate, relative to reading one posting list entry.
_VERIFY_COST = 0.1


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are near-duplicates if their `width`-word shingle sets have a Jaccard similarity of at least `percent`.

    A prefix may be extended to require up to `max_matches` shared shingles.
    """

    width: int = 5
    percent: int = 75
    max_matches: int = 8

    def __post_init__(self):
        if self.width < 1 or self.max_matches < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "The width and the matches must be positive, and the percentage from 1 to 100."
            )

    def overlap_with_any(self, size):
        """Return the minimum overlap between a set of this size and any near-duplicate."""
        return -(-self.percent * size // 100)

    def overlap_with_larger(self, size):
        """Return the minimum overlap between a set of this size and a near-duplicate at least as large."""
        return -(-2 * self.percent * size // (100 + self.percent))


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes in one flat array, and the count per text."""
    words = TokenizedTexts(texts)
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    hashes = words.windows(words.hashes(fold_case=True), width)[
        spans(words.offsets[:-1], counts)
    ]
    offsets = lengths_to_offsets(counts)
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:stop].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return hashes[unique_indices], np.diff(np.searchsorted(unique_indices, offsets))


def choose_required_matches(
    frequencies: np.ndarray, size: int, config: SimilarityConfig
) -> int:
    """Choose the lowest-cost number of required prefix matches, given shared shingle frequencies in ascending order.

    Each additional match extends the prefix by one shingle, whose posting list must be read. In return, a
    candidate needs that many entries, so at most entries / matches candidates have to be verified.
    """
    min_overlap = config.overlap_with_any(size)
    entry_counts = np.cumsum(frequencies - 1)[len(frequencies) - min_overlap :][
        : config.max_matches
    ]
    max_candidates = np.minimum.accumulate(
        entry_counts / np.arange(1, len(entry_counts) + 1)
    )
    return int(np.argmin(entry_counts + _VERIFY_COST * size * max_candidates)) + 1


def _build_prefix(
    shared: np.ndarray, frequencies: np.ndarray, size: int, config: SimilarityConfig
) -> dict:
    """Sort a set's shared shingles by ascending frequency and compute its prefix lengths.

    For near-duplicates, the smaller set's `indexed` prefix and the other's `probing` prefix overlap by at least the
    lower of their `matches` values. `home` is the minimum hash among shingles near the set's median frequency, which
    most near-duplicates have in common, and `typical` is the fraction of the set near that frequency.
    """
    order = np.argsort(frequencies, kind="stable")
    shared = shared[order].view(np.int64)
    frequencies = frequencies[order]
    required_matches = choose_required_matches(frequencies, size, config)
    slack = len(shared) - config.overlap_with_larger(size)
    median = frequencies[len(shared) // 2]
    near_median = shared[(2 * frequencies >= median) & (frequencies <= 2 * median)]
    return {
        "shared": shared,
        "matches": required_matches,
        "probing": len(shared) - config.overlap_with_any(size) + required_matches,
        "indexed": slack + required_matches if slack >= 0 else 0,
        "home": near_median.min(),
        "typical": len(near_median) / size,
    }


def _deduplicate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate and compress the texts in each batch, to avoid shuffling every copy of a frequent text."""
    codec = pa.Codec(_CODEC)
    for batch in batches:
        keys = pa.table(
            {
                "text_id": batch["text_id"],
                "id": batch["id"],
                "row": np.arange(batch.num_rows),
            }
        )
        groups = keys.group_by("text_id", use_threads=False)
        deduped = groups.aggregate([("id", "min"), ("row", "count"), ("row", "min")])
        row_indices, texts = column_to_numpy(deduped, "row_min"), batch["text"]
        compressed = pa.array(
            (
                codec.compress(texts[i].as_buffer(), asbytes=True)
                for i in row_indices.tolist()
            ),
            pa.binary(),
        )
        sizes = pc.binary_length(texts).take(row_indices).cast(pa.int32())
        columns = {
            "text_id": deduped["text_id"],
            "id": deduped["id_min"],
            "copies": deduped["row_count"],
        }
        yield from pa.table(
            columns | {"packed": compressed, "bytes": sizes}
        ).to_batches()


def _iter_shingle_sets(
    chunk: pa.Table, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    codec = pa.Codec(_CODEC)
    compressed_texts = zip(chunk["packed"].to_pylist(), chunk["bytes"].to_pylist())
    texts = pa.array(
        (codec.decompress(data, size, asbytes=True) for data, size in compressed_texts),
        pa.binary(),
    )
    return (shingle_sets(texts[row_slice], width) for row_slice in text_slices(texts))


def _counter_keys(hashes: np.ndarray, num_ranges: int) -> np.ndarray:
    """Return each shingle's counter key: its hash range in the high 32 bits, followed by the low 32 bits of its hash.

    Rare key collisions overestimate shingle frequencies, which adds a little work but never loses a match.
    """
    shift = np.uint64(32)
    return (
        (hashes >> shift) * np.uint64(num_ranges) >> shift << shift
        | hashes & np.uint64(2**32 - 1)
    ).view(np.int64)


def _build_count_messages(
    range_ids: np.ndarray,
    chunk_ids: np.ndarray,
    lengths: np.ndarray,
    slots: np.ndarray,
    counts: np.ndarray,
):
    """Build one message row per (hash range, chunk) pair, with arrays of counter slots and their counts."""
    offsets = lengths_to_offsets(lengths).astype(np.int32)
    arrays = {"slots": slots, "counts": np.minimum(counts, 2**31 - 1)}
    arrays = {
        name: pa.ListArray.from_arrays(offsets, values.astype(np.int32))
        for name, values in arrays.items()
    }
    return pa.table(
        {
            "range": range_ids.astype(np.int32),
            "chunk": chunk_ids.astype(np.int32),
            **arrays,
        }
    )


def _run_lengths(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(np.diff(sorted_values, prepend=sorted_values[:1] - 1))
    return starts, np.diff(starts, append=len(sorted_values))


def _aggregate_counts(messages: pa.Table) -> pa.Table:
    """Sum the counts for one hash range and return, per chunk, its counters whose global total exceeds 1."""
    slots = flatten_array_column(messages, "slots")
    counts = flatten_array_column(messages, "counts")
    sorted_keys = np.sort(slots.astype(np.int64) << 32 | np.arange(len(slots)))
    order = sorted_keys & (2**32 - 1)
    starts, lengths = _run_lengths(sorted_keys >> 32)
    totals = np.empty(len(slots), np.int64)
    totals[order] = np.repeat(
        np.add.reduceat(counts[order], starts, dtype=np.int64), lengths
    )
    is_shared = totals > 1
    row_indices, lengths = np.unique(
        element_row_indices(messages, "slots")[is_shared], return_counts=True
    )
    range_ids, chunk_ids = (
        column_to_numpy(messages, name)[row_indices] for name in ("range", "chunk")
    )
    return _build_count_messages(
        range_ids, chunk_ids, lengths, slots[is_shared], totals[is_shared]
    )


def profile_texts(texts_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Reduce (id, text) rows to one per distinct text, with `text_id`, minimum `id`, `copies`, set `size` and `prefix`.

    The prefix is null if the text shares too few shingles with other texts to have a near-duplicate.
    """
    total_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_partitions = max(
        get_parallelism(texts_df.sparkSession), math.ceil(total_bytes / CHUNK_BYTES)
    )
    prefix_type = to_arrow_type(StructType.fromDDL(_PREFIX_SCHEMA))

    def count_shingles(chunk: pa.Table) -> pa.Table:
        key_batches = [
            _counter_keys(hashes, num_partitions)
            for hashes, _ in _iter_shingle_sets(chunk, config.width)
        ]
        keys, counts = np.unique(np.concatenate(key_batches), return_counts=True)
        starts, lengths = _run_lengths(keys >> 32)
        chunk_ids = np.full(len(starts), chunk["chunk"][0].as_py())
        return _build_count_messages(
            keys[starts] >> 32, chunk_ids, lengths, keys, counts
        )

    def profile_chunk(chunk: pa.Table, global_counts: pa.Table) -> pa.Table:
        global_counts = global_counts.sort_by("range")
        range_ids = column_to_numpy(global_counts, "range").astype(np.int64)[
            element_row_indices(global_counts, "slots")
        ]
        shared_keys = np.append(
            range_ids << 32
            | flatten_array_column(global_counts, "slots").view(np.uint32),
            np.iinfo(np.int64).max,
        )
        totals = flatten_array_column(global_counts, "counts").astype(np.int64)
        all_sizes, prefixes = [], []
        for hashes, sizes in _iter_shingle_sets(chunk, config.width):
            keys = _counter_keys(hashes, num_partitions)
            positions = np.searchsorted(shared_keys, keys)
            hits = np.flatnonzero(shared_keys[positions] == keys)
            for size, text_hits in zip(
                sizes.tolist(), np.split(hits, np.searchsorted(hits, np.cumsum(sizes)))
            ):
                is_candidate = 0 < config.overlap_with_any(size) <= len(text_hits)
                prefixes.append(
                    _build_prefix(
                        hashes[text_hits], totals[positions[text_hits]], size, config
                    )
                    if is_candidate
                    else None
                )
                all_sizes.append(size)
        profiles = chunk.select(["text_id", "id", "copies"]).append_column(
            "size", pa.array(all_sizes, pa.int64())
        )
        return profiles.append_column("prefix", pa.array(prefixes, prefix_type))

    chunks = (
        texts_df.select(
            text_id(col("text")).alias("text_id"),
            "id",
            null_to_empty(col("text")).alias("text"),
        )
        .mapInArrow(
            _deduplicate_batches,
            "text_id binary, id bigint, copies bigint, packed binary, bytes int",
        )
        .withColumn("chunk", pmod(xxhash64("text_id"), lit(num_partitions)).cast("int"))
        .repartition("chunk")
        .groupBy("chunk", "text_id", "bytes")
        .agg(
            F.min("id").alias("id"),
            F.sum("copies").alias("copies"),
            first("packed").alias("packed"),
        )
        .groupBy("chunk")
    )
    message_schema = "range int, chunk int, slots array<int>, counts array<int>"
    global_counts_df = (
        chunks.applyInArrow(count_shingles, message_schema)
        .groupBy("range")
        .applyInArrow(_aggregate_counts, message_schema)
    )
    output_schema = f"text_id binary, id bigint, copies bigint, size bigint, prefix struct<{_PREFIX_SCHEMA}>"
    return pin(
        chunks.cogroup(global_counts_df.groupBy("chunk")).applyInArrow(
            profile_chunk, output_schema
        )
    )
