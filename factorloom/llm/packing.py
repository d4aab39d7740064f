"""Pack documents into training sequences in Hilbert curve order, so that similar documents are adjacent.

Each document's hashed word frequencies are projected to four dimensions, and documents are range-partitioned and
sorted by their Hilbert key in that space. Their token ids form a single stream, which is split into sequences. Each
range is encoded independently and offset by the preceding token count, so only the final sequence needs padding.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    greatest,
    lit,
    octet_length,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from factorloom.functions.draws import uniform
from factorloom.llm.hilbert import hilbert_keys
from factorloom.llm.rows import AliasedFrame
from factorloom.llm.token_ids import Encoder, Vocabulary
from factorloom.llm.words import (
    TokenizedTexts,
    split_bytes,
    flatten_bytes,
    lengths_to_offsets,
    spans,
    make_text_udf,
    text_slices,
)
from factorloom.plans.batches import OutputSchema, column_to_numpy
from factorloom.plans.lineage import pin
from factorloom.plans.ordering import RANGE_COLUMN
from factorloom.plans.sizing import collect_bounded, get_partition_count

ID_TYPE = np.dtype("<u4")
_AXES = 4
_AXIS_BITS = 15
# Number of passes the stream makes over the curve. Duplicate rows are striped round-robin to keep them apart.
_NUM_STRIPES = 8
_RANGE_BYTES = 32 * 2**20
# Approximate encoding batch size; a single long text may exceed it. Each distinct word is encoded once per batch.
_ENCODE_BATCH_BYTES = 12 * 2**20
_ROW_BYTES = 64
_MAX_RANGES = 200_000
_SAMPLES_PER_RANGE = 100
_MAX_SAMPLES = 4_000_000


def curve_keys(texts: pa.Array) -> np.ndarray:
    """Return the Hilbert key of each text's mean word vector, treating word hashes as random vectors."""
    words = TokenizedTexts(texts)
    word_vectors = words.hashes(fold_case=True).view(np.uint16).reshape(-1, _AXES)
    means = words.sums(word_vectors) / np.maximum(words.counts, 1)[:, None]
    return hilbert_keys(means.astype(np.int64) >> (16 - _AXIS_BITS), _AXIS_BITS)


class _StripeAssigner:
    """Assigns each sorted row of a range a stripe and a token offset within that stripe."""

    def __init__(self):
        self.filled = [0] * _NUM_STRIPES
        self.identity = self.lap = None

    def place(self, row_hash: int, num_tokens: int) -> tuple[int, int]:
        self.lap = (self.lap + 1) % _NUM_STRIPES if row_hash == self.identity else 0
        self.identity = row_hash
        self.filled[self.lap] += num_tokens
        return self.lap, self.filled[self.lap] - num_tokens


def _sort_keys(curve_indices: np.ndarray, row_hashes: np.ndarray) -> np.ndarray:
    return np.rec.fromarrays([curve_indices, row_hashes], formats="i8, i8")


def _range_bounds(texts: DataFrame) -> np.ndarray:
    """Estimate boundaries for range partitions of roughly equal byte size, using a size-weighted sample."""
    row_bytes = zeroifnull(octet_length("text")) + _ROW_BYTES
    total_bytes = texts.agg(F.sum(row_bytes)).first()[0] or 1
    num_ranges = min(
        _MAX_RANGES,
        max(
            texts.sparkSession.sparkContext.defaultParallelism,
            total_bytes // _RANGE_BYTES,
        ),
    )
    num_samples = min(_MAX_SAMPLES, num_ranges * _SAMPLES_PER_RANGE)
    sample_df = texts.filter(
        uniform("ranges", "identity") * total_bytes / num_samples < row_bytes
    )
    weight = F.sum(greatest(row_bytes, lit(total_bytes / num_samples))).alias("weight")
    sample_df = sample_df.groupBy(
        make_text_udf(curve_keys, "bigint")("text").alias("curve"), "identity"
    ).agg(weight)
    sample_table = collect_bounded(sample_df, 2 * num_samples, "sampled texts")
    keys = _sort_keys(
        column_to_numpy(sample_table, "curve"),
        column_to_numpy(sample_table, "identity"),
    )
    order = keys.argsort()
    cum_weights = np.cumsum(column_to_numpy(sample_table, "weight")[order])
    return (
        keys[
            order[
                np.searchsorted(
                    cum_weights, np.arange(1, num_ranges) * cum_weights[-1] / num_ranges
                )
            ]
        ]
        if len(order)
        else keys
    )


def _sort_by_curve_key(texts: DataFrame) -> DataFrame:
    """Range-partition and sort texts by Hilbert key. Duplicates that span several ranges are spread across them."""
    texts = texts.withColumn("identity", xxhash64("key", "text"))
    bounds = _range_bounds(texts)

    def assign_ranges(
        text_batch: pa.Array, row_hashes: pa.Array, partition_ids: pa.Array
    ) -> pa.Array:
        curve_indices = np.concatenate(
            [curve_keys(text_batch[row_slice]) for row_slice in text_slices(text_batch)]
        )
        keys = _sort_keys(curve_indices, row_hashes.to_numpy())
        first, last = (
            np.searchsorted(bounds, keys, side) for side in ("left", "right")
        )
        range_ids = first + partition_ids.to_numpy() % np.maximum(last - first, 1)
        return pa.StructArray.from_arrays(
            [curve_indices, range_ids.astype(np.int32)], ["curve", RANGE_COLUMN]
        )

    assignment = arrow_udf(assign_ranges, f"curve bigint, {RANGE_COLUMN} int")(
        "text", "identity", "origin"
    )
    assigned_df = texts.withColumn("origin", spark_partition_id()).withColumn(
        "place", assignment
    )
    partitioned_df = assigned_df.select(*texts.columns, "place.*").repartitionById(
        len(bounds) + 1, RANGE_COLUMN
    )
    return partitioned_df.sortWithinPartitions("curve", "identity")


def _rebatch_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    """Split batches into small slices and yield them in groups of about `target_bytes`, preserving row order."""
    group, group_bytes = [], 0
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            group.append(batch[row_slice])
            group_bytes += group[-1].nbytes
            if group_bytes >= target_bytes:
                yield group
                group, group_bytes = [], 0
    if group:
        yield group


def _encode_in_curve_order(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each document's token `ids`, range, stripe (`lap`) and offset in that range and stripe (`before`)."""
    sorted_df = _sort_by_curve_key(texts).drop("curve")
    output = OutputSchema(
        sorted_df,
        ["key", RANGE_COLUMN],
        "lap int, before bigint, doc_tokens bigint, ids binary, id_bytes int",
    )

    def encode_group(
        encoder: Encoder, assigner: _StripeAssigner, group: list[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch, (ids, offsets) in zip(
            group, encoder.encode([batch["text"] for batch in group])
        ):
            doc_lengths = np.diff(offsets)
            stripes, stripe_offsets = np.array(
                list(
                    map(assigner.place, column_to_numpy(batch, "identity"), doc_lengths)
                )
            ).T
            computed = {
                "lap": stripes,
                "before": stripe_offsets,
                "doc_tokens": doc_lengths,
                "ids": split_bytes(ids, offsets),
            }
            computed["id_bytes"] = np.full(len(doc_lengths), ids.itemsize)
            yield from output.table(batch, computed).to_batches()

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        assigner = _StripeAssigner()
        return chain.from_iterable(
            map(
                partial(encode_group, encoder, assigner),
                _rebatch_by_size(batches, _ENCODE_BATCH_BYTES),
            )
        )

    return pin(sorted_df.mapInArrow(encode_partition, output.schema))


def _compute_stream_offsets(encoded_df: DataFrame) -> np.ndarray:
    """Return the starting offset of each (stripe, range) pair in the global token stream."""
    token_counts = np.zeros((_NUM_STRIPES, get_partition_count(encoded_df)), np.int64)
    totals = encoded_df.groupBy("lap", RANGE_COLUMN).agg(
        F.sum("doc_tokens").alias("tokens")
    )
    totals = collect_bounded(totals, token_counts.size, "ranges")
    token_counts[
        column_to_numpy(totals, "lap"), column_to_numpy(totals, RANGE_COLUMN)
    ] = column_to_numpy(totals, "tokens")
    return lengths_to_offsets(token_counts.ravel())[:-1].reshape(token_counts.shape)


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sequence_length: int = 2048,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack all documents into sequences of `sequence_length` tokens. Only the last sequence may be shorter.

    Returns one row per document segment: the key, the segment's `start` and `length` within the document's
    `doc_tokens` tokens, the `sequence_id` (contiguous from 0), the `offset` in that sequence, and the `token_ids`
    as little-endian 32-bit integers. Other input columns are ignored, so their names cannot collide.

    A null or empty text encodes to just the end-of-document id. A long text spans as many sequences as needed.
    Ties on the Hilbert key are broken by a hash of key and text. Null and duplicate keys are returned unchanged.
    Duplicate rows are each packed in full and spaced far apart. Empty input produces no rows.
    """
    encoded_df = _encode_in_curve_order(
        AliasedFrame(docs).select(key=key_col, text=text_col), vocabulary
    )
    stream_offsets = _compute_stream_offsets(encoded_df)
    output_ddl = "start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, token_ids binary"
    output = OutputSchema(encoded_df, ["key"], output_ddl)

    def segment_batch(batch: pa.RecordBatch) -> pa.Table:
        doc_lengths = column_to_numpy(batch, "doc_tokens")
        doc_starts = stream_offsets[
            column_to_numpy(batch, "lap"), column_to_numpy(batch, RANGE_COLUMN)
        ] + column_to_numpy(batch, "before")
        segment_counts = (
            (doc_starts + doc_lengths - 1) // sequence_length
            - doc_starts // sequence_length
            + 1
        )
        doc_indices = np.repeat(np.arange(len(doc_lengths)), segment_counts)
        sequence_ids = spans(doc_starts // sequence_length, segment_counts)
        segment_starts = np.maximum(
            doc_starts[doc_indices], sequence_ids * sequence_length
        )
        segment_ends = np.minimum(
            (doc_starts + doc_lengths)[doc_indices],
            (sequence_ids + 1) * sequence_length,
        )
        ids = (
            flatten_bytes(batch["ids"])[0]
            .view(f"<u{batch['id_bytes'][0]}")
            .astype(ID_TYPE)
        )
        computed = {
            "start": segment_starts - doc_starts[doc_indices],
            "length": segment_ends - segment_starts,
            "doc_tokens": doc_lengths[doc_indices],
            "sequence_id": sequence_ids,
            "offset": segment_starts % sequence_length,
            "token_ids": split_bytes(
                ids, lengths_to_offsets(segment_ends - segment_starts)
            ),
        }
        return output.table(batch.select(["key"]).take(doc_indices), computed)

    def segment_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["ids"]):
                yield from segment_batch(batch[row_slice]).to_batches()

    return encoded_df.mapInArrow(segment_partition, output.schema).withColumnRenamed(
        "key", key_col
    )


def assemble_sequences(
    segments_df: DataFrame, sequence_length: int = 2048, padding_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its padded `token_ids` and segment start `offsets` for attention masks."""
    sorted_segments = sort_array(collect_list(struct("offset", "token_ids")))
    token_ids = aggregate(
        col("pieces.token_ids"), lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_ids = rpad(
        token_ids,
        sequence_length * ID_TYPE.itemsize,
        lit(np.array(padding_id, ID_TYPE).tobytes()),
    )
    sequences_df = segments_df.groupBy("sequence_id").agg(
        sorted_segments.alias("pieces")
    )
    return sequences_df.select(
        "sequence_id",
        padded_ids.alias("token_ids"),
        col("pieces.offset").alias("offsets"),
    )
