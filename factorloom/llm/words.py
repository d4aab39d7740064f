"""Words, the runs of characters between ASCII white space: as column expressions and as NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    flatten,
    lit,
    regexp_extract_all,
    sort_array,
    split,
    when,
    zip_with,
)

from factorloom.functions.arrays import bind_once
from factorloom.llm.rows import null_to_empty

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Python works on this much text at a time, or on one longer text, which bounds its memory.
SLICE_BYTES = 2**20
_LOAD_BYTES = 8
_LOAD_MASKS = np.array(
    [2 ** (8 * length) - 1 for length in range(_LOAD_BYTES + 1)], np.uint64
)


def split_words(text: Column) -> Column:
    """The words of a text. Null has none."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return F.size(split_words(text)).cast("bigint")


def split_lines(text: Column) -> Column:
    return split(text, "\n")


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """The text less the lines of these distinct numbers, counted from 0. With null for them it stays as it is."""

    def between(lines: Column) -> Column:
        gaps = sort_array(line_numbers)
        after = array_prepend(gaps, -1)
        before = array_append(gaps, F.size(lines))
        return flatten(
            zip_with(
                after, before, lambda low, high: F.slice(lines, low + 2, high - low - 1)
            )
        )

    return when(line_numbers.isNull(), text).otherwise(
        array_join(bind_once(split_lines(text), between), "\n")
    )


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive slices of whole texts, of about `limit` bytes each."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def make_text_udf(
    compute: Callable[[pa.Array], np.ndarray | pa.Array], returns: str
) -> Callable[[Column], Column]:
    """A column function from one that maps a slice of texts to a value each."""

    def over_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [pa.array(compute(texts[part])) for part in text_slices(texts)]
        )

    return arrow_udf(over_slices, returns)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges from each start, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts or binary values, and their offsets. Null is empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType = pa.large_binary()
) -> pa.Array:
    """The stretches of an array between offsets, as binary values or large strings, without a copy."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finalizer, a one-to-one hash of 64-bit integers."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))


class TokenizedTexts:
    """The words of some texts, one after the other. Those of text i are from `offsets[i]` to `offsets[i + 1]`."""

    def __init__(self, texts: pa.Array):
        # Spaces after each text keep words of different texts apart, and let a load run past a word's end.
        padded = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b" " * _LOAD_BYTES, b""
        )
        self.data, text_starts = flatten_bytes(padded)
        edges = np.flatnonzero(np.diff(is_space(self.data), prepend=True))
        self.starts = edges[::2]
        self.lengths = edges[1::2] - edges[::2]
        self.offsets = np.searchsorted(self.starts, text_starts)
        self.counts = np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Add up a value, or a row of values, per word for each text."""
        totals = np.zeros((len(self.counts), *values.shape[1:]))
        filled = np.flatnonzero(self.counts)
        totals[filled] = np.add.reduceat(values, self.offsets[filled], dtype=np.float64)
        return totals

    def hashes(self, fold_case: bool) -> np.ndarray:
        """64 bits for each word, from all its bytes. With `fold_case`, A to Z count as a to z."""
        data = self.data
        if fold_case:
            data = data | ((data >= ord("A")) & (data <= ord("Z"))).view(
                np.uint8
            ) * np.uint8(ord("a") - ord("A"))
        loads = np.ndarray(max(0, len(data) - _LOAD_BYTES + 1), "<u8", data, strides=1)

        def absorb(
            state: np.ndarray, starts: np.ndarray, left: np.ndarray
        ) -> np.ndarray:
            return splitmix64(
                state ^ (loads[starts] & _LOAD_MASKS[np.minimum(left, _LOAD_BYTES)])
            )

        hashes = absorb(splitmix64(self.lengths), self.starts, self.lengths)
        done = _LOAD_BYTES
        longer = np.flatnonzero(self.lengths > done)
        while len(longer):
            hashes[longer] = absorb(
                hashes[longer], self.starts[longer] + done, self.lengths[longer] - done
            )
            done += _LOAD_BYTES
            longer = longer[self.lengths[longer] > done]
        return hashes

    def windows(self, hashes: np.ndarray, width: int) -> np.ndarray:
        """For each word, a hash of the `width` words from it on, or of as many as its text has left."""
        places = np.arange(len(hashes)) + self.rows() * (width - 1)
        size = len(hashes) + len(self.counts) * (width - 1)
        padded = np.zeros(size + width, np.uint64)
        combined = np.zeros(size, np.uint64)
        padded[places] = hashes
        for ahead in range(width):
            combined *= np.uint64(0x9E3779B97F4A7C15)
            combined += padded[ahead : ahead + size]
        return combined[places]
