"""Encode texts to token ids using a `tokenizers` file, encoding each distinct word only once."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from factorloom.llm.words import (
    split_bytes,
    flatten_bytes,
    is_space,
    lengths_to_offsets,
)

# Small enough for each tokenizer call to fit in the CPU cache.
_WORDS_PER_CALL = 64
# Match pre-tokens that are space-prefixed words, and the subset containing only one- or two-byte letters.
_SPACED_WORD = r"^ .*[\pL!-~]$"
_LETTER_WORD = r"^ [^\PL\x{800}-\x{10FFFF}]+$"
# Lead bytes of all non-ASCII UTF-8 characters that may be whitespace, mapped to their length in bytes.
_UTF8_SPACE_LENGTH_BY_LEAD_BYTE = {0xC2: 2, 0xE1: 3, 0xE2: 3, 0xE3: 3}


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, serialized with each task, and the end-of-document token id.

    For a plain byte-level tokenizer, `token_bytes` holds each token's length in bytes, indexed by id.
    """

    definition: str
    end_id: int
    token_bytes: np.ndarray | None

    @classmethod
    def read(
        cls, filename: str, end_id: int, directory: str | None = None
    ) -> Vocabulary:
        """Load a tokenizer file from `directory`, which defaults to the TOKENIZER_DIR environment variable."""
        definition = Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text(
            "utf-8"
        )
        config = json.loads(definition)
        if not _is_plain_byte_level(config):
            return cls(definition, end_id, None)
        lengths = {
            token_id: len(token) for token, token_id in config["model"]["vocab"].items()
        }
        lengths |= {
            token["id"]: len(token["content"].encode())
            for token in config["added_tokens"]
        }
        return cls(
            definition,
            end_id,
            np.bincount(list(lengths), list(lengths.values())).astype(np.int32),
        )


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether every byte has a token and no token can span a `_find_pretoken_starts` boundary."""
    if (
        config["model"].get("type") != "BPE"
        or not set(ByteLevel.alphabet()) <= config["model"]["vocab"].keys()
    ):
        return False
    if any(
        map(
            config["model"].get,
            (
                "dropout",
                "ignore_merges",
                "continuing_subword_prefix",
                "end_of_word_suffix",
            ),
        )
    ):
        return False
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    may_span_boundary = (
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or set(token["content"]) & set(" \t\n\v\f\r.,")
        for token in config["added_tokens"]
    )
    return is_plain and config["normalizer"] is None and not any(may_span_boundary)


def _find_pretoken_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes before which a byte-level tokenizer always splits, regardless of context.

    These are the start of whitespace, a word after a single newline, and a period or comma after a letter.
    """
    is_whitespace = is_space(data)
    is_non_space = data > ord(" ")
    for lead_byte, length in _UTF8_SPACE_LENGTH_BY_LEAD_BYTE.items():
        is_non_space[
            np.minimum(
                np.flatnonzero(data == lead_byte)[:, None] + np.arange(length),
                len(data) - 1,
            )
        ] = False
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_punct = (data == ord(".")) | (data == ord(","))
    starts = np.zeros(len(data), bool)
    starts[1:] = is_non_space[:-1] & is_whitespace[1:] | is_letter[:-1] & is_punct[1:]
    starts[2:] |= is_non_space[:-2] & (data[1:-1] == ord("\n")) & is_non_space[2:]
    return starts


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return independently encodable pre-tokens and each text's offset into them. The last pre-token is empty."""
    data, text_offsets = flatten_bytes(texts)
    is_boundary = np.append(_find_pretoken_starts(data), True)
    is_boundary[text_offsets] = True
    pretoken_offsets = np.append(np.flatnonzero(is_boundary), len(data))
    pretokens = split_bytes(data, pretoken_offsets, pa.large_string()).cast(pa.string())
    return pretokens, np.searchsorted(pretoken_offsets, text_offsets)


class Encoder:
    """Encodes texts within one task. Larger batches are more efficient, as each distinct word is encoded once.

    The ids are identical to encoding each text whole, which is the fallback unless the tokenizer is plain byte-level.
    """

    def __init__(self, vocabulary: Vocabulary):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(vocabulary.definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.post_processor = None
        self.end_id = vocabulary.end_id
        self.token_bytes = vocabulary.token_bytes
        self.id_type = np.dtype(
            "<u2"
            if max(self.tokenizer.get_vocab_size(), self.end_id + 1) <= 2**16
            else "<u4"
        )

    def _ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self.tokenizer.encode_batch_fast
        ids = [
            np.array(encode([text], add_special_tokens=False)[0].ids, self.id_type)
            for text in texts.to_pylist()
        ]
        return np.concatenate([np.zeros(0, self.id_type), *ids]), lengths_to_offsets(
            list(map(len, ids))
        )

    def _word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode space-prefixed words as concatenated text, then recover word boundaries from token byte lengths."""
        data, offsets = flatten_bytes(words)
        ids, _ = self._ids(
            split_bytes(
                data,
                np.append(offsets[:-1:_WORDS_PER_CALL], len(data)),
                pa.large_string(),
            )
        )
        return ids, np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), offsets)

    def _letter_word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode letter-only words without the costly pre-tokenizer regex, falling back if a token spans two words."""
        original_pre_tokenizer = self.tokenizer.pre_tokenizer
        self.tokenizer.pre_tokenizer = ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        ids, offsets = self._word_ids(words)
        self.tokenizer.pre_tokenizer = original_pre_tokenizer
        boundaries_match = np.array_equal(
            lengths_to_offsets(self.token_bytes[ids])[offsets], flatten_bytes(words)[1]
        )
        return (ids, offsets) if boundaries_match else self._word_ids(words)

    def _unit_ids(self, pretokens: pa.Array) -> pa.Array:
        """Return each pre-token's ids as one binary value, using the cheapest applicable encoding method."""
        masks = (
            pc.match_substring_regex(pretokens, pattern)
            for pattern in (_SPACED_WORD, _LETTER_WORD)
        )
        kinds = sum(mask.to_numpy(zero_copy_only=False) for mask in masks)
        encoders = self._ids, self._word_ids, self._letter_word_ids
        encoded = [
            split_bytes(*encode(pretokens.filter(kinds == kind)))
            for kind, encode in enumerate(encoders)
        ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(kinds, kind="stable"))
        )

    def _ids_by_units(
        self, slices: Sequence[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        pretokens, offsets_by_slice = zip(*map(_pretokenize, slices))
        # Chunks that are dictionary-encoded together share one dictionary. Arrow would drop a chunk with no pre-tokens.
        pretokens = pa.chunked_array(pretokens).dictionary_encode().chunks
        id_lookup = self._unit_ids(pretokens[-1].dictionary)
        for chunk, text_offsets in zip(pretokens, offsets_by_slice, strict=True):
            packed, offsets = flatten_bytes(id_lookup.take(chunk.indices))
            yield packed.view(self.id_type), offsets[
                text_offsets
            ] // self.id_type.itemsize

    def encode(
        self, slices: Sequence[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield token ids and text offsets per slice, appending `end_id` to each text. Null is treated as empty."""
        full_text_encodings = (self._ids(texts.fill_null("")) for texts in slices)
        for ids, offsets in (
            full_text_encodings
            if self.token_bytes is None
            else self._ids_by_units(slices)
        ):
            yield np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
                len(offsets)
            )
