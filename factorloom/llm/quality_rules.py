"""Rule-based quality filtering using text statistics and each line's document frequency within its host.

Uses only built-in DataFrame functions, so no rows leave the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    flatten,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from factorloom.functions.arrays import bind_once
from factorloom.llm.rows import AliasedFrame, null_to_empty, text_id
from factorloom.llm.words import WORD_PATTERN, split_lines, split_words, remove_lines
from factorloom.plans.joins import join_lookup
from factorloom.plans.lineage import with_column_no_pushdown, pin

_NGRAM_SIZE = 3
_POSITION_BITS = 31


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the document quality rules.

    The base rules require at least `min_words` words, with at most `max_repeat_percent` of them in repeated trigrams.
    A line is boilerplate if it appears in more than `max_line_documents` documents of its host, or in at least
    `min_line_documents` that make up more than `max_line_share` of the host's documents. A document is flagged
    `depleted` if boilerplate makes up more than `max_removed_share` of its characters.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 10
    min_line_documents: int = 4
    max_line_share: float = 0.05
    max_removed_share: float = 0.6


def _find_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the array elements whose key occurs more than once. Elements must sort by their key first."""

    def filter_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, i: key(value).isin(
                key(get(sorted_values, i - 1)), key(get(sorted_values, i + 1))
            ),
        )

    return bind_once(sort_array(values), filter_duplicates)


def repeated_word_count(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Sorting packed (hash, position) integers finds candidates cheaply; only those are compared as strings.
    """

    def get_ngram(start: Column) -> Column:
        return array(*(get(words, start + offset) for offset in range(_NGRAM_SIZE)))

    def pack_hash_and_position(start: Column) -> Column:
        return shiftleft(xxhash64(get_ngram(start)), _POSITION_BITS).bitwiseOR(start)

    def decode_candidate(candidate: Column) -> Column:
        start = candidate.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return struct(
            array_join(get_ngram(start), " ").alias("words"), start.alias("start")
        )

    packed_hashes = transform(
        sequence(lit(0), size(words) - _NGRAM_SIZE), pack_hash_and_position
    )
    candidates = _find_duplicates_by_key(
        packed_hashes, lambda value: shiftright(value, _POSITION_BITS)
    )
    duplicates = _find_duplicates_by_key(
        transform(candidates, decode_candidate), lambda value: value["words"]
    )
    positions = flatten(
        transform(
            duplicates,
            lambda ngram: sequence(ngram["start"], ngram["start"] + _NGRAM_SIZE - 1),
        )
    )
    return when(size(words) > _NGRAM_SIZE, size(array_distinct(positions))).otherwise(0)


def text_counts(text: Column) -> Column:
    """Return a struct of `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words`; all 0 for null."""
    text = null_to_empty(text)
    lines = F.filter(split_lines(text), lambda line: line.rlike(WORD_PATTERN))

    def build_counts(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": length(regexp_replace(text, "[^#*$%&|<>]+", "")),
            "n_dup_lines": bind_once(
                lines, lambda arr: size(arr) - size(array_distinct(arr))
            ),
            "n_repeat_words": repeated_word_count(words),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    return bind_once(split_words(text), build_counts)


def normalise_line(line: Column) -> Column:
    """Lowercase a line, remove whitespace and punctuation, and replace each number with 0."""
    return regexp_replace(lower(regexp_replace(line, r"[\s\p{P}]+", "")), "[0-9]+", "0")


def _find_boilerplate(texts_df: DataFrame, thresholds: QualityThresholds) -> DataFrame:
    """Return the boilerplate line numbers and their total character count for each (host, text) that has any."""
    lines_df = texts_df.select(
        "host", "text_id", posexplode(split_lines(col("text"))).alias("number", "line")
    )
    occurrences_df = pin(
        lines_df.filter(col("line").rlike(WORD_PATTERN))
        .groupBy(
            "host", "text_id", xxhash64(normalise_line(col("line"))).alias("line_id")
        )
        .agg(
            collect_set(struct("number", length("line").alias("chars"))).alias("places")
        )
    )
    host_counts_df = pin(
        occurrences_df.groupBy("host").agg(count_distinct("text_id").alias("documents"))
    )
    min_doc_count = min(
        thresholds.min_line_documents, thresholds.max_line_documents + 1
    )
    candidates_df = pin(
        occurrences_df.groupBy("host", "line_id")
        .count()
        .filter(col("count") >= min_doc_count)
    )
    max_allowed = least(
        lit(thresholds.max_line_documents), col("documents") * thresholds.max_line_share
    )
    frequent_df = (
        join_lookup(candidates_df, host_counts_df, ["host"], "inner")
        .filter(col("count") > max_allowed)
        .select("host", "line_id")
    )
    return pin(
        join_lookup(occurrences_df, frequent_df, ["host", "line_id"], "left_semi")
        .select("host", "text_id", inline("places"))
        .groupBy("host", "text_id")
        .agg(
            collect_list("number").alias("removed"),
            F.sum("chars").alias("removed_chars"),
        )
    )


def apply_quality_rules(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """Remove per-host boilerplate lines and evaluate each document against the quality rules.

    Adds or replaces the fields of `text_counts`, `base_failed`, `clean_text`, `n_removed_lines`, `depleted` and
    `kept`, which is true if neither `base_failed` nor `depleted` is.

    Exact copies and duplicate rows count as one document, so they cannot turn each other's lines into boilerplate,
    and all get the same result. No id column is required. Null hosts are grouped as one host. Null, empty and blank
    texts have no words, are left unchanged and are not `kept`. Lines without words are never removed. Long texts are
    processed in full in O(n log n) time. A count equal to its limit passes. Empty input produces no rows.
    """
    aliased = AliasedFrame(docs)
    keyed_df = aliased.rows.withColumns(
        {"host": xxhash64(aliased[host_col]), "text_id": text_id(aliased[text_col])}
    )
    boilerplate_df = _find_boilerplate(
        keyed_df.select("host", "text_id", aliased[text_col].alias("text")), thresholds
    )
    counts_df = with_column_no_pushdown(
        keyed_df.withColumn("chars", length(aliased[text_col])),
        "counts",
        text_counts(aliased[text_col]),
    )
    counts = {
        name: col("counts")[name] for name in counts_df.schema["counts"].dataType.names
    }
    num_words = counts["n_words"]
    base_failed = (num_words < thresholds.min_words) | (
        100 * counts["n_repeat_words"] > thresholds.max_repeat_percent * num_words
    )
    depleted = coalesce(
        col("removed_chars") > thresholds.max_removed_share * col("chars"), lit(False)
    )
    return aliased.release(
        counts_df.join(boilerplate_df, ["host", "text_id"], "left"),
        **counts,
        base_failed=base_failed,
        clean_text=remove_lines(aliased[text_col], col("removed")),
        n_removed_lines=zeroifnull(array_size("removed")).cast("bigint"),
        depleted=depleted,
        kept=~base_failed & ~depleted,
    )
