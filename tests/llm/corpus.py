"""Synthetic documents for testing corpus operators, and simple reference implementations of shared definitions."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from factorloom.sources.tables import create_small_table

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Names that operators use for output or intermediate columns.
CLASHING_NAMES = (
    "size Kept copies draw text_id id key host line leaf removed counts shard slot place first root node rank score "
    "address rule quality_score n_shingles n_removed_lines offset _carried_0 _range _salt"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_prose(seed: int, n_words: int) -> str:
    """Generate `n_words` words of synthetic prose, about a third of which are stop words."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
    ]
    stop_words = "the of and to a in is that it for".split()

    def make_word() -> str:
        return (
            rng.choice(stop_words)
            if rng.random() < 0.33
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )

    return " ".join(make_word() for _ in range(n_words))


def make_near_duplicates(seed: int, n_variants: int) -> list[str]:
    """Return a ten-line text followed by `n_variants` near-duplicates, each with a word appended to three lines."""
    lines = [make_prose(seed + line_index, 40) for line_index in range(10)]

    def make_variant(variant_id: int) -> list[str]:
        return [
            f"{line} {'o' * (variant_id + 2)}h" if (i + variant_id) % 10 < 3 else line
            for i, line in enumerate(lines)
        ]

    return [
        "\n".join(variant) for variant in [lines, *map(make_variant, range(n_variants))]
    ]


def make_document_rows(
    texts: Iterable[str | None], source: str = "site"
) -> list[tuple]:
    return [
        (doc_id, text, "en", source, None if text is None else len(text))
        for doc_id, text in enumerate(texts)
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    return create_small_table(spark, rows, SCHEMA).repartition(partitions)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column; empty, blank and very long texts; and duplicate rows and keys."""
    duplicate_row = (7, make_prose(1, 80), "en", "a", 1)
    return [
        (None, make_prose(2, 70), "en", "a", 1),
        (None, make_prose(3, 70), None, None, None),
        (None, None, None, None, None),
        (1, None, "en", "a", 0),
        (2, "", "en", "b", 0),
        (3, " \t\n\x0b\x0c\r", "en", "b", 6),
        (4, make_prose(4, 60_000), "en", "b", 1),
        (5, "x" * 200_000, "en", None, 1),
        (6, "Ünï\u00a0cödé 字 🙂\x00 a\r\nb\n\n", "fr", "é", 1),
        duplicate_row,
        duplicate_row,
        (7, make_prose(5, 90), "en", "a", 1),
        (-(2**63), make_prose(6, 60), "en", "a", 1),
        (2**63 - 1, make_prose(6, 60), "en", "b", 1),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with operator columns, and a map column, which cannot be hashed or sorted."""
    extra_columns = {name: lit("mine") for name in CLASHING_NAMES}
    return df.withColumns(extra_columns | {"a.map": create_map(lit(1), lit(2))})


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with nulls last."""
    return sort_rows(map(tuple, df.select(*columns or "*").collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def read_table_rows(data_dir: str, table: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    ]
