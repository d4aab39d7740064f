from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from factorloom.llm.jobs import source_mix
from factorloom.llm.mixing import mix_sources, allocate_budget, materialize_mix
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    collect_sorted_rows,
    read_table_rows,
    with_clashing_columns,
    split_words,
)


def compute_expected_targets(sizes: dict) -> dict:
    weights = {
        name: (5, 2, 1)[i % 3]
        for i, name in enumerate(sorted(sizes, key=lambda name: (name is None, name)))
    }
    capped: set = set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(3 * sizes[name] for name in capped)
        uncapped_weight = sum(weights[name] for name in sizes if name not in capped)
        targets = {
            name: (
                3 * sizes[name]
                if name in capped
                else remaining_budget * weights[name] / uncapped_weight
            )
            for name in sizes
        }
        if not (
            over_cap := {name for name in sizes if targets[name] > 3 * sizes[name]}
        ):
            return targets
        capped |= over_cap


def make_skewed_rows() -> list[tuple]:
    sources = (
        ["hot"] * 20_000
        + ["Zed"] * 4000
        + ["tiny"] * 30
        + [None] * 6000
        + ["été"] * 9000
    )
    return [
        (doc_id, "w " * (1 + doc_id % 9), "en", source, 0)
        for doc_id, source in enumerate(sources)
    ]


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap():
    targets = allocate_budget(
        Fraction(100),
        {"a": 5, "b": 2, "c": 1, "d": 0},
        {"a": 10, "b": 45, "c": 500, "d": 9, "e": 9},
    )
    assert targets == {"a": 10, "b": 45, "c": 45, "d": 0, "e": 0}


def test_sampled_size_per_source_is_within_half_a_document_of_target(spark):
    rows = make_skewed_rows()
    sizes = Counter()
    sampled_sizes = defaultdict(Counter)
    for _, text, _, source, _ in rows:
        sizes[source] += len(split_words(text))
    targets = compute_expected_targets(sizes)
    mixed_df = mix_sources(documents(spark, rows), (5, 2, 1), budgets=(0.1, 0.5, 1.0))
    for row in mixed_df.collect():
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            row.copies_by_budget == sorted(row.copies_by_budget)
            and row.copies == row.copies_by_budget[-1] <= 3
        )
        for budget_index, copies in enumerate(row.copies_by_budget):
            sampled_sizes[budget_index][row.source] += copies * row.size
    assert all(
        abs(sampled_sizes[2][name] - target) <= 4.5 for name, target in targets.items()
    )
    assert sampled_sizes[0].total() == pytest.approx(
        0.1 * sizes.total(), abs=4.5 * len(sizes)
    )
    reordered_mix_df = mix_sources(
        documents(spark, rows[::-1], partitions=5), (5, 2, 1)
    )
    assert collect_sorted_rows(
        reordered_mix_df, "doc_id", "copies"
    ) == collect_sorted_rows(mixed_df, "doc_id", "copies")


def test_handles_edge_cases_and_column_name_collisions(spark):
    docs_df = with_clashing_columns(documents(spark, make_edge_case_rows()))
    weights = {"a": 1, None: 1, "é": 0}
    mixed_rows = collect_sorted_rows(
        mix_sources(docs_df, weights), "doc_id", "text", "size", "copies"
    )
    expected = [
        (key, text, len(split_words(text)), 3 * (source in ("a", None)))
        for key, text, _, source, _ in make_edge_case_rows()
    ]
    assert mixed_rows == sort_rows(expected)
    materialized_df = materialize_mix(docs_df, weights)
    assert materialized_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(materialized_df, "doc_id", "text", "copies") == [
        (*row[:2], "mine") for row in mixed_rows for _ in range(row[3])
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, None, "en", "a", 0), (2, " ", "en", None, 1)]]
)
def test_table_without_words_produces_empty_mix(spark, rows):
    assert collect_sorted_rows(
        mix_sources(documents(spark, rows), (1,)), "target", "copies"
    ) == [(0.0, 0)] * len(rows)


def test_job_reports_sizes_and_targets(spark, small_dir):
    expected_by_id = {
        key: (len(split_words(text)), source)
        for key, text, _, source, _ in read_table_rows(small_dir, "documents")
    }
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for size, source in expected_by_id.values():
        sizes[source] += size
        max_doc_sizes[source] = max(max_doc_sizes[source], size)
    targets = compute_expected_targets(sizes)
    for row in source_mix(spark, small_dir).collect():
        assert (row.size, row.source) == expected_by_id.pop(
            row.doc_id
        ) and row.target == pytest.approx(targets[row.source])
        sampled_sizes[row.source] += row.taken
    assert not expected_by_id and all(
        2 * abs(sampled_sizes[name] - targets[name]) <= max_doc_sizes[name]
        for name in sizes
    )
