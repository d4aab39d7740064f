import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from factorloom.llm.components import connected_components, local_connected_components
from factorloom.llm.jaccard_join import (
    BlockLimits,
    drop_near_duplicates,
    group_near_duplicates,
)
from factorloom.llm.jobs import near_duplicate_groups
from factorloom.llm.shingles import SimilarityConfig, choose_required_matches
from factorloom.sources.tables import create_small_table
from tests.llm.corpus import (
    make_document_rows,
    documents,
    sort_rows,
    make_edge_case_rows,
    make_prose,
    collect_sorted_rows,
    read_table_rows,
    with_clashing_columns,
    split_words,
)

RESULT_COLUMNS = "doc_id", "n_shingles", "component_id", "n_links"


def brute_force_components(
    rows: list[tuple], width: int = 5, threshold_pct: int = 75
) -> list[tuple]:
    shingle_sets = []
    inverted_index = defaultdict(list)
    for row_index, (_, text, *_) in enumerate(rows):
        words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        shingle_sets.append(
            {
                tuple(words[i : i + width])
                for i in range(max(len(words) - width + 1, bool(words)))
            }
        )
        for shingle in shingle_sets[-1]:
            inverted_index[shingle].append(row_index)
    neighbors = []
    for row_index, shingles in enumerate(shingle_sets):
        overlaps = Counter(
            other
            for shingle in shingles
            for other in inverted_index[shingle]
            if other != row_index
        )
        neighbors.append(
            {
                other
                for other, n in overlaps.items()
                if 100 * n
                >= threshold_pct * (len(shingles) + len(shingle_sets[other]) - n)
            }
        )
    result = []
    for row_index, row in enumerate(rows):
        visited, frontier = set(), {row_index}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbors[other] for other in frontier)) - visited
        keys = [rows[other][0] for other in visited if rows[other][0] is not None]
        result.append(
            (
                row[0],
                len(shingle_sets[row_index]),
                min(keys, default=None),
                len(neighbors[row_index]),
            )
        )
    return sort_rows(result)


def make_edited_variants(seed: int) -> list[str]:
    """Generate texts derived from one another by small edits, so that many pairs are near the similarity threshold."""
    rng = random.Random(seed)
    shared_passage = make_prose(seed, 40).split()
    texts = [
        make_prose(seed + i + 1, rng.randint(3, 90)).split() + shared_passage * (i % 2)
        for i in range(12)
    ]
    for i in range(400):
        words = list(texts[1] if i % 3 == 0 else rng.choice(texts))
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(3)] = rng.choices(
            ["x", "X", "y", f"n{i}"], k=rng.randrange(3)
        )
        texts.append(words)
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(
    ("likeness", "blocks"),
    [
        (SimilarityConfig(), BlockLimits()),
        (SimilarityConfig(), BlockLimits(sets=12)),
        (SimilarityConfig(width=2, percent=55), BlockLimits(shingles=900)),
    ],
)
def test_near_duplicate_groups_match_brute_force(spark, likeness, blocks):
    rows = make_document_rows(make_edited_variants(blocks.sets + likeness.width))
    groups_df = group_near_duplicates(documents(spark, rows), likeness, blocks)
    assert collect_sorted_rows(groups_df, *RESULT_COLUMNS) == brute_force_components(
        rows, likeness.width, likeness.percent
    )


def test_keeps_one_document_per_group_without_broadcast(spark, no_broadcast):
    rows = make_document_rows(make_edited_variants(3))
    deduplicated_df = drop_near_duplicates(
        documents(spark, rows), blocks=BlockLimits(sets=12)
    )
    assert collect_sorted_rows(deduplicated_df) == [
        rows[key]
        for key, _, component, _ in brute_force_components(rows)
        if key == component
    ]


def test_handles_edge_cases_ties_and_column_name_collisions(spark):
    texts = [
        "a b c d e f g h",
        "A  b\nc d e f G",
        "a b c d e f",
        "one two",
        "ONE two",
        "one two three",
    ]
    texts += ["É", "é", "", None]
    rows = make_edge_case_rows() + [
        (20 + i, text, "en", "a", 0)
        for i, text in enumerate([*texts, make_prose(4, 59_000)])
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    expected = brute_force_components(rows)
    assert (
        collect_sorted_rows(group_near_duplicates(docs_df), *RESULT_COLUMNS) == expected
    )
    assert {(21, 3, 20, 1), (22, 2, 22, 0), (28, 0, 28, 0)} <= set(expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    duplicate_ids = (21, 24, 30, 2**63 - 1)
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_rows(
        {row[:2] for row in rows if row[0] not in duplicate_ids}
    )


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).count() == 0


def test_prefix_extends_while_cheap_and_stops_before_frequent_shingle():
    config = SimilarityConfig()
    assert choose_required_matches(np.full(400, 3), 400, config) > 3
    assert choose_required_matches(np.repeat([3, 10**6], [102, 298]), 400, config) == 2
    assert (
        choose_required_matches(np.full(300, 3), 400, config)
        == choose_required_matches(np.array([9]), 1, config)
        == 1
    )


def test_connected_components_of_long_chain_and_star_graph(spark):
    chain = np.random.default_rng(0).permutation(200)
    edges = [
        *zip(chain.tolist(), chain[1:].tolist()),
        *((499, node) for node in range(300, 500)),
        (250, 250),
    ]
    expected = {
        **dict.fromkeys(range(1, 200), 0),
        **dict.fromkeys(range(301, 500), 300),
    }
    assert (
        dict(
            collect_sorted_rows(
                connected_components(create_small_table(spark, edges, "a int, b int"))
            )
        )
        == expected
    )
    assert local_connected_components(500, *np.array(edges).T).tolist() == [
        expected.get(node, node) for node in range(500)
    ]


def test_job_matches_brute_force_on_full_table(spark, small_dir):
    expected = brute_force_components(read_table_rows(small_dir, "documents"))
    assert collect_sorted_rows(near_duplicate_groups(spark, small_dir)) == expected
