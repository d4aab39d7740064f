import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from factorloom.llm.jobs import nearest_embeddings
from factorloom.llm.voronoi_search import (
    TileSizes,
    VoronoiJoin,
    top_inner_products,
    filter_valid_vectors,
)
from factorloom.sources.tables import create_small_table
from tests.llm.corpus import (
    sort_rows,
    collect_sorted_rows,
    read_table_rows,
    with_clashing_columns,
)

SCHEMA = "vec_id bigint, embedding array<bigint>"


def brute_force_top_k(
    queries: list[tuple], data: list[tuple], k: int, skip_same_id: bool = True
) -> list[tuple]:
    result = []
    for query_id, query in queries:
        candidates = [row for row in data if row[0] != query_id or not skip_same_id]
        top_k = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )[:k]
        result += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    return sort_rows(result)


def make_clustered_vectors(
    count: int, spread: float, scale_range: tuple[float, float]
) -> list[tuple]:
    rng = np.random.default_rng(count)
    centroids = rng.normal(size=(12, 8))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    vectors = centroids[rng.integers(12, size=count)] + spread * rng.normal(
        size=(count, 8)
    )
    return list(
        enumerate(
            (vectors * rng.uniform(*scale_range, (count, 1))).astype(int).tolist()
        )
    )


@pytest.mark.parametrize(
    ("spread", "lengths", "skip"), [(0.02, (900, 1000), True), (0.5, (1, 9), False)]
)
def test_small_tiles_return_exact_top_k_with_ties_and_skew(
    spark, spread, lengths, skip
):
    rows = make_clustered_vectors(1200, spread, lengths)
    rows += [(2000 + i, rows[0][1]) for i in range(600)]
    queries_df, vectors_df = (
        create_small_table(spark, subset, SCHEMA).repartition(3)
        for subset in (rows[::9], rows)
    )
    result_df = top_inner_products(
        queries_df, vectors_df, 7, skip, TileSizes(queries=25, rows=200)
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(rows[::9], rows, 7, skip)


def test_clustered_vectors_are_replicated_to_few_groups(spark):
    vectors_df = create_small_table(
        spark, make_clustered_vectors(4000, 0.02, (900, 1000)), SCHEMA
    )
    join = VoronoiJoin(
        *filter_valid_vectors([vectors_df, vectors_df], "vec_id", "embedding"),
        5,
        True,
        TileSizes(queries=300)
    )
    assert join.data.agg(F.sum(size("groups"))).first()[0] < 0.15 * 4000 * len(
        join.group_queries
    )


def test_handles_edge_cases_and_column_name_collisions(spark):
    valid_rows = [
        (1, [0, 0]),
        (2, []),
        (3, [-5]),
        (4, [2, 1, 7]),
        (4, [2, 1, 7]),
        (4, [1, 1]),
    ]
    valid_rows += [(5, [2**30 + 1, 1]), (6, [2**30 + 3])]
    df = with_clashing_columns(
        create_small_table(
            spark, [*valid_rows, (None, [1, 1]), (8, None), (9, [1, None])], SCHEMA
        )
    )
    for k in (2, 50):
        result_df = top_inner_products(df, df, k, skip_same_id=True)
        assert collect_sorted_rows(result_df) == brute_force_top_k(
            valid_rows, valid_rows, k
        )
    empty_df = create_small_table(spark, [], SCHEMA)
    assert (
        top_inner_products(df, empty_df, 3).count()
        == top_inner_products(empty_df, df, 3).count()
        == 0
    )


def test_excludes_vectors_with_non_finite_values(spark):
    valid_rows = [(1, [0.5, -2.0]), (2, [0.25, 4.0]), (3, [8.0, 0.125])]
    df = create_small_table(
        spark,
        [*valid_rows, (4, [math.nan, 1]), (5, [1, -math.inf])],
        "vec_id int, embedding array<float>",
    )
    assert collect_sorted_rows(top_inner_products(df, df, 9)) == brute_force_top_k(
        valid_rows, valid_rows, 9, skip_same_id=False
    )


def test_job_searches_quantized_embeddings(spark, small_dir):
    rows = [
        (vec_id, [math.floor(64 * x) for x in vector])
        for vec_id, vector, _ in read_table_rows(small_dir, "embeddings")
    ]
    result_df = nearest_embeddings(spark, small_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        [row for row in rows if row[0] % 20 == 0], rows, 20
    )
