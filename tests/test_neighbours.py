"""Check both index types against brute force, with duplicates, zero vectors and a query with no unseen items."""

import numpy as np
import pytest

from factorloom.jobs import recommendations
from factorloom.plans.batches import to_table
from tests.compare import close

RNG = np.random.default_rng(0)
ITEMS = RNG.normal(size=(3000, 4)) * RNG.lognormal(0, 0.3, (3000, 1))
ITEMS[RNG.permutation(3000)[:1200]] = ITEMS[0] / np.linalg.norm(ITEMS[0]) * 7
ITEMS[RNG.permutation(3000)[:30]] = 0
QUERIES = np.vstack([RNG.normal(size=(150, 4)), np.zeros((2, 4)), ITEMS[:8]])
OFFSETS = RNG.normal(size=len(QUERIES))
SCORES = QUERIES @ ITEMS.T + OFFSETS[:, None]
SEEN_MASK = RNG.random(SCORES.shape) < np.where(
    SCORES == SCORES.max(axis=1, keepdims=True), 0.5, 0.002
)
SEEN_MASK[0] = True
SEEN_MASK[1, 2:] = True
SEEN_MASK[2] = False


@pytest.fixture(scope="module")
def queries(spark):
    return spark.createDataFrame(
        to_table(
            {"query_id": np.arange(len(QUERIES)), "vector": QUERIES, "offset": OFFSETS}
        )
    )


@pytest.fixture(scope="module")
def seen(spark):
    rows, cols = np.nonzero(SEEN_MASK)
    with_duplicate_and_unknown_item = {
        "query_id": np.r_[rows, rows[-1], 2],
        "item_id": np.r_[cols, cols[-1], 99_999],
    }
    return spark.createDataFrame(to_table(with_duplicate_and_unknown_item))


def _brute_force_top_k(k: int, exclude_mask: np.ndarray):
    top_k = np.argsort(
        np.where(exclude_mask, np.inf, -SCORES.round(9)), axis=1, kind="stable"
    )[:, :k]
    rows, ranks = np.nonzero(~np.take_along_axis(exclude_mask, top_k, axis=1))
    items = top_k[rows, ranks]
    return to_table(
        {
            "query_id": rows,
            "rank": np.int32(ranks + 1),
            "item_id": items,
            "score": SCORES[rows, items],
        }
    )


@pytest.mark.parametrize(
    ("approximate", "exact", "query", "item"),
    [
        (
            recommendations.recommend_top_books_approx,
            recommendations.recommend_top_books,
            "user_id",
            "book_id",
        ),
        (
            recommendations.similar_books_approx,
            recommendations.similar_books,
            "book_id",
            "similar_book_id",
        ),
    ],
)
def test_approximate_search_recall_is_at_least_90_percent(
    spark, medium_dir, approximate, exact, query, item
):
    actual, expected = (
        job(spark, medium_dir).toArrow().to_pandas() for job in (approximate, exact)
    )
    assert len(actual) == len(actual.drop_duplicates([query, item])) == len(expected)
    assert (
        actual.score >= actual[query].map(expected.groupby(query).score.min()) - 1e-9
    ).mean() >= 0.9
    matched = actual.merge(expected, on=[query, item])
    assert close(matched.score_x, matched.score_y)


def test_similar_items_lookup_returns_top_k_for_requested_ids(spark, odd_dir):
    rows = recommendations.similar_items_lookup(
        spark, odd_dir, item_ids=[11, 5, 404], k=2
    ).collect()
    assert sorted(row[:3] for row in rows) == [(11, 1, 10), (11, 2, 11)]
