"""Jobs that compute recommendations, similar items and ranking metrics from saved vectors.

Vectors are read from the `saved_factors` table, or from a previously trained model in `model_dir`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, broadcast, col, expr, lit

from factorloom.functions.arrays import dot, is_valid_vector, unit_length
from factorloom.functions.numeric import nan_to_null
from factorloom.jobs.ratings import (
    USER_BOOK_KEY,
    book_tokens,
    catalogue,
    validate_ratings,
)
from factorloom.models.recommender import Recommender, hashed_item_feature_nos
from factorloom.operators import neighbours
from factorloom.operators.interactions import (
    to_item_vectors,
    to_query_vectors,
    mean_parameters,
)
from factorloom.plans.joins import join_lookup, join_lookups
from factorloom.plans.lineage import pin
from factorloom.sources.model_store import load_published_model
from factorloom.sources.tables import read_table

__all__ = [
    "book_representations",
    "precision_at_5",
    "ranking_auc",
    "rating_pair_scores",
    "recommend_top_books",
    "recommend_top_books_approx",
    "recommend_unseen_books",
    "similar_books",
    "similar_books_approx",
    "similar_items_lookup",
]

SAVED_FACTORS = 10
NUM_RECOMMENDATIONS = 5
NUM_SIMILAR_BOOKS = 10


def load_recommender(
    spark: SparkSession, model_dir: str
) -> tuple[Recommender, DataFrame]:
    """Load a recommender keyed by user and book id, and return it with its known user ids."""
    stored_model = load_published_model(spark, model_dir)
    if "user_map" not in stored_model.tables:
        raise ValueError(
            f"The model in {model_dir} does not know users and books by their ids."
        )
    return Recommender.from_stored(stored_model), stored_model.tables[
        "user_map"
    ].select("user_id")


def book_representations(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute each book's bias and factors by averaging the saved parameters for its id, authors and average rating."""
    if model_dir:
        model, _ = load_recommender(spark, model_dir)
        books = catalogue(spark, data_dir).withColumn(
            "feature_nos", hashed_item_feature_nos("book_id", book_tokens())
        )
        book_factors = model.variant(model.items(books, "book_id", trained_only=True))
        return book_factors.select("book_id", "n_features", "bias", "factors")
    books = catalogue(spark, data_dir).withColumn(
        "average_rating", nan_to_null(col("average_rating"))
    )
    saved_factors = read_table(spark, data_dir, "saved_factors")
    return mean_parameters(
        books,
        saved_factors,
        "book_id",
        ["book_id", "authors", "average_rating"],
        SAVED_FACTORS,
    )


def _load_user_factors(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> DataFrame:
    if model_dir:
        model, users = load_recommender(spark, model_dir)
        return model.variant(model.users(users, "user_id")).select(
            "user_id", "bias", "factors"
        )
    mean_factors = array(*(expr(f"avg(factors[{i}])") for i in range(SAVED_FACTORS)))
    saved_factors = read_table(spark, data_dir, "saved_factors").filter(
        col("user_id").isNotNull()
    )
    return saved_factors.groupBy("user_id").agg(
        avg("bias").alias("bias"), mean_factors.alias("factors")
    )


def _build_index_and_user_queries(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> tuple[neighbours.Index, DataFrame]:
    book_vectors = pin(
        to_item_vectors(book_representations(spark, data_dir, model_dir), "book_id")
    )
    return neighbours.build_index(book_vectors), to_query_vectors(
        _load_user_factors(spark, data_dir, model_dir), "user_id"
    )


def _read_rated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        validate_ratings(spark, data_dir)
        .kept.select(*USER_BOOK_KEY)
        .toDF("query_id", "item_id")
    )


def as_recommendations(matches: DataFrame) -> DataFrame:
    return matches.withColumnsRenamed({"query_id": "user_id", "item_id": "book_id"})


def _with_mean(user_metrics: DataFrame, metric_col: str) -> DataFrame:
    df = pin(as_recommendations(user_metrics))
    return df.withColumn(
        f"mean_{metric_col}", lit(df.agg(avg(metric_col)).first()[0]).cast("double")
    )


def rating_pair_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score each rating's user-book pair with the saved recommender. Unknown users or books get a null score."""
    users = pin(_load_user_factors(spark, data_dir, model_dir)).toDF(
        "user_id", "user_bias", "user_factors"
    )
    books = pin(book_representations(spark, data_dir, model_dir).drop("n_features"))
    ratings = read_table(spark, data_dir, "ratings").select("rating_id", *USER_BOOK_KEY)
    n_factors = None if model_dir else SAVED_FACTORS
    score = (
        dot(col("user_factors"), col("factors"), n_factors)
        + col("user_bias")
        + col("bias")
    )
    joined = join_lookups(ratings, [(users, ["user_id"]), (books, ["book_id"])])
    return joined.select(*ratings.columns, score.alias("score"))


def recommend_top_books(
    spark: SparkSession,
    data_dir: str,
    k: int = NUM_RECOMMENDATIONS,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the top `k` books for each user from the full catalogue."""
    index, users = _build_index_and_user_queries(spark, data_dir, model_dir)
    return as_recommendations(index.search(users, k))


def recommend_unseen_books(
    spark: SparkSession,
    data_dir: str,
    k: int = NUM_RECOMMENDATIONS,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the top `k` books for each user, excluding books they have already rated."""
    index, users = _build_index_and_user_queries(spark, data_dir, model_dir)
    return as_recommendations(
        index.search(users, k, seen=_read_rated_pairs(spark, data_dir))
    )


def recommend_top_books_approx(
    spark: SparkSession,
    data_dir: str,
    k: int = NUM_RECOMMENDATIONS,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the approximate top `k` books for each user, scoring only the most likely candidates."""
    return as_recommendations(
        neighbours.search_approximately(
            *_build_index_and_user_queries(spark, data_dir, model_dir), k
        )
    )


def precision_at_5(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute per-user and mean precision@5, treating rated books as relevant."""
    index, users = _build_index_and_user_queries(spark, data_dir, model_dir)
    rated_pairs = _read_rated_pairs(spark, data_dir)
    eval_users = users.join(
        rated_pairs.select("query_id").distinct(), "query_id", "left_semi"
    )
    hits = neighbours.hits_per_query(
        index, eval_users, rated_pairs, NUM_RECOMMENDATIONS
    )
    return _with_mean(
        hits.withColumn("precision", col("hits") / NUM_RECOMMENDATIONS), "precision"
    )


def ranking_auc(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute per-user and mean ranking AUC, comparing rated books against the rest of the catalogue."""
    index, users = _build_index_and_user_queries(spark, data_dir, model_dir)
    return _with_mean(
        neighbours.ranking_auc(index, users, _read_rated_pairs(spark, data_dir)), "auc"
    )


def _build_cosine_index_and_queries(
    books: DataFrame,
) -> tuple[neighbours.Index, DataFrame]:
    """Build the index and queries from L2-normalized book vectors, so the dot product equals cosine similarity."""
    unit_vectors = pin(
        books.select(
            col("book_id").alias("item_id"), unit_length(col("factors")).alias("vector")
        )
    )
    return neighbours.build_index(unit_vectors), unit_vectors.withColumnRenamed(
        "item_id", "query_id"
    )


def similarity_report(
    books: DataFrame,
    catalogue_df: DataFrame,
    k: int,
    book_ids: Sequence[int] = (),
    approximate: bool = False,
) -> DataFrame:
    """Return the top `k` similar books, with titles, for each row of `books` (book_id, factors) or only `book_ids`."""
    index, queries = _build_cosine_index_and_queries(books)
    queries = queries.filter(col("query_id").isin(*book_ids)) if book_ids else queries
    matches = (
        neighbours.search_approximately(index, queries, k)
        if approximate
        else index.search(queries, k)
    )
    metadata = catalogue_df.selectExpr(
        "book_id AS item_id", "original_title AS title", "authors"
    )
    return join_lookup(pin(matches), pin(metadata), ["item_id"]).selectExpr(
        "query_id AS book_id",
        "rank",
        "item_id AS similar_book_id",
        "title",
        "authors",
        "score",
    )


def similar_books(
    spark: SparkSession,
    data_dir: str,
    k: int = NUM_SIMILAR_BOOKS,
    book_ids: Sequence[int] = (),
    model_dir: str | None = None,
) -> DataFrame:
    """Return each book's `k` nearest neighbours by cosine similarity, including itself, with title and authors."""
    return similarity_report(
        book_representations(spark, data_dir, model_dir),
        catalogue(spark, data_dir),
        k,
        book_ids,
    )


def similar_books_approx(
    spark: SparkSession,
    data_dir: str,
    k: int = NUM_SIMILAR_BOOKS,
    model_dir: str | None = None,
) -> DataFrame:
    """Return each book's `k` approximate nearest neighbours, comparing only nearby candidates."""
    matches = neighbours.search_approximately(
        *_build_cosine_index_and_queries(
            book_representations(spark, data_dir, model_dir)
        ),
        k,
    )
    return matches.withColumnsRenamed(
        {"query_id": "book_id", "item_id": "similar_book_id"}
    )


def similar_items_lookup(
    spark: SparkSession,
    data_dir: str,
    item_ids: Sequence[int] = (2, 9),
    k: int = NUM_SIMILAR_BOOKS,
    size: int = 64,
) -> DataFrame:
    """Return the top `k` parts by embedding similarity for each of `item_ids`, with name and brand."""
    parts = read_table(spark, data_dir, "part", declared=False).selectExpr(
        "p_partkey AS item_id", "p_name", "p_brand"
    )
    embeddings = read_table(spark, data_dir, "embeddings", declared=False).filter(
        is_valid_vector(col("embedding"), size)
    )
    vectors = embeddings.select(
        col("vec_id").alias("item_id"), unit_length(col("embedding")).alias("vector")
    )
    matches = neighbours.search_few(
        vectors.join(parts, "item_id", "left_semi"), item_ids, k
    )
    # Safe to broadcast: there are at most k matches per requested id.
    return parts.join(broadcast(matches), "item_id").select(
        "query_id", "rank", *parts.columns, "score"
    )
