"""Jobs that build recommender input matrices from ratings and the book catalogue."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, zeroifnull

from factorloom.functions.numeric import finite_or_null
from factorloom.operators.cleaning import ValidationResult, deduplicate_by_key
from factorloom.operators.dictionaries import first_seen_codes
from factorloom.operators.interactions import (
    build_item_features,
    validate_pairs,
    compute_pair_weights,
)
from factorloom.operators.splits import split_random
from factorloom.operators.statistics import head_and_tail
from factorloom.plans.concurrency import run_concurrently
from factorloom.plans.joins import join_lookups
from factorloom.plans.ordering import NumberedRows
from factorloom.sources.delimited import read_csv, write_csv
from factorloom.sources.lines import read_lines
from factorloom.sources.matrices import MatrixText, parse_matrices, read_matrix
from factorloom.sources.outputs import Delivery, deliver
from factorloom.sources.tables import SCHEMAS, read_table

__all__ = [
    "book_item_features",
    "books_csv_round_trip",
    "matrix_file_read",
    "ratings_head_tail",
    "ratings_matrix_export",
    "ratings_shape",
    "ratings_split_weights",
]

USER_BOOK_KEY = ("user_id", "book_id")
TEST_FRACTION = 0.1


def validate_ratings(spark: SparkSession, data_dir: str) -> ValidationResult:
    """Validate that each rating has a user id and a book id. Rating values are ignored because feedback is implicit."""
    return validate_pairs(read_table(spark, data_dir, "ratings"), USER_BOOK_KEY)


def catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the book catalogue, keeping the first entry for each book."""
    return deduplicate_by_key(
        read_table(spark, data_dir, "books"), ["book_id"], "entry_id"
    )


def book_tokens() -> dict[str, Column]:
    """Return the book metadata feature columns. Adding zero normalizes -0.0 to 0.0 so both map to the same token."""
    return {
        "authors": col("authors"),
        "average_rating": finite_or_null(col("average_rating")) + 0.0,
    }


def ratings_head_tail(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Preview the first and last ratings in order of arrival."""
    return head_and_tail(
        read_table(spark, data_dir, "ratings").drop("rated_at"), "rating_id", rows
    )


def ratings_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the matrix dimensions in one row: counts of ratings, users, books, pairs and feature tokens."""
    valid_df, rejected_df = validate_ratings(spark, data_dir)
    pair_counts = valid_df.groupBy(*USER_BOOK_KEY).count()
    book_counts = pair_counts.groupBy("book_id").agg(
        F.sum("count").alias("ratings"), F.count("*").alias("pairs")
    )
    enriched_books = book_counts.join(
        catalogue(spark, data_dir), "book_id", "left"
    ).withColumns(book_tokens())
    aggregates = [
        rejected_df.selectExpr("count(*) AS n_dropped"),
        valid_df.selectExpr("count(DISTINCT user_id) AS n_users"),
        enriched_books.selectExpr(
            "sum(ratings) AS n_ratings",
            "sum(pairs) AS n_pairs",
            "count(*) AS n_books",
            "count_if(entry_id IS NULL) AS n_unlisted",
            "count(DISTINCT authors) AS n_authors",
            "count(DISTINCT average_rating) AS n_rating_tokens",
        ),
    ]
    columns = (
        "n_ratings",
        "n_dropped",
        "n_users",
        "n_books",
        "n_pairs",
        "n_unlisted",
        "n_authors",
        "n_rating_tokens",
    )
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), aggregates
    )
    counts = combined.agg(*(zeroifnull(F.sum(name)).alias(name) for name in columns))
    return counts.withColumn(
        "n_features", expr("n_books + n_authors + n_rating_tokens")
    )


def ratings_split_weights(
    spark: SparkSession, data_dir: str, test_share: float = TEST_FRACTION
) -> DataFrame:
    """Randomly split individual ratings into train and test sets, then aggregate weights per user-book pair."""
    return compute_pair_weights(
        split_random(validate_ratings(spark, data_dir).kept, "rating_id", test_share),
        USER_BOOK_KEY,
    )


def book_item_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the sparse book-feature matrix (identity, authors, average rating), with weights summing to 1 per book."""
    with deliver(spark, "book_item_features", output_dir) as writer:
        features = build_item_features(
            catalogue(spark, data_dir), "book_id", "entry_id", book_tokens()
        )
        writer.table("features", features.dictionary)
    return features.entries.drop("entry_id")


def export_matrices(
    spark: SparkSession, data_dir: str, writer: Delivery
) -> tuple[DataFrame, DataFrame]:
    """Start writing the three matrices and their index mappings; return the user and book id-to-index mappings."""
    ratings = writer.quarantine(validate_ratings(spark, data_dir))

    def export_id_mapping(entity: str) -> NumberedRows:
        codes, count = first_seen_codes(
            ratings, [f"{entity}_id"], ["rating_id"], f"{entity}_index"
        )
        writer.table(f"{entity}_map", codes.drop("rating_id"))
        return NumberedRows(codes.drop("rating_id"), count)

    def export_matrix(
        entries: DataFrame, shape: tuple[int, int], *output_names: str
    ) -> None:
        matrix_text = MatrixText.of(
            entries.toDF("row_index", "col_index", "value"), shape
        )
        for name in output_names:
            writer.write(name, matrix_text.write)

    (users, n_users), (books, n_books) = run_concurrently(
        spark, export_id_mapping, ["user", "book"]
    )
    indexed = join_lookups(
        ratings.select("rating_id", *USER_BOOK_KEY),
        [(users, ["user_id"]), (books, ["book_id"])],
    )
    export_matrix(
        indexed.select("user_index", "book_index", lit(1)),
        (n_users, n_books),
        "interactions",
        "weights",
    )

    enriched_books = books.join(catalogue(spark, data_dir), "book_id", "left")
    entries, feature_map, n_features = build_item_features(
        enriched_books, "book_id", "book_index", book_tokens()
    )
    export_matrix(
        entries.select("book_index", "feature_no", "weight"),
        (n_books, n_features),
        "book_features",
    )
    writer.table("feature_map", feature_map)
    writer.report("shape", {"users": n_users, "books": n_books, "features": n_features})
    return users, books


def read_weights(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read (user_index, book_index, weight) from an export, summing the entries of duplicate pairs."""
    entries = read_matrix(spark, f"{export_dir}/weights")[0].toDF(
        "user_index", "book_index", "value"
    )
    return entries.groupBy("user_index", "book_index").agg(
        F.sum("value").cast("bigint").alias("weight")
    )


def ratings_matrix_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the interaction, weight and book-feature matrices with their id mappings; return the reloaded weights."""
    with deliver(spark, "ratings_matrix_export", output_dir) as writer:
        users, books = export_matrices(spark, data_dir, writer)
    weights = read_weights(spark, writer.folder)
    return join_lookups(
        weights, [(users, ["user_index"]), (books, ["book_index"])]
    ).select(*USER_BOOK_KEY, *weights.columns)


def matrix_file_read(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    text_dir: str | None = None,
) -> DataFrame:
    """Parse coordinate-format matrix files, quarantining malformed or out-of-range entries."""
    with deliver(spark, "matrix_file_read", output_dir) as writer:
        entries, files = parse_matrices(read_lines(spark, data_dir, "matrix", text_dir))
        writer.table("files", files)
        return writer.quarantine(entries)


def books_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round-trip the catalogue through CSV, preserving all text, and return the first entry for each book."""
    with deliver(spark, "books_csv_round_trip", output_dir) as writer:
        write_csv(read_table(spark, data_dir, "books"), writer.path("books"))
    return deduplicate_by_key(
        read_csv(spark, writer.path("books"), SCHEMAS["books"]), ["book_id"], "entry_id"
    )
