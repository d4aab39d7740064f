"""Top-k operators that let Spark apply the limit per partition before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import arrays_zip, col, posexplode, row_number

from factorloom.functions.numeric import round_for_ranking


def top_k_rows(
    df: DataFrame, order_by: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top `k` rows, ranked from 1. The limit is applied first, so the window processes only those rows."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(rank_col, row_number().over(Window.orderBy(*order_by)))
    )


def explode_ranked(df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode pre-sorted arrays (all columns not in `keep_cols`) into one row per `rank`, starting at 1."""
    entries = arrays_zip(*(name for name in df.columns if name not in keep_cols))
    exploded_df = df.select(*keep_cols, posexplode(entries).alias("position", "entry"))
    return exploded_df.select(
        *keep_cols, (col("position") + 1).alias("rank"), "entry.*"
    )


def top_k_per_query(scores_df: DataFrame, k: int) -> DataFrame:
    """Keep the `k` highest-scoring (query_id, item_id, score) rows per query, breaking ties by lowest `item_id`."""
    rank_window = Window.partitionBy("query_id").orderBy(
        round_for_ranking(col("score")).desc(), "item_id"
    )
    ranked_df = scores_df.select(
        "query_id", row_number().over(rank_window).alias("rank"), "item_id", "score"
    )
    return ranked_df.filter(col("rank") <= k)
