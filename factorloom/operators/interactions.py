"""Sparse input matrices for a hybrid recommender, built from implicit feedback and item metadata."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    inline_outer,
    lit,
    size,
    struct,
)

from factorloom.operators.cleaning import ValidationResult, validate_rows
from factorloom.operators.dictionaries import first_seen_codes
from factorloom.operators.splits import TRAIN
from factorloom.plans.joins import join_lookup
from factorloom.plans.lineage import pin

IDENTITY = "identity"


def validate_pairs(events: DataFrame, pair: Sequence[str]) -> ValidationResult:
    """Reject events with a null in either `pair` column."""
    return validate_rows(events, {f"no {name}": col(name).isNotNull() for name in pair})


def compute_pair_weights(events: DataFrame, pair: Sequence[str]) -> DataFrame:
    """Count each pair's events by `split`. `train_weight` is the training count times the total count."""
    total_count = count("*")
    train_count = count_if(col("split") == TRAIN)
    return events.groupBy(*pair).agg(
        total_count.alias("total_count"),
        train_count.alias("train_count"),
        (total_count - train_count).alias("test_count"),
        (train_count * total_count).alias("train_weight"),
    )


def count_pairs(events: DataFrame, pair: Sequence[str], event_id: str) -> DataFrame:
    """Return each pair's event count (`weight`) and first and last event IDs. Supports batch and streaming input."""
    return events.groupBy(*pair).agg(
        count("*").alias("weight"),
        F.min(event_id).alias(f"first_{event_id}"),
        F.max(event_id).alias(f"last_{event_id}"),
    )


def pair_count_aggregates(event_id: str) -> list[Column]:
    """Return aggregate expressions that merge partial `count_pairs` results."""
    first_col = f"first_{event_id}"
    last_col = f"last_{event_id}"
    return [
        F.sum("weight").alias("weight"),
        F.min(first_col).alias(first_col),
        F.max(last_col).alias(last_col),
    ]


class ItemFeatures(NamedTuple):
    """`entries` holds (item, order, kind, feature_no, weight); `dictionary` holds (kind, token, feature_no)."""

    entries: DataFrame
    dictionary: DataFrame
    n_features: int


def build_item_features(
    items_df: DataFrame, key_col: str, order_col: str, tokens: Mapping[str, Column]
) -> ItemFeatures:
    """Encode each item as an identity feature plus its non-null tokens, with equal weights that sum to 1.

    Identity features are indexed first, by `order_col`. Tokens follow, by the first item that has them, then by kind.
    """
    token_structs = (
        struct(
            lit(kind_no).alias("kind_no"),
            lit(kind).alias("kind"),
            token.cast("string").alias("token"),
        )
        for kind_no, (kind, token) in enumerate(
            {IDENTITY: col(key_col), **tokens}.items()
        )
    )
    tokens_df = items_df.select(
        key_col,
        order_col,
        F.filter(array(*token_structs), lambda entry: entry["token"].isNotNull()).alias(
            "owned"
        ),
    )
    long_df = tokens_df.select(
        key_col, order_col, (1 / size("owned")).alias("weight"), inline_outer("owned")
    )
    flagged_df = long_df.withColumn("is_shared", col("kind_no") > 0)
    codes_df, n_features = first_seen_codes(
        flagged_df, ["kind", "token"], ["is_shared", order_col, "kind_no"], "feature_no"
    )
    vocab_df = codes_df.select("kind", "token", "feature_no")
    entries_df = join_lookup(long_df, vocab_df, ["kind", "token"], "inner").select(
        key_col, order_col, "kind", "feature_no", "weight"
    )
    return ItemFeatures(entries_df, vocab_df, n_features)


def mean_parameters(
    entities_df: DataFrame,
    params_df: DataFrame,
    key_col: str,
    match_cols: Sequence[str],
    n_factors: int,
) -> DataFrame:
    """Return `n_features`, mean `bias` and mean `factors` over the parameter rows matching each entity.

    A row matches if it equals the entity on any of `match_cols`. Nulls never match, and a row matching on
    several columns counts once. A direct join would cause a many-to-many row explosion on frequent tokens.
    Instead, rows are pre-aggregated per combination of values, and the sums are combined using the
    inclusion-exclusion principle.
    """
    subsets = [
        subset
        for length in range(1, len(match_cols) + 1)
        for subset in combinations(match_cols, length)
    ]

    def build_subset_sql(subset: Sequence[str]) -> str:
        key_fields = ", ".join(
            f"'_{name}', if({name in subset}, `{name}`, NULL)" for name in match_cols
        )
        all_non_null = " AND ".join(f"`{name}` IS NOT NULL" for name in subset)
        return f"named_struct({key_fields}, '_sign', if({all_non_null}, {1 if len(subset) % 2 else -1}, NULL))"

    def explode_subsets(df: DataFrame, *keep_cols: str) -> DataFrame:
        return df.selectExpr(
            *keep_cols, f"inline(array({', '.join(map(build_subset_sql, subsets))}))"
        ).dropna(subset="_sign")

    join_keys = [f"_{name}" for name in match_cols]
    value_exprs = {
        "n_features": "1",
        "bias": "bias",
        **{f"factor{i}": f"factors[{i}]" for i in range(n_factors)},
    }
    signed_sums = (
        F.expr(f"sum(_sign * {expr}) AS {name}") for name, expr in value_exprs.items()
    )
    sums_df = pin(
        explode_subsets(params_df, "bias", "factors")
        .groupBy(*join_keys)
        .agg(*signed_sums)
    )
    matched_df = join_lookup(
        explode_subsets(entities_df, key_col).drop("_sign"), sums_df, join_keys, "inner"
    )
    bias, *factors = (
        F.expr(f"sum({name}) / sum(n_features)") for name in list(value_exprs)[1:]
    )
    return matched_df.groupBy(key_col).agg(
        F.sum("n_features").alias("n_features"),
        bias.alias("bias"),
        array(*factors).alias("factors"),
    )


def to_item_vectors(params_df: DataFrame, key_col: str) -> DataFrame:
    """Convert (key, bias, factors) rows to item vectors.

    Scoring these against `to_query_vectors` gives the dot product of the factors plus both biases.
    """
    return params_df.select(
        col(key_col).alias("item_id"), concat("factors", array("bias")).alias("vector")
    )


def to_query_vectors(params_df: DataFrame, key_col: str) -> DataFrame:
    """Convert (key, bias, factors) rows to query vectors compatible with `to_item_vectors`."""
    vector = concat("factors", array(lit(1.0)))
    return params_df.select(
        col(key_col).alias("query_id"),
        vector.alias("vector"),
        col("bias").alias("offset"),
    )
