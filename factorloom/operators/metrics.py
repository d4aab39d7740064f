"""Classification and regression metrics, computed globally or per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    lit,
    try_divide,
    when,
)

from factorloom.functions.arrays import argmax, log_sum_exp
from factorloom.functions.numeric import binarize, log_loss
from factorloom.plans.ordering import RANGE_COLUMN, partition_by_range
from factorloom.plans.sizing import get_parallelism

# Number of buckets between the 200 thresholds i/199. The outer two thresholds are widened to include 0 and 1.
ROC_BUCKETS = 199


def is_correct(label: Column, probability: Column) -> Column:
    """Return 1 if the predicted class (probability > 0.5) matches the label, otherwise 0."""
    return (binarize(probability, 0.5) == label).cast("int")


def binary_metrics(
    df: DataFrame,
    label_col: str,
    probability_col: str,
    group_cols: Sequence[str] = (),
    decision_threshold: float = 0.5,
) -> DataFrame:
    """Compute `n`, `accuracy`, `log_loss` and `positive_rate` (the fraction of rows above `decision_threshold`)."""
    label = col(label_col)
    probability = col(probability_col)
    return df.groupBy(*group_cols).agg(
        count("*").alias("n"),
        avg(is_correct(label, probability)).alias("accuracy"),
        avg(log_loss(label, probability)).alias("log_loss"),
        avg(binarize(probability, decision_threshold)).alias("positive_rate"),
    )


def class_counts(label_col: str) -> list[Column]:
    return [
        count_if(col(label_col) == 1).alias("n_positive"),
        count_if(col(label_col) == 0).alias("n_negative"),
    ]


def _merge_score_ranges(
    ranges_df: DataFrame, group_cols: Sequence[str], order_col: str, *extra_aggs: Column
) -> DataFrame:
    """Merge adjacent score ranges. Each positive adds a concordant pair to `wins` per negative in a lower range."""
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    negatives_below = coalesce(F.sum("n_negative").over(preceding_window), lit(0)).cast(
        "double"
    )
    return (
        ranges_df.withColumn("wins", col("wins") + negatives_below * col("n_positive"))
        .groupBy(*group_cols)
        .agg(
            *(F.sum(name).alias(name) for name in ("n_positive", "n_negative", "wins")),
            *extra_aggs,
        )
    )


def _with_tied_wins(counts_df: DataFrame) -> DataFrame:
    return counts_df.withColumn("wins", col("n_positive") / 2 * col("n_negative"))


def _with_auc(merged_df: DataFrame) -> DataFrame:
    n_pairs = col("n_positive").cast("double") * col("n_negative")
    return merged_df.withColumn("auc", try_divide("wins", n_pairs)).drop("wins")


def exact_auc(
    df: DataFrame, label_col: str, score_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute `n_positive`, `n_negative` and exact ROC `auc`. Ties count as half; AUC is null if a class is absent.

    Per-score counts are range-partitioned evenly, so a group of any size is distributed across tasks and
    only one summary row per range reaches the final aggregation.
    """
    counts_df = _with_tied_wins(
        df.groupBy(*group_cols, score_col).agg(*class_counts(label_col))
    )
    ranges_df = partition_by_range(counts_df, [*group_cols, score_col]).repartitionById(
        get_parallelism(df.sparkSession), RANGE_COLUMN
    )
    return _with_auc(
        _merge_score_ranges(
            _merge_score_ranges(ranges_df, [*group_cols, RANGE_COLUMN], score_col),
            group_cols,
            RANGE_COLUMN,
        )
    )


def roc_bucket(probability: Column) -> Column:
    """Return the ROC bucket index: the number of inner thresholds i/199 strictly below the probability."""
    bucket = floor(probability * ROC_BUCKETS)
    return greatest(
        when(bucket / ROC_BUCKETS < probability, bucket).otherwise(bucket - 1), lit(0)
    ).cast("int")


def threshold_counts(
    df: DataFrame, label_col: str, probability_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute additive counts per ROC bucket, at most 199 rows per group. Supports batch and streaming input."""
    return df.groupBy(
        *group_cols, roc_bucket(col(probability_col)).alias("bucket")
    ).agg(
        *class_counts(label_col),
        F.sum(is_correct(col(label_col), col(probability_col))).alias("n_correct"),
    )


def threshold_metrics(
    counts_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute `n`, `accuracy` and trapezoidal ROC `auc` over 200 fixed thresholds from `threshold_counts` output."""
    auc_df = _with_auc(
        _merge_score_ranges(
            _with_tied_wins(counts_df),
            group_cols,
            "bucket",
            F.sum("n_correct").alias("n_correct"),
        )
    )
    n = col("n_positive") + col("n_negative")
    return auc_df.select(
        *group_cols, n.alias("n"), try_divide("n_correct", n).alias("accuracy"), "auc"
    )


def split_report(scored_df: DataFrame) -> dict[str, dict]:
    """Evaluate `probability` against `label`, returning `n`, `accuracy` and fixed-threshold `auc` per `split`."""
    metrics_df = threshold_metrics(
        threshold_counts(scored_df, "label", "probability", ["split"]), ["split"]
    )
    return {
        row.split: {"n": row.n, "accuracy": row.accuracy, "auc": row.auc}
        for row in metrics_df.collect()
    }


def regression_errors(
    df: DataFrame, target_col: str, prediction_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute mean squared error (`mse`) and mean absolute error (`mae`)."""
    error = col(prediction_col) - col(target_col)
    return df.groupBy(*group_cols).agg(
        avg(error * error).alias("mse"), avg(F.abs(error)).alias("mae")
    )


def multiclass_metrics(
    df: DataFrame, label_col: str, logits_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute `n`, `n_correct`, `accuracy` and unclipped `cross_entropy`. Ties resolve to the lowest class index."""
    label = col(label_col)
    logits = col(logits_col)
    correct = argmax(logits) == label
    return df.groupBy(*group_cols).agg(
        count("*").alias("n"),
        count_if(correct).alias("n_correct"),
        avg(correct.cast("int")).alias("accuracy"),
        avg(log_sum_exp(logits) - logits[label]).alias("cross_entropy"),
    )
