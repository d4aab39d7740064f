"""Jobs that compute metrics, learning curves and best trials from the prediction log of training trials."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, max_by

from factorloom.functions.numeric import log_loss, round_for_ranking
from factorloom.operators import history, metrics
from factorloom.operators.splits import TRAIN, VALID
from factorloom.sources.tables import read_table

__all__ = [
    "auc_exact",
    "auc_thresholded",
    "best_trial",
    "binary_metrics",
    "early_stopping",
    "epoch_history",
    "running_accuracy",
]

LABEL = "y_true"
PROBABILITY = "y_pred"
PHASE_KEY = ("trial_id", "phase")
EPOCH_KEY = (*PHASE_KEY, "epoch_no")


def clean_predictions(log_df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate batch or streaming predictions, keeping those with a 0/1 label and a probability in [0, 1]."""
    valid_df = log_df.filter(col(LABEL).isin(0, 1) & col(PROBABILITY).between(0, 1))
    return valid_df.select("prediction_id", LABEL, PROBABILITY, *columns).distinct()


def _predictions(
    spark: SparkSession, data_dir: str, *columns: str, phase: str | None = None
) -> DataFrame:
    log_df = read_table(spark, data_dir, "prediction_log")
    return clean_predictions(
        log_df.filter(col("phase") == phase) if phase else log_df, *columns
    )


def _loss() -> Column:
    return log_loss(col(LABEL), col(PROBABILITY))


def _validation_losses(
    spark: SparkSession, data_dir: str, *trial_cols: str
) -> DataFrame:
    predictions = _predictions(spark, data_dir, *trial_cols, "epoch_no", phase=VALID)
    return predictions.groupBy(*trial_cols, "epoch_no").agg(avg(_loss()).alias("loss"))


def binary_metrics(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Compute accuracy, log loss and the fraction of predictions above `threshold` per trial, phase and epoch."""
    return metrics.binary_metrics(
        _predictions(spark, data_dir, *EPOCH_KEY),
        LABEL,
        PROBABILITY,
        EPOCH_KEY,
        threshold,
    )


def auc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per trial and phase."""
    return metrics.exact_auc(
        _predictions(spark, data_dir, *PHASE_KEY), LABEL, PROBABILITY, PHASE_KEY
    )


def auc_thresholded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the ROC AUC per trial, phase and epoch using 200 fixed thresholds."""
    counts = metrics.threshold_counts(
        _predictions(spark, data_dir, *EPOCH_KEY), LABEL, PROBABILITY, EPOCH_KEY
    )
    return metrics.threshold_metrics(counts, EPOCH_KEY).drop("accuracy")


def epoch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trial's learning curve: training and validation loss per epoch."""
    predictions = _predictions(spark, data_dir, *EPOCH_KEY, "batch_no")
    return history.learning_curve(predictions, ["trial_id"], _loss(), [TRAIN, VALID])


def running_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trial's cumulative training accuracy after every batch, overall and within the epoch."""
    predictions = _predictions(
        spark, data_dir, "trial_id", "epoch_no", "batch_no", phase=TRAIN
    )
    return history.cumulative_accuracy(
        predictions, ["trial_id"], metrics.is_correct(col(LABEL), col(PROBABILITY))
    )


def early_stopping(spark: SparkSession, data_dir: str, patience: int = 10) -> DataFrame:
    """Return each trial's best epoch and stop epoch when stopping after `patience` epochs without improvement."""
    losses = _validation_losses(spark, data_dir, "trial_id")
    epochs = history.apply_early_stopping(
        losses, ["trial_id"], "epoch_no", round_for_ranking(col("loss")), patience
    )
    return epochs.groupBy("trial_id").agg(
        F.max("is_stop").alias("stopped"),
        F.max("epoch_no").alias("stop_epoch"),
        max_by("epoch_no", "is_best").alias("best_epoch"),
        max_by("loss", "is_best").alias("best_loss"),
    )


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the trial with the lowest final-epoch validation loss for each model."""
    final_losses = (
        _validation_losses(spark, data_dir, "model_name", "trial_id")
        .groupBy("model_name", "trial_id")
        .agg(
            F.max("epoch_no").alias("epoch_no"),
            max_by("loss", "epoch_no").alias("objective"),
        )
    )
    return history.select_best_trials(
        final_losses, ["model_name"], "trial_id", "objective"
    )
