"""Banknote classification with a factorization machine over four numeric features."""

from __future__ import annotations

from dataclasses import asdict
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from factorloom.functions.numeric import binarize
from factorloom.models.averaging import fit_averaged
from factorloom.models.descent import Schedule
from factorloom.models.factorization import (
    FactorizationMachine,
    iter_gradient_steps,
    score_dense,
)
from factorloom.operators.cleaning import ValidationResult
from factorloom.operators.metrics import split_report
from factorloom.operators.scaling import MinMaxScaler
from factorloom.operators.splits import TRAIN, filter_splits, split_stratified
from factorloom.plans.lineage import pin
from factorloom.sources import delimited
from factorloom.sources.lines import read_lines
from factorloom.sources.model_store import read_saved_tensors, to_weights
from factorloom.sources.outputs import deliver
from factorloom.sources.tables import create_small_table

__all__ = ["banknote_fm_descent", "banknote_fm_score", "banknote_fm_train"]

NUMERIC_FEATURES = ("x1", "x2", "x3", "x4")
COLUMNS = dict.fromkeys(NUMERIC_FEATURES, delimited.NUMBER) | {"label": delimited.LABEL}
TEST_FRACTION = 0.2


def _read_banknotes(
    spark: SparkSession, data_dir: str, text_dir: str | None
) -> ValidationResult:
    return delimited.parse_positional(
        read_lines(spark, data_dir, "banknote", text_dir), COLUMNS
    )


def _scale_features(banknotes_df: DataFrame) -> tuple[DataFrame, MinMaxScaler]:
    parsed_df = pin(banknotes_df.drop("file_name"))
    scaler = MinMaxScaler.fit(parsed_df, NUMERIC_FEATURES)
    return scaler.transform(parsed_df), scaler


def banknote_fm_train(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    text_dir: str | None = None,
    epochs: int = 20,
    batch_size: int = 32,
    rate: float = 0.25,
) -> DataFrame:
    """Train a rank-3 factorization machine on a stratified 80/20 split and classify all banknotes."""
    with deliver(spark, "banknote_fm_train", output_dir) as writer:
        scaled_df, scaler = _scale_features(
            writer.quarantine(_read_banknotes(spark, data_dir, text_dir))
        )
        split_df = split_stratified(scaled_df, "line_id", "label", TEST_FRACTION)
        model = FactorizationMachine(len(NUMERIC_FEATURES))
        schedule = Schedule(epochs, batch_size, rate)
        train_df = filter_splits(split_df, TRAIN).select(
            "line_id", "label", array(*NUMERIC_FEATURES).alias("inputs")
        )
        fitted = fit_averaged(train_df, "line_id", model, schedule)
        writer.model("model", fitted.stored(spark, **asdict(scaler)))

        accuracy_sums = accumulate(epoch["accuracy"] for epoch in fitted.history)
        epoch_metrics = [
            {
                "epoch": epoch["epoch"],
                "loss": epoch["loss"],
                "cumulative_accuracy": accuracy_sum / (epoch["epoch"] + 1),
            }
            for epoch, accuracy_sum in zip(fitted.history, accuracy_sums)
        ]
        scored_df = score_dense(split_df, NUMERIC_FEATURES, fitted.weights).select(
            "line_id", "label", "split", "probability"
        )
        writer.report("training", epoch_metrics[::2])
        writer.report("evaluation", split_report(scored_df))
    return scored_df.withColumn("predicted", binarize(col("probability"), 0.5))


def banknote_fm_score(
    spark: SparkSession, data_dir: str, text_dir: str | None = None
) -> DataFrame:
    """Score each banknote with the saved model, including the linear and pairwise interaction terms."""
    scaled_df, _ = _scale_features(_read_banknotes(spark, data_dir, text_dir).kept)
    scored_df = score_dense(
        scaled_df,
        NUMERIC_FEATURES,
        to_weights(read_saved_tensors(spark, data_dir, "fm")),
    )
    return scored_df.select("line_id", "linear_term", "pair_term", "probability")


def banknote_fm_descent(
    spark: SparkSession,
    data_dir: str,
    text_dir: str | None = None,
    steps: int = 20,
    rate: float = 0.01,
) -> DataFrame:
    """Run full-batch gradient descent from the saved model and return the loss and parameters at each step."""
    scaled_df, _ = _scale_features(_read_banknotes(spark, data_dir, text_dir).kept)
    initial_weights = to_weights(read_saved_tensors(spark, data_dir, "fm"))
    iterations = iter_gradient_steps(
        scaled_df, NUMERIC_FEATURES, initial_weights, rate, steps
    )
    history = [
        (
            step_no,
            loss,
            weights["w0"].item(),
            weights["w"].ravel().tolist(),
            weights["v"].ravel().tolist(),
        )
        for step_no, (weights, loss) in enumerate(iterations)
    ]
    return create_small_table(
        spark,
        history,
        "step_no int, loss double, w0 double, w array<double>, v array<double>",
    )
