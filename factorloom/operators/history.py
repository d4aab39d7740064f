"""Learning curves, early stopping and best-trial selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from factorloom.functions.numeric import round_for_ranking
from factorloom.plans.ordering import with_running_totals


def learning_curve(
    df: DataFrame, group_cols: Sequence[str], loss: Column, phases: Sequence[str]
) -> DataFrame:
    """Compute `<phase>_batches` and `<phase>_loss` for each phase, per group and `epoch_no`.

    The loss is the unweighted mean of per-batch mean losses, so a partial batch counts as much as a full one.
    """
    batches_df = (
        df.filter(col("phase").isin(*phases))
        .groupBy(*group_cols, "epoch_no", "phase", "batch_no")
        .agg(avg(loss).alias("loss"))
    )
    phase_losses = {phase: when(col("phase") == phase, col("loss")) for phase in phases}
    return batches_df.groupBy(*group_cols, "epoch_no").agg(
        *(
            count(value).alias(f"{phase}_batches")
            for phase, value in phase_losses.items()
        ),
        *(avg(value).alias(f"{phase}_loss") for phase, value in phase_losses.items()),
    )


def cumulative_accuracy(
    df: DataFrame, group_cols: Sequence[str], correct: Column
) -> DataFrame:
    """Return each batch's `step_no` and running accuracy, overall (`total_accuracy`) and by epoch (`epoch_accuracy`)."""
    batches_df = df.groupBy(*group_cols, "epoch_no", "batch_no").agg(
        count("*").alias("n"), F.sum(correct).alias("right")
    )
    n, n_correct = col("n"), col("right")
    overall_df = with_running_totals(
        batches_df,
        group_cols,
        ["epoch_no", "batch_no"],
        steps=lit(1),
        all_n=n,
        all_right=n_correct,
    )
    totals_df = with_running_totals(
        overall_df,
        [*group_cols, "epoch_no"],
        ["batch_no"],
        epoch_n=n,
        epoch_right=n_correct,
    )
    return totals_df.select(
        *group_cols,
        "epoch_no",
        "batch_no",
        (col("steps") - 1).alias("step_no"),
        (col("all_right") / col("all_n")).alias("total_accuracy"),
        (col("epoch_right") / col("epoch_n")).alias("epoch_accuracy"),
    )


def apply_early_stopping(
    history_df: DataFrame,
    group_cols: Sequence[str],
    step_col: str,
    loss: Column,
    patience: int,
) -> DataFrame:
    """Truncate a history (one row per step) after `patience` consecutive steps without a strictly lower loss.

    Adds `is_best`, marking the last retained step that improved, and `is_stop`, marking the step that triggers the stop.
    """
    step_window = Window.partitionBy(*group_cols).orderBy(step_col)
    preceding_window = step_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = step_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_improvement = coalesce(loss < F.min(loss).over(preceding_window), lit(True))
    return (
        history_df.withColumn("_seen", row_number().over(step_window))
        .withColumn("_improved_at", when(is_improvement, col("_seen")))
        .withColumn(
            "is_stop",
            col("_seen") - F.max("_improved_at").over(step_window) >= patience,
        )
        .withColumn(
            "_too_late", coalesce(F.max("is_stop").over(preceding_window), lit(False))
        )
        .filter(~col("_too_late"))
        .withColumn("is_best", col("_seen") == F.max("_improved_at").over(full_window))
        .drop("_seen", "_improved_at", "_too_late")
    )


def select_best_trials(
    trials_df: DataFrame, group_cols: Sequence[str], trial_col: str, objective_col: str
) -> DataFrame:
    """Return `n_trials` and the row with the lowest objective per group, breaking ties by the lowest `trial_col`."""
    trial_struct = struct(
        *(name for name in trials_df.columns if name not in group_cols)
    )
    best_trial = min_by(
        trial_struct, struct(round_for_ranking(col(objective_col)), trial_col)
    )
    best_df = trials_df.groupBy(*group_cols).agg(
        count("*").alias("n_trials"), best_trial.alias("winner")
    )
    return best_df.select(*group_cols, "n_trials", "winner.*")
