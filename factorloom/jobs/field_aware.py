"""Jobs for parsing field-aware factorization machine (FFM) text files, scoring, cross-validation and training."""

from __future__ import annotations

from functools import partial
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode_outer

from factorloom.functions.arrays import constant
from factorloom.models.descent import Schedule
from factorloom.models.embeddings import TableModel
from factorloom.models.field_aware import (
    DEFAULT_SCHEDULE,
    FieldAwareFM,
    FieldAwareModel,
)
from factorloom.operators.cleaning import ValidationResult
from factorloom.operators.metrics import exact_auc
from factorloom.operators.splits import assign_folds
from factorloom.plans.lineage import pin
from factorloom.sources.field_aware import parse_field_aware
from factorloom.sources.lines import read_lines, write_lines
from factorloom.sources.model_store import (
    load_published_model,
    save_model,
    read_saved_tensors,
    to_feature_rows,
    to_weights,
)
from factorloom.sources.outputs import Delivery, deliver

__all__ = ["ffm_cross_validate", "ffm_score", "ffm_text_read", "ffm_train_predict"]

SAVED_FIELDS = range(6)
_EXAMPLE_COLUMNS = ("line_id", "label", "tokens")


def _read_examples(
    spark: SparkSession, data_dir: str, file_kind: str, text_dir: str | None
) -> ValidationResult:
    return parse_field_aware(read_lines(spark, data_dir, file_kind, text_dir))


def _predict(
    model: FieldAwareModel, examples_df: DataFrame, out: Delivery
) -> DataFrame:
    scored_df = pin(model.score(examples_df, ["line_id", "label"]))
    out.write("predictions", partial(write_lines, scored_df, "probability", "line_id"))
    return scored_df


def ffm_text_read(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_dir: str | None = None,
    test_dir: str | None = None,
) -> DataFrame:
    """Parse the train and test files into one row per token, quarantining malformed lines.

    If `train_dir` or `test_dir` is set, test line IDs are offset to start after the last train line ID.
    """
    train_df = read_lines(spark, data_dir, "ffm_train", train_dir).withColumn(
        "file_kind", lit("ffm_train")
    )
    test_df = read_lines(spark, data_dir, "ffm_test", test_dir).withColumn(
        "file_kind", lit("ffm_test")
    )
    if train_dir or test_dir:
        max_train_id = train_df.agg(F.max("line_id")).first()[0] or 0
        min_test_id = test_df.agg(F.min("line_id")).first()[0] or 0
        test_df = test_df.withColumn(
            "line_id", col("line_id") - min_test_id + max_train_id + 1
        )
    with deliver(spark, "ffm_text_read", output_dir) as out:
        parsed_df = out.quarantine(parse_field_aware(train_df.unionByName(test_df)))
    # Valid lines always have tokens. posexplode_outer avoids an inferred non-empty filter that would reparse each line.
    tokens_df = parsed_df.select(
        "line_id",
        "file_kind",
        "label",
        posexplode_outer("tokens").alias("token_no", "token"),
    )
    return tokens_df.select("line_id", "token_no", "file_kind", "label", "token.*")


def ffm_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score the test set with the saved FFM model and write one probability per line."""
    with deliver(spark, "ffm_score", output_dir) as out:
        test_df = out.quarantine(_read_examples(spark, data_dir, "ffm_test", test_dir))
        if model_dir:
            return _predict(
                FieldAwareModel.from_stored(load_published_model(spark, model_dir)),
                test_df,
                out,
            )
        tensors_df = read_saved_tensors(spark, data_dir, "ffm")
        embeddings_df = to_feature_rows(tensors_df, ["w", "v"], by="row_no").drop(
            "feature_name"
        )
        bias = to_weights(tensors_df.filter(col("tensor") == "w0"))
        parameters = TableModel(
            embeddings_df, FieldAwareFM(len(SAVED_FIELDS)).width, bias
        )
        return _predict(FieldAwareModel(parameters, SAVED_FIELDS), test_df, out)


def ffm_cross_validate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_dir: str | None = None,
    folds: int = 3,
    epochs: int = DEFAULT_SCHEDULE.epochs,
    batch_size: int = DEFAULT_SCHEDULE.batch_size,
    rate: float = DEFAULT_SCHEDULE.rate,
    tolerance: float = DEFAULT_SCHEDULE.tolerance,
) -> DataFrame:
    """Run k-fold cross-validation and return each example's out-of-fold probability and its fold's ROC AUC."""
    if folds < 2:
        raise ValueError("Cross-validation needs at least two folds.")
    with deliver(spark, "ffm_cross_validate", output_dir) as out:
        parsed_df = out.quarantine(
            _read_examples(spark, data_dir, "ffm_train", train_dir)
        )
        examples_df = assign_folds(
            pin(parsed_df.select(*_EXAMPLE_COLUMNS)), "line_id", folds
        )
        schedule = Schedule(epochs, batch_size, rate, tolerance=tolerance)
        model = FieldAwareModel.fit(examples_df, "line_id", schedule, folds=folds)
        scored_df = pin(model.score(examples_df, ["line_id", "label", "fold"]))
        auc_by_fold = dict(
            exact_auc(scored_df, "label", "probability", ["fold"])
            .dropna()
            .select("fold", "auc")
            .collect()
        )
        fold_aucs = [auc_by_fold.get(fold) for fold in range(folds)]
        out.report(
            "evaluation",
            {
                "fold_auc": fold_aucs,
                "mean_auc": fmean(auc_by_fold.values()) if auc_by_fold else None,
            },
        )
    return scored_df.withColumn(
        "fold_auc", constant(fold_aucs, "array<double>")[col("fold")]
    )


def ffm_train_predict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_dir: str | None = None,
    test_dir: str | None = None,
    epochs: int = DEFAULT_SCHEDULE.epochs,
    batch_size: int = DEFAULT_SCHEDULE.batch_size,
    rate: float = DEFAULT_SCHEDULE.rate,
    tolerance: float = DEFAULT_SCHEDULE.tolerance,
) -> DataFrame:
    """Train and save an FFM model, then reload it and score the test set."""
    with deliver(spark, "ffm_train_predict", output_dir) as out:
        train_df = out.quarantine(
            _read_examples(spark, data_dir, "ffm_train", train_dir), "train_quarantine"
        )
        test_df = out.quarantine(
            _read_examples(spark, data_dir, "ffm_test", test_dir), "test_quarantine"
        )
        schedule = Schedule(epochs, batch_size, rate, tolerance=tolerance)
        model = FieldAwareModel.fit(
            pin(train_df.select(*_EXAMPLE_COLUMNS)), "line_id", schedule
        )
        save_model(spark, model.stored(), out.path("model"))
        scored_df = _predict(
            FieldAwareModel.from_stored(load_published_model(spark, out.path("model"))),
            test_df,
            out,
        )
        out.report("training", model.parameters.history)
        out.report(
            "evaluation", exact_auc(scored_df, "label", "probability").first().asDict()
        )
    return scored_df
