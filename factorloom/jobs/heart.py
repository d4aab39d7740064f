"""Jobs for ingesting patient CSV files, building features and training a heart disease classifier."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit

from factorloom.functions.arrays import one_hot
from factorloom.functions.numeric import binarize
from factorloom.models.averaging import fit_averaged
from factorloom.models.descent import Schedule
from factorloom.models.networks import TabularClassifier
from factorloom.operators.cleaning import ValidationResult, map_labels
from factorloom.operators.columns import (
    assemble_features,
    bucketize,
    embed,
    hash_bucket,
)
from factorloom.operators.metrics import split_report
from factorloom.operators.scaling import Standardizer
from factorloom.operators.splits import TRAIN, VALID, filter_splits, split_three_way
from factorloom.plans.lineage import pin
from factorloom.plans.sizing import collect_bounded
from factorloom.sources import delimited
from factorloom.sources.lines import read_lines
from factorloom.sources.model_store import read_saved_tensors
from factorloom.sources.outputs import Delivery, deliver

__all__ = ["heart_classifier_train", "heart_csv_ingest", "heart_feature_columns"]

# Numeric columns in the patient CSV schema.
NUMERIC_FEATURES = ("age", "trestbps", "chol", "thalach", "oldpeak", "slope", "ca")
COLUMNS = dict.fromkeys(NUMERIC_FEATURES, delimited.NUMBER) | {
    "thal": delimited.TEXT,
    "target": delimited.LABEL,
}
# Inclusive lower bounds of the age buckets, and the `thal` vocabulary.
AGE_BOUNDARIES = (18, 25, 30, 35, 40, 45, 50, 55, 60, 65)
THAL_VALUES = ("fixed", "normal", "reversible")
EMBEDDING_SIZE = 8
CROSS_BUCKETS = 1000


def _parse_heart_csv(
    spark: SparkSession, data_dir: str, text_dir: str | None
) -> tuple[ValidationResult, DataFrame]:
    return delimited.parse_with_headers(
        read_lines(spark, data_dir, "heart", text_dir), COLUMNS
    )


def _read_patients(
    spark: SparkSession, data_dir: str, text_dir: str | None, out: Delivery
) -> DataFrame:
    validation_result, rejected_files_df = _parse_heart_csv(spark, data_dir, text_dir)
    out.table("refused_files", rejected_files_df)
    return out.quarantine(validation_result).withColumnRenamed("target", "label")


def _add_categorical_features(patients_df: DataFrame) -> DataFrame:
    """Add `age_bucket`, `category` (the `thal` index, -1 if unknown), their hashed cross and one-hot encodings."""
    thal_index = map_labels(
        col("thal"), {value: index for index, value in enumerate(THAL_VALUES)}
    )
    categorical_cols = {
        "age_bucket": bucketize(col("age"), AGE_BOUNDARIES),
        "category": coalesce(thal_index, lit(-1)),
    }
    derived_cols = {
        "cross_bucket": hash_bucket(CROSS_BUCKETS, col("age_bucket"), col("category")),
        "age_indicators": one_hot(col("age_bucket"), range(len(AGE_BOUNDARIES) + 1)),
        "thal_indicators": one_hot(col("thal"), THAL_VALUES),
    }
    return patients_df.withColumns(categorical_cols).withColumns(derived_cols)


def heart_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    text_dir: str | None = None,
) -> DataFrame:
    """Parse each patient CSV using its own header, rejecting files whose columns do not match the schema."""
    with deliver(spark, "heart_csv_ingest", output_dir) as out:
        return out.stored_table(
            "patients", _read_patients(spark, data_dir, text_dir, out)
        )


def heart_feature_columns(
    spark: SparkSession, data_dir: str, text_dir: str | None = None
) -> DataFrame:
    """Build each patient's numeric, bucketized, embedding and one-hot features, plus a hashed age/`thal` cross."""
    is_embedding = (col("tensor") == "thal") & col("row_name").isin(*THAL_VALUES)
    embedding_table = collect_bounded(
        read_saved_tensors(spark, data_dir, "heart").filter(is_embedding),
        len(THAL_VALUES),
        "vectors",
    )
    thal_embeddings = {
        row["row_name"]: row["vals"] for row in embedding_table.to_pylist()
    }
    vector_cols = {
        "age_indicators": col("age_indicators"),
        "thal_embedding": embed(col("thal"), thal_embeddings, EMBEDDING_SIZE),
        "thal_indicators": col("thal_indicators"),
    }
    features = assemble_features(
        {name: col(name) for name in NUMERIC_FEATURES}, vector_cols
    )
    patients_df = _add_categorical_features(
        _parse_heart_csv(spark, data_dir, text_dir)[0].kept
    )
    return patients_df.select(
        "line_id", "age_bucket", features.alias("features"), "cross_bucket"
    )


def heart_classifier_train(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    text_dir: str | None = None,
    epochs: int = 5,
    batch_size: int = 64,
    rate: float = 0.003,
) -> DataFrame:
    """Train a two-layer network on patient features and return each patient's probability and predicted class."""
    with deliver(spark, "heart_classifier_train", output_dir) as out:
        parsed_df = pin(
            _read_patients(spark, data_dir, text_dir, out).drop("file_name")
        )
        patients_df = split_three_way(
            parsed_df, "line_id", test_share=0.2, valid_share=0.2
        )
        scaler = Standardizer.fit(filter_splits(patients_df, TRAIN), NUMERIC_FEATURES)
        inputs = concat(
            scaler.vector(NUMERIC_FEATURES), "age_indicators", "thal_indicators"
        ).alias("inputs")
        passthrough_cols = ["line_id", "label", "split"]
        examples_df = _add_categorical_features(patients_df).select(
            *passthrough_cols, inputs, "category", "cross_bucket"
        )

        input_dim = len(NUMERIC_FEATURES) + len(AGE_BOUNDARIES) + 1 + len(THAL_VALUES)
        network = TabularClassifier(
            input_dim, len(THAL_VALUES), EMBEDDING_SIZE, CROSS_BUCKETS
        )
        schedule = Schedule(epochs, batch_size, rate)
        model = fit_averaged(
            filter_splits(examples_df, TRAIN, VALID),
            "line_id",
            network,
            schedule,
            col("split") == VALID,
        )
        out.model("model", model.stored(spark, **asdict(scaler)))
        out.report("training", model.history)
        scored_df = pin(network.score(model.weights, examples_df, passthrough_cols))
        out.report("evaluation", split_report(scored_df))
    return scored_df.withColumn("predicted", binarize(col("probability"), 0.5))
