"""Jobs for ingesting space-delimited car data and predicting fuel economy."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, lit, when

from factorloom.models.averaging import fit_averaged
from factorloom.models.descent import Schedule
from factorloom.models.linear import LinearModel, Moments
from factorloom.models.networks import Regressor
from factorloom.operators.cleaning import ValidationResult
from factorloom.operators.metrics import regression_errors
from factorloom.operators.scaling import Standardizer
from factorloom.operators.splits import (
    TEST,
    TRAIN,
    VALID,
    is_in_tail,
    filter_splits,
    split_sample,
)
from factorloom.operators.statistics import histogram, null_counts
from factorloom.plans.lineage import pin
from factorloom.sources import delimited
from factorloom.sources.lines import read_lines
from factorloom.sources.outputs import deliver

__all__ = [
    "fuel_least_squares",
    "fuel_network_regression",
    "fuel_residual_histogram",
    "fuel_standardize",
    "fuel_text_ingest",
]

NUMERIC_FEATURES = (
    "cylinders",
    "displacement",
    "horsepower",
    "weight",
    "acceleration",
    "model_year",
)
COLUMNS = dict.fromkeys(("mpg", *NUMERIC_FEATURES, "origin"), delimited.NULLABLE_NUMBER)
ORIGINS = {f"origin_{code}": code for code in (1, 2, 3)}
FEATURE_COLUMNS = (*NUMERIC_FEATURES, *ORIGINS)
SAMPLE_FRACTION = 0.8
VALIDATION_FRACTION = 0.2
HISTOGRAM_BINS = 25


def _read_cars(
    spark: SparkSession, data_dir: str, text_dir: str | None
) -> ValidationResult:
    return delimited.parse_space_delimited(
        read_lines(spark, data_dir, "fuel", text_dir), COLUMNS
    )


def _prepare_features(cars_df: DataFrame) -> DataFrame:
    """Drop rows with missing values and one-hot encode `origin`."""
    indicators = {
        name: (col("origin") == code).cast("double") for name, code in ORIGINS.items()
    }
    return (
        cars_df.dropna()
        .withColumns(indicators)
        .select("line_id", "mpg", *FEATURE_COLUMNS)
    )


def fuel_text_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    text_dir: str | None = None,
) -> DataFrame:
    """Parse the car files into a typed table, quarantining malformed lines and reporting null counts."""
    with deliver(spark, "fuel_text_ingest", output_dir) as out:
        parsed_df = out.quarantine(_read_cars(spark, data_dir, text_dir))
        is_complete = expr(
            " AND ".join(f"{name} IS NOT NULL" for name in COLUMNS)
        ).alias("complete")
        cars_df = out.stored_table(
            "cars", parsed_df.select("line_id", *COLUMNS, is_complete)
        )
        out.report("missing_values", null_counts(cars_df, COLUMNS))
    return cars_df


def fuel_standardize(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    text_dir: str | None = None,
) -> DataFrame:
    """Standardize all complete rows with a scaler fitted on the training split only, and save its statistics."""
    with deliver(spark, "fuel_standardize", output_dir) as out:
        cars_df = split_sample(
            pin(_prepare_features(_read_cars(spark, data_dir, text_dir).kept)),
            "line_id",
            SAMPLE_FRACTION,
        )
        scaler = Standardizer.fit(filter_splits(cars_df, TRAIN), FEATURE_COLUMNS)
        out.report("standardizer", asdict(scaler))
    standardized = scaler.vector(FEATURE_COLUMNS).alias("standardized")
    return cars_df.select(
        "line_id", "mpg", array(*FEATURE_COLUMNS).alias("raw"), "split", standardized
    )


def _fit_least_squares(
    spark: SparkSession, data_dir: str, text_dir: str | None
) -> tuple[LinearModel, DataFrame]:
    cars_df = pin(_prepare_features(_read_cars(spark, data_dir, text_dir).kept))
    model = Moments.of(cars_df, FEATURE_COLUMNS, "mpg").least_squares()
    return model, cars_df.select(
        "line_id", "mpg", model.prediction().alias("prediction")
    )


def fuel_least_squares(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    text_dir: str | None = None,
) -> DataFrame:
    """Fit a least-squares model of fuel economy and return per-car predictions with overall error metrics."""
    with deliver(spark, "fuel_least_squares", output_dir) as out:
        model, predictions_df = _fit_least_squares(spark, data_dir, text_dir)
        out.report("model", model._asdict())
    metrics = regression_errors(predictions_df, "mpg", "prediction").first().asDict()
    return predictions_df.withColumns(
        {name: lit(value).cast("double") for name, value in metrics.items()}
    )


def fuel_residual_histogram(
    spark: SparkSession,
    data_dir: str,
    text_dir: str | None = None,
    bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Return an equal-width histogram of the least-squares residuals."""
    _, predictions_df = _fit_least_squares(spark, data_dir, text_dir)
    return histogram(
        predictions_df.withColumn("error", col("prediction") - col("mpg")),
        "error",
        bins,
    )


def fuel_network_regression(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    text_dir: str | None = None,
    max_epochs: int = 1000,
    patience: int = 10,
    batch_size: int = 64,
    rate: float = 0.01,
) -> DataFrame:
    """Train a two-layer network with early stopping on validation loss and return per-car predictions and errors."""
    with deliver(spark, "fuel_network_regression", output_dir) as out:
        parsed_df = pin(
            out.quarantine(_read_cars(spark, data_dir, text_dir)).drop("file_name")
        )
        out.report("missing_values", null_counts(parsed_df, COLUMNS))
        cars_df = split_sample(_prepare_features(parsed_df), "line_id", SAMPLE_FRACTION)
        train_df = filter_splits(cars_df, TRAIN)
        split_col = col("split")
        scaler = Standardizer.fit(train_df, [*FEATURE_COLUMNS, "mpg"])
        is_validation = (split_col == TRAIN) & is_in_tail(
            train_df, "line_id", VALIDATION_FRACTION
        )
        cars_df = cars_df.withColumns(
            {
                "inputs": scaler.vector(FEATURE_COLUMNS),
                "split": when(is_validation, VALID).otherwise(split_col),
            }
        )

        target_mean, target_std = scaler.moments["mpg"]
        network = Regressor(
            len(FEATURE_COLUMNS), centre=target_mean or 0.0, spread=target_std or 1.0
        )
        examples_df = filter_splits(cars_df, TRAIN, VALID).select(
            "line_id", "inputs", "split", col("mpg").alias("target")
        )
        schedule = Schedule(max_epochs, batch_size, rate, final_rate_share=1.0)
        model = fit_averaged(
            examples_df,
            "line_id",
            network,
            schedule,
            held_out=split_col == VALID,
            patience=patience,
        )
        out.model("model", model.stored(spark, **asdict(scaler)))
        out.report("training", model.history)

        predictions_df = network.score(
            model.weights, cars_df, ["line_id", "mpg", "split"]
        )
        scored_df = pin(
            predictions_df.withColumn("error", col("prediction") - col("mpg"))
        )
        out.table(
            "test_error_histogram",
            histogram(filter_splits(scored_df, TEST), "error", HISTOGRAM_BINS),
        )
        out.report(
            "evaluation",
            regression_errors(filter_splits(scored_df, TEST), "mpg", "prediction")
            .first()
            .asDict(),
        )
    return scored_df
