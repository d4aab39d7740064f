"""Jobs for ingesting, splitting, shuffling and encoding census data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from factorloom.operators.cleaning import ValidationResult, map_labels, with_label
from factorloom.operators.fields import FieldEncoder, FieldSpec
from factorloom.operators.splits import shuffle_batches, split_stratified
from factorloom.plans.sizing import spread
from factorloom.sources import delimited
from factorloom.sources.lines import read_lines
from factorloom.sources.model_store import load_published_model
from factorloom.sources.outputs import Delivery, deliver
from factorloom.sources.tables import read_table

__all__ = [
    "census_csv_ingest",
    "census_encode_binned",
    "census_encode_continuous_first",
    "census_encode_fields",
    "census_encode_new_rows",
    "census_shuffle_batches",
    "census_split_stratified",
]

# All census fields in table order, and the numeric subset.
FIELDS = FieldSpec(
    names=(
        "age",
        "workclass",
        "fnlwgt",
        "education",
        "education_num",
        "marital_status",
        "occupation",
        "relationship",
        "race",
        "sex",
        "capital_gain",
        "capital_loss",
        "hours_per_week",
        "country",
    ),
    numeric=(
        "age",
        "fnlwgt",
        "education_num",
        "capital_gain",
        "capital_loss",
        "hours_per_week",
    ),
)
NUMERIC_FIRST_FIELDS = FIELDS.numeric_first()
# The two income classes. The leading space matches the source files.
INCOME_LABELS = {" <=50K": 0, " >50K": 1}
NON_FEATURE_COLUMNS = ("person_id", "income", "label", "label_quota", "split")
TEST_FRACTION = 0.2


def read_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the census table with its stored schema, so new upstream columns are rejected rather than ignored."""
    return read_table(spark, data_dir, "census", declared=False)


def label_and_split(census_df: DataFrame) -> ValidationResult:
    """Add `label` and a stratified `split` to rows with a known income class, and reject the rest."""
    labelled_df, unlabelled_df = with_label(census_df, "income", INCOME_LABELS)
    return ValidationResult(
        split_stratified(labelled_df, "person_id", "label", TEST_FRACTION),
        unlabelled_df,
    )


def read_census_csv(
    spark: SparkSession, data_dir: str, text_dir: str | None
) -> ValidationResult:
    """Parse the fields and `income` from each well-formed line of the headerless census files."""
    columns = dict.fromkeys([*FIELDS.names, "income"], delimited.TEXT)
    columns |= dict.fromkeys(FIELDS.numeric, delimited.INTEGER_OR_EMPTY)
    return delimited.parse_positional(
        read_lines(spark, data_dir, "census", text_dir), columns
    )


def census_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    text_dir: str | None = None,
) -> DataFrame:
    """Ingest headerless census files into a typed, labelled table, quarantining malformed lines."""
    with deliver(spark, "census_csv_ingest", output_dir) as writer:
        valid_df = writer.quarantine(read_census_csv(spark, data_dir, text_dir))
        label = map_labels(col("income"), INCOME_LABELS).alias("label")
        return writer.stored_table(
            "people", valid_df.select("line_id", *FIELDS.names, label)
        )


def census_split_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a deterministic 80/20 train/test split of the labelled rows, stratified by income class."""
    split_df = label_and_split(read_table(spark, data_dir, "census")).kept
    return split_df.select("person_id", "label", "label_quota", "split")


def census_shuffle_batches(
    spark: SparkSession, data_dir: str, epochs: int = 3, batch_size: int = 256
) -> DataFrame:
    """Reshuffle deterministically for each epoch, assigning every person a position and a batch."""
    ids_df = read_table(spark, data_dir, "census").select("person_id")
    batches_df = shuffle_batches(ids_df, "person_id", epochs, batch_size)
    return batches_df.select(
        "epoch_no", "person_id", "position", "batch_no", "n_batches"
    )


def _encode_long(census_df: DataFrame, writer: Delivery, bins: int | None) -> DataFrame:
    encoder = FieldEncoder.fit(census_df, FIELDS, NON_FEATURE_COLUMNS, bins)
    writer.table("features", encoder.features)
    return encoder.to_long(spread(census_df), ["person_id"])


def census_encode_fields(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each person's active scaled or one-hot features in long format, and write the feature-to-field mapping."""
    with deliver(spark, "census_encode_fields", output_dir) as writer:
        return _encode_long(read_census(spark, data_dir), writer, bins=None)


def census_encode_binned(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, bins: int = 10
) -> DataFrame:
    """Return each person's active one-hot features, with numeric fields discretized into equal-width bins."""
    with deliver(spark, "census_encode_binned", output_dir) as writer:
        return _encode_long(read_census(spark, data_dir), writer, bins).drop("value")


def census_encode_continuous_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each person as one feature per field, with numeric fields before categorical fields."""
    census_df = read_census(spark, data_dir)
    encoder = FieldEncoder.fit(census_df, NUMERIC_FIRST_FIELDS, NON_FEATURE_COLUMNS)
    encoded_df = encoder.to_rows(census_df, ["person_id"]).drop("n_unseen")
    return encoded_df.withColumn("n_features", lit(encoder.n_features).cast("bigint"))


def census_encode_new_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    text_dir: str | None = None,
    encoder_dir: str | None = None,
) -> DataFrame:
    """Encode new input lines with the encoder fitted on the census table, and save that encoder."""
    with deliver(spark, "census_encode_new_rows", output_dir) as writer:
        valid_df = writer.quarantine(read_census_csv(spark, data_dir, text_dir))
        if encoder_dir:
            encoder = FieldEncoder.from_stored(
                load_published_model(
                    spark, encoder_dir, ("encoder", "weights", "deepfm")
                )
            )
        else:
            encoder = FieldEncoder.fit(
                read_census(spark, data_dir), NUMERIC_FIRST_FIELDS, NON_FEATURE_COLUMNS
            )
        writer.model("encoder", encoder.stored())
        return encoder.to_rows(valid_df, ["line_id"])
