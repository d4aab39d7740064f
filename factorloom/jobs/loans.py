"""Jobs that encode loan applications for field-aware models and predict loan approval."""

from __future__ import annotations

from dataclasses import asdict
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asinh, col, zeroifnull

from factorloom.functions.numeric import finite_or_null
from factorloom.models.descent import Schedule
from factorloom.models.field_aware import DEFAULT_SCHEDULE, FieldAwareModel
from factorloom.operators.cleaning import map_labels, with_label
from factorloom.operators.columns import hash_bucket
from factorloom.operators.dictionaries import FieldCoder
from factorloom.operators.metrics import split_report
from factorloom.operators.scaling import Standardizer
from factorloom.operators.splits import TEST, TRAIN, filter_splits, split_random
from factorloom.plans.lineage import pin
from factorloom.plans.sizing import collect_bounded
from factorloom.sources.field_aware import format_field_aware, parse_field_aware
from factorloom.sources.folders import require_latest_version
from factorloom.sources.lines import read_text_folder, write_lines
from factorloom.sources.model_store import StoredModel, load_published_model
from factorloom.sources.outputs import Delivery, deliver, get_output_folder
from factorloom.sources.tables import read_table, create_small_table

__all__ = [
    "loans_delivery_scoring",
    "loans_dictionary_extend",
    "loans_ffm_export",
    "loans_ffm_predict",
    "loans_first_fit",
    "loans_hashed_features",
    "loans_merge_delivery",
    "loans_score_delivery",
]

STATUS_LABELS = {"Y": 1, "N": 0}
INCOME = "applicant_income"
MODEL_FIELDS = FieldCoder(numeric=[INCOME], categorical=["education", "credit_history"])
BACKGROUND_FIELDS = FieldCoder(numeric=[INCOME], categorical=["education", "employer"])
ALL_FIELDS = FieldCoder(
    numeric=[INCOME], categorical=["education", "credit_history", "employer"]
)
TEST_FRACTION = 0.3
INITIAL_DELIVERIES = 6
MAX_DELIVERIES = 1000
_ARRIVAL_ORDER = ("delivery_no", "loan_id")
_SCORES_SCHEMA = (
    "loan_id bigint, delivery_no int, label int, education_code bigint, credit_code bigint, employer_code bigint, "
    "probability double"
)


def _fill_credit_history(loans: DataFrame) -> DataFrame:
    # Adding zero normalizes -0.0 to 0.0 so both map to the same category.
    return loans.fillna(0.0, "credit_history").withColumn(
        "credit_history", col("credit_history") + 0.0
    )


def _with_log_income(loans: DataFrame) -> DataFrame:
    return loans.withColumn(INCOME, asinh(finite_or_null(col(INCOME)) / 1000))


def _split_loans(spark: SparkSession, data_dir: str, writer: Delivery) -> DataFrame:
    labelled = writer.quarantine(
        with_label(read_table(spark, data_dir, "loans"), "loan_status", STATUS_LABELS)
    )
    return split_random(_fill_credit_history(labelled), "loan_id", TEST_FRACTION)


def _export_splits(loans: DataFrame, writer: Delivery) -> DataFrame:
    """Write the train and test files and their category dictionary, assigning codes to training categories first."""
    dictionary = MODEL_FIELDS.fit(
        loans.withColumn("is_test", col("split") == TEST), ["is_test", "loan_id"]
    )
    writer.table("dictionary", dictionary)
    line = format_field_aware(
        col("label"), col("tokens"), len(MODEL_FIELDS.numeric)
    ).alias("line")
    with_codes = MODEL_FIELDS.transform(loans, dictionary).withColumnRenamed(
        "credit_history_code", "credit_code"
    )
    encoded = pin(
        with_codes.select(
            "loan_id", "label", "split", "education_code", "credit_code", line, "tokens"
        )
    )
    for split in (TRAIN, TEST):
        writer.write(
            split,
            partial(write_lines, filter_splits(encoded, split), "line", "loan_id"),
        )
    return encoded


def loans_ffm_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean, split and encode the loans as field-aware train and test files that share one dictionary."""
    with deliver(spark, "loans_ffm_export", output_dir) as writer:
        return _export_splits(_split_loans(spark, data_dir, writer), writer).drop(
            "tokens"
        )


def loans_ffm_predict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    epochs: int = DEFAULT_SCHEDULE.epochs,
    batch_size: int = DEFAULT_SCHEDULE.batch_size,
    rate: float = DEFAULT_SCHEDULE.rate,
    tolerance: float = DEFAULT_SCHEDULE.tolerance,
) -> DataFrame:
    """Export the loans, train a field-aware factorization machine (FFM) on the files, and predict approval probability.

    Incomes span many orders of magnitude, so they are log-scaled (asinh) and standardized before export.
    """
    with deliver(spark, "loans_ffm_predict", output_dir) as writer:
        loans = _with_log_income(_split_loans(spark, data_dir, writer))
        scaler = Standardizer.fit(filter_splits(loans, TRAIN), [INCOME])
        encoded = _export_splits(
            loans.withColumn(INCOME, scaler.scaled(INCOME)), writer
        )
        writer.wait()

        train_df = parse_field_aware(read_text_folder(spark, writer.path(TRAIN))).kept
        model = FieldAwareModel.fit(
            pin(train_df),
            "line_id",
            Schedule(epochs, batch_size, rate, tolerance=tolerance),
        )
        writer.model(
            "model", model.stored().along_with(StoredModel(asdict(scaler), {}))
        )
        scored = pin(model.score(encoded, ["loan_id", "label", "split"]))
        writer.write(
            "predictions",
            partial(write_lines, filter_splits(scored, TEST), "probability", "loan_id"),
        )
        writer.report("evaluation", split_report(scored))
    return scored


def loans_hashed_features(
    spark: SparkSession, data_dir: str, buckets: int = 1000
) -> DataFrame:
    """Hash the employer and the education-employer feature cross into a fixed number of buckets, with no dictionary."""
    employer = col("employer")
    education = col("education")
    return read_table(spark, data_dir, "loans").select(
        "loan_id",
        employer,
        education,
        hash_bucket(buckets, employer).alias("employer_bucket"),
        hash_bucket(buckets, education, employer).alias("cross_bucket"),
    )


def merge_new_categories(
    loans: DataFrame, dictionary_dir: str, encoder: FieldCoder = BACKGROUND_FIELDS
) -> DataFrame:
    """Append unseen categories in `loans` to a stored dictionary and return it. Reruns are idempotent."""
    reader = loans.sparkSession.read.schema(
        "code bigint, field_no int, token string, delivery_no int, loan_id bigint"
    )
    encoder.additions(
        reader.parquet(dictionary_dir), loans, _ARRIVAL_ORDER
    ).write.parquet(dictionary_dir, "append")
    return reader.parquet(dictionary_dir)


def loans_dictionary_extend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_deliveries: int = INITIAL_DELIVERIES,
) -> DataFrame:
    """Save a category dictionary built from the initial deliveries, then append new categories from later ones."""
    loans = read_table(spark, data_dir, "loans")
    is_initial = col("delivery_no") <= first_deliveries
    with deliver(spark, "loans_dictionary_extend", output_dir) as writer:
        BACKGROUND_FIELDS.fit(loans.filter(is_initial), _ARRIVAL_ORDER).write.parquet(
            writer.path("dictionary")
        )
        dictionary = merge_new_categories(
            loans.filter(~is_initial), writer.path("dictionary")
        )
    return dictionary.withColumnsRenamed(
        {name: f"first_{name}" for name in _ARRIVAL_ORDER}
    )


def loans_merge_delivery(
    spark: SparkSession, data_dir: str, dictionary_dir: str, delivery_no: int
) -> DataFrame:
    """Merge one delivery's new categories into the dictionary in a `loans_dictionary_extend` output directory."""
    delivery = read_table(spark, data_dir, "loans").filter(
        col("delivery_no") == delivery_no
    )
    return merge_new_categories(
        delivery, f"{require_latest_version(spark, dictionary_dir)}/dictionary"
    )


def _prepare_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    loans = _with_log_income(_fill_credit_history(read_table(spark, data_dir, "loans")))
    return loans.withColumn("label", map_labels(col("loan_status"), STATUS_LABELS))


def loans_first_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_deliveries: int = INITIAL_DELIVERIES,
    epochs: int = DEFAULT_SCHEDULE.epochs,
    rate: float = DEFAULT_SCHEDULE.rate,
    tolerance: float = DEFAULT_SCHEDULE.tolerance,
) -> DataFrame:
    """Save the initial deliveries' dictionary and an FFM trained on their labelled loans; return the dictionary."""
    with deliver(spark, "loans_first_fit", output_dir) as writer:
        loans = _prepare_loans(spark, data_dir).filter(
            col("delivery_no") <= first_deliveries
        )
        dictionary = writer.stored_table(
            "dictionary", ALL_FIELDS.fit(loans, _ARRIVAL_ORDER)
        )
        labelled = loans.dropna(subset="label")
        scaler = Standardizer.fit(labelled, [INCOME])
        encoded = ALL_FIELDS.transform(
            labelled.withColumn(INCOME, scaler.scaled(INCOME)), dictionary
        )
        schedule = DEFAULT_SCHEDULE._replace(
            epochs=epochs, rate=rate, tolerance=tolerance
        )
        model = FieldAwareModel.fit(
            pin(encoded.select("loan_id", "label", "tokens")), "loan_id", schedule
        )
        writer.model(
            "model", model.stored().along_with(StoredModel(asdict(scaler), {}))
        )
        writer.report("training", model.parameters.history)
    return dictionary


def loans_score_delivery(
    spark: SparkSession, data_dir: str, model_dir: str, delivery_no: int
) -> DataFrame:
    """Encode and score one delivery using the dictionary and model saved by `loans_first_fit`.

    Unseen categories are appended to the dictionary. Encoded lines and scores are written to `deliveries/<number>`
    next to the model, and a rerun replaces them.
    """
    version_dir = require_latest_version(spark, model_dir)
    stored_model = load_published_model(spark, model_dir)
    loans = _prepare_loans(spark, data_dir).filter(col("delivery_no") == delivery_no)
    loans = loans.withColumn(
        INCOME, Standardizer(stored_model.settings["moments"]).scaled(INCOME)
    )
    dictionary = merge_new_categories(loans, f"{version_dir}/dictionary", ALL_FIELDS)
    encoded = ALL_FIELDS.transform(
        loans, pin(ALL_FIELDS.entries_for(dictionary, loans))
    )
    output_cols = [
        "loan_id",
        "delivery_no",
        "label",
        "education_code",
        "credit_code",
        "employer_code",
    ]
    encoded = pin(
        encoded.withColumnRenamed("credit_history_code", "credit_code").select(
            *output_cols, "tokens"
        )
    )
    # The FFM format cannot represent a missing label, so unlabelled loans are written as rejected (0).
    line = format_field_aware(
        zeroifnull("label"), col("tokens"), len(ALL_FIELDS.numeric)
    )
    with deliver(
        spark, "loans_score_delivery", f"{version_dir}/deliveries/{delivery_no}"
    ) as writer:
        writer.write("lines", partial(write_lines, encoded, line, "loan_id"))
        model = FieldAwareModel.from_stored(stored_model).restricted_to(encoded)
        scores = writer.stored_table("scores", model.score(encoded, output_cols))
        writer.write(
            "predictions", partial(write_lines, scores, "probability", "loan_id")
        )
    return scores


def loans_delivery_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_deliveries: int = INITIAL_DELIVERIES,
    epochs: int = DEFAULT_SCHEDULE.epochs,
) -> DataFrame:
    """Run `loans_first_fit`, then `loans_score_delivery` for each subsequent delivery in order."""
    model_dir = get_output_folder(spark, "loans_delivery_scoring", output_dir)
    loans_first_fit(spark, data_dir, model_dir, first_deliveries, epochs)
    pending = (
        read_table(spark, data_dir, "loans")
        .select("delivery_no")
        .filter(col("delivery_no") > first_deliveries)
    )
    delivery_nos = sorted(
        collect_bounded(pending.distinct(), MAX_DELIVERIES, "deliveries")[
            "delivery_no"
        ].to_pylist()
    )
    scores = [
        loans_score_delivery(spark, data_dir, model_dir, delivery_no)
        for delivery_no in delivery_nos
    ]
    return reduce(
        DataFrame.unionByName, scores, create_small_table(spark, [], _SCORES_SCHEMA)
    )
