import math
from collections import Counter

import numpy as np
import pytest

from factorloom.jobs import census, fuel, heart, loans
from factorloom.jobs.heart_sql import HEART_CSV_INGEST
from factorloom.operators.fields import FieldEncoder, FieldSpec
from factorloom.operators.scaling import Standardizer
from factorloom.sources.model_store import load_model
from factorloom.sources.tables import read_table
from tests.compare import (
    JobOutput,
    assert_same_rows,
    collect_by_key,
    close,
    query_records,
)


def test_encoder_rejects_undeclared_column(spark):
    df = spark.range(3).selectExpr("id", "id AS age", "'x' AS surprise")
    with pytest.raises(ValueError, match="surprise"):
        FieldEncoder.fit(df, FieldSpec(["age"], ["age"]), others=["id"])


def test_encoder_joins_large_vocabulary_and_preserves_bin_order(spark):
    df = spark.range(1200).selectExpr(
        "id", "id AS size", "format_string('%04d', id) AS name"
    )
    encoder = FieldEncoder.fit(
        df, FieldSpec(["size", "name"], ["size"]), others=["id"], bins=12
    )
    rows = collect_by_key(encoder.to_rows(df, ["id"]), "id")
    assert all(
        row["feature_nos"] == [key // 100, 12 + key] for key, row in rows.items()
    )


def test_restored_encoder_matches_fitted_encoder(spark, odd_dir, tmp_path):
    census.census_encode_new_rows(spark, odd_dir, str(tmp_path))
    encoder = FieldEncoder.from_stored(
        load_model(spark, str(JobOutput(spark, tmp_path).folder / "encoder"))
    )
    actual_df = encoder.to_rows(
        read_table(spark, odd_dir, "census"), ["person_id"]
    ).drop("n_unseen")
    expected_df = census.census_encode_continuous_first(spark, odd_dir).drop(
        "n_features"
    )
    assert_same_rows(actual_df.toArrow(), expected_df.toArrow())


def test_ffm_export_assigns_codes_in_first_seen_order(spark, odd_dir, tmp_path):
    exported = collect_by_key(
        loans.loans_ffm_export(spark, odd_dir, str(tmp_path)), "loan_id"
    )
    valid_loans = query_records(
        odd_dir, "FROM loans WHERE loan_status IN ('Y', 'N') ORDER BY loan_id"
    )
    assert len(exported) == len(valid_loans)
    codes, lines = {}, {"train": [], "test": []}
    for loan in sorted(
        valid_loans, key=lambda loan: exported[loan["loan_id"]]["split"] == "test"
    ):
        row = exported[loan["loan_id"]]
        income = loan["applicant_income"]
        credit = loan["credit_history"]
        education = codes.setdefault((1, loan["education"]), len(codes) + 2)
        history = codes.setdefault(
            (2, 0 if credit is None or math.isnan(credit) else credit), len(codes) + 2
        )
        label, *numeric, first, second = row["line"].split(" ")
        assert (row["education_code"], row["credit_code"]) == (education, history)
        assert (label, first, second) == (
            str(int(loan["loan_status"] == "Y")),
            f"1:{education}:1",
            f"2:{history}:1",
        )
        has_valid_income = income is not None and math.isfinite(income)
        assert [float(token.removeprefix("0:0:")) for token in numeric] == [
            income
        ] * has_valid_income
        lines[row["split"]].append(row["line"])
    output = JobOutput(spark, tmp_path)
    assert {split: output.lines(split) for split in lines} == lines
    assert len(lines["test"]) == -(-3 * len(valid_loans) // 10) and len(
        output.table("dictionary")
    ) == len(codes)


def test_merge_new_categories_is_idempotent(spark, odd_dir, tmp_path):
    before = sorted(
        map(
            tuple,
            loans.loans_dictionary_extend(spark, odd_dir, str(tmp_path)).collect(),
        )
    )
    dictionary_path = str(JobOutput(spark, tmp_path).folder / "dictionary")
    merged_df = loans.merge_new_categories(
        read_table(spark, odd_dir, "loans"), dictionary_path
    )
    assert sorted(map(tuple, merged_df.collect())) == before


def test_hash_buckets_are_deterministic_and_evenly_distributed(spark, small_dir):
    rows = loans.loans_hashed_features(spark, small_dir).collect()
    for input_cols, bucket_col in (
        (["employer"], "employer_bucket"),
        (["education", "employer"], "cross_bucket"),
    ):
        pairs = {
            (tuple(row[name] for name in input_cols), row[bucket_col]) for row in rows
        }
        assert len(dict(pairs)) == len(pairs)
        assert all(
            bucket in range(1000) if all(values) else bucket is None
            for values, bucket in pairs
        )
        assert (
            max(Counter(bucket for _, bucket in pairs if bucket is not None).values())
            <= 12 + len(pairs) / 400
        )


def test_fuel_standardize_uses_training_set_statistics(spark, odd_dir, tmp_path):
    cars = fuel.fuel_standardize(spark, odd_dir, str(tmp_path)).toPandas()
    raw = np.stack(cars.raw)
    is_train = (cars.split == "train").to_numpy()
    mean = raw[is_train].mean(axis=0)
    std = raw[is_train].std(axis=0, ddof=1)
    assert is_train.sum() == round(len(cars) * 4 / 5) and (std == 0).any()
    assert close(
        np.stack(cars.standardized), (raw - mean) / np.where(std > 0, std, np.inf)
    )
    saved_standardizer = Standardizer(
        **JobOutput(spark, tmp_path).report("standardizer")
    )
    assert close(
        list(saved_standardizer.moments.values()), np.column_stack([mean, std])
    )


def test_heart_features_are_ordered_by_name(spark, odd_dir):
    rows = collect_by_key(heart.heart_feature_columns(spark, odd_dir), "line_id")
    patients = query_records(odd_dir, HEART_CSV_INGEST)
    saved_weights = query_records(
        odd_dir, "FROM saved_weights WHERE model_name = 'heart'"
    )
    embeddings = {row["row_name"]: row["vals"] for row in saved_weights}
    assert len(rows) == len(patients)
    cross_buckets = {}
    for patient in patients:
        row, thal = rows[patient["line_id"]], patient["thal"]
        bucket = sum(boundary <= patient["age"] for boundary in heart.AGE_BOUNDARIES)
        assert row["age_bucket"] == bucket
        assert row["features"] == [
            patient["age"],
            *np.eye(11)[bucket],
            *(patient[name] for name in ("ca", "chol", "oldpeak", "slope")),
            *embeddings.get(thal, [0] * 8),
            *(thal == category for category in heart.THAL_VALUES),
            patient["thalach"],
            patient["trestbps"],
        ]
        cross_key = bucket, thal if thal in embeddings else None
        assert (
            cross_buckets.setdefault(cross_key, row["cross_bucket"])
            == row["cross_bucket"]
        )
