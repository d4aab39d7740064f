"""Tests for jobs that load artifacts saved by an earlier run: models, encoders, dictionaries and files."""

import shutil
from pathlib import Path

import numpy as np
import pytest

from factorloom.jobs import census, income, loans
from factorloom.jobs.csv_files import csv_ingest
from tests.compare import (
    JobOutput,
    assert_same_rows,
    collect_by_key,
    close,
    connect,
    pairwise_auc,
    query_records,
)


def _make_single_table_dir(table_name: str, data_dir: str, parent_dir: Path) -> str:
    """Create a data directory containing only the given table and return its path."""
    (parent_dir / "tables").mkdir()
    shutil.copy(f"{data_dir}/{table_name}.parquet", parent_dir / "tables")
    return str(parent_dir / "tables")


def test_new_census_rows_are_scored_without_training_table(spark, small_dir, tmp_path):
    expected = income.census_train_then_score(spark, small_dir, str(tmp_path)).toArrow()
    for _, rows in expected.to_pandas().dropna().groupby("model_name"):
        assert pairwise_auc(rows.label, rows.probability) >= 0.75
    lines_only_dir = _make_single_table_dir("file_lines", small_dir, tmp_path)
    model_dir = str(tmp_path / "training")
    assert_same_rows(
        income.census_score_new_people(spark, lines_only_dir, model_dir).toArrow(),
        expected,
    )
    encoded_df = census.census_encode_new_rows(
        spark, lines_only_dir, encoder_dir=model_dir
    )
    assert sorted(2 * [row.n_unseen for row in encoded_df.collect()]) == sorted(
        expected["n_unseen"].to_pylist()
    )


def test_saved_afm_reproduces_scores_and_cannot_be_loaded_as_deepfm(
    spark, tiny_dir, tmp_path
):
    expected = income.census_afm_train(
        spark, tiny_dir, str(tmp_path), epochs=1, factors=4
    ).toPandas()
    rescored = collect_by_key(
        income.afm_score(spark, tiny_dir, str(tmp_path)), "person_id"
    )
    assert close(
        [rescored[person_id]["probability"] for person_id in expected.person_id],
        expected.probability,
    )
    with pytest.raises(ValueError, match="no model of kind deepfm"):
        income.deepfm_score(spark, tiny_dir, str(tmp_path))


def test_delivery_scoring_extends_dictionary_in_order_and_is_idempotent(
    spark, small_dir, tmp_path
):
    scored_df = loans.loans_delivery_scoring(
        spark, small_dir, str(tmp_path), first_deliveries=9
    )
    codes, expected = {}, {}
    for loan in query_records(small_dir, "FROM loans ORDER BY delivery_no, loan_id"):
        values = (
            loan["education"],
            float(np.nan_to_num(loan["credit_history"] or 0)),
            loan["employer"],
        )
        loan_codes = [
            codes.setdefault(entry, len(codes) + 2) for entry in enumerate(values)
        ]
        expected |= {loan["loan_id"]: loan_codes} if loan["delivery_no"] > 9 else {}
    assert {row.loan_id: list(row[3:6]) for row in scored_df.collect()} == expected
    labelled = scored_df.toPandas().dropna()
    assert pairwise_auc(labelled.label, labelled.probability) >= 0.62

    rescored_df = loans.loans_score_delivery(spark, small_dir, str(tmp_path), 10)
    assert_same_rows(
        rescored_df.toArrow(), scored_df.where("delivery_no = 10").toArrow()
    )
    output = JobOutput(spark, tmp_path)
    delivery_output = JobOutput(spark, output.folder / "deliveries" / "10")
    assert len(output.table("dictionary")) == len(codes)
    assert (
        len(delivery_output.lines("lines"))
        == len(delivery_output.lines("predictions"))
        == rescored_df.count()
    )


def test_merging_already_processed_delivery_leaves_codes_unchanged(
    spark, odd_dir, tmp_path
):
    before = loans.loans_dictionary_extend(spark, odd_dir, str(tmp_path)).toArrow()
    after = loans.loans_merge_delivery(spark, odd_dir, str(tmp_path), 8).toArrow()
    assert_same_rows(after.rename_columns(before.column_names), before)


def test_csv_ingest_infers_column_types_from_all_rows(spark, tmp_path):
    header = "whole,too.big,ratio,padded,note,void\r\n"
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_bytes(
        f'{header}-3,1,1.5e1,7,"a ""b"",\nc\\",\r\n+4,2,NaN,8,"",NaN\r\n'.encode()
    )
    (tmp_path / "in" / "b.csv").write_bytes(
        f'{header},{2**63},-Infinity, 9,é🙂,""\r\n'.encode()
    )
    report = (
        csv_ingest(spark, str(tmp_path / "in"), str(tmp_path / "out"))
        .orderBy("position")
        .collect()
    )
    assert [tuple(row) for row in report] == [
        ("whole", 0, "integer", 3, 1, None, 7),
        ("too.big", 1, "number", 3, 0, None, 2.0**63),
        ("ratio", 2, "number", 3, 1, None, 15),
        ("padded", 3, "text", 3, 0, 4, None),
        ("note", 4, "text", 3, 1, 11, None),
        ("void", 5, None, 3, 3, None, None),
    ]
    notes = {
        row["note"] for row in JobOutput(spark, tmp_path / "out").table("table.parquet")
    }
    assert notes == {'a "b",\nc\\', None, "é🙂"}
