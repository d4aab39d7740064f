import csv
import io
from collections import Counter

import numpy as np
import pytest

from factorloom.jobs import census, field_aware, fuel, heart
from factorloom.jobs.saved_models import load_models, save_models
from factorloom.sources.delimited import read_csv, read_plain_csv, write_csv
from factorloom.sources.folders import require_latest_version
from factorloom.sources.lines import read_text_folder
from factorloom.sources.model_store import load_model, to_tensors, to_weights
from factorloom.sources.outputs import deliver
from factorloom.sources.tables import create_small_table
from tests.compare import JobOutput, assert_same_rows, close, query_records
from tests.odd_tables import CSV_TEXTS


def test_line_order_is_preserved_across_file_splits(spark, tmp_path):
    lines_by_file = {
        name: [f"{name} line {i}" * (i % 3) for i in range(300)]
        for name in ("a.txt", "b.txt")
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        rows = sorted(read_text_folder(spark, str(tmp_path)).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [row.line_id for row in rows] == list(range(1, 601))
    assert [row[1:] for row in rows] == [
        (name, line) for name, lines in lines_by_file.items() for line in lines
    ]


@pytest.mark.parametrize(
    ("job", "kind"),
    [
        (census.census_csv_ingest, "census"),
        (fuel.fuel_text_ingest, "fuel"),
        (field_aware.ffm_text_read, "ffm_%"),
    ],
)
def test_every_line_is_returned_or_quarantined(spark, odd_dir, tmp_path, job, kind):
    returned_ids = {row.line_id for row in job(spark, odd_dir, str(tmp_path)).collect()}
    quarantined = JobOutput(spark, tmp_path).table("quarantine")
    lines = query_records(
        odd_dir, f"SELECT line_id FROM file_lines WHERE file_kind LIKE '{kind}'"
    )
    assert sorted([*returned_ids, *(row["line_id"] for row in quarantined)]) == sorted(
        row["line_id"] for row in lines
    )
    assert quarantined and all(
        row["reason"] and row["file_name"] for row in quarantined
    )


def test_heart_ingest_validates_and_applies_headers_per_file(spark, tmp_path):
    # The patient records are synthetic.
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    header = list(heart.COLUMNS)
    patient = ["61", "120", "250", "150", "1.5", "2", "0", "fixed", "1"]
    (input_dir / "plain.csv").write_text(
        f"{','.join(header)}\n{','.join(patient)}\n1,2\n"
    )
    (input_dir / "reversed.csv").write_text(
        f"{','.join(header[::-1])}\n{','.join(patient[::-1])}\n"
    )
    (input_dir / "renamed.csv").write_text(
        f"years,ca,{','.join(header[1:])}\n{','.join(patient)}\n"
    )
    rows = (
        heart.heart_csv_ingest(spark, "", str(tmp_path / "out"), str(input_dir))
        .drop("line_id", "file_name")
        .collect()
    )
    assert [tuple(row) for row in rows] == [
        (61, 120, 250, 150, 1.5, 2, 0, "fixed", 1)
    ] * 2
    out = JobOutput(spark, tmp_path / "out")
    expected_rejection = {
        "file_name": "renamed.csv",
        "undeclared": ["years"],
        "missing": ["age"],
        "repeated": ["ca"],
    }
    assert out.table("refused_files") == [expected_rejection]
    assert Counter(row["reason"] for row in out.table("quarantine")) == {
        "refused header": 2,
        "not 9 cells": 1,
    }


def test_files_with_same_basename_use_their_own_headers(spark, tmp_path):
    # The patient record is synthetic.
    header = list(heart.COLUMNS)
    patient = ["67", "160", "286", "108", "1.5", "2", "3", "normal", "1"]
    for subdir, step in (("day=1", 1), ("day=2/a b+%", -1)):
        (tmp_path / "files" / subdir).mkdir(parents=True)
        lines = (",".join(fields[::step]) for fields in (header, patient))
        (tmp_path / "files" / subdir / "heart.csv").write_text("\n".join(lines))
    rows = heart.heart_csv_ingest(
        spark, "", str(tmp_path / "out"), str(tmp_path / "files")
    ).collect()
    assert [(row.age, row.chol) for row in rows] == [(67, 286)] * 2
    names = {"day=1/heart.csv", "day=2/a b+%/heart.csv"}
    for path, expected in (
        ("files", names),
        ("files/day=*", names),
        ("files/day=1/heart.csv", {"heart.csv"}),
    ):
        assert {
            row.file_name
            for row in read_text_folder(spark, str(tmp_path / path)).collect()
        } == expected


def test_line_ids_are_unique_across_train_and_test_inputs(spark, tmp_path):
    (tmp_path / "train.txt").write_text("1 0:1:1\n0 0:2:1\nbroken\n")
    (tmp_path / "test.txt").write_text("1 0:3:1\n0 0:4:1\n")
    rows = field_aware.ffm_text_read(
        spark, "", None, str(tmp_path / "train.txt"), str(tmp_path / "test.txt")
    ).collect()
    assert sorted((row.line_id, row.feature_no) for row in rows) == [
        (1, 1),
        (2, 2),
        (4, 3),
        (5, 4),
    ]


def test_read_plain_csv_infers_schema_and_adds_row_numbers(spark, tmp_path):
    (tmp_path / "books.csv").write_text(
        'book_id,title,rating\n7,"a ""b"", c",4.5\n3,,\n'
    )
    rows = sorted(
        map(tuple, read_plain_csv(spark, str(tmp_path), "entry_id").collect())
    )
    assert rows == [(1, 7, 'a "b", c', 4.5), (2, 3, None, None)]


def test_csv_round_trips_edge_case_strings_in_any_column(spark, tmp_path):
    source_df = create_small_table(
        spark,
        [(text, i, text) for i, text in enumerate(CSV_TEXTS)],
        "a string, id int, z string",
    )
    write_csv(source_df, str(tmp_path / "csv"))
    assert_same_rows(
        read_csv(spark, str(tmp_path / "csv"), source_df.schema).toArrow(),
        source_df.toArrow(),
    )
    file_contents = (file.read_bytes().decode() for file in tmp_path.glob("csv/*.csv"))
    stdlib_rows = [
        row
        for text in file_contents
        for row in csv.DictReader(io.StringIO(text, newline=""))
    ]
    restored = {int(row["id"]): row["a"] for row in stdlib_rows}
    assert restored == {i: text or "" for i, text in enumerate(CSV_TEXTS)}


def test_rerun_replaces_output_only_on_success(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    for run in (1, 2):
        with deliver(spark, "job", str(tmp_path)) as out:
            out.report("run", run)
    with pytest.raises(ZeroDivisionError), deliver(spark, "job", str(tmp_path)) as out:
        out.report("run", 3)
        out.write("broken", lambda path: 1 / 0)
    assert JobOutput(spark, tmp_path).report("run") == 2
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_require_latest_version_raises_when_output_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        require_latest_version(spark, str(tmp_path))


def test_loaded_models_can_overwrite_their_source_path(spark, tmp_path):
    rows = [
        ("w", i, name, [0.1 + i, -1e-300], model)
        for i, name in enumerate(["", "a b"])
        for model in ("x/y", "..")
    ]
    schema = "tensor string, row_no int, row_name string, vals array<double>, model_name string"
    weights_df = create_small_table(spark, rows, schema)
    save_models(weights_df, str(tmp_path))
    save_models(load_models(spark, str(tmp_path)), str(tmp_path))
    assert_same_rows(load_models(spark, str(tmp_path)).toArrow(), weights_df.toArrow())
    shapes = [
        load_model(spark, str(model_dir)).settings["shapes"]
        for model_dir in tmp_path.iterdir()
    ]
    assert shapes == [{"w": [2, 2]}] * 2


def test_weights_round_trip_through_tensor_table(spark):
    weights = {"l1": np.arange(12.0).reshape(4, 3), "l1_b": np.ones((1, 3))}
    restored = to_weights(to_tensors(spark, weights).repartition(3))
    assert restored.keys() == weights.keys() and all(
        np.array_equal(restored[name], weights[name]) for name in weights
    )
