from pathlib import Path

import pyarrow.parquet as pq
import pytest

from factorloom.cli import discover_jobs, main


def test_options_are_passed_to_job(spark, tiny_dir, tmp_path):
    options = [
        "--item-ids",
        "3",
        "4",
        "--k",
        "2",
        "--result-dir",
        str(tmp_path / "result"),
    ]
    main(["similar_items_lookup", tiny_dir, *options])
    assert sorted(pq.read_table(tmp_path / "result")["query_id"].to_pylist()) == [
        3,
        3,
        4,
        4,
    ]


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in discover_jobs())


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parent.parent / "JOBS.md").read_text()
    assert [name for name in discover_jobs() if f"**{name}**" not in jobs_doc] == []
