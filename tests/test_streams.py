"""Test that streaming jobs match their batch equivalents after restarts and micro-batch replays."""

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from factorloom.jobs import agents, streams, streams_sql
from factorloom.operators.interactions import count_pairs
from factorloom.sources.tables import create_small_table
from factorloom.streaming.arrivals import BATCH_BYTES_SETTING, read_parquet_stream
from factorloom.streaming.keyed_table import MAX_PARTS, KeyedTable
from factorloom.streaming.state import upsert_aggregate
from tests.compare import assert_same_rows, collect_by_key, connect, query_records


def _run_with_restart(spark, job, data_dir: str, table: str, work_dir: Path, **options):
    """Return the job's results after processing the first half of the input and after processing all of it.

    The first batch's checkpoint commit is deleted between the two runs to simulate a crash.
    """
    rows = pq.read_table(f"{data_dir}/{table}.parquet")
    input_dir = work_dir / "arrivals"
    output_dir = work_dir / "output"
    input_dir.mkdir()
    pq.write_table(rows[: len(rows) // 2], input_dir / "first.parquet")
    partial_rows = job(
        spark, data_dir, str(output_dir), str(input_dir), **options
    ).collect()
    for commit in (output_dir / "progress" / "commits").iterdir():
        commit.unlink()
    pq.write_table(rows[len(rows) // 2 :], input_dir / "second.parquet")
    return partial_rows, job(
        spark, data_dir, str(output_dir), str(input_dir), **options
    )


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (streams.stream_metrics, "prediction_log", streams_sql.STREAM_METRICS),
        (
            streams.stream_episode_returns,
            "agent_steps",
            streams_sql.STREAM_EPISODE_RETURNS,
        ),
        (
            streams.stream_interaction_counts,
            "ratings",
            streams_sql.STREAM_INTERACTION_COUNTS,
        ),
        (
            streams.stream_tree_decisions,
            "satisfaction",
            streams_sql.STREAM_TREE_DECISIONS,
        ),
    ],
    ids=["metrics", "episodes", "interactions", "decisions"],
)
def test_restart_does_not_drop_or_duplicate_rows(
    spark, odd_dir, tmp_path, job, table, statement
):
    partial_rows, final_df = _run_with_restart(spark, job, odd_dir, table, tmp_path)
    assert partial_rows
    assert_same_rows(
        final_df.toArrow(), connect(odd_dir).sql(statement).to_arrow_table()
    )


def test_late_steps_do_not_evict_newer_steps_from_replay_buffer(
    spark, odd_dir, tmp_path
):
    partial_rows, final_df = _run_with_restart(
        spark,
        streams.stream_replay_buffer,
        odd_dir,
        "agent_steps",
        tmp_path,
        capacity=20,
    )
    assert Counter(row.run_id for row in partial_rows) == {1: 20, 2: 20}
    assert_same_rows(
        final_df.toArrow(), agents.replay_buffer(spark, odd_dir, capacity=20).toArrow()
    )


def test_dictionary_codes_are_stable_and_assigned_in_arrival_order(
    spark, odd_dir, tmp_path
):
    _, final_df = _run_with_restart(
        spark, streams.stream_dictionary, odd_dir, "loans", tmp_path
    )
    loans = query_records(odd_dir, "FROM loans")
    loan_ids_by_entry = {}
    for batch in (loans[: len(loans) // 2], loans[len(loans) // 2 :]):
        for loan in sorted(batch, key=lambda loan: loan["loan_id"]):
            for entry in ((1, loan["education"]), (2, loan["employer"])):
                loan_ids_by_entry.setdefault(entry, []).append(loan["loan_id"])
    entries = collect_by_key(final_df, "field_no", "token")
    actual = {
        entry: (row["code"], row["lowest_loan_id"], row["n_loans"])
        for entry, row in entries.items()
    }
    assert actual == {
        entry: (code, min(ids), len(ids))
        for code, (entry, ids) in enumerate(loan_ids_by_entry.items(), 2)
    }


def test_backfill_runs_in_multiple_batches_and_is_idempotent(spark, odd_dir, tmp_path):
    first, second = (
        streams.stream_interaction_counts(spark, odd_dir, str(tmp_path)).toArrow()
        for _ in range(2)
    )
    assert len(list((tmp_path / "table").iterdir())) == 3
    assert_same_rows(first, second)


def test_multi_file_table_is_backfilled_in_place(spark, odd_dir, tmp_path):
    spark.read.parquet(f"{odd_dir}/ratings.parquet").repartition(5).write.parquet(
        str(tmp_path / "ratings.parquet")
    )
    counts_df = streams.stream_interaction_counts(
        spark, str(tmp_path), str(tmp_path / "output")
    )
    assert not (tmp_path / "output" / "backfill").exists()
    assert_same_rows(
        counts_df.toArrow(),
        connect(odd_dir).sql(streams_sql.STREAM_INTERACTION_COUNTS).to_arrow_table(),
    )


def test_partitioned_table_streams_in_place_in_bounded_batches(
    spark, odd_dir, tmp_path
):
    ratings_df = spark.read.parquet(f"{odd_dir}/ratings.parquet").selectExpr(
        "*", "pmod(rating_id, 5) AS day"
    )
    ratings_df.coalesce(1).write.partitionBy("day").parquet(
        str(tmp_path / "ratings.parquet")
    )
    spark.conf.set(BATCH_BYTES_SETTING, "1")
    try:
        counts_df = streams.stream_interaction_counts(
            spark, str(tmp_path), str(tmp_path / "output")
        )
    finally:
        spark.conf.unset(BATCH_BYTES_SETTING)
    assert (
        not (tmp_path / "output" / "backfill").exists()
        and len(list(tmp_path.glob("output/table/batch-*"))) == 5
    )
    assert "RocksDB" in (tmp_path / "output" / "progress" / "offsets" / "0").read_text()
    assert_same_rows(
        counts_df.toArrow(),
        connect(odd_dir).sql(streams_sql.STREAM_INTERACTION_COUNTS).to_arrow_table(),
    )


def test_single_key_batch_reads_and_writes_only_its_bucket(spark, tmp_path):
    df = spark.range(500).selectExpr("id AS key", "0 AS value")
    table = KeyedTable(spark, str(tmp_path), df.schema, ["key"])
    update_df = df.filter("key = 7").replace(0, 1, "value")
    table.upsert(df, 0)
    table.upsert(update_df, 1)
    [bucket_dir] = tmp_path.glob("batch-*1/v*/changed/key_bucket=*")
    assert {
        Path(file).parent.name for file in table.read(near=update_df).inputFiles()
    } == {bucket_dir.name}
    assert dict(table.read().collect()) == dict.fromkeys(range(500), 0) | {7: 1}


def test_keyed_table_compacts_and_deletes_only_parts_from_current_run(spark, tmp_path):
    def make_updates(batch_id):
        rows = [(batch_id % 4, batch_id, 0), (100 + batch_id, 0, 0)]
        return create_small_table(spark, rows, "key int, value int, owner int")

    prior_table, table = (
        KeyedTable(spark, str(tmp_path), make_updates(0).schema, ["key"], ["owner"])
        for _ in range(2)
    )
    prior_table.upsert(make_updates(0), 0)
    for batch_id in [*range(1, MAX_PARTS + 1), MAX_PARTS, MAX_PARTS + 1]:
        table.upsert(make_updates(batch_id), batch_id)
    assert dict(table.read().drop("owner").collect()) == {
        0: 8,
        1: 9,
        2: 10,
        3: 11,
        **dict.fromkeys(range(100, 112), 0),
    }
    assert sorted(int(part.parent.name[-2:]) for part in tmp_path.glob("*/v*")) == [
        0,
        10,
        11,
    ]


def _write_ratings_batch(input_dir: Path, ids: range) -> dict:
    """Write a ratings file and return (weight, first ID, last ID) per user-book pair for IDs in [0, ids.stop)."""
    input_dir.mkdir(exist_ok=True)
    columns = {
        "rating_id": ids,
        "user_id": [i % 7 for i in ids],
        "book_id": [i % 11 + i // 205 for i in ids],
    }
    pq.write_table(pa.table(columns), input_dir / f"from-{ids.start}.parquet")
    ids_by_pair = {}
    for i in range(ids.stop):
        ids_by_pair.setdefault((i % 7, i % 11 + i // 205), []).append(i)
    return {
        pair: (len(rating_ids), rating_ids[0], rating_ids[-1])
        for pair, rating_ids in ids_by_pair.items()
    }


def _read_stored_counts(spark, work_dir: Path) -> list:
    counts_df = streams.stream_interaction_counts(
        spark, "", str(work_dir / "output"), str(work_dir / "arrivals")
    )
    return sorted((row[:2], row[2:]) for row in counts_df.collect())


def test_large_and_small_batches_increment_stored_counts_without_state_store(
    spark, tmp_path
):
    for ids in (range(100), range(100, 200), range(200, 210), range(210, 400)):
        expected = _write_ratings_batch(tmp_path / "arrivals", ids)
        assert _read_stored_counts(spark, tmp_path) == sorted(expected.items())
        if len(ids) == 10:
            # Delete the small batch's checkpoint commit so the next run replays it.
            for commit in tmp_path.glob("output/progress/commits/*2*"):
                commit.unlink()
    assert not (tmp_path / "output" / "progress" / "state").exists()
    small_batch_attempts = tmp_path.glob("output/table/batch-*2/v*/changed")
    assert [pq.read_table(attempt).num_rows for attempt in small_batch_attempts] == [
        10,
        10,
    ]


def test_counts_resume_from_checkpoint_with_state_store(spark, tmp_path):
    input_dir = tmp_path / "arrivals"
    key_columns = ["user_id", "book_id"]
    _write_ratings_batch(input_dir, range(100))
    stream_df = read_parquet_stream(
        spark, str(input_dir), spark.read.parquet(str(input_dir)).schema
    )
    upsert_aggregate(
        count_pairs(stream_df, key_columns, "rating_id"),
        key_columns,
        str(tmp_path / "output"),
    )
    expected = _write_ratings_batch(input_dir, range(100, 300))
    assert _read_stored_counts(spark, tmp_path) == sorted(expected.items())
