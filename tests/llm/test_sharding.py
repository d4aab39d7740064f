import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq

from factorloom.llm.jobs import document_shards
from factorloom.llm.sharding import assign_shards, jump_hash
from tests.llm.corpus import (
    make_document_rows,
    documents,
    sort_rows,
    make_edge_case_rows,
    collect_sorted_rows,
    read_table_rows,
    with_clashing_columns,
)

KEYS = np.random.default_rng(0).integers(0, 2**64, 50_000, np.uint64)


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(sharded_df):
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_sorted_rows(sharded_df, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_vectorized_jump_hash_matches_scalar_reference():
    for num_shards in (1, 2, 24, 100_000):
        assert jump_hash(KEYS[:500], num_shards).tolist() == [
            reference_jump_hash(int(key), num_shards) for key in KEYS[:500]
        ]


def test_adding_shards_rebalances_keys_only_to_new_shards():
    before = jump_hash(KEYS, 24)
    after = jump_hash(KEYS, 30)
    assert (after[before != after] >= 24).all() and abs(
        (before != after).mean() - 6 / 30
    ) < 0.01
    assert np.allclose(np.bincount(after), len(KEYS) / 30, rtol=0.1)


def test_slots_are_independent_of_partitioning_with_hot_key(spark):
    rows = make_document_rows(map(str, range(600))) + [(5, "same", "en", "a", 4)] * 300
    first_df, second_df = (
        assign_shards(documents(spark, rows, partitions), 4) for partitions in (2, 7)
    )
    assert collect_sorted_rows(first_df) == collect_sorted_rows(second_df)
    assert_contiguous_slots(first_df)


def test_handles_edge_cases_and_column_name_collisions(spark):
    sharded_df = assign_shards(
        with_clashing_columns(documents(spark, make_edge_case_rows())), 3
    )
    assert collect_sorted_rows(sharded_df, "doc_id", "text", "draw") == sort_rows(
        (*row[:2], "mine") for row in make_edge_case_rows()
    )
    assert set(
        Counter(
            doc_id
            for doc_id, _ in set(collect_sorted_rows(sharded_df, "doc_id", "shard"))
        ).values()
    ) == {1}
    assert_contiguous_slots(sharded_df)
    assert assign_shards(documents(spark, []), 3).count() == 0


def test_job_report_matches_written_shards(spark, small_dir, tmp_path):
    report_df = document_shards(spark, small_dir, shards_dir=str(tmp_path / "shards"))
    source_rows = [
        (doc_id, text.encode())
        for doc_id, text, *_ in read_table_rows(small_dir, "documents")
    ]
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "key") for doc_id, text in source_rows
    ]
    assert (
        collect_sorted_rows(report_df, "doc_id", "size", "text_crc32", "law")
        == expected
    )
    assignments = collect_sorted_rows(
        report_df, "shard", "slot", "doc_id", "grown_shard"
    )
    assert all(new_shard in (shard, 24) for shard, _, _, new_shard in assignments)
    files = [
        path
        for shard in range(24)
        for path in sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
    ]
    assert [
        doc_id for path in files for doc_id in pq.read_table(path)["doc_id"].to_pylist()
    ] == [row[2] for row in assignments]
