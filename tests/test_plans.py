import math
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, lit, row_number, spark_partition_id

from factorloom.plans.batches import pack_rows, column_to_numpy, unpack_rows
from factorloom.plans.joins import join_lookup, join_null_safe, salted_join
from factorloom.plans.lineage import pin, get_checkpoint_dir
from factorloom.plans.ordering import (
    RANGE_COLUMN,
    number_rows,
    order_statistics,
    with_running_totals,
    trailing_mean,
)
from factorloom.plans.shards import FAN_IN, sharded
from factorloom.plans.sizing import collect_bounded, measure_size_bytes
from factorloom.sources.tables import create_small_table
from tests.compare import assert_same_rows


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where 50% of the rows share one key and 10% have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 5 > 0 THEN id % 101 END AS key"
    return spark.range(3000).selectExpr(
        "id", key_expr, "double(hash(id) % 10) AS amount"
    )


def test_rows_are_numbered_without_gaps(skewed):
    numbered_df, count = number_rows(skewed, ["key", "id"], "number", start=5)
    expected_df = skewed.withColumn(
        "number", row_number().over(Window.orderBy("key", "id")).cast("bigint") + 4
    )
    assert count == 3000
    assert_same_rows(numbered_df.toArrow(), expected_df.toArrow())


def test_running_totals_split_hot_key_and_match_window_sum(skewed):
    totals_df = with_running_totals(skewed, ["key"], [desc("id")], total=col("amount"))
    expected_df = skewed.withColumn(
        "total", F.sum("amount").over(Window.partitionBy("key").orderBy(desc("id")))
    )
    assert totals_df.filter("key = 7").select(RANGE_COLUMN).distinct().count() > 1
    assert_same_rows(totals_df.drop(RANGE_COLUMN).toArrow(), expected_df.toArrow())


def test_trailing_mean_spans_block_boundaries(skewed):
    window = Window.partitionBy("key").orderBy("id").rowsBetween(-3, 0)
    actual_df = trailing_mean(skewed, ["key"], ["id"], "amount", 3, "mean")
    assert_same_rows(
        actual_df.toArrow(),
        skewed.withColumn("mean", avg("amount").over(window)).toArrow(),
    )


def test_order_statistics_are_exact_for_clustered_extreme_and_repeated_values(spark):
    values = sorted(
        [
            -(2**63),
            2**63 - 1,
            *[5] * 40,
            *range(-3000, 3000, 3),
            *(2**40 + i for i in range(9000)),
        ]
    )
    ranks = [0, 1, 2, 1020, 2500, 7777, len(values)]
    df = create_small_table(spark, [(value,) for value in values], "x bigint")
    actual = order_statistics(df, col("x"), lit("all"), lambda sizes: {"all": ranks})
    assert actual == {
        "all": [(rank, values[rank - 1] if rank else None) for rank in ranks]
    }


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, no_broadcast, how):
    lookup_df = spark.range(60).selectExpr(
        "int(nullif(id, 0)) AS key", "id * 2 AS found"
    )
    assert_same_rows(
        *(
            join(skewed, lookup_df, ["key"], how).toArrow()
            for join in (salted_join, join_null_safe)
        )
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, no_broadcast):
    df = spark.range(3000).selectExpr("id", "7L AS key")
    lookup_df = spark.range(10).toDF("key")
    sizes = Counter(
        row[0]
        for row in join_lookup(df, lookup_df, ["key"])
        .select(spark_partition_id())
        .collect()
    )
    assert sum(sizes.values()) == 3000 and max(sizes.values()) < 2000


def test_byte_size_is_measured_and_collect_limit_is_enforced(spark):
    wide_df = spark.range(10).selectExpr(
        "repeat('x', 1000) AS text", "array_repeat(1D, 100) AS vector"
    )
    assert measure_size_bytes(wide_df) > 18_000
    with pytest.raises(ValueError, match="Too many ids"):
        collect_bounded(spark.range(11), 10, "ids")


def test_shard_tree_aggregation_is_correct_after_task_retry(spark, monkeypatch):
    monkeypatch.setattr("factorloom.plans.shards.MAX_TASKS", FAN_IN + 2)

    def compute_partial_sums(shard, rows):
        if TaskContext.get().attemptNumber() == 0 and shard == 3:
            raise RuntimeError("This failure is staged by the test.")
        ids = column_to_numpy(rows, "id")
        return {"total": ids.sum(), "seen": np.bincount(ids, minlength=1000)}

    with sharded(spark.range(1000), ["id"], count=50) as shards:
        sums = shards.add_up(compute_partial_sums)
    assert sums["total"] == math.comb(1000, 2) and (sums["seen"] == 1).all()


def test_packed_rows_round_trip_after_slicing():
    rows = np.arange(12, dtype=np.float32).reshape(4, 3)
    assert np.array_equal(
        unpack_rows(
            pa.table({"rows": pack_rows(rows)}).slice(1, 2), "rows", np.float32
        ),
        rows[1:3],
    )


def test_checkpoints_are_written_to_configured_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = pin(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - before and checkpointed_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
