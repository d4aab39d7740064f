"""Test that disk usage, memory and bytes collected to the driver stay bounded as epochs, tables and catalogs grow."""

import time
import tracemalloc
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from factorloom.jobs.loans import loans_first_fit, loans_score_delivery
from factorloom.models import recommender
from factorloom.models.boosting import Boosting, fit_boosted
from factorloom.models.recommender import Recommender, Hyperparameters
from factorloom.plans.shards import Shards
from tests.compare import close


def _make_user_item_pairs(spark):
    return spark.range(6000).selectExpr(
        "id % 500 AS user", "id % 397 AS item", "1 AS weight"
    )


def _list_shuffle_ids(spark) -> set[str]:
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    return {
        path.name.split("_")[1]
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_sharded_fit_disk_usage_is_bounded_across_epochs(spark, monkeypatch):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    original_meet = Shards.meet
    snapshots = []

    def spy_meet(shards, df, *args):
        # Files are deleted asynchronously. Keep the DataFrames referenced so garbage collection cannot trigger cleanup.
        time.sleep(0.3)
        snapshots.append(
            (_list_shuffle_ids(spark), set(checkpoint_dir.glob("*/rdd-*")), df)
        )
        return original_meet(shards, df, *args)

    monkeypatch.setattr(Shards, "meet", spy_meet)
    model = Recommender.fit(
        _make_user_item_pairs(spark),
        "user",
        "item",
        [Hyperparameters(4, 0.05)],
        epochs=7,
        rows_per_shard=3000,
    )
    assert len(_list_shuffle_ids(spark) - snapshots[0][0]) <= 2
    assert len(set(checkpoint_dir.glob("*/rdd-*")) - snapshots[0][1]) == 1
    assert model.parameters.table.count() == 897


def test_variants_over_task_memory_limit_train_in_batches_with_same_results(
    spark, monkeypatch
):
    fit_args = (
        _make_user_item_pairs(spark),
        "user",
        "item",
        [Hyperparameters(2, 0.05), Hyperparameters(8, 0.02), Hyperparameters(3, 0.03)],
        2,
    )
    baseline_model = Recommender.fit(*fit_args)
    monkeypatch.setattr(recommender, "_SHARD_TABLE_BYTES", 897 * 4 * 11)
    batches = list(Recommender.fit_in_turns(*fit_args))
    assert [variant_indices for variant_indices, _ in batches] == [[1], [0, 2]]

    def collect_parameters(model, variant_index):
        return [
            [*row.factors, row.bias]
            for row in sorted(
                model.variant(model.parameters.table, variant_index).collect()
            )
        ]

    for variant_indices, model in batches:
        for local_index, variant_index in enumerate(variant_indices):
            assert close(
                collect_parameters(model, local_index),
                collect_parameters(baseline_model, variant_index),
                1e-5,
            )


def _track_collected_bytes(spark, monkeypatch) -> list[int]:
    """Patch `toArrow` and return a list that records the size in bytes of each subsequently collected table."""
    dataframe_cls, sizes = type(spark.range(0)), []
    original_to_arrow = dataframe_cls.toArrow

    def spy_to_arrow(df):
        table = original_to_arrow(df)
        sizes.append(table.nbytes)
        return table

    monkeypatch.setattr(dataframe_cls, "toArrow", spy_to_arrow)
    return sizes


def test_boosting_collects_splits_but_not_histograms(spark, monkeypatch):
    features = {f"x{i}": F.hash("id", lit(i)) % 1000 for i in range(20)}
    train_df = (
        spark.range(600).withColumns(features).withColumn("label", expr("int(x3 > 0)"))
    )
    sizes = _track_collected_bytes(spark, monkeypatch)
    model = fit_boosted(
        train_df,
        "id",
        list(features),
        "label",
        lit(False),
        Boosting(max_rounds=2, max_depth=2),
    )
    assert model.forest.nodes.feature[0] == 3 and max(sizes) < 2000


def _measure_peak_bytes(func):
    tracemalloc.start()
    result = func()
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    return result, peak


def test_scoring_small_delivery_collects_only_required_model_rows(
    spark, tmp_path, monkeypatch
):
    # Synthetic loan data.
    loans_df = spark.range(2010).selectExpr(
        "id AS loan_id",
        "if(id < 2000, 1, 7) AS delivery_no",
        "'Degree' AS education",
        "double(id + 1) AS applicant_income",
        "1D AS credit_history",
        "string(id % 2005) AS employer",
        "if(id % 2 = 0, 'Y', 'N') AS loan_status",
    )
    loans_df.write.parquet(f"{tmp_path}/loans.parquet")
    loans_first_fit(spark, str(tmp_path), f"{tmp_path}/model", epochs=1)
    sizes = _track_collected_bytes(spark, monkeypatch)
    assert (
        loans_score_delivery(spark, str(tmp_path), f"{tmp_path}/model", 7)
        .dropna()
        .count()
        == 10
    )
    assert sum(sizes) < 2000
