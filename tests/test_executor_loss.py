"""Test that results are unchanged after an executor's cached blocks and shuffle output are lost."""

from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql.functions import lit

from factorloom.models import boosting
from factorloom.models.boosting import Boosting, fit_boosted
from factorloom.plans.lineage import pin
from factorloom.plans.ordering import number_rows
from factorloom.plans.shards import Shards


def simulate_executor_loss(spark) -> None:
    """Simulate executor failure by dropping the local executor's cached blocks and shuffle output."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().removeRdd(rdd_id)


@pytest.fixture
def rows(spark):
    points_df = (
        spark.range(2000)
        .selectExpr("id", "id % 17 / 17 AS a", "id % 23 / 23 AS b")
        .repartition(5)
    )
    return points_df.selectExpr("*", "array(a, b) AS inputs", "int(a > b) AS label")


def _fit_boosted_node_values(rows):
    return fit_boosted(
        rows, "id", ["a", "b"], "label", lit(False), Boosting(max_rounds=3)
    ).forest.nodes.value


def inject_executor_loss_per_pass(spark, monkeypatch) -> None:
    original_add_up = Shards.add_up

    def add_up_after_executor_loss(shards, partial):
        simulate_executor_loss(spark)
        return original_add_up(shards, partial)

    monkeypatch.setattr(Shards, "add_up", add_up_after_executor_loss)


@pytest.mark.parametrize("fit", [_fit_boosted_node_values])
def test_fit_is_unchanged_by_executor_loss_before_each_pass(
    spark, rows, monkeypatch, fit
):
    expected = fit(rows)
    inject_executor_loss_per_pass(spark, monkeypatch)
    assert np.array_equal(fit(rows), expected)


def test_boosting_checkpoints_bins_once_and_recomputes_lost_margins(
    spark, rows, monkeypatch
):
    expected = _fit_boosted_node_values(rows)
    checkpoint_spy = Mock(wraps=pin)
    monkeypatch.setattr(boosting, "pin", checkpoint_spy)
    monkeypatch.setattr(boosting, "_TREES_PER_RENEWAL", 1)
    inject_executor_loss_per_pass(spark, monkeypatch)
    assert (
        np.allclose(_fit_boosted_node_values(rows), expected)
        and checkpoint_spy.call_count == 1
    )


def test_row_numbers_are_stable_after_executor_loss(spark, rows):
    numbered_df = number_rows(rows, ["id"], "number").rows
    simulate_executor_loss(spark)
    assert numbered_df.filter("number = id").count() == 2000
