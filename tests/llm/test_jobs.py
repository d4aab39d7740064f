"""Tests shared by several jobs: SQL equivalence, query plans and recovery from executor loss."""

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from factorloom.llm import jobs, jobs_sql
from tests.compare import assert_same_rows, connect
from tests.test_executor_loss import simulate_executor_loss


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.near_duplicate_groups, jobs_sql.NEAR_DUPLICATE_GROUPS),
        (jobs.nearest_embeddings, jobs_sql.NEAREST_EMBEDDINGS),
    ],
    ids=["groups", "nearest"],
)
def test_job_matches_sql_with_executor_loss_at_every_checkpoint(
    spark, tiny_dir, monkeypatch, job, statement
):
    original_checkpoint = DataFrame.checkpoint
    monkeypatch.setattr(
        DataFrame,
        "checkpoint",
        lambda df: simulate_executor_loss(spark) or original_checkpoint(df),
    )
    result_df = job(spark, tiny_dir)
    simulate_executor_loss(spark)
    assert_same_rows(
        result_df.toArrow(), connect(tiny_dir).sql(statement).to_arrow_table()
    )


@pytest.mark.parametrize(
    "job", [jobs.document_shards, jobs.packed_pieces, jobs.source_mix]
)
def test_result_is_unchanged_after_executor_loss(spark, tiny_dir, job):
    result_df = job(spark, tiny_dir)
    expected = result_df.toArrow()
    simulate_executor_loss(spark)
    assert_same_rows(result_df.toArrow(), expected)


@pytest.mark.parametrize(
    "job", [jobs.quality_rule_verdicts, jobs.url_verdicts, jobs.texts_without_templates]
)
def test_rule_based_job_avoids_python_udfs_and_cross_joins(
    spark, tiny_dir, monkeypatch, capsys, job
):
    original_checkpoint = DataFrame.checkpoint
    monkeypatch.setattr(
        DataFrame, "checkpoint", lambda df: df.explain() or original_checkpoint(df)
    )
    job(spark, tiny_dir).explain()
    plans = capsys.readouterr().out
    assert not [
        name
        for name in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
        if name in plans
    ]
