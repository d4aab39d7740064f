"""End-to-end tests for training jobs, with model quality evaluated on held-out data."""

import math

import numpy as np
import pytest

from factorloom.jobs import (
    agents,
    banknotes,
    field_aware,
    fuel,
    heart,
    income,
    loans,
)
from factorloom.jobs.ratings import ratings_matrix_export
from factorloom.models.descent import Schedule
from factorloom.models.exchange import fit_embeddings
from factorloom.models.field_machines import PlainMachine
from factorloom.models.recommender import Recommender, Hyperparameters
from factorloom.sources.tables import read_table
from tests.compare import JobOutput, close, connect, pairwise_auc


@pytest.fixture
def run(spark, small_dir, tmp_path):
    def run_job(job, data_dir=small_dir, **options):
        return job(
            spark, data_dir, str(tmp_path), **options
        ).toArrow().to_pandas(), JobOutput(spark, tmp_path)

    return run_job


@pytest.mark.parametrize(
    ("job", "test_tenths", "least_auc"),
    [
        (banknotes.banknote_fm_train, 2, 0.8),
        (heart.heart_classifier_train, 2, 0.75),
        (income.census_afm_train, 2, 0.75),
        (loans.loans_ffm_predict, 3, 0.65),
    ],
)
def test_binary_classifiers_meet_minimum_holdout_auc(run, job, test_tenths, least_auc):
    rows, out = run(job)
    test = rows[rows.split == "test"]
    assert len(test) == -(-test_tenths * len(rows) // 10)
    assert pairwise_auc(test.label, test.probability) >= least_auc
    assert close(
        out.report("evaluation")["test"]["accuracy"],
        ((test.probability > 0.5) == test.label).mean(),
    )


def test_saved_deepfm_reproduces_trained_model_scores(spark, small_dir, run):
    rows, out = run(income.census_deepfm_train, epochs=2, batch_size=50)
    assert [set(epoch) for epoch in out.report("training")] == [
        {"epoch", "loss", "accuracy", "auc"}
    ] * 2
    rescored_df = income.deepfm_score(
        spark, small_dir, str(out.folder / "weights-epochs_2-batch_50-factors_15")
    )
    assert close(rows.person_id.map(dict(rescored_df.collect())), rows.probability)


def test_model_comparison_uses_shared_holdout(run):
    rows, _ = run(income.census_model_comparison)
    assert (
        rows.groupby("person_id").split.nunique() == 1
    ).all() and rows.model_name.nunique() == 3
    for _, test in rows[rows.split == "test"].groupby("model_name"):
        assert (
            close(test.test_auc.iloc[0], pairwise_auc(test.label, test.probability))
            and test.test_auc.iloc[0] >= 0.75
        )


def test_cross_validation_reports_out_of_fold_auc(run):
    rows, out = run(field_aware.ffm_cross_validate)
    expected_aucs = [
        pairwise_auc(fold.label, fold.probability) for _, fold in rows.groupby("fold")
    ]
    assert (
        close(rows.groupby("fold").fold_auc.first(), expected_aucs)
        and np.ptp(rows.fold.value_counts()) <= 1
    )
    assert out.report("evaluation")["mean_auc"] >= 0.7


def test_cross_validation_does_not_leak_held_out_rows(spark, tmp_path):
    (tmp_path / "lines.txt").write_text(
        "".join(f"{i % 2} 0:{i}:1\n" for i in range(90))
    )
    rows = field_aware.ffm_cross_validate(
        spark, "", train_dir=str(tmp_path), epochs=2
    ).collect()
    assert {row.fold_auc for row in rows} == {0.5}


def test_ffm_predictions_are_written_in_line_order_and_reproducible(
    spark, small_dir, tmp_path, run
):
    rows, out = run(field_aware.ffm_train_predict)
    assert pairwise_auc(rows.label, rows.probability) >= 0.7
    assert list(map(float, out.lines("predictions"))) == list(
        rows.sort_values("line_id").probability
    )
    rescored_df = field_aware.ffm_score(spark, small_dir, model_dir=str(tmp_path)).drop(
        "label"
    )
    assert close(rows.line_id.map(dict(rescored_df.collect())), rows.probability)


@pytest.fixture(scope="module")
def examples(spark):
    """Return training examples with seven frequent features and 300 rare ones."""
    return spark.range(900).selectExpr(
        "id",
        "int(id % 7 < 3) AS label",
        "array(id % 7, 7 + id % 300) AS feature_nos",
        "array(1D, 1D) AS feature_values",
    )


def _fit_in_five_shards(examples) -> tuple[list, list]:
    model = fit_embeddings(
        examples,
        ["id"],
        PlainMachine(),
        Schedule(epochs=2, batch_size=16, rate=0.1, rows_per_shard=180),
    )
    return [row.vals for row in sorted(model.table.collect())], model.history


def test_fit_embeddings_is_independent_of_partitioning(examples):
    embeddings, history = _fit_in_five_shards(examples)
    assert len(embeddings) == 307 and history[-1]["accuracy"] > 0.9
    assert _fit_in_five_shards(examples.repartition(7)) == (embeddings, history)


def test_tree_aggregation_of_replicas_matches_direct_averaging(
    examples, monkeypatch, either_join
):
    expected, _ = _fit_in_five_shards(examples)
    monkeypatch.setattr("factorloom.models.exchange.MAX_COPIES", 2)
    monkeypatch.setattr("factorloom.plans.shards.MAX_TASKS", 2)
    assert close(_fit_in_five_shards(examples)[0], expected, 1e-3)


def test_rare_feature_receives_full_l2_penalty(spark):
    learner = PlainMachine()
    learner.penalties = np.array([0.01, 0, 0, 0])
    train_df = spark.range(2000).selectExpr(
        "id",
        "int(id % 2 = 0) AS label",
        "array(if(id % 100 = 0, 0L, -1L)) AS feature_nos",
        "array(double(id % 100 = 0)) AS feature_values",
    )
    model = fit_embeddings(
        train_df, ["id"], learner, Schedule(epochs=8, batch_size=16, rate=0.03)
    )
    # The gradient is zero where 0.01 * (1 - sigmoid(w)) equals 0.02 * w.
    assert model.table.first().vals[0] == pytest.approx(0.22, abs=0.07)


def test_fuel_network_stops_ten_epochs_after_best_validation_loss(run):
    rows, out = run(fuel.fuel_network_regression)
    losses = [epoch["valid_mse"] for epoch in out.report("training")]
    train, valid, test = (
        rows[rows.split == split] for split in ("train", "valid", "test")
    )
    assert (
        len(train) + len(valid) == round(len(rows) * 4 / 5)
        and len(train) == (len(train) + len(valid)) * 4 // 5
    )
    assert train.line_id.max() < valid.line_id.min()
    assert np.argmin(losses) == len(losses) - 11 and close(
        (valid.error**2).mean(), min(losses), 1e-4
    )
    assert test.error.abs().mean() <= 2.2
    assert sum(row["n"] for row in out.table("test_error_histogram")) == len(test)


def _read_pixels(data_dir: str, rows) -> np.ndarray:
    images = (
        connect(data_dir)
        .sql("SELECT image_id, pixels FROM digits")
        .df()
        .set_index("image_id")
    )
    return np.stack(images.pixels[rows.image_id].to_numpy())


def test_q_network_assigns_lower_values_to_terminal_steps(run):
    rows, out = run(agents.pole_q_network_train)
    chosen_q = np.stack(rows.q_values)[np.arange(len(rows)), rows.action_no]
    assert chosen_q[rows.done].mean() <= chosen_q[~rows.done].mean() - 50
    assert out.table("episode_returns") and out.table("quarantine")


@pytest.mark.parametrize("epochs", [5, 30])
def test_q_values_rarely_exceed_maximum_return(run, medium_dir, epochs):
    rows, _ = run(agents.pole_q_network_train, medium_dir, epochs=epochs)
    chosen_q = np.stack(rows.q_values)[np.arange(len(rows)), rows.action_no]
    assert (
        chosen_q[rows.done].mean() + 50 <= chosen_q[~rows.done].mean() <= 100
        and (chosen_q > 100).mean() < 0.01
    )


def _read_ratings(data_dir: str):
    return (
        connect(data_dir)
        .sql("SELECT user_id, book_id FROM ratings ORDER BY rating_id")
        .df()
        .dropna()
        .astype(int)
    )


def test_skewed_user_is_trained_across_multiple_shards(spark):
    pairs_df = spark.range(3000).selectExpr(
        "if(id < 2000, 0, id % 50 + 1) AS user", "id AS item", "1 AS weight"
    )
    model = Recommender.fit(
        pairs_df,
        "user",
        "item",
        [Hyperparameters(4, 0.05)],
        epochs=1,
        rows_per_shard=400,
    )
    assert model.parameters.table.count() == 3051
