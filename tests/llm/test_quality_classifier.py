import numpy as np
import pytest

from factorloom.llm.jobs import quality_scores
from factorloom.llm.quality_classifier import QualityClassifier
from factorloom.llm.weak_labels import ABSTAIN, BAD, GOOD, LabelModel
from tests.llm.corpus import (
    make_document_rows,
    documents,
    make_edge_case_rows,
    make_prose,
    collect_sorted_rows,
    read_table_rows,
    with_clashing_columns,
    split_words,
)


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    sensitivity = np.array([0.99, 0.92, 0.95, 0.97, 0.93])
    specificity = np.array([0.4, 0.9, 0.7, 0.55, 0.8])
    is_good = rng.random((60_000, 1)) < 0.7
    is_correct = rng.random((60_000, 5)) < np.where(is_good, sensitivity, specificity)
    votes = np.where(
        rng.random((60_000, 5)) < 0.2,
        ABSTAIN,
        np.where(is_correct == is_good, GOOD, BAD),
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.01)
    assert np.allclose(
        [model.right_on_good, model.right_on_bad], [sensitivity, specificity], atol=0.02
    )
    majority_vote = (votes == GOOD).sum(axis=1) > (votes == BAD).sum(axis=1)
    assert ((model.posterior(votes) > 0.5) == is_good[:, 0]).mean() > (
        majority_vote == is_good[:, 0]
    ).mean()


def test_job_predictions_match_held_out_labels(spark, medium_dir):
    kept_by_id = dict(
        collect_sorted_rows(quality_scores(spark, medium_dir), "doc_id", "kept")
    )
    labels = read_table_rows(medium_dir, "labels")
    false_positive_rate, recall = (
        np.mean(
            [kept_by_id[doc_id] for doc_id, quality, _ in labels if quality == label]
        )
        for label in (0, 1)
    )
    assert recall >= 0.995 and false_positive_rate <= 0.03


def test_keeps_all_documents_in_clean_corpus(spark):
    docs_df = documents(
        spark, make_document_rows(make_prose(i, 1 + i) for i in range(300))
    )
    assert (
        QualityClassifier.fit(docs_df, max_examples=100)
        .judge(docs_df)
        .filter("kept")
        .count()
        == 300
    )


def test_handles_edge_cases_and_column_name_collisions(spark):
    # Synthetic low-quality documents.
    low_quality_rows = [
        (50 + i, make_prose(i, 40).upper().replace(" ", "$$$ "), "en", "a", 0)
        for i in range(4)
    ]
    docs_df = with_clashing_columns(
        documents(spark, make_edge_case_rows() + low_quality_rows)
    )
    classifier = QualityClassifier.fit(docs_df)
    scored_rows = collect_sorted_rows(
        classifier.judge(docs_df), "doc_id", "text", "quality_score", "kept", "score"
    )
    assert (
        len(scored_rows)
        == len(make_edge_case_rows() + low_quality_rows)
        == len(set(scored_rows)) + 1
    )
    for doc_id, text, score, is_kept, passthrough_value in scored_rows:
        assert (
            passthrough_value == "mine"
            and is_kept == (score >= 0.5)
            and (score == 0) == (not split_words(text))
        )
        assert len(split_words(text)) < 40 or is_kept == (doc_id not in range(50, 54))
    assert np.array_equal(
        classifier.weights, QualityClassifier.fit(docs_df.repartition(2)).weights
    )


def test_empty_training_set_scores_nonempty_text_at_threshold(spark):
    empty_df = documents(spark, [])
    classifier = QualityClassifier.fit(empty_df)
    scored_df = classifier.judge(documents(spark, make_document_rows(["word", None])))
    assert collect_sorted_rows(scored_df, "quality_score", "kept") == [
        (0.0, False),
        (0.5, True),
    ]
    assert classifier.judge(empty_df).count() == 0
