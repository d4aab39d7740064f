"""Weakly supervised quality classifier: a linear model on hashed features, fit to a label model's posteriors.

Features cover words, word shapes and repetition, so it can also score texts on which the labeling functions abstain.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from factorloom.llm.fitting import fit_on_sample, minimize
from factorloom.llm.rows import AliasedFrame
from factorloom.llm.weak_labels import LABELING_FUNCTIONS, LabelModel, WordFeatures
from factorloom.llm.words import WORD_PATTERN, splitmix64, make_text_udf, text_slices
from factorloom.plans.batches import column_to_numpy, get_contiguous_column
from factorloom.plans.lineage import with_column_no_pushdown
from factorloom.plans.sizing import collect_bounded

# Words and the far fewer word patterns use separate hash buckets, so a word never collides with a pattern.
_WORD_BUCKETS = 2**15
_PATTERN_BUCKETS = 2**15
_NUM_WEIGHTS = _WORD_BUCKETS + _PATTERN_BUCKETS + 1
_PATTERN_INDICES = _WORD_BUCKETS + (
    splitmix64(np.arange(2**14)) % _PATTERN_BUCKETS
).astype(np.int64)
_VOTE_PLACE_VALUES = 3 ** np.arange(len(LABELING_FUNCTIONS))
_DOCUMENTS_PER_SHARD = 2000
_WORD_PENALTY, _PATTERN_PENALTY = 1e-4, 1e-6


def _feature_indices(features: WordFeatures) -> list[np.ndarray]:
    """Return four feature indices per word: word hash, shape and length, shape bigram, and repetition."""
    shapes = features.shapes.astype(np.int64)
    patterns = (
        shapes << 4 | np.minimum(features.words.lengths, 15),
        shapes << 6 | features.earlier(shapes, 1),
        features.echoes[0] + 2 * features.echoes[1] + 4 * features.stale,
    )
    word_buckets = features.hashes.view(np.int64) & (_WORD_BUCKETS - 1)
    return [
        word_buckets,
        *(
            _PATTERN_INDICES[kind << 12 | pattern]
            for kind, pattern in enumerate(patterns)
        ),
    ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_scorer(texts: pa.Array, label_model: LabelModel) -> np.ndarray:
    """Fit a logistic regression from relative feature frequencies to posteriors. The last weight is the bias."""
    targets, flat_indices, frequencies = [], [], []
    for row_slice in text_slices(texts):
        features = WordFeatures(texts[row_slice])
        unique_indices, counts = np.unique(
            features.rows * _NUM_WEIGHTS + np.array(_feature_indices(features)),
            return_counts=True,
        )
        targets.append(label_model.posterior(features.votes()))
        flat_indices.append(unique_indices + row_slice.start * _NUM_WEIGHTS)
        frequencies.append(
            counts / features.words.counts[unique_indices // _NUM_WEIGHTS]
        )
    targets, flat_indices, frequencies = map(
        np.concatenate, (targets, flat_indices, frequencies)
    )
    row_indices, feature_indices = np.divmod(flat_indices, _NUM_WEIGHTS)
    penalties = np.where(
        np.arange(_NUM_WEIGHTS) < _WORD_BUCKETS, _WORD_PENALTY, _PATTERN_PENALTY
    )

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        logits = (
            np.bincount(
                row_indices, weights[feature_indices] * frequencies, len(targets)
            )
            + weights[-1]
        )
        errors = (_sigmoid(logits) - targets) / len(targets)
        gradient = (
            np.bincount(
                feature_indices, errors[row_indices] * frequencies, _NUM_WEIGHTS
            )
            + penalties * weights
        )
        gradient[-1] = errors.sum()
        return gradient

    return minimize(compute_gradient, _NUM_WEIGHTS, steps=80, rate=0.3)


@dataclass(frozen=True)
class QualityClassifier:
    label_model: LabelModel
    weights: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, max_examples: int = 16_000, text: str = "text"
    ) -> QualityClassifier:
        """Fit the label model to the votes on all documents, and the scorer to at most `max_examples` documents.

        Texts without words are ignored, and duplicates count as one example. With no examples, texts score 0.5.
        """
        texts_df = (
            AliasedFrame(docs).select(text=text).filter(col("text").rlike(WORD_PATTERN))
        )
        vote_pattern_udf = make_text_udf(
            lambda batch: WordFeatures(batch).votes() @ _VOTE_PLACE_VALUES, "bigint"
        )
        pattern_counts = texts_df.groupBy(
            vote_pattern_udf("text").alias("ballot")
        ).count()
        pattern_counts = collect_bounded(
            pattern_counts, 3 ** len(LABELING_FUNCTIONS), "patterns of votes"
        ).sort_by("ballot")
        counts = column_to_numpy(pattern_counts, "count")
        label_model = LabelModel.fit(
            column_to_numpy(pattern_counts, "ballot")[:, None]
            // _VOTE_PLACE_VALUES
            % 3,
            counts,
        )

        def fit_shard(shard: pa.Table) -> np.ndarray:
            return _fit_scorer(get_contiguous_column(shard, "text"), label_model)

        weights = fit_on_sample(
            texts_df, int(counts.sum()), fit_shard, max_examples, _DOCUMENTS_PER_SHARD
        )
        return cls(label_model, np.zeros(_NUM_WEIGHTS) if weights is None else weights)

    def _scores(self, texts: pa.Array) -> np.ndarray:
        features = WordFeatures(texts)
        word_counts = features.words.counts
        weight_sums = features.words.sums(
            sum(self.weights[indices] for indices in _feature_indices(features))
        )
        return _sigmoid(weight_sums / np.maximum(word_counts, 1) + self.weights[-1]) * (
            word_counts > 0
        )

    def judge(
        self, docs: DataFrame, threshold: float = 0.5, text: str = "text"
    ) -> DataFrame:
        """Add or replace the `quality_score` (0 to 1) and `kept` columns, without a shuffle.

        The threshold is inclusive. Null, empty and blank texts score 0. Long texts are not truncated.
        Scores depend only on the text, so duplicate rows score the same and other columns are passed through.
        Empty input produces no rows.
        """
        aliased = AliasedFrame(docs)
        scored_df = with_column_no_pushdown(
            aliased.rows,
            "quality_score",
            make_text_udf(self._scores, "double")(aliased[text]),
        )
        return aliased.release(
            scored_df, "quality_score", kept=col("quality_score") >= threshold
        )
