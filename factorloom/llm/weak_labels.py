"""Heuristic labeling functions for text quality, and a label model that weights them (Dawid and Skene, 1979).

The functions overlap by design: each kind of low-quality text triggers several of them. Expectation-maximisation
estimates their accuracies from their agreements and disagreements, without ground-truth labels.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from factorloom.llm.words import TokenizedTexts, splitmix64

ABSTAIN, BAD, GOOD = range(3)
LOWER, UPPER, DIGIT, PUNCTUATION, SYMBOL, NON_ASCII = (1 << bit for bit in range(6))
# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for was on with as be by at this are from or
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les un une du en est que qui dans pour pas au sur par avec
    el y los del se las por con no una su para es al lo
"""
# Bounds on each labeling function's estimated rate of BAD votes: a maximum on good texts and a minimum on bad ones.
# They prevent label switching, and stop the model from splitting a clean corpus into two classes.
_MAX_FALSE_POSITIVE_RATE = 0.1
_MIN_RECALL = 0.2


def _build_character_classes() -> np.ndarray:
    classes = np.full(256, SYMBOL, np.uint8)
    classes[128:] = NON_ASCII
    for first, last, flag in (
        ("a", "z", LOWER),
        ("A", "Z", UPPER),
        ("0", "9", DIGIT),
        ("\t", "\r", 0),
        (" ", " ", 0),
    ):
        classes[ord(first) : ord(last) + 1] = flag
    classes[list(b".,;:?'\"()-")] = PUNCTUATION
    return classes


_CHARACTER_CLASSES = _build_character_classes()
_STOP_HASHES = np.unique(TokenizedTexts(pa.array([STOP_WORDS])).hashes(fold_case=False))


class LabelingFunction(NamedTuple):
    """Labels a text by comparing the fraction of its words that have `trait` to the `good` and `bad` thresholds.

    Abstains between the thresholds and on texts shorter than `min_words`. If `bad` < `good`, higher is better.
    """

    trait: str
    good: float
    bad: float
    min_words: int


LABELING_FUNCTIONS = (
    LabelingFunction("symbolic", good=0.05, bad=0.15, min_words=2),
    LabelingFunction("irregular", good=0.15, bad=0.3, min_words=2),
    LabelingFunction("shouted", good=0.1, bad=0.3, min_words=2),
    LabelingFunction("stop", good=0.15, bad=0.08, min_words=30),
    LabelingFunction("short", good=0.2, bad=0.12, min_words=30),
    LabelingFunction("echo", good=0.1, bad=0.25, min_words=8),
    LabelingFunction("stale_phrase", good=0.15, bad=0.4, min_words=8),
    LabelingFunction("stale_passage", good=0.1, bad=0.35, min_words=20),
)


def _flag_repeated_hashes(hashes: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that occurred earlier in the same text."""
    index_bits = np.uint64(len(hashes).bit_length())
    keys = np.sort(
        splitmix64(hashes + row_indices.view(np.uint64)) << index_bits
        | np.arange(len(hashes), dtype=np.uint64)
    )
    duplicates = keys[1:][keys[1:] >> index_bits == keys[:-1] >> index_bits]
    is_duplicate = np.zeros(len(hashes), bool)
    is_duplicate[duplicates - (duplicates >> index_bits << index_bits)] = True
    return is_duplicate


class WordFeatures:
    """Per-word features of a batch of texts, used by the labeling functions and the scorer."""

    def __init__(self, texts: pa.Array):
        self.words = words = TokenizedTexts(texts)
        self.rows = words.rows()
        self.hashes = words.hashes(fold_case=False)
        self.shapes = np.bitwise_or.reduceat(
            _CHARACTER_CLASSES.take(words.data), words.starts
        )
        self.echoes = [self.earlier(self.hashes, lag) == self.hashes for lag in (1, 2)]
        self.stale = _flag_repeated_hashes(words.windows(self.hashes, 3), self.rows)

    def earlier(self, values: np.ndarray, lag: int) -> np.ndarray:
        """Return the value `lag` words earlier in the same text, or 0 if there is none."""
        shifted = np.zeros_like(values)
        shifted[lag:] = values[:-lag] * (self.rows[lag:] == self.rows[:-lag])
        return shifted

    def _marks(self) -> dict[str, np.ndarray]:
        shapes, lengths = self.shapes, self.words.lengths
        has_symbol = shapes & SYMBOL > 0
        is_all_caps = (shapes & (LOWER | UPPER) == UPPER) & (lengths > 2)
        is_irregular = (
            has_symbol | is_all_caps | (shapes & (LOWER | UPPER | NON_ASCII) == 0)
        )
        is_stop = lengths <= 5
        is_stop[is_stop] = (
            _STOP_HASHES[np.searchsorted(_STOP_HASHES[:-1], self.hashes[is_stop])]
            == self.hashes[is_stop]
        )
        return {
            "symbolic": has_symbol,
            "irregular": is_irregular,
            "shouted": is_all_caps,
            "stop": is_stop,
            "short": ~is_irregular & (lengths <= 4),
            "echo": self.echoes[0] | self.echoes[1],
            "stale_phrase": self.stale,
            "stale_passage": _flag_repeated_hashes(
                self.words.windows(self.hashes, 5), self.rows
            ),
        }

    def votes(self) -> np.ndarray:
        """Return a row of votes per text. Functions that penalize a missing trait abstain on mostly non-Latin texts."""
        counts = self.words.counts
        trait_masks = self._marks()
        is_latin = (
            2 * self.words.sums(self.shapes & (LOWER | UPPER | NON_ASCII) == NON_ASCII)
            < counts
        )
        votes = []
        for trait, good, bad, min_words in LABELING_FUNCTIONS:
            penalty = (
                self.words.sums(trait_masks[trait]) / np.maximum(counts, 1) - good
            ) / (bad - good)
            should_abstain = (counts < min_words) | (bad < good) & ~is_latin
            votes.append(
                np.select(
                    [should_abstain, penalty <= 0, penalty >= 1],
                    [ABSTAIN, GOOD, BAD],
                    ABSTAIN,
                )
            )
        return np.column_stack(votes)


@dataclass(frozen=True)
class LabelModel:
    """The good-class prior, and each labeling function's accuracy on good and bad texts, excluding abstentions."""

    good_share: float
    right_on_good: np.ndarray
    right_on_bad: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each text is good, given its votes."""
        good_weights = np.log(self.right_on_good / (1 - self.right_on_bad))
        bad_weights = np.log(self.right_on_bad / (1 - self.right_on_good))
        log_odds = (
            np.log(self.good_share / (1 - self.good_share))
            + (votes == GOOD) @ good_weights
            - (votes == BAD) @ bad_weights
        )
        return (1 + np.tanh(log_odds / 2)) / 2

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, max_iter: int = 200
    ) -> LabelModel:
        """Fit the model by expectation-maximisation, given distinct vote patterns and their text counts."""

        def estimate_accuracy(weights: np.ndarray, vote: int) -> np.ndarray:
            return (weights @ (votes == vote) + 1) / (weights @ (votes != ABSTAIN) + 2)

        model = cls(0.8, np.full(votes.shape[1], 0.95), np.full(votes.shape[1], 0.5))
        probs = model.posterior(votes)
        for _ in range(max_iter):
            good_counts = counts * probs
            bad_counts = counts * (1 - probs)
            model = cls(
                (good_counts.sum() + 1) / (counts.sum() + 2),
                np.maximum(
                    estimate_accuracy(good_counts, GOOD), 1 - _MAX_FALSE_POSITIVE_RATE
                ),
                np.maximum(estimate_accuracy(bad_counts, BAD), _MIN_RECALL),
            )
            previous_probs = probs
            probs = model.posterior(votes)
            if np.allclose(previous_probs, probs, rtol=0, atol=1e-9):
                break
        return model
