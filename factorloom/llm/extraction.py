"""Main content extraction for web pages, using a conditional random field (CRF) over each page's DOM tree.

Every node is in one of three states: frame (an ancestor of the article), content, or chrome (boilerplate such as
menus, ads and comments). A node's features determine its unary potentials, and pairwise potentials couple its state
to its parent's, so a one-word paragraph in an article is kept while a long comment in a thread is dropped. Blocks
are kept when their marginal probability of being content exceeds 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, make_valid_utf8

from factorloom.llm.fitting import fit_on_sample, minimize
from factorloom.llm.html_features import NUM_HASH_BUCKETS, KINDS, LEAF, node_features
from factorloom.llm.html_trees import HEADER, Forest
from factorloom.llm.rows import AliasedFrame
from factorloom.llm.tree_marginals import sum_product
from factorloom.llm.words import make_text_udf
from factorloom.plans.lineage import with_column_no_pushdown

FRAME, CONTENT, CHROME = STATES = range(3)
_PAIRWISE_SHAPE = (len(KINDS), len(STATES), len(STATES))
_NUM_PAIRWISE_WEIGHTS = int(np.prod(_PAIRWISE_SHAPE))
_PAGES_PER_SHARD = 500
_HINT_DROPOUT_INTERVAL = 5
_REG_PARAM = 0.1


def _forbidden_transitions() -> np.ndarray:
    """Return log-potentials that forbid non-chrome under chrome, frames under content, and text nodes as frames."""
    potentials = np.zeros(_PAIRWISE_SHAPE)
    potentials[:, CHROME, [FRAME, CONTENT]] = potentials[:, CONTENT, FRAME] = (
        potentials[LEAF, :, FRAME]
    ) = -np.inf
    return potentials


def _infer_marginals(
    forest: Forest, features: np.ndarray, kinds: np.ndarray, weights: np.ndarray
):
    """Compute node and edge marginals. `weights` holds the pairwise weights, then one weight per feature and state."""
    pairwise = weights[:_NUM_PAIRWISE_WEIGHTS].reshape(_PAIRWISE_SHAPE)
    unary_weights = weights[_NUM_PAIRWISE_WEIGHTS:].reshape(-1, len(STATES))
    unary = sum(unary_weights.take(column, axis=0) for column in features.T)
    return sum_product(
        forest.parents,
        forest.levels,
        unary,
        (pairwise + _forbidden_transitions())[kinds],
    )


def _derive_target_states(forest: Forest, articles: list[str]) -> np.ndarray:
    """Label nodes by aligning text blocks with article lines. The smallest element enclosing all matches is content."""
    is_matched = np.zeros(len(forest.parents), bool)
    for root, article in zip(forest.roots, articles):
        leaves = root + np.flatnonzero(forest.is_text[root : forest.ends[root]])
        matcher = SequenceMatcher(
            None, [forest.texts[leaf] for leaf in leaves], article.split("\n")
        )
        for start, _, size in matcher.get_matching_blocks():
            is_matched[leaves[start : start + size]] = True
    counts = forest.below(is_matched)
    states = np.where(counts > 0, CONTENT, CHROME)
    contains_all = (
        (counts > 0)
        & (counts == counts[forest.roots][forest.pages])
        & ~forest.is_text
        & (forest.depths > 0)
    )
    states[forest.parents[contains_all]] = FRAME
    return states


def _fit_shard(pages: pa.Table) -> np.ndarray:
    """Minimise the L2-regularised negative log-likelihood, using expected minus observed counts for the gradient."""
    forest = Forest(pages["html"].to_pylist())
    features, kinds = node_features(
        forest,
        blind=forest.pages % _HINT_DROPOUT_INTERVAL == _HINT_DROPOUT_INTERVAL - 1,
    )
    targets = np.eye(len(STATES))[
        _derive_target_states(forest, pages["text"].to_pylist())
    ]
    edge_targets = (
        targets[forest.parents, :, None]
        * targets[:, None, :]
        * (forest.depths > 0)[:, None, None]
    )
    active_buckets, indices = np.unique(features.T, return_inverse=True)
    indices, kind_one_hot = (
        indices.reshape(features.T.shape),
        np.eye(len(KINDS))[kinds].T,
    )

    def gradient(weights: np.ndarray) -> np.ndarray:
        marginals, edge_marginals = _infer_marginals(forest, indices.T, kinds, weights)
        pairwise_grad = kind_one_hot @ (edge_marginals - edge_targets).reshape(
            len(kinds), -1
        )
        errors = np.ascontiguousarray((marginals - targets).T)
        unary_grad = [
            sum(np.bincount(column, error, len(active_buckets)) for column in indices)
            for error in errors
        ]
        return (
            np.concatenate([pairwise_grad.ravel(), np.column_stack(unary_grad).ravel()])
            + _REG_PARAM * weights
        )

    fitted_weights = minimize(
        gradient,
        _NUM_PAIRWISE_WEIGHTS + len(active_buckets) * len(STATES),
        steps=70,
        rate=0.12,
    )
    unary_weights = np.zeros((NUM_HASH_BUCKETS, len(STATES)))
    unary_weights[active_buckets] = fitted_weights[_NUM_PAIRWISE_WEIGHTS:].reshape(
        -1, len(STATES)
    )
    return np.concatenate(
        [fitted_weights[:_NUM_PAIRWISE_WEIGHTS], unary_weights.ravel()]
    )


def _extract_marked_articles(pages: pa.Array) -> pa.Array:
    forest = Forest(pages.to_pylist())
    is_content = forest.within(forest.has_tag({"article"})) & ~forest.within(
        forest.hints < HEADER
    )
    return pa.array(
        [text or None for text in forest.page_texts(is_content)], pa.string()
    )


def label_by_markup(pages: DataFrame, html: str = "html") -> DataFrame:
    """Generate weak labels: return the `html` and article `text` of pages with content in an `<article>` element."""
    article_text = make_text_udf(_extract_marked_articles, "string")(
        make_valid_utf8("html")
    )
    return with_column_no_pushdown(
        AliasedFrame(pages).select(html=html), "text", article_text
    ).dropna()


@dataclass(frozen=True)
class ContentExtractor:
    weights: np.ndarray

    @classmethod
    def fit(cls, labelled_df: DataFrame, max_pages: int = 3000) -> ContentExtractor:
        """Fit on at most `max_pages` rows of `html` and `text`, where `text` is the article with one line per block.

        Rows with nulls are dropped and the rest are deduplicated. With no training data, the model extracts nothing.
        """
        examples = labelled_df.select(
            *(make_valid_utf8(name).alias(name) for name in ("html", "text"))
        ).dropna()
        weights = fit_on_sample(
            examples, examples.count(), _fit_shard, max_pages, _PAGES_PER_SHARD
        )
        if weights is None:
            weights = np.concatenate(
                [
                    np.zeros(_NUM_PAIRWISE_WEIGHTS),
                    np.tile(np.eye(len(STATES))[CHROME], NUM_HASH_BUCKETS),
                ]
            )
        return cls(weights)

    def main_texts(self, pages: pa.Array) -> pa.Array:
        forest = Forest(pages.to_pylist())
        marginals, _ = _infer_marginals(forest, *node_features(forest), self.weights)
        return pa.array(forest.page_texts(marginals[:, CONTENT] > 0.5), pa.string())

    def extract(self, pages: DataFrame, html: str = "html") -> DataFrame:
        """Add each page's main `text` and its `n_chars` without a shuffle, replacing any columns with those names.

        Character references are decoded, whitespace within a block is collapsed, and blocks are joined with
        newlines in document order. Scripts, styles, controls and hidden elements are always excluded.

        Null pages, empty pages and pages without an article yield an empty string. Malformed HTML and invalid UTF-8
        are repaired, and there is no limit on page length or depth. Blocks with a content probability of exactly 0.5
        are dropped. The result depends only on the HTML, so duplicate rows yield the same text and other columns are
        unrestricted. Empty input produces an empty DataFrame.
        """
        aliased = AliasedFrame(pages)
        main_text = make_text_udf(self.main_texts, "string")(
            make_valid_utf8(aliased[html])
        )
        extracted = with_column_no_pushdown(aliased.rows, "text", main_text)
        return aliased.release(extracted, "text", n_chars=length("text").cast("bigint"))
