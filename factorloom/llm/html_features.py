"""Node features for content extraction: markup, text length, link density and position in the page."""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np

from factorloom.llm.html_trees import (
    ARTICLE,
    HEADER,
    HEADING_TAGS,
    NO_HINT,
    TEXT,
    Forest,
)
from factorloom.llm.words import splitmix64

NUM_HASH_BUCKETS = 2**16
LEAF, RUNNING_TEXT, CONTAINER = KINDS = range(3)
_PROSE_TAGS = HEADING_TAGS | set(
    "p li ul ol dl dt dd pre blockquote figure figcaption caption address".split()
)
_TABLE_TAGS = {"table", "thead", "tbody", "tfoot", "tr", "td", "th"}
_SEMANTIC_TAGS = {
    "article",
    "main",
    "section",
    "nav",
    "aside",
    "header",
    "footer",
    "form",
}
_LENGTH_BOUNDARIES = (1, 12, 30, 80, 200, 600)
_RATIO_BOUNDARIES = (0.001, 0.1, 0.3, 0.6, 0.9, 0.999)
_COUNT_BOUNDARIES = (1, 2, 3, 5, 9)
_LONG_TEXT_CHARS = 350
_LABEL_CHARS = 30


def _argmax_per_page(forest: Forest, scores: np.ndarray) -> np.ndarray:
    """For each node, return the highest-scoring node in its page, breaking ties by document order."""
    return np.lexsort((-scores, forest.pages))[forest.roots][forest.pages]


def _relation_to_anchor(forest: Forest, anchors: np.ndarray) -> np.ndarray:
    """Encode each node's relation to its page's anchor.

    A node is the anchor itself, its ancestor, its child or a deeper descendant. Any other node is encoded by its
    distance category and whether it precedes or follows the anchor.
    """
    nodes = np.arange(len(anchors))
    parents = forest.parents
    ends = forest.ends

    def contains(outer: np.ndarray, inner: np.ndarray) -> np.ndarray:
        return (outer <= inner) & (inner < ends[outer])

    distance_cases = [
        parents == parents[anchors],
        contains(parents[anchors], nodes),
        contains(parents, anchors),
    ]
    distance = np.select(distance_cases, [0, 1, 2], 3)
    cases = [
        nodes == anchors,
        contains(nodes, anchors),
        parents == anchors,
        contains(anchors, nodes),
    ]
    return np.select(cases, [0, 1, 2, 3], 4 + 2 * distance + (nodes > anchors))


class _ContentAnchors(NamedTuple):
    """Per-node indices of three anchor nodes in the same page that are likely to be part of the article."""

    # The container with the most direct text, weighted by hints.
    fullest: np.ndarray
    # The last candidate <h1> before the end of that container, or the root if there is none.
    headline: np.ndarray
    # The first container with substantial text, which is useful because an article precedes its comments.
    lead: np.ndarray


def _count_direct_text_chars(forest: Forest, is_container: np.ndarray) -> np.ndarray:
    """Count the non-link characters in each container, excluding nested containers."""
    containers = np.arange(len(is_container))
    for level in forest.levels[1:]:
        containers[level] = np.where(
            is_container[level], level, containers[forest.parents[level]]
        )
    return np.bincount(containers, forest.chars - forest.linked_chars, len(containers))


def _find_content_anchors(
    forest: Forest, text_scores: np.ndarray, in_boilerplate: np.ndarray
) -> _ContentAnchors:
    nodes = np.arange(len(in_boilerplate))
    largest = _argmax_per_page(forest, text_scores)
    is_title = (
        forest.has_tag({"h1"})
        & ~in_boilerplate
        & (forest.below(forest.linked_chars) < forest.below(forest.chars))
    )
    headline = _argmax_per_page(
        forest, nodes * (is_title & (nodes < forest.ends[largest]))
    )
    is_lead_candidate = (
        text_scores >= np.minimum(text_scores[largest], _LONG_TEXT_CHARS)
    ) & (forest.ends > headline)
    return _ContentAnchors(
        largest, headline, _argmax_per_page(forest, is_lead_candidate.astype(int))
    )


def _count_matching_siblings(forest: Forest) -> np.ndarray:
    """Count each node's siblings with the same tag and class."""
    class_hashes = np.zeros(len(forest.tags), np.int64)
    elements = np.flatnonzero(~forest.is_text)
    class_hashes[elements] = [
        zlib.crc32(forest.texts[node].encode()) for node in elements.tolist()
    ]
    keys = splitmix64(forest.tags << 32 | class_hashes) + forest.parents.astype(
        np.uint64
    )
    _, groups, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[groups] - 1


def node_features(
    forest: Forest, blind: np.ndarray | bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of hashed features with one row per node, and each node's kind.

    `blind` selects nodes whose hints and semantic tags are masked. Applying this feature dropout to some training
    pages teaches the model to also identify the article from page structure.
    """
    hints = np.where(blind, NO_HINT, forest.hints)
    known_tags = _PROSE_TAGS | _TABLE_TAGS | _SEMANTIC_TAGS | {TEXT, "body"}
    tags = np.array(
        [
            zlib.crc32(name.encode()) if name in known_tags else 0
            for name in forest.tag_names
        ]
    )[forest.tags]
    tags[blind & forest.has_tag(_SEMANTIC_TAGS)] = 0
    kinds = np.select(
        [forest.is_text, forest.has_tag(_PROSE_TAGS)], [LEAF, RUNNING_TEXT], CONTAINER
    )

    chars, link_chars, num_blocks = map(
        forest.below, (forest.chars, forest.linked_chars, forest.is_text)
    )
    # Treat an element that wraps only a single text block as a paragraph, regardless of its tag.
    is_wrapper = (
        (forest.ends - np.arange(len(tags)) == 2)
        & (hints == NO_HINT)
        & (forest.depths > 0)
    )
    direct_chars = _count_direct_text_chars(forest, (kinds == CONTAINER) & ~is_wrapper)
    # Ignore boilerplate hints on elements around the headline: a class like "has-sidebar" does not describe their text.
    has_title = forest.below(forest.has_tag({"h1", "main"})) > 0
    in_boilerplate = forest.within((hints < HEADER) & ~has_title)
    in_content = forest.within((hints >= ARTICLE) & (hints != NO_HINT))
    region = (
        np.select([in_boilerplate, forest.within(hints == HEADER)], [0, 1], 2)
        + 3 * in_content
    )
    anchors = _find_content_anchors(
        forest,
        direct_chars * np.select([in_boilerplate, in_content], [0.02, 3], 1),
        in_boilerplate,
    )
    roots = forest.roots[forest.pages]
    parents = np.maximum(forest.parents, roots)
    to_largest, to_headline, to_lead = (
        _relation_to_anchor(forest, anchor) for anchor in anchors
    )
    to_headline[anchors.headline == roots] = -1

    length_bin = np.digitize(chars, _LENGTH_BOUNDARIES)
    block_count_bin = np.digitize(num_blocks, _COUNT_BOUNDARIES)
    link_density_bin = np.digitize(link_chars / np.maximum(chars, 1), _RATIO_BOUNDARIES)
    page_ratio_bin = np.digitize(
        (chars - link_chars) / np.maximum((chars - link_chars)[roots], 1),
        _RATIO_BOUNDARIES,
    )
    direct_ratio_bin = np.digitize(
        direct_chars / np.maximum(chars, 1), _RATIO_BOUNDARIES
    )
    sibling_bin = np.digitize(_count_matching_siblings(forest), _COUNT_BOUNDARIES)
    child_position = (parents == np.arange(len(tags)) - 1) + 2 * (
        forest.ends == forest.ends[parents]
    )
    num_headings = np.minimum(forest.below(forest.has_tag(HEADING_TAGS)), 2)
    has_class = np.fromiter(map(bool, forest.texts), bool) & ~forest.is_text
    article_context = forest.within(hints == ARTICLE)[parents] + 2 * (
        forest.below(hints == ARTICLE)[roots] > 0
    )
    hint_group = np.digitize(hints, (HEADER, ARTICLE, NO_HINT))
    leaves = np.flatnonzero(forest.is_text)
    first_block_len = np.append(forest.chars[leaves], 0)[
        np.searchsorted(leaves, np.arange(len(tags)))
    ]
    # Comments and teasers appear as repeated sibling elements that each start with a short name or label.
    is_record = (
        (kinds != LEAF)
        & (sibling_bin > 0)
        & (num_blocks > 1)
        & (first_block_len < _LABEL_CHARS)
        & ~has_title
    )
    record_context = forest.within(is_record) + 2 * (forest.below(is_record) > 1)
    crosses = (
        (region,),
        (region, to_lead),
        (region, tags),
        (region, region[anchors.fullest]),
        (to_lead, to_largest),
        (to_lead, to_headline),
        (to_lead, record_context),
        (to_lead, np.digitize(first_block_len, _LENGTH_BOUNDARIES), num_headings),
        (tags,),
        (tags, tags[parents]),
        (tags, to_largest),
        (tags, link_density_bin),
        (hints,),
        (hint_group,),
        (hint_group, to_headline),
        (hint_group, to_largest),
        (hint_group, page_ratio_bin),
        (hint_group, article_context),
        (to_largest, to_headline),
        (to_largest, child_position),
        (to_largest, sibling_bin, has_class),
        (to_largest, direct_ratio_bin, num_headings),
        (length_bin, link_density_bin),
        (block_count_bin, link_density_bin, num_headings),
        (block_count_bin, sibling_bin, direct_ratio_bin),
        (
            block_count_bin,
            np.digitize(chars / np.maximum(num_blocks, 1), _LENGTH_BOUNDARIES),
        ),
    )
    features = np.empty((len(crosses), len(tags)), np.int32)
    for index, cross in enumerate(crosses):
        hash_key = kinds + len(KINDS) * index
        for feature in cross:
            hash_key = hash_key * 1_000_003 + feature
        features[index] = splitmix64(hash_key) % NUM_HASH_BUCKETS
    return features.T, kinds
