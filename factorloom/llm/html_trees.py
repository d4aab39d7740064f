"""Parse HTML into trees of block elements with visible text blocks as leaves, tolerating any malformed input."""

from __future__ import annotations

import html
import re
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

TEXT = "#text"
# Keywords per hint category, matched against an element's tag, class, id and role. Earlier categories take precedence.
HINT_WORDS = {
    "comments": "comment comments reply replies respond responses discussion disqus reviews feedback",
    "advert": "ad ads adv advert adverts advertisement advertising adsbygoogle sponsor sponsored promo promotion",
    "notice": "cookie cookies consent gdpr notice notification alert banner popup modal overlay dialog paywall",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pagination pager toolbar toc skip links",
    "sidebar": "aside sidebar side complementary widget widgets rail related recommended popular trending teaser",
    "form": "form newsletter subscribe signup login search",
    "footer": "footer foot contentinfo copyright legal colophon bottom",
    "extras": "share sharing social byline author meta tags",
    "header": "header masthead head topbar top logo brand",
    "article": "article story post entry prose",
    "content": "main content body text",
}
NO_HINT = len(HINT_WORDS)
HEADER, ARTICLE = (
    list(HINT_WORDS).index(category) for category in ("header", "article")
)
_HINT_ID_BY_WORD = {
    word: hint_id
    for hint_id, words in enumerate(HINT_WORDS.values())
    for word in words.split()
}

# Tags grouped by their effect on text blocks, following the HTML standard.
_UNWRAPPED_TAGS = frozenset(
    "html head body meta link base abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd mark "
    "nobr picture q rp rt ruby s samp small source strike strong sub sup time track tt u var wbr area col embed "
    "param".split()
)
_INLINE_TAGS = frozenset("a span label".split())
_BREAK_TAGS = frozenset("br hr".split())
_SKIPPED_TAGS = frozenset(
    "template svg canvas object video audio select datalist button".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TAGS_CLOSED_BY_CELL = {"p", "td", "th"}
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    **dict.fromkeys(("dt", "dd"), {"p", "dt", "dd"}),
    **dict.fromkeys(("td", "th"), _TAGS_CLOSED_BY_CELL),
    **dict.fromkeys(("tr", "tbody", "tfoot"), _TAGS_CLOSED_BY_CELL | {"tr"}),
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS | {"p"}),
}

_MARKUP = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (script|style|title|textarea|noscript|iframe)(?=[\s/>]) .*? (?:</\1(?=[\s/>])[^>]*>?|\Z)
      | (/?)([a-z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*) >?
      | [!?/][^>]*>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERSIZED_CHAR_REF = re.compile("&#[0-9]{100,};?")


class _OpenElement(NamedTuple):
    """Parser stack entry: an open element, the innermost block a child may implicitly close, and its text state."""

    tag: str
    block: str | None
    node: int
    linked: bool
    hidden: bool


def _parse_attributes(tag: str, attributes: str) -> tuple[int, str, bool]:
    """Return an element's hint ID, the words in its class attribute (without digits), and whether it is hidden."""
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    classes = _NAME_WORD.findall(values.get("class", ""))
    words = [
        tag,
        *classes,
        *_NAME_WORD.findall(f"{values.get('id', '')} {values.get('role', '')}"),
    ]
    hidden = (
        "hidden" in values or _HIDDEN_STYLE.search(values.get("style", "")) is not None
    )
    return (
        min(_HINT_ID_BY_WORD.get(word.lower(), NO_HINT) for word in words),
        " ".join(classes),
        hidden,
    )


class _TreeBuilder:
    """Parser that appends one page's nodes to a list in document order, handling missing and unmatched end tags."""

    def __init__(self, nodes: list[tuple]):
        self.nodes = nodes
        self.stack = [_OpenElement("body", None, len(nodes), False, False)]
        self.open_tags: dict[str, int] = {}
        self.pieces: list[str] = []
        self.linked_chars = 0
        nodes.append((-1, 0, "body", NO_HINT, "", 0))

    def read(self, page: str) -> None:
        parts = _MARKUP.split(page)
        self.add_text(parts[0].removeprefix("\ufeff"))
        for closing, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if tag and (tag := tag.lower()) not in _UNWRAPPED_TAGS:
                if closing or tag in _BREAK_TAGS:
                    self.close(tag)
                else:
                    self.open(tag, attributes)
            if text:
                self.add_text(text)
        self.end_block()

    def add_text(self, text: str) -> None:
        current_element = self.stack[-1]
        if not current_element.hidden:
            self.pieces.append(
                html.unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", text))
                if "&" in text
                else text
            )
            self.linked_chars += len(text) * current_element.linked

    def add_node(self, tag: str, hint: int, text: str, linked_chars: int = 0) -> None:
        parent = self.stack[-1].node
        self.nodes.append(
            (parent, self.nodes[parent][1] + 1, tag, hint, text, linked_chars)
        )

    def end_block(self) -> None:
        if self.pieces:
            # Split as bytes to preserve non-ASCII whitespace such as non-breaking spaces.
            if text := b" ".join("".join(self.pieces).encode().split()).decode():
                self.add_node(TEXT, NO_HINT, text, min(self.linked_chars, len(text)))
            self.pieces, self.linked_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag == "a" and self.stack[-1].tag == "a":
            self.close("a")
        is_block = tag not in _INLINE_TAGS and tag not in _SKIPPED_TAGS
        while is_block and self.stack[-1].block in _IMPLIED_END_TAGS.get(tag, ("p",)):
            self.close(self.stack[-1].block)
        if not is_block and tag != "a" and attributes.endswith("/"):
            return
        hint = _HINT_ID_BY_WORD.get(tag, NO_HINT)
        classes = ""
        hidden = False
        if attributes and tag != "a":
            hint, classes, hidden = _parse_attributes(tag, attributes)
        _, block, node, in_link, parent_hidden = self.stack[-1]
        if tag not in _INLINE_TAGS:
            block = tag if is_block else None
        hidden = hidden or parent_hidden or tag in _SKIPPED_TAGS
        if is_block and not hidden:
            self.end_block()
            node = len(self.nodes)
            self.add_node(tag, hint, classes)
        self.stack.append(_OpenElement(tag, block, node, in_link or tag == "a", hidden))
        self.open_tags[tag] = self.open_tags.get(tag, 0) + 1

    def close(self, tag: str) -> None:
        if not self.open_tags.get(tag):
            if (tag in _BREAK_TAGS or tag == "p") and not self.stack[-1].hidden:
                self.end_block()
            return
        while True:
            if self.stack[-1].node != self.stack[-2].node:
                self.end_block()
            closed_tag = self.stack.pop().tag
            self.open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return


class Forest:
    """Parsed trees for a batch of pages, stored as flat per-node arrays in document order.

    `texts` holds the text for leaves and the class for elements. The subtree of node `i` spans `[i, ends[i])`.
    """

    def __init__(self, pages: Iterable[str | None]):
        nodes: list[tuple] = []
        for page in pages:
            _TreeBuilder(nodes).read(page or "")
        parents, depths, tags, hints, self.texts, linked_chars = zip(*nodes)
        self.parents, self.depths, self.hints, self.linked_chars = map(
            np.array, (parents, depths, hints, linked_chars)
        )
        tag_ids: dict[str, int] = {}
        self.tags = np.array([tag_ids.setdefault(tag, len(tag_ids)) for tag in tags])
        self.tag_names = list(tag_ids)
        self.roots, self.pages = (
            np.flatnonzero(self.depths == 0),
            np.cumsum(self.depths == 0) - 1,
        )
        self.is_text = self.has_tag({TEXT})
        self.chars = np.fromiter(map(len, self.texts), np.int64) * self.is_text
        self.levels = np.split(
            np.argsort(self.depths, kind="stable"),
            np.cumsum(np.bincount(self.depths))[:-1],
        )
        self.ends = np.arange(1, len(nodes) + 1)
        for level in self.levels[:0:-1]:
            np.maximum.at(self.ends, self.parents[level], self.ends[level])

    def has_tag(self, names: Iterable[str]) -> np.ndarray:
        return np.array([name in names for name in self.tag_names])[self.tags]

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node's subtree, including the node itself."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def within(self, mask: np.ndarray) -> np.ndarray:
        """Return whether each node or any of its ancestors is selected by `mask`."""
        return (
            np.cumsum(mask - np.bincount(self.ends[mask], minlength=len(mask) + 1)[:-1])
            > 0
        )

    def page_texts(self, mask: np.ndarray) -> list[str]:
        """Return one string per page, joining the text blocks selected by `mask` with newlines."""
        blocks: list[list[str]] = [[] for _ in self.roots]
        nodes = np.flatnonzero(mask & self.is_text)
        for node, page in zip(nodes.tolist(), self.pages[nodes].tolist()):
            blocks[page].append(self.texts[node])
        return list(map("\n".join, blocks))
