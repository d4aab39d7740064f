import html
import itertools
import re

import numpy as np
import pytest

from factorloom.llm.extraction import ContentExtractor, label_by_markup
from factorloom.llm.html_trees import Forest
from factorloom.llm.jobs import page_texts
from factorloom.llm.tree_marginals import sum_product
from factorloom.sources.tables import create_small_table
from tests.llm.corpus import (
    sort_rows,
    make_prose,
    collect_sorted_rows,
    read_table_rows,
    with_clashing_columns,
)

SCHEMA = "page_id bigint, url string, html string"


def extract_expected_article(page: str) -> str:
    blocks = re.split(
        "</?(?:p|h1|br)>",
        page.partition("<article>")[2].partition("</article>")[0].replace("<b>", ""),
    )
    return "\n".join(
        " ".join(html.unescape(block).split()) for block in blocks if block.strip()
    )


@pytest.fixture(scope="module")
def extractor(spark, tiny_dir) -> ContentExtractor:
    return ContentExtractor.fit(
        label_by_markup(spark.read.parquet(f"{tiny_dir}/pages.parquet"))
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a <b>b</b>c<p>d<br>e</P>f", "a bc|d|e|f"),
        (
            "<title>t</title><script>x='</p>'</script ><style>p{}</style>a<!-- <p>b --> c<script>d",
            "a c",
        ),
        (
            "<p title='a>b' class=c>1 < 2 &amp;&lt;&#x41;&#66;&eacute;&nbsp;\t\n z",
            "1 < 2 &<ABé\u00a0 z",
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul></div></span><table><tr><td>d<td>e<tr><td>f",
            "a|b|c|d|e|f",
        ),
        (
            "a<div hidden>b<p>c</div><svg/>d<span style='display: none'>e</span><button>f</button>",
            "ad",
        ),
        ("<p hidden>a<p>b", "b"),
        ("<?xml?><!DOCTYPE x>\ufeffa<p", "\ufeffa"),
        pytest.param("&#" + "9" * 5000 + ";", "\ufffd", id="endless reference"),
    ],
)
def test_repairs_html_and_splits_it_into_blocks(page, blocks):
    forest = Forest([page])
    assert forest.page_texts(forest.is_text) == [blocks.replace("|", "\n")]


def test_sum_product_matches_brute_force_marginals():
    rng = np.random.default_rng(0)
    parents = np.array([-1, 0, 1, 1, 0, -1, 5])
    levels = [np.array([0, 5]), np.array([1, 4, 6]), np.array([2, 3])]
    unary = rng.normal(size=(7, 3))
    pairwise = rng.normal(size=(7, 3, 3))
    pairwise[:, 2, 0] = -np.inf
    nodes = np.arange(7)
    children = np.flatnonzero(parents >= 0)
    node_marginals = np.zeros((7, 3))
    edge_marginals = np.zeros((7, 3, 3))
    for states in map(np.array, itertools.product(range(3), repeat=7)):
        edge_indices = children, states[parents[children]], states[children]
        weight = np.exp(unary[nodes, states].sum() + pairwise[edge_indices].sum())
        node_marginals[nodes, states] += weight
        edge_marginals[edge_indices] += weight
    for actual, unnormalized in zip(
        sum_product(parents, levels, unary, pairwise), (node_marginals, edge_marginals)
    ):
        assert np.allclose(actual, unnormalized / node_marginals[0].sum())


def test_extracts_held_out_pages_without_semantic_tags(spark, extractor, small_dir):
    rows = read_table_rows(small_dir, "pages")
    stripped_rows = [
        (key, url, re.sub("(?:article|nav|footer|div class=.ad.)>", "div>", page))
        for key, url, page in rows
    ]
    actual = collect_sorted_rows(
        extractor.extract(create_small_table(spark, stripped_rows, SCHEMA)),
        "page_id",
        "text",
    )
    assert (
        np.mean(
            [
                text == extract_expected_article(row[2])
                for (_, text), row in zip(actual, rows)
            ]
        )
        >= 0.95
    )


def test_training_labels_determine_extracted_content(spark):
    def make_page(i: int) -> str:
        return f"<div><p>{make_prose(i, 50)}</p></div><blockquote><p>{make_prose(-i, 9)}</p></blockquote>"

    rows = [(make_page(i), make_prose(-i, 9)) for i in range(1, 20)] + [
        (None, "a"),
        (make_page(1), None),
        ("", ""),
    ]
    quote_extractor = ContentExtractor.fit(
        create_small_table(spark, rows, "html string, text string")
    )
    assert collect_sorted_rows(
        quote_extractor.extract(
            create_small_table(spark, [(make_page(77),)], "html string")
        ),
        "text",
    ) == [(make_prose(-77, 9),)]


def test_handles_edge_cases_and_column_name_collisions(spark, extractor):
    lines = [make_prose(i, 30) for i in range(5000)]
    long_page = f"<nav><a href=x>Home</a></nav><article><h1>Title</h1><p>{'<p>'.join(lines)}</article>"
    rows = [
        (None, None, None),
        (1, "u", ""),
        (2, None, "<script>1</script>"),
        *[(3, "u", long_page)] * 2,
    ]
    extracted_df = extractor.extract(
        with_clashing_columns(
            create_small_table(spark, rows, SCHEMA)
        ).withColumnRenamed("id", "text")
    )
    expected_texts = [
        (key, "\n".join(["Title", *lines]) if key == 3 else "") for key, _, _ in rows
    ]
    assert collect_sorted_rows(extracted_df, "page_id", "text", "n_chars") == sort_rows(
        (key, text, len(text)) for key, text in expected_texts
    )
    assert (
        extractor.extract(
            create_small_table(spark, [(4, "u", "<div>" * 20_000 + "deep")], SCHEMA)
        )
        .first()
        .page_id
        == 4
    )
    invalid_utf8_df = spark.sql(
        "SELECT concat('<article><h1>a', string(x'FF'), '</h1><p>b</article>') AS html"
    )
    assert extractor.extract(invalid_utf8_df).first().text == "a\ufffd\nb"


def test_extracts_nothing_without_training_examples(spark):
    empty_df = create_small_table(spark, [], SCHEMA)
    untrained_extractor = ContentExtractor.fit(label_by_markup(empty_df))
    assert untrained_extractor.extract(empty_df).count() == 0
    assert collect_sorted_rows(
        untrained_extractor.extract(
            create_small_table(spark, [(1, "u", "<p>a")], SCHEMA)
        ),
        "text",
    ) == [("",)]


def test_job_extracts_every_article(spark, small_dir):
    articles = [
        (key, url, extract_expected_article(page))
        for key, url, page in read_table_rows(small_dir, "pages")
    ]
    expected = [(key, url, text, len(text)) for key, url, text in articles]
    assert collect_sorted_rows(page_texts(spark, small_dir, max_pages=60)) == expected
