from collections import Counter

from factorloom.llm.jobs import texts_without_templates
from factorloom.llm.line_templates import drop_template_lines, find_recurring_templates
from factorloom.llm.shingles import SimilarityConfig
from tests.llm.corpus import (
    make_document_rows,
    documents,
    sort_rows,
    make_near_duplicates,
    make_edge_case_rows,
    make_prose,
    collect_sorted_rows,
    read_table_rows,
    with_clashing_columns,
)

# Fictional names.
NAMES = "Ann Bo Cy Dee Eli Fay Gus Hal".split()


def make_templated_texts() -> list[str]:
    return [
        f"Posted by {name} in the forum on {i + 1} May\n{make_prose(i, 30)}\n\n"
        f"Page {i} of 9\n{i} {i + 7} {3 * i}\nOf the {name}"
        for i, name in enumerate(NAMES)
    ]


def test_templates_mask_variable_fields_but_skip_numeric_lines_and_short_prose(
    spark, either_join
):
    docs_df = documents(spark, make_document_rows(make_templated_texts()))
    templates = collect_sorted_rows(find_recurring_templates(docs_df))
    assert templates == [
        ("Page <*> of <*>", 8),
        ("Posted by <*> in the forum on <*> May", 8),
    ]
    expected = [
        (i, f"{make_prose(i, 30)}\n\n{i} {i + 7} {3 * i}\nOf the {name}", 2)
        for i, name in enumerate(NAMES)
    ]
    assert (
        collect_sorted_rows(
            drop_template_lines(docs_df), "doc_id", "text", "n_removed_lines"
        )
        == expected
    )


def test_frequent_value_stays_wildcard_and_other_lines_in_leaf_are_kept(spark):
    texts = [
        f"Sent from {name} by the mail app\n{make_prose(i, 9)}"
        for i, name in enumerate(NAMES[:4] * 6 + NAMES[4:])
    ]
    unique_line = "Sent from afar, my letter came late"
    cleaned_df = drop_template_lines(
        documents(spark, make_document_rows([*texts, unique_line]))
    )
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == list(
        enumerate([*(make_prose(i, 9) for i in range(28)), unique_line])
    )


def test_template_requires_minimum_number_of_distinct_texts(spark):
    texts = [
        f"{make_prose(i, 9)}\n{'just four' if i < 4 else 'fully five'}"
        for i in range(9)
    ]
    texts += ["again and again\n" * 20, *[make_prose(50, 20)] * 20]
    cleaned_df = drop_template_lines(documents(spark, make_document_rows(texts)))
    assert collect_sorted_rows(cleaned_df.filter("n_removed_lines > 0"), "doc_id") == [
        (i,) for i in range(4, 9)
    ]


def test_keep_first_preserves_template_lines_for_smallest_key(spark):
    rows = [
        (key, text, "en", "a", 0)
        for key, text in zip([None, 9, 4, 7, 8, 6, 5, 10], make_templated_texts())
    ]
    cleaned_df = drop_template_lines(
        documents(spark, [*rows, (11, "Page 1 of 2", "en", "a", 0)]), keep_first=True
    )
    assert collect_sorted_rows(
        cleaned_df.filter("n_removed_lines < 2"), "doc_id", "text"
    ) == [rows[2][:2], (11, "")]


def test_keeps_near_duplicate_articles_but_drops_boilerplate_and_quotations(
    spark, either_join
):
    notice = "All rights are reserved"
    variants = make_near_duplicates(200, 9)
    unique_text = make_prose(1, 300)
    text_with_quote = f"{unique_text}\n{variants[0].splitlines()[0]}"
    texts = [
        f"{text}\n{notice}" for text in [make_prose(0, 300), *variants, text_with_quote]
    ]
    cleaned_df = drop_template_lines(
        documents(spark, make_document_rows(texts)), near_copies=SimilarityConfig()
    )
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == list(
        enumerate([texts[0], *variants, unique_text])
    )


def test_handles_edge_cases_and_column_name_collisions(spark):
    long_line = make_prose(8, 20_000)
    rows = make_edge_case_rows() + [
        (100 + i, f"{long_line} {name}\n{name}", "en", None, 0)
        for i, name in enumerate(NAMES)
    ]
    cleaned_df = drop_template_lines(with_clashing_columns(documents(spark, rows)))
    expected = [(*row[:2], 0, "mine") for row in make_edge_case_rows()]
    expected += [(100 + i, name, 1, "mine") for i, name in enumerate(NAMES)]
    assert collect_sorted_rows(
        cleaned_df, "doc_id", "text", "n_removed_lines", "removed"
    ) == sort_rows(expected)
    assert drop_template_lines(documents(spark, [])).count() == 0


def test_job_drops_all_recurring_lines_with_few_false_positives(spark, small_dir):
    original_texts = {
        key: text for key, text, *_ in read_table_rows(small_dir, "documents")
    }
    doc_freq = Counter(
        line for text in set(original_texts.values()) for line in set(text.split("\n"))
    )
    cleaned_texts = dict(
        collect_sorted_rows(texts_without_templates(spark, small_dir), "doc_id", "text")
    )
    assert all(
        doc_freq[line] < 5
        for text in cleaned_texts.values()
        for line in text.split("\n")
        if line
    )
    expected = {
        key: "\n".join(line for line in text.split("\n") if doc_freq[line] < 5)
        for key, text in original_texts.items()
    }
    assert sum(
        cleaned_texts[key] == text for key, text in expected.items()
    ) >= 0.98 * len(original_texts)
