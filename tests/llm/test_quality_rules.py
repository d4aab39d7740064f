import random
from collections import Counter

from factorloom.llm.jobs import quality_rule_verdicts
from factorloom.llm.quality_rules import QualityThresholds, apply_quality_rules
from tests.llm.corpus import (
    make_document_rows,
    documents,
    sort_rows,
    make_edge_case_rows,
    make_prose,
    collect_sorted_rows,
    read_table_rows,
    with_clashing_columns,
    split_words,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_counts_match_reference_with_edge_cases_and_column_name_collisions(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("ab#é🙂  \n\t", k=rng.randrange(120))) for _ in range(300)
    ]
    text_at_threshold = f"{make_prose(1, 15)} {make_prose(2, 30)} {make_prose(1, 15)}"
    rows = (
        make_document_rows(
            [*texts, text_at_threshold, "a a a", "a a a a", "w " * 50_000]
        )
        + make_edge_case_rows()
    )
    result_df = apply_quality_rules(with_clashing_columns(documents(spark, rows)))
    assert collect_sorted_rows(
        result_df, "doc_id", "host", *COUNT_COLUMNS
    ) == sort_rows((row[0], "mine", *compute_expected_counts(row[1])) for row in rows)
    assert (
        compute_expected_counts(text_at_threshold)[-2:] == (30, False)
        and not result_df.filter("kept AND base_failed").count()
    )


def test_removes_boilerplate_only_on_hosts_where_it_is_frequent(spark, either_join):
    footer = "Subscribe to our letter, issue {}!"
    rows = [
        (
            i,
            f"{make_prose(i, 60)}\n\n{footer.format(i)}\n{footer.upper()[:-3]} 7",
            "en",
            None,
            0,
        )
        for i in range(12)
    ]
    rows += [
        (20 + i, f"{make_prose(20 + i, 60)}\n{footer.format(i)}", "en", "quiet", 0)
        for i in range(3)
    ]
    rows += [
        (
            30,
            "\n".join(footer.format(i) for i in range(5)) + "\nOwn words.",
            "en",
            None,
            0,
        )
    ]
    rows += [(40 + i, make_prose(99, 60), "en", "copies", 0) for i in range(30)]
    result_df = apply_quality_rules(
        documents(spark, rows), QualityThresholds(min_words=5, max_repeat_percent=100)
    )
    expected = [(i, f"{make_prose(i, 60)}\n", 2, True) for i in range(12)] + [
        (30, "Own words.", 5, False)
    ]
    expected += [(doc_id, text, 0, True) for doc_id, text, _, host, _ in rows if host]
    assert collect_sorted_rows(
        result_df, "doc_id", "clean_text", "n_removed_lines", "kept"
    ) == sort_rows(expected)


def test_keeps_line_at_exact_frequency_threshold(spark):
    texts = [
        f"{make_prose(i, 60)}\n{'ten' if i < 10 else 'eleven' if i < 21 else ''}"
        for i in range(300)
    ]
    result_df = apply_quality_rules(documents(spark, make_document_rows(texts)))
    assert collect_sorted_rows(result_df.filter("n_removed_lines > 0"), "doc_id") == [
        (i,) for i in range(10, 21)
    ]
    assert apply_quality_rules(documents(spark, [])).count() == 0


def test_job_counts_full_text_and_keeps_nearly_all_docs_passing_base_rules(
    spark, small_dir
):
    actual = collect_sorted_rows(
        quality_rule_verdicts(spark, small_dir), "doc_id", *COUNT_COLUMNS, "kept"
    )
    assert [row[:-1] for row in actual] == [
        (row[0], *compute_expected_counts(row[1]))
        for row in read_table_rows(small_dir, "documents")
    ]
    assert sum(row[-1] for row in actual) >= 0.99 * sum(not row[-2] for row in actual)
