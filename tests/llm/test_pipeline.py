from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from factorloom.llm.token_ids import Vocabulary
from tests.llm.corpus import (
    make_document_rows,
    documents,
    make_near_duplicates,
    make_edge_case_rows,
    make_prose,
    collect_sorted_rows,
    with_clashing_columns,
)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_every_stage_handles_edge_cases_and_column_name_collisions(
    spark, name, stage, rows
):
    docs_df = with_clashing_columns(documents(spark, rows))
    result_df = stage(spark, docs_df, "unused")
    if name == "packing":
        assert result_df.filter("start = 0").count() == len(rows)
    else:
        actual = set(
            collect_sorted_rows(
                result_df,
                "doc_id",
                "text",
                "source",
                "size",
                "Kept",
                "copies",
                "n_removed_lines",
            )
        )
        assert result_df.dtypes == docs_df.dtypes and bool(actual) == bool(rows)
        assert actual <= {
            (doc_id, text, source, *["mine"] * 4) for doc_id, text, _, source, _ in rows
        }


def test_line_and_document_deduplication_keep_one_intact_copy(spark):
    versions = make_near_duplicates(200, 9)
    cleaned_df = corpus_pipeline.drop_recurring_lines(
        spark, documents(spark, make_document_rows(versions)), "unused"
    )
    deduplicated_df = corpus_pipeline.keep_one_of_each_group(
        spark, cleaned_df, "unused"
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [(0, versions[0])]


def test_packed_output_reflects_all_pipeline_stages(spark, tmp_path):
    clean_texts = [make_prose(i, 200) for i in range(40)]
    # Synthetic low-quality documents.
    low_quality_texts = [
        make_prose(100 + i, 60).upper().replace(" ", "### ") for i in range(8)
    ]
    texts = [
        f"{text}\nRead {i} more stories like this" for i, text in enumerate(clean_texts)
    ]
    texts += [*low_quality_texts, clean_texts[3], f"{clean_texts[4]} again", None]
    rows = [
        (doc_id, text, "en", "a" if 30 <= doc_id < 40 else "b", size)
        for doc_id, text, _, _, size in make_document_rows(texts)
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    pieces = collect_sorted_rows(
        corpus_pipeline.run(spark, str(tmp_path)), "sequence_id", "offset", "token_ids"
    )
    stream = np.frombuffer(b"".join(ids for *_, ids in pieces), "<u4")
    tokenizer = Tokenizer.from_str(Vocabulary.read("byte_bpe_50k.json", 1).definition)
    restored = np.split(stream, np.flatnonzero(stream == 1) + 1)[:-1]
    text_counts = Counter(tokenizer.decode(ids[:-1].tolist()) for ids in restored)
    assert set(text_counts) <= {texts[0], *clean_texts[1:]}
    # With source weights of 5 and 2, the first source's ten documents are upsampled to 29 of the 40 samples.
    assert (
        sorted(text_counts[text] for text in clean_texts[30:]) == [2] + [3] * 9
        and text_counts.total() == 40
    )
