"""Turn raw documents into packed training sequences: `spark-submit corpus_pipeline.py DATA_DIR RESULT_DIR`.

Each stage consumes the full output of the previous one. Every stage except the last preserves its input columns,
including any extra ones, and empty input always produces empty output. The corpus is checkpointed as Parquet to the
shared directory between stages, so losing an executor recomputes at most the current stage.
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from factorloom.llm.jaccard_join import drop_near_duplicates
from factorloom.llm.jobs import (
    END_OF_DOCUMENT,
    MIX_WEIGHTS,
    TOKENIZER_FILE,
    summarize_segments,
)
from factorloom.llm.line_templates import drop_template_lines
from factorloom.llm.mixing import materialize_mix
from factorloom.llm.packing import pack_documents
from factorloom.llm.quality_classifier import QualityClassifier
from factorloom.llm.rows import AliasedFrame
from factorloom.llm.shingles import SimilarityConfig
from factorloom.llm.token_ids import Vocabulary
from factorloom.llm.words import WORD_PATTERN
from factorloom.plans.lineage import get_checkpoint_dir
from factorloom.session import get_session
from factorloom.sources.folders import VersionManager
from factorloom.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier fitted on them. Drops null and blank texts; does not deduplicate."""
    aliased = AliasedFrame(docs)
    classified_df = QualityClassifier.fit(docs).judge(
        aliased.rows, text=aliased.alias("text")
    )
    return aliased.release(classified_df.filter("kept"))


def drop_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove recurring template lines, drop documents left with no words, and recompute `n_chars`.

    A template is retained in the first document that contains it and in that document's near-duplicates, so a widely
    copied article reaches the next stage intact and its duplicates can still be detected. Null and blank texts pass
    through unchanged, and exact copies and duplicate rows are all treated identically.
    """
    aliased = AliasedFrame(docs)
    columns = {"key": aliased.alias("doc_id"), "text": aliased.alias("text")}
    cleaned_df = drop_template_lines(
        aliased.rows, near_copies=SimilarityConfig(), **columns
    )
    filtered_df = cleaned_df.filter(
        (col("n_removed_lines") == 0) | aliased["text"].rlike(WORD_PATTERN)
    )
    return aliased.release(filtered_df, n_chars=length(aliased["text"]).cast("bigint"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest ID, per group of exact or near-duplicates. Texts with no words are not grouped."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample (up to 3x) each source by its mix weight. Null is treated as a separate source."""
    return materialize_mix(docs, MIX_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return all sequence segments with their token IDs. Duplicates are packed separately; null text counts as empty."""
    return summarize_segments(
        pack_documents(docs, Vocabulary.read(TOKENIZER_FILE, END_OF_DOCUMENT)),
        "token_ids",
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_recurring_lines),
    ("jaccard_join", keep_one_of_each_group),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. Each checkpoint is deleted once the next stage completes."""
    checkpoint_dir = f"{get_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    versions = VersionManager(spark)
    docs = read_table(spark, sf_dir, "documents", declared=False)
    for name, stage in STAGES:
        with versions.new(f"{checkpoint_dir}/{name}") as path:
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        versions.discard_except([path])
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a corpus."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("result_dir", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(get_session(), arguments.data_dir).write.parquet(arguments.result_dir)
