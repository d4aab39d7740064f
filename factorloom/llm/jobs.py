"""Jobs that each apply one operator to the `documents`, `pages` or `embeddings` table and return per-row results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, floor, length, lit, transform, when

from factorloom.llm.extraction import ContentExtractor, label_by_markup
from factorloom.llm.fitting import sample_distinct
from factorloom.llm.jaccard_join import group_near_duplicates
from factorloom.llm.line_templates import TemplateConfig, drop_template_lines
from factorloom.llm.mixing import mix_sources
from factorloom.llm.packing import pack_documents
from factorloom.llm.quality_classifier import QualityClassifier
from factorloom.llm.quality_rules import apply_quality_rules
from factorloom.llm.rows import null_to_empty
from factorloom.llm.sharding import assign_shards, write_shards
from factorloom.llm.shingles import SimilarityConfig
from factorloom.llm.token_ids import Vocabulary
from factorloom.llm.url_filter import RULE_SCHEMA, apply_url_rules
from factorloom.llm.voronoi_search import is_finite, top_inner_products
from factorloom.plans.lineage import pin
from factorloom.plans.sizing import spread
from factorloom.sources.tables import read_table, create_small_table

__all__ = [
    "document_shards",
    "near_duplicate_groups",
    "nearest_embeddings",
    "packed_pieces",
    "page_texts",
    "quality_rule_verdicts",
    "quality_scores",
    "source_mix",
    "texts_without_templates",
    "url_verdicts",
]

MIX_WEIGHTS = (5, 2, 1)
# The full mix, plus nested quarter and half subsets for smaller trial training runs.
MIX_BUDGETS = (0.25, 0.5, 1.0)
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
# Site-level rules, keyed by host and path prefix. They take precedence over the patterns below.
SITE_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}
# URL patterns for gambling, adult, pharma, spam and tracking sites, and for pages without prose.
BLOCKED_PATTERNS = """
    ^casino^ ^poker^ ^free-bets^ ^porn^ ^xxx^ ||adult- ^viagra^ ^cheap-pills^ ^spam-farm^ ||ads. ||ads-
    /wp-login.php /cart/*checkout^ ^sessionid= .exe| .zip|
""".split()
_KEY_BYTES = 8


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name, declared=False)


def source_mix(
    spark: SparkSession, data_dir: str, max_repeats: int = 3, seed: int = 0
) -> DataFrame:
    """Mix sources with weights 5, 2 and 1 assigned round-robin, and report the words sampled from each document."""
    mixed = mix_sources(
        _read(spark, data_dir, "documents"), MIX_WEIGHTS, MIX_BUDGETS, max_repeats, seed
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "copies",
        "copies_by_budget",
    )


def sample_pages(pages: DataFrame, count: int) -> DataFrame:
    """Sample the `html` of approximately `count` distinct pages for training."""
    return sample_distinct(pages.select("html"), count / max(1, pages.count()))


def extract_main_text(
    pages: DataFrame, labelled: DataFrame, max_pages: int = 3000
) -> DataFrame:
    """Extract the main text of every page with an extractor fitted on at most `max_pages` labelled pages."""
    return (
        ContentExtractor.fit(labelled, max_pages)
        .extract(pages)
        .select("page_id", "url", "text", "n_chars")
    )


def page_texts(
    spark: SparkSession,
    data_dir: str,
    labelled_dir: str | None = None,
    max_pages: int = 3000,
) -> DataFrame:
    """Extract the main text of every page.

    The extractor is trained on the `html` and `text` Parquet data in `labelled_dir` if given, otherwise on a sample
    of pages whose markup identifies the article.
    """
    pages = _read(spark, data_dir, "pages")
    if labelled_dir:
        labelled = spark.read.parquet(labelled_dir)
    else:
        labelled = pin(label_by_markup(sample_pages(pages, max_pages)))
    return extract_main_text(pages, labelled, max_pages)


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, width: int = 5, percent: int = 75
) -> DataFrame:
    """Link all documents with similar word shingles, and return each one's component id and link count."""
    grouped = group_near_duplicates(
        _read(spark, data_dir, "documents"), SimilarityConfig(width, percent)
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "n_links")


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate quality rules on each document's text statistics and its share of source-level boilerplate."""
    evaluated = apply_quality_rules(spread(_read(spark, data_dir, "documents")))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "n_removed_lines"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by the best-matching site `rule`, falling back to a blocklist `pattern`."""
    site_rules = [
        (site, f"||{site}", verdict, 1) for site, verdict in SITE_RULES.items()
    ]
    pattern_rules = [(pattern, pattern, "block", 0) for pattern in BLOCKED_PATTERNS]
    evaluated = apply_url_rules(
        _read(spark, data_dir, "pages"),
        create_small_table(spark, site_rules + pattern_rules, RULE_SCHEMA),
    )
    rule = col("rule")
    is_site_rule = col("rule").isin(*SITE_RULES)
    return evaluated.select(
        "page_id",
        "host",
        "path",
        when(is_site_rule, rule).alias("rule"),
        "verdict",
        when(~is_site_rule, rule).alias("pattern"),
    )


def quality_scores(
    spark: SparkSession,
    data_dir: str,
    max_examples: int = 16_000,
    threshold: float = 0.5,
) -> DataFrame:
    """Score every document with a classifier trained on heuristic labels, and flag it as kept or rejected."""
    docs = _read(spark, data_dir, "documents")
    return (
        QualityClassifier.fit(docs, max_examples)
        .judge(docs, threshold)
        .select("doc_id", "quality_score", "kept")
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, every: int = 20, scale: int = 64
) -> DataFrame:
    """Run exact top-k inner product search on quantised embeddings, querying those whose id is a multiple of `every`."""
    quantised = transform(
        "embedding", lambda value: floor(scale * value.cast("double"))
    )
    embeddings = (
        _read(spark, data_dir, "embeddings")
        .filter(is_finite(col("embedding")))
        .withColumn("embedding", quantised)
    )
    return top_inner_products(
        embeddings.filter(col("vec_id") % every == 0), embeddings, k, skip_same_id=True
    )


def document_shards(
    spark: SparkSession, data_dir: str, shards: int = 24, shards_dir: str | None = None
) -> DataFrame:
    """Assign every document to a shard by its id, and write the shards to a new `shards_dir` if given."""
    sharded = assign_shards(_read(spark, data_dir, "documents"), shards)
    if shards_dir:
        write_shards(sharded, shards_dir)
    text_bytes = null_to_empty(col("text")).cast("binary")
    summary = {
        "size": length(text_bytes).cast("bigint") + _KEY_BYTES,
        "text_crc32": crc32(text_bytes),
        "law": lit("key"),
    }
    return sharded.withColumns(summary).select(
        "doc_id", *summary, "shard", "slot", "grown_shard"
    )


def summarize_segments(segments: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each segment's position in its document and sequence, with a checksum of its token ids."""
    checksum = crc32("token_ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_columns,
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    sequence_tokens: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack all documents into training sequences, with similar documents next to each other."""
    vocabulary = Vocabulary.read(TOKENIZER_FILE, END_OF_DOCUMENT, tokenizer_dir)
    return summarize_segments(
        pack_documents(_read(spark, data_dir, "documents"), vocabulary, sequence_tokens)
    )


def texts_without_templates(
    spark: SparkSession, data_dir: str, min_documents: int = 5
) -> DataFrame:
    """Remove from every document the lines whose template occurs in at least `min_documents` distinct texts."""
    docs = spread(_read(spark, data_dir, "documents"))
    cleaned = drop_template_lines(docs, TemplateConfig(min_documents=min_documents))
    return cleaned.select(
        "doc_id",
        "text",
        length("text").cast("bigint").alias("n_chars"),
        "n_removed_lines",
    )
