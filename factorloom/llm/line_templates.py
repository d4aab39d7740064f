"""Line deduplication with a fixed-depth log parse tree, based on Drain (He, Zhu, Zheng and Lyu, 2017).

Each line is routed to a leaf by its token count and then by its leading tokens. Within a leaf, a token that is
frequent at its position is a constant, and any other token is a variable field. For example,
"Posted by Ann on 3 May" and "Posted by Bo on 17 May" both become "Posted by <*> on <*> May". Constants are found
by aggregation rather than by comparing lines sequentially, so neither row order nor leaf size matters.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    array_size,
    ceil,
    col,
    collect_list,
    collect_set,
    count_distinct,
    element_at,
    explode,
    greatest,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from factorloom.functions.arrays import bind_once
from factorloom.llm.rows import AliasedFrame, text_id
from factorloom.llm.shingles import SimilarityConfig
from factorloom.llm.words import (
    WORD_PATTERN,
    TokenizedTexts,
    splitmix64,
    split_lines,
    split_words,
    make_text_udf,
    remove_lines,
)
from factorloom.plans.joins import join_lookup
from factorloom.plans.lineage import with_column_no_pushdown, pin

WILDCARD = "<*>"
# Tokens that are variable at any position: those containing a digit, email addresses and URLs.
_VARIABLE_TOKEN_PATTERN = "[0-9@]|://"
# Lines in a leaf always share their leading tokens, so a template requires this many additional constants.
_MIN_EXTRA_CONSTANTS = 2
# Enough bins to estimate similarity with a standard error of about 0.03.
_SKETCH_BINS = 256


@dataclass(frozen=True)
class TemplateConfig:
    """Settings for parsing lines and detecting recurring templates.

    The first `depth` tokens select the leaf. A template must keep at least a `similarity` fraction of its line's
    tokens, or the line is not generalized. A template is recurring if at least `min_documents` distinct texts have it.
    """

    depth: int = 2
    similarity: float = 0.5
    min_documents: int = 5

    def leaf(self, line: Column) -> Column:
        return bind_once(
            split_words(line),
            lambda words: xxhash64(
                size(words), _mask_variable_tokens(F.slice(words, 1, self.depth))
            ),
        )

    def resembles(self, template: Column) -> Column:
        return _count_constant_tokens(template) >= self.similarity * size(template)

    def form(self, line: Column) -> Column:
        """Return a line's normalized form: its tokens, with always-variable ones masked unless too few would remain."""

        def mask_if_similar(words: Column) -> Column:
            return bind_once(
                _mask_variable_tokens(words),
                lambda masked: when(self.resembles(masked), masked).otherwise(words),
            )

        return bind_once(split_words(line), mask_if_similar)

    def template(self, fields: Column) -> Column:
        """Infer the template of a normalized form from the `token` and `support` at each position.

        A constant needs at least half the form's median token support. A frequent field value therefore stays
        variable, as long as the surrounding tokens are more frequent still.
        """
        median_support = element_at(
            sort_array(fields["support"], asc=False), ceil(size(fields) / 2).cast("int")
        )

        def mask_rare_tokens(min_support: Column) -> Column:
            return transform(
                fields,
                lambda field: when(field.support >= min_support, field.token).otherwise(
                    WILDCARD
                ),
            )

        def accept_if_valid(candidate: Column) -> Column:
            extra_constants = _count_constant_tokens(
                F.slice(candidate, self.depth + 1, size(candidate))
            )
            is_valid = self.resembles(candidate) & (
                extra_constants >= _MIN_EXTRA_CONSTANTS
            )
            return when(is_valid, candidate).otherwise(fields["token"])

        candidate = bind_once(
            greatest(median_support / 2, lit(self.min_documents)), mask_rare_tokens
        )
        return array_join(bind_once(candidate, accept_if_valid), " ")


def _mask_variable_tokens(tokens: Column) -> Column:
    return transform(
        tokens,
        lambda token: when(token.rlike(_VARIABLE_TOKEN_PATTERN), WILDCARD).otherwise(
            token
        ),
    )


def _count_constant_tokens(template: Column) -> Column:
    return size(array_remove(template, WILDCARD))


def _find_candidate_lines(texts: DataFrame, config: TemplateConfig) -> DataFrame:
    """Return the lines whose leaf is large enough to contain a recurring template. This excludes most prose."""
    lines = texts.select(
        "key", "text_id", posexplode(split_lines(col("text"))).alias("number", "line")
    )
    lines = with_column_no_pushdown(
        lines.filter(col("line").rlike(WORD_PATTERN)), "leaf", config.leaf(col("line"))
    )
    frequent_leaves = pin(
        lines.groupBy("leaf")
        .count()
        .filter(col("count") >= config.min_documents)
        .select("leaf")
    )
    return pin(
        join_lookup(lines, frequent_leaves, ["leaf"], "left_semi")
        .withColumn("form", array_join(config.form(col("line")), " "))
        .select(
            "key",
            "text_id",
            "number",
            "leaf",
            "form",
            xxhash64("form").alias("form_id"),
        )
    )


def _infer_templates(lines: DataFrame, config: TemplateConfig) -> DataFrame:
    """Infer each distinct form's template. A token's support counts the leaf's lines that have it at that position."""
    forms = pin(
        lines.groupBy("leaf", "form_id", "form").agg(
            count_distinct("text_id").alias("documents")
        )
    )
    fields = forms.select(
        "*", posexplode(split("form", " ")).alias("position", "token")
    ).select(
        "form_id",
        "documents",
        "position",
        "token",
        xxhash64("leaf", "position", "token").alias("field"),
    )
    supports = fields.groupBy("field").agg(F.sum("documents").alias("support"))
    return pin(
        join_lookup(
            fields,
            pin(supports.filter(col("support") >= config.min_documents)),
            ["field"],
        )
        .fillna({"support": 0})
        .groupBy("form_id")
        .agg(
            sort_array(collect_list(struct("position", "token", "support"))).alias(
                "fields"
            )
        )
        .select("form_id", bind_once(col("fields"), config.template).alias("template"))
        .withColumn("template_id", xxhash64("template"))
    )


def _mine_templates(
    aliased: AliasedFrame, config: TemplateConfig, key: str, text: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the lines with their `template_id`, the template of each form, and the recurring templates."""
    texts = aliased.rows.select(
        aliased[key].alias("key"),
        text_id(aliased[text]).alias("text_id"),
        aliased[text].alias("text"),
    )
    lines = _find_candidate_lines(texts, config)
    templates = _infer_templates(lines, config)
    lines = join_lookup(
        lines.drop("leaf", "form"), templates.drop("template"), ["form_id"], "inner"
    )
    first_text_id = F.min(struct(isnull("key"), "key", "text_id"))["text_id"]
    template_counts = lines.groupBy("template_id").agg(
        count_distinct("text_id").alias("documents"), first_text_id.alias("first")
    )
    return (
        lines,
        templates,
        pin(template_counts.filter(col("documents") >= config.min_documents)),
    )


def find_recurring_templates(
    docs: DataFrame,
    config: TemplateConfig = TemplateConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each `template` that `drop_template_lines` would drop, with its count of distinct `documents`."""
    _, templates, recurring = _mine_templates(AliasedFrame(docs), config, key, text)
    return (
        templates.drop("form_id")
        .distinct()
        .join(recurring, "template_id")
        .select("template", "documents")
    )


def _minhash_sketches(texts: pa.Array, width: int) -> pa.Array:
    """Compute one-permutation MinHash sketches, with one byte per bin and 0 if empty (Li, Owen and Zhang, 2012)."""
    words = TokenizedTexts(texts)
    empty_sentinel = np.iinfo(np.int64).max
    shingles = splitmix64(words.windows(words.hashes(fold_case=True), width)).view(
        np.int64
    )
    min_hashes = np.full(len(texts) * _SKETCH_BINS, empty_sentinel)
    np.minimum.at(
        min_hashes, words.rows() * _SKETCH_BINS + shingles % _SKETCH_BINS, shingles
    )
    sketch_bytes = np.where(
        min_hashes < empty_sentinel, min_hashes % 255 + 1, 0
    ).astype(np.int8)
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * _SKETCH_BINS, sketch_bytes
    )


def _estimate_jaccard_percent(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two non-blank texts from their sketches, as a percentage."""
    bin_matches = array_compact(
        zip_with(left, right, lambda a, b: when((a != 0) | (b != 0), a == b))
    )
    return bind_once(
        bin_matches,
        lambda bins: try_divide(100 * size(array_remove(bins, False)), size(bins)),
    )


def _exempt_near_duplicates(
    lines_to_drop: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the lines to drop, excluding those in near-duplicates of the `first` text with the line's template."""
    sketch = make_text_udf(
        lambda batch: _minhash_sketches(batch, similarity.width), "array<tinyint>"
    )("text")
    sketches = pin(
        texts.select(
            text_id(col("text")).alias("text_id"), sketch.alias("sketch")
        ).distinct()
    )
    pairs = pin(
        lines_to_drop.groupBy("text_id", "first").agg(
            collect_set("number").alias("numbers")
        )
    )
    first_sketches = sketches.toDF("first", "first_sketch").join(
        pairs.select("first").distinct(), "first"
    )
    return (
        join_lookup(pairs, pin(first_sketches), ["first"])
        .join(sketches, "text_id")
        .filter(
            _estimate_jaccard_percent(col("sketch"), col("first_sketch"))
            < similarity.percent
        )
        .select("text_id", explode("numbers").alias("number"))
    )


def drop_template_lines(
    docs: DataFrame,
    config: TemplateConfig = TemplateConfig(),
    keep_first: bool = False,
    near_copies: SimilarityConfig | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop the lines whose template recurs across documents. Every row is returned, with its other lines unchanged.

    Overwrites the text column and adds or replaces `n_removed_lines`. With `keep_first`, each template's lines are
    kept in the text with the smallest key, so that no template is removed from the corpus entirely; null keys sort
    last, and ties are broken by text hash. With `near_copies`, they are kept in that text and in all texts whose
    estimated similarity to it meets the threshold. Use this option before near-duplicate removal, which would no
    longer detect a near-duplicate left with only its differing lines.

    Identical texts and duplicate rows count as one document and get the same result, so a text is never emptied by
    its own duplicates or by repeating a line. Null and empty texts, and lines without words, are unchanged. A text
    that loses all its lines becomes empty. Texts and lines are never truncated. Empty input gives empty output.
    """
    aliased = AliasedFrame(docs)
    lines, _, recurring = _mine_templates(aliased, config, key, text)
    lines_to_drop = join_lookup(lines, recurring, ["template_id"], "inner")
    if near_copies:
        lines_to_drop = _exempt_near_duplicates(
            lines_to_drop, aliased.select(text=text), near_copies
        )
    elif keep_first:
        lines_to_drop = lines_to_drop.filter(col("text_id") != col("first"))
    removals = pin(
        lines_to_drop.groupBy("text_id").agg(collect_set("number").alias("removed"))
    )
    joined = aliased.rows.withColumn("text_id", text_id(aliased[text])).join(
        removals, "text_id", "left"
    )
    output_columns = {
        text: remove_lines(aliased[text], col("removed")),
        "n_removed_lines": zeroifnull(array_size("removed")).cast("bigint"),
    }
    return aliased.release(joined, **output_columns)
