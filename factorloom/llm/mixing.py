"""Mix sources to target weights with hash-based sampling, without sorting or shuffling the documents.

Each document gets a sampling hash (`draw`). A source's target is met by a number of full epochs, plus the documents
whose hash is below a threshold. The threshold is found by summing word counts per source and hash bucket: the bucket
where the cumulative sum crosses the target is subdivided repeatedly, until it contains a single hash value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import cycle

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    element_at,
    explode,
    lit,
    shiftright,
    shiftrightunsigned,
    transform,
    xxhash64,
)

from factorloom.llm.rows import AliasedFrame
from factorloom.llm.words import word_count
from factorloom.plans.joins import join_null_safe
from factorloom.plans.lineage import pin
from factorloom.plans.sizing import collect_bounded
from factorloom.sources.tables import create_small_table

Source = str | None
MAX_SOURCES = 200_000
_HASH_BITS = 60
_BUCKET_BITS = 12


def allocate_budget(
    budget: Fraction, weights: Mapping[Source, float], limits: Mapping[Source, Fraction]
) -> dict[Source, Fraction]:
    """Allocate a budget by weight, redistributing any excess over a source's limit to the others, also by weight."""
    positive_weights = {
        source: Fraction(weights[source])
        for source in limits
        if weights.get(source, 0) > 0
    }
    remaining_weight = sum(positive_weights.values())
    targets = dict.fromkeys(limits, Fraction(0))
    for source in sorted(
        positive_weights, key=lambda source: limits[source] / positive_weights[source]
    ):
        targets[source] = min(
            limits[source], budget * positive_weights[source] / remaining_weight
        )
        budget -= targets[source]
        remaining_weight -= positive_weights[source]
    return targets


def _compute_sampling_thresholds(
    doc_sizes: DataFrame, target_words: Mapping[tuple[Source, int], float]
) -> dict[tuple[Source, int], int]:
    """For each source and budget, find the hash threshold whose sampled word count is closest to the target."""
    thresholds = dict.fromkeys(target_words, 0)
    search_ranges = [
        (*key, 0, 2**_HASH_BITS, words) for key, words in target_words.items() if words
    ]
    shift = _HASH_BITS
    while search_ranges:
        shift -= _BUCKET_BITS
        schema = "source string, budget int, low bigint, high bigint, wanted double"
        joined = join_null_safe(
            doc_sizes,
            broadcast(
                create_small_table(doc_sizes.sparkSession, search_ranges, schema)
            ),
            ["source"],
        )
        preceding_words = F.sum("size").over(
            Window.partitionBy("source", "budget").orderBy("low")
        ) - col("size")
        boundaries = (
            joined.filter(col("draw").between(col("low"), col("high")))
            .groupBy("source", "budget", "wanted", shiftright("draw", shift))
            .agg(
                F.min("draw").alias("low"),
                F.max("draw").alias("high"),
                F.sum("size").alias("size"),
            )
            .select(
                "source",
                "budget",
                "low",
                "high",
                (col("wanted") - preceding_words).alias("wanted"),
                "size",
            )
            .filter((col("wanted") > 0) & (col("wanted") <= col("size")))
        )
        buckets = collect_bounded(boundaries, len(search_ranges), "boundary buckets")
        search_ranges = []
        for source, budget, low, high, words, size in zip(
            *buckets.to_pydict().values()
        ):
            if low < high:
                search_ranges.append((source, budget, low, high, words))
            else:
                thresholds[source, budget] = low + (2 * words >= size)
    return thresholds


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Source, float] | Sequence[float],
    budgets: Sequence[float] = (1.0,),
    max_repeats: int = 3,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Compute how many times to sample each document, so that each source contributes its share of the words.

    `weights` maps sources to weights; omitted sources are not sampled. A sequence is instead assigned round-robin
    to the sources in code point order. `budgets` are mix sizes, as fractions of the total word count. Mixes are
    nested: a smaller mix never samples a document more often than a larger one. No source is repeated more than
    `max_repeats` times.

    Adds `size` in words, `source_size`, `copies_by_budget` and, for the last budget, the source's `target` and the
    document's `copies`, replacing existing columns with those names. Each source is within half a document of its
    target.

    Null is treated as its own source and sorts last. Null and blank texts have size 0, and a source with only such
    texts is not sampled. Texts are never truncated. Rows with the same key (including null) and text have the same
    hash, so they are sampled together. Empty input gives empty output. More than `MAX_SOURCES` sources is an error.
    """
    aliased = AliasedFrame(docs)
    sampling_hash = shiftrightunsigned(
        xxhash64(lit(seed), aliased[key], aliased[text]), 64 - _HASH_BITS
    )
    rows = aliased.rows.withColumns(
        {
            "source": aliased[source].cast("string"),
            "draw": sampling_hash,
            "size": word_count(aliased[text]),
        }
    )
    doc_sizes = pin(rows.select("source", "draw", "size"))
    totals = collect_bounded(
        doc_sizes.groupBy("source").agg(F.sum("size")), MAX_SOURCES, "sources"
    )
    source_sizes = dict(zip(*totals.to_pydict().values()))
    if not isinstance(weights, Mapping):
        weights = dict(
            zip(
                sorted(source_sizes, key=lambda name: (name is None, name)),
                cycle(weights),
            )
        )

    limits = {name: Fraction(max_repeats * size) for name, size in source_sizes.items()}
    targets = [
        allocate_budget(Fraction(budget) * sum(source_sizes.values()), weights, limits)
        for budget in budgets
    ]
    budget_indices = range(len(budgets))
    epochs = {
        (name, i): targets[i][name] // max(1, size)
        for name, size in source_sizes.items()
        for i in budget_indices
    }
    remainders = {
        (name, i): float(targets[i][name] - n_epochs * source_sizes[name])
        for (name, i), n_epochs in epochs.items()
    }
    thresholds = _compute_sampling_thresholds(doc_sizes, remainders)
    quotas = (
        (
            name,
            size,
            float(targets[-1][name]),
            [(epochs[name, i], thresholds[name, i]) for i in budget_indices],
        )
        for name, size in source_sizes.items()
    )
    schema = "source string, source_size bigint, target double, quotas array<struct<passes: int, threshold: bigint>>"
    with_quotas = join_null_safe(
        rows,
        broadcast(create_small_table(docs.sparkSession, quotas, schema)),
        ["source"],
    )
    copies = transform(
        "quotas",
        lambda quota: quota.passes + (col("draw") < quota.threshold).cast("int"),
    )
    return aliased.release(
        with_quotas,
        "size",
        "source_size",
        "target",
        copies=element_at(copies, -1),
        copies_by_budget=copies,
    )


def materialize_mix(
    docs: DataFrame, weights: Mapping[Source, float] | Sequence[float], **options
) -> DataFrame:
    """Return each row of `docs`, unchanged, as many times as `mix_sources` samples it with these arguments."""
    aliased = AliasedFrame(docs)
    default_columns = {"key": "doc_id", "text": "text", "source": "source"}
    aliases = {
        param: aliased.alias(options.get(param, name))
        for param, name in default_columns.items()
    }
    mixed = mix_sources(aliased.rows, weights, **(options | aliases))
    return aliased.release(
        mixed.withColumn("copy", explode(array_repeat(lit(0), "copies")))
    )
