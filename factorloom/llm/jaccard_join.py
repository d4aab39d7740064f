"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering (Wang, Li and Feng, 2012).

Each set extends its prefix while that lowers the cost, and requires correspondingly more prefix matches (see
`shingles`). Document pairs are never materialized, since a group of near-duplicates has too many. Instead:

1. Sets with the same `home` shingle form a cluster, whose prefix is the union of its members' prefixes.
2. Clusters are joined on prefix shingles and become candidate pairs if they have enough matches.
3. Clusters are split into blocks of bounded size. Each task takes a pair of blocks (a tile), applies the prefix
   filter, verifies the remaining candidates, and returns only a spanning forest and each set's link count.

By the triangle inequality, sets close enough to the centre of a large cluster all link to each other, so they are
not compared. Cluster assignment affects only the cost, never the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from factorloom.llm.components import connected_components, local_connected_components
from factorloom.llm.rows import AliasedFrame, null_to_empty, text_id
from factorloom.llm.shingles import SimilarityConfig, profile_texts
from factorloom.llm.words import WORD_PATTERN
from factorloom.plans.batches import (
    element_row_indices,
    flatten_array_column,
    column_to_numpy,
    get_contiguous_column,
)
from factorloom.plans.joins import join_lookup
from factorloom.plans.lineage import pin

_MAX_MATRIX_CELLS = 2**21
_NODE_TYPE = pa.struct(
    {"unnamed": pa.bool_(), "id": pa.int64(), "text_id": pa.binary()}
)
_LINKS_SCHEMA = pa.schema({"node": _NODE_TYPE, "root": _NODE_TYPE, "links": pa.int64()})


@dataclass(frozen=True)
class BlockLimits:
    """Approximate maximum number of sets and shingles per block; whichever is reached first applies."""

    sets: int = 1024
    shingles: int = 2**19

    def needed(self) -> Column:
        """Return an aggregate expression for the number of blocks a group of sets requires."""
        return ceil(
            greatest(count("*") / self.sets, F.sum(size("shared")) / self.shingles)
        )


def _intersection_sizes(
    rows: np.ndarray, columns: np.ndarray, masks: Sequence[np.ndarray], n_sets: int
) -> np.ndarray:
    """Count the columns each pair of sets shares, with one mask selecting the left entries and the other the right.
    Entries must be sorted by column. They are multiplied as dense matrices, one chunk of columns at a time.
    """
    intersections = np.zeros((n_sets, n_sets), np.int64)
    chunk_size = max(1, _MAX_MATRIX_CELLS // n_sets)
    for start in range(0, columns[-1] + 1, chunk_size):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        dense = np.zeros(
            (2, n_sets, min(chunk_size, columns[-1] + 1 - start)), np.float32
        )
        for matrix, mask in zip(dense, masks):
            matrix[rows[chunk], columns[chunk] - start] = mask[chunk]
        intersections += (dense[0] @ dense[1].T).astype(np.int64)
    return intersections


def _find_links_in_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Return each `node` linked within a block or across two, with its tile-local `root` and `links` count."""
    sort_keys = [(field.name, "ascending") for field in tile["node"].type]
    tile = tile.take(pc.sort_indices(get_contiguous_column(tile, "node"), sort_keys))
    n_sets = tile.num_rows
    sizes = column_to_numpy(tile, "size")
    min_matches = column_to_numpy(tile, "matches")
    shingles, rows = flatten_array_column(tile, "shared"), element_row_indices(
        tile, "shared"
    )
    ranks = np.arange(len(rows)) - np.searchsorted(rows, np.arange(n_sets))[rows]
    shingle_order = np.argsort(shingles)
    shingles, rows, ranks = (
        shingles[shingle_order],
        rows[shingle_order],
        ranks[shingle_order],
    )

    def count_overlaps(left_mask: np.ndarray, right_mask: np.ndarray) -> np.ndarray:
        selected = np.flatnonzero(left_mask | right_mask)
        columns = np.cumsum(
            np.diff(shingles[selected], prepend=shingles[selected[0]]) != 0
        )
        return _intersection_sizes(
            rows[selected], columns, (left_mask[selected], right_mask[selected]), n_sets
        )

    matches = count_overlaps(
        ranks < column_to_numpy(tile, "indexed")[rows],
        ranks < column_to_numpy(tile, "probing")[rows],
    )
    size_ranks = np.argsort(np.argsort(sizes, kind="stable"))
    sides = column_to_numpy(tile, "side")
    candidates = (
        (size_ranks[:, None] < size_ranks)
        & (sides[:, None] == -sides)
        & (matches >= np.minimum.outer(min_matches, min_matches))
    )
    left, right = np.nonzero(candidates)
    if len(left):
        overlap = count_overlaps(
            candidates.any(axis=1)[rows], candidates.any(axis=0)[rows]
        )[left, right]
        is_linked = 100 * overlap >= percent * (sizes[left] + sizes[right] - overlap)
        left, right = left[is_linked], right[is_linked]
    copies = column_to_numpy(tile, "copies")
    nodes = tile["node"]
    link_counts = (
        np.bincount(left, copies[right], n_sets)
        + np.bincount(right, copies[left], n_sets)
    ).astype(np.int64)
    result = pa.table(
        {
            "node": nodes,
            "root": nodes.take(local_connected_components(n_sets, left, right)),
            "links": link_counts,
        }
    )
    return result.filter(link_counts > 0).cast(_LINKS_SCHEMA)


def _assign_clusters(
    sets: DataFrame, blocks: BlockLimits, core_percent: float
) -> DataFrame:
    """Assign each set a `cluster`. If a `home` group exceeds one block, sets near its most typical set form a `core`."""
    centre = max_by(struct("size", "shared"), struct("typical", "size", "node"))
    oversized = (
        sets.groupBy("home")
        .agg(blocks.needed().alias("blocks"))
        .where(col("blocks") > 1)
        .select("home")
    )
    centres = (
        join_lookup(sets, pin(oversized), ["home"], "left_semi")
        .groupBy("home")
        .agg(centre.alias("centre"))
    )
    overlap = size(array_intersect("shared", "centre.shared"))
    is_near_centre = (100 + core_percent) * overlap.cast("bigint") >= core_percent * (
        col("size") + col("centre.size")
    )
    return (
        join_lookup(sets, pin(centres), ["home"])
        .withColumn("core", col("centre").isNotNull() & is_near_centre)
        .withColumn("cluster", struct("home", "core"))
        .drop("home", "core", "centre", "typical")
    )


def _find_candidate_cluster_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Return (`cluster`, `partner`) pairs of different clusters with enough prefix matches to link, in both orders."""
    entries = sets.select(
        "*", posexplode(F.slice("shared", 1, col("probing"))).alias("rank", "shingle")
    )
    postings = entries.groupBy("shingle", "cluster").agg(
        bool_or(col("rank") < col("indexed")).alias("indexed"),
        F.min("matches").alias("matches"),
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
    )
    shared_shingles = (
        postings.groupBy("shingle").count().where(col("count") > 1).select("shingle")
    )
    postings = pin(
        join_lookup(postings, pin(shared_shingles), ["shingle"], "left_semi")
    )
    size_filter = expr(
        f"a.smallest <= b.largest AND {percent} * b.smallest <= 100 * a.largest"
    )
    pairs = (
        postings.where("indexed")
        .alias("a")
        .join(postings.alias("b"), "shingle")
        .where((col("a.cluster") != col("b.cluster")) & size_filter)
        .groupBy(col("a.cluster").alias("first"), col("b.cluster").alias("second"))
        .agg((count("*") >= F.min(least("a.matches", "b.matches"))).alias("enough"))
        .where("enough")
    )
    endpoints = col("first"), col("second")
    directed_pairs = (
        struct(src.alias("cluster"), dst.alias("partner"))
        for src, dst in (endpoints, endpoints[::-1])
    )
    return pairs.select(inline(array(*directed_pairs))).distinct()


def _find_verified_links(
    sets: DataFrame, similarity: SimilarityConfig, blocks: BlockLimits
) -> DataFrame:
    """Return rows of `node`, a `root` connected to it, and a partial `links` count to be summed per node."""
    clusters = pin(
        sets.groupBy("cluster").agg(
            blocks.needed().alias("blocks"),
            count("*").alias("sets"),
            F.sum("copies").alias("documents"),
            F.min("node").alias("root"),
        )
    )
    is_core = col("cluster.core")
    self_pairs = clusters.where((col("sets") > 1) & ~is_core).select(
        "cluster", col("cluster").alias("partner")
    )
    split_clusters = clusters.where(col("blocks") > 1).select("cluster", "blocks")
    cluster_pairs = join_lookup(
        pin(_find_candidate_cluster_pairs(sets, similarity.percent).union(self_pairs)),
        split_clusters,
        ["cluster"],
    )
    cluster_pairs = join_lookup(
        cluster_pairs, split_clusters.toDF("partner", "partner_blocks"), ["partner"]
    ).fillna(1)

    block = struct("cluster", pmod(xxhash64("node"), col("blocks")).alias("block"))
    partner_block = struct(
        col("partner").alias("cluster"), col("partner_block").alias("block")
    )
    side = when(block < partner_block, -1).when(block > partner_block, 1).otherwise(0)
    tile_links = (
        sets.join(cluster_pairs, "cluster")
        .withColumn(
            "partner_block", explode(sequence(lit(0), col("partner_blocks") - 1))
        )
        .withColumns(
            {
                "low": least(block, partner_block),
                "high": greatest(block, partner_block),
                "side": side,
            }
        )
        .select(
            "low",
            "high",
            "side",
            "node",
            "copies",
            "size",
            "shared",
            "matches",
            "probing",
            "indexed",
        )
        .groupBy("low", "high")
        .applyInArrow(
            lambda tile: _find_links_in_tile(tile, similarity.percent),
            from_arrow_schema(_LINKS_SCHEMA),
        )
    )
    core_sets = join_lookup(
        sets.where(is_core).select("cluster", "node", "copies"),
        clusters.where(is_core),
        ["cluster"],
    )
    return pin(
        tile_links.union(
            core_sets.select("node", "root", col("documents") - col("copies"))
        )
    )


def _group_similar_texts(
    aliased: AliasedFrame,
    key: str,
    text: str,
    similarity: SimilarityConfig,
    blocks: BlockLimits,
    core_percent: float,
):
    """Return one row per distinct text, with its `node`, set `size`, `links` count and component `root`."""
    texts = aliased.rows.select(
        aliased[key].cast("bigint").alias("id"), aliased[text].alias("text")
    )
    # Nodes sort by id, nulls last, so that each component's root has its smallest id.
    node = struct(isnull("id").alias("unnamed"), "id", "text_id")
    profiles = profile_texts(texts, similarity).withColumn("node", node)
    sets = profiles.where(col("prefix").isNotNull()).select(
        "node", "copies", "size", "prefix.*"
    )
    links = _find_verified_links(
        _assign_clusters(sets, blocks, core_percent), similarity, blocks
    )
    roots = connected_components(links.select("node", "root")).select(
        "node.text_id", "root"
    )
    link_counts = links.groupBy("node.text_id").agg(F.sum("links").alias("links"))
    exact_duplicate_links = when(col("size") > 0, col("copies") - 1).otherwise(0)
    return (
        profiles.join(roots, "text_id", "left")
        .join(link_counts, "text_id", "left")
        .withColumns(
            {
                "root": coalesce("root", "node"),
                "links": zeroifnull("links") + exact_duplicate_links,
            }
        )
    )


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    blocks: BlockLimits = BlockLimits(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Link all documents with similar shingle sets and label the resulting connected components.

    A document's set holds its distinct word shingles after ASCII lowercasing; a document shorter than the shingle
    width has one shingle of all its words. Adds `n_shingles`, `component_id` (the smallest integer key in the
    component) and `n_links` (the number of other rows it links to), replacing existing columns with those names.
    There are no false negatives. Shingles are compared by 64-bit hash.

    The similarity threshold is inclusive. Null, empty and blank texts have no shingles and link to nothing, not even
    their duplicates. Texts are never truncated. Every row is a separate document, so duplicate rows link to each
    other, while rows that only share a key do not. Null keys are ignored when choosing the component id, which is
    null if all of the component's keys are. Empty input gives empty output.
    """
    aliased = AliasedFrame(docs)
    # Triangle inequality: sets within half the maximum distance of a centre are within that maximum of each other.
    components = _group_similar_texts(
        aliased,
        key,
        text,
        similarity,
        blocks,
        core_percent=(100 + similarity.percent) / 2,
    )
    components = pin(
        components.select("text_id", "size", "links", col("root.id").alias("root"))
    )
    joined = aliased.rows.withColumn("text_id", text_id(aliased[text])).join(
        components, "text_id", "left"
    )
    component_id = when(col("size") > 0, col("root")).otherwise(
        aliased[key].cast("bigint")
    )
    return aliased.release(
        joined, n_shingles=col("size"), component_id=component_id, n_links=col("links")
    )


def _row_id(key: Column, text_hash: Column) -> Column:
    return struct(key.alias("id"), text_hash.alias("text_id")).alias("row")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    blocks: BlockLimits = BlockLimits(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest key, unchanged, from each component found by `group_near_duplicates`.

    Null keys sort last, and ties are broken by text hash. Texts without words belong to no component and are kept.
    Rows with the same key and text are deduplicated to an arbitrary one.
    """
    aliased = AliasedFrame(docs)
    # Link counts are not needed here, so a set that links to a centre is connected and needs no further comparison.
    components = _group_similar_texts(
        aliased, key, text, similarity, blocks, core_percent=similarity.percent
    )
    roots = components.where((col("node") == col("root")) & (col("size") > 0))
    roots = pin(
        roots.select(_row_id(col("id"), col("text_id")), lit(True).alias("is_head"))
    )
    row_id = _row_id(
        aliased[key].cast("bigint"),
        when(aliased[text].isNotNull(), text_id(aliased[text])),
    )
    # Duplicate texts have different keys, so this single shuffle avoids skew even for the largest component.
    rows = (
        aliased.rows.select("*", row_id)
        .dropDuplicates(["row"])
        .join(roots, "row", "left")
    )
    return aliased.release(
        rows.where(col("is_head") | ~null_to_empty(aliased[text]).rlike(WORD_PATTERN))
    )
