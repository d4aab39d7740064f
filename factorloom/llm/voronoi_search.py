"""Exact top-k inner product search using a Voronoi kNN join (based on Lu, Shen, Chen and Ooi, 2012).

1. Queries and data rows are assigned to the cell of their nearest pivot direction.
2. A cell's data are summarised by witnesses, the few rows with the largest projection onto its pivot. A query's k-th
   best score among all witnesses is a lower bound on its true k-th best.
3. A cell's queries are summarised by their maximum angle to the pivot and their minimum lower bound. A data row is
   a candidate for the cell only if its norm and its angle to the pivot allow a score that reaches that bound.
4. Neighbouring cells form groups. A row is routed only to groups where it is a candidate, and large groups are split
   into tiles of bounded size. Each tile is searched independently, and the per-tile top-k results are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from factorloom.functions.arrays import constant
from factorloom.llm.fitting import sample_distinct
from factorloom.llm.rows import AliasedFrame
from factorloom.llm.words import lengths_to_offsets
from factorloom.plans.batches import (
    Batch,
    element_row_indices,
    flatten_array_column,
    map_batches,
    column_to_numpy,
    scatter_add_rows,
)
from factorloom.plans.lineage import pin
from factorloom.plans.sizing import collect_bounded

# Limits the total vector elements across witnesses to bound the broadcast size. At least one cell is always allowed.
MAX_WITNESS_VALUES = 2**21
_SAMPLE_ROWS_PER_PIVOT = 20
_PIVOT_REFINEMENTS = 4
_MAX_SCORES_PER_BATCH = 2**21
# Bounds are relaxed by this tolerance, which far exceeds their rounding errors.
_BOUND_TOLERANCE = 1e-6


@dataclass(frozen=True)
class TileSizes:
    """Target number of queries and data rows to compare per task."""

    queries: int = 4096
    rows: int = 16384


@dataclass(frozen=True)
class _VoronoiCells:
    """Each cell's pivot, with the maximum angle and minimum score lower bound of its L2-normalized queries."""

    pivots: np.ndarray
    angles: np.ndarray
    floors: np.ndarray

    def need(self, vectors: np.ndarray, cell_ids: np.ndarray) -> np.ndarray:
        """Return a (vector, cell) mask that is true where the vector could be in the top k of a query in the cell."""
        min_angles = np.maximum(
            _angles_to_pivots(vectors, self.pivots[cell_ids]) - self.angles[cell_ids], 0
        )
        return (
            _l2_norms(vectors)[:, None] * (np.cos(min_angles) + _BOUND_TOLERANCE)
            >= self.floors[cell_ids]
        )


def _vectors(batch: Batch, dim: int) -> np.ndarray:
    """Return a batch's vectors as a matrix, zero-padded to `dim` columns."""
    values = flatten_array_column(batch, "vector")
    row_indices = element_row_indices(batch, "vector")
    vectors = np.zeros((batch.num_rows, dim), values.dtype)
    vectors[
        np.arange(dim) < np.bincount(row_indices, minlength=batch.num_rows)[:, None]
    ] = values
    return vectors


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors, axis=1)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = _l2_norms(vectors)[:, None]
    return vectors / np.where(norms > 0, norms, 1)


def _angles_to_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(_l2_normalize(vectors) @ pivots.T, -1, 1))


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products. Integer results are exact but saturate at the 64-bit limits."""
    if (
        queries.dtype.kind == "f"
        or _l2_norms(queries).max(initial=0) * _l2_norms(vectors).max(initial=0) < 2**52
    ):
        return (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(
            queries.dtype
        )
    return (
        (queries.astype(object) @ vectors.astype(object).T)
        .clip(1 - 2**63, 2**63 - 1)
        .astype(np.int64)
    )


def _top_k_indices(
    scores: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's k highest eligible scores, breaking ties by lowest column index."""
    if scores.shape[1] <= k:
        return np.nonzero(eligible)
    kth_score = np.partition(np.where(eligible, scores, scores.min()), -k, axis=1)[
        :, [-k]
    ]
    above = eligible & (scores > kth_score)
    tied = eligible & (scores == kth_score)
    return np.nonzero(
        above
        | tied
        & (tied.cumsum(axis=1, dtype=np.int32) <= k - above.sum(axis=1, keepdims=True))
    )


def _choose_pivots(data: DataFrame, n_rows: int, n_pivots: int, dim: int) -> np.ndarray:
    """Choose pivots by spherical k-means on a bounded sample. They affect performance but not the result."""
    limit = n_pivots * _SAMPLE_ROWS_PER_PIVOT
    sample = (
        sample_distinct(data.select("vector"), limit / max(1, n_rows))
        .orderBy("draw")
        .limit(limit)
        .toArrow()
    )
    directions = _l2_normalize(_vectors(sample, dim))
    directions = np.vstack([directions[directions.any(axis=1)], np.eye(1, dim)])
    pivots = directions[:n_pivots]
    for _ in range(_PIVOT_REFINEMENTS):
        sums = scatter_add_rows(
            (directions @ pivots.T).argmax(axis=1), directions, len(pivots)
        )
        pivots = np.where(sums.any(axis=1, keepdims=True), _l2_normalize(sums), pivots)
    return pivots


def _collect_witnesses(
    data: DataFrame, pivots: np.ndarray, rows_per_cell: int
) -> pa.Table:
    def assign_cells(batch: Batch) -> dict:
        projections = _vectors(batch, pivots.shape[1]) @ pivots.T
        return {"cell": projections.argmax(axis=1), "reach": projections.max(axis=1)}

    assigned_df = map_batches(
        data, assign_cells, ["id", "vector"], "cell int, reach double"
    )
    rank = row_number().over(Window.partitionBy("cell").orderBy(desc("reach"), "id"))
    witnesses_df = assigned_df.withColumn("rank", rank).filter(
        col("rank") <= rows_per_cell
    )
    return collect_bounded(witnesses_df, len(pivots) * rows_per_cell, "witnesses")


def _group_cells(pivots: np.ndarray, counts: np.ndarray, capacity: int) -> np.ndarray:
    """Assign group IDs by greedily merging the largest unassigned cell with its nearest cells, up to `capacity`."""
    groups = np.zeros(len(pivots), np.int32)
    remaining, group_id = np.flatnonzero(counts), 0
    while len(remaining):
        remaining = remaining[
            np.argsort(
                -pivots[remaining] @ pivots[remaining[counts[remaining].argmax()]],
                kind="stable",
            )
        ]
        group_size = max(
            1, np.searchsorted(np.cumsum(counts[remaining]), capacity, side="right")
        )
        groups[remaining[:group_size]] = group_id
        remaining = remaining[group_size:]
        group_id = group_id + 1
    return groups


class VoronoiJoin:
    """A kNN join that partitions queries into cells and groups, and routes data rows to their candidate `groups`."""

    def __init__(
        self,
        queries: DataFrame,
        data: DataFrame,
        k: int,
        skip_same_id: bool,
        tile_sizes: TileSizes,
    ):
        self.k = k
        self.skip_same_id = skip_same_id
        self.tiles = tile_sizes
        sizes_df = data.select(size("vector").alias("width"), lit(1).alias("rows"))
        sizes_df = sizes_df.union(queries.select(size("vector"), lit(0)))
        dim, n_rows = (
            value or 1 for value in sizes_df.agg(F.max("width"), F.sum("rows")).first()
        )
        n_pivots = max(
            1, min(math.isqrt(n_rows) // 2, 1024, MAX_WITNESS_VALUES // (dim * (k + 1)))
        )
        pivots = _choose_pivots(data, n_rows, n_pivots, dim)
        self.queries = self._locate(
            queries, pivots, _collect_witnesses(data, pivots, k + 1)
        )

        aggregations = (
            count("*").alias("count"),
            F.max("angle").alias("angle"),
            F.min("floor").alias("floor"),
        )
        stats = collect_bounded(
            self.queries.groupBy("cell").agg(*aggregations), len(pivots), "cells"
        )
        counts, angles, lower_bounds = summaries = np.zeros((3, len(pivots)))
        summaries[:, column_to_numpy(stats, "cell")] = [
            column_to_numpy(stats, name) for name in ("count", "angle", "floor")
        ]
        self.cells = _VoronoiCells(pivots, angles, lower_bounds)
        self.groups = _group_cells(pivots, counts, tile_sizes.queries)
        self.group_queries = np.bincount(self.groups, counts)
        self.data = self._route(data, np.flatnonzero(counts))

    def _locate(
        self, queries: DataFrame, pivots: np.ndarray, witnesses: pa.Table
    ) -> DataFrame:
        k, skip_same_id = self.k, self.skip_same_id
        witness_ids = column_to_numpy(witnesses, "id")
        witness_vectors = _vectors(witnesses, pivots.shape[1]).astype(np.float64)

        def assign_cells(batch: Batch) -> dict:
            vectors = _vectors(batch, pivots.shape[1])
            angles = _angles_to_pivots(vectors, pivots)
            scores = _l2_normalize(
                vectors
            ) @ witness_vectors.T - _BOUND_TOLERANCE * _l2_norms(witness_vectors)
            # All rows tie for a zero query vector, so none can be pruned.
            scores[~vectors.any(axis=1)] = -np.inf
            scores[
                skip_same_id & (column_to_numpy(batch, "id")[:, None] == witness_ids)
            ] = -np.inf
            bounds = (
                np.partition(scores, -k, axis=1)[:, -k]
                if len(witness_ids) >= k
                else np.full(len(scores), -np.inf)
            )
            return {
                "cell": angles.argmin(axis=1),
                "angle": angles.min(axis=1),
                "floor": bounds,
            }

        batch_size = max(1, _MAX_SCORES_PER_BATCH // max(1, len(witness_ids)))
        assigned_df = map_batches(
            queries,
            assign_cells,
            ["id", "vector"],
            "cell int, angle double, floor double",
            batch_size,
        )
        return pin(assigned_df.withColumn("row", monotonically_increasing_id()))

    def _route(self, data: DataFrame, active_cells: np.ndarray) -> DataFrame:
        cells = self.cells
        membership = np.eye(len(self.group_queries), dtype=np.float32)[
            self.groups[active_cells]
        ]

        def assign_groups(batch: Batch) -> dict:
            group_mask = (
                cells.need(_vectors(batch, cells.pivots.shape[1]), active_cells)
                @ membership
                > 0
            )
            offsets = lengths_to_offsets(group_mask.sum(axis=1)).astype(np.int32)
            return {
                "groups": pa.ListArray.from_arrays(offsets, np.nonzero(group_mask)[1])
            }

        routed_df = map_batches(
            data, assign_groups, ["id", "vector"], "groups array<int>"
        ).filter(size("groups") > 0)
        return pin(routed_df.withColumn("row", monotonically_increasing_id()))

    def candidates(self) -> DataFrame:
        """Return the per-tile top-k matches (`id`, `score`) for each query (`row`, `query_id`)."""
        k = self.k
        skip_same_id = self.skip_same_id
        cells = self.cells
        data = self.data.select("id", "vector", "row", explode("groups").alias("group"))
        counts = collect_bounded(
            data.groupBy("group").count(), len(self.group_queries), "groups"
        )
        group_rows = np.bincount(
            column_to_numpy(counts, "group"),
            column_to_numpy(counts, "count"),
            len(self.group_queries),
        )

        def count_buckets(sizes: np.ndarray, limit: int) -> Column:
            return constant(
                np.maximum(1, np.ceil(sizes / limit)).astype(int).tolist(),
                "array<bigint>",
            )[col("group")]

        def assign_tiles(df: DataFrame, **axes: Column) -> DataFrame:
            """Hash rows into buckets along the first axis and replicate them along the second."""
            (bucket_column, n_buckets), (replica_column, n_replicas) = axes.items()
            df = df.withColumn(bucket_column, pmod(xxhash64("row"), n_buckets))
            return df.withColumn(
                replica_column, explode(sequence(lit(0), n_replicas - 1))
            )

        def search_tile(query_table: pa.Table, data_table: pa.Table) -> pa.Table:
            data_table = data_table.sort_by("id")
            queries, vectors = (
                _vectors(table, cells.pivots.shape[1])
                for table in (query_table, data_table)
            )
            query_ids = column_to_numpy(query_table, "id")
            ids = column_to_numpy(data_table, "id")
            query_cells = column_to_numpy(query_table, "cell")
            active_cells = np.unique(query_cells)
            matches = []
            for cell, candidate_mask in zip(
                active_cells, _iter_cell_masks(cells, vectors, active_cells)
            ):
                members = np.flatnonzero(query_cells == cell)
                candidates = np.flatnonzero(candidate_mask)
                for chunk in np.array_split(
                    members,
                    min(
                        len(members),
                        len(members) * len(candidates) // _MAX_SCORES_PER_BATCH + 1,
                    ),
                ):
                    scores = _scores(queries[chunk], vectors[candidates])
                    query_idx, match_idx = _top_k_indices(
                        scores,
                        ~(skip_same_id & (query_ids[chunk, None] == ids[candidates])),
                        k,
                    )
                    matches.append(
                        (
                            chunk[query_idx],
                            candidates[match_idx],
                            scores[query_idx, match_idx],
                        )
                    )
            query_idx, match_idx, scores = map(np.concatenate, zip(*matches))
            query_columns = {
                "row": query_table["row"].take(query_idx),
                "query_id": query_ids[query_idx],
            }
            return pa.table(query_columns | {"id": ids[match_idx], "score": scores})

        n_parts = count_buckets(self.group_queries, self.tiles.queries)
        n_bands = count_buckets(group_rows, self.tiles.rows)
        queries = self.queries.withColumn(
            "group", constant(self.groups.tolist(), "array<int>")[col("cell")]
        )
        query_tiles = assign_tiles(
            queries.drop("angle", "floor"), part=n_parts, band=n_bands
        ).groupBy("group", "part", "band")
        data_tiles = (
            assign_tiles(data, band=n_bands, part=n_parts)
            .drop("row")
            .groupBy("group", "part", "band")
        )
        score_type = data.schema["vector"].dataType.elementType.simpleString()
        return query_tiles.cogroup(data_tiles).applyInArrow(
            search_tile, f"row bigint, query_id bigint, id bigint, score {score_type}"
        )


def _iter_cell_masks(
    cells: _VoronoiCells, vectors: np.ndarray, cell_ids: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield a mask of candidate vectors for each cell in `cell_ids`."""
    for start in range(0, len(cell_ids), 64):
        yield from cells.need(vectors, cell_ids[start : start + 64]).T


def filter_valid_vectors(
    dfs: Iterable[DataFrame], id_column: str, vector_column: str
) -> list[DataFrame]:
    """Return each DataFrame's valid (id, vector) rows. Elements are bigint if all inputs are integral, else double."""
    dfs = [AliasedFrame(df).select(id=id_column, vector=vector_column) for df in dfs]
    all_integral = all(
        isinstance(df.schema["vector"].dataType.elementType, IntegralType) for df in dfs
    )
    element_type = "bigint" if all_integral else "double"
    cast_columns = col("id").cast("bigint"), col("vector").cast(
        f"array<{element_type}>"
    )
    return [
        df.filter(isnotnull("id") & is_finite(col("vector"))).select(*cast_columns)
        for df in dfs
    ]


def is_finite(vector: Column) -> Column:
    """Return true for a vector without null, NaN or infinite components; otherwise false or null."""
    return forall(vector, lambda value: F.abs(value.cast("double")) < math.inf)


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    skip_same_id: bool = False,
    tile_sizes: TileSizes = TileSizes(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the k data rows with the highest inner product for each query, or all rows if there are fewer.

    The output has `query_id`, a 1-based `rank`, the data row's integer ID and `score`, which is an exact integer for
    integer vectors. Ties are broken by lowest ID. With `skip_same_id`, rows with the query's own ID are excluded.
    No other columns are read, so they cannot cause name collisions.

    Rows with a null ID, a null vector or a null or non-finite component are dropped. Short and empty vectors
    are zero-padded. Inputs are not deduplicated: each duplicate data row is ranked, and each duplicate query gets
    its own results. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    join = VoronoiJoin(
        *filter_valid_vectors([queries, data], id_column, vector_column),
        k,
        skip_same_id,
        tile_sizes,
    )
    rank = row_number().over(Window.partitionBy("row").orderBy(desc("score"), "id"))
    ranked_df = join.candidates().withColumn("rank", rank).filter(col("rank") <= k)
    return ranked_df.select("query_id", "rank", col("id").alias(id_column), "score")
