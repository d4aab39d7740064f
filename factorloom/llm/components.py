"""Connected components: distributed large-star/small-star (Kiveris et al., 2014) and an in-memory variant."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least, lit

from factorloom.plans.lineage import pin


def local_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node ID in each node's component, given edge endpoints `left` and `right`."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    `input_edges` must have two non-null columns of any orderable type. The number of iterations grows logarithmically
    with component size. Neighbours are aggregated rather than collected into lists, so high-degree nodes are safe.
    """
    endpoint_cols = input_edges.columns
    edges = input_edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    while True:
        edges = pin(edges.filter(col("node") != col("root")).distinct())
        outgoing = edges.select(
            "node", col("root").alias("lowest"), lit(1).alias("down")
        )
        incoming = edges.select(
            col("root").alias("node"), col("root").alias("lowest"), lit(0).alias("down")
        )
        in_star = (F.max("down") == 0) | (count("*") == 1)
        nodes = pin(
            outgoing.union(incoming)
            .groupBy("node")
            .agg(F.min("lowest").alias("lowest"), in_star.alias("done"))
        )
        if not nodes.filter(~col("done")).count():
            return edges
        # Large-star: connect each node's larger neighbours to the minimum of its neighbourhood.
        root_minima = nodes.select(col("node").alias("root"), "lowest")
        edges = pin(
            edges.join(root_minima, "root").select("node", col("lowest").alias("root"))
        )
        # Small-star: connect each node and its smaller neighbours to the minimum among them.
        min_neighbours = pin(edges.groupBy("node").agg(F.min("root").alias("lowest")))
        updated_edges = edges.join(min_neighbours, "node").select(
            explode(array("node", "root")), "lowest"
        )
        edges = updated_edges.toDF("node", "root")
