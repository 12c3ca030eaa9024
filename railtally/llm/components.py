"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a partial aggregate and a join that Spark can split, so no task collects a whole component or all of a
node's neighbours. Between steps, each task contracts bounded batches of edges into stars, which avoids most iterations.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from railtally.llm.frames import BatchIterator, map_batches, materialize

EDGES_PER_BATCH = 500_000


def connected_components(
    edges: DataFrame, batch_size: int = EDGES_PER_BATCH
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the component's smallest id. ``edges`` has two long id columns."""

    def contract_edges(batches: BatchIterator) -> BatchIterator:
        slices = (
            batch[start : start + batch_size]
            for batch in batches
            for start in range(0, len(batch), batch_size)
        )
        for first_slice in slices:
            buffer = [first_slice]
            while sum(map(len, buffer)) < batch_size and (
                next_slice := next(slices, None)
            ):
                buffer.append(next_slice)
            nodes, roots = spanning_stars(
                *(column.to_numpy() for column in pa.Table.from_batches(buffer).columns)
            )
            yield pa.record_batch({"node": nodes, "root": roots})

    while True:
        stars = materialize(
            map_batches(edges, contract_edges, "node long, root long"), "stars"
        )
        adjacency = stars.selectExpr(
            "stack(2, node, root, root, node) AS (node, neighbour)"
        )
        min_neighbours = adjacency.groupBy("node").agg(
            expr("least(min(neighbour), node) AS lowest"),
            expr("count(*) > 1 AND min(neighbour) < node AS unsettled"),
        )
        if min_neighbours.filter("unsettled").isEmpty():
            return stars
        large_stars = adjacency.filter("neighbour > node").join(
            materialize(min_neighbours, "lowest"), "node"
        )
        edges = _small_stars(
            materialize(
                large_stars.selectExpr(
                    "neighbour AS node", "lowest AS root"
                ).distinct(),
                "stars",
            )
        )


def _small_stars(edges: DataFrame) -> DataFrame:
    """Run the small-star step: link each node and its smaller neighbours to the smallest of them."""
    min_neighbours = materialize(
        edges.groupBy("node").agg(F.min("root").alias("lowest")), "lowest"
    )
    return (
        edges.join(min_neighbours, "node")
        .selectExpr("IF(root = lowest, node, root) AS node", "lowest AS root")
        .distinct()
    )


def spanning_stars(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root node to the smallest node in its component, preserving connectivity."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    (src, dst), parent = np.split(node_indices, 2), np.arange(len(nodes))
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        src, dst = parent[src], parent[dst]
    is_leaf = parent != np.arange(len(nodes))
    return nodes[is_leaf], nodes[parent[is_leaf]]
