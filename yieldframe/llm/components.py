"""Distributed connected components, computed without collecting the graph to the driver."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldframe.operators.joins import lookup_join
from yieldframe.runtime import Store

# Number of edges a task buffers before contracting them.
LOCAL_LINKS = 1_000_000


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Map each non-root ``node`` to the ``root`` of its component, given edges as two id columns.

    The root is the smallest reachable id. Each iteration contracts edges within each partition, then moves both
    endpoints of every edge to their smallest known neighbour. This shortens all paths at once, and repeats until the
    graph is a star forest. Neighbours are aggregated with ``min`` and never collected, so high-degree nodes are safe.
    """
    while True:
        forest = store(
            edges.toDF("node", "root").mapInArrow(
                _contract_edges, "node bigint, root bigint"
            )
        )
        if _is_star_forest(forest):
            return forest
        min_neighbours = forest.groupBy("node").agg(F.min("root").alias("lowest"))
        joined = lookup_join(
            lookup_join(forest, min_neighbours, ["node"]),
            min_neighbours.toDF("root", "beyond"),
            ["root"],
        )
        new_root = F.coalesce("beyond", "root")
        # The edge to a node's smallest neighbour keeps the node connected; its other edges move to that neighbour.
        new_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
            F.col("lowest")
        )
        edges = joined.select(new_node.alias("node"), new_root.alias("root")).distinct()


def _is_star_forest(forest: DataFrame) -> bool:
    """Check that every node has exactly one root and no root has a parent."""
    roles = forest.select("node", F.lit(True).alias("below")).union(
        forest.select("root", F.lit(False))
    )
    is_unresolved = F.bool_or("below") & (F.count("*") > 1)
    return (
        roles.groupBy("node")
        .agg(is_unresolved.alias("unsettled"))
        .filter("unsettled")
        .count()
        == 0
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        num_edges += len(batch)
        if num_edges >= LOCAL_LINKS:
            yield _to_star_edges(np.hstack(buffer))
            buffer, num_edges = [], 0
    if num_edges:
        yield _to_star_edges(np.hstack(buffer))


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Reduce a 2 x N edge array to one edge from each non-root node to the smallest id in its component."""
    ids, indices = np.unique(edges.ravel(), return_inverse=True)
    endpoints = indices.reshape(2, -1)
    parent = np.arange(len(ids))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
    is_child = parent != np.arange(len(ids))
    return pa.record_batch({"node": ids[is_child], "root": ids[parent[is_child]]})
