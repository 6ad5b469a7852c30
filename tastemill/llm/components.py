"""Distributed connected components, computed by reducing each component to a star graph.

Alternates the two steps from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
The small-star step groups each node's smaller neighbours and also merges any other components that connect
within the same task, which eliminates most iterations. The large-star step is a join, so the edges of a
high-degree node are spread across tasks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators.joins import lookup_join
from tastemill.runtime import materialize

EDGE_SCHEMA = "node long, root long"
EDGES_AT_ONCE = 1 << 20


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each ``node`` with its ``root``, the smallest node in its component.

    Root nodes have no row of their own. Duplicate edges, self-loops and edges with a null endpoint are ignored.
    """
    edges = pairs.select(
        F.greatest(*pairs.columns).alias("node"), F.least(*pairs.columns).alias("root")
    )
    while True:
        partitioned_edges = (
            edges.filter("node > root").repartition("node").sortWithinPartitions("node")
        )
        stars = materialize(
            partitioned_edges.mapInArrow(_merge_partition_edges, EDGE_SCHEMA)
        )
        endpoints = stars.union(stars.select("root", F.lit(None)))
        stats = endpoints.groupBy("node").agg(
            F.min("root").alias("lowest"), F.count("*").alias("degree")
        )
        updates = materialize(
            stats.filter("lowest is not null and degree > 1").selectExpr(
                "node as root", "lowest"
            )
        )
        if not updates.count():
            return stars
        edges = lookup_join(stars, updates, "root", "left").select(
            "node", F.coalesce("lowest", "root").alias("root")
        )


def to_stars(edges: np.ndarray) -> np.ndarray:
    """Reduce a ``(2, n)`` edge array to one (node, root) column per non-root node, sorted by node."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]


def _merge_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_buffer = [np.empty((2, 0), dtype=np.int64)]
    for batch in batches:
        edge_buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        if sum(edges.shape[1] for edges in edge_buffer) >= EDGES_AT_ONCE:
            stars = to_stars(np.hstack(edge_buffer))
            # Carry over the largest node, which may have more edges in the next batch.
            edge_buffer = [stars[:, -1:]]
            yield pa.record_batch(list(stars[:, :-1]), ["node", "root"])
    yield pa.record_batch(list(to_stars(np.hstack(edge_buffer))), ["node", "root"])
