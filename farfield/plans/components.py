"""Connected components of a large edge list, by repeated contraction of bounded chunks."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farfield.functions.arrays import coalesce_batches
from farfield.plans.staging import materialize

CHUNK_EDGES = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``a, b`` with its ``component``, the smallest reachable node ID.

    Edges with the same ``locality`` value are contracted together. The column is only a partitioning
    hint: the more connected edges share a value, the smaller the graph left for the next iteration.
    """
    return _contract_components(edges.repartition("locality"), depth=0)


def _contract_components(edges: DataFrame, depth: int) -> DataFrame:
    """Find components per chunk, then recurse on the smaller graph of roots linked by shared nodes."""
    sorted_edges = edges.sortWithinPartitions("locality").select("a", "b")
    roots = materialize(
        sorted_edges.mapInArrow(_chunk_roots, "node bigint, root bigint")
    )
    root_bounds = roots.groupBy("node").agg(
        F.min("root").alias("component"), F.max("root").alias("highest")
    )
    shared_nodes = root_bounds.filter(F.col("component") != F.col("highest"))
    root_edges = roots.join(shared_nodes, "node").select(
        F.col("root").alias("a"), F.col("component").alias("b")
    )
    root_edges = materialize(root_edges.filter(F.col("a") != F.col("b")).distinct())
    edge_count = root_edges.count()
    if not edge_count:
        return root_bounds.select("node", "component")

    # Partition by the smaller endpoint hash, reseeded at each depth, to colocate star subgraphs in one chunk.
    root_edges = root_edges.withColumn(
        "locality", F.least(*(F.xxhash64(F.lit(depth), endpoint) for endpoint in "ab"))
    )
    merged = _contract_components(
        root_edges.repartition(math.ceil(edge_count / CHUNK_EDGES), "locality"),
        depth + 1,
    )
    merged = merged.select(
        F.col("node").alias("component"), F.col("component").alias("merged")
    )
    return root_bounds.join(merged, "component", "left").select(
        "node", F.coalesce("merged", "component").alias("component")
    )


def _chunk_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in coalesce_batches(batches, CHUNK_EDGES):
        nodes, endpoints = np.unique(
            np.column_stack([edges["a"], edges["b"]]), return_inverse=True
        )
        yield pa.record_batch(
            {
                "node": nodes,
                "root": nodes[
                    merge_roots(np.arange(len(nodes)), endpoints.reshape(-1, 2))
                ],
            }
        )


def merge_roots(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable from each node after adding ``edges``. May mutate ``roots``.

    Vectorized union-find: attaches each edge's larger root to its smaller one until no edge joins two roots.
    """
    while len(edges := roots[edges[roots[edges[:, 0]] != roots[edges[:, 1]]]]):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
