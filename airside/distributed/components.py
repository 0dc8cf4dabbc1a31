"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, a random priority decides whether a node merges into a connected node or remains
a representative. The graph is expected to shrink by a constant factor each time, so even a long
chain takes a logarithmic number of iterations. Each task fully contracts its local batches of
edges, which eliminates most of the later iterations. Both sides of every join are materialized,
which lets Spark broadcast small tables and split skewed partitions.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from airside.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, given undirected edges (``a``, ``b``).

    Self-loops are ignored. Each component is identified by one of its nodes.
    """
    mappings = []
    remaining = _normalize_edges(edges)
    while not remaining.isEmpty():
        mapping = materialize(_merge_targets(remaining, step=len(mappings)), "merges")
        mappings.append(mapping)
        remaining = _normalize_edges(
            _relabel_nodes(_relabel_nodes(remaining, mapping, "a"), mapping, "b")
        )
    if not mappings:
        return edges.select(col("a").alias("node"), col("b").alias("component")).limit(
            0
        )

    # Compose the mappings in reverse, smallest first, so the large tables are read only once.
    components = mappings.pop()
    while mappings:
        components = _relabel_nodes(mappings.pop(), components, "component")
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    return materialize(
        edges.filter(col("a") != col("b")).select(endpoints).distinct(), "edges"
    )


def _merge_targets(edges: DataFrame, step: int) -> DataFrame:
    """Map each node to the lowest-priority node reachable within a batch of edges."""

    def priority(node: str) -> Column:
        return xxhash64(lit(step), node)

    # Nested so that it is pickled by value when sent to the executors.
    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = pa.concat_arrays(batch.columns[:2]).dictionary_encode()
            indices = endpoints.indices.to_numpy()
            priorities = np.empty(len(endpoints.dictionary), np.int64)
            priorities[indices] = pa.concat_arrays(batch.columns[2:])
            order = priorities.argsort()
            nodes = endpoints.dictionary.take(order)
            a, b = order.argsort()[indices].reshape(2, -1)
            parent = np.arange(len(nodes))
            while (parent[a] != parent[b]).any():
                lower, higher = np.sort([parent[a], parent[b]], axis=0)
                np.minimum.at(parent, higher, lower)
                while (parent != parent[parent]).any():
                    parent = parent[parent]
            yield pa.record_batch([nodes, nodes.take(parent)], names=["node", "first"])

    return (
        edges.select("a", "b", priority("a").alias("of_a"), priority("b").alias("of_b"))
        .mapInArrow(find_local_roots, edges.toDF("node", "first").schema)
        .groupBy("node")
        .agg(min_by("first", priority("first")).alias("component"))
    )


def _relabel_nodes(df: DataFrame, mapping: DataFrame, column: str) -> DataFrame:
    """Replace each node in ``column`` with its component from ``mapping``, if it has one."""
    lookup = mapping.select(
        col("node").alias(column), col("component").alias("_renamed")
    )
    return (
        df.join(lookup, column, "left")
        .withColumn(column, coalesce("_renamed", column))
        .select(df.columns)
    )
