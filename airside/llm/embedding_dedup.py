"""Near-duplicate embedding detection using cross-polytope LSH, verifying every candidate pair.

Identical vectors are first deduplicated into a single node. In each hash table, a node is indexed
in its primary bucket and probes a few more. Only bucket ids are shuffled until collisions are
known; vectors are then joined to the colliding buckets, in tiles of bounded size. A pair is counted
only at its first collision, so a tile emits a count and one edge per node rather than the pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    floor,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    xxhash64,
)

from airside.distributed.skew import join_many_to_one, shuffle_partition_count
from airside.llm.arrays import list_array
from airside.llm.cross_polytope import CrossPolytope
from airside.llm.duplicate_classes import assign_component_ids, union_sets
from airside.llm.vectors import assign_tiles, is_valid_vector, to_matrix
from airside.sources.scratch import materialize

# Target number of nodes on each side (indexed and query) of a bucket tile.
TILE_SIDE = 512

_DIGEST = ["digest_a", "digest_b"]


def near_duplicate_vectors(
    rows: DataFrame, min_cosine: float = 0.98, lsh: CrossPolytope = CrossPolytope()
) -> DataFrame:
    """Find near-duplicates; return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row.

    Rows match if they have the same non-null ``label`` and equal-length ``embedding`` values with
    a cosine similarity of at least ``min_cosine`` in double precision. There are no false
    positives. The default LSH settings miss fewer than one in 10,000 pairs at a similarity of
    0.98, and fewer above it; a lower ``min_cosine`` needs more tables or fewer hashes.
    ``component_id`` is the smallest id in the connected component, and that row is marked ``kept``.

    A row never matches if its id is null, or its vector is null, zero or has a null or non-finite
    element. Duplicate rows match each other. Other columns are ignored.
    """
    vector = col("embedding")
    is_eligible = (
        col("vec_id").isNotNull() & col("label").isNotNull() & is_valid_vector(vector)
    )
    # Use a 128-bit digest as the join key, so rows join to their node without shuffling vectors.
    digest_cols = [xxhash64(lit(name), "label", vector).alias(name) for name in _DIGEST]
    keyed_df = rows.select(
        "vec_id", "label", vector, *digest_cols, is_eligible.alias("takes_part")
    )
    nodes_df = _build_nodes(keyed_df.filter("takes_part"), lsh)

    verified_df = _build_tiles(nodes_df, lsh).mapInArrow(
        lambda batches: _verify_candidates(batches, lsh, min_cosine),
        "node long, root long, links long",
    )
    verified_df = materialize(verified_df, "vector-links")
    components_df = assign_component_ids(
        nodes_df, verified_df.select("node", "root").toDF("a", "b")
    )
    link_counts_df = verified_df.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    node_stats_df = nodes_df.join(components_df, "node").join(
        link_counts_df, "node", "left"
    )
    node_stats_df = node_stats_df.select(
        *_DIGEST, n_links.alias("n_links"), "component_id"
    )
    node_stats_df = materialize(
        node_stats_df.withColumn("takes_part", lit(True)), "vector-classes"
    )

    digests_df = materialize(keyed_df.drop("label", "embedding"), "vector-digests")
    component_id = coalesce("component_id", "vec_id")
    return join_many_to_one(
        digests_df, node_stats_df, [*_DIGEST, "takes_part"], "left"
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _build_nodes(keyed_df: DataFrame, lsh: CrossPolytope) -> DataFrame:
    """Deduplicate vectors and add their ``buckets``. Materializing keeps the node ids stable."""

    @arrow_udf("array<int>")
    def compute_buckets(vectors: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(vectors).to_numpy()
        bucket_ids = np.empty((len(vectors), lsh.tables, lsh.probes), np.int32)
        for length in np.unique(lengths):
            bucket_ids[lengths == length] = lsh.buckets(
                to_matrix(vectors.filter(lengths == length))
            )
        return list_array(
            bucket_ids.ravel(), np.arange(len(vectors) + 1) * bucket_ids[0].size
        )

    distinct_df = keyed_df.groupBy(*_DIGEST, "label", "embedding").agg(
        F.min("vec_id").alias("first_id"), count("*").alias("copies")
    )
    node_cols = {
        "buckets": compute_buckets("embedding"),
        "node": monotonically_increasing_id(),
    }
    return materialize(distinct_df.withColumns(node_cols), "distinct-vectors")


def _build_tiles(nodes_df: DataFrame, lsh: CrossPolytope) -> DataFrame:
    """Split colliding buckets into tiles, returning one row per tile.

    Each row has the hash ``table`` and arrays of query nodes (``visitors``) and indexed nodes
    (``residents``).
    """
    bucket_keys = ["label", "length", "table", "code"]
    probe = posexplode("buckets").alias("probe", "code")
    probes_df = nodes_df.select(
        "node", "label", size("embedding").alias("length"), probe
    ).withColumns(
        {
            "table": floor(col("probe") / lsh.probes),
            "at_home": col("probe") % lsh.probes == 0,
        }
    )
    collisions_df = (
        probes_df.groupBy(bucket_keys)
        .agg(count("*").alias("visitors"), count_if("at_home").alias("residents"))
        .filter((col("residents") > 0) & (col("visitors") > 1))
    )
    member = struct("node", "copies", "embedding", "buckets").alias("member")
    probes_df = join_many_to_one(
        probes_df, materialize(collisions_df, "meetings"), bucket_keys, "inner"
    )
    probes_df = probes_df.join(nodes_df.select("node", member), "node")

    query_axis = ("across", ceil(col("visitors") / TILE_SIDE))
    indexed_axis = ("down", ceil(col("residents") / TILE_SIDE))
    tile_keys = [*bucket_keys, "across", "down"]
    query_df = assign_tiles(probes_df, "node", query_axis, indexed_axis)
    indexed_df = assign_tiles(
        probes_df.filter("at_home"), "node", indexed_axis, query_axis
    )
    tile_members_df = query_df.select(
        *tile_keys, col("member").alias("visitor")
    ).unionByName(
        indexed_df.select(*tile_keys, col("member").alias("resident")),
        allowMissingColumns=True,
    )
    # An explicit partition count prevents adaptive query execution from coalescing the partitions.
    return (
        tile_members_df.repartition(shuffle_partition_count(nodes_df), *tile_keys)
        .groupBy(tile_keys)
        .agg(
            *(collect_list(side).alias(f"{side}s") for side in ("visitor", "resident"))
        )
        .filter((size("visitors") > 0) & (size("residents") > 0))
        .select("table", "visitors", "residents")
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], lsh: CrossPolytope, min_cosine: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tile_results = [
            _links_in_tile(
                table.as_py(), query_nodes.values, indexed_nodes.values, lsh, min_cosine
            )
            for table, query_nodes, indexed_nodes in zip(*batch.columns)
        ]
        columns = [np.concatenate(column) for column in zip(*tile_results)]
        yield pa.record_batch(columns, names=["node", "root", "links"])


def _links_in_tile(
    table: int,
    query_nodes: pa.Array,
    indexed_nodes: pa.Array,
    lsh: CrossPolytope,
    min_cosine: float,
) -> tuple[np.ndarray, ...]:
    """Return the nodes with new matches, their union-find roots, and newly matched row counts."""
    node_ids, row_counts, vectors, buckets = pa.concat_arrays(
        [query_nodes, indexed_nodes]
    ).flatten()
    node_ids = node_ids.to_numpy()
    row_counts = row_counts.to_numpy()
    vectors = to_matrix(vectors)
    buckets = (
        buckets.flatten().to_numpy().reshape(len(node_ids), lsh.tables, lsh.probes)
    )
    num_queries = len(query_nodes)
    norms = np.linalg.norm(vectors, axis=1)
    cosines = (
        vectors[:num_queries]
        @ vectors[num_queries:].T
        / np.outer(norms[:num_queries], norms[num_queries:])
    )
    src, dst = np.nonzero(
        (cosines >= min_cosine)
        & (node_ids[:num_queries, None] != node_ids[num_queries:])
    )
    dst += num_queries

    def probes_primary_bucket(
        query_idx: np.ndarray, target_idx: np.ndarray, table: int
    ) -> np.ndarray:
        return (buckets[query_idx, table] == buckets[target_idx, table, :1]).any(axis=1)

    for earlier_table in range(table):
        if not len(src):
            break
        is_new = ~(
            probes_primary_bucket(src, dst, earlier_table)
            | probes_primary_bucket(dst, src, earlier_table)
        )
        src, dst = src[is_new], dst[is_new]
    # Nodes that probe each other's primary bucket collide twice in this table; keep one direction.
    is_canonical = ~probes_primary_bucket(dst, src, table) | (
        node_ids[src] < node_ids[dst]
    )
    src, dst = src[is_canonical], dst[is_canonical]

    match_counts = np.bincount(
        np.append(src, dst), row_counts[np.append(dst, src)], len(node_ids)
    )
    roots = union_sets(np.arange(len(node_ids)), src, dst)
    matched_idx = np.flatnonzero(match_counts)
    return (
        node_ids[matched_idx],
        node_ids[roots[matched_idx]],
        match_counts[matched_idx].astype(np.int64),
    )
