"""Approximate nearest neighbour search by Euclidean distance over learned partitions.

A learned router assigns each vector to its most probable partition. Each query probes its top few
partitions and ranks their vectors by exact distance. The number of probes is tuned to the minimum
that reaches the target recall against brute-force search.

Inputs need ``vec_id`` and ``embedding``; other columns are ignored. Rows are dropped if the id is
null, or if the vector is null, is zero, has a null or non-finite component, or does not have the
most common dimension in the indexed data. Rows are deduplicated by id, keeping the minimum vector.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    explode,
    expr,
    get,
    lit,
    row_number,
    size,
    xxhash64,
)

from airside.llm.arrays import list_array, lengths_to_offsets
from airside.llm.partition_router import Router, balanced_partition, fit_router
from airside.llm.tasks import broadcast_model
from airside.llm.vectors import assign_tiles, is_valid_vector, to_matrix
from airside.sources.scratch import materialize

# Approximate number of queries and vectors that a task compares at a time.
QUERY_BLOCK = 1_024
VECTOR_BLOCK = 4_096

_SAMPLED_PER_PARTITION = 24
_GRAPH_NEIGHBOURS = 10
_CANDIDATES_SCHEMA = "query_id long, vec_id long, distance double"


@dataclass(frozen=True)
class VectorIndex:
    """All valid vectors with their ``partition``, the router, and each partition's size."""

    vectors: DataFrame
    router: Router
    sizes: np.ndarray


def build_index(rows: DataFrame, sample_size: int = 16_384) -> VectorIndex:
    """Index all valid rows, training the router on a hash-based sample of up to ``sample_size``.

    The partition count is roughly the square root of the row count, capped at one partition per 24
    sampled rows. Empty input produces an empty index.
    """
    vectors = materialize(_get_valid_vectors(rows), "vectors")
    length = size("embedding").alias("length")
    length_counts = vectors.groupBy(length).count().orderBy(desc("count"), "length")
    dimensions, count = length_counts.first() or (1, 0)
    vectors = vectors.filter(size("embedding") == dimensions)

    target_partitions = min(
        math.sqrt(count), min(count, sample_size) / _SAMPLED_PER_PARTITION
    )
    halvings = int(math.log2(max(target_partitions, 1)))
    if halvings:
        router = _learn_router(
            rows.sparkSession, _sample_vectors(vectors, sample_size, 0), halvings
        )
    else:
        router = Router(np.zeros(dimensions), np.zeros((dimensions, 1)), np.zeros(1))
    router_bc = broadcast_model(rows.sparkSession, router)

    @arrow_udf("long")
    def assign_partition(embeddings: pa.Array) -> pa.Array:
        return pa.array(router_bc.value.logits(to_matrix(embeddings)).argmax(axis=1))

    indexed = materialize(
        vectors.withColumn("partition", assign_partition("embedding")), "vector-index"
    )
    return VectorIndex(indexed, router, _partition_sizes(indexed, router.partitions))


def tune_probes(
    index: VectorIndex, k: int = 10, recall: float = 0.96, sample_size: int = 512
) -> tuple[int, float]:
    """Return the minimum number of probes that reaches ``recall``, and the measured recall.

    Up to ``sample_size`` indexed vectors are used as queries. Their ground-truth ``k`` nearest
    neighbours come from a brute-force search.
    """
    queries = _sample_vectors(index.vectors, sample_size, 1)
    ground_truth = _brute_force_search(queries, index.vectors, k).select(
        "query_id", "vec_id"
    )
    neighbours = index.vectors.join(broadcast(ground_truth), "vec_id").select(
        "query_id", "partition"
    )
    neighbours = neighbours.toArrow()
    if not len(neighbours):
        return 1, 1.0
    probe_rank = np.argsort(index.router.ranking(to_matrix(queries["point"])), axis=1)
    query_idx = np.searchsorted(
        queries["id"].to_numpy(), neighbours["query_id"].to_numpy()
    )
    recalls = np.cumsum(
        np.bincount(probe_rank[query_idx, neighbours["partition"].to_numpy()])
    ) / len(neighbours)
    cutoff = int(np.searchsorted(recalls, recall))
    return cutoff + 1, float(recalls[cutoff])


def search(
    index: VectorIndex, queries: DataFrame, probes: int, k: int = 10
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``distance`` for each query's top ``k`` matches.

    The vector with the query's own id is excluded, and ties go to the smaller id. Each query
    searches ``probes`` partitions, or more if those contain too few vectors.
    """
    router_bc = broadcast_model(queries.sparkSession, index.router)
    sizes = index.sizes

    @arrow_udf("array<long>")
    def select_partitions(embeddings: pa.Array) -> pa.Array:
        ranking = router_bc.value.ranking(to_matrix(embeddings))
        ranked_sizes = sizes[ranking]
        needs_candidates = np.cumsum(ranked_sizes, axis=1) - ranked_sizes <= k
        probe_mask = ((np.arange(len(sizes)) < probes) | needs_candidates) & (
            ranked_sizes > 0
        )
        return list_array(
            ranking[probe_mask], lengths_to_offsets(probe_mask.sum(axis=1))
        )

    queries = _get_valid_vectors(queries).filter(
        size("embedding") == len(index.router.centre)
    )
    routed = materialize(
        queries.withColumn("visits", select_partitions("embedding")), "routed-queries"
    )
    query_probes = routed.select("vec_id", "embedding", explode("visits"))
    return _rerank(query_probes.toDF("id", "point", "partition"), index, k)


def _get_valid_vectors(rows: DataFrame) -> DataFrame:
    valid_rows = rows.filter(
        col("vec_id").isNotNull() & is_valid_vector(col("embedding"))
    )
    vec_id = col("vec_id").cast("long").alias("vec_id")
    return valid_rows.groupBy(vec_id).agg(F.min("embedding").alias("embedding"))


def _sample_vectors(vectors: DataFrame, count: int, seed: int) -> pa.Table:
    """Sample up to ``count`` vectors by hash and return ``id`` and ``point``, sorted by id."""
    sample = vectors.orderBy(xxhash64(lit(seed), "vec_id"), "vec_id").limit(count)
    return (
        sample.select("vec_id", "embedding").toDF("id", "point").toArrow().sort_by("id")
    )


def _learn_router(spark: SparkSession, sample: pa.Table, halvings: int) -> Router:
    nodes = spark.createDataFrame(sample).toDF("vec_id", "embedding")
    nodes = nodes.repartition(math.ceil(len(sample) / VECTOR_BLOCK))
    graph = (
        _brute_force_search(sample, nodes, _GRAPH_NEIGHBOURS)
        .select("query_id", "vec_id")
        .toArrow()
    )
    graph = graph.sort_by([("query_id", "ascending"), ("vec_id", "ascending")])
    edges = np.searchsorted(
        sample["id"].to_numpy(), [ids.to_numpy() for ids in graph.columns]
    )
    vectors = to_matrix(sample["point"])
    return fit_router(
        vectors, edges, balanced_partition(vectors, edges, halvings), 2**halvings
    )


def _partition_sizes(rows: DataFrame, partitions: int) -> np.ndarray:
    sizes = np.zeros(partitions, np.int64)
    for partition, count in rows.groupBy("partition").count().collect():
        sizes[partition] = count
    return sizes


def _brute_force_search(queries: pa.Table, vectors: DataFrame, k: int) -> DataFrame:
    """Run an exact k-NN search, broadcasting the bounded query set to avoid shuffling vectors."""
    queries_bc = broadcast_model(vectors.sparkSession, queries)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_batches = queries_bc.value.to_batches(QUERY_BLOCK)
        for batch in batches:
            for tile in product(
                query_batches, pa.table(batch).to_batches(VECTOR_BLOCK)
            ):
                yield from _find_nearest(*tile, k).to_batches()

    return _top_k(
        vectors.select("vec_id", "embedding").mapInArrow(
            search_batches, _CANDIDATES_SCHEMA
        ),
        k,
    )


def _rerank(queries: DataFrame, index: VectorIndex, k: int) -> DataFrame:
    """Rank each query's candidates by exact distance, splitting large or hot partitions into tiles."""

    def tile_axis(name: str, counts: np.ndarray, block_size: int) -> tuple[str, Column]:
        block_counts = ",".join(
            str(max(math.ceil(count / block_size), 1)) for count in counts
        )
        return name, get(expr(f"array({block_counts})"), col("partition").cast("int"))

    def search_tile(query_block: pa.Table, vector_block: pa.Table) -> pa.Table:
        return _find_nearest(query_block, vector_block, k)

    query_axis = tile_axis(
        "across", _partition_sizes(queries, len(index.sizes)), QUERY_BLOCK
    )
    vector_axis = tile_axis("down", index.sizes, VECTOR_BLOCK)
    tile_keys = ["partition", "across", "down"]
    query_groups = assign_tiles(queries, "id", query_axis, vector_axis).groupBy(
        tile_keys
    )
    vector_groups = assign_tiles(
        index.vectors, "vec_id", vector_axis, query_axis
    ).groupBy(tile_keys)
    return _top_k(
        query_groups.cogroup(vector_groups).applyInArrow(
            search_tile, _CANDIDATES_SCHEMA
        ),
        k,
    )


def _top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "distance")
    return ranked.filter(col("rank") <= k)


def _find_nearest(
    queries: pa.Table | pa.RecordBatch, vectors: pa.Table | pa.RecordBatch, k: int
) -> pa.Table:
    """Select candidates with a matrix product, then keep each query's top ``k`` by exact distance."""
    query_ids = queries["id"].to_numpy()
    vec_ids = vectors["vec_id"].to_numpy()
    results = [(query_ids[:0], vec_ids[:0], np.zeros(0))]
    if len(query_ids) and len(vec_ids):
        points = to_matrix(queries["point"])
        embeddings = to_matrix(vectors["embedding"])
        squared_norms = (embeddings**2).sum(axis=1)
        approx_scores = points @ (-2 * embeddings.T)
        approx_scores += squared_norms
        # Select k + 1 candidates, since the query's own vector may be among them.
        kth = min(k, len(vec_ids) - 1)
        tolerances = 1e-12 * (squared_norms.max() + (points**2).sum(axis=1))
        for query_id, point, scores, tolerance in zip(
            query_ids, points, approx_scores, tolerances
        ):
            candidates = np.flatnonzero(
                scores <= np.partition(scores, kth)[kth] + tolerance
            )
            candidates = candidates[vec_ids[candidates] != query_id]
            distances = np.sqrt(((embeddings[candidates] - point) ** 2).sum(axis=1))
            top_k = np.lexsort((vec_ids[candidates], distances))[:k]
            results.append(
                (
                    np.full(len(top_k), query_id),
                    vec_ids[candidates[top_k]],
                    distances[top_k],
                )
            )
    columns = [np.concatenate(column) for column in zip(*results)]
    return pa.table(columns, names=["query_id", "vec_id", "distance"])
