import math

import numpy as np
import pytest

from airside.llm import jobs, nearest_neighbours
from airside.llm.nearest_neighbours import build_index, search, tune_probes
from airside.llm.partition_router import IMBALANCE, balanced_partition
from tests.llm.samples import make_embeddings, read_table_rows


def brute_force_neighbours(rows: list[tuple], query_ids, k: int = 10) -> list[tuple]:
    vectors = {vec_id: np.float32(vector).astype(float) for vec_id, vector in rows}
    neighbours = []
    for query_id in sorted(query_ids):
        ranked = sorted(
            (math.dist(vectors[query_id], v), n)
            for n, v in vectors.items()
            if n != query_id
        )
        neighbours += [
            (query_id, r, n, pytest.approx(d, 1e-12))
            for r, (d, n) in enumerate(ranked[:k], 1)
        ]
    return neighbours


def recall(actual, expected) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def make_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(4)
    centres = 2 * rng.standard_normal((24, 12))
    return (
        100 + centres[rng.integers(24, size=count)] + rng.standard_normal((count, 12))
    )


def test_partitioning_is_balanced_with_small_edge_cut():
    vectors = make_clustered_vectors(1_000)
    neighbours = np.linalg.norm(vectors[:, None] - vectors, axis=2).argsort(axis=1)[
        :, 1:11
    ]
    edges = np.stack([np.repeat(np.arange(1_000), 10), neighbours.ravel()])
    partition_ids = balanced_partition(vectors, edges, halvings=3)
    assert np.bincount(partition_ids).max() <= math.ceil(IMBALANCE * 1_000 / 8)
    assert (partition_ids[edges[0]] != partition_ids[edges[1]]).mean() < 0.2


def test_few_probes_reach_target_recall_on_clustered_vectors(spark):
    rows = list(enumerate(make_clustered_vectors(4_000).tolist()))
    embeddings_df = make_embeddings(spark, rows)
    index = build_index(embeddings_df, sample_size=1_500)
    probes, measured_recall = tune_probes(index, recall=0.95)
    assert index.sizes.sum() == 4_000 and index.sizes.max() < 2.5 * index.sizes.mean()
    assert measured_recall >= 0.95 and probes <= len(index.sizes) / 4
    actual = search(index, embeddings_df.filter("vec_id % 100 = 0"), probes).collect()
    assert recall(actual, brute_force_neighbours(rows, range(0, 4_000, 100))) >= 0.9


def test_ties_in_hot_partition_match_brute_force_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(nearest_neighbours, "QUERY_BLOCK", 40)
    monkeypatch.setattr(nearest_neighbours, "VECTOR_BLOCK", 30)
    rows = [(n, [1, 1] if n % 3 == 0 else [n % 7 + 1, n % 5]) for n in range(200)]
    embeddings_df = make_embeddings(spark, rows)
    index = build_index(embeddings_df)
    actual_df = search(index, embeddings_df, probes=len(index.sizes))
    assert sorted(actual_df.collect()) == brute_force_neighbours(rows, range(200))
    # A single probe yields fewer than k candidates, so the search probes more partitions.
    assert (
        search(index, embeddings_df.filter("vec_id = 1"), probes=1, k=150).count()
        == 150
    )


def test_ignores_invalid_and_duplicate_rows(spark):
    valid_rows = [(0, [1, 0]), (1, [0, 2]), (2, [3e38, -3e38]), (-100, [1e-40, 0])]
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, math.nan],
        [-math.inf, 1],
        [1, 2, 3],
    ]
    embeddings_df = make_embeddings(
        spark,
        [*valid_rows, valid_rows[1], (None, [1, 1]), *enumerate(invalid_vectors, 10)],
    )
    index = build_index(embeddings_df)
    actual_df = search(index, embeddings_df, tune_probes(index)[0])
    assert sorted(actual_df.collect()) == brute_force_neighbours(
        valid_rows, dict(valid_rows)
    )


def test_empty_index_returns_no_rows(spark):
    index = build_index(make_embeddings(spark, []))
    assert (
        search(
            index, make_embeddings(spark, [(1, [1.0])]), tune_probes(index)[0]
        ).collect()
        == []
    )


def test_recall_on_sample_data(spark, sample_dir):
    rows = read_table_rows(sample_dir, "embeddings", "vec_id", "embedding")
    expected = brute_force_neighbours(
        rows, [vec_id for vec_id, _ in rows if vec_id % 100 == 0]
    )
    actual = jobs.nearest_vectors(spark, sample_dir).collect()
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
