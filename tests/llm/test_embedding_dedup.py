import math
from collections import Counter

import numpy as np
import pytest

from airside.llm import embedding_dedup, jobs
from airside.llm.cross_polytope import CrossPolytope, hadamard
from airside.llm.embedding_dedup import near_duplicate_vectors
from tests.llm.samples import (
    make_embeddings,
    find_connected_components,
    read_table_rows,
)


def brute_force_dedup(rows: list[tuple]) -> Counter:
    unit_vectors = {}
    for position, (vec_id, vector, label) in enumerate(rows):
        values = np.array(vector or [0], np.float32).astype(float)
        if None not in (vec_id, label) and np.isfinite(values).all() and values.any():
            unit_vectors[position] = (label, len(values)), values / np.linalg.norm(
                values
            )
    edges = {
        (a, b)
        for a, (key_a, unit_a) in unit_vectors.items()
        for b, (key_b, unit_b) in unit_vectors.items()
        if a != b and key_a == key_b and unit_a @ unit_b >= 0.98
    }
    degrees = Counter(a for a, _ in edges)
    components = find_connected_components(len(rows), lambda *pair: pair in edges)
    min_ids = [min(rows[member][0] for member in component) for component in components]
    return Counter(
        (row[0], degrees[i], min_ids[i], min_ids[i] == row[0])
        for i, row in enumerate(rows)
    )


def rotate_to_cosine(vectors: np.ndarray, cosine: float, rng) -> np.ndarray:
    """Return random unit vectors with exactly the given cosine similarity to the inputs."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_fast_transform_of_identity_is_hadamard_matrix():
    matrix = hadamard(np.eye(16))
    assert (np.abs(matrix) == 1).all() and (matrix @ matrix.T == 16 * np.eye(16)).all()


@pytest.mark.parametrize(
    ("dimensions", "pairs"), [(5, 1_000), (64, 10_000), (300, 1_000)]
)
def test_pairs_at_threshold_collide_and_unrelated_pairs_rarely_collide(
    dimensions, pairs
):
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((pairs, dimensions))
    buckets, rotated_buckets = map(
        CrossPolytope().buckets, (vectors, rotate_to_cosine(vectors, 0.98, rng))
    )

    def has_collision(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return ((a == b[:, :, :1]) | (b == a[:, :, :1])).any(axis=(1, 2))

    assert (~has_collision(buckets, rotated_buckets)).sum() <= 1
    assert has_collision(buckets, np.roll(rotated_buckets, 1, axis=0)).mean() < (
        0.1 if dimensions == 5 else 0.001
    )


def test_tiled_hot_cluster_matches_brute_force(spark, monkeypatch, small_limits):
    monkeypatch.setattr(embedding_dedup, "TILE_SIDE", 16)
    rng = np.random.default_rng(7)
    seeds = rng.standard_normal((40, 48))
    chain = [seeds[:1]]
    for _ in range(15):
        chain.append(rotate_to_cosine(chain[-1], 0.985, rng))
    hot_cluster = rotate_to_cosine(np.repeat(seeds[1:2], 100, axis=0), 0.99, rng)
    near = rotate_to_cosine(seeds, 0.9801, rng)
    far = rotate_to_cosine(seeds, 0.9799, rng)
    vectors = np.vstack(
        [seeds, 5 * near, far, *chain, hot_cluster, hot_cluster[:1].repeat(30, axis=0)]
    )
    ids = rng.permutation(len(vectors)).tolist()
    rows = [(n, vector, int(n % 17 == 0)) for n, vector in zip(ids, vectors.tolist())]
    assert Counter(
        near_duplicate_vectors(make_embeddings(spark, rows)).collect()
    ) == brute_force_dedup(rows)


def test_edge_case_rows_match_brute_force(spark):
    duplicates = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [3e38, 1e38],
        [1, 2, 0],
    ] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(duplicates)]
    rows += [
        (20, [1, 2], 1),
        (20, [1, 2], 1),
        (21, [2, 4], 1),
        (22, [-1, -2], 1),
        (23, [1, 2], 2),
    ]
    rows += [(24, [1, 2], None), (25, [1, 2], None), (None, [1, 2], 1)]
    rows += [(26, [0.0, 1], 3), (27, [-0.0, 1], 3)]
    assert Counter(
        near_duplicate_vectors(make_embeddings(spark, rows)).collect()
    ) == brute_force_dedup(rows)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(make_embeddings(spark, [])).collect() == []


def test_sample_data_matches_brute_force(spark, sample_dir):
    rows = read_table_rows(sample_dir, "embeddings", "vec_id", "embedding", "label")
    assert Counter(
        jobs.near_duplicate_embeddings(spark, sample_dir).collect()
    ) == brute_force_dedup(rows)
