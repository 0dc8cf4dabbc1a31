import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from airside.llm import posting_search
from airside.llm.arrays import binary_array, lengths_to_offsets


def make_postings(weights: np.ndarray):
    """Build per-document postings from a document-term weight matrix, omitting zero weights."""
    _, terms = np.nonzero(weights)
    postings = terms << posting_search.WEIGHT_BITS | weights[weights > 0]
    return binary_array(
        postings.astype(np.uint32), lengths_to_offsets((weights > 0).sum(axis=1))
    )


@pytest.mark.parametrize("depth", [1, 20, 500])
@pytest.mark.parametrize(
    "seeds", [[0], [1], list(range(300))], ids=["empty", "one", "many"]
)
def test_seed_index_ranking_matches_brute_force(seeds, depth):
    rng = np.random.default_rng(5)
    weights = rng.integers(1, 4096, (400, 3_000))
    weights *= rng.random(weights.shape) < 60 / np.arange(1, 3_001)
    weights[::50], weights[100:140] = 0, weights[1]
    doc_indices = rng.permutation(400).astype(np.uint32)
    postings = make_postings(weights)
    shards = [
        (postings[i : i + 64], doc_indices[i : i + 64]) for i in range(0, 400, 64)
    ]

    keys = posting_search.SeedIndex(postings.take(seeds)).best(shards, depth)
    scores = np.sign(weights[seeds], dtype=float) @ weights.T
    expected = [
        doc_indices[np.lexsort((doc_indices, -seed_scores))][:depth].tolist()
        for seed_scores in scores
    ]
    assert (
        posting_search.top_match_indices([keys], len(seeds), depth).tolist() == expected
    )


def test_scoring_long_duplicate_texts_uses_bounded_memory():
    postings = make_postings(np.ones((128, 3_000), np.int64))
    index = posting_search.SeedIndex(postings)
    tracemalloc.start()
    try:
        keys = index.best([(postings, np.arange(128))], 3)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        posting_search.top_match_indices([keys], 128, 3).tolist() == [[0, 1, 2]] * 128
    )
    assert peak_bytes < 32 * 2**20


def test_repeated_searches_trigger_jvm_garbage_collection(spark, monkeypatch):
    monkeypatch.setattr(posting_search, "_RELEASE_EVERY", 2, raising=False)
    rows = list(enumerate(make_postings(np.eye(2, dtype=np.int64)).to_pylist()))
    postings_df = spark.createDataFrame(rows, "row long, postings binary")
    index = posting_search.CorpusIndex(postings_df, np.arange(2), 2, 2**20)
    assert index.neighbours([0], np.ones(2, bool), 2).tolist() == [[0, 1]]

    # Create an object that survives a GC cycle, as objects in a long-running job do.
    java = spark._jvm.java
    tenured_object = java.lang.Object()
    weak_ref = java.lang.ref.WeakReference(tenured_object)
    java.lang.System.gc()
    tenured_object._gateway_client.garbage_collect_object(
        tenured_object._target_id, enqueue=False
    )
    for _ in range(2):
        assert index.neighbours([1], np.ones(2, bool), 2).tolist() == [[1, 0]]
    assert weak_ref.get() is None


def test_prunes_used_documents_and_cleans_up_checkpoints(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", str(checkpoint_dir := tmp_path / "shared"))
    weights = np.random.default_rng(2).integers(0, 3, (60, 12))
    postings_path = tmp_path / "postings.parquet"
    pq.write_table(
        pa.table({"row": np.arange(60), "postings": make_postings(weights)}),
        postings_path,
    )
    index = posting_search.CorpusIndex(
        session.read.parquet(str(postings_path)), np.arange(60), 8, 2**20
    )

    # The seed is the last document that was used.
    for used_count, checkpoint_rows in [(5, 0), (31, 30), (35, 30), (51, 10)]:
        scores = weights @ np.sign(weights[used_count - 1])
        expected = sorted(range(used_count, 60), key=lambda n: (-scores[n], n))[:2]
        assert index.neighbours(
            [used_count - 1], np.arange(60) >= used_count, 2
        ).tolist() == [expected]
        assert (
            sum(
                pq.read_metadata(file).num_rows
                for file in checkpoint_dir.glob("*/*.parquet")
            )
            == checkpoint_rows
        )
        if checkpoint_rows:
            # Corrupt the source file so that any search that rescans the full table fails.
            postings_path.write_bytes(b"unreadable")
    index.close()
    assert postings_path.exists() and not list(checkpoint_dir.iterdir())


@pytest.mark.parametrize("split", ["128m", "300k"])
def test_balances_remaining_documents_across_partitions(spark, tmp_path, split):
    session = spark.newSession()
    num_tasks = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.files.maxPartitionBytes", split)
    doc_indices = np.arange(2_000 * num_tasks)
    weights = np.random.default_rng(4).integers(0, 3, (len(doc_indices), 150))
    postings_path = tmp_path / "postings.parquet"
    table = pa.table({"row": doc_indices, "postings": make_postings(weights)})
    pq.write_table(table, postings_path, row_group_size=500)
    index = posting_search.CorpusIndex(
        session.read.parquet(str(postings_path)), doc_indices, 512, 2**20
    )

    unused_mask = doc_indices < len(doc_indices) // 2
    scores = weights @ np.sign(weights[0])
    expected = sorted(doc_indices[unused_mask], key=lambda n: (-scores[n], n))[:5]
    assert index.neighbours([0], unused_mask, 5).tolist() == [expected]
    partition_sizes = [
        n for _, n in index._table.groupBy(spark_partition_id()).count().collect()
    ]
    assert partition_sizes == pytest.approx([1_000] * num_tasks, rel=0.05)
    index.close()


@pytest.mark.parametrize("depth", [3, 16, 25])
def test_large_shard_with_many_ties_matches_brute_force(depth):
    rng = np.random.default_rng(8)
    weights = (rng.random((203, 40)) < rng.random((203, 1)) ** 4).astype(np.int64)
    doc_indices = rng.permutation(203).astype(np.uint32)
    postings = make_postings(weights)
    shards = [(postings[:2], doc_indices[:2]), (postings[2:], doc_indices[2:])]
    keys = posting_search.SeedIndex(postings).best(shards, depth)
    scores = weights @ weights.T
    expected = [
        doc_indices[np.lexsort((doc_indices, -seed_scores))][:depth].tolist()
        for seed_scores in scores
    ]
    assert posting_search.top_match_indices([keys], 203, depth).tolist() == expected
