import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql.functions import col

from airside.llm import jobs, sharding
from airside.llm.sharding import assign_shards, place_by_dot_product, write_shards
from tests.llm.samples import EDGE_CASE_ROWS, documents, read_table_rows, split_words


def compute_relative_shard_loads(assignments) -> np.ndarray:
    """Return per-shard bytes, tokens and rows relative to the mean, asserting contiguous slots."""
    shards = defaultdict(list)
    for row in assignments:
        shards[row.shard].append(row)
    for rows in shards.values():
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
    loads = [
        np.sum([(row.size, row.tokens, 1) for row in rows], axis=0)
        for rows in shards.values()
    ]
    return loads / np.mean(loads, axis=0)


def test_placement_prefers_shard_with_capacity_for_dominant_resource():
    residual = np.array([[1.0, 0.2], [0.3, 1.0]])
    demands = np.array([[0.8, 0.1], [0.1, 0.6], [0.2, 0.0]])
    assert place_by_dot_product(demands, residual).tolist() == [0, 1, 1]
    assert place_by_dot_product(demands[:1], np.ones((3, 2))).tolist() == [0]


def test_tiered_parallel_assignment_balances_bytes_tokens_and_rows(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_ROWS_PER_RUN", 500)
    rng = random.Random(2)
    rows = [
        (n, f"{n}" + "x" * int(rng.lognormvariate(5, 1.3)) + " w" * rng.randrange(40))
        for n in range(5_000)
    ]
    docs_df = documents(spark, rows)
    actual = assign_shards(docs_df, 5, lane_groups=1_000).collect()
    assert (
        len(compute_relative_shard_loads(actual)) == 5
        and np.abs(compute_relative_shard_loads(actual) - 1).max() < 0.02
    )
    assert sorted(
        assign_shards(docs_df.coalesce(1), 5, lane_groups=1_000).collect()
    ) == sorted(actual)


def test_splits_only_duplicate_groups_larger_than_a_shard(spark, small_limits):
    rows = [
        (n, "hot text" if n % 3 == 0 else f"text {n % 100:03}") for n in range(1_500)
    ]
    actual = assign_shards(documents(spark, rows), 8).collect()
    shards_by_text = defaultdict(set)
    for row in actual:
        shards_by_text[rows[row.doc_id][1]].add(row.shard)
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        "hot text"
    ]
    assert np.abs(compute_relative_shard_loads(actual) - 1).max() < 0.06


def test_splits_duplicates_with_null_id_across_shards(spark):
    rows = [
        (None, "hot text") if n % 3 == 0 else (n, f"text {n:04}") for n in range(1_500)
    ]
    actual = assign_shards(documents(spark, rows), 8).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert np.abs(compute_relative_shard_loads(actual)[:, 0] - 1).max() < 0.02


def test_handles_edge_case_rows_and_empty_input(spark):
    actual = assign_shards(documents(spark, EDGE_CASE_ROWS), 40).collect()
    encoded_rows = [
        (doc_id, (text or "").encode(), len(split_words(text)))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    expected = [
        (doc_id, len(raw) + 16, word_count, zlib.crc32(raw))
        for doc_id, raw, word_count in encoded_rows
    ]
    assert Counter(row[:4] for row in actual) == Counter(expected)
    assert (
        len(compute_relative_shard_loads(actual)) > 1
        and len({row.shard for row in actual if row.doc_id == 12}) == 1
    )
    assert assign_shards(documents(spark, []), 3).collect() == []


def test_written_shards_match_assignments(spark, tmp_path):
    docs_df = documents(spark, [(n, "word " * n) for n in range(30)]).select(
        "doc_id", "text", "slot"
    )
    assignments_df = assign_shards(docs_df, 3, tokens=col("doc_id") * 2)
    write_shards(docs_df, assignments_df, str(tmp_path / "shards"))
    written_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert {
        (row.doc_id, 2 * row.text.count("word"), row.shard, row.slot)
        for row in written_rows
    } == {
        (row.doc_id, row.tokens, row.shard, row.slot)
        for row in assignments_df.collect()
    }


def test_balances_shards_and_colocates_duplicates_on_sample_data(spark, sample_dir):
    texts = dict(read_table_rows(sample_dir, "documents", "doc_id", "text"))
    actual = jobs.document_shards(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in actual) == sorted(texts)
    assert {row.shard for row in actual} == set(range(40))
    assert (
        np.abs(compute_relative_shard_loads(actual) - 1).max(axis=0) < [0.02, 0.1, 0.1]
    ).all()
    assert len({(texts[row.doc_id], row.shard) for row in actual}) == len(
        set(texts.values())
    )
