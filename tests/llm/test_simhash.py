import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from airside.llm import jobs
from airside.llm.simhash import drop_near_duplicates, near_duplicates
from airside.llm.span_hashes import xxh64_spans
from airside.llm.trie_join import hamming_links, find_close_pairs
from airside.sources.datasets import create_dataframe_from_arrays
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    find_connected_components,
    read_table_rows,
    split_words,
)


def reference_fingerprint(text: str | None) -> int:
    words = split_words(text)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_clusters(rows: list[tuple]) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = find_connected_components(
        len(rows), lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    )
    component_ids = [
        min({rows[i][0] for i in component} - {None}, default=None)
        for component in components
    ]
    return [
        (row[0], *values) for row, *values in zip(rows, fingerprints, component_ids)
    ]


def make_clustered_keys() -> list[int]:
    """Generate chains of similar keys, a dense cluster with a long shared prefix, and boundary values."""
    rng = random.Random(5)
    keys = {0, 1, 2**63, 2**64 - 1, 2**64 - 8}
    for _ in range(25):
        key = rng.getrandbits(64)
        for _ in range(12):
            key ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            keys.add(key)
    cluster_base = rng.getrandbits(64)
    return sorted(
        keys
        | {cluster_base ^ rng.getrandbits(56) & 0xF000F0_00F0000F for _ in range(120)}
    )


def test_span_hashes_match_xxhash_for_all_lengths():
    data = np.random.default_rng(8).integers(256, size=70, dtype=np.uint8)
    starts, ends = np.triu_indices(71)
    expected = [xxh64_intdigest(data[a:b].tobytes(), 42) for a, b in zip(starts, ends)]
    assert xxh64_spans(data, starts, ends, 42).tolist() == expected


@pytest.mark.parametrize("budget", [0, 1, 3, 6])
def test_original_and_rotated_tries_find_exactly_the_pairs_within_hamming_distance(
    budget,
):
    keys = make_clustered_keys()
    actual = set()
    for rotate in (lambda key: key, lambda key: (key << 32 | key >> 32) % 2**64):
        sorted_keys = np.array(sorted(map(rotate, keys)), np.uint64)
        for a, b in find_close_pairs(
            sorted_keys, [0, len(keys), 0, len(keys), 0], 0, budget
        ):
            pairs = zip(sorted_keys[a].tolist(), sorted_keys[b].tolist())
            actual |= {tuple(sorted(map(rotate, pair))) for pair in pairs}
    assert actual == {
        (a, b) for a, b in combinations(keys, 2) if (a ^ b).bit_count() <= budget
    }


def test_small_subtrees_preserve_connected_components(spark):
    keys = make_clustered_keys()
    keys_df = create_dataframe_from_arrays(
        spark, key=np.array(keys, np.uint64).view(np.int64)
    )
    links = hamming_links(keys_df, 3, subtree_keys=30).collect()
    links = {frozenset((a % 2**64, b % 2**64)) for a, b in links}
    assert find_connected_components(
        len(keys), lambda a, b: {keys[a], keys[b]} in links
    ) == find_connected_components(
        len(keys), lambda a, b: (keys[a] ^ keys[b]).bit_count() <= 3
    )


def test_near_duplicates_match_brute_force_for_edge_cases_and_hot_group(
    spark, small_limits
):
    rows = [*EDGE_CASE_ROWS, (20, LONG_TEXT + " changed"), (None, "one")]
    rows += [(doc_id, "the same text many times over") for doc_id in range(100, 130)]
    actual = near_duplicates(documents(spark, rows)).collect()
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual]
    assert Counter(actual) == Counter(reference_clusters(rows))
    components = {doc_id: component for doc_id, _, component in actual}
    assert [components[doc_id] for doc_id in (3, 4, 11, 20, 129)] == [2, 2, 1, 9, 100]


def test_deduplication_keeps_one_document_per_cluster_and_preserves_schema(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    id_counts = Counter(row.doc_id for row in deduplicated.collect())
    assert id_counts == Counter([None, -(2**63), 1, 2, *range(5, 11), 12])


def test_repeated_or_null_ids_do_not_mark_documents_as_duplicates(spark):
    expected = [(1, "a first text"), (2, "the second text"), (2, "the third text")]
    expected += [(None, "a fourth text"), (None, "a fifth text")]
    duplicates = [
        (2, "a first text"),
        (None, "the second text"),
        (None, "a fifth text"),
    ]
    actual = drop_near_duplicates(documents(spark, duplicates + expected)).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(expected)


def test_deduplication_shuffles_text_column_once(spark, capsys):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        docs = spark.createDataFrame(EDGE_CASE_ROWS[:5], "doc_id long, text string")
        drop_near_duplicates(docs).explain("formatted")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert sum("text#" in columns for columns in exchange_inputs) == 1


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_near_duplicates_match_brute_force_on_sample_data(spark, sample_dir):
    expected = reference_clusters(
        read_table_rows(sample_dir, "documents", "doc_id", "text")
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in expected
    ]
    assert sorted(jobs.near_duplicate_documents(spark, sample_dir).collect()) == sorted(
        expected
    )
