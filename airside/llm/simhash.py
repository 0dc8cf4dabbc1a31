"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and a trie self-join."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    row_number,
    struct,
    xxhash64,
)

from airside.distributed.skew import join_many_to_one
from airside.llm.arrays import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from airside.llm.duplicate_classes import assign_component_ids
from airside.llm.span_hashes import xxh64_spans
from airside.llm.tables import restore_columns, set_aside
from airside.llm.tasks import block_udf
from airside.llm.trie_join import hamming_links
from airside.llm.words import split_words, sanitized_text
from airside.sources.scratch import materialize

# Matches the seed of Spark's ``xxhash64``, so shingle hashes can be reproduced in SQL.
SEED = 42


def fingerprint(shingle_size: int = 3) -> Column:
    """Compute the 64-bit SimHash of ``text`` after ASCII lowercasing.

    A bit is set if it is set in the XXH64 of more than half of the word shingles, counting
    duplicates. A text with fewer than ``shingle_size`` words is a single shingle. Null texts and
    texts without words hash to 0.
    """
    return block_udf(lambda texts: _fingerprints(texts, shingle_size), "long")(
        sanitized_text()
    )


def near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    smallest id in the connected component. Fingerprints are deduplicated before the join, so a
    large group of exact duplicates costs no more than one document. Texts without words are linked
    like any other. Duplicate rows are kept. A null id never identifies a component, but its text
    still forms links. Other columns are ignored.
    """
    fingerprints = docs.select("doc_id", fingerprint(shingle_size).alias("node"))
    fingerprints = materialize(fingerprints, "fingerprints")
    agg_exprs = [F.min("doc_id").alias("first_id"), count("*").alias("copies")]
    nodes = materialize(
        fingerprints.groupBy("node").agg(*agg_exprs), "distinct-fingerprints"
    )
    links = hamming_links(nodes.select(col("node").alias("key")), max_distance)
    components = materialize(assign_component_ids(nodes, links), "duplicate-classes")
    return join_many_to_one(fingerprints, components, ["node"], "left").select(
        "doc_id",
        col("node").alias("fingerprint"),
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep only the row with the smallest id in each component, preserving all columns.

    Duplicates are determined by text alone, so unrelated texts are kept even if their ids are equal
    or null. Null ids sort last. Ties on id are broken by text hash, then by the other columns. Null
    and empty texts are duplicates of each other. Empty input returns no rows.
    """
    hashes = {"id_hash": xxhash64("doc_id"), "text_hash": xxhash64("text")}
    hashed = set_aside(docs).withColumns(hashes)
    join_keys = list(hashes)
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", *join_keys).alias(
        "doc_id"
    )
    components = near_duplicates(
        hashed.select(sort_key, "text"), shingle_size, max_distance
    )
    representatives = components.filter(col("doc_id") == col("component_id")).select(
        "doc_id.*"
    )
    # Each task emits only one row per key. The join reuses the window's partitioning, so the
    # texts are shuffled only once.
    window = Window.partitionBy(join_keys).orderBy(col("aside").cast("string"))
    deduped = hashed.withColumn("number", row_number().over(window)).filter(
        col("number") == 1
    )
    return restore_columns(
        deduped.join(representatives.select(join_keys).distinct(), join_keys), docs
    )


def _fingerprints(texts: pa.Array, shingle_size: int) -> pa.Array:
    words = split_words(pc.ascii_lower(texts))
    data, starts = get_bytes_and_offsets(
        pc.binary_join_element_wise(words.flatten(), " ", "")
    )
    word_offsets = words.offsets.to_numpy()
    word_counts = np.diff(word_offsets)
    shingle_lengths = np.minimum(word_counts, shingle_size)
    shingle_counts = np.where(word_counts > 0, word_counts - shingle_lengths + 1, 0)
    shingle_offsets = lengths_to_offsets(shingle_counts)

    first_word_idx = concat_ranges(word_offsets[:-1], shingle_counts)
    ends = (
        starts[
            first_word_idx + shingle_lengths[offsets_to_row_indices(shingle_offsets)]
        ]
        - 1
    )
    hashes = xxh64_spans(data, starts[first_word_idx], ends, SEED)

    majority_bits = []
    for start, stop in pairwise(shingle_offsets):
        bits = np.unpackbits(hashes[start:stop].view(np.uint8)).reshape(-1, 64)
        majority_bits.append(bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2)
    return pa.array(np.packbits(majority_bits).view("<i8"))
