"""Distributed byte-level BPE encoding (by tree merge) and decoding.

Long texts are split in half recursively, regardless of word boundaries, and the leaves are encoded
in separate tasks. Their token ids are then merged pairwise up the tree. Each boundary is corrected
by re-encoding an expanding window around it until the result matches both sides.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    conv,
    count,
    explode,
    format_string,
    length,
    lit,
    log2,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from airside.llm.arrays import binary_array
from airside.llm.byte_codec import ID, ByteCodec
from airside.llm.repeated_rows import number_copies
from airside.llm.tasks import block_udf, broadcast_model
from airside.llm.words import sanitized_text

# Up to this many duplicate rows share one tree, and thus one task. Above it, each gets its own.
_ROWS_PER_TREE = 64


def encode(
    docs_df: DataFrame, tokenizer_path: str, leaf_bytes: int = 16_384
) -> DataFrame:
    """Tokenize each full ``text``, returning ``doc_id`` and ``ids`` (little-endian 32-bit integers).

    The ids match the output of ``tokenizers`` without added special tokens, regardless of
    ``leaf_bytes``. Texts up to that size are encoded as a single leaf, without a shuffle. Null
    text is treated as empty. Null document ids and duplicate rows are preserved, other columns
    are ignored, and empty input returns no rows.
    """
    codec = broadcast_model(docs_df.sparkSession, ByteCodec(tokenizer_path))
    encode_udf = block_udf(
        lambda texts: binary_array(*codec.value.encode(texts)), "binary"
    )

    @arrow_udf("binary")
    def merge_leaves(trees: pa.Array) -> pa.Array:
        merged_ids = [_root(codec.value, leaves.as_py()).tobytes() for leaves in trees]
        return pa.array(merged_ids, pa.binary())

    texts_df = docs_df.select("doc_id", sanitized_text().alias("text"))
    is_leaf = octet_length("text") <= leaf_bytes
    short_docs_df = texts_df.filter(is_leaf).select(
        "doc_id", encode_udf("text").alias("ids")
    )

    # A single shuffle distributes the leaves across tasks and collapses duplicates into a count.
    tree_keys = ["doc_id", "text_hash", "copy"]
    leaves = posexplode(_split_into_leaves(col("text"), leaf_bytes)).alias(
        "position", "leaf"
    )
    long_docs_df = (
        number_copies(texts_df, crowd=_ROWS_PER_TREE)
        .filter(~is_leaf)
        .withColumn("text_hash", xxhash64("text"))
        .select(*tree_keys, leaves)
        .groupBy(*tree_keys, "position", "leaf")
        .agg(count("*").alias("rows"))
        .select(
            *tree_keys,
            "rows",
            struct("position", encode_udf("leaf").alias("ids")).alias("leaf"),
        )
        .groupBy(*tree_keys, "rows")
        .agg(sort_array(collect_list("leaf"))["ids"].alias("leaves"))
        .withColumn("row", explode(sequence(lit(1), "rows")))
        .select("doc_id", merge_leaves("leaves").alias("ids"))
    )
    return short_docs_df.unionByName(long_docs_df)


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``ids``, including special tokens, and add or replace the ``text`` column.

    Null ids decode to an empty string, unknown ids are skipped and invalid UTF-8 becomes U+FFFD.
    """
    codec = broadcast_model(df.sparkSession, ByteCodec(tokenizer_path))

    def decode_batch(packed_ids: pa.Array) -> pa.Array:
        values = packed_ids.fill_null(b"").to_numpy(zero_copy_only=False)
        return pa.array(
            [codec.value.decode(np.frombuffer(ids, ID)) for ids in values], pa.string()
        )

    return df.withColumn("text", block_udf(decode_batch, "string")("ids"))


def id_count(ids: Column | str) -> Column:
    return (octet_length(ids) / ID.itemsize).cast("long")


def id_list(ids: Column | str) -> Column:
    """Unpack binary token ids into an array of integers for inspection."""
    big_endian_hex = regexp_replace(F.hex(ids), "(..)(..)(..)(..)", "$4$3$2$1")
    hex_ids = regexp_extract_all(big_endian_hex, lit(".{8}"), 0)
    return transform(hex_ids, lambda hex_id: conv(hex_id, 16, 10).cast("long"))


def _split_into_leaves(text: Column, leaf_bytes: int) -> Column:
    """Split text by halving its character length until leaves average at most ``leaf_bytes``."""
    num_leaves = F.pow(2, ceil(log2(octet_length(text) / leaf_bytes)))
    leaf_pattern = format_string("(?s).{1,%d}+", ceil(length(text) / num_leaves))
    return regexp_extract_all(text, leaf_pattern, 0)


def _root(codec: ByteCodec, leaves: list[bytes]) -> np.ndarray:
    if len(leaves) == 1:
        return np.frombuffer(leaves[0], ID)
    middle = len(leaves) // 2
    return codec.concatenate(
        _root(codec, leaves[:middle]), _root(codec, leaves[middle:])
    )
