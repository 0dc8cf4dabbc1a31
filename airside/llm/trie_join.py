"""Hamming-distance self-join of 64-bit keys by traversing a binary trie against itself.

Nodes of equal depth are traversed in pairs. Each pair accumulates the Hamming distance between its
prefixes and is pruned once that exceeds the error budget. Spark expands the top of the trie as a
table of node pairs while a node has too many keys for one task. Each pair of small subtrees is then
traversed locally within a task.

Most candidate pairs arise near the root, where the trie is dense. However, two matching keys have
at most half of their differing bits in one of their 32-bit halves. The join therefore uses two
tries, each starting with a different half, and applies half the budget to the first 32 levels.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    collect_list,
    count,
    explode,
    lit,
    shiftleft,
    shiftrightunsigned,
    when,
)

from airside.distributed.skew import join_many_to_one
from airside.llm.duplicate_classes import union_sets
from airside.sources.datasets import create_dataframe_from_arrays
from airside.sources.scratch import materialize

# Trie levels per Spark iteration, and the maximum number of node pairs a task expands at once.
_STRIDE = 4
_FRONTIER = 2**15
_NODE = ["trie", "node"]


def hamming_links(
    keys: DataFrame, max_distance: int, subtree_keys: int = 32_768
) -> DataFrame:
    """Return edges ``a``, ``b`` that give the same connected components as all matching pairs.

    Distinct ``key`` values match if their Hamming distance is at most ``max_distance``. A task holds
    at most two subtrees of ``subtree_keys`` keys at a time, regardless of prefix skew.
    """
    tries = keys.withColumn("trie", explode(lit([0, 1])))
    members = tries.select("trie", _swap_halves("key").alias("key"))
    roots = dict.fromkeys(["a", "b", "errors"], np.zeros(2, np.int64))
    pairs = create_dataframe_from_arrays(
        keys.sparkSession, trie=np.int32([0, 1]), **roots
    )
    link_dfs = []
    for depth in range(_STRIDE, 65, _STRIDE):
        members = members.withColumn("node", shiftrightunsigned("key", 64 - depth))
        nodes = members.groupBy(_NODE).agg((count("*") <= subtree_keys).alias("small"))
        pairs = materialize(
            _child_pairs(pairs, nodes, _error_budget(depth, max_distance)), "node-pairs"
        )
        small_flags = {
            row["small"] for row in pairs.select("small").distinct().collect()
        }
        if small_flags != {False}:
            link_dfs.append(
                _link_subtree_pairs(pairs.filter("small"), members, depth, max_distance)
            )
        if False not in small_flags:
            break
        pairs = pairs.filter(~col("small"))
        if True in small_flags:
            members = materialize(_members_of(pairs, members), "trie-keys")
    links = reduce(DataFrame.union, link_dfs)
    return links.select(_swap_halves("a").alias("a"), _swap_halves("b").alias("b"))


def find_close_pairs(
    keys: np.ndarray, node_pair: list[int], depth: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for the keys within ``max_distance`` under a node pair.

    A node is an index range in the sorted ``keys``. A pair holds two ranges and their prefix distance.
    """
    stack = [(depth, np.array(node_pair)[:, None])]
    while stack:
        depth, pairs = stack.pop()
        # Nodes with a single key cannot branch further, so compare their full keys directly.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        a, b = pairs[0, is_leaf_pair], pairs[2, is_leaf_pair]
        is_match = (a != b) & (np.bitwise_count(keys[a] ^ keys[b]) <= max_distance)
        yield a[is_match], b[is_match]
        if is_leaf_pair.all():
            continue

        a, a_end, b, b_end, distance = pairs[:, ~is_leaf_pair]
        shift = 63 - depth
        a_split, b_split = (
            np.searchsorted(keys, (keys[idx] >> shift | 1) << shift) for idx in (a, b)
        )
        children = np.hstack(
            [
                [a, a_split, b, b_split, distance],
                [a_split, a_end, b_split, b_end, distance],
                [a, a_split, b_split, b_end, distance + 1],
                [a_split, a_end, b, b_split, distance + 1],
            ]
        )
        a, a_end, b, b_end, distance = children
        is_candidate = (
            (a < a_end)
            & (b < b_end)
            & (a <= b)
            & (distance <= _error_budget(depth + 1, max_distance))
        )
        children = children[:, is_candidate]
        for start in range(0, children.shape[1], _FRONTIER):
            stack.append((depth + 1, children[:, start : start + _FRONTIER]))


def _error_budget(depth: int, max_distance: int) -> int:
    return max_distance // 2 if depth <= 32 else max_distance


def _swap_halves(key_col: str) -> Column:
    """Swap the 32-bit halves of keys in the second trie. The operation is its own inverse."""
    swapped = shiftleft(key_col, 32).bitwiseOR(shiftrightunsigned(key_col, 32))
    return when(col("trie") == 0, col(key_col)).otherwise(swapped)


def _child_pairs(pairs: DataFrame, nodes: DataFrame, error_budget: int) -> DataFrame:
    """Expand ``pairs`` by one stride, keeping the pairs of ``nodes`` within the error budget."""

    def select_children(side: str) -> DataFrame:
        return nodes.select(
            "trie",
            shiftrightunsigned("node", _STRIDE).alias(side),
            col("node").alias(f"child_{side}"),
            col("small").alias(f"small_{side}"),
        )

    a, b = col("child_a"), col("child_b")
    distance = col("errors") + bit_count(a.bitwiseXOR(b).bitwiseAND(2**_STRIDE - 1))
    both_small = col("small_a") & col("small_b")
    return (
        pairs.join(select_children("a"), ["trie", "a"])
        .join(select_children("b"), ["trie", "b"])
        .filter((distance <= error_budget) & ((col("a") != col("b")) | (a <= b)))
        .select(
            "trie",
            a.alias("a"),
            b.alias("b"),
            distance.alias("errors"),
            both_small.alias("small"),
        )
    )


def _members_of(pairs: DataFrame, members: DataFrame) -> DataFrame:
    nodes = pairs.select("trie", explode(array("a", "b")).alias("node")).distinct()
    return join_many_to_one(members, nodes, _NODE, "left_semi")


def _link_subtree_pairs(
    pairs: DataFrame, members: DataFrame, depth: int, max_distance: int
) -> DataFrame:
    """Traverse each pair of small subtrees and link every matched key to its union-find root."""

    def build_spanning_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for trie, distance, keys_a, keys_b in zip(*batch.columns):
                # A prefix distance of zero means the node is paired with itself.
                sides = (
                    [keys_a.values, keys_b.values]
                    if distance.as_py()
                    else [keys_a.values]
                )
                keys = np.sort(np.concatenate(sides).view(np.uint64))
                node_pair = [
                    0,
                    len(keys_a),
                    len(keys) - len(keys_b),
                    len(keys),
                    distance.as_py(),
                ]
                roots = np.arange(len(keys))
                for a, b in find_close_pairs(keys, node_pair, depth, max_distance):
                    roots = union_sets(roots, a, b)
                non_roots = np.flatnonzero(roots != np.arange(len(keys)))
                a = keys[non_roots].view(np.int64)
                b = keys[roots[non_roots]].view(np.int64)
                yield pa.record_batch({"trie": pa.repeat(trie, len(a)), "a": a, "b": b})

    subtrees = _members_of(pairs, members).groupBy(_NODE).agg(collect_list("key"))
    return (
        pairs.join(subtrees.toDF("trie", "a", "keys_a"), ["trie", "a"])
        .join(subtrees.toDF("trie", "b", "keys_b"), ["trie", "b"])
        .select("trie", "errors", "keys_a", "keys_b")
        .mapInArrow(build_spanning_links, "trie int, a long, b long")
    )
