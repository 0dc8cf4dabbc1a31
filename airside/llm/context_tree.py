"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) from byte n-gram counts.

A byte is modeled as eight binary decisions. Each decision, identified by the preceding bits of the
byte, has its own tree, which branches on the preceding bytes. A node averages its
Krichevsky-Trofimov (KT) estimate with the product of its children's weighted probabilities. This
depends only on counts, not on order, so weights are computed bottom-up and the estimates are then
mixed top-down.

Nearly all nodes are in the three deepest levels, so those are never materialized or shuffled.
N-grams whose contexts differ only in their two oldest bytes form a branch, which is computed
within a single task. Each higher level takes one aggregation and one join. A node has at most 256
children, which bounds both the branch size and the number of rows per key.

An n-gram is packed into an integer whose bytes, least significant first, are the context (oldest
byte first) followed by the predicted byte. A node id is its context shifted left, with the
decision index (1 to 255) in the low byte.
"""

import math
from collections.abc import Callable
from functools import reduce
from operator import mul
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    greatest,
    lit,
    log1p,
    pmod,
    shiftleft,
    shiftright,
    xxhash64,
)

from airside.sources.scratch import materialize

MAX_DEPTH = 6

# Number of oldest context bytes in which n-grams of the same branch may differ.
_BRANCH_BYTES = 2
# Branches are processed in hash buckets of roughly this many n-grams.
_BUNDLE_GRAMS = 16_384
_WEIGHTS_SCHEMA = "node long, zeros double, ones double, log_weighted double"


def code_lengths(ngrams_df: DataFrame, depth: int) -> DataFrame:
    """Return each ``gram`` with the code length of its last byte in ``bits``.

    The input must contain distinct n-grams with their ``count``. The model is the mixture fitted
    on all counts. N-grams with a count of 0 do not affect the model but are still scored.
    """
    height = min(depth, _BRANCH_BYTES)
    num_buckets = ngrams_df.count() // _BUNDLE_GRAMS + 1

    def group_by_bucket(df: DataFrame, branch_key: Column):
        return df.withColumn("bundle", pmod(xxhash64(branch_key), num_buckets)).groupBy(
            "bundle"
        )

    context = col("gram").bitwiseAND(256**depth - 1)
    grouped_ngrams = group_by_bucket(ngrams_df, shiftright(context, 8 * height))
    branch_roots_df = grouped_ngrams.applyInArrow(
        lambda ngrams: _compute_branch_weights(ngrams, depth, height), _WEIGHTS_SCHEMA
    )
    levels = [materialize(branch_roots_df, "context-branches")]
    for _ in range(depth - height):
        levels.append(materialize(_build_parent_level(levels[-1]), "context-nodes"))

    grouped_contributions = group_by_bucket(
        _ancestor_contributions(levels[::-1]), shiftright("node", 8)
    )
    return grouped_ngrams.cogroup(grouped_contributions).applyInArrow(
        lambda ngrams, contributions: _compute_branch_code_lengths(
            ngrams, contributions, depth, height
        ),
        "gram long, bits double",
    )


def log_gamma(x, log: Callable = F.log):
    """Approximate log-gamma for positive ``x`` by Stirling's series at ``x + 8``, to about 1e-11.

    ``x`` is a Column, or a NumPy array if ``log`` is ``np.log``.
    """
    y = x + 8.0
    correction = (
        1 / 12 - (1 / 360 - (1 / 1260 - 1 / (1680 * y * y)) / (y * y)) / (y * y)
    ) / y
    stirling = (y - 0.5) * log(y) - y + math.log(2 * math.pi) / 2 + correction
    return stirling - log(reduce(mul, (x + float(step) for step in range(8))))


def _log_kt_estimate(zeros, ones, log: Callable = F.log):
    """Return the Krichevsky-Trofimov log probability for a node's counts of zeros and ones."""
    log_numerator = log_gamma(zeros + 0.5, log) + log_gamma(ones + 0.5, log)
    return log_numerator - log_gamma(zeros + ones + 1.0, log) - math.log(math.pi)


class _BitPrediction(NamedTuple):
    """Branch-level predictions for one bit position.

    ``tops`` holds the branch roots. For each n-gram, ``top`` is the index of its branch root,
    ``bit`` is the observed bit and ``chance`` is that bit's probability within the branch.
    """

    tops: pa.Table
    top: np.ndarray
    bit: np.ndarray
    chance: np.ndarray


def _predict_bit(
    ngrams: pa.Table, bit_position: int, depth: int, height: int
) -> _BitPrediction:
    """Evaluate complete branches bottom-up for one ``bit_position`` of the predicted byte."""
    ngram = ngrams["gram"].to_numpy()
    count = ngrams["count"].to_numpy()
    context = ngram & 256**depth - 1
    prefixed_byte = (ngram >> 8 * depth) + 256
    leaves = (context << 8) + (prefixed_byte >> bit_position + 1)
    bit = prefixed_byte >> bit_position & 1

    def compute_node_stats(node_idx: np.ndarray) -> tuple[np.ndarray, ...]:
        zeros = np.bincount(node_idx, count * (1 - bit))
        ones = np.bincount(node_idx, count * bit)
        matching_count = np.where(bit, ones[node_idx], zeros[node_idx])
        return zeros, ones, (matching_count + 0.5) / (zeros + ones + 1)[node_idx]

    nodes, node_idx = np.unique(leaves, return_inverse=True)
    zeros, ones, probability = compute_node_stats(node_idx)
    log_weighted = _log_kt_estimate(zeros, ones, np.log)
    for _ in range(height):
        nodes, parent_idx = np.unique(
            (nodes >> 16 << 8) + (nodes & 255), return_inverse=True
        )
        zeros, ones, estimate = compute_node_stats(node_idx := parent_idx[node_idx])
        log_kt = _log_kt_estimate(zeros, ones, np.log)
        log_split = np.bincount(parent_idx, log_weighted)
        kt_weight = np.exp(-np.logaddexp(0, log_split - log_kt))[node_idx]
        probability = kt_weight * estimate + (1 - kt_weight) * probability
        log_weighted = np.logaddexp(log_kt, log_split) - math.log(2)
    branch_roots = pa.table(
        {"node": nodes, "zeros": zeros, "ones": ones, "log_weighted": log_weighted}
    )
    return _BitPrediction(branch_roots, node_idx, bit, probability)


def _compute_branch_weights(ngrams: pa.Table, depth: int, height: int) -> pa.Table:
    return pa.concat_tables(
        _predict_bit(ngrams, bit_position, depth, height).tops
        for bit_position in range(8)
    )


def _compute_branch_code_lengths(
    ngrams: pa.Table, contributions: pa.Table, depth: int, height: int
) -> pa.Table:
    contributions = contributions.sort_by("node").select(
        ["node", "zero", "one", "left"]
    )
    nodes, zero_mass, one_mass, remaining_weight = (
        column.to_numpy() for column in contributions.columns
    )
    bits = np.zeros(len(ngrams))
    for bit_position in range(8):
        branch_roots, root_idx, bit, probability = _predict_bit(
            ngrams, bit_position, depth, height
        )
        node_idx = np.searchsorted(nodes, branch_roots["node"].to_numpy())[root_idx]
        bits -= np.log2(
            np.where(bit, one_mass[node_idx], zero_mass[node_idx])
            + remaining_weight[node_idx] * probability
        )
    return pa.table({"gram": ngrams["gram"], "bits": bits})


def _parent() -> Column:
    """Return the parent node id by dropping the oldest context byte."""
    return shiftleft(shiftright("node", 16), 8) + col("node").bitwiseAND(255)


def _build_parent_level(children_df: DataFrame) -> DataFrame:
    """Aggregate nodes by parent. ``own_share`` is the posterior probability a context ends there."""
    log_kt = col("log_own")
    log_split = col("log_split")
    log_sum = greatest(log_kt, log_split) + log1p(exp(-F.abs(log_kt - log_split)))
    return (
        children_df.groupBy(_parent().alias("node"))
        .agg(
            F.sum("zeros").alias("zeros"),
            F.sum("ones").alias("ones"),
            F.sum("log_weighted").alias("log_split"),
        )
        .withColumn("log_own", _log_kt_estimate(col("zeros"), col("ones")))
        .select(
            "node",
            "zeros",
            "ones",
            (log_sum - math.log(2)).alias("log_weighted"),
            (1 / (1 + exp(log_split - log_kt))).alias("own_share"),
        )
    )


def _ancestor_contributions(levels: list[DataFrame]) -> DataFrame:
    """Return the probability mass each last-level node's ancestors assign to ``zero`` and ``one``.

    ``levels`` starts at the roots. Each node weights its estimate by its ``own_share`` of the
    mixture weight remaining after its ancestors (``left``).
    """
    node_weight = col("left") * col("own_share")
    weight_per_count = node_weight / (col("zeros") + col("ones") + 1)
    mixture_cols = [
        "node",
        (col("zero") + weight_per_count * (col("zeros") + 0.5)).alias("zero"),
        (col("one") + weight_per_count * (col("ones") + 0.5)).alias("one"),
        (col("left") - node_weight).alias("left"),
    ]
    initial_cols = {"zero": lit(0.0), "one": lit(0.0), "left": lit(1.0)}
    contributions_df = levels[0].withColumns(initial_cols)
    for level_df in levels[1:]:
        parents_df = contributions_df.select(mixture_cols).withColumnRenamed(
            "node", "parent"
        )
        contributions_df = level_df.withColumn("parent", _parent()).join(
            parents_df, "parent"
        )
    return contributions_df.select("node", *initial_cols)
