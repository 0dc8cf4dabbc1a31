"""Shard assignment by vector bin packing with the dot-product heuristic (Panigrahy et al., 2011).

Documents with identical text form a group. Its demand is a vector of bytes, tokens and rows, each
normalized by the target shard capacity. Groups are assigned largest first to the shard whose
residual capacity has the highest dot product with their demand.

For parallelism, groups are bucketed into size tiers and each tier is hash-partitioned into lanes.
Each lane packs into an equal share of every shard's capacity left by earlier tiers. The top tier,
whose groups are too large to assign independently, is bounded in size and runs as a single lane.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    crc32,
    create_map,
    floor,
    greatest,
    lit,
    log,
    octet_length,
    pmod,
    try_element_at,
    xxhash64,
)

from airside.distributed.skew import join_many_to_one
from airside.llm.repeated_rows import number_copies
from airside.llm.tasks import block_udf
from airside.llm.words import split_words
from airside.sources.scratch import materialize

ROW_OVERHEAD_BYTES = 16

# Bytes have the highest weight: balanced sizes are guaranteed, while tokens and rows are best effort.
_WEIGHTS = {"size": 64.0, "tokens": 1.0, "rows": 1.0}
# Maximum size ratio between groups in the same tier.
_TIER_RATIO = 256
_ROWS_PER_RUN = 100_000


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    tokens: Column | None = None,
    lane_groups: int = 32_768,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``tokens``, ``text_crc32``, ``shard`` and ``slot`` for each row.

    ``size`` is the UTF-8 length of ``text`` plus 16. ``tokens`` optionally supplies token counts
    and defaults to the word count. Slots are contiguous, zero-based row numbers within a shard.
    Each task packs about ``lane_groups`` groups, or at most 768 per shard in the top tier.

    Identical texts share a shard unless their total size exceeds the shard capacity. In that case
    they are split into parts of about half a shard, even if they share an id. A single document is
    never split. Null text counts as zero bytes, null ids are preserved, each duplicate row gets its
    own slot, and other columns are ignored. Dot-product ties go to the first shard counting from
    the lane index. Empty input returns no rows.
    """
    text = coalesce("text", lit(""))
    if tokens is None:
        tokens = block_udf(
            lambda texts: pc.list_value_length(split_words(texts)), "int"
        )(text)
    doc_stats = docs.select(
        "doc_id",
        (octet_length(text).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        coalesce(tokens, lit(0)).cast("long").alias("tokens"),
        crc32(text.cast("binary")).alias("text_crc32"),
        xxhash64(text).alias("group"),
    )
    rows = materialize(doc_stats, "sizes").withColumn("rows", lit(1))
    totals = rows.agg(*_resource_sums()).first()
    capacity = {name: max(totals[name] or 0, 1) / num_shards for name in _WEIGHTS}

    rows = _split_oversized(number_copies(rows, crowd=1), capacity["size"])
    demands = rows.groupBy("group").agg(
        *((F.sum(n) / capacity[n]).alias(n) for n in _WEIGHTS)
    )
    group_shards = _place(demands, num_shards, lane_groups).select("group", "shard")
    assigned = join_many_to_one(rows, group_shards, ["group"], "inner")
    with_slots = _with_slots(
        assigned, runs=math.ceil(capacity["rows"] * num_shards / _ROWS_PER_RUN)
    )
    return with_slots.select("doc_id", "size", "tokens", "text_crc32", "shard", "slot")


def write_shards(docs: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write documents to a new directory as sorted ``shard=N`` partitions. Ids must be unique."""
    doc_slots = assignment.select("doc_id", "shard", "slot")
    assigned = docs.drop("shard", "slot").join(doc_slots, "doc_id")
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def place_by_dot_product(demands: np.ndarray, residual: np.ndarray) -> np.ndarray:
    """Greedily assign demands to bins in input order and return the bin indices."""
    residual = residual.copy()
    bins = np.empty(len(demands), np.int32)
    for i, demand in enumerate(demands):
        bins[i] = best_bin = (residual @ demand).argmax()
        residual[best_bin] -= demand
    return bins


def _resource_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in _WEIGHTS]


def _split_oversized(rows: DataFrame, capacity: float) -> DataFrame:
    """Salt groups that exceed the shard capacity. There are fewer such groups than shards."""
    sizes = rows.groupBy("group").agg(F.sum("size").alias("size"))
    num_parts = ceil(2 * col("size") / capacity).alias("parts")
    oversized = (
        sizes.filter(col("size") > capacity).select("group", num_parts).collect()
    )
    if not oversized:
        return rows
    parts_by_group = create_map(
        [lit(value).cast("long") for row in oversized for value in row]
    )
    salt = pmod(
        xxhash64("doc_id", "copy"), try_element_at(parts_by_group, col("group"))
    )
    return rows.withColumn("group", xxhash64("group", salt))


def _place(demands: DataFrame, num_shards: int, lane_groups: int) -> DataFrame:
    """Pack the group demands tier by tier and add a ``shard`` column."""
    tier = floor(-log(float(_TIER_RATIO), greatest(*_WEIGHTS)))
    demands = materialize(demands.withColumn("tier", greatest(tier, lit(0))), "demands")
    residual = np.ones((num_shards, len(_WEIGHTS)))
    assignments = []
    for tier, num_groups in sorted(demands.groupBy("tier").count().collect()) or [
        (0, 0)
    ]:
        if assignments:
            for shard, *load in (
                assignments[-1].groupBy("shard").agg(*_resource_sums()).collect()
            ):
                residual[shard] -= np.round(load, 9)
        num_lanes = math.ceil(num_groups / lane_groups) if tier else 1
        tier_demands = demands.filter(col("tier") == tier).drop("tier")
        assignments.append(
            materialize(
                _pack_lanes(tier_demands, residual / num_lanes, num_lanes), "placed"
            )
        )
    return reduce(DataFrame.union, assignments)


def _pack_lanes(demands: DataFrame, residual: np.ndarray, num_lanes: int) -> DataFrame:
    scale = np.sqrt(list(_WEIGHTS.values()))

    def pack_lane(key: tuple, groups: pa.Table) -> pa.Table:
        vectors = np.column_stack([groups[name] for name in _WEIGHTS]) * scale
        order = np.lexsort(
            (groups["group"].to_numpy(), -np.linalg.norm(vectors, axis=1))
        )
        shard_ids = np.roll(np.arange(len(residual), dtype=np.int32), -key[0].as_py())
        bins = place_by_dot_product(vectors[order], residual[shard_ids] * scale)
        return (
            groups.drop_columns("lane")
            .take(order)
            .append_column("shard", [shard_ids[bins]])
        )

    output_schema = demands.withColumn("shard", lit(None).cast("int")).schema
    with_lanes = demands.withColumn("lane", pmod("group", lit(num_lanes)))
    return with_lanes.groupBy("lane").applyInArrow(pack_lane, output_schema)


def _with_slots(assigned: DataFrame, runs: int) -> DataFrame:
    """Number each shard's rows in small hash buckets (runs) so no task processes a whole shard."""
    run = pmod(xxhash64("doc_id", "group", "copy"), lit(runs))
    assigned = materialize(assigned.withColumn("run", run), "shard-rows")
    run_counts = assigned.groupBy("shard", "run").count()
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("run")) - col(
        "count"
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "run").orderBy("doc_id", "group")
    )
    run_offsets = run_counts.select("shard", "run", offset.alias("before"))
    return assigned.join(run_offsets, ["shard", "run"]).withColumn(
        "slot", col("before") + row_number - 1
    )
