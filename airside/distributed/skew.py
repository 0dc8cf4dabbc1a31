"""Hot group detection and skew-aware joins.

Adaptive query execution (AQE) splits a partition based on its size in bytes, and only if both join
sides come directly from a shuffle. That misses joins with an aggregate, and small groups with high
fan-out. This module detects hot groups up front and sends them through a slower path that splits
them across tasks; all other rows use the standard path. Both paths are exact, so the choice
affects only performance, never the result.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial, reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from airside.distributed.broadcast import is_small
from airside.functions.arithmetic import quotient

# Row counts above which a group is too large for one task: for linear-time operations and for
# self-joins, respectively.
HOT_GROUP_ROWS = 100_000
HOT_JOIN_ROWS = 2_048

# Only the largest groups are split. Each remaining group holds less than 0.01% of the rows.
MAX_HOT_GROUPS = 10_000

# Target maximum number of rows for a task to sort or aggregate. AQE sizes tasks by compressed
# bytes, but the data can be 30 times larger in memory.
TASK_ROWS = 500_000

# Maximum length of the array exploded to replicate a row.
BLOCK = 65_536

_SIGHTINGS = 64


class GroupSizes(NamedTuple):
    hot: Column | None
    total: int


def shuffle_partition_count(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_hot_groups(
    rows: DataFrame, keys: list[str], quadratic: bool = False, per: Sequence[str] = ()
) -> Column | None:
    """Return a predicate on ``keys`` that matches the hot groups, or None if there are none.

    With ``per``, a group is hot only if it is large for one value of these columns, such as a day.

    Sizes are estimated from a sample in which a group at the threshold has about 64 rows. The
    predicate is a fixed list of key hashes, so retried tasks route rows the same way.
    """
    return estimate_group_sizes(rows, keys, quadratic, per).hot


def estimate_group_sizes(
    rows: DataFrame, keys: list[str], quadratic: bool = False, per: Sequence[str] = ()
) -> GroupSizes:
    """Compute the ``find_hot_groups`` predicate and estimate the total row count in one pass."""
    threshold = HOT_JOIN_ROWS if quadratic else HOT_GROUP_ROWS
    fraction = min(1.0, _SIGHTINGS / threshold)
    hash_expr = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    # A hash is never null, so the null group is the grand total.
    sizes = (
        rows.select(*keys, *per)
        .sample(fraction, seed=0)
        .select(expr(hash_expr).alias("group"), *per)
        .groupingSets([["group", *per], []], "group", *per)
        .count()
        .filter((col("count") > threshold * fraction) | col("group").isNull())
    )
    if per:
        sizes = sizes.groupBy("group").agg(F.max("count").alias("count"))
    top_groups = dict(sizes.orderBy(desc("count")).limit(MAX_HOT_GROUPS + 1).collect())
    row_count = round(top_groups.pop(None, 0) / fraction)
    hashes = ", ".join(f"{key_hash}L" for key_hash in sorted(top_groups))
    return GroupSizes(
        expr(f"{hash_expr} IN ({hashes})") if top_groups else None, row_count
    )


def spread(rows: DataFrame, keys: list[str], row_count: int) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the estimated ``row_count``."""
    num_partitions = _choose_partition_count(rows, row_count)
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions
        else rows.repartition(*keys)
    )


def count_by(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Return the ``count`` of each group, optimized for nearly unique ``keys``.

    Map-side aggregation saves nothing for such keys and holds a whole input split in memory, so it
    is used only for hot groups. Other rows are first repartitioned according to the row count.
    """
    rows = rows.select(keys)
    is_hot, row_count = estimate_group_sizes(rows, keys)
    non_hot_rows = rows if is_hot is None else rows.filter(~is_hot)
    counts = spread(non_hot_rows, keys, row_count).groupBy(keys).count()
    return (
        counts
        if is_hot is None
        else counts.unionByName(rows.filter(is_hot).groupBy(keys).count())
    )


def join_many_to_one(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join ``rows`` to ``lookup``, which must have at most one row per join key.

    A small lookup is broadcast in full. Otherwise a shuffle join is used, with a partition count
    that scales with the row count. Hot groups skip the shuffle: their lookup rows, one per group,
    are broadcast instead.
    """
    return _plan_many_to_one_join(rows, lookup, keys)(how)


def split_by_keys(
    rows: DataFrame, distinct_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those with and those without a match in ``distinct_keys``."""
    join = _plan_many_to_one_join(rows, distinct_keys, distinct_keys.columns)
    return join("left_semi"), join("left_anti")


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    condition: Column,
    is_hot: Column | None,
    keep_repeats: bool = True,
) -> DataFrame:
    """Inner many-to-many join on ``keys`` and ``condition``. The sides must share no other column.

    In groups matching ``is_hot``, duplicate rows are counted instead of compared individually, and
    the join is salted into a grid of tiles that run as separate tasks. Callers that deduplicate
    afterwards can pass ``keep_repeats=False`` to avoid generating duplicates for hot groups.
    """
    _require_same_types(left, right, keys)
    if is_hot is None:
        return _join_by_hash(left, right, keys, condition)
    non_hot_matches = _join_by_hash(
        left.filter(~is_hot), right.filter(~is_hot), keys, condition
    )
    hot_matches = join_in_tiles(
        left.filter(is_hot), right.filter(is_hot), keys, condition, keep_repeats
    )
    return non_hot_matches.unionByName(hot_matches)


def join_in_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    condition: Column,
    keep_repeats: bool = True,
) -> DataFrame:
    """Run the salted grid join that ``join_many_to_many`` uses for hot groups."""
    num_partitions = shuffle_partition_count(left)
    grid_size = 2 * math.ceil(math.sqrt(num_partitions))
    tile_keys = [*keys, "_tile_row", "_tile_column"]
    left_tiles = _salt_and_replicate(
        left, "_tile_row", "_tile_column", "_left", grid_size, keep_repeats
    )
    right_tiles = _salt_and_replicate(
        right, "_tile_column", "_tile_row", "_right", grid_size, keep_repeats
    )
    # An explicit partition count prevents AQE from coalescing the tiles.
    matches = (
        left_tiles.repartition(num_partitions, *tile_keys)
        .join(right_tiles, tile_keys)
        .filter(condition)
    )
    num_copies = col("_left") * col("_right")
    repeated = _explode_block_copies(_explode_blocks(matches, num_copies), num_copies)
    return repeated.select(*dict.fromkeys([*keys, *left.columns, *right.columns]))


def repeat_rows(
    rows: DataFrame, num_copies: Column, number_as: str | None = None
) -> DataFrame:
    """Repeat each row ``num_copies`` times (must be >= 1), spreading large counts across tasks.

    ``number_as`` names an optional column that holds the zero-based index of each copy.
    """
    blocks = _explode_blocks(rows, num_copies)
    repartitioned = blocks.repartition(shuffle_partition_count(rows), *blocks.columns)
    index_cols = [col("_copy").alias(number_as)] if number_as else []
    return _explode_block_copies(repartitioned, num_copies).select(
        *rows.columns, *index_cols
    )


def _choose_partition_count(rows: DataFrame, row_count: int) -> int | None:
    """Return a partition count, or None to defer to AQE if one task per core is enough."""
    needed = math.ceil(row_count / TASK_ROWS)
    configured = shuffle_partition_count(rows)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(needed, configured) if needed > min(cores, configured) else None


def _plan_many_to_one_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str]
) -> Callable[[str], DataFrame]:
    """Choose the ``join_many_to_one`` strategy once and return a function taking the join type."""
    _require_same_types(rows, lookup, keys)
    if is_small(lookup):
        return partial(rows.join, broadcast(lookup), keys)
    is_hot, row_count = estimate_group_sizes(rows, keys)
    left, right = (
        side if is_hot is None else side.filter(~is_hot) for side in (rows, lookup)
    )
    if num_partitions := _choose_partition_count(rows, row_count):
        left = left.repartition(num_partitions, *keys)
        right = right.repartition(num_partitions, *keys)
    shuffle_join = partial(left.join, right, keys)
    if is_hot is None:
        return shuffle_join
    broadcast_join = partial(
        rows.filter(is_hot).join, broadcast(lookup.filter(is_hot)), keys
    )
    return lambda how: shuffle_join(how).unionByName(broadcast_join(how))


def _join_by_hash(
    left: DataFrame, right: DataFrame, keys: list[str], condition: Column
) -> DataFrame:
    """Join on a single hash of the keys, which sorts much faster than multiple columns.

    The keys themselves are compared as part of the condition. ``coalesce`` prevents the optimizer
    from turning them back into sort keys and from inferring a different filter for each side, so
    identical sides can reuse one scan and one shuffle.
    """
    keys_match = reduce(
        and_, (col(f"one.{key}") == col(f"other.{key}") for key in keys)
    )
    non_key_cols = [
        name for name in [*left.columns, *right.columns] if name not in keys
    ]
    left_hashed, right_hashed = (
        side.withColumn("_hash", xxhash64(*keys)) for side in (left, right)
    )
    return (
        left_hashed.alias("one")
        .join(right_hashed.alias("other"), "_hash")
        .select(
            *(f"one.{key}" for key in keys),
            *non_key_cols,
            keys_match.alias("_same_keys"),
        )
        .filter(coalesce(condition & col("_same_keys"), lit(False)))
        .drop("_same_keys")
    )


def _salt_and_replicate(
    rows: DataFrame,
    salt_axis: str,
    replica_axis: str,
    count: str,
    side: int,
    keep_repeats: bool,
) -> DataFrame:
    """Salt the copies of each row along one grid axis and replicate them along the other."""
    num_copies = F.count("*") if keep_repeats else lit(1)
    counted = rows.groupBy(rows.columns).agg(num_copies.alias(count))
    shards = counted.withColumn("_share", _explode_range(least(count, lit(side))))
    base_salt = pmod(xxhash64(*rows.columns), side)
    return shards.select(
        *rows.columns,
        quotient(col(count) - col("_share") + side - 1, side).alias(count),
        ((base_salt + col("_share")) % side).alias(salt_axis),
        _explode_range(lit(side)).alias(replica_axis),
    )


def _explode_range(count: Column) -> Column:
    """Generate one row for each integer from 0 to ``count - 1``."""
    return explode(sequence(lit(0).cast("long"), count - 1))


def _explode_blocks(rows: DataFrame, num_copies: Column) -> DataFrame:
    return rows.withColumn(
        "_block", _explode_range(quotient(num_copies + BLOCK - 1, BLOCK))
    )


def _explode_block_copies(blocks: DataFrame, num_copies: Column) -> DataFrame:
    first_index = col("_block") * BLOCK
    last_index = least(first_index + BLOCK, num_copies) - 1
    return blocks.withColumn("_copy", explode(sequence(first_index, last_index)))


def _require_same_types(left: DataFrame, right: DataFrame, keys: list[str]) -> None:
    """Raise ``TypeError`` if the join key types differ between the two sides.

    Equal values of different types hash differently and would be routed to different join paths.
    """
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    mismatched_keys = [key for key in keys if left_types[key] != right_types[key]]
    if mismatched_keys:
        raise TypeError(f"join keys differ in type: {mismatched_keys}")
