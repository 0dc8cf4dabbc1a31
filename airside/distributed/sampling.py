"""Exact stratified sampling without sorting entire strata (Meng, ICML 2013).

Each row gets a random key between 0 and 1, and the lowest keys in each stratum are selected. The
cutoff can be bounded in advance by two close thresholds. During the scan, rows below the lower
threshold are accepted and rows above the upper one are rejected. Only the waitlisted rows in
between are sorted: about 7 * sqrt(n) of n rows for a 10% sample.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    row_number,
    shiftrightunsigned,
    sqrt,
    xxhash64,
    zeroifnull,
)

from airside.distributed.skew import join_many_to_one, repeat_rows
from airside.functions.arithmetic import quotient
from airside.sources.scratch import materialize

# The cutoff falls outside the thresholds with probability less than 2 * exp(-70), or 1e-30.
_TAIL_BOUND_EXPONENT = 70.0


def stratified_sample(
    df: DataFrame, strata: list[str], one_in: int, seed: int = 0
) -> DataFrame:
    """Randomly sample ceil(n / one_in) rows from each stratum of n rows. Null is its own stratum.

    Random keys are derived from a hash of the row's content, so the sample does not depend on
    storage layout or task retries. Duplicate rows are numbered to give them independent keys.
    They are detected in an initial pass that shuffles only the hashes.
    """
    hashed = df.withColumns(
        {
            "_stratum": _null_safe_hash(strata, seed),
            "_content": _null_safe_hash(df.columns, seed),
        }
    )
    stratum_sizes = hashed.groupBy("_stratum").agg(count("*").alias("_size"))
    duplicates = (
        hashed.groupBy("_content").agg(count("*").alias("_alike")).filter("_alike > 1")
    )
    with_sizes = join_many_to_one(
        hashed, materialize(stratum_sizes, "strata"), ["_stratum"], "inner"
    )
    annotated = join_many_to_one(
        with_sizes, materialize(duplicates, "repeated"), ["_content"], "left"
    )

    stratum_size = col("_size")
    random_key = col("_draw")
    sample_size = quotient(stratum_size + one_in - 1, one_in)
    low, high = _threshold_bounds(sample_size / stratum_size, stratum_size)
    candidates = annotated.filter(
        col("_alike").isNotNull() | (_random_key(lit(0)) < high)
    )
    keyed = _with_random_keys(materialize(candidates, "hopeful"))

    accepted = keyed.filter(random_key < low)
    accepted_counts = accepted.groupBy("_stratum").agg(count("*").alias("_filled"))
    rank = row_number().over(
        Window.partitionBy("_stratum").orderBy(random_key, *df.columns)
    )
    accepted_from_waitlist = (
        keyed.filter((random_key >= low) & (random_key < high))
        .withColumn("_place", rank)
        .join(accepted_counts, "_stratum", "left")
        .filter(zeroifnull("_filled") + col("_place") <= sample_size)
    )
    return accepted.select(df.columns).unionByName(
        accepted_from_waitlist.select(df.columns)
    )


def _null_safe_hash(columns: list[str], seed: int) -> Column:
    """Hash the columns together with their null flags, since Spark's hash skips nulls."""
    return xxhash64(lit(seed), *columns, *map(isnull, columns))


def _random_key(copy_index: Column) -> Column:
    return (
        shiftrightunsigned(xxhash64("_content", copy_index.cast("long")), 11) / 2.0**53
    )


def _with_random_keys(df: DataFrame) -> DataFrame:
    """Add the random key ``_draw``. Duplicates are counted before the shuffle, then re-expanded."""
    is_unique = col("_alike").isNull()
    counted = df.filter(~is_unique).groupBy(df.columns).agg(count("*").alias("_copies"))
    copies = repeat_rows(counted, col("_copies"), number_as="_copy")
    duplicate_rows = copies.select(
        *df.columns, _random_key(col("_copy")).alias("_draw")
    )
    unique_rows = df.filter(is_unique).withColumn("_draw", _random_key(lit(0)))
    return unique_rows.unionByName(materialize(duplicate_rows, "copies"))


def _threshold_bounds(fraction: Column, size: Column) -> tuple[Column, Column]:
    """Return bounds on the cutoff that selects the lowest ``fraction`` of ``size`` random keys."""
    gamma_upper = _TAIL_BOUND_EXPONENT / size
    gamma_lower = gamma_upper * 2 / 3
    return (
        fraction + gamma_lower - sqrt(gamma_lower * (gamma_lower + 3 * fraction)),
        fraction + gamma_upper + sqrt(gamma_upper * (gamma_upper + 2 * fraction)),
    )
