"""Exact percentiles from value counts.

Spark's exact ``percentile`` collects a group's values in one aggregation buffer. Counting by value
first allows map-side aggregation and leaves only a small histogram to scan per group.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from airside.distributed.ordered import GroupWindows, apply_over_ordered_groups
from airside.sources.scratch import materialize


def histogram(df: DataFrame, keys: list[str], value: Column) -> DataFrame:
    """Return the ``frequency`` of each non-null ``value``, grouped by ``keys``."""
    # Drop nulls by their zero count so that the value expression is evaluated only once per row.
    return (
        df.select(*keys, value.alias("value"))
        .groupBy(*keys, "value")
        .agg(count("value").alias("frequency"))
        .filter(col("frequency") > 0)
    )


def histogram_size() -> Column:
    return F.sum("frequency")


def histogram_mean() -> Column:
    return F.sum(col("value") * col("frequency")) / histogram_size()


def percentiles(
    counts: DataFrame,
    keys: list[str],
    percents: dict[str, int],
    *aggregates: Column,
    bounded: bool,
) -> DataFrame:
    """Compute ``aggregates``, followed by one column per percentile, for each histogram group.

    Uses the nearest-rank method without interpolation: percentile p of n values is the value at
    rank ceil(p * n / 100). Set ``bounded`` if the values have low cardinality, such as whole
    minutes of a day. Otherwise, high-cardinality groups are split across tasks.
    """

    def summarise(df: DataFrame, windows: GroupWindows) -> DataFrame:
        ranked = windows.with_running_sums(df, position=col("frequency"))
        ranked = windows.with_totals(ranked, size=col("frequency"))
        position, size = col("position"), col("size")
        percentile_exprs = [
            F.min(when(position * 100 >= size * percent, col("value"))).alias(name)
            for name, percent in percents.items()
        ]
        return ranked.groupBy(keys).agg(*aggregates, *percentile_exprs)

    if bounded:
        return summarise(counts, GroupWindows(keys, ["value"]))
    return apply_over_ordered_groups(
        materialize(counts, "histogram"), keys, ["value"], summarise
    )
