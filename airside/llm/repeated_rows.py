"""Number duplicate rows so that salting distributes them like rows with distinct ids."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, xxhash64

from airside.distributed.skew import repeat_rows, split_by_keys
from airside.sources.scratch import materialize


def number_copies(df: DataFrame, crowd: int) -> DataFrame:
    """Add a ``copy`` column so that at most ``crowd`` rows are identical across all columns.

    A ``doc_id``, including null, is a hot key if more than ``crowd`` rows share it. Its duplicate
    rows are aggregated into a count before the shuffle, then expanded across tasks and numbered
    from 0. All other rows are not shuffled and get a null ``copy``, which does not affect hashes.
    The numbering is independent of row order and partitioning, so task retries are deterministic.
    """
    keyed = df.withColumn("id_hash", xxhash64("doc_id"))
    hot_keys = keyed.groupBy("id_hash").count().filter(col("count") > crowd)
    hot_keys = materialize(hot_keys.select("id_hash"), "crowded-ids")
    null_copy = lit(None).cast("long").alias("copy")
    if hot_keys.isEmpty():
        return df.select(*df.columns, null_copy)

    hot_rows, other_rows = split_by_keys(keyed, hot_keys)
    duplicate_counts = hot_rows.groupBy(df.columns).agg(count("*").alias("copies"))
    numbered = repeat_rows(duplicate_counts, col("copies"), number_as="copy").drop(
        "copies"
    )
    return other_rows.select(*df.columns, null_copy).unionByName(numbered)
