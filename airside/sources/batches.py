"""Split a stored table into batches to simulate incremental arrival."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, percentile_approx, pmod, xxhash64

# Holds each row's batch number. Also used as the partition column on disk.
BATCH_COLUMN = "batch"


def assign_batches_by_range(
    df: DataFrame, order_column: Column, num_batches: int
) -> DataFrame:
    """Assign rows to at most ``num_batches`` similarly sized ranges of ``order_column``.

    ``order_column`` must be non-null. Rows with equal values go to the same batch.
    """
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    upper_bounds = (
        df.agg(percentile_approx(order_column, quantiles, 100)).first()[0] or []
    )
    exceeds_bound = ((order_column > bound).cast("int") for bound in upper_bounds[:-1])
    return df.withColumn(BATCH_COLUMN, sum(exceeds_bound, lit(0)))


def assign_batches_by_hash(
    df: DataFrame, columns: list[str], num_batches: int
) -> DataFrame:
    """Assign rows to ``num_batches`` batches by a deterministic hash of ``columns``."""
    return df.withColumn(BATCH_COLUMN, pmod(xxhash64(*columns), num_batches))


def fingerprint(df: DataFrame, id_column: str) -> str:
    """Return an order-independent fingerprint built from the row count and a hash of the IDs."""
    hash_sum = F.sum(xxhash64(id_column).cast("decimal(38,0)"))
    count, digest = df.agg(F.count("*"), F.hex(xxhash64(hash_sum))).first()
    return f"{count}-{digest}"
