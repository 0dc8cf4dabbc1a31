"""Size-aware broadcast join hints."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

# Size on disk. Matches the default of spark.sql.autoBroadcastJoinThreshold.
MAX_BROADCAST_BYTES = 10 * 2**20


def is_small(rows: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the broadcast threshold.

    The estimate is based on input file sizes and is very large when the size is unknown.
    """
    size_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size_bytes) <= MAX_BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is known to be small; otherwise the join shuffles."""
    return broadcast(rows) if is_small(rows) else rows
