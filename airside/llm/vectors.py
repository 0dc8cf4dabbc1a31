"""Embedding helpers for Spark and NumPy, including tiling for all-pairs comparison of two sets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    explode,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)


def is_valid_vector(vector: Column) -> Column:
    """Return false if the vector is null, empty or zero, or has a null or non-finite component."""
    abs_values = transform(
        vector, lambda x: coalesce(F.abs(x).cast("double"), lit(np.inf))
    )
    # Spark orders NaN above infinity.
    max_abs = array_max(abs_values)
    return coalesce((max_abs > 0) & (max_abs < np.inf), lit(False))


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack one or more equal-length vectors as the rows of a float64 matrix."""
    return np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)


def assign_tiles(
    df: DataFrame,
    key_col: str,
    hash_axis: tuple[str, Column],
    replica_axis: tuple[str, Column],
) -> DataFrame:
    """Hash each row to one block on a grid's ``hash_axis`` and replicate it along ``replica_axis``.

    Each axis is a column name and a block count. When the second set is tiled with the axes swapped,
    every pair of rows shares exactly one tile, and no tile holds more than two blocks.
    """
    (hash_col, num_blocks), (replica_col, num_replicas) = hash_axis, replica_axis
    block_id = pmod(xxhash64(key_col), num_blocks)
    replica_id = explode(sequence(lit(0).cast("long"), num_replicas - 1))
    return df.withColumn(hash_col, block_id).withColumn(replica_col, replica_id)
