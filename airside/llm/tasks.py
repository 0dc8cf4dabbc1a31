"""Helpers for passing size-limited row blocks and models to Python workers."""

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Working memory is a small multiple of this size, or of a single value if that is larger.
BLOCK_BYTES = 4 * 2**20

MAX_BROADCAST_BYTES = 256 * 2**20


def slice_by_size(lengths: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield contiguous row slices whose ``lengths`` sum to about ``target_size``."""
    block_ids = np.cumsum(lengths, dtype=np.int64) // target_size
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(block_ids, prepend=-1)), len(lengths)]
    ):
        yield slice(start, end)


def iter_blocks(values: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield slices of about ``block_bytes`` over a string or binary array, never splitting a value."""
    for block in slice_by_size(pc.binary_length(values).fill_null(0), block_bytes):
        yield block
        # Arrow's pool would otherwise retain the freed memory, making it unavailable to NumPy.
        pa.default_memory_pool().release_unused()


def block_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to a column one block at a time."""

    @arrow_udf(return_type)
    def apply_in_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for block in iter_blocks(values, block_bytes):
                yield func(values[block])

    return apply_in_blocks


def broadcast_model(spark: SparkSession, model) -> Broadcast:
    """Validate a model's size and broadcast it. Each Python worker deserializes it once."""
    pickled = cloudpickle.dumps(model)
    if len(pickled) > MAX_BROADCAST_BYTES:
        raise ValueError(
            f"a model of {len(pickled)} bytes is too large to send to every executor"
        )
    return spark.sparkContext.broadcast(_PickledModel(pickled))


class _PickledModel:
    """Wrapper that unpickles as the model. A plain broadcast would not include the model's code."""

    def __init__(self, pickled: bytes):
        self.pickled = pickled

    def __reduce__(self):
        return pickle.loads, (self.pickled,)
