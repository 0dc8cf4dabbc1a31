"""Executor-side helpers for ragged arrays, stored as a flat NumPy array plus row offsets."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the given ranges into a single index array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def reduce_rows(
    values: np.ndarray, offsets: np.ndarray, ufunc=np.add, dtype=None
) -> np.ndarray:
    """Reduce each row with ``ufunc`` (sum by default). Empty rows reduce to 0."""
    result = np.zeros(len(offsets) - 1, dtype or values.dtype)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    result[non_empty_rows] = ufunc.reduceat(
        values, offsets[non_empty_rows], dtype=result.dtype
    )
    return result


def count_within_rows(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each row's distinct 32-bit values (ascending), their counts, and the new offsets."""
    keys, counts = np.unique(
        offsets_to_row_indices(offsets) << 32 | values, return_counts=True
    )
    return (
        keys & 0xFFFFFFFF,
        counts,
        np.searchsorted(keys, np.arange(len(offsets)) << 32),
    )


def filtered_offsets(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the row offsets after filtering the elements by ``mask``."""
    return np.searchsorted(np.flatnonzero(mask), offsets)


def get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the raw bytes of each row of ``values`` into a single Arrow binary value."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields) -> pa.Array:
    return pa.record_batch(fields).to_struct_array()
