"""XXH64 hashing of many spans in one buffer, vectorized over short spans of equal length."""

import numpy as np
from xxhash import xxh64_intdigest

# The five primes of the XXH64 specification.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4, _P5 = 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5
# XXH64 processes spans of at least this length in stripes. These fall back to the xxhash library.
_STRIPE = 32


def xxh64_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    u64_view = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))
    lengths = np.minimum(ends - starts, _STRIPE).astype(np.uint8)
    by_length = np.split(
        np.argsort(lengths, kind="stable"), np.cumsum(np.bincount(lengths))[:-1]
    )
    hashes = np.empty(len(starts), "<u8")
    for length, indices in enumerate(by_length):
        if length < _STRIPE:
            hashes[indices] = _short_hashes(u64_view, starts[indices], length, seed)
        else:
            bounds = zip(starts[indices].tolist(), ends[indices].tolist())
            hashes[indices] = np.fromiter(
                (xxh64_intdigest(data[a:b], seed) for a, b in bounds), "<u8"
            )
    return hashes


def _short_hashes(
    u64_view: np.ndarray, starts: np.ndarray, length: int, seed: int
) -> np.ndarray:
    """Hash short spans in 8-byte, 4-byte and 1-byte steps, then apply the final avalanche."""
    state = np.full(len(starts), (seed + _P5 + length) % 2**64, np.uint64)
    for offset in range(0, length - 7, 8):
        state = (
            _rotate_left(
                state ^ _rotate_left(u64_view[starts + offset] * _P2, 31) * _P1, 27
            )
            * _P1
            + _P4
        )
    if length & 4:
        u32_values = u64_view[starts + (length & ~7)] & 0xFFFFFFFF
        state = _rotate_left(state ^ u32_values * _P1, 23) * _P2 + _P3
    for offset in range(length & ~3, length):
        state = _rotate_left(state ^ (u64_view[starts + offset] & 0xFF) * _P5, 11) * _P1
    state = (state ^ state >> 33) * _P2
    state = (state ^ state >> 29) * _P3
    return state ^ state >> 32


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> (64 - bits)
