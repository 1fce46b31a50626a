"""Lossless compression of texts and records, for operators that keep data from several corpus passes on disk."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from farfield.llm.arrays import ArrowColumn, lengths_to_offsets

CODEC = "zstd"
LENGTH_BYTES = 4


def compress(data: bytes) -> bytes:
    return len(data).to_bytes(LENGTH_BYTES) + pa.compress(data, CODEC, asbytes=True)


def decompress(data: bytes) -> bytes:
    return pa.decompress(
        data[LENGTH_BYTES:], int.from_bytes(data[:LENGTH_BYTES]), CODEC, asbytes=True
    )


def compress_records(records: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode a ragged array as a compressed binary column.

    A ``key`` field is delta-encoded, which gives small values when keys are ascending. Records are then
    byte-shuffled (all first bytes, then all second bytes, etc.) so the zero bytes of small numbers form long runs.
    """
    if "key" in (records.dtype.names or ()):
        keys, records = records["key"], records.copy()
        records["key"][1:] -= keys[:-1]
        starts = offsets[:-1][np.diff(offsets) > 0]
        records["key"][starts] = keys[starts]
    data = np.frombuffer(records.tobytes(), _byte_shuffle_dtype(records.dtype))
    rows = (
        np.ascontiguousarray(data[start:stop].T)
        for start, stop in pairwise(offsets.tolist())
    )
    return pa.array([compress(row.tobytes()) for row in rows], pa.binary())


def decompress_records(
    column: ArrowColumn, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`compress_records` into records and row offsets."""
    shuffle_dtype = _byte_shuffle_dtype(dtype)
    rows = [
        np.frombuffer(decompress(row), shuffle_dtype.base).reshape(
            *shuffle_dtype.shape, -1
        )
        for row in column.to_pylist()
    ]
    offsets = lengths_to_offsets([row.shape[1] for row in rows])
    if not offsets[-1]:
        return np.empty(0, dtype), offsets
    data = np.zeros(offsets[-1], shuffle_dtype)
    for position, values in enumerate(np.concatenate(rows, axis=1)):
        if values.view(np.uint8).max():
            data[:, position] = values
    records = data.ravel().view(dtype)
    if "key" in (dtype.names or ()):
        prefix_sums = np.append(np.uint64(0), records["key"].cumsum())
        records["key"] = prefix_sums[1:] - np.repeat(
            prefix_sums[offsets[:-1]], np.diff(offsets)
        )
    return records, offsets


def _byte_shuffle_dtype(dtype: np.dtype) -> np.dtype:
    """Return a dtype that views a record as bytes. Floats have no unused bytes, and stay whole so repeats compress."""
    return np.dtype(
        (dtype, (1,)) if dtype.kind == "f" else (np.uint8, (dtype.itemsize,))
    )
