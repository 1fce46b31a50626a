"""Arrow/NumPy conversions and distance functions for bounded-size batches on executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def to_matrix(coords: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a list array to a matrix with one row per list, column-major because distances are summed by axis."""
    if isinstance(coords, pa.ChunkedArray):
        coords = coords.combine_chunks()
    values = coords.flatten().to_numpy(zero_copy_only=False)
    return np.asfortranarray(values.reshape(len(coords), -1 if len(coords) else 0))


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Concatenate consecutive batches into tables of at least ``min_rows`` rows. The last table may be smaller."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def pack(batch: pa.RecordBatch) -> bytes:
    """Serialize a batch to Arrow IPC bytes, which Spark can store and shuffle as a single opaque value."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack(serialized: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(serialized.as_py()).read_next_batch()


def distances(matrix: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each row to a point, or to the corresponding row of another matrix."""
    sum_squares = np.zeros(len(matrix))
    for axis in range(matrix.shape[1]):
        diff = matrix[:, axis] - other[..., axis]
        diff *= diff
        sum_squares += diff
    return np.sqrt(sum_squares, out=sum_squares)


def nearest(matrix: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of and distance to each row's nearest center. Ties resolve to the lowest index."""
    min_distances = np.full(len(matrix), np.inf)
    nearest_indices = np.zeros(len(matrix), dtype=np.int32)
    for center_index, center in enumerate(centers):
        center_distances = distances(matrix, center)
        nearest_indices[center_distances < min_distances] = center_index
        np.minimum(min_distances, center_distances, out=min_distances)
    return nearest_indices, min_distances
