"""Executor-side helpers for batching vectors and converting them between Arrow and NumPy."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Elements per vectorised batch: large enough to amortise Python overhead, small enough to fit in the CPU cache.
MAX_BATCH_ELEMENTS = 1 << 19


def to_matrix(vectors: pa.Array | pa.ChunkedArray, rank: int) -> np.ndarray:
    """Return a list column as a double-precision matrix with one row per vector."""
    return np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(
        len(vectors), rank
    )


def to_lists(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Return a matrix as a list column with one list per row."""
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split rows into one or more contiguous slices, each exceeding ``limit`` by at most one row's size."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1
    return [
        slice(*bounds) for bounds in pairwise([0, *boundaries.tolist(), len(sizes)])
    ]


def release_memory() -> None:
    """Release unused memory to the OS.

    Workers are reused across tasks, and Arrow and NumPy cannot reuse each other's freed memory.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def batch_by_length(
    sizes: np.ndarray, max_elements: int = MAX_BATCH_ELEMENTS, min_rows: int = 1
) -> Iterator[tuple[np.ndarray, int]]:
    """Batch rows of similar length so that each batch can be padded and processed as one array.

    Yields each batch's row indices and maximum row length. A padded batch has at most
    ``max_elements`` elements, unless ``min_rows`` rows already exceed that limit.
    """
    order = np.argsort(sizes, kind="stable")
    sorted_sizes = sizes[order]
    end = len(order)
    while end:
        max_size = int(sorted_sizes[end - 1])
        bucket_start = np.searchsorted(sorted_sizes, max_size * 7 // 8)
        start = max(bucket_start, end - max(min_rows, max_elements // max(max_size, 1)))
        yield order[start:end], max_size
        end = start
