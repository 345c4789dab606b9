"""Arrow/NumPy conversions and array utilities shared by the operators' executor-side code."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Per-row overhead in bytes. It applies to empty strings too, which bounds the number of rows in a slice.
_ROW_BYTES = 256


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices whose total weight, excluding the first row, is at most ``limit``."""
    starts = np.flatnonzero(np.diff(np.cumsum(weights) // limit, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(weights)])
    )


def text_slices(texts: pa.Array, max_bytes: int = 1 << 20) -> Iterator[slice]:
    """Return slices of about ``max_bytes`` of text, so that memory usage doesn't depend on Spark's batch size."""
    return slices_by_weight(pc.binary_length(texts).to_numpy() + _ROW_BYTES, max_bytes)


def utf8_bytes(texts: pa.Array, suffix: bytes = b"") -> tuple[np.ndarray, np.ndarray]:
    """Concatenate non-null strings, each followed by ``suffix``, and return the UTF-8 bytes and their offsets."""
    joined = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", suffix)
    _, offsets, data = joined.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(joined) + 1)
    return np.frombuffer(data or b"", np.uint8, offsets[-1]), offsets


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type
) -> np.ndarray:
    """Convert numeric lists to the rows of a matrix, zero-padding those shorter than ``width``."""
    matrix = np.zeros((len(vectors), width), dtype)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def to_list_array(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """Build a list array from the slices of ``values`` between consecutive ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the raw bytes of the slices of ``values`` between consecutive ``offsets``."""
    byte_offsets = pa.py_buffer((offsets * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten half-open ranges, returning the range index and the value of every element."""
    lengths = stops - starts
    range_indices = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_indices],
    )


def count_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and their counts."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_boundary[1:-1])
    boundaries = np.flatnonzero(is_boundary)
    return sorted_values[boundaries[:-1]], boundaries[1:] - boundaries[:-1]


class DisjointSets:
    """Union-find over ``range(size)``. ``root`` maps each element to the smallest member of its set."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing ``left[i]`` and ``right[i]`` for every ``i``."""
        while (roots_differ := self.root[left] != self.root[right]).any():
            left = self.root[left][roots_differ]
            right = self.root[right][roots_differ]
            np.minimum.at(self.root, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self.root[self.root]) != self.root).any():
                self.root = grandparents
