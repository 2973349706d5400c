"""NumPy and Arrow helpers for ragged arrays, stored as flat values plus offsets.

``offsets`` has one more entry than there are lists: list ``i`` is ``offsets[i]:offsets[i + 1]``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def list_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each (start, size) pair."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which all ``keys`` are constant."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices of at most ``max_weight``. An oversized element gets its own slice."""
    prefix_sums, start = sizes_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            int(np.searchsorted(prefix_sums, prefix_sums[start] + max_weight, "right"))
            - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array, which must not contain nulls."""
    return pc.list_flatten(array).to_numpy(), sizes_to_offsets(
        pc.list_value_length(array).to_numpy()
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each list into one binary value, which Spark copies much faster than an array."""
    offsets_buffer = pa.py_buffer(np.asarray(offsets, np.int64) * values.itemsize)
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).reshape(-1))
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def from_binary_array(
    array: pa.Array, dtype: type | str
) -> tuple[np.ndarray, np.ndarray]:
    """Invert `to_binary_array`. Also accepts strings, and treats nulls as empty lists."""
    array = array.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(array) + 1, 8 * array.offset)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the SplitMix64 finaliser, which is bijective."""
    bits = values.view(np.uint64)
    bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
    bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB
    return (bits ^ (bits >> 31)).view(np.int64)
