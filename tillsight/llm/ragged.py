"""Ragged array helpers: variable-length runs stored as flat values plus offsets, like Arrow strings and lists."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_ids_to_offsets(run_ids: np.ndarray, num_runs: int) -> np.ndarray:
    """Convert run ids, which must be sorted, to offsets. Inverse of `offsets_to_run_ids`."""
    return np.searchsorted(run_ids, np.arange(num_runs + 1))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run, returning zero for empty runs. Booleans are summed as integers."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = offsets[:-1] < offsets[1:]
    if non_empty.any():
        sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def change_mask(values: np.ndarray, lag: int = 1) -> np.ndarray:
    """Flag each element that differs from the one ``lag`` positions earlier. The first ``lag`` are always True."""
    changed = np.ones(len(values), bool)
    changed[lag:] = values[lag:] != values[:-lag]
    return changed


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Many times faster than plain ``np.unique`` for integers."""
    sorted_values = np.sort(values)
    return sorted_values[change_mask(sorted_values)]


def sort_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sorted_values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        sorted_values[start:end].sort()
    return sorted_values


def distinct_per_run(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each run, returning the new values and offsets."""
    sorted_values = sort_runs(values, offsets)
    is_first = change_mask(sorted_values)
    is_first[offsets[offsets < len(sorted_values)]] = True
    return sorted_values[is_first], lengths_to_offsets(run_sums(is_first, offsets))


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size exceeds ``limit`` by at most the size of their last element."""
    starts = np.flatnonzero(
        change_mask(lengths_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unpack_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a numeric list array, which must not contain nulls."""
    lists = _combine_chunks(lists)
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array in which each value holds the raw bytes of one run."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def unpack_binary_array(
    array: pa.Array | pa.ChunkedArray, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a binary or UTF-8 string array. Inverse of `binary_array`."""
    if len(array) == 0:
        return np.empty(0, dtype), np.zeros(1, np.int64)
    array = _combine_chunks(array).cast(pa.binary())
    _, offset_buffer, data = array.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int32, len(array) + 1, 4 * array.offset
    ).astype(np.int64)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def _combine_chunks(array: pa.Array | pa.ChunkedArray) -> pa.Array:
    return array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
