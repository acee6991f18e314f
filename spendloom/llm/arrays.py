"""Helpers for ragged arrays stored in one flat array, where list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list along the first axis. An empty list sums to zero."""
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    is_nonempty = offsets[1:] > offsets[:-1]
    totals[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], axis=0)
    return totals


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def positions_in_runs(is_run_start: np.ndarray) -> np.ndarray:
    """Return each row's zero-based position within its run."""
    indices = np.arange(len(is_run_start))
    return indices - np.maximum.accumulate(np.where(is_run_start, indices, 0))


def factorize(values: np.ndarray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the values, returning their zero-based codes and the index of one occurrence per code."""
    encoded = pa.array(values).dictionary_encode()
    codes = encoded.indices.to_numpy()
    unique_indices = np.empty(len(encoded.dictionary), np.int64)
    unique_indices[codes] = np.arange(len(codes))
    return codes, unique_indices


def batch_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items whose total size is at most ``max_size``. A larger item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
