"""Winnowing anchors (Schleimer, Wilkerson and Aiken, 2003) for finding candidate duplicate word windows.

A window's anchor is the minimum hash of its word n-grams, so identical windows have identical anchors. Consecutive
windows usually share an anchor, and each such run is one *segment*: a text has about one per twenty words.
"""

import numpy as np
import pyarrow as pa

from spendloom.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    positions_in_runs,
    concat_ranges,
    run_start_mask,
    segment_sums,
)
from spendloom.llm.words import Words

SEGMENTS_TYPE = "array<struct<anchor: bigint, start: int, length: int>>"
_FIELDS = ["anchor", "start", "length"]

_HASH_BASE = 0x9E3779B97F4A7C15


class RollingHashes:
    """Constant-time polynomial hashing of any contiguous span of words in a batch."""

    def __init__(self, words: Words):
        self._prefixes = np.append(
            np.uint64(0), np.cumsum(words.hashes() * _powers(_HASH_BASE, len(words)))
        )
        self._shifts = _powers(pow(_HASH_BASE, -1, 1 << 64), len(words))

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return (
            (self._prefixes[starts + lengths] - self._prefixes[starts])
            * self._shifts[starts]
        ).view(np.int64)


def segments(texts: pa.Array, window_size: int) -> pa.ListArray:
    """Return the segments of each text, with at most ``window_size`` windows per segment."""
    words = Words.of(texts)
    hashes = RollingHashes(words)
    ngram_size = -(-window_size // 5)
    anchors = _sliding_minimum(
        hashes.of(np.arange(len(words) - ngram_size + 1), ngram_size),
        window_size - ngram_size + 1,
    )
    windows_per_text = np.maximum(words.counts - window_size + 1, 0)
    starts = concat_ranges(words.bounds[:-1], windows_per_text)
    text_idx = parent_indices(windows_per_text)
    segment_starts = np.flatnonzero(
        positions_in_runs(run_start_mask(text_idx, anchors[starts])) % window_size == 0
    )
    lengths = np.diff(segment_starts, append=len(starts)) + window_size - 1
    starts = starts[segment_starts]
    text_idx = text_idx[segment_starts]
    structs = pa.StructArray.from_arrays(
        [anchors[starts], starts - words.bounds[text_idx], lengths], _FIELDS
    )
    return to_list_array(structs, np.searchsorted(text_idx, np.arange(len(texts) + 1)))


def windows_in_spans(
    texts: pa.Array, spans: pa.ListArray, window_size: int
) -> pa.ListArray:
    """Return every window within each text's ``spans`` as a segment whose anchor is the hash of the full window."""
    words = Words.of(texts)
    starts, stops = words.flat_spans(spans)
    windows_per_span = stops - starts - window_size + 1
    windows_per_text = segment_sums(
        windows_per_span, lengths_to_offsets(spans.value_lengths().to_numpy())
    )
    starts = concat_ranges(starts, windows_per_span)
    hashes = RollingHashes(words).of(starts, window_size)
    fields = [
        hashes,
        starts - words.bounds[parent_indices(windows_per_text)],
        np.full(len(starts), window_size),
    ]
    return to_list_array(
        pa.StructArray.from_arrays(fields, _FIELDS),
        lengths_to_offsets(windows_per_text),
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values
