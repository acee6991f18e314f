"""Vectorized word tokenization on the UTF-8 bytes of a batch of texts, without creating a Python object per word."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from spendloom.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    batch_by_size,
)

SLICE_BYTES = 1 << 20
SPANS_TYPE = "array<struct<start: bigint, stop: bigint>>"


def byte_class(pattern: bytes) -> bytes:
    """Build a ``bytes.translate`` table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
# All non-ASCII characters are treated as letters.
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")
ALPHABETIC = byte_class(rb"[A-Za-z\x80-\xFF]")


def is_in_class(data: np.ndarray, class_table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(class_table), bool)


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of :func:`flat_bytes`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def batch_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of whole texts of at most ``max_bytes`` each. An oversized text gets its own slice."""
    return batch_by_size(pc.binary_length(texts).fill_null(0).to_numpy() + 1, max_bytes)


def iter_text_chunks(
    texts: pa.Array, word_bytes: bytes, chunk_bytes: int, overlap: int = 0
) -> Iterator[tuple[pa.Array, int]]:
    """Split a single long text at word boundaries into chunks of about ``chunk_bytes``.

    Each chunk extends up to ``overlap`` words into the following chunks, and is yielded with its actual overlap in
    words. Any other batch from :func:`batch_slices` is yielded unchanged.
    """
    if len(texts) != 1 or (pc.binary_length(texts)[0].as_py() or 0) <= chunk_bytes:
        yield texts, 0
        return
    word_pattern = re.compile(
        b"[" + re.escape(bytes(byte for byte in range(256) if word_bytes[byte])) + b"]+"
    )
    data, start = memoryview(flat_bytes(texts)[0]), 0
    while start < len(data):
        last_word = word_pattern.search(data, start + chunk_bytes)
        stop = last_word.end() if last_word else len(data)
        ends = [
            stop,
            *(
                match.end()
                for match in islice(word_pattern.finditer(data, stop), overlap)
            ),
        ]
        yield pa.array([bytes(data[start : ends[-1]])]).view(pa.string()), len(ends) - 1
        start = stop


def hash_each(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each binary value."""
    return np.fromiter(
        map(xxh3_64_intdigest, values.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(values),
    )


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts.

    Word ``i`` is ``data[starts[i]:stops[i]]``, and text ``t`` contains words ``bounds[t]`` up to ``bounds[t + 1]``.
    Each text in ``data`` has one space appended, which is included in ``text_bounds``.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, word_bytes: bytes = NOT_SPACE, lower: bool = False
    ) -> "Words":
        """Tokenize into maximal runs of ``word_bytes``. ``lower`` lowercases ASCII only. Null texts have no words."""
        texts = texts.cast(pa.string()).fill_null("")
        data, text_bounds = flat_bytes(
            pc.binary_join_element_wise(
                pc.ascii_lower(texts) if lower else texts, "", " "
            )
        )
        in_word = is_in_class(data, word_bytes)
        starts, stops = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(
            data,
            text_bounds,
            in_word,
            starts,
            stops,
            np.searchsorted(starts, text_bounds),
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their indices and the batch's vocabulary."""
        encoded = binary_array(
            self.data[self.in_word], lengths_to_offsets(self.stops - self.starts)
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        codes, vocabulary = self.encoded()
        return hash_each(vocabulary)[codes]

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start and stop word indices of each ``size``-word shingle, and the shingle count per text.

        A shorter text produces a single shingle, or none if it has no words.
        """
        shingle_counts = np.maximum(self.counts - size + 1, self.counts > 0)
        starts = concat_ranges(self.bounds[:-1], shingle_counts)
        return (
            starts,
            starts + np.repeat(np.minimum(self.counts, size), shingle_counts),
            shingle_counts,
        )

    def single_spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes of all words, each followed by one space, and word offsets that include that space."""
        data = self.data.copy()
        keep_mask = self.in_word.copy()
        data[self.stops], keep_mask[self.stops] = ord(" "), True
        return data[keep_mask], lengths_to_offsets(self.stops - self.starts + 1)

    def merged_spans(self, starts: np.ndarray, stops: np.ndarray) -> pa.ListArray:
        """Merge overlapping or adjacent batch-level word ranges into per-text spans with text-relative indices."""
        order = np.argsort(starts, kind="stable")
        starts = starts[order]
        max_stops = np.maximum.accumulate(stops[order])
        text_indices = np.searchsorted(self.bounds, starts, side="right") - 1
        is_span_start = run_start_mask(text_indices) | (starts > np.roll(max_stops, 1))
        first_word = self.bounds[text_indices[is_span_start]]
        endpoints = [
            starts[is_span_start] - first_word,
            max_stops[np.roll(is_span_start, -1)] - first_word,
        ]
        spans = pa.StructArray.from_arrays(endpoints, ["start", "stop"])
        return to_list_array(
            spans,
            np.searchsorted(text_indices[is_span_start], np.arange(len(self.bounds))),
        )

    def flat_spans(self, spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Flatten per-text spans into batch-level start and stop word indices."""
        first_word = self.bounds[
            parent_indices(spans.value_lengths().fill_null(0).to_numpy())
        ]
        starts, stops = (
            endpoint.to_numpy() + first_word for endpoint in spans.flatten().flatten()
        )
        return starts, stops

    def without(self, spans: pa.ListArray) -> pa.Array:
        """Remove disjoint word spans from the texts, preserving every byte outside the spans."""
        starts, stops = self.flat_spans(spans)
        toggles = np.zeros(len(self.data), bool)
        toggles[self.starts[starts]] = toggles[self.stops[stops - 1]] = True
        drop_mask = np.logical_xor.accumulate(toggles)
        drop_mask[self.text_bounds[1:] - 1] = True
        offsets = self.text_bounds - np.searchsorted(
            np.flatnonzero(drop_mask), self.text_bounds
        )
        return binary_array(self.data[~drop_mask], offsets).view(pa.large_string())
