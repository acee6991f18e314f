"""Per-task candidate pair generation for :func:`~spendloom.operators.similarity.find_similar_pairs`."""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

MAX_SIGNATURE_GRAMS = 4
FINGERPRINTS = ("bits_0", "bits_1")
TEXTS_AT_ONCE = 64
PARTNERS_AT_ONCE = 1024
PAIRS_HELD = 1 << 14
# Texts with more than LONG_TEXT n-grams saturate their fingerprints, so they are compared using wider ones.
LONG_TEXT, WIDE_BITS = 64, 4096


class _BucketEntries(NamedTuple):
    """Entries sorted by bucket and size. The candidates for entry ``i`` are the entries in ``[i + 1, ends[i])``."""

    rows: np.ndarray
    skipped: np.ndarray
    buckets: np.ndarray
    ends: np.ndarray

    def partners(self) -> np.ndarray:
        return np.maximum(self.ends - np.arange(len(self.ends)) - 1, 0)


class GramBuckets:
    """Generate candidate pairs from texts bucketed by n-gram.

    Input rows hold ``bucket, text, size``, the fingerprints, the number of n-grams ``skipped``, the maximum number
    that may be skipped (``spare``), and the ``rarest`` n-grams.
    """

    def __init__(self, table: pa.Table, min_similarity: Fraction, split_threshold: int):
        table = table.sort_by([("size", "ascending"), ("text", "ascending")])
        self._texts = table["text"]
        self._crowded_bucket = split_threshold
        # Minimum overlap as a fraction of a pair's combined size, lowered slightly so rounding never drops a pair.
        self._share = float(min_similarity / (1 + min_similarity)) * (1 - 1e-12)
        self._sizes, self._spare = (
            table[name].to_numpy().astype(np.int64) for name in ("size", "spare")
        )
        self._bits = [table[name].to_numpy().view(np.uint64) for name in FINGERPRINTS]
        rarest = table["rarest"].combine_chunks()
        self._starts = rarest.offsets.to_numpy()
        self._grams = np.append(rarest.values.to_numpy(), 0)
        _, buckets = np.unique(table["bucket"].to_numpy(), return_inverse=True)
        self._skipped = table["skipped"].to_numpy()
        self._wide_bits = {}
        self._entries = self._arranged(np.arange(len(table)), self._skipped, buckets)

    def candidates(self) -> Iterator[pa.RecordBatch]:
        """Yield batches of candidate pairs as ``text_a, text_b, size_a, size_b``. The output may contain duplicates."""
        buffer, n_buffered = [], 0
        for pairs in self._pairs(self._entries, 1):
            buffer.append(pairs)
            n_buffered += len(pairs)
            if n_buffered > PAIRS_HELD:
                yield from self._described(buffer)
                buffer, n_buffered = [], 0
        if n_buffered:
            yield from self._described(buffer)

    def _arranged(
        self, rows: np.ndarray, skipped: np.ndarray, buckets: np.ndarray
    ) -> _BucketEntries:
        order = np.argsort(buckets.astype(np.int64) << 32 | rows)
        rows = rows[order]
        skipped = skipped[order]
        buckets = buckets[order].astype(np.int64) << 32
        sizes = self._sizes[rows]
        max_match_size = np.clip(
            (sizes - skipped) / max(self._share, 1e-12) - sizes, 0, 1 << 31
        ).astype(np.int64)
        return _BucketEntries(
            rows,
            skipped,
            buckets,
            np.searchsorted(buckets | sizes, buckets | max_match_size, "right"),
        )

    def _pairs(
        self, entries: _BucketEntries, signature_len: int
    ) -> Iterator[np.ndarray]:
        """Yield candidate pairs, splitting oversized buckets on another n-gram unless that increases the pair count."""
        pair_counts = entries.partners()
        buckets, counts = np.unique(
            entries.buckets[pair_counts > 0], return_counts=True
        )
        for bucket in buckets[
            (counts > self._crowded_bucket) & (signature_len < MAX_SIGNATURE_GRAMS)
        ]:
            bucket_slice = slice(
                *np.searchsorted(entries.buckets, [bucket, bucket + 1])
            )
            sub_buckets = self._divided(
                entries.rows[bucket_slice], entries.skipped[bucket_slice], signature_len
            )
            if sub_buckets.partners().sum() <= pair_counts[bucket_slice].sum():
                pair_counts[bucket_slice] = 0
                yield from self._pairs(sub_buckets, signature_len + 1)
        left_indices = np.flatnonzero(pair_counts)
        for offset in range(0, len(left_indices), TEXTS_AT_ONCE):
            batch = left_indices[offset : offset + TEXTS_AT_ONCE]
            end = entries.ends[batch].max()
            for start in range(batch[0] + 1, end, PARTNERS_AT_ONCE):
                yield self._compared(
                    entries, batch, np.arange(start, min(start + PARTNERS_AT_ONCE, end))
                )

    def _divided(
        self, rows: np.ndarray, skipped: np.ndarray, signature_len: int
    ) -> _BucketEntries:
        """Split a bucket, with one entry per possible next shared n-gram. Texts with none left go to sub-bucket 0."""
        repeats = self._spare[rows] - skipped + 1
        rows = rows.repeat(repeats)
        skipped = (skipped + repeats - repeats.cumsum()).repeat(repeats) + np.arange(
            repeats.sum()
        )
        gram_indices = np.where(
            skipped + signature_len < self._sizes[rows],
            self._starts[rows] + skipped + signature_len,
            -1,
        )
        return self._arranged(rows, skipped, self._grams[gram_indices])

    def _compared(
        self, entries: _BucketEntries, a: np.ndarray, b: np.ndarray
    ) -> np.ndarray:
        """Prune pairs by positional and fingerprint upper bounds on overlap. Pack each remaining pair into an int64."""
        row_a, row_b = entries.rows[a], entries.rows[b]
        hamming_distance = sum(
            np.bitwise_count(bits[row_a, None] ^ bits[row_b]) for bits in self._bits
        )
        max_distance = int(
            (self._sizes[row_a].max() + self._sizes[row_b].max())
            * (1 - 2 * self._share)
        )
        pair_indices = np.flatnonzero(hamming_distance <= max_distance)
        a = a[pair_indices // len(b)]
        b = b[pair_indices % len(b)]
        row_a, row_b = entries.rows[a], entries.rows[b]
        size_a = self._sizes[row_a]
        size_b = self._sizes[row_b]
        remaining_grams = np.minimum(
            size_a - entries.skipped[a], size_b - entries.skipped[b]
        )
        max_overlap = np.minimum(
            remaining_grams,
            (size_a + size_b - hamming_distance.take(pair_indices)) // 2,
        )
        is_candidate = (a < b) & (b < entries.ends[a]) & (row_a != row_b)
        return (row_a << 32 | row_b)[
            is_candidate & (max_overlap >= (size_a + size_b) * self._share)
        ]

    def _described(self, pairs: list[np.ndarray]) -> list[pa.RecordBatch]:
        a, b = np.divmod(np.unique(np.concatenate(pairs)), 1 << 32)
        keep_mask = self._sizes[b] <= LONG_TEXT
        keep_mask[~keep_mask] = list(
            map(self._is_long_candidate, a[~keep_mask].tolist(), b[~keep_mask].tolist())
        )
        a, b = a[keep_mask], b[keep_mask]
        columns = [
            self._texts.take(a),
            self._texts.take(b),
            self._sizes[a],
            self._sizes[b],
        ]
        return pa.table(columns, ["text_a", "text_b", "size_a", "size_b"]).to_batches()

    def _is_long_candidate(self, a: int, b: int) -> bool:
        """Return whether the pair's wide fingerprints are close enough and this is its first shared bucket.

        Long texts share many buckets, so keeping only the first avoids duplicate pairs.
        """
        total_size = self._sizes.item(a) + self._sizes.item(b)
        hamming_distance = (self._wide(a) ^ self._wide(b)).bit_count()
        if (total_size - hamming_distance) // 2 < total_size * self._share:
            return False
        prefix_a, prefix_b = (
            self._grams[self._starts[row] :][: self._skipped[row]].tolist()
            for row in (a, b)
        )
        return set(prefix_a).isdisjoint(prefix_b)

    def _wide(self, row: int) -> int:
        if row not in self._wide_bits:
            text = (
                self._texts[row]
                .cast(pa.large_binary())
                .as_py()
                .decode(errors="replace")
            )
            slots = [
                hash(gram) % WIDE_BITS
                for gram in {text[start : start + 3] for start in range(len(text) - 2)}
            ]
            self._wide_bits[row] = int.from_bytes(
                np.packbits(np.bincount(slots, minlength=WIDE_BITS) % 2)
            )
        return self._wide_bits[row]
