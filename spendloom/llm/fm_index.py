"""An FM-index over a sequence of integers (Ferragina and Manzini, 2000). All query methods are vectorized."""

import numpy as np

from spendloom.llm.arrays import lengths_to_offsets, run_start_mask

SENTINEL = 0


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order. The last symbol must be the only ``SENTINEL``.

    Uses prefix doubling: each pass doubles the sorted prefix length and re-sorts only the suffixes that are still tied.
    """
    ranks = symbols.astype(np.int64)
    order = np.arange(len(symbols))
    tied = np.arange(len(symbols))
    prefix_length = 1
    while len(tied):
        suffixes = order[tied]
        keys = ranks[suffixes] << 32 | ranks.take(suffixes + prefix_length, mode="clip")
        key_order = np.argsort(keys)
        suffixes = suffixes[key_order]
        is_run_start = run_start_mask(keys[key_order])
        order[tied], ranks[suffixes] = suffixes, np.maximum.accumulate(
            tied * is_run_start
        )
        tied = tied.compress(~(is_run_start & np.roll(is_run_start, -1)))
        prefix_length = 2 * prefix_length
    return order


class RankBitVector:
    """A packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.concatenate(
            [packed, np.zeros(8 - len(packed) % 8, np.uint8)]
        ).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._before[-1])

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        prefix_masks = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._before[word_indices] + np.bitwise_count(
            self._words[word_indices] & prefix_masks
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map each position into the zeros or the ones, as given by ``bits``, after a stable zeros-first partition."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class WaveletTree:
    """A pointerless wavelet tree that concatenates the nodes of each level into one bit vector.

    Levels split on the least significant bit first, so the leaves are sorted by symbol. A traversal therefore ends at
    the symbol's rank plus the number of smaller symbols, which is the LF mapping that an FM-index needs.
    """

    def __init__(self, sequence: np.ndarray):
        self._levels = []
        for level in range(int(sequence.max()).bit_length()):
            bits = sequence & 1 << level != 0
            self._levels.append(RankBitVector(bits))
            sequence = np.concatenate(
                [sequence.compress(~bits), sequence.compress(bits)]
            )

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols, plus the equal symbols before each position.

        ``symbols`` defaults to the symbols stored at ``positions``.
        """
        for level, bit_vector in enumerate(self._levels):
            positions = bit_vector.descend(
                positions,
                bit_vector.at(positions) if symbols is None else symbols >> level & 1,
            )
        return positions


class FmIndex:
    """A pattern search index over a text of positive integers. A *row* is an index into the text's suffix array."""

    def __init__(self, text: np.ndarray, sample_every: int = 8):
        text = np.append(text, SENTINEL).astype(np.int32)
        suffix_starts = suffix_array(text)
        is_sampled = suffix_starts % sample_every == 0
        self._size = len(text)
        self._preceding = WaveletTree(text[suffix_starts - 1])
        self._sampled = RankBitVector(is_sampled)
        self._sampled_starts = suffix_starts.compress(is_sampled)

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching row and the match count for each pattern ``symbols[start:stop]``.

        Uses backward search. Patterns may only contain symbols that occur in the text.
        """
        row_ranges = np.array([np.zeros_like(starts), np.full_like(starts, self._size)])
        active, step = np.flatnonzero(stops > starts), 1
        while len(active):
            row_ranges[:, active] = self._preceding.sorted_rank(
                row_ranges[:, active], symbols[stops[active] - step]
            )
            active = active[
                (row_ranges[0, active] < row_ranges[1, active])
                & (stops[active] - step > starts[active])
            ]
            step += 1
        return row_ranges[0], row_ranges[1] - row_ranges[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row by following the LF mapping back to a sampled row."""
        positions = np.empty_like(rows)
        active = np.arange(len(rows))
        steps = 0
        while len(active):
            is_sampled = self._sampled.at(rows)
            positions[active[is_sampled]] = (
                self._sampled_starts[self._sampled.rank(rows[is_sampled])] + steps
            )
            rows = self._preceding.sorted_rank(rows[~is_sampled])
            active = active[~is_sampled]
            steps = steps + 1
        return positions
