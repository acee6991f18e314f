"""Relative Lempel-Ziv parsing of a passage against an indexed block (Kuruppu, Puglisi and Zobel, 2010)."""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import pairwise, repeat
from os.path import commonprefix

_UNKNOWN = "\0"


class ReferenceBlock:
    """A sorted suffix index over a few hundred words. Each word is encoded as one character."""

    def __init__(self, words: Sequence[str]):
        self._codes = dict(zip(words, map(chr, range(1, len(words) + 1))))
        encoded = self._encode(words)
        self._suffixes = sorted([encoded[start:] for start in range(len(encoded) + 1)])

    def factors(self, words: Sequence[str]) -> list[tuple[int, int]]:
        """Parse ``words`` greedily from left to right, returning the start and stop of each longest match.

        Words that don't occur in the block belong to no factor.
        """
        return list(self._factors(self._encode(words)))

    def shared_spans(self, words: Sequence[str], window: int) -> list[tuple[int, int]]:
        """Return spans that contain exactly the n-grams of ``window`` words that also occur in the block.

        A shared n-gram lies within one factor or crosses a single boundary, because a factor that starts inside it
        extends at least to its end. So apart from long factors, only n-grams spanning two adjacent factors are checked.
        """
        encoded = self._encode(words)
        factors = list(self._factors(encoded))
        spans = [(start, stop) for start, stop in factors if stop - start >= window]
        for (left_start, boundary), (_, right_stop) in pairwise(factors):
            candidates = range(
                max(left_start, boundary - window) + 1,
                min(boundary, right_stop - window + 1),
            )
            spans += [
                (i, i + window)
                for i in candidates
                if self._longest_match(encoded[i : i + window]) == window
            ]
        return spans

    def _encode(self, words: Sequence[str]) -> str:
        return "".join(map(self._codes.get, words, repeat(_UNKNOWN)))

    def _factors(self, encoded: str) -> Iterator[tuple[int, int]]:
        start = 0
        while start < len(encoded):
            if encoded[start] == _UNKNOWN:
                start += 1
                continue
            stop = start + self._longest_match(encoded[start:])
            yield start, stop
            start = stop

    def _longest_match(self, pattern: str) -> int:
        """Return the longest prefix match length. Only the two suffixes around the insertion point need checking."""
        index = bisect_left(self._suffixes, pattern)
        neighbours = self._suffixes[index - 1 : index + 1]
        if neighbours[-1].startswith(pattern):
            return len(pattern)
        return max(len(commonprefix((pattern, suffix))) for suffix in neighbours)


def uncovered_windows(
    spans: list[tuple[int, int]], n_words: int, window: int
) -> list[tuple[int, int]]:
    """Return spans that contain exactly the passage's n-grams of ``window`` words not contained in any of ``spans``."""
    uncovered, next_start = [], 0
    for start, stop in [*sorted(spans), (n_words - window + 1, n_words)]:
        if next_start < start:
            uncovered.append((next_start, start - 1 + window))
        next_start = max(next_start, stop - window + 1)
    return uncovered
