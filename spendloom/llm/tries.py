"""Binary tries over 64-bit fingerprints, with a node-pair traversal for finding near-duplicate fingerprints."""

from collections.abc import Iterator

import numpy as np

BITS = 64
PAIR_BATCH_SIZE = 1 << 16


class Tries:
    """One path-compressed trie per sorted list of distinct fingerprints. Node ``i`` is the root of list ``i``.

    All fingerprints in a node's subtree share their first ``depth`` bits with the fingerprint at index ``first``.
    Leaves have depth 64, and internal nodes have the children ``child`` and ``child + 1``.
    """

    def __init__(self, fingerprints: np.ndarray, offsets: np.ndarray):
        starts = offsets[:-1]
        stops = offsets[1:]
        levels = []
        n_nodes = 0
        while len(starts):
            n_nodes += len(starts)
            depth = _leading_zeros(fingerprints[starts] ^ fingerprints[stops - 1])
            is_internal = depth < BITS
            levels.append((starts, depth, n_nodes + 2 * (np.cumsum(is_internal) - 1)))
            starts = starts[is_internal]
            stops = stops[is_internal]
            splits = _first_with_bit(fingerprints, starts, stops, depth[is_internal])
            starts = np.column_stack([starts, splits]).ravel()
            stops = np.column_stack([splits, stops]).ravel()
        self.first, self.depth, self.child = map(np.concatenate, zip(*levels))
        self.prefix = fingerprints[self.first]

    def close_leaves(
        self, a: np.ndarray, b: np.ndarray, max_distance: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of near-duplicate fingerprints under each node pair. A node may be paired with itself.

        A pair is pruned once the Hamming distance of its first ``d`` bits exceeds ``max_distance[d]``. The traversal
        is depth-first in bounded batches, so memory usage doesn't grow with the number of matches.
        """
        stack = [(a, b)]
        while stack:
            a, b = stack.pop()
            swap = self.depth[b] < self.depth[a]
            a, b = np.where(swap, b, a), np.where(swap, a, b)
            depth = self.depth[a]
            distance = np.bitwise_count(
                (self.prefix[a] ^ self.prefix[b]) >> (BITS - depth)
            )
            is_candidate = distance <= max_distance[depth]
            is_leaf_pair = depth == BITS
            matches = np.flatnonzero(is_candidate & is_leaf_pair & (a != b))
            if len(matches):
                yield self.first[a[matches]], self.first[b[matches]]

            # Expand the shallower node. By symmetry, a self-pair produces three child pairs rather than four.
            expand = is_candidate & ~is_leaf_pair
            self_child = self.child[a.compress(expand & (a == b))]
            cross_pairs = np.flatnonzero(expand & (a != b))
            child = self.child[a[cross_pairs]]
            other = b[cross_pairs]
            a = np.concatenate(
                [self_child, self_child, self_child + 1, child, child + 1]
            )
            b = np.concatenate(
                [self_child, self_child + 1, self_child + 1, other, other]
            )
            stack += [
                (a[i : i + PAIR_BATCH_SIZE], b[i : i + PAIR_BATCH_SIZE])
                for i in range(0, len(a), PAIR_BATCH_SIZE)
            ]


def _leading_zeros(values: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | values >> shift
    return BITS - np.bitwise_count(values)


def _first_with_bit(
    fingerprints: np.ndarray, starts: np.ndarray, stops: np.ndarray, depth: np.ndarray
) -> np.ndarray:
    """Binary search each range for the first fingerprint with bit ``depth`` set.

    That bit must be 0 in the range's first fingerprint and 1 in its last.
    """
    last_zero, first_one = starts, stops - 1
    while (first_one - last_zero > 1).any():
        middle = (last_zero + first_one) // 2
        is_one = fingerprints[middle] >> (BITS - 1 - depth) & 1 == 1
        last_zero = np.where(is_one, last_zero, middle)
        first_one = np.where(is_one, middle, first_one)
    return first_one
