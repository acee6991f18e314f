"""Vectorized galloping search of sorted lists in other sorted lists (Bentley and Yao, 1976).

Each search starts from the previous value's position, doubles its step until it overshoots, then finishes with a binary
search. The cost is logarithmic in the distance moved, so the shorter list determines the cost of an intersection.
"""

import numpy as np

# Number of consecutive values per lane. All lanes are searched in lockstep.
LANE_SIZE = 32


def galloping_ranks(
    queries: np.ndarray, sorted_values: np.ndarray, lower_bounds: np.ndarray
) -> np.ndarray:
    """Count the ``sorted_values`` smaller than each query, given ``lower_bounds`` on those counts.

    ``queries`` and ``sorted_values`` must both be ascending, and no query may exceed ``sorted_values[-1]``.
    """
    ranks = lower_bounds.copy()
    for step in range(min(LANE_SIZE, len(queries))):
        starts = ranks[step::LANE_SIZE]
        if step:
            starts = np.maximum(starts, ranks[step - 1 :: LANE_SIZE][: len(starts)])
        ranks[step::LANE_SIZE] = _gallop(
            queries[step::LANE_SIZE], sorted_values, starts
        )
    return ranks


def _gallop(
    queries: np.ndarray, sorted_values: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    low = starts.copy()
    high = starts.copy()
    stride = 1
    unbounded = np.flatnonzero(sorted_values[high] < queries)
    while len(unbounded):
        low[unbounded] = high[unbounded] + 1
        high[unbounded] = np.minimum(high[unbounded] + stride, len(sorted_values) - 1)
        unbounded = unbounded[sorted_values[high[unbounded]] < queries[unbounded]]
        stride = 2 * stride

    active = np.flatnonzero(low < high)
    while len(active):
        mid = (low[active] + high[active]) // 2
        is_below = sorted_values[mid] < queries[active]
        low[active[is_below]], high[active[~is_below]] = (
            mid[is_below] + 1,
            mid[~is_below],
        )
        active = active[low[active] < high[active]]
    return low
