"""Length of the best alignment of two sequences of distinct values."""

from __future__ import annotations

from bisect import bisect_left

import numpy as np


def aligned(first: np.ndarray, second: np.ndarray, least: int) -> int:
    """How many equal values an order-preserving alignment can pair.

    Each value occurs once per sequence, so an alignment is an increasing run
    of matched positions.  An alignment of ``least`` pairs or more stays in a
    band around the diagonal, and matches outside it are left out; results
    below ``least`` are lower bounds.
    """
    if len(first) == len(second) and (first == second).all():
        return len(first)
    if min(len(first), len(second)) < least:
        return 0
    _, i, j = np.intersect1d(first, second, assume_unique=True, return_indices=True)
    inside = (i - j <= len(first) - least) & (j - i <= len(second) - least)
    i, j = i[inside], j[inside]
    if len(i) < least:
        return 0
    run = i[np.argsort(j)]
    if (run[1:] > run[:-1]).all():
        return len(run)
    ends: list[int] = []
    for position in run.tolist():
        at = bisect_left(ends, position)
        if at == len(ends):
            ends.append(position)
        else:
            ends[at] = position
    return len(ends)
