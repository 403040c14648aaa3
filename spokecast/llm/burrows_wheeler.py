"""Duplicate window detection in a block of bytes, using a suffix array and the Burrows-Wheeler transform (BWT).

Longest common prefix (LCP) values of adjacent suffixes are computed in increasing order by
breadth-first backward search over intervals (Beller, Gog, Ohlebusch and Schnattinger, 2013). The
search stops at the window length, so adjacent suffixes remain in the same interval if and only if
they start with the same window.
"""

import numpy as np

from spokecast.llm.runtime import concat_ranges, run_start_mask


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array of a cyclic text by prefix doubling, sorting on at least ``depth`` bytes."""
    size = len(text)
    bits = max(size.bit_length(), 16)
    positions = np.arange(size)
    ranks = text.astype(np.int64) << 8 | np.roll(text, -1)
    prefix_length = 2
    while True:
        keys = ranks << bits | np.roll(ranks, -prefix_length)
        if 3 * bits < 64:
            # Packing the position into the low bits and sorting is several times faster than argsort.
            packed = np.sort(keys << bits | positions)
            order = packed & (1 << bits) - 1
            keys = packed >> bits
        else:
            order = np.argsort(keys)
            keys = keys[order]
        prefix_length *= 2
        if prefix_length >= depth:
            return order
        ranks[order] = np.cumsum(run_start_mask(keys))


def lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``max_lcp``.

    Rows with a common prefix form an interval. Prepending a byte to the prefix maps that byte's first
    and last occurrence in the interval's BWT slice to the bounds of a new interval (LF mapping). If no
    earlier interval ended at that position, the LCP of the suffixes on either side is the current level.
    """
    size = len(bwt)
    order = np.argsort(bwt, kind="stable")
    is_new_byte = run_start_mask(bwt[order])
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, size), np.int32)
    lf_mapping[order] = np.arange(size)
    prev_occurrence[order] = np.where(is_new_byte, -1, np.roll(order, 1))
    next_occurrence[order] = np.where(
        np.roll(is_new_byte, -1), size, np.roll(order, -1)
    )

    lcp = np.full(size + 1, max_lcp, np.min_scalar_type(max_lcp))
    lcp[0] = 0
    starts = np.array([0], np.int32)
    ends = np.array([size], np.int32)
    for level in range(max_lcp):
        widths = ends - starts
        rows = concat_ranges(starts, widths)
        first = rows[prev_occurrence[rows] < np.repeat(starts, widths)]
        last = rows[next_occurrence[rows] >= np.repeat(ends, widths)]
        # Intervals within a level are disjoint, so sorting aligns each start with its end.
        starts = np.sort(lf_mapping[first])
        ends = np.sort(lf_mapping[last]) + 1
        is_unset = lcp[ends] == max_lcp
        starts, ends = starts[is_unset], ends[is_unset]
        lcp[ends] = level
    return lcp[:size]


def find_earliest_owners(
    text: np.ndarray, owners: np.ndarray, length: int
) -> np.ndarray:
    """For the ``length``-byte window at each position, return the minimum owner among identical windows."""
    suffixes = suffix_array(text, length)
    is_new_window = lcp_array(text[suffixes - 1], length) < length
    min_owners = np.empty_like(owners)
    min_owners[suffixes] = np.minimum.reduceat(
        owners[suffixes], np.flatnonzero(is_new_window)
    )[np.cumsum(is_new_window) - 1]
    return min_owners
