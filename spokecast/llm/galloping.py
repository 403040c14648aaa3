"""Intersect the token end offsets of two tokenisations using galloping search (Bentley and Yao, 1976)."""

from typing import NamedTuple

import numpy as np

from spokecast.llm.runtime import offsets, concat_ranges
from spokecast.llm.tokenizer_pair import TokenBatch

# Each search resumes where the previous one ended. Chunks of this many sequential searches run in lockstep.
_STRETCH = 64
_A_ENDS, _B_ENDS = 1, 2


class TokenPairs(NamedTuple):
    """Token pairs, as indices ``a`` and ``b`` into each side's ``TokenBatch``, and the number of pairs per text."""

    a: np.ndarray
    b: np.ndarray
    counts: np.ndarray


def galloping_search(
    ends: np.ndarray, targets: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """For each target, return the lowest index in ``[first, last]`` whose end offset is at least the target.

    Requires ``ends[last] >= targets``. The step doubles until it reaches the target, then the last step is bisected.
    """
    low, high, step = first.copy(), first.copy(), 1
    active = np.flatnonzero(ends[high] < targets)
    while len(active):
        low[active] = next_low = high[active] + 1
        high[active] = probe = np.minimum(next_low + (step - 1), last[active])
        active = active.compress(ends[probe] < targets[active])
        step = 2 * step
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) // 2
        below_target = ends[middle] < targets[active]
        low[active[below_target]] = middle[below_target] + 1
        high[active[~below_target]] = middle[~below_target]
        active = active[low[active] < high[active]]
    return high


def compute_alignment_paths(a: TokenBatch, b: TokenBatch) -> list[bytes]:
    """Return each text's alignment path: one byte per overlapping token pair, flagging which of the two tokens end.

    For each text, the shorter list of end offsets is looked up in the longer one. A token in the shorter list
    overlaps every token from the rank of its start to the rank of its end. An end offset shared by both lists
    closes an alignment group.
    """
    ends = np.concatenate([a.ends, b.ends])
    a_is_shorter = a.counts <= b.counts
    a_starts = offsets(a.counts)[:-1]
    b_starts = offsets(b.counts)[:-1] + len(a.ends)
    long_starts = np.where(a_is_shorter, b_starts, a_starts)
    short_counts = np.minimum(a.counts, b.counts)
    targets = ends[
        concat_ranges(np.where(a_is_shorter, a_starts, b_starts), short_counts)
    ]
    bounds = offsets(short_counts)
    ranks = _ranks(
        ends, targets, short_counts, long_starts, np.maximum(a.counts, b.counts)
    )
    is_shared = ends[ranks] == targets

    start_ranks = np.roll(ranks + is_shared, 1)
    start_ranks[bounds[:-1][short_counts > 0]] = long_starts[short_counts > 0]
    step_offsets = offsets(ranks - start_ranks + 1)
    short_flag, long_flag = np.where(
        a_is_shorter, [[_A_ENDS], [_B_ENDS]], [[_B_ENDS], [_A_ENDS]]
    ).astype(np.uint8)
    steps = np.repeat(long_flag, np.diff(step_offsets[bounds]))
    steps[step_offsets[1:] - 1] = (
        np.repeat(short_flag, short_counts)
        | np.repeat(long_flag, short_counts) * is_shared
    )
    return [path.tobytes() for path in np.split(steps, step_offsets[bounds[1:-1]])]


def decode_alignment_paths(paths: list[bytes]) -> tuple[TokenPairs, np.ndarray]:
    """Return all overlapping token pairs in the alignment paths, and the indices of the pairs that close a group."""
    steps = np.frombuffer(b"".join(paths), np.uint8)
    a, b = (offsets(steps != other_flag)[:-1] for other_flag in (_B_ENDS, _A_ENDS))
    return TokenPairs(a, b, np.fromiter(map(len, paths), np.int64)), np.flatnonzero(
        steps == _A_ENDS | _B_ENDS
    )


def _ranks(
    ends: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    long_starts: np.ndarray,
    long_counts: np.ndarray,
) -> np.ndarray:
    chunk_counts = -(-counts // _STRETCH)
    text_idx = np.repeat(np.arange(len(counts)), chunk_counts)
    cursor = offsets(counts)[text_idx] + _STRETCH * concat_ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    stop = np.minimum(cursor + _STRETCH, offsets(counts)[text_idx + 1])
    first = long_starts[text_idx]
    last = (long_starts + long_counts - 1)[text_idx]
    ranks = np.empty(len(targets), np.int64)
    while len(cursor):
        ranks[cursor] = positions = galloping_search(
            ends, current_targets := targets[cursor], first, last
        )
        cursor = cursor + 1
        first = positions + (ends[positions] == current_targets)
        if not (is_active := cursor < stop).all():
            cursor = cursor[is_active]
            stop = stop[is_active]
            first = first[is_active]
            last = last[is_active]
    return ranks
