"""Minimizer-based routing that shuffles potentially duplicate windows to the same partition.

A window's anchor is the minimum hash of its n-grams (a minimizer; Roberts et al., 2004). Identical
windows have the same anchor and adjacent windows usually share one, so the anchor counts are much
smaller than the corpus. The counts identify anchors that occur in more than one document, and each
of these is assigned a route (a shuffle key). Hash collisions only cause extra windows to be
shuffled; they never cause a missed duplicate.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spokecast.llm.parcels import ADDRESS_FIELDS, Exchange, sender_per_entry
from spokecast.llm.runtime import (
    flatten_list_array,
    offsets,
    concat_ranges,
    run_start_mask,
)

ANCHOR_COUNTS_SCHEMA = f"{ADDRESS_FIELDS}, codes array<int>, regions array<smallint>, counts array<smallint>"
ROUTES_SCHEMA = f"{ADDRESS_FIELDS}, anchors array<long>, routes array<long>"

# Sentinel route for hot anchors: to avoid skew, each window is partitioned individually by its full content.
ROUTE_BY_WINDOW = -1

_REGION_BITS = 14
# Maximum occurrence counts for rare and frequent anchors, respectively. Anchors above both are hot.
_FEW, _MANY = 48, 2**11
_WINDOWS_PER_STEP = 2**15
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


@dataclass(frozen=True)
class WindowRuns:
    """Runs of consecutive windows that have the same document and key."""

    starts: np.ndarray
    windows: np.ndarray
    documents: np.ndarray
    keys: np.ndarray


def find_anchor_runs(
    data: bytes, doc_offsets: np.ndarray, length: int, num_buckets: int
) -> WindowRuns:
    """Group the windows of concatenated documents into runs with the same anchor.

    An anchor stores its bucket in the high bits and a hash code in the low 32 bits.
    """
    num_windows = max(len(data) - length + 1, 0)
    is_valid = np.ones(num_windows, bool)
    tail_starts = np.maximum(doc_offsets[1:] - length + 1, doc_offsets[:-1])
    cross_doc_starts = concat_ranges(tail_starts, doc_offsets[1:] - tail_starts)
    is_valid[cross_doc_starts[cross_doc_starts < num_windows]] = False
    starts = [np.empty(0, np.int64)]
    min_hashes = [np.empty(0, np.uint64)]
    for start in range(0, num_windows, _WINDOWS_PER_STEP):
        overlap = min(start, 1)
        batch_start = start - overlap
        batch_end = min(start + _WINDOWS_PER_STEP, num_windows)
        hashes = _window_min_hashes(data[batch_start : batch_end + length - 1], length)
        run_starts = np.flatnonzero(
            run_start_mask(hashes, is_valid[batch_start:batch_end])
        )[overlap:]
        starts.append(run_starts + batch_start)
        min_hashes.append(hashes[run_starts])
    starts = np.concatenate(starts)
    min_hashes = np.concatenate(min_hashes)
    run_lengths = np.diff(starts, append=num_windows)
    valid_runs = is_valid[starts]
    mixed_hashes = (
        min_hashes[valid_runs] ^ min_hashes[valid_runs] >> np.uint64(29)
    ) * _HASH_MULTIPLIERS[0]
    anchors = (mixed_hashes >> np.uint64(1)).astype(np.int64) % (num_buckets << 32)
    return WindowRuns(
        starts[valid_runs],
        run_lengths[valid_runs],
        np.searchsorted(doc_offsets, starts[valid_runs], "right") - 1,
        anchors,
    )


def count_chunk_anchors(
    chunk_id: int, runs: WindowRuns, length: int, bucket_exchange: Exchange
) -> pa.Table:
    """Count the occurrences of each distinct anchor in a chunk and pack the results by bucket.

    Each entry has the anchor's count and the chunk region of its first occurrence. The count is negated
    if the anchor occurs in multiple documents. Runs of a repeating pattern are weighted by their length.
    """
    order = np.argsort(runs.keys)
    group_starts = np.flatnonzero(run_start_mask(runs.keys[order]))
    anchors = runs.keys[order[group_starts]]
    first_run = np.minimum.reduceat(order, group_starts)
    last_run = np.maximum.reduceat(order, group_starts)
    counts = np.minimum(
        np.add.reduceat(1 + runs.windows[order] // length, group_starts), _MANY + 1
    )
    counts = np.where(
        runs.documents[first_run] == runs.documents[last_run], counts, -counts
    )
    regions = (runs.starts[first_run] >> _REGION_BITS).astype(np.int16)
    return bucket_exchange.pack(
        chunk_id,
        anchors >> 32,
        codes=anchors.astype(np.int32),
        regions=regions,
        counts=counts.astype(np.int16),
    )


def assign_bucket_routes(anchor_counts: pa.Table, chunk_exchange: Exchange) -> pa.Table:
    """Assign routes to a bucket's anchors that occur in multiple documents and pack the results by chunk.

    A rare anchor is routed to the region of its first occurrence, so a duplicated passage is shuffled
    as one run. A frequent anchor gets a dedicated route, and a hot anchor is split with
    ``ROUTE_BY_WINDOW``. This bounds the number of distinct bytes per route.
    """
    codes, sizes = flatten_list_array(anchor_counts["codes"])
    packed = np.sort(codes.astype(np.int64) << 32 | np.arange(len(codes)))
    codes, order = packed >> 32, packed & 0xFFFFFFFF
    counts = flatten_list_array(anchor_counts["counts"])[0][order].astype(np.int64)
    is_single_doc = (
        run_start_mask(codes) & run_start_mask(codes[::-1])[::-1] & (counts > 0)
    )
    codes = codes[~is_single_doc]
    order = order[~is_single_doc]
    counts = np.abs(counts[~is_single_doc])

    chunk_ids = sender_per_entry(anchor_counts, sizes)[order]
    bucket_id = anchor_counts["receiver"][0].as_py()
    anchors = bucket_id << 32 | codes & 0xFFFFFFFF
    is_group_start = run_start_mask(codes)
    group_starts = np.flatnonzero(is_group_start)
    group_ids = np.cumsum(is_group_start) - 1
    regions = chunk_ids << 16 | flatten_list_array(anchor_counts["regions"])[0][
        order
    ].view(np.uint16)
    totals = np.add.reduceat(counts, group_starts)[group_ids]
    routes = np.select(
        [totals <= _FEW, totals <= _MANY],
        [np.minimum.reduceat(regions, group_starts)[group_ids], anchors],
        ROUTE_BY_WINDOW,
    )

    chunk_order = np.lexsort([routes, chunk_ids])
    return chunk_exchange.pack(
        bucket_id,
        chunk_ids[chunk_order],
        anchors=anchors[chunk_order],
        routes=routes[chunk_order],
    )


def build_routed_runs(
    runs: WindowRuns, route_table: pa.Table, max_windows: int
) -> WindowRuns:
    """Merge adjacent windows with the same route into runs of up to ``max_windows``, dropping unrouted ones."""
    anchors = flatten_list_array(route_table["anchors"])[0]
    routes = flatten_list_array(route_table["routes"])[0]
    route_indices = pc.index_in(runs.keys, pa.array(anchors))
    has_route = route_indices.is_valid().to_numpy(zero_copy_only=False)
    starts = runs.starts[has_route]
    run_lengths = runs.windows[has_route]
    doc_indices = runs.documents[has_route]
    routes = routes[route_indices.drop_null().to_numpy()]

    group_starts = np.flatnonzero(
        run_start_mask(routes, doc_indices, starts - offsets(run_lengths)[:-1])
    )
    starts = starts[group_starts]
    run_lengths = np.add.reduceat(run_lengths, group_starts)
    max_lengths = np.where(routes[group_starts] == ROUTE_BY_WINDOW, 1, max_windows)
    num_splits = -(-run_lengths // max_lengths)
    group_ids = np.repeat(np.arange(len(group_starts)), num_splits)
    split_offsets = (
        concat_ranges(np.zeros_like(num_splits), num_splits) * max_lengths[group_ids]
    )
    return WindowRuns(
        starts[group_ids] + split_offsets,
        np.minimum(run_lengths[group_ids] - split_offsets, max_lengths[group_ids]),
        doc_indices[group_starts[group_ids]],
        routes[group_starts[group_ids]],
    )


def _window_min_hashes(data: bytes, length: int) -> np.ndarray:
    """Return the minimum n-gram hash of each window, using n-grams of up to 24 bytes."""
    ngram_size = min(max(length // 2, 8), 24)
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()
    words ^= words >> np.uint64(31)
    num_ngrams = len(data) - ngram_size + 1
    hashes = sum(
        words[i : i + num_ngrams] * factor
        for i, factor in zip(
            (0, (ngram_size - 8) // 2, ngram_size - 8), _HASH_MULTIPLIERS
        )
    )
    span = 1
    ngrams_per_window = length - ngram_size + 1
    while span < ngrams_per_window:
        step = min(span, ngrams_per_window - span)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span = span + step
    return hashes
