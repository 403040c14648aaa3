"""Remove the spans of a document that already occur in an earlier document.

A suffix array over the whole corpus is infeasible, so candidate duplicate windows are first shuffled
to the same partition (see ``anchors``) as text segments. Segments are packed into small blocks, and each
block's Burrows-Wheeler transform identifies the windows that also occur in an earlier document. Identical
segments are deduplicated along the way, so a passage shared by a third of all documents is indexed once.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokecast.llm import anchors
from spokecast.llm.burrows_wheeler import find_earliest_owners
from spokecast.llm.parcels import Exchange
from spokecast.llm.runtime import (
    to_list_array,
    cast_to_long,
    offsets,
    concat_ranges,
    run_start_mask,
    text_to_bytes,
)
from spokecast.session import distribute_library

MIN_LENGTH = 50
CHUNK_BYTES = 4 * 2**20
BLOCK_BYTES = 2**17

_CHUNKS_PER_BUCKET = 2
_CHUNKS_PER_TASK = 16
_WINDOWS_PER_PIECE = 2**14
_NO_OWNER = np.iinfo(np.int64).max

# A piece is a text segment: the byte range [start, end) of a chunk. Null text marks a known duplicate.
_PIECES_SCHEMA = (
    "route long, doc_id long, start long, end long, text binary, chunk long"
)
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


@dataclass(frozen=True)
class _Chunk:
    """A group of documents concatenated in a deterministic order."""

    ids: pa.ChunkedArray
    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, docs: pa.Table) -> "_Chunk":
        docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        texts = docs["text"].to_pylist()
        return cls(
            docs["doc_id"], b"".join(texts), offsets([len(text) for text in texts])
        )


def remove_repeated_spans(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    chunk_bytes: int = CHUNK_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every substring of at least ``min_length`` bytes that also occurs in a document with a smaller id.

    Matches never cross document boundaries and are evaluated against the original input. Repeats within
    one document, or between rows with the same id, are kept. Null text is treated as empty, and null ids
    sort last. Other columns are ignored, and empty input returns no rows. The result is exact for texts
    of any length and does not depend on ``chunk_bytes`` or ``block_bytes``.

    Args:
        docs: DataFrame with ``doc_id`` and ``text``, which is processed as UTF-8 bytes.
        min_length: Minimum length in bytes of a repeat to remove; at least 8.
        chunk_bytes: Approximate amount of text a task scans at a time.
        block_bytes: Approximate amount of text per Burrows-Wheeler transform.

    Returns:
        One row per input row with ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed ranges, ``start``
        inclusive and ``end`` exclusive) and ``kept``, the remaining bytes. A span boundary may fall inside
        a multi-byte character.
    """
    if min_length < 8:
        raise ValueError("min_length must be at least 8.")
    spark = docs.sparkSession
    distribute_library(spark)
    input_df = docs.select(cast_to_long("doc_id"), text_to_bytes())
    num_chunks = (
        input_df.agg(F.sum(F.length("text") + 16)).first()[0] or 0
    ) // chunk_bytes + 1
    num_buckets = num_chunks // _CHUNKS_PER_BUCKET + 1
    num_partitions = max(
        num_chunks // _CHUNKS_PER_TASK,
        min(num_chunks, int(spark.conf.get("spark.sql.shuffle.partitions"))),
    )

    # The texts are shuffled once; all three passes over the chunks reuse that exchange.
    chunked_df = input_df.withColumn(
        "chunk", F.pmod(F.xxhash64("doc_id"), F.lit(num_chunks))
    ).repartition(num_partitions, "chunk")
    bucket_exchange = Exchange(num_buckets)
    chunk_exchange = Exchange(num_chunks)

    def count_anchors(chunk_docs: pa.Table) -> pa.Table:
        chunk = _Chunk.of(chunk_docs)
        runs = anchors.find_anchor_runs(
            chunk.data, chunk.bounds, min_length, num_buckets
        )
        return anchors.count_chunk_anchors(
            chunk_docs["chunk"][0].as_py(), runs, min_length, bucket_exchange
        )

    def build_routed_pieces(chunk_docs: pa.Table, routes: pa.Table) -> pa.Table:
        chunk = _Chunk.of(chunk_docs)
        runs = anchors.find_anchor_runs(
            chunk.data, chunk.bounds, min_length, num_buckets
        )
        routed_runs = anchors.build_routed_runs(runs, routes, _WINDOWS_PER_PIECE)
        return _build_pieces(
            chunk_docs["chunk"][0].as_py(), chunk, routed_runs, min_length
        )

    anchor_counts_df = chunked_df.groupBy("chunk").applyInArrow(
        count_anchors, anchors.ANCHOR_COUNTS_SCHEMA
    )
    routes_df = bucket_exchange.deliver(anchor_counts_df, num_partitions).applyInArrow(
        lambda bucket: anchors.assign_bucket_routes(bucket, chunk_exchange),
        anchors.ROUTES_SCHEMA,
    )
    pieces_df = (
        chunked_df.groupBy("chunk")
        .cogroup(chunk_exchange.deliver(routes_df, num_partitions))
        .applyInArrow(build_routed_pieces, _PIECES_SCHEMA)
    )
    find_repeats = partial(_find_repeats, length=min_length, block_bytes=block_bytes)
    sorted_pieces_df = pieces_df.repartition(
        num_partitions, "route"
    ).sortWithinPartitions("route")
    repeats_df = sorted_pieces_df.mapInArrow(
        find_repeats, "chunk long, start long, end long"
    ).repartition(num_partitions, "chunk")
    return (
        chunked_df.groupBy("chunk")
        .cogroup(repeats_df.groupBy("chunk"))
        .applyInArrow(_remove_repeats, _RESULT_SCHEMA)
    )


def _build_pieces(
    chunk_id: int, chunk: _Chunk, runs: anchors.WindowRuns, length: int
) -> pa.Table:
    """Build a chunk's pieces. Duplicates of an earlier document in the chunk are merged into spans with null text."""
    starts, ends = runs.starts, runs.starts + runs.windows + length - 1
    texts = pa.array(
        [chunk.data[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )
    doc_ids = chunk.ids.fill_null(_NO_OWNER).to_numpy()[runs.documents]
    is_duplicate = _has_earlier_copy(texts, doc_ids)
    routes = runs.keys.copy()
    route_by_hash = (runs.keys == anchors.ROUTE_BY_WINDOW) & ~is_duplicate
    routes[route_by_hash] = [
        xxhash.xxh3_64_intdigest(text) >> 1
        for text in texts.filter(route_by_hash).to_pylist()
    ]
    candidates = pa.table(
        {
            "route": routes,
            "doc_id": doc_ids,
            "start": starts,
            "end": ends,
            "text": texts,
        }
    )

    starts, ends = _merge_spans(starts[is_duplicate], ends[is_duplicate], chunk.bounds)
    duplicates = pa.table({"route": ~starts, "start": starts, "end": ends})
    pieces = pa.concat_tables(
        [candidates.filter(~is_duplicate), duplicates], promote_options="default"
    )
    return pieces.append_column("chunk", [np.full(pieces.num_rows, chunk_id)])


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each document. Spans must be sorted by start."""
    max_ends = np.maximum.accumulate(ends)
    is_new_span = run_start_mask(np.searchsorted(bounds, starts, "right")) | (
        starts > np.roll(max_ends, 1)
    )
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


def _has_earlier_copy(texts: pa.Array, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the pieces whose text is null or duplicates a piece of an earlier document."""
    text_codes = texts.dictionary_encode().indices.fill_null(-1).to_numpy()
    min_doc_ids = np.full(len(text_codes) + 1, _NO_OWNER)
    np.minimum.at(min_doc_ids, text_codes, doc_ids)
    return (text_codes < 0) | (min_doc_ids[text_codes] < doc_ids)


def _find_repeats(
    batches: Iterator[pa.RecordBatch], length: int, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated spans in pieces sorted by route. A route's pieces are never split across blocks."""
    pending = []
    for batch in batches:
        pieces = pa.concat_batches([*pending, batch])
        last_route = pieces["route"][-1].as_py()
        is_duplicate = _has_earlier_copy(
            pieces["text"], pieces["doc_id"].fill_null(_NO_OWNER).to_numpy()
        )
        yield pieces.select(["chunk", "start", "end"]).filter(is_duplicate)
        pieces = pieces.filter(~is_duplicate)
        last_route_start = np.searchsorted(pieces["route"].to_numpy(), last_route)
        yield from _search_blocks(
            pieces.slice(0, last_route_start), length, block_bytes
        )
        pending = [pieces.slice(last_route_start)]
    for pieces in pending:
        yield from _search_blocks(pieces, length, block_bytes)


def _search_blocks(
    pieces: pa.RecordBatch, length: int, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    route_starts = np.flatnonzero(run_start_mask(pieces["route"].to_numpy()))
    block_ids = (
        offsets(pc.binary_length(pieces["text"]).to_numpy())[route_starts]
        // block_bytes
    )
    starts = route_starts[run_start_mask(block_ids)].tolist()
    for start, end in zip(starts, [*starts[1:], pieces.num_rows]):
        yield _find_repeats_in_block(pieces.slice(start, end - start), length)


def _find_repeats_in_block(pieces: pa.RecordBatch, length: int) -> pa.RecordBatch:
    sizes = pc.binary_length(pieces["text"]).to_numpy()
    bounds = offsets(sizes)
    doc_ids = np.repeat(pieces["doc_id"].to_numpy(), sizes)
    cross_boundary_starts = concat_ranges(
        bounds[1:] - length + 1, np.full(len(sizes), length - 1)
    )
    doc_ids[cross_boundary_starts] = _NO_OWNER
    text = np.frombuffer(b"".join(pieces["text"].to_pylist()), np.uint8)
    is_duplicate = find_earliest_owners(text, doc_ids, length) < doc_ids
    is_duplicate[cross_boundary_starts] = False

    starts, ends = np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    piece_indices = np.searchsorted(bounds, starts, "right") - 1
    shift = pieces["start"].to_numpy()[piece_indices] - bounds[piece_indices]
    spans = {"start": starts + shift, "end": ends + shift + length - 1}
    return pa.record_batch({"chunk": pieces["chunk"].take(piece_indices), **spans})


def _remove_repeats(docs: pa.Table, repeats: pa.Table) -> pa.Table:
    chunk = _Chunk.of(docs)
    repeats = repeats.sort_by("start")
    starts, ends = _merge_spans(
        repeats["start"].to_numpy(), repeats["end"].to_numpy(), chunk.bounds
    )

    span_bounds = np.searchsorted(starts, chunk.bounds)
    remaining = b"".join(
        chunk.data[start:end]
        for start, end in zip([0, *ends], [*starts, len(chunk.data)])
    )
    kept_bounds = (chunk.bounds - offsets(ends - starts)[span_bounds]).tolist()
    doc_starts = np.repeat(chunk.bounds[:-1], np.diff(span_bounds))
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": chunk.ids,
            "n_bytes": np.diff(chunk.bounds),
            "spans": to_list_array(spans, span_bounds),
            "kept": pa.array(
                [
                    remaining[start:end]
                    for start, end in zip(kept_bounds, kept_bounds[1:])
                ],
                pa.binary(),
            ),
        }
    )
