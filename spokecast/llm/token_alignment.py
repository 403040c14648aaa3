"""Align two tokenisations of each document and count the aligned token id pairs across the corpus."""

from collections.abc import Iterator
from functools import cache, partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokecast.llm.galloping import decode_alignment_paths, compute_alignment_paths
from spokecast.llm.runtime import (
    to_list_array,
    cast_to_long,
    offsets,
    split_batches_by_size,
    sanitize_text,
)
from spokecast.llm.tokenizer_pair import TokenizerPair
from spokecast.session import distribute_library, stored

# Broadcast the counts for up to this many id pairs (17 bytes each); above that, fall back to a join.
_MAX_BROADCAST_PAIRS = 4_000_000
# A task flushes its partial counts once it has buffered this many pairs.
_MAX_BUFFERED_PAIRS = 1_000_000
# Align in large slices to vectorise many searches at once; unpack in slices that fit the CPU cache.
_TEXT_BYTES, _PACKED_BYTES = 2**20, 2**17
# An id pair is packed into one integer, with this many bits per id.
_ID_BITS = 21
_DELIMITERS = (",", "|", ";", "")

_PACKED_SCHEMA = "doc_id long, a binary, b binary, way binary"
_ALIGNED_SCHEMA = (
    "doc_id long, n_a long, n_b long, groups string, n_groups long, n_links long"
)
_LISTS_SCHEMA = (
    "a_ids array<int>, b_ids array<int>, link_a array<int>, link_b array<int>"
)


class AlignedCorpus(NamedTuple):
    """A materialised ``table`` of ``doc_id``, token ids ``a`` and ``b`` packed as ``id_type``, and alignment path ``way``."""

    table: DataFrame
    id_type: np.dtype


class _AlignmentBatch:
    """A batch of ``AlignedCorpus`` rows, unpacked into flat arrays."""

    def __init__(self, rows: pa.RecordBatch, id_type: np.dtype):
        self.rows = rows
        self.a, self.b = (
            np.frombuffer(b"".join(rows[side].to_pylist()), id_type).astype(np.int32)
            for side in "ab"
        )
        token_counts = (
            pc.binary_length(rows[side]).to_numpy() // id_type.itemsize for side in "ab"
        )
        self.a_bounds, self.b_bounds = map(offsets, token_counts)
        self.links, self.closing = decode_alignment_paths(rows["way"].to_pylist())

    def linked_ids(self) -> np.ndarray:
        return (self.a.astype(np.int64) << _ID_BITS)[self.links.a] | self.b[
            self.links.b
        ]

    def distinct_links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, packed id pair and link count for each distinct linked pair in each row."""
        row_keys = np.repeat(
            np.arange(len(self.links.counts)) << 2 * _ID_BITS, self.links.counts
        )
        unique_keys, link_counts = np.unique(
            row_keys | self.linked_ids(), return_counts=True
        )
        return unique_keys >> 2 * _ID_BITS, unique_keys & 4**_ID_BITS - 1, link_counts


def align_corpus(docs: DataFrame, tokenizers: TokenizerPair) -> AlignedCorpus:
    """Tokenise each ``text``, prefixed with a space, with both tokenizers and align their tokens.

    A text has no tokens if it is null or empty, or if it does not round-trip exactly through both tokenizers.
    Invalid UTF-8 is replaced with U+FFFD. There is no length limit. Every row is a document, including duplicates
    and rows with a null ``doc_id``; other columns are ignored, and empty input returns an empty corpus. Each
    tokenizer may have up to two million ids.
    """
    distribute_library(docs.sparkSession)
    align = partial(
        _align_batches, docs.sparkSession.sparkContext.broadcast(tokenizers)
    )
    aligned_df = docs.select(cast_to_long("doc_id"), sanitize_text()).mapInArrow(
        align, _PACKED_SCHEMA
    )
    return AlignedCorpus(stored(aligned_df, "alignments"), tokenizers.id_type)


def describe_alignments(
    corpus: AlignedCorpus, counts: DataFrame | None = None, lists: bool = True
) -> DataFrame:
    """Report which tokens cover the same bytes in each document. A document with no tokens has no groups or links.

    Args:
        corpus: The documents as tokenised by A and B.
        counts: The result of ``count_linked_ids`` for this or another corpus, used to score the links.
        lists: Whether to also return the ids and links. They are several times the size of the text, and Spark
            cannot prune them from a Python stage.

    Returns:
        ``doc_id`` and the token counts ``n_a`` and ``n_b``. Token boundaries shared by both tokenisations split the
        tokens into ``n_groups`` ``groups``, formatted as ids in the form ``a1,a2|b1;a3|b2,b3``. ``n_links`` is the
        number of overlapping token pairs. ``lists`` adds ``a_ids``, ``b_ids``, and those pairs' zero-based positions
        as ``link_a`` and ``link_b``. ``counts`` adds ``count_sum``, the sum of the links' ``documents``, and
        ``n_best``, the number of links flagged ``is_best``.
    """
    spark, (corpus_df, id_type) = corpus.table.sparkSession, corpus
    describe = partial(_describe_batches, id_type, lists)
    schema = f"{_ALIGNED_SCHEMA}, {_LISTS_SCHEMA}" if lists else _ALIGNED_SCHEMA
    if counts is None:
        return corpus_df.mapInArrow(partial(describe, None), schema)
    pair_counts_df = counts.selectExpr(
        f"shiftleft(bigint(a_id), {_ID_BITS}) + b_id AS pair", "documents", "is_best"
    )
    if pair_counts_df.count() <= _MAX_BROADCAST_PAIRS:
        lookup = spark.sparkContext.broadcast(
            [column.to_numpy() for column in pair_counts_df.toArrow().sort_by("pair")]
        )
        return corpus_df.mapInArrow(
            partial(describe, lookup), f"{schema}, count_sum long, n_best long"
        )

    # Scores depend only on the text. Spark splits the skewed partitions of frequent pairs and heavily duplicated texts.
    hashed_df = corpus_df.withColumn("content", F.unhex(F.sha2("a", 256)))
    links_df = hashed_df.mapInArrow(
        partial(_list_links, id_type), "content binary, pair long, links long"
    ).distinct()
    scores_df = (
        links_df.join(pair_counts_df, "pair")
        .groupBy("content")
        .agg(
            F.expr("sum(links * documents) AS count_sum"),
            F.expr("sum(IF(is_best, links, 0)) AS n_best"),
        )
    )
    aligned_df = hashed_df.mapInArrow(
        partial(describe, None), f"{schema}, content binary"
    )
    scored_df = aligned_df.join(stored(scores_df, "link-scores"), "content", "left")
    return scored_df.drop("content").fillna(0, ["count_sum", "n_best"])


def count_linked_ids(corpus: AlignedCorpus) -> DataFrame:
    """Return a materialised table counting the ``documents`` in which each ``a_id`` overlaps each ``b_id``.

    ``is_best`` flags the pairs with the highest count for their ``a_id``, including ties. Counts are
    pre-aggregated in each task before the shuffle.
    """
    partial_counts_df = corpus.table.mapInArrow(
        partial(_count_pairs, corpus.id_type), "pair long, documents long"
    )
    id_columns = (
        F.shiftright("pair", _ID_BITS).cast("int").alias("a_id"),
        F.expr(f"int(pair % {2**_ID_BITS}) AS b_id"),
    )
    counts_df = partial_counts_df.groupBy(*id_columns).agg(
        F.sum("documents").alias("documents")
    )
    # Each window partition is bounded by the size of B's vocabulary.
    max_count = F.max("documents").over(Window.partitionBy("a_id"))
    return stored(
        counts_df.withColumn("is_best", F.col("documents") == max_count), "linked-ids"
    )


def _align_batches(
    tokenizers: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "text", _TEXT_BYTES):
        token_batches = tokenizers.value.encode(batch["text"].to_pylist())
        a, b = (
            [
                ids.tobytes()
                for ids in np.split(tokens.ids, np.cumsum(tokens.counts[:-1]))
            ]
            for tokens in token_batches
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "a": a,
                "b": b,
                "way": compute_alignment_paths(*token_batches),
            }
        )


def _unpack_batches(
    id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[_AlignmentBatch]:
    return (
        _AlignmentBatch(rows, id_type)
        for rows in split_batches_by_size(batches, "a", _PACKED_BYTES)
    )


def _count_pairs(
    id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pairs = doc_counts = empty = np.empty(0, np.int64)
    pair_arrays = (
        alignment.distinct_links()[1] for alignment in _unpack_batches(id_type, batches)
    )
    while buffered_arrays := list(islice(pair_arrays, 32)):
        new_pairs, new_counts = pc.value_counts(
            pa.chunked_array(buffered_arrays)
        ).flatten()
        pairs, inverse = np.unique(
            np.concatenate([pairs, new_pairs]), return_inverse=True
        )
        doc_counts = np.bincount(
            inverse, np.concatenate([doc_counts, new_counts])
        ).astype(np.int64)
        if len(pairs) >= _MAX_BUFFERED_PAIRS:
            yield pa.record_batch({"pair": pairs, "documents": doc_counts})
            pairs = doc_counts = empty
    yield pa.record_batch({"pair": pairs, "documents": doc_counts})


def _list_links(
    id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for alignment in _unpack_batches(id_type, batches):
        row_indices, pairs, link_counts = alignment.distinct_links()
        yield pa.record_batch(
            {
                "content": alignment.rows["content"].take(row_indices),
                "pair": pairs,
                "links": link_counts,
            }
        )


def _describe_batches(
    id_type: np.dtype,
    lists: bool,
    lookup: Broadcast | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for alignment in _unpack_batches(id_type, batches):
        links = alignment.links
        bounds = offsets(alignment.links.counts)
        columns = {
            "doc_id": alignment.rows["doc_id"],
            "n_a": np.diff(alignment.a_bounds),
            "n_b": np.diff(alignment.b_bounds),
            "groups": _format_groups(alignment),
            "n_groups": np.diff(np.searchsorted(alignment.closing, bounds)),
            "n_links": links.counts,
        }
        if lists:
            columns |= {
                "a_ids": to_list_array(alignment.a, alignment.a_bounds),
                "b_ids": to_list_array(alignment.b, alignment.b_bounds),
                "link_a": to_list_array(
                    (links.a - np.repeat(alignment.a_bounds[:-1], links.counts)).astype(
                        np.int32
                    ),
                    bounds,
                ),
                "link_b": to_list_array(
                    (links.b - np.repeat(alignment.b_bounds[:-1], links.counts)).astype(
                        np.int32
                    ),
                    bounds,
                ),
            }
        if lookup is not None:
            columns |= _compute_link_scores(alignment, *lookup.value)
        if "content" in alignment.rows.schema.names:
            columns["content"] = alignment.rows["content"]
        yield pa.record_batch(columns)


def _compute_link_scores(
    alignment: _AlignmentBatch,
    pairs: np.ndarray,
    doc_counts: np.ndarray,
    is_best: np.ndarray,
) -> dict:
    encoded = pa.array(alignment.linked_ids()).dictionary_encode()
    left, right = (
        np.searchsorted(pairs, encoded.dictionary, side) for side in ("left", "right")
    )
    weights = np.zeros((2, len(left)), np.int64)
    weights[:, left < right] = (
        doc_counts[left[left < right]],
        is_best[left[left < right]],
    )
    prefix_sums = (
        offsets(weight.take(encoded.indices))[offsets(alignment.links.counts)]
        for weight in weights
    )
    return dict(zip(("count_sum", "n_best"), map(np.diff, prefix_sums)))


def _format_groups(alignment: _AlignmentBatch) -> pa.Array:
    """Format each text's ids by group, with ``|`` between a group's two sides and ``;`` between groups."""
    a_offsets, b_offsets = (
        np.append(0, side[alignment.closing] + 1)
        for side in (alignment.links.a, alignment.links.b)
    )
    codes = np.empty(len(alignment.a) + len(alignment.b), np.int32)
    bounds = alignment.a_bounds + alignment.b_bounds
    codes[
        np.arange(len(alignment.a)) + np.repeat(b_offsets[:-1], np.diff(a_offsets))
    ] = alignment.a * len(_DELIMITERS)
    codes[
        np.arange(len(alignment.b)) + np.repeat(a_offsets[1:], np.diff(b_offsets))
    ] = alignment.b * len(_DELIMITERS)
    codes[a_offsets[1:] + b_offsets[:-1] - 1] += _DELIMITERS.index("|")
    codes[a_offsets[1:] + b_offsets[1:] - 1] += _DELIMITERS.index(";")
    codes[bounds[bounds > 0] - 1] += _DELIMITERS.index("") - _DELIMITERS.index(";")
    return pc.binary_join(
        to_list_array(
            _build_delimited_ids(int(codes.max(initial=0)).bit_length()).take(codes),
            bounds,
        ),
        "",
    )


@cache
def _build_delimited_ids(bits: int) -> pa.Array:
    """Build a lookup table of every id suffixed with each delimiter."""
    return pa.array(
        [
            f"{code // len(_DELIMITERS)}{_DELIMITERS[code % len(_DELIMITERS)]}"
            for code in range(2**bits)
        ]
    )
