"""Near-duplicate detection with SimHash fingerprints and multi-index hashing (Norouzi et al., 2012).

Fingerprints within a few bits of each other are even closer in at least one of their segments. Each
segment has a hash table; a fingerprint probes the small Hamming ball around its own segment value,
fetches the candidates indexed there, and verifies the full Hamming distance.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokecast.llm.components import connected_components
from spokecast.llm.runtime import (
    cast_to_long,
    select_rows_by_id_and_content,
    split_batches_by_size,
    text_to_bytes,
)
from spokecast.session import distribute_library, stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
CELL_SIZE = 64

_SHINGLES_PER_STEP = 2**15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of a text as a signed 64-bit integer.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set in more
    than half of the shingles' XXH64 hashes. A short text is a single shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    num_shingles = max(len(words) - shingle_words + 1, min(len(words), 1))
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _SHINGLES_PER_STEP):
        end = min(start + _SHINGLES_PER_STEP, num_shingles)
        shingles = zip(
            *(
                words[start + offset : end + offset]
                for offset in range(min(shingle_words, len(words)))
            )
        )
        hashes = b"".join(
            [xxhash.xxh64_digest(shingle, SEED) for shingle in map(b" ".join, shingles)]
        )
        bit_counts += (
            np.unpackbits(np.frombuffer(hashes, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def compute_fingerprints(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    extra_columns: Sequence[Column] = (),
) -> DataFrame:
    """Return ``doc_id``, the ``extra_columns`` and the ``fingerprint`` of the full ``text``."""
    distribute_library(docs.sparkSession)

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text"):
            fingerprints = [
                fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
            ]
            yield batch.drop_columns(["text"]).append_column(
                "fingerprint", pa.array(fingerprints, pa.int64())
            )

    input_df = docs.select(cast_to_long("doc_id"), *extra_columns, text_to_bytes())
    return input_df.mapInArrow(
        fingerprint_batches, f"{input_df.drop('text').schema.toDDL()}, fingerprint long"
    )


def find_simhash_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Cluster documents into connected components, linking fingerprints at most ``max_distance`` bits apart.

    Null texts and texts with no words get fingerprint 0, which is matched like any other. Duplicate rows
    are preserved; rows with a null ``doc_id`` are dropped. Fingerprints are deduplicated before the
    search, so exact copies add no search cost. Texts are never truncated, other columns are ignored,
    and empty input returns no rows.

    Returns:
        One row per document with ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its cluster.
    """
    clusters_df = _with_connected_components(
        compute_fingerprints(docs, shingle_words), max_distance, cell_size
    )
    return clusters_df.select("doc_id", "fingerprint", "component_id")


def drop_simhash_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id in each cluster of near duplicates.

    If several rows share that id, the row kept is a member of the cluster. Clusters with the same smallest
    id are treated as one.
    """
    content_hash = F.xxhash64("text")
    clusters_df = _with_connected_components(
        compute_fingerprints(docs, shingle_words, [content_hash.alias("content")]),
        max_distance,
        CELL_SIZE,
    )
    representatives_df = (
        clusters_df.filter(F.col("doc_id") == F.col("component_id"))
        .groupBy("doc_id")
        .agg(F.min("content"))
    )
    return select_rows_by_id_and_content(docs, representatives_df, content_hash)


def find_hamming_neighbours(
    nodes_df: DataFrame, max_distance: int = MAX_DISTANCE, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return adjacency lists (``neighbours``) for distinct ``fingerprint`` values, each identified by a ``node``.

    Every pair within ``max_distance`` bits is listed at least once, in either direction. A cell is a hash
    bucket holding the fingerprints that share a ``key`` under a ``mask``. A skewed cell, with more than
    ``cell_size`` fingerprints, is re-indexed on its remaining bits without losing any pair.
    """
    if not 0 <= max_distance < 16:
        raise ValueError("max_distance must be from 0 to 15.")
    # A cell can only be split while it has more than max_distance unmasked bits.
    cell_size = max(cell_size, 2**max_distance)
    cell_keys = ["mask", "key"]
    entries_df = _build_segment_entries(nodes_df, max_distance)
    neighbour_dfs = []
    while True:
        sizes_df = entries_df.filter("filed").groupBy(cell_keys).count()
        skewed_df = stored(
            sizes_df.filter(F.col("count") > cell_size).select(cell_keys),
            "crowded-cells",
        )
        if skewed_df.isEmpty():
            return reduce(
                DataFrame.union,
                [*neighbour_dfs, _verify_candidates(entries_df, max_distance)],
            )
        neighbour_dfs.append(
            _verify_candidates(
                entries_df.join(skewed_df, cell_keys, "left_anti"), max_distance
            )
        )
        entries_df = stored(
            _split_skewed_cells(entries_df, skewed_df, max_distance), "crowded-cells"
        )


def _with_connected_components(
    fingerprints_df: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    fingerprints_df = stored(fingerprints_df.dropna(subset="doc_id"), "fingerprints")
    nodes_df = stored(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("node")),
        "fingerprints",
    )
    components_df = connected_components(
        find_hamming_neighbours(nodes_df, max_distance, cell_size)
    )
    clusters_df = nodes_df.join(components_df, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    # Materialise so that Spark can split the skewed join partition of a very common fingerprint.
    return fingerprints_df.join(stored(clusters_df, "fingerprints"), "fingerprint")


def _signed_long_literal(bits: int) -> Column:
    return F.lit(bits - (bits >> 63 << 64)).cast("long")


def _build_segment_entries(nodes_df: DataFrame, max_distance: int) -> DataFrame:
    """Return the cells each fingerprint probes; ``filed`` marks those it is indexed in (its own segment values).

    With ``max_distance = num_segments * radius + remainder``, a matching pair differs by at most ``radius`` bits
    in one of the first ``remainder + 1`` segments, or by fewer in another. Only the larger value probes.
    """
    num_segments = max_distance // 2 + 1
    radius, remainder = divmod(max_distance, num_segments)
    probes = []
    for segment in range(num_segments):
        bits = [
            1 << bit
            for bit in range(
                64 * segment // num_segments, 64 * (segment + 1) // num_segments
            )
        ]
        for num_flips in range(radius + (segment <= remainder)):
            probes += [
                (sum(bits), sum(flipped)) for flipped in combinations(bits, num_flips)
            ]
    probe_array = F.array(
        *[
            F.struct(
                _signed_long_literal(mask).alias("mask"),
                _signed_long_literal(flip).alias("flip"),
            )
            for mask, flip in probes
        ]
    )
    segment_value = F.col("fingerprint").bitwiseAND(F.col("mask"))
    return (
        nodes_df.select("node", "fingerprint", F.inline(probe_array))
        .withColumn("key", segment_value.bitwiseXOR(F.col("flip")))
        .filter(F.col("key") <= segment_value)
        .select(
            "mask", "key", "node", "fingerprint", (F.col("flip") == 0).alias("filed")
        )
    )


def _split_skewed_cells(
    entries_df: DataFrame, skewed_df: DataFrame, max_distance: int
) -> DataFrame:
    """Split a skewed cell's unmasked bits round-robin into ``max_distance + 1`` parts; a matching pair agrees in one."""
    num_parts = max_distance + 1
    unmasked_bits = F.filter(
        F.array(*[_signed_long_literal(1 << bit) for bit in range(64)]),
        lambda bit: bit.bitwiseAND(F.col("mask")) == 0,
    )

    def build_part_mask(part: Column) -> Column:
        part_bits = F.filter(
            unmasked_bits, lambda _, position: position % num_parts == part
        )
        return F.aggregate(
            part_bits, _signed_long_literal(0), lambda mask, bit: mask.bitwiseOR(bit)
        )

    parts_df = skewed_df.withColumn(
        "part",
        F.explode(
            F.transform(F.sequence(F.lit(0), F.lit(num_parts - 1)), build_part_mask)
        ),
    )
    return (
        entries_df.join(parts_df, ["mask", "key"])
        .select(
            F.expr("mask | part").alias("mask"),
            F.expr("key | (fingerprint & part)").alias("key"),
            "node",
            "fingerprint",
            "filed",
        )
        .distinct()
    )


def _verify_candidates(entries_df: DataFrame, max_distance: int) -> DataFrame:
    candidates = F.collect_list(F.struct("node", "fingerprint")).alias("residents")
    index_df = entries_df.filter("filed").groupBy("mask", "key").agg(candidates)

    def is_neighbour(candidate: Column) -> Column:
        return F.bit_count(
            candidate.fingerprint.bitwiseXOR(F.col("fingerprint"))
        ).between(1, max_distance)

    matched_df = entries_df.join(index_df, ["mask", "key"]).filter(
        F.exists("residents", is_neighbour)
    )
    return matched_df.select(
        "node", F.filter("residents", is_neighbour).node.alias("neighbours")
    )
