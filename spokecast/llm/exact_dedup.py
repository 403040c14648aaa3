"""Exact deduplication using Grace hash partitioning.

Texts are hash-partitioned into buckets, and each bucket is loaded into an open-addressing hash table
that compares full contents, so a hash collision never produces a false duplicate. Records that do not
fit in a bucket's table are spilled to shared storage and repartitioned with a different seed, until
every bucket fits.
"""

import hashlib
import itertools
from array import array
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spokecast.llm.runtime import (
    cast_to_long,
    select_rows_by_id_and_content,
    split_batches_by_size,
    text_to_bytes,
)
from spokecast.session import distribute_library, stored

MAX_TABLE_BYTES = 64 * 2**20

# Memory overhead per hash table entry (excluding the text itself) and per row that references an entry.
_ENTRY_BYTES, _REFERENCE_BYTES = 200, 128
_ROWS_PER_BATCH = 1024

# A record represents the copies of a text that one task aggregated together. Three row types share a record
# key: member rows (doc_id), unresolved content rows (hash, content) and result rows (text_sha256).
_ROW_SCHEMA = pa.schema(
    {
        "record": pa.binary(),
        "doc_id": pa.int64(),
        "hash": pa.int64(),
        "content": pa.binary(),
        "keep_id": pa.int64(),
        "group_size": pa.int64(),
        "text_sha256": pa.binary(),
    }
)


class ContentHashTable:
    """An open-addressing hash table with linear probing that assigns an index to each distinct content."""

    def __init__(self, capacity_bytes: int):
        self.hashes: list[int] = []
        self.contents: list[bytes] = []
        self.keep_ids: list[int] = []
        self.sizes: list[int] = []
        self.free_bytes = capacity_bytes
        self._slots = [-1] * 64

    def add(
        self, content_hash: int, content: bytes, keep_id: int, group_size: int
    ) -> int | None:
        """Upsert ``content`` and return its entry index, or None if it is new and the table is full."""
        slot = self._probe(content_hash, content)
        entry = self._slots[slot]
        if entry >= 0:
            self.keep_ids[entry] = max(self.keep_ids[entry], keep_id)
            self.sizes[entry] += group_size
            return entry
        if self.free_bytes <= 0:
            return None
        entry = self._slots[slot] = len(self.contents)
        self.hashes.append(content_hash)
        self.contents.append(content)
        self.keep_ids.append(keep_id)
        self.sizes.append(group_size)
        self.free_bytes -= len(content) + _ENTRY_BYTES
        if 2 * len(self.contents) > len(self._slots):
            self._grow()
        return entry

    def _probe(self, content_hash: int, content: bytes) -> int:
        slot = content_hash % len(self._slots)
        while (entry := self._slots[slot]) >= 0:
            if self.hashes[entry] == content_hash and self.contents[entry] == content:
                break
            slot = (slot + 1) % len(self._slots)
        return slot

    def _grow(self) -> None:
        self._slots = [-1] * (4 * len(self._slots))
        for entry, (content_hash, content) in enumerate(
            zip(self.hashes, self.contents)
        ):
            self._slots[self._probe(content_hash, content)] = entry


def find_exact_duplicates(
    docs: DataFrame, table_bytes: int = MAX_TABLE_BYTES
) -> DataFrame:
    """Group documents whose ``text`` is identical after ASCII lower-casing.

    Null text is treated as empty, and empty texts are duplicates of each other. Repeated rows are each
    counted and each produce an output row. Rows with a null ``doc_id`` are dropped. Other columns
    are ignored, and empty input returns no rows.

    Duplicates are pre-aggregated before the shuffle and their ids are shuffled separately from the text,
    so a group of any size reaches its bucket as one record per task.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        table_bytes: Memory budget for one hash table. A text larger than this gets its own table.

    Returns:
        One row per document with ``doc_id``, ``keep_id`` (the largest id in its group), ``group_size``,
        ``kept`` and ``text_sha256`` (of the lower-cased text).
    """
    if table_bytes < 1:
        raise ValueError("table_bytes must be positive.")
    distribute_library(docs.sparkSession)
    schema = from_arrow_schema(_ROW_SCHEMA)
    input_df = docs.select(cast_to_long("doc_id"), text_to_bytes()).where(
        F.col("doc_id").isNotNull()
    )
    records_df = input_df.mapInArrow(
        partial(_deduplicate_partition, table_bytes=table_bytes), schema
    )
    bucketed_df = records_df.repartition(F.coalesce("hash", "doc_id"))

    pass_dfs = []
    for seed in itertools.count(1):
        pass_df = bucketed_df.mapInArrow(
            partial(_resolve_bucket, table_bytes=table_bytes), schema
        )
        pass_dfs.append(stored(pass_df, "grace-hash"))
        spilled_df = pass_dfs[-1].where(F.col("hash").isNotNull())
        spill_bytes = spilled_df.agg(
            F.sum(F.least(F.length("content") + _ENTRY_BYTES, F.lit(table_bytes)))
        ).first()[0]
        if spill_bytes is None:
            break
        bucketed_df = spilled_df.repartition(
            2 * spill_bytes // table_bytes + 1, F.xxhash64(F.lit(seed), "content")
        )

    combined_df = reduce(DataFrame.union, pass_dfs)
    members_df = combined_df.where(F.col("doc_id").isNotNull()).select(
        "record", "doc_id"
    )
    results_df = combined_df.where(F.col("text_sha256").isNotNull())
    return members_df.join(
        results_df.select("record", "keep_id", "group_size", "text_sha256"), "record"
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("text_sha256")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, table_bytes: int = MAX_TABLE_BYTES
) -> DataFrame:
    """Return exactly one row of ``docs`` per distinct text, keeping the row with the largest id.

    Rows that share an id are deduplicated independently, each by its own text.
    """

    @F.arrow_udf("string")
    def digest(texts: pa.Array) -> pa.Array:
        return pa.array(
            [hashlib.sha256(text.as_py().lower()).hexdigest() for text in texts],
            pa.string(),
        )

    keep_keys_df = (
        find_exact_duplicates(docs, table_bytes)
        .where("kept")
        .select("doc_id", "text_sha256")
    )
    # Make the join key non-nullable; otherwise Spark evaluates the UDF a second time just to filter out nulls.
    return select_rows_by_id_and_content(
        docs, keep_keys_df, F.coalesce(digest(text_to_bytes()), F.lit(""))
    )


def _rows(**columns) -> pa.RecordBatch:
    num_rows = len(columns["record"])
    arrays = [
        (
            pa.array(columns[field.name], field.type)
            if field.name in columns
            else pa.nulls(num_rows, field.type)
        )
        for field in _ROW_SCHEMA
    ]
    return pa.record_batch(arrays, _ROW_SCHEMA)


def _deduplicate_partition(
    batches: Iterator[pa.RecordBatch], table_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a partition's documents into content and member rows, flushing the hash table when full."""
    table, members = ContentHashTable(table_bytes), []
    for batch in split_batches_by_size(batches, "text"):
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            content = text.lower()
            members.append(
                (
                    doc_id,
                    table.add(
                        xxhash.xxh3_64_intdigest(content) >> 1, content, doc_id, 1
                    ),
                )
            )
            if table.free_bytes <= len(members) * _REFERENCE_BYTES:
                yield from _emit_records_and_members(table, members)
                table, members = ContentHashTable(table_bytes), []
    yield from _emit_records_and_members(table, members)


def _emit_records_and_members(
    table: ContentHashTable, members: list[tuple[int, int]]
) -> Iterator[pa.RecordBatch]:
    record_keys = [
        array("q", pair).tobytes() for pair in zip(table.keep_ids, table.hashes)
    ]
    for start in range(0, len(record_keys), _ROWS_PER_BATCH):
        chunk = slice(start, start + _ROWS_PER_BATCH)
        yield _rows(
            record=record_keys[chunk],
            hash=table.hashes[chunk],
            content=table.contents[chunk],
            keep_id=table.keep_ids[chunk],
            group_size=table.sizes[chunk],
        )
    yield _rows(
        record=[record_keys[entry] for _, entry in members],
        doc_id=[doc_id for doc_id, _ in members],
    )


def _resolve_bucket(
    batches: Iterator[pa.RecordBatch], table_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Emit a result row for each record whose content fits in the hash table, and pass all other rows through.

    A full table rejects new content, so the records of a text are either all resolved here or all spilled.
    """
    table = ContentHashTable(table_bytes)
    entry_by_key = {}
    for batch in batches:
        passthrough_mask = batch["hash"].is_null().to_numpy(zero_copy_only=False)
        positions = np.flatnonzero(~passthrough_mask)
        for start in range(0, len(positions), _ROWS_PER_BATCH):
            chunk = positions[start : start + _ROWS_PER_BATCH]
            columns = batch.take(chunk).select(
                ["record", "hash", "content", "keep_id", "group_size"]
            )
            for position, record_key, *record in zip(
                chunk, *columns.to_pydict().values()
            ):
                if (entry := table.add(*record)) is None:
                    passthrough_mask[position] = True
                else:
                    entry_by_key[record_key] = entry
        yield batch.filter(passthrough_mask).cast(_ROW_SCHEMA)
    digests = [hashlib.sha256(content).digest() for content in table.contents]
    yield _rows(
        record=list(entry_by_key),
        keep_id=[table.keep_ids[entry] for entry in entry_by_key.values()],
        group_size=[table.sizes[entry] for entry in entry_by_key.values()],
        text_sha256=[digests[entry] for entry in entry_by_key.values()],
    )
