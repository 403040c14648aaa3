"""Shared operator utilities for text columns, size-bounded Arrow batches, and array runs and ranges."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_BYTES = 2 * 2**20


def select_rows_by_id_and_content(
    docs: DataFrame, keys_df: DataFrame, content: Column
) -> DataFrame:
    """Return one row of ``docs`` for each (``doc_id``, ``content``) pair in ``keys_df``. Shuffles ``docs`` once.

    ``content`` distinguishes rows that share an id. Ties are broken by a hash of all columns, so a
    retried task selects the same row.
    """
    join_keys = ["doc_id", "content"]
    packed_df = docs.select(
        "doc_id", content.alias("content"), F.struct("*").alias("row")
    )
    matched_df = packed_df.join(keys_df.toDF(*join_keys), join_keys, "left_semi")
    row_number = F.row_number().over(
        Window.partitionBy(join_keys).orderBy(F.xxhash64(F.col("row").cast("string")))
    )
    return (
        matched_df.withColumn("repeat", row_number).filter("repeat = 1").select("row.*")
    )


def sanitize_text(column: str = "text") -> Column:
    """Make a text column safe to decode in Python: null becomes empty, and invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit("")).alias(column)


def text_to_bytes(column: str = "text") -> Column:
    """Cast a text column to its raw bytes; null becomes empty."""
    return F.coalesce(column, F.lit("")).cast("binary").alias(column)


def cast_to_long(column: str) -> Column:
    """Cast an integer column of any width to 64 bits."""
    return F.col(column).cast("long").alias(column)


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so that each slice holds about ``target_bytes`` of a text column."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch[column]).to_numpy()) // target_bytes
        )
        starts = np.flatnonzero(run_start_mask(slice_ids)).tolist()
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the first element and wherever any key differs from the previous element."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every (start, length) pair."""
    return np.repeat(starts - offsets(lengths)[:-1], lengths) + np.arange(lengths.sum())


def offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offsets of consecutive items with the given lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build a list array whose row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def flatten_list_array(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list array and the length of each row."""
    values = pc.list_flatten(list_array).to_numpy(zero_copy_only=False)
    return values, pc.list_value_length(list_array).fill_null(0).to_numpy()
