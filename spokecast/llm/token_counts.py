"""Incrementally maintained token totals by source, language and tokenizer version.

Each change is a signed row: an insert counts +1, a delete -1, and an update is a delete of the old
row plus an insert of the new one. The totals are additive, so a batch only aggregates its own rows
and never rescans the corpus.
"""

from collections.abc import Iterator, Mapping
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokecast.llm.bpe import Vocabulary, encode_texts, transducer_of
from spokecast.llm.runtime import cast_to_long, split_batches_by_size, sanitize_text
from spokecast.session import distribute_library, stored
from spokecast.sources.files import list_directory

GROUP_KEYS = ("source", "lang", "tokenizer")
WORD_TOKENIZER = "words"
# The sign of each change type in a change log. An update has two rows: the count before and after.
CHANGE_TYPE_SIGNS = {"insert": 1, "delete": -1, "before": -1, "after": 1}

_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_docs long, n_tokens long"
)


def count_tokens(docs: DataFrame, vocabularies: Mapping[str, Vocabulary]) -> DataFrame:
    """Return ``doc_id``, the group keys and ``n_tokens`` for every row and tokenizer, in one pass over the texts.

    The tokenizers are the given byte-level BPEs, keyed by version, plus ``WORD_TOKENIZER``, which splits on
    ASCII whitespace. A null or empty text has no tokens, and texts are never truncated. Duplicate rows and
    null ids are kept, other columns are ignored, and empty input returns no rows.
    """
    if WORD_TOKENIZER in vocabularies:
        raise ValueError(
            f"The version {WORD_TOKENIZER!r} is taken by the count of words."
        )
    distribute_library(docs.sparkSession)

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        transducers = {
            version: transducer_of(vocabulary)
            for version, vocabulary in vocabularies.items()
        }
        for batch in split_batches_by_size(batches, "text"):
            texts, keys = batch["text"].to_pylist(), batch.drop_columns(["text"])
            counts = {
                version: encode_texts(texts, transducer).value_lengths()
                for version, transducer in transducers.items()
            }
            counts[WORD_TOKENIZER] = pa.array(
                [len(text.encode().split()) for text in texts], pa.int32()
            )
            for version, n_tokens in counts.items():
                yield keys.append_column(
                    "tokenizer", pa.repeat(version, len(texts))
                ).append_column("n_tokens", n_tokens)

    input_df = docs.select(
        cast_to_long("doc_id"),
        F.col("source").cast("string"),
        F.col("lang").cast("string"),
        sanitize_text(),
    )
    return input_df.mapInArrow(
        count_batch_tokens,
        "doc_id long, source string, lang string, tokenizer string, n_tokens int",
    )


class TokenRollup:
    """Persisted ``n_docs`` and ``n_tokens`` totals per ``source``, ``lang`` and ``tokenizer``. Single writer only.

    Each batch writes a snapshot of the totals to a versioned Parquet directory named after the batch, and is
    committed once Spark writes the ``_SUCCESS`` marker. Commits are therefore atomic and idempotent, so a job
    or a ``foreachBatch`` stream can safely retry a batch after a failure.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path.rstrip("/")

    def totals(self) -> DataFrame:
        """Return the totals as of the latest committed batch. A group whose documents are all deleted has no row."""
        latest_path = self._newest_finished()
        return self._spark.read.schema(_TOTALS_SCHEMA).parquet(
            *[latest_path] if latest_path else []
        )

    def commit(
        self,
        batch_id: str | int,
        inserted: DataFrame | None = None,
        deleted: DataFrame | None = None,
        revised: tuple[DataFrame, DataFrame] | None = None,
    ) -> bool:
        """Apply a batch of rows with the group keys and ``n_tokens``; return False if it was already committed.

        A null key forms its own group, and a null count is treated as 0. Duplicate rows are each counted.
        Batches may arrive out of order: a delete that precedes its insert leaves negative totals until
        the insert arrives.

        Args:
            batch_id: Unique identifier of the batch.
            inserted: Token counts of new documents.
            deleted: Previous token counts of deleted documents.
            revised: The before and after rows of updated documents; their keys may change too.
        """
        before_df, after_df = revised or (None, None)
        changes = {
            "insert": inserted,
            "delete": deleted,
            "before": before_df,
            "after": after_df,
        }
        delta_dfs = [
            df.select(_signed_delta_columns(F.lit(CHANGE_TYPE_SIGNS[change_type])))
            for change_type, df in changes.items()
            if df is not None
        ]
        return self._add(batch_id, delta_dfs)

    def replay(self, change_log: DataFrame) -> int:
        """Apply a change log's batches in id order and return the number of newly committed batches.

        ``change_log`` has ``batch_id``, a ``change`` from ``CHANGE_TYPE_SIGNS``, the group keys and ``n_tokens``,
        and must contain complete batches. It is scanned once, regardless of the number of batches. Rows are
        counted as in ``commit``; those with a null batch id or an unknown change type are dropped.
        """
        sign = F.create_map(
            *[F.lit(entry) for pair in CHANGE_TYPE_SIGNS.items() for entry in pair]
        )[F.col("change")]
        valid_df = change_log.filter(
            F.col("batch_id").isNotNull() & F.col("change").isin(*CHANGE_TYPE_SIGNS)
        )
        deltas_df = stored(
            _sum_deltas(
                valid_df.select("batch_id", *_signed_delta_columns(sign)), "batch_id"
            ),
            "token-deltas",
        )
        batch_ids = (
            deltas_df.select("batch_id").distinct().orderBy("batch_id").collect()
        )
        return sum(
            self._add(
                batch_id,
                [deltas_df.filter(F.col("batch_id") == batch_id).drop("batch_id")],
            )
            for (batch_id,) in batch_ids
        )

    def _add(self, batch_id: str | int, delta_dfs: list[DataFrame]) -> bool:
        suffix = f"+{quote(str(batch_id), safe='')}"
        if self._newest_finished(suffix):
            return False
        snapshot_names = list_directory(self._spark, self._path)
        version = int(snapshot_names[-1].partition("+")[0]) + 1 if snapshot_names else 1
        totals_df = _sum_deltas(
            reduce(DataFrame.unionByName, delta_dfs, self.totals())
        ).filter("n_docs != 0 OR n_tokens != 0")
        write_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
        totals_df.write.options(**write_options).parquet(
            f"{self._path}/{version:010d}{suffix}"
        )
        return True

    def _newest_finished(self, suffix: str = "") -> str | None:
        names = reversed(list_directory(self._spark, self._path))
        paths = (f"{self._path}/{name}" for name in names if name.endswith(suffix))
        return next(
            (path for path in paths if "_SUCCESS" in list_directory(self._spark, path)),
            None,
        )


def _signed_delta_columns(sign: Column) -> list[Column]:
    keys = [F.col(key).cast("string").alias(key) for key in GROUP_KEYS]
    n_tokens = F.coalesce(F.col("n_tokens").cast("long"), F.lit(0))
    return [
        *keys,
        sign.cast("long").alias("n_docs"),
        (sign * n_tokens).alias("n_tokens"),
    ]


def _sum_deltas(deltas_df: DataFrame, *extra_keys: str) -> DataFrame:
    return deltas_df.groupBy(*extra_keys, *GROUP_KEYS).agg(
        F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
    )
