"""Small-file I/O and directory listings using Spark's configured Hadoop file system."""

import json
import uuid
from collections.abc import Sequence
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

_MAX_LOOKUPS = 100


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified, percent-encoded URI of a path, as Spark reports it in file metadata."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, qualified_path = _resolve_hadoop_path(
        spark, fs.makeQualified(hadoop_path).toString()
    )
    return qualified_path.toUri().toString()


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def estimated_bytes(spark: SparkSession, uris: Sequence[str]) -> int:
    """Estimate the total size of Spark input files, extrapolating from an evenly spaced sample if there are many."""
    sampled_uris = sorted(uris)[:: len(uris) // _MAX_LOOKUPS + 1]
    resolved_paths = (_resolve_hadoop_path(spark, unquote(uri)) for uri in sampled_uris)
    return (
        sum(
            fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in resolved_paths
        )
        * len(uris)
        // max(len(sampled_uris), 1)
    )


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a small JSON document."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    """Atomically create a small JSON file."""
    write_bytes(spark, path, json.dumps(document).encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by someone else.")


def delete_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or directory. Callers must only pass paths they have just created."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


class CommitLog:
    """A single-writer log of sequentially numbered JSON entries in a directory.

    Jobs write their data first and commit it here last, so incomplete writes are never visible.
    An entry's label is an idempotency key that lets a restarted job detect already committed work.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def has(self, label: str | None = None) -> bool:
        """Return whether an entry with this label exists, or any entry if no label is given."""
        return self._newest(label) is not None

    def latest(self, label: str | None = None) -> dict | None:
        """Return the latest entry with this label, or the latest overall if no label is given."""
        file_name = self._newest(label)
        return (
            None
            if file_name is None
            else read_json(self._spark, f"{self._folder}/{file_name}")
        )

    def record(self, entry: dict, label: str | None = None) -> None:
        """Append an entry to the log."""
        latest_file = self._newest(None)
        sequence_number = (
            1 if latest_file is None else int(latest_file.partition("+")[0]) + 1
        )
        write_json(
            self._spark,
            f"{self._folder}/{sequence_number:010d}{self._ending(label or '')}",
            entry,
        )

    def _newest(self, label: str | None) -> str | None:
        suffix = ".json" if label is None else self._ending(label)
        fs, pattern = _resolve_hadoop_path(self._spark, f"{self._folder}/*{suffix}")
        sorted_statuses = fs.globStatus(pattern)
        return sorted_statuses[-1].getPath().getName() if sorted_statuses else None

    @staticmethod
    def _ending(label: str) -> str:
        return f"+{quote(label, safe='')}.json"
