"""Parquet tables with atomic commits and snapshot isolation for concurrent readers."""

import copy
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokecast.operators.keyed import require_same_columns, anti_join
from spokecast.sources.files import CommitLog, list_directory

_UNPARTITIONED_KEY = "all"

# Maps each partition name to its data directories.
PartitionFolders = dict[str, list[str]]
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def _merge_partition_folders(
    existing_folders: PartitionFolders, new_folders: PartitionFolders
) -> PartitionFolders:
    return {
        name: existing_folders.get(name, []) + folders
        for name, folders in new_folders.items()
    }


class StoredTable:
    """A Parquet table with atomic commits.

    Each write goes to a new directory, and a commit log entry then lists the directories that make up
    the table. A failed job therefore leaves the previous version readable, and a new version can be
    computed from the one it replaces. Data is never deleted; see ``unused_folders``.

    Writes with a ``label`` are idempotent: repeating a committed label has no effect.

    Args:
        spark: The Spark session used for reads.
        path: The table's root directory.
        partition: SQL expression for a row's partition name, limited to letters, digits and dashes.
            Updates rewrite only the affected partitions. An existing table keeps the
            partitioning it was written with until it is overwritten.
        order: Sort columns for the files of a partitioned table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition: str | None = None,
        order: Sequence[str] = (),
    ):
        self.path = path
        self._spark = spark
        self._partition = partition
        self._order = order
        self._journal = CommitLog(spark, f"{path}/journal")

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._journal.has()

    def has(self, label: str | None) -> bool:
        """Return whether a commit with this label exists."""
        return label is not None and self._journal.has(label)

    def partitions(self, label: str | None = None) -> list[str]:
        """List all partitions, including empty ones, or only those written by the commit with this label."""
        if label is not None:
            return sorted(self._state(label)["written"])
        return sorted(self._state()["folders"]) if self.exists() else []

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the partitions of this table that the rows in ``df`` belong to."""
        partition = self._state()["partition"]
        if partition is None:
            return [_UNPARTITIONED_KEY]
        return [
            row[0]
            for row in df.select(F.expr(partition).cast("string")).distinct().collect()
        ]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current version of the table or the given partitions. Later commits do not affect the result."""
        state = self._state()
        selected_partitions = state["folders"] if partitions is None else partitions
        return self._scan(
            state,
            {name: state["folders"].get(name, []) for name in selected_partitions},
        )

    def read_written(self, label: str | None = None) -> DataFrame:
        """Read the input rows of the commit with this label, or of the latest commit if no label is given."""
        state = self._state(label)
        return self._scan(state, state["written"])

    def overwrite(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the whole table and read it back."""
        if not self.has(label):
            state = self._blank_state(df)
            written_folders = self._write(state, df)
            self._commit(state, written_folders, written_folders, label)
        return self.read()

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append rows, creating the table if it does not exist."""
        if self.has(label):
            return
        state = self._state_for(df)
        written_folders = self._write(state, df)
        self._commit(
            state,
            written_folders,
            _merge_partition_folders(state["folders"], written_folders),
            label,
        )

    def replace_partitions(self, df: DataFrame, also: Iterable[str] = ()) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others listed in ``also``."""
        state = self._state_for(df)
        written_folders = self._write(state, df)
        self._commit(
            state, written_folders, {name: [] for name in also} | written_folders, None
        )

    def upsert(
        self, updates_df: DataFrame, keys: Sequence[str], label: str | None = None
    ) -> None:
        """Replace all existing rows that match an update on ``keys``, and insert the unmatched updates.

        Whole rows are replaced, so nulls overwrite existing values. Rows with equal keys must share a partition.
        """
        if self.has(label):
            return
        state = self._state_for(updates_df)
        written_folders = self._write(state, updates_df)
        retained_folders = self._rewrite(
            state,
            written_folders,
            lambda target_df, source_df: anti_join(target_df, source_df, keys),
        )
        self._commit(
            state,
            written_folders,
            _merge_partition_folders(retained_folders, written_folders),
            label,
        )

    def merge(self, updates_df: DataFrame, merge_fn: MergeFunction) -> None:
        """Overwrite the affected partitions with ``merge_fn(existing_df, updates_df)``.

        If none of these partitions exists yet, the updates are written unchanged.
        """
        state = self._state_for(updates_df)
        written_folders = self._write(state, updates_df)
        self._commit(
            state,
            written_folders,
            self._rewrite(state, written_folders, merge_fn) or written_folders,
            None,
        )

    def unused_folders(self) -> list[str]:
        """List directories from superseded or uncommitted writes, for a retention policy to expire."""
        folder_groups = self._state()["folders"].values() if self.exists() else ()
        referenced_folders = {
            folder.partition("/")[0] for group in folder_groups for folder in group
        }
        all_folders = list_directory(self._spark, f"{self.path}/data")
        return [
            f"{self.path}/data/{name}"
            for name in all_folders
            if name not in referenced_folders
        ]

    def _state(self, label: str | None = None) -> dict:
        state = self._journal.latest(label)
        if state is None:
            raise FileNotFoundError(
                f"No table is stored at {self.path}; run the job that writes it."
            )
        return state

    def _blank_state(self, df: DataFrame) -> dict:
        return {
            "schema": df.schema.jsonValue(),
            "partition": self._partition,
            "folders": {},
        }

    def _state_for(self, df: DataFrame) -> dict:
        state = self._journal.latest() or self._blank_state(df)
        require_same_columns(StructType.fromJson(state["schema"]), df.schema)
        return state

    def _scan(self, state: dict, folders: PartitionFolders) -> DataFrame:
        paths = [
            f"{self.path}/data/{folder}"
            for group in folders.values()
            for folder in group
        ]
        return self._spark.read.schema(StructType.fromJson(state["schema"])).parquet(
            *paths
        )

    def _write(self, state: dict, df: DataFrame) -> PartitionFolders:
        folder = uuid.uuid4().hex
        output_path = f"{self.path}/data/{folder}"
        if state["partition"] is None:
            df.write.parquet(output_path)
            return {_UNPARTITIONED_KEY: [folder]}
        # Rebalancing writes each small partition as one file and splits large ones across tasks.
        partitioned_df = df.withColumn("part", F.expr(state["partition"])).hint(
            "rebalance", "part"
        )
        partitioned_df.sortWithinPartitions("part", *self._order).write.partitionBy(
            "part"
        ).parquet(output_path)
        return {
            name.removeprefix("part="): [f"{folder}/{name}"]
            for name in list_directory(self._spark, output_path)
            if name.startswith("part=")
        }

    def _rewrite(
        self, state: dict, written_folders: PartitionFolders, merge_fn: MergeFunction
    ) -> PartitionFolders:
        """Apply ``merge_fn`` to the affected partitions and the newly written updates, and write the result."""
        affected_folders = {
            name: state["folders"][name]
            for name in written_folders
            if name in state["folders"]
        }
        if not affected_folders:
            return {}
        merged_df = merge_fn(
            self._scan(state, affected_folders), self._scan(state, written_folders)
        )
        return {name: [] for name in affected_folders} | self._write(state, merged_df)

    def _commit(
        self,
        state: dict,
        written_folders: PartitionFolders,
        changed_folders: PartitionFolders,
        label: str | None,
    ) -> None:
        state_update = {
            "version": uuid.uuid4().hex,
            "written": written_folders,
            "folders": state["folders"] | changed_folders,
        }
        self._journal.record(state | state_update, label)

    def _version(self) -> str | None:
        return (self._journal.latest() or {}).get("version")


class _InMemoryCommitLog:
    """An in-memory replacement for a table's commit log that keeps only the latest entry."""

    def __init__(self, entry: dict | None):
        self._entry = entry

    def has(self, label: str | None = None) -> bool:
        return self.latest(label) is not None

    def latest(self, label: str | None = None) -> dict | None:
        return self._entry if label is None else None

    def record(self, entry: dict, label: str | None = None) -> None:
        if label is not None:
            raise ValueError("Changes to a group of tables have no labels.")
        self._entry = entry


class TableGroup:
    """Tables updated in one atomic transaction, so that one can be maintained incrementally from another.

    A single entry in the group's commit log commits the transaction, which is then applied to each table in turn.
    If that step is interrupted, the next transaction first rolls the remaining tables forward.
    """

    def __init__(self, commit_log: CommitLog, tables: dict[str, StoredTable]):
        self._journal = commit_log
        self._tables = tables

    def in_step(self) -> bool:
        """Return whether every table is at the version recorded by the group's latest commit."""
        last_commit = self._journal.latest()
        return last_commit is not None and all(
            table._version() == last_commit[name]["to"]
            for name, table in self._tables.items()
        )

    @contextmanager
    def change(self) -> Iterator[dict[str, StoredTable]]:
        """Yield staged copies of the tables. Their writes are isolated until they commit at the end of the block."""
        self._switch()
        staged_tables = {name: copy.copy(table) for name, table in self._tables.items()}
        for staged_table in staged_tables.values():
            staged_table._journal = _InMemoryCommitLog(staged_table._journal.latest())
        yield staged_tables
        self._journal.record(
            {
                name: {
                    "from": self._tables[name]._version(),
                    "to": staged_table._version(),
                    "state": staged_table._journal.latest(),
                }
                for name, staged_table in staged_tables.items()
            }
        )
        self._switch()

    def _switch(self) -> None:
        for name, transition in (self._journal.latest() or {}).items():
            if self._tables[name]._version() == transition["from"] != transition["to"]:
                self._tables[name]._journal.record(transition["state"])
