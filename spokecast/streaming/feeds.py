"""Continuously ingest landed station payloads into the snapshot and demand tables.

Payloads are deduplicated against a table instead of streaming state. Duplicates can arrive
arbitrarily late, so the state would grow without bound, and streaming ``dropDuplicates`` shuffles
all duplicates of a payload to a single task.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spokecast.operators.keyed import anti_join
from spokecast.plans.demand_refresh import Delivery, refresh_demand
from spokecast.plans.file_refresh import refresh_from_files, snapshots_on
from spokecast.plans.ingest import union_live_snapshots
from spokecast.plans.workspace import Workspace
from spokecast.sources.station_feeds import (
    validate_payloads,
    deduplicate_payloads,
    report_invalid_feeds,
    explode_stations,
)
from spokecast.sources.store import StoredTable
from spokecast.streaming.runner import start

SNAPSHOTS_TABLE = "feed_snapshots"
PAYLOADS_TABLE = "feed_payloads"


def start_feed_ingest(
    workspace: Workspace, feeds: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that appends each valid payload's stations to ``feed_snapshots`` exactly once.

    Every payload is then recorded in ``feed_payloads``, with its validation error if it is invalid.
    """
    payloads_table = _get_payloads_table(workspace)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _store_new_payloads(workspace, payloads_table, batch_df, f"batch-{batch_id}")

    return start(
        feeds.writeStream.foreachBatch(process_batch), workspace, "feeds", every
    )


def start_feed_demand(
    workspace: Workspace,
    feeds: DataFrame,
    history: DataFrame,
    zones: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that ingests payloads like ``start_feed_ingest`` and also updates the demand tables.

    Demand is first backfilled from ``history``, the delivered snapshot files. After each micro-batch,
    the demand tables match a full rebuild from the history and all polls received, including late ones.
    """
    payloads_table = _get_payloads_table(workspace)
    snapshots_table = workspace.feed_snapshots
    refresh_from_files(
        workspace, union_live_snapshots(workspace, history), zones, by_day=True
    )
    files_df = workspace.snapshot_files.read()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_name = f"batch-{batch_id}"
        _store_new_payloads(workspace, payloads_table, batch_df, batch_name)
        if days := snapshots_table.partitions(batch_name):
            history_df = snapshots_on(
                workspace, history, files_df, [date.fromisoformat(day) for day in days]
            )
            received_df = snapshots_table.read(days).unionByName(
                history_df, allowMissingColumns=True
            )
            refresh_demand(
                workspace,
                Delivery(snapshots_table.read_written(batch_name), received_df),
                zones,
            )

    return start(
        feeds.writeStream.foreachBatch(process_batch), workspace, "feeds", every
    )


def _get_payloads_table(workspace: Workspace) -> StoredTable:
    return workspace.table(PAYLOADS_TABLE, workspace.by_day().by_period("fetched_at"))


def _store_new_payloads(
    workspace: Workspace,
    payloads_table: StoredTable,
    batch_df: DataFrame,
    batch_name: str,
) -> None:
    new_df = deduplicate_payloads(batch_df, workspace.settings)
    if payloads_table.exists():
        new_df = anti_join(
            new_df,
            payloads_table.read(payloads_table.partitions_of(batch_df)),
            ["payload_id"],
        )
    validated_df = validate_payloads(new_df).persist()
    try:
        workspace.feed_snapshots.append(explode_stations(validated_df), batch_name)
        payloads_table.append(validated_df.drop("stations"), batch_name)
    finally:
        validated_df.unpersist()
    report_invalid_feeds(payloads_table.read_written(batch_name))
