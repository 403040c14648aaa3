"""Incrementally update daily rentals from a stream of station snapshots.

A snapshot can arrive months late, which changes the bike-count decreases before and after it.
Streaming state would have to retain every snapshot indefinitely, so snapshots are stored in a
date-partitioned table instead, and each micro-batch recomputes the affected station-days from it.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spokecast.operators.demand import with_local_date
from spokecast.operators.snapshots import IDENTITY_COLUMNS
from spokecast.plans.demand import rebuild_demand, rebuild_station_days, rebuild_totals
from spokecast.plans.demand_refresh import (
    Delivery,
    refresh_demand,
    refresh_station_days,
)
from spokecast.plans.workspace import Workspace
from spokecast.session import fits_in_one_task
from spokecast.streaming.runner import require_built_by_stream, start

_RECEIVED_SNAPSHOTS_TABLE = "received_snapshots"


def start_demand_stream(
    workspace: Workspace,
    snapshots: DataFrame,
    zones: DataFrame | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that updates the workspace's station-days, and its district-days if ``zones`` is given.

    After each micro-batch, these tables match a full rebuild from all snapshots received so far.
    """
    received_table = workspace.table(_RECEIVED_SNAPSHOTS_TABLE)
    require_built_by_stream(workspace.station_days, received_table)

    def run_initial_load(batch_df: DataFrame, batch_name: str) -> None:
        """Create the tables from the first micro-batch, which determines their partitioning."""
        # Only check small batches for small months: it costs an extra scan, and the date range caps the files saved.
        daily_workspace = workspace.by_day(
            batch_df if fits_in_one_task(batch_df) else None
        )
        history_table = daily_workspace.table(
            _RECEIVED_SNAPSHOTS_TABLE, daily_workspace.by_period()
        )
        history_table.append(batch_df, batch_name)
        with daily_workspace.changing_demand() as staging:
            # Read back the written files: unlike the micro-batch, they have a known size to partition the work by.
            rebuild_station_days(staging, history_table.read_written(batch_name))
            if zones is not None:
                rebuild_totals(staging, zones)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_name = f"batch-{batch_id}"
        if batch_id == 0:
            run_initial_load(batch_df, batch_name)
            return
        received_table.append(batch_df, batch_name)
        delivery = Delivery(
            received_table.read_written(batch_name),
            received_table.read(received_table.partitions(batch_name)),
        )
        if zones is None:
            refresh_station_days(workspace, delivery)
        elif workspace.district_demand.exists():
            refresh_demand(workspace, delivery, zones)
        else:
            rebuild_demand(workspace, received_table.read(), zones)

    dated_df = with_local_date(snapshots, workspace.settings)
    projected_df = dated_df.select(
        "tag", *IDENTITY_COLUMNS, "bikes", "timestamp", "date"
    )
    return start(
        projected_df.writeStream.foreachBatch(process_batch), workspace, "demand", every
    )
