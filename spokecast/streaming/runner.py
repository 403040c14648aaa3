"""Helpers for starting streaming queries that resume from a checkpoint."""

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spokecast.plans.workspace import Workspace
from spokecast.sources.store import StoredTable


def require_built_by_stream(
    output_table: StoredTable, received_table: StoredTable
) -> None:
    """Raise ``ValueError`` if a batch job built the output table from rows the stream never received."""
    if output_table.exists() and not received_table.exists():
        raise ValueError(
            f"A batch job built {output_table.path}; give the stream a workspace of its own."
        )


def start(
    writer: DataStreamWriter, workspace: Workspace, name: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query, checkpointed in the same workspace as its output tables.

    The tables detect replays by batch ID, so keep or delete the checkpoint and the tables together.

    Args:
        writer: The stream writer, with its sink configured.
        workspace: The workspace that stores the checkpoint.
        name: The name of the checkpoint directory.
        every: The trigger interval, such as ``"5 minutes"``. If ``None``, the query
            processes all available input and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    checkpoint_path = f"{workspace.root}/checkpoints/{name}"
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )
