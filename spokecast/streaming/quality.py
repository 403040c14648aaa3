"""Update the data quality report from a stream of snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spokecast.operators.quality import daily_quality_counts
from spokecast.plans.workspace import Workspace
from spokecast.streaming.runner import start

QUALITY_REPORT_TABLE = "daily_quality"


def start_quality_stream(
    workspace: Workspace, snapshots: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains the ``daily_quality`` report over all snapshots received so far.

    The running counts are held in Spark's streaming state, one row per system and day. The state is
    small enough to need no watermark and to be written in full, so a replayed batch is not double-counted.
    """
    report = workspace.report(QUALITY_REPORT_TABLE)

    def write_report(counts_df: DataFrame, _: int) -> None:
        report.overwrite(counts_df)

    writer = daily_quality_counts(snapshots, workspace.settings).writeStream.outputMode(
        "complete"
    )
    return start(writer.foreachBatch(write_report), workspace, "quality", every)
