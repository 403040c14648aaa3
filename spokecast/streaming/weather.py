"""Incrementally update the daily weather table from a stream of forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spokecast.plans.weather_store import upsert_forecasts
from spokecast.plans.workspace import Workspace
from spokecast.streaming.runner import start


def start_weather_stream(
    workspace: Workspace, payloads: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts next-day forecasts into the workspace's weather table.

    Each stored row records its source forecast, so replayed batches and stale forecasts that
    arrive late have no effect.
    """

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        upsert_forecasts(workspace, batch_df)

    forecasts_df = payloads.filter("kind = 'forecast'")
    return start(
        forecasts_df.writeStream.foreachBatch(upsert_batch), workspace, "weather", every
    )
