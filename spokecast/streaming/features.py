"""Incrementally update the feature matrix from a stream of district-days.

A row changes when it is inserted, or when its city's outage threshold crosses that day's total.
The change also affects the preceding row, which uses it as its target, and the rows whose lookback
window includes it. Two small summary tables locate these rows without scanning the history: daily
totals per city, and row counts per district and period.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokecast.operators.features import (
    LOOKBACK_ROWS,
    build_calendar,
    city_totals,
    assemble_features,
    mask_outages,
    flag_outage_days,
)
from spokecast.operators.keyed import anti_join
from spokecast.operators.weather import weather_features
from spokecast.plans.workspace import Workspace
from spokecast.schemas import CITY_DAY_KEY, DISTRICT_KEY, DISTRICT_DAY_KEY
from spokecast.session import run_concurrently, stored
from spokecast.settings import Settings
from spokecast.streaming.runner import require_built_by_stream, start


def start_feature_stream(
    workspace: Workspace,
    demand: DataFrame,
    weather: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that keeps the workspace's features equal to a full build from all demand so far.

    Each micro-batch recomputes only the rows it can affect and rewrites only their period partitions.
    """
    period_expr = workspace.by_period()
    received_table = workspace.table("received_demand", period_expr)
    features_table = workspace.table("features", period_expr)
    totals_table = workspace.table("received_city_totals")
    sizes_table = workspace.table("received_period_sizes")
    require_built_by_stream(features_table, received_table)
    weather_table = workspace.table("weather_features", period_expr)
    weather_table.overwrite(weather_features(weather))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_name = f"batch-{batch_id}"
        new_df = batch_df.dropDuplicates(list(DISTRICT_DAY_KEY))
        if received_table.exists():
            new_df = anti_join(
                new_df,
                received_table.read(received_table.partitions_of(batch_df)),
                DISTRICT_DAY_KEY,
            )
        received_table.append(new_df, batch_name)
        inserted_df = received_table.read_written(batch_name).withColumn(
            "period", F.expr(period_expr)
        )
        summaries = {
            totals_table: city_totals(inserted_df),
            sizes_table: inserted_df.groupBy(*DISTRICT_KEY, "period").count(),
        }
        run_concurrently(
            workspace.spark,
            (
                partial(
                    table.append, df.withColumn("batch", F.lit(batch_name)), batch_name
                )
                for table, df in summaries.items()
            ),
        )

        cities_df = inserted_df.select("city_id").distinct()
        outages_df = stored(
            _find_outage_days(
                totals_table.read().join(cities_df, "city_id", "left_semi"),
                batch_name,
                workspace.settings,
            )
        )
        if features_table.exists():
            outage_changes_df = outages_df.filter("flipped").select(
                *CITY_DAY_KEY, F.expr(period_expr).alias("period")
            )
            affected_df = stored(
                _find_affected_periods(
                    sizes_table.read().join(cities_df, "city_id", "left_semi"),
                    batch_name,
                    outage_changes_df,
                )
            )
            periods = [
                row.period for row in affected_df.select("period").distinct().collect()
            ]
            demand_df = (
                received_table.read(periods)
                .withColumn("period", F.expr(period_expr))
                .join(affected_df, affected_df.columns, "left_semi")
            )
        else:
            outage_changes_df = None
            periods = received_table.partitions()
            demand_df = received_table.read()
        masked_df = mask_outages(demand_df, outages_df.filter("is_outage"))
        features_df = assemble_features(
            masked_df,
            weather_table.read(periods),
            build_calendar(demand_df, workspace.settings),
        )
        if outage_changes_df is not None:
            features_df = features_df.join(
                _find_affected_keys(demand_df, inserted_df, outage_changes_df),
                list(DISTRICT_DAY_KEY),
                "left_semi",
            )
        features_table.upsert(features_df, DISTRICT_DAY_KEY, batch_name)

    return start(
        demand.writeStream.foreachBatch(process_batch), workspace, "features", every
    )


def _find_outage_days(
    totals_df: DataFrame, batch_name: str, settings: Settings
) -> DataFrame:
    """Return the days that are outages before or after the batch; ``flipped`` marks a status change."""

    def select_outage_days(partial_totals_df: DataFrame, flag_col: str) -> DataFrame:
        flagged_df = flag_outage_days(
            partial_totals_df.withColumnRenamed("city_total", "rentals"), settings
        )
        return flagged_df.filter("is_outage").select(
            *CITY_DAY_KEY, F.lit(True).alias(flag_col)
        )

    previous_df = select_outage_days(
        totals_df.filter(F.col("batch") != batch_name), "was_outage"
    )
    joined_df = select_outage_days(totals_df, "is_outage").join(
        previous_df, list(CITY_DAY_KEY), "full"
    )
    return joined_df.selectExpr(
        *CITY_DAY_KEY, "is_outage", "NOT is_outage <=> was_outage AS flipped"
    )


def _find_affected_periods(
    sizes_df: DataFrame, batch_name: str, outage_changes_df: DataFrame
) -> DataFrame:
    """Return each district's periods with a changed row or a row its neighbours depend on, regardless of date gaps."""
    changed_periods_df = outage_changes_df.select(
        "city_id", "period", F.lit(True).alias("flipped")
    ).distinct()
    periods_df = sizes_df.groupBy(*DISTRICT_KEY, "period").agg(
        F.sum("count").alias("size"),
        F.bool_or(F.col("batch") == batch_name).alias("grown"),
    )
    asc_window = Window.partitionBy(*DISTRICT_KEY).orderBy("period")
    desc_window = Window.partitionBy(*DISTRICT_KEY).orderBy(F.desc("period"))
    offsets_df = periods_df.join(
        changed_periods_df, ["city_id", "period"], "left"
    ).withColumn("end", F.sum("size").over(asc_window))
    is_changed = F.col("grown") | F.col("flipped")
    start_offset = F.col("end") - F.col("size")
    end_offset = F.col("end")
    rows_to_nearest_change = F.least(
        start_offset - F.max(F.when(is_changed, end_offset)).over(asc_window),
        F.min(F.when(is_changed, start_offset)).over(desc_window) - end_offset,
    )
    return (
        offsets_df.withColumn("near", rows_to_nearest_change <= LOOKBACK_ROWS)
        .filter("near")
        .select(*DISTRICT_KEY, "period")
    )


def _find_affected_keys(
    demand_df: DataFrame, inserted_df: DataFrame, outage_changes_df: DataFrame
) -> DataFrame:
    """Return the keys of changed rows, their preceding rows, and rows whose lookback window includes one."""
    flagged_df = demand_df.join(
        inserted_df.select(*DISTRICT_DAY_KEY, F.lit(True).alias("new")),
        list(DISTRICT_DAY_KEY),
        "left",
    )
    flagged_df = flagged_df.join(
        outage_changes_df.select(*CITY_DAY_KEY, F.lit(True).alias("flipped")),
        list(CITY_DAY_KEY),
        "left",
    )
    dependency_window = (
        Window.partitionBy(*DISTRICT_KEY).orderBy("date").rowsBetween(-LOOKBACK_ROWS, 1)
    )
    is_affected = F.bool_or(F.col("new") | F.col("flipped")).over(dependency_window)
    return (
        flagged_df.withColumn("reached", is_affected)
        .filter("reached")
        .select(*DISTRICT_DAY_KEY)
    )
