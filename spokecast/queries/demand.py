"""Demand queries for the home city, computed from its raw snapshots and district shapes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokecast.operators import demand, quality, zoning
from spokecast.operators.distributions import describe_counts, describe_daily_series
from spokecast.plans.demand import rebuild_demand, run_demand_job, store_stations
from spokecast.plans.demand_refresh import last_deltas
from spokecast.plans.file_refresh import refresh_from_files
from spokecast.plans.ingest import store_daily_snapshots, union_live_snapshots
from spokecast.plans.reports import union_reports
from spokecast.plans.workspace import Workspace
from spokecast.settings import DEFAULTS
from spokecast.sources.district_maps import read_home_zones
from spokecast.sources.tables import read_home_weather, read_table


def _station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.station_daily_demand(read_table(spark, data_dir, "station_snapshots"))


def _station_days_with_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return zoning.station_days_with_district(
        _station_days(spark, data_dir), read_home_zones(spark, data_dir)
    )


def _stations(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshots = read_table(spark, data_dir, "station_snapshots")
    return zoning.station_districts(snapshots, read_home_zones(spark, data_dir))


def _stored_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshots = demand.with_local_date(read_table(spark, data_dir, "station_snapshots"))
    return store_stations(
        Workspace.fresh(spark), snapshots, read_home_zones(spark, data_dir)
    )


def _refresh_with_later_files(
    workspace: Workspace, data_dir: str, first_new_file: str
) -> DataFrame:
    snapshots = read_table(workspace.spark, data_dir, "station_snapshots")
    zones = read_home_zones(workspace.spark, data_dir)
    refresh_from_files(
        workspace, snapshots.filter(F.col("source_file") < first_new_file), zones
    )
    return refresh_from_files(workspace, snapshots, zones)


def workspace_with_demand(
    spark: SparkSession,
    data_dir: str,
    with_reports: bool = False,
    workspace: Workspace | None = None,
) -> Workspace:
    """Run the demand job on ``data_dir`` in the given workspace, or a new one, and return that workspace."""
    workspace = workspace or Workspace.fresh(spark)
    run_demand_job(
        workspace,
        read_table(spark, data_dir, "station_snapshots"),
        read_home_zones(spark, data_dir),
        read_home_weather(spark, data_dir),
        with_reports,
    )
    return workspace


def snapshot_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rentals between consecutive snapshots of a station on the same local day."""
    return demand.snapshot_drops(read_table(spark, data_dir, "station_snapshots"))


def station_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rentals per station and local day."""
    return _station_days(spark, data_dir)


def system_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rentals per system and local day."""
    return demand.system_daily_demand(_station_days(spark, data_dir))


def district_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rentals and active stations per district and day, without writing any tables."""
    return demand.district_daily_demand(_station_days_with_district(spark, data_dir))


def city_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city's daily rentals, and how many of them fall inside districts."""
    return demand.city_daily_demand(_station_days_with_district(spark, data_dir))


def city_demand_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics of the city's daily rentals, as a reference for typical demand."""
    daily_totals = (
        _station_days(spark, data_dir)
        .groupBy("date")
        .agg(F.sum("rentals").alias("rentals"))
    )
    return describe_daily_series(daily_totals, [], "rentals")


def suspicious_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the larger system's top ten station-days with more than 50 rentals."""
    return demand.suspicious_station_days(
        _station_days(spark, data_dir), DEFAULTS.systems[0]
    )


def station_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact summary statistics of rentals per station and day, by system."""
    return describe_counts(_station_days(spark, data_dir), ["tag"], "rentals")


def approx_station_day_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of rentals per station and day, by system."""
    return quality.approx_daily_rental_quantiles(_station_days(spark, data_dir))


def station_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the station table: one name, position and district per station."""
    return _stored_stations(spark, data_dir).select(*zoning.STATION_COLUMNS)


def station_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's active months, whose totals change if it is reassigned to another district."""
    return _stored_stations(spark, data_dir).select(
        "nuid", "district", F.explode("months").alias("month")
    )


def district_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stations per district, including those not matched to any district."""
    return zoning.district_coverage(_stations(spark, data_dir))


def demand_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the demand job and return the stored daily demand per district."""
    return (
        workspace_with_demand(spark, data_dir)
        .district_demand.read()
        .drop("city_id")
        .orderBy("district", "date")
    )


def etl_report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the demand job with reports enabled and return the data points of all twelve charts."""
    return union_reports(workspace_with_demand(spark, data_dir, with_reports=True))


def demand_with_live_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one live poll per day, then rebuild district demand from historical and live snapshots."""
    workspace = Workspace.fresh(spark)
    store_daily_snapshots(workspace, read_table(spark, data_dir, "station_feeds"))
    snapshots = union_live_snapshots(
        workspace, read_table(spark, data_dir, "station_snapshots")
    )
    return rebuild_demand(workspace, snapshots, read_home_zones(spark, data_dir)).drop(
        "city_id"
    )


def incremental_demand_refresh(
    spark: SparkSession, data_dir: str, first_new_file: str = "202604"
) -> DataFrame:
    """Load the files before ``first_new_file``, merge in the rest, and return demand with each row's change type."""
    return _refresh_with_later_files(
        Workspace.fresh(spark), data_dir, first_new_file
    ).drop("city_id")


def district_demand_deltas(
    spark: SparkSession, data_dir: str, first_new_file: str = "202604"
) -> DataFrame:
    """Return the signed deltas to district totals from merging in the new files, including deleted rows."""
    workspace = Workspace.fresh(spark)
    changes = _refresh_with_later_files(workspace, data_dir, first_new_file)
    no_new_files = (
        workspace.snapshot_files.read()
        .filter(F.col("source_file") >= first_new_file)
        .isEmpty()
    )
    deltas = changes.limit(0) if no_new_files else last_deltas(workspace)
    return deltas.selectExpr(
        "date",
        "district",
        "rentals AS rentals_delta",
        "active_stations AS stations_delta",
    )
