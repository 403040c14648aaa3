"""The command line: one command per job, each on a data folder and a workspace."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spokecast.forecasting.boosting import BoostingParams
from spokecast.operators.evaluation import MAP_METRICS
from spokecast.operators.preview import ordered_preview
from spokecast.plans import scoring, training, weather_store
from spokecast.plans.daily_cycle import DailyCycle
from spokecast.plans.dashboard import publish_dashboard
from spokecast.plans.demand import run_demand_job
from spokecast.plans.features import run_feature_job
from spokecast.plans.file_refresh import refresh_from_files
from spokecast.plans.ingest import run_ingest_job, union_live_snapshots
from spokecast.plans.monitoring import run_drift_job
from spokecast.plans.workspace import Workspace
from spokecast.session import build_session
from spokecast.settings import DEFAULTS
from spokecast.sources.district_maps import read_boundary_file, read_home_zones
from spokecast.sources.snapshot_files import list_snapshot_folder, read_snapshot_folder
from spokecast.sources.tables import read_home_weather, read_table, stream_table
from spokecast.streaming.demand import start_demand_stream
from spokecast.streaming.features import start_feature_stream
from spokecast.streaming.feeds import start_feed_demand, start_feed_ingest
from spokecast.streaming.quality import start_quality_stream
from spokecast.streaming.weather import start_weather_stream

_SETTING_NAMES = "systems time_zone latitude low_demand_districts split_date period_format station_buckets".split()
# `show` sorts by whichever of these columns a table has. Scorecards rank the worst district first by `place`.
_DEFAULT_SORT_COLUMNS = (
    "city_id",
    "place",
    "recorded_at",
    "trial",
    "district",
    "tag",
    "nuid",
    "date",
    "timestamp",
)


@dataclass(frozen=True)
class Commands:
    """Subcommand handlers. Each method's docstring is used as its CLI help text."""

    spark: SparkSession
    workspace: Workspace
    options: argparse.Namespace

    def demand(self) -> None:
        """Turn the home city's snapshots into stored district demand, and store its weather."""
        snapshots = union_live_snapshots(self.workspace, self._snapshots())
        run_demand_job(
            self.workspace,
            snapshots,
            self._zones(),
            self._payloads(),
            self.options.reports,
        )

    def refresh(self) -> None:
        """Merge the snapshot files and live days that are new since the last refresh into the demand."""
        snapshots = union_live_snapshots(self.workspace, self._snapshots())
        folder = self.options.snapshot_folder
        listing = folder and union_live_snapshots(
            self.workspace, list_snapshot_folder(self.spark, folder)
        )
        refresh_from_files(self.workspace, snapshots, self._zones(), listing=listing)

    def ingest(self) -> None:
        """Store a day's station poll and merge its forecast for tomorrow into the weather."""
        run_ingest_job(
            self.workspace,
            self._table("station_feeds"),
            self._payloads(),
            self.options.day,
        )

    def weather(self) -> None:
        """Merge all landed forecasts and complete observed days into the stored weather."""
        self._seed_weather()
        weather_store.upsert_forecasts(self.workspace, self._payloads())
        weather_store.refresh_observations(self.workspace, self._payloads())

    def features(self) -> None:
        """Build and store the feature matrix."""
        self._seed_weather()
        run_feature_job(
            self.workspace, self._demand(), weather_store.load_weather(self.workspace)
        )

    def train(self) -> None:
        """Tune, refit, evaluate and save the model, and put it into service."""
        options = self.options
        if options.per_city:
            training.train_city_models(self.workspace, self._boosting(), options.trials)
        else:
            training.run_training_job(
                self.workspace, self._boosting(), options.trials, options.holdout_days
            )

    def study(self) -> None:
        """Begin, resume or extend a named search for settings, and put its refitted winner into service."""
        options = self.options
        training.run_study(
            self.workspace,
            options.study,
            self._boosting(),
            options.trials,
            options.holdout_days,
        )

    def experiment(self) -> None:
        """Compare the baseline, an untuned and a tuned model, and record the three runs."""
        options = self.options
        training.run_experiment(
            self.workspace, self._boosting(), options.trials, options.holdout_days
        )

    def backtest(self) -> None:
        """Retrain month by month and store the predictions of each following month."""
        training.run_backtest(self.workspace, self._boosting(), self.options.months)

    def score(self) -> None:
        """Predict every modelling row and store the tables that a dashboard shows."""
        scoring.run_scoring_job(self.workspace, self.options.per_city)

    def dashboard(self) -> None:
        """Store the home city's forecast series, scorecards, district map and station map."""
        publish_dashboard(
            self.workspace,
            self._zones(),
            self.options.metric,
            self.options.include_train,
        )

    def drift(self) -> None:
        """Report how far each model input has moved from its training period, per city and month."""
        run_drift_job(self.workspace)

    def redistribute(self) -> None:
        """Report which districts end a day with too many or too few bikes for the next."""
        scoring.run_redistribution_job(
            self.workspace, union_live_snapshots(self.workspace, self._snapshots())
        )

    def forecast(self) -> None:
        """Publish tomorrow's expected rentals per district."""
        self._seed_weather()
        scoring.run_forecast_job(
            self.workspace, self._demand(), self._payloads(), self.options.per_city
        )

    def cycle(self) -> None:
        """Run or resume a day of operation for the home city, from ingest to published forecast."""
        feeds = self._table("station_feeds")
        cycle = DailyCycle(
            self.workspace,
            self._snapshots(),
            feeds,
            self._zones(),
            self._payloads(),
            self._boosting(),
        )
        if self.options.day is None:
            cycle.run_polled_days()
        else:
            cycle.run_day(self.options.day)

    def stream(self) -> None:
        """Keep a stored table current from the files that land in an input table."""
        workspace = self.workspace
        trigger_interval = self.options.every

        def read_stream(table: str) -> DataFrame:
            return stream_table(self.spark, self.options.data, table)

        match self.options.table:
            case "feeds":
                query = start_feed_ingest(
                    workspace, read_stream("station_feeds"), trigger_interval
                )
            case "live":
                payloads = read_stream("hourly_feeds")
                query = start_feed_demand(
                    workspace,
                    payloads,
                    self._snapshots(),
                    self._zones(),
                    trigger_interval,
                )
            case "demand":
                query = start_demand_stream(
                    workspace,
                    read_stream("station_snapshots"),
                    self._zones(),
                    trigger_interval,
                )
            case "quality":
                query = start_quality_stream(
                    workspace, read_stream("station_snapshots"), trigger_interval
                )
            case "weather":
                self._seed_weather()
                query = start_weather_stream(
                    workspace, read_stream("weather_payloads"), trigger_interval
                )
            case _:
                weather = self._table("weather_days")
                query = start_feature_stream(
                    workspace, read_stream("district_demand"), weather, trigger_interval
                )
        query.awaitTermination()

    def show(self) -> None:
        """Print the first and last rows of a stored table in order, or export all of it as Parquet."""
        options = self.options
        df = self.workspace.table(self.options.table).read()
        if options.export is not None:
            df.write.parquet(options.export)
            return
        sort_specs = (
            options.order
            or [name for name in _DEFAULT_SORT_COLUMNS if name in df.columns]
            or df.columns[:1]
        )
        sort_columns = [spec.removesuffix(":desc") for spec in sort_specs]
        descending = {
            name for name, spec in zip(sort_columns, sort_specs) if name != spec
        }
        preview_df = ordered_preview(
            df, sort_columns, descending, options.head, options.tail
        )
        preview_df.show(options.head + options.tail, truncate=False)

    def _table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.options.data, name)

    def _snapshots(self) -> DataFrame:
        folder = self.options.snapshot_folder
        if folder is None:
            return self._table("station_snapshots")
        return read_snapshot_folder(
            self.spark, folder, self.workspace.settings, self.options.nanoseconds
        )

    def _zones(self) -> DataFrame:
        if self.options.boundaries is None:
            return read_home_zones(self.spark, self.options.data)
        return read_boundary_file(self.spark, self.options.boundaries)

    def _payloads(self) -> DataFrame:
        if self.options.cities:
            return self._table("weather_payloads")
        return read_home_weather(self.spark, self.options.data, self.workspace.settings)

    def _demand(self) -> DataFrame:
        if self.options.cities:
            return self._table("district_demand")
        return self.workspace.district_demand.read()

    def _seed_weather(self) -> None:
        if self.options.cities and not self.workspace.weather.exists():
            weather_store.seed_weather(self.workspace, self._table("weather_days"))

    def _boosting(self) -> BoostingParams:
        return BoostingParams(max_trees=self.options.max_trees)


def _build_option_groups() -> dict[str, argparse.ArgumentParser]:
    names = ("common", "data", "raw", "cities", "day", "trees", "search", "model")
    groups = {name: argparse.ArgumentParser(add_help=False) for name in names}

    add = groups["common"].add_argument
    add("--workspace", required=True, help="folder for stored tables and models")
    add(
        "--systems",
        nargs="+",
        default=DEFAULTS.systems,
        help="tags of the main bike systems",
    )
    add("--time-zone", default=DEFAULTS.time_zone, help="zone of the local days")
    add(
        "--latitude",
        type=float,
        default=DEFAULTS.latitude,
        help="degrees north, for daylight",
    )
    add(
        "--low-demand-districts",
        nargs="*",
        default=DEFAULTS.low_demand_districts,
        help="not modelled",
    )
    add(
        "--split-date",
        type=date.fromisoformat,
        default=DEFAULTS.split_date,
        help="first test day",
    )
    add(
        "--period-format",
        default=DEFAULTS.period_format,
        help="date pattern of table partitions",
    )
    add(
        "--station-buckets",
        type=int,
        default=DEFAULTS.station_buckets,
        help="partitions of a new station table",
    )

    groups["data"].add_argument(
        "--data", required=True, help="folder of the input tables"
    )

    add = groups["raw"].add_argument
    add(
        "--snapshot-folder",
        help="folder of snapshot files, in place of station_snapshots",
    )
    add(
        "--nanoseconds",
        action="store_true",
        help="those files hold timestamps in nanoseconds",
    )
    add(
        "--boundaries",
        help="GeoJSON file of the districts, in place of district_shapes",
    )

    add = groups["cities"].add_argument
    add(
        "--cities",
        action="store_true",
        help="work on the cities of district_demand, not the home city",
    )

    add = groups["day"].add_argument
    add(
        "--day",
        type=date.fromisoformat,
        help="local date; every landed day if left out",
    )

    add = groups["trees"].add_argument
    add(
        "--max-trees",
        type=int,
        default=BoostingParams.max_trees,
        help="most trees per model",
    )

    add = groups["search"].add_argument
    add(
        "--trials",
        type=int,
        default=training.DEFAULT_TRIALS,
        help="number of settings to try",
    )
    add(
        "--holdout-days",
        type=int,
        help="tune on the last training days, not on the test period",
    )

    add = groups["model"].add_argument
    add(
        "--per-city",
        action="store_true",
        help="use a model for each city, not one for all",
    )
    return groups


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="spokecast", description=__doc__)
    parser.set_defaults(cities=False)
    subparsers = parser.add_subparsers(dest="command", required=True)
    groups = _build_option_groups()

    def add_command(name: str, *group_names: str) -> argparse.ArgumentParser:
        help_text = getattr(Commands, name).__doc__
        parents = [groups[group] for group in ("common", *group_names)]
        return subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )

    demand = add_command("demand", "data", "raw")
    demand.add_argument(
        "--reports", action="store_true", help="store the twelve chart tables too"
    )
    add_command("refresh", "data", "raw")
    add_command("ingest", "data", "day")
    add_command("weather", "data", "cities")
    add_command("features", "data", "cities")
    add_command("train", "trees", "search", "model")
    add_command("study", "trees", "search").add_argument(
        "study", help="its name; more --trials extend it"
    )
    add_command("experiment", "trees", "search")
    backtest = add_command("backtest", "trees")
    backtest.add_argument(
        "--months", type=int, default=4, help="number of monthly split dates"
    )
    add_command("score", "model")
    dashboard = add_command("dashboard", "data", "raw")
    dashboard.add_argument(
        "--metric", choices=MAP_METRICS, default="r2_rel", help="what colours the map"
    )
    dashboard.add_argument(
        "--include-train", action="store_true", help="show the training period too"
    )
    add_command("drift")
    add_command("redistribute", "data", "raw")
    add_command("forecast", "data", "cities", "model")
    add_command("cycle", "data", "raw", "day", "trees")
    stream = add_command("stream", "data", "raw")
    stream.add_argument(
        "table", choices=("feeds", "live", "demand", "quality", "weather", "features")
    )
    stream.add_argument(
        "--every", help="such as '5 minutes'; without it, stop when all is worked off"
    )
    stream.set_defaults(cities=True)
    show = add_command("show")
    show.add_argument("table", help="the table's folder within the workspace")
    show.add_argument(
        "--order",
        nargs="+",
        help="columns, each as NAME or NAME:desc; by default the keys",
    )
    show.add_argument(
        "--head", type=int, default=50, help="how many first rows to print"
    )
    show.add_argument("--tail", type=int, default=0, help="how many last rows to print")
    show.add_argument("--export", help="write all rows to this new folder instead")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = build_parser()
    options = parser.parse_args(argv)
    if (
        options.command == "train"
        and options.per_city
        and options.holdout_days is not None
    ):
        parser.error("--holdout-days does not apply to --per-city")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("spokecast").setLevel(logging.INFO)
    overrides = {name: getattr(options, name) for name in _SETTING_NAMES}
    settings = replace(
        DEFAULTS,
        **{
            name: tuple(value) if isinstance(value, list) else value
            for name, value in overrides.items()
        },
    )
    spark = SparkSession.getActiveSession() or build_session()
    getattr(
        Commands(spark, Workspace(spark, options.workspace, settings), options),
        options.command,
    )()
