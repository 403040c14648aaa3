"""Save and load models by name."""

import uuid
from dataclasses import asdict
from functools import partial

from pyspark.sql import SparkSession

from spokecast.forecasting.binning import DISTRICTS_SCHEMA
from spokecast.forecasting.boosting import BoostingParams
from spokecast.forecasting.forecaster import Forecaster
from spokecast.forecasting.trees import TREES_SCHEMA
from spokecast.session import run_concurrently
from spokecast.sources.files import CommitLog

# The name of the model that scoring and forecasting jobs load.
SERVING_MODEL_NAME = "serving"


class ModelStore:
    """A directory-backed model registry. Each name resolves to the latest model committed under it."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._journal = CommitLog(spark, f"{path}/journal")

    def has(self, name: str = SERVING_MODEL_NAME) -> bool:
        """Return whether a model is saved under this name."""
        return self._journal.has(name)

    def save(self, forecaster: Forecaster, name: str) -> str:
        """Save a model and return the directory that holds its ``splits`` and ``districts`` tables."""
        folder = uuid.uuid4().hex
        path = f"{self._path}/{folder}"
        tables = {"splits": forecaster.splits, "districts": forecaster.districts}
        run_concurrently(
            self._spark,
            [
                partial(df.write.parquet, f"{path}/{table_name}")
                for table_name, df in tables.items()
            ],
        )
        metrics = {
            "size": forecaster.size,
            "n_train": forecaster.n_train,
            "holdout_rmse": forecaster.holdout_rmse,
        }
        self._journal.record(
            {
                "folder": folder,
                "boosting": asdict(forecaster.boosting),
                "figures": metrics,
            },
            name,
        )
        return path

    def promote(self, name: str) -> None:
        """Promote the named model to be the serving model."""
        self._journal.record(self._entry(name), SERVING_MODEL_NAME)

    def load(self, name: str = SERVING_MODEL_NAME) -> Forecaster:
        """Load the latest model saved under this name."""
        entry = self._entry(name)
        path = f"{self._path}/{entry['folder']}"
        return Forecaster(
            splits=self._spark.read.schema(TREES_SCHEMA).parquet(f"{path}/splits"),
            districts=self._spark.read.schema(DISTRICTS_SCHEMA).parquet(
                f"{path}/districts"
            ),
            boosting=BoostingParams(**entry["boosting"]),
            **entry["figures"],
        )

    def _entry(self, name: str) -> dict:
        entry = self._journal.latest(name)
        if entry is None:
            raise FileNotFoundError(
                f"No model named {name!r} is saved in {self._path}."
            )
        return entry
