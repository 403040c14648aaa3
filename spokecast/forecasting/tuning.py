"""Resumable random search for the hyperparameters with the lowest hold-out error."""

import logging
import math
import random
from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokecast.forecasting.binning import TrainingSet
from spokecast.forecasting.boosting import BoostingParams
from spokecast.forecasting.forecaster import Forecaster, fit
from spokecast.session import run_concurrently
from spokecast.sources.files import CommitLog, list_directory, write_json

log = logging.getLogger(__name__)

_SEARCH_PARAMS_SCHEMA = """num_leaves int, learning_rate double, feature_fraction double, bagging_fraction double,
    bagging_freq int, min_child_samples int, reg_alpha double, reg_lambda double"""
_TRIAL_SCHEMA = f"trial int, session int, {_SEARCH_PARAMS_SCHEMA}, best_iteration int, rmse double, baseline_rmse double"
SEARCH_PARAMS = tuple(field.split()[0] for field in _SEARCH_PARAMS_SCHEMA.split(","))

# Query planning on the Spark driver limits how many trials are worth running concurrently.
_MAX_CONCURRENT_TRIALS = 8


def sample_hyperparameters(
    base_params: BoostingParams, count: int
) -> list[BoostingParams]:
    """Randomly sample the ``SEARCH_PARAMS``, taking all other hyperparameters from ``base_params``.

    Sampling is seeded, so a larger ``count`` extends the same sequence.
    """
    rng = random.Random(base_params.seed)

    def log_uniform(low: float, high: float) -> float:
        return math.exp(rng.uniform(math.log(low), math.log(high)))

    return [
        replace(
            base_params,
            # num_leaves only determines the tree depth, so sample log-uniformly to cover the depths about evenly.
            num_leaves=round(log_uniform(20, 500)),
            learning_rate=log_uniform(0.01, 0.2),
            feature_fraction=rng.uniform(0.5, 1.0),
            bagging_fraction=rng.uniform(0.5, 1.0),
            bagging_freq=rng.randint(1, 7),
            min_child_samples=rng.randint(5, 100),
            reg_alpha=log_uniform(1e-8, 10),
            reg_lambda=log_uniform(1e-8, 10),
        )
        for _ in range(count)
    ]


def with_running_best(trials: DataFrame) -> DataFrame:
    """Add the running minimum ``rmse`` in ``trial`` order, and flag the earliest trial with the overall minimum."""
    # Unpartitioned windows are safe here: there is only one row per trial.
    best_so_far = F.min("rmse").over(Window.orderBy("trial"))
    rank = F.row_number().over(Window.orderBy("rmse", "trial"))
    return trials.withColumns({"best_so_far": best_so_far, "is_best": rank == 1})


class Study:
    """A hyperparameter search that atomically writes each finished trial to its own file.

    A trial's hyperparameters are determined by its number and training is deterministic, so a study that is
    stopped, resumed or extended over any number of sessions gives the same results as an uninterrupted one.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = f"{path}/trials"
        self._sessions = CommitLog(spark, f"{path}/sessions")

    def finished(self) -> list[int]:
        """Return the sorted numbers of the finished trials."""
        file_names = list_directory(self._spark, self._folder)
        return sorted(
            int(name.removesuffix(".json"))
            for name in file_names
            if name.endswith(".json")
        )

    def trials(self) -> DataFrame:
        """Return each finished trial's hyperparameters, results and ``session``, along with the running best."""
        return with_running_best(
            self._spark.read.schema(_TRIAL_SCHEMA).json(
                list(map(self._file, self.finished()))
            )
        )

    def run(
        self,
        data: TrainingSet,
        base_params: BoostingParams,
        n_trials: int,
        baseline_rmse: float,
    ) -> dict[int, Forecaster]:
        """Run the unfinished trials among the first ``n_trials``, and return their models keyed by trial number.

        Trials are independent, so several run concurrently on the same cached data.

        Raises:
            ValueError: If there are no trials or no hold-out rows, or the study was started with different
                data or ``base_params``.
        """
        if n_trials < 1:
            raise ValueError("A search needs at least one trial.")
        if not data.n_holdout:
            raise ValueError("There are no hold-out rows to compare the trials on.")
        study_config = {"rows": data.fingerprint(), "base": asdict(base_params)}
        last_session = self._sessions.latest() or {"session": 0, "terms": study_config}
        if last_session["terms"] != study_config:
            raise ValueError(
                "This study was begun with other rows or settings; give the new one another name."
            )
        candidates = sample_hyperparameters(base_params, n_trials)
        session = last_session["session"] + 1
        pending = sorted(set(range(n_trials)) - set(self.finished()))
        if pending:
            self._sessions.record({"session": session, "terms": study_config})

        def run_trial(trial: int) -> Forecaster:
            model = fit(data, candidates[trial])
            record = {
                "trial": trial,
                "session": session,
                **asdict(model.boosting),
                "best_iteration": model.size,
            }
            metrics = {"rmse": model.holdout_rmse, "baseline_rmse": baseline_rmse}
            write_json(self._spark, self._file(trial), record | metrics)
            log.info(
                "Trial %d has RMSE %.4f with %d trees",
                trial,
                model.holdout_rmse,
                model.size,
            )
            return model

        concurrency = min(
            1 + math.ceil(self._spark.sparkContext.defaultParallelism / data.tasks),
            _MAX_CONCURRENT_TRIALS,
        )
        return dict(
            zip(
                pending,
                run_concurrently(
                    self._spark,
                    [partial(run_trial, trial) for trial in pending],
                    concurrency,
                ),
            )
        )

    def _file(self, trial: int) -> str:
        return f"{self._folder}/{trial:05d}.json"
