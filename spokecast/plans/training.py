"""Training jobs. All of them read the workspace's stored feature matrix.

By default the test set is also used for tuning and early stopping, so test metrics are slightly
optimistic. With ``holdout_days``, the last days of the training period are the validation set instead.
"""

import hashlib
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokecast.forecasting import backtest, diagnostics, tuning
from spokecast.forecasting.binning import (
    TrainingSet,
    split_holdout_by_date,
    build_training_set,
    build_training_set_from_split,
)
from spokecast.forecasting.boosting import BoostingParams
from spokecast.forecasting.forecaster import Forecaster, fit, fit_trees
from spokecast.forecasting.per_city import cities_without_model, fit_cities
from spokecast.operators.evaluation import (
    ERROR_METRICS,
    district_scorecard,
    metric_aggregates,
    with_prediction,
)
from spokecast.operators.modelling import (
    filter_test_rows,
    select_modelling_rows,
    filter_train_rows,
)
from spokecast.plans.runs import record_runs
from spokecast.plans.workspace import Workspace
from spokecast.schemas import BASELINE_COLUMN, DISTRICT_DAY_KEY, PREDICTION_COLUMNS
from spokecast.session import run_concurrently

log = logging.getLogger(__name__)

DEFAULT_BOOSTING = BoostingParams()
DEFAULT_TRIALS = 50


def stored_modelling_rows(workspace: Workspace) -> DataFrame:
    """Read the modelling rows from the stored feature matrix."""
    return select_modelling_rows(workspace.features.read(), workspace.settings)


def load_predictions(workspace: Workspace, run_name: str) -> DataFrame:
    """Load the test predictions of the latest run with this name."""
    return workspace.table(f"predictions/{run_name}").read()


def _compute_metrics(predictions: DataFrame) -> dict:
    metrics_df = predictions.agg(
        *metric_aggregates("n", *ERROR_METRICS, "baseline_rmse", "baseline_mae")
    )
    return metrics_df.withColumnRenamed("n", "n_test").first().asDict()


def _compute_baseline_metrics(rows: DataFrame) -> dict:
    metrics = _compute_metrics(with_prediction(rows, BASELINE_COLUMN))
    log.info("Baseline on %(n_test)d rows: RMSE %(rmse_rel)s, MAE %(mae_rel)s", metrics)
    return metrics | {"run_name": "baseline"}


def _log_splits(rows: DataFrame) -> None:
    for split in (
        rows.groupBy("split").agg(F.count("*"), F.min("date"), F.max("date")).collect()
    ):
        log.info("The %s split has %d rows, from %s to %s", *split)


@dataclass(frozen=True)
class _Trainer:
    """Selects hyperparameters and tree count on ``choosing``, then fits the model on ``final``."""

    workspace: Workspace
    holdout: DataFrame
    choosing: TrainingSet
    final: TrainingSet

    def untuned(self, boosting: BoostingParams) -> Forecaster:
        forecaster = fit(self.choosing, boosting)
        return (
            forecaster
            if self.final is self.choosing
            else fit_trees(self.final, boosting, forecaster.size)
        )

    def search(
        self, boosting: BoostingParams, trials: int, study: tuning.Study
    ) -> dict[int, Forecaster]:
        return study.run(
            self.choosing,
            boosting,
            trials,
            _compute_baseline_metrics(self.holdout)["rmse_rel"],
        )

    def tuned(
        self, boosting: BoostingParams, trials: int, name: str | None = None
    ) -> Forecaster:
        """Run a study, report its trials and refit the best. ``name`` defaults to a hash of the data and params."""
        name = (
            name
            or hashlib.sha256(
                f"{self.choosing.fingerprint()} {boosting}".encode()
            ).hexdigest()[:16]
        )
        study = self.workspace.study(name)
        trial_models = self.search(boosting, trials, study)
        best = (
            self.workspace.report("trials")
            .overwrite(study.trials())
            .filter("is_best")
            .first()
        )
        best_params = replace(
            boosting, **{param: best[param] for param in tuning.SEARCH_PARAMS}
        )
        log.info(
            "Trial %d wins the study %s with RMSE %.4f and %s",
            best.trial,
            name,
            best.rmse,
            best_params,
        )
        # Training is deterministic, so skip the refit if the best model was just fitted on the same data.
        if self.final is self.choosing and best.trial in trial_models:
            return trial_models[best.trial]
        return fit_trees(self.final, best_params, best.best_iteration)


@contextmanager
def _open_trainer(
    workspace: Workspace, holdout_days: int | None = None
) -> Iterator[_Trainer]:
    rows = stored_modelling_rows(workspace)
    train_df = filter_train_rows(rows)
    test_df = filter_test_rows(rows)
    if holdout_days is None:
        with build_training_set_from_split(rows) as training_set:
            yield _Trainer(
                workspace, test_df, choosing=training_set, final=training_set
            )
    else:
        fit_df, holdout_df = split_holdout_by_date(
            train_df, workspace.settings.split_date, holdout_days
        )
        with build_training_set(fit_df, holdout_df) as tuning_set, build_training_set(
            train_df
        ) as final_set:
            yield _Trainer(workspace, holdout_df, tuning_set, final_set)


def _save_and_evaluate(
    workspace: Workspace, run_name: str, forecaster: Forecaster
) -> dict:
    """Save a model and its test predictions, and return its record for the runs table."""

    def evaluate() -> dict:
        scored = forecaster.predict(filter_test_rows(stored_modelling_rows(workspace)))
        table = workspace.table(f"predictions/{run_name}")
        return _compute_metrics(
            table.overwrite(
                scored.select(*DISTRICT_DAY_KEY, "split", *PREDICTION_COLUMNS)
            )
        )

    metrics, model_path = run_concurrently(
        workspace.spark, [evaluate, lambda: workspace.models.save(forecaster, run_name)]
    )
    return metrics | {
        "run_name": run_name,
        "settings": asdict(forecaster.boosting),
        "best_iteration": forecaster.size,
        "n_train": forecaster.n_train,
        "model_path": model_path,
    }


def train_default_model(
    workspace: Workspace,
    boosting: BoostingParams = DEFAULT_BOOSTING,
    holdout_days: int | None = None,
) -> DataFrame:
    """Fit the untuned model, save it as ``default``, record the run and return its test predictions."""
    with _open_trainer(workspace, holdout_days) as trainer:
        forecaster = trainer.untuned(boosting)
    record_runs(workspace, [_save_and_evaluate(workspace, "default", forecaster)])
    return load_predictions(workspace, "default")


def ensure_serving_model(
    workspace: Workspace, boosting: BoostingParams = DEFAULT_BOOSTING
) -> None:
    """Train and promote the untuned model if there is no serving model yet."""
    if not workspace.models.has():
        train_default_model(workspace, boosting)
        workspace.models.promote("default")


def run_training_job(
    workspace: Workspace,
    boosting: BoostingParams = DEFAULT_BOOSTING,
    trials: int = DEFAULT_TRIALS,
    holdout_days: int | None = None,
) -> DataFrame:
    """Tune, refit, evaluate and record a model, and promote it to serving as ``tuned``.

    Writes the search results to the ``trials`` report and per-district test errors, worst first, to
    ``district_metrics``. An interrupted job resumes its search if the data and hyperparameters are unchanged.

    Returns:
        The test predictions.

    Raises:
        ValueError: If the training or validation set is empty.
    """
    _log_splits(stored_modelling_rows(workspace))
    with _open_trainer(workspace, holdout_days) as trainer:
        forecaster = trainer.tuned(boosting, trials)
    record_runs(
        workspace,
        [_save_and_evaluate(workspace, "tuned", forecaster) | {"trials": trials}],
    )
    workspace.models.promote("tuned")
    predictions = load_predictions(workspace, "tuned")
    district_metrics = district_scorecard(predictions).orderBy(F.desc("rmse_abs"))
    workspace.report("district_metrics").overwrite(district_metrics)
    return predictions


def run_tuning_job(
    workspace: Workspace,
    boosting: BoostingParams = DEFAULT_BOOSTING,
    trials: int = DEFAULT_TRIALS,
    holdout_days: int | None = None,
) -> DataFrame:
    """Tune hyperparameters, save the refitted best model as ``candidate`` and return the trials."""
    with _open_trainer(workspace, holdout_days) as trainer:
        workspace.models.save(trainer.tuned(boosting, trials), "candidate")
    return workspace.report("trials").read()


def advance_study(
    workspace: Workspace,
    name: str,
    boosting: BoostingParams = DEFAULT_BOOSTING,
    trials: int = DEFAULT_TRIALS,
    holdout_days: int | None = None,
) -> DataFrame:
    """Run a named study up to ``trials`` total trials, without selecting a model, and return its stored trials."""
    study = workspace.study(name)
    with _open_trainer(workspace, holdout_days) as trainer:
        trainer.search(boosting, trials, study)
    return study.trials()


def run_study(
    workspace: Workspace,
    name: str,
    boosting: BoostingParams = DEFAULT_BOOSTING,
    trials: int = DEFAULT_TRIALS,
    holdout_days: int | None = None,
) -> DataFrame:
    """Start, resume or extend a named study, and promote its refitted best model to serving.

    The model is saved as ``study-NAME``. Each best trial is recorded in the runs table only once,
    even if the job is rerun.

    Returns:
        The study's stored trials.

    Raises:
        ValueError: If the study was started with different data or hyperparameters.
    """
    with _open_trainer(workspace, holdout_days) as trainer:
        forecaster = trainer.tuned(boosting, trials, name)
    study = workspace.study(name)
    run_name = f"study-{name}"
    run = _save_and_evaluate(workspace, run_name, forecaster) | {
        "trials": len(study.finished())
    }
    record_runs(
        workspace,
        [run],
        job_id=f"{run_name}-{study.trials().filter('is_best').first().trial}",
    )
    workspace.models.promote(run_name)
    return study.trials()


def run_experiment(
    workspace: Workspace,
    boosting: BoostingParams = DEFAULT_BOOSTING,
    trials: int = DEFAULT_TRIALS,
    holdout_days: int | None = None,
) -> DataFrame:
    """Compare the baseline, an untuned and a tuned model, and promote the tuned model to serving.

    Returns:
        The three rows appended to the runs table.
    """
    with _open_trainer(workspace, holdout_days) as trainer:
        tuned_model, untuned_run, baseline_run = run_concurrently(
            workspace.spark,
            [
                lambda: trainer.tuned(boosting, trials),
                lambda: _save_and_evaluate(
                    workspace, "default", trainer.untuned(boosting)
                ),
                lambda: _compute_baseline_metrics(
                    filter_test_rows(stored_modelling_rows(workspace))
                ),
            ],
        )
    runs = [
        baseline_run | {"n_train": tuned_model.n_train},
        untuned_run,
        _save_and_evaluate(workspace, "tuned", tuned_model) | {"trials": trials},
    ]
    recorded_runs = record_runs(workspace, runs)
    workspace.models.promote("tuned")
    return recorded_runs


def run_learning_curve(
    workspace: Workspace, boosting: BoostingParams = DEFAULT_BOOSTING
) -> DataFrame:
    """Return the errors per boosting iteration and save the model at its best iteration as ``candidate``."""
    with _open_trainer(workspace) as trainer:
        curve, forecaster = diagnostics.learning_curve(trainer.final, boosting)
    workspace.models.save(forecaster, "candidate")
    return curve


def run_feature_importance(
    workspace: Workspace, boosting: BoostingParams = DEFAULT_BOOSTING
) -> DataFrame:
    """Fit the untuned model, save it as ``candidate`` and return its feature importances."""
    with _open_trainer(workspace) as trainer:
        workspace.models.save(trainer.untuned(boosting), "candidate")
    return diagnostics.feature_importance(workspace.models.load("candidate"))


def run_backtest(
    workspace: Workspace, boosting: BoostingParams = DEFAULT_BOOSTING, months: int = 4
) -> DataFrame:
    """Retrain at the split date and at the start of each following month, and return all predictions."""
    split_dates = backtest.monthly_dates(workspace.settings.split_date, months)
    scored = backtest.rolling_backtest(
        stored_modelling_rows(workspace), split_dates, boosting
    )
    predictions = workspace.table("predictions/backtest").overwrite(
        scored.select(*DISTRICT_DAY_KEY, "split_date", "n_train", *PREDICTION_COLUMNS)
    )
    fold_metrics = predictions.groupBy("split_date").agg(
        *metric_aggregates("rmse_rel", "baseline_rmse")
    )
    for fold in sorted(fold_metrics.collect()):
        log.info("From %s on: RMSE %.4f against the baseline's %.4f", *fold)
    return predictions


def train_city_models(
    workspace: Workspace, boosting: BoostingParams = DEFAULT_BOOSTING, trials: int = 0
) -> DataFrame:
    """Fit and save one model per city, and return their test predictions.

    With ``trials``, each city also evaluates that many sampled hyperparameter sets and keeps its best.
    Cities with test rows but no training data are written to the ``cities_without_model`` report.
    """
    rows = stored_modelling_rows(workspace)
    workspace.city_models.save(
        fit_cities(rows, [boosting, *tuning.sample_hyperparameters(boosting, trials)])
    )
    forecasters = workspace.city_models.load()
    report = workspace.report("cities_without_model")
    skipped_city_count = report.overwrite(
        cities_without_model(forecasters, filter_test_rows(rows))
    ).count()
    if skipped_city_count:
        log.warning(
            "%d cities have test rows but no model; see %s",
            skipped_city_count,
            report.path,
        )
    scored = forecasters.predict(filter_test_rows(rows))
    predictions = workspace.table("predictions/per_city").overwrite(
        scored.select(*DISTRICT_DAY_KEY, "n_train", *PREDICTION_COLUMNS)
    )
    record_runs(
        workspace,
        [_compute_metrics(predictions) | {"run_name": "per_city", "trials": trials}],
    )
    return predictions
