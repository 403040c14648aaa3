"""Tests that the first forecast builds its inputs concurrently with model training. All data is synthetic."""

from datetime import timedelta
from threading import Event

from spokecast.forecasting.binning import build_training_set
from spokecast.forecasting.forecaster import fit
from spokecast.plans import scoring
from spokecast.plans.weather_store import seed_weather
from spokecast.session import stored
from tests.builders import day, make_demand_series, table, values, make_weather_day
from tests.compare import assert_same_rows
from tests.test_forecasting import (
    SMALL_BOOSTING_CONFIG,
    make_modelling_df,
    make_synthetic_demand,
)


def test_inputs_are_materialised_during_model_training_without_changing_forecast(
    spark, workspace, monkeypatch
):
    weather_records = [
        make_weather_day(day("2025-01-01") + timedelta(index)) for index in range(21)
    ]
    inputs_ready = Event()
    seed_weather(workspace, table(spark, "weather_days", weather_records))
    demand_df = table(spark, "district_demand", make_demand_series([5] * 20))
    payloads_df = table(spark, "weather_payloads", [])

    def materialise_and_notify(df, purpose):
        materialised_df = stored(df, purpose)
        inputs_ready.set()
        return materialised_df

    def provide_model():
        assert inputs_ready.wait(300)
        with build_training_set(
            make_modelling_df(spark, make_synthetic_demand())
        ) as training_set:
            workspace.models.save(fit(training_set, SMALL_BOOSTING_CONFIG), "first")
        workspace.models.promote("first")

    monkeypatch.setattr(scoring, "stored", materialise_and_notify)
    first_forecast_df = scoring.run_forecast_job(
        workspace, demand_df, payloads_df, provide_model=provide_model
    )
    assert values(
        first_forecast_df, "district", "forecast_date", "pred_rel IS NOT NULL"
    ) == [("West", day("2025-01-21"), True)]
    assert_same_rows(
        first_forecast_df, scoring.run_forecast_job(workspace, demand_df, payloads_df)
    )
