"""Tests for inlining small models as nested conditional expressions. All data is synthetic."""

from dataclasses import replace

from pyspark.sql import functions as F

from spokecast.forecasting import forecaster
from spokecast.forecasting.binning import build_training_set
from tests.builders import values
from tests.test_forecasting import (
    SMALL_BOOSTING_CONFIG,
    make_modelling_df,
    make_synthetic_demand,
)


def test_small_model_is_inlined_and_matches_lookup_based_predictions(
    spark, monkeypatch
):
    temperature_with_neg_inf = F.expr(
        "IF(temperature_2m > 10, temperature_2m, double('-inf'))"
    )
    df = make_modelling_df(spark, make_synthetic_demand()).withColumn(
        "temperature_2m", temperature_with_neg_inf
    )
    with build_training_set(df) as data:
        model = forecaster.fit(data, replace(SMALL_BOOSTING_CONFIG, num_leaves=32))
    split_type_checks = (
        "any(input = 0)",
        "any(input IS NULL)",
        "any(threshold = float('-inf'))",
    )
    assert values(model.splits, *split_type_checks) == [(True, True, True)]
    edge_case_cols = {
        "district": F.lit("Unseen"),
        "rain": F.lit(None),
        "temperature_2m": F.lit(float("nan")),
    }
    input_df = df.unionByName(df.withColumns(edge_case_cols))

    inlined_df = model.predict(input_df)
    assert "heap" not in inlined_df._jdf.queryExecution().optimizedPlan().toString()
    monkeypatch.setattr(forecaster, "_MOST_SPELLED_SPLITS", 0)
    columns = ("district", "date", "pred_rel", "pred_abs")
    assert values(inlined_df, *columns) == values(model.predict(input_df), *columns)
