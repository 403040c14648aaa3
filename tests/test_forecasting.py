"""Tests for model training, holdout evaluation and persistence, using synthetic data with a known signal."""

import math
import random
import re
from dataclasses import replace
from datetime import timedelta

import numpy as np
import pytest
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from spokecast.forecasting import binning, diagnostics, growing, tuning
from spokecast.forecasting.binning import rounded_input_sql, build_training_set
from spokecast.forecasting.boosting import BoostingParams
from spokecast.forecasting.forecaster import fit, fit_trees
from spokecast.forecasting.per_city import cities_without_model, fit_cities
from spokecast.operators.evaluation import metric_aggregates
from spokecast.operators.modelling import (
    filter_test_rows,
    split_by_date,
    filter_train_rows,
)
from spokecast.schemas import (
    DISTRICT_DAY_KEY,
    MODEL_INPUT_COLUMNS,
    NUMERIC_INPUT_COLUMNS,
    TARGET_COLUMN,
)
from spokecast.sources.files import list_directory
from spokecast.sources.tables import create_df_from_records
from tests.builders import day, values
from tests.compare import assert_same_rows
from tests.plain_boosting import reference_predictions

SMALL_BOOSTING_CONFIG = BoostingParams(
    num_leaves=8, max_trees=3, learning_rate=0.7, feature_fraction=1.0
)
MODELLING_SCHEMA = (
    "city_id bigint, district string, date date, rentals_tomorrow bigint, "
    + ", ".join(f"{name} double" for name in (*NUMERIC_INPUT_COLUMNS, TARGET_COLUMN))
)


def make_synthetic_demand(city_id=1, warmth=3.0, start="2025-09-01", days=180):
    """Generate demand records that depend only on district and temperature; ``rain`` is a noise feature."""
    rng = random.Random(city_id)
    rows = []
    for district, base_rate in (("A", 6), ("B", 1), ("C", 6)):
        for index in range(days):
            temperature = rng.uniform(0, 20)
            rate = base_rate + warmth * (temperature > 10) + rng.gauss(0, 0.2)
            key = {
                "city_id": city_id,
                "district": district,
                "date": day(start) + timedelta(index),
            }
            overrides = {
                "temperature_2m": temperature,
                "rain": rng.random(),
                TARGET_COLUMN: rate,
            }
            rows.append(
                key
                | dict.fromkeys(NUMERIC_INPUT_COLUMNS, 1.0)
                | overrides
                | {"rentals_tomorrow": int(rate)}
            )
    return rows


def make_modelling_df(spark, records):
    return split_by_date(create_df_from_records(spark, records, MODELLING_SCHEMA))


def error(scored_df):
    return scored_df.agg(*metric_aggregates("rmse_rel")).first()[0]


@pytest.fixture(scope="module")
def rows(spark):
    return make_modelling_df(spark, make_synthetic_demand())


@pytest.fixture(scope="module")
def forecaster(rows):
    with build_training_set(filter_train_rows(rows)) as data:
        return fit(data, SMALL_BOOSTING_CONFIG)


@pytest.mark.parametrize(
    "errors, expected",
    [
        ([5, 4, 3], (3, 3, False)),
        ([5, 4, 4, 4, 1], (2, 4, True)),
        ([5, 6, 4, 6], (3, 4, False)),
    ],
)
def test_early_stopping_respects_patience(spark, errors, expected):
    points = [
        {
            "model": model,
            "iteration": iteration,
            "is_train": model == 1,
            "rmse": float(rmse),
        }
        for model in (0, 1)
        for iteration, rmse in enumerate(errors, start=1)
    ]
    curves_df = create_df_from_records(
        spark, points, "model bigint, iteration int, is_train boolean, rmse double"
    )
    with_holdout, train_only = values(
        growing.find_stopping_points(curves_df, patience=2),
        "model",
        "size",
        "last",
        "stalled",
    )
    assert with_holdout == (0, *expected) and train_only == (
        1,
        len(errors),
        len(errors),
        False,
    )


def test_staggered_schedule_adds_one_pass_per_tree():
    schedule = list(BoostingParams(num_leaves=8, max_trees=4).fronts())
    assert schedule == [
        {0: 1},
        {0: 2, 1: 1},
        {0: 3, 1: 2, 2: 1},
        {0: 4, 1: 3, 2: 2},
        {1: 4, 2: 3},
        {2: 4},
    ]
    assert list(
        BoostingParams(num_leaves=4, max_trees=2, staggered=False).fronts()
    ) == [{0: 1}, {1: 1}, {0: 2}, {1: 2}]
    assert [
        BoostingParams(learning_rate=rate).lead for rate in (0.01, 0.15, 0.2, 0.5, 1.0)
    ] == [1, 1, 2, 3, 6]


@pytest.mark.parametrize("rate, staggered", [(0.3, True), (0.5, True), (0.3, False)])
def test_model_and_learning_curve_match_reference_with_all_hyperparameters_set(
    spark, rate, staggered, monkeypatch
):
    monkeypatch.setattr(growing, "_PASSES_PER_RUN", 4)
    monkeypatch.setattr(binning, "_FEWEST_TASK_ROWS", 200)
    district_expr = F.expr("concat(district, pmod(hash(date), 2))")
    discrete_cols = {
        "temperature_2m": F.round("temperature_2m"),
        "rain": F.round("rain", 1),
        "district": district_expr,
    }
    df = make_modelling_df(spark, make_synthetic_demand()).withColumns(discrete_cols)
    params = BoostingParams(
        8,
        rate,
        0.7,
        0.6,
        2,
        9,
        reg_alpha=1.5,
        reg_lambda=7.0,
        max_trees=5,
        staggered=staggered,
    )
    with build_training_set(filter_train_rows(df), filter_test_rows(df)) as data:
        curve_df, model = diagnostics.learning_curve(data, params)
    row_hash_sql = "xxhash64(city_id, district, date)"
    bagging_draws = [
        F.expr(f"pmod(hash({row_hash_sql}, 42L, {bag}), {2**20}) / {2**20}")
        for bag in range(3)
    ]
    scored_pdf = (
        model.predict(df).withColumn("draws", F.array(*bagging_draws)).toPandas()
    )
    staged_predictions = reference_predictions(scored_pdf, params)
    assert list(scored_pdf.pred_rel) == pytest.approx(
        list(staged_predictions[model.size - 1]), abs=1e-6
    )
    for point in curve_df.collect():
        errors = (staged_predictions[point.iteration - 1] - scored_pdf[TARGET_COLUMN])[
            scored_pdf.split == point.split
        ]
        expected = (len(errors), np.sqrt(np.mean(errors**2)), np.mean(np.abs(errors)))
        assert (point.n, point.rmse, point.mae) == pytest.approx(expected)


def test_model_and_learning_curve_are_independent_of_block_size(rows, monkeypatch):
    monkeypatch.setattr(growing, "_PASSES_PER_RUN", 4)
    monkeypatch.setattr(binning, "_FEWEST_TASK_ROWS", 200)
    params = BoostingParams(
        64, 0.15, 0.7, 0.6, 2, 3, reg_alpha=0.1, reg_lambda=2.0, max_trees=4
    )
    results = []
    for block_rows in (50, 1000):
        with build_training_set(
            filter_train_rows(rows), filter_test_rows(rows), block_rows=block_rows
        ) as data:
            assert values(data.blocks, "sum(length(bins))", "count(*) > 1") == [
                (540 * 29, block_rows == 50)
            ]
            results.append(diagnostics.learning_curve(data, params))
    (curve_df, model), (expected_curve_df, expected_model) = results
    assert sorted(model.splits.collect()) == sorted(expected_model.splits.collect())
    assert_same_rows(curve_df, expected_curve_df)
    assert list_directory(
        rows.sparkSession, model.splits.inputFiles()[0].partition("/splits/")[0]
    ) == ["errors", "splits"]


@pytest.mark.parametrize("broadcast_splits", [0, 1000])
def test_early_stopping_is_per_city_for_single_and_multi_block_cities(
    spark, monkeypatch, broadcast_splits
):
    monkeypatch.setattr(growing, "_PASSES_PER_RUN", 3)
    monkeypatch.setattr(growing, "_BROADCAST_SPLITS", broadcast_splits)
    df = make_modelling_df(
        spark,
        make_synthetic_demand(1)
        + make_synthetic_demand(2)
        + make_synthetic_demand(3, start="2025-12-15", days=20),
    )
    df = df.withColumn(
        TARGET_COLUMN,
        F.expr(
            "IF(split = 'train', 17D, element_at(array(9D, 15D, 13D), int(city_id)))"
        ),
    )
    params = BoostingParams(num_leaves=2, learning_rate=0.5, max_trees=200, patience=2)
    models_df = fit_cities(df, [params], block_rows=100).models
    assert values(models_df, "city_id", "size", "error") == [
        (1, 1, 0),
        (2, 3, 0),
        (3, 2, 0),
    ]


def test_codegen_compiles_for_deepest_trees_in_search_space(rows, monkeypatch):
    monkeypatch.setitem(binning._FITTING_CONF, "spark.sql.codegen.fallback", "false")
    with build_training_set(filter_train_rows(rows)) as data:
        assert values(
            fit_trees(data, replace(SMALL_BOOSTING_CONFIG, num_leaves=500), 1).splits,
            "max(node) >= 256",
        ) == [True]


def test_categorical_splits_group_equal_mean_districts_per_node(spark):
    effects = {"A": (1, -1), "B": (-1, 1), "C": (1, -1), "D": (-1, 1)}
    records = [
        row
        | {
            "district": name,
            "is_weekend": float(index % 2),
            TARGET_COLUMN: 10.0 * (index % 2) + effect[index % 2],
        }
        for name, effect in effects.items()
        for index, row in enumerate(make_synthetic_demand()[:60])
    ]
    train_df = make_modelling_df(spark, records)
    with build_training_set(train_df) as data:
        model = fit(
            data,
            replace(
                SMALL_BOOSTING_CONFIG,
                num_leaves=4,
                max_trees=1,
                learning_rate=1.0,
                bagging_fraction=1.0,
            ),
        )
    assert error(model.predict(train_df)) == 0


def test_bins_are_equal_frequency_and_intermediate_files_are_removed(
    spark, monkeypatch
):
    monkeypatch.setattr(growing, "_PASSES_PER_RUN", 1)
    skewed_records = [
        row | {"rain": 1.05**index}
        for index, row in enumerate(
            make_synthetic_demand(days=100)[: 3 * binning.MAX_BINS]
        )
    ]
    with build_training_set(make_modelling_df(spark, skewed_records)) as data:
        bin_counts_df = data.examples.groupBy(
            F.col("inputs")[MODEL_INPUT_COLUMNS.index("rain")]
        ).count()
        assert values(bin_counts_df, "count") == [3] * binning.MAX_BINS
        output_dir = (
            fit_trees(data, replace(SMALL_BOOSTING_CONFIG, num_leaves=2), 3)
            .splits.inputFiles()[0]
            .partition("/splits/")[0]
        )
    assert list_directory(spark, output_dir) == ["errors", "splits"]


def test_predict_preserves_duplicates_and_uses_no_python_udfs(rows, forecaster):
    scored_df = forecaster.predict(rows)
    assert_same_rows(forecaster.predict(rows.union(rows)), scored_df.union(scored_df))
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop",
        scored_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_predict_does_not_shuffle(rows, forecaster, capsys):
    forecaster.predict(rows).explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out


def test_model_generalises_to_holdout_set(rows, forecaster):
    assert error(forecaster.predict(filter_test_rows(rows))) < 0.5


def test_inputs_are_rounded_to_eight_significant_bits(spark):
    expected = {
        0.0: 0.0,
        255.0: 255.0,
        1001.0: 1000.0,
        -1 / 3: -171 / 512,
        1e308: 1e308,
    }
    input_df = create_df_from_records(
        spark, [{"value": value} for value in expected], "value double"
    )
    assert dict(values(input_df, "value", rounded_input_sql("value"))) == expected


def test_unseen_district_gets_finite_prediction(rows, forecaster):
    scored_df = forecaster.predict(rows.withColumn("district", F.lit("Unseen")))
    assert all(map(math.isfinite, values(scored_df, "pred_rel")))


def test_fit_is_independent_of_input_partitioning(rows, forecaster):
    with build_training_set(filter_train_rows(rows).repartition(5, "rain")) as data:
        assert_same_rows(
            fit(data, forecaster.boosting).predict(rows), forecaster.predict(rows)
        )


def test_reloaded_truncated_model_matches_fit_with_fewer_trees(
    rows, forecaster, workspace
):
    workspace.models.save(forecaster.first_trees(2), "short")
    workspace.models.promote("short")
    with build_training_set(filter_train_rows(rows)) as data:
        expected_model = fit_trees(data, forecaster.boosting, 2)
    assert_same_rows(
        workspace.models.load().predict(rows), expected_model.predict(rows)
    )


@pytest.mark.parametrize("count", [1, 3, 200])
def test_fit_handles_any_district_cardinality(spark, count):
    records = [
        row | {"district": f"D{index}"}
        for index, row in enumerate(make_synthetic_demand()[:count])
    ]
    train_df = make_modelling_df(spark, records)
    with build_training_set(train_df) as data:
        predictions = values(
            fit(data, replace(SMALL_BOOSTING_CONFIG, max_trees=1)).predict(train_df),
            "pred_rel",
        )
    assert len(predictions) == count and all(map(math.isfinite, predictions))


@pytest.mark.parametrize("own_categories", [255, 20])
def test_model_learns_effect_of_150th_most_frequent_district(
    spark, monkeypatch, own_categories
):
    monkeypatch.setattr(binning, "OWN_CATEGORIES", own_categories)
    base_records = make_synthetic_demand(warmth=0.0)[:30]
    records = [
        row
        | {
            "district": f"D{rank}",
            TARGET_COLUMN: row[TARGET_COLUMN] + 5 * (rank == 150),
        }
        for rank in range(1, 201)
        for row in base_records[: 30 if rank < 150 else 28 if rank == 150 else 26]
    ]
    train_df = make_modelling_df(spark, records)
    with build_training_set(train_df) as data:
        scored_df = fit(
            data, replace(SMALL_BOOSTING_CONFIG, min_child_samples=10)
        ).predict(train_df)
    assert error(scored_df.where("district = 'D150'")) < 0.5


def test_max_trees_only_truncates_curve_and_first_tree_is_scaled_by_learning_rate(rows):
    stump_params = replace(
        SMALL_BOOSTING_CONFIG, num_leaves=2, learning_rate=0.05, bagging_fraction=1.0
    )
    with build_training_set(filter_train_rows(rows), filter_test_rows(rows)) as data:
        short_curve_df, model = diagnostics.learning_curve(
            data, replace(stump_params, max_trees=10)
        )
        long_curve_df, _ = diagnostics.learning_curve(
            data, replace(stump_params, max_trees=60)
        )
    assert_same_rows(
        short_curve_df.drop("is_best"),
        long_curve_df.where("iteration <= 10").drop("is_best"),
    )
    step_size_sql = (
        "avg(pred_rel - roll_14d_mean) / avg(relative_demand_tomorrow - roll_14d_mean)"
    )
    assert values(
        model.first_trees(1).predict(filter_train_rows(rows)), step_size_sql
    ) == [pytest.approx(0.05)]


def test_empty_training_set_raises_value_error(rows):
    with pytest.raises(
        ValueError, match="no complete feature rows"
    ), build_training_set(rows.where("rain > 9")):
        pass


def test_learning_curve_stops_early_and_returns_best_iteration_model(rows):
    overfit_params = BoostingParams(
        num_leaves=8, min_child_samples=1, learning_rate=0.5, max_trees=60, patience=2
    )
    with build_training_set(filter_train_rows(rows), filter_test_rows(rows)) as data:
        curve_df, best_model = diagnostics.learning_curve(data, overfit_params)
    test_curve = values(curve_df.where("split = 'test'"), "iteration", "rmse")
    assert [iteration for iteration, _ in test_curve] == list(
        range(1, best_model.size + 3)
    )
    assert values(curve_df.where("is_best"), "split", "iteration", "rmse") == [
        (
            "test",
            best_model.size,
            pytest.approx(error(best_model.predict(filter_test_rows(rows)))),
        ),
        (
            "train",
            best_model.size,
            pytest.approx(error(best_model.predict(filter_train_rows(rows)))),
        ),
    ]
    assert min(test_curve, key=lambda point: point[1])[0] == best_model.size
    assert curve_df.where("NOT mae BETWEEN 0 AND rmse").isEmpty()


def test_feature_gains_sum_to_training_error_reduction(rows, workspace):
    train_df = filter_train_rows(rows)
    with build_training_set(train_df) as data:
        model = fit(data, replace(SMALL_BOOSTING_CONFIG, bagging_fraction=1.0))
    workspace.models.save(model, "all rows")
    importance_df = diagnostics.feature_importance(workspace.models.load("all rows"))
    ranked_features = [name for _, name in values(importance_df, "place", "feature")]
    assert ranked_features[:2] == ["district", "temperature_2m"]
    assert ranked_features[3:] == sorted(
        set(MODEL_INPUT_COLUMNS) - {"district", "temperature_2m", "rain"}
    )
    # Gain measures variance reduction only; shifting the mean residual does not require a split.
    residuals = values(model.predict(train_df), f"{TARGET_COLUMN} - pred_rel")
    expected_gain = model.n_train * (
        np.var(values(train_df, TARGET_COLUMN)) - np.var(residuals)
    )
    assert values(importance_df, "sum(gain)", "sum(share)") == [
        pytest.approx((expected_gain, 1))
    ]


def test_sampled_hyperparameters_are_deterministic_distinct_and_in_range():
    samples = tuning.sample_hyperparameters(BoostingParams(), 50)
    assert (
        samples[:5] == tuning.sample_hyperparameters(BoostingParams(), 5)
        and len(set(samples)) == 50
    )
    for params in samples:
        assert (
            20 <= params.num_leaves <= min(500, 2**params.depth)
            and 5 <= params.min_child_samples <= 100
        )
        assert 0.01 <= params.learning_rate <= 0.2
        assert (
            0.5 <= params.feature_fraction <= 1 and 0.5 <= params.bagging_fraction <= 1
        )
        assert (
            1 <= params.bagging_freq <= 7
            and 1e-8 <= params.reg_alpha <= 10
            and 1e-8 <= params.reg_lambda <= 10
        )


def test_tuning_history_flags_only_earliest_best_trial(spark):
    trials = [
        {"trial": number, "rmse": rmse}
        for number, rmse in enumerate((3.0, 2.0, 5.0, 2.0))
    ]
    history_df = tuning.with_running_best(
        create_df_from_records(spark, trials, "trial int, rmse double")
    )
    assert values(history_df, "trial", "best_so_far", "is_best") == [
        (0, 3, False),
        (1, 2, True),
        (2, 2, False),
        (3, 2, False),
    ]


def test_city_model_split_matches_exhaustive_search(rows):
    subset_df = rows.where("district = 'A' AND month(date) = 9")
    stump_params = replace(
        SMALL_BOOSTING_CONFIG,
        num_leaves=2,
        max_trees=1,
        learning_rate=1.0,
        bagging_fraction=1.0,
        min_child_samples=4,
    )
    scored_pdf = fit_cities(subset_df, [stump_params]).predict(subset_df).toPandas()
    min_sse = min(
        sum(
            np.var(side) * len(side)
            for side in np.split(
                scored_pdf.sort_values(name)[TARGET_COLUMN].to_numpy(), [split_index]
            )
        )
        for name in ("temperature_2m", "rain")
        for split_index in range(4, len(scored_pdf) - 3)
    )
    assert np.sum(
        (scored_pdf.pred_rel - scored_pdf[TARGET_COLUMN]) ** 2
    ) == pytest.approx(min_sse)


def test_models_match_mllib_without_subsampling(rows, monkeypatch):
    monkeypatch.setattr(growing, "_PASSES_PER_RUN", 4)
    discrete_cols = {
        "temperature_2m": F.round("temperature_2m"),
        "rain": F.round("rain", 1),
    }
    train_df = rows.where("date < DATE'2025-09-21'").withColumns(discrete_cols)
    params = replace(
        SMALL_BOOSTING_CONFIG,
        num_leaves=4,
        bagging_fraction=1.0,
        min_child_samples=3,
        staggered=False,
    )
    indexed_df = (
        StringIndexer(inputCol="district", outputCol="index")
        .fit(train_df)
        .transform(train_df)
    )
    mllib_df = VectorAssembler(
        inputCols=["index", *discrete_cols], outputCol="features"
    ).transform(indexed_df)
    mllib_df = mllib_df.withColumn("pred_rel", F.col("roll_14d_mean"))
    for _ in range(params.max_trees):
        labelled_df = mllib_df.withColumn(
            "label", F.col(TARGET_COLUMN) - F.col("pred_rel")
        )
        tree_output_df = (
            DecisionTreeRegressor(maxDepth=2, minInstancesPerNode=3)
            .fit(labelled_df)
            .transform(mllib_df)
        )
        mllib_df = tree_output_df.withColumn(
            "pred_rel", F.expr("pred_rel + 0.7 * prediction")
        ).drop("prediction")
    expected = [row[-1] for row in values(mllib_df, *DISTRICT_DAY_KEY, "pred_rel")]
    with build_training_set(train_df) as data:
        models = (fit(data, params), fit_cities(train_df, [params]))
    for model in models:
        actual = [
            row[-1]
            for row in values(model.predict(train_df), *DISTRICT_DAY_KEY, "pred_rel")
        ]
        assert actual == pytest.approx(expected, abs=1e-5)


@pytest.mark.parametrize("broadcast_splits", [0, 1000])
def test_early_stopping_selects_best_iteration_per_city(
    spark, monkeypatch, broadcast_splits
):
    monkeypatch.setattr(growing, "_PASSES_PER_RUN", 3)
    monkeypatch.setattr(growing, "_BROADCAST_SPLITS", broadcast_splits)
    # Predictions start at 1 and each tree halves the residual to the training target of 17,
    # so they match the test targets after one tree (9) or three trees (15).
    df = make_modelling_df(spark, make_synthetic_demand(1) + make_synthetic_demand(2))
    df = df.withColumn(
        TARGET_COLUMN, F.expr("IF(split = 'train', 17D, IF(city_id = 1, 9D, 15D))")
    )
    params = BoostingParams(num_leaves=2, learning_rate=0.5, max_trees=200, patience=2)
    assert values(fit_cities(df, [params]).models, "city_id", "size", "error") == [
        (1, 1, 0),
        (2, 3, 0),
    ]


def test_city_models_are_independent_of_block_size_and_other_cities(
    spark, workspace, monkeypatch
):
    inverse_effect_records = make_synthetic_demand(2, warmth=-3.0, days=200)
    test_only_records = make_synthetic_demand(3, start="2026-01-05", days=4)
    df = make_modelling_df(
        spark,
        make_synthetic_demand(1)
        + inverse_effect_records
        + test_only_records
        + make_synthetic_demand(4, days=1),
    )
    workspace.city_models.save(
        fit_cities(
            df,
            [
                replace(SMALL_BOOSTING_CONFIG, num_leaves=2, max_trees=1),
                SMALL_BOOSTING_CONFIG,
            ],
        )
    )
    models = workspace.city_models.load()
    scored_df = models.predict(filter_test_rows(df))
    metrics_df = scored_df.groupBy("city_id", "n_train").agg(
        *metric_aggregates("n", "rmse_rel")
    )
    actual = values(metrics_df, "city_id", "n_train", "n", "rmse_rel < 0.5")
    assert actual == [(1, 366, 174, True), (2, 366, 234, True)]
    assert values(
        cities_without_model(models, filter_test_rows(df)), "city_id", "rows"
    ) == [(3, 12)]
    with pytest.raises(KeyError):
        workspace.city_models.load(3)

    first_city_predictions = scored_df.where("city_id = 1").toArrow()
    assert_same_rows(
        workspace.city_models.load(1).predict(filter_test_rows(df)),
        first_city_predictions,
    )
    monkeypatch.setattr(binning, "_FEWEST_TASK_ROWS", 200)
    monkeypatch.setattr(growing, "_BROADCAST_SPLITS", 0)
    no_broadcast_df = fit_cities(df, [SMALL_BOOSTING_CONFIG], block_rows=50).predict(
        filter_test_rows(df)
    )
    assert_same_rows(no_broadcast_df.where("city_id = 1"), first_city_predictions)
    single_city_model = fit_cities(
        df.where("city_id = 1").repartition(5, "rain"),
        [SMALL_BOOSTING_CONFIG],
        block_rows=100,
    )
    assert_same_rows(
        single_city_model.predict(filter_test_rows(df)), first_city_predictions
    )


def test_small_cities_do_not_trigger_a_spark_job_per_tree(spark):
    df = make_modelling_df(spark, make_synthetic_demand(1) + make_synthetic_demand(2))
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    job_ids_before = set(get_job_ids())
    city_models = fit_cities(
        filter_train_rows(df), [BoostingParams(num_leaves=2, max_trees=60)]
    )
    assert len(set(get_job_ids()) - job_ids_before) < 60
    assert values(city_models.models, "size") == [60, 60]


def test_fingerprint_is_cached_and_independent_of_block_size(spark, rows):
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    with build_training_set(filter_train_rows(rows)) as data, build_training_set(
        filter_train_rows(rows), block_rows=50
    ) as multi_block_data:
        assert data.fingerprint() == multi_block_data.fingerprint()
        job_ids_before = set(get_job_ids())
        assert (
            data.fingerprint() == multi_block_data.fingerprint()
            and set(get_job_ids()) <= job_ids_before
        )
