"""Training must not repeat work that scales with the row count. All test data is synthetic."""

from dataclasses import replace

import numpy as np
import pytest

from spokecast.forecasting import growing
from spokecast.forecasting.binning import build_training_set
from spokecast.forecasting.blocks import Block
from spokecast.forecasting.per_city import fit_cities
from spokecast.forecasting.trees import find_best_splits
from spokecast.operators.modelling import filter_test_rows, filter_train_rows
from spokecast.plans import training
from tests.builders import day, values
from tests.reads import track_row_reads
from tests.test_forecasting import (
    SMALL_BOOSTING_CONFIG,
    make_modelling_df,
    make_synthetic_demand,
)


def test_small_cities_are_scanned_once_to_count_and_once_to_pack(spark):
    modelling_df, rows_read = track_row_reads(
        make_modelling_df(spark, make_synthetic_demand(1) + make_synthetic_demand(2))
    )
    assert values(
        fit_cities(modelling_df, [SMALL_BOOSTING_CONFIG]).models, "city_id", "n_train"
    ) == [(1, 366), (2, 366)]
    assert rows_read.value == 2 * 1080


def test_restore_block_reaches_same_leaves_without_lookups_in_top_tree_levels(
    spark, monkeypatch
):
    modelling_df = make_modelling_df(spark, make_synthetic_demand())
    deep_config = replace(SMALL_BOOSTING_CONFIG, num_leaves=128, min_child_samples=2)
    with build_training_set(
        filter_train_rows(modelling_df).filter("district != 'C' AND rain < 0.9"),
        filter_test_rows(modelling_df),
    ) as training_set:
        (block_row,) = training_set.blocks.toArrow().to_pylist()
    expected_block = Block(block_row)
    serialized_splits = []
    lookup_sizes = []
    original_descend = Block.descend
    for level in range(deep_config.depth):
        splits = find_best_splits(
            expected_block.histogram(deep_config, 1, level),
            expected_block.edges,
            deep_config,
            1,
            2**level,
        )
        expected_block.descend(1, splits)
        serialized_splits.append(splits.tobytes())
    expected_block.finish(1)
    monkeypatch.setattr(
        Block,
        "descend",
        lambda *args: lookup_sizes.append(len(args[-1])) or original_descend(*args),
    )
    assert np.array_equal(
        growing._restore_block(
            block_row | {"found": serialized_splits}, deep_config.depth
        ).left,
        expected_block.left,
    )
    assert lookup_sizes == [32, 64]


@pytest.mark.parametrize(
    "job, passes",
    [
        (training.ensure_serving_model, 3),
        (training.train_default_model, 3),
        (training.run_learning_curve, 2),
        (training.run_feature_importance, 2),
    ],
)
def test_job_reads_train_and_test_rows_in_same_scan(
    spark, workspace, monkeypatch, job, passes
):
    modelling_df, rows_read = track_row_reads(
        make_modelling_df(spark, make_synthetic_demand())
    )
    monkeypatch.setattr(
        training, "stored_modelling_rows", lambda workspace: modelling_df
    )
    job(workspace, SMALL_BOOSTING_CONFIG)
    assert rows_read.value == passes * 540
