"""Brute-force gradient boosting reference that evaluates every threshold and district subset on unbinned rows."""

from itertools import combinations

import numpy as np
import pandas as pd

from spokecast.forecasting.boosting import BASELINE_COLUMN, BoostingParams
from spokecast.schemas import MODEL_INPUT_COLUMNS, TARGET_COLUMN


def reference_predictions(
    pdf: pd.DataFrame, params: BoostingParams
) -> list[np.ndarray]:
    """Return the cumulative predictions after each tree. The ``draws`` column holds one random number per bag."""
    baseline = pdf[BASELINE_COLUMN].to_numpy()
    label = (pdf[TARGET_COLUMN] - pdf[BASELINE_COLUMN]).to_numpy()
    # For each tree, its predictions at each successive depth.
    trees: list[list[np.ndarray]] = []
    for tree_number in range(1, params.max_trees + 1):
        draws = np.stack(pdf.draws)[:, (tree_number - 1) // params.bagging_freq]
        in_bag = (pdf.split == "train").to_numpy() & (draws < params.bagging_fraction)
        feature_names, nodes, level_predictions = (
            [MODEL_INPUT_COLUMNS[i] for i in params.inputs_of(tree_number)],
            [np.ones(len(pdf), bool)],
            [],
        )
        for level in range(params.depth):
            tree_depths = [
                level + age * params.lead for age in range(len(trees), 0, -1)
            ]
            residuals = label - sum(
                tree[:depth][-1] for tree, depth in zip(trees, tree_depths)
            )
            nodes = [
                child
                for node in nodes
                for child in _find_best_split(
                    pdf[feature_names], node, in_bag, residuals, params
                )
            ]
            leaf_values = sum(
                node * _compute_leaf_value(residuals[node & in_bag], params)
                for node in nodes
            )
            level_predictions.append(params.learning_rate * leaf_values)
        trees.append(level_predictions)
    return list(baseline + np.cumsum([tree[-1] for tree in trees], axis=0))


def _compute_leaf_value(residuals: np.ndarray, params: BoostingParams) -> float:
    total = residuals.sum()
    return (total - np.clip(total, -params.reg_alpha, params.reg_alpha)) / (
        len(residuals) + params.reg_lambda
    )


def _find_best_split(
    features: pd.DataFrame,
    node: np.ndarray,
    in_bag: np.ndarray,
    residuals: np.ndarray,
    params: BoostingParams,
):
    def leaf_loss(leaf: np.ndarray) -> float:
        value = _compute_leaf_value(residuals[leaf & in_bag], params)
        penalty = 2 * params.reg_alpha * abs(value) + params.reg_lambda * value**2
        return np.sum((residuals[leaf & in_bag] - value) ** 2) + penalty

    candidates = [[node]]
    for name, column in features.items():
        distinct_values = sorted(set(column[node & in_bag]))
        if name == "district":
            subsets = (
                subset
                for size in range(1, len(distinct_values))
                for subset in combinations(distinct_values, size)
            )
            masks = [column.isin(subset).to_numpy() for subset in subsets]
            masks = [
                mask
                for mask in masks
                if 2 * np.sum(mask & node & in_bag) <= np.sum(node & in_bag)
            ]
        else:
            masks = [(column > threshold).to_numpy() for threshold in distinct_values]
        splits = ([node & ~mask, node & mask] for mask in masks)
        candidates += [
            split
            for split in splits
            if min(np.sum(child & in_bag) for child in split)
            >= params.min_child_samples
        ]
    return min(candidates, key=lambda leaves: round(sum(map(leaf_loss, leaves)), 9))
