"""Regression trees stored as tables: split finding from histograms, and SQL for tree traversal.

A tree has one row per split. The root is ``node`` 1, and node ``n`` has the children ``2n`` and ``2n + 1``.
A row goes to the right child if its ``input`` feature exceeds the ``threshold`` or, for the district, is one of
the ``categories``. ``sizes``, ``totals`` and ``values`` hold both children's row counts, residual
sums and predictions. A node with a null ``input`` routes all its rows to the left child.

Every table has a ``model`` column, so one query can handle any number of models.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Row

from spokecast.forecasting.boosting import BoostingParams

SPLIT_SCHEMA = (
    "node int, input int, threshold float, categories array<float>, "
    "sizes array<bigint>, totals array<double>, values array<double>"
)
SPLIT_COLUMNS = tuple(field.split()[0] for field in SPLIT_SCHEMA.split(", "))
TREES_SCHEMA = f"model bigint, tree int, {SPLIT_SCHEMA}"

# Gains below this are floating-point noise.
_MIN_SPLIT_GAIN = 1e-9


def quantize_sql(value: str) -> str:
    """Return SQL that rounds to a multiple of 2 ** -24, so that sums are exact and independent of order."""
    return f"rint(({value}) * {2**24}D) / {2**24}D"


def quantize_array(values: np.ndarray) -> np.ndarray:
    """Round an array to multiples of 2 ** -24; the NumPy equivalent of ``quantize_sql``."""
    return np.rint(values * 2**24) / 2**24


def split_dtype(n_categories: int) -> np.dtype:
    """Return the NumPy dtype of a split. ``listed`` is a mask over the model's categories, and a null ``input`` is -1."""
    condition_fields = [
        ("input", "i4"),
        ("threshold", "f4"),
        ("listed", "?", (n_categories,)),
    ]
    child_fields = [("sizes", "i8", 2), ("totals", "f8", 2), ("values", "f8", 2)]
    return np.dtype([("tree", "i4"), ("node", "i4"), *condition_fields, *child_fields])


def find_best_splits(
    histogram: np.ndarray,
    edges: Sequence[np.ndarray],
    boosting: BoostingParams,
    tree: int,
    first_node: int,
) -> np.ndarray:
    """Find each node's split with the largest reduction in regularised squared error. Ties go to the first.

    Districts are sorted by their mean residual in the node, which reduces the categorical split to a threshold search.

    Args:
        histogram: Row counts and residual sums, by node and by bin of the features sampled for the tree.
        edges: The bin edges of all the model's features.
        boosting: The regularisation terms, learning rate and minimum leaf size.
        tree: The tree number.
        first_node: The number of the first node; the others are numbered consecutively.
    """

    def soft_threshold(totals: np.ndarray) -> np.ndarray:
        return np.maximum(np.abs(totals) - boosting.reg_alpha, 0)

    def score(sums: np.ndarray) -> np.ndarray:
        return soft_threshold(sums[1]) ** 2 / (sums[0] + boosting.reg_lambda)

    features = boosting.inputs_of(tree)
    n_categories = len(edges[0])
    feature_ends = np.cumsum([len(edges[feature]) for feature in features])
    node_sums = histogram[:, :, : feature_ends[0]].sum(axis=2)
    # Skip nodes with too few rows for two leaves, which is most nodes deep in a small model's trees.
    splittable = np.flatnonzero(node_sums[0] >= 2 * boosting.min_child_samples)
    bin_sums = histogram.take(splittable, axis=1)
    parent_sums = node_sums[:, splittable, None]
    node_indices = np.arange(len(splittable))
    with np.errstate(divide="ignore", invalid="ignore"):
        if features[0] == 0:
            category_order = np.argsort(
                bin_sums[1, :, :n_categories] / bin_sums[0, :, :n_categories],
                axis=1,
                kind="stable",
            )
            bin_sums[:, :, :n_categories] = bin_sums[
                :, node_indices[:, None], category_order
            ]
        # Subtract the node totals so that the cumulative sums reset at each feature boundary.
        bin_sums[:, :, feature_ends[:-1]] -= parent_sums
        low_sums = bin_sums.cumsum(axis=2)
        high_sums = parent_sums - low_sums
        has_min_samples = (
            np.minimum(low_sums[0], high_sums[0]) >= boosting.min_child_samples
        )
        gains = np.where(
            has_min_samples, score(low_sums) + score(high_sums) - score(parent_sums), 0
        )
    best_bins = gains.argmax(axis=1)
    best_features = np.where(
        gains[node_indices, best_bins] > _MIN_SPLIT_GAIN,
        np.array(features)[np.searchsorted(feature_ends, best_bins, "right")],
        -1,
    )
    low_sums = low_sums[:, node_indices, best_bins]
    high_sums = high_sums[:, node_indices, best_bins]
    # List the districts on the side with fewer rows, so that unseen districts default to the larger child.
    is_low_listed = (best_features == 0) & (low_sums[0] < high_sums[0])
    child_sums = np.zeros((*node_sums.shape, 2))
    child_sums[:, splittable, 1] = np.where(
        best_features < 0, 0, np.where(is_low_listed, low_sums, high_sums)
    )
    child_sums[:, :, 0] = node_sums - child_sums[:, :, 1]
    sizes, totals = child_sums

    splits = np.zeros(len(sizes), split_dtype(n_categories))
    thresholds = np.concatenate([edges[feature] for feature in features])
    splits["tree"], splits["node"] = tree, first_node + np.arange(len(splits))
    splits["input"], splits["threshold"] = -1, np.nan
    splits["input"][splittable], splits["threshold"][splittable] = (
        best_features,
        np.where(best_features > 0, thresholds[best_bins], np.nan),
    )
    if 0 in best_features:
        is_present = (histogram[0, splittable, :n_categories] > 0) & (
            best_features == 0
        )[:, None]
        splits["listed"][splittable] = is_present & (
            (category_order.argsort(axis=1) <= best_bins[:, None])
            == is_low_listed[:, None]
        )
    leaf_values = (
        boosting.learning_rate
        * np.sign(totals)
        * soft_threshold(totals)
        / (np.maximum(sizes, 1) + boosting.reg_lambda)
    )
    splits["sizes"], splits["totals"], splits["values"] = (
        sizes,
        totals,
        quantize_array(leaf_values),
    )
    return splits


def splits_to_batch(
    model: int, splits: np.ndarray, categories: np.ndarray
) -> pa.RecordBatch:
    """Convert a model's splits to a record batch with ``TREES_SCHEMA``, dropping empty nodes."""
    splits = splits[splits["sizes"][:, 0] > 0]
    features = splits["input"].copy()
    child_offsets = np.arange(0, 2 * len(splits) + 1, 2, dtype=np.int32)
    category_offsets = np.append(0, splits["listed"].sum(axis=1).cumsum()).astype(
        np.int32
    )
    category_values = categories[splits["listed"].nonzero()[1]]
    return pa.record_batch(
        {
            "model": np.full(len(splits), model),
            "tree": splits["tree"].copy(),
            "node": splits["node"].copy(),
            "input": pa.array(features, mask=features < 0),
            "threshold": pa.array(splits["threshold"].copy(), mask=features <= 0),
            "categories": pa.ListArray.from_arrays(
                category_offsets, category_values, mask=pa.array(features != 0)
            ),
            **{
                name: pa.ListArray.from_arrays(child_offsets, splits[name].flatten())
                for name in ("sizes", "totals", "values")
            },
        }
    )


def tree_heaps_sql(splits_query: str, keys: str) -> str:
    """Return SQL for one ``heap`` array per key, with node ``n``'s split at index ``n``. Tree depth bounds its length."""
    split_struct = "struct(input, threshold, categories, values)"
    return f"""
        SELECT {keys}, transform(sequence(0, array_max(map_keys(by_node))), node -> by_node[node]) AS heap
        FROM (SELECT {keys}, map_from_entries(collect_list((node, {split_struct}))) AS by_node FROM ({splits_query}) GROUP BY {keys})
    """


def child_index_sql(split: str) -> str:
    """Return SQL for the index of the child, 0 or 1, to which a split routes a row's ``inputs``."""
    in_categories = f"array_contains({split}.categories, inputs[0])"
    above_threshold = f"inputs[{split}.input] > {split}.threshold"
    return f"IF(coalesce({above_threshold}, {in_categories}), 1, 0)"


def leaf_sum_sql(depth: int | str) -> str:
    """Return SQL that sums the leaf values for a row's ``inputs`` over its ``forest``, an array of heaps of this depth."""
    next_node = f"(node, level) -> 2 * node + {child_index_sql('get(heap, node)')}"
    leaf_value = "node -> nvl(get(heap, shiftright(node, 1)).values[node & 1], 0D)"
    return f"aggregate(forest, 0D, (added, heap) -> added + aggregate(array_repeat(0, {depth}), 1, {next_node}, {leaf_value}))"


def inlined_leaf_sum_sql(splits: Sequence[Row], depth: int) -> str:
    """Return SQL equivalent to ``leaf_sum_sql``, with one model's splits inlined as nested conditions to avoid lookups."""
    splits_by_node = {(split.tree, split.node): split for split in splits}

    def subtree_sql(tree: int, node: int) -> str:
        split = splits_by_node.get((tree, node))
        if split is None:
            return "0D"
        if node.bit_length() == depth:
            left, right = (f"double('{value}')" for value in split["values"])
        else:
            left = subtree_sql(tree, 2 * node)
            right = subtree_sql(tree, 2 * node + 1)
        if split.threshold is not None:
            return f"IF(inputs[{split.input}] > float('{split.threshold}'), {right}, {left})"
        category_list = ", ".join(f"{category}F" for category in split.categories or ())
        return (
            f"IF(inputs[0] IN ({category_list}), {right}, {left})"
            if category_list
            else left
        )

    tree_exprs = ", ".join(
        subtree_sql(tree, node) for tree, node in sorted(splits_by_node) if node == 1
    )
    return f"aggregate(array({tree_exprs}), 0D, (added, leaf) -> added + leaf)"
