"""Gradient boosting hyperparameters and the tree growth schedule."""

import math
import random
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

from spokecast.schemas import MODEL_INPUT_COLUMNS

# Boosting starts from this feature, so even a few low-rate iterations improve on a district's rolling mean.
BASELINE_COLUMN = "roll_14d_mean"

# Maps each level processed in one pass over the data to the index of the tree currently at that level.
Frontier = dict[int, int]


@lru_cache(maxsize=2**12)
def _sample_features(seed: int, tree: int, count: int) -> tuple[int, ...]:
    return tuple(
        random.Random(f"{seed}/{tree}").sample(range(len(MODEL_INPUT_COLUMNS)), count)
    )


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters of a gradient-boosted tree model.

    Attributes:
        num_leaves: Leaves per tree; trees grow level-wise to the depth needed for this many leaves.
        learning_rate: The shrinkage factor applied to each tree.
        feature_fraction: The fraction of features randomly sampled for each tree.
        bagging_fraction: The fraction of rows randomly sampled for bagging.
        bagging_freq: The number of consecutive trees that share one row sample.
        min_child_samples: The minimum number of in-bag rows in a leaf.
        reg_alpha: The L1 penalty on leaf values.
        reg_lambda: The L2 penalty on leaf values.
        seed: The random seed for row and feature sampling.
        max_trees: The maximum number of trees.
        patience: Stop early after this many consecutive trees without an improvement in holdout error.
        staggered: Whether to pipeline training, starting a tree before earlier ones finish; see ``lead``. Its
            splits then use residuals from the partially grown trees, and its leaf values from the finished ones.
    """

    num_leaves: int = 63
    learning_rate: float = 0.05
    feature_fraction: float = 0.8
    bagging_fraction: float = 0.8
    bagging_freq: int = 1
    min_child_samples: int = 20
    reg_alpha: float = 0.0
    reg_lambda: float = 0.0
    seed: int = 42
    max_trees: int = 1000
    patience: int = 50
    staggered: bool = True

    def __post_init__(self):
        counts = (
            self.num_leaves - 1,
            self.bagging_freq,
            self.min_child_samples,
            self.max_trees,
            self.patience,
        )
        if min(self.learning_rate, *counts) <= 0:
            raise ValueError(
                f"A tree needs two leaves, and the rate and all other counts must be positive: {self}"
            )

    @property
    def depth(self) -> int:
        """The minimum tree depth needed for ``num_leaves`` leaves."""
        return math.ceil(math.log2(self.num_leaves))

    @property
    def lead(self) -> int:
        """The level offset between consecutive trees, which is also the number of passes over the data per tree.

        This is 1 at typical learning rates. Higher rates increase the offset, so that the learning rates of the
        unfinished trees preceding any tree sum to less than 1.
        """
        return (
            min(math.ceil(self.depth * self.learning_rate), self.depth)
            if self.staggered
            else self.depth
        )

    def inputs_of(self, tree: int) -> list[int]:
        """Return the indices of the features sampled for a tree. Tree indices are 1-based."""
        n_features = max(round(self.feature_fraction * len(MODEL_INPUT_COLUMNS)), 1)
        return sorted(_sample_features(self.seed, tree, n_features))

    def bag_of(self, tree: int) -> int:
        """Return the index of the bagging sample that a tree is trained on."""
        return (tree - 1) // self.bagging_freq

    def fronts(self) -> Iterator[Frontier]:
        """Yield the frontier for each pass over the data, until all ``max_trees`` trees are finished."""
        lead = self.lead
        for pass_idx in range((self.max_trees - 1) * lead + self.depth):
            tree_by_level = {
                level: (pass_idx - level) // lead + 1
                for level in range(pass_idx % lead, self.depth, lead)
            }
            yield {
                level: tree
                for level, tree in tree_by_level.items()
                if 1 <= tree <= self.max_trees
            }
