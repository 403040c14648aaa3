"""Histogram-based gradient boosting over blocks of binned rows, for one model or many at once.

MLlib's boosting has no leaf regularisation, has no early-stopping patience, and fits one model at a
time. Here each pass joins the splits found so far to the blocks, and tasks sum the residuals by node, feature and
bin. Only these histograms are shuffled; they are merged by node to select the next level of every unfinished
tree. A model that fits in a single block needs no shuffle, so one task runs all of its passes.

Hold-out rows are routed through the trees but excluded from the histograms, so the errors after each tree can be
computed from the running residuals.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokecast.forecasting.binning import TrainingSet, write_blocks
from spokecast.forecasting.blocks import BLOCKS_SCHEMA, EDGES_FIELD, Block, iter_rows
from spokecast.forecasting.boosting import BoostingParams, Frontier
from spokecast.forecasting.trees import (
    TREES_SCHEMA,
    find_best_splits,
    splits_to_batch,
    split_dtype,
)
from spokecast.session import run_concurrently, new_scratch_path, stored
from spokecast.sources.files import delete_path
from spokecast.sources.tables import create_df_from_records

# Checkpoint interval, in passes. Writing out the residuals saves later passes from replaying finished trees,
# and early-stopped models are dropped at the same time.
_PASSES_PER_RUN = 16
# Broadcast the splits if all models together can produce at most this many per pass (about 100 bytes each).
_BROADCAST_SPLITS = 20_000
# Number of nodes whose histograms are merged in one group.
_NODES_PER_GROUP = 16

_ERRORS_SCHEMA = (
    "model bigint, iteration int, is_train boolean, n bigint, rmse double, mae double"
)
_ERROR_SUMS_FIELD = "sums array<struct<iteration: bigint, is_train: boolean, n: bigint, absolute: double, squared: double>>"
_ERROR_SUM_TYPES = {
    "iteration": "int64",
    "is_train": "bool",
    "n": "int64",
    "absolute": "double",
    "squared": "double",
}
_ARROW_TYPES = {"sums": pa.list_(pa.struct(_ERROR_SUM_TYPES))}
_HISTOGRAMS_SCHEMA = (
    f"model bigint, tree bigint, first_node bigint, {EDGES_FIELD}, histogram binary"
)
# A model's serialised ``splits``; ``tree`` is the highest tree number they cover.
_PACKED_SPLITS_SCHEMA = (
    "model bigint, tree bigint, categories array<float>, splits binary"
)

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class TrainingResult:
    """Training output for all models in a training set. It may include a few trees past their stopping points.

    Attributes:
        splits: The ``SPLIT_COLUMNS`` per ``model`` and ``tree``. Trees are numbered from 1.
        errors: ``n``, ``rmse`` and ``mae`` per ``model``, ``iteration`` and value of ``is_train``.
        stops: Each model's stopping point, as returned by ``find_stopping_points``.
    """

    splits: DataFrame
    errors: DataFrame
    stops: DataFrame


def find_stopping_points(errors: DataFrame, patience: int) -> DataFrame:
    """Apply early stopping to each model's hold-out errors. Without any, every tree counts as an improvement.

    Returns:
        One row per ``model``, with the earliest iteration with the lowest error (``size``), its ``rmse``, the
        ``last`` iteration evaluated, and whether patience ran out at that iteration (``stalled``).
    """
    holdout_errors = errors.groupBy("model", "iteration").agg(
        F.expr("max(IF(is_train, NULL, rmse)) AS rmse")
    )
    window = Window.partitionBy("model").orderBy("iteration")
    running_best = F.expr(
        "min(struct(nvl(rmse, -iteration) AS loss, iteration AS size, rmse))"
    ).over(window)
    candidates = holdout_errors.withColumn("best", running_best).withColumn(
        "stalled", F.expr(f"iteration - best.size >= {patience}")
    )
    stop_sql = "max_by(struct(best.size, best.rmse, iteration AS last, stalled), (stalled, IF(stalled, -1, 1) * iteration))"
    return (
        candidates.groupBy("model")
        .agg(F.expr(f"{stop_sql} AS point"))
        .select("model", "point.*")
    )


def grow(data: TrainingSet, boosting: BoostingParams) -> TrainingResult:
    """Train every model until it reaches the maximum number of trees or stops early."""
    folder = new_scratch_path(data.models.sparkSession, "growth")
    if data.n_divided < max(data.n_models, 1):
        trained_df = (
            data.blocks.filter("whole")
            .mapInArrow(
                partial(_train_single_block_models, boosting),
                f"{_PACKED_SPLITS_SCHEMA}, {_ERROR_SUMS_FIELD}",
            )
            .persist()
        )
        try:
            _unpack_splits(trained_df).write.parquet(f"{folder}/splits")
            _aggregate_errors(trained_df).write.parquet(f"{folder}/errors")
        finally:
            trained_df.unpersist()
    if data.n_divided:
        _train_multi_block_models(data, boosting, folder)
    return _load_training_result(data, boosting, folder)


def _load_training_result(
    data: TrainingSet, boosting: BoostingParams, folder: str
) -> TrainingResult:
    spark = data.models.sparkSession
    splits = spark.read.schema(TREES_SCHEMA).parquet(f"{folder}/splits")
    errors = spark.read.schema(_ERRORS_SCHEMA).parquet(f"{folder}/errors")
    return TrainingResult(
        splits, errors, find_stopping_points(errors, boosting.patience)
    )


def _train_multi_block_models(
    data: TrainingSet, boosting: BoostingParams, folder: str
) -> None:
    """Train the models that span several blocks, appending to the ``splits`` and ``errors`` tables in ``folder``."""
    spark = data.blocks.sparkSession
    frontiers = list(boosting.fronts())
    checkpoint_paths = []
    blocks = data.blocks.filter("NOT whole")
    pending_splits = create_df_from_records(spark, [], _PACKED_SPLITS_SCHEMA)
    for start in range(0, len(frontiers), _PASSES_PER_RUN):
        run_frontiers = frontiers[start : start + _PASSES_PER_RUN]
        checkpoint_path = (
            f"{folder}/rows-{start}"
            if start + len(run_frontiers) < len(frontiers)
            else None
        )
        pending_splits = _run_passes(
            data,
            boosting,
            blocks,
            pending_splits,
            run_frontiers,
            folder,
            checkpoint_path,
        )
        if checkpoint_paths:
            delete_path(spark, checkpoint_paths.pop())
        if checkpoint_path is None:
            break
        checkpoint_paths.append(checkpoint_path)
        blocks = _filter_active_blocks(
            data,
            _load_training_result(data, boosting, folder),
            spark.read.schema(BLOCKS_SCHEMA).parquet(checkpoint_path),
        )
        if blocks is None:
            delete_path(spark, checkpoint_path)
            break


def _run_passes(
    data: TrainingSet,
    boosting: BoostingParams,
    blocks: DataFrame,
    found: DataFrame,
    frontiers: Sequence[Frontier],
    folder: str,
    state: str | None,
) -> DataFrame:
    """Extend the splits in ``found`` by one pass per frontier, write the finished trees, and return the other splits.

    If ``state`` is given, the blocks are checkpointed to that path with the finished trees subtracted from the residuals.
    """
    spark = blocks.sparkSession
    use_broadcast = (
        data.n_divided == 1 or data.n_divided * 2**boosting.depth <= _BROADCAST_SPLITS
    )
    if data.n_models > 1:
        blocks = blocks.repartition(data.tasks, "model", "block").persist()

    def join_splits(splits: DataFrame) -> DataFrame:
        splits_per_model = splits.groupBy("model").agg(
            F.collect_list("splits").alias("found")
        )
        if use_broadcast:
            return blocks.join(F.broadcast(splits_per_model), "model", "left")
        block_ids_sql = "explode(sequence(0L, blocks - 1)) AS block"
        replicated_splits = splits_per_model.join(data.models, "model").selectExpr(
            "model", "found", block_ids_sql
        )
        partitioned_splits = replicated_splits.repartition(data.tasks, "model", "block")
        return blocks.join(
            partitioned_splits.hint("shuffle_hash"), ["model", "block"], "left"
        )

    def select_group_splits(
        histograms: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield _select_splits(boosting, histograms)

    try:
        for front in frontiers:
            sums = join_splits(found).mapInArrow(
                partial(_build_histograms, boosting, front), _HISTOGRAMS_SCHEMA
            )
            found = (
                sums.groupBy("model", "tree", "first_node")
                .applyInArrow(select_group_splits, _PACKED_SPLITS_SCHEMA)
                .union(found)
            )
            found = (
                spark.createDataFrame(found.toArrow()).coalesce(1)
                if use_broadcast
                else stored(found, "splits")
            )
        is_finished = F.col("tree") <= max(
            front.get(boosting.depth - 1, 0) for front in frontiers
        )
        joined_df = join_splits(found.filter(is_finished))
        sums = joined_df.mapInArrow(
            partial(_compute_error_sums, boosting), f"model bigint, {_ERROR_SUMS_FIELD}"
        )
        tables = {
            "splits": _unpack_splits(found.filter(is_finished)),
            "errors": _aggregate_errors(sums),
        }
        writes = [
            partial(table.write.parquet, f"{folder}/{name}", "append")
            for name, table in tables.items()
        ]
        if state:
            writes.append(
                partial(
                    write_blocks,
                    joined_df.mapInArrow(
                        partial(_update_residuals, boosting), BLOCKS_SCHEMA
                    ),
                    state,
                )
            )
        run_concurrently(spark, writes)
        return found.filter(~is_finished)
    finally:
        blocks.unpersist()


def _filter_active_blocks(
    data: TrainingSet, result: TrainingResult, blocks: DataFrame
) -> DataFrame | None:
    """Return the blocks of models that have not stopped early, or ``None`` if all have."""
    stalled_models = stored(
        result.stops.filter("stalled")
        .join(data.models.filter("blocks > 1"), "model")
        .select("model")
    )
    n_stalled = stalled_models.count()
    if n_stalled == data.n_divided:
        return None
    return blocks.join(stalled_models, "model", "left_anti") if n_stalled else blocks


def _unpack_splits(found: DataFrame) -> DataFrame:
    def unpack(batches: Batches) -> Batches:
        for row in iter_rows(batches):
            splits = np.frombuffer(row["splits"], split_dtype(len(row["categories"])))
            yield splits_to_batch(
                row["model"], splits, np.array(row["categories"], np.float32)
            )

    return found.select("model", "categories", "splits").mapInArrow(
        unpack, TREES_SCHEMA
    )


def _aggregate_errors(sums: DataFrame) -> DataFrame:
    mae = "sum(absolute) / sum(n)"
    # Clamp so that rounding the squared errors cannot push the RMSE below the MAE.
    rmse = f"greatest(sqrt(sum(squared) / sum(n)), {mae})"
    return (
        sums.select("model", F.inline("sums"))
        .groupBy("model", F.expr("int(iteration) AS iteration"), "is_train")
        .agg(F.sum("n").alias("n"), F.expr(f"{rmse} AS rmse"), F.expr(f"{mae} AS mae"))
    )


def _replay_splits(
    block: Block, found: Sequence[bytes] | None, depth: int
) -> Iterator[int]:
    """Route a block's rows through the splits found so far, yielding the number of each finished tree."""
    splits = np.frombuffer(b"".join(found or []), split_dtype(len(block.edges[0])))
    splits = splits[np.lexsort((splits["node"], splits["tree"]))]
    for tree, root_index, n_nodes in np.transpose(
        np.unique(splits["tree"], return_index=True, return_counts=True)
    ).tolist():
        block.enter(tree, splits[root_index : root_index + n_nodes])
        if n_nodes.bit_length() == depth:
            block.finish(tree)
            yield tree


def _restore_block(row: dict, depth: int) -> Block:
    block = Block(row)
    list(_replay_splits(block, row.pop("found"), depth))
    return block


def _build_histograms(
    boosting: BoostingParams, front: Frontier, batches: Batches
) -> Batches:
    """Build a partition's partial histograms for one pass, pre-aggregating consecutive blocks of the same model."""
    for model, rows in groupby(iter_rows(batches), itemgetter("model")):
        histograms = dict.fromkeys(front, 0)
        for row in rows:
            block = _restore_block(row, boosting.depth)
            for level, tree in front.items():
                histograms[level] += block.histogram(boosting, tree, level)
        for level, tree in front.items():
            for offset in range(0, 2**level, _NODES_PER_GROUP):
                group = {
                    "model": model,
                    "tree": tree,
                    "first_node": 2**level + offset,
                    "edges": block.edges,
                }
                yield _single_row_batch(
                    **group,
                    histogram=histograms[level][
                        :, offset : offset + _NODES_PER_GROUP
                    ].tobytes(),
                )


def _select_splits(boosting: BoostingParams, histograms: Batches) -> pa.RecordBatch:
    """Merge the partial histograms of a group of nodes and select each node's best split."""
    merged_histogram = 0
    for row in iter_rows(histograms):
        merged_histogram += np.frombuffer(row["histogram"])
    edges = [np.array(feature_edges, np.float32) for feature_edges in row["edges"]]
    n_nodes = min(row["first_node"], _NODES_PER_GROUP)
    splits = find_best_splits(
        merged_histogram.reshape(2, n_nodes, -1),
        edges,
        boosting,
        row["tree"],
        row["first_node"],
    )
    return _single_row_batch(
        model=row["model"],
        tree=row["tree"],
        categories=edges[0],
        splits=splits.tobytes(),
    )


def _compute_error_sums(boosting: BoostingParams, batches: Batches) -> Batches:
    for row in iter_rows(batches):
        block = Block(row)
        for tree in _replay_splits(block, row["found"], boosting.depth):
            yield _single_row_batch(
                model=row["model"],
                sums=[{"iteration": tree} | stats for stats in block.error_sums()],
            )


def _update_residuals(boosting: BoostingParams, batches: Batches) -> Batches:
    for row in iter_rows(batches):
        block = _restore_block(row, boosting.depth)
        yield _single_row_batch(
            **row | {"edges": block.edges, "left": block.left.tobytes()}
        )


def _train_single_block_models(boosting: BoostingParams, batches: Batches) -> Batches:
    """Train each single-block model within one task, yielding its splits and error sums."""
    for row in iter_rows(batches):
        block, packed_splits, error_sums, best = Block(row), [], [], (math.inf, 1)
        for front in boosting.fronts():
            histograms = {
                level: block.histogram(boosting, tree, level)
                for level, tree in front.items()
            }
            for level, tree in front.items():
                splits = find_best_splits(
                    histograms[level], block.edges, boosting, tree, 2**level
                )
                block.descend(tree, splits)
                packed_splits.append(splits[splits["sizes"][:, 0] > 0].tobytes())
            if tree := front.get(boosting.depth - 1):
                block.finish(tree)
                error_sums += [
                    {"iteration": tree} | stats for stats in block.error_sums()
                ]
                is_train, n, absolute_sum, squared_sum = itemgetter(
                    "is_train", "n", "absolute", "squared"
                )(error_sums[-1])
                best = min(
                    best,
                    (
                        (
                            -tree
                            if is_train
                            else max(math.sqrt(squared_sum / n), absolute_sum / n)
                        ),
                        tree,
                    ),
                )
                if tree - best[1] >= boosting.patience:
                    break
        yield _single_row_batch(
            model=row["model"],
            tree=tree,
            categories=block.edges[0],
            splits=b"".join(packed_splits),
            sums=error_sums,
        )


def _single_row_batch(**columns: object) -> pa.RecordBatch:
    return pa.record_batch(
        {
            name: pa.array([value], _ARROW_TYPES.get(name))
            for name, value in columns.items()
        }
    )
