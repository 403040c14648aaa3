"""Feature binning, computed once and reused across all trees and tuning trials."""

import math
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokecast.forecasting.blocks import (
    BLOCKS_SCHEMA,
    EDGES_FIELD,
    MAX_BINS,
    VELTKAMP_FACTOR,
    Block,
    iter_rows,
    pack_block,
)
from spokecast.forecasting.boosting import BASELINE_COLUMN
from spokecast.forecasting.trees import quantize_sql
from spokecast.schemas import DISTRICT_DAY_KEY, NUMERIC_INPUT_COLUMNS, TARGET_COLUMN
from spokecast.session import (
    run_concurrently,
    new_scratch_path,
    clone_session,
    distribute_library,
    stored,
)
from spokecast.sources.files import delete_path
from spokecast.sources.tables import create_df_from_records

# Each model's N most frequent districts get their own category. The rest are bucketed by mean label.
OWN_CATEGORIES = 255
# Approximate rows per block, the unit of work distributed to tasks. Does not affect results.
BLOCK_ROWS = 2**15
DISTRICTS_SCHEMA = "model bigint, district string, category float"

# Each pass is a Spark job, so tasks should be neither tiny nor huge.
_FEWEST_TASK_ROWS = 15_000
_MAX_ROWS_PER_TASK = 1_000_000
_LABEL_SQL = quantize_sql(f"{TARGET_COLUMN} - {BASELINE_COLUMN}")
_NUMERIC_INPUTS_SQL = ", ".join(f"float({name})" for name in NUMERIC_INPUT_COLUMNS)

# Training runs the same small query plan hundreds of times, over rows of about 1 MB each.
_FITTING_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.files.maxPartitionBytes": "64m",
    "spark.sql.files.openCostInBytes": "64k",
    "spark.sql.inMemoryColumnarStorage.batchSize": "8",
    "spark.sql.parquet.columnarReaderBatchSize": "8",
    "spark.sql.ui.explainMode": "simple",
}
_BLOCK_PARQUET_OPTIONS = {
    "parquet.block.size": 4 * 2**20,
    "parquet.enable.dictionary": False,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 8,
}


@dataclass(frozen=True)
class TrainingSet:
    """Binned training data for a single global model or for one model per city.

    Attributes:
        blocks: The materialised rows, in the packed format described in ``spokecast.forecasting.blocks``.
        models: The ``n_train``, ``n_holdout`` and number of ``blocks`` for each ``model``.
        districts: The ``category`` of each model's districts.
        n_models: The number of models.
        n_divided: The number of models that span more than one block.
        n_train: The total number of training rows across all models.
        n_holdout: The total number of holdout rows, used for early stopping, across all models.
        tasks: The number of Spark tasks per pass over the data.
    """

    blocks: DataFrame
    models: DataFrame
    districts: DataFrame
    n_models: int
    n_divided: int
    n_train: int
    n_holdout: int
    tasks: int

    @property
    def examples(self) -> DataFrame:
        """Unpacked rows: hashed ``key``, ``is_train``, binned ``inputs`` and ``label`` (target minus baseline)."""
        return self.blocks.mapInArrow(
            _unpack_blocks,
            "key bigint, is_train boolean, inputs array<float>, label double",
        )

    def fingerprint(self) -> str:
        """Return a checksum of the binned rows, independent of order and partitioning. Cached after the first call."""
        return self._fingerprint

    @cached_property
    def _fingerprint(self) -> str:
        hashes = F.xxhash64("key", "is_train", "inputs", "label").cast("decimal(20, 0)")
        return str(self.examples.agg(F.sum(hashes)).first()[0])


class BinningStats(NamedTuple):
    """Aggregates that fully determine categories and bins. Stats of separate datasets can be merged by union.

    Attributes:
        districts: The output of ``aggregate_district_stats`` for all rows.
        values: The output of ``count_input_values`` for the training rows.
    """

    districts: DataFrame
    values: DataFrame


def model_id_column(per_city: bool) -> Column:
    """Return each row's model id: its city id, or 0 for a global model. A literal 0 would force nested loop joins."""
    return F.col("city_id") if per_city else F.pmod(F.xxhash64("city_id"), 1)


def rounded_input_sql(name: str) -> str:
    """Return SQL that rounds a column to a few significant bits (Veltkamp splitting) to reduce its cardinality."""
    scaled = f"{name} * {VELTKAMP_FACTOR}D"
    return f"nanvl({scaled} - ({scaled} - {name}), {name})"


def aggregate_district_stats(rows: DataFrame, *keys: str) -> DataFrame:
    """Compute row count ``n`` and label sum ``total`` by ``model``, ``district``, ``is_train`` and ``keys``."""
    grouped = rows.groupBy("model", "district", "is_train", *keys)
    return grouped.agg(F.count("*").alias("n"), F.expr(f"sum({_LABEL_SQL}) AS total"))


def count_input_values(train: DataFrame, *keys: str) -> DataFrame:
    """Compute row count ``n`` and maximum value ``edge`` by ``model``, ``input``, ``rounded`` value and ``keys``."""
    return (
        train.selectExpr(
            "model",
            *keys,
            f"posexplode(array({_NUMERIC_INPUTS_SQL})) AS (input, value)",
        )
        .groupBy(
            "model", "input", F.expr(f"{rounded_input_sql('value')} AS rounded"), *keys
        )
        .agg(F.count("*").alias("n"), F.max("value").alias("edge"))
    )


def encode_district_categories(district_stats: DataFrame) -> DataFrame:
    """Assign each training district a nominal integer ``category``, given ``aggregate_district_stats`` output."""
    grouped = district_stats.filter("is_train").groupBy("model", "district")
    districts = grouped.agg(
        F.expr("sum(total) / sum(n) AS mean"), F.sum("n").alias("n")
    )
    rank = F.row_number().over(
        Window.partitionBy("model").orderBy(F.desc("n"), "district")
    )
    frequent = districts.withColumn("category", rank).filter(
        F.col("category") <= OWN_CATEGORIES
    )
    bucketed = districts.withColumn(
        "category", F.expr("-1 - width_bucket(asinh(100 * mean), -12, 12, 256)")
    )
    return (
        frequent.union(bucketed)
        .groupBy("model", "district")
        .agg(F.max("category").cast("float").alias("category"))
    )


def with_inputs(rows: DataFrame, districts: DataFrame) -> DataFrame:
    """Add the ``inputs`` feature array. Districts unseen in training get category 0, which no split lists."""
    encoded = rows.join(districts, ["model", "district"], "left")
    return encoded.select(
        *rows.columns,
        F.expr(f"array(nvl(category, 0F), {_NUMERIC_INPUTS_SQL}) AS inputs"),
    )


def compute_bin_edges(value_counts: DataFrame) -> DataFrame:
    """Compute ``edges`` per ``model``: the ascending upper bounds of each numeric feature's bins.

    Uses the exact counts from ``count_input_values`` rather than a sample or sketch, so the result does not depend
    on row order or partitioning.
    """
    counts = value_counts.groupBy("model", "input", "rounded").agg(
        F.sum("n").alias("n"), F.max("edge").alias("edge")
    )
    return value_counts.sparkSession.sql(
        f"""
        WITH running AS (
            SELECT *, sum(n) OVER (PARTITION BY model, input ORDER BY edge) AS so_far,
                   sum(n) OVER whole AS total, count(*) OVER whole AS different
            FROM (SELECT /*+ REPARTITION(model) */ model, input, n, edge FROM {{counts}})
            WINDOW whole AS (PARTITION BY model, input)
        ), per_input AS (
            SELECT model, input, sort_array(collect_list(edge)) AS edges
            FROM running
            WHERE different <= {MAX_BINS} OR so_far * {MAX_BINS} DIV total > (so_far - n) * {MAX_BINS} DIV total
            GROUP BY model, input
        )
        SELECT model, sort_array(collect_list(struct(input, edges))).edges AS edges FROM per_input GROUP BY model
        """,
        counts=counts,
    )


def _compute_model_edges(
    value_counts: DataFrame, districts: DataFrame, models: DataFrame
) -> DataFrame:
    """Return ``blocks`` and ``edges`` per model, with the district categories (including 0 for unseen) first."""
    categories = districts.groupBy("model").agg(
        F.expr("sort_array(array_append(collect_set(category), 0F)) AS own")
    )
    joined = (
        compute_bin_edges(value_counts).join(categories, "model").join(models, "model")
    )
    return joined.selectExpr("model", "blocks", "concat(array(own), edges) AS edges")


def write_blocks(blocks: DataFrame, path: str) -> None:
    """Write packed blocks as Parquet with small row groups, so reads can be split across any number of tasks."""
    blocks.write.options(**_BLOCK_PARQUET_OPTIONS).parquet(path)


def _unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in map(Block, iter_rows(batches)):
        values = block.inputs()
        is_train = np.arange(len(block.keys)) < block.n_train
        inputs = pa.ListArray.from_arrays(
            np.arange(0, values.size + 1, values.shape[1], np.int32), values.ravel()
        )
        yield pa.record_batch(
            {
                "key": block.keys,
                "is_train": is_train,
                "inputs": inputs,
                "label": block.left,
            }
        )


def _pack_without_shuffle(
    edges: list, block_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = None
    for batch in batches:
        buffer = (
            pa.concat_tables([buffer, pa.table(batch)]) if buffer else pa.table(batch)
        )
        while buffer.num_rows >= block_rows:
            yield from pack_block(buffer[:block_rows], edges).to_batches()
            buffer = buffer[block_rows:]
    if buffer:
        yield from pack_block(buffer, edges).to_batches()


def _pack_with_shuffle(
    examples: DataFrame, edges: DataFrame, n_tasks: int
) -> DataFrame:
    """Repartition rows by model and block, then pack them. Models without precomputed ``edges`` are a single block."""
    block_edges = edges.selectExpr(
        "model AS owner", "edges", "explode(sequence(0L, blocks - 1)) AS copy"
    )
    by_block = examples.repartition(n_tasks, "model", "block").groupBy("model", "block")
    cogrouped = by_block.cogroup(
        block_edges.repartition(n_tasks, "owner", "copy").groupBy("owner", "copy")
    )
    return cogrouped.applyInArrow(_pack_group, BLOCKS_SCHEMA)


def _pack_group(rows: pa.Table, edges: pa.Table) -> pa.Table:
    return pack_block(rows, *edges["edges"].to_pylist()) if rows else pa.table({})


def _task_count(spark: SparkSession, rows: int) -> int:
    cores = spark.sparkContext.defaultParallelism
    return max(
        math.ceil(rows / _MAX_ROWS_PER_TASK),
        min(cores, math.ceil(rows / _FEWEST_TASK_ROWS)),
        1,
    )


def build_training_set(
    train: DataFrame,
    holdout: DataFrame | None = None,
    per_city: bool = False,
    block_rows: int = BLOCK_ROWS,
) -> AbstractContextManager[TrainingSet]:
    """Bin feature rows and keep them materialised for the duration of the ``with`` block.

    Args:
        train: The training rows. Bin edges are computed from these only.
        holdout: The validation rows for early stopping. Without any, a model trains up to ``max_trees``.
        per_city: Whether each city with training rows gets its own model and bins.
        block_rows: The approximate number of rows per block. A block is processed by a single task.

    Raises:
        ValueError: If ``per_city`` is false and there are no training rows.
    """
    rows = train.withColumn("is_train", F.lit(True))
    if holdout is not None:
        rows = rows.unionByName(holdout.withColumn("is_train", F.lit(False)))
    return binned(rows, per_city, block_rows)


def build_training_set_from_split(
    rows: DataFrame, per_city: bool = False, block_rows: int = BLOCK_ROWS
) -> AbstractContextManager[TrainingSet]:
    """Build a ``TrainingSet`` from the train split with the test split as holdout, reading both in the same scan."""
    flagged = rows.filter("split IN ('train', 'test')").withColumn(
        "is_train", F.col("split") == "train"
    )
    return binned(flagged, per_city, block_rows)


@contextmanager
def binned(
    rows: DataFrame,
    per_city: bool = False,
    block_rows: int = BLOCK_ROWS,
    tallies: BinningStats | None = None,
) -> Iterator[TrainingSet]:
    """Yield a ``TrainingSet`` from rows with an ``is_train`` flag. With precomputed ``tallies``, scan them once."""
    spark = rows.sparkSession
    rows = rows.withColumn("model", model_id_column(per_city))
    distribute_library(spark)
    district_stats = (
        tallies.districts
        if tallies
        else stored(aggregate_district_stats(rows), "tally")
    )

    def count_rows() -> tuple[DataFrame, tuple[int, int, int, int]]:
        sizes = district_stats.groupBy("model").agg(
            F.expr("sum(IF(is_train, n, 0)) AS n_train"),
            F.expr("sum(IF(is_train, 0, n)) AS n_holdout"),
            F.ceil(F.sum("n") / block_rows).alias("blocks"),
        )
        trainable_models = stored(sizes.filter("n_train > 0"), "models")
        agg_exprs = (
            "count(*)",
            "count_if(blocks > 1)",
            "nvl(sum(n_train), 0)",
            "nvl(sum(n_holdout), 0)",
        )
        return trainable_models, trainable_models.selectExpr(*agg_exprs).first()

    (models, (n_models, n_multi_block, n_train, n_holdout)), districts = (
        run_concurrently(
            spark,
            [
                count_rows,
                lambda: stored(encode_district_categories(district_stats), "districts"),
            ],
        )
    )
    if not n_train and not per_city:
        raise ValueError(
            "There are no complete feature rows before the split date to train on."
        )

    n_tasks = _task_count(spark, n_train + n_holdout)
    path = new_scratch_path(spark, "examples")
    key = f"xxhash64({', '.join(DISTRICT_DAY_KEY)})"
    columns = (
        f"pmod({key}, blocks) AS block",
        f"{key} AS key",
        "is_train",
        "inputs",
        f"{_LABEL_SQL} AS label",
    )
    examples = (
        with_inputs(rows, districts).join(models, "model").selectExpr("model", *columns)
    )
    edges = create_df_from_records(
        spark, [], f"model bigint, blocks bigint, {EDGES_FIELD}"
    )
    if n_multi_block:
        multi_block_models = models.filter("blocks > 1")
        value_counts = (
            tallies.values
            if tallies
            else count_input_values(
                rows.filter("is_train").join(multi_block_models, "model", "left_semi")
            )
        )
        edges = stored(
            _compute_model_edges(value_counts, districts, multi_block_models), "bins"
        )
    if n_models == n_multi_block == 1:
        blocks = examples.mapInArrow(
            partial(_pack_without_shuffle, edges.first().edges, block_rows),
            BLOCKS_SCHEMA,
        )
    else:
        blocks = _pack_with_shuffle(examples, edges, n_tasks)
    partition_conf = dict.fromkeys(
        ("spark.sql.shuffle.partitions", "spark.sql.files.minPartitionNum"),
        str(n_tasks),
    )
    try:
        write_blocks(blocks, path)
        blocks = (
            clone_session(spark, _FITTING_CONF | partition_conf)
            .read.schema(BLOCKS_SCHEMA)
            .parquet(path)
        )
        yield TrainingSet(
            blocks,
            models,
            districts,
            n_models,
            n_multi_block,
            n_train,
            n_holdout,
            n_tasks,
        )
    finally:
        delete_path(spark, path)


def split_holdout_by_date(
    train: DataFrame, end: date, days: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows dated before ``end`` into a training set and a holdout set covering the last ``days`` days."""
    before_cutoff = F.col("date") < F.lit(end - timedelta(days=days))
    return train.filter(before_cutoff), train.filter(~before_cutoff)
