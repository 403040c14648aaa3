"""Tests for atomic StoredTable writes and scratch paths."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from spokecast.session import get_checkpoint_root, new_scratch_path
from spokecast.sources.store import StoredTable
from spokecast.sources.tables import create_df_from_records
from tests.builders import values


def pairs(spark, **entries):
    records = [{"key": key, "value": value} for key, value in entries.items()]
    return create_df_from_records(spark, records, "key string, value int")


def collect_key_values(df):
    return dict(values(df, "key", "value"))


@pytest.fixture(params=[None, "left(key, 1)"], ids=["whole", "partitioned"])
def stored(spark, tmp_path, request):
    return StoredTable(spark, str(tmp_path / "table"), request.param)


def test_upsert_inserts_overwrites_with_nulls_and_is_idempotent(spark, stored):
    stored.upsert(pairs(spark, a1=1, a2=2, b1=3), ["key"])
    for _ in range(2):
        stored.upsert(pairs(spark, a2=None, c1=4).select("value", "key"), ["key"])
        assert values(stored.read(), "key", "value") == [
            ("a1", 1),
            ("a2", None),
            ("b1", 3),
            ("c1", 4),
        ]


def test_upsert_rejects_schema_mismatch(spark, stored):
    stored.overwrite(pairs(spark, a1=1))
    for invalid_df in (
        pairs(spark, a1=2).drop("value"),
        pairs(spark, a1=2).withColumn("value", F.lit("two")),
    ):
        with pytest.raises(ValueError, match="lack .'value int'."):
            stored.upsert(invalid_df, ["key"])


def test_failed_write_preserves_previous_version(spark, stored):
    stored.overwrite(pairs(spark, a1=1))
    fail_last_task_expr = "IF(id < 3, 9, raise_error('lost')) AS value"
    failing_df = spark.range(4, numPartitions=4).selectExpr(
        "'a1' AS key", fail_last_task_expr
    )
    with pytest.raises(PySparkException, match="lost"):
        stored.overwrite(failing_df)
    with pytest.raises(PySparkException, match="lost"):
        stored.merge(pairs(spark, a1=2), lambda existing_df, updates_df: failing_df)
    assert collect_key_values(stored.read()) == {"a1": 1}


def test_overwrite_from_same_table_keeps_previous_version_readable(spark, stored):
    previous_df = stored.overwrite(pairs(spark, a1=1, b1=2))
    stored.overwrite(
        previous_df.filter("key = 'a1'").withColumn("value", F.col("value") + 10)
    )
    assert (collect_key_values(previous_df), collect_key_values(stored.read())) == (
        {"a1": 1, "b1": 2},
        {"a1": 11},
    )
    (unused_dir,) = stored.unused_folders()
    assert all(unused_dir in file for file in previous_df.inputFiles())


def test_append_is_idempotent_per_label(spark, stored):
    for label in ("batch/1", "batch/1", "other batch/1"):
        stored.append(pairs(spark, a1=1), label)
    assert (stored.read().count(), stored.read_written("batch/1").count()) == (2, 1)


def test_missing_table_raises_and_empty_table_keeps_schema(spark, stored):
    with pytest.raises(FileNotFoundError, match="No table is stored"):
        stored.read()
    empty_df = stored.overwrite(pairs(spark))
    assert (empty_df.dtypes, empty_df.count()) == (
        [("key", "string"), ("value", "int")],
        0,
    )


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    StoredTable(spark, str(tmp_path), "left(key, 1)").overwrite(
        pairs(spark, a1=1, b1=2)
    )
    reopened = StoredTable(spark, str(tmp_path))
    files_before = {
        partition: reopened.read([partition]).inputFiles() for partition in "ab"
    }
    reopened.upsert(pairs(spark, a2=3), ["key"])
    assert [
        reopened.read([partition]).inputFiles() == files_before[partition]
        for partition in "ab"
    ] == [False, True]


def test_scratch_paths_are_unique_and_under_checkpoint_root(spark):
    first = new_scratch_path(spark, "trial")
    second = new_scratch_path(spark, "trial")
    assert first != second
    assert first.startswith(get_checkpoint_root(spark))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_old_version_stays_readable_after_many_overwrites(spark, stored):
    original_df = stored.overwrite(pairs(spark, a=0))
    for version in range(1, 13):
        stored.overwrite(pairs(spark, a=version))
    assert (
        collect_key_values(original_df),
        collect_key_values(stored.read()),
        len(stored.unused_folders()),
    ) == ({"a": 0}, {"a": 12}, 12)
