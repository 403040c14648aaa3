"""SparkSession setup and cluster-safe execution helpers."""

import io
import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from spokecast.sources.files import estimated_bytes, write_bytes

Result = TypeVar("Result")

_PACKAGE_DIR = Path(__file__).resolve().parent
_contexts_with_library = weakref.WeakSet()

# Rows expand to roughly 20x their compressed size when a task groups or sorts them.
_FILE_BYTES_PER_TASK = 8 * 2**20
_MAX_TASKS = 2**18


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Results do not depend on these settings, so any other session works too."""
    builder = (
        SparkSession.builder.appName("spokecast")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Jobs have more distinct stages than the default cache size of 100, and rerun them per batch or day.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # Without this cap, listing a table with daily partitions launches one task per directory.
        .config("spark.sql.sources.parallelPartitionDiscovery.parallelism", "32")
        .config(map=conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, conf: dict[str, str]) -> SparkSession:
    """Clone ``spark`` with SQL config overrides that do not affect concurrent queries in other sessions."""
    cloned_session = spark.newSession()
    defaults = cloned_session.conf.getAll
    for key, value in (spark.conf.getAll | conf).items():
        if defaults.get(key) != value:
            cloned_session.conf.set(key, value)
    return cloned_session


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder that all executors share, as named by ``spark.checkpoint.dir``.

    A local session without one gets a temporary folder. On a cluster that folder would exist on
    one machine only, so the missing setting is an error there.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if not configured_dir and not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        context.setCheckpointDir(
            configured_dir or tempfile.mkdtemp(prefix="spokecast-")
        )
    return configured_dir or context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared checkpoint directory so the result survives executor loss."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, purpose: str = "rows") -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared directory. Unlike a checkpoint, this has size statistics."""
    path = new_scratch_path(rows.sparkSession, purpose)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def spread(rows: DataFrame, *keys: str, like: DataFrame | None = None) -> DataFrame:
    """Repartition ``rows`` by ``keys``, scaling the partition count with the size of the input files.

    Spark chooses the count for small or non-file inputs. Before a join with a larger table, pass that table
    as ``like`` to derive the count from its input files instead.
    """
    spark = rows.sparkSession
    input_files = (rows if like is None else like).inputFiles()
    num_tasks = min(
        estimated_bytes(spark, input_files) // _FILE_BYTES_PER_TASK, _MAX_TASKS
    )
    return (
        rows.repartition(num_tasks, *keys)
        if num_tasks > spark.sparkContext.defaultParallelism
        else rows.repartition(*keys)
    )


def fits_in_one_task(rows: DataFrame) -> bool:
    """Return whether the optimizer's size estimate fits in one task. Reads no data; unknown sizes count as large."""
    return (
        int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= _FILE_BYTES_PER_TASK
    )


def distribute_library(spark: SparkSession) -> None:
    """Make this library importable by the executors' Python workers, even if it is not installed there."""
    if spark.sparkContext in _contexts_with_library or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module_path in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                str(module_path.relative_to(_PACKAGE_DIR.parent)),
                module_path.read_bytes(),
            )
    path = f"{new_scratch_path(spark, 'library')}.zip"
    write_bytes(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_library.add(spark.sparkContext)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], at_once: int = 4
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in submission order.

    On failure or interruption, actions that have not started are cancelled.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
