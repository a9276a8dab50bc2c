"""Spark session setup, shared scratch storage, and checkpointing and materialization helpers."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strata.errors import StoreError
from strata.sources.files import FileSystem, literal_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Scratch folder for the intermediate tables of the current `materialize_job` call.
_job_scratch_folder: ContextVar[str | None] = ContextVar("job_folder", default=None)

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution sizes output files and splits daily partitions that are too large for one task.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Opening a file costs more than writing a small daily partition, so spread even small writes across idle cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    # Listing a few years of weekly partitions is faster on the driver than in a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A merge task holds several sorters at once, and each would otherwise allocate an initial page of up to 64 MiB.
    "spark.buffer.pageSize": "4m",
    # A few jobs generate hundreds of classes. With the default cache size of 100, every run would recompile them.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # No session adds its own classes, so the compiler can skip a remote lookup for each class name it resolves.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the call site of every column expression takes extra round trips to the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Results do not depend on this tuning."""
    builder = SparkSession.builder.appName("strata").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def configure_file_splits(spark: SparkSession) -> None:
    """Pin the session's file split settings, unless already configured. They never change afterwards."""
    defaults = {
        # Otherwise the split size depends on the number of executors, which may change between two passes.
        "spark.sql.files.minPartitionNum": spark.sparkContext.defaultParallelism,
        # With the 4 MiB default, a table's small files take up most tasks and its large files are packed into a few.
        "spark.sql.files.openCostInBytes": "128k",
    }
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the scratch folder that is accessible to all executors and survives executor loss.

    On a cluster, set it with `spark.checkpoint.dir`. Only local sessions fall back to a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if folder is None:
        if context.master.partition("[")[0] != "local":
            raise StoreError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="strata-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{_job_scratch_folder.get() or get_shared_folder(spark)}/strata-{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder so that they survive executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_and_measure(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint `rows` and return the result with aggregate metrics computed in the same pass."""
    observation = Observation()
    checkpointed = checkpoint(
        rows.observe(
            observation, *(value.alias(name) for name, value in aggregates.items())
        )
    )
    return checkpointed, observation.get


def checkpoint_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint `rows` and return the result with its row count."""
    checkpointed, metrics = checkpoint_and_measure(rows, count=F.count("*"))
    return checkpointed, metrics.get("count") or 0


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to a Parquet table in the shared folder and read them back.

    The table survives executor loss, so the upstream shuffle files are cleaned up immediately.
    """
    return _write_table(rows, new_scratch_path(rows.sparkSession, label))


def materialize_job(
    spark: SparkSession, job: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of `job` and clean up its intermediate tables, even on failure."""
    path = new_scratch_path(spark, label)
    shared_folder = get_shared_folder(spark)
    with FileSystem(spark, shared_folder).staging_folder(shared_folder) as folder:
        token = _job_scratch_folder.set(folder)
        try:
            return _write_table(job(), path)
        finally:
            _job_scratch_folder.reset(token)


def _write_table(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
    return spark.read.schema(rows.schema).parquet(literal_path(path))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from driver-side metadata rows, with a size known to the query planner."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run independent Spark jobs concurrently and return their results in order."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
