"""Helpers for running streaming queries with exactly-once table writes."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from strata.sources.files import FileSystem, literal_path
from strata.sources.store import Store
from strata.sources.table import IdempotencyKey

BatchWriter = Callable[[DataFrame, IdempotencyKey], None]


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_bytes_per_trigger: int = 2**40,
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_bytes_per_trigger
    )
    # The file source requires a directory or glob, so pass a single file as a glob that matches only that file.
    parent_dir, _, name = literal_path(path).rpartition("/")
    return reader.parquet(
        literal_path(path)
        if FileSystem(spark, path).is_folder(path)
        else f"{parent_dir}/{{{name}}}"
    )


def read_log_stream(store: Store) -> DataFrame:
    """Stream rows from the store's LOGS table as they are written."""
    reader = store.spark.readStream.schema(store.logs.schema).option(
        "recursiveFileLookup", True
    )
    return reader.parquet(store.logs.every_write)


def start(
    stream_df: DataFrame,
    batch_writer: BatchWriter,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `batch_writer(batch_df, batch_key)` for each micro-batch.

    The query runs every `trigger_interval`, or until all available input is processed if none is given.
    After a restart, Spark replays the unfinished batch with the same idempotency key, so a table that
    commits the key with the rows can detect the replay.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_writer(
            batch_df,
            IdempotencyKey(
                batch_df.sparkSession.sparkContext.getLocalProperty(
                    "sql.streaming.queryId"
                ),
                batch_id,
            ),
        )

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    ).start()
