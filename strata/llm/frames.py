"""DataFrame helpers shared by the corpus operators."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

import strata
from strata.operators.skew import broadcast_if_small
from strata.session import materialize, get_shared_folder
from strata.sources.files import FileSystem

Batches = Iterator[pa.RecordBatch]

# Keep batches small because several copies of each are held off-heap. Spark's default is eight times this size.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20
_initialized_contexts = weakref.WeakSet()


def _ship_package(spark: SparkSession) -> None:
    root = Path(strata.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in root.rglob("*.py"):
            archive.writestr(
                source.relative_to(root.parent).as_posix(), source.read_bytes()
            )
    # Executors added later also fetch the archive, so it must outlive any single job's scratch directories.
    path = f"{get_shared_folder(spark)}/strata-package-{uuid.uuid4().hex}.zip"
    FileSystem(spark, path).write_bytes(path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and set a small Arrow batch size if none is configured."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    if spark.sparkContext not in _initialized_contexts:
        _ship_package(spark)
        _initialized_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Call `mapInArrow` with this package available on the executors."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Call `applyInArrow` with this package available on the executors. The caller must limit group sizes."""
    prepare_workers(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


def estimate_num_partitions(
    spark: SparkSession, total_size: int, target_size: int
) -> int:
    """Return the partition count needed to average at most `target_size`, and at least the shuffle partition count."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        -(-total_size // target_size),
    )


def total_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    value_col: str,
    position_col: str,
    keys: Sequence[str] = (),
    run: int = 4_096,
) -> DataFrame:
    """Add `output_col`, the exclusive prefix sum of `value_col` partitioned by `keys` and ordered by `position_col`.

    Positions must be distinct integers. They are grouped into buckets of size `run`, so each window partition
    holds either one bucket or one row per bucket.
    """

    def sum_preceding(order_col: str, *partition_cols: str) -> Column:
        return F.sum(value_col).over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - F.col(value_col)

    bucketed = df.withColumn("_run", F.expr(f"{position_col} DIV {run}"))
    bucket_keys = [*keys, "_run"]
    totals = bucketed.groupBy(*bucket_keys).agg(F.sum(value_col).alias(value_col))
    joined = bucketed.join(
        totals.select(*bucket_keys, sum_preceding("_run", *keys).alias("_earlier")),
        bucket_keys,
    )
    return joined.select(
        *df.columns,
        (F.col("_earlier") + sum_preceding(position_col, *bucket_keys)).alias(
            output_col
        ),
    )


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per `doc_id`.

    Rows with a null `doc_id` are dropped. Among duplicates, the row whose text sorts last is kept.
    If there are no duplicates, only the ids are shuffled.
    """
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    if valid_docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return valid_docs
    window = Window.partitionBy("row.doc_id").orderBy(
        F.desc("row.text"), F.xxhash64(F.to_json("row"))
    )
    ranked = valid_docs.select(F.struct("*").alias("row")).withColumn(
        "rank", F.row_number().over(window)
    )
    return ranked.filter("rank = 1").select("row.*")


def select_texts_by_id(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string, then apply `deduplicate_by_id`."""
    return deduplicate_by_id(
        docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    )


def exclude_ids(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is not in `rejected`, preserving all columns."""
    ids = materialize(rejected.select("doc_id"), "rejected")
    return docs.join(
        broadcast_if_small(ids), docs["doc_id"].eqNullSafe(ids["doc_id"]), "left_anti"
    )
