"""Build job inputs from a directory of exported tables, each at `<data_dir>/<name>.parquet`.

- `variant_raw`, `variant_int`, `run_logs`: RAW, INT and LOGS of a store.
- `stalled_raw`: RAW of a second store, whose merges fail on invalid numbers.
- `weekly_batch`: the field values of the next weekly file.
- `deliveries`, `delivery_records`: headers and records of pending weekly files.
- `backfill_records`: the records of the historical file.
- `archive_files`, `archive_records`: headers and records of the files that past runs archived.
- `withdrawn_samples`: sample erasure requests.
"""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import schemas
from strata.errors import BadNumberError, RefusedFileError
from strata.operators.dedup import latest_per_key
from strata.plans.layers import Lineage
from strata.schemas import FLAG, LONG, TEXT, TIME, build_schema
from strata.session import new_scratch_path
from strata.sources.csv_files import write_cells, write_records
from strata.sources.deliveries import ArchivedFile, Delivery, archive_path
from strata.sources.files import literal_path
from strata.sources.store import Store
from strata.streaming.runner import read_parquet_stream

log = logging.getLogger(__name__)

TABLES = {
    "variant_raw": schemas.RAW,
    "variant_int": schemas.INT,
    "run_logs": schemas.LOGS,
    "stalled_raw": schemas.RAW,
    "weekly_batch": schemas.BATCH,
    "deliveries": schemas.FILE_HEADERS,
    "delivery_records": schemas.FILE_RECORDS,
    "backfill_records": build_schema(record_id=LONG, is_header=FLAG, record_text=TEXT),
    "archive_files": build_schema(
        file_id=LONG, archive_uri=TEXT, archived_at=TIME, header_line=TEXT
    ),
    "archive_records": build_schema(record_id=LONG, file_id=LONG, record_text=TEXT),
    "withdrawn_samples": build_schema(request_id=LONG, muestra=TEXT, requested_at=TIME),
}

# The run that handles `weekly_batch`.
NEXT_RUN = Lineage("run-1", "batch-1.csv")
NEXT_RUN_AT = datetime(2026, 1, 5, 5)


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLES[name]).parquet(literal_path(_path(data_dir, name)))


def stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet_stream(spark, _path(data_dir, name), TABLES[name])


def final(
    spark: SparkSession, data_dir: str, keep: Sequence[str] | None = None
) -> DataFrame:
    """Derive FINAL by deduplicating `variant_int`. With `keep`, select only the key, copy time and those columns."""
    return latest_per_key(table(spark, data_dir, "variant_int"), keep=keep)


def read_pending_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the headers and records of the pending files."""
    return table(spark, data_dir, "deliveries"), table(
        spark, data_dir, "delivery_records"
    )


def create_sandbox_store(
    spark: SparkSession,
    data_dir: str,
    raw: str | None = None,
    intermediate: str | None = None,
    **other_layers: str,
) -> Store:
    """Create a store with its layers initialized from the named tables, which are linked rather than copied."""
    store = Store(spark, new_scratch_path(spark, "store")).create()
    for layer, name in {"raw": raw, "int": intermediate, **other_layers}.items():
        if name:
            store.layers[layer].link(_path(data_dir, name))
    return store


def weekly_file(spark: SparkSession, data_dir: str) -> str:
    """Write `weekly_batch` to a CSV file and return its path."""
    landing_dir = new_scratch_path(spark, "landing")
    write_cells(
        table(spark, data_dir, "weekly_batch"), landing_dir, NEXT_RUN.source_file
    )
    return f"{landing_dir}/{NEXT_RUN.source_file}"


def history_file(spark: SparkSession, data_dir: str) -> str:
    """Write `backfill_records` to a CSV file and return its path."""
    landing_dir = new_scratch_path(spark, "landing")
    file_name = "history.csv"
    records_df = table(spark, data_dir, "backfill_records").withColumn(
        "delivery_id", F.lit(0)
    )
    (header,) = (
        records_df.filter("is_header")
        .selectExpr("coalesce(min_by(record_text, record_id), '')")
        .first()
    )
    write_records(
        {0: header}, records_df.filter("NOT is_header"), landing_dir, {0: file_name}
    )
    return f"{landing_dir}/{file_name}"


def write_pending_files(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> list[Delivery]:
    """Write the pending deliveries as CSV files to a landing directory and return them sorted by ID."""
    headers_df, records_df = read_pending_tables(spark, data_dir)
    files, landing_dir = sorted(headers_df.collect()), landing_dir or new_scratch_path(
        spark, "landing"
    )
    file_names = {
        file.delivery_id: f"delivery-{file.delivery_id}.csv" for file in files
    }
    write_records(
        {file.delivery_id: file.header_line for file in files},
        records_df,
        landing_dir,
        file_names,
    )
    return [
        Delivery(
            f"{landing_dir}/{file_names[file.delivery_id]}",
            file.ingestion_id,
            file.fetched_at,
            file.source_file,
        )
        for file in files
    ]


def write_archived_files(
    spark: SparkSession, data_dir: str, archive_dir: str
) -> list[ArchivedFile]:
    """Write the archived files as CSV under `archive_dir` and return their metadata."""
    files = sorted(table(spark, data_dir, "archive_files").collect())
    paths = {
        file.file_id: archive_path(file.archived_at, str(file.file_id))
        for file in files
    }
    records_df = table(spark, data_dir, "archive_records").withColumnRenamed(
        "file_id", "delivery_id"
    )
    write_records(
        {file.file_id: file.header_line for file in files},
        records_df,
        archive_dir,
        paths,
    )
    return [
        ArchivedFile(
            f"{archive_dir}/{paths[file.file_id]}", file.archive_uri, file.archived_at
        )
        for file in files
    ]


@contextmanager
def refusal_logged() -> Iterator[None]:
    """Log and suppress input validation errors so that the query returns the unchanged table."""
    try:
        yield
    except (BadNumberError, RefusedFileError) as error:
        log.error("Nothing was changed: %s", error)
