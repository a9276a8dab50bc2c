"""Metadata, batch reading and archiving for weekly file deliveries."""

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.errors import StoreError
from strata.functions.times import to_naive_utc, utc_now
from strata.operators.validation import FAULT_MESSAGES
from strata.schemas import FILE_HEADERS, FILE_RECORDS, LONG, TEXT, build_schema
from strata.session import create_local_dataframe
from strata.sources.csv_files import CsvFiles, read_files, write_records
from strata.sources.files import FileSystem
from strata.sources.lines import copy_files, get_file_size, with_file_numbers

# Error codes for files with no content to archive or validate.
EMPTY_FILE = "EMPTY_FILE"
UNREADABLE = "UNREADABLE"

# Sidecar file, stored with an archived file's parts, that holds the copy time of its rows.
_COPY_TIME_FILE = "_copied_at"

_ARCHIVED_SCHEMA = build_schema(delivery_id=LONG, archive_path=TEXT, size_bytes=LONG)


@dataclass(frozen=True)
class Delivery:
    """A weekly file and the run that ingests it. `fetched_at` becomes the copy time of its rows.

    A `live` run starts at `fetched_at` and is logged with its end time. Other runs are logged with `fetched_at`.
    """

    path: str
    ingestion_id: str
    fetched_at: datetime
    source_file: str
    live: bool = False

    @classmethod
    def of(
        cls,
        path: str,
        ingestion_id: str | None = None,
        fetched_at: datetime | None = None,
        source_file: str | None = None,
    ) -> "Delivery":
        """Create a delivery, defaulting to a new UUID, the current time and `path` as the source file name."""
        run_id = ingestion_id or str(uuid.uuid4())
        fetched_at_utc = to_naive_utc(fetched_at or utc_now())
        return cls(
            path, run_id, fetched_at_utc, source_file or path, live=fetched_at is None
        )

    @property
    def archive_path(self) -> str:
        return archive_path(self.fetched_at, self.ingestion_id)


def archive_path(fetched_at: datetime, ingestion_id: str) -> str:
    """Return a file's path relative to the archive root."""
    return f"raw/{fetched_at:%Y/%m/%d}/{ingestion_id}.csv"


@dataclass(frozen=True)
class ArchivedFile:
    """An archived file at `path`, referenced in LOGS as `uri`. `copied_at` is its rows' copy time, if recorded."""

    path: str
    uri: str
    archived_at: datetime
    copied_at: datetime | None = None

    def as_delivery(self) -> Delivery:
        return Delivery(
            self.path, self.uri, self.copied_at or self.archived_at, self.uri
        )


@dataclass(frozen=True)
class ValidationResult:
    """The result of validating a file. `fault` and `error` are None if the file is accepted."""

    fault: str | None
    error: str | None
    row_count: int = 0
    has_bad_number: bool = False


def precheck_files(
    spark: SparkSession, deliveries: Iterable[Delivery]
) -> tuple[list[Delivery], dict[Delivery, ValidationResult]]:
    """Return the non-empty deliveries, and validation results for empty or unreadable ones. No file is opened."""
    non_empty, rejected = [], {}
    for delivery in deliveries:
        try:
            if get_file_size(spark, delivery.path):
                non_empty.append(delivery)
            else:
                rejected[delivery] = ValidationResult(
                    EMPTY_FILE, FAULT_MESSAGES[EMPTY_FILE]
                )
        except OSError as error:
            rejected[delivery] = ValidationResult(UNREADABLE, str(error))
    return non_empty, rejected


def to_validation_tables(
    spark: SparkSession, deliveries: Sequence[Delivery], content: CsvFiles | None = None
) -> tuple[DataFrame, DataFrame]:
    """Build the `headers` and `records` validation tables from non-empty deliveries, numbered in input order.

    The files are read only if `content` is not provided.
    """
    if not (paths := [delivery.path for delivery in deliveries]):
        return create_local_dataframe(spark, [], FILE_HEADERS), create_local_dataframe(
            spark, [], FILE_RECORDS
        )
    headers, records = (
        with_file_numbers(df, paths) for df in content or read_files(spark, paths)
    )
    header_lines = dict(headers.select("file_no", "header_line").collect())
    header_rows = [
        (
            delivery_id,
            delivery.ingestion_id,
            delivery.fetched_at,
            delivery.source_file,
            header_lines.get(delivery_id, ""),
        )
        for delivery_id, delivery in enumerate(deliveries)
    ]
    return create_local_dataframe(
        spark, header_rows, FILE_HEADERS
    ), records.withColumnRenamed("file_no", "delivery_id")


def archive_files(
    spark: SparkSession, archive_root: str, deliveries: Iterable[Delivery]
) -> None:
    """Archive an exact copy of each file, skipping files already archived by an interrupted run."""
    fs = FileSystem(spark, archive_root)
    unarchived = []
    for delivery in deliveries:
        target = f"{archive_root}/{delivery.archive_path}"
        if not fs.exists(target):
            unarchived.append(delivery)
        elif get_file_size(spark, target) != get_file_size(spark, delivery.path):
            raise StoreError(f"Another file is already archived as {target}")
    copy_files(
        spark,
        archive_root,
        {delivery.archive_path: delivery.path for delivery in unarchived},
    )
    for delivery in unarchived:
        write_copy_time(
            fs, f"{archive_root}/{delivery.archive_path}", delivery.fetched_at
        )


def write_copy_time(fs: FileSystem, path: str, copied_at: datetime) -> None:
    fs.write_text(f"{path}/{_COPY_TIME_FILE}", copied_at.isoformat())


def list_archive(spark: SparkSession, archive_root: str) -> list[ArchivedFile]:
    """List all archived files under `archive_root`."""

    def read_metadata(path: str) -> ArchivedFile:
        sidecar_path = f"{path}/{_COPY_TIME_FILE}"
        copied_at = (
            datetime.fromisoformat(fs.read_text(sidecar_path))
            if fs.exists(sidecar_path)
            else None
        )
        return ArchivedFile(path, path, to_naive_utc(fs.modified_at(path)), copied_at)

    fs = FileSystem(spark, archive_root)
    return [
        read_metadata(f"{archive_root}/{name}")
        for name in fs.names(archive_root, "raw/*/*/*/*.csv")
    ]


def archive_records(
    archive_root: str, headers: DataFrame, records: DataFrame
) -> DataFrame:
    """Archive files from `headers` and `records` tables and return a manifest of the written files."""
    spark = headers.sparkSession
    header_rows = headers.filter("header_line IS NOT NULL").collect()
    relative_paths = {
        row.delivery_id: archive_path(row.fetched_at, row.ingestion_id)
        for row in header_rows
    }
    write_records(
        {row.delivery_id: row.header_line for row in header_rows},
        records,
        archive_root,
        relative_paths,
    )

    fs = FileSystem(spark, archive_root)
    sizes = [
        (delivery_id, path, fs.size(f"{archive_root}/{path}"))
        for delivery_id, path in relative_paths.items()
    ]
    counts = records.groupBy("delivery_id").agg(F.count("*").alias("record_count"))
    return (
        create_local_dataframe(spark, sizes, _ARCHIVED_SCHEMA)
        .join(counts, "delivery_id", "left")
        .fillna({"record_count": 0})
    )
