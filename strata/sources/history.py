"""Read and write the CSV format shared by the historical file and backups.

The header line is ignored. Each record holds the 14 RAW columns by position, including its own
copy time. Empty fields are null; `NA` and similar values are read as literal strings.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.errors import RefusedFileError
from strata.functions.csv import (
    field_value_sql,
    has_unclosed_quote,
    split_fields,
    strip_line_ending,
)
from strata.functions.text import has_text
from strata.functions.times import parse_copy_time
from strata.schemas import COPY_TIME, RAW
from strata.sources.csv_files import read_files
from strata.sources.files import literal_path

_BACKUP_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # By default this is the NUL character, which the reader would then drop from fields with quotes.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read a historical file, or a folder of them, without validating keys or numeric values.

    Returns the RAW columns plus `broken_at`, which holds the line number if the record is corrupt: invalid UTF-8,
    an unclosed quote, the wrong field count or an unparseable timestamp. Before storing the rows, callers must
    compute `corrupt_record_metrics` and call `require_no_corrupt_records`.
    """
    field_exprs = (
        f"nullif({field_value_sql(f'get(fields, {index})')}, '') AS `{name}`"
        for index, name in enumerate(RAW.names)
    )
    is_corrupt_sql = f"NOT is_legible OR width != {len(RAW)} OR ({COPY_TIME} IS NULL AND time_text IS NOT NULL)"
    return (
        read_files(spark, [path])
        .records.withColumn("record_text", strip_line_ending(spark, "record_text"))
        .filter(has_text("record_text"))
        .withColumn("fields", split_fields(F.col("record_text")))
        .withColumn(
            "is_legible",
            F.is_valid_utf8("record_text") & ~has_unclosed_quote("record_text"),
        )
        .selectExpr("record_id", "is_legible", "size(fields) AS width", *field_exprs)
        .withColumnRenamed(COPY_TIME, "time_text")
        .withColumn(COPY_TIME, parse_copy_time(F.col("time_text")))
        .select(
            *RAW.names, F.expr(f"if({is_corrupt_sql}, record_id, NULL) AS broken_at")
        )
    )


def corrupt_record_metrics() -> dict[str, Column]:
    return {"broken_records": F.count("broken_at"), "first_broken": F.min("broken_at")}


def require_no_corrupt_records(path: str, metrics: Mapping) -> None:
    """Raise `RefusedFileError` if a file's `corrupt_record_metrics` report any corrupt records."""
    if metrics["broken_records"]:
        raise RefusedFileError(
            f"{metrics['broken_records']} records of {path} lack {len(RAW)} UTF-8 fields or a readable time,"
            f" one on line {metrics['first_broken']}"
        )


def write_backup(df: DataFrame, folder: str) -> None:
    """Write RAW rows to a new folder of UTF-8 CSV files, each with its own header line."""
    df.select(*RAW.names).write.options(**_BACKUP_CSV_OPTIONS).csv(
        folder, emptyValue="", compression="none"
    )


def read_backup(spark: SparkSession, folder: str) -> DataFrame:
    """Read a backup. Each file is sized for a single task, so Spark's built-in CSV reader is sufficient."""
    return (
        spark.read.schema(RAW)
        .options(**_BACKUP_CSV_OPTIONS)
        .csv(literal_path(folder), multiLine=True, mode="FAILFAST")
    )
