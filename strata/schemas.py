"""Schemas for each layer of the store.

A *call* is one genetic variant observed in one sample. RAW stores calls as unparsed strings,
INT and FINAL store typed calls with lineage columns, and LOGS stores one row per run.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
FLAG = BooleanType()
DATE, TIME = DateType(), TimestampNTZType()

# The business key: variant id, sample and classification.
KEY = ("id", "muestra", "resultado")
# When a call was copied into the store (UTC). The latest row for each key is the current version.
COPY_TIME = "fecha_copia"
# The run that last wrote a row, and that run's source file.
LINEAGE = ("ingestion_id", "source_file")

# The columns of a call in table order, which is also the field order of the historical file.
CALL = (
    "chrom",
    "pos",
    "id",
    "ref",
    "alt",
    "qual",
    "filter",
    "info",
    "format",
    "muestra",
    "valor",
    "origen",
    "fecha_copia",
    "resultado",
)
# Required columns of a weekly file; the copy time is added during the load.
DELIVERED = tuple(name for name in CALL if name != COPY_TIME)
PAYLOAD = tuple(name for name in DELIVERED if name not in KEY)


def build_schema(*names: str, **types: DataType) -> StructType:
    """Build a nullable schema from `names` (strings unless overridden in `types`), then the remaining `types`."""
    return StructType(
        [
            StructField(*column)
            for column in (dict.fromkeys(names, TEXT) | types).items()
        ]
    )


def extend_schema(base: StructType, **types: DataType) -> StructType:
    """Return `base` with additional nullable columns appended."""
    return StructType([*base.fields, *build_schema(**types).fields])


BATCH = build_schema(*DELIVERED)
RAW = build_schema(*CALL, fecha_copia=TIME)
TYPED = build_schema(*CALL, pos=LONG, qual=DOUBLE, fecha_copia=TIME)
INT = extend_schema(TYPED, ingestion_id=TEXT, source_file=TEXT)
FINAL = INT
LOGS = build_schema(
    fecha_proceso=TIME,
    ingestion_id=TEXT,
    filas_raw=LONG,
    total_filas_tabla_unificado=LONG,
    filas_duplicadas_removidas=LONG,
    ruta_gcs=TEXT,
    archivo=TEXT,
    status=TEXT,
    error=TEXT,
)
# Files appended to RAW by a weekly load also record which run ingested each row.
RAW_WITH_LINEAGE = extend_schema(RAW, ingestion_id=TEXT, source_file=TEXT)
BAD_ROWS = extend_schema(RAW, bad_columns=TEXT)
REJECTED_RECORDS = build_schema(
    delivery_id=LONG,
    ingestion_id=TEXT,
    fetched_at=TIME,
    record_id=LONG,
    record_text=TEXT,
    outcome=TEXT,
)
UNMATCHED_ROWS = extend_schema(BATCH, ingestion_id=TEXT, side=TEXT)
COMPACTED = extend_schema(BATCH, copies=LONG, first_copy=TIME, last_copy=TIME)

# Weekly files as two tables: one row per file, and one per CSV record after the header.
FILE_HEADERS = build_schema(
    delivery_id=LONG,
    ingestion_id=TEXT,
    fetched_at=TIME,
    source_file=TEXT,
    header_line=TEXT,
)
FILE_RECORDS = build_schema(record_id=LONG, delivery_id=LONG, record_text=TEXT)

# LOGS column values: the run statuses, and the placeholder path for a run that archived nothing.
SUCCESS, ERROR = "SUCCESS", "ERROR"
NOT_ARCHIVED = "N/A"
