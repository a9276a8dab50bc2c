"""Parse and validate any number of weekly files in a single pass.

The functions take two DataFrames:

- `headers`, one row per file: `delivery_id`, `header_line` (null for a zero-byte file) and any
  other columns, which are passed through;
- `records`, one row per CSV record after the header: `delivery_id`, `record_id`, `record_text`.

Invalid numbers do not fail file validation. They are loaded as text and fail the merge.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.errors import BadNumberError, RefusedFileError
from strata.functions.csv import (
    BYTE_ORDER_MARK,
    field_value_sql,
    has_unclosed_quote,
    split_fields,
    strip_line_ending,
)
from strata.functions.numbers import (
    NUMBER_FORMATS,
    bad_number_message,
    has_bad_number,
    is_bad_number,
)
from strata.functions.text import has_text, replace_null_markers
from strata.operators.skew import broadcast_if_small
from strata.schemas import DELIVERED, KEY

# File-level error codes in the order they are checked, each with the message written to LOGS.
FAULT_MESSAGES = {
    "EMPTY_FILE": "El CSV está vacío",
    "NOT_UTF8": "El CSV no está codificado en UTF-8",
    "MALFORMED": "CSV mal formado: columna repetida, comillas sin cerrar o registro con más campos que la cabecera",
    "MISSING_COLUMNS": "Columnas faltantes",
    "NO_ROWS": "CSV sin filas",
    **{
        f"EMPTY_{name.upper()}": f"Campo '{name}' contiene valores vacíos o NULL"
        for name in KEY
    },
}
LOADED = "LOADED"
# The flags from `parse_records` that `validate_files` needs in addition to the data columns.
RECORD_ERROR_FLAGS = ("not_utf8", "too_long", "unclosed")


def _first_matching_check(checks: dict[str, Column]) -> Column:
    return F.coalesce(*(F.when(condition, name) for name, condition in checks.items()))


def _parse_headers(headers: DataFrame) -> DataFrame:
    """Parse each header into its field count, the positions of the expected columns and any missing columns."""
    line = F.regexp_replace(
        strip_line_ending(headers.sparkSession, "header_line"),
        rf"\A{BYTE_ORDER_MARK}",
        "",
    )
    return (
        headers.withColumns(
            {"names": split_fields(line), "is_open": has_unclosed_quote("header_line")}
        )
        .withColumn(
            "names",
            F.expr(f"transform(names, name -> lower({field_value_sql('name')}))"),
        )
        .selectExpr(
            "* EXCEPT (header_line, names, is_open)",
            "array_size(names) AS width",
            "is_open OR array_size(array_distinct(names)) < array_size(names) AS is_garbled",
            f"transform(array{DELIVERED}, name -> int(array_position(names, name)) - 1) AS slots",
            f"array_join(array_sort(array_except(array{DELIVERED}, names)), ',') AS missing_columns",
        )
    )


def parse_records(
    headers: DataFrame, records: DataFrame, keep_blank: bool = False
) -> DataFrame:
    """Split non-blank records into fields and map them to the expected columns by header name.

    Short records are padded with null, null markers become null and extra columns are dropped.
    `bad_header`, `not_utf8`, `too_long` and `unclosed` flag structural errors in a record.
    With `keep_blank`, blank and null records also produce a row.
    """
    layouts = broadcast_if_small(
        _parse_headers(headers.filter("header_line IS NOT NULL")), counted_as=headers
    )
    parsed = (
        records.withColumn(
            "record_text", strip_line_ending(records.sparkSession, "record_text")
        )
        .filter(has_text("record_text") | F.lit(keep_blank))
        .join(layouts, "delivery_id")
        .withColumns(
            {
                "fields": split_fields(F.col("record_text")),
                "unclosed": has_unclosed_quote("record_text"),
            }
        )
        .selectExpr(
            "* EXCEPT (fields, slots, width, is_garbled, missing_columns)",
            "is_garbled OR missing_columns != '' AS bad_header",
            "NOT is_valid_utf8(record_text) AS not_utf8",
            "array_size(fields) > width AS too_long",
            *(
                f"{field_value_sql(f'get(fields, get(slots, {i}))')} AS `{name}`"
                for i, name in enumerate(DELIVERED)
            ),
        )
    )
    return replace_null_markers(parsed)


def _row_statistics() -> list[Column]:
    return [
        F.count("*").alias("row_count"),
        F.bool_or(has_bad_number()).alias("has_bad_number"),
        *(F.expr(f"bool_or({name} IS NULL) AS lacks_{name}") for name in KEY),
    ]


def _row_fault_checks() -> dict[str, Column]:
    return {
        "NO_ROWS": F.col("row_count") == 0,
        **{f"EMPTY_{name.upper()}": F.col(f"lacks_{name}") for name in KEY},
    }


def validate_files(headers: DataFrame, parsed_records: DataFrame) -> DataFrame:
    """Return one validation result per file, given its records from `parse_records`.

    `fault` and `error` are null for an accepted file. `has_bad_number` indicates that the file will
    fail a strict merge.
    """
    error_flags = (F.bool_or(name).alias(name) for name in RECORD_ERROR_FLAGS)
    statistics = parsed_records.groupBy("delivery_id").agg(
        *error_flags, *_row_statistics()
    )
    fault = _first_matching_check(
        {
            "EMPTY_FILE": F.isnull("width"),
            "NOT_UTF8": F.col("not_utf8"),
            "MALFORMED": F.expr("is_garbled OR too_long OR unclosed"),
            "MISSING_COLUMNS": F.col("missing_columns") != "",
            **_row_fault_checks(),
        }
    )
    message = _first_matching_check(
        {text: F.col("fault") == name for name, text in FAULT_MESSAGES.items()}
    )
    detail = F.expr("if(fault = 'MISSING_COLUMNS', ': ' || missing_columns, '')")
    return (
        _parse_headers(headers)
        .join(statistics, "delivery_id", "left")
        .fillna({"row_count": 0, "has_bad_number": False})
        .withColumn("fault", fault)
        .withColumn("error", F.concat(message, detail))
        .select(
            "delivery_id",
            "fault",
            "missing_columns",
            "row_count",
            "error",
            "has_bad_number",
        )
    )


def record_outcome() -> Column:
    """Return the rejection reason for a record from `parse_records`, or `LOADED` if it is valid."""
    checks = {
        "BAD_HEADER": F.col("bad_header"),
        "NOT_UTF8": F.col("not_utf8"),
        "TOO_MANY_FIELDS": F.col("too_long"),
        "UNCLOSED_QUOTE": F.col("unclosed"),
        **{f"EMPTY_{name.upper()}": F.isnull(name) for name in KEY},
        **{f"BAD_{name.upper()}": is_bad_number(name) for name in NUMBER_FORMATS},
    }
    return F.coalesce(_first_matching_check(checks), F.lit(LOADED))


def require_valid_batch(batch: DataFrame) -> int:
    """Return the batch's row count; raise if it is empty or has a null key field or an invalid number."""
    stats = (
        batch.agg(*_row_statistics())
        .withColumn("fault", _first_matching_check(_row_fault_checks()))
        .first()
    )
    if stats.fault:
        raise RefusedFileError(FAULT_MESSAGES[stats.fault])
    if stats.has_bad_number:
        require_good_numbers(batch)
    return stats.row_count


def require_good_numbers(calls: DataFrame) -> None:
    """Raise if any call contains an invalid number. Only `pos` and `qual` are read."""
    if (
        error := calls.filter(has_bad_number())
        .select(bad_number_message().alias("message"))
        .orderBy("message")
        .first()
    ):
        raise BadNumberError(error.message)
