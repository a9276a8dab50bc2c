"""Column expressions for parsing and serializing CSV records.

Fields are comma-delimited. A double-quoted field may contain commas, line feeds and escaped (doubled)
quotes. A lone quote anywhere else is a literal character, as is a backslash, and nothing is trimmed.
`from_csv` is unsuitable because validation needs each record's exact field count and
every file has its own header.
"""

from collections.abc import Iterable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# If true, a record's trailing carriage return is part of the line ending. By default it is treated as data.
CRLF_SETTING = "spark.strata.crlf"

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD_AND_COMMA = rf'\G"?((?<="){_QUOTED_TEXT}(?=",)|(?<!")[^,]*+)"?,'
_ENDS_IN_OPEN_FIELD = rf'\A(?:(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT}\z'
_CLOSES_FIELD = rf'\A{_QUOTED_TEXT}"(?:,|\r?\z)'


def strip_line_ending(spark: SparkSession, record_col: str) -> Column:
    """Strip a record's trailing carriage return if the session is configured for CRLF files."""
    is_crlf = spark.conf.get(CRLF_SETTING, "false").lower() == "true"
    strip_sql = f"if(endswith({record_col}, '\\r'), left({record_col}, length({record_col}) - 1), {record_col})"
    return F.expr(strip_sql if is_crlf else record_col)


def split_fields(record: Column) -> Column:
    """Split a record into fields and strip their enclosing quotes. Embedded quotes stay escaped."""
    quoted_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )
    return F.when(record.contains('"'), quoted_fields).otherwise(
        F.split(record, ",", -1)
    )


def field_value_sql(field: str) -> str:
    """Return a SQL expression that unescapes the quotes in an element of `split_fields`."""
    return f"""replace({field}, '""', '"')"""


def join_fields(columns: Iterable[str]) -> Column:
    """Serialize string columns as one record of quoted fields, writing null as an empty field."""
    fields = (
        f"""coalesce('"' || replace(`{name}`, '"', '""') || '"', '')"""
        for name in columns
    )
    return F.concat_ws(",", *map(F.expr, fields))


def has_odd_quotes(line_col: str) -> Column:
    return F.expr(
        f"""(octet_length({line_col}) - octet_length(replace({line_col}, '"', ''))) % 2 = 1"""
    )


def leaves_field_open(line_col: str) -> Column:
    """Check whether a line, parsed as the start of a record, ends inside a quoted field."""
    return F.col(line_col).rlike(_ENDS_IN_OPEN_FIELD)


def closes_field(line_col: str) -> Column:
    """Check whether a line, parsed as the continuation of a quoted field, closes that field."""
    return F.col(line_col).rlike(_CLOSES_FIELD)


def has_unclosed_quote(record_col: str) -> Column:
    return has_odd_quotes(record_col) & leaves_field_open(record_col)
