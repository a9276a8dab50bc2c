"""Arithmetic on UTC timestamps stored as `timestamp_ntz`.

Built-ins such as `date_trunc` depend on the session time zone. These helpers do not, so results
are the same on every cluster.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.schemas import COPY_TIME

# Copy timestamp format in the historical file: date, time, optional fractional seconds, optional zone or offset.
_LOCAL_TIME = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
)
_ZONE = r" UTC|Z|[+-](?:[01][0-9]|2[0-3]):[0-5][0-9]"


def to_naive_utc(value: datetime) -> datetime:
    """Convert `value` to a naive UTC datetime. Naive inputs are assumed to be in UTC already."""
    return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value


def utc_now() -> datetime:
    return to_naive_utc(datetime.now(UTC))


def timestamp_literal(value: datetime) -> Column:
    """Return `value` as a `timestamp_ntz` literal in UTC."""
    return F.expr(f"TIMESTAMP_NTZ '{to_naive_utc(value).isoformat()}'")


def date_of(col_name: str = COPY_TIME) -> Column:
    return F.col(col_name).cast("date")


def to_whole_seconds(col_name: str) -> Column:
    """Convert a timestamp to seconds since 0001-01-01, truncating fractional seconds."""
    return (F.col(col_name) - timestamp_literal(datetime.min)).cast("bigint")


def seconds_between(start_col: str, end_col: str) -> Column:
    return (F.col(end_col) - F.col(start_col)).cast("bigint")


def week_start(timestamp: Column) -> Column:
    """Truncate `timestamp` to the start of its week (Monday 00:00)."""
    day = timestamp.cast("date")
    return F.date_sub(day, F.weekday(day)).cast("timestamp_ntz")


def parse_copy_time(text: Column) -> Column:
    """Parse a copy timestamp from the historical file and convert it to UTC. Return null if it is malformed."""
    local_time = F.regexp_extract(
        text, rf"\A({_LOCAL_TIME})(?:{_ZONE})?\z", 1
    ).try_cast("timestamp_ntz")
    sign = F.substring(text, -6, 1)
    minutes = F.substring(text, -5, 2).try_cast("int") * 60 + F.substring(
        text, -2, 2
    ).try_cast("int")
    offset = F.when(sign == "+", minutes).when(sign == "-", -minutes).otherwise(0)
    return local_time - F.make_dt_interval(mins=offset)
