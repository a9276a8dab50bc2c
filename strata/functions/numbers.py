"""Casting and validation of the two numeric columns, `pos` and `qual`.

A *bad number* is a non-null string that cannot be parsed as a number. Spark's casts also accept formats
that no site should send (`1d`, `0x1p3`, control characters), so a regex validates each value before casting.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.keys import concat_matching_names

# Data type and accepted format of each numeric column; surrounding ASCII whitespace is ignored.
NUMBER_FORMATS = {
    "pos": ("bigint", r"[+-]?[0-9]++"),
    "qual": (
        "double",
        r"[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:e[+-]?[0-9]++)?|inf|infinity)|nan",
    ),
}
# Error message column added by `cast_and_validate`.
BAD_NUMBER = "bad_number"


def _matches_number_format(col_name: str) -> Column:
    return F.col(col_name).rlike(rf"(?i)\A\s*+(?:{NUMBER_FORMATS[col_name][1]})\s*+\z")


def parse_number(col_name: str) -> Column:
    """Parse `pos` or `qual` as a number, returning null for null or invalid values."""
    return F.when(
        _matches_number_format(col_name),
        F.col(col_name).try_cast(NUMBER_FORMATS[col_name][0]),
    )


def is_bad_number(col_name: str) -> Column:
    # Casting to double cannot fail on overflow, so the format check is enough and avoids an expensive cast.
    is_valid = (
        _matches_number_format(col_name)
        if NUMBER_FORMATS[col_name][0] == "double"
        else F.isnotnull(parse_number(col_name))
    )
    return F.isnotnull(col_name) & ~is_valid


def has_bad_number() -> Column:
    return is_bad_number("pos") | is_bad_number("qual")


def bad_columns() -> Column:
    """Return the names of a row's invalid columns (`pos`, `qual` or `pos,qual`), or null if there are none."""
    return F.when(
        has_bad_number(),
        concat_matching_names({name: is_bad_number(name) for name in NUMBER_FORMATS}),
    )


def _format_error_message(col_name: str) -> Column:
    return F.concat(F.lit(f"Bad number in {col_name}: '"), col_name, F.lit("'"))


def bad_number_message() -> Column:
    """Return an error message for a row's first bad number, or null if there is none."""
    return F.coalesce(
        *(
            F.when(is_bad_number(name), _format_error_message(name))
            for name in NUMBER_FORMATS
        )
    )


def is_finite(number: Column) -> Column:
    """Check that a number is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def typed(calls_df: DataFrame) -> DataFrame:
    """Cast `pos` and `qual` to their numeric types; bad numbers become null."""
    return calls_df.withColumns({name: parse_number(name) for name in NUMBER_FORMATS})


def cast_and_validate(calls_df: DataFrame) -> DataFrame:
    """Cast like `typed` and add each row's `bad_number_message` as `bad_number`, parsing each value only once."""
    parsed_df = calls_df.withColumns(
        {f"_{name}": parse_number(name) for name in NUMBER_FORMATS}
    )
    message = F.coalesce(
        *(
            F.when(F.isnull(f"_{name}"), _format_error_message(name))
            for name in NUMBER_FORMATS
        )
    )
    columns = (
        F.col(f"_{name}").alias(name) if name in NUMBER_FORMATS else name
        for name in calls_df.columns
    )
    return parsed_df.select(*columns, message.alias(BAD_NUMBER))


def cast_numbers(calls_df: DataFrame) -> DataFrame:
    """Cast `pos` and `qual` without validation. Cheaper than `typed`, but the input must have no bad numbers."""
    return calls_df.withColumns(
        {name: F.col(name).cast(dtype) for name, (dtype, _) in NUMBER_FORMATS.items()}
    )
