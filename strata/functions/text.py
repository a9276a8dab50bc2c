"""Helpers for null markers, blank strings and text normalization."""

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.schemas import DELIVERED

# Strings treated as null in a weekly file. They must match the entire field; "." is not a null marker.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def is_null_marker(col_name: str) -> Column:
    return F.expr(f"`{col_name}` IN {NULL_MARKERS}")


def replace_null_markers(
    df: DataFrame, columns: Iterable[str] = DELIVERED
) -> DataFrame:
    """Replace null markers in `columns` with null."""
    return df.withColumns(
        {
            name: F.expr(f"if(`{name}` IN {NULL_MARKERS}, NULL, `{name}`)")
            for name in columns
        }
    )


def has_text(col_name: str) -> Column:
    """Check that a value is not null, empty or only spaces."""
    return F.isnotnull(col_name) & (F.trim(col_name) != "")


def normalize_text(col_name: str) -> Column:
    """Trim surrounding spaces, convert to lowercase and normalize to Unicode NFC.

    Spark has no built-in Unicode normalization, so non-ASCII values go through a pandas UDF.
    """

    @F.pandas_udf("string")
    def normalize_nfc(values: pd.Series) -> pd.Series:
        return values.str.normalize("NFC")

    lowercased = F.lower(F.trim(col_name))
    return F.coalesce(
        normalize_nfc(
            F.when(F.octet_length(col_name) > F.length(col_name), lowercased)
        ),
        lowercased,
    )
