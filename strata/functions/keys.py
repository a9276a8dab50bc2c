"""Predicates and hashes over the business key and other column groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import has_text
from strata.schemas import KEY

MISSING_VARIANT_ID = "."


def all_not_null(columns: Sequence[str] = KEY) -> Column:
    """Check whether all columns are non-null."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def has_missing_key() -> Column:
    """Check whether any key column is null or empty."""
    return F.expr(" OR ".join(f"coalesce({name}, '') = ''" for name in KEY))


def has_variant_id() -> Column:
    """Check that the variant id is not null, blank or the `.` placeholder for an unnamed variant."""
    return has_text("id") & (F.col("id") != MISSING_VARIANT_ID)


def key_hash(columns: Sequence[str] = KEY) -> Column:
    """Compute a 64-bit hash of the columns. Unlike plain `xxhash64`, it is sensitive to which columns are null."""
    return F.expr(
        "xxhash64({})".format(
            ", ".join(f"`{name}` IS NULL, `{name}`" for name in columns)
        )
    )


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, in the given order."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
