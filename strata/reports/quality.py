"""Data quality reports for a weekly batch and the raw history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.keys import all_not_null, has_missing_key
from strata.functions.numbers import NUMBER_FORMATS, is_bad_number, typed
from strata.functions.text import normalize_text, is_null_marker
from strata.operators.dedup import latest_per_key
from strata.operators.multiset import union_by_name
from strata.schemas import CALL, COPY_TIME, DELIVERED, KEY, build_schema
from strata.session import create_local_dataframe

# Low-cardinality columns whose distribution should be stable from week to week.
CATEGORY_COLUMNS = ("chrom", "filter", "format", "origen", "resultado")


def _unpivot_columns(
    df: DataFrame, columns: Sequence[str], *id_columns: str
) -> DataFrame:
    return df.unpivot(list(id_columns), list(columns), "column_name", "value")


def _add_missing_column_rows(
    report: DataFrame, columns: Sequence[str], count_columns: Sequence[str]
) -> DataFrame:
    """Add zero-count rows for columns missing from a per-column report because its input was empty."""
    column_names = create_local_dataframe(
        report.sparkSession, [(name,) for name in columns], build_schema("column_name")
    )
    return column_names.join(report, "column_name", "left").fillna(
        0, list(count_columns)
    )


def count_null_markers(batch: DataFrame) -> DataFrame:
    """Count the values in an incoming batch that will be loaded as null, by column and null marker."""
    return (
        _unpivot_columns(batch, DELIVERED)
        .filter(F.isnull("value") | is_null_marker("value"))
        .groupBy("column_name", F.col("value").alias("marker"))
        .agg(F.count("*").alias("cell_count"))
    )


def key_field_checks(calls: DataFrame) -> DataFrame:
    """Count null, empty, space-only and "." values per key column. Only null and empty values fail the check."""
    checks = ", ".join(
        f"""struct('{name}' AS key_field, count(*) AS row_count, count_if({name} IS NULL) AS null_count,
            count_if({name} = '') AS empty_count, count_if({name} != '' AND trim({name}) = '') AS space_count,
            count_if({name} = '.') AS dot_count)"""
        for name in KEY
    )
    return (
        calls.selectExpr(f"array({checks}) AS checks")
        .select(F.inline("checks"))
        .withColumn("passes", F.expr("null_count = 0 AND empty_count = 0"))
    )


def find_invalid_numbers(raw: DataFrame) -> DataFrame:
    """Find invalid numbers that would fail a strict merge, with their row counts and first and last copy times."""
    invalid_values = raw.withColumns(
        {name: F.when(is_bad_number(name), F.col(name)) for name in NUMBER_FORMATS}
    )
    return (
        _unpivot_columns(invalid_values, list(NUMBER_FORMATS), COPY_TIME)
        .filter("value IS NOT NULL")
        .groupBy("column_name", F.col("value").alias("bad_value"))
        .agg(
            F.count("*").alias("row_count"),
            F.min(COPY_TIME).alias("first_seen"),
            F.max(COPY_TIME).alias("last_seen"),
        )
    )


def profile_columns(df: DataFrame, columns: Sequence[str] = DELIVERED) -> DataFrame:
    """Profile string columns in one scan: null count, distinct count, length range and most frequent value."""
    column_stats = (
        _unpivot_columns(df, columns)
        .groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(
            F.expr("sum(count) FILTER (WHERE value IS NULL) AS null_count"),
            F.expr("count(value) AS distinct_count"),
            F.expr("bigint(min(length(value))) AS min_length"),
            F.expr("bigint(max(length(value))) AS max_length"),
            F.expr(
                "min(struct(-count AS rank, value)) FILTER (WHERE value IS NOT NULL) AS top"
            ),
        )
        .selectExpr(
            "* EXCEPT (top)", "top.value AS top_value", "-top.rank AS top_count"
        )
    )
    return _add_missing_column_rows(
        column_stats, columns, ["null_count", "distinct_count", "top_count"]
    )


def compute_drift(
    batch: DataFrame, history: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Measure each column's distribution drift between a batch and the history.

    `distance` is the total variation distance: 0 for identical distributions, 1 for disjoint ones.
    """
    combined = union_by_name(
        df.select(*columns, F.lit(in_batch).alias("in_batch"))
        for df, in_batch in ((batch, True), (history, False))
    )
    frequency_diff = f"abs(try_divide(batch_rows, {batch.count()}) - try_divide(history_rows, {history.count()}))"
    column_stats = (
        _unpivot_columns(combined, columns, "in_batch")
        .groupBy("column_name", "value")
        .agg(
            F.expr("count_if(in_batch) AS batch_rows"),
            F.expr("count_if(NOT in_batch) AS history_rows"),
        )
        .groupBy("column_name")
        .agg(
            F.expr(f"sum({frequency_diff}) / 2 AS distance"),
            F.expr("count_if(history_rows = 0) AS new_values"),
            F.expr("sum(if(history_rows = 0, batch_rows, 0)) AS new_value_rows"),
            F.expr("count_if(batch_rows = 0) AS absent_values"),
        )
        .withColumn("distance", F.expr("if(distance > 1, 1, distance)"))
    )
    return _add_missing_column_rows(
        column_stats, columns, ["new_values", "new_value_rows", "absent_values"]
    )


def build_site_scorecard(raw: DataFrame) -> DataFrame:
    """Count each source site's duplicate rows, rows with a missing key and rows retained in FINAL."""
    distinct_rows = raw.groupBy(*CALL).agg(F.count("*").alias("copies"))
    delivered = distinct_rows.select(
        "origen", COPY_TIME, "copies", has_missing_key().alias("keyless")
    )
    deduplicated = latest_per_key(typed(raw)).select(
        "origen", F.lit(True).alias("survives")
    )
    return (
        union_by_name([delivered, deduplicated])
        .groupBy("origen")
        .agg(
            F.expr("sum(copies) AS raw_rows"),
            F.expr("sum(copies - 1) AS repeated_rows"),
            F.expr("sum(if(keyless, copies, 0)) AS keyless_rows"),
            F.expr("count(survives) AS surviving_rows"),
            F.expr("1 - count(survives) / sum(copies) AS removed_share"),
            F.max(COPY_TIME).alias("last_copy"),
        )
    )


def find_spelling_variants(calls: DataFrame) -> DataFrame:
    """Find non-null keys that differ only in case, padding or Unicode form, and so are not deduplicated.

    Rows are first aggregated by exact key, so each window partition has only one row per spelling.
    """
    normalized_keys = {f"folded_{name}": normalize_text(name) for name in KEY}
    return (
        calls.filter(all_not_null())
        .groupBy(*KEY)
        .agg(F.count("*").alias("row_count"))
        .withColumns(normalized_keys)
        .select(
            *KEY,
            *normalized_keys,
            "row_count",
            F.count("*").over(Window.partitionBy(*normalized_keys)).alias("spellings"),
        )
        .filter("spellings > 1")
    )
