"""Reports on the rows that deduplication drops from RAW and the effect of the next merge on INT.

Invalid numbers are treated as null here, so the reports also work on a store whose merges fail.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.keys import all_not_null, concat_matching_names
from strata.functions.numbers import typed
from strata.functions.text import replace_null_markers
from strata.functions.times import timestamp_literal
from strata.operators.dedup import latest_first_order, latest_per_key, to_rank_struct
from strata.operators.multiset import union_by_name
from strata.operators.skew import (
    HotKeys,
    lookup_join,
    apply_with_skew_handling,
    repeat_rows,
)
from strata.reports.history import changed_columns
from strata.schemas import CALL, COPY_TIME, KEY, PAYLOAD
from strata.session import checkpoint


def preview_merge_actions(raw: DataFrame, intermediate: DataFrame) -> DataFrame:
    """Return the action that merging RAW into INT would take for each key in either layer.

    `keep`: the key is not in RAW. `insert`: it is not in INT or contains a null. `regress`: a newer INT row
    would be overwritten. `update`: values would change. `restamp`: only lineage columns would change.
    """
    # All of a key's INT rows equal the latest RAW row if and only if their min and max do, so no join is needed.
    merge_action = (
        F.when(F.col("raw_rows") == 0, "keep")
        .when((F.col("int_rows") == 0) | ~all_not_null(), "insert")
        .when(
            F.expr(
                f"first.{COPY_TIME} > winner.{COPY_TIME} OR (winner.undated AND NOT first.undated)"
            ),
            "regress",
        )
        .when(F.expr("first != winner OR last != winner"), "update")
        .otherwise("restamp")
    )
    return (
        union_by_name(
            [
                typed(raw).select(*KEY, to_rank_struct().alias("raw")),
                intermediate.select(*KEY, to_rank_struct().alias("stored")),
            ]
        )
        .groupBy(*KEY)
        .agg(
            F.min("raw").alias("winner"),
            F.min("stored").alias("first"),
            F.max("stored").alias("last"),
            F.count("raw").alias("raw_rows"),
            F.count("stored").alias("int_rows"),
        )
        .select(*KEY, merge_action.alias("effect"), "raw_rows", "int_rows")
    )


def compute_column_impact(raw: DataFrame, intermediate: DataFrame) -> DataFrame:
    """Count the INT values per payload column that a merge would leave unchanged, set to null, populate or change."""
    source = latest_per_key(typed(raw)).select(*KEY, F.struct(*PAYLOAD).alias("new"))
    target = intermediate.filter(all_not_null()).select(
        *KEY, F.struct(*PAYLOAD).alias("old")
    )
    counts = ", ".join(
        f"""struct('{name}' AS column_name, count_if(old.{name} <=> new.{name}) AS unchanged,
            count_if(old.{name} IS NOT NULL AND new.{name} IS NULL) AS wiped,
            count_if(old.{name} IS NULL AND new.{name} IS NOT NULL) AS filled,
            count_if(old.{name} != new.{name}) AS changed)"""
        for name in PAYLOAD
    )
    return (
        lookup_join(target, source, KEY)
        .selectExpr(f"array({counts}) AS counts")
        .select(F.inline("counts"))
    )


def _find_duplicates(calls: DataFrame) -> DataFrame:
    """Return all but the latest row per key, with that row as `winner`. Uses one window partition per key."""
    key_window = (
        Window.partitionBy(*KEY)
        .orderBy(*latest_first_order())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        calls.withColumns(
            {
                "winner": F.first(to_rank_struct()).over(key_window),
                "position": F.row_number().over(key_window),
            }
        )
        .filter("position > 1")
        .drop("position")
    )


def _find_hot_key_duplicates(calls: DataFrame, hot: HotKeys) -> DataFrame:
    """Skew-safe version of `_find_duplicates` for keys with any number of rows."""
    distinct_rows = checkpoint(calls.groupBy(*CALL).count())
    with_latest = hot.join(
        distinct_rows,
        distinct_rows.groupBy(*KEY).agg(F.min(to_rank_struct()).alias("winner")),
        KEY,
    )
    is_latest = (to_rank_struct() == F.col("winner")).cast("int")
    return repeat_rows(
        with_latest.withColumn("count", F.col("count") - is_latest), "count"
    )


def find_dropped_rows(raw: DataFrame) -> DataFrame:
    """Return the typed rows dropped by deduplication, with a reason relative to their key's latest row.

    `copy`: same time and payload. `tie`: same time only. `resent`: same payload only.
    `superseded`: both differ.
    """
    duplicates = apply_with_skew_handling(
        typed(raw), KEY, usual=_find_duplicates, hot=_find_hot_key_duplicates
    )
    same_payload = " AND ".join(f"`{name}` <=> winner.{name}" for name in PAYLOAD)
    reason = f"if({COPY_TIME} <=> winner.{COPY_TIME}, if(same, 'copy', 'tie'), if(same, 'resent', 'superseded'))"
    return duplicates.withColumn("same", F.expr(same_payload)).select(
        *CALL,
        F.expr(reason).alias("reason"),
        F.col(f"winner.{COPY_TIME}").alias("winner_time"),
    )


def _find_ties(raw: DataFrame) -> DataFrame:
    """Return the rows tied for their key's latest copy time."""
    key_window = Window.partitionBy(*KEY)
    latest_rows = raw.withColumn(
        "rank", F.rank().over(key_window.orderBy(F.desc_nulls_last(COPY_TIME)))
    ).filter("rank = 1")
    return latest_rows.withColumn("rivals", F.count("*").over(key_window)).filter(
        "rivals > 1"
    )


def _find_hot_key_ties(raw: DataFrame, hot: HotKeys) -> DataFrame:
    latest_times = raw.groupBy(*KEY).agg(F.max(COPY_TIME).alias(COPY_TIME))
    return hot.join(raw, latest_times, latest_times.columns, "left_semi")


def _summarize_payload_conflicts(ties: DataFrame) -> DataFrame:
    conflict_flags = {
        name: F.expr(
            f"min(`{name}`) != max(`{name}`) OR count(`{name}`) BETWEEN 1 AND count(*) - 1"
        )
        for name in PAYLOAD
    }
    return (
        typed(ties)
        .groupBy(*CALL)
        .agg(F.count("*").alias("copies"))
        .groupBy(*KEY, COPY_TIME)
        .agg(
            F.sum("copies").alias("tied_rows"),
            F.count("*").alias("payloads"),
            concat_matching_names(conflict_flags).alias("differing_columns"),
        )
        .filter("payloads > 1")
    )


def find_conflicting_ties(raw: DataFrame) -> DataFrame:
    """Find keys with conflicting payloads at their latest copy time, and list the columns that differ."""
    return apply_with_skew_handling(
        raw,
        KEY,
        usual=lambda df: _summarize_payload_conflicts(_find_ties(df)),
        hot=lambda df, hot: _summarize_payload_conflicts(_find_hot_key_ties(df, hot)),
    )


def compare_batch_to_final(
    batch: DataFrame, copied_at: datetime, target: DataFrame
) -> DataFrame:
    """Compare an incoming batch of string columns with FINAL, skipping keys that contain a null.

    `added`: the key is new. `stored_is_later`: FINAL's row has a later copy time. Otherwise `changed` if the
    payload differs, `resent` if only the copy time differs, or `unchanged`. `target` may be FINAL or INT; only
    its rows that match the batch's keys are deduplicated.
    """
    calls = (
        replace_null_markers(batch)
        .filter(all_not_null())
        .withColumn(COPY_TIME, timestamp_literal(copied_at))
    )
    batch_keys = calls.select(*KEY).distinct()
    version = F.struct(*PAYLOAD, COPY_TIME)
    new = latest_per_key(typed(calls.select(*CALL))).select(*KEY, version.alias("new"))
    matched_rows = lookup_join(target.select(*CALL), batch_keys, KEY, often_small=True)
    old = latest_per_key(matched_rows).select(*KEY, version.alias("old"))
    change_type = f"""CASE WHEN old IS NULL THEN 'added' WHEN old.{COPY_TIME} > new.{COPY_TIME} THEN 'stored_is_later'
        WHEN differing != '' THEN 'changed' WHEN old <=> new THEN 'unchanged' ELSE 'resent' END"""
    return (
        new.join(old, list(KEY), "left")
        .withColumn("differing", F.when(F.isnotnull("old"), changed_columns()))
        .selectExpr(
            *KEY,
            f"{change_type} AS change_type",
            "nullif(differing, '') AS changed_columns",
            f"old.{COPY_TIME} AS old_time",
            f"new.{COPY_TIME} AS new_time",
        )
    )
