"""Maintenance jobs that repair, expire, compact, back up or consolidate the raw history.

Rows moved out of RAW are committed to the target table first, so a crash cannot lose them, and a
retry rolls back any rows that a crashed attempt left there. Only the affected date partitions are
rewritten. If a run appends to RAW concurrently, the job raises `ConcurrentWriteError` and leaves
both tables unchanged.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.errors import ConcurrentWriteError, StoreError
from strata.functions.numbers import bad_columns, has_bad_number, typed
from strata.functions.times import date_of, timestamp_literal
from strata.operators.dedup import to_rank_struct, unpack_rank_struct
from strata.operators.skew import join_null_safe, lookup_join, repeat_rows
from strata.plans.layers import (
    Lineage,
    merge_and_rebuild,
    refresh_from_raw,
    with_lineage,
)
from strata.schemas import CALL, COPY_TIME, DELIVERED, KEY, LINEAGE
from strata.session import checkpoint, run_in_parallel
from strata.sources.history import read_backup, write_backup
from strata.sources.store import Store
from strata.sources.table import Days, Draft, Snapshot, IdempotencyKey, Table


def _move_raw_rows(
    raw: Table,
    base: Snapshot,
    days: Days,
    df: DataFrame,
    should_move: Column,
    target: Table,
) -> Draft:
    """Rewrite RAW's partitions for `days` from `df` in one pass, moving rows that match `should_move` to `target`."""
    draft = target.write(df, part=should_move, moved_rows=F.count_if(should_move))
    incomplete_moves = [
        move
        for move in target.snapshot().progress
        if not base.contains(IdempotencyKey(move))
    ]
    target.append(draft.only(True), [IdempotencyKey(draft.name)])
    try:
        raw.replace(draft.only(False), base, days, [IdempotencyKey(draft.name)])
    except ConcurrentWriteError:
        target.retract([draft.name])
        raise
    # RAW has advanced past the base snapshots of the incomplete moves, so they can no longer commit.
    target.retract(incomplete_moves)
    return draft


def quarantine_invalid_numbers(store: Store) -> int:
    """Move rows with invalid numbers from RAW to `store.bad_rows` and return the moved row count."""
    base = store.raw.snapshot()
    days = store.raw.days_of(store.raw.read(base).filter(has_bad_number()))
    if not days:
        return 0
    flagged_df = store.raw.read(base, days).withColumn("bad_columns", bad_columns())
    draft = _move_raw_rows(
        store.raw, base, days, flagged_df, F.isnotnull("bad_columns"), store.bad_rows
    )
    return draft.measured["moved_rows"]


def repair_and_resume(store: Store, lineage: Lineage) -> int:
    """Quarantine rows whose invalid numbers block the merge, rerun it and return the quarantined row count."""
    quarantined_count = quarantine_invalid_numbers(store)
    merge_and_rebuild(store, lineage)
    return quarantined_count


def roll_back_day(store: Store, day: date, lineage: Lineage) -> DataFrame:
    """Drop the RAW partition for one copy date and rebuild INT and FINAL from the remaining rows.

    A merge never deletes, so INT is rebuilt too; otherwise deleted keys would reappear.
    Returns every key that lost rows, with its remaining version and its `outcome`: `deleted`,
    `unaffected` (it has a later row) or `restored` (to an earlier one).
    """
    base = store.raw.snapshot()
    removed_counts_df = (
        store.raw.read(base, [day])
        .groupBy(*KEY)
        .agg(F.count("*").alias("withdrawn_rows"))
    )
    store.raw.drop_days([day], base)
    refresh_from_raw(store, lineage, lenient=True)
    outcome = (
        F.when(F.isnull("ingestion_id"), "deleted")
        .when(date_of() > day, "unaffected")
        .otherwise("restored")
    )
    return join_null_safe(removed_counts_df, store.final.read(), KEY, "left").select(
        *CALL, outcome.alias("outcome"), "withdrawn_rows"
    )


def expire_superseded(store: Store, before: datetime) -> DataFrame:
    """Move rows older than `before` to `store.cold` if their key has a strictly later row.

    A merge would never select these rows. Returns the retained and expired row counts per copy date.
    """
    base = store.raw.snapshot()
    raw_df = store.raw.read(base)
    copy_time = F.col(COPY_TIME)
    days = store.raw.days_of(raw_df.filter(copy_time < timestamp_literal(before)))
    latest_df = raw_df.groupBy(*KEY).agg(F.max(copy_time).alias("latest"))
    candidates_df = lookup_join(
        store.raw.read(base, days), latest_df, KEY, null_safe=True
    )
    is_expired = copy_time < F.least("latest", timestamp_literal(before))
    expired_df = (
        _move_raw_rows(store.raw, base, days, candidates_df, is_expired, store.cold)
        .only(True)
        .read()
    )
    return (
        store.raw.read()
        .select(copy_time, F.lit(True).alias("kept"))
        .union(expired_df.select(copy_time, F.lit(False)))
        .groupBy(date_of().alias("copy_date"))
        .agg(
            F.expr("count_if(kept) AS kept_rows"),
            F.expr("count_if(NOT kept) AS expired_rows"),
        )
    )


def compact_raw(store: Store) -> int:
    """Deduplicate delivered rows into `store.compacted`, with their counts and first and last copy times."""
    compacted_df = (
        store.raw.read()
        .groupBy(*DELIVERED)
        .agg(
            F.count("*").alias("copies"),
            F.min(COPY_TIME).alias("first_copy"),
            F.max(COPY_TIME).alias("last_copy"),
        )
    )
    return store.compacted.replace(compacted_df).row_count


def export_raw(store: Store, backup_dir: str) -> None:
    """Back up RAW as CSV files in the historical layout. Lossless, except that empty strings become null."""
    write_backup(store.raw.read(), backup_dir)


def restore_raw(store: Store, backup_dir: str) -> int:
    """Restore a backup into the RAW table of a new store and return the row count."""
    return store.raw.append(
        read_backup(store.spark, backup_dir), base=_require_empty_raw(store)
    ).row_count


def consolidate(
    target: Store, main_df: DataFrame, second_df: DataFrame, lineage: Lineage
) -> DataFrame:
    """Populate a new store from the raw histories of two others.

    The stores may have loaded the same files, so each row is repeated by the larger of its two
    occurrence counts. Returns each key's latest row, its source stores and its row count in the new RAW.
    """
    base = _require_empty_raw(target)
    counts_df = checkpoint(
        main_df.withColumn("in_main", F.lit(True))
        .unionByName(second_df.withColumn("in_main", F.lit(False)))
        .groupBy(*CALL)
        .agg(
            F.expr("count_if(in_main) AS main_rows"),
            F.expr("count_if(NOT in_main) AS second_rows"),
        )
        .withColumn("copies", F.greatest("main_rows", "second_rows"))
    )
    found_in = "CASE WHEN max(second_rows) = 0 THEN 'main' WHEN max(main_rows) = 0 THEN 'second' ELSE 'both' END"
    latest_df = (
        typed(counts_df)
        .groupBy(*KEY)
        .agg(
            F.min(to_rank_struct()).alias("newest"),
            F.expr(found_in).alias("found_in"),
            F.sum("copies").alias("raw_rows"),
        )
        .select(*unpack_rank_struct("newest", CALL), "found_in", "raw_rows")
    )
    raw_draft, latest_draft = run_in_parallel(
        target.spark,
        lambda: target.raw.write(repeat_rows(counts_df, "copies")),
        lambda: target.final.write(
            with_lineage(latest_df, lineage), extra=["found_in", "raw_rows"]
        ),
    )
    target.raw.append(raw_draft, base=base)
    target.intermediate.replace(latest_draft)
    target.final.replace(latest_draft)
    return latest_draft.read().drop(*LINEAGE)


def _require_empty_raw(store: Store) -> Snapshot:
    if (snapshot := store.raw.snapshot()).has_data:
        raise StoreError(f"{store.root} already has a raw history")
    return snapshot
