"""Build INT from RAW and FINAL from INT.

Each step uses optimistic concurrency: it snapshots its target before reading its source, and retries if
the target changes in the meantime. Runs can therefore overlap without reverting a table to an older source.
A retry costs a full merge, so merges are serialized.

A strict merge reads RAW once. A row with an invalid number ranks first within its key, so it reaches the
write, where it is detected and prevents the commit.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.errors import BadNumberError, ConcurrentWriteError
from strata.functions.keys import all_not_null, key_hash
from strata.functions.numbers import BAD_NUMBER, cast_numbers, typed, cast_and_validate
from strata.functions.text import replace_null_markers
from strata.functions.times import date_of, timestamp_literal
from strata.operators.bloom import split_by_bloom_filter, split_possible_duplicates
from strata.operators.dedup import (
    first_per_group,
    latest_first_order,
    latest_per_key,
    to_rank_struct,
)
from strata.operators.merge import FROM_SOURCE, IS_UNIQUE, MERGE_FLAGS, upsert
from strata.operators.skew import is_large
from strata.operators.validation import require_valid_batch
from strata.schemas import (
    CALL,
    COPY_TIME,
    FLAG,
    INT,
    KEY,
    LINEAGE,
    PAYLOAD,
    extend_schema,
)
from strata.sources.store import Store
from strata.sources.table import Draft, Table, retry_on_conflict


class Lineage(NamedTuple):
    """The lineage values that a run writes to the rows it merges."""

    ingestion_id: str
    source_file: str


class RowCounts(NamedTuple):
    """Row counts of the RAW version that was merged and of the resulting FINAL."""

    raw_rows: int
    final_rows: int


def with_lineage(calls: DataFrame, *runs: Lineage) -> DataFrame:
    """Add lineage columns to a merge source, so that one merge is equivalent to merging each of `runs` in order.

    For a complete key, the last run overwrites the earlier ones. A key with a null field never
    matches, so every run inserts its own row.
    """
    lineage_columns = [
        [F.lit(value).alias(name) for name, value in run._asdict().items()]
        for run in runs
    ]
    if len(runs) == 1:
        return calls.select("*", *lineage_columns[0])
    run_structs = [F.struct(*columns) for columns in lineage_columns]
    return calls.select(
        "*",
        F.inline(
            F.when(all_not_null(), F.array(run_structs[-1])).otherwise(
                F.array(*run_structs)
            )
        ),
    )


def _mark_valid(calls: DataFrame) -> DataFrame:
    """Mark typed calls as having no invalid numbers."""
    return calls.withColumn(BAD_NUMBER, F.lit(None).cast("string"))


def get_latest_calls(
    raw: DataFrame, lenient: bool = False, existing_calls: DataFrame | None = None
) -> DataFrame:
    """Return the latest typed row per key across RAW rows and any already typed `existing_calls`.

    If a key has a row with an invalid number, that row is returned instead, with the error in `bad_number`.
    With `lenient`, invalid numbers become null.
    """
    calls = _mark_valid(typed(raw)) if lenient else cast_and_validate(raw)
    if existing_calls is not None:
        calls = calls.unionByName(_mark_valid(existing_calls))
    return first_per_group(
        calls, KEY, F.asc_nulls_last(BAD_NUMBER), *latest_first_order()
    )


def _write_validated(
    table: Table,
    rows: DataFrame,
    partition: Column | None = None,
    extra: Sequence[str] = (),
    clustered: bool = False,
    **metrics: Column,
) -> Draft:
    """Call `Table.write` and raise `BadNumberError` if any row is flagged with an invalid number."""
    draft = table.write(
        rows, partition, extra, clustered, first_bad=F.min(BAD_NUMBER), **metrics
    )
    if message := draft.measured.get("first_bad"):
        raise BadNumberError(message)
    return draft


def merge_history(store: Store, lineage: Lineage, lenient: bool = False) -> int:
    """Upsert the latest row per key from all of RAW into INT, and return INT's row count.

    RAW is the source of truth: its rows overwrite even newer INT rows and get this run's
    lineage. Keys absent from RAW are left unchanged. INT is created if it does not exist.
    """

    def attempt() -> int:
        base = store.intermediate.snapshot()
        source = with_lineage(get_latest_calls(store.raw.read(), lenient), lineage)
        draft = _write_validated(
            store.intermediate,
            upsert(_mark_valid(store.intermediate.read(base)), source),
        )
        return store.intermediate.replace(draft, base).row_count

    with store.turn_to_merge():
        return retry_on_conflict(attempt)


def _write_latest(table: Table, rows: DataFrame) -> Draft:
    """Write the latest of the stored `rows` per key. Nearly all keys are unique, so their rows need no shuffle."""
    if not is_large(rows):
        return table.write(latest_per_key(rows))
    unique_rows, possible_duplicates = split_possible_duplicates(rows)
    return table.write(
        table.cluster(unique_rows, latest_per_key(possible_duplicates)), clustered=True
    )


def rebuild_final(store: Store) -> int:
    """Replace FINAL with the latest INT row per key, and return its row count."""

    def attempt() -> int:
        base = store.final.snapshot()
        return store.final.replace(
            _write_latest(store.final, store.intermediate.read()), base
        ).row_count

    return retry_on_conflict(attempt)


def merge_and_rebuild(store: Store, *runs: Lineage, lenient: bool = False) -> RowCounts:
    """Apply the equivalent of `merge_history` for each of `runs`, followed by `rebuild_final`.

    Uses a single merge regardless of the number of runs, and usually reads and counts only the new RAW rows.
    """

    def attempt() -> RowCounts:
        layers = _LayerSnapshots(store)
        target, latest_calls, unchanged = layers.merge_inputs(lenient)
        source = with_lineage(latest_calls, *runs)
        merge_state = layers.count_raw(merged=True, lenient=lenient)
        if len(runs) == 1 and not layers.intermediate.has_data:
            return layers.fill(source, merge_state)
        unchanged_with_lineage = (
            None if unchanged is None else with_lineage(unchanged, runs[-1])
        )
        return layers.replace(
            upsert(_mark_valid(target), source), merge_state, unchanged_with_lineage
        )

    with store.turn_to_merge():
        return retry_on_conflict(attempt)


def merge_newer(store: Store, calls: DataFrame) -> RowCounts:
    """Upsert typed calls with their own lineage, updating only where they are newer, and replace FINAL."""
    source = _mark_valid(latest_per_key(calls.select(*INT.names)))
    is_newer = to_rank_struct(PAYLOAD + LINEAGE, alias="new") < to_rank_struct(
        PAYLOAD + LINEAGE, alias="old"
    )

    def attempt() -> RowCounts:
        layers = _LayerSnapshots(store)
        merge_state = layers.count_raw(merged=False, lenient=True)
        if not layers.intermediate.has_data:
            return layers.fill(source, merge_state)
        target = _mark_valid(store.intermediate.read(layers.intermediate))
        return layers.replace(upsert(target, source, only_if=is_newer), merge_state)

    with store.turn_to_merge():
        return retry_on_conflict(attempt)


def refresh_from_raw(store: Store, lineage: Lineage, lenient: bool = False) -> int:
    """Fully refresh INT and FINAL from RAW, and return their row count.

    The existing tables are not read, so this works even if they are corrupt. An invalid number aborts the refresh.
    """

    def attempt() -> RowCounts:
        layers = _LayerSnapshots(store)
        source = with_lineage(
            get_latest_calls(store.raw.read(layers.raw), lenient), lineage
        )
        return layers.fill(source, layers.count_raw(merged=True, lenient=lenient))

    with store.turn_to_merge():
        return retry_on_conflict(attempt).final_rows


def read_known_keys(store: Store) -> DataFrame:
    """Return the keys in RAW and INT, including duplicates. RAW data known to be merged into INT is not read."""
    layers = _LayerSnapshots(store)
    unmerged = layers.added if layers.seen.merged else store.raw.read(layers.raw)
    return (
        store.intermediate.read(layers.intermediate)
        .select(*KEY)
        .union(unmerged.select(*KEY))
    )


class _RawMergeState(NamedTuple):
    """Metadata on an INT version: RAW's contents at write time, its row count and whether it was fully merged."""

    folders: Sequence[str] = ()
    linked: Sequence[str] = ()
    rows: int | None = None
    merged: bool = False
    lenient: bool = False


class _LayerSnapshots:
    """Layer snapshots at job start. INT and FINAL are replaced together; both are written before either is committed.

    `added` holds the rows appended to RAW since INT was written, or all of RAW if it has changed in any other way.
    """

    def __init__(self, store: Store):
        self.store = store
        self.intermediate = store.intermediate.snapshot()
        self.final = store.final.snapshot()
        self.raw, state = store.raw.snapshot(), _RawMergeState(
            **self.intermediate.notes
        )
        is_append_only = (
            state.rows is not None
            and state.linked == self.raw.linked
            and {*state.folders} <= {*self.raw.folders}
        )
        self.seen = state if is_append_only else _RawMergeState(rows=0)
        new_folders = sorted(set(self.raw.folders).difference(self.seen.folders))
        self.added = store.raw.scan(
            new_folders, [] if is_append_only else self.raw.linked
        )

    def count_raw(self, merged: bool, lenient: bool) -> _RawMergeState:
        return _RawMergeState(
            self.raw.folders,
            self.raw.linked,
            self.seen.rows + self.added.count(),
            merged,
            lenient,
        )

    def merge_inputs(
        self, lenient: bool
    ) -> tuple[DataFrame, DataFrame, DataFrame | None]:
        """Return the merge target, the merge source (RAW's latest row per key) and any calls that bypass the merge.

        If INT holds the previous merge's latest rows, only the new RAW rows are deduplicated against them, unless
        that merge was lenient and this one is strict. A previously merged row with a unique key is then excluded
        from the target, since updating it is equivalent to reinserting it. For a large INT it is also excluded from
        the source if no new row has its key. It then bypasses the merge, and only its lineage changes.
        """
        table = self.store.intermediate
        if not self.seen.merged or (self.seen.lenient and not lenient):
            return (
                table.read(self.intermediate),
                get_latest_calls(self.store.raw.read(self.raw), lenient),
                None,
            )
        stored = table.scan(
            self.intermediate.folders,
            schema=extend_schema(INT, **dict.fromkeys(MERGE_FLAGS, FLAG)),
        )
        candidates = stored.filter(FROM_SOURCE)
        unchanged = None
        is_unique = F.col(IS_UNIQUE)
        if is_large(stored):
            unmatched, possible_matches = split_by_bloom_filter(
                candidates.filter(is_unique), self.added.select(key_hash())
            )
            candidates = candidates.filter(~is_unique).union(possible_matches)
            unchanged = _mark_valid(unmatched.drop(*LINEAGE))
        latest_calls = get_latest_calls(self.added, lenient, candidates.select(*CALL))
        return (
            stored.filter(f"NOT ({FROM_SOURCE} AND {IS_UNIQUE})").drop(*MERGE_FLAGS),
            latest_calls,
            unchanged,
        )

    def fill(self, source: DataFrame, merge_state: _RawMergeState) -> RowCounts:
        """Write a source that has one row per key, and commit the same files to both INT and FINAL."""
        rows = source.withColumns({FROM_SOURCE: F.lit(True), IS_UNIQUE: all_not_null()})
        draft = _write_validated(self.store.intermediate, rows, extra=MERGE_FLAGS)
        return self._publish(draft, draft, draft.row_count, merge_state)

    def replace(
        self,
        upserted: DataFrame,
        merge_state: _RawMergeState,
        unchanged: DataFrame | None = None,
    ) -> RowCounts:
        """Replace INT with the `upsert` result plus any `unchanged` rows, and FINAL with its latest row per key.

        Nearly all keys have a single row. Those rows are written to separate folders shared by both
        tables, so only the few remaining rows are deduplicated and written a second time.
        """
        table = self.store.intermediate
        is_unique = F.col(IS_UNIQUE)
        clustered = unchanged is not None
        rows = table.cluster(unchanged, upserted) if clustered else upserted
        draft = _write_validated(
            table,
            rows,
            is_unique,
            MERGE_FLAGS,
            clustered,
            unique_rows=F.count_if(is_unique),
        )
        deduplicated = self.store.final.write(
            latest_per_key(draft.only(False).read().drop(*MERGE_FLAGS))
        )
        final_rows = draft.measured["unique_rows"] + deduplicated.row_count
        return self._publish(
            draft, draft.only(True) + deduplicated, final_rows, merge_state
        )

    def _publish(
        self,
        intermediate: Draft,
        final: Draft,
        final_rows: int,
        merge_state: _RawMergeState,
    ) -> RowCounts:
        self.store.intermediate.replace(
            intermediate, self.intermediate, notes=merge_state._asdict()
        )
        try:
            self.store.final.replace(final, self.final)
        except ConcurrentWriteError:
            # The merge is already committed to INT and must not be repeated.
            return retry_on_conflict(
                lambda: _LayerSnapshots(self.store)._catch_up_final()
            )
        return RowCounts(merge_state.rows, final_rows)

    def _catch_up_final(self) -> RowCounts:
        final = _write_latest(
            self.store.final, self.store.intermediate.read(self.intermediate)
        )
        self.store.final.replace(final, self.final)
        return RowCounts(self.seen.rows or self.added.count(), final.row_count)


def _rewrite_affected_partitions(
    table: Table, changes: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
) -> None:
    """Rewrite only the date partitions that contain a key from `changes`.

    `merge_fn` takes the stored rows of those partitions and returns their replacement, including new
    keys. Partitions are located by key hash; a collision only causes an extra partition to be rewritten.
    """

    def attempt() -> None:
        base, partition_dates = table.snapshot(), None
        if base.folders:
            key = key_hash().alias("key")
            stored = (
                table.read(base)
                .select(key, date_of(table.time).alias(table.time))
                .distinct()
            )
            partition_dates = table.days_of(
                stored.join(changes.select(key).distinct(), "key", "left_semi")
            )
        table.replace(
            merge_fn(table.read(base, partition_dates)), base, partition_dates
        )

    retry_on_conflict(attempt)


def merge_batch(
    store: Store, batch: DataFrame, copied_at: datetime, lineage: Lineage
) -> int:
    """Merge one batch of string columns into INT without reading RAW, and return the batch's row count.

    Keys outside the batch keep their lineage, and INT rows newer than the batch are preserved,
    so the merge is idempotent. An invalid batch raises and leaves INT unchanged.
    """
    rows = replace_null_markers(batch)
    count = require_valid_batch(rows)
    calls = cast_numbers(
        rows.withColumn(COPY_TIME, timestamp_literal(copied_at)).select(*CALL)
    )
    source = with_lineage(latest_per_key(calls), lineage)
    should_update = F.expr(f"(old.{COPY_TIME} > new.{COPY_TIME}) IS NOT TRUE")
    _rewrite_affected_partitions(
        store.intermediate,
        rows,
        lambda stored: upsert(stored, source, only_if=should_update),
    )
    return count
