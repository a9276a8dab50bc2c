"""Tests for the effects of maintenance jobs on the store's tables."""

import random
from datetime import datetime

import pytest

from strata import ConcurrentWriteError, Lineage, Store, StoreError, schemas
from strata.plans import layers, maintenance
from strata.reports.controls import check_integrity
from strata.schemas import COPY_TIME, DELIVERED
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    as_multiset,
    make_raw_row,
    make_df,
    make_int_row,
    monday,
    records,
    values,
)

EDGE_CASE_TABLES = make_edge_case_tables()
RUN_LINEAGE = Lineage("new", "new.csv")
MIDYEAR = datetime(2025, 7, 1)


def test_repair_quarantines_invalid_rows_without_data_loss(spark, store):
    store.raw.append(make_df(spark, EDGE_CASE_TABLES["stalled_raw"]))
    assert (
        maintenance.repair_and_resume(store, RUN_LINEAGE) == store.bad_rows.count() > 0
    )
    assert set(values(store.bad_rows, "bad_columns")) == {
        ("pos",),
        ("qual",),
        ("pos,qual",),
    }
    all_rows = records(store.raw) + records(store.bad_rows.read().drop("bad_columns"))
    assert as_multiset(all_rows) == as_multiset(EDGE_CASE_TABLES["stalled_raw"])
    assert maintenance.quarantine_invalid_numbers(store) == 0
    findings_df = check_integrity(
        store.raw.read(), store.intermediate.read(), store.final.read()
    )
    assert findings_df.filter("severity = 'error' AND found > 0").isEmpty()


def test_rollback_does_not_rewrite_other_partitions(spark, store):
    store.raw.append(
        make_df(
            spark,
            [
                make_raw_row("a", 0),
                make_raw_row("a", 1),
                make_raw_row("b", 1),
                make_raw_row("c", 1),
                make_raw_row("c", 2),
            ],
        )
    )
    layers.merge_and_rebuild(store, RUN_LINEAGE)
    folders_before = store.raw.snapshot().folders
    outcomes_df = maintenance.roll_back_day(store, monday(1).date(), RUN_LINEAGE)
    assert values(outcomes_df, "id", "outcome") == [
        ("a", "restored"),
        ("b", "deleted"),
        ("c", "unaffected"),
    ]
    assert store.raw.snapshot().folders == [folders_before[0], folders_before[2]]
    layers.merge_and_rebuild(store, RUN_LINEAGE)
    assert values(store.final, "id", COPY_TIME) == [("a", monday(0)), ("c", monday(2))]


def test_expiry_archives_superseded_rows_and_preserves_latest_records(spark, store):
    original_df = make_df(spark, EDGE_CASE_TABLES["variant_raw"])
    store.raw.append(original_df)
    maintenance.expire_superseded(store, MIDYEAR)
    assert store.cold.count() > 0
    assert as_multiset(records(store.raw) + records(store.cold)) == as_multiset(
        EDGE_CASE_TABLES["variant_raw"]
    )
    latest_records = [
        as_multiset(records(layers.get_latest_calls(df)))
        for df in (original_df, store.raw.read())
    ]
    assert latest_records[0] == latest_records[1]


@pytest.mark.parametrize(
    ("crashes", "is_overtaken"), [(True, False), (False, True), (True, True)]
)
def test_interrupted_expiry_can_be_retried(
    spark, store, monkeypatch, crashes, is_overtaken
):
    store.raw.append(make_df(spark, [make_raw_row("a", 0), make_raw_row("a", 1)]))

    def failing_replace(*args):
        monkeypatch.undo()
        if is_overtaken:
            store.raw.append(make_df(spark, [make_raw_row("b", 0)]))
        if crashes:
            raise OSError("made up: the job was killed")
        return store.raw.replace(*args)

    monkeypatch.setattr(store.raw, "replace", failing_replace)
    with pytest.raises(OSError if crashes else ConcurrentWriteError):
        maintenance.expire_superseded(store, monday(5))
    maintenance.expire_superseded(store, monday(5))
    assert records(store.cold) == [make_raw_row("a", 0)]
    assert as_multiset(records(store.raw)) == as_multiset(
        [make_raw_row("a", 1)] + [make_raw_row("b", 0)] * is_overtaken
    )


def test_backup_round_trip_preserves_values_except_empty_strings(
    spark, store, tmp_path
):
    rng, alphabet = random.Random(1), 'a,""\n\r\\ \t\0#\ufeff\uffff\u2028\U0001f9ec'
    rows = EDGE_CASE_TABLES["variant_raw"] + [
        make_raw_row("early", fecha_copia=datetime(1, 1, 1, 0, 0, 0, 1))
    ]
    rows += [
        make_raw_row("")
        | {
            column: "".join(rng.choices(alphabet, k=rng.randrange(5)))
            for column in DELIVERED
        }
        for _ in rows
    ]
    store.raw.append(make_df(spark, rows))
    maintenance.export_raw(store, str(tmp_path / "backup"))

    restored_store = Store(spark, str(tmp_path / "restored")).create()
    assert maintenance.restore_raw(restored_store, str(tmp_path / "backup")) == len(
        rows
    )
    assert as_multiset(records(restored_store.raw)) == as_multiset(
        {k: v or None for k, v in row.items()} for row in rows
    )
    with pytest.raises(StoreError, match="already has"):
        maintenance.restore_raw(restored_store, str(tmp_path / "backup"))


def test_consolidate_keeps_max_duplicate_count_across_stores(spark, store):
    primary_rows = [make_raw_row("a")] * 3 + [make_raw_row("b")]
    secondary_rows = [
        make_raw_row("a"),
        make_raw_row("b"),
        make_raw_row("b"),
        make_raw_row("b", pos="0100"),
    ]
    maintenance.consolidate(
        store, make_df(spark, primary_rows), make_df(spark, secondary_rows), RUN_LINEAGE
    )
    assert as_multiset(records(store.raw)) == as_multiset(primary_rows) | as_multiset(
        secondary_rows
    )
    expected = as_multiset(
        make_int_row(variant_id, **RUN_LINEAGE._asdict()) for variant_id in "ab"
    )
    assert (
        as_multiset(records(store.intermediate))
        == as_multiset(records(store.final))
        == expected
    )


def test_integrity_check_detects_corrupt_final(spark):
    int_rows = [make_int_row("a"), make_int_row("b"), make_int_row("c")]
    final_rows = [make_int_row("a"), make_int_row("a"), make_int_row("b", None)]
    raw_df = make_df(spark, [make_raw_row(variant_id) for variant_id in "abc"])
    findings_df = check_integrity(
        raw_df,
        make_df(spark, int_rows, schemas.INT),
        make_df(spark, final_rows, schemas.FINAL),
    ).filter("found > 0")
    assert values(findings_df, "check_name", "found") == [
        ("final_differs_from_int", 2),
        ("repeated_in_final", 1),
    ]
