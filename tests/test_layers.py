"""Tests for merges into the INT and FINAL layers."""

import pytest

from strata import BadNumberError, Lineage, RefusedFileError, Store, schemas
from strata.operators import bloom
from strata.operators.skew import HOT_ROWS_SETTING, TASK_ROWS_SETTING
from strata.plans import layers
from tests.odd_tables import TIMESTAMPS, make_edge_case_tables
from tests.support import (
    LONG_INFO_BYTES,
    as_multiset,
    make_raw_row,
    make_df,
    make_long_info,
    make_int_row,
    monday,
    get_latest_records_brute_force,
    records,
    session_with,
    measure_shuffle_bytes,
    values,
)

EDGE_CASE_TABLES = make_edge_case_tables()
RUN_LINEAGE = Lineage("new", "new.csv")


def test_incremental_merge_matches_full_merge_and_rebuild(spark, tmp_path):
    incremental, full = (
        Store(spark, str(tmp_path / name)).create() for name in ("short", "full")
    )
    raw_rows = EDGE_CASE_TABLES["variant_raw"]
    int_rows = EDGE_CASE_TABLES["variant_int"]
    changes_and_runs = [
        (lambda store: store.raw.append(make_df(spark, raw_rows[0::4])), "m"),
        (lambda store: store.raw.append(make_df(spark, raw_rows[1::4])), "b"),
        (
            lambda store: store.intermediate.append(
                make_df(spark, int_rows, schemas.INT)
            ),
            "x",
        ),
        (lambda store: store.raw.append(make_df(spark, raw_rows[2::4])), "ya"),
        (lambda store: store.raw.append(make_df(spark, raw_rows[3::4])), "a"),
        (lambda store: store.raw.drop_days([TIMESTAMPS[-1].date()]), "c"),
    ]
    for apply_change, run_ids in changes_and_runs:
        runs = [Lineage(run_id, f"{run_id}.csv") for run_id in run_ids]
        apply_change(incremental)
        apply_change(full)
        for run in runs:
            layers.merge_history(full, run)
        assert layers.merge_and_rebuild(
            incremental, *runs
        ).final_rows == layers.rebuild_final(full)
        for layer in ("int", "final"):
            assert as_multiset(records(incremental.layers[layer])) == as_multiset(
                records(full.layers[layer])
            ), run_ids


def test_large_final_rebuild_keeps_latest_record_per_key(spark, tmp_path):
    store = Store(session_with(spark, {TASK_ROWS_SETTING: 10}), str(tmp_path)).create()
    store.intermediate.append(
        make_df(
            spark,
            [*EDGE_CASE_TABLES["variant_int"], make_int_row("alone", None)],
            schemas.INT,
        )
    )
    expected = get_latest_records_brute_force(records(store.intermediate))
    assert layers.rebuild_final(store) == len(expected)
    assert as_multiset(records(store.final)) == as_multiset(expected)


def test_incremental_merge_does_not_shuffle_unchanged_keys(spark, tmp_path):
    spark = session_with(spark, {TASK_ROWS_SETTING: 50})
    store = Store(spark, str(tmp_path)).create()
    store.raw.append(
        make_df(
            spark, [make_raw_row(f"v{i}", info=make_long_info(i)) for i in range(200)]
        )
    )
    layers.merge_and_rebuild(store, Lineage("first", "first.csv"))
    store.raw.append(make_df(spark, [make_raw_row("v0", 1), make_raw_row("new", 1)]))

    assert (
        0
        < measure_shuffle_bytes(
            spark, lambda: layers.merge_and_rebuild(store, RUN_LINEAGE)
        )
        < 20 * LONG_INFO_BYTES
    )
    assert (
        values(store.final, "fecha_copia", "ingestion_id")
        == [(monday(0), "new")] * 199 + [(monday(1), "new")] * 2
    )


@pytest.mark.parametrize("words", [1, bloom.MAX_BROADCAST_WORDS])
def test_bloom_filtered_merge_matches_regular_merge(
    spark, tmp_path, monkeypatch, words
):
    monkeypatch.setattr(bloom, "MAX_BROADCAST_WORDS", words)
    large_store = Store(
        session_with(spark, {TASK_ROWS_SETTING: 5}), str(tmp_path / "large")
    ).create()
    small_store = Store(spark, str(tmp_path / "small")).create()
    raw_rows = EDGE_CASE_TABLES["variant_raw"]
    for store in (large_store, small_store):
        store.intermediate.append(
            make_df(spark, EDGE_CASE_TABLES["variant_int"], schemas.INT)
        )
        store.raw.append(
            make_df(
                spark,
                [
                    *raw_rows[0::2],
                    make_raw_row("undated", None),
                    make_raw_row("untouched"),
                    make_raw_row("later", 3),
                ],
            )
        )
        layers.merge_and_rebuild(store, Lineage("first", "first.csv"))
        store.raw.append(make_df(spark, [*raw_rows[1::8], make_raw_row("later", 2)]))
        assert (
            layers.merge_and_rebuild(
                store, Lineage("x", "x.csv"), RUN_LINEAGE
            ).final_rows
            == store.final.count()
        )
    for layer in ("int", "final"):
        assert as_multiset(records(large_store.layers[layer])) == as_multiset(
            records(small_store.layers[layer])
        )


def test_incremental_merge_does_not_rescan_merged_history(spark, store, monkeypatch):
    store.raw.append(make_df(spark, [make_raw_row("a"), make_raw_row("b")]))
    layers.merge_and_rebuild(store, Lineage("first", "first.csv"))
    appended = store.raw.append(make_df(spark, [make_raw_row("b", 1)]))
    scanned_folders = []
    original_scan = store.raw.scan
    monkeypatch.setattr(
        store.raw,
        "scan",
        lambda folders, *args: scanned_folders.extend(folders)
        or original_scan(folders, *args),
    )

    layers.merge_and_rebuild(store, RUN_LINEAGE)
    assert scanned_folders == appended.folders
    assert values(store.final, "fecha_copia", "ingestion_id") == [
        (monday(0), "new"),
        (monday(1), "new"),
    ]


def test_strict_merge_rejects_invalid_number_after_lenient_merge(spark, store):
    store.raw.append(make_df(spark, [make_raw_row("a", pos="x")]))
    assert layers.merge_and_rebuild(store, RUN_LINEAGE, lenient=True).final_rows == 1
    with pytest.raises(BadNumberError):
        layers.merge_and_rebuild(store, RUN_LINEAGE)


def test_batch_merge_rewrites_only_affected_partitions(spark, store):
    store.intermediate.append(
        make_df(
            spark,
            [make_int_row("a"), make_int_row("b", 1), make_int_row("c", 9)],
            schemas.INT,
        )
    )
    (unaffected_file,) = store.intermediate.read(days=[monday(1).date()]).inputFiles()
    for _ in range(2):
        layers.merge_batch(
            store,
            make_df(
                spark,
                [make_raw_row("a"), make_raw_row("c"), make_raw_row("d")],
                schemas.BATCH,
            ),
            monday(2),
            RUN_LINEAGE,
        )
        lineage = values(store.intermediate, "id", "ingestion_id")
        assert lineage == [("a", "new"), ("b", "old"), ("c", "old"), ("d", "new")]
    assert unaffected_file in store.intermediate.read().inputFiles()


@pytest.mark.parametrize(
    ("batch", "error"),
    [
        ([], RefusedFileError),
        ([make_raw_row("N/A")], RefusedFileError),
        ([make_raw_row("a", pos="1e5")], BadNumberError),
    ],
)
def test_invalid_batch_is_not_merged(spark, store, batch, error):
    with pytest.raises(error):
        layers.merge_batch(
            store, make_df(spark, batch, schemas.BATCH), monday(2), RUN_LINEAGE
        )
    assert store.intermediate.snapshot().version == 0


@pytest.mark.parametrize(
    "job", [layers.merge_history, layers.merge_and_rebuild, layers.refresh_from_raw]
)
def test_invalid_number_in_superseded_row_raises_without_committing(spark, store, job):
    store.raw.append(
        make_df(spark, [make_raw_row("a", qual="12,5"), make_raw_row("a", 1)])
    )
    with pytest.raises(BadNumberError, match="qual: '12,5'"):
        job(store, RUN_LINEAGE)
    assert store.intermediate.snapshot().version == store.final.snapshot().version == 0


def test_strict_casting_does_not_trigger_extra_scan(spark):
    unreadable_df = (
        make_df(spark, [make_raw_row("a")])
        .repartition(2)
        .filter("raise_error('scanned') IS NULL")
    )
    assert layers.get_latest_calls(unreadable_df).columns == [
        *schemas.CALL,
        "bad_number",
    ]


@pytest.mark.parametrize("variant", ["hot", "new", None])
def test_incremental_merge_detects_invalid_numbers_for_hot_new_and_null_keys(
    spark, tmp_path, variant
):
    spark = session_with(spark, {HOT_ROWS_SETTING: 3})
    store = Store(spark, str(tmp_path)).create()
    store.intermediate.append(make_df(spark, [make_int_row("hot")] * 4, schemas.INT))
    store.raw.append(make_df(spark, [make_raw_row("hot", 2), make_raw_row(None, 2)]))
    layers.merge_and_rebuild(store, RUN_LINEAGE)
    snapshots_before = store.intermediate.snapshot(), store.final.snapshot()

    store.raw.append(
        make_df(
            spark,
            [
                make_raw_row(variant, qual="x"),
                make_raw_row(variant, pos="1.5"),
                make_raw_row(variant, 1),
            ],
        )
    )
    with pytest.raises(BadNumberError, match="pos: '1.5'"):
        layers.merge_and_rebuild(store, RUN_LINEAGE)
    assert (store.intermediate.snapshot(), store.final.snapshot()) == snapshots_before


def test_refresh_does_not_read_corrupt_tables(spark, store, tmp_path):
    store.raw.append(make_df(spark, [make_raw_row("a")]))
    for table in (store.intermediate, store.final):
        table.link(str(tmp_path / "lost"))
    assert layers.refresh_from_raw(store, RUN_LINEAGE) == 1
    assert (
        records(store.intermediate)
        == records(store.final)
        == [make_int_row("a", **RUN_LINEAGE._asdict())]
    )
