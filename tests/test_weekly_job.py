"""End-to-end tests for the weekly job, from input file to FINAL. The invalid files are synthetic."""

import uuid
from datetime import timedelta
from functools import partial
from pathlib import Path
from threading import Event

import pytest

from strata import Delivery, Store, load_history, run_backlog, run_weekly, schemas
from strata.functions.csv import CRLF_SETTING
from strata.functions.times import utc_now
from strata.operators.validation import parse_records, validate_files
from strata.schemas import CALL, DELIVERED
from strata.session import run_in_parallel, create_local_dataframe
from tests.support import (
    as_multiset,
    make_raw_row,
    read_file_bytes,
    make_df,
    make_int_row,
    monday,
    get_latest_records_brute_force,
    records,
    session_with,
    values,
    write_csv,
)


@pytest.fixture
def deliver(tmp_path):
    def make_delivery(week, rows, columns=DELIVERED):
        return Delivery(
            write_csv(tmp_path / f"{week}.csv", rows, columns),
            f"run-{week}",
            monday(week),
            f"{week}.csv",
        )

    return make_delivery


def run(store, delivery, **options):
    (report,) = run_backlog(store, [delivery], **options)
    return report.status, report.raw_rows, report.final_rows, report.row_removed


def test_weekly_runs_upsert_incrementally_and_allow_reprocessing(store, deliver):
    second_batch = [make_raw_row("b", valor="1/1"), make_raw_row("c")]
    assert run(
        store,
        deliver(
            1, [make_raw_row("a", valor="1/1"), make_raw_row("a"), make_raw_row("b")]
        ),
    ) == ("SUCCESS", 3, 2, 1)
    assert run(store, deliver(2, second_batch)) == ("SUCCESS", 2, 3, 2)
    assert run(store, deliver(3, second_batch)) == ("SUCCESS", 2, 3, 4)
    assert values(
        store.final, "id", "valor", "fecha_copia", "ingestion_id", "source_file"
    ) == [
        ("a", "0/1", monday(1), "run-3", "3.csv"),
        ("b", "1/1", monday(3), "run-3", "3.csv"),
        ("c", "0/1", monday(3), "run-3", "3.csv"),
    ]
    assert values(store.logs, *schemas.LOGS.names)[0] == (
        *(monday(1), "run-1", 3, 2, 1),
        *(f"{store.archive}/raw/2026/01/12/run-1.csv", "1.csv", "SUCCESS", None),
    )


def test_run_generates_id_and_timestamp_and_resolves_columns_by_name(store, tmp_path):
    columns = [name.upper() for name in reversed([*CALL, "comment"])]
    path = write_csv(
        tmp_path / "it's new.csv",
        [make_raw_row("a", week=-99, qual="NA", comment="dropped")],
        columns,
    )
    report = run_weekly(store, path)

    (row,) = records(store.final)
    assert timedelta(0) <= utc_now() - row["fecha_copia"] < timedelta(minutes=10)
    lineage = {"ingestion_id": str(uuid.UUID(report.ingestion_id)), "source_file": path}
    assert row == make_int_row(
        "a", qual=None, fecha_copia=report.delivery.fetched_at, **lineage
    )
    ((logged_at,),) = values(store.logs, "fecha_proceso")
    ended_at = row["fecha_copia"] + timedelta(seconds=report.duration_seconds)
    assert report.duration_seconds > 0 and logged_at == ended_at.replace(microsecond=0)
    assert read_file_bytes(
        f"{store.archive}/{report.delivery.archive_path}"
    ) == read_file_bytes(path)


def test_rejected_files_are_archived_and_logged_but_not_loaded(
    store, deliver, tmp_path
):
    (tmp_path / "empty.csv").touch()
    deliveries = [
        Delivery(str(tmp_path / "absent.csv"), "absent", monday(0), "absent.csv"),
        Delivery(str(tmp_path / "empty.csv"), "empty", monday(1), "empty.csv"),
        deliver(
            2, [make_raw_row("a")], [name for name in DELIVERED if name != "valor"]
        ),
        deliver(3, []),
        deliver(
            4,
            [
                make_raw_row("a"),
                make_raw_row("b", muestra="NA"),
                make_raw_row("c", resultado=""),
            ],
        ),
        deliver(5, [make_raw_row("a")], [*DELIVERED, "ID"]),
    ]
    run_backlog(store, deliveries)

    log_rows = values(store.logs, "fecha_proceso", "error", "archivo", "ruta_gcs")
    assert [
        (error.split(":")[0], file, path.removeprefix(store.archive))
        for _, error, file, path in log_rows
    ] == [
        ("No such file", "", "/N/A"),
        ("El CSV está vacío", "", "/N/A"),
        ("Columnas faltantes", "2.csv", "/raw/2026/01/19/run-2.csv"),
        ("CSV sin filas", "3.csv", "/raw/2026/01/26/run-3.csv"),
        (
            "Campo 'muestra' contiene valores vacíos o NULL",
            "4.csv",
            "/raw/2026/02/02/run-4.csv",
        ),
        ("CSV mal formado", "5.csv", "/raw/2026/02/09/run-5.csv"),
    ]
    assert [read_file_bytes(row[-1]) for row in log_rows[2:]] == [
        read_file_bytes(delivery.path) for delivery in deliveries[2:]
    ]
    assert set(values(store.logs, "status", "filas_raw")) == {("ERROR", 0)}
    assert store.raw.count() == store.final.count() == 0


def test_validation_handles_unbalanced_quotes_and_hidden_files(store, tmp_path):
    header = ",".join(DELIVERED)
    record = ",".join(make_raw_row("a")[name] for name in DELIVERED)
    contents = {
        "small.csv": f'{header},tube 5"\n{record}\n',
        "large.csv": f'{header},tube 5"\n{record},{"x" * 2**21}\n',
        "open.csv": f'{header},note\n{record},"never closed\n{record}\n',
        "_hidden.csv": f"{header}\n{record}\n",
    }
    for name, content in contents.items():
        (tmp_path / name).write_text(content)
    reports = run_backlog(
        store,
        [Delivery.of(str(tmp_path / name), fetched_at=monday(0)) for name in contents],
    )
    assert [
        (report.archived, report.raw_rows, (report.error or "")[:15])
        for report in reports
    ] == [
        *[(True, 1, "")] * 2,
        (True, 0, "CSV mal formado"),
        (False, 0, "Spark does not "),
    ]


@pytest.mark.parametrize(
    ("crlf", "error"), [("false", "Columnas faltantes: resultado"), ("true", None)]
)
def test_crlf_handling_is_consistent_for_files_and_record_tables(
    spark, tmp_path, crlf, error
):
    spark = session_with(spark, {CRLF_SETTING: crlf})
    header = ",".join(DELIVERED) + "\r"
    record = (
        ",".join(make_raw_row("a")[name] for name in DELIVERED[:-1]) + ',"x\r\ny"\r'
    )
    (tmp_path / "windows.csv").write_bytes(f"{header}\n{record}\n".encode())
    store = Store(spark, str(tmp_path / "store")).create()
    assert run_weekly(store, str(tmp_path / "windows.csv")).error == error
    assert values(store.final, "resultado") == ([] if error else [("x\r\ny",)])

    headers_df = create_local_dataframe(
        spark, [(1, "run", monday(0), "file", header)], schemas.FILE_HEADERS
    )
    parsed_df = parse_records(
        headers_df,
        create_local_dataframe(spark, [(1, 1, record)], schemas.FILE_RECORDS),
    )
    assert values(validate_files(headers_df, parsed_df), "error") == [(error,)]


def test_run_counts_only_merged_raw_rows_without_rescanning_old_partitions(
    spark, store, deliver, monkeypatch
):
    def replace_after_concurrent_append(*args, **options):
        store.raw.append(make_df(spark, [make_raw_row("late")] * 5))
        return replace_final(*args, **options)

    def scan_only_new(folders, *args, **options):
        assert existing_folders.isdisjoint(folders)
        return scan_raw(folders, *args, **options)

    run(store, deliver(1, [make_raw_row("a"), make_raw_row("a")]))
    replace_final = store.final.replace
    scan_raw = store.raw.scan
    existing_folders = set(store.raw.snapshot().folders)
    monkeypatch.setattr(store.final, "replace", replace_after_concurrent_append)
    monkeypatch.setattr(store.raw, "scan", scan_only_new)
    reports = run_backlog(
        store, [deliver(2, [make_raw_row("b")]), deliver(3, [make_raw_row("a")])]
    )
    assert [(report.final_rows, report.row_removed) for report in reports] == [
        (2, 1),
        (2, 2),
    ]


def test_invalid_number_blocks_all_subsequent_strict_runs(store, deliver):
    run(store, deliver(1, [make_raw_row("a")]))
    snapshots_before = store.intermediate.snapshot(), store.final.snapshot()
    assert run(store, deliver(2, [make_raw_row("b", qual=".")])) == ("ERROR", 1, 0, 0)
    assert run(store, deliver(3, [make_raw_row("b")])) == ("ERROR", 1, 0, 0)
    assert (store.intermediate.snapshot(), store.final.snapshot()) == snapshots_before
    assert values(store.logs, "error")[:2] == [("Bad number in qual: '.'",)] * 2

    assert run(store, deliver(4, [make_raw_row("c", pos="1.5")]), lenient=True) == (
        "SUCCESS",
        1,
        3,
        1,
    )
    assert values(store.final, "id", "pos") == [("a", 100), ("b", 100), ("c", None)]


def test_null_key_is_reinserted_by_every_merge_but_deduplicated_in_final(
    store, deliver, tmp_path
):
    load_history(
        store, write_csv(tmp_path / "history.csv", [make_raw_row(None, week=-60)], CALL)
    )
    run(store, deliver(1, [make_raw_row("a")]))
    assert run(store, deliver(2, [make_raw_row("a")])) == ("SUCCESS", 1, 2, 1)
    assert values(store.intermediate, "id", "ingestion_id") == [
        ("a", "run-2"),
        (None, "run-1"),
        (None, "run-2"),
    ]
    assert values(store.final, "id", "ingestion_id") == [
        ("a", "run-2"),
        (None, "run-1"),
    ]
    assert store.logs.count() == 2


def test_keys_missing_from_raw_are_retained_and_can_make_removed_count_negative(
    spark, store, deliver
):
    existing_rows = [
        make_int_row("z"),
        make_int_row("z", 1),
        make_int_row("a", 9),
        make_int_row("a", 8),
    ]
    store.intermediate.append(make_df(spark, existing_rows, schemas.INT))
    assert run(store, deliver(2, [make_raw_row("a"), make_raw_row("b")])) == (
        "SUCCESS",
        2,
        3,
        -1,
    )
    assert values(store.intermediate, "id", "fecha_copia", "ingestion_id") == [
        *[("a", monday(2), "run-2")] * 2,
        ("b", monday(2), "run-2"),
        ("z", monday(0), "old"),
        ("z", monday(1), "old"),
    ]
    assert as_multiset(records(store.final)) == as_multiset(
        get_latest_records_brute_force(records(store.intermediate))
    )


def test_backlog_run_matches_sequential_runs(spark, tmp_path, deliver):
    batches = [
        [make_raw_row("a"), make_raw_row("b")],
        [],
        [make_raw_row("b", qual="9"), make_raw_row("c"), make_raw_row("c")],
        [make_raw_row("d", pos="x")],
        [make_raw_row("e")],
    ]
    deliveries = [deliver(week, rows) for week, rows in enumerate(batches, 1)]
    backlog_store, sequential_store = (
        Store(spark, str(tmp_path / name), str(tmp_path / "archive")).create()
        for name in "xy"
    )
    for store in (backlog_store, sequential_store):
        store.raw.append(
            make_df(spark, [make_raw_row(None, -9), make_raw_row("a", 50)])
        )
        store.intermediate.append(
            make_df(spark, [make_int_row("c"), make_int_row("z")], schemas.INT)
        )

    run_backlog(backlog_store, reversed(deliveries))
    for delivery in deliveries:
        run(sequential_store, delivery)
    for name, table in backlog_store.layers.items():
        assert as_multiset(records(table)) == as_multiset(
            records(sequential_store.layers[name])
        ), name


def test_next_run_merges_rows_appended_by_stopped_run(spark, store, deliver):
    stop_event = Event()
    stop_event.set()
    assert run(store, deliver(1, [make_raw_row("a")]), stop=stop_event) == (
        "ERROR",
        1,
        0,
        0,
    )
    assert store.intermediate.count() == 0
    assert run(Store(spark, store.root), deliver(2, [make_raw_row("b")])) == (
        "SUCCESS",
        1,
        2,
        0,
    )


@pytest.mark.parametrize("layer", ["int", "final"])
def test_commit_conflict_does_not_lose_or_duplicate_rows(
    spark, store, deliver, monkeypatch, layer
):
    store.raw.append(make_df(spark, [make_raw_row(None)]))
    table = store.layers[layer]

    def replace_after_concurrent_run(*args, **options):
        monkeypatch.undo()
        assert run(Store(spark, store.root), deliver(2, [make_raw_row("b")])) == (
            "SUCCESS",
            1,
            3,
            0,
        )
        return table.replace(*args, **options)

    monkeypatch.setattr(table, "replace", replace_after_concurrent_run)
    assert run(store, deliver(1, [make_raw_row("a")])) == ("SUCCESS", 1, 3, 0)
    assert (
        values(store.raw, "id")
        == values(store.final, "id")
        == [("a",), ("b",), (None,)]
    )
    assert values(store.intermediate, "id", "ingestion_id")[2:] == [
        (None, "run-1"),
        (None, "run-2"),
    ]


def test_concurrent_runs_write_one_merge_each(spark, store, deliver):
    initial_write = store.intermediate.append(
        make_df(spark, [make_int_row("z")], schemas.INT)
    )
    jobs = [
        partial(run, Store(spark, store.root), deliver(week, [make_raw_row(variant)]))
        for week, variant in enumerate("ab")
    ]
    assert [result[:2] for result in run_in_parallel(spark, *jobs)] == [
        ("SUCCESS", 1)
    ] * 2
    assert values(store.final, "id") == [("a",), ("b",), ("z",)]
    assert (
        len(
            {write_dir.name for write_dir in Path(store.root, "data").glob("int-*")}
            - {initial_write.name}
        )
        == 2
    )


def test_final_write_failure_leaves_int_unchanged(spark, store, deliver, monkeypatch):
    def fail(*_):
        raise OSError("made up: the disk is full")

    store.intermediate.append(make_df(spark, [make_int_row("z")], schemas.INT))
    monkeypatch.setattr(store.final, "write", fail)
    assert run(store, deliver(1, [make_raw_row("a")])) == ("ERROR", 1, 0, 0)
    assert values(store.intermediate, "id") == [("z",)]
    assert values(store.logs, "error") == [("made up: the disk is full",)]


def test_log_write_failure_only_warns(store, deliver, monkeypatch, caplog):
    def fail(*_):
        raise OSError("made up: no access")

    monkeypatch.setattr(store.logs, "append", fail)
    assert run(store, deliver(1, [make_raw_row("a")])) == ("SUCCESS", 1, 1, 0)
    assert "Could not write to LOGS" in caplog.text


def test_missing_store_is_reported_and_not_created(spark, tmp_path, deliver):
    report = run_weekly(
        Store(spark, str(tmp_path / "mistyped")), deliver(1, [make_raw_row("a")]).path
    )
    assert (report.status, report.error) == ("ERROR", "El Dataset no existe.")
    assert not (tmp_path / "mistyped").exists()
