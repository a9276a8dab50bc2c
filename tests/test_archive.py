"""Tests for archive replay, load auditing and sample erasure against a real store."""

import codecs
from pathlib import Path

import pytest

from strata import Delivery, Store, StoreError, run_backlog
from strata.operators.skew import TASK_ROWS_SETTING
from strata.plans.archive import audit_loads, replay_archive
from strata.plans.erasure import erase_samples
from strata.plans.layers import rebuild_final
from strata.queries.inputs import TABLES
from strata.schemas import DELIVERED
from strata.session import create_local_dataframe
from strata.sources.deliveries import list_archive
from tests.support import (
    LONG_INFO_BYTES,
    as_multiset,
    make_raw_row,
    read_file_bytes,
    make_df,
    make_long_info,
    monday,
    records,
    session_with,
    measure_shuffle_bytes,
    values,
    write_csv,
)


def run_backlog_for_files(store, tmp_path, rows_by_file):
    paths = [
        write_csv(tmp_path / f"{week}.csv", rows)
        for week, rows in enumerate(rows_by_file)
    ]
    deliveries = [
        Delivery(path, f"run-{week}", monday(week), path, live=True)
        for week, path in enumerate(paths)
    ]
    return run_backlog(store, deliveries)


def test_replay_restores_raw_copy_times_although_logs_record_end_times(
    spark, store, tmp_path
):
    run_backlog_for_files(
        store,
        tmp_path,
        [
            [make_raw_row("a"), make_raw_row("b")],
            [make_raw_row("NA")],
            [make_raw_row("a", qual="9")],
        ],
    )
    files = list_archive(spark, store.archive)
    logs_df = store.logs.read()
    recovered = Store(spark, str(tmp_path / "recovered")).create()
    first, second = (
        replay_archive(recovered, logs_df.filter("ingestion_id != 'run-2'"), files)
        for _ in range(2)
    )
    counts = [
        (result.ingestion_id, result.logged_rows, result.replayed_rows)
        for result in first
    ]
    assert counts == [("run-0", 2, 2), (None, None, 1)]
    assert second == [] and as_multiset(records(recovered.raw)) == as_multiset(
        records(store.raw)
    )

    Path(files[0].path, "00000000.part").write_bytes(b"")
    failures = replay_archive(
        Store(spark, str(tmp_path / "other")).create(), logs_df, files[:2]
    )
    assert [(result.replayed_rows, result.fault) for result in failures] == [
        (0, "EMPTY_FILE"),
        (0, "MISSING_FILE"),
    ]


def test_audit_records_modified_rows_as_unmatched(spark, store, tmp_path):
    run_backlog_for_files(
        store,
        tmp_path,
        [
            [make_raw_row("a"), make_raw_row("a"), make_raw_row("a")],
            [make_raw_row("b")],
        ],
    )
    store.raw.replace(
        make_df(
            spark,
            [make_raw_row("a"), make_raw_row("a", qual="1"), make_raw_row("b", 1)],
        )
    )
    audit_df = audit_loads(store, list_archive(spark, store.archive))
    assert values(audit_df, *audit_df.columns) == [
        ("run-0", "differs", 1, 2, 1),
        ("run-1", "match", 1, 0, 0),
    ]
    assert values(store.unmatched_rows, "side", "qual") == [
        ("archive", "30"),
        ("archive", "30"),
        ("raw", "1"),
    ]


def test_erased_sample_is_absent_from_all_target_store_files(spark, store, tmp_path):
    retained_rows = [make_raw_row("a"), make_raw_row("b", info="two\nlines")]
    rows = [
        retained_rows[0],
        make_raw_row("a", muestra="José"),
        make_raw_row("c", muestra=" JOSE\u0301", info="x\ny"),
        retained_rows[1],
    ]
    contents = {}
    for name, columns in {"good": DELIVERED, "refused": DELIVERED[1:]}.items():
        for is_erased, file_rows in enumerate([rows, retained_rows]):
            path = Path(
                write_csv(tmp_path / f"{name}-{is_erased}.csv", file_rows, columns)
            )
            path.write_bytes(
                contents.setdefault(
                    (name, is_erased), codecs.BOM_UTF8 + path.read_bytes() + b" \n"
                )
            )
    unaffected_path = write_csv(tmp_path / "untouched.csv", retained_rows)
    paths = [
        str(tmp_path / "good-0.csv"),
        str(tmp_path / "refused-0.csv"),
        unaffected_path,
    ]
    run_backlog(
        store,
        [Delivery.of(path, fetched_at=monday(week)) for week, path in enumerate(paths)],
    )

    request_rows = [(1, "josé ", monday(9)), (2, "JOSÉ", None), (3, " ", None)]
    requests_df = create_local_dataframe(
        spark, request_rows, TABLES["withdrawn_samples"]
    )
    target = Store(spark, str(tmp_path / "erased"))
    report_df = erase_samples(store, requests_df, target)
    assert values(report_df, *report_df.columns) == [("josé", monday(9), 2, 2, 2, 4)]
    archived_files = list_archive(spark, target.archive)
    expected = [
        contents["good", 1],
        contents["refused", 1],
        read_file_bytes(unaffected_path),
    ]
    assert [read_file_bytes(file.path) for file in archived_files] == expected
    assert [file.copied_at for file in archived_files] == [
        monday(week) for week in range(3)
    ]
    samples_df = (
        spark.read.schema("muestra string")
        .option("recursiveFileLookup", True)
        .parquet(f"{target.root}/data")
    )
    assert values(samples_df.dropna().distinct(), "muestra") == [("s1",)]
    assert as_multiset(records(target.logs)) == as_multiset(records(store.logs))
    with pytest.raises(StoreError, match="not a new store"):
        erase_samples(store, requests_df, target)


def test_rebuild_and_erasure_do_not_shuffle_retained_rows(spark, tmp_path):
    spark = session_with(spark, {TASK_ROWS_SETTING: 50})
    store, target = (
        Store(spark, str(tmp_path / name)).create() for name in ("store", "erased")
    )
    rows = [
        make_raw_row(f"v{i}", muestra=f"s{i % 10}", info=make_long_info(i))
        for i in range(200)
    ]
    run_backlog_for_files(store, tmp_path, [rows])
    requests_df = create_local_dataframe(
        spark, [(1, "S0", None)], TABLES["withdrawn_samples"]
    )
    for job in (
        lambda: rebuild_final(store),
        lambda: erase_samples(store, requests_df, target),
    ):
        assert 0 < measure_shuffle_bytes(spark, job) < len(rows) * LONG_INFO_BYTES / 10
    assert [
        table.count() for table in (target.raw, target.intermediate, target.final)
    ] == [180] * 3


@pytest.mark.parametrize(
    "limit",
    [
        None,
        "plans.erasure.MAX_BROADCAST_SPELLINGS",
        "sources.csv_files.MAX_BROADCAST_NUMBERS",
    ],
)
def test_erasure_preserves_line_order_across_blocks(
    spark, tmp_path, monkeypatch, limit
):
    if limit:
        monkeypatch.setattr(f"strata.{limit}", 0)
    spark = session_with(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 64,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    )
    store, target = (
        Store(spark, str(tmp_path / name)).create() for name in ("store", "erased")
    )
    # Synthetic edge cases: multiline records, blank records and one with invalid UTF-8.
    edge_cases = [
        b'"a\nb",gone',
        b'"c\nd,gone\n",s1',
        b"",
        b" ",
        b"a\xf1o,s1",
        b"e, GONE",
    ]
    texts = [
        b'"in\nfo",muestra',
        *(text for i in range(6) for text in (b"%d,s1" % i, *edge_cases)),
    ]
    archive_dir = Path(store.archive, "raw/2026/01/05")
    archive_dir.mkdir(parents=True)
    (archive_dir / "a.csv").write_bytes(b"\n".join(texts))
    (archive_dir / "empty.csv").touch()
    report_df = erase_samples(
        store,
        create_local_dataframe(spark, [(1, "gone", None)], TABLES["withdrawn_samples"]),
        target,
    )
    assert values(report_df, "archive_removed") == [(12,)]
    expected = b"".join(
        text + b"\n" for text in texts if text not in (edge_cases[0], edge_cases[-1])
    )
    assert [
        read_file_bytes(file.path) for file in list_archive(spark, target.archive)
    ] == [expected, b""]
