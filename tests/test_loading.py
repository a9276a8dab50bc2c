"""Tests for loads into RAW outside the weekly job. The malformed records are synthetic."""

from pathlib import Path

import pytest

from strata import Delivery, RefusedFileError, load_history
from strata.plans.loading import (
    ResumedLoad,
    load_files,
    load_valid_records,
    resume_history,
)
from strata.schemas import CALL
from strata.sources.deliveries import to_validation_tables
from tests.support import (
    as_multiset,
    make_raw_row,
    make_df,
    monday,
    records,
    values,
    write_csv,
)


def append_line(path, line):
    with open(path, "a") as file:
        file.write(line + "\n")


def test_history_is_loaded_unchanged_and_not_logged(store, tmp_path):
    rows = [
        make_raw_row("NA", -60, pos=" 1.5"),
        make_raw_row(None, None, info='two\n"lines"'),
    ] * 2
    assert load_history(store, write_csv(tmp_path / "history.csv", rows, CALL)) == 4
    assert as_multiset(records(store.raw)) == as_multiset(rows)
    assert store.logs.count() == 0


@pytest.mark.parametrize("broken", ["too,short", "," * 14, "," * 12 + "yesterday,"])
def test_malformed_record_fails_entire_load(store, tmp_path, broken):
    path = write_csv(tmp_path / "history.csv", [make_raw_row("a")], CALL)
    append_line(path, broken)
    for load in (load_history, resume_history):
        with pytest.raises(RefusedFileError, match="line 3"):
            load(store, path)
    assert not store.raw.snapshot().has_data


def test_resumed_load_appends_only_missing_rows(spark, store, tmp_path):
    rows = [
        make_raw_row("a"),
        make_raw_row("a"),
        make_raw_row("a"),
        make_raw_row("b", None),
        make_raw_row("c", 1, info=None),
    ]
    store.raw.append(
        make_df(
            spark,
            [make_raw_row("a"), make_raw_row("b", None), make_raw_row("c", 1, info="")],
        )
    )
    path = write_csv(tmp_path / "history.csv", rows, CALL)
    assert resume_history(store, path) == ResumedLoad(loaded=3, skipped=2)
    assert resume_history(store, path) == ResumedLoad(loaded=0, skipped=5)
    assert as_multiset(records(store.raw)) == as_multiset(
        [*rows, make_raw_row("c", 1, info="")]
    )


def test_load_files_reports_per_file_results_and_preserves_existing_data(
    spark, store, tmp_path
):
    existing_folders = store.raw.append(make_df(spark, [make_raw_row("old")])).folders
    valid_file = Delivery.of(
        write_csv(tmp_path / "good.csv", [make_raw_row("a"), make_raw_row("a")]),
        fetched_at=monday(0),
    )
    invalid_file = Delivery.of(
        write_csv(tmp_path / "bad.csv", [make_raw_row("b"), make_raw_row("null")]),
        fetched_at=monday(0),
    )
    results = load_files(store, [invalid_file, valid_file])
    assert [
        (results[file].fault, results[file].row_count)
        for file in (valid_file, invalid_file)
    ] == [(None, 2), ("EMPTY_ID", 2)]
    assert values(store.raw, "id") == [("a",), ("a",), ("old",)]
    assert set(existing_folders) < set(store.raw.snapshot().folders)


def test_non_utf8_files_are_rejected(store, tmp_path):
    path = Path(
        write_csv(
            tmp_path / "latin.csv",
            [make_raw_row("a"), make_raw_row("b", origen="Añil\n2")],
            CALL,
        )
    )
    path.write_bytes(path.read_text("utf-8").encode("latin-1"))
    (result,) = load_files(store, [Delivery.of(str(path))]).values()
    with pytest.raises(RefusedFileError, match="line 3"):
        load_history(store, str(path))
    assert (result.fault, store.raw.snapshot().has_data) == ("NOT_UTF8", False)


def test_rejected_records_keep_raw_text_and_line_number(spark, store, tmp_path):
    path = write_csv(tmp_path / "mixed.csv", [make_raw_row("a")])
    append_line(path, 'chr1,"1,5",b,,,,,,,s1,,,benign')
    load_valid_records(
        store, *to_validation_tables(spark, [Delivery.of(path, "run-1", monday(1))])
    )
    assert records(store.raw) == [make_raw_row("a", 1)]
    assert values(
        store.rejected_records, "ingestion_id", "record_id", "record_text", "outcome"
    ) == [("run-1", 3, 'chr1,"1,5",b,,,,,,,s1,,,benign', "BAD_POS")]
