"""End-to-end CLI tests, from initializing a store to validating it."""

import inspect
import json

import pytest

from strata.cli import main
from strata.queries.catalog import discover_queries
from strata.schemas import CALL, FINAL
from tests.support import make_raw_row, make_df, make_int_row, monday, write_csv


@pytest.fixture
def strata(spark, capsys):
    def run_cli(*args):
        exit_code = main(list(map(str, args)))
        return exit_code, [
            json.loads(line) for line in capsys.readouterr().out.splitlines()
        ]

    return run_cli


def test_store_lifecycle_with_failed_run_and_repair(strata, tmp_path):
    store_dir = tmp_path / "store"
    history_csv = write_csv(
        tmp_path / "history.csv",
        [make_raw_row("a", -9), make_raw_row("b", -9, qual=".")],
        CALL,
    )
    weekly_csv = write_csv(
        tmp_path / "weekly.csv", [make_raw_row("a"), make_raw_row("c")]
    )

    assert strata("backfill", store_dir, history_csv) == (1, [])
    assert strata("init", store_dir)[0] == 0
    assert strata("backfill", store_dir, history_csv) == (0, [{"loaded": 2}])
    exit_code, (report,) = strata(
        "run",
        store_dir,
        weekly_csv,
        "--id",
        "first",
        "--at",
        "2026-01-05T02:00:00-03:00",
    )
    assert (exit_code, report["status"], report["raw_rows"], report["error"]) == (
        1,
        "ERROR",
        2,
        "Bad number in qual: '.'",
    )
    exit_code, (alert,) = strata("alerts", store_dir)
    assert (exit_code, alert["ingestion_id"], alert["stage"]) == (
        1,
        "first",
        "after_load",
    )
    assert strata("alerts", store_dir) == (0, [])
    assert strata("check", store_dir)[0] == 1
    assert strata("repair", store_dir) == (0, [{"quarantined_rows": 1}])

    exit_code, lines = strata("check", store_dir)
    assert exit_code == 0
    assert {
        "layer": "final",
        "total_records": 2,
        "unique_keys": 2,
        "latest_update": "2026-01-05 05:00:00",
    } in lines
    assert [run["ingestion_id"] for run in strata("runs", store_dir)[1]] == ["first"]


def test_check_detects_duplicate_keys_and_modified_rows(spark, strata, store, tmp_path):
    strata(
        "run",
        store.root,
        write_csv(tmp_path / "weekly.csv", [make_raw_row("a")]),
        "--id",
        "first",
        "--at",
        monday(0),
    )
    store.final.append(make_df(spark, [make_int_row("a")], FINAL))
    exit_code, lines = strata("check", store.root)
    duplicates = [
        (line["id"], line["cant"], line["ingestion_ids"])
        for line in lines
        if "cant" in line
    ]
    assert (exit_code, duplicates) == (1, [("a", 2, "first,old")])

    for genotype, expected in [("0/1", 0), ("1/1", 1)]:
        store.final.replace(make_df(spark, [make_int_row("a", valor=genotype)], FINAL))
        assert strata("check", store.root)[0] == expected


def test_pickup_ingests_source_once_per_week(strata, store, tmp_path):
    source = write_csv(tmp_path / "source.csv", [make_raw_row("a")])
    exit_code, (report,) = strata("pickup", store.root, source)
    assert (exit_code, report["final_rows"]) == (0, 1)
    assert strata("pickup", store.root, source) == (0, [])
    assert [line["verdict"] for line in strata("audit", store.root)[1]] == ["match"]


def test_query_writes_parquet_output(spark, strata, tmp_path, data_root):
    assert strata(
        "query", "latest_runs", f"{data_root}/sf0.001", "--output", tmp_path / "out"
    ) == (0, [])
    assert spark.read.parquet(str(tmp_path / "out")).count() == 10


def test_every_query_has_standard_signature_and_docstring():
    for name, query in discover_queries().items():
        assert (
            list(inspect.signature(query).parameters) == ["spark", "data_dir"]
            and query.__doc__
        ), name
