"""The command line: `python -m strata COMMAND ...`.

Results are printed as JSON, one line each. The exit status is 1 if a job was refused, a run failed
or a check found an error, so that a scheduler can raise an alert.
"""

import argparse
import json
import logging
import sys
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from strata.errors import StoreError
from strata.functions.csv import CRLF_SETTING
from strata.plans import (
    archive,
    erasure,
    layers,
    loading,
    maintenance,
    schedule,
    weekly,
)
from strata.queries.catalog import discover_queries
from strata.reports import controls
from strata.schemas import ERROR
from strata.session import build_session
from strata.sources.deliveries import Delivery, list_archive
from strata.sources.store import Store
from strata.streaming import files
from strata.streaming.rows import ErrorAlerts
from strata.streaming.runner import read_log_stream


def _print_json(**fields: object) -> None:
    print(json.dumps(fields, default=str, ensure_ascii=False))


def _print_rows(report: DataFrame) -> list[dict]:
    rows = [row.asDict() for row in report.collect()]
    for row in rows:
        _print_json(**row)
    return rows


def _create_lineage(options: argparse.Namespace) -> layers.Lineage:
    return layers.Lineage(str(uuid.uuid4()), options.command)


def init(store: Store, options: argparse.Namespace) -> None:
    """Create the tables of a store unless they exist."""
    _print_json(store=store.root, tables=list(store.create().layers))


def backfill(store: Store, options: argparse.Namespace) -> None:
    """Load the historical CSV file into RAW."""
    if options.resume:
        _print_json(**asdict(loading.resume_history(store, options.path)))
    else:
        _print_json(loaded=loading.load_history(store, options.path))


def run(store: Store, options: argparse.Namespace) -> bool:
    """Run the weekly job on one or more CSV files, in the order given."""
    if options.id and len(options.paths) > 1:
        raise StoreError("--id names the run of one file")
    deliveries = [Delivery.of(path, options.id, options.at) for path in options.paths]
    if options.incremental:
        reports = files.ingest(store, deliveries)
    else:
        reports = weekly.run_backlog(store, deliveries, lenient=options.lenient)
    for report in reports:
        _print_json(**report.summary())
    return any(report.status == ERROR for report in reports)


def pickup(store: Store, options: argparse.Namespace) -> bool:
    """Run the weekly job on whatever file a source holds, if this week's run is still due."""
    if report := schedule.run_if_due(store, options.source):
        _print_json(**report.summary())
    return bool(report) and report.status == ERROR


def watch(store: Store, options: argparse.Namespace) -> None:
    """Ingest the CSV files that arrive in a landing folder, each exactly once."""
    files.start_ingest_stream(store, options.landing, options.every).awaitTermination()


def alerts(store: Store, options: argparse.Namespace) -> bool:
    """Print the runs that have failed since the last time."""
    job = ErrorAlerts(store.spark, f"{store.root}/alerts")
    before = job.table.snapshot()
    job.start(read_log_stream(store)).awaitTermination()
    return bool(_print_rows(job.table.read_added(before)))


def check(store: Store, options: argparse.Namespace) -> bool:
    """Print the totals of each layer and the keys that FINAL repeats, and check that the layers agree."""
    rows = {
        table.name: table.read()
        for table in (store.raw, store.intermediate, store.final)
    }
    _print_rows(controls.report_per_layer(controls.totals, rows))
    for key in controls.repeated_keys_with_runs(rows["final"]).toLocalIterator():
        _print_json(**key.asDict())
    findings = _print_rows(controls.check_integrity(*rows.values()))
    return any(
        finding["severity"] == "error" and finding["found"] for finding in findings
    )


def runs(store: Store, options: argparse.Namespace) -> None:
    """Print the latest runs."""
    _print_rows(controls.get_recent_runs(store.logs.read(), options.count))


def repair(store: Store, options: argparse.Namespace) -> None:
    """Quarantine the rows whose numbers make every merge fail, then merge."""
    _print_json(
        quarantined_rows=maintenance.repair_and_resume(store, _create_lineage(options))
    )


def refresh(store: Store, options: argparse.Namespace) -> None:
    """Rebuild INT and FINAL from RAW alone."""
    _print_json(final_rows=layers.refresh_from_raw(store, _create_lineage(options)))


def rollback(store: Store, options: argparse.Namespace) -> None:
    """Withdraw the loads of one day."""
    _print_rows(
        maintenance.roll_back_day(store, options.day, _create_lineage(options))
        .groupBy("outcome")
        .count()
    )


def expire(store: Store, options: argparse.Namespace) -> None:
    """Move superseded rows from before a time to the cold table."""
    days = maintenance.expire_superseded(store, options.before)
    _print_rows(
        days.selectExpr(
            "sum(kept_rows) AS kept_rows", "sum(expired_rows) AS expired_rows"
        )
    )


def export(store: Store, options: argparse.Namespace) -> None:
    """Back RAW up as a new folder of CSV files."""
    maintenance.export_raw(store, options.folder)


def restore(store: Store, options: argparse.Namespace) -> None:
    """Fill the RAW of a new store from a backup."""
    _print_json(loaded=maintenance.restore_raw(store, options.folder))


def replay(store: Store, options: argparse.Namespace) -> None:
    """Load into RAW the archived files of another store, as its runs did."""
    source = Store(store.spark, options.source, options.archive)
    source.require()
    for outcome in archive.replay_archive(
        store, source.logs.read(), list_archive(store.spark, source.archive)
    ):
        _print_json(**asdict(outcome))


def audit(store: Store, options: argparse.Namespace) -> bool:
    """Compare the rows of every logged load in RAW with its archived file."""
    loads = _print_rows(
        archive.audit_loads(store, list_archive(store.spark, store.archive))
    )
    return any(load["verdict"] != "match" for load in loads)


def erase(store: Store, options: argparse.Namespace) -> None:
    """Copy a store and its archive to a new place without the samples in a Parquet table of requests."""
    target = Store(store.spark, options.target, options.target_archive)
    for sample in erasure.erase_samples(
        store, store.spark.read.parquet(options.requests), target
    ).toLocalIterator():
        _print_json(**sample.asDict())


def unused(store: Store, options: argparse.Namespace) -> None:
    """List the folders that no recent version of any table needs."""
    for folder in store.unused_folders(options.keep_versions):
        _print_json(folder=folder)


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of exported tables."""
    result = discover_queries()[options.name](spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "strata", description="A layered store for genetic variant calls."
    )
    parser.add_argument(
        "--crlf", action="store_true", help="the lines of CSV files end in CR LF"
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(action: Callable, *arguments: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        added.set_defaults(action=action, archive=None)
        for name in arguments:
            added.add_argument(name)
        return added

    command(init, "store")
    command(backfill, "store", "path").add_argument(
        "--resume", action="store_true", help="skip rows that RAW has"
    )
    running = command(run, "store")
    running.add_argument("paths", nargs="+")
    running.add_argument("--id", help="the run's id; a new UUID by default")
    running.add_argument(
        "--at", type=datetime.fromisoformat, help="the run's time; now by default"
    )
    running.add_argument(
        "--lenient", action="store_true", help="turn bad numbers into null"
    )
    running.add_argument(
        "--incremental",
        action="store_true",
        help="as --lenient, but other keys keep their lineage",
    )
    watching = command(watch, "store", "landing")
    watching.add_argument(
        "--every", help="keep running and look this often, such as '5 minutes'"
    )
    erasing = command(erase, "store", "requests", "target")
    erasing.add_argument(
        "--target-archive",
        help="where the new archive goes; in the new store by default",
    )
    others = (
        command(pickup, "store", "source"),
        command(replay, "store", "source"),
        command(audit, "store"),
    )
    for archiving in (running, watching, erasing, *others):
        archiving.add_argument(
            "--archive", help="where files are archived; in the store by default"
        )
    command(alerts, "store")
    command(check, "store")
    command(runs, "store").add_argument("--count", type=int, default=10)
    command(repair, "store")
    command(refresh, "store")
    command(rollback, "store").add_argument("day", type=date.fromisoformat)
    command(expire, "store").add_argument("before", type=datetime.fromisoformat)
    command(export, "store", "folder")
    command(restore, "store", "folder")
    command(unused, "store").add_argument("--keep-versions", type=int, default=4)
    querying = command(query)
    querying.add_argument("name", choices=sorted(discover_queries()), metavar="name")
    querying.add_argument("data_dir")
    querying.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = SparkSession.getActiveSession() or build_session()
    if options.crlf:
        spark.conf.set(CRLF_SETTING, "true")
    try:
        target = (
            spark
            if options.action is query
            else Store(spark, options.store, options.archive)
        )
        if options.action not in (init, run, query):
            target.require()
        return int(bool(options.action(target, options)))
    except (StoreError, AnalysisException) as error:
        print(error, file=sys.stderr)
        return 1
