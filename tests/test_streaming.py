"""Test that streams match their reference SQL regardless of arrival order, batching and crashes."""

import random
import shutil
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from strata import Delivery, schemas
from strata.queries import inputs, streams
from strata.queries.loading import RAW_LOAD_SQL
from strata.streaming.files import register_delivery, start_ingest_stream
from strata.streaming.rows import (
    CastRoutingSink,
    ErrorAlerts,
    LatestCallsSink,
    WeeklyQualitySink,
)
from strata.streaming.runner import read_parquet_stream
from tests.odd_tables import make_edge_case_tables, run_sql, write_export
from tests.support import as_multiset, make_raw_row, make_df, records, values, write_csv

EDGE_CASE_TABLES = make_edge_case_tables()


@pytest.fixture(scope="module")
def export(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("export"), EDGE_CASE_TABLES)


def crash_after_publishing(monkeypatch, table, start_stream):
    """Run a stream that fails after the table commit but before Spark checkpoints the batch."""
    original_publish = table._publish

    def publish_then_fail(*args):
        original_publish(*args)
        raise OSError("made up: the job was killed")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up"
    ):
        patch.setattr(table, "_publish", publish_then_fail)
        start_stream().awaitTermination()


@pytest.mark.parametrize(
    ("job_type", "source", "crash_at", "sql"),
    [
        (LatestCallsSink, "variant_raw", "table", streams.STREAM_FINAL_UPSERT_SQL),
        (CastRoutingSink, "stalled_raw", "typed", streams.STREAM_CAST_ROUTING_SQL),
        (WeeklyQualitySink, "variant_raw", "table", streams.STREAM_WEEKLY_QUALITY_SQL),
        (ErrorAlerts, "run_logs", "table", streams.STREAM_ERROR_ALERTS_SQL),
    ],
    ids=["newest", "routing", "quality", "alerts"],
)
def test_row_streams_resume_after_a_crash(
    spark, tmp_path, monkeypatch, export, job_type, source, crash_at, sql
):
    rows = random.Random(1).sample(
        EDGE_CASE_TABLES[source], len(EDGE_CASE_TABLES[source])
    )
    schema = inputs.TABLES[source]
    input_dir = str(tmp_path / "incoming")
    job = job_type(spark, str(tmp_path / "job"))

    def append_and_start(batch_rows):
        make_df(spark, batch_rows, schema).coalesce(1).write.parquet(
            input_dir, mode="append"
        )
        return job.start(read_parquet_stream(spark, input_dir, schema))

    append_and_start(rows[0::3]).awaitTermination()
    crash_after_publishing(
        monkeypatch, getattr(job, crash_at), lambda: append_and_start(rows[1::3])
    )
    append_and_start(rows[2::3]).awaitTermination()

    result = {
        CastRoutingSink: CastRoutingSink.routed_rows,
        LatestCallsSink: LatestCallsSink.read,
    }.get(job_type, lambda _: job.table)(job)
    assert as_multiset(records(result)) == as_multiset(run_sql(sql, export).to_pylist())


def test_files_are_ingested_exactly_once_across_crashes(
    spark, store, tmp_path, monkeypatch, export
):
    def deliver_file(delivery):
        register_delivery(
            spark,
            replace(
                delivery,
                path=(target_path := f"{landing_dir}/{Path(delivery.path).name}"),
            ),
        )
        shutil.copytree(delivery.path, target_path)

    landing_dir = str(tmp_path / "landing")
    deliveries = inputs.write_pending_files(spark, export, str(tmp_path / "sender"))
    random.Random(1).shuffle(deliveries)

    for delivery in deliveries[:8]:
        deliver_file(delivery)
    for table in (store.raw, store.intermediate, store.logs):
        crash_after_publishing(
            monkeypatch, table, lambda: start_ingest_stream(store, landing_dir)
        )
    for delivery in deliveries[8:]:
        deliver_file(delivery)
    start_ingest_stream(store, landing_dir, files_per_batch=4).awaitTermination()

    for table, sql in [
        (store.raw, RAW_LOAD_SQL),
        (store.final, streams.STREAM_FILE_INGEST_SQL),
    ]:
        assert as_multiset(records(table)) == as_multiset(
            run_sql(sql, export).to_pylist()
        )
    assert values(store.logs, "ingestion_id") == sorted(
        (delivery.ingestion_id,) for delivery in deliveries
    )
    assert Counter(values(store.logs, "status")) == {("SUCCESS",): 6, ("ERROR",): 9}
    assert (
        sum(row_count for (row_count,) in values(store.logs, "filas_raw"))
        == store.raw.count()
    )


def test_unregistered_files_are_ingested_once(spark, store, tmp_path, monkeypatch):
    landing_dir = tmp_path / "landing"
    path = write_csv(landing_dir / "bare.csv", [make_raw_row("a"), make_raw_row("b")])
    write_csv(landing_dir / "unfinished.tmp", [make_raw_row("c")])
    crash_after_publishing(
        monkeypatch, store.raw, lambda: start_ingest_stream(store, str(landing_dir))
    )
    register_delivery(spark, Delivery.of(path, "too late"))
    start_ingest_stream(store, str(landing_dir)).awaitTermination()
    (landing_dir / "empty.csv").touch()
    start_ingest_stream(store, str(landing_dir)).awaitTermination()
    assert values(store.raw, "id") == values(store.final, "id") == [("a",), ("b",)]
    assert values(store.logs, "status", "filas_raw", "archivo") == [
        ("ERROR", 0, ""),
        ("SUCCESS", 2, path),
    ]


def test_small_batch_does_not_rewrite_table(spark, tmp_path, monkeypatch):
    def ingest_and_list_folders(rows):
        make_df(spark, rows).write.parquet(input_dir, mode="append")
        job.start(read_parquet_stream(spark, input_dir, schemas.RAW)).awaitTermination()
        return job.table.snapshot().folders

    monkeypatch.setattr(LatestCallsSink, "ROWS_PER_FOLDER", 5)
    input_dir = str(tmp_path / "incoming")
    job = LatestCallsSink(spark, str(tmp_path / "job"))
    large_batch = [make_raw_row(str(i), i % 9) for i in range(50)]
    (initial_folder,) = ingest_and_list_folders(large_batch)
    assert (
        ingest_and_list_folders(
            [make_raw_row("7", 20, qual="1"), make_raw_row("8", -1, qual="1")]
        )[0]
        == initial_folder
    )
    assert values(job.read().filter("rows_seen > 1"), "id", "qual") == [
        ("7", 1.0),
        ("8", 30.0),
    ]
    assert len(ingest_and_list_folders(large_batch)) == 1 and job.table.count() == 50
