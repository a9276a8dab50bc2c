"""Tests for atomic table commits, versioning and partitioning."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

import pytest
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from strata import ConcurrentWriteError, Store, StoreError, schemas
from strata.sources.table import IdempotencyKey, Table
from tests.support import (
    make_raw_row,
    make_df,
    make_long_info,
    monday,
    session_with,
    values,
)


def ids(source):
    return "".join(row_id for (row_id,) in values(source, "id"))


def test_store_creation_is_idempotent(spark, store):
    store.raw.append(make_df(spark, [make_raw_row("a")]))
    snapshots_before = [table.snapshot() for table in store.layers.values()]
    assert [
        table.snapshot() for table in Store(spark, store.root).create().layers.values()
    ] == snapshots_before
    expected_schemas = [schemas.RAW, schemas.INT, schemas.FINAL, schemas.LOGS]
    assert [table.read().schema for table in store.layers.values()] == expected_schemas


def test_reads_are_snapshot_isolated_and_old_versions_can_be_restored(spark, store):
    store.raw.append(make_df(spark, [make_raw_row("a")]))
    original_df = store.raw.read()
    original_snapshot = store.raw.snapshot()
    store.raw.replace(original_df.withColumn("id", F.lit("b")))
    assert (
        ids(original_df),
        ids(store.raw),
        ids(store.raw.read(store.raw.snapshot(original_snapshot.version))),
    ) == ("a", "b", "a")
    store.raw.restore(original_snapshot.version)
    assert (ids(store.raw), store.raw.snapshot().version) == (
        "a",
        original_snapshot.version + 2,
    )


def test_failed_write_leaves_table_unchanged(spark, store):
    store.raw.append(make_df(spark, [make_raw_row("a"), make_raw_row("b", 1)]))
    failing_df = store.raw.read().withColumn(
        "id", F.expr("if(id = 'b', raise_error('made up'), 'c')")
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="made up"):
        store.raw.replace(store.raw.write(failing_df, clustered=True))
    assert ids(store.raw) == "ab"


def test_retried_tasks_write_and_count_rows_once(spark, store):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made up: the executor was lost")

    df = make_df(
        spark, [make_raw_row(variant, week) for week, variant in enumerate("abc")]
    )
    staged_write = store.raw.append(
        store.raw.write(df.mapInArrow(fail_first_attempt, df.schema), clustered=True)
    )
    assert (staged_write.row_count, ids(store.raw)) == (3, "abc")


def test_write_from_stale_snapshot_is_rejected(spark, store):
    base_snapshot = store.raw.snapshot()
    store.raw.append(make_df(spark, [make_raw_row("a")]))
    with pytest.raises(ConcurrentWriteError):
        store.raw.replace(make_df(spark, [make_raw_row("b")]), base_snapshot)
    assert ids(store.raw) == "a"


def test_concurrent_appends_all_commit(spark, store):
    df = make_df(spark, [make_raw_row(str(i)) for i in range(8)])
    staged_write = store.raw.write(df, part=F.col("id"))
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(lambda i: store.raw.append(staged_write.only(i)), range(8)))
    assert (ids(store.raw), store.raw.snapshot().version) == ("01234567", 8)


def test_idempotency_key_prevents_duplicate_commits(spark, store):
    staged_write = store.raw.append(
        make_df(spark, [make_raw_row("a")]), [IdempotencyKey("stream", 4)]
    )
    committed = [
        store.raw.snapshot().contains(key)
        for key in (
            IdempotencyKey("stream", 3),
            IdempotencyKey("stream", 5),
            IdempotencyKey("other"),
        )
    ]
    assert committed == [True, False, False]
    with pytest.raises(StoreError, match="already contains"):
        store.raw.append(staged_write, [IdempotencyKey("stream", 4)])


def test_day_partitions_are_read_and_replaced_independently(spark, store):
    extreme_date_rows = [
        make_raw_row("y", fecha_copia=datetime(1, 1, 1)),
        make_raw_row("z", fecha_copia=datetime(9999, 12, 31, 23)),
    ]
    store.raw.append(
        make_df(
            spark,
            [
                make_raw_row("a", 0),
                make_raw_row("b", 1),
                make_raw_row("c", 2),
                make_raw_row("n", None),
                *extreme_date_rows,
            ],
        )
    )
    files_before = set(store.raw.read().inputFiles())
    assert ids(store.raw.read(days=[None, monday(1).date()])) == "bn"

    in_range_df = store.raw.read_between(monday(1), monday(2).replace(hour=0))
    assert (ids(in_range_df), len(in_range_df.inputFiles())) == ("b", 1)
    assert (
        ids(store.raw.read_between(monday(0) + timedelta.resolution, monday(2))) == "b"
    )

    store.raw.replace(
        make_df(spark, [make_raw_row("B", 1)]), days=[monday(1).date(), None]
    )
    assert (
        ids(store.raw),
        len(files_before.intersection(store.raw.read().inputFiles())),
    ) == ("Bacyz", 4)


def test_linked_data_is_read_in_place_and_never_modified(spark, store, tmp_path):
    external_path = str(tmp_path / "outside")
    make_df(
        spark, [make_raw_row("a", 0), make_raw_row("b", 1), make_raw_row("n", None)]
    ).write.parquet(external_path)
    store.raw.link(external_path)
    assert ids(store.raw) == "abn"
    store.raw.drop_days([monday(0).date()])
    assert (
        ids(store.raw),
        store.raw.snapshot().linked,
        ids(spark.read.parquet(external_path)),
    ) == ("bn", [], "abn")


def test_schema_mismatch_is_rejected(spark, store):
    with pytest.raises(StoreError, match="holds"):
        Table(spark, store.root, "raw", schemas.INT).read()


def test_folders_are_unused_when_no_retained_version_of_any_table_references_them(
    spark, store
):
    shared_write = store.cold.append(
        store.raw.append(make_df(spark, [make_raw_row("a")]))
    )
    superseded_write = store.raw.replace(make_df(spark, [make_raw_row("b")]))
    store.raw.replace(make_df(spark, [make_raw_row("c")]))

    def list_unused_partitions(**options):
        return [
            f"{folder.removeprefix(store.root)[1:]}/day=2026-01-05"
            for folder in store.unused_folders(**options)
        ]

    assert (
        list_unused_partitions(keep_versions=1, min_age=timedelta(0))
        == superseded_write.folders
        != shared_write.folders
    )
    assert (
        list_unused_partitions(keep_versions=2, min_age=timedelta(0))
        == list_unused_partitions(keep_versions=1)
        == []
    )


def test_skewed_day_partitions_are_spread_across_read_tasks(spark, tmp_path):
    spark = session_with(spark, {"spark.sql.files.minPartitionNum": 4})
    table = Table(spark, str(tmp_path), "raw", schemas.RAW)
    large_rows = [
        make_raw_row("large", i % 4, info=make_long_info(i)) for i in range(1_000)
    ]
    table.append(
        make_df(
            spark,
            [*large_rows, *(make_raw_row("small", week) for week in range(4, 24))],
        )
    )
    task_assignments = values(
        table.read().withColumn("task", F.spark_partition_id()), "id", "task"
    )
    assert max(Counter(task_assignments).values()) == 250
