"""Erase samples whose consent was withdrawn.

A store never modifies or deletes files, so its old versions would retain the rows. Erasure therefore populates and
verifies a new store with no version history. The operator then switches over and destroys the old one.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.errors import StoreError
from strata.functions.csv import BYTE_ORDER_MARK
from strata.functions.text import normalize_text, has_text
from strata.operators.multiset import union_by_name
from strata.operators.skew import is_small
from strata.operators.validation import parse_records
from strata.session import checkpoint, checkpoint_and_count, run_in_parallel
from strata.sources.csv_files import IS_WHOLE_RECORD, label_lines
from strata.sources.deliveries import (
    to_validation_tables,
    list_archive,
    write_copy_time,
    precheck_files,
)
from strata.sources.files import FileSystem
from strata.sources.lines import (
    copy_files,
    has_byte_order_mark,
    with_file_numbers,
    write_empty_file,
    write_files,
)
from strata.sources.store import Store
from strata.sources.table import IdempotencyKey, Table

# Broadcast up to this many spellings of withdrawn sample names. Above this threshold, use a shuffle join.
MAX_BROADCAST_SPELLINGS = 500_000


class _SampleSpellings:
    """The distinct spellings of withdrawn sample names found in a store."""

    def __init__(self, occurrences: DataFrame):
        names, count = checkpoint_and_count(occurrences.select("muestra").distinct())
        self.are_few = count <= MAX_BROADCAST_SPELLINGS
        self.names = F.broadcast(names) if self.are_few else names


class _Archive:
    """A store's archived files, including invalid ones, and the sample name of each record."""

    def __init__(self, store: Store):
        self._spark = store.spark
        self._root = store.archive
        self._files = list_archive(store.spark, store.archive)
        readable, self._empty = precheck_files(
            store.spark, (file.as_delivery() for file in self._files)
        )
        self._paths = [file.path for file in readable]
        self._text = label_lines(store.spark, self._paths) if readable else None
        self._headers, records = to_validation_tables(
            store.spark, readable, self._text and self._text.as_files()
        )
        self.samples = parse_records(self._headers, records).select(
            "delivery_id", "muestra"
        )

    def _name(self, path: str) -> str:
        return path.removeprefix(f"{self._root}/")

    def _bound(self, records: DataFrame, file_numbers: Sequence[int]) -> DataFrame:
        headers = self._headers.filter(F.col("delivery_id").isin(*file_numbers))
        records = with_file_numbers(records, self._paths).withColumn(
            "delivery_id", F.col("file_no")
        )
        return parse_records(headers, records, keep_blank=True)

    def _lines_without(
        self, spellings: _SampleSpellings, file_numbers: Sequence[int]
    ) -> DataFrame:
        """Return the lines to retain in the given files. The task that reads a line filters it and can write it."""
        lines, multiline_records, in_blocks = self._text
        parsed_multiline = self._bound(
            multiline_records.filter("record_id > 1"), file_numbers
        )
        erased_ids = parsed_multiline.join(
            spellings.names, "muestra", "left_semi"
        ).select("file_no", "record_id")
        bom_files = [
            file_no
            for file_no in file_numbers
            if has_byte_order_mark(self._spark, self._paths[file_no])
        ]
        bom = F.when(
            (F.col("line_no") == 1) & F.col("file_no").isin(bom_files), BYTE_ORDER_MARK
        ).otherwise("")
        retained_lines = (
            self._bound(
                lines.withColumn(
                    "record_text", F.expr(f"if({IS_WHOLE_RECORD}, text, NULL)")
                ),
                file_numbers,
            )
            .join(spellings.names, "muestra", "left_anti")
            .join(
                F.broadcast(erased_ids) if in_blocks else erased_ids,
                erased_ids.columns,
                "left_anti",
            )
            .select(
                "file_no",
                "block",
                F.col("line_no").alias("line"),
                F.concat(bom, "text").alias("text"),
            )
        )
        preserves_partitioning = (
            in_blocks and spellings.are_few and is_small(self._headers)
        )
        return (
            retained_lines
            if preserves_partitioning
            else retained_lines.repartition("file_no", "block")
        )

    def copy_without(
        self, spellings: _SampleSpellings, affected_files: Sequence[int], root: str
    ) -> None:
        """Rewrite `affected_files` without the records matching `spellings`, and copy the rest byte for byte."""
        if affected_files:
            names = {
                file_no: self._name(self._paths[file_no]) for file_no in affected_files
            }
            write_files(self._lines_without(spellings, affected_files), root, names)
        for file in self._empty:
            write_empty_file(self._spark, f"{root}/{self._name(file.path)}")
        unaffected = {
            self._name(path): path
            for file_no, path in enumerate(self._paths)
            if file_no not in affected_files
        }
        copy_files(self._spark, root, unaffected)
        for file in self._files:
            if file.copied_at:
                write_copy_time(
                    FileSystem(self._spark, root),
                    f"{root}/{self._name(file.path)}",
                    file.copied_at,
                )


def _get_call_tables(store: Store) -> list[Table]:
    return [table for table in store.tables.values() if "muestra" in table.schema.names]


def _count_occurrences(
    tables: Sequence[Table], archive: _Archive, names: DataFrame
) -> DataFrame:
    """Count rows per location (`place`), archived file and spelling (`muestra`) of each withdrawn `name`."""
    locations = {table.name: table.read().select("muestra") for table in tables} | {
        "archive": archive.samples
    }
    samples = union_by_name(
        rows.withColumn("place", F.lit(location))
        for location, rows in locations.items()
    )
    counts = samples.groupBy("muestra", "place", "delivery_id").count()
    # Without this checkpoint the join would be pushed below the aggregation, normalizing and joining every row.
    return checkpoint(
        checkpoint(counts)
        .withColumn("name", normalize_text("muestra"))
        .join(names, "name", "left_semi")
    )


def erase_samples(store: Store, requests: DataFrame, target: Store) -> DataFrame:
    """Copy `store` and its archive to the new store `target`, excluding the requested samples.

    `requests` has `muestra` and `requested_at` columns. Matching ignores case, surrounding spaces and Unicode
    form; blank requests are skipped. LOGS is copied unchanged. Rejected records are not copied, as their text may
    contain anything. Returns the earliest request time and the rows removed per layer for each normalized name.
    """
    store.require()
    if any(table.snapshot().has_data for table in target.create().tables.values()):
        raise StoreError(f"{target.root} is not a new store")
    normalized_requests = requests.filter(has_text("muestra")).select(
        normalize_text("muestra").alias("name"), "requested_at"
    )
    names = checkpoint(
        normalized_requests.groupBy("name").agg(
            F.min("requested_at").alias("requested_at")
        )
    )
    archive = _Archive(store)
    tables = _get_call_tables(store)
    occurrences = _count_occurrences(tables, archive, names)
    spellings = _SampleSpellings(occurrences)
    affected_files = [
        file_no
        for (file_no,) in occurrences.select("delivery_id")
        .dropna()
        .distinct()
        .collect()
    ]

    def copy_table(table: Table) -> None:
        if (snapshot := table.snapshot()).has_data:
            rows = table.read(snapshot)
            target_table = target.tables[table.name]
            rows = (
                rows
                if table is store.logs
                else rows.join(spellings.names, "muestra", "left_anti")
            )
            draft = target_table.write(target_table.cluster(rows), clustered=True)
            target_table.append(
                draft, [IdempotencyKey(*entry) for entry in snapshot.progress.items()]
            )

    copy_tasks = [partial(copy_table, table) for table in (*tables, store.logs)]
    run_in_parallel(
        store.spark,
        partial(archive.copy_without, spellings, affected_files, target.archive),
        *copy_tasks,
    )
    if not _count_occurrences(
        _get_call_tables(target), _Archive(target), names
    ).isEmpty():
        raise StoreError(
            f"{target.root} still holds withdrawn samples; was {store.root} changed meanwhile?"
        )

    locations = ("raw", "int", "final", "archive")
    removed_counts = (
        F.expr(f"sum(if(place = '{location}', count, 0)) AS {location}_removed")
        for location in locations
    )
    return (
        names.join(occurrences, "name", "left")
        .groupBy(F.col("name").alias("muestra"), "requested_at")
        .agg(*removed_counts)
    )
