"""Read and write CSV files as DataFrames of complete records.

Quoted fields may contain newlines, which forces Spark's CSV reader to process each file in a single task.
This module instead reads a file as plain text in blocks of lines, and groups only the lines of multiline records.

A multiline record starts and ends on a *quote boundary* (`mark` in column names), a line with an odd number of quotes:

    chr1,7,"first      boundary that opens a field
    second             inside the field
    third",PASS        boundary that closes it

A boundary that can only open or only close a field determines the quote state regardless of earlier lines. Any other
boundary toggles it. The state therefore follows from the number of boundaries since the last unambiguous one, which
is propagated through the file by a window over per-block summaries.
"""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.csv import (
    closes_field,
    has_odd_quotes,
    join_fields,
    leaves_field_open,
)
from strata.operators.skew import estimate_num_tasks
from strata.schemas import LONG, TEXT, build_schema
from strata.session import checkpoint, checkpoint_and_measure, create_local_dataframe
from strata.sources.lines import read_lines, write_files

# Row limit for broadcasting narrow tables (three numeric columns). Larger tables use a shuffle join.
MAX_BROADCAST_NUMBERS = 2_000_000

# SQL predicate that matches single-line records in `CsvLines`, excluding headers.
IS_WHOLE_RECORD = "record_id IS NULL AND line_no > 1"

_BLOCK = ["file_id", "block"]


class CsvFiles(NamedTuple):
    """CSV headers (`header_line`) and data records (`record_id`, `record_text`), keyed by `file_id`."""

    headers: DataFrame
    records: DataFrame


class CsvLines(NamedTuple):
    """All lines of a set of CSV files, with their headers and multiline records reassembled in `joined`.

    `lines` has `file_id`, `block`, `line_no`, `text` and, for lines of a multiline record, `record_id`.
    `in_blocks` is True if no shuffle has split a block's lines across partitions.
    """

    lines: DataFrame
    joined: DataFrame
    in_blocks: bool

    def as_files(self) -> CsvFiles:
        single_line_records = self.lines.filter(IS_WHOLE_RECORD).select(
            "file_id", "line_no", "text"
        )
        headers = self.joined.filter("record_id = 1").selectExpr(
            "file_id", "record_text AS header_line"
        )
        return CsvFiles(
            headers, self.joined.filter("record_id > 1").union(single_line_records)
        )


def read_files(spark: SparkSession, paths: Iterable[str]) -> CsvFiles:
    """Read CSV files into records identified by their starting line number.

    Quoted fields have no length limit. If the next quote boundary does not close a line's open quote, that line
    becomes a separate record, which validation later rejects.
    """
    return label_lines(spark, paths).as_files()


def label_lines(spark: SparkSession, paths: Iterable[str]) -> CsvLines:
    """Read CSV files as numbered lines, then label and reassemble the multiline records."""
    lines = read_lines(spark, paths)
    blocks, metrics = checkpoint_and_measure(
        _summarize_blocks(lines), blocks=F.count("*")
    )
    block_count = metrics.get("blocks")
    block_context = _broadcast_if_small(
        checkpoint(_compute_block_context(blocks)), block_count
    )
    lines = lines.join(block_context, _BLOCK).selectExpr(
        *_BLOCK, "line + offset AS line_no", "text"
    )

    multiline_index, metrics = checkpoint_and_measure(
        _find_multiline_records(blocks.join(block_context, _BLOCK)), lines=F.count("*")
    )
    labelled_lines = lines.join(
        _broadcast_if_small(multiline_index, metrics.get("lines")),
        ["file_id", "line_no"],
        "left",
    )
    assembled_records = checkpoint(
        labelled_lines.filter("record_id IS NOT NULL OR line_no = 1")
        .groupBy("file_id", F.expr("coalesce(record_id, 1) AS record_id"))
        .agg(
            F.expr(
                "array_join(sort_array(collect_list(struct(line_no, text))).text, '\\n') AS record_text"
            )
        )
    )
    return CsvLines(
        labelled_lines,
        assembled_records,
        in_blocks=_can_broadcast(block_count) and _can_broadcast(metrics.get("lines")),
    )


def _can_broadcast(rows: int | None) -> bool:
    return (rows or 0) <= MAX_BROADCAST_NUMBERS


def _broadcast_if_small(df: DataFrame, rows: int | None) -> DataFrame:
    return F.broadcast(df) if _can_broadcast(rows) else df


def _summarize_blocks(lines: DataFrame) -> DataFrame:
    """Return each block's first line, line count and quote boundaries."""
    boundary = F.struct(
        "line",
        leaves_field_open("text").alias("opens"),
        closes_field("text").alias("closes"),
    )
    return lines.groupBy(*_BLOCK).agg(
        F.min("line").alias("first_line"),
        F.count("*").alias("line_count"),
        F.sort_array(F.collect_list(F.when(has_odd_quotes("text"), boundary))).alias(
            "marks"
        ),
    )


def _quote_parity_sql(boundary: str, place: str) -> str:
    """Build SQL for a parity offset that makes the boundary count odd iff a field is open; null if ambiguous."""
    return f"if({boundary}.opens AND {boundary}.closes, NULL, earlier_marks + {place} + 1 + int({boundary}.opens))"


def _compute_block_context(blocks: DataFrame) -> DataFrame:
    """Compute each block's line `offset`, preceding boundary count, parity offset (`phase`) and next boundary."""
    preceding_window, following_window = (
        Window.partitionBy("file_id")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
        for order in (F.asc("block"), F.desc("block"))
    )
    parity_offsets_sql = (
        f"transform(marks, (mark, place) -> {_quote_parity_sql('mark', 'place')})"
    )
    return (
        blocks.withColumn("earlier_marks", F.lit(0))
        .selectExpr(
            *_BLOCK,
            "first_line",
            "line_count",
            "size(marks) AS mark_count",
            "get(marks, 0) AS first_mark",
            f"try_element_at(array_compact({parity_offsets_sql}), -1) AS last_phase",
        )
        .withColumn(
            "offset",
            F.coalesce(F.sum("line_count").over(preceding_window), F.lit(0))
            + 1
            - F.col("first_line"),
        )
        .withColumn(
            "earlier_marks",
            F.coalesce(F.sum("mark_count").over(preceding_window), F.lit(0)),
        )
        .select(
            *_BLOCK,
            "offset",
            "earlier_marks",
            F.last(F.expr("earlier_marks + last_phase"), True)
            .over(preceding_window)
            .alias("phase"),
            F.last(F.expr("first_mark.line + offset"), True)
            .over(following_window)
            .alias("next_line"),
            F.last("first_mark.closes", True)
            .over(following_window)
            .alias("next_closes"),
        )
    )


def _find_multiline_records(blocks: DataFrame) -> DataFrame:
    """Map each `line_no` of a multiline record to its `record_id`."""
    block_window = Window.partitionBy(*_BLOCK).orderBy("place")
    return (
        blocks.select("*", F.posexplode("marks").alias("place", "mark"))
        .select(
            "file_id",
            F.expr("mark.line + offset AS record_id"),
            F.expr("earlier_marks + place + 1 AS number"),
            F.coalesce(
                F.last(F.expr(_quote_parity_sql("mark", "place")), True).over(
                    block_window
                ),
                "phase",
                F.lit(0),
            ).alias("phase"),
            F.coalesce(
                F.lead("mark.line").over(block_window) + F.col("offset"), "next_line"
            ).alias("last_line"),
            F.coalesce(F.lead("mark.closes").over(block_window), "next_closes").alias(
                "is_closed"
            ),
        )
        .filter("(number + phase) % 2 = 1 AND is_closed")
        .selectExpr(
            "file_id", "record_id", "explode(sequence(record_id, last_line)) AS line_no"
        )
    )


def write_records(
    headers: Mapping[int, str | None],
    records: DataFrame,
    root: str,
    names: Mapping[int, str],
) -> None:
    """Write one file per delivery: its header line, followed by its records in `record_id` order.

    `headers`, `records` and `names` are keyed by `delivery_id`; `names` holds paths relative to `root`.
    A null record is written as an empty line, and a file without a header has zero bytes. Range
    partitioning distributes a large file across many tasks.
    """
    headers = {
        delivery_id: header
        for delivery_id, header in headers.items()
        if header is not None
    }
    header_lines = create_local_dataframe(
        records.sparkSession, headers.items(), build_schema(file_no=LONG, text=TEXT)
    )
    data_lines = records.filter(F.col("delivery_id").isin(list(headers))).selectExpr(
        "delivery_id AS file_no",
        "record_id AS line",
        "coalesce(record_text, '') AS text",
    )
    num_tasks = estimate_num_tasks(records.sparkSession, data_lines.count())
    lines = header_lines.unionByName(
        data_lines, allowMissingColumns=True
    ).repartitionByRange(num_tasks, "file_no", "line")
    write_files(lines.withColumn("block", F.spark_partition_id()), root, names)


def write_cells(df: DataFrame, root: str, name: str) -> None:
    """Write a DataFrame of strings to one CSV file, with column names as the header and nulls as empty fields."""
    header = df.sparkSession.sql(
        "SELECT -1 AS block, ? AS text", [",".join(df.columns)]
    )
    records = df.select(
        F.spark_partition_id().alias("block"), join_fields(df.columns).alias("text")
    )
    write_files(
        header.unionByName(records).selectExpr("*", "0 AS file_no", "0 AS line"),
        root,
        {0: name},
    )
