"""Distributed, order-preserving reads and writes of text files of any size.

Tasks cannot write to the same file concurrently, so each file is written as a directory of numbered
part files (`00000000.part`, ...) whose concatenation is its content. Every function in this library
that accepts a file path also accepts such a directory.
"""

import codecs
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from strata.operators.skew import broadcast_if_small
from strata.schemas import LONG, build_schema
from strata.session import create_local_dataframe, configure_file_splits
from strata.sources.files import FileSystem, literal_path

_PART_NAME = "{:08d}.part"
_PART_NUMBER = "if(name LIKE '%.part' AND length(name) = 13, try_cast(left(name, 8) AS bigint), NULL)"
_OFFSET_BITS = 40


def read_lines(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Read lines from files or directories, stripping line feeds and any byte order mark.

    `file_id` identifies the source file (see `with_file_numbers`) and `block` identifies the input split.
    Sorting by `block` and `line` restores the order within a file. Both are stable across recomputation.
    """
    configure_file_splits(spark)
    return (
        spark.read.text(sorted(set(map(literal_path, paths))), lineSep="\n")
        .selectExpr(
            "value AS text",
            "_metadata.file_path AS path",
            "_metadata.file_name AS name",
            "_metadata.file_block_start AS start",
        )
        .selectExpr("*", f"{_PART_NUMBER} AS part")
        .selectExpr(
            "xxhash64(if(part IS NULL, path, replace(path, '/' || name, ''))) AS file_id",
            f"shiftleft(coalesce(part, 0), {_OFFSET_BITS}) + start AS block",
            "monotonically_increasing_id() AS line",
            "text",
        )
    )


def with_file_numbers(df: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Replace `file_id` with `file_no`, the file's index in `paths`. Duplicate paths are allowed."""
    spark = df.sparkSession
    uris = [
        (FileSystem(spark, path).uri(path), file_no)
        for file_no, path in enumerate(paths)
    ]
    lookup_df = create_local_dataframe(
        spark, uris, build_schema("uri", file_no=LONG)
    ).selectExpr("xxhash64(uri) AS file_id", "file_no")
    return df.join(broadcast_if_small(lookup_df), "file_id").drop("file_id")


def list_parts(spark: SparkSession, path: str) -> list[str]:
    """Return a file's part paths in order, or `[path]` for a regular file."""
    fs = FileSystem(spark, path)
    if fs.exists(path) and not fs.is_folder(path):
        if path.rpartition("/")[2].startswith(("_", ".")):
            raise OSError(
                f"Spark does not read a file whose name begins with '_' or '.': {path}"
            )
        return [path]
    parts = [f"{path}/{name}" for name in fs.names(path, "*.part")]
    if not parts:
        raise FileNotFoundError(f"No such file: {path}")
    return parts


def get_file_size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes. Raises `OSError` if the file cannot be read."""
    return sum(map(FileSystem(spark, path).size, list_parts(spark, path)))


def has_byte_order_mark(spark: SparkSession, path: str) -> bool:
    return (
        FileSystem(spark, path).read_bytes(
            list_parts(spark, path)[0], len(codecs.BOM_UTF8)
        )
        == codecs.BOM_UTF8
    )


def write_files(lines_df: DataFrame, root: str, file_names: Mapping[int, str]) -> None:
    """Write lines (`file_no`, `block`, `line`, `text`) to `root/file_names[file_no]`.

    A block must not span partitions. Each file is committed atomically.
    """
    fs = FileSystem(lines_df.sparkSession, root)
    with fs.staging_folder(root) as staging_dir:
        _write_blocks(lines_df, staging_dir)
        for file_no, name in file_names.items():
            staged_path = _gather_parts(
                fs,
                _list_block_paths(fs, staging_dir, file_no),
                f"{staging_dir}/whole-{file_no}",
            )
            fs.move(staged_path, f"{root}/{name}")


def write_empty_file(spark: SparkSession, path: str) -> None:
    FileSystem(spark, path).write_text(f"{path}/{_PART_NAME.format(0)}", "")


def copy_files(spark: SparkSession, root: str, sources: Mapping[str, str]) -> None:
    """Copy non-empty files byte for byte. `sources` maps each target name under `root` to its source path.

    Blocks are copied in parallel, without a shuffle.
    """
    fs = FileSystem(spark, root)
    paths = list(sources.values())
    with fs.staging_folder(root) as staging_dir:
        if paths:
            _write_blocks(
                with_file_numbers(read_lines(spark, paths), paths), staging_dir
            )
        for file_no, (name, path) in enumerate(sources.items()):
            parts = _restore_bom_and_line_ending(
                spark, path, _list_block_paths(fs, staging_dir, file_no)
            )
            staged_path = _gather_parts(fs, parts, f"{staging_dir}/whole-{file_no}")
            if fs.size(staged_path) != get_file_size(spark, path):
                raise OSError(f"The copy of {path} does not have its size")
            fs.move(staged_path, f"{root}/{name}")


def _write_blocks(lines_df: DataFrame, staging_dir: str) -> None:
    (
        lines_df.sortWithinPartitions("file_no", "block", "line")
        .select("file_no", "block", "text")
        .write.partitionBy("file_no", "block")
        .option("maxRecordsPerFile", 0)
        .text(staging_dir, compression="none", lineSep="\n")
    )


def _list_block_paths(fs: FileSystem, staging_dir: str, file_no: int) -> list[str]:
    """Return the ordered paths `_write_blocks` wrote for a file, creating an empty block if it has no lines."""
    partition_dir = f"{staging_dir}/file_no={file_no}"
    if not fs.exists(partition_dir):
        fs.write_text(f"{partition_dir}/block=0/part-0", "")
    names = fs.names(partition_dir, "block=*/part-*")
    return [
        f"{partition_dir}/{name}"
        for name in sorted(
            names, key=lambda name: int(name.split("/")[0].removeprefix("block="))
        )
    ]


def _gather_parts(fs: FileSystem, parts: Sequence[str], target_dir: str) -> str:
    for part_no, part in enumerate(parts):
        fs.move(part, f"{target_dir}/{_PART_NAME.format(part_no)}")
    return target_dir


def _restore_bom_and_line_ending(
    spark: SparkSession, source_path: str, copied_parts: Sequence[str]
) -> list[str]:
    """Match the source's BOM and ending, since a line-based copy drops the BOM and always ends with a newline."""
    parts = list(copied_parts)
    fs = FileSystem(spark, copied_parts[0])
    if has_byte_order_mark(spark, source_path):
        fs.copy_start(
            parts[0], f"{parts[0]}.marked", fs.size(parts[0]), prefix=codecs.BOM_UTF8
        )
        parts[0] += ".marked"
    source_fs = FileSystem(spark, source_path)
    last_part = list_parts(spark, source_path)[-1]
    if (
        fs.size(copied_parts[-1])
        and source_fs.read_bytes(last_part, 1, offset=source_fs.size(last_part) - 1)
        != b"\n"
    ):
        fs.copy_start(parts[-1], f"{parts[-1]}.cut", fs.size(parts[-1]) - 1)
        parts[-1] += ".cut"
    return parts
