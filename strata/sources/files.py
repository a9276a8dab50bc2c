"""File operations on any Spark-accessible file system, using the session's Hadoop client."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class FileSystem:
    """Wrapper around the Hadoop file system that contains `base_path`."""

    def __init__(self, spark: SparkSession, base_path: str):
        self._jvm = spark._jvm
        self._settings = spark._jsc.hadoopConfiguration()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(base_path).getFileSystem(self._settings)

    def uri(self, path: str) -> str:
        """Return the fully qualified URI, as Spark reports it in `_metadata.file_path`."""
        return (
            self._path(self._hadoop.makeQualified(self._path(path)).toString())
            .toUri()
            .toString()
        )

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._hadoop.getFileStatus(self._path(path)).isDirectory()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files in a folder."""
        return self._hadoop.getContentSummary(self._path(path)).getLength()

    def modified_at(self, path: str) -> datetime:
        return datetime.fromtimestamp(
            self._hadoop.getFileStatus(self._path(path)).getModificationTime() / 1000,
            UTC,
        )

    def modification_times(self, folder: str) -> dict[str, float]:
        """Map each name in a folder to its modification time as a Unix timestamp."""
        return {
            status.getPath().getName(): status.getModificationTime() / 1000
            for status in self._matches(folder, "*")
        }

    def touch(self, path: str) -> None:
        self._hadoop.setTimes(
            self._path(path), int(datetime.now(UTC).timestamp() * 1000), -1
        )

    def last_name(self, folder: str, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, or None. Hadoop sorts the matches."""
        matches = self._matches(folder, pattern)
        return matches[-1].getPath().getName() if matches else None

    def names(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to `folder`."""
        depth = pattern.count("/") + 1
        paths = (
            status.getPath().toString() for status in self._matches(folder, pattern)
        )
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def read_bytes(self, path: str, length: int, offset: int = 0) -> bytes:
        with self._open(path) as reader:
            reader.seek(offset)
            return bytes(reader.readNBytes(length))

    def read_text(self, path: str) -> str:
        with self._open(path) as reader:
            return self._streams.toString(reader, "UTF-8")

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a new file; an existing one is never overwritten."""
        with self._create(path) as writer:
            writer.write(content)

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def copy_start(
        self, source: str, target: str, length: int, prefix: bytes = b""
    ) -> None:
        """Write `prefix` and the first `length` bytes of `source` to a new file."""
        with self._open(source) as reader, self._create(target) as writer:
            writer.write(prefix)
            self._streams.copyLarge(reader, writer, 0, length)

    def try_move(self, source: str, target: str) -> bool:
        """Try to rename `source`, creating the target's parent. If `target` is a folder, `source` moves inside it."""
        destination = self._path(target)
        self._hadoop.mkdirs(destination.getParent())
        return self._hadoop.rename(self._path(source), destination)

    def move(self, source: str, target: str) -> None:
        """Rename `source` to `target`, which must not already exist."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self.try_move(source, target):
            raise OSError(f"Could not move {source} to {target}")

    @contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        """Yield a unique path for a hidden staging folder under `parent`, and delete the folder on exit."""
        folder = f"{parent}/_staging-{uuid.uuid4().hex}"
        try:
            yield folder
        finally:
            self._hadoop.delete(self._path(folder), True)

    @contextmanager
    def marker(self, folder: str, prefix: str) -> Iterator[str]:
        """Create an empty marker file in `folder`, yield its name, and delete it on exit."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self.write_bytes(f"{folder}/{name}", b"")
        try:
            yield name
        finally:
            self._hadoop.delete(self._path(f"{folder}/{name}"), False)

    @property
    def _streams(self):
        return getattr(self._jvm, "org.apache.commons.io.IOUtils")

    def _matches(self, folder: str, pattern: str):
        return (
            self._hadoop.globStatus(self._path(f"{literal_path(folder)}/{pattern}"))
            or []
        )

    def _open(self, path: str) -> closing:
        hadoop_path = self._path(path)
        return closing(hadoop_path.getFileSystem(self._settings).open(hadoop_path))

    def _create(self, path: str) -> closing:
        return closing(self._hadoop.create(self._path(path), False))
