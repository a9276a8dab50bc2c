"""A data store that groups related tables with their file archive."""

from contextlib import AbstractContextManager
from datetime import UTC, datetime, timedelta

from pyspark.sql import SparkSession

from strata import schemas
from strata.errors import StoreError
from strata.sources.files import FileSystem
from strata.sources.table import Table, write_of
from strata.sources.turns import turn

# Error message reported by a run whose store has not been created.
MISSING_STORE_MESSAGE = "El Dataset no existe."


class Store:
    """The tables under `root`. Delivered files are archived under `archive` (default: `root/archive`).

    The four layers are `raw`, `intermediate`, `final` and `logs`. The auxiliary tables are created
    on first write.
    """

    def __init__(self, spark: SparkSession, root: str, archive: str | None = None):
        self.spark = spark
        self.root = root = root.rstrip("/")
        self.archive = (archive or f"{root}/archive").rstrip("/")

        self.raw = Table(spark, root, "raw", schemas.RAW)
        self.intermediate = Table(spark, root, "int", schemas.INT)
        self.final = Table(spark, root, "final", schemas.FINAL)
        self.logs = Table(spark, root, "logs", schemas.LOGS, time="fecha_proceso")

        self.cold = Table(spark, root, "cold", schemas.RAW)
        self.compacted = Table(spark, root, "compacted", schemas.COMPACTED, time=None)
        self.bad_rows = Table(spark, root, "bad_rows", schemas.BAD_ROWS)
        self.rejected_records = Table(
            spark, root, "rejected_records", schemas.REJECTED_RECORDS, time="fetched_at"
        )
        self.unmatched_rows = Table(
            spark, root, "unmatched_rows", schemas.UNMATCHED_ROWS, time=None
        )

    @property
    def layers(self) -> dict[str, Table]:
        return {
            table.name: table
            for table in (self.raw, self.intermediate, self.final, self.logs)
        }

    @property
    def tables(self) -> dict[str, Table]:
        auxiliary_tables = (
            self.cold,
            self.compacted,
            self.bad_rows,
            self.rejected_records,
            self.unmatched_rows,
        )
        return self.layers | {table.name: table for table in auxiliary_tables}

    def create(self) -> "Store":
        """Create any missing layers. This operation is idempotent."""
        for table in self.layers.values():
            table.create()
        return self

    def require(self) -> None:
        """Raise `StoreError` if the store does not exist, so a mistyped path does not create a new one."""
        if self.raw.snapshot().version < 0:
            raise StoreError(MISSING_STORE_MESSAGE)

    def turn_to_merge(self) -> AbstractContextManager[None]:
        """Return the advisory merge lock. Without it, concurrent merges would conflict and need a retry."""
        return turn(self.spark, f"{self.root}/{self.intermediate.name}/turns")

    def unused_folders(
        self, keep_versions: int = 4, min_age: timedelta = timedelta(days=7)
    ) -> list[str]:
        """List data directories not referenced by the latest `keep_versions` snapshots of any table.

        The store never deletes data; this list is for external cleanup. Directories newer than
        `min_age` are excluded because a running job may be about to commit them.
        """
        referenced_writes = set()
        for table in self.tables.values():
            latest_version = table.snapshot().version
            for version in range(
                latest_version - max(keep_versions, 1), latest_version
            ):
                referenced_writes.update(
                    map(write_of, table.snapshot(version + 1).folders)
                )
        fs = FileSystem(self.spark, self.root)
        data_dir = f"{self.root}/data"
        unreferenced_dirs = (
            f"{data_dir}/{name}"
            for name in fs.names(data_dir, "*")
            if name not in referenced_writes
        )
        return [
            folder
            for folder in unreferenced_dirs
            if datetime.now(UTC) - fs.modified_at(folder) >= min_age
        ]
