"""Date-partitioned Parquet tables with atomic commits.

Plain Parquet has no transactions, and Spark cannot overwrite a directory it is reading. Each write
therefore goes to a new directory and becomes visible once a snapshot referencing it is committed:

    <root>/data/<write>/day=2025-07-14/*.parquet
    <root>/<table>/versions/0000000007/snapshot.json

A commit is a single directory rename, which is atomic on HDFS, POSIX and hierarchical object stores.
A failed job leaves only unreferenced files. Files are never modified or deleted, so concurrent
readers are safe, old versions stay readable and tables under the same root can share files.
"""

import json
import logging
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date, datetime, timedelta
from typing import NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.errors import ConcurrentWriteError, StoreError
from strata.functions.times import to_naive_utc, date_of, timestamp_literal
from strata.operators.multiset import union_by_name
from strata.operators.skew import get_rows_per_task, estimate_num_tasks
from strata.schemas import COPY_TIME
from strata.session import create_local_dataframe, configure_file_splits
from strata.sources.files import FileSystem, literal_path

log = logging.getLogger(__name__)

T = TypeVar("T")
# None represents the partition of rows with a null timestamp.
Days = Collection[date | None]

MAX_ATTEMPTS = 20
# High enough that dates rarely hash to the same bucket. AQE then coalesces or splits buckets by size.
REBALANCE_BUCKETS = 512
# A date partition is large if, spread over all tasks, it fills at least this fraction of each.
LARGE_DAY_SHARE = 0.002
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def retry_on_conflict(operation: Callable[[], T]) -> T:
    """Run a read-modify-write operation, retrying on write conflicts for up to `MAX_ATTEMPTS` attempts."""
    for _ in range(MAX_ATTEMPTS - 1):
        try:
            return operation()
        except ConcurrentWriteError as conflict:
            log.info("Trying again: %s", conflict)
    return operation()


def _parse_partition_date(folder: str) -> date | None:
    partition_value = folder.rpartition("day=")[2]
    return (
        None
        if partition_value == _NULL_PARTITION
        else date.fromisoformat(partition_value)
    )


def write_of(folder: str) -> str:
    """Return the ID of the write that created `folder`."""
    return folder.split("/")[1]


class IdempotencyKey(NamedTuple):
    """Identifies a unit of work that must be committed to a table only once, such as a micro-batch."""

    job: str
    number: int = 0


@dataclass(frozen=True)
class Snapshot:
    """Metadata for one table version. Version -1 means the table does not exist yet.

    `folders` lists the partition directories, `linked` lists external Parquet paths that are read in
    place, and `progress` maps each job to its last committed step. `notes` holds writer metadata
    for this version only; the next version does not inherit it.
    """

    version: int = -1
    folders: list[str] = field(default_factory=list)
    linked: list[str] = field(default_factory=list)
    progress: dict[str, int] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    @property
    def has_data(self) -> bool:
        return bool(self.folders or self.linked)

    def contains(self, key: IdempotencyKey) -> bool:
        return self.progress.get(key.job, -1) >= key.number


@dataclass(frozen=True)
class Draft:
    """A staged write that can be validated before it is committed to a table.

    `measured` holds `row_count` and any other metrics observed over the entire write.
    It is empty for a subset of a draft or a combination of drafts.
    """

    table: "Table"
    name: str
    schema: StructType
    folders: list[str]
    measured: dict

    @property
    def row_count(self) -> int:
        return self.measured["row_count"]

    def read(self) -> DataFrame:
        return self.table.scan(self.folders, schema=self.schema)

    def only(self, *parts: int) -> "Draft":
        """Return a draft restricted to the given `part` partition values."""
        partition_names = {f"part={int(part)}" for part in parts}
        return replace(
            self,
            folders=[
                path for path in self.folders if partition_names & set(path.split("/"))
            ],
            measured={},
        )

    def __add__(self, other: "Draft") -> "Draft":
        return replace(self, folders=self.folders + other.folders, measured={})


class Table:
    """A table with a declared schema, partitioned by the date of its `time` column if one is set."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        schema: StructType,
        time: str | None = COPY_TIME,
    ):
        self.spark = spark
        self.root = root
        self.name = name
        self.schema = schema
        self.time = time
        self._files = FileSystem(spark, root)
        self._versions = f"{root}/{name}/versions"

    @property
    def every_write(self) -> str:
        """A glob pattern matching every data directory written for this table, committed or not."""
        return f"{literal_path(self.root)}/data/{self.name}-*"

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Load the snapshot for `version`, defaulting to the latest."""
        if version is None:
            version = int(self._files.last_name(self._versions, "[0-9]*") or -1)
        if version < 0:
            return Snapshot()
        metadata = json.loads(
            self._files.read_text(f"{self._versions}/{version:010d}/snapshot.json")
        )
        if metadata["schema"] != self.schema.simpleString():
            raise StoreError(
                f"Table {self.name} holds {metadata['schema']}, not {self.schema.simpleString()}"
            )
        return Snapshot(**metadata["snapshot"])

    def read(
        self, snapshot: Snapshot | None = None, days: Days | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered to `days`. A nonexistent table reads as empty."""
        snapshot = snapshot or self.snapshot()
        if days is None:
            return self.scan(snapshot.folders, snapshot.linked)
        folders = [
            folder
            for folder in snapshot.folders
            if _parse_partition_date(folder) in days
        ]
        return self.scan(folders, snapshot.linked).filter(self._falls_on(days))

    def read_between(self, start: datetime, end: datetime) -> DataFrame:
        """Read rows in the range [`start`, `end`). Other partitions are pruned before file listing."""
        snapshot = self.snapshot()
        first_day = to_naive_utc(start).date()
        last_day = (to_naive_utc(end) - timedelta.resolution).date()
        folders = [
            folder
            for folder in snapshot.folders
            if (day := _parse_partition_date(folder)) and first_day <= day <= last_day
        ]
        time_col = F.col(self.time)
        return self.scan(folders, snapshot.linked).filter(
            (time_col >= timestamp_literal(start)) & (time_col < timestamp_literal(end))
        )

    def read_added(
        self, since: Snapshot, schema: StructType | None = None
    ) -> DataFrame:
        """Read the current rows that were written after the `since` snapshot."""
        return self.scan(
            sorted(set(self.snapshot().folders).difference(since.folders)),
            schema=schema,
        )

    def scan(
        self,
        folders: Iterable[str],
        linked_paths: Iterable[str] = (),
        schema: StructType | None = None,
    ) -> DataFrame:
        """Read the given directories and linked paths using `schema`, defaulting to the table schema."""
        paths = [*(f"{self.root}/{folder}" for folder in folders), *linked_paths]
        schema = schema or self.schema
        if not paths:
            return create_local_dataframe(self.spark, [], schema)
        configure_file_splits(self.spark)
        return self.spark.read.schema(schema).parquet(*map(literal_path, paths))

    def count(self) -> int:
        return self.read().count()

    def days_of(self, rows: DataFrame) -> set[date | None]:
        """Return the distinct partition dates in `rows`."""
        return {day for (day,) in rows.select(date_of(self.time)).distinct().collect()}

    def cluster(self, scanned_df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
        """Union the inputs and prepare them for a `clustered` write. `scanned_df` must be cheap to re-read.

        `scanned_df` is not shuffled unless most of its date partitions are small. In that case, the small
        partitions are rebalanced together with `other_dfs` to avoid writing many small files.
        """
        if not self.time:
            return union_by_name([scanned_df, *other_dfs])
        day_hash = F.hash(date_of(self.time))
        row_counts = dict(scanned_df.groupBy(day_hash).count().collect())
        min_rows = (
            LARGE_DAY_SHARE
            * get_rows_per_task(self.spark)
            * estimate_num_tasks(self.spark, sum(row_counts.values()))
        )
        large_day_hashes = [
            hash_value for hash_value, count in row_counts.items() if count >= min_rows
        ]
        skip_shuffle = (
            day_hash.isin(large_day_hashes)
            if 0 < len(large_day_hashes) < len(row_counts) / 2
            else F.lit(bool(large_day_hashes))
        )
        shuffle_df = union_by_name(
            [scanned_df.filter(~skip_shuffle), *other_dfs]
        ).withColumn("day", day_hash)
        return scanned_df.filter(skip_shuffle).unionByName(
            shuffle_df.hint("rebalance", REBALANCE_BUCKETS, "day").drop("day")
        )

    def write(
        self,
        rows: DataFrame,
        part: Column | None = None,
        extra: Sequence[str] = (),
        clustered: bool = False,
        **metrics: Column,
    ) -> Draft:
        """Stage the declared columns of `rows`, plus any `extra` columns, without committing.

        `part` is a boolean or small integer expression that partitions the output so subsets can be committed
        separately. `metrics` are aggregates computed in the same pass. Rebalancing coalesces small date
        partitions and splits large ones; set `clustered` to skip it for rows already clustered by date.
        """
        schema = StructType(
            [*self.schema.fields, *(rows.schema[name] for name in extra)]
        )
        partition_cols = {} if part is None else {"part": part.cast("int")}
        if self.time:
            partition_cols["day"] = date_of(self.time)
        rows = rows.withColumns(partition_cols)
        if partition_cols and not clustered:
            rows = rows.hint("rebalance", REBALANCE_BUCKETS, *partition_cols)

        # Observe metrics in the write stage, where retried tasks are not double-counted.
        write_id = f"{self.name}-{uuid.uuid4().hex}"
        observation = Observation()
        aggregates = (
            metric.alias(name)
            for name, metric in {"row_count": F.count("*"), **metrics}.items()
        )
        cast_exprs = (
            f"cast(`{column.name}` AS {column.dataType.simpleString()})"
            for column in schema
        )
        writer = (
            rows.observe(observation, *aggregates)
            .selectExpr(*cast_exprs, *partition_cols)
            .write
        )
        writer.partitionBy(*partition_cols).parquet(f"{self.root}/data/{write_id}")

        pattern = "/".join(
            ["data", write_id, *(f"{name}=*" for name in partition_cols)]
        )
        return Draft(
            self,
            write_id,
            schema,
            self._files.names(self.root, pattern),
            observation.get,
        )

    def create(self) -> None:
        """Create an empty table if it does not exist."""

        def try_commit() -> None:
            if (base := self.snapshot()).version < 0:
                self._publish(base)

        retry_on_conflict(try_commit)

    def link(self, path: str) -> None:
        """Register existing Parquet data without copying it. The data must not be modified afterwards."""

        def try_commit() -> None:
            base = self.snapshot()
            self._publish(replace(base, linked=[*base.linked, path]))

        retry_on_conflict(try_commit)

    def append(
        self,
        rows: DataFrame | Draft,
        steps: Collection[IdempotencyKey] = (),
        base: Snapshot | None = None,
        notes: dict | None = None,
    ) -> Draft:
        """Append rows. Write conflicts are retried unless the rows were derived from a given `base` snapshot."""
        draft = rows if isinstance(rows, Draft) else self.write(rows)
        if base is None:
            retry_on_conflict(
                lambda: self._publish(self.snapshot(), draft.folders, steps, notes)
            )
        else:
            self._publish(base, draft.folders, steps, notes)
        return draft

    def replace(
        self,
        rows: DataFrame | Draft,
        base: Snapshot | None = None,
        days: Days | None = None,
        steps: Collection[IdempotencyKey] = (),
        notes: dict | None = None,
    ) -> Draft:
        """Overwrite the entire table, or only the partitions in `days`, with `rows`.

        Raises `ConcurrentWriteError` and leaves the table unchanged if `base` is no longer the latest snapshot.
        Linked data is not partitioned by date, so its retained rows are copied into the table.
        """
        base = base or self.snapshot()
        draft = rows if isinstance(rows, Draft) else self.write(rows)
        retained_folders = (
            []
            if days is None
            else [
                folder
                for folder in base.folders
                if _parse_partition_date(folder) not in days
            ]
        )
        if days is not None and base.linked:
            retained_folders += self.write(
                self.scan([], base.linked).filter(~self._falls_on(days))
            ).folders
        self._publish(
            replace(base, folders=retained_folders, linked=[]),
            draft.folders,
            steps,
            notes,
        )
        return draft

    def drop_days(self, days: Days, base: Snapshot | None = None) -> None:
        """Drop the given date partitions without rewriting the others."""
        self.replace(Draft(self, "nothing", self.schema, [], {}), base, days)

    def retract(self, write_ids: Collection[str]) -> None:
        """Remove all data from the given writes from the table."""

        def try_commit() -> None:
            base = self.snapshot()
            if (
                retained_folders := [
                    folder
                    for folder in base.folders
                    if write_of(folder) not in write_ids
                ]
            ) != base.folders:
                self._publish(replace(base, folders=retained_folders))

        retry_on_conflict(try_commit)

    def restore(self, version: int) -> None:
        """Restore the table's rows to an earlier version. This is a metadata-only operation."""
        target_snapshot = self.snapshot(version)
        self._publish(
            replace(
                self.snapshot(),
                folders=target_snapshot.folders,
                linked=target_snapshot.linked,
            )
        )

    def _falls_on(self, days: Days) -> Column:
        date_literals = ", ".join(f"DATE '{day}'" for day in days if day) or "NULL"
        return F.expr(
            f"if({self.time} IS NULL, {None in days}, (date({self.time}) IN ({date_literals})) IS TRUE)"
        )

    def _publish(
        self,
        base: Snapshot,
        folders: Iterable[str] = (),
        steps: Collection[IdempotencyKey] = (),
        notes: dict | None = None,
    ) -> None:
        """Commit `base` plus the additions as the next version. Only one concurrent writer can succeed."""
        if duplicate_keys := [key for key in steps if base.contains(key)]:
            raise StoreError(f"Table {self.name} already contains {duplicate_keys}")
        progress = base.progress | dict(steps)
        snapshot = Snapshot(
            base.version + 1,
            [*base.folders, *folders],
            base.linked,
            progress,
            notes or {},
        )
        writer_id = uuid.uuid4().hex
        metadata_json = json.dumps(
            {
                "writer": writer_id,
                "schema": self.schema.simpleString(),
                "snapshot": asdict(snapshot),
            }
        )
        staging_dir = f"{self._versions}/_{writer_id}"
        version_dir = f"{self._versions}/{snapshot.version:010d}"
        self._files.write_text(f"{staging_dir}/snapshot.json", metadata_json)
        self._files.try_move(staging_dir, version_dir)
        if self._files.read_text(f"{version_dir}/snapshot.json") != metadata_json:
            raise ConcurrentWriteError(
                f"Another writer made version {snapshot.version} of table {self.name}"
            )
