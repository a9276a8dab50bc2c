"""Streaming sinks that incrementally maintain tables from RAW rows or log rows.

No watermarks are used, because backfills deliver rows that are years old and clock skew produces
future timestamps. Results are independent of row order and micro-batch boundaries.

Without a watermark, state is never evicted. Spark's state store therefore holds only small state:
the weekly counts and the failed runs. Where state would grow with the number of calls, the output
table serves as the state, and each batch reads at most the relevant date partitions.

Each job stores its tables and checkpoint under a single `folder`. Restarting it with the same
folder resumes from that checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.calls import passes_filter
from strata.functions.keys import has_missing_key
from strata.functions.numbers import bad_columns, cast_numbers, typed
from strata.functions.times import week_start
from strata.operators.dedup import to_rank_struct, unpack_rank_struct
from strata.operators.multiset import union_by_name, subtract_distinct
from strata.reports.runs import build_failure_alerts
from strata.schemas import (
    BAD_ROWS,
    CALL,
    COPY_TIME,
    KEY,
    LONG,
    TEXT,
    TIME,
    TYPED,
    extend_schema,
    build_schema,
)
from strata.session import checkpoint, run_in_parallel
from strata.sources.table import Days, IdempotencyKey, Table
from strata.streaming import runner


class LatestCallsSink:
    """Maintains the latest typed row and the total row count for each key.

    Each batch appends its own latest rows and counts, which are merged on read. The table is compacted only
    once it has doubled in size, so the amortized cost of a batch is proportional to the batch size.
    """

    # Read overhead of the directory added by each append, expressed as an equivalent row count.
    ROWS_PER_FOLDER = 10_000

    def __init__(self, spark: SparkSession, folder: str):
        self.table = Table(
            spark, folder, "calls", extend_schema(TYPED, rows_seen=LONG), time=None
        )
        self.checkpoint = f"{folder}/checkpoint"

    def start(
        self, raw_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return runner.start(
            typed(raw_df).withColumn("rows_seen", F.lit(1)),
            self._write,
            self.checkpoint,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        snapshot = self.table.snapshot()
        return (
            self._folded(self.table.read(snapshot))
            if len(snapshot.folders) > 1
            else self.table.read(snapshot)
        )

    @staticmethod
    def _folded(df: DataFrame) -> DataFrame:
        latest_df = df.groupBy(*KEY).agg(
            F.min(to_rank_struct()).alias("newest"),
            F.sum("rows_seen").alias("rows_seen"),
        )
        return latest_df.select(*unpack_rank_struct("newest", CALL), "rows_seen")

    def _write(self, batch_df: DataFrame, batch_key: IdempotencyKey) -> None:
        if (base := self.table.snapshot()).contains(batch_key):
            return
        batch_draft = self.table.write(self._folded(batch_df))
        if (
            rows_until_compaction := base.notes.get("room", 0)
            - batch_draft.row_count
            - self.ROWS_PER_FOLDER
        ) > 0:
            self.table.append(
                batch_draft, [batch_key], base, notes={"room": rows_until_compaction}
            )
        else:
            combined_df = self.table.read(base).union(batch_draft.read())
            compacted_draft = (
                self.table.write(self._folded(combined_df))
                if base.has_data
                else batch_draft
            )
            self.table.replace(
                compacted_draft,
                base,
                steps=[batch_key],
                notes={"room": compacted_draft.row_count},
            )


class CastRoutingSink:
    """Deduplicates rows and routes them to `typed` if their numeric values are valid, or unchanged to `quarantine`.

    `typed` also stores the original numeric strings, since rows that differ only in formatting are distinct.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.typed = Table(
            spark, folder, "typed", extend_schema(TYPED, pos_text=TEXT, qual_text=TEXT)
        )
        self.quarantine = Table(spark, folder, "quarantine", BAD_ROWS)
        self.checkpoint = f"{folder}/checkpoint"

    def start(
        self, raw_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return runner.start(raw_df, self._write, self.checkpoint, trigger_interval)

    def routed_rows(self, days: Days | None = None) -> DataFrame:
        """Return rows from both tables with their original values, plus `route` and `bad_columns`."""
        valid_df = self.typed.read(days=days).withColumns(
            {"pos": F.col("pos_text"), "qual": F.col("qual_text")}
        )
        routes = {"typed": valid_df, "quarantine": self.quarantine.read(days=days)}
        return union_by_name(
            df.withColumn("route", F.lit(route)) for route, df in routes.items()
        ).select(*CALL, "route", "bad_columns")

    def _write(self, batch_df: DataFrame, _: IdempotencyKey) -> None:
        # Duplicates share a copy time, so only this batch's date partitions need to be checked.
        # A batch replayed after a restart contains only duplicates, which makes the write idempotent.
        existing_df = self.routed_rows(self.typed.days_of(batch_df)).select(*CALL)
        new_df = checkpoint(
            subtract_distinct(batch_df, existing_df).withColumn(
                "bad_columns", bad_columns()
            )
        )
        valid_df = new_df.filter("bad_columns IS NULL").selectExpr(
            "*", "pos AS pos_text", "qual AS qual_text"
        )
        run_in_parallel(
            batch_df.sparkSession,
            lambda: self.typed.append(cast_numbers(valid_df)),
            lambda: self.quarantine.append(new_df.filter("bad_columns IS NOT NULL")),
        )


class WeeklyQualitySink:
    """Maintains volume and completeness metrics by week and source site, excluding rows with no copy time."""

    GROUP = ("week_start", "origen")
    COUNTS = ("row_count", "keyless_rows", "null_qual_rows", "pass_rows")

    def __init__(self, spark: SparkSession, folder: str):
        schema = build_schema(
            week_start=TIME, origen=TEXT, **dict.fromkeys(self.COUNTS, LONG)
        )
        self.table = Table(spark, folder, "counts", schema, time=None)
        self.checkpoint = f"{folder}/checkpoint"

    def start(
        self, raw_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        counts_df = (
            raw_df.filter(F.isnotnull(COPY_TIME))
            .withColumn("week_start", week_start(F.col(COPY_TIME)))
            .groupBy(*self.GROUP)
            .agg(
                F.count("*").alias("row_count"),
                F.count_if(has_missing_key()).alias("keyless_rows"),
                F.count_if(F.isnull("qual")).alias("null_qual_rows"),
                F.count_if(passes_filter()).alias("pass_rows"),
            )
        )
        return runner.start(counts_df, self._write, self.checkpoint, trigger_interval)

    def _write(self, updates_df: DataFrame, _: IdempotencyKey) -> None:
        # Batches carry running totals that never decrease, so the maximum is the latest value.
        totals = (F.max(name).alias(name) for name in self.COUNTS)
        self.table.replace(
            self.table.read().unionByName(updates_df).groupBy(*self.GROUP).agg(*totals)
        )


class ErrorAlerts:
    """Writes one alert per failed run, ignoring duplicate log rows."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = build_schema(
            ingestion_id=TEXT,
            fecha_proceso=TIME,
            filas_raw=LONG,
            error=TEXT,
            stage=TEXT,
        )
        self.table = Table(spark, folder, "alerts", schema, time=None)
        self.checkpoint = f"{folder}/checkpoint"

    def start(
        self, logs_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return runner.start(
            build_failure_alerts(logs_df),
            self._write,
            self.checkpoint,
            trigger_interval,
        )

    def _write(self, alerts_df: DataFrame, batch_key: IdempotencyKey) -> None:
        # Evaluate the batch even if it is already committed; otherwise Spark would not persist its state.
        draft = self.table.write(alerts_df)
        if draft.row_count and not self.table.snapshot().contains(batch_key):
            self.table.append(draft, [batch_key])
