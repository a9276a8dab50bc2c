"""Reports on pipeline runs in LOGS and their reconciliation with the stored data.

LOGS may contain duplicate rows, so every report operates on distinct rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.times import seconds_between, week_start, to_whole_seconds
from strata.operators.multiset import union_by_name
from strata.operators.skew import broadcast_if_small
from strata.schemas import COPY_TIME, ERROR, KEY, NOT_ARCHIVED, SUCCESS

# Maximum delay between the copy time of a run's rows and its log entry.
MAX_RUN_SECONDS = 3_600
# Runs are scheduled on Mondays at this hour (UTC).
SCHEDULED_HOUR = 5


def with_loading_run(calls: DataFrame, logs: DataFrame) -> DataFrame:
    """Add `loaded_by`, `loaded_file` and `archive_path` from the run that loaded each row into RAW.

    A row matches the first run that appended rows and was logged within an hour of the row's copy time.
    Each run's time range starts after the previous run, so a row matches at most one run. Bucketing
    the ranges by hour turns the range join into an equi-join.
    """
    hour_window = Window.partitionBy("_hour").orderBy("_until", "loaded_by")
    run_ranges = (
        logs.filter("filas_raw > 0")
        .select(
            to_whole_seconds("fecha_proceso").alias("_until"),
            F.col("ingestion_id").alias("loaded_by"),
            F.col("archivo").alias("loaded_file"),
            F.col("ruta_gcs").alias("archive_path"),
        )
        .withColumn(
            "_hour",
            F.expr(
                f"explode(array(_until DIV {MAX_RUN_SECONDS} - 1, _until DIV {MAX_RUN_SECONDS}))"
            ),
        )
        .withColumn(
            "_since",
            F.greatest(
                F.col("_until") - MAX_RUN_SECONDS, F.lag("_until").over(hour_window) + 1
            ),
        )
    )
    join_condition = F.expr(
        f"_second DIV {MAX_RUN_SECONDS} = _hour AND _second BETWEEN _since AND _until"
    )
    return (
        calls.withColumn("_second", to_whole_seconds(COPY_TIME))
        .join(broadcast_if_small(run_ranges, counted_as=logs), join_condition, "left")
        .drop("_second", "_hour", "_since", "_until")
    )


def reconcile_row_counts(raw: DataFrame, logs: DataFrame) -> DataFrame:
    """Compare the logged row count with the count in RAW for each run that appended rows.

    Rows that match no run are counted in an additional `unlogged` row.
    """
    stored_counts = with_loading_run(raw.groupBy(COPY_TIME).count(), logs).selectExpr(
        "loaded_by AS ingestion_id", "count"
    )
    verdict_sql = """CASE WHEN filas_raw IS NULL THEN 'unlogged' WHEN stored_rows = filas_raw THEN 'match'
        WHEN stored_rows < filas_raw THEN 'fewer' ELSE 'more' END"""
    return (
        union_by_name(
            [
                logs.filter("filas_raw > 0").select("ingestion_id", "filas_raw"),
                stored_counts,
            ]
        )
        .groupBy("ingestion_id")
        .agg(
            F.max("filas_raw").alias("filas_raw"),
            F.expr("coalesce(sum(count), 0) AS stored_rows"),
        )
        .withColumn("verdict", F.expr(verdict_sql))
    )


def trace_lineage(final: DataFrame, logs: DataFrame) -> DataFrame:
    """Return the row count, log entry and archive path for each run referenced in FINAL."""
    runs = logs.select(
        "ingestion_id",
        F.lit(True).alias("logged"),
        "fecha_proceso",
        "status",
        "ruta_gcs",
    ).distinct()
    return (
        final.groupBy("ingestion_id")
        .agg(
            F.count("*").alias("final_rows"),
            F.min(COPY_TIME).alias("oldest_copy"),
            F.max(COPY_TIME).alias("newest_copy"),
        )
        .join(runs, "ingestion_id", "left")
        .fillna({"logged": False})
    )


def audit_runs(
    runs: DataFrame, appended: DataFrame, final: DataFrame, logs: DataFrame
) -> DataFrame:
    """Audit `runs` and the rows `appended` to RAW against FINAL and LOGS. Both inputs need an `ingestion_id`.

    Adds each run's `status`, `log_rows`, `logged_rows` and `stored_rows`. Keys that are missing or stale
    in FINAL are counted as `lost_keys` if the run succeeded, and as `unmerged_keys` otherwise.
    """
    current_versions = final.select(*KEY, F.col(COPY_TIME).alias("current"))
    stored_stats = (
        appended.groupBy(*KEY, COPY_TIME, "ingestion_id")
        .count()
        .join(current_versions, list(KEY), "left")
        .groupBy("ingestion_id")
        .agg(
            F.sum("count").alias("stored_rows"),
            F.expr(f"count_if((current >= {COPY_TIME}) IS NOT TRUE) AS behind"),
        )
    )
    log_stats = logs.groupBy("ingestion_id").agg(
        F.min("status").alias("status"),
        F.count("*").alias("log_rows"),
        F.sum("filas_raw").alias("logged_rows"),
    )
    return (
        runs.join(log_stats, "ingestion_id", "left")
        .join(stored_stats, "ingestion_id", "left")
        .withColumn("lost_keys", F.expr(f"if(status = '{SUCCESS}', behind, 0)"))
        .withColumn("unmerged_keys", F.expr("behind - lost_keys"))
        .drop("behind")
        .fillna(0)
    )


def find_outages(logs: DataFrame) -> DataFrame:
    """Return each sequence of consecutive failed runs, with its appended row count and time to recovery.

    Failures are grouped by the next successful run. That run is looked up within the same week first,
    then in a one-row-per-week aggregate of later weeks, so no window partition holds the entire log.
    """
    runs = logs.distinct().select(
        week_start(F.col("fecha_proceso")).alias("week"),
        F.struct("fecha_proceso", "ingestion_id").alias("run"),
        F.expr(
            f"if(status = '{SUCCESS}', struct(fecha_proceso, ingestion_id), NULL) AS success"
        ),
        "error",
        "filas_raw",
    )
    later_weeks_window = Window.orderBy(F.desc("week")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    next_success_by_week = (
        runs.groupBy("week")
        .agg(F.min("success").alias("success"))
        .select(
            "week", F.min("success").over(later_weeks_window).alias("later_success")
        )
    )
    rest_of_week_window = Window.partitionBy("week").orderBy(F.desc("run"))
    return (
        runs.join(next_success_by_week, "week")
        .withColumn(
            "recovery",
            F.coalesce(F.min("success").over(rest_of_week_window), "later_success"),
        )
        .filter("success IS NULL")
        .groupBy("recovery")
        .agg(
            F.expr("min(run).ingestion_id AS first_ingestion_id"),
            F.expr("min(run).fecha_proceso AS started_at"),
            F.min_by("error", "run").alias("first_error"),
            F.count("*").alias("failed_runs"),
            F.sum("filas_raw").alias("appended_rows"),
        )
        .withColumn("recovered_at", F.col("recovery.fecha_proceso"))
        .withColumn("outage_seconds", seconds_between("started_at", "recovered_at"))
        .drop("recovery")
    )


def check_weekly_schedule(logs: DataFrame, due_hour: int = SCHEDULED_HOUR) -> DataFrame:
    """Classify each scheduled week from the first run to the last as `ok`, `failed` or `missed`."""
    offset = F.expr(f"INTERVAL {due_hour} HOURS")
    runs = logs.withColumn(
        "due_at", week_start(F.col("fecha_proceso") - offset) + offset
    )
    mondays_sql = "sequence(date(min(due_at)), date(max(due_at)), INTERVAL 7 DAYS)"
    calendar = runs.selectExpr(f"{mondays_sql} AS mondays").select(
        F.explode("mondays").alias("monday")
    )
    weekly_stats = runs.groupBy("due_at").agg(
        F.expr("count(DISTINCT ingestion_id) AS run_count"),
        F.expr(
            f"count(DISTINCT ingestion_id) FILTER (WHERE status = '{SUCCESS}') AS success_count"
        ),
        F.expr(
            f"min(fecha_proceso) FILTER (WHERE status = '{SUCCESS}') AS succeeded_at"
        ),
    )
    verdict_sql = "CASE WHEN run_count = 0 THEN 'missed' WHEN success_count = 0 THEN 'failed' ELSE 'ok' END"
    return (
        calendar.select(
            (F.col("monday").cast("timestamp_ntz") + offset).alias("due_at")
        )
        .join(weekly_stats, "due_at", "left")
        .fillna(0, ["run_count", "success_count"])
        .withColumn("verdict", F.expr(verdict_sql))
        .withColumn("delay_seconds", seconds_between("due_at", "succeeded_at"))
        .drop("succeeded_at")
    )


def build_failure_alerts(logs: DataFrame) -> DataFrame:
    """Build one alert per failed run from a batch or streaming DataFrame of log rows.

    `stage` indicates where the run failed: `before_archive`, `load`, or `after_load` if RAW was modified.
    """
    stage = (
        F.when(F.col("filas_raw") > 0, "after_load")
        .when(F.col("ruta_gcs").endswith(f"/{NOT_ARCHIVED}"), "before_archive")
        .otherwise("load")
    )
    return (
        logs.filter(F.col("status") == ERROR)
        .select(
            "ingestion_id", "fecha_proceso", "filas_raw", "error", stage.alias("stage")
        )
        .dropDuplicates(["ingestion_id"])
    )
