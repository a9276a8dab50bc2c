"""Helpers for building small test inputs and comparing results. All variant calls are synthetic."""

import csv
import math
import random
import uuid
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from pathlib import Path

from strata import schemas
from strata.schemas import COPY_TIME, DELIVERED, KEY
from strata.session import create_local_dataframe

LONG_INFO_BYTES = 8_000
DEFAULT_VARIANT_CALL = {
    "chrom": "chr1",
    "pos": "100",
    "ref": "A",
    "alt": "G",
    "qual": "30",
    "filter": "PASS",
    "info": "DP=20;MQ=60",
    "format": "GT",
    "muestra": "s1",
    "valor": "0/1",
    "origen": "north",
    "resultado": "benign",
}


def monday(week):
    """Return the scheduled run time for the given zero-based week of 2026."""
    return datetime(2026, 1, 5, 5) + timedelta(weeks=week)


def make_raw_row(variant, week=0, **overrides):
    """Build a RAW row. Pass `week=None` for a null copy time."""
    return (
        DEFAULT_VARIANT_CALL
        | {"id": variant, COPY_TIME: None if week is None else monday(week)}
        | overrides
    )


def make_int_row(variant, week=0, **overrides):
    """Build an INT row."""
    return (
        make_raw_row(
            variant, week, pos=100, qual=30.0, ingestion_id="old", source_file="old.csv"
        )
        | overrides
    )


def make_long_info(seed):
    """Return `LONG_INFO_BYTES` of random text that resists shuffle compression."""
    return random.Random(seed).randbytes(LONG_INFO_BYTES // 2).hex()


def make_df(spark, rows, schema=schemas.RAW):
    return create_local_dataframe(
        spark, [[row[name] for name in schema.names] for row in rows], schema
    )


def write_csv(path: Path, rows, columns=DELIVERED) -> str:
    """Write `rows` to a CSV file and return its path. `columns` forms the header and may use any letter case."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows(
            [columns, *([row[c.lower()] for c in columns] for row in rows)]
        )
    return str(path)


def read_file_bytes(path) -> bytes:
    """Read the bytes of a single file or a directory of part files."""
    path = Path(path)
    return b"".join(
        part.read_bytes()
        for part in (sorted(path.glob("*.part")) if path.is_dir() else [path])
    )


def session_with(spark, settings):
    """Create a session on the same SparkContext with the given config overrides."""
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def measure_shuffle_bytes(spark, job):
    """Run a job and return the total shuffle write bytes across its stages."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty(60_000)
    stages = {
        stage
        for job_id in tracker.getJobIdsForGroup(group_id)
        for stage in tracker.getJobInfo(job_id).stageIds
    }
    attempts = (
        jvm_sc.statusStore().lastStageAttempt(stage)
        for stage in stages
        if tracker.getStageInfo(stage)
    )
    return sum(attempt.shuffleWriteBytes() for attempt in attempts)


def records(df_or_table):
    """Collect the rows of a DataFrame or table as dicts."""
    return (
        (df_or_table.read() if hasattr(type(df_or_table), "read") else df_or_table)
        .toArrow()
        .to_pylist()
    )


def values(df_or_table, *columns):
    """Collect the given columns of a DataFrame or table as a list of tuples, sorted with nulls last."""
    rows = [tuple(row[name] for name in columns) for row in records(df_or_table)]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def as_multiset(rows):
    """Convert rows or dicts to a multiset, treating NaNs as equal and rounding floats to 9 significant digits."""

    def normalize_value(value):
        return ("double", f"{value + 0.0:.9g}") if isinstance(value, float) else value

    def get_values(row):
        return [row[name] for name in sorted(row)] if isinstance(row, dict) else row

    return Counter(tuple(map(normalize_value, get_values(row))) for row in rows)


def key_of(row):
    return tuple(row[name] for name in KEY)


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def get_latest_records_brute_force(rows, schema=schemas.INT):
    def sort_key(row):
        age = row[COPY_TIME] and datetime.max - row[COPY_TIME]
        sort_values = [age, *(row[name] for name in schema.names if name != COPY_TIME)]
        return [
            (
                (2,)
                if v is None
                else (1,) if isinstance(v, float) and math.isnan(v) else (0, v)
            )
            for v in sort_values
        ]

    return [min(group, key=sort_key) for group in group_rows(rows, key_of).values()]
