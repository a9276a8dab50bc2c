"""Tests for physical plan properties and scratch space handling that matter on a cluster."""

import re
from collections import Counter
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from strata import StoreError
from strata.operators.merge import upsert
from strata.operators.skew import HOT_ROWS_SETTING, TASK_ROWS_SETTING
from strata.plans.layers import get_latest_calls, with_lineage
from strata.queries import inputs
from strata.queries.catalog import discover_queries
from strata.reports.controls import repeated_keys, repeated_keys_with_runs
from strata.session import (
    CHECKPOINT_SETTING,
    checkpoint,
    materialize,
    materialize_job,
    new_scratch_path,
)
from tests.support import session_with, values

QUERIES = discover_queries()
REPORT_TOPICS = ("audit", "calls", "controls", "history", "quality", "reconciliation")


@pytest.fixture
def export(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture
def large(spark):
    """Return a session with auto-broadcast joins disabled, to simulate planning for large tables."""
    return session_with(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, query in QUERIES.items()
        if query.__module__.endswith(REPORT_TOPICS)
    ],
)
def test_reports_avoid_cross_joins_and_row_wise_python_udfs(
    large, export, plan_of, name
):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython",
        plan_of(QUERIES[name](large, export)),
    )


def test_merge_shuffles_each_side_once_and_deduplicates_raw_before_shuffle(
    large, export, plan_of
):
    source_df = with_lineage(
        get_latest_calls(inputs.table(large, export, "variant_raw")), inputs.NEXT_RUN
    )
    plan = plan_of(upsert(inputs.table(large, export, "variant_int"), source_df))
    assert plan.count("Exchange") == 2
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize(
    "name",
    [
        "merge_change_feed",
        "key_version_history",
        "tie_conflicts",
        "final_snapshot_diff",
    ],
)
def test_query_shuffles_once_without_hot_keys(large, export, plan_of, name):
    assert plan_of(QUERIES[name](large, export)).count("Exchange") == 1


@pytest.mark.parametrize(
    ("name", "scans"),
    [("key_version_history", 1), ("removed_duplicates", 1), ("tie_conflicts", 3)],
)
def test_hot_keys_bypass_window_and_are_aggregated_once(
    spark, export, plan_of, name, scans
):
    plan = plan_of(QUERIES[name](session_with(spark, {HOT_ROWS_SETTING: 20}), export))
    assert re.search(
        r"Window.*Exchange hashpartitioning.*BroadcastHashJoin [^\n]*LeftAnti",
        plan,
        re.DOTALL,
    )
    assert plan.count("FileScan parquet") == scans


@pytest.mark.parametrize(
    "name", ["control_totals", "duplicate_keys", "run_metrics", "sample_summary"]
)
def test_info_column_is_pruned_when_unused(large, export, plan_of, name):
    assert not re.search(
        "ReadSchema: .*info:", plan_of(QUERIES[name](large, export), "formatted")
    )


@pytest.mark.parametrize("report", [repeated_keys, repeated_keys_with_runs])
@pytest.mark.parametrize("keys", [1_000, 4_000])
def test_partition_size_stays_bounded_as_key_count_grows(spark, report, keys):
    range_df = session_with(
        spark, {TASK_ROWS_SETTING: 200, HOT_ROWS_SETTING: 100}
    ).range(2 * keys + 500)
    calls_df = range_df.selectExpr(
        f"if(id < {2 * keys}, string(id % {keys}), 'hot') AS id",
        "'s1' AS muestra",
        "string(NULL) AS resultado",
        "'run' AS ingestion_id",
        "TIMESTAMP_NTZ '2026-01-05' AS fecha_copia",
    )
    actual = values(
        report(checkpoint(calls_df)).withColumn("task", F.spark_partition_id()),
        "cant",
        "task",
    )
    assert Counter(count for count, _ in actual) == {2: keys, 500: 1}
    assert max(Counter(partition_id for _, partition_id in actual).values()) <= 200


def test_timestamp_filter_is_pushed_down(large, export, plan_of):
    plan = plan_of(QUERIES["final_as_of"](large, export), "formatted")
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(fecha_copia", plan)


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert Path(new_scratch_path(spark, "x")).parent == Path(
        spark.conf.get(CHECKPOINT_SETTING)
    )


def test_materialize_job_keeps_result_and_cleans_up_only_its_own_intermediates(spark):
    def job():
        step_df = materialize(existing_df.filter("id > 0"), "step")
        intermediate_files.extend(step_df.inputFiles())
        return step_df

    def failing_job():
        job()
        raise StoreError("stopped")

    existing_df = materialize(spark.range(3), "earlier")
    intermediate_files = []
    result_df = materialize_job(spark, job, "result")
    with pytest.raises(StoreError, match="stopped"):
        materialize_job(spark, failing_job, "result")
    assert (existing_df.count(), result_df.count()) == (3, 2)
    assert intermediate_files and not any(
        Path(file.removeprefix("file:")).exists() for file in intermediate_files
    )
    assert Path(new_scratch_path(spark, "x")).parent == Path(
        spark.conf.get(CHECKPOINT_SETTING)
    )


def test_only_local_session_falls_back_to_local_checkpoint_dir():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "local[8]"
    checkpoint_dir = str(Path(new_scratch_path(mock_spark, "x")).parent)
    mock_spark.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)

    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(StoreError, match=CHECKPOINT_SETTING):
        new_scratch_path(mock_spark, "x")
