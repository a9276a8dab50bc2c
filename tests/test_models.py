"""Tests that evaluate the models on held-out data. The anomalous loads are synthetic."""

import math
import random
from datetime import timedelta
from statistics import fmean, median

import pandas as pd
import pytest

from strata import schemas
from strata.models.calls import estimate_quality, predict_pass_probabilities
from strata.models.loads import detect_load_anomalies
from strata.queries import models, sql
from strata.schemas import COPY_TIME
from tests.odd_tables import make_edge_case_tables, run_sql, write_export
from tests.support import (
    as_multiset,
    make_raw_row,
    make_df,
    key_of,
    make_int_row,
    monday,
    records,
    values,
)


@pytest.fixture(scope="module", params=["given", "odd", "empty"])
def case(request, tmp_path_factory, data_root):
    """Return an export path, its FINAL rows, and whether the data has a learnable signal."""
    export = f"{data_root}/sf0.01"
    if request.param != "given":
        export = write_export(
            tmp_path_factory.mktemp("export"),
            make_edge_case_tables() if request.param == "odd" else {},
        )
    return (
        export,
        run_sql(f"FROM {sql.FINAL}", export).to_pylist(),
        request.param == "given",
    )


def is_before_train_cutoff(row):
    return row[COPY_TIME] is not None and row[COPY_TIME] < models.TRAIN_BEFORE


def has_quality(row):
    return row["qual"] is not None and math.isfinite(row["qual"])


def area_under_curve(labels, scores):
    ranks = pd.Series(scores, dtype=float).rank(na_option="top")
    positives = sum(labels)
    return (
        (ranks[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def test_pass_model_outperforms_quality_only_baseline(spark, case):
    export, final_rows, is_learnable = case
    label_by_key = {
        key_of(row): None if row["filter"] in (None, ".") else row["filter"] == "PASS"
        for row in final_rows
    }
    held_out = {
        key_of(row): row
        for row in final_rows
        if label_by_key[key_of(row)] is None or not is_before_train_cutoff(row)
    }
    predictions = records(models.filter_pass_model(spark, export))
    assert as_multiset(
        (key_of(row), row["passed"]) for row in predictions
    ) == as_multiset((k, label_by_key[k]) for k in held_out)
    assert all(0 <= row["pass_probability"] <= 1 for row in predictions)
    if is_learnable:
        labelled = [row for row in predictions if row["passed"] is not None]
        labels = [row["passed"] for row in labelled]
        baseline_auc = area_under_curve(
            labels, [held_out[key_of(row)]["qual"] for row in labelled]
        )
        assert (
            area_under_curve(labels, [row["pass_probability"] for row in labelled])
            >= baseline_auc + 0.05
        )


def test_quality_imputation_outperforms_median_baseline(spark, case):
    export, final_rows, is_learnable = case
    held_out = [
        (key_of(row), row["qual"])
        for row in final_rows
        if not (is_before_train_cutoff(row) and has_quality(row))
    ]
    predictions = records(models.qual_imputation(spark, export))
    assert as_multiset(
        (key_of(row), row["qual"]) for row in predictions
    ) == as_multiset(held_out)
    assert all(math.isfinite(row["predicted_qual"]) for row in predictions)
    if is_learnable:
        train_median = median(
            row["qual"]
            for row in final_rows
            if is_before_train_cutoff(row) and has_quality(row)
        )
        labelled = list(filter(has_quality, predictions))
        mae = fmean(abs(row["qual"] - row["predicted_qual"]) for row in labelled)
        assert mae <= 0.7 * fmean(abs(row["qual"] - train_median) for row in labelled)


@pytest.mark.parametrize("training_rows", [0, 1, 40])
def test_predictions_have_no_target_leakage(spark, training_rows):
    train_set = [
        make_int_row(
            f"t{depth}",
            info=f"DP={depth}",
            qual=10.0 * depth,
            filter="PASS" if depth > 15 else "LowDP",
        )
        for depth in range(training_rows)
    ]
    test_set = [
        make_int_row("a", 2),
        make_int_row("b", 2, filter="LowDP"),
        make_int_row("c", 2, qual=1e308),
    ]
    final_df = make_df(spark, train_set + test_set, schemas.FINAL)
    pass_probability = dict(
        values(
            predict_pass_probabilities(final_df, monday(1)), "id", "pass_probability"
        )
    )
    predicted_quality = dict(
        values(estimate_quality(final_df, monday(1)), "id", "predicted_qual")
    )
    assert 0 <= pass_probability["a"] == pass_probability["b"] <= 1
    assert predicted_quality["a"] == predicted_quality["c"] < math.inf


def test_anomalous_loads_are_flagged_with_top_measure(spark):
    rng = random.Random(1)

    def make_load(
        week, scale=1.0, mean_quality=400, num_variants=10**6, null_key_rate=0.0
    ):
        ids = (
            None if rng.random() < null_key_rate else str(rng.randrange(num_variants))
            for _ in range(int(scale * 300))
        )
        return [
            make_raw_row(variant_id, week, qual=str(rng.gauss(mean_quality, 50)))
            for variant_id in ids
        ]

    loads = [make_load(week, scale=rng.uniform(0.8, 1.2)) for week in range(20)]
    loads += [
        make_load(20, scale=8),
        make_load(21, mean_quality=150),
        make_load(22, num_variants=100),
        make_load(23, null_key_rate=0.02),
    ]
    empty_log_row = dict.fromkeys(schemas.LOGS.names)
    duration = timedelta(minutes=1)
    logs = [
        empty_log_row
        | {
            "fecha_proceso": monday(week) + duration,
            "ingestion_id": str(week),
            "filas_raw": len(rows),
        }
        for week, rows in enumerate(loads)
    ]
    scores_df = detect_load_anomalies(
        make_df(spark, [row for rows in loads for row in rows]),
        make_df(spark, logs, schemas.LOGS),
    )
    assert values(scores_df.where("is_unusual"), "ingestion_id", "top_measure") == [
        ("20", "row_count"),
        ("21", "median_qual"),
        ("22", "duplicate_share"),
        ("23", "keyless_share"),
    ]


def test_every_row_belongs_to_one_scored_load(spark, case):
    export = case[0]
    scores = records(models.load_anomaly_scores(spark, export))
    assert (
        sum(row["row_count"] for row in scores)
        == run_sql("FROM variant_raw", export).num_rows
    )
    assert all(0 <= row["anomaly_score"] < math.inf for row in scores)
