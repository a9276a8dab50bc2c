"""Predictions from models trained on the stored variant calls and loads."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from strata.models.calls import estimate_quality, predict_pass_probabilities
from strata.models.loads import detect_load_anomalies
from strata.queries import inputs

TRAIN_BEFORE = datetime(2025, 9, 1)

_QUALITY_COLUMNS = ("qual", "filter", "info", "format", "valor")


def filter_pass_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that newer and unlabeled calls pass the sites' filters."""
    return predict_pass_probabilities(
        inputs.final(spark, data_dir, keep=_QUALITY_COLUMNS), TRAIN_BEFORE
    )


def qual_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing `qual` values, and predict `qual` for newer calls as a holdout for evaluation."""
    return estimate_quality(
        inputs.final(spark, data_dir, keep=_QUALITY_COLUMNS), TRAIN_BEFORE
    )


def load_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each load for anomalies in size, duplicates, nulls and quality."""
    return detect_load_anomalies(
        inputs.table(spark, data_dir, "variant_raw"),
        inputs.table(spark, data_dir, "run_logs"),
    )
