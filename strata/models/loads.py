"""Compute baseline metrics for weekly loads and flag anomalous loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.calls import passes_filter
from strata.functions.keys import has_missing_key, key_hash
from strata.functions.numbers import parse_number, has_bad_number, is_finite
from strata.functions.times import date_of
from strata.reports.runs import with_loading_run
from strata.schemas import PAYLOAD
from strata.session import checkpoint

# Lower bound on the spread of each load metric, so that a metric with zero variance does not
# alert on a negligible change. Row count and quality are compared on a log scale.
MIN_SPREAD = {
    "row_count": 0.1,
    "duplicate_share": 0.01,
    "null_share": 0.002,
    "keyless_share": 0.002,
    "bad_number_share": 0.002,
    "pass_share": 0.01,
    "median_qual": 0.05,
}
# Standard outlier threshold for robust z-scores (Iglewicz and Hoaglin, 1993).
ALERT_THRESHOLD = 3.5

_LOAD_KEY = ("copy_date", "ingestion_id")
_MAD_TO_SIGMA = 1.4826


def compute_load_metrics(raw: DataFrame, logs: DataFrame) -> DataFrame:
    """Compute metrics per load. A load is the rows of a logged run, or a date's rows that match no run."""
    null_count = " + ".join(f"int(`{name}` IS NULL)" for name in PAYLOAD)
    qual = F.col("number")
    df = with_loading_run(raw, logs).withColumns(
        {
            "copy_date": date_of(),
            "ingestion_id": F.col("loaded_by"),
            "number": parse_number("qual"),
        }
    )
    distinct_keys = F.hll_sketch_estimate(F.hll_sketch_agg(key_hash(), 14))
    return df.groupBy(*_LOAD_KEY).agg(
        F.count("*").alias("row_count"),
        F.greatest(1 - distinct_keys / F.count("*"), F.lit(0.0)).alias(
            "duplicate_share"
        ),
        F.expr(f"avg({null_count}) / {len(PAYLOAD)}").alias("null_share"),
        (F.count_if(has_missing_key()) / F.count("*")).alias("keyless_share"),
        (F.count_if(has_bad_number()) / F.count("*")).alias("bad_number_share"),
        (F.count_if(passes_filter()) / F.count("*")).alias("pass_share"),
        F.percentile_approx(F.when(is_finite(qual), qual), 0.5, 1_000).alias(
            "median_qual"
        ),
    )


def detect_load_anomalies(
    raw: DataFrame, logs: DataFrame, alert_threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return each load with its metrics, `anomaly_score`, highest-scoring metric and `is_unusual` flag.

    The baseline is the median and median absolute deviation (MAD) of the logged loads, or of all loads
    if none is logged, so it is robust to outliers. The score is the largest robust z-score. The spread
    accounts for sampling noise at the load's size, which avoids false positives on small loads.
    """
    loads = checkpoint(compute_load_metrics(raw, logs))
    metric_structs = ", ".join(
        f"struct('{name}' AS measure, {min_spread}D AS min_spread, "
        f"{name if name.endswith('_share') else f'log1p({name})'} AS value)"
        for name, min_spread in MIN_SPREAD.items()
    )
    metrics = loads.selectExpr("*", f"inline(array({metric_structs}))")
    logged_metrics = metrics.filter("ingestion_id IS NOT NULL")
    baseline = metrics if logged_metrics.isEmpty() else logged_metrics
    # Both lookups have one row per metric, so they are safe to broadcast.
    medians = F.broadcast(
        baseline.groupBy("measure").agg(
            F.percentile_approx("value", 0.5).alias("centre")
        )
    )
    baseline_stats = F.broadcast(
        baseline.join(medians, "measure")
        .groupBy("measure", "centre")
        .agg(
            F.expr(
                f"{_MAD_TO_SIGMA}D * percentile_approx(abs(value - centre), 0.5) AS spread"
            )
        )
    )
    standard_error = """sqrt(CASE measure WHEN 'row_count' THEN 0 WHEN 'median_qual' THEN 1
        ELSE centre * (1 - centre) END / row_count)"""
    return (
        metrics.join(baseline_stats, "measure")
        .withColumn(
            "score",
            F.expr(
                f"abs(value - centre) / greatest(spread, min_spread, {standard_error})"
            ),
        )
        .groupBy(*loads.columns)
        .agg(F.max(F.struct("score", "measure")).alias("top"))
        .selectExpr(
            "* EXCEPT (top)", "top.score AS anomaly_score", "top.measure AS top_measure"
        )
        .withColumn("is_unusual", F.col("anomaly_score") > alert_threshold)
    )
