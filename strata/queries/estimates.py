"""Low-cost approximate queries with bounded error."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.keys import all_not_null
from strata.functions.text import replace_null_markers
from strata.operators.bloom import probe_key_filter, write_key_filter
from strata.queries import inputs
from strata.reports import estimates
from strata.schemas import KEY
from strata.session import new_scratch_path


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct key counts to forecast FINAL's size."""
    return estimates.estimate_monthly_key_counts(
        inputs.table(spark, data_dir, "variant_raw")
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which keys, variant IDs and samples account for a large share of the raw history."""
    return estimates.estimate_hot_values(inputs.table(spark, data_dir, "variant_raw"))


def approx_qual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate call quality quantiles for each source site."""
    return estimates.estimate_quality_quantiles(
        inputs.table(spark, data_dir, "variant_raw")
    )


def approx_known_key_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify this week's non-null keys as definitely new or possibly known using a persisted Bloom filter."""
    filter_path = new_scratch_path(spark, "key-filter")
    write_key_filter(inputs.table(spark, data_dir, "variant_int"), filter_path)
    batch_df = replace_null_markers(
        inputs.table(spark, data_dir, "weekly_batch"), KEY
    ).filter(all_not_null())
    return probe_key_filter(
        batch_df.groupBy(*KEY).agg(F.count("*").alias("batch_rows")), filter_path
    )
