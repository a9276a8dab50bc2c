"""Predict a call's filter outcome and quality from its measurements.

Both models are linear, so scoring is a plain column expression. Training data is binned on a fine
feature grid and weighted by count, so iteration cost does not grow with the data. The models are
trained only on calls copied before a cutoff, which leaves newer calls as a holdout set.
"""

import math
from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.calls import (
    UNTESTED,
    count_alt_alleles,
    called_alleles,
    genotype,
    passes_filter,
    get_info_value,
    get_sample_value,
)
from strata.functions.numbers import is_finite
from strata.functions.times import timestamp_literal
from strata.schemas import COPY_TIME, KEY
from strata.session import checkpoint, checkpoint_and_measure

# Typical read depth, mapping quality, genotype quality and call quality, used to centre the features.
TYPICAL_MEASUREMENTS = {
    "depth": 30,
    "mapping": 60,
    "genotype_quality": 90,
    "quality": 400,
}
# Genotype classes, defined by the called and alternative allele counts and whether an allele is missing (".").
ZYGOSITIES = {
    "no_call": "called = 0 AND partial",
    "half_call": "called > 0 AND partial",
    "no_alternative": "called > 0 AND alternative = 0",
    "all_alternative": "called > 0 AND alternative = called",
}
REGULARISATION = 1e-4
# Bins per unit on the log scale: each bin spans values within about 6% of each other.
GRID = 16


def _finite_qual() -> Column:
    return F.when(is_finite(F.col("qual")), F.col("qual"))


def _extract_measurements() -> dict[str, Column]:
    def parse_double(text: Column) -> Column:
        return F.nullif(
            F.regexp_extract(text, r"\A[0-9]{1,18}(?:\.[0-9]++)?\z", 0), F.lit("")
        ).cast("double")

    return {
        "depth": F.coalesce(
            parse_double(get_info_value("DP")), parse_double(get_sample_value("DP"))
        ),
        "mapping": parse_double(get_info_value("MQ")),
        "genotype_quality": parse_double(get_sample_value("GQ")),
    }


def _signed_log(value: Column) -> Column:
    return F.signum(value) * F.log1p(F.abs(value))


def _build_features(measurements: Mapping[str, Column]) -> dict[str, Column]:
    """Build zygosity indicators, plus a centred log value and a missing indicator for each measurement."""
    features = {
        name: F.expr(f"double(({condition}) IS TRUE)")
        for name, condition in ZYGOSITIES.items()
    }
    for name in measurements:
        features[f"log_{name}"] = F.coalesce(
            _signed_log(F.col(name)) - math.log1p(TYPICAL_MEASUREMENTS[name]),
            F.lit(0.0),
        )
        features[f"no_{name}"] = F.expr(f"double({name} IS NULL)")
    return features


def _score_held_out(
    final: DataFrame,
    cutoff: datetime,
    measurements: Mapping[str, Column],
    label: Column,
    estimator: LogisticRegression | LinearRegression,
    link: Callable[[Column], Column],
) -> DataFrame:
    """Train on the labelled rows before `cutoff`; return the others with `qual`, `label` and `score`.

    `link` maps the linear predictor to a score, which is clipped to the range of the training labels.
    """
    alleles = {
        "called": called_alleles(),
        "alternative": count_alt_alleles(),
        "partial": genotype().contains("."),
    }
    is_training = (
        label.isNotNull() & (F.col(COPY_TIME) < timestamp_literal(cutoff))
    ).eqNullSafe(True)
    features = _build_features(measurements)
    features_df, label_range = checkpoint_and_measure(
        final.withColumns(
            {**measurements, **alleles, "label": label, "is_training": is_training}
        )
        .withColumns(features)
        .select(*KEY, "qual", "label", "is_training", *features),
        lowest=F.expr("min(if(is_training, label, NULL))"),
        highest=F.expr("max(if(is_training, label, NULL))"),
    )
    held_out_df = features_df.filter("NOT is_training")
    min_label = label_range["lowest"]
    max_label = label_range["highest"]
    if min_label == max_label:
        return held_out_df.withColumn(
            "score", link(F.lit(0.0)) if min_label is None else F.lit(min_label)
        )

    binned_cols = (
        F.expr(f"rint({name} * {GRID}) / {GRID} AS {name}")
        for name in [*features, "label"]
    )
    bin_counts = checkpoint(
        features_df.filter("is_training").groupBy(*binned_cols).count()
    )
    training_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(bin_counts)
    model = estimator.setWeightCol("count").fit(training_df)
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(features, model.coefficients, strict=True)
    )
    score = link(sum(terms, F.lit(model.intercept)))
    return held_out_df.withColumn(
        "score", F.least(F.greatest(score, F.lit(min_label)), F.lit(max_label))
    )


def predict_pass_probabilities(final: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the probability of passing the sites' filters for held-out and untested calls.

    `passed` is the actual outcome, or null for an untested call.
    """
    scored = _score_held_out(
        final,
        cutoff,
        measurements=_extract_measurements() | {"quality": _finite_qual()},
        label=F.when(F.col("filter") != UNTESTED, passes_filter()).cast("double"),
        estimator=LogisticRegression(regParam=REGULARISATION, tol=1e-4),
        link=lambda margin: 1 / (1 + F.exp(-margin)),
    )
    return scored.selectExpr(*KEY, "label = 1 AS passed", "score AS pass_probability")


def estimate_quality(final: DataFrame, cutoff: datetime) -> DataFrame:
    """Estimate `qual` for held-out calls and calls without a finite value.

    Quality is roughly a product of depth, mapping quality and zygosity, so it is fitted on a
    logarithmic scale. The estimate is then near the median, which keeps the absolute error low.
    """
    scored = _score_held_out(
        final,
        cutoff,
        measurements=_extract_measurements(),
        label=_signed_log(_finite_qual()),
        estimator=LinearRegression(regParam=REGULARISATION, solver="normal"),
        link=lambda margin: margin,
    )
    return scored.selectExpr(
        *KEY, "qual", "signum(score) * expm1(abs(score)) AS predicted_qual"
    )
