"""Queries that run the corpus operators on tables stored at `<data_dir>/<name>.parquet`.

- `documents` (doc_id, text, lang): the corpus.
- `labels` (doc_id, toxic): toxicity labels for a subset of the documents.
- `benchmark` (item_id, text): evaluation items that must not be trained on.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.decontamination import mark_contaminated
from strata.llm.jaccard_join import find_near_duplicate_groups
from strata.llm.licenses import scan_licenses
from strata.llm.packing import pack_documents
from strata.llm.parity_sketch import SimilarityConfig
from strata.llm.pseudonyms import pseudonymize
from strata.llm.quality import evaluate_quality
from strata.llm.suffix_dedup import remove_repeats
from strata.llm.token_files import read_tokens, write_tokens
from strata.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from strata.session import new_scratch_path
from strata.sources.files import literal_path

log = logging.getLogger(__name__)

SECRET_SETTING = "spark.strata.pseudonymSecret"
TRIAL_SECRET = "public trial key"
FILE_END_ID, SEQUENCE_END_ID = 2, 0


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(literal_path(f"{data_dir}/{name}.parquet"))


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the session's pseudonymization key, falling back to a publicly known key meant only for trial runs."""
    secret = spark.conf.get(SECRET_SETTING, None)
    if not secret:
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms", SECRET_SETTING
        )
    return secret or TRIAL_SECRET


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity classifier on three quarters of the labels, holding out the rest for evaluation."""
    return train_toxicity(
        table(spark, data_dir, "documents"),
        table(spark, data_dir, "labels").filter(~_is_held_out()),
    )


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each document duplicates earlier spans of 50 bytes or more, and hash the remainder."""
    return remove_repeats(table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as compressed token files, and read back each document's location, length and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    write_tokens(table(spark, data_dir, "documents"), output_dir, FILE_END_ID)
    return _with_checksum(read_tokens(spark, output_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against the count-based rules and its language's perplexity bounds."""
    return evaluate_quality(table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, and report the closest match."""
    return mark_contaminated(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    return _with_checksum(
        pack_documents(table(spark, data_dir, "documents"), SEQUENCE_END_ID)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    scored_df = score_toxicity(
        table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def pseudonymous_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with pseudonyms."""
    return pseudonymize(
        table(spark, data_dir, "documents"), get_pseudonym_secret(spark)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates, linking documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    return find_near_duplicate_groups(
        table(spark, data_dir, "documents"), SimilarityConfig(words=4, threshold=0.85)
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses that each document names or quotes."""
    return scan_licenses(table(spark, data_dir, "documents"))
