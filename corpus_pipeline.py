"""Pipeline that converts raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=<shared dir> corpus_pipeline.py <input dir> <output>

The input directory contains the tables described in `strata.llm.queries`. Each stage reads the previous
stage's output from a table materialized in the shared directory, so losing an executor only recomputes part
of one stage. These tables are retained; any other files a stage writes are deleted when it finishes.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import build_session
from strata.llm import queries
from strata.llm.decontamination import drop_contaminated
from strata.llm.jaccard_join import drop_near_duplicates
from strata.llm.packing import pack_documents
from strata.llm.pseudonyms import with_pseudonyms
from strata.llm.toxicity import drop_toxic
from strata.session import materialize_job


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged as toxic by a classifier trained on the labels in `sf_dir`. Null text is treated as empty."""
    return drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the first of each group.

    Texts with no words are all kept. Rows with a null id are dropped, and only one row is kept per id.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all rows of documents that contain a passage from the benchmark table. Null text is treated as empty."""
    return drop_contaminated(docs, queries.table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms. No rows are dropped, and null text stays null."""
    return with_pseudonyms(docs, queries.get_pseudonym_secret(spark))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack token ids into checksummed segments of 1024-token sequences. Null text yields only the EOS token."""
    return pack_documents(docs, queries.SEQUENCE_END_ID).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. All stages but the last preserve extra columns."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_job(spark, partial(stage, spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("tables", help="the folder of input tables")
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(
        arguments.output, compression="zstd"
    )
