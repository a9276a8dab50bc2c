"""A blocked Bloom filter over keys, stored as a regular table so that it has no size limit.

Each key sets a few bits within one 64-bit word, so building the filter is an aggregation and
probing it is an equi-join. There are no false negatives, and the false positive rate is about 0.4%.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.keys import key_hash
from strata.schemas import KEY
from strata.session import checkpoint

KEYS_PER_WORD = 4
BITS_PER_KEY = 6
MAX_BROADCAST_WORDS = 1_000_000


def _with_word_and_mask(rows: DataFrame, keys: Sequence[str], words: int) -> DataFrame:
    """Add each key's `word` index and bit `mask`. `shiftleft` uses only the low six bits of the shift amount."""
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, hash(_hash, {seed}))" for seed in range(BITS_PER_KEY)
        )
    )
    return rows.withColumn("_hash", key_hash(keys)).withColumns(
        {"word": F.pmod("_hash", words), "mask": mask}
    )


def write_key_filter(rows: DataFrame, path: str, keys: Sequence[str] = KEY) -> None:
    """Write a Bloom filter of the keys in `rows` to a new directory. It takes about three bytes per row."""
    words = rows.count() // KEYS_PER_WORD + 1
    bloom_filter = (
        _with_word_and_mask(rows, keys, words)
        .groupBy("word")
        .agg(F.bit_or("mask").alias("bits"))
    )
    bloom_filter.withColumn("words", F.lit(words).cast("bigint")).sortWithinPartitions(
        "word"
    ).write.parquet(path)


def probe_key_filter(
    candidates: DataFrame, path: str, keys: Sequence[str] = KEY
) -> DataFrame:
    """Add `maybe_known` to distinct keys. False means the key is definitely not in the stored filter."""
    bloom_filter = candidates.sparkSession.read.schema(
        "word bigint, bits bigint, words bigint"
    ).parquet(path)
    first_row = bloom_filter.select("words").first()
    return (
        _with_word_and_mask(candidates, keys, first_row.words if first_row else 1)
        .join(bloom_filter, "word", "left")
        .select(*candidates.columns, F.expr("(bits & mask) <=> mask AS maybe_known"))
    )


def split_by_bloom_filter(
    rows: DataFrame, hashes: DataFrame, keys: Sequence[str] = KEY
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those whose `key_hash` is definitely not in the single-column `hashes`, and possible matches.

    `rows` is not shuffled, and rows with the same key go to the same output. The filter is broadcast, so its size
    is capped; exceeding its capacity only adds false positives to the second output.
    """
    words = min(hashes.count() // KEYS_PER_WORD + 1, MAX_BROADCAST_WORDS)
    bloom_filter = checkpoint(
        _with_word_and_mask(hashes.toDF("_key"), ["_key"], words)
        .groupBy("word")
        .agg(F.bit_or("mask").alias("bits"))
    )
    probed = _with_word_and_mask(
        rows.withColumn("_key", key_hash(keys)), ["_key"], words
    ).join(F.broadcast(bloom_filter), "word", "left")
    might_contain = F.expr("(bits & mask) <=> mask")
    return probed.filter(~might_contain).select(*rows.columns), probed.filter(
        might_contain
    ).select(*rows.columns)


def split_possible_duplicates(
    rows: DataFrame, keys: Sequence[str] = KEY
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those with a definitely unique key, and possible duplicates. Only hashes are shuffled."""
    duplicate_hashes = (
        rows.groupBy(key_hash(keys)).count().filter("count > 1").drop("count")
    )
    return split_by_bloom_filter(rows, checkpoint(duplicate_hashes), keys)
