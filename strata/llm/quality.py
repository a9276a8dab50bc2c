"""Quality filtering based on word, symbol and repetition counts, and per-language perplexity bounds.

Noise has high perplexity and boilerplate has low perplexity, so documents beyond either bound are rejected.
Perplexity is normalized per word, counting end-of-text as one more word. Words with too much or too little
information then stand out even when junk is common enough for the model to have learnt it. It is stored in log space.
"""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.llm import arrays
from strata.llm.frames import Batches, map_batches, deduplicate_by_id, text_or_empty
from strata.llm.kneser_ney import (
    LanguageModel,
    compute_log_losses,
    train_language_model,
)
from strata.operators.skew import lookup_join
from strata.session import create_local_dataframe, materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WORDS = 3
SYMBOLS = b"#*$%&|<>"

# The bounds extend FENCE interquartile ranges beyond the quartiles (Tukey's outer fences), and at least a factor of
# MIN_FACTOR in perplexity, to avoid spurious rejections in languages with few or very similar documents.
FENCE, MIN_FACTOR = 3.0, 2.0

_HISTOGRAM_DIGITS = 3
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated(
    text_indices: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all hashes duplicated within a text, and of the first occurrence of each."""
    keys = hashes + arrays.mix64(text_indices.view(np.uint64))
    sorted_keys = np.sort(keys)
    duplicate_indices = np.flatnonzero(
        arrays.lookup_indices(
            np.unique(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]), keys
        )
        >= 0
    )
    return (
        duplicate_indices,
        duplicate_indices[np.unique(keys[duplicate_indices], return_index=True)[1]],
    )


def _find_duplicate_lines(
    data: np.ndarray, offsets: np.ndarray, word_starts: np.ndarray
) -> np.ndarray:
    """Return the text index of each non-blank line that duplicates an earlier line in the same text."""
    starts, lengths, line_counts = arrays.find_words(data != ord("\n"), offsets)
    has_words = np.searchsorted(word_starts, starts) < np.searchsorted(
        word_starts, starts + lengths
    )
    text_indices = arrays.lengths_to_parent_indices(line_counts)[has_words]
    hashes = arrays.hash_spans(
        arrays.sliding_uint64(data), starts[has_words], lengths[has_words]
    )
    return text_indices[
        np.setdiff1d(*_repeated(text_indices, hashes), assume_unique=True)
    ]


def _find_repeated_words(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return the text index of each word covered by an n-gram that occurs more than once in its text."""
    ngram_starts = np.flatnonzero(
        text_indices[: 1 - REPEAT_WORDS] == text_indices[REPEAT_WORDS - 1 :]
    )
    ngram_hashes = hashes[ngram_starts]
    for step in range(1, REPEAT_WORDS):
        ngram_hashes = arrays.mix64(ngram_hashes) + hashes[ngram_starts + step]
    is_repeated = np.zeros(len(text_indices), bool)
    is_repeated[
        ngram_starts[_repeated(text_indices[ngram_starts], ngram_hashes)[0], None]
        + np.arange(REPEAT_WORDS)
    ] = True
    return text_indices[is_repeated]


def _count(batches: Batches) -> Batches:
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    for chunk in arrays.rechunk_batches(batches):
        data, offsets = arrays.to_byte_buffer(chunk["text"])
        starts, lengths, word_counts = arrays.find_words(
            ~arrays.is_white_space(data), offsets
        )
        word_bytes = np.diff(
            arrays.lengths_to_offsets(lengths)[arrays.lengths_to_offsets(word_counts)]
        )
        continuation_bytes, symbol_counts = (
            np.diff(np.searchsorted(np.flatnonzero(mask), offsets))
            for mask in (data >> 6 == 2, is_symbol.take(data))
        )
        hashes = arrays.hash_spans(arrays.sliding_uint64(data), starts, lengths)
        repeats = _find_duplicate_lines(data, offsets, starts), _find_repeated_words(
            hashes, arrays.lengths_to_parent_indices(word_counts)
        )
        repeat_counts = (
            np.bincount(text_indices, minlength=len(word_counts))
            for text_indices in repeats
        )
        counts = (
            word_counts,
            word_bytes - continuation_bytes,
            symbol_counts,
            *repeat_counts,
        )
        yield pa.record_batch(
            [chunk["doc_id"], *counts], names=["doc_id", *_COUNT_COLUMNS]
        )


def _cross_validated_losses(docs: DataFrame) -> DataFrame:
    """Compute two-fold cross-validated losses per language, since even noise scores well if it was trained on."""

    def assign_folds(flip: int) -> DataFrame:
        return docs.withColumn(
            "lang",
            F.expr(f"((xxhash64(text) & 1) ^ {flip}) || coalesce(string(lang), '')"),
        )

    return compute_log_losses(
        assign_folds(1), train_language_model(assign_folds(0))
    ).withColumn("lang", F.expr("substr(lang, 2)"))


def compute_perplexity_bounds(
    scored_df: DataFrame, iqr_multiplier: float = FENCE
) -> DataFrame:
    """Compute `lower` and `upper` bounds per `lang` from a histogram of `log_perplexity` with 0.1% buckets."""
    bucket = F.exp(F.round(F.log("log_perplexity"), _HISTOGRAM_DIGITS)).alias("step")
    q1, q3 = (
        F.percentile("step", quantile, F.col("count")) for quantile in (0.25, 0.75)
    )
    margin = F.greatest(iqr_multiplier * (q3 - q1), F.lit(math.log(MIN_FACTOR)))
    histogram_df = scored_df.groupBy("lang", bucket).count()
    return histogram_df.groupBy("lang").agg(
        (q1 - margin).alias("lower"), (q3 + margin).alias("upper")
    )


def evaluate_quality(
    docs: DataFrame,
    model: LanguageModel | None = None,
    bands: Mapping[str, tuple[float, float]] | None = None,
) -> DataFrame:
    """Compute counts, perplexity and a `kept` flag for each document (`doc_id`, `text`, `lang`).

    Words are split on ASCII whitespace. The counts are `n_words`, `word_chars` (code points in words),
    `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an earlier line) and `n_repeat_words` (words in a
    trigram that repeats within the text). `base_failed` is true if there are under 50 words or over half of them
    repeat. Other documents are kept if their `log_perplexity` lies between `lower` and `upper`.

    If omitted, `model` and `bands` are fitted on all of `docs`. Languages missing from supplied `bands` are unbounded.
    A null text or language is treated as empty. Rows with a null id are dropped, duplicate ids are resolved by
    keeping the greatest text, and other columns are ignored.
    """
    docs = deduplicate_by_id(
        docs.select(
            F.col("doc_id").cast("bigint"), text_or_empty().alias("text"), "lang"
        )
    )
    counts_df = map_batches(
        docs.drop("lang"),
        _count,
        ", ".join(f"{name} bigint" for name in ("doc_id", *_COUNT_COLUMNS)),
    )
    losses_df = (
        compute_log_losses(docs, model) if model else _cross_validated_losses(docs)
    )
    metrics_df = counts_df.join(losses_df, "doc_id")
    scored_df = materialize(
        metrics_df.withColumn("log_perplexity", F.expr("log_loss / (n_words + 1)")),
        "perplexities",
    )
    if bands is None:
        bounds_df = compute_perplexity_bounds(scored_df)
    else:
        rows = [(language, *band) for language, band in bands.items()]
        bounds_df = create_local_dataframe(
            docs.sparkSession,
            rows,
            StructType.fromDDL("lang string, lower double, upper double"),
        )
    joined_df = lookup_join(
        scored_df, materialize(bounds_df, "bands"), ["lang"], "left", often_small=True
    )

    failed_expr = f"(n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words)"
    kept_expr = (
        f"NOT {failed_expr} AND (log_perplexity BETWEEN lower AND upper) IS NOT FALSE"
    )
    return joined_df.selectExpr(
        *counts_df.columns,
        f"{failed_expr} AS base_failed",
        f"{kept_expr} AS kept",
        "log_perplexity",
        "lower",
        "upper",
    )


# DuckDB query that computes the counts and `base_failed` for each row of `documents`.
BASE_COUNTS_SQL = r"""
WITH texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents),
split AS (SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM texts),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER in_order || ' ' || lead(word, 2) OVER in_order AS trigram
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split)
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place) QUALIFY trigram IS NOT NULL
),
repeated AS (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, trigram) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps(step) GROUP BY doc_id),
counted AS (
    SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM split LEFT JOIN covered USING (doc_id)
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM counted
"""
