"""Licence detection by diagonal voting, using only Spark SQL functions.

Each word k-gram in a document is hashed and joined to its positions in the templates. Hits from an exact copy
of a template share one diagonal (document position minus template position), while insertions and deletions
shift later hits to a nearby diagonal. Votes are summed across neighbouring diagonals, and spans with enough
votes are verified by their word-level edit distance to the template.
"""

import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.llm.expressions import lower_ascii
from strata.llm.frames import select_texts_by_id
from strata.llm.license_templates import TEMPLATES, Template
from strata.operators.skew import broadcast_if_small
from strata.session import create_local_dataframe, materialize

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GRAM_WORDS = 3
# Maximum length, in words, of a single insertion or deletion within a span.
MAX_SHIFT = 8

_WORD_IN_ANY_CASE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Each word is encoded as one character, starting at this code point, so that `levenshtein` counts word edits.
_FIRST_SYMBOL = 0x10000

_GRAMS_SCHEMA = (
    "gram array<string>, template int, place int, length int, reach int, min_votes int"
)
_TEMPLATES_SCHEMA = "template int, label string, base boolean, budget int, vocabulary array<string>, alphabet string, spelled string"


def _extract_words() -> Column:
    return F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(WORD), 0)


def _build_template_rows(
    template_id: int, template: Template, gram_words: int
) -> tuple[tuple, list[tuple]]:
    """Return a template's verification row and one row for each k-gram used in voting."""
    words = re.findall(WORD, template.text.encode().lower().decode())
    if not words:
        raise ValueError(f"The template for {template.label} has no words")
    max_edits = int((1 - template.min_score) * len(words) + 1e-9)
    # Choose k small enough that any span within the edit budget retains an intact k-gram.
    width = max(1, min(gram_words, len(words) // (max_edits + 1)))
    grams = [
        tuple(words[position : position + width])
        for position in range(len(words) - width + 1)
    ]
    # Prefer unique k-grams: repeated ones also vote for diagonals between two copies, which would merge them.
    counts = Counter(grams)
    seed_grams = [
        (gram, position) for position, gram in enumerate(grams) if counts[gram] == 1
    ]
    seed_grams = seed_grams or [(gram, position) for position, gram in enumerate(grams)]
    limits = (
        len(words),
        min(max_edits, MAX_SHIFT),
        max(1, len(seed_grams) - max_edits * width),
    )

    symbols = {
        word: chr(_FIRST_SYMBOL + index)
        for index, word in enumerate(dict.fromkeys(words))
    }
    alphabet = "?" + "".join(symbols.values())
    encoded_text = "".join(map(symbols.get, words))
    template_row = (
        template_id,
        template.label,
        template.base,
        max_edits,
        list(symbols),
        alphabet,
        encoded_text,
    )
    return template_row, [
        (list(gram), template_id, position, *limits) for gram, position in seed_grams
    ]


def _rolling_hashes(docs: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Hash the k-gram starting at each word, for each k. The result matches hashing the same words as an array."""
    exploded = docs.select("doc_id", _extract_words().alias("words")).select(
        "*", F.posexplode_outer("words").alias("at", "word")
    )

    def hash_gram(width: int) -> Column:
        next_words = (
            F.get("words", F.col("at") + offset) for offset in range(1, width)
        )
        return F.when(
            F.col("at") + width <= F.size("words"), F.xxhash64("word", *next_words)
        )

    return exploded.select(
        "doc_id", "at", F.explode(F.array(*map(hash_gram, widths))).alias("hash")
    )


def _select_candidate_spans(hits: DataFrame) -> DataFrame:
    """Count hits by diagonal, merge neighbouring diagonals, and keep the spans that have enough votes."""
    group_cols = ["doc_id", "template", "length", "reach", "min_votes"]
    diagonals = hits.groupBy(
        *group_cols, (F.col("at") - F.col("place")).alias("diagonal")
    ).agg(
        F.count("*").alias("votes"),
        F.min("place").alias("first_place"),
        F.max("place").alias("last_place"),
    )
    diagonal_window = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    starts_new_span = F.col("diagonal") - F.lag("diagonal").over(
        diagonal_window
    ) > F.col("reach")
    return (
        diagonals.withColumn("apart", starts_new_span)
        .withColumn("span", F.count_if("apart").over(diagonal_window))
        .groupBy(*group_cols, "span")
        .agg(
            F.sum("votes").alias("votes"),
            F.min(F.struct("first_place", "diagonal"))["diagonal"].alias("opening"),
            F.max(F.struct("last_place", "diagonal"))["diagonal"].alias("closing"),
        )
        .filter("votes >= min_votes")
        .selectExpr(
            "doc_id",
            "template",
            "greatest(opening, 0) AS start",
            "closing + length AS end",
        )
    )


def _verify_spans(
    docs: DataFrame, spans: DataFrame, templates_df: DataFrame
) -> DataFrame:
    """Keep the spans within their template's edit budget. Each text is tokenised once for all its spans."""

    def extract_excerpt(span: Column) -> Column:
        words = F.slice(
            "words", span.start + 1, F.greatest(span.end - span.start, F.lit(0))
        )
        return F.struct(
            span.template.alias("template"),
            span.start.alias("start"),
            words.alias("excerpt"),
        )

    def encode_word(word: Column) -> Column:
        return F.substr(
            "alphabet", F.array_position("vocabulary", word).cast("int") + 1, F.lit(1)
        )

    spans_by_doc = spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("template", "start", "end")).alias("spans")
    )
    return (
        docs.join(broadcast_if_small(spans_by_doc, counted_as=spans), "doc_id")
        .select("doc_id", "spans", F.explode(F.array(_extract_words())).alias("words"))
        .select("doc_id", F.inline(F.transform("spans", extract_excerpt)))
        .join(F.broadcast(templates_df), "template")
        .withColumn(
            "edits",
            F.levenshtein(
                F.array_join(F.transform("excerpt", encode_word), ""), "spelled"
            ),
        )
        .filter("edits <= budget")
        .selectExpr(
            "doc_id",
            "label",
            "base",
            "bigint(start) AS first_word",
            "bigint(size(excerpt)) AS n_words",
            "1 - edits / length(spelled) AS score",
        )
    )


def _spans(
    docs: DataFrame, templates: Sequence[Template], gram_words: int
) -> DataFrame:
    spark = docs.sparkSession
    compiled = [
        _build_template_rows(template_id, template, gram_words)
        for template_id, template in enumerate(templates)
    ]
    gram_rows = [row for _, gram_rows in compiled for row in gram_rows]
    templates_df = create_local_dataframe(
        spark,
        [template_row for template_row, _ in compiled],
        StructType.fromDDL(_TEMPLATES_SCHEMA),
    )
    grams_df = create_local_dataframe(
        spark, gram_rows, StructType.fromDDL(_GRAMS_SCHEMA)
    ).withColumn("hash", F.xxhash64("gram"))
    hits = _rolling_hashes(docs, sorted({len(gram) for gram, *_ in gram_rows})).join(
        F.broadcast(grams_df), "hash"
    )
    return _verify_spans(
        docs, materialize(_select_candidate_spans(hits), "license-spans"), templates_df
    )


def find_license_spans(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Return one row per template match: `doc_id`, `label`, `base`, `first_word`, `n_words` and `score`.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. Positions are zero-based.
    The score is 1 - word edits / template word count. Input rows are handled as in `scan_licenses`.
    """
    return _spans(select_texts_by_id(docs), templates, gram_words)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Summarise the matches from `find_license_spans` for each document.

    `n_base`, `first_word`, `last_word` and `base_labels` cover base phrase matches, while `labels` and the
    maximum `score` cover all matches. With no matches, positions are null, labels are empty and the score is 0.

    Null text is treated as empty. Rows with a null id are dropped, duplicate ids are deduplicated by keeping
    the greatest text, and other columns are ignored.
    """

    def concat_labels(label: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(label)), ",")

    docs = select_texts_by_id(docs)
    is_base = F.col("base")
    spans_by_doc = _spans(docs, templates, gram_words).groupBy("doc_id")
    summaries = spans_by_doc.agg(
        F.count_if(is_base).alias("n_base"),
        F.min(F.when(is_base, F.col("first_word"))).alias("first_word"),
        F.max(F.when(is_base, F.col("first_word"))).alias("last_word"),
        concat_labels(F.when(is_base, F.col("label"))).alias("base_labels"),
        concat_labels(F.col("label")).alias("labels"),
        F.max("score").alias("score"),
    )
    word_counts = docs.select(
        "doc_id",
        F.regexp_count("text", F.lit(_WORD_IN_ANY_CASE))
        .cast("bigint")
        .alias("n_words"),
    )
    return word_counts.join(summaries, "doc_id", "left").fillna(
        {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    )
