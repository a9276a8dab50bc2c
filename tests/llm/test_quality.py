"""Test the language model against a reference Kneser-Ney implementation, and count-based rules against SQL."""

import math
import random
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from strata.llm.kneser_ney import compute_log_losses, train_language_model
from strata.llm.quality import BASE_COUNTS_SQL, evaluate_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    random_text,
    stored,
    load_document_texts,
    table,
    with_duplicate_and_null_rows,
)
from tests.support import records, values

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string"


class ReferenceNgramModel:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            n = Counter(counts.values())
            for count in (1, 2, 3):
                ratio = (
                    n[1]
                    and n[count]
                    and n[1] / (n[1] + 2 * n[2]) * n[count + 1] / n[count]
                )
                estimate = count - (count + 1) * ratio
                self.discounts[length, count] = (
                    estimate if 0 < estimate < count else count / 2
                )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        padded = b"\xff" * (self.order - 1) + (text or "").encode() + b"\xfe"
        return [
            padded[pos : pos + self.order]
            for pos in range(len(padded) - self.order + 1)
        ]

    def probability(self, ngram):
        if not ngram:
            return 1 / 256
        next_byte_counts = self.followers[ngram[:-1]]
        lower_order_prob = self.probability(ngram[1:])
        discounts = {
            byte: self.discounts[len(ngram), min(count, 3)]
            for byte, count in next_byte_counts.items()
        }
        discounted_count = next_byte_counts[ngram[-1]] - discounts.get(ngram[-1], 0)
        return (
            (discounted_count + sum(discounts.values()) * lower_order_prob)
            / next_byte_counts.total()
            if next_byte_counts
            else lower_order_prob
        )

    def log_loss(self, text):
        return -sum(math.log(self.probability(ngram)) for ngram in self.grams(text))


@pytest.mark.parametrize("order", [1, 5])
def test_log_losses_match_reference_with_and_without_broadcast(spark, data_root, order):
    train_rows = [
        (row["text"][:400], row["lang"])
        for row in stored(data_root, "sf0.001", "documents")[:40]
    ]
    train_rows += [(text, None) for text in EDGE_CASE_TEXTS * 2]
    test_rows = [(random_text(1, 30), "en"), ("no such language", "xx")]
    docs_df = table(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(train_rows + test_rows)],
        DOCUMENT_SCHEMA,
    )
    reference_models = {
        lang: ReferenceNgramModel(
            [text for text, text_lang in train_rows if text_lang == lang], order
        )
        for _, lang in train_rows + test_rows
    }
    total_prob = sum(
        reference_models["en"].probability((b" the" + bytes([byte]))[-order:])
        for byte in range(256)
    )
    assert total_prob == pytest.approx(1)

    model = train_language_model(
        docs_df.filter(F.col("doc_id") < len(train_rows)), order
    )
    hashes = [
        ngram_hash
        for row in records(model.table.orderBy("range"))
        for ngram_hash in row["hashes"]
    ]
    assert hashes == sorted(set(hashes)) and len(hashes) == model.entries
    expected = list(
        enumerate(
            pytest.approx(reference_models[lang].log_loss(text))
            for text, lang in train_rows + test_rows
        )
    )
    for max_broadcast in (model.entries, 0):
        assert (
            values(
                compute_log_losses(docs_df, model, max_broadcast), "doc_id", "log_loss"
            )
            == expected
        )


def test_counts_match_reference_sql(spark, data_root):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c a b c d\n \n \nx\nx\nx \n",
        "a a a a",
        "#*$%&|<>!",
        "p q r " * 9 + random_text(2, 27),
    ]
    texts += [
        random_text(1, 49),
        random_text(1, 50),
        random_text(1, 30_000) * 2,
        *load_document_texts(data_root),
    ]
    docs_df = documents(spark, texts)
    with duckdb.connect() as conn:
        conn.register("documents", docs_df.toArrow())
        expected = conn.sql(BASE_COUNTS_SQL).to_arrow_table()
    quality_df = evaluate_quality(
        with_duplicate_and_null_rows(docs_df.withColumn("lang", F.lit(None))),
        bands={"de": (1.0, 2.0)},
    )
    actual = index_by_id(
        quality_df.withColumn("agrees", F.expr("kept != base_failed")).select(
            *expected.column_names, "agrees"
        )
    )
    assert actual == {
        row["doc_id"]: row | {"agrees": True} for row in expected.to_pylist()
    }


def test_perplexity_bands_reject_random_and_repetitive_text_and_keep_good_documents(
    spark, data_root
):
    rng = random.Random(1)
    docs_df = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    repetitive_text = " ".join(
        rng.choices("the of and that with from this was for".split(), k=80)
    )
    injected_df = table(
        spark,
        [
            (-1, random_text(1, 200), "en"),
            (-2, repetitive_text, "en"),
            (-3, random_text(2, 200), "alone"),
        ],
        DOCUMENT_SCHEMA,
    )
    results = index_by_id(
        evaluate_quality(docs_df.select(*injected_df.columns).union(injected_df))
    )

    flags = [
        (results[doc_id]["base_failed"], results[doc_id]["kept"])
        for doc_id in (-1, -2, -3)
    ]
    assert flags == [(False, False)] * 2 + [(False, True)]
    assert (
        results[-1]["log_perplexity"] > results[-1]["upper"]
        and results[-2]["log_perplexity"] < results[-2]["lower"]
    )
    high_quality_rows = [
        results[row["doc_id"]]
        for row in stored(data_root, "sf0.01", "labels")
        if row["quality"]
    ]
    assert sum(row["kept"] for row in high_quality_rows) >= 0.95 * sum(
        not row["base_failed"] for row in high_quality_rows
    )


def test_handles_empty_input(spark):
    assert evaluate_quality(documents(spark, [])).count() == 0
