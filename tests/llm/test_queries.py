"""Test the predefined corpus queries on a directory of Parquet tables."""

import hashlib
import re
import zlib

import duckdb
import numpy as np
import pytest

from strata.llm import queries
from strata.llm.parity_sketch import SimilarityConfig
from strata.llm.quality import BASE_COUNTS_SQL
from tests.llm.support import index_by_id, stored, encode_text
from tests.llm.test_jaccard_join import find_components_brute_force
from tests.llm.test_pseudonyms import passes_luhn
from tests.llm.test_suffix_dedup import deduplicate_brute_force
from tests.support import as_multiset, records, session_with, values


@pytest.fixture
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture
def texts(data_root):
    return dict(
        sorted(
            (row["doc_id"], row["text"])
            for row in stored(data_root, "sf0.001", "documents")
        )
    )


def checksum(token_ids):
    return zlib.crc32(np.array(token_ids, "<u4"))


def test_repeated_spans_match_brute_force(spark, folder, texts):
    def summarize_row(doc_id, n_bytes, spans, kept):
        return (
            doc_id,
            n_bytes,
            n_bytes - len(kept),
            len(spans),
            hashlib.sha256(kept).hexdigest(),
        )

    actual = values(
        queries.repeated_spans(spark, folder),
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    )
    assert actual == [
        summarize_row(**row) for row in deduplicate_brute_force(texts).values()
    ]


def test_checksums_of_token_shards_and_packed_pieces(spark, folder, texts):
    expected = [
        (doc_id, checksum(encode_text(text, 2))) for doc_id, text in texts.items()
    ]
    assert (
        values(queries.token_shards(spark, folder), "doc_id", "ids_crc32") == expected
    )

    token_ids = {doc_id: encode_text(text, 0) for doc_id, text in texts.items()}
    pieces = values(
        queries.packed_pieces(spark, folder), "doc_id", "start", "length", "ids_crc32"
    )
    assert all(
        actual_crc == checksum(token_ids[doc_id][start : start + length])
        for doc_id, start, length, actual_crc in pieces
    )
    assert sum(length for _, _, length, _ in pieces) == sum(
        map(len, token_ids.values())
    )


def test_quality_verdicts_match_reference_sql(spark, folder):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        expected = conn.sql(BASE_COUNTS_SQL).to_arrow_table()
    result_df = queries.quality_verdicts(spark, folder).select(*expected.column_names)
    assert as_multiset(records(result_df)) == as_multiset(expected.to_pylist())


def test_near_duplicates_match_brute_force(spark, folder, texts):
    expected = find_components_brute_force(
        list(texts.values()), SimilarityConfig(4, 0.85)
    )
    assert index_by_id(queries.near_duplicates(spark, folder)) == expected


def test_pseudonymizes_all_pii_with_key_from_session_config(spark, folder, texts):
    keyed_session = session_with(
        spark, {queries.SECRET_SETTING: "a key made up for the test"}
    )
    default_key_rows, custom_key_rows = (
        index_by_id(queries.pseudonymous_texts(session, folder))
        for session in (spark, keyed_session)
    )
    assert default_key_rows != custom_key_rows
    for doc_id, text in texts.items():
        for value in re.findall(
            r"\b\d{16}\b|\S+@\S+|\d+\.\d+\.\d+\.\d+|\(\d{3}\) \d{3}-\d{4}", text
        ):
            assert (value in custom_key_rows[doc_id]["text"]) == (
                value.isdigit() and not passes_luhn(value)
            )
