"""Test the cutting-stock solver against known optima, and sequence packing with an exact round trip."""

from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from strata.llm import packing
from strata.llm.cutting_stock import plan_patterns, solve_relaxation
from strata.llm.packing import assemble_sequences, pack_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    load_document_texts,
    encode_text,
    unpack_token_ids,
    with_duplicate_and_null_rows,
)
from tests.support import as_multiset, group_rows, records


def make_length_histogram(capacity, counts):
    return np.array([counts.get(length, 0) for length in range(capacity + 1)])


@pytest.mark.parametrize(
    ("capacity", "counts", "optimum"),
    [
        # Greedy packing needs 11 sequences for every 9 in the optimal solution here.
        (100, {51: 6_000, 27: 6_000, 26: 6_000, 23: 12_000}, 9_000),
        (100, {45: 9_700, 36: 61_000, 31: 39_500, 14: 21_100}, 45_225),
        (1_024, {600: 50, 1_024: 7}, 57),
        (10, {}, 0),
    ],
)
def test_column_generation_reaches_the_optimum(capacity, counts, optimum):
    histogram = make_length_histogram(capacity, counts)
    assert sum(solve_relaxation(histogram).values()) == pytest.approx(optimum, abs=0.5)

    patterns, residual = plan_patterns(histogram, max_padding=capacity)
    packed_counts = Counter(
        length for pattern in patterns.elements() for length in pattern
    )
    assert all(sum(pattern) <= capacity for pattern in patterns)
    assert (
        (make_length_histogram(capacity, packed_counts) + residual == histogram).all()
        and 0 <= residual.min()
        and residual.sum() < 10
    )


def concat_contiguous_pieces(pieces, position_col):
    """Assert that the pieces are contiguous from position 0 and return their concatenated token IDs."""
    pieces = sorted(pieces, key=lambda piece: piece[position_col])
    assert [piece[position_col] for piece in pieces] == list(
        accumulate((p["length"] for p in pieces[:-1]), initial=0)
    )
    return [token_id for piece in pieces for token_id in unpack_token_ids(piece["ids"])]


@pytest.mark.parametrize("corpus", ["mixed", "alike", "empty"])
def test_packs_each_token_exactly_once_and_fills_sequences(
    spark, data_root, monkeypatch, corpus
):
    monkeypatch.setattr(packing, "_PIECES_PER_BUCKET", 5)
    mixed_texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *load_document_texts(data_root),
        random_text(1, 30_000),
        " a" * 1_023,
        " a" * 1_024,
    ]
    texts = {"mixed": mixed_texts, "alike": [" a" * 600] * 40, "empty": []}[corpus]
    packed_df = pack_documents(
        with_duplicate_and_null_rows(documents(spark, texts)), end_id=0
    )
    pieces = records(packed_df)

    expected = {doc_id: encode_text(text, 0) for doc_id, text in enumerate(texts)}
    assert {
        key: concat_contiguous_pieces(group, "start")
        for key, group in group_rows(pieces, lambda p: p["doc_id"]).items()
    } == expected
    assert all(
        piece["doc_tokens"] == len(expected[piece["doc_id"]]) and piece["length"]
        for piece in pieces
    )

    sequences = {
        key: concat_contiguous_pieces(group, "offset")
        for key, group in group_rows(pieces, lambda p: p["sequence_id"]).items()
    }
    assert sorted(sequences) == list(range(len(sequences)))
    assert all(
        1_004 <= len(sequences[sequence_id]) <= 1_024
        for sequence_id in range(len(sequences) - 1)
    )
    assembled = {
        row["sequence_id"]: unpack_token_ids(row["ids"])
        for row in records(assemble_sequences(packed_df, pad_id=9))
    }
    assert assembled == {
        sequence_id: ids + [9] * (1_024 - len(ids))
        for sequence_id, ids in sequences.items()
    }


def test_documents_that_fit_are_not_split_regardless_of_row_order(spark):
    texts = [" a" * (length - 1) for length in (51, 27, 26, 23, 23) * 12]
    docs_df = documents(spark, texts)
    pieces, repartitioned_pieces = (
        records(pack_documents(df, 0, capacity=100))
        for df in (docs_df, docs_df.repartition(5))
    )
    assert (
        len(pieces) == len(texts)
        and len({piece["sequence_id"] for piece in pieces}) == 18
    )
    assert as_multiset(pieces) == as_multiset(repartitioned_pieces)
