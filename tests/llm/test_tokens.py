"""Test tokenization, grammar compression and token files with exact round trips."""

import os
import random
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strata.llm import token_files, tokens
from strata.llm.grammar import compress
from strata.llm.token_files import read_tokens, write_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    random_text,
    load_document_texts,
    encode_text,
    unpack_token_ids,
    with_duplicate_and_null_rows,
)
from tests.support import session_with

WHITE_SPACE = [
    chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
]
TEXT_FRAGMENTS = [
    *WHITE_SPACE,
    *"     \n\n..,,'aZ7éß漢🙂\x00\x7f᠎​",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
]


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoder_matches_reference_tokenizer(monkeypatch, vocabulary):
    monkeypatch.setattr(tokens, "_REMEMBERED_IDS", 20_000)
    monkeypatch.setattr(tokens, "_SLOT_BITS", 8)
    path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    rng = random.Random(1)
    encoder = tokens.Encoder(path)
    random_batches = [
        ["".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(500)]
        for _ in range(4)
    ]
    similar_words = [
        " " + "x" * size + suffix for size in range(30) for suffix in ("", "y", "\0")
    ]
    for texts in [
        [""],
        ["a"],
        EDGE_CASE_TEXTS,
        similar_words,
        similar_words,
        *random_batches,
    ]:
        ids, offsets = encoder.encode(pa.array(texts, pa.string()), 7)
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
            encode_text(text, 7, path) for text in texts
        ]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(0, 3), max_size=60),
    st.integers(1, 9),
    st.integers(0, 200),
    st.integers(0, 200),
)
def test_grammar_expands_any_range_to_original_tokens(
    pattern, n_repeats, start, length
):
    ids = pattern * n_repeats
    grammar = compress(np.array(ids, np.uint32), min_uses=2)
    assert grammar.expand().tolist() == ids
    assert grammar.expand(start, start + length).tolist() == ids[start : start + length]


def test_compresses_repeats_into_nested_rules():
    zeros_grammar = compress(np.zeros(4_096, np.uint32))
    assert len(zeros_grammar.sequence) == 4 and zeros_grammar.lengths.tolist() == [
        2**power for power in range(1, 11)
    ]

    ids = np.array(encode_text(random_text(1, 200), 2) * 20)
    grammar = compress(ids)
    assert len(grammar.sequence) + grammar.rules.size < len(ids) / 8
    assert (
        max(
            Counter(
                pair for pair in pairwise(grammar.sequence) if pair[0] != pair[1]
            ).values(),
            default=0,
        )
        < 4
    )


def test_token_files_round_trip_documents_in_order(spark, tmp_path, data_root):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *load_document_texts(data_root),
        random_text(1, 60_000),
    ]
    texts = dict(
        zip(
            random.Random(1).sample(range(-(2**40), 2**40), len(texts)),
            texts,
            strict=True,
        )
    )
    tokens_by_doc = {doc_id: encode_text(texts[doc_id], 2) for doc_id in sorted(texts)}
    start_offsets = dict(
        zip(tokens_by_doc, accumulate(map(len, tokens_by_doc.values()), initial=0))
    )

    output_dir = str(tmp_path / "tokens")
    write_tokens(
        with_duplicate_and_null_rows(documents(spark, texts)),
        output_dir,
        end_id=2,
        shard_tokens=20_000,
    )
    for doc_ids in (
        None,
        [*list(tokens_by_doc)[::17], *list(tokens_by_doc)[5:8], 2**50],
        [],
    ):
        actual = index_by_id(read_tokens(spark, output_dir, doc_ids))
        assert {
            doc_id: (row["start"], row["n_tokens"], unpack_token_ids(row["ids"]))
            for doc_id, row in actual.items()
        } == {
            doc_id: (start_offsets[doc_id], len(token_ids), token_ids)
            for doc_id, token_ids in tokens_by_doc.items()
            if doc_ids is None or doc_id in doc_ids
        }


def test_start_offsets_are_unchanged_when_parts_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch, capsys
):
    write_tokens(
        documents(spark, [random_text(seed, 20) for seed in range(30)]),
        str(tmp_path),
        end_id=2,
        shard_tokens=200,
    )
    broadcast_result = index_by_id(read_tokens(spark, str(tmp_path)))
    monkeypatch.setattr(token_files, "MAX_BROADCAST_PARTS", 1)
    shuffled_df = read_tokens(
        session_with(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}), str(tmp_path)
    )
    shuffled_df.explain()
    assert (
        "Broadcast" not in capsys.readouterr().out
        and index_by_id(shuffled_df) == broadcast_result
    )


def test_handles_empty_input_and_rejects_existing_output(spark, tmp_path):
    write_tokens(documents(spark, []), str(tmp_path), end_id=2)
    assert read_tokens(spark, str(tmp_path)).count() == 0
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_tokens(documents(spark, ["text"]), str(tmp_path), end_id=2)
