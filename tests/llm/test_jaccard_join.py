"""Test the shared-key shuffle and the parity-sketch join against brute-force references."""

import random
import zlib
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from strata.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_groups
from strata.llm.parity_sketch import BAND_BITS, SimilarityConfig, parity_sketches
from strata.llm.shared_keys import aggregate_shared_postings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    lower_ascii,
    split_words,
    load_document_texts,
    with_duplicate_and_null_rows,
    words,
)
from tests.support import session_with, values


def shingle_set(text, size):
    tokens = split_words(lower_ascii(text))
    return (
        {
            tuple(tokens[pos : pos + size])
            for pos in range(max(1, len(tokens) - size + 1))
        }
        if tokens
        else set()
    )


def find_components_brute_force(texts, similarity):
    shingle_sets = [shingle_set(text, similarity.words) for text in texts]
    threshold = Fraction(str(similarity.threshold))
    labels = list(range(len(texts)))
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(left & right)) and overlap >= threshold * (
            len(left) + len(right) - overlap
        ):
            merged_labels = labels[left_id], labels[right_id]
            labels = [
                min(merged_labels) if label in merged_labels else label
                for label in labels
            ]
    return {
        i: {"doc_id": i, "n_shingles": len(shingle_sets[i]), "component_id": labels[i]}
        for i in range(len(texts))
    }


def edited(source_words, n_edits, seed):
    rng = random.Random(seed)
    tokens = list(source_words)
    for new_word in words(seed, n_edits):
        pos = rng.randrange(len(tokens))
        tokens[pos : pos + 1] = rng.choice(
            [
                [new_word],
                [tokens[pos], new_word],
                tokens[pos : pos + 1] * (len(tokens) == 1),
            ]
        )
    return " ".join(tokens)


def borderline_texts():
    """Return edited copies above and below the threshold, chains across size bands, and texts with a long common prefix."""
    texts = [
        edited(words(size, size), seed % 5, size * seed)
        for size in (3, 9, 30, 75, 160)
        for seed in range(25)
    ]
    texts += [
        " ".join(words(1, size))
        for size in (20, 23, 24, 28, 33, 39, 46, 53, 63, 74, 88, 103, 104, 129, 200)
    ]
    return [
        *texts,
        *(" ".join(words(2, 100) + words(seed, seed)) for seed in range(3, 25)),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]


@pytest.mark.parametrize("fan_out", [2, 100])
def test_shared_key_counts_are_independent_of_fan_out(spark, fan_out):
    def extract_postings(texts):
        postings = [
            (zlib.crc32(word.encode()), row, pos)
            for row, text in enumerate(texts.to_pylist())
            for pos, word in enumerate(text.split())
        ]
        keys, rows, positions = np.array(postings, np.int64).reshape(-1, 3).T
        return keys.astype(np.uint64), rows, positions

    rng = random.Random(1)
    postings_by_word = defaultdict(list)
    texts = [
        "",
        *(
            " ".join(["everywhere", *map(str, rng.sample(range(900), 5))])
            for _ in range(200)
        ),
    ]
    for doc_id, text in enumerate(texts):
        for pos, word in enumerate(text.split()):
            postings_by_word[word].append((doc_id, pos))
    expected = [
        (*posting, len(group), *min(group))
        for group in postings_by_word.values()
        if len(group) > 1
        for posting in group
    ]

    docs_df = documents(
        session_with(spark, {"spark.sql.shuffle.partitions": 7}), texts
    ).select("doc_id", "text")
    schema = (
        "doc_id bigint, tag bigint, holders bigint, leader bigint, leader_tag bigint"
    )
    result_df = aggregate_shared_postings(
        docs_df, extract_postings, 0, pa.table, schema, fan_out
    )
    assert values(result_df, *result_df.columns) == sorted(expected)


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(1, 0.3), SimilarityConfig(3, 1.0)],
)
def test_similar_texts_share_a_probed_segment_key(similarity):
    texts = borderline_texts()
    shingle_sets = [shingle_set(text, similarity.words) for text in texts]
    segments = defaultdict(list)
    for key, doc_id, tag in zip(*similarity.segments(pa.array(texts)), strict=True):
        segments[doc_id, tag].append(key)
    probe_keys = defaultdict(set)
    for (doc_id, tag), keys in segments.items():
        probe_keys[doc_id].update(sorted(keys)[tag >> BAND_BITS :])
    sketches = parity_sketches(
        *similarity.shingles(pa.array(texts)), np.full(len(texts), 2)
    ).reshape(-1, 2)
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        assert np.bitwise_count(sketches[left_id] ^ sketches[right_id]).sum() <= len(
            left ^ right
        )
        if left and len(left & right) >= similarity.ratio * len(left | right):
            assert probe_keys[left_id] & probe_keys[right_id]


@pytest.mark.parametrize(
    ("similarity", "block_weight"),
    [(SimilarityConfig(4, 0.85), 700), (SimilarityConfig(), 10**6)],
)
def test_groups_match_brute_force(spark, similarity, block_weight):
    texts = borderline_texts()
    groups_df = find_near_duplicate_groups(
        with_duplicate_and_null_rows(documents(spark, texts)), similarity, block_weight
    )
    assert index_by_id(groups_df) == find_components_brute_force(texts, similarity)


def test_deduplication_keeps_first_document_per_group_with_all_columns(
    spark, data_root
):
    texts = [
        *load_document_texts(data_root),
        *(edited(words(1, 50_000), n_edits, n_edits) for n_edits in (0, 500, 5_000)),
    ]
    docs_df = documents(spark, texts)
    groups = find_components_brute_force(texts, SimilarityConfig())
    expected = {
        doc_id: row
        for doc_id, row in index_by_id(docs_df).items()
        if groups[doc_id]["component_id"] == doc_id
    }
    assert (
        index_by_id(drop_near_duplicates(with_duplicate_and_null_rows(docs_df)))
        == expected
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_input_without_words(spark, texts):
    assert index_by_id(
        find_near_duplicate_groups(documents(spark, texts))
    ) == find_components_brute_force(texts, SimilarityConfig())
