"""Test external suffix sorting and substring deduplication against brute-force references."""

import heapq
import os
import random
import re
import tracemalloc

import numpy as np
import pytest

from strata.llm import spill
from strata.llm.induced_sort import sort_suffixes
from strata.llm.suffix_dedup import remove_repeats
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    random_text,
    load_document_texts,
    with_duplicate_and_null_rows,
)


def deduplicate_brute_force(texts, min_bytes=50):
    seen, expected = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        windows, duplicate_mask = [
            data[pos : pos + min_bytes] for pos in range(len(data) - min_bytes + 1)
        ], bytearray(len(data))
        for pos, window in enumerate(windows):
            if window in seen:
                duplicate_mask[pos : pos + min_bytes] = b"\1" * min_bytes
        seen.update(windows)
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", duplicate_mask)
        ]
        retained_bytes = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        expected[doc_id] = {
            "doc_id": doc_id,
            "n_bytes": len(data),
            "spans": spans,
            "kept": retained_bytes,
        }
    return expected


def edge_case_texts():
    rng = random.Random(1)
    passage = random_text(1, 80)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        passage[:49],
        passage[:50],
        passage,
        f"#{passage[100:149]}#",
        passage * 3,
    ]
    texts += [
        random_text(2, 30) * 2,
        "a" * 700,
        "b" + "a" * 60,
        "ab" * 400,
        "ba" * 30,
        "ê" + "é" * 30 + "è",
    ]
    excerpts = [
        passage[rng.randrange(200) : rng.randrange(200, 400)] for _ in range(30)
    ]
    texts += [
        random_text(seed, 5) + excerpt + random_text(seed + 99, 5)
        for seed, excerpt in enumerate(excerpts)
    ]
    return dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts, strict=True))


@pytest.mark.parametrize("block", [5, 64, spill.BLOCK])
def test_suffix_and_lcp_arrays_match_naive_sort(monkeypatch, block):
    monkeypatch.setattr(spill, "BLOCK", block)
    rng = random.Random(block)
    fibonacci_words = [b"\2", b"\1"]
    while len(fibonacci_words[-1]) < 200:
        fibonacci_words.append(fibonacci_words[-1] + fibonacci_words[-2])
    random_texts = [
        bytes(rng.choices(range(1, rng.choice([2, 3, 5, 256])), k=rng.randrange(70)))
        for _ in range(8)
    ]
    texts_with_runs = [
        b"".join(bytes([byte]) * rng.randrange(1, 9) for byte in text)
        for text in random_texts
    ]
    for text in [
        b"",
        b"\1",
        fibonacci_words[-1],
        *random_texts,
        *(text * 3 for text in random_texts),
        *texts_with_runs,
    ]:
        text += b"\0"
        suffix_array, lcp_array = sort_suffixes(np.frombuffer(text, np.uint8), 256)
        suffixes = sorted(text[pos:] for pos in range(len(text)))
        assert [text[pos:] for pos in suffix_array] == suffixes
        assert lcp_array.tolist() == [
            len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
        ]


def test_monotone_queue_pop_order_matches_stable_heap():
    rng = np.random.default_rng(1)
    queue = spill.MonotoneQueue(14_000, 600, 2, np.int64)
    heap = [
        (int(priority), entry_id)
        for entry_id, priority in enumerate(
            rng.choice([3] * 300 + [*range(300)], 10_000)
        )
    ]
    queue.add_run(np.array(heap))
    heapq.heapify(heap)
    for entry_id in range(10_000, 24_000):
        priority, expected_id = heapq.heappop(heap)
        assert queue.peek()[0].tolist() == [priority, expected_id]
        queue.pop(1)
        if entry_id < 14_000:
            heapq.heappush(
                heap, entry := (min(599, priority + int(rng.integers(40))), entry_id)
            )
            queue.push(np.array([entry]))
    assert len(queue.peek()) == 0


def test_sort_peak_memory_is_below_half_the_output_size(monkeypatch):
    monkeypatch.setattr(spill, "BLOCK", 16_384)
    text = (random_text(1, 1_000) * 600).encode() + b"\0"
    tracemalloc.start()
    suffix_array, lcp_array = sort_suffixes(np.frombuffer(text, np.uint8), 256)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < (suffix_array.nbytes + lcp_array.nbytes) / 2
    for prev_pos, pos, lcp in zip(
        suffix_array[::50_000], suffix_array[1::50_000], lcp_array[1::50_000]
    ):
        assert text[prev_pos : prev_pos + lcp] == text[pos : pos + lcp]
        assert text[prev_pos + lcp] < text[pos + lcp]


@pytest.mark.parametrize(
    "options", [{}, {"max_home_bytes": 300, "shard_bytes": 9_000}, {"min_bytes": 9}]
)
def test_deduplication_matches_brute_force(spark, options):
    texts = edge_case_texts()
    actual = index_by_id(
        remove_repeats(with_duplicate_and_null_rows(documents(spark, texts)), **options)
    )
    assert actual == deduplicate_brute_force(texts, options.get("min_bytes", 50))


def test_deduplicates_corpus_with_very_long_text(spark, data_root):
    long_text = random_text(1, 330_000)
    texts = dict(
        enumerate(
            [
                *load_document_texts(data_root),
                long_text,
                long_text[-20_000:] + long_text[:60],
            ]
        )
    )
    assert index_by_id(
        remove_repeats(documents(spark, texts))
    ) == deduplicate_brute_force(texts)


def test_handles_empty_input(spark):
    assert remove_repeats(documents(spark, [])).count() == 0
