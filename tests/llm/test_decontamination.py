"""Test the q-gram filter against brute-force alignment of every passage with every document."""

import random
import re

import numpy as np
import pytest

from strata.llm import decontamination
from strata.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_leaks,
    mark_contaminated,
    normalize,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    random_text,
    stored,
    table,
    with_conflicting_columns,
    with_duplicate_and_null_rows,
)
from tests.support import values

BENCHMARK_ITEMS = [
    random_text(1, 25),
    random_text(2, 8),
    "Ünïcode Ωμέγα " + random_text(3, 10),
    "ab" * 40,
    "too short",
    None,
    "",
]


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        table(spark, [*enumerate(items)] * 2, "item_id bigint, text string")
    )


def folded(text):
    return re.sub(
        r"[\W_]+", " ", "".join(char.lower()[0] for char in text or "")
    ).lstrip()


def min_edit_distance(passage, text):
    code_points = np.array([ord(char) for char in text], int)
    offsets = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in passage:
        candidate_costs = np.minimum(
            costs + 1, np.append(len(passage), costs[:-1] + (code_points != ord(char)))
        )
        costs = np.minimum.accumulate(candidate_costs - offsets) + offsets
    return int(costs.min())


def find_leaks_brute_force(texts, items):
    for doc_id, text in enumerate(map(folded, texts)):
        for item_id, item in enumerate(folded(item).strip() for item in items):
            passages = {
                item[start : start + 64] for start in range(0, len(item) - 64, 16)
            } | {item[-64:]}
            edits = min(min_edit_distance(passage, text) for passage in passages)
            if len(item) >= 40 and edits <= int(min(len(item), 64) * 0.08):
                yield doc_id, item_id, edits


def garbled(seed):
    """Return an excerpt of a benchmark item with random typos, surrounded by random words."""
    rng = random.Random(seed)
    chars = list(BENCHMARK_ITEMS[seed % 4][rng.choice([0, 0, 2, 16]) :][:70])
    for _ in range(seed % 9):
        pos = rng.randrange(len(chars))
        chars[pos : pos + 1] = rng.choice([[], ["é"], ["x", chars[pos]]])
    return (
        random_text(seed + 9, seed % 3 * 5)
        + "".join(chars)
        + random_text(seed + 999, seed % 5)
    )


@pytest.mark.parametrize("passages_per_block", [4, 1_000])
def test_finds_all_leaks_within_max_edit_distance(spark, passages_per_block):
    texts = [
        *map(garbled, range(150)),
        *EDGE_CASE_TEXTS,
        *BENCHMARK_ITEMS,
        BENCHMARK_ITEMS[0][:35],
        BENCHMARK_ITEMS[0][35:70],
        "ab" * 500,
    ]
    leaks_df = find_leaks(
        documents(spark, texts),
        make_benchmark_df(spark, BENCHMARK_ITEMS),
        passages_per_block=passages_per_block,
    )
    expected = list(find_leaks_brute_force(texts, BENCHMARK_ITEMS))
    assert values(leaks_df, "doc_id", "item_id", "edits") == expected
    assert 50 < len(expected) < 140


def test_search_results_are_independent_of_hit_batch_size(monkeypatch):
    def collect_matches():
        return {
            tuple(match)
            for batch in index.search(code_points)
            for match in batch.T.tolist()
        }

    index = decontamination._PassageIndex(
        [BENCHMARK_ITEMS[0][:64], BENCHMARK_ITEMS[3][:64]], MatchConfig()
    )
    code_points, _ = normalize([garbled(seed) for seed in range(12)], index.gap)
    expected = collect_matches()
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", 60)
    assert collect_matches() == expected != set()


def test_detects_leak_at_end_of_long_text_ignoring_case_and_punctuation(spark):
    long_text = random_text(9, 200_000) + " — "
    leak = BENCHMARK_ITEMS[0].upper().replace(" ", ",\n ")
    docs_df = documents(spark, [long_text + leak, long_text, None])
    benchmark_df = make_benchmark_df(spark, BENCHMARK_ITEMS + BENCHMARK_ITEMS[:1])
    clean_row = {
        "contaminated": False,
        "n_items": 0,
        "edits": None,
        "item_id": None,
        "start": None,
        "end": None,
    }
    contaminated_row = {"contaminated": True, "n_items": 1, "edits": 0, "item_id": 0}
    contaminated_row |= {"start": len(long_text), "end": len(long_text + leak)}
    actual = index_by_id(mark_contaminated(docs_df, benchmark_df))
    assert actual == {
        doc_id: {"doc_id": doc_id, **row}
        for doc_id, row in enumerate([contaminated_row, clean_row, clean_row])
    }
    clean_df = drop_contaminated(with_duplicate_and_null_rows(docs_df), benchmark_df)
    assert (
        clean_df.columns == docs_df.columns
        and values(clean_df, "doc_id") == [(1,)] * 3 + [(2,)] * 3
    )


def test_flags_documents_containing_full_benchmark_items(spark, data_root):
    items, texts = (
        [row["text"] for row in stored(data_root, "sf0.01", name)]
        for name in ("benchmark", "documents")
    )
    marked_df = mark_contaminated(
        documents(spark, texts), make_benchmark_df(spark, items)
    )
    expected = [
        (doc_id, any(item in text for item in items))
        for doc_id, text in enumerate(texts)
    ]
    assert values(marked_df, "doc_id", "contaminated") == expected


def test_handles_empty_inputs_and_rejects_excessive_error_rate(spark):
    assert (
        find_leaks(
            documents(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).count()
        == 0
    )
    assert (
        find_leaks(
            documents(spark, BENCHMARK_ITEMS), make_benchmark_df(spark, [])
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="q-gram"):
        MatchConfig(error_rate=0.2)
