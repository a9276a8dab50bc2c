"""Test near-duplicate sample detection against brute force, and record linkage against the original keys.

The key corruption is synthetic.
"""

import random
import re
from itertools import combinations

import pytest

from strata.matching.linkage import link_invalid_keys
from strata.matching.samples import find_near_duplicate_samples
from strata.operators import skew
from strata.queries import matching
from strata.schemas import KEY
from tests.odd_tables import make_edge_case_tables, run_sql, write_export
from tests.support import (
    as_multiset,
    make_raw_row,
    make_df,
    key_of,
    records,
    session_with,
    values,
)


def sample_sets(rng, universe, count):
    """Generate random ID sets by sample name, including near and exact duplicates and two large, similar sets."""
    id_sets = [
        set(rng.sample(range(universe), rng.randrange(8, 20))) for _ in range(count)
    ]
    for original in id_sets[:80]:
        shared_ids = rng.sample(sorted(original), len(original) - rng.randrange(4))
        id_sets.append({*shared_ids, *rng.sample(range(universe), rng.randrange(3))})
    id_sets += [set(range(12))] * 4 + [set(range(300)), set(range(30, 330))]
    return {f"s{i}": ids for i, ids in enumerate(id_sets)}


def find_similar_pairs_brute_force(id_sets):
    pairs = combinations(
        sorted(sample for sample, ids in id_sets.items() if len(ids) >= 10), 2
    )
    overlaps = (
        (a, b, len(id_sets[a] & id_sets[b]), len(id_sets[a] | id_sets[b]))
        for a, b in pairs
    )
    return {
        (a, b, intersection, intersection / union)
        for a, b, intersection, union in overlaps
        if 10 * intersection >= 7 * union
    }


@pytest.mark.parametrize("hot_rows", [skew.DEFAULT_HOT_ROWS, 100])
@pytest.mark.parametrize(
    ("universe", "may_miss"),
    [(5_000, 0), (45, 0.05)],
    ids=["rare ids", "only common ids"],
)
def test_finds_near_duplicate_samples(spark, universe, may_miss, hot_rows):
    id_sets = sample_sets(random.Random(1), universe, count=400)
    rows = [
        make_raw_row(f"v{i}", muestra=sample)
        for sample, ids in id_sets.items()
        for i in ids
    ]
    rows += rows[:500] + [
        make_raw_row(missing_id, muestra=sample)
        for sample in [*id_sets, None]
        for missing_id in (".", " ", None)
    ]
    result_df = find_near_duplicate_samples(
        make_df(session_with(spark, {skew.HOT_ROWS_SETTING: hot_rows}), rows)
    )

    actual = values(result_df, *result_df.columns)
    expected = find_similar_pairs_brute_force(id_sets)
    assert len(actual) == len(set(actual)) and set(actual) <= expected
    missed = expected.difference(actual)
    assert len(missed) <= may_miss * len(expected) and all(
        similarity < 1 for *_, similarity in missed
    )


def test_miss_rate_is_configurable(spark):
    id_sets = sample_sets(random.Random(2), universe=45, count=200)
    df = make_df(
        spark,
        [
            make_raw_row(f"v{i}", muestra=sample)
            for sample, ids in id_sets.items()
            for i in ids
        ],
    )
    high_recall_pairs, low_recall_pairs = (
        set(map(tuple, find_near_duplicate_samples(df, miss_rate=rate).collect()))
        for rate in (1e-9, 0.9)
    )
    assert (
        low_recall_pairs < high_recall_pairs == find_similar_pairs_brute_force(id_sets)
    )


def test_aliases_resolve_transitively_across_long_chain(spark, tmp_path):
    chain = [
        make_raw_row(f"v{i:04d}", pos=str(i + offset))
        for i in range(2_000)
        for offset in (0, 1)
    ]
    export = write_export(
        tmp_path, {"variant_raw": [*chain, make_raw_row("w", pos="-1")]}
    )
    groups_df = matching.variant_alias_groups(spark, export)
    expected = [*((f"v{i:04d}", "v0000", 2_000) for i in range(2_000)), ("w", "w", 1)]
    assert values(groups_df, *groups_df.columns) == expected


def test_corrupted_keys_are_linked_to_original_keys(spark, data_root):
    def shift_field_boundary(row):
        return {"id": row["id"] + row["muestra"][0], "muestra": row["muestra"][1:]}

    corruptions = [
        lambda row: {"id": None},
        lambda row: {"muestra": "NA"},
        lambda row: {"resultado": " "},
        lambda row: {"muestra": row["muestra"].swapcase()},
        lambda row: {"resultado": row["resultado"] + "  "},
        shift_field_boundary,
        lambda row: {"resultado": row["resultado"][:-2] + row["resultado"][:-3:-1]},
        lambda row: {"resultado": row["resultado"][1:]},
        lambda row: {"muestra": re.sub("[A-Z]", "q", row["muestra"], count=1)},
    ]
    raw_rows = run_sql("FROM variant_raw", f"{data_root}/sf0.01").to_pylist()
    valid_by_key = {
        key_of(row): row
        for row in raw_rows
        if all(row[column] and len(row[column].strip()) > 3 for column in KEY)
    }
    originals = random.Random(1).sample(list(valid_by_key.values()), 300)
    corrupted_rows = [
        row | corruptions[i % len(corruptions)](row) | {"filter": f"case {i}"}
        for i, row in enumerate(originals)
    ]

    links_df = link_invalid_keys(make_df(spark, raw_rows + corrupted_rows)).filter(
        "filter LIKE 'case %' AND evidence IS NOT NULL"
    )
    matches = values(links_df, "filter", *(f"matched_{column}" for column in KEY))
    true_positives = set(matches) & {
        (f"case {i}", *key_of(row)) for i, row in enumerate(originals)
    }
    assert len(true_positives) >= 0.95 * len(originals)
    assert len(true_positives) >= 0.97 * len(matches)


def test_links_single_letter_typos_but_not_digit_differences(spark):
    valid_rows = [make_raw_row(f"v{i}", muestra="SAMPLE-001") for i in range(5)]
    typo_rows = [
        make_raw_row("v0", muestra=sample)
        for sample in ("SAMPEL-001", "SAMPL-001", "SAMPKE-001", "SAMPPLE-001")
    ]
    typo_rows += [make_raw_row("v1", muestra="SAMPLE-001", resultado="bening")]
    other_position_row = make_raw_row("v0", muestra="SIMPLE-001", pos="7")
    unrelated_rows = [
        make_raw_row("v0", muestra="SAMPLE-002"),
        make_raw_row("v0", muestra="SAMPLE-0011"),
        other_position_row,
    ]
    links_df = link_invalid_keys(
        make_df(
            spark,
            [
                *valid_rows,
                *typo_rows,
                *unrelated_rows,
                make_raw_row("v2", muestra="new", resultado=None),
            ],
        )
    )
    expected = [
        (*key_of(row), row["id"], "SAMPLE-001", "benign", True) for row in typo_rows
    ]
    assert values(
        links_df, *KEY, *(f"matched_{column}" for column in KEY), "key_exists"
    ) == [
        *sorted(expected),
        ("v2", "new", None, "v2", "new", "benign", False),
    ]


def test_key_is_not_linked_when_evidence_is_ambiguous_or_missing(spark):
    candidate_rows = [make_raw_row(name, muestra=name) for name in "abc"]
    null_key_rows = [
        make_raw_row(None, muestra="d"),
        make_raw_row(None, pos="999"),
        make_raw_row(None, resultado=None),
    ]
    links_df = link_invalid_keys(make_df(spark, candidate_rows + null_key_rows))
    assert values(links_df, "defect", "matched_id", "evidence") == [
        *[("missing:id", None, None)] * 2,
        ("missing:id,resultado", None, None),
    ]


@pytest.mark.parametrize(
    "tables", [make_edge_case_tables(faulty=True), {}], ids=["odd", "empty"]
)
def test_linkage_is_independent_of_skew_and_broadcast_thresholds(
    spark, tmp_path, monkeypatch, tables
):
    export = write_export(tmp_path, tables)
    default_links = records(matching.broken_key_linkage(spark, export))
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    low_threshold_links = records(
        matching.broken_key_linkage(
            session_with(spark, {skew.HOT_ROWS_SETTING: 5}), export
        )
    )
    assert as_multiset(low_threshold_links) == as_multiset(default_links)
    null_key_count = sum(None in key_of(row) for row in tables.get("variant_raw", []))
    assert (
        sum(row["row_count"] for row in default_links if None in key_of(row))
        == null_key_count
    )
