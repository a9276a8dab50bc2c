"""Tests that approximate queries match the exact results within their error bounds."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from strata.functions.text import NULL_MARKERS
from strata.queries import estimates, sql
from strata.reports.estimates import HOT_VALUE_GRAINS, QUANTILES
from strata.schemas import COPY_TIME, KEY
from tests.odd_tables import make_edge_case_tables, run_sql, write_export
from tests.support import make_raw_row, group_rows, key_of, records, session_with


@pytest.fixture(scope="module", params=["given", "odd", "empty"])
def export(request, tmp_path_factory, data_root):
    """Return an export directory. The "odd" export has far more distinct values than the sketches have counters."""
    if request.param == "given":
        return f"{data_root}/sf0.01"
    tables = make_edge_case_tables(faulty=True)
    rng = random.Random(1)
    tables["variant_raw"] += [
        make_raw_row(
            f"v{int(rng.paretovariate(0.1))}",
            rng.randrange(20),
            qual=str(rng.expovariate(0.01)),
        )
        for _ in range(60_000)
    ]
    return write_export(
        tmp_path_factory.mktemp("export"), tables if request.param == "odd" else {}
    )


def read_table_rows(table, export):
    return run_sql(f"FROM {table}", export).to_pylist()


def test_approx_key_counts(spark, export):
    dated_rows = [
        row for row in read_table_rows("variant_raw", export) if row[COPY_TIME]
    ]
    rows_by_month = group_rows(
        dated_rows, lambda row: row[COPY_TIME].date().replace(day=1)
    )
    cumulative_keys = set()
    actual = {
        row["month_start"]: row
        for row in records(estimates.approx_key_counts(spark, export))
    }
    assert actual.keys() == rows_by_month.keys()
    for month in sorted(rows_by_month):
        keys = set(map(key_of, rows_by_month[month]))
        cumulative_keys |= keys
        assert actual[month]["row_count"] == len(rows_by_month[month])
        assert actual[month]["month_keys"] == pytest.approx(len(keys), rel=0.05, abs=2)
        assert actual[month]["keys_so_far"] == pytest.approx(
            len(cumulative_keys), rel=0.05, abs=2
        )


def test_approx_hot_keys(spark, export):
    raw_rows = read_table_rows("variant_raw", export)
    exact_counts = Counter(
        (grain, *(row[name] if name in columns else None for name in KEY))
        for row in raw_rows
        for grain, columns in HOT_VALUE_GRAINS.items()
        if all(row[name] is not None for name in columns)
    )
    small_partition_session = session_with(
        spark, {"spark.sql.files.maxPartitionBytes": 100_000}
    )
    hot_keys = records(estimates.approx_hot_keys(small_partition_session, export))
    estimated_counts = {
        (row["grain"], *key_of(row)): row["estimated_rows"] for row in hot_keys
    }
    assert len(estimated_counts) == len(hot_keys)
    assert {
        value for value, count in exact_counts.items() if count >= 0.002 * len(raw_rows)
    } <= estimated_counts.keys()
    for value, estimate in estimated_counts.items():
        assert (
            abs(estimate - exact_counts[value])
            <= 0.001 * len(raw_rows)
            <= exact_counts[value]
        )


def test_approx_qual_quantiles(spark, export):
    finite_rows = [
        row
        for row in read_table_rows(sql.TYPED_RAW, export)
        if row["qual"] is not None and math.isfinite(row["qual"])
    ]
    rows_by_site = group_rows(finite_rows, lambda row: row["origen"])
    actual = {
        row["origen"]: row
        for row in records(estimates.approx_qual_quantiles(spark, export))
    }
    assert actual.keys() == rows_by_site.keys()
    for site, rows in rows_by_site.items():
        quals = sorted(row["qual"] for row in rows)
        assert actual[site]["value_count"] == len(quals)
        for name, probability in QUANTILES.items():
            lower_rank = bisect_left(quals, actual[site][name])
            upper_rank = bisect_right(quals, actual[site][name])
            assert lower_rank < upper_rank
            assert (
                lower_rank / len(quals) - 0.01
                <= probability
                <= upper_rank / len(quals) + 0.01
            )


def test_approx_known_key_screen(spark, export):
    known_keys = set(map(key_of, read_table_rows("variant_int", export)))
    batch_counts = Counter(
        key
        for key in map(key_of, read_table_rows("weekly_batch", export))
        if not {None, *NULL_MARKERS} & set(key)
    )
    actual = records(estimates.approx_known_key_screen(spark, export))
    assert sorted((key_of(row), row["batch_rows"]) for row in actual) == sorted(
        batch_counts.items()
    )
    candidate_keys = {key_of(row) for row in actual if row["maybe_known"]}
    assert candidate_keys >= known_keys & batch_counts.keys()
    assert (
        len(candidate_keys - known_keys)
        <= 0.02 * len(batch_counts.keys() - known_keys) + 3
    )
    assert None not in {row["maybe_known"] for row in actual}
