"""Tests for column expressions on edge-case values. The malformed text is synthetic."""

import csv
import io
import math
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from strata.functions import calls, numbers, text, times
from strata.functions.csv import field_value_sql, join_fields, split_fields
from strata.functions.keys import has_variant_id, key_hash
from strata.schemas import KEY, build_schema
from strata.session import create_local_dataframe
from tests.odd_tables import INVALID_NUMBERS
from tests.support import as_multiset

VALID_NUMBERS = {
    "pos": {
        "007": 7,
        "+12": 12,
        "-3": -3,
        " 9\t\r\n\x0b\x0c": 9,
        "9223372036854775807": 2**63 - 1,
        "0" * 30 + "1": 1,
    },
    "qual": {
        "412e-1": 41.2,
        ".5": 0.5,
        "5.": 5.0,
        "+1E2 ": 100.0,
        "-INF": -math.inf,
        "+Infinity": math.inf,
    },
}


def evaluate(spark, expression, inputs, column="value"):
    """Evaluate an expression over one string column and return a mapping from input to result."""
    return dict(
        create_local_dataframe(
            spark, [[value] for value in inputs], build_schema(column)
        )
        .select(column, expression)
        .collect()
    )


@pytest.mark.parametrize("name", ["pos", "qual"])
def test_parses_valid_numbers_and_flags_invalid_ones(spark, name):
    expected = VALID_NUMBERS[name] | dict.fromkeys([*INVALID_NUMBERS[name], None])
    assert evaluate(spark, numbers.parse_number(name), expected, name) == expected
    flags = evaluate(spark, numbers.is_bad_number(name), expected, name)
    assert {value for value, is_invalid in flags.items() if is_invalid} == set(
        INVALID_NUMBERS[name]
    )


def test_cast_numbers_matches_full_parsing_on_valid_input(spark):
    pairs = [
        *zip(VALID_NUMBERS["pos"], VALID_NUMBERS["qual"], strict=True),
        (None, " nAn\n"),
    ]
    df = create_local_dataframe(spark, pairs, build_schema("pos", "qual"))
    assert as_multiset(numbers.cast_numbers(df).collect()) == as_multiset(
        numbers.typed(df).collect()
    )
    assert math.isnan(numbers.typed(df).filter("pos IS NULL").first().qual)


def test_null_markers_require_exact_match(spark):
    near_matches = [".", "na", "Null", " NA", "NA ", "NAN", " "]
    df = create_local_dataframe(
        spark,
        [[value] for value in [*text.NULL_MARKERS, *near_matches]],
        build_schema("id"),
    )
    assert [row.id for row in text.replace_null_markers(df, ["id"]).collect()] == [
        None
    ] * 19 + near_matches


def test_normalizes_case_surrounding_spaces_and_unicode_form(spark):
    expected = {
        " AB ": "ab",
        "CAFE\N{COMBINING ACUTE ACCENT}": "caf\xe9",
        "Caf\xc9": "caf\xe9",
        "\tI": "\ti",
        "": "",
    }
    assert evaluate(
        spark, text.normalize_text("value"), [*expected, None]
    ) == expected | {None: None}


def test_copy_times_are_converted_to_utc(spark):
    noon = datetime(2024, 2, 29, 12)
    expected = {
        "2024-02-29 12:00:00": noon,
        "2024-02-29T12:00:00Z": noon,
        "2024-02-29 12:00:00.25 UTC": noon.replace(microsecond=250_000),
        "2024-02-29T09:00:00.000001-03:00": noon.replace(microsecond=1),
        "2024-03-01 00:45:00+12:45": noon,
    }
    invalid = [
        "2023-02-29 12:00:00",
        "2024-02-29",
        "2024-02-29 24:00:00",
        " 2024-02-29 12:00:00",
        "now",
        "NA",
        None,
    ]
    expected |= dict.fromkeys(
        [*invalid, "2024-02-29 12:00:00.1234567", "2024-02-29 12:00:00 CET"]
    )
    assert evaluate(spark, times.parse_copy_time(F.col("value")), expected) == expected


def test_timestamp_literals_ignore_session_time_zone(spark):
    # This time falls in a daylight saving gap in the session time zone.
    dst_gap_ts = datetime(2025, 9, 7, 0, 30)
    aware_ts = datetime(2025, 9, 7, 2, 30, tzinfo=timezone(timedelta(hours=2)))
    result_df = spark.range(1).select(
        times.timestamp_literal(dst_gap_ts),
        times.timestamp_literal(aware_ts),
        times.week_start(times.timestamp_literal(dst_gap_ts)),
    )
    assert tuple(result_df.first()) == (dst_gap_ts, dst_gap_ts, datetime(2025, 9, 1))


def test_alleles_are_counted_before_the_first_colon(spark):
    expected = {
        "0/1:5": [2, 1],
        "1|2": [2, 2],
        "./1": [1, 1],
        "00/010/3": [3, 2],
        "1a/-1:1": [0, 0],
        None: [0, 0],
    }
    counts = F.array(calls.called_alleles(), calls.count_alt_alleles())
    assert evaluate(spark, counts, expected, "valor") == expected


def test_has_variant_id(spark):
    flags = evaluate(
        spark, has_variant_id(), ["a", "NA", " .", ".", "", "  ", None], "id"
    )
    assert [value for value, has_id in flags.items() if has_id] == ["a", "NA", " ."]


def test_key_hash_distinguishes_field_boundaries_and_nulls(spark):
    keys = [
        ("a", "bc", "x"),
        ("ab", "c", "x"),
        (None, "a", "x"),
        ("a", None, "x"),
        ("a", "", "x"),
    ]
    assert create_local_dataframe(spark, keys, build_schema(*KEY)).select(
        key_hash()
    ).distinct().count() == len(keys)


def test_field_parsing_matches_csv_module(spark):
    rng = random.Random(1)
    alphabet = 'a,"\n\r\\ \0\uffff\U0001f9ec'
    rows = [
        ["".join(rng.choices(alphabet, k=rng.randrange(4))) for _ in KEY]
        for _ in range(500)
    ]

    def to_csv_record(row):
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerow(row)
        return buffer.getvalue().removesuffix("\r\n")

    df = create_local_dataframe(
        spark,
        [[*row, to_csv_record(row)] for row in rows],
        build_schema(*KEY, "record"),
    )
    for record in (F.col("record"), join_fields(KEY)):
        fields_df = df.select(split_fields(record).alias("fields"))
        unquoted_df = fields_df.selectExpr(
            f"transform(fields, field -> {field_value_sql('field')})"
        )
        assert [fields for (fields,) in unquoted_df.collect()] == rows


def test_split_fields_keeps_long_field_with_escaped_quotes_intact(spark):
    field = 'a""' * 200_000
    assert list(
        evaluate(spark, split_fields(F.col("value")), [f'"{field}",b']).values()
    ) == [[field, "b"]]
