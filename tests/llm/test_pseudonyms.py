"""Test that pseudonymization preserves formats and referential integrity. All PII here is synthetic."""

import hashlib
import ipaddress
import re
from datetime import date, datetime, timedelta
from itertools import product

from pyspark.sql import functions as F

from strata.llm.pseudonyms import ROUNDS, feistel, pseudonymize, with_pseudonyms
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    random_text,
    table,
    with_duplicate_and_null_rows,
)
from tests.support import as_multiset, records

KEY = "a key for the tests"


def passes_luhn(value):
    digits = [int(digit) for digit in reversed(re.findall(r"\d", value))]
    return (
        sum(sum(divmod(digit << pos % 2, 10)) for pos, digit in enumerate(digits)) % 10
        == 0
    )


def passes_mod_97(value):
    return (
        int(
            "".join(
                str(int(char, 36)) for char in (value[4:] + value[:4]).replace(" ", "")
            )
        )
        % 97
        == 1
    )


def make_date_validator(date_format):
    return lambda value: 1800 <= datetime.strptime(value, date_format).year < 2200


PII_CASES = {
    "4111111111111111": ("card", passes_luhn),
    "4111-1111-1111-1111": ("card", passes_luhn),
    "3782 822463 10005": ("card", passes_luhn),
    "GB82 WEST 1234 5698 7654 32": ("iban", passes_mod_97),
    "DE89370400440532013000": ("iban", passes_mod_97),
    "+1 (202) 555-0143": ("phone", re.compile(r"\+1 ").match),
    "202-555-0143": ("phone", bool),
    "+44 20 7946 0958": ("phone", re.compile(r"\+4").match),
    "123-45-6789": ("ssn", re.compile(r"(?!000|666|9)...-(?!00)..-(?!0000)").match),
    "192.0.2.17": ("ip", ipaddress.ip_address),
    "2024-02-29": ("date", make_date_validator("%Y-%m-%d")),
    "29.02.2024": ("date", make_date_validator("%d.%m.%Y")),
    "02/29/2024": ("date", make_date_validator("%m/%d/%Y")),
    "Ada.l_7@mail.example.com": (
        "email",
        re.compile(r".*@mail\.example\.com").fullmatch,
    ),
}
NEAR_MISSES = [
    "4111111111111112",
    "2023-02-29",
    "1.2.3.256",
    "1.2.3.4.5",
    "666-45-6789",
    "x4111111111111111",
]
NEAR_MISSES += [
    "DE89370400440532013001",
    "1066-10-14",
    "version 2.0 of 1999",
    "a@b",
    "9" * 5_000,
    "a." * 5_000 + "@",
]


def pseudonymize_texts(spark, texts, key=KEY):
    rows_by_id = index_by_id(pseudonymize(documents(spark, texts), key))
    return {text: rows_by_id[doc_id] for doc_id, text in enumerate(texts)}


def format_mask(value):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", value)))


def test_feistel_network_is_a_permutation_reversible_with_key(spark):
    def digest(*parts):
        return hashlib.sha256(":".join(map(str, parts)).encode()).hexdigest()

    def decrypt(digits):
        for round_number in range(ROUNDS, 0, -1):
            seed = digest(
                digest(KEY),
                "tweak",
                *radices,
                round_number,
                *digits[1 - round_number % 2 :: 2],
            )
            for pos in range(round_number % 2, len(digits), 2):
                digits[pos] = (digits[pos] - int(digest(seed, pos)[:14], 16)) % radices[
                    pos
                ]
        return digits

    radices = [7, 10, 3]
    digits_df = table(
        spark,
        [(list(digits),) for digits in product(*map(range, radices))],
        "digits array<int>",
    )
    pairs = digits_df.select(
        "digits", feistel(F.col("digits"), F.lit(radices), F.lit("tweak"), KEY)
    ).collect()
    assert sorted(ciphertext for _, ciphertext in pairs) == sorted(
        plaintext for plaintext, _ in pairs
    )
    assert sum(plaintext == ciphertext for plaintext, ciphertext in pairs) < 6
    assert all(decrypt(ciphertext) == plaintext for plaintext, ciphertext in pairs)


def test_pseudonyms_are_valid_and_consistent_across_formats(spark):
    rows_by_text = pseudonymize_texts(
        spark,
        [*PII_CASES, "See: " + ", and ".join(PII_CASES) + ".", "2024-02-29T10:00"],
    )
    pseudonyms = {value: rows_by_text[value]["text"] for value in PII_CASES}
    for value, (kind, is_valid) in PII_CASES.items():
        assert (rows_by_text[value]["kinds"], rows_by_text[value]["n_replaced"]) == (
            kind,
            1,
        )
        assert (
            pseudonyms[value] != value
            and format_mask(pseudonyms[value]) == format_mask(value)
            and is_valid(pseudonyms[value])
        )

    *_, combined_row, timestamp_row = rows_by_text.values()
    assert combined_row["text"] == "See: " + ", and ".join(
        pseudonyms.values()
    ) + "." and combined_row["n_replaced"] == len(PII_CASES)
    assert timestamp_row["text"] == pseudonyms["2024-02-29"] + "T10:00"
    assert (
        pseudonyms["4111-1111-1111-1111"].replace("-", "")
        == pseudonyms["4111111111111111"]
    )
    assert re.findall(r"\d+", pseudonyms["+1 (202) 555-0143"])[1:] == pseudonyms[
        "202-555-0143"
    ].split("-")
    assert pseudonyms["29.02.2024"].split(".")[::-1] == pseudonyms["2024-02-29"].split(
        "-"
    )
    assert all(
        row["text"] != pseudonyms[value]
        for value, row in pseudonymize_texts(
            spark, list(PII_CASES), "another key"
        ).items()
    )


def test_distinct_values_get_distinct_pseudonyms(spark):
    dates = [str(date(1800, 1, 1) + timedelta(days)) for days in [*range(800), 146_096]]
    ip_addresses = [f"1.2.3.{octet}" for octet in range(256)]
    ((_, row),) = pseudonymize_texts(spark, [" ".join(dates + ip_addresses)]).items()
    assert (
        len(set(row["text"].split())) == row["n_replaced"] == len(dates + ip_addresses)
    )


def test_non_pii_text_and_edge_case_rows_are_unchanged(spark):
    docs_df = with_duplicate_and_null_rows(
        documents(
            spark, [*EDGE_CASE_TEXTS, *NEAR_MISSES, random_text(1, 50_000) + " 1"]
        )
    )
    assert as_multiset(records(with_pseudonyms(docs_df, KEY))) == as_multiset(
        records(docs_df)
    )
    assert pseudonymize(documents(spark, []), KEY).count() == 0


def test_query_plan_has_no_shuffle_python_udf_or_plaintext_key(
    spark, data_root, capsys
):
    pseudonymize(
        spark.read.parquet(f"{data_root}/sf0.001/documents.parquet"), KEY
    ).explain()
    assert not re.search(f"Exchange|Python|Arrow|{KEY}", capsys.readouterr().out)
