"""Tests for reading and writing CSV files that span multiple blocks. The malformed records are synthetic."""

import codecs
import random
import re

import pytest

from strata.schemas import FILE_RECORDS
from strata.session import create_local_dataframe
from strata.sources import csv_files, lines
from strata.sources.csv_files import read_files, write_records
from tests.support import read_file_bytes, session_with, values


def session_with_block_size(spark, block_bytes):
    settings = {
        "spark.sql.files.maxPartitionBytes": block_bytes,
        "spark.sql.files.openCostInBytes": 0,
        "spark.sql.files.minPartitionNum": 1,
    }
    return session_with(spark, settings)


def read_records_by_file(spark, *paths):
    """Return an ordered list of records for each file."""
    paths = list(map(str, paths))
    records_df = lines.with_file_numbers(read_files(spark, paths).records, paths)
    rows = values(records_df, "file_no", "record_id", "record_text")
    return [
        [text for file_no, _, text in rows if file_no == i] for i in range(len(paths))
    ]


def random_records(rng, count):
    def random_field():
        text = "".join(
            rng.choices(["ab", ",", '""', "\n", "\n\n", "\\", "é"], k=rng.randrange(6))
        )
        return rng.choice([f'"{text}"', "plain", ""])

    return [
        ",".join(random_field() for _ in range(rng.randrange(1, 4)))
        for _ in range(count)
    ]


def write_lines(path, texts, line_ending="\n"):
    path.write_bytes("".join(text + line_ending for text in texts).encode())
    return path


@pytest.mark.parametrize(
    ("block_bytes", "broadcast"), [(41, 10**6), (200, 0), (10**6, 10**6)]
)
def test_records_are_independent_of_block_size_and_broadcast_limit(
    spark, tmp_path, monkeypatch, block_bytes, broadcast
):
    monkeypatch.setattr(csv_files, "MAX_BROADCAST_NUMBERS", broadcast)
    rng = random.Random(block_bytes)
    multi_block_record = 'x,"' + "no quote here\n" * 40 + '",y'
    files = [
        random_records(rng, 80),
        [],
        [multi_block_record, *random_records(rng, 40)],
        ["", "last"],
    ]
    paths = [
        write_lines(tmp_path / f"{i}.csv", ['"two\nlines",b', *texts])
        for i, texts in enumerate(files)
    ]
    assert (
        read_records_by_file(session_with_block_size(spark, block_bytes), *paths)
        == files
    )


@pytest.mark.parametrize("block_bytes", [9, 10**6])
def test_stray_or_unclosed_quote_does_not_corrupt_other_records(
    spark, tmp_path, block_bytes
):
    texts = [
        '5" tube,a',
        "b,c",
        '"d\ne",f',
        'g",h',
        "i,j",
        '"never closed,k',
        "l,m",
        'n,"o\np"',
        '"q',
        "r",
    ]
    assert read_records_by_file(
        session_with_block_size(spark, block_bytes),
        write_lines(tmp_path / "f.csv", ["h", *texts]),
    ) == [texts]


def test_field_can_span_many_blocks(spark, tmp_path):
    texts = ['a,"' + "".join(f"{i},b\n" for i in range(100_000)) + '",c', "d,e"]
    assert read_records_by_file(
        session_with_block_size(spark, 20_000),
        write_lines(tmp_path / "f.csv", ["h", *texts]),
    ) == [texts]


def test_single_line_records_are_read_without_python_udf_or_shuffle(
    spark, tmp_path, capsys
):
    read_files(
        spark, [str(write_lines(tmp_path / "f.csv", ["h", "a", '"b\nc"']))]
    ).records.explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan text") == 1 and not re.search(
        "Python|Arrow|Exchange hash", plan
    )


def test_record_id_is_starting_line_number(spark, tmp_path):
    path = write_lines(tmp_path / "f.csv", ["header", "a", '"b\n\nc"', "d"])
    assert values(
        read_files(session_with_block_size(spark, 5), [str(path)]).records, "record_id"
    ) == [(2,), (3,), (6,)]


def test_paths_are_not_globbed_and_may_repeat(spark, tmp_path):
    glob_like_path = write_lines(tmp_path / "año [1] *{a,b} 100%.csv", ["h", "odd"])
    plain_path = write_lines(tmp_path / "año 1 a 100%.csv", ["h", "plain"])
    assert read_records_by_file(spark, glob_like_path, plain_path, glob_like_path) == [
        ["odd"],
        ["plain"],
        ["odd"],
    ]


def test_headers_of_any_size_follow_record_quoting_rules(spark, tmp_path):
    headers = [
        "",
        "a,b",
        ",".join(['"é\né"'] * 2_000),
        "a" * 2**21,
        'a,tube 5"',
        '"never closed',
    ]
    paths = [
        str(write_lines(tmp_path / f"{i}.csv", [text, "x" * 2**21]))
        for i, text in enumerate(headers)
    ]
    headers_df = lines.with_file_numbers(
        read_files(session_with_block_size(spark, 2**20), paths).headers, paths
    )
    assert values(headers_df, "file_no", "header_line") == list(enumerate(headers))


def test_files_are_written_in_record_order(spark, tmp_path):
    spark = session_with(spark, {"spark.sql.adaptive.enabled": "false"})
    rng = random.Random(1)
    texts = random_records(rng, 100)
    rows = [(7 * i - 50, 1, text or None) for i, text in enumerate(texts)] + [
        (1, 3, "no header"),
        (2, 9, "no file"),
    ]
    unordered_df = create_local_dataframe(
        spark, rng.sample(rows, len(rows)), FILE_RECORDS
    )
    write_records(
        {1: "h", 2: "alone", 3: None},
        unordered_df,
        str(tmp_path),
        {1: "a/1.csv", 2: "2.csv", 3: "3.csv"},
    )

    assert read_file_bytes(tmp_path / "a/1.csv").decode() == "".join(
        f"{text}\n" for text in ["h", *texts]
    )
    assert (
        read_file_bytes(tmp_path / "2.csv"),
        read_file_bytes(tmp_path / "3.csv"),
    ) == (b"alone\n", b"")
    assert (tmp_path / "a/1.csv").is_dir() and (tmp_path / "2.csv").is_dir()
    assert read_records_by_file(spark, tmp_path / "a/1.csv") == [texts]


@pytest.mark.parametrize("block_bytes", [32, 10**6])
def test_copy_files_preserves_bytes_and_always_writes_part_files(
    spark, tmp_path, block_bytes
):
    contents = {
        "marked.csv": codecs.BOM_UTF8 + b"a,b\r\n" * 20 + b"no line end",
        "latin.csv": "año\n\n".encode("latin-1") * 20,
        "blank.csv": b"\n",
        "mark.csv": codecs.BOM_UTF8,
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    sources = {name: str(tmp_path / name) for name in contents}
    lines.copy_files(
        session_with_block_size(spark, block_bytes), str(tmp_path / "copies"), sources
    )
    assert all(
        (tmp_path / "copies" / name / "00000000.part").exists() for name in contents
    )
    assert {
        name: read_file_bytes(tmp_path / "copies" / name) for name in contents
    } == contents
    assert not list((tmp_path / "copies").glob("_staging*"))
