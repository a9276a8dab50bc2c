"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
import re
import string
from functools import cache

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from strata.llm.tokens import default_vocabulary
from strata.session import create_local_dataframe
from tests.support import records

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "score count start end key hash tag weight label rank row words block bucket length ids pool kinds".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "a b",
    "A  b",
    "\x00",
    "é" * 70,
    "  İ ß 漢字 🙂\r\nend",
    "same same " * 40,
]


def table(spark, rows, schema):
    return create_local_dataframe(spark, rows, StructType.fromDDL(schema))


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def documents(spark, texts):
    """Build a DataFrame from texts (IDs start at 0) or an ID-to-text dict, adding `lang` and conflicting columns."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return with_conflicting_columns(
        table(spark, rows, "doc_id bigint, text string").withColumn("lang", F.lit("en"))
    )


def with_duplicate_and_null_rows(docs_df):
    """Return each document twice, plus one copy with a null `text` and one with a null `doc_id`."""
    null_variants = (
        docs_df.withColumn(name, F.lit(None).cast(docs_df.schema[name].dataType))
        for name in ("text", "doc_id")
    )
    return docs_df.union(docs_df).union(next(null_variants)).union(next(null_variants))


def index_by_id(df):
    rows = records(df)
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def words(seed, num_words):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        for _ in range(num_words)
    ]


def random_text(seed, num_words):
    return " ".join(words(seed, num_words))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def stored(data_root, scale, table_name):
    return pq.read_table(
        os.path.join(data_root, scale, f"{table_name}.parquet")
    ).to_pylist()


def load_document_texts(data_root, scale="sf0.001"):
    return [row["text"] for row in stored(data_root, scale, "documents")]


@cache
def _tokenizer(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


def encode_text(text, eos_token_id, path=None):
    return _tokenizer(path or default_vocabulary()).encode(
        text or "", add_special_tokens=False
    ).ids + [eos_token_id]


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()
