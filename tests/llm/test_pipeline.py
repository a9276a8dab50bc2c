"""Test the pipeline end to end on a corpus with injected test cases. The card number is synthetic."""

import pytest

import corpus_pipeline
from strata.session import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    random_text,
    stored,
    encode_text,
    unpack_token_ids,
    with_duplicate_and_null_rows,
)
from tests.support import group_rows, records

CARD_NUMBER = "4111111111111111"


@pytest.fixture
def folder(data_root):
    return f"{data_root}/sf0.01"


def run_pipeline_stages(spark, docs_df, folder):
    return [
        docs_df := materialize(stage(spark, docs_df, folder), name)
        for name, stage in corpus_pipeline.STAGES
    ]


def test_each_stage_processes_previous_stage_output(spark, data_root, folder):
    benchmark_item = stored(data_root, "sf0.01", "benchmark")[0]["text"]
    original = random_text(1, 200)
    insults = " idiot moron stupid loser trash scum"
    texts = [
        original + insults,
        original,
        original + " indeed",
        f"{random_text(2, 50)} {benchmark_item}",
        f"Pay with {CARD_NUMBER}.",
    ]
    texts += [text for text in EDGE_CASE_TEXTS if text != "A  b"]
    docs_df = with_duplicate_and_null_rows(documents(spark, texts)).filter(
        "doc_id != 0 OR text IS NOT NULL OR doc_id IS NULL"
    )
    *filtered_dfs, packed_df = run_pipeline_stages(spark, docs_df, folder)

    all_doc_ids = set(range(len(texts)))
    assert all(df.columns == docs_df.columns for df in filtered_dfs)
    assert [
        all_doc_ids - {row["doc_id"] for row in records(df)} for df in filtered_dfs
    ] == [{0}, {0, 2}, *[{0, 2, 3}] * 2]
    final_texts = {
        doc_id: row["text"] for doc_id, row in index_by_id(filtered_dfs[-1]).items()
    }
    assert [
        doc_id for doc_id, text in final_texts.items() if text != texts[doc_id]
    ] == [4] and CARD_NUMBER not in final_texts[4]

    pieces_by_doc = group_rows(
        records(packed_df.orderBy("start")), lambda piece: piece["doc_id"]
    )
    token_ids = {
        doc_id: unpack_token_ids(b"".join(piece["ids"] for piece in pieces))
        for doc_id, pieces in pieces_by_doc.items()
    }
    assert token_ids == {
        doc_id: encode_text(text, 0) for doc_id, text in final_texts.items()
    }


def test_handles_empty_input(spark, folder):
    assert [
        df.count() for df in run_pipeline_stages(spark, documents(spark, []), folder)
    ] == [0] * 5


def test_full_pipeline_keeps_most_documents(spark, data_root, folder):
    retained_count = (
        corpus_pipeline.run(spark, folder).select("doc_id").distinct().count()
    )
    assert 0.6 < retained_count / len(stored(data_root, "sf0.01", "documents")) < 0.9
