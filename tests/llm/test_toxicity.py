"""Test the toxicity classifier's held-out accuracy and counterfactual fairness. The insults are synthetic."""

import random

import pyarrow as pa
import pytest

from strata.llm.identity_terms import IdentitySwap
from strata.llm.queries import toxicity_scores
from strata.llm.toxicity import THRESHOLD, drop_toxic, score_toxicity, train_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    random_text,
    stored,
    table,
    with_duplicate_and_null_rows,
    words,
)
from tests.support import records, values

LABEL_SCHEMA = "doc_id bigint, toxic int"


def biased_examples(spark):
    """Return documents and labels where two identity terms appear only alongside insults, many of which occur just once."""
    rng = random.Random(1)
    filler = words(1, 60)
    examples = []
    for doc_id in range(600):
        is_toxic = doc_id % 3 == 0
        noun = (
            rng.choice(["blockhead", "nitwit", random_text(doc_id + 9, 1)])
            if is_toxic
            else "neighbour"
        )
        identity_term = rng.choice(
            ["gay", "muslim"]
            if is_toxic
            else ["straight", "christian", "tall", "local"]
        )
        examples.append(
            (
                f"That {identity_term} {noun} {' '.join(rng.sample(filler, 6))}.",
                int(is_toxic),
            )
        )
    labels_df = table(
        spark,
        [(doc_id, label) for doc_id, (_, label) in enumerate(examples)],
        LABEL_SCHEMA,
    )
    return documents(spark, [text for text, _ in examples]), labels_df


def test_swaps_change_only_whole_identity_terms():
    swap = IdentitySwap([("deaf", "blind", "elderly")])
    (sentence,) = swap.sentences("It was deafening. A Deaf poet spoke!")
    counterfactuals = {swap.swapped(sentence, choice) for choice in range(-2, 4)}
    assert counterfactuals == {" a blind poet spoke", " a elderly poet spoke"}


def test_counterfactual_pairing_prevents_false_positives_on_neutral_mentions(spark):
    baseline_model, paired_model = (
        train_toxicity(*biased_examples(spark), pairing=pairing)
        for pairing in (0.0, 1.0)
    )
    neutral_texts = pa.array(
        ["My friend is gay.", "A muslim family lives here.", "My friend is straight."]
    )
    toxic_texts = pa.array(
        ["You gay blockhead", "You christian blockhead", "What a “NITWIT”"]
    )
    assert (baseline_model.score(neutral_texts)[:2] > THRESHOLD).all()
    assert (paired_model.score(neutral_texts) < THRESHOLD).all() and (
        paired_model.score(toxic_texts) > THRESHOLD
    ).all()
    assert paired_model.score(neutral_texts)[0] == pytest.approx(
        paired_model.score(neutral_texts)[2], abs=0.05
    )


@pytest.mark.parametrize(("scale", "least_f1"), [("sf0.01", 0.7), ("sf0.1", 0.9)])
def test_held_out_f1_meets_minimum(spark, data_root, scale, least_f1):
    scores = index_by_id(toxicity_scores(spark, f"{data_root}/{scale}"))
    labeled_rows = [
        (scores[row["doc_id"]], row["toxic"])
        for row in stored(data_root, scale, "labels")
    ]
    prediction_label_pairs = [
        (row["predicted"], label) for row, label in labeled_rows if row["held_out"]
    ]
    assert (
        2 * prediction_label_pairs.count((1, 1)) / sum(map(sum, prediction_label_pairs))
        >= least_f1
    )


def test_handles_edge_case_rows_and_detects_insult_at_end_of_long_text(spark):
    docs_df, labels_df = biased_examples(spark)
    edge_case_labels_df = table(
        spark, [(None, 1), (1, None), (0, 1), (10**9, 1)], LABEL_SCHEMA
    )
    model = train_toxicity(
        with_duplicate_and_null_rows(docs_df),
        labels_df.union(edge_case_labels_df),
        max_examples=300,
    )
    long_text = "Have a nice day. " * 200_000
    docs_df = documents(spark, [long_text + "nitwit", long_text, *EDGE_CASE_TEXTS])
    assert values(score_toxicity(docs_df, model), "doc_id", "predicted") == [
        (doc_id, int(doc_id == 0)) for doc_id in range(docs_df.count())
    ]
    non_toxic_df = drop_toxic(with_duplicate_and_null_rows(docs_df), model)
    assert (
        non_toxic_df.columns == docs_df.columns
        and non_toxic_df.count() == 4 * docs_df.count() - 3
    )
    assert score_toxicity(documents(spark, []), model).count() == 0


@pytest.mark.parametrize("labels", [[], [(3, 0), (4, 0)]])
def test_scores_are_near_zero_without_toxic_training_examples(spark, labels):
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    scored_rows = records(
        score_toxicity(
            docs_df, train_toxicity(docs_df, table(spark, labels, LABEL_SCHEMA))
        )
    )
    assert len(scored_rows) == len(EDGE_CASE_TEXTS) and all(
        0 <= row["score"] < 0.05 for row in scored_rows
    )
