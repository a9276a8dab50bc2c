"""Test license span detection against a brute-force search and on edited notices."""

import re

import pytest

from strata.llm.license_templates import BASE_PHRASES, NOTICES, Template
from strata.llm.licenses import WORD, find_license_spans, scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    lower_ascii,
    random_text,
    load_document_texts,
    with_duplicate_and_null_rows,
)
from tests.support import values


def base_by_brute_force(text):
    words = re.findall(WORD, lower_ascii(text))
    phrases = [(template.text.split(), template.label) for template in BASE_PHRASES]
    matches = [
        (pos, label)
        for pos in range(len(words))
        for phrase, label in phrases
        if words[pos : pos + len(phrase)] == phrase
    ]
    positions = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(positions, default=None),
        max(positions, default=None),
        labels,
    )


def test_base_phrases_match_brute_force(spark, data_root):
    texts = [
        *EDGE_CASE_TEXTS,
        "CC-BY",
        "cc cc by by cc_by",
        "all rights\n\nRESERVED; GNU General Public License",
        "cc",
    ]
    texts += [
        "all rights reservedé",
        "all the rights reserved",
        "cc by",
        "cc by " * 3_000,
        "by all rights",
    ]
    texts += [
        random_text(1, 100_000) + " all rights reserved",
        *load_document_texts(data_root),
    ]
    result_df = scan_licenses(with_duplicate_and_null_rows(documents(spark, texts)))
    columns = "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"
    assert values(result_df, *columns) == [
        (doc_id, *base_by_brute_force(text)) for doc_id, text in enumerate(texts)
    ]


def test_license_names_extend_base_labels(spark):
    expected_by_text = {
        "Licensed under CC BY-NC 4.0.": ("cc-by,cc-by-nc", 1.0),
        "under the Apache License, Version 2.0": ("apache-2.0", 1.0),
        "under the Apache License, Version 1.1": ("", 0.0),
        None: ("", 0.0),
    }
    actual = index_by_id(scan_licenses(documents(spark, list(expected_by_text))))
    assert [
        (actual[doc_id]["labels"], actual[doc_id]["score"]) for doc_id in range(4)
    ] == list(expected_by_text.values())


def test_matches_edited_notices_across_alignment_diagonals(spark):
    (mit_template,) = (template for template in NOTICES if template.label == "mit")
    notice = re.findall(WORD, mit_template.text.lower())
    filler = random_text(1, 7).split()
    with_insertions = [*notice[:10], "two", "more", *notice[10:]]
    with_deletions = notice[:8] + notice[9:20] + notice[21:]
    with_substitutions = [
        "other" if pos in (3, 9, 15, 21, 26) else word
        for pos, word in enumerate(notice)
    ]
    word_lists = [
        notice,
        filler + with_insertions,
        filler + with_deletions + filler,
        with_substitutions,
        notice + notice,
        notice[2:],
    ]
    word_lists += [
        notice[:15],
        notice[15:] + notice[:15],
        [*notice[:10], *filler, *notice[10:]],
    ]
    spans_df = find_license_spans(
        documents(spark, [" ".join(words) for words in word_lists]), [mit_template]
    )
    size = len(notice)
    expected = [
        (0, 0, size, 0),
        (1, 7, size + 2, 2),
        (2, 7, size - 2, 2),
        (3, 0, size, 5),
        (4, 0, size, 0),
    ]
    expected += [(4, size, size, 0), (5, 0, size - 2, 2)]
    assert values(spans_df, "doc_id", "first_word", "n_words", "score") == [
        (*span, pytest.approx(1 - edits / size)) for *span, edits in expected
    ]


def test_handles_empty_input_and_rejects_template_without_words(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="no words"):
        scan_licenses(documents(spark, ["text"]), [Template("blank", "...")])
