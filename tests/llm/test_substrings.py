"""Test seed-and-extend substring deduplication against a brute-force index of all sliding windows."""

import random
from collections import Counter

import pytest

from tests.llm.support import (
    to_row_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    sha256,
    stored_rows,
    split_on_whitespace,
)
from wardlake.llm.reports import repeated_passage_removal
from wardlake.llm.substrings import find_duplicate_spans, remove_duplicate_spans


def expected_removal(rows, width):
    """Yield each document's ID, word count, removed word count and remaining text."""

    def get_windows(doc_id, words):
        starts = range(len(words) - width + 1) if doc_id is not None else []
        return [(start, tuple(words[start : start + width])) for start in starts]

    min_doc_id_by_window = {}
    for doc_id, text in rows:
        for _, window in get_windows(doc_id, split_on_whitespace(text)):
            min_doc_id_by_window[window] = min(
                doc_id, min_doc_id_by_window.get(window, doc_id)
            )
    for doc_id, text in rows:
        words = split_on_whitespace(text)
        duplicate_starts = [
            start
            for start, window in get_windows(doc_id, words)
            if min_doc_id_by_window[window] < doc_id
        ]
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        yield doc_id, len(words), len(removed_indices), " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )


def assert_removal(spark, rows, width, anchor_words):
    actual = to_row_multiset(
        remove_duplicate_spans(documents(spark, rows), width, anchor_words),
        "doc_id",
        "n_words",
        "n_removed",
        "text",
    )
    normalized = Counter(
        (*fields, " ".join(split_on_whitespace(text)))
        for *fields, text in actual.elements()
    )
    assert normalized == Counter(expected_removal(rows, width))


def test_removal_handles_edge_cases_and_length_threshold(spark):
    passage = [f"p{i}" for i in range(50)]
    rows = make_edge_case_rows() + [
        (100, " ".join(passage)),
        (101, "before " + "\n\t".join(passage) + " after"),
        (102, " ".join(passage[:49]) + " other"),
        (103, "la " * 70),
    ]
    assert_removal(spark, rows, 50, 16)


@pytest.mark.parametrize("width, anchor_words", [(9, 2), (6, 6)])
def test_removal_handles_hot_anchors_from_two_word_vocabulary(
    spark, as_if_large, width, anchor_words
):
    rng = random.Random(width)
    rows = [
        (rng.randrange(60), " ".join(rng.choices("ab", k=rng.randrange(30))))
        for _ in range(50)
    ]
    assert_removal(spark, rows, width, anchor_words)


def test_duplicate_span_is_maximal_and_references_source(spark):
    passage = generate_text(1, 400)
    docs_df = documents(
        spark, [(1, f"A B C {passage} D"), (2, f" E\n{passage}\n\nF  G ")]
    )
    assert to_row_multiset(find_duplicate_spans(docs_df).drop("text_hash")) == Counter(
        [(2, 1, 401, 1, 3)]
    )
    assert (2, " E\nF  G ") in to_row_multiset(
        remove_duplicate_spans(docs_df), "doc_id", "text"
    )


def test_report_matches_reference(spark, medium_dir):
    expected = expected_removal(
        stored_rows(medium_dir, "documents", "doc_id", "text"), 50
    )
    expected_hashed = Counter(
        (*fields, sha256(remaining_text)) for *fields, remaining_text in expected
    )
    assert (
        to_row_multiset(repeated_passage_removal(spark, medium_dir)) == expected_hashed
    )
