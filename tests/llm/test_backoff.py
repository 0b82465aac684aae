"""Test Stupid Backoff scores against a recursive reference implementation."""

import math
from collections import Counter

import pytest

from tests.llm.support import (
    to_row_multiset,
    documents,
    make_edge_case_rows,
    stored_rows,
)
from tests.llm.test_decontamination import split_normalized_words
from wardlake.llm import backoff
from wardlake.llm.reports import backoff_scores


def expected_scores(rows, training_rows, order, own):
    counts = Counter()
    for _, text in training_rows:
        words = split_normalized_words(text)
        counts.update(
            tuple(words[start : start + n])
            for n in range(1, order + 1)
            for start in range(len(words) - n + 1)
        )
        counts[()] += len(words)

    def score(ngram):
        if not ngram:
            return 1 / max(counts[()] - own, 1)
        return (
            (counts[ngram] - own) / (counts[ngram[:-1]] - own)
            if counts[ngram] > own
            else 0.4 * score(ngram[1:])
        )

    for doc_id, text in rows:
        words = split_normalized_words(text)
        log10_score = math.fsum(
            math.log10(score(tuple(words[max(end - order, 0) : end])))
            for end in range(1, len(words) + 1)
        )
        yield doc_id, len(words), sum(
            counts[word,] <= own for word in words
        ), log10_score


def assert_scores(actual_df, expected):
    def sort_rows(rows):
        return sorted(rows, key=lambda row: (str(row[0]), *row[1:]))

    rows = to_row_multiset(
        actual_df, "doc_id", "n_words", "n_unseen", "log10_score"
    ).elements()
    assert sort_rows(rows) == [
        (*fields, pytest.approx(log10_score))
        for *fields, log10_score in sort_rows(expected)
    ]


def test_scores_match_hand_computed_example(spark):
    model = backoff.count_ngrams(documents(spark, [(1, "a b c"), (2, "A b, d b")]))
    scored_rows = (
        backoff.score_documents(documents(spark, [(1, "a b d c z"), (2, None)]), model)
        .orderBy("doc_id")
        .collect()
    )
    product = (2 / 7) * (2 / 2) * (1 / 2) * (0.4**2 / 7) * (0.4**3 / 7)
    assert tuple(scored_rows[0]) == (
        1,
        5,
        1,
        pytest.approx(math.log10(product)),
        pytest.approx(product ** (-1 / 5)),
    )
    assert tuple(scored_rows[1]) == (2, 0, 0, 0, None)


def test_scores_edge_case_rows_across_multiple_blocks(spark, monkeypatch):
    monkeypatch.setattr(backoff, "BLOCK_BYTES", 200)
    docs = documents(spark, make_edge_case_rows())
    actual_df = backoff.score_documents(
        docs, backoff.count_ngrams(docs, order=4, min_count=2), leave_one_out=True
    )
    assert_scores(
        actual_df,
        expected_scores(make_edge_case_rows(), make_edge_case_rows(), order=4, own=1),
    )


def test_empty_model_treats_all_words_as_unseen(spark):
    actual_df = backoff.score_documents(
        documents(spark, [(1, "a b")]),
        backoff.count_ngrams(documents(spark, []), order=2),
    )
    assert_scores(actual_df, expected_scores([(1, "a b")], [], order=2, own=0))


def test_report_matches_reference(spark, small_dir):
    rows = stored_rows(small_dir, "documents", "doc_id", "text")
    assert_scores(
        backoff_scores(spark, small_dir), expected_scores(rows, rows, order=3, own=1)
    )
