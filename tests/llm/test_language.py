"""Test rank-order language profiles against a reference implementation and check accuracy on held-out documents."""

import re
import zlib
from collections import Counter

import pytest

from tests.llm.support import (
    to_row_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    stored_rows,
)
from wardlake.llm.language import identify_languages, learn_profiles
from wardlake.llm.reports import language_predictions

ALPHABETS = {"aa": "aeinorst", "bb": "aeklmuvw", "cc": "абвгдеёж"}
TRAINING_ROWS = [
    (doc_id, generate_text(doc_id, 400, alphabet), lang)
    for lang, alphabet in ALPHABETS.items()
    for doc_id in range(3)
]


def build_ngram_profile(text, size):
    padded_words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    counts = Counter(
        word[start : start + n]
        for word in padded_words
        for n in (1, 2, 3)
        for start in range(len(word) - n + 1)
    )
    return sorted(
        counts.keys() - {" "}, key=lambda ngram: (-counts[ngram], len(ngram), ngram)
    )[:size]


def expected_language_score(text, lang):
    lang_profile = build_ngram_profile(
        " ".join(row[1] for row in TRAINING_ROWS if row[2] == lang), 100
    )
    doc_profile = build_ngram_profile(text, 40)
    distance = sum(
        abs(lang_profile.index(ngram) - rank) if ngram in lang_profile else 100
        for rank, ngram in enumerate(doc_profile)
    )
    return 1 - distance / (100 * len(doc_profile))


@pytest.mark.parametrize("languages_at_once", [1, 256])
def test_out_of_place_distance(spark, languages_at_once):
    texts = [
        generate_text(9, n_words, alphabet).title()
        for alphabet in ALPHABETS.values()
        for n_words in (2, 200)
    ] + ["zzz"]
    profiles = learn_profiles(
        documents(spark, [*TRAINING_ROWS, (9, "unlabelled", None), (9, "123", "dd")]),
        100,
    )
    predictions_df = identify_languages(
        documents(spark, enumerate(texts)), profiles, 40, languages_at_once
    )
    assert predictions_df.count() == len(texts)
    for doc_id, lang, score in to_row_multiset(predictions_df):
        assert lang == max(
            ALPHABETS,
            key=lambda candidate: expected_language_score(texts[doc_id], candidate),
        )
        assert score == pytest.approx(expected_language_score(texts[doc_id], lang))


def test_only_texts_without_letters_are_undetermined(spark):
    predictions = to_row_multiset(
        identify_languages(
            documents(spark, make_edge_case_rows()),
            learn_profiles(documents(spark, TRAINING_ROWS)),
        )
    )
    expected = Counter(
        (doc_id, not any(map(str.isalpha, text or "")))
        for doc_id, text in make_edge_case_rows()
    )
    assert (
        Counter((doc_id, lang == "und") for doc_id, lang, _ in predictions.elements())
        == expected
    )
    assert all(0 <= score <= 1 for *_, score in predictions)


def test_language_is_undetermined_without_training_labels(spark):
    docs = documents(spark, [(1, "some words", None)])
    assert to_row_multiset(identify_languages(docs, learn_profiles(docs))) == Counter(
        [(1, "und", 0.0)]
    )


def test_held_out_accuracy(spark, medium_dir):
    labels = dict(stored_rows(medium_dir, "documents", "doc_id", "lang"))
    predictions = to_row_multiset(language_predictions(spark, medium_dir))
    assert {row[:2] for row in predictions} == {
        (doc_id, zlib.crc32(b"%d" % doc_id) % 3 == 1) for doc_id in labels
    }
    is_correct = [
        lang == labels[doc_id] for doc_id, held_out, lang, _ in predictions if held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
