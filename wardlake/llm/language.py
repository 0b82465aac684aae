"""Language identification using rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams (n = 1 to 3) in the lowercased words of a text, with each word
padded by a space on both sides. A document is assigned the language whose profile has the smallest out-of-place
distance from its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from wardlake.llm.batches import Batches, Columns, map_texts
from wardlake.llm.corpus import (
    top_items_per_group,
    checkpoint_to_storage,
    select_texts,
    text_or_empty,
)

UNDETERMINED = "und"

# Each n-gram is packed into a single integer, using this many bits per code point.
CODE_POINT_BITS = 21

_LETTER_PATTERN = regex.compile(r"\p{L}")
_WORD_SEPARATOR_PATTERN = regex.compile(r"[^\p{L}\p{M} ]+")


def learn_profiles(labelled_docs: DataFrame, profile_size: int = 1000) -> DataFrame:
    """Return the most frequent ``ngrams`` per ``lang`` in rank order, counted over the full ``text`` of all rows.

    Rows with a null language or no letters are ignored, and duplicate rows are counted each time. Frequency ties are
    broken by n-gram length, then by code points.
    """

    def count_partition(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                lang_texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                ngrams, counts = _count_ngrams(" ".join(lang_texts.to_pylist()))
                yield {"lang": [lang] * len(ngrams), "ngram": ngrams, "count": counts}

    texts = labelled_docs.select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    ).dropna(subset="lang")
    partial_counts = map_texts(
        texts, count_partition, "lang string, ngram long, count long"
    )
    total_counts = partial_counts.groupBy("lang", "ngram").agg(
        F.sum("count").alias("count")
    )
    return checkpoint_to_storage(
        top_items_per_group(total_counts, "lang", "ngram", profile_size).toDF(
            "lang", "ngrams"
        )
    )


def identify_languages(
    docs: DataFrame,
    profiles: DataFrame,
    doc_profile_size: int = 300,
    languages_per_pass: int = 256,
) -> DataFrame:
    """Predict each row's language from its text alone, returning ``doc_id``, ``lang_pred`` and ``score``.

    Duplicate rows and rows with a null id are preserved. The score is 1 minus the out-of-place distance normalized by
    its maximum, which is reached when no n-gram is in the profile. Ties go to the language that sorts first. Texts with
    no letters get ``und`` with a score of 0, as do all texts if there are no profiles. Profiles are broadcast in groups
    of ``languages_per_pass``; each additional group requires another pass over the documents.
    """
    penalty = profiles.agg(F.max(F.size("ngrams"))).first()[0]
    profile_iter = profiles.orderBy("lang").toLocalIterator()
    scored_docs = select_texts(
        docs, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(-1.0).alias("score")
    )
    while languages := list(islice(profile_iter, languages_per_pass)):
        scored_docs = _update_language_predictions(
            scored_docs, languages, doc_profile_size, max(penalty, doc_profile_size)
        )
    return scored_docs.select(
        "doc_id", "lang_pred", F.greatest("score", F.lit(0.0)).alias("score")
    )


def _update_language_predictions(
    scored_docs: DataFrame, languages: list[Row], doc_profile_size: int, penalty: int
) -> DataFrame:
    """Update each document's current prediction if one of the given languages scores higher."""
    lang_codes = [language.lang for language in languages]
    profiles_bc = scored_docs.sparkSession.sparkContext.broadcast(
        [np.array(language.ngrams) for language in languages]
    )

    def score_partition(batches: Batches) -> Iterator[Columns]:
        # The last entry is a sentinel that keeps searchsorted results in bounds.
        vocab = np.unique(
            np.concatenate([*profiles_bc.value, [np.iinfo(np.int64).max]])
        )
        ranks = np.full((len(vocab), len(lang_codes)), 2 * penalty, np.int32)
        for lang_index, profile in enumerate(profiles_bc.value):
            ranks[np.searchsorted(vocab, profile), lang_index] = np.arange(len(profile))

        for batch in batches:
            predictions = batch["lang_pred"].to_pylist()
            scores = batch["score"].to_pylist()
            for row_index, text in enumerate(batch["text"].to_pylist()):
                if not _LETTER_PATTERN.search(text):
                    continue
                ngrams, counts = _count_ngrams(text)
                profile = ngrams[np.argsort(-counts, kind="stable")[:doc_profile_size]]
                indices = np.searchsorted(vocab, profile)
                rank_diffs = (
                    ranks[np.where(vocab[indices] == profile, indices, -1)]
                    - np.arange(len(profile))[:, None]
                )
                similarity = 1 - np.minimum(np.abs(rank_diffs), penalty).sum(axis=0) / (
                    penalty * len(profile)
                )
                if similarity.max() > scores[row_index]:
                    predictions[row_index], scores[row_index] = (
                        lang_codes[similarity.argmax()],
                        similarity.max(),
                    )
            yield {
                "doc_id": batch["doc_id"],
                "text": batch["text"],
                "lang_pred": predictions,
                "score": scores,
            }

    return map_texts(
        scored_docs,
        score_partition,
        "doc_id long, text string, lang_pred string, score double",
    )


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams of a text in ascending order, along with their counts."""
    padded = f" {_WORD_SEPARATOR_PATTERN.sub(' ', text.lower())} "
    unigrams = np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(np.int64)
    bigrams = unigrams[:-1] << CODE_POINT_BITS | unigrams[1:]
    trigrams = bigrams[:-1] << CODE_POINT_BITS | unigrams[2:]
    in_word = unigrams != ord(" ")
    ngrams = [
        unigrams[in_word],
        bigrams[in_word[:-1] | in_word[1:]],
        trigrams[in_word[1:-1]],
    ]
    return np.unique(np.concatenate(ngrams), return_counts=True)
