"""Test quality rules: base counts against a reference implementation, and verdicts against low-quality text and labels."""

import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    to_row_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    stored_rows,
    split_on_whitespace,
)
from tests.support import get_physical_plan
from wardlake.llm.quality import (
    drop_low_quality,
    jensen_shannon_distance,
    evaluate_quality,
)
from wardlake.llm.reports import quality_verdicts

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_base_counts(doc_id, text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_base_counts_match_reference_on_edge_case_rows(spark):
    distinct_words = [f"w{i}" for i in range(50)]
    half_repeated = distinct_words[:45] + distinct_words[:15]
    boundary_cases = [
        distinct_words[:49],
        distinct_words,
        half_repeated,
        [*half_repeated, "w15"],
        ["a"] * 3,
        ["a"] * 4,
    ]
    rows = make_edge_case_rows() + [
        (100 + i, " ".join(words)) for i, words in enumerate(boundary_cases)
    ]
    quality_df = evaluate_quality(documents(spark, rows))
    assert to_row_multiset(quality_df, *BASE_COLUMNS) == Counter(
        expected_base_counts(*row) for row in rows
    )
    assert set(to_row_multiset(quality_df, "base_failed", "kept")) <= {
        (True, False),
        (False, True),
        (False, False),
    }


def test_hash_collisions_are_not_counted_as_repeated_trigrams(spark):
    assert zlib.crc32(b"plumless") == zlib.crc32(b"buckeroo")
    rows = [
        (1, "a plumless b a buckeroo b"),
        (2, "a plumless b a buckeroo b c a plumless b"),
    ]
    assert to_row_multiset(
        evaluate_quality(documents(spark, rows)), "doc_id", "n_repeat_words"
    ) == Counter([(1, 0), (2, 6)])


def test_each_histogram_filter_drops_outliers(spark):
    rng = random.Random(0)
    no_common_words = " ".join(
        "".join(rng.choices("aeinorst", k=5)) for _ in range(400)
    )
    clean_rows = [(i, generate_text(i, 300), "aa") for i in range(20)]
    clean_rows += [(20 + i, generate_text(i, 300, "klmuvwyz"), "bb") for i in range(20)]
    low_quality_rows = [
        (50, generate_text(50, 300).upper(), "aa"),
        (51, generate_text(51, 300).replace(" ", "### "), "aa"),
        (52, no_common_words, "aa"),
        (53, generate_text(53, 300).upper(), None),
    ]
    borderline_rows = [
        (60, no_common_words[:360], "aa"),
        (61, no_common_words + " a", "rare"),
        (62, generate_text(62, 300), None),
    ]
    filtered_df = drop_low_quality(
        documents(spark, clean_rows + low_quality_rows + borderline_rows)
    )
    assert to_row_multiset(filtered_df, "doc_id", "text", "lang") == Counter(
        clean_rows + borderline_rows
    )


def test_filter_avoids_joining_verdicts_back_to_input(spark):
    rows = [(doc_id, generate_text(doc_id, 300), "aa") for doc_id in range(12)]
    filtered_df = drop_low_quality(
        documents(spark, [*rows, rows[0], (12, "too short", "aa")]).withColumn(
            "row", F.lit(7)
        )
    )
    assert to_row_multiset(filtered_df, "doc_id", "text", "lang", "row") == Counter(
        (*row, 7) for row in [*rows, rows[0]]
    )
    assert "hashpartitioning" not in get_physical_plan(
        filtered_df
    ) and "xxhash64" not in get_physical_plan(filtered_df)


def test_jensen_shannon_distance(spark):
    histogram_pairs = [
        ([1, 1], [5, 5]),
        ([1, 0], [0, 2]),
        ([1, 0], [1, 1]),
        ([0, 0], [1, 1]),
    ]
    distances = (
        spark.range(1)
        .select(
            *(
                jensen_shannon_distance(F.lit(left), F.lit(right))
                for left, right in histogram_pairs
            )
        )
        .first()
    )
    assert list(distances) == [
        0,
        1,
        pytest.approx(math.sqrt(1.5 - 0.75 * math.log2(3))),
        None,
    ]


def test_verdicts_agree_with_ground_truth_labels(spark, medium_dir):
    quality_df = quality_verdicts(spark, medium_dir)
    rows = stored_rows(medium_dir, "documents", "doc_id", "text")
    assert to_row_multiset(quality_df, *BASE_COLUMNS) == Counter(
        expected_base_counts(*row) for row in rows
    )
    labels = dict(stored_rows(medium_dir, "labels", "doc_id", "quality"))
    verdicts = to_row_multiset(quality_df.filter("not base_failed"), "doc_id", "kept")
    confusion_matrix = Counter(
        (labels.get(doc_id), is_kept) for doc_id, is_kept in verdicts
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.15 * confusion_matrix[0, False]
