"""Test winnowing-based contamination detection against a brute-force n-gram lookup."""

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tests.faults import measuring_joins
from tests.llm.support import (
    ascii_lower,
    to_row_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    sha256,
    stored_rows,
)
from wardlake.llm.corpus import checkpoint_to_storage
from wardlake.llm.decontamination import find_contamination
from wardlake.llm.reports import benchmark_overlap


def split_normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def expected_hits(rows, items, window_words=10):
    """Yield each row's document ID, word count, matched word count and matching benchmark item IDs."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_normalized_words(text)
        for start in range(max(len(words) - window_words + 1, 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + window_words])].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = split_normalized_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_item_ids - {None})
        )


def run_contamination_check(spark, rows, items, **options):
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    return find_contamination(documents(spark, rows), benchmark_df, **options)


def assert_hits(spark, rows, items, **options):
    actual_df = run_contamination_check(spark, rows, items, **options).withColumn(
        "items", F.array_join("item_ids", ",")
    )
    expected = Counter(
        (*fields, ",".join(item_ids))
        for *fields, item_ids in expected_hits(rows, items)
    )
    assert to_row_multiset(actual_df, "doc_id", "n_words", "n_hit", "items") == expected


def test_matches_edge_case_rows_against_items_of_varying_length(spark):
    words = generate_text(1, 120).split()
    items = [
        (length, " ".join(words[8 * length : 9 * length]).upper())
        for length in range(1, 13)
    ]
    items += [
        (20, None),
        (21, "..."),
        (None, "two, words"),
        (22, "la " * 12),
        (22, "la " * 12),
        (23, "日本語のテキスト"),
    ]
    assert_hits(spark, make_edge_case_rows(), items)


def test_matches_two_word_vocabulary_with_saturated_bitmap_filter(spark, as_if_large):
    rng = random.Random(0)
    rows = [
        (doc_id, "-".join(rng.choices("aB", k=rng.randrange(40))))
        for doc_id in range(40)
    ]
    items = [
        (item_id, " ".join(rng.choices("Ab", k=rng.randrange(8, 16))))
        for item_id in range(12)
    ]
    assert_hits(spark, rows, items, gram_words=3, bitmap_bytes=8)


def test_spans_cover_full_passages_and_ignore_nine_word_matches(spark):
    item_words = [f"w{i}" for i in range(30)]
    text = " ".join(
        ["x", *item_words[:25], "y", *item_words[:9], "z", *item_words[20:]]
    )
    spans = (
        run_contamination_check(spark, [(1, text)], [(1, " ".join(item_words))])
        .first()
        .spans
    )
    assert list(map(tuple, spans)) == [(1, 26), (37, 47)]


def test_shared_passage_joins_once_per_document_item_pair(spark):
    n_rows = 80
    shared_passage = " ".join(f"w{i}" for i in range(60))
    rows, items = (
        [(i, f"{shared_passage} {side}{i}") for i in range(n_rows)]
        for side in ("doc", "item")
    )
    with measuring_joins(spark) as join_row_counts:
        actual_df = checkpoint_to_storage(run_contamination_check(spark, rows, items))
    assert to_row_multiset(actual_df.select("n_hit", F.size("item_ids"))) == {
        (60, n_rows): n_rows
    }
    assert max(join_row_counts) == n_rows * n_rows


def test_empty_benchmark(spark):
    assert_hits(spark, [(1, "some words")], [])


def test_report_matches_reference(spark, medium_dir):
    rows = stored_rows(medium_dir, "documents", "doc_id", "text")
    items = stored_rows(medium_dir, "benchmark", "item_id", "text")
    expected = Counter(
        (doc_id, n_words, n_hit, len(item_ids), sha256(",".join(item_ids)), n_hit > 0)
        for doc_id, n_words, n_hit, item_ids in expected_hits(rows, items)
    )
    assert to_row_multiset(benchmark_overlap(spark, medium_dir)) == expected
