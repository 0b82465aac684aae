"""Test SimHash grouping against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    ascii_lower,
    to_row_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    stored_rows,
    split_on_whitespace,
)
from wardlake.llm import simhash
from wardlake.llm.reports import simhash_components


def fingerprint(text):
    words = split_on_whitespace(ascii_lower(text))
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def expected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def expected_near_duplicate_pairs(fingerprints):
    return [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if ((left ^ right) % 2**64).bit_count() <= 4
    ]


def expected_groups(rows):
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    distinct_fingerprints = {fp for _, fp in doc_fingerprints}
    components = expected_components(
        distinct_fingerprints, expected_near_duplicate_pairs(distinct_fingerprints)
    )

    def get_min_doc_id(component):
        return min(
            (
                doc_id
                for doc_id, fp in doc_fingerprints
                if fp in component and doc_id is not None
            ),
            default=None,
        )

    return Counter(
        (doc_id, fp, get_min_doc_id(components[fp])) for doc_id, fp in doc_fingerprints
    )


def test_masks_cover_all_differences_within_hamming_radius():
    masks = simhash.covering_masks(simhash.covering_pattern(4)).view(np.uint64)
    differences = np.array(
        [sum(bits) for bits in combinations([1 << bit for bit in range(64)], 4)],
        np.uint64,
    )
    assert np.any([differences & mask == 0 for mask in masks], axis=0).all()
    assert len(masks) == 31 and np.bitwise_count(masks).min() >= 30


def test_groups_match_reference_on_edge_cases(spark):
    long_text = generate_text(9, 2000)
    rows = make_edge_case_rows() + [
        (100 + n, f"{long_text} {generate_text(n, n)}") for n in range(0, 60, 3)
    ]
    actual = to_row_multiset(
        simhash.near_duplicate_groups(documents(spark, rows)),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert Counter(
        (doc_id, fp % 2**64, component_id)
        for doc_id, fp, component_id in actual.elements()
    ) == expected_groups(rows)


def test_splitting_oversized_buckets_preserves_components(spark):
    rng = random.Random(1)
    variable_bits = [1 << bit for bit in rng.sample(range(63), 18)]
    cluster = {
        -123456789 ^ sum(rng.sample(variable_bits, rng.randint(0, 9)))
        for _ in range(260)
    }
    fingerprints = sorted(cluster | {rng.getrandbits(63) for _ in range(20)})
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint long"
    )
    edges = to_row_multiset(
        simhash.build_fingerprint_edges(fingerprints_df, bucket_limit=32)
    )
    assert expected_components(fingerprints, edges) == expected_components(
        fingerprints, expected_near_duplicate_pairs(fingerprints)
    )


def test_small_buckets_emit_edges_only_within_hamming_radius(spark):
    distant_fingerprint = 0x0F0F_0F0F_0F0F_0F00
    pairs_at_radius = [(0, 0b1111), (-(2**63) + 0b111 + (0xFFFF << 24), 0xFFFF << 24)]
    fingerprints = [
        *pairs_at_radius[0],
        *pairs_at_radius[1],
        distant_fingerprint,
        distant_fingerprint + 0b11111,
    ]
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint long"
    )
    assert set(
        to_row_multiset(simhash.build_fingerprint_edges(fingerprints_df))
    ) == set(pairs_at_radius)


def test_rejects_too_small_bucket_limit(spark):
    with pytest.raises(ValueError):
        simhash.build_fingerprint_edges(
            spark.range(1).toDF("fingerprint"), bucket_limit=4
        )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text_a = generate_text(1, 80)
    text_b = generate_text(2, 80)
    text_c = generate_text(3, 80)
    rows = [
        (5, text_a),
        (3, text_a.upper()),
        (None, text_a),
        (7, text_b),
        (7, text_b),
        (None, text_c),
        (8, None),
        (9, " "),
        (3, "x"),
    ]
    deduplicated_df = simhash.drop_near_duplicates(documents(spark, rows))
    assert to_row_multiset(deduplicated_df, "doc_id", "text") == Counter(
        [(3, text_a.upper()), (7, text_b), (None, text_c), (8, None), (3, "x")]
    )


def test_report_matches_reference(spark, small_dir):
    expected = expected_groups(stored_rows(small_dir, "documents", "doc_id", "text"))
    expected_hex = Counter(
        (doc_id, f"{fp:016x}", component_id) for doc_id, fp, component_id in expected
    )
    assert to_row_multiset(simhash_components(spark, small_dir)) == expected_hex
