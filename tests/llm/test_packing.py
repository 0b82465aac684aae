"""Test that packing preserves all tokens, places chunks contiguously and uses a near-minimal number of sequences."""

import math
import random
import zlib
from collections import Counter

import pytest

from tests.llm.support import (
    to_row_multiset,
    documents,
    encode_with_library,
    make_edge_case_rows,
    stored_rows,
)
from tests.llm.test_token_shards import WORD_BPE, as_bytes
from wardlake.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from wardlake.llm.packing_plan import plan_sequences
from wardlake.llm.reports import packed_pieces
from wardlake.llm.tokenizing import read_tokenizer


def count_planned_sequences(length_counts, capacity):
    plan = plan_sequences(length_counts, capacity)
    planned_counts = Counter()
    for layout in plan:
        assert sum(layout.pieces.elements()) <= capacity and layout.sequences > 0
        planned_counts.update(
            {
                length: count * layout.sequences
                for length, count in layout.pieces.items()
            }
        )
    assert planned_counts == length_counts
    return sum(layout.sequences for layout in plan)


def expected_pieces(rows, capacity):
    for (doc_id, _), token_ids in zip(
        rows, encode_with_library(WORD_BPE, [text for _, text in rows], 1)
    ):
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), as_bytes(chunk)


def assert_tightly_packed(packed_df, capacity):
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(
        to_row_multiset(packed_df, "sequence_id", "offset", "length").elements()
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity and set(sequence_lengths) == set(
        range(len(sequence_lengths))
    )
    assert len(sequence_lengths) <= math.ceil(sequence_lengths.total() / capacity) + 1


def test_plan_finds_exact_packing_missed_by_best_fit():
    assert count_planned_sequences({51: 6, 27: 6, 26: 6, 23: 12}, 100) == 9


def test_plan_does_not_exceed_available_chunk_counts():
    assert count_planned_sequences({4: 1, 3: 1, 2: 2}, 10) == 2


def test_plan_scales_to_large_chunk_counts():
    assert (
        count_planned_sequences({5: 10**12, 3: 10**12, 2: 10**12, 10: 7}, 10)
        == 10**12 + 7
    )


@pytest.mark.parametrize("seed", range(20))
def test_plan_is_near_optimal_for_random_lengths(seed):
    rng = random.Random(seed)
    lengths = [
        min(256, math.ceil(rng.lognormvariate(3.8, 0.8)))
        for _ in range(rng.randrange(1, 3000))
    ]
    assert (
        count_planned_sequences(Counter(lengths), 256) <= 1.005 * sum(lengths) / 256 + 2
    )


def test_edge_case_rows_round_trip_through_packing(spark):
    rows = make_edge_case_rows() + [
        (100 + i, "a flood of one length") for i in range(300)
    ]
    packed_df = pack_chunks(
        tokenize_and_chunk(documents(spark, rows), read_tokenizer(WORD_BPE), 1, 301),
        301,
    )
    assert to_row_multiset(
        packed_df, "doc_id", "piece", "start", "length", "ids"
    ) == Counter(expected_pieces(rows, 301))
    assert_tightly_packed(packed_df, 301)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for doc_id, sequence_id, offset, token_bytes in to_row_multiset(
        packed_df, "doc_id", "sequence_id", "offset", "ids"
    ):
        sequence = sequences[sequence_id]
        assert (
            sequence.ids[4 * offset :].startswith(token_bytes)
            and sequence.doc_ids[sequence.offsets.index(offset)] == doc_id
        )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError):
        pack_chunks(spark.createDataFrame([(length,)], "length long"), 10)


def test_report_matches_reference(spark, small_dir):
    packed_df = packed_pieces(spark, small_dir)
    expected_chunks = expected_pieces(
        stored_rows(small_dir, "documents", "doc_id", "text"), 4096
    )
    assert to_row_multiset(packed_df.drop("sequence_id", "offset")) == Counter(
        (*fields, zlib.crc32(token_bytes)) for *fields, token_bytes in expected_chunks
    )
    assert_tightly_packed(packed_df, 4096)
