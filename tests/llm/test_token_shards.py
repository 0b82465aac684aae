"""Test encoding against the tokenizers library, and lossless round trips through grammars and shard files."""

import json
import random
import zlib
from collections import Counter
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_row_multiset,
    documents,
    encode_with_library,
    make_edge_case_rows,
    generate_text,
    stored_rows,
)
from wardlake.llm import tokenizing
from wardlake.llm.grammar import MIN_PAIR_COUNT, compress
from wardlake.llm.reports import stored_token_ids
from wardlake.llm.token_shards import (
    Shard,
    read_token_range,
    read_token_shards,
    write_token_shards,
)

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def encode_to_lists(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_splitting_and_caching_preserve_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMORY_BYTES", 50_000)
    rng = random.Random(0)
    fragments = [
        *"   \n\n\t\r.,!'<=>|_/-1aZsßÉÿΣİ日😀\x00\x1c\x85\xa0\u0301\u0338\u1680\u180e\u2003\u2028\u3000\ufeff’"
    ]
    fragments += ["the", "'ll", "'S", "<|endoftext|>", "<|startoftext|>"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)
    ] + EDGE_CASE_TEXTS[1:]
    encoder = tokenizing.Encoder(tokenizing.read_tokenizer(name), end_id=7)
    batches = (
        encode_to_lists(encoder, texts[start : start + 500])
        for start in range(0, len(texts), 500)
    )
    assert list(chain(*batches)) == encode_with_library(name, texts, 7)
    assert encode_to_lists(encoder, ["", ""]) == [[7], [7]]


def test_unrecognized_tokenizer_falls_back_to_whole_text_encoding():
    tokenizer_config = json.loads(tokenizing.read_tokenizer(BYTE_BPE))
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    text = "First line.\nSecond, line"
    expected = Tokenizer.from_str(json.dumps(tokenizer_config)).encode(text).ids
    assert encode_to_lists(
        tokenizing.Encoder(json.dumps(tokenizer_config), 0), [text]
    ) == [[*expected, 0]]


SEQUENCES = {
    "one id": [5],
    "a run": [3] * 5001,
    "a period": [1, 2, 3] * 2000,
    "few ids": random.Random(0).choices(range(4), k=20_000),
    "no repeats": range(3000),
    "wide symbols": [*range(70_000), *[100_000, 7, 8] * 9000],
}


@pytest.mark.parametrize("name", SEQUENCES)
def test_grammar_decodes_arbitrary_ranges(name):
    ids = np.array(SEQUENCES[name], np.uint32)
    rng = random.Random(1)
    grammar = compress(ids)
    for start, stop in [
        (0, len(ids)),
        *(sorted(rng.choices(range(len(ids) + 1), k=2)) for _ in range(60)),
    ]:
        assert np.array_equal(grammar.decode(start, stop), ids[start:stop])


def test_compress_builds_nested_rules():
    grammar = compress(np.array(SEQUENCES["a period"], np.uint32))
    assert (
        len(grammar.sequence) + 2 * len(grammar.lefts) < 60
        and grammar.lengths.max() > 500
    )


def make_repeated_passage(length, repeats):
    return np.tile(
        np.random.default_rng(0).integers(50_000, size=length, dtype=np.uint32), repeats
    )


@pytest.mark.parametrize("further_ids", [0, 20_000])
def test_rule_count_can_exceed_uint16_range(further_ids):
    ids = np.append(
        make_repeated_passage(150_000, 12),
        np.arange(50_000, 50_000 + further_ids, dtype=np.uint32),
    )
    grammar = compress(ids)
    assert len(grammar.lefts) > 1 << 16 and sum(
        array.nbytes for array in grammar
    ) < 1.5 * len(ids)
    assert max(Counter(pairwise(grammar.sequence.tolist())).values()) < MIN_PAIR_COUNT
    for start, stop in [(0, len(ids)), (149_990, 150_010), (len(ids) - 3, len(ids))]:
        assert np.array_equal(grammar.decode(start, stop), ids[start:stop])


def test_short_repeat_of_ascending_ids_is_fully_compressed():
    grammar = compress(np.array([*range(1000, 40_000), *[*range(1000)] * 6], np.uint32))
    assert len(grammar.sequence) < 39_000 + 30


def test_rare_pairs_are_not_recounted_every_pass(monkeypatch):
    input_sizes, original_unique = [], np.unique
    monkeypatch.setattr(
        np,
        "unique",
        lambda pairs, **kwargs: input_sizes.append(len(pairs))
        or original_unique(pairs, **kwargs),
    )
    ids = np.array([*range(1000, 40_000), *[*range(1000)] * 6], np.uint32)
    grammar = compress(ids)
    assert len(input_sizes) > 5 and sum(input_sizes) < 1.5 * len(ids)
    assert max(Counter(pairwise(grammar.sequence.tolist())).values()) < MIN_PAIR_COUNT


def test_keeps_uint16_symbols_when_more_compact():
    ids = np.append(make_repeated_passage(30_000, 6), make_repeated_passage(400_000, 1))
    grammar = compress(ids)
    assert grammar.sequence.dtype == np.uint16 and np.array_equal(
        grammar.decode(0, len(ids)), ids
    )


def test_edge_case_rows_round_trip(spark, tmp_path):
    rows = make_edge_case_rows()
    output_dir = str(tmp_path / "token shards")
    manifest_df = write_token_shards(
        documents(spark, rows), output_dir, tokenizing.read_tokenizer(BYTE_BPE), 2, 1000
    )
    actual = read_token_shards(spark, output_dir).orderBy("start").collect()
    expected = zip(rows, encode_with_library(BYTE_BPE, [text for _, text in rows], 2))
    assert manifest_df.count() > 3
    assert Counter((row.doc_id, bytes(row.ids)) for row in actual) == Counter(
        (doc_id, as_bytes(ids)) for (doc_id, _), ids in expected
    )
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual[:-1]), initial=0)
    )
    assert [row.doc_id for row in actual] == [None] * 3 + sorted(
        doc_id for doc_id, _ in rows if doc_id is not None
    )

    token_bytes = b"".join(row.ids for row in actual)
    for start, stop in [
        (0, 1),
        (150, 30_000),
        (len(token_bytes) // 4 - 5, 10**9),
        (9, 9),
    ]:
        chunks = (
            read_token_range(spark, output_dir, start, stop).orderBy("start").collect()
        )
        assert (
            b"".join(chunk.ids for chunk in chunks) == token_bytes[4 * start : 4 * stop]
        )


def test_rejects_corrupt_shard_and_existing_output(spark, tmp_path):
    docs_df = documents(spark, [(1, generate_text(1, 50))])
    output_dir = tmp_path / "out"
    tokenizer = tokenizing.read_tokenizer(BYTE_BPE)
    shard_path = (
        output_dir
        / write_token_shards(docs_df, str(output_dir), tokenizer, 2).first().file
    )
    shard_path.write_bytes(shard_path.read_bytes()[:-8])
    with pytest.raises(ValueError, match="damaged"):
        Shard.read(str(shard_path))
    with pytest.raises(FileExistsError):
        write_token_shards(docs_df, str(output_dir), tokenizer, 2)


def test_report_matches_reference_with_multiple_tasks(spark, small_dir, monkeypatch):
    monkeypatch.setattr("wardlake.llm.token_shards._TASK_INPUT_BYTES", 1)
    doc_ids, texts = zip(*sorted(stored_rows(small_dir, "documents", "doc_id", "text")))
    encoded_docs = encode_with_library(BYTE_BPE, texts, 2)
    checksums = [zlib.crc32(as_bytes(token_ids)) for token_ids in encoded_docs]
    expected = zip(
        doc_ids,
        accumulate(map(len, encoded_docs), initial=0),
        map(len, encoded_docs),
        checksums,
    )
    assert to_row_multiset(stored_token_ids(spark, small_dir)) == Counter(expected)
