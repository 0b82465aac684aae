"""Batch text encoding with the ``tokenizers`` library, cached so that each distinct word is tokenized once.

Most words in a corpus are repeats, so texts are split into chunks at boundaries where the tokenizer would split
anyway, and each chunk's token ids are cached. The result is identical to encoding each text whole. If a tokenizer's
split boundaries are unknown, texts are passed to it unsplit.
"""

from __future__ import annotations

import json
import os
import re
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wardlake.llm.batches import offsets, to_utf8_bytes

# Normalizer and pre-tokenizer configs for byte-level BPE and for lowercased BPE with end-of-word suffixes.
_BYTE_LEVEL = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": True,
}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_KNOWN_PIPELINES = [
    (None, _BYTE_LEVEL),
    (
        {"type": "Sequence", "normalizers": _NORMALIZERS},
        {
            "type": "Sequence",
            "pretokenizers": [_WORD_SPLIT, _BYTE_LEVEL | {"use_regex": False}],
        },
    ),
]

# Both pipelines map these letters one character at a time and pass a run of them to the model as one pre-token.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"

# Bytes that cannot start a UTF-8 whitespace character or an added token (the tokenizer splits on added tokens first).
_IS_VISIBLE = np.array(
    [
        byte > 32 and byte not in (0xC2, 0xE1, 0xE2, 0xE3, ord("<"))
        for byte in range(256)
    ]
)
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# ASCII punctuation, excluding characters that can follow a letter inside an added token.
_IS_PUNCTUATION = np.array(
    [chr(byte) in string.punctuation and chr(byte) not in "|/_>" for byte in range(256)]
)

_MEMORY_BYTES = 48 << 20
_CHUNKS_PER_BATCH = 1024
_IDS = pa.large_list(pa.uint32())


def read_tokenizer(name: str, directory: str | None = None) -> str:
    """Read a tokenizer's JSON definition. ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )


class Encoder:
    """Per-task text encoder that appends ``end_id`` to each text and adds no other special tokens."""

    def __init__(self, tokenizer_json: str, end_id: int):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._end_id = end_id
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._can_cut = _can_cut(json.loads(tokenizer_json))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and their offsets: the start of each text, then the total token count."""
        if self._chunks.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            self._forget()
        chunks, first_chunk_indices = self._cut(to_utf8_bytes(texts))
        dict_encoded = chunks.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        bounds = ids.offsets.to_numpy()[first_chunk_indices]
        return np.insert(
            ids.values.to_numpy(), bounds[1:], self._end_id
        ), bounds + np.arange(len(bounds))

    def _forget(self) -> None:
        self._chunks, self._ids = pa.array([], pa.large_string()), pa.array([], _IDS)

    def _cut(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Split texts into chunks. Return the chunks and the index of each text's first chunk."""
        bounds = offsets([len(text) for text in texts])
        data = np.frombuffer(b"".join([*texts, b" "]), np.uint8)
        is_split = np.zeros(len(data), bool)
        is_split[bounds] = True
        if self._can_cut:
            # A space or newline just before a visible character starts a pre-token; the newline forms one by itself.
            separator_positions = np.flatnonzero(
                (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
            )
            separator_positions = separator_positions[
                _IS_VISIBLE[data[separator_positions + 1]]
                & ~is_split[separator_positions + 1]
            ]
            punct_positions = np.flatnonzero(_IS_PUNCTUATION[data])
            is_split[separator_positions] = True
            is_split[
                separator_positions[data[separator_positions] == ord("\n")] + 1
            ] = True
            is_split[punct_positions[_IS_ASCII_LETTER[data[punct_positions - 1]]]] = (
                True
            )
        splits = np.flatnonzero(is_split)
        chunks = pa.LargeStringArray.from_buffers(
            len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
        )
        return chunks, np.searchsorted(splits, bounds)

    def _ids_of(self, unique_chunks: pa.Array) -> pa.Array:
        cache_indices = (
            pc.index_in(unique_chunks, self._chunks).fill_null(-1).to_numpy().copy()
        )
        is_plain = (
            pc.match_substring_regex(unique_chunks, _PLAIN_WORD).to_numpy(
                zero_copy_only=False
            )
            & self._can_cut
        )
        for mask, encode in (
            (is_plain, self._encode_plain_words),
            (~is_plain, self._encode_chunks),
        ):
            cache_misses = np.flatnonzero(mask & (cache_indices < 0))
            if len(cache_misses):
                cache_indices[cache_misses] = len(self._chunks) + np.arange(
                    len(cache_misses)
                )
                chunks = unique_chunks.take(cache_misses)
                self._chunks = pa.concat_arrays([self._chunks, chunks])
                self._ids = pa.concat_arrays(
                    [self._ids, *encode(chunks.to_numpy(zero_copy_only=False).tolist())]
                )
        return self._ids.take(cache_indices)

    def _encode_chunks(self, chunks: list[str]) -> list[pa.Array]:
        batches = (
            chunks[start : start + _CHUNKS_PER_BATCH]
            for start in range(0, len(chunks), _CHUNKS_PER_BATCH)
        )
        encoded_batches = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        return [
            pa.array([encoding.ids for encoding in batch], _IDS)
            for batch in encoded_batches
        ]

    def _encode_plain_words(self, words: list[str]) -> list[pa.Array]:
        """Tokenize words directly with the model, applying the normalizer and pre-tokenizer as a per-character map."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def preprocess_char(char: str) -> str:
            normalized = (
                normalizer.normalize_str(char) if normalizer is not None else char
            )
            return "".join(
                piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)
            )

        joined_words = "\n".join(words)
        char_map = {ord(char): preprocess_char(char) for char in set(joined_words)} | {
            ord("\n"): "\n"
        }
        ids, token_counts = [], []
        for tokens in map(
            self._tokenizer.model.tokenize, joined_words.translate(char_map).split("\n")
        ):
            ids += [token.id for token in tokens]
            token_counts.append(len(tokens))
        return [
            pa.LargeListArray.from_arrays(
                offsets(token_counts), pa.array(ids, pa.uint32())
            )
        ]


def pack_token_ids(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack the ids between each pair of consecutive bounds into one binary value of little-endian uint32s."""
    buffers = [
        None,
        pa.py_buffer(4 * bounds.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(ids, "<u4")),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def _can_cut(config: dict) -> bool:
    """Return whether chunking is safe: no token, added token or normalization can span a chunk boundary."""
    model = config["model"]
    return (
        (config["normalizer"], config["pre_tokenizer"]) in _KNOWN_PIPELINES
        and model["type"] == "BPE"
        and not model["dropout"]
        and all(
            re.fullmatch(r"<[\w|/]+>", added_token["content"], re.ASCII)
            and not any(
                added_token[option] for option in ("lstrip", "rstrip", "single_word")
            )
            for added_token in config["added_tokens"]
        )
    )
