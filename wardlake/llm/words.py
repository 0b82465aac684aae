"""Vectorized word splitting for batches of texts, with 64-bit word and n-gram hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from wardlake.llm.batches import offsets, to_utf8_bytes

# Byte translation tables applied before splitting; any byte mapped to a space is a word separator.
VERBATIM_BYTE_MAP = bytes.maketrans(b"\t\n\v\f\r", b"     ")
NORMALIZED_BYTE_MAP = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

_LONG_WORD_BYTES = 64
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """All words in a batch, indexed from 0 across texts. Text t spans word indices ``bounds[t]:bounds[t + 1]``."""

    def __init__(self, texts: pa.Array, byte_map: bytes = VERBATIM_BYTE_MAP):
        encoded = to_utf8_bytes(texts)
        # Pad the buffer so that the last word can also be read eight bytes at a time.
        self._data = b" ".join([b"", *encoded, b" " * 8]).translate(byte_map)
        edges = np.flatnonzero(np.diff(np.frombuffer(self._data, np.uint8) != 32)) + 1
        self._starts = edges[0::2]
        self._ends = edges[1::2]
        self._text_starts = offsets([len(text) + 1 for text in encoded]) + 1
        self.bounds = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.bounds)

    def positions(self) -> np.ndarray:
        """Return each word's zero-based position within its text."""
        return np.arange(self.bounds[-1]) - np.repeat(self.bounds[:-1], self.counts)

    def ngram_starts(self, n: int) -> np.ndarray:
        """Return the start index of every n-gram that lies within a single text."""
        return np.flatnonzero(self.positions() >= n - 1) - (n - 1)

    def phrases(self, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
        """Return the words in each [start, stop) range, joined by single spaces."""
        byte_ranges = zip(self._starts[starts].tolist(), self._ends[stops - 1].tolist())
        return [b" ".join(self._data[start:end].split()) for start, end in byte_ranges]

    def byte_starts(self, text_index: int) -> np.ndarray:
        """Return the byte offset of each word in one text, followed by that text's length."""
        starts = np.append(
            self._starts[self.bounds[text_index] : self.bounds[text_index + 1]],
            self._text_starts[text_index + 1] - 1,
        )
        return starts - self._text_starts[text_index]

    def hashes(self) -> np.ndarray:
        """Return a hash of each word, computed over all of its bytes."""
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=1)

        def update_hash(
            state: np.ndarray, starts: np.ndarray, remaining: np.ndarray
        ) -> np.ndarray:
            return _mix(
                state
                ^ (
                    uint64_view[starts]
                    << (64 - 8 * np.minimum(remaining, 8)).astype(np.uint64)
                )
            )

        sizes = self._ends - self._starts
        hashes = update_hash(
            sizes.astype(np.uint64) * _GOLDEN_RATIO, self._starts, sizes
        )
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            hashes[pending] = update_hash(
                hashes[pending], self._starts[pending] + offset, sizes[pending] - offset
            )
            pending = pending[sizes[pending] > offset + 8]
        for word_index in pending:
            hashes[word_index] = xxhash.xxh64_intdigest(
                self._data[self._starts[word_index] : self._ends[word_index]]
            )
        return hashes


def ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every sequence of n consecutive words, including those that cross text boundaries."""
    count = max(len(word_hashes) - n + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for shift in range(n):
        hashes *= _GOLDEN_RATIO
        hashes += word_hashes[shift : shift + count]
    return _mix(hashes)


def _mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer in place."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values
