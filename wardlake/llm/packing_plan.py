"""Plan the bin packing of chunks into sequences, using only a histogram of chunk lengths.

Chunks of equal length are interchangeable, so each combination is chosen once and repeated as often as the counts
allow. Running time and plan size depend on the sequence capacity, not on the number of chunks.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

MAX_COMPLEMENT_CHUNKS = 3


class SequenceLayout(NamedTuple):
    """The chunk counts by length in one sequence (``pieces``) and the number of ``sequences`` with that layout."""

    pieces: Counter[int]
    sequences: int


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[SequenceLayout]:
    """Fill sequences exactly where possible, then pack the remaining chunks with best-fit decreasing.

    In rare cases, exact fills consume chunks that would pack better elsewhere. The plan then falls back to best-fit
    decreasing for all chunks.
    """
    pool = _ChunkPool(counts, capacity)
    exact_layouts = []
    residual = Counter()
    while longest := pool.longest(capacity):
        chunks = _find_exact_fill(pool, longest, capacity)
        if chunks:
            exact_layouts.append(
                SequenceLayout(
                    chunks,
                    min(
                        int(pool.counts[length]) // count
                        for length, count in chunks.items()
                    ),
                )
            )
            for length, count in chunks.items():
                pool.add(length, -count * exact_layouts[-1].sequences)
        else:
            residual[longest] = int(pool.counts[longest])
            pool.add(longest, -residual[longest])
    plans = exact_layouts + _pack_best_fit_decreasing(
        residual, capacity
    ), _pack_best_fit_decreasing(counts, capacity)
    return min(plans, key=lambda plan: sum(layout.sequences for layout in plan))


class _ChunkPool:
    """Pool of unassigned chunks, with a subset-sum index over combinations of up to three chunks."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        # Direct-address table: entry [k, s] counts the combinations of k chunks whose lengths sum to s.
        self._ways = np.zeros((MAX_COMPLEMENT_CHUNKS + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in counts.items():
            self.add(length, count)

    def add(self, length: int, count: int) -> None:
        """Add chunks, or remove them if ``count`` is negative. Only as many as one combination can use are indexed."""
        num_indexed = min(self.counts[length], MAX_COMPLEMENT_CHUNKS)
        self.counts[length] += count
        delta = min(self.counts[length], MAX_COMPLEMENT_CHUNKS) - num_indexed
        sizes = range(1, MAX_COMPLEMENT_CHUNKS + 1)
        for _ in range(abs(delta)):
            for size in reversed(sizes) if delta > 0 else sizes:
                self._ways[size, length:] += (
                    np.sign(delta) * self._ways[size - 1, :-length]
                )

    def longest(self, limit: int) -> int:
        """Return the largest available chunk length not exceeding ``limit``, or 0 if there is none."""
        return int(np.flatnonzero(self.counts[: limit + 1]).max(initial=0))

    def complement(self, gap: int) -> list[int] | None:
        """Return the lengths of the fewest available chunks (at most three) that sum to ``gap``, or None."""
        sizes = np.flatnonzero(self._ways[:, gap])
        return self._combination(gap, sizes[0]) if len(sizes) else None

    def _combination(self, total: int, size: int) -> list[int] | None:
        if not self._ways[size, total]:
            return None
        if size == 0:
            return []
        lengths = np.flatnonzero(
            (self.counts[: total + 1] > 0) & (self._ways[size - 1, total::-1] > 0)
        )
        # Prefer chunks of similar length, saving short chunks for gaps that nothing else fits.
        for length in lengths[
            np.argsort(np.abs(lengths * size - total), kind="stable")
        ].tolist():
            self.add(length, -1)
            rest = self._combination(total - length, size - 1)
            self.add(length, 1)
            if rest is not None:
                return [length, *rest]
        return None


def _find_exact_fill(
    pool: _ChunkPool, first_length: int, capacity: int
) -> Counter[int] | None:
    """Return chunk counts by length that fill a sequence exactly, or None. The pool is left unchanged.

    Starting from ``first_length``, greedily add the longest chunk that fits until the remaining gap has a complement.
    """
    selected = Counter()
    gap = capacity
    length = first_length
    complement = None
    while length and complement is None:
        pool.add(length, -1)
        selected[length] += 1
        gap -= length
        complement = pool.complement(gap)
        length = pool.longest(gap)
    for length, count in selected.items():
        pool.add(length, count)
    return None if complement is None else selected + Counter(complement)


def _pack_best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[SequenceLayout]:
    """Pack chunks longest first, placing each in the sequence with the least remaining capacity that fits it."""

    def get_gap(entry: tuple[int, SequenceLayout]) -> int:
        return entry[0]

    # Sorted by gap (remaining capacity). Start with one empty sequence per chunk to cover the worst case.
    layouts = [(capacity, SequenceLayout(Counter(), sum(counts.values())))]
    for length, count in sorted(counts.items(), reverse=True):
        while count:
            gap, layout = layouts.pop(bisect_left(layouts, length, key=get_gap))
            per_sequence = min(gap // length, count)
            num_sequences = min(layout.sequences, count // per_sequence)
            count -= per_sequence * num_sequences
            insort(
                layouts,
                (
                    gap - per_sequence * length,
                    SequenceLayout(
                        layout.pieces + Counter({length: per_sequence}), num_sequences
                    ),
                ),
                key=get_gap,
            )
            if num_sequences < layout.sequences:
                insort(
                    layouts,
                    (
                        gap,
                        SequenceLayout(layout.pieces, layout.sequences - num_sequences),
                    ),
                    key=get_gap,
                )
    return [layout for _, layout in layouts if layout.pieces]
