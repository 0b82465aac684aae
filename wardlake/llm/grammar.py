"""Re-Pair grammar compression (Larsson and Moffat, 1999) for a single shard of token ids.

Frequent pairs of adjacent symbols are replaced with new symbols until none remain. To minimize array passes, each pass
replaces all non-overlapping frequent pairs rather than just one. An infrequent pair cannot become frequent when its
symbols are merged into others, so later passes only scan positions where a pair was still frequent.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wardlake.llm.batches import offsets

# Number of symbols between sampled token offsets, which enable random-access decoding.
SAMPLE_INTERVAL = 256

# Storing a rule costs as much as four symbols, so replacing a less frequent pair saves no space.
MIN_PAIR_COUNT = 5

_MAX_UINT16_SYMBOLS = 1 << 16
_SLOT_BITS = 20


class Grammar(NamedTuple):
    """A compressed token sequence. Symbol s maps to token id ``terminals[s]``; higher symbols refer to pair rules."""

    terminals: np.ndarray
    lefts: np.ndarray
    rights: np.ndarray
    # Number of token ids each rule expands to.
    lengths: np.ndarray
    samples: np.ndarray
    sequence: np.ndarray

    def decode(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, expanding only the symbols that cover that range."""
        sample_index = np.searchsorted(self.samples, start, side="right") - 1
        symbols = self.sequence[
            sample_index
            * SAMPLE_INTERVAL : np.searchsorted(self.samples, stop)
            * SAMPLE_INTERVAL
        ]
        lengths = np.concatenate(
            [np.ones(len(self.terminals), np.uint32), self.lengths]
        )
        positions = offsets(lengths[symbols]) + self.samples[sample_index]
        first = np.searchsorted(positions, start, side="right") - 1
        symbols = symbols[first : np.searchsorted(positions, stop)]

        is_used = np.zeros(len(lengths), bool)
        is_used[symbols] = True
        expansions = pa.LargeListArray.from_arrays(
            offsets(lengths * is_used), self._expand(np.flatnonzero(is_used))
        )
        return expansions.take(symbols).values.to_numpy()[
            start - positions[first] : stop - positions[first]
        ]

    def _expand(self, symbols: np.ndarray) -> np.ndarray:
        while (is_rule := symbols >= len(self.terminals)).any():
            rules = symbols[is_rule] - len(self.terminals)
            positions = np.flatnonzero(is_rule) + np.arange(len(rules))
            symbols = np.repeat(symbols, 1 + is_rule)
            symbols[positions], symbols[positions + 1] = (
                self.lefts[rules],
                self.rights[rules],
            )
        return self.terminals[symbols]


def compress(token_ids: np.ndarray) -> Grammar:
    """Compress a non-empty array of token ids. Symbols are widened from 16 to 32 bits when the rules require it.

    Widening doubles the size of the sequence. If the extra rules do not offset that cost, the smaller grammar limited
    to 16-bit symbols is returned instead.
    """
    is_present = np.zeros(int(token_ids.max()) + 1, bool)
    is_present[token_ids] = True
    terminals = np.flatnonzero(is_present).astype(np.uint32)
    sequence = (np.cumsum(is_present) - 1).astype(_get_symbol_dtype(len(terminals)))[
        token_ids
    ]
    full_grammar = _replace_pairs(terminals, sequence, may_widen=True)
    if full_grammar.sequence.dtype == sequence.dtype:
        return full_grammar
    narrow_grammar = _replace_pairs(terminals, sequence, may_widen=False)
    return min(
        full_grammar,
        narrow_grammar,
        key=lambda grammar: sum(array.nbytes for array in grammar),
    )


def _get_symbol_dtype(num_symbols: int) -> type:
    return np.uint16 if num_symbols <= _MAX_UINT16_SYMBOLS else np.uint32


def _replace_pairs(
    terminals: np.ndarray, sequence: np.ndarray, may_widen: bool
) -> Grammar:
    lefts = rights = np.empty(0, sequence.dtype)
    lengths = np.ones(len(terminals), np.uint32)
    starts = np.arange(len(sequence) - 1, dtype=np.uint32)

    # Without widening, each pass uses at most half the free symbols, leaving room for later pairs of the new symbols.
    while (
        max_rules := (
            len(sequence) if may_widen else (_MAX_UINT16_SYMBOLS - len(lengths)) // 2
        )
    ) > 0:
        positions, ranks, starts = _find_frequent_pair_occurrences(
            sequence, starts, max_rules
        )
        if not len(positions):
            break
        rule_positions = np.full(int(ranks.max()) + 1, -1)
        rule_positions[ranks] = positions
        sequence = sequence.astype(
            _get_symbol_dtype(len(lengths) + np.count_nonzero(rule_positions >= 0))
        )
        new_symbols = (len(lengths) + np.cumsum(rule_positions >= 0) - 1).astype(
            sequence.dtype
        )
        rule_positions = rule_positions[rule_positions >= 0]
        left = sequence[rule_positions]
        right = sequence[rule_positions + 1]
        lefts = np.append(lefts, left)
        rights = np.append(rights, right)
        lengths = np.append(lengths, lengths[left] + lengths[right])
        sequence[positions] = new_symbols[ranks]
        keep_mask = np.ones(len(sequence), bool)
        keep_mask[1:][positions] = False
        sequence = sequence.compress(keep_mask)
    samples = offsets(
        np.add.reduceat(lengths[sequence], np.arange(0, len(sequence), SAMPLE_INTERVAL))
    )[:-1]
    return Grammar(
        terminals, lefts, rights, lengths[len(terminals) :], samples, sequence
    )


def _find_frequent_pair_occurrences(
    sequence: np.ndarray, starts: np.ndarray, max_rules: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find non-overlapping occurrences of frequent pairs, counting only the pairs at ``starts``.

    Returns their positions, their ranks (1 to ``max_rules``, in ascending order of frequency), and the candidate start
    positions for the next pass, adjusted for these replacements.
    """
    pair_type = np.dtype(f"u{2 * sequence.itemsize}").type
    pairs = (
        sequence[:-1].astype(pair_type) << pair_type(8 * sequence.itemsize)
        | sequence[1:]
    )
    if len(starts) < len(pairs):
        pairs = pairs.take(starts)
    distinct, counts = np.unique(pairs, return_counts=True)
    frequent = np.flatnonzero(counts >= MIN_PAIR_COUNT)

    def hash_pairs(values: np.ndarray) -> np.ndarray:
        bits = 8 * values.itemsize
        return values * pair_type(0x9E3779B97F4A7C15 >> (64 - bits)) >> pair_type(
            bits - _SLOT_BITS
        )

    # Break ties by hash. If broken by value, each pair in an ascending run would lose to the next, and a pass would
    # replace very few.
    ranked = frequent[
        np.argsort(
            counts[frequent] << _SLOT_BITS | hash_pairs(distinct[frequent]).astype(int),
            stable=True,
        )
    ]
    top_pairs = np.append(pair_type(0), distinct[ranked[-max_rules:]])

    # On a hash collision, keep the more frequent pair and defer the other to the next pass.
    rank_table = np.zeros(1 << _SLOT_BITS, _get_symbol_dtype(len(top_pairs)))
    np.maximum.at(
        rank_table,
        hash_pairs(top_pairs),
        np.arange(len(top_pairs), dtype=rank_table.dtype),
    )
    ranks = rank_table.take(hash_pairs(pairs))
    may_be_frequent = (ranks > 0) | (len(frequent) > max_rules)
    ranks *= top_pairs.take(ranks) == pairs

    # When pairs overlap, prefer the more frequent one. In a run of identical symbols, prefer even positions.
    priorities = ranks * np.uint32(2)
    priorities += ~starts & (ranks > 0)
    is_disjoint = np.diff(starts) > 1
    is_replaced = np.zeros(len(pairs), bool)
    for _ in range(2):
        is_local_max = priorities > 0
        is_local_max[1:] &= is_disjoint | (priorities[1:] > priorities[:-1])
        is_local_max[:-1] &= is_disjoint | (priorities[:-1] > priorities[1:])
        is_replaced |= is_local_max
        priorities[1:] *= is_disjoint | ~is_replaced[:-1]
        priorities[:-1] *= is_disjoint | ~is_replaced[1:]
    replaced = np.flatnonzero(is_replaced)
    next_starts = (starts - np.cumsum(is_replaced, dtype=starts.dtype)).compress(
        may_be_frequent & ~is_replaced
    )
    return starts[replaced].astype(np.intp), ranks[replaced], next_starts
