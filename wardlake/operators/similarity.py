"""An exact edit-distance similarity self-join for short strings."""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.operators.frames import create_small_df
from wardlake.operators.sizing import shuffle_partitions
from wardlake.operators.skew import skew_join

MAX_EDITS = 2

# (maximum strings in a block, segments per string). More segments generate more signatures per string, but each
# signature covers more of the string and so yields fewer false-positive candidates.
SEGMENTS_BY_BLOCK_SIZE = ((48, 2), (10_000, 4), (1_000_000, 6))
SEGMENTS_IN_LARGER_BLOCKS = 8


def find_similar_pairs(texts: DataFrame, blocking_key: str, text: str) -> DataFrame:
    """Find all pairs of distinct strings in the same block with a Levenshtein distance of at most two.

    ``texts`` must be unique on (blocking key, text). Returns the key, ``text_a`` < ``text_b`` and their ``distance``.

    Two edits affect at most two segments of a string, so a match contains all its other segments, possibly slightly
    shifted. Each string is therefore indexed by the signatures obtained from masking any two segments, and strings are
    compared only if they share a signature (based on Li et al., "Pass-Join", 2011). There are no false negatives, and
    the number of signatures is independent of string length.
    """
    block_size = F.col("count")
    num_segments = F.coalesce(
        *(F.when(block_size <= max_size, n) for max_size, n in SEGMENTS_BY_BLOCK_SIZE),
        F.lit(SEGMENTS_IN_LARGER_BLOCKS),
    )
    blocks = (
        texts.groupBy(blocking_key)
        .count()
        .filter(block_size > 1)
        .select(blocking_key, num_segments.alias("segments"))
    )
    masks = create_small_df(
        texts.sparkSession,
        _masks(),
        "segments int, gap_1 int, gap_2 int, growth_1 int, growth_2 int",
    )
    signatures = (
        skew_join(texts.select(blocking_key, text), blocks, blocking_key, "inner")
        # Each string expands into dozens of signatures, so use more partitions than the input size suggests.
        .repartition(shuffle_partitions(texts), blocking_key, text)
        .join(F.broadcast(masks), "segments")
        .withColumn("signature", F.xxhash64(blocking_key, _signature(F.col(text))))
    )
    probes = signatures.select(blocking_key, "signature", F.col(text).alias("probe"))
    index = signatures.filter(
        (F.col("growth_1") == 0) & (F.col("growth_2") == 0)
    ).select(blocking_key, "signature", text)
    # Both sides come directly from a shuffle, so AQE's skew join optimization can split a hot signature.
    return (
        probes.join(index, ["signature", blocking_key])
        .select(
            blocking_key,
            F.least("probe", text).alias("text_a"),
            F.greatest("probe", text).alias("text_b"),
            F.levenshtein("probe", text, MAX_EDITS).alias("distance"),
        )
        .filter(F.col("distance") > 0)
        .distinct()
    )


def _masks() -> list[tuple[int, int, int, int, int]]:
    """Enumerate every pair of masked segments with every change in their lengths that two edits can cause.

    Only the longer string of a pair needs to probe for the shorter, so negative net length changes are omitted.
    """
    delta_range = range(-MAX_EDITS, MAX_EDITS + 1)
    delta_pairs = [
        (a, b)
        for a, b in product(delta_range, delta_range)
        if abs(a) + abs(b) <= MAX_EDITS and a + b >= 0
    ]
    segment_counts = {count for _, count in SEGMENTS_BY_BLOCK_SIZE} | {
        SEGMENTS_IN_LARGER_BLOCKS
    }
    return [
        (count, first, second, *deltas)
        for count in sorted(segment_counts)
        for first, second in combinations(range(count), 2)
        for deltas in delta_pairs
        # Adjacent masked segments form a single gap, so only their combined length change matters.
        if second > first + 1 or deltas[1] == 0
    ]


def _signature(text: Column) -> Column:
    """Hash the text outside the two masked segments, using the segment boundaries of the string before the edits."""
    length_delta = F.col("growth_1") + F.col("growth_2")
    original_length = F.length(text) - length_delta

    def offset(segment: Column) -> Column:
        return F.floor(segment * original_length / F.col("segments")).cast("int")

    def extract_segments(
        start_segment: Column, end_segment: Column, shift: Column
    ) -> Column:
        return text.substr(
            offset(start_segment) + shift + 1,
            offset(end_segment) - offset(start_segment),
        )

    gap_1, gap_2 = F.col("gap_1"), F.col("gap_2")
    return F.xxhash64(
        original_length,
        gap_1,
        gap_2,
        extract_segments(F.lit(0), gap_1, F.lit(0)),
        extract_segments(gap_1 + 1, gap_2, F.col("growth_1")),
        extract_segments(gap_2 + 1, F.col("segments"), length_delta),
    )
