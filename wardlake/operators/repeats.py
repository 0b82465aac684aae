"""Prefilter rows with a bounded-size Bloom filter so that only candidate duplicates or matches are shuffled.

The filter has no false negatives, but flagged rows still need an exact check. A saturated filter yields more false
positives, which affects performance but not results. For small or streaming inputs, every row is a candidate.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, DataType, StringType

from wardlake.functions.measures import zero_if_null
from wardlake.functions.text import column
from wardlake.operators.frames import unique_column_name
from wardlake.operators.sizing import is_small

CANDIDATE_FLAG = "_suspect"

# The filter has at most 2^19 64-bit words, and each key sets three bits in a single word.
_WORD_BITS, _BITS_OF_KEY = 19, 3
_FINGERPRINT_BITS = 40


def hashable_columns(df: DataFrame) -> list[str]:
    """Return the columns whose hashes are consistent with equality, excluding nested types and collated strings."""

    def is_hashable(data_type: DataType) -> bool:
        is_collated = isinstance(data_type, StringType) and data_type != StringType()
        return isinstance(data_type, AtomicType) and not is_collated

    return [field.name for field in df.schema if is_hashable(field.dataType)]


def flag_duplicate_candidates(
    df: DataFrame, keys: Sequence[str], flag_col: str = CANDIDATE_FLAG
) -> DataFrame:
    """Add ``flag_col``, which is true for every row with a duplicate key and for some false positives.

    Only five bytes of each row's hash are shuffled. ``df`` is read twice, so it must be deterministic.
    """
    fingerprint = _fingerprint([name for name in hashable_columns(df) if name in keys])
    duplicate_fingerprints = (
        df.groupBy(fingerprint.alias("fingerprint")).count().filter(F.col("count") > 1)
    )
    return _flag_with_bloom_filter(df, fingerprint, duplicate_fingerprints, flag_col)


def flag_match_candidates(
    df: DataFrame,
    keys: Sequence[str | Column],
    lookup: DataFrame,
    flag_col: str = CANDIDATE_FLAG,
) -> DataFrame:
    """Flag every row whose key may be in ``lookup``, whose columns must match ``keys`` in order and type."""
    return _flag_with_bloom_filter(
        df,
        _fingerprint(keys),
        lookup.select(_fingerprint(lookup.columns).alias("fingerprint")),
        flag_col,
    )


def split_by_flag(
    df: DataFrame, flag_col: str = CANDIDATE_FLAG
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (non-candidates, candidates) and drop the flag column."""
    return df.filter(~F.col(flag_col)).drop(flag_col), df.filter(F.col(flag_col)).drop(
        flag_col
    )


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (rows with a guaranteed unique key, duplicate candidates)."""
    flag_col = unique_column_name(df, CANDIDATE_FLAG)
    return split_by_flag(flag_duplicate_candidates(df, keys, flag_col), flag_col)


def _fingerprint(keys: Sequence[str | Column]) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(*map(column, keys or [F.lit(0)])), 64 - _FINGERPRINT_BITS
    )


def _bloom_position(fingerprint: str) -> tuple[Column, Column]:
    """Return a fingerprint's word index in the Bloom filter and its bitmask within that word."""
    value = F.col(fingerprint)
    one = F.lit(1).cast("long")
    positions = (
        F.shiftright(value, _WORD_BITS + 6 * i).bitwiseAND(63)
        for i in range(_BITS_OF_KEY)
    )
    bits = (
        F.call_function("shiftleft", one, position.cast("int"))
        for position in positions
    )
    return value.bitwiseAND((1 << _WORD_BITS) - 1), reduce(
        lambda acc, bit: acc.bitwiseOR(bit), bits
    )


def _flag_with_bloom_filter(
    df: DataFrame, fingerprint: Column, build_df: DataFrame, flag_col: str
) -> DataFrame:
    if df.isStreaming or is_small(df):
        return df.withColumn(flag_col, F.lit(True))
    hash_col, index_col, bits_col = (
        unique_column_name(df, name) for name in ("_fingerprint", "_word", "_bits")
    )
    word_index, mask = _bloom_position(hash_col)
    bloom = (
        build_df.withColumnRenamed("fingerprint", hash_col)
        .groupBy(word_index.alias(index_col))
        .agg(F.bit_or(mask).alias(bits_col))
    )
    probed = df.withColumn(hash_col, fingerprint).join(
        F.broadcast(bloom), word_index == F.col(index_col), "left"
    )
    return probed.withColumn(
        flag_col, mask.bitwiseAND(F.bitwise_not(zero_if_null(bits_col))) == 0
    ).drop(hash_col, index_col, bits_col)
