"""Column expressions for text and arrays that scale near-linearly on very long documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SCAN_STRIDE = 512


def extract_words(text: str | Column) -> Column:
    """Split text on ASCII whitespace into an array of non-empty words."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    An expression referenced directly inside a higher-order function's lambda is re-evaluated for every element.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the prefix scan of n numbers: n + 1 accumulator values, starting from 0.

    Appending to an array copies it, so the result is built in chunks.
    """

    def append(acc: Column, value: Column) -> Column:
        return F.concat(acc, F.array(combine(F.element_at(acc, -1), value)))

    def scan(numbers: Column) -> Column:
        def append_chunk(acc: Column, start: Column) -> Column:
            chunk_scan = F.aggregate(
                F.slice(numbers, start + 1, _SCAN_STRIDE), F.slice(acc, -1, 1), append
            )
            return F.concat(acc, F.slice(chunk_scan, 2, _SCAN_STRIDE))

        chunk_starts = F.sequence(F.lit(0), F.size(numbers), F.lit(_SCAN_STRIDE))
        return F.aggregate(chunk_starts, F.array(F.lit(0).cast("long")), append_chunk)

    return bind_once(values, scan)
