"""Winnowing (Schleimer, Wilkerson and Aiken, 2003): sparse fingerprints guaranteed to detect long shared passages.

Each sliding window of words selects its minimum-hash k-gram, taking the leftmost on ties. The selection depends only
on the window's words, so identical windows select the same k-gram at the same relative position wherever they occur.
Adjacent windows usually select the same k-gram, giving about 2 / (window - k + 2) fingerprints per word.

A *seed* is a selected k-gram plus its *context*: the words covered by all windows that selected it.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.llm.batches import Columns, find_run_bounds
from wardlake.llm.expressions import bind_once
from wardlake.llm.words import Words, ngram_hashes

# ``start`` is the context's word offset in its text; ``lead`` is the k-gram's word offset in the context.
SEED_COLUMNS = "fingerprint long, start long, lead long, context string"

_POSITION_MASK = np.uint64(0xFFFFFFFF)


class Anchors(NamedTuple):
    """Selected k-grams as parallel arrays: fingerprint, text index, first word index, and context start and stop."""

    fingerprints: np.ndarray
    texts: np.ndarray
    places: np.ndarray
    firsts: np.ndarray
    stops: np.ndarray

    def where(self, mask: np.ndarray) -> Anchors:
        return Anchors(*(values[mask] for values in self))

    def seeds(self, words: Words) -> Columns:
        """Return the seeds as columns matching ``SEED_COLUMNS``."""
        return {
            "fingerprint": self.fingerprints,
            "start": self.firsts - words.bounds[self.texts],
            "lead": self.places - self.firsts,
            "context": words.phrases(self.firsts, self.stops),
        }


def winnow(
    words: Words, word_hashes: np.ndarray, window_words: int, gram_words: int
) -> Anchors:
    """Return the k-grams selected by the sliding windows of a batch, in text order."""
    gram_hashes = ngram_hashes(word_hashes, gram_words)
    # Pack the position into the low bits so that the sliding minimum also gives the argmin.
    minima = (gram_hashes & ~_POSITION_MASK) | np.arange(
        len(gram_hashes), dtype=np.uint64
    )
    covered = 1
    grams_per_window = window_words - gram_words + 1
    while covered < grams_per_window:
        step = min(covered, grams_per_window - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    window_starts = words.ngram_starts(window_words)
    min_positions = (minima[window_starts] & _POSITION_MASK).astype(np.int64)
    run_bounds = find_run_bounds(min_positions)
    positions = min_positions[run_bounds[:-1]]
    text_indices = np.searchsorted(words.bounds, positions, side="right") - 1
    stops = window_starts[run_bounds[1:] - 1] + window_words
    return Anchors(
        gram_hashes[positions].view(np.int64),
        text_indices,
        positions,
        window_starts[run_bounds[:-1]],
        stops,
    )


def expand_seed_to_windows(window_words: int | Column) -> Column:
    """Expand a seed into an array of the windows that selected it, each with its ``start`` offset and ``words``."""

    def build_windows(context: Column) -> Column:
        def build_window(offset: Column) -> Column:
            words = F.array_join(F.slice(context, offset + 1, window_words), " ")
            return F.struct(
                (F.col("start") + offset).alias("start"), words.alias("words")
            )

        return F.transform(
            F.sequence(F.lit(0), F.size(context) - window_words), build_window
        )

    return bind_once(F.split("context", " "), build_windows)


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent (``start``, ``stop``) spans per key. Each key must belong to a single document."""
    window = Window.partitionBy(*keys).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.select(*keys, "start", "stop")
        .distinct()
        .withColumn("opens", F.coalesce(F.col("start") > prev_max_stop, F.lit(True)))
        .withColumn("span", F.count_if("opens").over(window))
        .groupBy(*keys, "span")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .drop("span")
    )
