"""Exact substring deduplication: remove spans that occur in an earlier document, using seed-and-extend.

1. Documents are winnowed, and anchors that occur in two or more documents become seeds.
2. Each seed is joined only to its anchor's earliest occurrence, and extended in both directions while the words
   match. The number of comparisons is therefore linear, not quadratic, in the documents that contain a span.
3. Later occurrences of an anchor can also match each other where they differ from the earliest one. Those regions
   are expanded to full windows and grouped by a 128-bit digest, so that no duplicate is missed.
4. Matches that are contiguous in both documents are merged into maximal duplicate spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm.batches import Batches, Columns, map_texts, to_utf8_bytes
from wardlake.llm.corpus import document_join_key, checkpoint_to_storage, select_texts
from wardlake.llm.expressions import bind_once
from wardlake.llm.winnowing import (
    SEED_COLUMNS,
    merge_spans,
    expand_seed_to_windows,
    winnow,
)
from wardlake.llm.words import Words
from wardlake.operators.skew import skew_join
from wardlake.scratch import release_materialized


def find_duplicate_spans(
    docs: DataFrame, min_words: int = 50, anchor_words: int = 16
) -> DataFrame:
    """Find spans of at least ``min_words`` words that also occur in a document with a smaller id.

    Returns ``doc_id``, ``text_hash``, the word offsets ``start`` and ``stop``, and the ``source_id`` and
    ``source_start`` of an earlier occurrence. Spans with different sources can overlap; together they cover exactly
    the words of all duplicate windows. Words are compared without normalization. Rows that share an id are not matched
    to each other, and rows with a null id are ignored. ``anchor_words`` affects only performance.
    """
    seeds = checkpoint_to_storage(
        _find_shared_seeds(
            select_texts(docs).dropna(subset="doc_id"),
            min_words,
            min(anchor_words, min_words),
        )
    )
    earliest = F.min(F.struct("doc.doc_id", "start", "lead", "context")).alias("source")
    sources = checkpoint_to_storage(
        seeds.filter("in_first_holder").groupBy("fingerprint").agg(earliest)
    )
    extended = checkpoint_to_storage(
        _extend_seeds(skew_join(seeds, sources, "fingerprint", "inner"), min_words)
    )
    release_materialized(seeds, sources)

    matches = extended.select("doc", "match.*").unionByName(
        _match_remaining_windows(extended, min_words)
    )
    meets_min_length = F.col("stop") - F.col("start") >= min_words
    duplicate_spans = matches.filter(
        meets_min_length & (F.col("source_id") < F.col("doc.doc_id"))
    )
    return merge_spans(duplicate_spans, ["doc", "source_id", "shift"]).select(
        "doc.*",
        "start",
        "stop",
        "source_id",
        (F.col("start") + F.col("shift")).alias("source_start"),
    )


def remove_duplicate_spans(
    docs: DataFrame, min_words: int = 50, anchor_words: int = 16
) -> DataFrame:
    """Remove the spans found by ``find_duplicate_spans`` from each row's text.

    Returns ``doc_id``, the cleaned ``text``, ``n_words`` and ``n_removed``. Each word is removed with its trailing
    whitespace; all other text is preserved. Duplicate rows get the same result, and rows with a null id are unchanged.
    """
    spans_by_document = find_duplicate_spans(docs, min_words, anchor_words).groupBy(
        F.struct("doc_id", "text_hash").alias("doc")
    )
    spans_to_remove = checkpoint_to_storage(
        spans_by_document.agg(
            F.sort_array(F.collect_list(F.array("start", "stop"))).alias("cuts")
        )
    )
    texts_with_spans = (
        select_texts(docs, document_join_key().alias("doc"))
        .join(spans_to_remove, "doc", "left")
        .drop("doc")
    )
    return map_texts(
        texts_with_spans, _cut, "doc_id long, text string, n_words long, n_removed long"
    )


def _find_shared_seeds(
    texts: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    """Find all occurrences of anchors shared by multiple documents, so only these are shuffled with their context."""

    def extract_anchors(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            words = Words(batch["text"])
            anchors = winnow(words, words.hashes(), min_words, anchor_words)
            yield {
                "doc_id": batch["doc_id"].take(anchors.texts),
                "fingerprint": anchors.fingerprints,
            }

    def extract_seeds(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            words = Words(batch["text"])
            anchors = winnow(words, words.hashes(), min_words, anchor_words)
            fingerprints, first_doc_ids = (
                values.to_numpy() for values in batch["shared"].flatten().flatten()
            )
            fingerprints, unique_indices = np.unique(fingerprints, return_index=True)
            anchors = anchors.where(np.isin(anchors.fingerprints, fingerprints))
            anchor_first_doc_ids = first_doc_ids[
                unique_indices[np.searchsorted(fingerprints, anchors.fingerprints)]
            ]
            doc_keys = batch["doc"].take(anchors.texts)
            is_first_doc = anchor_first_doc_ids == doc_keys.field("doc_id").to_numpy()
            yield {
                "doc": doc_keys,
                "in_first_holder": is_first_doc,
                **anchors.seeds(words),
            }

    doc_anchors = checkpoint_to_storage(
        map_texts(texts, extract_anchors, "doc_id long, fingerprint long")
    )
    doc_id_ranges = doc_anchors.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    shared_anchors = checkpoint_to_storage(
        doc_id_ranges.filter(F.col("first") < F.col("last")).drop("last")
    )
    by_document = skew_join(
        doc_anchors, shared_anchors, "fingerprint", "inner"
    ).groupBy("doc_id")
    shared_anchor_sets = checkpoint_to_storage(
        by_document.agg(F.collect_set(F.struct("fingerprint", "first")).alias("shared"))
    )
    release_materialized(doc_anchors, shared_anchors)
    candidate_texts = texts.join(shared_anchor_sets, "doc_id").select(
        document_join_key().alias("doc"), "text", "shared"
    )
    schema = f"doc struct<doc_id: long, text_hash: long>, in_first_holder boolean, {SEED_COLUMNS}"
    return map_texts(candidate_texts, extract_seeds, schema)


def _extend_seeds(pairs: DataFrame, min_words: int) -> DataFrame:
    """Extend each seed into a ``match`` with its source, setting ``context`` to null if the match covers all of it."""
    lead = F.col("lead").cast("int")
    source_lead = F.col("source.lead").cast("int")

    def compute_match_lengths(seed_words: Column, source_words: Column) -> Column:
        def count_matching_words(first_offset: int, last_offset: int) -> Column:
            offsets = F.sequence(F.lit(first_offset), F.lit(last_offset))
            word_matches = F.transform(
                offsets,
                lambda offset: F.get(seed_words, lead + offset)
                == F.get(source_words, source_lead + offset),
            )
            return (
                F.array_position(
                    F.transform(
                        word_matches, lambda is_match: is_match.eqNullSafe(True)
                    ),
                    False,
                )
                - 1
            )

        return F.array(
            count_matching_words(-1, -min_words), count_matching_words(0, min_words)
        )

    context = F.split("context", " ")
    context_lengths = F.array(lead, F.size(context) - lead).cast("array<long>")
    is_exact_match = (F.col("context") == F.col("source.context")) & (
        lead == source_lead
    )
    match_lengths = bind_once(
        context,
        lambda seed_words: bind_once(
            F.split("source.context", " "),
            lambda source_words: compute_match_lengths(seed_words, source_words),
        ),
    )
    anchor_start = F.col("start") + lead
    extent = F.col("reach")
    match = F.struct(
        (anchor_start - extent[0]).alias("start"),
        (anchor_start + extent[1]).alias("stop"),
        F.col("source.doc_id").alias("source_id"),
        (F.col("source.start") + source_lead - anchor_start).alias("shift"),
    )
    return pairs.withColumn(
        "reach", F.when(is_exact_match, context_lengths).otherwise(match_lengths)
    ).select(
        "doc",
        match.alias("match"),
        "start",
        F.when(extent != context_lengths, F.col("context")).alias("context"),
    )


def _match_remaining_windows(extended: DataFrame, min_words: int) -> DataFrame:
    """Match each window not covered by its seed's match to the earliest identical window."""
    start = F.col("start")
    stop = F.col("start") + min_words
    windows = checkpoint_to_storage(
        extended.dropna(subset="context")
        .select("doc", "match", F.inline(expand_seed_to_windows(min_words)))
        .filter((start < F.col("match.start")) | (stop > F.col("match.stop")))
        .select(
            "doc",
            "start",
            F.unhex(F.substring(F.sha2("words", 256), 1, 32)).alias("digest"),
        )
    )
    doc_id_ranges = windows.groupBy("digest").agg(
        F.min(F.struct("doc.doc_id", "start")).alias("source"),
        F.max("doc.doc_id").alias("last"),
    )
    sources = checkpoint_to_storage(
        doc_id_ranges.filter(F.col("source.doc_id") < F.col("last"))
    )
    return skew_join(windows, sources, "digest", "inner").select(
        "doc",
        "start",
        stop.alias("stop"),
        F.col("source.doc_id").alias("source_id"),
        (F.col("source.start") - start).alias("shift"),
    )


def _cut(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        words = Words(batch["text"])
        texts = to_utf8_bytes(batch["text"])
        removed_counts = np.zeros(len(batch), np.int64)
        for row, spans in enumerate(batch["cuts"].to_pylist()):
            if not spans:
                continue
            byte_offsets = words.byte_starts(row)
            keep_word_mask = np.ones(words.counts[row], bool)
            for start, stop in spans:
                keep_word_mask[start:stop] = False
            keep_byte_mask = np.repeat(
                np.append(True, keep_word_mask), np.diff(byte_offsets, prepend=0)
            )
            texts[row] = np.frombuffer(texts[row], np.uint8)[keep_byte_mask].tobytes()
            removed_counts[row] = np.count_nonzero(~keep_word_mask)
        cleaned_texts = pa.array(texts, pa.string())
        yield {
            "doc_id": batch["doc_id"],
            "text": cleaned_texts,
            "n_words": words.counts,
            "n_removed": removed_counts,
        }
