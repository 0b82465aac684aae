"""Score documents with a distributed stupid-backoff n-gram model (Brants et al., 2007).

The model is one count table per n, partitioned by the n-gram's 64-bit hash, so it never has to fit on one machine.
Scoring explodes documents into n-grams, joins them to the matching partition, and sums the log scores by document.

A corpus has several n-grams per word, too many to shuffle as individual rows. Instead, each block of documents emits
one row per partition with an array of its distinct n-grams, and the join returns an array of counts. This also avoids
skew: even a word that makes up a third of the corpus is shuffled only once per block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.llm.batches import (
    Batches,
    Columns,
    to_list_array,
    map_texts,
    offsets,
    find_run_bounds,
)
from wardlake.llm.corpus import checkpoint_to_storage, select_texts, text_or_empty
from wardlake.llm.words import NORMALIZED_BYTE_MAP, Words, ngram_hashes
from wardlake.operators.frames import union_all

# Target bytes of input text per document block and per count table partition.
BLOCK_BYTES = 4 << 20
PARTITION_BYTES = 8 << 20


@dataclass(frozen=True)
class NgramCounts:
    """Checkpointed count tables for n = 1, 2 and so on.

    Each table has one row per ``partition``, with its sorted ``ngrams``, their ``counts``, and the ``total`` number of
    occurrences, including those of n-grams pruned by ``min_count``.
    """

    tables: list[DataFrame]
    partitions: int
    n_words: int


def count_ngrams(docs: DataFrame, order: int = 3, min_count: int = 1) -> NgramCounts:
    """Count n-grams of up to ``order`` words in ``text``, keeping those that occur at least ``min_count`` times.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. N-grams never cross
    document boundaries, and duplicate rows are counted each time.
    """
    texts = docs.select(text_or_empty().alias("text"))
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(2 * shuffle_partitions, math.ceil(text_bytes / PARTITION_BYTES))
    tables = [
        checkpoint_to_storage(_build_count_table(texts, n, n_partitions, min_count))
        for n in range(1, order + 1)
    ]
    return NgramCounts(
        tables, n_partitions, tables[0].agg(F.sum("total")).first()[0] or 0
    )


def score_documents(
    docs: DataFrame,
    model: NgramCounts,
    backoff: float = 0.4,
    leave_one_out: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_unseen``, ``log10_score`` and ``perplexity`` for every row.

    A word's score is the count of the longest known n-gram ending in it, divided by the count of that n-gram's context,
    and multiplied by ``backoff`` for each longer n-gram that is unknown. Unigram counts are divided by the total word
    count, and unseen words back off once more, to a count of 1. A document with no words has a log score of 0 and null
    perplexity. Duplicate rows and rows with a null id are scored too.

    Set ``leave_one_out`` if the model was built from these documents. Each occurrence is then excluded from its own
    counts, so n-grams seen once are treated as unknown and a ``min_count`` of 2 does not change any score.
    """
    blocks = checkpoint_to_storage(_build_document_blocks(select_texts(docs)))
    counts_by_order = [
        checkpoint_to_storage(
            _join_counts(blocks, table, n, model.partitions)
        ).withColumn("n", F.lit(n))
        for n, table in enumerate(model.tables, start=1)
    ]
    order = len(model.tables)
    held_out_count = int(leave_one_out)
    total_words = max(model.n_words - leave_one_out, 1)

    def score_block(block: pa.Table, block_counts: pa.Table) -> pa.Table:
        words = Words(_values(block["texts"]), NORMALIZED_BYTE_MAP)
        hashes, block_counts = words.hashes(), block_counts.sort_by("partition")

        def get_counts_by_position(n: int) -> np.ndarray:
            starts = words.ngram_starts(n)
            counts = np.zeros(len(hashes), np.int64)
            _, inverse_indices = np.unique(
                _hash_ngrams(words, hashes, n), return_inverse=True
            )
            counts[starts] = _values(
                block_counts.filter(pc.field("n") == n)["counts"]
            ).to_numpy()[inverse_indices]
            return np.maximum(counts - held_out_count, 0)

        counts = get_counts_by_position(1)
        is_unseen = counts == 0
        scores = np.where(is_unseen, backoff, counts) / total_words
        for n in range(2, order + 1):
            context_counts, counts, starts = (
                counts,
                get_counts_by_position(n),
                words.ngram_starts(n),
            )
            frequencies = counts[starts] / np.maximum(context_counts[starts], 1)
            scores[starts + n - 1] = np.where(
                frequencies > 0, frequencies, backoff * scores[starts + n - 1]
            )

        doc_indices = np.repeat(np.arange(len(words.counts)), words.counts)
        columns = {
            "doc_id": _values(block["doc_ids"]),
            "n_words": words.counts,
            "n_unseen": np.bincount(
                doc_indices[is_unseen], minlength=len(words.counts)
            ),
            "log10_score": np.bincount(
                doc_indices, np.log10(scores), len(words.counts)
            ).astype(np.float64),
        }
        return pa.table(columns)

    cogrouped = blocks.groupBy("block").cogroup(
        union_all(counts_by_order).groupBy("block")
    )
    doc_scores = cogrouped.applyInArrow(
        score_block, "doc_id long, n_words long, n_unseen long, log10_score double"
    )
    return doc_scores.withColumn(
        "perplexity", F.pow(10.0, -F.try_divide("log10_score", "n_words"))
    )


def _build_document_blocks(texts: DataFrame) -> DataFrame:
    """Group documents into blocks. Once checkpointed, the ``block`` id is a stable key for joining counts back."""

    def pack_blocks(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            bounds = np.array([0, len(batch)])
            yield {
                "doc_ids": to_list_array(batch["doc_id"], bounds),
                "texts": to_list_array(batch["text"], bounds),
            }

    blocks = map_texts(
        texts, pack_blocks, "doc_ids array<long>, texts array<string>", BLOCK_BYTES
    )
    return blocks.withColumn("block", F.monotonically_increasing_id())


def _build_count_table(
    texts: DataFrame, n: int, n_partitions: int, min_count: int
) -> DataFrame:
    def count_block_ngrams(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield _partition_ngram_counts(batch["text"], n, n_partitions)

    def merge_counts(partial_counts: pa.Table) -> pa.Table:
        ngrams, counts = (
            _values(partial_counts[name]).to_numpy() for name in ("ngrams", "counts")
        )
        sort_order = np.argsort(ngrams)
        run_starts = find_run_bounds(ngrams[sort_order])[:-1]
        totals = np.add.reduceat(counts[sort_order], run_starts, dtype=np.int64)
        meets_min_count = totals >= min_count
        columns = {
            "ngrams": [ngrams[sort_order[run_starts[meets_min_count]]]],
            "counts": [totals[meets_min_count]],
        }
        return pa.table(
            {
                "partition": partial_counts["partition"][:1],
                **columns,
                "total": [totals.sum()],
            }
        )

    exploded = map_texts(
        texts,
        count_block_ngrams,
        "partition long, ngrams array<long>, counts array<int>",
        BLOCK_BYTES,
    )
    schema = "partition long, ngrams array<long>, counts array<long>, total long"
    return exploded.groupBy("partition").applyInArrow(merge_counts, schema)


def _join_counts(
    blocks: DataFrame, count_table: DataFrame, n: int, n_partitions: int
) -> DataFrame:
    """Left-join each block's distinct n-grams to the table, returning ``counts`` by ``block`` and ``partition``."""

    def explode_ngrams(batches: Batches) -> Batches:
        for batch in batches:
            for block, texts in zip(batch["block"], batch["texts"]):
                exploded = pa.record_batch(
                    _partition_ngram_counts(texts.values, n, n_partitions)
                ).drop_columns("counts")
                yield exploded.append_column("block", pa.repeat(block, len(exploded)))

    def look_up_counts(queries: pa.Table, partition_counts: pa.Table) -> pa.Table:
        # Append a sentinel so that n-grams sorting after the last stored one stay in bounds.
        ngrams, counts = (
            np.append(_values(partition_counts[name]).to_numpy(), 0)
            for name in ("ngrams", "counts")
        )
        query_ngrams = _values(queries["ngrams"]).to_numpy()
        indices = np.searchsorted(ngrams[:-1], query_ngrams)
        query_counts = np.where(ngrams[indices] == query_ngrams, counts[indices], 0)
        bounds = offsets(pc.list_value_length(queries["ngrams"]).to_numpy())
        return queries.select(["block", "partition"]).append_column(
            "counts", to_list_array(query_counts, bounds)
        )

    exploded = blocks.select("block", "texts").mapInArrow(
        explode_ngrams, "partition long, ngrams array<long>, block long"
    )
    cogrouped = exploded.groupBy("partition").cogroup(count_table.groupBy("partition"))
    return cogrouped.applyInArrow(
        look_up_counts, "block long, partition long, counts array<long>"
    )


def _partition_ngram_counts(texts: pa.Array, n: int, n_partitions: int) -> Columns:
    """Count each distinct n-gram in ``texts`` and range-partition by hash, returning one row per partition."""
    words = Words(texts, NORMALIZED_BYTE_MAP)
    ngrams, counts = np.unique(
        _hash_ngrams(words, words.hashes(), n), return_counts=True
    )
    partition_ids = ((ngrams >> 33) + (1 << 30)) * n_partitions >> 31
    bounds = find_run_bounds(partition_ids)
    return {
        "partition": partition_ids[bounds[:-1]],
        "ngrams": to_list_array(ngrams, bounds),
        "counts": to_list_array(counts.astype(np.int32), bounds),
    }


def _hash_ngrams(words: Words, word_hashes: np.ndarray, n: int) -> np.ndarray:
    return ngram_hashes(word_hashes, n)[words.ngram_starts(n)].view(np.int64)


def _values(column: pa.ChunkedArray) -> pa.Array:
    """Flatten a list column into a single array."""
    return column.combine_chunks().flatten()
