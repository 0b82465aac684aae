"""Pack documents into as few training sequences as possible, splitting only those longer than a sequence.

A single packing plan is computed for the whole corpus from a histogram of chunk lengths. Each chunk is then assigned a
slot by its rank among chunks of the same length, so neither the driver nor any single task has to hold all chunks.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.llm.batches import Batches, Columns, map_texts, offsets
from wardlake.llm.corpus import checkpoint_to_storage, select_texts
from wardlake.llm.packing_plan import SequenceLayout, plan_sequences
from wardlake.llm.tokenizing import Encoder, pack_token_ids
from wardlake.operators.frames import create_small_df
from wardlake.operators.ordering import number_rows


def tokenize_and_chunk(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split into chunks of ``capacity`` tokens; the last may be shorter.

    Returns ``doc_id``, ``text_hash``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian 32-bit integers). An empty text yields one chunk containing only ``end_id``.
    Duplicate rows and rows with a null id are tokenized like any other row.
    """

    def tokenize_partition(batches: Batches) -> Iterator[Columns]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(tokenizer, end_id)
            token_ids, doc_offsets = encoder.encode(batch["text"])
            chunk_counts = -(-np.diff(doc_offsets) // capacity)
            row_indices = np.repeat(np.arange(len(batch)), chunk_counts)
            chunk_indices = (
                np.arange(len(row_indices)) - offsets(chunk_counts)[row_indices]
            )
            chunk_offsets = np.append(
                doc_offsets[row_indices] + chunk_indices * capacity, len(token_ids)
            )
            yield {
                "doc_id": batch["doc_id"].take(row_indices),
                "text_hash": batch["text_hash"].take(row_indices),
                "piece": chunk_indices,
                "start": chunk_indices * capacity,
                "length": np.diff(chunk_offsets),
                "ids": pack_token_ids(token_ids, chunk_offsets),
            }

    schema = (
        "doc_id long, text_hash long, piece int, start long, length long, ids binary"
    )
    return map_texts(
        select_texts(docs).withColumn("text_hash", F.xxhash64("text")),
        tokenize_partition,
        schema,
        batch_bytes=4 << 20,
    )


def pack_chunks(chunks: DataFrame, capacity: int = 4096) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within that sequence, overwriting those columns if present.

    Only ``length`` is required; other columns are passed through. Sequence ids start at 0, and chunks are contiguous
    within a sequence. Chunks of equal length are assigned in row hash order, which also prevents a sequence from
    containing only adjacent documents.
    """
    keys = [
        "length",
        F.xxhash64("*").alias("draw"),
        F.monotonically_increasing_id().alias("row"),
    ]
    keyed_chunks = checkpoint_to_storage(
        chunks.drop("sequence_id", "offset").select(F.struct("*").alias("piece"), *keys)
    )
    # Clamp lengths so the histogram size stays bounded even on invalid input.
    clamped_length = F.least(F.greatest("length", F.lit(0)), F.lit(capacity + 1))
    counts = dict(sorted(keyed_chunks.groupBy(clamped_length).count().collect()))
    if 0 in counts or capacity + 1 in counts:
        raise ValueError(f"every piece needs a length from 1 to {capacity}")

    schema = "length long, first_rank long, stop_rank long, first_sequence long, each long, first_offset long"
    slots = create_small_df(
        chunks.sparkSession,
        _generate_slots(plan_sequences(counts, capacity), counts),
        schema,
    )
    relative_rank = F.col("rank") - F.col("first_rank")
    # Rank only the keys so the chunk payloads, which may include all the token ids, are shuffled just once.
    assignments = (
        number_rows(keyed_chunks.drop("piece"), ["length", "draw"], "rank")
        .join(F.broadcast(slots), "length")
        .filter((relative_rank >= 0) & (F.col("rank") < F.col("stop_rank")))
        .select(
            "row",
            (
                F.col("first_sequence")
                + F.call_function("div", relative_rank, F.col("each"))
            ).alias("sequence_id"),
            (
                F.col("first_offset") + relative_rank % F.col("each") * F.col("length")
            ).alias("offset"),
        )
    )
    return keyed_chunks.join(assignments, "row").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens``, ``ids``, and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_chunks)
        .select(
            "sequence_id",
            "n_tokens",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _generate_slots(
    plan: list[SequenceLayout], counts: Mapping[int, int]
) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and placement for each chunk length in each layout. Ranks start at 1, ordered by length."""
    next_ranks = dict(zip(counts, accumulate(counts.values(), initial=1)))
    first_sequence = 0
    for layout in plan:
        offset = 0
        for length, per_sequence in layout.pieces.items():
            first_rank = next_ranks[length]
            next_ranks[length] += per_sequence * layout.sequences
            yield length, first_rank, next_ranks[
                length
            ], first_sequence, per_sequence, offset
            offset += per_sequence * length
        first_sequence += layout.sequences
