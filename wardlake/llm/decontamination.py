"""Detect benchmark contamination in training documents using winnowing fingerprints.

Both sides are winnowed with the same parameters, so any shared window produces the same fingerprint in both. Training
fingerprints are joined to benchmark fingerprints, and each hit is expanded to its surrounding windows, which are
compared word for word. A fixed-size bitmap filters out most training fingerprints before any shuffle. The benchmark
itself is never collected to the driver, so it can be any size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.llm.batches import (
    Batches,
    Columns,
    ddl_to_arrow_schema,
    to_list_array,
    map_texts,
)
from wardlake.llm.corpus import (
    document_join_key,
    filter_by_document_keys,
    checkpoint_to_storage,
    select_texts,
    text_or_empty,
)
from wardlake.llm.winnowing import (
    SEED_COLUMNS,
    merge_spans,
    expand_seed_to_windows,
    winnow,
)
from wardlake.llm.words import NORMALIZED_BYTE_MAP, Words
from wardlake.operators.skew import many_to_many_join, skew_join

# Items shorter than a window use their own length as the window width, so each seed records its width.
_SEED_COLUMNS = f"{SEED_COLUMNS}, width int"
_WINDOW_KEYS = ["fingerprint", "words"]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    gram_words: int = 7,
    bitmap_bytes: int = 8 << 20,
) -> DataFrame:
    """Find every occurrence of ``window_words`` consecutive words of a benchmark item, or of the whole item if shorter.

    ``benchmark`` has ``item_id`` and ``text`` columns. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A to Z lowercased. For every row of ``docs``, including duplicates and null ids, returns
    ``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` (number of matched words), the matched ``spans`` (``start`` and
    ``stop`` word offsets) and the distinct ``item_ids`` as sorted strings. Items with no words match nothing; items
    with a null id still match but are not listed. ``gram_words`` and ``bitmap_bytes`` affect only performance.
    """
    benchmark_seeds = checkpoint_to_storage(
        _extract_benchmark_seeds(benchmark, window_words, gram_words)
    )
    doc_seeds = checkpoint_to_storage(
        _extract_training_seeds(docs, benchmark_seeds, gram_words, bitmap_bytes)
    )
    windows_expr = F.inline(expand_seed_to_windows(F.col("width")))
    item_windows = checkpoint_to_storage(
        benchmark_seeds.select("item_id", "fingerprint", windows_expr)
        .drop("start")
        .distinct()
    )
    windows, set_members = _build_item_sets(item_windows)

    benchmark_fingerprints = benchmark_seeds.select("fingerprint").distinct()
    hits = skew_join(
        doc_seeds.select("doc", F.inline("seeds")),
        benchmark_fingerprints,
        "fingerprint",
        "inner",
    )
    candidate_windows = hits.select("doc", "fingerprint", "width", windows_expr)
    matches = checkpoint_to_storage(
        skew_join(
            checkpoint_to_storage(candidate_windows), windows, _WINDOW_KEYS, "inner"
        ).drop(*_WINDOW_KEYS)
    )

    spans = merge_spans(
        matches.withColumn("stop", F.col("start") + F.col("width")), ["doc"]
    ).groupBy("doc")
    coverage = spans.agg(
        F.sum(F.col("stop") - F.col("start")).alias("n_hit"),
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"),
    )
    matched_items = many_to_many_join(
        checkpoint_to_storage(matches.select("doc", "item_set").distinct()),
        set_members,
        "item_set",
        "inner",
    )
    items_by_doc = matched_items.groupBy("doc").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    return doc_seeds.join(coverage.join(items_by_doc, "doc"), "doc", "left").select(
        "doc.*",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        *(F.coalesce(name, F.array()).alias(name) for name in ("spans", "item_ids")),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop the rows of ``docs`` in which ``find_contamination`` finds a match, preserving all columns."""
    return filter_by_document_keys(
        docs,
        checkpoint_to_storage(
            find_contamination(docs, benchmark, window_words).filter("n_hit > 0")
        ),
        "left_anti",
    )


def _build_item_sets(item_windows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each distinct window with a 128-bit hash of the set of items containing it, and each set's members.

    Many items can share a long passage, such as task instructions. Grouping them into a set means a document containing
    the passage is joined to those items once, rather than once per window.
    """
    set_hash = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(salt), "item_id")) for salt in range(2))
    )
    windows = checkpoint_to_storage(
        item_windows.groupBy(*_WINDOW_KEYS).agg(set_hash.alias("item_set"))
    )
    representatives = (
        windows.groupBy("item_set")
        .agg(F.min(F.struct(*_WINDOW_KEYS)).alias("window"))
        .select("item_set", "window.*")
    )
    return windows, checkpoint_to_storage(
        skew_join(item_windows, representatives, _WINDOW_KEYS, "inner").select(
            "item_set", "item_id"
        )
    )


def _extract_benchmark_seeds(
    benchmark: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    def extract_seeds(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            words = Words(batch["text"], NORMALIZED_BYTE_MAP)
            hashes = words.hashes()
            widths = np.minimum(words.counts, window_words)
            for width in np.unique(widths[widths > 0]).tolist():
                anchors = winnow(words, hashes, width, min(gram_words, width))
                anchors = anchors.where(widths[anchors.texts] == width)
                item_ids = batch["item_id"].take(anchors.texts)
                yield {
                    "item_id": item_ids,
                    "width": widths[anchors.texts],
                    **anchors.seeds(words),
                }

    items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty().alias("text")
    )
    return map_texts(items, extract_seeds, f"item_id string, {_SEED_COLUMNS}")


def _extract_training_seeds(
    docs: DataFrame, benchmark_seeds: DataFrame, gram_words: int, bitmap_bytes: int
) -> DataFrame:
    """Return every document with its word count and the seeds that pass the benchmark bitmap filter."""
    widths = [
        width for (width,) in benchmark_seeds.select("width").distinct().collect()
    ]
    broadcast_bitmap = docs.sparkSession.sparkContext.broadcast(
        _build_fingerprint_bitmap(benchmark_seeds, max(bitmap_bytes // 8, 1))
    )
    seed_schema = ddl_to_arrow_schema(_SEED_COLUMNS)

    def extract_seeds(batches: Batches) -> Iterator[Columns]:
        bitmap = broadcast_bitmap.value
        for batch in batches:
            words = Words(batch["text"], NORMALIZED_BYTE_MAP)
            hashes = words.hashes()
            seeds = [pa.array([], pa.struct(seed_schema))]
            doc_indices = [np.empty(0, np.int64)]
            for width in widths:
                anchors = winnow(words, hashes, width, min(gram_words, width))
                cells = bitmap[(anchors.fingerprints >> 6) % len(bitmap)]
                anchors = anchors.where((cells >> (anchors.fingerprints & 63)) & 1 == 1)
                columns = {
                    **anchors.seeds(words),
                    "width": np.full(len(anchors.texts), width),
                }
                seeds.append(
                    pa.RecordBatch.from_pydict(columns, seed_schema).to_struct_array()
                )
                doc_indices.append(anchors.texts)
            doc_indices = np.concatenate(doc_indices)
            sort_order = np.argsort(doc_indices, kind="stable")
            seeds_by_doc = to_list_array(
                pa.concat_arrays(seeds).take(sort_order),
                np.searchsorted(doc_indices[sort_order], range(len(batch) + 1)),
            )
            yield {"doc": batch["doc"], "n_words": words.counts, "seeds": seeds_by_doc}

    schema = f"doc struct<doc_id long, text_hash long>, n_words long, seeds array<struct<{_SEED_COLUMNS}>>"
    return map_texts(
        select_texts(docs, document_join_key().alias("doc")), extract_seeds, schema
    )


def _build_fingerprint_bitmap(seeds: DataFrame, n_cells: int) -> np.ndarray:
    """Build a bitmap of 64-bit cells with one bit set per fingerprint. Collects at most one row per cell."""
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod("fingerprint", F.lit(64)).cast("int")
    )
    cell_index = F.pmod(F.shiftright("fingerprint", 6), F.lit(n_cells))
    nonzero_cells = (
        seeds.groupBy(cell_index.alias("cell"))
        .agg(F.bit_or(bit_mask).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(n_cells, np.int64)
    bitmap[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bitmap
