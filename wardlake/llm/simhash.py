"""Near-duplicate detection with SimHash fingerprints and covering locality-sensitive hashing (Pagh, 2016).

Each bit position is assigned a vector of r + 1 bits. Every non-zero vector v defines a mask that selects the positions
whose vector has an odd dot product with v. Any r vectors are all orthogonal to some v, so two fingerprints within
Hamming distance r are equal under that mask. There are no false negatives, and fingerprints are only compared within a
bucket.

Exact duplicates share a fingerprint, which is searched only once. A bucket too large for one task is split recursively,
with new masks over the bits that still vary among its members, until every sub-bucket is within the size limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm.batches import Batches, Columns, map_texts, to_utf8_bytes
from wardlake.llm.corpus import (
    document_join_key,
    filter_by_document_keys,
    checkpoint_to_storage,
    select_texts,
)
from wardlake.operators.frames import unique_column_name, union_all
from wardlake.operators.graph import connected_components
from wardlake.operators.skew import skew_join

HASH_SEED = 42

_BUCKET_KEYS = ["mask", "bits"]
_SMALL_BUCKET_SIZE = 16
_VOTE_BATCH_SIZE = 65_535


def fingerprint_documents(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the 64-bit SimHash ``fingerprint`` for every row.

    A bit is set if it is set in more than half the XXH64 hashes of the text's word shingles, after ASCII lowercasing. A
    text shorter than ``shingle_words`` forms a single shingle, and a text with no words has fingerprint 0.
    """

    def compute_fingerprints(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            fingerprints = np.frombuffer(
                b"".join(
                    _simhash(text, shingle_words)
                    for text in to_utf8_bytes(batch["text"])
                ),
                "<i8",
            )
            yield {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "fingerprint": fingerprints,
            }

    texts = select_texts(docs).withColumn("text_hash", F.xxhash64("text"))
    return map_texts(
        texts, compute_fingerprints, "doc_id long, text_hash long, fingerprint long"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    bucket_limit: int = 4096,
) -> DataFrame:
    """Return the ``fingerprint_documents`` columns plus ``component_id``, the minimum id in the connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``; texts with no words are not
    special-cased. Every row is returned, including duplicates. Rows with a null id are grouped too, and a group with
    only null ids has a null ``component_id``.
    """
    fingerprints = checkpoint_to_storage(fingerprint_documents(docs, shingle_words))
    return skew_join(
        fingerprints,
        _fingerprint_components(fingerprints, max_distance, bucket_limit),
        "fingerprint",
    ).select(*fingerprints.columns, F.col("first.doc_id").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    bucket_limit: int = 4096,
) -> DataFrame:
    """Keep a single row, with all its columns, per near-duplicate group: the one with the minimum id, nulls last.

    The documents are anti-joined to the keys of the rows to drop, which are usually far fewer than the rows to keep.
    """
    fingerprints = checkpoint_to_storage(fingerprint_documents(docs, shingle_words))
    grouped = skew_join(
        fingerprints,
        _fingerprint_components(fingerprints, max_distance, bucket_limit),
        "fingerprint",
    )
    is_first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (
        F.col("text_hash") == F.col("first.text_hash")
    )
    duplicates = grouped.filter(~is_first | (F.col("first.copies") > 1))
    duplicates = checkpoint_to_storage(
        duplicates.select("doc_id", "text_hash", is_first.alias("is_first")).distinct()
    )
    unique_docs = filter_by_document_keys(docs, duplicates, "left_anti")
    keys_to_deduplicate = duplicates.filter("is_first")
    if keys_to_deduplicate.isEmpty():
        return unique_docs
    key_col = unique_column_name(docs, "doc")
    return unique_docs.union(
        filter_by_document_keys(docs, keys_to_deduplicate)
        .withColumn(key_col, document_join_key())
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = 4, bucket_limit: int = 4096
) -> DataFrame:
    """Build edges (``one``, ``other``) that connect distinct ``fingerprint`` values into near-duplicate components.

    The components are the same as with an edge for every pair within ``max_distance``, but each bucket contributes only
    a spanning forest, so the edge count is linear in the number of fingerprints. No task compares more than
    ``bucket_limit`` fingerprints with each other; the limit does not affect connectivity.
    """
    if bucket_limit < 2 ** (max_distance + 1):
        raise ValueError(
            f"buckets cannot be split below {2 ** (max_distance + 1)} fingerprints at this distance"
        )
    pattern = covering_pattern(max_distance)

    def compute_split_masks(batches: Batches) -> Batches:
        for batch in batches:
            masks = [
                covering_masks(pattern, varying_bits)
                for varying_bits in batch["free"].to_pylist()
            ]
            yield batch.select(_BUCKET_KEYS).append_column(
                "masks", pa.array(masks, pa.list_(pa.int64()))
            )

    def build_bucket_edges(batches: Batches) -> Batches:
        for batch in batches:
            buckets = batch["members"].to_numpy(zero_copy_only=False)
            edges = np.concatenate(
                [_spanning_edges(members, max_distance) for members in buckets]
            )
            yield pa.record_batch({"one": edges[:, 0], "other": edges[:, 1]})

    def assign_buckets(members: DataFrame) -> DataFrame:
        exploded = members.select("fingerprint", F.explode("masks").alias("mask"))
        return exploded.withColumn(
            "bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )

    masks = F.array(
        *(F.lit(mask).cast("long") for mask in covering_masks(pattern).tolist())
    )
    members, finalized_parts = (
        assign_buckets(fingerprints.withColumn("masks", masks)),
        [],
    )
    while True:
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        bucket_sizes = members.groupBy(*_BUCKET_KEYS).agg(
            F.count("*").alias("size"), varying_bits.alias("free")
        )
        oversized = checkpoint_to_storage(
            bucket_sizes.filter(F.col("size") > bucket_limit)
        )
        if oversized.isEmpty():
            break
        with_masks = skew_join(
            members,
            checkpoint_to_storage(
                oversized.mapInArrow(
                    compute_split_masks, "mask long, bits long, masks array<long>"
                )
            ),
            _BUCKET_KEYS,
        )
        finalized_parts.append(
            with_masks.filter(F.isnull("masks")).select(*members.columns)
        )
        members = checkpoint_to_storage(assign_buckets(with_masks).distinct())
    buckets = (
        part.groupBy(*_BUCKET_KEYS).agg(
            F.sort_array(F.collect_list("fingerprint")).alias("members")
        )
        for part in (*finalized_parts, members)
    )
    candidate_buckets = union_all(buckets).filter(
        _may_contain_near_pair(F.col("members"), max_distance)
    )
    return candidate_buckets.select("members").mapInArrow(
        build_bucket_edges, "one long, other long"
    )


def covering_pattern(max_distance: int) -> np.ndarray:
    """Build a binary matrix with one row per mask, marking which of the 64 bit positions it selects.

    Any choice of vectors covers all pairs within ``max_distance``. Unit vectors come first, so that every mask selects
    one of the leading positions. The rest are chosen greedily to favor the masks with the fewest selected bits, which
    keeps buckets small.
    """
    vectors = np.arange(1, 2 ** (max_distance + 1))
    dot_products = (np.bitwise_count(vectors[:, None] & vectors) & 1).astype(np.int64)
    columns = [dot_products[:, 2**bit - 1] for bit in range(max_distance + 1)]
    while len(columns) < 64:
        bits_per_mask = np.sum(columns, axis=0)
        columns.append(
            dot_products[
                :, np.argmax(2 ** (bits_per_mask.max() - bits_per_mask) @ dot_products)
            ]
        )
    return np.column_stack(columns).astype(np.uint64)


def covering_masks(pattern: np.ndarray, varying_bits: int = -1) -> np.ndarray:
    """Build the masks for fingerprints that differ only in ``varying_bits``; every mask selects all other bits."""
    positions = np.array(
        [1 << bit for bit in range(64) if varying_bits >> bit & 1], np.uint64
    )
    return (pattern[:, : len(positions)] @ positions).view(np.int64) | ~varying_bits


def _fingerprint_components(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to its ``component`` and that component's ``first`` row with its copy count."""
    row_counts = fingerprints.groupBy(*fingerprints.columns).agg(
        F.count("*").alias("copies")
    )
    first_row = F.min(
        F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", "text_hash", "copies")
    ).alias("first")
    distinct = checkpoint_to_storage(row_counts.groupBy("fingerprint").agg(first_row))
    components = connected_components(
        build_fingerprint_edges(
            distinct.select("fingerprint"), max_distance, bucket_limit
        )
    )
    labelled = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    labelled = checkpoint_to_storage(
        labelled.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    representatives = checkpoint_to_storage(
        labelled.groupBy("component").agg(F.min("first").alias("first"))
    )
    return checkpoint_to_storage(
        skew_join(labelled.drop("first"), representatives, "component")
    )


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * votes > len(hashes)).tobytes()


def _may_contain_near_pair(members: Column, max_distance: int) -> Column:
    """Prefilter buckets in the JVM: with billions of fingerprints, nearly every bucket has a few chance collisions."""

    def has_neighbor(fingerprint: Column) -> Column:
        return F.exists(
            members,
            lambda other: F.bit_count(fingerprint.bitwiseXOR(other)).between(
                1, max_distance
            ),
        )

    size = F.size(members)
    return (size > 1) & ((size > _SMALL_BUCKET_SIZE) | F.exists(members, has_neighbor))


def _spanning_edges(members: np.ndarray, max_distance: int) -> np.ndarray:
    """Connect each fingerprint to the smallest one in its component within the bucket. ``members`` must be sorted."""
    edges = []
    while len(members) > 1:
        root, members = members[0], members[1:]
        frontier = [root]
        while frontier and len(members):
            is_neighbor = (
                np.bitwise_count((members ^ frontier.pop()).view(np.uint64))
                <= max_distance
            )
            neighbors, members = members[is_neighbor].tolist(), members[~is_neighbor]
            frontier += neighbors
            edges += [(root, member) for member in neighbors]
    return np.array(edges, np.int64).reshape(-1, 2)
