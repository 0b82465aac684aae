"""Store a corpus as token ids in grammar-compressed shards, with support for random-access reads.

The output directory contains the shard files and a Parquet ``manifest`` listing each shard's ``file``, ``n_documents``,
``n_tokens``, ``n_bytes`` and ``start``, its global token offset. The manifest is written last.

Shard files are little-endian. The header is the magic ``REPAIR01`` and the CRC-32 of the rest of the file, stored as
64 bits. Nine arrays follow, each prefixed with its NumPy type code (8 bytes) and length (64 bits) and padded to an
8-byte boundary: the document ids, their null mask, the document token offsets, and the six arrays of the ``Grammar``.
"""

from __future__ import annotations

import math
import struct
import zlib
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake import folders
from wardlake.llm.batches import Batches, Columns, map_texts
from wardlake.llm.corpus import checkpoint_to_storage, select_texts
from wardlake.llm.files import open_file, write_file_atomically
from wardlake.llm.grammar import Grammar, compress
from wardlake.llm.tokenizing import Encoder, pack_token_ids
from wardlake.operators.frames import create_small_df
from wardlake.operators.sizing import input_bytes, shuffle_partitions

MAGIC = b"REPAIR01"

# Each task encodes a distinct word only once, so give it enough input for a high cache hit rate.
_TASK_INPUT_BYTES = 32 << 20
_TAG, _TAG_BYTES = "<8sQ", 16


class Shard(NamedTuple):
    """In-memory representation of a shard file."""

    doc_ids: np.ndarray
    lacks_id: np.ndarray
    bounds: np.ndarray
    grammar: Grammar

    def to_bytes(self) -> bytes:
        parts = []
        for array in (self.doc_ids, self.lacks_id, self.bounds, *self.grammar):
            array = array.astype(array.dtype.newbyteorder("<"), copy=False)
            header = struct.pack(_TAG, array.dtype.str.encode(), len(array))
            parts += [header, array.tobytes(), bytes(-array.nbytes % 8)]
        body = b"".join(parts)
        return struct.pack(_TAG, MAGIC, zlib.crc32(body)) + body

    @classmethod
    def read(cls, path: str) -> Shard:
        with open_file(path) as file:
            content = file.read()
        if content[:_TAG_BYTES] != struct.pack(
            _TAG, MAGIC, zlib.crc32(content[_TAG_BYTES:])
        ):
            raise ValueError(f"{path} is damaged or is no token shard")
        arrays, offset = [], _TAG_BYTES
        while offset < len(content):
            type_code, length = struct.unpack_from(_TAG, content, offset)
            arrays.append(
                np.frombuffer(
                    content,
                    type_code.rstrip(b"\0").decode(),
                    length,
                    offset + _TAG_BYTES,
                )
            )
            offset += _TAG_BYTES + 8 * math.ceil(arrays[-1].nbytes / 8)
        return cls(*arrays[:3], Grammar(*arrays[3:]))


def write_token_shards(
    docs: DataFrame,
    shard_dir: str,
    tokenizer: str,
    end_id: int,
    shard_text_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenize every row, append ``end_id``, and write the token ids to a new directory, ordered by ``doc_id``.

    ``tokenizer`` is a definition returned by ``read_tokenizer``. Each shard contains whole documents with about
    ``shard_text_bytes`` of text in total. An empty text encodes to just ``end_id``. Duplicate rows are all written,
    rows that share an id are ordered by text hash, and null ids sort first. Returns the manifest.
    """
    spark = docs.sparkSession
    if folders.exists(spark, shard_dir):
        raise FileExistsError(shard_dir)
    shard_dir = folders.qualified(spark, shard_dir)

    def write_partition(batches: Batches) -> Iterator[Columns]:
        partition_id = TaskContext.get().partitionId()
        encoder = None
        for batch_index, batch in enumerate(batches):
            encoder = encoder or Encoder(tokenizer, end_id)
            token_ids, bounds = encoder.encode(batch["text"])
            null_id_mask = batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
            shard = Shard(
                batch["doc_id"].fill_null(0).to_numpy(),
                null_id_mask,
                bounds,
                compress(token_ids),
            )
            file_name = f"{partition_id:06}-{batch_index:06}.repair"
            n_bytes = write_file_atomically(shard_dir, file_name, [shard.to_bytes()])
            stats = {
                "n_documents": [len(batch)],
                "n_tokens": [len(token_ids)],
                "n_bytes": [n_bytes],
            }
            yield {"task": [partition_id], "file": [file_name], **stats}

    n_partitions = max(
        1,
        min(shuffle_partitions(docs), math.ceil(input_bytes(docs) / _TASK_INPUT_BYTES)),
    )
    # The input partition id is the final tiebreaker, so a heavily duplicated row is also spread across partitions.
    sort_keys = ["doc_id", "text_hash", "origin"]
    texts = select_texts(docs, F.spark_partition_id().alias("origin")).withColumn(
        "text_hash", F.xxhash64("text")
    )
    sorted_texts = texts.repartitionByRange(
        n_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    schema = "task int, file string, n_documents long, n_tokens long, n_bytes long"
    manifest = _with_start_offsets(
        checkpoint_to_storage(
            map_texts(sorted_texts, write_partition, schema, shard_text_bytes)
        )
    )
    manifest.write.parquet(f"{shard_dir}/manifest")
    return spark.read.parquet(f"{shard_dir}/manifest")


def read_token_shards(spark: SparkSession, shard_dir: str) -> DataFrame:
    """Read each stored document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers)."""
    shard_dir = folders.qualified(spark, shard_dir)

    def read_partition(batches: Batches) -> Batches:
        for shard_start, shard in _read_manifest_shards(shard_dir, batches):
            columns = {
                "doc_id": pa.array(shard.doc_ids, mask=shard.lacks_id),
                "start": shard_start + shard.bounds[:-1],
                "n_tokens": np.diff(shard.bounds),
                "ids": pack_token_ids(
                    shard.grammar.decode(0, shard.bounds[-1]), shard.bounds
                ),
            }
            yield pa.record_batch(columns)

    manifest = spark.read.parquet(f"{shard_dir}/manifest")
    return _repartition_manifest(manifest).mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(
    spark: SparkSession, shard_dir: str, start: int, stop: int
) -> DataFrame:
    """Read the global token range ``[start, stop)``, returning one (``start``, ``ids``) row per overlapping shard.

    Only overlapping shards are opened, and only the grammar rules that cover the range are expanded.
    """
    shard_dir = folders.qualified(spark, shard_dir)

    def read_partition(batches: Batches) -> Batches:
        for shard_start, shard in _read_manifest_shards(shard_dir, batches):
            overlap_start = max(start, shard_start)
            token_ids = shard.grammar.decode(
                overlap_start - shard_start, min(stop - shard_start, shard.bounds[-1])
            )
            yield pa.record_batch(
                {
                    "start": [overlap_start],
                    "ids": pack_token_ids(token_ids, np.array([0, len(token_ids)])),
                }
            )

    overlaps = F.greatest("start", F.lit(start)) < F.least(
        F.col("start") + F.col("n_tokens"), F.lit(stop)
    )
    manifest = spark.read.parquet(f"{shard_dir}/manifest").filter(overlaps)
    return _repartition_manifest(manifest).mapInArrow(
        read_partition, "start long, ids binary"
    )


def _with_start_offsets(shards: DataFrame) -> DataFrame:
    """Add each shard's global token offset: its task's base offset plus a running total within the task."""
    task_totals = dict(sorted(shards.groupBy("task").agg(F.sum("n_tokens")).collect()))
    base_offsets = create_small_df(
        shards.sparkSession,
        zip(task_totals, accumulate(task_totals.values(), initial=0)),
        "task int, base long",
    )
    running_total = F.sum("n_tokens").over(Window.partitionBy("task").orderBy("file"))
    start = F.col("base") + running_total - F.col("n_tokens")
    return (
        shards.join(F.broadcast(base_offsets), "task")
        .withColumn("start", start)
        .drop("task", "base")
    )


def _repartition_manifest(manifest: DataFrame) -> DataFrame:
    """Repartition for parallel reads; Spark would otherwise partition by the manifest's size, not the shards'."""
    return manifest.repartition(
        max(1, min(manifest.count(), shuffle_partitions(manifest)))
    )


def _read_manifest_shards(
    shard_dir: str, manifest: Batches
) -> Iterator[tuple[int, Shard]]:
    for batch in manifest:
        for entry in batch.to_pylist():
            yield entry["start"], Shard.read(f"{shard_dir}/{entry['file']}")
