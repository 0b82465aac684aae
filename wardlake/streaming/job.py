"""Utilities for writing streaming queries to tables and backfilling them from existing tables."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardlake.operators.sizing import estimate_task_count
from wardlake.schemas import SCHEMAS
from wardlake.scratch import create_scratch_dir
from wardlake.session import temporary_settings
from wardlake.sources.extract import Extract
from wardlake.sources.upserts import UpsertTable

# Duplicates can arrive arbitrarily late, so state never expires. RocksDB keeps it on disk rather than on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

REPLAY_BATCHES = 3
MAX_FILES_PER_BATCH = 1000


def read_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a folder using the table's declared schema."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def thin_copies(stream: DataFrame) -> DataFrame:
    """Drop exact duplicates within each Arrow batch, for jobs that fully deduplicate downstream.

    Streaming deduplication has no map-side step, so a heavily duplicated row would be shuffled to a single task.
    This skew cannot be predicted, so every job that deduplicates applies this first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema)


def replay(
    extract: Extract, table: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored table as a stream of micro-batches to backfill a streaming job.

    A streamable table with enough files is read in place; otherwise it is first repartitioned into scratch space.
    """
    df = extract.raw(table)
    folder = extract.path(table)
    num_files = len(df.inputFiles()) if extract.is_streamable else 0
    if num_files < num_batches:
        num_files = num_batches * estimate_task_count(df)
        folder = f"{create_scratch_dir(extract.spark, 'replay')}/{table}"
        df.repartition(num_files).write.parquet(folder)
    return read_stream(
        extract.spark,
        folder,
        table,
        min(math.ceil(num_files / num_batches), MAX_FILES_PER_BATCH),
    )


class StreamJob:
    """A group of streaming queries whose output tables and checkpoints share one folder.

    Restarting the same job on the same folder resumes it without data loss or duplicates. With an ``interval`` such
    as ``"1 minute"``, the queries run until stopped; without one, they process all available data and terminate.
    ``state_partitions`` applies only on the first start and defaults to the session's shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        interval: str | None = None,
        state_partitions: int | None = None,
    ):
        self.spark, self.folder = spark, folder
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )
        partition_settings = (
            {"spark.sql.shuffle.partitions": state_partitions}
            if state_partitions
            else {}
        )
        self._settings = STATE_STORE_SETTINGS | partition_settings
        self._queries: list[StreamingQuery] = []
        self._readers: dict[str, Callable[[], DataFrame]] = {}

    def append(self, df: DataFrame, table: str) -> None:
        """Start appending a stream to a table. Spark's file sink commits each batch exactly once."""
        path = f"{self.folder}/{table}"
        self._start(df.writeStream.format("parquet").option("path", path), table)
        self._readers[table] = lambda: self.spark.read.schema(df.schema).parquet(path)

    def upsert(self, df: DataFrame, table: str, keys: Sequence[str]) -> None:
        """Start upserting a streaming aggregate into a table by ``keys``."""
        sink = UpsertTable(self.spark, f"{self.folder}/{table}", df.schema, keys)
        self._start(
            df.writeStream.outputMode("update").foreachBatch(sink.upsert), table
        )
        self._readers[table] = sink.read

    def read(self, table: str) -> DataFrame:
        """Read one of this job's output tables as of its last committed batch."""
        return self._readers[table]()

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            running = self._queries
            while running:
                running = [
                    query for query in running if not query.awaitTermination(timeout=1)
                ]
        finally:
            self.stop()

    def stop(self) -> None:
        for query in self._queries:
            query.stop()

    def _start(self, writer: DataStreamWriter, table: str) -> None:
        # A query copies the session config at startup, so the overrides can be reverted once it has started.
        with temporary_settings(self.spark, self._settings):
            writer = writer.option(
                "checkpointLocation", f"{self.folder}/checkpoints/{table}"
            )
            self._queries.append(writer.trigger(**self._trigger).start())


def backfill(
    extract: Extract, start_queries: Callable[..., None], *tables: str
) -> StreamJob:
    """Run ``start_queries(job, *streams)`` over an extract's tables in scratch space and return the finished job."""
    state_partitions = max(estimate_task_count(extract.raw(table)) for table in tables)
    job = StreamJob(
        extract.spark,
        create_scratch_dir(extract.spark, "stream"),
        state_partitions=state_partitions,
    )
    start_queries(job, *(replay(extract, table) for table in tables))
    job.wait()
    return job
