"""A Parquet table that supports upserts by key from a stream or a series of merges."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardlake import folders
from wardlake.operators.frames import latest_row_per_key, create_small_df
from wardlake.schemas import LONG


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read Parquet table whose write cost scales with batch size rather than table size.

    Each micro-batch writes its changed rows to its own partition, and reads return the latest row for each key.
    Writes are idempotent: a batch replayed after a restart overwrites its own partition. Every ``snapshot_every``-th
    batch writes a full snapshot, after which older partitions are no longer read. At the next snapshot, those written
    by this application are deleted; those written by earlier applications are left for their owner to expire.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    keys: Sequence[str]
    snapshot_every: int = 20

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch, which must have at most one row per key. Usable as a ``foreachBatch`` callback."""
        prior_paths = (
            []
            if batch_id % self.snapshot_every
            else self._live_batches(before=batch_id)
        )
        if prior_paths:
            batch_df = df.selectExpr("*", f"{batch_id}L AS batch")
            df = self._newest(
                self._load(prior_paths, df.sparkSession).unionByName(batch_df)
            )
        path = self._path(batch_id)
        df.write.options(**folders.SUCCESS_MARKER_OPTIONS).parquet(
            path, mode="overwrite"
        )
        folders.mark_as_owned(self.spark, path)
        if prior_paths:
            self._release(before=min(map(folders.partition_number, prior_paths)))

    def next_batch_id(self) -> int:
        """Return the ID following the last committed batch, or 0 if there is none."""
        return max(map(folders.partition_number, self._live_batches()), default=-1) + 1

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the latest row for each key selected by ``key_filter``, ignoring uncommitted batches."""
        batch_paths = self._live_batches()
        if not batch_paths:
            return create_small_df(self.spark, [], self.schema)
        df = key_filter(self._load(batch_paths, self.spark))
        return self._newest(df) if len(batch_paths) > 1 else df.drop("batch")

    def _live_batches(self, before: float = math.inf) -> list[str]:
        """Return committed batch paths from the latest snapshot onward, without listing older change partitions."""
        markers = folders.glob_paths(
            self.spark, f"{self.folder}/kind=snapshot/*/_SUCCESS"
        )
        snapshot_ids = [
            folders.partition_number(marker.removesuffix("/_SUCCESS"))
            for marker in markers
        ]
        start_id = max(
            (batch_id for batch_id in snapshot_ids if batch_id < before), default=0
        )
        batch_paths = map(
            self._path, range(start_id, min(start_id + self.snapshot_every, before))
        )
        return [path for path in batch_paths if folders.is_complete(self.spark, path)]

    def _release(self, before: int) -> None:
        for batch_id in range(max(before - self.snapshot_every, 0), before):
            folders.remove_if_owned(self.spark, self._path(batch_id))

    def _path(self, batch_id: int) -> str:
        return f"{self.folder}/kind={'changes' if batch_id % self.snapshot_every else 'snapshot'}/batch={batch_id}"

    def _load(self, batch_paths: list[str], spark: SparkSession) -> DataFrame:
        reader = spark.read.schema(
            StructType(self.schema.fields[:]).add("batch", LONG)
        ).option("basePath", self.folder)
        return reader.parquet(*batch_paths).select(*self.schema.names, "batch")

    def _newest(self, df: DataFrame) -> DataFrame:
        return latest_row_per_key(df, self.keys, ["batch"]).drop("batch")
