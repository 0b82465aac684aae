"""A Parquet table that is updated by overwriting individual partitions."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlake import folders
from wardlake.operators.sizing import is_small
from wardlake.operators.skew import key_hash

# Minimum number of write tasks per partition, to mitigate partition skew. Not applied to small inputs.
SPLITS_PER_PARTITION = 4


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table partitioned by a single column.

    The partition column must be non-null and low-cardinality, with simple values such as months or bucket numbers.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    partition: str

    def exists(self) -> bool:
        """Return whether any partition has been written."""
        return bool(folders.glob_paths(self.spark, f"{self.folder}/{self.partition}=*"))

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the table, pruned to ``partitions`` if given. Return an empty DataFrame if it was never written."""
        if not folders.exists(self.spark, self.folder):
            return self._no_rows()
        df = (
            self.spark.read.schema(self.schema)
            .parquet(self.folder)
            .select(*self.schema.names)
        )
        return (
            df
            if partitions is None
            else df.filter(F.col(self.partition).isin(list(partitions)))
        )

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._write(self._laid_out(df), "static")

    def replace_partitions(self, df: DataFrame, partitions: Collection) -> None:
        """Overwrite the given partitions with ``df``, leaving the files of all other partitions untouched.

        ``df`` may be derived from this table: Spark commits the new files only after every task has succeeded.
        """
        observation = Observation()
        written_partitions = F.collect_set(self.partition).alias("filled")
        self._write(
            self._laid_out(df).observe(observation, written_partitions), "dynamic"
        )
        for empty_partition in set(partitions) - set(observation.get["filled"]):
            path = f"{self.folder}/{self.partition}={empty_partition}"
            self._no_rows().drop(self.partition).write.parquet(path, mode="overwrite")

    def _no_rows(self) -> DataFrame:
        return self.spark.range(0).select(
            *(F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema)
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Salt and rebalance rows into a few files per partition. Rebalancing splits oversized shuffle partitions."""
        num_splits = 1 if is_small(df) else SPLITS_PER_PARTITION
        salt = F.pmod(key_hash(self.schema.names), F.lit(num_splits)).alias("_share")
        return (
            df.select(*self.schema.names, salt)
            .hint("rebalance", self.partition, "_share")
            .drop("_share")
        )

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        writer = df.write.options(
            partitionOverwriteMode=overwrite_mode, **folders.SUCCESS_MARKER_OPTIONS
        )
        writer.parquet(self.folder, mode="overwrite", partitionBy=self.partition)
