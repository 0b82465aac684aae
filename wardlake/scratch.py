"""Scratch storage in the cluster's shared checkpoint directory, where data survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from wardlake import folders

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PRODUCT_ROOT_SETTING = "spark.wardlake.productRoot"

_storage_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_trackers: ContextVar[tuple[list[DataFrame], ...]] = ContextVar("trackers", default=())


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardlake-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory on shared storage for the lifetime of the application."""
    scratch_dir = f"{shared_root(spark)}/wardlake-{purpose}-{uuid.uuid4().hex}"
    folders.create_temporary(spark, scratch_dir)
    return scratch_dir


def get_output_dir(spark: SparkSession, name: str) -> str:
    """Return the path for an export or model: under ``spark.wardlake.productRoot`` if set, else in scratch storage."""
    return f"{spark.conf.get(PRODUCT_ROOT_SETTING, None) or create_scratch_dir(spark, 'product')}/{name}"


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, computing it once and truncating its lineage.

    Parquet is used rather than ``checkpoint()`` so that downstream steps can prune columns and joins are planned
    from the stored size instead of an estimate that grows with every iteration.
    """
    spark = df.sparkSession
    scratch_dir = create_scratch_dir(spark, "stage")
    df.write.parquet(f"{scratch_dir}/rows", partitionBy=partition_by)
    materialized_df = spark.read.schema(df.schema).parquet(f"{scratch_dir}/rows")
    materialized_df = (
        materialized_df.select(*df.columns) if partition_by else materialized_df
    )
    _storage_paths[materialized_df] = scratch_dir
    for tracked_dfs in _trackers.get():
        tracked_dfs.append(materialized_df)
    return materialized_df


@contextmanager
def tracking_steps() -> Iterator[list[DataFrame]]:
    """Track unreleased DataFrames that this thread materializes in the block, to free once the result is written."""
    tracked_dfs: list[DataFrame] = []
    token = _trackers.set((*_trackers.get(), tracked_dfs))
    try:
        yield tracked_dfs
    finally:
        _trackers.reset(token)
        tracked_dfs[:] = [df for df in tracked_dfs if df in _storage_paths]


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from ``materialize``. Nothing derived from them may run afterwards."""
    for df in dfs:
        folders.remove_temporary(df.sparkSession, _storage_paths.pop(df))
