"""Read a stored change feed in batches by arrival time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake import folders
from wardlake.scratch import create_scratch_dir


def split_by_arrival_period(changes: DataFrame, period: str) -> list[DataFrame]:
    """Split the feed into one batch per calendar ``period`` (``month`` or ``year``) of ``arrived_at``, oldest first.

    The feed is written once, partitioned by period. Each merge then reads only its own batch, and its joins are
    planned for that batch's size.
    """
    spark = changes.sparkSession
    batches_dir = f"{create_scratch_dir(spark, 'feed')}/batches"
    period_start = F.unix_date(F.trunc(F.col("arrived_at").cast("date"), period))
    changes.withColumn("first_day", period_start).write.parquet(
        batches_dir, partitionBy="first_day"
    )
    paths = sorted(
        folders.glob_paths(spark, f"{batches_dir}/first_day=*"),
        key=folders.partition_number,
    )
    return [spark.read.schema(changes.schema).parquet(path) for path in paths]
