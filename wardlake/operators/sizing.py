"""Estimate DataFrame sizes and compare them with the session config, without triggering a Spark job.

PySpark has no public API for plan statistics, so the JVM calls that fetch them are confined to this module.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the DataFrame's inputs, according to Spark's plan statistics."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(_plan_size_bytes(leaves.apply(index)) for index in range(leaves.size()))


def is_small(df: DataFrame) -> bool:
    """Return whether the DataFrame's input size is within the session's auto-broadcast threshold."""
    return input_bytes(df) <= _settings(df).autoBroadcastJoinThreshold()


def will_broadcast(df: DataFrame) -> bool:
    """Return whether Spark would broadcast the DataFrame in a join, based on its estimated output size."""
    return (
        _plan_size_bytes(df._jdf.queryExecution().optimizedPlan())
        <= _settings(df).autoBroadcastJoinThreshold()
    )


def shuffle_partitions(df: DataFrame) -> int:
    return _settings(df).numShufflePartitions()


def estimate_task_count(df: DataFrame) -> int:
    """Estimate a task count of one per few megabytes of input, capped at the number of shuffle partitions."""
    return max(
        1,
        min(
            shuffle_partitions(df),
            math.ceil(input_bytes(df) / _settings(df).filesOpenCostInBytes()),
        ),
    )


def _plan_size_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def _settings(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()
