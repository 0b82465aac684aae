"""Helpers to simulate executor loss in a local session and collect join, shuffle and scan metrics."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from wardlake.session import temporary_settings


@contextmanager
def losing_shuffle_output(
    spark: SparkSession, every_shuffles: int = 3
) -> Iterator[None]:
    """Repeatedly report the only worker as lost to the scheduler, as soon as a new shuffle has map output."""
    sc = spark.sparkContext._jsc.sc()
    stop_event = threading.Event()
    map_output_tracker = sc.env().mapOutputTracker()
    host = sc.env().blockManager().blockManagerId().host()
    shuffle_ids = map_output_tracker.shuffleStatuses().keySet()

    def get_latest_shuffle_id() -> int:
        return max(map(int, shuffle_ids.mkString(" ").split()), default=-1)

    def inject_worker_failures(next_shuffle_id: int) -> int:
        failure_count = 0
        while not stop_event.wait(0.002):
            if (
                shuffle_id := get_latest_shuffle_id()
            ) >= next_shuffle_id and map_output_tracker.getNumAvailableOutputs(
                shuffle_id
            ):
                sc.dagScheduler().workerRemoved("local", host, "lost for a test")
                failure_count = failure_count + 1
                next_shuffle_id = shuffle_id + every_shuffles
        return failure_count

    with ThreadPoolExecutor(max_workers=1) as pool:
        failure_count_future = pool.submit(
            inject_worker_failures, get_latest_shuffle_id() + 1
        )
        try:
            yield
        finally:
            stop_event.set()
    assert failure_count_future.result(), "the block had no shuffle output to lose"


@contextmanager
def measuring_joins(spark: SparkSession) -> Iterator[list[int]]:
    """Record the largest join output row count for each DataFrame written within the block."""
    join_row_counts: list[int] = []

    def write(df: DataFrame) -> DataFrameWriter:
        df.collect()
        join_row_counts.append(_max_join_rows(df._jdf.queryExecution().executedPlan()))
        return DataFrameWriter(df)

    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        with patch.object(type(spark.range(0)), "write", property(write)):
            yield join_row_counts


def track_text_shuffles(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Count shuffled rows with string columns per DataFrame written or collected in the block, with auto-broadcast off."""
    return _track_plan_metric(spark, _count_shuffled_text_rows)


def track_table_scans(
    spark: SparkSession, table_dir: str
) -> AbstractContextManager[list[int]]:
    """Count scans of the table in ``table_dir`` per DataFrame written or collected in the block, with auto-broadcast off."""
    return _track_plan_metric(spark, lambda plan: _count_scans(plan, table_dir))


@contextmanager
def _track_plan_metric(
    spark: SparkSession, measure: Callable[..., int]
) -> Iterator[list[int]]:
    metric_values: list[int] = []
    dataframe_cls = type(spark.range(0))
    original_collect = dataframe_cls.collect

    def collect(df: DataFrame) -> list:
        rows = original_collect(df)
        metric_values.append(measure(df._jdf.queryExecution().executedPlan()))
        return rows

    def write(df: DataFrame) -> DataFrameWriter:
        collect(df)
        return DataFrameWriter(df)

    with temporary_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        with patch.object(dataframe_cls, "collect", collect), patch.object(
            dataframe_cls, "write", property(write)
        ):
            yield metric_values


def _count_scans(plan, table_dir: str) -> int:
    children = plan.children()
    is_file_scan = plan.getClass().getSimpleName() == "FileSourceScanExec"
    scans_table = (
        is_file_scan
        and plan.relation().location().rootPaths().head().toString().endswith(table_dir)
    )
    return scans_table + sum(
        _count_scans(children.apply(index), table_dir)
        for index in range(children.size())
    )


def _count_shuffled_text_rows(plan) -> int:
    children = plan.children()
    is_text_shuffle = (
        plan.nodeName() == "Exchange" and ":string" in plan.schema().catalogString()
    )
    node_row_count = (
        plan.metrics().apply("shuffleRecordsWritten").value() if is_text_shuffle else 0
    )
    return node_row_count + sum(
        _count_shuffled_text_rows(children.apply(index))
        for index in range(children.size())
    )


def _max_join_rows(plan) -> int:
    children = plan.children()
    node_row_count = (
        plan.metrics().apply("numOutputRows").value()
        if "Join" in plan.nodeName()
        else 0
    )
    return max(
        [
            node_row_count,
            *(
                _max_join_rows(children.apply(index))
                for index in range(children.size())
            ),
        ]
    )
