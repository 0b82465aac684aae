"""Late-arrival and redelivery metrics for the change feeds, showing how long monthly figures remain subject to change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.dates import month_start
from wardlake.operators.frames import union_with_label
from wardlake.sources.extract import open_extract

FEEDS = ("billing_changes", "coverage_changes")
LATENESS_THRESHOLD_HOURS = {"an_hour_late": 1, "a_day_late": 24, "a_week_late": 7 * 24}


def summarize_lateness(changes: DataFrame) -> DataFrame:
    """Count changes, redeliveries and late arrivals at each threshold by arrival month, with the maximum delay."""
    delay_hours = F.timestamp_diff("HOUR", "changed_at", "arrived_at")
    return (
        changes.groupBy("change_id", "changed_at", "arrived_at")
        .count()
        .groupBy(month_start(F.col("arrived_at").cast("date")).alias("arrival_month"))
        .agg(
            F.count("*").alias("changes"),
            F.sum(F.col("count") - 1).alias("redeliveries"),
            *(
                F.count_if(delay_hours >= threshold).alias(name)
                for name, threshold in LATENESS_THRESHOLD_HOURS.items()
            ),
            F.max(delay_hours).alias("longest_delay_hours"),
        )
    )


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late arrivals and redeliveries for each change feed by arrival month."""
    extract = open_extract(spark, data_dir)
    return union_with_label(
        {feed: summarize_lateness(extract.raw(feed)) for feed in FEEDS}, "feed"
    )
