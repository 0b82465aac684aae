"""Distribution drift in label columns, which reveals changes in exports or coding practice that row-level checks miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.dates import month_start
from wardlake.functions.measures import ratio
from wardlake.operators.frames import literal_rows, union_all
from wardlake.operators.skew import skew_join
from wardlake.scratch import materialize
from wardlake.sources.extract import open_extract

# For each table, the date column used to group rows by month and the label columns to monitor.
MONITORED_LABELS = {
    "appointments": ("appointment_date", ["status", "reason_for_visit"]),
    "treatments": ("treatment_date", ["treatment_type"]),
    "billing": ("bill_date", ["payment_status", "payment_method"]),
}


def monthly_label_counts(
    df: DataFrame, date_col: str, label_cols: list[str]
) -> DataFrame:
    """Count the occurrences of each lowercased ``value`` per label column and month."""
    values_df = df.filter(F.col(date_col).isNotNull()).unpivot(
        date_col, label_cols, "column_name", "value"
    )
    return values_df.groupBy(
        "column_name",
        month_start(date_col).alias("month"),
        F.lower("value").alias("value"),
    ).count()


def month_over_month_drift(counts_df: DataFrame) -> DataFrame:
    """Return each label's distribution drift between consecutive months, and the value whose share changed most.

    ``distance`` is the total variation distance: the share of rows that would need another value to undo the change.
    """
    group_cols = ["column_name", "month"]
    current_and_next_month = literal_rows(
        [
            {"month": F.col("month"), "now": F.col("count"), "before": 0},
            {"month": F.add_months("month", 1), "now": 0, "before": F.col("count")},
        ]
    )
    paired_df = materialize(
        counts_df.select("column_name", "value", current_and_next_month)
        .groupBy(*group_cols, "value")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )
    totals_df = paired_df.groupBy(*group_cols).agg(
        F.sum("now").alias("row_count"), F.sum("before").alias("previous_rows")
    )
    share_change = F.abs(ratio("now", "row_count") - ratio("before", "previous_rows"))
    return (
        skew_join(
            paired_df,
            totals_df.filter(F.least("row_count", "previous_rows") > 0),
            group_cols,
            "inner",
        )
        .groupBy(*totals_df.columns)
        .agg(
            (F.sum(share_change) / 2).alias("distance"),
            F.min_by("value", F.struct(-share_change, "value")).alias("moved_most"),
        )
    )


def label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-over-month distribution drift in statuses, reasons, treatment types and payment methods."""
    silver = open_extract(spark, data_dir).silver
    count_dfs = (
        monthly_label_counts(silver.rows(table), *columns)
        for table, columns in MONITORED_LABELS.items()
    )
    return month_over_month_drift(union_all(count_dfs))
