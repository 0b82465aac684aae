"""Profiles of the raw tables: row counts, missing values and duplicates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.measures import sum_counts
from wardlake.functions.text import unknown_if_null
from wardlake.operators.cleansing import has_missing_key
from wardlake.operators.frames import union_with_label
from wardlake.operators.profiling import (
    estimate_cardinalities,
    frequent_values,
    count_nulls_in_row,
    preview,
    profile_columns,
    profile_table,
    row_counts,
)
from wardlake.schemas import SOURCES, SOURCES_BY_NAME, Source
from wardlake.session import run_concurrently
from wardlake.sources.extract import Extract, open_extract

# Key columns that tend to contain shared accounts, such as walk-in patients or the doctor on duty.
ACCOUNT_KEYS = ("patient_id", "doctor_id")
SHARED_ACCOUNT_THRESHOLD = 0.01


def for_each_source(
    extract: Extract, report_fn: Callable[[DataFrame, Source], DataFrame]
) -> DataFrame:
    """Run a report on each of the five raw tables and union the results with a ``table_name`` column."""
    reports = run_concurrently(
        extract.spark,
        lambda source: report_fn(extract.raw(source.name), source),
        SOURCES,
    )
    return union_with_label(dict(zip(SOURCES_BY_NAME, reports)), "table_name")


def find_shared_accounts(
    raw_df: DataFrame, source: Source, min_share: float = SHARED_ACCOUNT_THRESHOLD
) -> DataFrame:
    """Find the patient and doctor ids referenced by at least ``min_share`` of a table's rows."""
    keys = [
        unknown_if_null(F.trim(key)).alias(key)
        for key in source.foreign_keys
        if key in ACCOUNT_KEYS
    ]
    return frequent_values(raw_df.select(*keys), min_share).toDF(
        "column_name", "key_value", "rows_estimate"
    )


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five arbitrary billing rows, exactly as stored."""
    return preview(open_extract(spark, data_dir).raw("billing"))


def table_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each raw table."""
    extract = open_extract(spark, data_dir)
    return row_counts({source.name: extract.raw(source.name) for source in SOURCES})


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, duplicates, null cells and rows missing a required key in each raw table."""
    extract = open_extract(spark, data_dir)
    profiles_df = for_each_source(
        extract, lambda df, source: profile_table(df, source.required_keys)
    )
    return profiles_df.drop("nulls_by_column")


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exact duplicate rows in each raw table."""
    return table_profile(spark, data_dir).select("table_name", "duplicate_count")


def null_cell_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null cells across all columns of each raw table."""
    extract = open_extract(spark, data_dir)
    return for_each_source(
        extract,
        lambda df, _: df.agg(
            sum_counts(count_nulls_in_row(df.columns)).alias("null_cells")
        ),
    )


def missing_key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows missing a required key, including duplicates, for each table that requires one."""
    extract = open_extract(spark, data_dir)

    def count_missing_keys(source: Source) -> DataFrame:
        return extract.raw(source.name).agg(
            F.count_if(has_missing_key(source.required_keys)).alias("missing_key_count")
        )

    return union_with_label(
        {
            source.name: count_missing_keys(source)
            for source in SOURCES
            if source.required_keys
        },
        "table_name",
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the type, nulls, blanks and padding of every column in the raw tables."""
    return for_each_source(
        open_extract(spark, data_dir), lambda df, _: profile_columns(df)
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every column in the raw tables. Cheap enough to run on any load."""
    return for_each_source(
        open_extract(spark, data_dir), lambda df, _: estimate_cardinalities(df)
    )


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shared or placeholder accounts referenced by at least 1% of a table's rows."""
    extract = open_extract(spark, data_dir)
    fact_sources = [source for source in SOURCES if source.foreign_keys]
    return union_with_label(
        {
            source.name: find_shared_accounts(extract.raw(source.name), source)
            for source in fact_sources
        },
        "table_name",
    )
