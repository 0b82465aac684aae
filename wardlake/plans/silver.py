"""Silver layer: cleanse bronze tables and record metrics for all removed rows."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from wardlake.functions.measures import sum_counts
from wardlake.operators.cleansing import (
    columns_of_type,
    conform_types,
    count_mostly_unique_rows,
    standardize,
)
from wardlake.operators.frames import create_small_df, unique_column_name
from wardlake.operators.profiling import count_nulls_in_row
from wardlake.plans.stage import loading
from wardlake.schemas import (
    APPOINTMENTS,
    BILLING,
    DOCTORS,
    PATIENTS,
    SOURCES,
    TREATMENTS,
    Source,
)
from wardlake.session import run_concurrently
from wardlake.sources.extract import Extract, open_extract
from wardlake.sources.tables import Database, StagedWrite, Lakehouse, TableReader

log = logging.getLogger(__name__)


class SilverLoad(NamedTuple):
    """Load metrics for one table: bronze rows = duplicates removed + rejected + silver rows."""

    table_name: str
    bronze_rows: int
    duplicates_removed: int
    missing_key_rejected: int
    silver_rows: int
    null_dates: int


def draft_cleansed(
    bronze: TableReader, silver: Database, source: Source
) -> tuple[StagedWrite, SilverLoad]:
    """Stage one source's cleansed bronze rows for its silver table, shuffling only potential duplicates.

    Metrics are observed during the write. They are all collected after the shuffle, in the write stage, where Spark
    counts each task once even if it is retried.
    """
    input_metrics = Observation()
    output_metrics = Observation()
    with loading("silver", source.name):
        raw_df = bronze.read(source.name)
        count_col = unique_column_name(raw_df, "copies")
        deduplicated_df = count_mostly_unique_rows(raw_df, count_col).observe(
            input_metrics,
            sum_counts(count_col).alias("rows"),
            F.count("*").alias("distinct"),
        )
        typed_df = conform_types(deduplicated_df.drop(count_col), source.schema)
        cleansed_df = standardize(typed_df, source.required_keys, source.date_columns)
        null_dates = sum_counts(
            count_nulls_in_row(columns_of_type(cleansed_df, DateType))
        )
        observed_df = cleansed_df.observe(
            output_metrics, F.count("*").alias("rows"), null_dates.alias("null_dates")
        )
        staged_write = silver.draft(observed_df, source.name, keep_schema=True)

    return staged_write, SilverLoad(
        table_name=source.name,
        bronze_rows=input_metrics.get["rows"],
        duplicates_removed=input_metrics.get["rows"] - input_metrics.get["distinct"],
        missing_key_rejected=input_metrics.get["distinct"] - output_metrics.get["rows"],
        silver_rows=output_metrics.get["rows"],
        null_dates=output_metrics.get["null_dates"],
    )


def load_silver(
    bronze: TableReader, silver: Database, sources: Sequence[Source] = SOURCES
) -> Iterator[SilverLoad]:
    """Replace each source's silver table, yielding its load metrics once it is committed.

    Staged writes do not modify any table, so they run concurrently. They are then committed in order, stopping at the
    first source that failed cleansing or whose schema differs from the existing table's.
    """
    staged_results = run_concurrently(
        silver.spark, partial(draft_cleansed, bronze, silver), sources
    )
    for source, (staged_write, metrics) in zip(sources, staged_results):
        with loading("silver", source.name):
            silver.swap_in(staged_write)
        log.info(
            "%s: removed %d duplicate rows and stored %d",
            source.name,
            metrics.duplicates_removed,
            metrics.silver_rows,
        )
        if metrics.missing_key_rejected:
            key_names = " or ".join(source.required_keys)
            log.warning(
                "%s: rejected %d rows without a %s",
                source.name,
                metrics.missing_key_rejected,
                key_names,
            )
        yield metrics


def cleanse_table(bronze: TableReader, silver: Database, source: Source) -> SilverLoad:
    """Replace one silver table with its cleansed bronze rows."""
    (metrics,) = load_silver(bronze, silver, [source])
    return metrics


def build_scratch_silver(
    extract: Extract, sources: Sequence[Source] = SOURCES
) -> Lakehouse:
    """Create a scratch lakehouse and load its silver tables concurrently from an extract."""
    lake = Lakehouse.scratch(extract.spark)
    list(load_silver(extract, lake.silver, sources))
    return lake


def silver_cleanse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse all five tables into silver and return the load metrics for each."""
    metrics = load_silver(
        open_extract(spark, data_dir), Lakehouse.for_products(spark).silver
    )
    schema = (
        "table_name string, bronze_rows long, duplicates_removed long, missing_key_rejected long, "
        "silver_rows long, null_dates long"
    )
    return create_small_df(spark, metrics, schema)


def silver_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the cleansed patients, with birth dates parsed to ``DateType``."""
    return _stored(spark, data_dir, PATIENTS)


def silver_doctors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the cleansed doctors."""
    return _stored(spark, data_dir, DOCTORS)


def silver_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the cleansed appointments, excluding those without a patient id."""
    return _stored(spark, data_dir, APPOINTMENTS)


def silver_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the cleansed treatments, with treatment dates parsed to ``DateType``."""
    return _stored(spark, data_dir, TREATMENTS)


def silver_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the cleansed bills."""
    return _stored(spark, data_dir, BILLING)


def _stored(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    silver = Lakehouse.for_products(spark).silver
    cleanse_table(open_extract(spark, data_dir), silver, source)
    return silver.read(source.name)
