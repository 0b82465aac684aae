"""Bronze layer: ingest raw CSV records with schema inference and no other transformations."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wardlake.operators.frames import create_small_df
from wardlake.operators.profiling import profile_table
from wardlake.plans.stage import loading, show
from wardlake.schemas import SOURCES, Source
from wardlake.session import run_concurrently
from wardlake.sources.extract import open_extract
from wardlake.sources.landing import LandingFolder, restore_landing_from_extract
from wardlake.sources.tables import Database, StagedWrite, Lakehouse

log = logging.getLogger(__name__)


class BronzeLoad(NamedTuple):
    """The profile of one loaded table."""

    table_name: str
    row_count: int
    duplicate_count: int
    null_cells: int


def stage_bronze_table(
    landing: LandingFolder, bronze: Database, source: Source
) -> tuple[StagedWrite, BronzeLoad]:
    """Write one source to staging and report its schema, sample rows, and row, null and duplicate counts.

    The CSV files are parsed twice: once to infer the schema and once to write. No records are rejected.
    """
    with loading("bronze", source.name):
        staged = bronze.draft(
            landing.read_inferred(source), source.name, keep_schema=True
        )
        show(source.file_name, staged.rows)
        profile = profile_table(staged.rows).first()
    log.info(
        "%s has %d rows, %d duplicates and these nulls: %s",
        source.file_name,
        profile.row_count,
        profile.duplicate_count,
        profile.nulls_by_column,
    )
    return staged, BronzeLoad(
        source.name, profile.row_count, profile.duplicate_count, profile.null_cells
    )


def load_bronze(
    landing: LandingFolder, bronze: Database, sources: Sequence[Source] = SOURCES
) -> Iterator[BronzeLoad]:
    """Overwrite each source's bronze table, yielding its profile once it is committed.

    Staging does not modify live tables, so all sources are staged concurrently. They are then committed in order,
    stopping at the first source that cannot be read or whose schema differs from the existing table's.
    """
    for staged, load in run_concurrently(
        bronze.spark,
        lambda source: stage_bronze_table(landing, bronze, source),
        sources,
    ):
        with loading("bronze", load.table_name):
            bronze.swap_in(staged)
        yield load


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived landing files into bronze and return each table's row, duplicate and null cell counts."""
    loads = load_bronze(
        restore_landing_from_extract(open_extract(spark, data_dir)),
        Lakehouse.for_products(spark).bronze,
    )
    return create_small_df(
        spark,
        loads,
        "table_name string, row_count long, duplicate_count long, null_cells long",
    )
