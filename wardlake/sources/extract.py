"""Readers for a job's input directory: a Parquet extract of the raw tables, or a lakehouse root."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wardlake import folders
from wardlake.operators.cleansing import conform_types
from wardlake.schemas import AUDIT_TABLE, SCHEMAS, SOURCES
from wardlake.sources.silver_tables import CleansedTables, SilverTables
from wardlake.sources.tables import LayerReader, get_table_format


@dataclass(frozen=True)
class Extract:
    """A directory with one ``<table>.parquet`` for each raw table, change feed and log."""

    spark: SparkSession
    folder: str

    # Whether the files are Parquet with the declared types, so that a stream can read them in place.
    is_streamable = True

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def exists(self, table: str) -> bool:
        return folders.exists(self.spark, self.path(table))

    def read(self, table: str) -> DataFrame:
        """Read the table with the schema stored in its files."""
        return self.spark.read.parquet(self.path(table))

    def raw(self, table: str) -> DataFrame:
        """Read the table with its declared schema. No file is opened until an action runs."""
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    @cached_property
    def silver(self) -> SilverTables:
        """The five cleansed source tables."""
        return CleansedTables(self.raw)


class LakehouseExtract(Extract):
    """An extract backed by a lakehouse. Reads the stored silver layer, so reports do not repeat the cleansing."""

    is_streamable = False

    def layer(self, name: str) -> LayerReader:
        return LayerReader(self.spark, f"{self.folder}/{name}")

    def path(self, table: str) -> str:
        return self._layer_of(table).path(table)

    def read(self, table: str) -> DataFrame:
        return self.spark.read.load(
            self.path(table), format=get_table_format(self.spark)
        )

    def raw(self, table: str) -> DataFrame:
        return conform_types(self.read(table), SCHEMAS[table]).to(SCHEMAS[table])

    @cached_property
    def silver(self) -> SilverTables:
        return SilverTables(self.layer("silver").read)

    def _layer_of(self, table: str) -> LayerReader:
        layer_by_table = {AUDIT_TABLE: "monitoring"} | {
            source.mart: "gold" for source in SOURCES
        }
        return self.layer(layer_by_table.get(table, "bronze"))


def open_extract(spark: SparkSession, data_dir: str) -> Extract:
    """Open a directory as a lakehouse if it has a silver layer, otherwise as a Parquet extract."""
    return (
        LakehouseExtract(spark, data_dir)
        if folders.exists(spark, f"{data_dir}/silver")
        else Extract(spark, data_dir)
    )
