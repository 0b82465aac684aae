"""Lakehouse databases and their table read and write operations.

Tables are never overwritten in place. New rows are written to a staging folder that is swapped in once the write
completes, so a failed load leaves the existing table unchanged. Replaced versions written by earlier applications are
retained under ``_replaced`` for their owner to expire.
"""

from __future__ import annotations

import atexit
import threading
import uuid
import zlib
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlake import folders
from wardlake.functions.text import column
from wardlake.scratch import PRODUCT_ROOT_SETTING, create_scratch_dir

TABLE_FORMAT_SETTING = "spark.wardlake.tableFormat"
PARQUET_CODEC_SETTING = "spark.sql.parquet.compression.codec"
SESSION_CATALOG = "spark_catalog"

# Concurrent jobs may try to register the same table.
_registration_lock = threading.Lock()


class SchemaChangeError(ValueError):
    """Raised when a load would change the columns of a table whose schema is enforced."""


class VerificationError(RuntimeError):
    """Raised when data read back from storage does not match what was written."""


class TableReader(Protocol):
    """Interface for reading tables by name, implemented by classes such as ``Database`` and ``Extract``."""

    def path(self, table: str) -> str: ...

    def exists(self, table: str) -> bool: ...

    def read(self, table: str) -> DataFrame: ...


def get_table_format(spark: SparkSession) -> str:
    """Return the storage format set by ``spark.wardlake.tableFormat``, defaulting to Parquet."""
    return spark.conf.get(TABLE_FORMAT_SETTING, "parquet")


def has_permanent_catalog(spark: SparkSession) -> bool:
    """Return whether the session catalog is backed by a persistent metastore."""
    return spark.conf.get("spark.sql.catalogImplementation") != "in-memory"


def diff_schemas(existing: StructType, incoming: StructType) -> list[str]:
    """Describe added columns, dropped columns and type changes, ignoring column order and nullability."""
    old, new = (
        {field.name: field.dataType.simpleString() for field in schema}
        for schema in (existing, incoming)
    )
    return [
        f"{name} ({old.get(name, 'absent')} -> {new.get(name, 'absent')})"
        for name in {**old, **new}
        if old.get(name) != new.get(name)
    ]


@dataclass(frozen=True)
class LayerReader:
    """Reads a database's tables by path, without modifying storage or the catalog."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the table's data path, falling back to the outgoing version between the two moves of a swap."""
        live = f"{self.folder}/{table}"
        outgoing = self.outgoing(table)
        return (
            outgoing
            if not folders.exists(self.spark, live)
            and folders.exists(self.spark, outgoing)
            else live
        )

    def outgoing(self, table: str) -> str:
        return f"{self.folder}/_outgoing/{table}"

    def exists(self, table: str) -> bool:
        return folders.is_complete(self.spark, self.path(table))

    def read(self, table: str) -> DataFrame:
        if not self.exists(table):
            raise LookupError(f"table {table} does not exist in {self.folder}")
        return self.spark.read.load(
            self.path(table), format=get_table_format(self.spark)
        )


@dataclass(frozen=True)
class StagedWrite:
    """Table data that is staged but not yet visible to readers. Deleted on application exit if never committed."""

    table: str
    folder: str
    rows: DataFrame
    rows_written: int

    def verify(self, *aggregates: Column) -> Row:
        """Check that the stored and written row counts match, and return the count followed by ``aggregates``."""
        metrics = self.rows.agg(F.count("*"), *aggregates).first()
        if metrics[0] != self.rows_written:
            raise VerificationError(
                f"{self.table} holds {metrics[0]} rows, but {self.rows_written} were written"
            )
        return metrics


@dataclass(frozen=True)
class Database:
    """A catalog database that stores each table in a subfolder of ``folder``. Supports one writer per table at a time.

    Storage is the source of truth: tables written by earlier applications are re-registered on first use, so the
    lakehouse works with or without a persistent metastore.
    """

    spark: SparkSession
    name: str
    folder: str
    comment: str = ""
    catalog: str = SESSION_CATALOG

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}"

    def qualified(self, table: str) -> str:
        return f"{self._qualified_name}.`{table}`"

    def create(self) -> None:
        """Create the database with its comment if it does not exist."""
        with _registration_lock:
            if not self._is_registered():
                statement = f"CREATE DATABASE IF NOT EXISTS {self._qualified_name} COMMENT {{comment}} LOCATION {{at}}"
                self.spark.sql(
                    statement,
                    comment=self.comment,
                    at=folders.qualified(self.spark, self.folder),
                )

    def exists(self, table: str) -> bool:
        """Return whether a complete version of the table exists in storage."""
        return self._layer.exists(table)

    def read(self, table: str) -> DataFrame:
        """Read the current version of the table. Raises ``LookupError`` if it does not exist."""
        if not folders.is_complete(self.spark, self.path(table)):
            return self._layer.read(table)
        self._register(table)
        return self.spark.table(self.qualified(table))

    def draft(
        self, df: DataFrame, table: str, keep_schema: bool = False
    ) -> StagedWrite:
        """Write ``df`` to a staging folder. With ``keep_schema``, reject changes to the table's columns or types."""
        self.create()
        if keep_schema and self.exists(table):
            existing_schema = self.read(table).schema
            if changes := ", ".join(diff_schemas(existing_schema, df.schema)):
                raise SchemaChangeError(
                    f"{self.name}.{table} keeps its schema; the load changes {changes}"
                )
            df = df.select(*map(column, existing_schema.names))
        folder = f"{self.folder}/_drafts/{uuid.uuid4().hex}"
        metrics = Observation()
        fmt = get_table_format(self.spark)
        folders.create_temporary(self.spark, folder)
        try:
            # Every load writes a full table, even if the load fails, so file size matters more than Snappy's speed.
            codec = self.spark.conf.get(PARQUET_CODEC_SETTING, "zstd")
            writer = df.observe(metrics, F.count("*").alias("rows")).write.option(
                "parquet.compression", codec
            )
            writer.save(f"{folder}/{table}", fmt, **folders.SUCCESS_MARKER_OPTIONS)
        except Exception:
            folders.remove_temporary(self.spark, folder)
            raise
        return StagedWrite(
            table,
            folder,
            self.spark.read.load(f"{folder}/{table}", fmt, df.schema),
            metrics.get["rows"],
        )

    def swap_in(self, staged: StagedWrite) -> None:
        """Commit a staged write without copying data. An interruption at any point leaves one complete version."""
        table = staged.table
        qualified_name = self.qualified(staged.table)
        self._settle(table)
        if folders.exists(self.spark, self.path(table)):
            folders.move(self.spark, self.path(table), self._layer.outgoing(table))
        if (
            self.spark.catalog.tableExists(qualified_name)
            and self.spark.table(qualified_name).dtypes != staged.rows.dtypes
        ):
            self.spark.sql(f"DROP TABLE {qualified_name}")
        folders.move(self.spark, f"{staged.folder}/{table}", self.path(table))
        folders.mark_as_owned(self.spark, self.path(table))
        folders.remove_temporary(self.spark, staged.folder)
        self._register(table, staged.rows.schema)
        self._settle(table)

    def replace(self, df: DataFrame, table: str) -> None:
        """Replace the table's data and schema. ``df`` may be derived from the table itself."""
        self.swap_in(self.draft(df, table))

    def overwrite(self, df: DataFrame, table: str) -> None:
        """Overwrite the table, creating it if needed. A schema mismatch is rejected before any data is written."""
        self.swap_in(self.draft(df, table, keep_schema=True))

    def publish(self, df: DataFrame, table: str) -> int:
        """Replace the table's data and schema after verifying the staged row count, and return that count."""
        staged = self.draft(df, table)
        staged.verify()
        self.swap_in(staged)
        return staged.rows_written

    def append(self, df: DataFrame, table: str) -> None:
        """Append rows, conforming them to the table's schema by column name. The first append creates the table."""
        self._settle(table)
        if self.exists(table):
            df.to(self.read(table).schema).write.insertInto(self.qualified(table))
        else:
            self.replace(df, table)

    def withdraw(self, table: str) -> None:
        """Drop the table. Its data is deleted or archived in the same way as a replaced version."""
        self.create()
        self._settle(table)
        self._retire(self.path(table), table)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table)}")

    def old_copies(self) -> list[str]:
        """List the folders of replaced versions and of orphaned data left by killed applications."""
        return folders.glob_paths(
            self.spark, f"{self.folder}/_{{replaced,outgoing,drafts}}/*"
        )

    @property
    def _layer(self) -> LayerReader:
        return LayerReader(self.spark, self.folder)

    @property
    def _qualified_name(self) -> str:
        return f"`{self.catalog}`.`{self.name}`"

    def _settle(self, table: str) -> None:
        """Complete a pending swap if the new version is in place; otherwise roll it back."""
        outgoing = self._layer.outgoing(table)
        if not folders.exists(self.spark, outgoing):
            return
        if folders.exists(self.spark, self.path(table)):
            self._retire(outgoing, table)
        else:
            folders.move(self.spark, outgoing, self.path(table))

    def _retire(self, version_path: str, table: str) -> None:
        if not folders.remove_if_owned(self.spark, version_path):
            timestamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S.%f")
            folders.move(
                self.spark, version_path, f"{self.folder}/_replaced/{table}-{timestamp}"
            )

    def _register(self, table: str, schema: StructType | None = None) -> None:
        self.create()
        with _registration_lock:
            if self.spark.catalog.tableExists(qualified_name := self.qualified(table)):
                # The files may have been replaced since the session last listed them.
                self.spark.catalog.refreshTable(qualified_name)
            else:
                self.spark.catalog.createTable(
                    qualified_name,
                    self.path(table),
                    get_table_format(self.spark),
                    schema,
                )

    def _is_registered(self) -> bool:
        """Return whether the database is in the catalog. Raises ``ValueError`` if it points to another location."""
        if not self.spark.catalog.databaseExists(self._qualified_name):
            return False
        location = unquote(
            self.spark.catalog.getDatabase(self._qualified_name).locationUri
        )
        if folders.qualified(self.spark, location) != folders.qualified(
            self.spark, self.folder
        ):
            raise ValueError(
                f"database {self.name} lives in {location}, not in {self.folder}; choose another prefix"
            )
        return True


@dataclass(frozen=True)
class Lakehouse:
    """The bronze, silver, gold and monitoring databases populated by a refresh."""

    root: str
    bronze: Database
    silver: Database
    gold: Database
    monitoring: Database

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        root: str,
        prefix: str = "",
        catalog: str = SESSION_CATALOG,
    ) -> Lakehouse:
        """Return the lakehouse under ``root``, with databases named ``<prefix>bronze``, ``<prefix>silver``, etc."""
        root = folders.qualified(spark, root)

        def make_database(name: str, comment: str) -> Database:
            return Database(spark, prefix + name, f"{root}/{name}", comment, catalog)

        return cls(
            root,
            bronze=make_database("bronze", "Source exports exactly as delivered."),
            silver=make_database(
                "silver", "Deduplicated and standardized source tables."
            ),
            gold=make_database("gold", "Marts for reports and dashboards."),
            monitoring=make_database(
                "monitoring", "The audit log and records set aside for repair."
            ),
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lakehouse:
        """Create an empty temporary lakehouse on shared storage that is removed on application exit."""
        prefix = f"scratch_{uuid.uuid4().hex[:12]}_"
        if has_permanent_catalog(spark):
            atexit.register(_drop_scratch_databases, spark, prefix)
        return cls.at(spark, create_scratch_dir(spark, "lake"), prefix)

    @classmethod
    def for_products(cls, spark: SparkSession) -> Lakehouse:
        """Return the lakehouse for job outputs: under ``spark.wardlake.productRoot`` if set, else in scratch space."""
        root = spark.conf.get(PRODUCT_ROOT_SETTING, None)
        return (
            cls.at(spark, root, f"products_{zlib.crc32(root.encode()):08x}_")
            if root
            else cls.scratch(spark)
        )

    @property
    def spark(self) -> SparkSession:
        return self.silver.spark


def _drop_scratch_databases(spark: SparkSession, prefix: str) -> None:
    """Drop the ``Lakehouse.scratch`` databases with the given prefix, unless the session has already stopped."""
    if SparkSession.getActiveSession():
        for database in spark.catalog.listDatabases(f"{prefix}*"):
            spark.sql(f"DROP DATABASE `{database.name}` CASCADE")
