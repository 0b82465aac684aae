"""Audit each source's record counts across all layers and append the results to the audit log."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.operators.frames import create_small_df
from wardlake.operators.ordering import sort_balanced
from wardlake.operators.profiling import profile_table
from wardlake.schemas import AUDIT_LOG, AUDIT_TABLE, FAILED, SOURCES, SUCCESS, Source
from wardlake.session import run_concurrently
from wardlake.sources.landing import LandingFolder
from wardlake.sources.tables import Database, Lakehouse, LayerReader, TableReader

log = logging.getLogger(__name__)

# Error message for a failed required-key check. Alerts and the error summary match on this text.
MISSING_KEY_MESSAGE = (
    "Critical data quality failure: {count} {record} record(s) have missing {keys}."
)


@dataclass(frozen=True)
class Run:
    """The run ID and UTC timestamp shared by all audit rows of a run."""

    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    run_timestamp: datetime = field(
        default_factory=lambda: datetime.now(timezone.utc).replace(tzinfo=None)
    )


@dataclass
class SourceAudit:
    """Audit metrics for one source. They are populated layer by layer, so an error leaves the remaining ones at 0."""

    source_file: str
    table_name: str
    layer_name: str = "source"
    landing_record_count: int = 0
    bronze_record_count: int = 0
    silver_record_count: int = 0
    gold_record_count: int = 0
    duplicate_record_count: int = 0
    rejected_record_count: int = 0
    null_record_count: int = 0
    valid_record_count: int = 0
    data_quality_percentage: float = 0.0
    pipeline_status: str = FAILED
    error_message: str | None = None


def missing_key_error(source: Source, missing_key_count: int) -> str | None:
    """Return the error message for bronze rows missing a required key, or ``None`` if there are no such rows."""
    if not missing_key_count:
        return None
    keys = " or ".join(source.required_keys)
    return MISSING_KEY_MESSAGE.format(
        count=missing_key_count, record=source.record_name, keys=keys
    )


@dataclass(frozen=True)
class Auditor:
    """Computes audit metrics from the stored layers, independently of any metrics reported by the load.

    Without a landing folder, bronze is the ingestion point and its count is also used as the landing count.
    """

    landing: LandingFolder | None
    bronze: TableReader
    silver: TableReader
    gold: Database | LayerReader

    @classmethod
    def of(cls, lake: Lakehouse, landing: LandingFolder | None) -> Auditor:
        return cls(landing, lake.bronze, lake.silver, lake.gold)

    def check(self, source: Source) -> SourceAudit:
        """Reconcile one source. If a layer is unreadable, return a failed result with the counts collected so far."""
        audit = SourceAudit(source.file_name, source.name)
        try:
            audit.error_message = missing_key_error(
                source, self._measure(source, audit)
            )
        except Exception as error:
            audit.error_message = str(error) or type(error).__name__
            log.error("could not audit %s: %s", source.name, audit.error_message)
        audit.pipeline_status = FAILED if audit.error_message else SUCCESS
        return audit

    def check_all(self, run: Run, sources: Sequence[Source] = SOURCES) -> DataFrame:
        """Return one audit row per source. Sources are independent, so they are checked concurrently."""
        spark = self.gold.spark
        rows = [
            asdict(run) | asdict(audit)
            for audit in run_concurrently(spark, self.check, sources)
        ]
        return create_small_df(
            spark, ([row[name] for name in AUDIT_LOG.names] for row in rows), AUDIT_LOG
        )

    def record(self, monitoring: Database, run: Run | None = None) -> DataFrame:
        """Audit all sources, append the results to the audit log and return this run's rows from the log."""
        run = run or Run()
        # Write the five rows as a single file so that the append is atomic.
        monitoring.append(self.check_all(run).coalesce(1), AUDIT_TABLE)
        return get_run_audit_rows(monitoring.read(AUDIT_TABLE), run.run_id)

    def _measure(self, source: Source, audit: SourceAudit) -> int:
        """Populate ``audit`` in place and return the number of bronze rows missing a required key."""
        if self.landing:
            audit.landing_record_count = self.landing.record_count(source)
        bronze_profile = profile_table(
            self.bronze.read(source.name), source.required_keys
        ).first()
        if not self.landing:
            audit.landing_record_count = bronze_profile.row_count
        audit.bronze_record_count = bronze_profile.row_count
        audit.duplicate_record_count = bronze_profile.duplicate_count
        audit.null_record_count = bronze_profile.null_cells
        audit.silver_record_count = self.silver.read(source.name).count()
        audit.gold_record_count = count_rows_if_exists(self.gold, source.mart)
        audit.rejected_record_count = (
            audit.bronze_record_count - audit.silver_record_count
        )
        audit.valid_record_count = audit.silver_record_count
        if audit.landing_record_count:
            audit.data_quality_percentage = (
                100 * audit.valid_record_count / audit.landing_record_count
            )
        return bronze_profile.missing_key_count


def get_run_audit_rows(audit_log: DataFrame, run_id: str) -> DataFrame:
    """Return the audit rows for one run, sorted by table name."""
    return sort_balanced(audit_log.filter(F.col("run_id") == run_id), "table_name")


def count_rows_if_exists(reader: TableReader, table_name: str) -> int:
    """Return the table's row count, or log a warning and return 0 if it does not exist. Other errors propagate."""
    if reader.exists(table_name):
        return reader.read(table_name).count()
    log.warning("%s does not exist and counts as empty", table_name)
    return 0
