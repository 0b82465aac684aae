"""Resumable full refresh of the lakehouse, from landing files through to the audit."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession

from wardlake import folders
from wardlake.plans.audit import Auditor, Run, get_run_audit_rows
from wardlake.plans.bronze import load_bronze
from wardlake.plans.gold import MARTS, load_gold
from wardlake.plans.silver import load_silver
from wardlake.schemas import AUDIT_TABLE, SOURCES
from wardlake.sources.extract import open_extract
from wardlake.sources.landing import LandingFolder, restore_landing_from_extract
from wardlake.sources.tables import Lakehouse

log = logging.getLogger(__name__)

PROGRESS_FILE = "_refresh.json"


@dataclass
class Progress:
    """Checkpoint for a lakehouse's latest refresh, recording its input fingerprint and committed tables."""

    run_id: str
    inputs: str
    stored: list[str] = field(default_factory=list)
    finished: bool = False
    # The arguments of the run's ``LandingFolder``, so that a later audit can count the same input files.
    landing: dict | None = None

    @classmethod
    def load(cls, lake: Lakehouse) -> Progress | None:
        """Load the checkpoint. Return ``None`` if it is missing or partially written, which forces a full reload."""
        path = f"{lake.root}/{PROGRESS_FILE}"
        if not folders.exists(lake.spark, path):
            return None
        try:
            return cls(**json.loads(folders.read_text(lake.spark, path)))
        except json.JSONDecodeError:
            return None

    def save(self, lake: Lakehouse) -> None:
        folders.write_text(
            lake.spark, f"{lake.root}/{PROGRESS_FILE}", json.dumps(asdict(self))
        )


def refresh(
    lake: Lakehouse,
    landing: LandingFolder | None = None,
    on_stored: Callable[[str], None] | None = None,
) -> DataFrame:
    """Reload bronze, silver and gold in order, audit the result, and return this run's audit rows.

    Without ``landing``, the refresh starts from the existing bronze tables. A failed table load aborts the run with a
    ``LoadError`` and nothing is audited; data quality failures are only recorded.

    Calling this again after an interruption resumes the run with its original ID and skips committed tables.
    If the input files have changed, a new run reloads everything, so that no layer mixes old and new input.
    ``on_stored`` is called with each table's name once it is committed, for example ``"silver.patients"``.
    """
    progress = _resume_or_start(lake, landing)

    def get_pending_tables(layer: str, tables: Iterable) -> list:
        return [
            table for table in tables if f"{layer}.{table.name}" not in progress.stored
        ]

    def checkpoint_loads(layer: str, loads: Iterable) -> None:
        for load in loads:
            progress.stored.append(f"{layer}.{load.table_name}")
            progress.save(lake)
            if on_stored:
                on_stored(progress.stored[-1])

    if landing:
        checkpoint_loads(
            "bronze",
            load_bronze(landing, lake.bronze, get_pending_tables("bronze", SOURCES)),
        )
    # An interruption loses all staged writes, so commit and checkpoint each table before starting the next.
    for source in get_pending_tables("silver", SOURCES):
        checkpoint_loads("silver", load_silver(lake.bronze, lake.silver, [source]))
    checkpoint_loads(
        "gold", load_gold(lake.silver, lake.gold, get_pending_tables("gold", MARTS))
    )
    if not _is_audited(lake, progress.run_id):
        Auditor.of(lake, landing).record(lake.monitoring, Run(progress.run_id))
    progress.finished = True
    progress.save(lake)
    return get_run_audit_rows(lake.monitoring.read(AUDIT_TABLE), progress.run_id)


def last_landing(lake: Lakehouse) -> LandingFolder | None:
    """Return the latest refresh's landing folder, or ``None`` if it is unknown or no longer exists."""
    progress = Progress.load(lake)
    if (
        progress
        and progress.landing
        and folders.exists(lake.spark, progress.landing["folder"])
    ):
        return LandingFolder(lake.spark, **progress.landing)
    log.warning("the landing folder of %s is unknown or gone", lake.root)
    return None


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the archived landing files through bronze, silver and gold, and return each source's audit results."""
    audit_rows = refresh(
        Lakehouse.for_products(spark),
        restore_landing_from_extract(open_extract(spark, data_dir)),
    )
    return audit_rows.drop(
        "run_id",
        "run_timestamp",
        "source_file",
        "layer_name",
        "valid_record_count",
        "error_message",
    )


def _resume_or_start(lake: Lakehouse, landing: LandingFolder | None) -> Progress:
    paths = [
        landing.path(source) if landing else lake.bronze.path(source.name)
        for source in SOURCES
    ]
    input_fingerprint = folders.fingerprint(lake.spark, paths)
    checkpoint = Progress.load(lake)
    if (
        checkpoint
        and not checkpoint.finished
        and checkpoint.inputs == input_fingerprint
    ):
        log.info(
            "resuming run %s after %d stored tables",
            checkpoint.run_id,
            len(checkpoint.stored),
        )
        return checkpoint
    progress = Progress(
        Run().run_id, input_fingerprint, landing=landing and landing.arguments()
    )
    progress.save(lake)
    return progress


def _is_audited(lake: Lakehouse, run_id: str) -> bool:
    """Check for the run's audit rows, since it may have stopped after appending them but before being marked finished."""
    return (
        lake.monitoring.exists(AUDIT_TABLE)
        and not get_run_audit_rows(lake.monitoring.read(AUDIT_TABLE), run_id).isEmpty()
    )
